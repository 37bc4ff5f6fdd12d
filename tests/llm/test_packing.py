import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import packing
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, make_typical_rows
from tests.support import rows

ROWS = make_typical_rows(120) + EDGE_CASE_ROWS


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(packing.TOKENIZER_FILE)


def reference_chunks(tokenizer: Tokenizer, chunk_size: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in ROWS:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return chunks


FRAGMENTS = [
    *"aZéÿßİΣ1'.,!<|> \n\t\x1c\u00a0\u0301\u2003東😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
@example(["", "it's a<|endoftext|>b <|ENDOFTEXT|> e\u0301 \u0301x"])
def test_encode_by_word_matches_tokenizer(tokenizer, texts):
    actual = [
        ids.tolist() for ids in packing.encode_by_word(tokenizer, pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_selects_word_encoder_only_for_tokenizers_with_end_of_word_suffix(tokenizer):
    assert packing.select_encoder(tokenizer) is packing.encode_by_word
    assert (
        packing.select_encoder(load_tokenizer("byte_bpe_50k.json"))
        is packing.encode_whole
    )


@pytest.mark.parametrize(
    ("lengths", "capacity", "fewest"),
    [([3, 3, 2, 2, 2, 2], 7, 2), ([5, 4, 4, 3, 2, 2], 10, 2)],
)
def test_swap_refinement_uses_fewer_bins_than_best_fit(lengths, capacity, fewest):
    bins = packing.best_fit_decreasing(lengths, capacity)
    assert len(bins) > fewest
    assert len(packing.refine_bins_by_swapping(bins, lengths, capacity)) == fewest


@pytest.mark.parametrize("seed", range(6))
def test_swap_refinement_reaches_local_maximum_of_squared_bin_loads(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + 4 * seed, 60) for _ in range(60)]
    bins = packing.refine_bins_by_swapping([[item] for item in range(60)], lengths, 100)
    assert sorted(item for items in bins for item in items) == list(range(60))
    bin_contents = [[lengths[item] for item in items] for items in bins]
    assert max(map(sum, bin_contents)) <= 100

    def list_swap_candidates(item_lengths: list[int]) -> list[tuple[int, int]]:
        pairs = [
            (2, a + b) for n, a in enumerate(item_lengths) for b in item_lengths[:n]
        ]
        return [(0, 0), *((1, length) for length in item_lengths), *pairs]

    for target_bin in bin_contents:
        for source_bin in (
            other
            for other in bin_contents
            if other is not target_bin and sum(other) <= sum(target_bin)
        ):
            for removed_count, removed_length in list_swap_candidates(target_bin):
                for added_count, added_length in list_swap_candidates(source_bin):
                    if (removed_count, added_count) in {(0, 1), (1, 1), (1, 2), (2, 1)}:
                        assert (
                            not 0
                            < added_length - removed_length
                            <= 100 - sum(target_bin)
                        )


def test_last_group_can_merge_into_earlier_sequences(monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 2)
    chunks = [{"token_ids": bytes(length)} for length in (6, 7, 4, 3)]
    sequences = packing.pack_in_order(iter(chunks), capacity=10, id_bytes=1)
    assert [
        [len(chunk["token_ids"]) for chunk in sequence] for sequence in sequences
    ] == [[6, 4], [7, 3]]


def test_sequences_round_trip_across_multiple_groups(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 40)
    monkeypatch.setattr(packing, "GROUPS_PER_MERGE", 3)
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SLICE", 7)
    chunks_df = packing.tokenize_pieces(
        make_corpus(spark, ROWS, "piece", "offset"), sequence_tokens=1024
    )
    packed_df = packing.pack_pieces(chunks_df, sequence_tokens=1024).checkpoint()
    sequences = {
        row["sequence_id"]: row for row in rows(packing.assemble_sequences(packed_df))
    }

    actual = []
    for row in rows(packed_df):
        sequence_bytes = sequences[row["sequence_id"]]["token_ids"]
        chunk_bytes = sequence_bytes[
            4 * row["offset"] : 4 * (row["offset"] + row["length"])
        ]
        actual.append(
            (row["doc_id"], row["piece"], row["start"], row["length"], chunk_bytes)
        )
    expected = reference_chunks(tokenizer, 1024)
    assert Counter(actual) == Counter(expected)
    token_counts = [len(row["token_ids"]) // 4 for row in sequences.values()]
    assert max(token_counts) <= 1024 and sum(token_counts) == sum(
        chunk[3] for chunk in expected
    )
    assert len(token_counts) <= math.ceil(sum(token_counts) / 1024) + 1


@pytest.mark.parametrize("is_stored", [False, True])
def test_training_sequences_contain_every_chunk_including_edge_cases(
    spark, tokenizer, tmp_path, is_stored
):
    documents = make_corpus(spark, ROWS, "place", "_metadata")
    if is_stored:
        documents.write.parquet(f"{tmp_path}/documents")
        documents = spark.read.parquet(f"{tmp_path}/documents")
    sequences = packing.build_training_sequences(documents).collect()
    actual = Counter()
    for row in sequences:
        chunks = np.split(
            np.frombuffer(row.token_ids, "<u2").astype("<u4"), row.offsets[1:]
        )
        actual.update(
            zip(row.doc_ids, row.pieces, (chunk.tobytes() for chunk in chunks))
        )
    assert actual == Counter(
        (*chunk[:2], chunk[4]) for chunk in reference_chunks(tokenizer, 4096)
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_sequences_follow_document_write_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    text = F.repeat(F.lit("word "), (F.col("id") * 7 % 23).cast("int"))
    # Pad later files so they are larger and Spark reads them first.
    padding = F.left(
        F.sha2(F.col("id").cast("string"), 512), (F.col("id") / 9).cast("int")
    )
    documents = spark.range(0, 900, 1, 3).select("id", text, padding)
    documents.toDF("doc_id", "text", "ballast").write.parquet(f"{tmp_path}/documents")
    packed_df = packing.build_training_sequences(
        spark.read.parquet(f"{tmp_path}/documents"), None, 64
    )
    sequences = packed_df.orderBy("place", "sequence_id").collect()

    doc_ids = [doc_id for row in sequences for doc_id in row.doc_ids]
    assert sorted(doc_ids) == list(range(900))
    assert max(abs(doc_id - position) for position, doc_id in enumerate(doc_ids)) < 150
    assert all(row.doc_ids[0] // 300 == row.doc_ids[-1] // 300 for row in sequences)
    token_counts = [len(row.token_ids) // row.id_bytes for row in sequences]
    assert (
        max(token_counts) <= 64
        and len(token_counts) <= math.ceil(sum(token_counts) / 64) + 3
    )


def test_written_sequences_contain_every_token(spark, tokenizer, tmp_path):
    packing.write_sequences(make_corpus(spark, ROWS), str(tmp_path / "sequences"))
    sequences = rows(spark.read.parquet(str(tmp_path / "sequences")))
    actual = b"".join(row["token_ids"] for row in sequences)
    expected = b"".join(chunk[4] for chunk in reference_chunks(tokenizer, 4096))
    assert sorted(np.frombuffer(actual, "<u4")) == sorted(
        np.frombuffer(expected, "<u4")
    )


def test_manifest_has_checksums_and_contiguous_offsets(spark, tokenizer):
    manifest = packing.build_packing_manifest(make_corpus(spark, ROWS)).collect()
    assert Counter(tuple(row)[:5] for row in manifest) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(tokenizer, 4096)
    )
    lengths_by_sequence = defaultdict(list)
    for row in sorted(manifest, key=lambda row: row.offset):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length)
    token_counts = np.array([sum(lengths) for lengths in lengths_by_sequence.values()])
    assert token_counts.max() <= 4096 and len(token_counts) == math.ceil(
        token_counts.sum() / 4096
    )
