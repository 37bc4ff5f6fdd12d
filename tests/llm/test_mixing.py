import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_corpus,
    make_typical_rows,
    own_columns,
)
from tests.support import create_local_df, rows

ROWS = make_typical_rows(200) + EDGE_CASE_ROWS


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_shards_are_balanced_contiguous_and_stratified_by_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGES", 16)
    assigned_rows = rows(
        mixing.assign_shards(make_corpus(spark, ROWS, "shard", "Slot"), shards=7)
    )
    assert Counter(map(own_columns, assigned_rows)) == Counter(ROWS)

    shards = defaultdict(list)
    for row in assigned_rows:
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(7))
    assert {len(shard_rows) for shard_rows in shards.values()} == {
        len(ROWS) // 7,
        len(ROWS) // 7 + 1,
    }
    source_counts = Counter(row[3] for row in ROWS)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        shard_source_counts = Counter(row["source"] for row in shard_rows)
        for source, count in source_counts.items():
            fraction = count / len(ROWS)
            assert abs(
                shard_source_counts[source] - fraction * len(shard_rows)
            ) <= 1 + fraction * len(source_counts)


def test_shards_stay_stratified_with_many_single_row_sources(spark):
    source = F.when(F.col("id") < 36_000, "main").otherwise(F.col("id").cast("string"))
    documents = spark.range(40_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    main_source_df = mixing.assign_shards(documents, shards=40).filter(
        F.col("source") == "main"
    )
    counts_per_shard = [
        count for _, count in main_source_df.groupBy("shard").count().collect()
    ]
    assert len(counts_per_shard) == 40 and all(
        abs(count - 900) <= 35 for count in counts_per_shard
    )


def test_manifest_reports_size_and_checksum_for_every_document(spark, tmp_path):
    make_corpus(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = mixing.shard_manifest(spark, str(tmp_path)).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in ROWS]
    assert Counter(tuple(row)[:4] for row in manifest) == Counter(
        (doc_id, len(content) + 16, zlib.crc32(content), "rows")
        for doc_id, content in contents
    )
    assert len({(row.shard, row.slot) for row in manifest}) == len(ROWS)


def test_written_shards_follow_fractional_rank_regardless_of_partitioning(
    spark, tmp_path
):
    documents = create_local_df(spark, make_typical_rows(90), SCHEMA)
    sort_keys_by_offset = defaultdict(list)
    hashes = F.xxhash64(F.lit(42), "doc_id", "source"), F.xxhash64(F.lit(42), "source")
    for doc_id, doc_hash, source_hash in documents.select("doc_id", *hashes).collect():
        sort_keys_by_offset[source_hash / 2**64 + 0.5].append(
            (doc_hash % mixing.RANGES, doc_hash, doc_id)
        )
    expected = sorted(
        ((rank + offset) / len(sort_keys), doc_hash, doc_id)
        for offset, sort_keys in sort_keys_by_offset.items()
        for rank, (_, doc_hash, doc_id) in enumerate(sorted(sort_keys))
    )

    mixing.write_shards(documents.repartition(5), str(tmp_path / "shards"), shards=4)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [doc_id for *_, doc_id in expected]


def test_source_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 100, "é": 30, None: 60}
    documents = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    word_counts_df = mixing.count_words(create_local_df(spark, documents, SCHEMA))
    # Split 300 words 3:1:2:3. 'B' is capped at 20, 'é' at 60 and null at 120, leaving 100 for 'a'.
    assert list(mixing.compute_source_targets(word_counts_df).items()) == [
        ("B", (10, 20.0)),
        ("a", (100, 100.0)),
        ("é", (30, 60.0)),
        (None, (60, 120.0)),
    ]
    custom_targets = mixing.compute_source_targets(
        word_counts_df, {"a": 3, None: 1}, share=0.5
    )
    assert [target for _, target in custom_targets.values()] == [0, 75, 0, 25]


def test_sampled_block_counts_vary_by_shard_and_sum_to_quotas():
    quotas = np.array([5_000, 0, 3, 995])
    counts = mixing.sample_block_counts(quotas, shards=12, seed=1)
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert set(counts.sum(axis=1)) <= {499, 500}
    assert len(set(counts[:, 0])) > 3


def test_index_permutations_are_bijections_that_differ_by_key(spark):
    cases = [
        (size, key, index)
        for size in (1, 2, 97)
        for key in (0, 1)
        for index in range(size)
    ]
    indexes = create_local_df(spark, cases, "size long, key int, index long")
    permuted_index = mixing.permute_index(F.col("index"), F.col("size"), F.col("key"))
    permutations = defaultdict(list)
    for row in rows(indexes.withColumn("moved", permuted_index).orderBy("index")):
        permutations[row["size"], row["key"]].append(row["moved"])
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert list(range(97)) != permutations[97, 0] != permutations[97, 1]


@pytest.fixture(scope="module")
def mixed(spark):
    documents = make_corpus(spark, ROWS)
    word_counts_df = mixing.count_words(documents)
    targets = mixing.compute_source_targets(word_counts_df)
    return (
        documents,
        targets,
        mixing.mix_blocks(word_counts_df, targets, 64, shards=5).checkpoint(),
    )


def test_mix_meets_targets_with_full_blocks_in_contiguous_slots(mixed):
    _, targets, mix_df = mixed
    words_per_source = Counter()
    read_counts = Counter()
    spans_by_slot = defaultdict(list)
    for row in rows(mix_df):
        words_per_source[row["document"]["source"]] += row["length"]
        spans_by_slot[row["shard"], row["slot"]].append((row["offset"], row["length"]))
        doc_key = (*row["document"].values(), row["copy"], row["epoch"])
        read_counts.update(
            (doc_key, word_index)
            for word_index in range(row["start"], row["start"] + row["length"])
        )
        assert row["epoch"] < 2 and row["start"] + row["length"] <= row["size"]
    assert words_per_source == {
        source: int(target) for source, (_, target) in targets.items()
    }
    assert set(read_counts.values()) == {1}

    num_partial_blocks = 0
    for (shard, slot), spans in spans_by_slot.items():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [sum(lengths[:n]) for n in range(len(lengths))]
        assert sum(lengths) <= 64 and (slot == 0 or (shard, slot - 1) in spans_by_slot)
        num_partial_blocks += sum(lengths) < 64
    assert num_partial_blocks <= 2 * len(targets)


def test_blocks_and_selected_documents_contain_same_words(mixed):
    documents, targets, mix_df = mixed
    blocks = rows(mixing.assemble_block_texts(documents, mix_df))
    selected_rows = rows(mixing.select_mixed_documents(documents, mix_df))
    block_word_counts, document_word_counts = (
        Counter(
            (row["source"], word)
            for row in records
            for word in split_words(row["text"])
        )
        for records in (blocks, selected_rows)
    )
    assert block_word_counts == document_word_counts
    assert block_word_counts.total() == sum(
        int(target) for _, target in targets.values()
    )

    # A capped source is read for two full epochs, with its documents unchanged.
    capped_sources = {
        source for source, (size, target) in targets.items() if target == 2 * size
    }
    expected = Counter(
        2 * [row for row in ROWS if row[3] in capped_sources and split_words(row[1])]
    )
    assert (
        capped_sources
        and Counter(
            own_columns(r) for r in selected_rows if r["source"] in capped_sources
        )
        == expected
    )


def test_selected_documents_follow_mix_order(mixed):
    documents, _, mix_df = mixed
    spans = sorted(mix_df.collect(), key=lambda row: (row.shard, row.slot, row.offset))
    first_occurrences = dict.fromkeys(
        (row.document, row["copy"], row.epoch) for row in spans
    )
    selected_rows = mixing.select_mixed_documents(documents, mix_df).collect()
    assert [row.doc_id for row in selected_rows] == [
        document.doc_id for document, *_ in first_occurrences
    ]


def test_usage_report_covers_every_row_and_is_deterministic(spark, tmp_path):
    make_corpus(spark, ROWS).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    usage, rerun_usage = (
        Counter(mixing.mix_usage(spark, str(tmp_path)).collect()) for _ in range(2)
    )
    assert usage == rerun_usage
    assert Counter((row.doc_id, row.size) for row in usage.elements()) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    assert all(row.taken <= 2 * row.size for row in usage)
