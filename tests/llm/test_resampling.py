import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import islice

import pyarrow as pa
import pytest

from reviewlens.llm import resampling
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_typical_rows,
    own_columns,
    generate_text,
)
from tests.support import create_local_df, rows


def plain_buckets(text: str | None) -> tuple[int, list[int]]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    features = words + [f"{first} {second}" for first, second in zip(words, words[1:])]
    return len(words), [zlib.crc32(feature.encode()) % 10_000 for feature in features]


def reference_ranks(documents: list[tuple], targets: list[str | None]) -> list[tuple]:
    source_counts = Counter(
        bucket for _, text, *_ in documents for bucket in plain_buckets(text)[1]
    )
    target_counts = Counter(
        bucket for text in targets for bucket in plain_buckets(text)[1]
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    scored = []
    for doc_id, text, *_ in documents:
        word_count, buckets = plain_buckets(text)
        ratios = (
            (target_counts[bucket] + 1)
            * source_total
            / ((source_counts[bucket] + 1) * target_total)
            for bucket in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // (
            len(buckets) or 1
        )
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append(
            (word_count >= 20, doc_id, len(buckets), weight, weight + gumbel_noise)
        )
    scored.sort(key=lambda row: (not row[0], -row[4], row[1] is None, row[1]))
    sample_size = sum(row[0] for row in scored) * 25 // 100
    return [
        (*row[1:], n if n <= sample_size else None)
        for n, row in enumerate(scored, start=1)
    ]


def test_vectorized_crc32_matches_zlib_across_lengths():
    rng = random.Random(0)
    sizes = [*range(1, 300), *range(1, 40), 383, 384, 385, 5_000, 5_000, 1_000_001]
    features = ["".join(rng.choices("ab9é😀\0", k=size)) for size in sizes]
    features += ["x" * size for size in range(120, 140)]
    actual = resampling.compute_crc32(pa.array(features, pa.large_string()))
    assert actual.tolist() == [zlib.crc32(feature.encode()) for feature in features]


@pytest.mark.parametrize("slice_bytes", [1, 7, 300])
def test_slicing_emits_each_feature_once_with_bounded_slice_size(
    monkeypatch, slice_bytes
):
    monkeypatch.setattr(resampling, "BYTES_PER_SLICE", slice_bytes)
    rng = random.Random(0)
    texts = ["".join(rng.choices("aB9é😀  .", k=size)) for size in [*range(25), 3_000]]
    texts += [
        None,
        "a" + " " * 900 + "b",
        " " * 900,
        "w" * 900 + " z",
        "z " + "w" * 900,
    ]
    word_counts = Counter()
    buckets = [[] for _ in texts]
    for features in resampling.iter_hashed_features(pa.array(texts), 10_000):
        assert len(features.word_buckets) <= slice_bytes + 2
        unigrams = iter(features.word_buckets.tolist())
        bigrams = iter(features.pair_buckets.tolist())
        for text_no, word_count, bigram_count in zip(
            features.text_no, features.words, features.pairs
        ):
            word_counts[text_no] += word_count
            buckets[text_no] += [
                *islice(unigrams, word_count),
                *islice(bigrams, bigram_count),
            ]
    for text_no, (count, expected) in enumerate(map(plain_buckets, texts)):
        assert (word_counts[text_no], sorted(buckets[text_no])) == (
            count,
            sorted(expected),
        )


def test_weights_and_ranks_match_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_PER_SLICE", 3_000)
    edge_case_texts = [
        "A_b-C\x00d ÄÖ ä x",
        "w" * 70_000 + " z",
        "one",
        "?!",
        " lead and trail ",
    ]
    corpus_rows = make_typical_rows(300) + EDGE_CASE_ROWS
    corpus_rows += [
        (2000 + n, text, None, None) for n, text in enumerate(edge_case_texts)
    ]
    corpus_rows += [(77, generate_text(5, 40, "bb"), None, None)] * 40
    targets = [generate_text(n, 200, "bb") for n in range(20)] + [None, ""]
    make_corpus(spark, corpus_rows, "rank").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = create_local_df(spark, [(text,) for text in targets], "text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    actual = resampling.importance_ranks(spark, str(tmp_path)).collect()
    assert Counter(tuple(row)[:5] for row in actual) == Counter(
        reference_ranks(corpus_rows, targets)
    )


def test_resample_is_biased_towards_target_and_preserves_columns(spark):
    corpus_rows = make_typical_rows(600) + EDGE_CASE_ROWS
    documents_df = make_corpus(
        spark, corpus_rows, "weight", "score", "rank", "found", "place", "row_no"
    )
    target_df = create_local_df(
        spark, [(generate_text(-n, 500, "cc"),) for n in range(100)], "text string"
    )
    sampled = rows(resampling.resample(documents_df, target_df, percent=10))
    assert sorted(row["rank"] for row in sampled) == list(range(1, 61))
    assert set(map(own_columns, sampled)) <= set(corpus_rows)
    # A uniform sample would have 20 +/- 4 target-language rows; the noise keeps the count below 60.
    assert 32 <= sum(row["lang"] == "cc" for row in sampled) < 60


def test_ties_at_cutoff_are_broken_by_smaller_id(spark):
    scores = [(None, 5), (4, 5), (2, 5), (2, 5), (9, 6), (1, 4), (3, 4), (8, 4)]
    scored_rows = [(*row, 20) for row in scores] + [(0, 99, 19)]
    scored_df = create_local_df(
        spark, scored_rows, "doc_id long, score long, n_words long"
    )
    ranked = rows(resampling.rank_top_percent(scored_df, percent=50))
    assert len(ranked) == 9
    sampled = sorted((row["rank"], row["doc_id"]) for row in ranked if row["rank"])
    assert sampled == [(1, 9), (2, 2), (3, 2), (4, 4)]


def test_empty_tables(spark):
    empty_df = make_corpus(spark, [])
    corpus_df = make_corpus(spark, make_typical_rows(8))
    assert rows(resampling.resample(empty_df, corpus_df)) == []
    assert len(rows(resampling.resample(corpus_df, empty_df))) == 2
