"""Tests that sketch estimates stay within their error bounds of the exact counts."""

from collections import Counter

import numpy as np

from reviewlens.operators.preprocessing import frequent_word_pairs
from tests.support import index_by, create_local_df, rows


def check_frequent_pairs(
    estimates: list[dict], texts: list[list[str]], min_support: float, max_error: float
):
    exact_counts = Counter(
        f"{first} {second}"
        for words in texts
        for first, second in zip(words, words[1:])
        if first.strip(".,!?") and second.strip(".,!?")
    )
    total, estimates = exact_counts.total(), index_by(estimates, "word_pair")
    assert estimates and {row["total_pairs"] for row in estimates.values()} == {total}
    assert {
        pair for pair in exact_counts if exact_counts[pair] >= min_support * total
    } <= estimates.keys()
    for pair, row in estimates.items():
        assert exact_counts[pair] >= (min_support - max_error) * total
        assert 0 <= exact_counts[pair] - row["occurrences"] <= max_error * total


def test_frequent_pairs_with_far_more_pairs_than_counters(spark):
    texts = np.random.default_rng(5).zipf(1.3, (30_000, 5)).astype(str).tolist()
    df = create_local_df(
        spark, [(words,) for words in texts], "lemmatized_tokens array<string>"
    )
    estimates_df = frequent_word_pairs(df.coalesce(2), share=0.01, error=0.004)
    check_frequent_pairs(rows(estimates_df), texts, 0.01, 0.004)
