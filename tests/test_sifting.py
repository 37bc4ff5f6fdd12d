import pytest
from pyspark.sql import functions as F

from reviewlens.operators import scaling


def numbers(spark, num_rows):
    """Return ``num_rows`` sequential ids with a matching key column that is null for id 0."""
    return spark.range(num_rows).select("id", F.nullif("id", F.lit(0)).alias("key"))


# Five keys per word at three bits each give a 1.3% false positive rate, or about 250 rows.
@pytest.mark.parametrize("words, most_by_chance", [(2**20, 0), (200, 330), (1, 19_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_by_chance
):
    monkeypatch.setattr(scaling, "SIEVE_WORDS", words)
    splits = scaling.split_by_candidate_keys(
        numbers(spark, 20_000), numbers(spark, 1_000), "key"
    )
    unmatched_ids, candidate_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(unmatched_ids + candidate_ids) == list(range(20_000))
    assert set(range(1_000)) <= set(candidate_ids)
    assert len(candidate_ids) - 1_000 <= most_by_chance


def test_empty_key_set_leaves_all_rows_unmatched_without_a_shuffle(spark, capsys):
    unmatched_df, candidates_df = scaling.split_by_candidate_keys(
        numbers(spark, 50), numbers(spark, 0), "key"
    )
    unmatched_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert (unmatched_df.columns, unmatched_df.count(), candidates_df.count()) == (
        ["id", "key"],
        50,
        0,
    )
