"""Tests for incrementally updated tables, whose batches may be replayed, late or interrupted."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from reviewlens.sources import changelog
from reviewlens.sources.changelog import ChangeLog, get_latest_records
from reviewlens.sources.storage import InputError
from tests.support import assert_same_rows, create_local_df, rows


def test_returns_latest_record_per_key(spark):
    changes = [
        ("a", 0, 0),
        ("b", 0, 0),
        ("a", 1, 1),
        ("c", 2, 2),
        ("b", 3, 3),
        ("b", 3, 3),
    ]
    changes_df = create_local_df(spark, changes, "key string, value int, batch_no int")
    assert sorted(get_latest_records(changes_df, ["key"]).collect()) == [
        ("a", 1),
        ("b", 3),
        ("c", 2),
    ]


def test_lookup_reads_only_matching_buckets_since_last_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(changelog, "BATCHES_PER_SNAPSHOT", 3)
    log = ChangeLog(spark, str(tmp_path), "id bigint, value int", ["id"])
    for batch_no, (start, end) in enumerate(
        [(0, 1_000), (500, 900), (990, 1_010), (5, 8)]
    ):
        log.write(
            spark.range(start, end).withColumn("value", F.lit(batch_no)), batch_no
        )
    # Retrying a batch overwrites its previous attempt.
    log.write(spark.range(0, 2).withColumn("value", F.lit(3)), 3)
    expected = dict.fromkeys(range(1_000), 0) | dict.fromkeys(range(500, 900), 1)
    assert dict(log.read(before=2).collect()) == expected
    expected |= dict.fromkeys(range(990, 1_010), 2) | {0: 3, 1: 3}
    assert dict(log.read().collect()) == expected

    # To verify pruning, corrupt every file that does not hold the lookup keys' latest rows.
    lookup_key_by_batch = {"0000000002": 600, "0000000003": 1}
    intact_row_count = 0
    for file in tmp_path.glob("*/bucket=*/*.parquet"):
        batch = file.parts[-3][:10]
        ids = set(pq.ParquetFile(file).read()["id"].to_pylist())
        if batch in lookup_key_by_batch and ids & {1, 600}:
            intact_row_count += len(ids)
        else:
            file.write_bytes(b"not parquet")
    keys_df = create_local_df(spark, [(1,), (600,)], "id bigint")
    assert intact_row_count < 200 and dict(log.read(only=keys_df).collect()) == {
        1: 3,
        600: 1,
    }


def test_single_day_lookup_prunes_most_history_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(changelog, "BATCHES_PER_SNAPSHOT", 2)
    log = ChangeLog(
        spark, str(tmp_path), "id bigint, day bigint", ["id", "day"], F.col("day")
    )
    history_df = spark.range(3_000).withColumn("day", F.col("id") % 100)
    log.write(history_df, 0)
    single_day_df = history_df.filter(F.col("day") == 7)
    log.write(single_day_df, 1)
    # A change this small does not trigger a snapshot, even though one is due.
    assert log.batches()[1].endswith("changes")

    # To verify pruning, corrupt every file that has no rows for that day.
    files = list(tmp_path.glob("*/bucket=*/*.parquet"))
    unmatched_files = [
        file
        for file in files
        if 7 not in pq.ParquetFile(file).read()["day"].to_pylist()
    ]
    for file in unmatched_files:
        file.write_bytes(b"not parquet")
    assert (
        len(unmatched_files) > 0.9 * len(files)
        and log.read(only=single_day_df).count() == 30
    )


def test_lookup_handles_null_and_extreme_keys_and_buckets_without_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "ROWS_PER_BUCKET", 2)
    log_dir = f"{tmp_path}/a log"
    schema = "id bigint, value int"
    log = ChangeLog(spark, log_dir, schema, ["id"], F.col("id"))
    no_range_df = create_local_df(
        spark, [(5, 0, 0), (-1, 0, 0)], f"{schema}, bucket int"
    )
    no_range_df.write.partitionBy("bucket").parquet(f"{log_dir}/0000000000-0-0-changes")
    ids = [None, -(2**63), -1, 0, 2**43, 2**63 - 1]
    log.write(create_local_df(spark, [(key, 1) for key in ids], schema), 1)
    log.write(create_local_df(spark, [], schema), 2)
    keys_df = create_local_df(spark, [(key,) for key in [*ids, 5, 6]], "id bigint")
    assert dict(log.read(only=keys_df).collect()) == dict.fromkeys(ids, 1) | {5: 0}
    assert log.read(only=keys_df.limit(0)).isEmpty()


def test_lookup_across_all_buckets_filters_rows_before_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "ROWS_PER_BUCKET", 5_000)
    log = ChangeLog(spark, str(tmp_path), "id bigint, name string", ["id", "name"])
    history_df = spark.range(50_000).withColumn(
        "name", F.when(F.col("id") % 3 > 0, "named")
    )
    log.write(history_df, 0)
    join_inputs, original_matching = [], log._matching
    log._matching = lambda stored_df, *args: join_inputs.append(
        stored_df
    ) or original_matching(stored_df, *args)

    keys_df = history_df.filter(F.col("id") % 100 == 0)
    assert_same_rows(rows(log.read(only=keys_df)), rows(keys_df))
    assert 500 <= join_inputs[0].count() < 550


STREAM_INPUTS = {
    "stream_new_reviews": "review_pages",
    "stream_score_reviews": "reviews",
    "stream_daily_sentiment": "reviews",
    "stream_product_scores": "reviews",
    "stream_answer_questions": "questions",
}
