"""Tests for watermarked streams. All reviews and pages in this module are synthetic."""

import dataclasses
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reviewlens.sources import schemas
from reviewlens.streaming import crawls, repeats
from tests.support import index_by, create_local_df, rows

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def with_one_time_failure(stream):
    """Return a copy of the stream that fails after writing its first non-empty batch."""

    def store_then_fail(batch_df, batch_no):
        stream.store(batch_df, batch_no)
        raise OSError("The machine went down.")

    return dataclasses.replace(stream, store=store_then_fail)


def remembered(stream) -> list[int]:
    return [row.remembered for row in stream.progress().orderBy("batch_no").collect()]


def test_dedup_stream_handles_restart_late_rows_and_state_eviction(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    stream = repeats.build_dedup_stream(spark, f"{tmp_path}/out")

    def append_reviews(*reviews: tuple[int, int, str | None, str]) -> None:
        records = [
            (
                row_id,
                "P",
                review_id,
                None,
                None,
                text,
                None,
                None,
                None,
                START_TIME + timedelta(day),
            )
            for row_id, day, review_id, text in reviews
        ]
        create_local_df(spark, records, schemas.REVIEWS).write.mode("append").parquet(
            input_dir
        )

    prefix = "x" * 50
    append_reviews(
        (1, 0, None, prefix),
        (2, 1, "r", "fine"),
        (3, 1, "r", "  "),
        (4, 1, "s", "fine"),
    )
    stream.follow(input_dir)
    append_reviews((5, 3, "", prefix + " edited"), (6, 30, "t", "much later"))
    with pytest.raises(StreamingQueryException):
        with_one_time_failure(stream).follow(input_dir)
    stream.follow(input_dir)
    append_reviews(
        (7, 2, "u", "too late"), (8, 29, "r", "fine"), (9, 31, "t", "much later")
    )
    stream.follow(input_dir)

    status_rows = index_by(
        rows(stream.table("sightings", repeats.REVIEW_STATUS_SCHEMA)), "row_id"
    )
    assert {row_id: row["status"] for row_id, row in status_rows.items()} == {
        **dict.fromkeys([1, 2, 4, 6, 8], "new"),
        **{5: "repeat", 7: "late", 9: "repeat"},
    }
    for name, expected in {"reviews": [1, 2, 4, 6, 8], "late": [7]}.items():
        stored = rows(stream.table(name, schemas.REVIEWS))
        assert sorted(row["row_id"] for row in stored) == expected
    counts = stream.table("counts", repeats.COUNTS_SCHEMA).orderBy("batch_no").collect()
    assert [tuple(row)[:3] for row in counts] == [(3, 0, 0), (1, 1, 0), (1, 1, 1)]
    state_sizes = remembered(stream)
    assert (max(state_sizes), min(state_sizes), state_sizes[-1]) == (4, 1, 2)


def test_crawl_stream_handles_restart_inactivity_gap_and_late_page(spark, tmp_path):
    table_path = f"{tmp_path}/review_pages.parquet"

    def append_pages(*pages: tuple[int, int, int, str | None]) -> None:
        review_template = '<div data-hook="review" id="{0}"><span data-hook="review-body">{0}</span></div>'
        records = [
            (
                page_id,
                crawl_id,
                "P",
                page_id,
                "u",
                START_TIME + timedelta(minutes=minute),
            )
            + (review_ids and "".join(map(review_template.format, review_ids)),)
            for page_id, crawl_id, minute, review_ids in pages
        ]
        create_local_df(spark, records, schemas.REVIEW_PAGES).write.mode(
            "append"
        ).parquet(table_path)

    stream = crawls.build_crawl_stream(spark, f"{tmp_path}/crawls")
    append_pages(
        (1, 1, 0, "aba"),
        (2, 2, 0, "a"),
        (3, 1, 10, None),
        (4, 1, 70, "bc"),
        (4, 1, 70, "bc"),
    )
    with pytest.raises(StreamingQueryException):
        with_one_time_failure(stream).replay(table_path, "page_id", "fetched_at")
    append_pages((5, 1, 70, "c"), (6, 1, 70, "d"), (7, 1, 131, "a"), (8, 3, 900, ""))
    crawls.stream_crawl_reviews(spark, str(tmp_path), str(tmp_path))
    append_pages((9, 2, 5, "z"), (1, 1, 0, "aba"))
    result_df = crawls.stream_crawl_reviews(spark, str(tmp_path), str(tmp_path))

    assert [
        (row.status, "".join(row.new_reviews)) for row in sorted(result_df.collect())
    ] == [
        *[("read", "ab"), ("read", "a"), ("failed", ""), ("read", "c"), ("stop", "")],
        *[("ignored", ""), ("read", "a"), ("empty", ""), ("late", "")],
    ]
    reviews = rows(stream.table("reviews", "review string"))
    assert Counter(row["review"] for row in reviews) == Counter("abaca")
    assert [row["page_id"] for row in rows(stream.table("stops", "page_id long"))] == [
        5
    ]
    assert max(remembered(stream)) >= 2 and remembered(stream)[-1] == 1
