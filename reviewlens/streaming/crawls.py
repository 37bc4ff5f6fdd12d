"""Track active crawls to detect new records on each page and signal when a crawl should stop.

Each crawl's state holds the hashes of the records it has seen. The hashes are cleared when the
crawl stops, and the state times out once the watermark shows the crawl is inactive. Only hashes
are shuffled to the stateful operator; page content bypasses it and is joined to its status later.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewlens.operators import scaling
from reviewlens.sources import pages, schemas, storage
from reviewlens.streaming.replay import StatefulFileStream, append_idempotent

# The inactivity gap that resets a crawl, and the watermark delay for out-of-order pages.
PAUSE = timedelta(hours=1)
LATENESS = timedelta(hours=1)

PAGE_LOG_SCHEMA = """
    page_id bigint, crawl_id bigint, page_no int, status string, new_records int,
    new_reviews array<string>"""
LATE_PAGES_SCHEMA = "page_id bigint, crawl_id bigint, page_no int, fetched_at timestamp"

_STATE_SCHEMA = (
    "last_fetch long, stopped boolean, seen array<string>, page_ids array<long>"
)
_PAGE_STATUS_SCHEMA = "page_id long, status string, new_places array<int>"


class CrawlState:
    """State of a single crawl since its last reset."""

    def __init__(
        self,
        last_fetch: int | None = None,
        stopped: bool = False,
        seen: Iterable[str] = (),
        page_ids: Iterable[int] = (),
    ):
        self.last_fetch = last_fetch
        self.stopped = stopped
        self.seen = set(seen)
        self.page_ids = set(page_ids)

    def read(self, record_hashes: list[str] | None) -> tuple[str, list[int]]:
        """Process a page (None for a failed fetch) and return its status and new record indices."""
        if self.stopped:
            return "ignored", []
        if record_hashes is None:
            return "failed", []
        if not len(record_hashes):
            return "empty", []
        new_indices = []
        for index, record_hash in enumerate(record_hashes):
            if record_hash not in self.seen:
                self.seen.add(record_hash)
                new_indices.append(index)
        if not new_indices:
            self.stopped, self.seen = True, set()
        return "read" if new_indices else "stop", new_indices


def build_crawl_stream(
    spark: SparkSession,
    folder: str,
    pause: timedelta = PAUSE,
    lateness: timedelta = LATENESS,
) -> StatefulFileStream:
    """Build the stream that writes ``page_log``, ``reviews`` and ``stops`` from fetched pages.

    Pages are deduplicated and processed in fetch order. A page more than ``lateness`` behind the
    latest fetch time seen cannot be classified and is written to ``late_pages``.
    """
    pause_micros = pause // timedelta(microseconds=1)

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        crawl = CrawlState(*state.get) if state.exists else CrawlState()
        statuses = []
        pages_pdf = pd.concat(list(pdfs)).sort_values(["instant", "page_no", "page_id"])
        for page in pages_pdf.itertuples():
            if page.page_id in crawl.page_ids:
                continue
            if (
                crawl.last_fetch is None
                or page.instant - crawl.last_fetch > pause_micros
            ):
                crawl = CrawlState(page.instant)
            crawl.last_fetch = max(crawl.last_fetch, page.instant)
            crawl.page_ids.add(page.page_id)
            statuses.append((page.page_id, *crawl.read(page.identities)))
        state.update(
            (crawl.last_fetch, crawl.stopped, list(crawl.seen), list(crawl.page_ids))
        )
        timeout_ms = max(
            (crawl.last_fetch + pause_micros) // 1000, state.getCurrentWatermarkMs()
        )
        state.setTimeoutTimestamp(timeout_ms + 1)
        if statuses:
            yield pd.DataFrame(statuses, columns=["page_id", "status", "new_places"])

    def hash_record(record: Column) -> Column:
        prefix = F.substring(record["review"], 1, pages.DEDUP_PREFIX_LENGTH)
        return F.md5(F.concat(record["review_id"], F.lit("_"), prefix))

    def build_plan(source_df: DataFrame) -> DataFrame:
        pages_df = source_df.withWatermark(
            "fetched_at", f"{lateness.total_seconds():f} seconds"
        )
        record_hashes = F.when(
            F.col("html").isNotNull(), F.transform("records", hash_record)
        )
        status_df = (
            pages_df.withColumn("records", pages.records(F.col("html")))
            .select(
                "crawl_id",
                "page_id",
                "page_no",
                "fetched_at",
                F.unix_micros("fetched_at").alias("instant"),
                record_hashes.alias("identities"),
            )
            .groupBy("crawl_id")
            .applyInPandasWithState(
                update_state,
                _PAGE_STATUS_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return pages_df.drop("url").unionByName(status_df, allowMissingColumns=True)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df = batch_df.checkpoint()
        has_status = F.col("status").isNotNull()
        pages_df = batch_df.where(~has_status).drop("status", "new_places")
        if pages_df.isEmpty():
            return
        new_records = F.transform(
            "new_places",
            lambda index: F.col("records")[index].withField("record_no", index + 1),
        )
        status_df = batch_df.where(has_status).select("page_id", "status", "new_places")
        classified_df = (
            pages_df.withColumn("records", pages.records(F.col("html")))
            .drop("html")
            .dropDuplicates(["page_id"])
            .join(status_df, "page_id", "left")
            .withColumn(
                "records", F.filter(new_records, lambda record: record["review"] != "")
            )
            .checkpoint()
        )
        page_cols = ["page_id", "crawl_id", "page_no"]
        tables = {
            "page_log": classified_df.where(has_status).select(
                *page_cols,
                "status",
                F.size("new_places").alias("new_records"),
                F.col("records.review").alias("new_reviews"),
            ),
            "reviews": classified_df.select(
                *page_cols, "product_code", "fetched_at", F.inline("records")
            ),
            "stops": classified_df.where(F.col("status") == "stop").select(
                *page_cols, "fetched_at"
            ),
            "late_pages": classified_df.where(~has_status).select(
                *page_cols, "fetched_at"
            ),
        }

        def append_table(name: str) -> None:
            key_cols = ["page_id", "record_no"] if name == "reviews" else ["page_id"]
            append_idempotent(tables[name], f"{folder}/{name}", batch_no, key_cols)

        scaling.run_concurrently(spark, append_table, tables)

    return StatefulFileStream(
        spark, folder, schemas.REVIEW_PAGES, build_plan, write_batch
    )


def stream_crawl_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause: timedelta = PAUSE,
) -> DataFrame:
    """Process crawls page by page: collect new reviews, signal stops, and expire inactive crawls.

    A page that arrives in a later run, too late to be classified, gets the status 'late'.
    """
    stream = build_crawl_stream(
        spark, f"{output_dir or storage.create_scratch_dir(spark)}/crawls", pause
    )
    stream.replay(f"{data_dir}/review_pages.parquet", key="page_id", time="fetched_at")
    page_log_df = stream.table("page_log", PAGE_LOG_SCHEMA).drop("batch_no")
    late_df = (
        stream.table("late_pages", LATE_PAGES_SCHEMA)
        .join(page_log_df, "page_id", "left_anti")
        .select("page_id", "crawl_id", "page_no", F.lit("late"), F.lit(0), F.array())
        .distinct()
    )
    return page_log_df.union(late_df)
