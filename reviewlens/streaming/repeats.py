"""Deduplicate an unbounded stream of reviews, retaining only a few days of state.

Spark's ``dropDuplicatesWithinWatermark`` keeps each review's hash until the watermark passes its
event time plus the delay. It silently drops both duplicates and late rows, so a second branch
passes every row through, and dropped rows are classified by event time. Only ids and hashes are
shuffled to the stateful operator, and each task deduplicates locally before the shuffle.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import scaling
from reviewlens.sources import pages, schemas, storage
from reviewlens.streaming.replay import StatefulFileStream, append_idempotent

WATERMARK_DELAY = timedelta(days=7)
STATUSES = ("new", "repeat", "late")

REVIEW_STATUS_SCHEMA = (
    "row_id bigint, product_code string, scraped_at timestamp, status string"
)
COUNTS_SCHEMA = "new bigint, repeat bigint, late bigint, newest timestamp"


def build_dedup_stream(
    spark: SparkSession, folder: str, delay: timedelta = WATERMARK_DELAY
) -> StatefulFileStream:
    """Build the stream that routes raw reviews to ``reviews`` and ``late`` under ``folder``.

    The deduplication key is the product, review id and text prefix. A review is a 'repeat' if seen
    within ``delay``, and otherwise 'new'. A dropped row at least ``delay`` older than a row from an
    earlier batch is 'late' and may or may not be a duplicate. Blank reviews are skipped. The
    ``sightings`` table holds each row's status, and ``counts`` holds the status counts per batch.
    """
    delay_micros = delay // timedelta(microseconds=1)

    def build_plan(source_df: DataFrame) -> DataFrame:
        reviews_df = source_df.filter(text.has_text(F.col("review")))
        prefix = F.substring("review", 1, pages.DEDUP_PREFIX_LENGTH)
        dedup_key = F.struct(
            "product_code", F.coalesce("review_id", F.lit("")).alias("id"), prefix
        )
        key_hash = F.unhex(F.sha2(F.to_json(dedup_key), 256)).alias("identity")
        deduped_df = (
            reviews_df.select("row_id", "scraped_at", key_hash)
            .mapInArrow(
                _keep_latest_records,
                "row_id bigint, scraped_at timestamp, identity binary",
            )
            .withWatermark("scraped_at", f"{delay_micros} microseconds")
            .dropDuplicatesWithinWatermark(["identity"])
            .select("row_id", F.lit(True).alias("is_first"))
        )
        return reviews_df.unionByName(deduped_df, allowMissingColumns=True)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df = batch_df.checkpoint()
        prior_counts_df = stream.table("counts", COUNTS_SCHEMA).filter(
            F.col("batch_no") < batch_no
        )
        (max_event_micros,) = prior_counts_df.agg(
            F.max(F.unix_micros("newest"))
        ).first()
        is_late = F.unix_micros("scraped_at") <= F.lit(max_event_micros) - delay_micros
        status = (
            F.when(F.col("is_first"), "new").when(is_late, "late").otherwise("repeat")
        )
        deduped_df = batch_df.filter(F.col("is_first")).select("row_id", "is_first")
        reviews_df = batch_df.filter(F.col("is_first").isNull()).drop("is_first")
        if reviews_df.isEmpty():
            return
        classified_df = reviews_df.join(deduped_df, "row_id", "left").select(
            *reviews_df.columns, status.alias("status")
        )

        # A retry may mark a different duplicate as new, so keep the status that was written first.
        status_df = classified_df.select(
            "row_id", "product_code", "scraped_at", "status"
        )
        append_idempotent(status_df, f"{folder}/sightings", batch_no, ["row_id"])
        stored_status_df = spark.read.schema(REVIEW_STATUS_SCHEMA).parquet(
            f"{folder}/sightings/batch_no={batch_no}"
        )
        counts_df = stored_status_df.agg(
            *(F.count_if(F.col("status") == name).alias(name) for name in STATUSES),
            F.max("scraped_at").alias("newest"),
        )

        def filter_by_status(name: str) -> DataFrame:
            return reviews_df.join(
                stored_status_df.filter(F.col("status") == name), "row_id", "left_semi"
            )

        tables = {
            "reviews": filter_by_status("new"),
            "late": filter_by_status("late"),
            "counts": counts_df,
        }

        def append_table(name: str) -> None:
            key_cols = ["newest"] if name == "counts" else ["row_id"]
            append_idempotent(tables[name], f"{folder}/{name}", batch_no, key_cols)

        scaling.run_concurrently(spark, append_table, tables)

    stream = StatefulFileStream(spark, folder, schemas.REVIEWS, build_plan, write_batch)
    return stream


def _keep_latest_records(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per key in each chunk; it is late only if all its duplicates are."""
    for chunk in chunks:
        chunk = chunk.sort_by([("scraped_at", "descending"), ("row_id", "ascending")])
        key_indices = chunk["identity"].dictionary_encode().indices.to_numpy()
        yield chunk.take(np.unique(key_indices, return_index=True)[1])


def stream_drop_recent_repeats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Classify reviews as new, recent duplicates or late, with state bounded by ``delay``."""
    folder = f"{output_dir or storage.create_scratch_dir(spark)}/recent_reviews"
    stream = build_dedup_stream(spark, folder, delay)
    stream.replay(f"{data_dir}/reviews.parquet", key="row_id", time="scraped_at")
    return stream.table("sightings", REVIEW_STATUS_SCHEMA).select(
        "row_id", "product_code", "scraped_at", "batch_no", "status"
    )
