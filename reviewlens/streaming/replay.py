"""Replay a backlog through a watermarked stream in event-time order.

A file source reads files in write order, so one recent row read early could advance the watermark
and make most of the backlog late. To avoid this, rows added since the last run are copied to a
staging directory one time range at a time, and each range is processed before the next is written.
Only rows older than those of a previous run can be late.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources import storage

# Split a backlog into at least MIN_BATCHES batches, or more if they would exceed ROWS_PER_BATCH.
MIN_BATCHES, ROWS_PER_BATCH = 4, 50_000_000
# Maximum rows per staged file, and therefore per streaming task.
ROWS_PER_FILE = 20_000
# Smaller batches are still split into one file per core, if each file gets at least this many rows.
MIN_ROWS_PER_FILE = 100

PROGRESS_SCHEMA = (
    "batch_no bigint, watermark string, remembered bigint, forgotten bigint"
)


@dataclass(frozen=True)
class StatefulFileStream:
    """A stateful stream over Parquet files, with its checkpoint and output tables in ``folder``.

    ``plan`` transforms the input stream, and ``store`` writes each output micro-batch.
    """

    spark: SparkSession
    folder: str
    schema: str
    plan: Callable[[DataFrame], DataFrame]
    store: Callable[[DataFrame, int], None]

    def follow(self, source_dir: str, files_per_batch: int | None = None) -> None:
        """Process the available files in ``source_dir`` and record state metrics for each batch."""
        storage.ensure_checkpoint_dir(self.spark)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        query = (
            self.plan(reader.parquet(source_dir))
            .writeStream.foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        progress = [
            (
                batch.batchId,
                batch.eventTime.get("watermark"),
                op.numRowsTotal,
                op.numRowsRemoved,
            )
            for batch in query.recentProgress
            if "addBatch" in batch.durationMs
            for op in batch.stateOperators
        ]
        progress_df = self.spark.createDataFrame(progress, PROGRESS_SCHEMA).coalesce(1)
        progress_df.write.mode("append").json(f"{self.folder}/progress")

    def replay(self, table_path: str, key: str, time: str) -> None:
        """Process the rows in ``table_path`` with an unseen ``key``, ordered by ``time``."""
        if not storage.list_paths(self.spark, table_path):
            raise storage.InputError(f"There is no table {table_path} to stream from.")
        staging_dir = f"{self.folder}/inbox"
        source_df = self.spark.read.schema(self.schema).parquet(table_path)
        source_df.limit(0).write.mode("ignore").parquet(staging_dir)
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir)
        no_new_rows = True
        for range_df in _split_by_time_range(source_df, staged_df, key, time):
            range_df.write.mode("append").parquet(staging_dir)
            self.follow(staging_dir)
            no_new_rows = False
        if no_new_rows:
            # A previous run may have failed after staging its last time range.
            self.follow(staging_dir)

    def table(self, name: str, schema: str) -> DataFrame:
        """Read a table written by ``store``, or return an empty DataFrame if it does not exist."""
        path = f"{self.folder}/{name}"
        schema = f"{schema}, batch_no bigint"
        if not storage.list_paths(self.spark, path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(path)

    def progress(self) -> DataFrame:
        """Return each batch's watermark and its counts of retained and evicted state keys."""
        return self.spark.read.schema(PROGRESS_SCHEMA).json(f"{self.folder}/progress")


def _split_by_time_range(
    df: DataFrame, staged_df: DataFrame, key: str, time: str
) -> Iterator[DataFrame]:
    """Yield the unstaged rows in consecutive time ranges, keeping equal timestamps together."""
    times_df = df.join(staged_df, key, "left_anti").select(
        F.unix_micros(time).alias("instant")
    )
    row_count, min_ts, max_ts = times_df.agg(
        F.count("*"), F.min("instant"), F.max("instant")
    ).first()
    if not row_count:
        return
    num_batches = max(MIN_BATCHES, row_count // ROWS_PER_BATCH + 1)
    percentiles = [n / num_batches for n in range(1, num_batches)]
    (boundaries,) = times_df.agg(F.percentile_approx("instant", percentiles)).first()
    batch_size = row_count // num_batches
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = max(
        batch_size // ROWS_PER_FILE + 1, min(batch_size // MIN_ROWS_PER_FILE, cores)
    )
    for start, end in pairwise(sorted({min_ts, *boundaries, max_ts + 1})):
        in_range = F.col(time).between(
            *(F.timestamp_micros(F.lit(n)) for n in (start, end - 1))
        )
        new_df = df.filter(in_range).join(staged_df.filter(in_range), key, "left_anti")
        yield new_df.repartition(num_files)


def append_idempotent(
    df: DataFrame, table_path: str, batch_no: int, key: list[str]
) -> None:
    """Append a batch to its own partition, skipping already written keys on a retry."""
    spark = df.sparkSession
    partition_path = f"{table_path}/batch_no={batch_no}"
    if storage.list_paths(spark, partition_path):
        df = df.join(
            spark.read.schema(df.schema).parquet(partition_path), key, "left_anti"
        )
    df.write.mode("append").parquet(partition_path)
