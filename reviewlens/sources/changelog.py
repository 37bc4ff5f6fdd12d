"""A keyed Parquet table that accepts upserts in numbered batches.

Each batch adds a directory of changed rows, range-partitioned into buckets named after their
bounds. Keys that tend to change together, such as a product's texts or consecutive ids, are
co-located. Key lookups read only the buckets whose range contains a requested key.
Periodically, once the changes are large enough relative to the table, a batch writes a full
snapshot instead, and readers skip all earlier batches.
The log is append-only. If a batch is written twice, the later directory takes precedence.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import scaling
from reviewlens.sources import storage

ROWS_PER_BUCKET = 200_000
# Key hash bits that order rows with the same clustering key, so a large group can span buckets.
SPREAD_BITS = 20
# Readers open every batch since the last snapshot, so force a snapshot after this many batches.
MAX_LOGGED_BATCHES = 256
# Snapshot at this batch interval if the changes reach this fraction of the last snapshot's size.
BATCHES_PER_SNAPSHOT, CHANGED_SHARE = 16, 0.25


@dataclass
class ChangeLog:
    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    # Integer clustering key derived from ``key``, equal or close for keys that often share a batch.
    # It must not change for the lifetime of the table.
    neighbourhood: Column | None = None

    def batches(self) -> dict[int, str]:
        """Return the directory names of completed batches, keyed and ordered by batch number."""
        markers = storage.list_paths(self.spark, self.folder, "*/_SUCCESS")
        names = sorted(marker.split("/")[-2] for marker in markers)
        return {int(name.split("-")[0]): name for name in names}

    def read(
        self, before: float = math.inf, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key from batches numbered below ``before``.

        If ``only`` is given, the result is limited to the keys it contains.
        """
        active_batches = self._since_snapshot(before)
        buckets = [
            path
            for name, _ in active_batches
            for path in storage.list_paths(
                self.spark, f"{self.folder}/{name}", "bucket=*"
            )
        ]
        should_prune = (
            only is not None
            and sum(size for _, size in active_batches) > ROWS_PER_BUCKET
        )
        if should_prune:
            buckets = self._touched(buckets, only)
        if not buckets:
            return self.spark.createDataFrame([], self.schema).limit(0)
        batch_dir = F.element_at(F.split("_metadata.file_path", "/"), -3)
        df = self.spark.read.schema(self.schema).parquet(*buckets)
        df = df.withColumn(
            "batch_no", F.substring_index(batch_dir, "-", 1).cast("bigint")
        )
        if should_prune:
            # Buckets contain far more than the requested keys, so pre-filter before the shuffle.
            key = F.struct(*self.key).alias("whole_key")
            _, candidates = scaling.split_by_candidate_keys(
                df.select("*", key), only.select(key), "whole_key"
            )
            df = candidates.drop("whole_key")
        if only is not None:
            df = self._matching(df, only, "left_semi")
        return get_latest_records(df, self.key)

    def write(self, changes: DataFrame, batch_no: int) -> None:
        """Upsert ``changes``, which must have one row per key, as batch ``batch_no``."""
        storage.ensure_checkpoint_dir(self.spark)
        changes = changes.checkpoint()
        batch_type = "changes"
        if (batch_no + 1) % BATCHES_PER_SNAPSHOT == 0 and self._has_changed_much(
            batch_no
        ):
            unchanged = self._matching(self.read(before=batch_no), changes, "left_anti")
            changes = changes.unionByName(unchanged).checkpoint()
            batch_type = "snapshot"
        size = changes.count()
        sort_key = self._place()
        window = Window.partitionBy("range_no")
        bounds = (agg_func(sort_key).over(window) for agg_func in (F.min, F.max))
        timestamp = datetime.now(UTC).strftime(storage.VERSION_FORMAT)
        (
            changes.repartitionByRange(size // ROWS_PER_BUCKET + 1, sort_key)
            .withColumn("range_no", F.spark_partition_id())
            .select(*changes.columns, F.concat_ws("_", *bounds).alias("bucket"))
            .write.partitionBy("bucket")
            .parquet(f"{self.folder}/{batch_no:010}-{timestamp}-{size}-{batch_type}")
        )

    def _since_snapshot(self, before: float) -> list[tuple[str, int]]:
        """Return the directory name and row count of the last snapshot and each later batch."""
        active_batches = []
        for batch_no, name in self.batches().items():
            *_, size, batch_type = name.split("-")
            if batch_no < before:
                active_batches = [
                    *(active_batches if batch_type == "changes" else []),
                    (name, int(size)),
                ]
        return active_batches

    def _has_changed_much(self, before: int) -> bool:
        """Return whether a snapshot is needed, counting the batch being written as one bucket."""
        base_size, *delta_sizes = [
            size for _, size in self._since_snapshot(before)
        ] or [0]
        changed_rows = ROWS_PER_BUCKET + sum(delta_sizes)
        return (
            changed_rows >= CHANGED_SHARE * base_size
            or len(delta_sizes) >= MAX_LOGGED_BATCHES
        )

    def _touched(self, buckets: list[str], keys: DataFrame) -> list[str]:
        """Return buckets whose range contains any of ``keys``; those without bounds match any."""
        name_parts = (path.rpartition("=")[2].split("_") for path in buckets)
        ranges = [
            list(map(int, parts)) if parts[1:] else [-(2**63), 2**63 - 1]
            for parts in name_parts
        ]
        min_keys, max_keys = np.array(ranges, np.int64).T

        def count_hits(batches: Iterator[pa.RecordBatch]) -> scaling.Arrays:
            hits = np.zeros(len(min_keys), np.int64)
            for batch in batches:
                sort_keys = np.sort(batch[0].to_numpy())
                hits += sort_keys.searchsorted(
                    max_keys, "right"
                ) - sort_keys.searchsorted(min_keys)
            return (hits,)

        (hits,) = scaling.sum_over_partitions(
            keys.select(self._place().alias("place")), count_hits
        )
        return [buckets[index] for index in np.flatnonzero(hits)]

    def _matching(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Join on the key columns, comparing them as structs for null-safe equality."""
        key = F.struct(*self.key)
        return df.join(
            other_df.select(key.alias("other_key")), key == F.col("other_key"), how
        )

    def _place(self) -> Column:
        """Return the sort key used to range-partition rows into buckets."""
        key_hash = F.xxhash64(*self.key)
        if self.neighbourhood is None:
            return key_hash
        prefix = F.shiftleft(
            F.coalesce(self.neighbourhood.cast("bigint"), F.lit(0)), SPREAD_BITS
        )
        return prefix.bitwiseOR(F.shiftrightunsigned(key_hash, 64 - SPREAD_BITS))


def get_latest_records(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the change log row with the highest ``batch_no`` for each key."""
    newest_first = Window.partitionBy(*key).orderBy(F.desc("batch_no"))
    return (
        changes.withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") == 1)
        .drop("age", "batch_no")
    )
