"""Shared utilities that keep jobs balanced under data skew.

Each limit below bounds the size of a broadcast or the data held by one task. Data over a limit is
never dropped: the operation falls back to a plan that distributes it across tasks.
"""

import gc
import json
import math
import pickle
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from reviewlens.sources.storage import ensure_checkpoint_dir

# Maximum size of a broadcast join side, measured as serialized JSON.
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_MEASURED_FILES = 64
# Maximum rows of one join key that a single task may receive before the key is salted.
ROWS_PER_KEY = 100_000
# A key outside the N most frequent holds less than 1/N of the rows and needs no salting.
MAX_SALTED_KEYS = 100_000
# Maximum entries and bytes for inlining a word list in the query plan instead of joining it.
MAX_INLINE_WORDS = 100_000
MAX_INLINE_BYTES = 8 * 2**20
# Tree aggregation limits: partial results merged per task, and bytes collected to the driver.
SUMMARIES_PER_TASK = 16
MAX_COLLECTED_BYTES = 32 * 2**20
# Maximum number of lookup keys pushed down as a scan filter, which lets the scan skip row groups.
MAX_PUSHED_KEYS = 1_000
# Bloom filter size in 64-bit words, and so the most rows ``split_by_candidate_keys`` broadcasts.
SIEVE_WORDS = 2**20

Arrays = tuple[np.ndarray, ...]
TileComparator = Callable[[pa.Table, pa.Table], pa.Table]


def spread(table: DataFrame, key: str) -> DataFrame:
    """Repartition a freshly read table by ``key`` if it has too few splits to use every core.

    Text processing costs far more per byte than Spark's split size assumes. Large tables are
    returned unchanged.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores, key)
        if table.rdd.getNumPartitions() <= num_cores
        else table
    )


def run_concurrently(
    spark: SparkSession, step: Callable[[str], None], names: Collection[str]
) -> None:
    """Run ``step`` for each name concurrently, so jobs too small to fill the cluster overlap."""
    with ThreadPoolExecutor(len(names)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), name) for name in names
        ]
    for future in futures:
        future.result()


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its upstream shuffle files.

    Spark otherwise keeps them until the driver runs garbage collection, so they accumulate in loops.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Create a separate plan so that no other DataFrame can be using its shuffles.
    isolated_df = df.select("*")
    checkpointed_df = isolated_df.checkpoint()
    isolated_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up unreferenced shuffles and checkpoints.

    The ContextCleaner only detects them after a driver GC, which can be up to 30 minutes away.
    Checkpoints are removed only if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.
    """
    gc.collect()
    spark._jvm.System.gc()


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` before a join, if few enough to push down."""
    keys = (
        keys_df.select(key)
        .distinct()
        .limit(MAX_PUSHED_KEYS + 1)
        .toArrow()[key]
        .to_pylist()
    )
    return df.filter(F.col(key).isin(keys)) if len(keys) <= MAX_PUSHED_KEYS else df


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (definite non-matches, candidates) using a Bloom filter over ``keys``.

    The split does not shuffle ``df``, so a step that affects few rows only shuffles the candidates.
    These include every row whose ``key`` is in ``keys``, including null, plus false positives:
    about 1 in 80 at five million keys, rising as the fixed-size filter saturates. Each output
    rescans ``df``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = (
        F.shiftrightunsigned(key_hash, n).bitwiseAND(63).cast("int")
        for n in (46, 52, 58)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = (
        keys.groupBy(word_index.alias("sieve_word"))
        .agg(F.bit_or(key_mask).alias("sieve_bits"))
        .checkpoint()
    )
    probed_df = df.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    is_candidate = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(key_mask) == key_mask
    return probed_df.filter(~is_candidate).drop(
        *bloom_filter.columns
    ), probed_df.filter(is_candidate).drop(*bloom_filter.columns)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast.

    A table with more than ``MAX_MEASURED_FILES`` input files is assumed too large and not measured.
    """
    if len(table.inputFiles()) > MAX_MEASURED_FILES:
        return False
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = ("row_id",),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    A small lookup table is broadcast; a larger one uses a salted join via ``salt_frequent_keys``.
    Both sides are read twice, so they should be materialized or checkpointed.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    salted_df, replicated_df = salt_frequent_keys(
        df, lookup_df, on, salt_by, key_counts
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], how).drop("salt")


def salt_frequent_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[Column | str],
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join, to be used as a join key alongside ``on``.

    Key frequencies are computed from ``df`` unless ``key_counts`` (the ``on`` columns and
    ``count``) is given. Each hot key's rows are hashed by ``salt_by`` across as many salt values
    as needed, and its lookup rows are replicated for each salt value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key_hash = F.xxhash64(*on).alias("key_hash")
    if key_counts is None:
        key_counts = df.groupBy(key_hash).count()
    else:
        key_counts = key_counts.select(key_hash, "count")
    hot_keys = (
        key_counts.filter(F.col("count") > ROWS_PER_KEY)
        .groupBy("key_hash")
        .agg(F.ceil(F.max("count") / ROWS_PER_KEY).alias("salts"))
        .orderBy(F.desc("salts"))
        .limit(MAX_SALTED_KEYS)
        .checkpoint()
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = (
        df.select("*", key_hash)
        .join(F.broadcast(hot_keys), "key_hash", "left")
        .select(*df.columns, F.pmod(F.xxhash64(*salt_by), num_salts).alias("salt"))
    )
    replicated_df = (
        lookup_df.select("*", key_hash)
        .join(F.broadcast(hot_keys), "key_hash", "left")
        .select(
            *lookup_df.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        )
    )
    return salted_df, replicated_df


def look_up_words(
    texts: DataFrame,
    words: str,
    dictionary: DataFrame,
    into: str,
    row_key: Sequence[str] = ("row_id",),
    each: Callable[[Column, Column], Column] = lambda word, value: value,
) -> DataFrame:
    """Map the ``words`` array through a (word, value) table to ``into``, with null for no match.

    A small dictionary is inlined as a literal in the plan, which avoids an explode and a shuffle.
    A larger one is joined to the exploded words, which are then regrouped by ``row_key``.
    ``each`` optionally transforms every (word, value) pair, saving another pass over the array.
    """
    dictionary = dictionary.toDF("word", "value")
    value_type = dictionary.schema["value"].dataType
    entries = dictionary.limit(MAX_INLINE_WORDS + 1).toArrow()
    if entries.num_rows <= MAX_INLINE_WORDS and entries.nbytes <= MAX_INLINE_BYTES:
        # Map lookups in Spark are linear scans, so hash the words into many small maps by CRC32.
        buckets = [{} for _ in range(entries.num_rows // 2 + 1)]
        for word, value in zip(*entries.to_pydict().values()):
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
        bucket_maps = F.from_json(
            F.lit(json.dumps(buckets)), ArrayType(MapType(StringType(), value_type))
        )

        def get_value(word: Column) -> Column:
            return bucket_maps[
                (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
            ][word]

        return texts.withColumn(
            into, F.transform(words, lambda word: each(word, get_value(word)))
        )

    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.checkpoint()
    dictionary = dictionary.dropDuplicates(["word"]).checkpoint()
    exploded_words = texts.select(*row_key, F.posexplode(words).alias("place", "word"))
    values_df = (
        skew_safe_join(exploded_words, dictionary, ["word"], "left", row_key)
        .groupBy(*row_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "found"
            )
        )
    )
    return (
        texts.join(values_df, list(row_key), "left")
        .withColumn(into, F.zip_with(words, F.coalesce("found", F.array()), each))
        .drop("found")
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], into: str
) -> DataFrame:
    """Add a 1-based global row number without a single-partition sort.

    ``order_by`` must define a total order. Each range partition is sorted independently and
    offset by the row count of the preceding partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range_no": F.spark_partition_id(), into: F.monotonically_increasing_id()}
        )
        .checkpoint()
    )
    partition_stats = sorted(
        sorted_df.groupBy("range_no").agg(F.count("*"), F.min(into)).collect()
    )
    start_rows = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 0)
    for (partition_id, _, first_id), start_row in zip(partition_stats, start_rows):
        offsets[partition_id] = start_row - first_id
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("range_no")]
    return sorted_df.withColumn(into, F.col(into) + offset).drop("range_no")


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    block_size: int,
    compare: TileComparator,
    schema: StructType | str,
) -> DataFrame:
    """Compare all left and right rows within each group without materializing the cross join.

    Both sides of a group are split into blocks of about ``block_size`` rows, keeping rows with the
    same ID together (``ids`` names the left and right ID columns). ``compare`` receives one block
    from each side, either of which may be empty, and returns only the rows to keep, such as the
    best matches. Both sides are read twice, so they should be materialized or checkpointed.
    """
    ensure_checkpoint_dir(left.sparkSession)
    keys = list(keys)
    # Assign new attribute IDs, because Spark rejects a self-cogroup as ambiguous.
    right = right.toDF(*right.columns)
    block_counts = (
        left.select(*keys, F.lit(True).alias("is_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.ceil(F.count_if(F.col("is_left")) / block_size).alias("left_blocks"),
            F.ceil(F.count_if(~F.col("is_left")) / block_size).alias("right_blocks"),
        )
    )
    if keys:
        large_groups = block_counts.filter(
            F.greatest("left_blocks", "right_blocks") > 1
        ).checkpoint()
        if fits_broadcast(large_groups):
            left, right = (
                df.join(F.broadcast(large_groups), keys, "left") for df in (left, right)
            )
        else:
            left = skew_safe_join(left, large_groups, keys, "left", [ids[0]])
            right = skew_safe_join(right, large_groups, keys, "left", [ids[1]])
    else:
        count_columns = {
            name: F.lit(n).cast("bigint")
            for name, n in block_counts.first().asDict().items()
        }
        left, right = left.withColumns(count_columns), right.withColumns(count_columns)

    def group_by_tile(
        df: DataFrame, id_column: str, block_column: str, other_block_column: str
    ) -> GroupedData:
        num_blocks, num_other_blocks = (
            F.greatest(f"{name}s", F.lit(1))
            for name in (block_column, other_block_column)
        )
        return (
            df.withColumn(block_column, F.pmod(F.xxhash64(id_column), num_blocks))
            .withColumn(
                other_block_column,
                F.explode(F.sequence(F.lit(0), num_other_blocks - 1)),
            )
            .drop("left_blocks", "right_blocks")
            .groupBy(*keys, "left_block", "right_block")
        )

    left_tiles = group_by_tile(left, ids[0], "left_block", "right_block")
    right_tiles = group_by_tile(right, ids[1], "right_block", "left_block")
    return left_tiles.cogroup(right_tiles).applyInArrow(compare, schema)


def sum_over_partitions(
    df: DataFrame, summarize: Callable[[Iterator[pa.RecordBatch]], Arrays]
) -> Arrays:
    """Reduce each partition of a checkpointed DataFrame to fixed-size arrays and sum them.

    Uses tree aggregation, so each task receives at most ``SUMMARIES_PER_TASK`` summaries and the
    driver collects only a few, regardless of the partition count.
    """

    def sum_summaries(batches: Iterator[pa.RecordBatch]) -> Arrays:
        total = ()
        for batch in batches:
            for serialized in batch["arrays"]:
                arrays = pickle.loads(serialized.as_buffer())
                total = tuple(a + b for a, b in zip(total, arrays)) if total else arrays
        return total

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"arrays": [pickle.dumps(summarize(batches))]})

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if total := sum_summaries(batches):
            yield pa.record_batch({"arrays": [pickle.dumps(total)]})

    zeros = summarize(iter(()))
    summary_bytes = sum(array.nbytes for array in zeros) + 1
    max_driver_summaries = min(
        SUMMARIES_PER_TASK, MAX_COLLECTED_BYTES // summary_bytes + 1
    )
    num_partitions = df.rdd.getNumPartitions()
    summaries = df.mapInArrow(summarize_partition, "arrays binary")
    while num_partitions > max_driver_summaries:
        num_partitions = math.ceil(num_partitions / SUMMARIES_PER_TASK)
        summaries = (
            summaries.withColumn(
                "parent", (F.spark_partition_id() / SUMMARIES_PER_TASK).cast("int")
            )
            .repartitionById(num_partitions, "parent")
            .mapInArrow(merge_summaries, "arrays binary")
        )
    return sum_summaries(summaries.toArrow().to_batches()) or zeros
