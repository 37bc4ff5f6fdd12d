"""I/O helpers for small files partitioned by product, where file count drives cost, not size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# On local disk, Hadoop writes a hidden checksum file per file and may spawn a process for each one
# to set its permissions. Other file systems manage their own checksums and are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def get_num_tasks(spark: SparkSession) -> int:
    """Return the file I/O task count: the shuffle partition count, but at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def partitioned_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that partitions output by ``product_code``."""
    return df.write.options(**_NO_CHECKSUM_OPTIONS).partitionBy("product_code")


def read(spark: SparkSession, load: Callable[[], DataFrame]) -> DataFrame:
    """Call ``load`` with capped listing and read parallelism, so each task handles many products.

    By default, Spark starts one listing task per directory and one read task for every few files.
    """
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY, min(get_num_tasks(spark), int(original_parallelism))
    )
    try:
        return load().coalesce(get_num_tasks(spark))
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
