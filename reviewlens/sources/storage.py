"""Storage helpers for job checkpoints and versioned outputs.

Each job run writes to a new version directory, ``<output_dir>/<name>/<UTC time>/``, and writes its
``report`` last. Readers use the latest version with a complete report, so a rerun replaces the
output atomically, a failed run leaves the previous output in place, and nothing is deleted.
The directory name ends with a digest of the input files, which is used to detect stale outputs.
"""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark import SparkFiles
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Stages with one row per review. Each includes all columns of the previous stage.
STAGE_ORDER = ("preprocessed", "annotated", "sentiment", "topics")
# Input tables that each stage reads in addition to those of its upstream stages.
STAGE_INPUTS = {
    "preprocessed": ("reviews", "stop_words", "translations", "word_forms"),
    "annotated": ("entity_names",),
    "sentiment": ("sentiment_lexicon",),
    "answers": ("questions",),
}
# Every stage stores several forms of each text, which Spark's default codec compresses far worse.
STAGE_CODEC = "zstd"

VERSION_FORMAT = "%Y%m%dT%H%M%S%fZ"


class InputError(Exception):
    """Raised when a required table, column, stage or setting is missing or invalid."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure the shared directory for ``checkpoint()`` if needed, and return its path.

    An unconfigured local session falls back to Spark's temp directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path on shared storage for a job that has no ``output_dir``."""
    return f"{ensure_checkpoint_dir(spark)}/reviewlens-{uuid.uuid4()}"


def list_paths(spark: SparkSession, folder: str, pattern: str = "") -> dict[str, bool]:
    """Map each path in ``folder`` that matches the glob ``pattern`` to whether it is a directory.

    Without a pattern, the only match is ``folder`` itself, if it exists.
    """
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(folder))
    glob = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{escaped_folder}/{pattern}"
    )
    matches = (
        glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob) or []
    )
    return {match.getPath().toString(): match.isDirectory() for match in matches}


def compute_input_digest(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Hash the path, size and modification time of every file in ``tables``, recursively.

    The digest changes when a file is added, removed or replaced, or when the tables are moved.
    """
    paths = [f"{data_dir}/{table}.parquet" for table in tables]
    paths = [path for path in paths if list_paths(spark, path)]
    if not paths:
        return ""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def new_version_path(folder: str, inputs: str = "") -> str:
    """Build a new version path in ``folder`` from the UTC time and the ``inputs`` digest."""
    return f"{folder}/{datetime.now(UTC).strftime(VERSION_FORMAT)}{inputs}"


def write_stage(df: DataFrame, version: str) -> None:
    """Write a stage's table to its ``version`` directory."""
    df.write.parquet(f"{version}/table", compression=STAGE_CODEC)


def write_report(
    spark: SparkSession, version: str, figures: Mapping[str, object]
) -> None:
    """Commit a version by writing its single-row report, omitting metrics that are None."""
    metrics = (
        F.lit(value).alias(name) for name, value in figures.items() if value is not None
    )
    spark.range(0, 1, 1, 1).select(*metrics).write.json(f"{version}/report")


def list_completed_versions(
    spark: SparkSession, folder: str, last_table: str = "report"
) -> list[str]:
    """List the versions in ``folder`` whose ``last_table`` has a success marker, oldest first."""
    markers = list_paths(spark, folder, f"*/{last_table}/_SUCCESS")
    return sorted(f"{folder}/{marker.split('/')[-3]}" for marker in markers)


def find_current_version(
    spark: SparkSession, folder: str, inputs: str | None = None
) -> str | None:
    """Return the latest completed version, or None. Its digest must match ``inputs``, if given."""
    versions = list_completed_versions(spark, folder)
    if not versions or inputs not in (None, versions[-1].rpartition("Z")[2]):
        return None
    return versions[-1]


def find_current_stage_version(
    spark: SparkSession, output_dir: str, stage: str, inputs: str | None = None
) -> str | None:
    """Return a stage's current version, or None if it has none or an upstream stage is newer."""
    version = find_current_version(spark, f"{output_dir}/{stage}", inputs)
    upstream = (
        STAGE_ORDER[: STAGE_ORDER.index(stage)] if stage in STAGE_ORDER else STAGE_ORDER
    )
    for name in upstream if version else ():
        upstream_version = find_current_version(spark, f"{output_dir}/{name}")
        if (
            upstream_version
            and upstream_version.split("/")[-1] > version.split("/")[-1]
        ):
            return None
    return version


def load_reusable_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None, stage: str
) -> DataFrame | None:
    """Load a stage's table if both it and the first stage are up to date with ``data_dir``."""
    if output_dir is None or not find_current_stage_version(spark, output_dir, stage):
        return None
    for name in dict.fromkeys([STAGE_ORDER[0], stage]):
        input_digest = compute_input_digest(spark, data_dir, STAGE_INPUTS.get(name, ()))
        if not (
            version := find_current_stage_version(spark, output_dir, name, input_digest)
        ):
            return None
    return spark.read.parquet(f"{version}/table")


def load_latest_stage(
    spark: SparkSession,
    output_dir: str,
    stages: Sequence[str],
    columns: Sequence[str] = (),
) -> tuple[str, DataFrame]:
    """Return the name and table of the last stage in ``stages`` that is current and readable.

    Raises ``InputError`` if there is none (naming the stage to run) or it lacks a required column.
    """
    for stage in reversed(stages):
        version = find_current_stage_version(spark, output_dir, stage)
        if version is None:
            continue
        try:
            reviews_df = spark.read.parquet(f"{version}/table")
        except (PySparkException, Py4JJavaError):
            log.warning("Passing over the unreadable stage %s", version)
            continue
        missing = {"row_id", "product_code", *columns} - set(reviews_df.columns)
        if missing:
            raise InputError(
                f"{version} lacks the column(s) {', '.join(sorted(missing))}."
            )
        return stage, reviews_df
    raise InputError(
        f"Found no finished stage {' or '.join(map(repr, stages))} in {output_dir}. "
        f"Run the stage '{stages[0]}' first."
    )
