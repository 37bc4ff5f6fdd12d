"""Helpers for building test inputs and for reading and comparing results."""

import json
import math
import shutil
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.sources import schemas, storage

SCHEMAS = {
    name.lower(): schema for name, schema in vars(schemas).items() if name.isupper()
}


class JobOutput:
    """Reader for the current version of the job output stored under ``name``."""

    def __init__(self, spark: SparkSession, output_dir, name: str):
        self.spark = spark
        self.folder = storage.find_current_version(spark, f"{output_dir}/{name}")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    @property
    def report_rows(self) -> list[dict]:
        files = Path(self.path("report")).glob("*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    @property
    def report(self) -> dict:
        (row,) = self.report_rows
        return row


def create_local_df(
    spark: SparkSession, records: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_local_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    result: Column = function(F.col("value"))
    result_rows = rows(df.coalesce(1).select("place", result.alias("result")))
    return [row["result"] for row in sorted(result_rows, key=itemgetter("place"))]


def index_by(records: Iterable[dict], *keys: str) -> dict:
    """Index records by ``keys``, asserting that each key is unique."""
    records = list(records)
    records_by_key = {itemgetter(*keys)(record): record for record in records}
    assert len(records_by_key) == len(records), f"{keys} is not unique"
    return records_by_key


def group_by(records: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[itemgetter(*keys)(record)].append(record)
    return groups


def select_columns(record: dict, *columns: str) -> dict:
    return {column: record[column] for column in columns}


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], tolerance: float = 1e-9
):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_exact_sort_key)
    expected = sorted(expected, key=_exact_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"[:4000]
    assert len(actual) == len(expected)


def copy_tables_with_overrides(
    data_dir: str, target_dir: Path, **overrides: list[dict] | None
) -> str:
    """Copy the input tables, replacing those in ``overrides``. An override of None omits the table."""
    target_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        if name not in overrides:
            shutil.copyfile(
                f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet"
            )
        elif overrides[name] is not None:
            pq.write_table(
                pa.Table.from_pylist(overrides[name]), target_dir / f"{name}.parquet"
            )
    return str(target_dir)


def _exact_sort_key(value) -> str:
    if isinstance(value, dict):
        return repr([_exact_sort_key(value[key]) for key in sorted(value)])
    if isinstance(value, list):
        return "" if value and isinstance(value[0], float) else repr(value)
    return "" if isinstance(value, float | datetime) else repr(value)


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        same_keys = left.keys() == right.keys()
        return same_keys and all(
            _close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
