import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from reviewlens import statements
from reviewlens.cli import SPARK_DEFAULTS
from tests import odd_rows
from tests.support import SCHEMAS, JobOutput, rows

# The tests run thousands of short queries, so tune the JVM for startup time over peak throughput.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms3g"
    " -XX:MetaspaceSize=512m"
)

# Reports that can read a materialized stage. The ``job`` fixture runs them on the raw tables.
REPORTS = """
    sentiment_distribution extreme_reviews compound_histogram rating_box_by_sentiment
    monthly_review_trend colour_variant_ratings lexicon_confusion_matrix approx_compound_quartiles
    textrank_sentence_scores frequency_sentence_scores pros_cons_sentences top_pros_cons
    product_verdicts tag_parts_of_speech pos_distribution top_adjectives_and_verbs entity_mentions
    top_entities feature_mentions top_features feature_sentiment topic_summaries sentiment_by_topic
    product_topic_distribution topic_score_histogram representative_reviews
""".split()

# Jobs that need a separate output directory because their paths overlap with several other jobs.
ISOLATED_JOBS = ["score_delivered_reviews"]


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the jobs on this folder of TEST_DATA_DIR instead of the smallest with odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = SparkSession.builder.config(
        map=SPARK_DEFAULTS
        | {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return the directory of input tables used to test the jobs."""
    if tables_dir := request.config.getoption("--tables"):
        return str(data_root / tables_dir)
    return odd_rows.copy_tables_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def output_dir(tmp_path_factory) -> str:
    """Return the output directory shared by all jobs in the ``job`` fixture."""
    return str(tmp_path_factory.mktemp("results"))


@pytest.fixture(scope="session")
def results(spark, output_dir):
    """Return a function that looks up the ``job`` fixture's saved outputs by name."""
    return lambda name: JobOutput(spark, output_dir, name)


@pytest.fixture(scope="session")
def pool():
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture
def lower_limits(pool, monkeypatch):
    """Return a function that patches module constants so small inputs hit large-input paths."""
    # Wait for background jobs to finish so they do not see the patched values.
    pool.shutdown()

    def patch_limits(limits: dict[str, int]) -> None:
        for name, value in limits.items():
            monkeypatch.setattr(f"reviewlens.operators.{name}", value)

    return patch_limits


@pytest.fixture(scope="session")
def stated(data_dir):
    """Return a function that fetches the rows of an input table or named SQL query via DuckDB."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)

    @cache
    def run_query(name: str) -> list[dict]:
        query = f"FROM {name}" if name in SCHEMAS else statements.build_query(name)
        return conn.sql(query).to_arrow_table().to_pylist()

    return run_query


@pytest.fixture(scope="session")
def stop_words(stated) -> set[str]:
    return {row["word"] for row in stated("english_stop_words")}
