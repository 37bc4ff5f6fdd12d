"""Command-line interface. See ``python -m reviewlens --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import (
    annotation,
    classifiers,
    embeddings,
    entities,
    indexing,
    keywords,
    languages,
    online_topics,
    preprocessing,
    questions,
    sentiment,
    similarity,
    summaries,
    taggers,
    topics,
    vector_index,
    wide_topics,
)
from reviewlens.plans import intake, publishing, stages
from reviewlens.sources import deliveries, pages, storage
from reviewlens.streaming import crawls, repeats
from reviewlens.streaming import jobs as streaming_jobs

# Defaults tuned for text processing; options passed to spark-submit take precedence.
SPARK_DEFAULTS = {
    "spark.app.name": "reviewlens",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Text costs far more CPU per byte than numeric data, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming queries keep state for every review and never expire it, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SENTIMENT_SYMBOLS = {"positive": "+", "neutral": "=", "negative": "-"}

JOB_MODULES = (
    pages,
    deliveries,
    preprocessing,
    annotation,
    taggers,
    entities,
    languages,
    keywords,
    sentiment,
    classifiers,
    topics,
    wide_topics,
    online_topics,
    embeddings,
    similarity,
    vector_index,
    summaries,
    questions,
    indexing,
    stages,
    intake,
    publishing,
    streaming_jobs,
    repeats,
    crawls,
)

# Public functions taking (spark, data_dir, ...) are registered as jobs, except for these helpers.
SHARED_STEPS = """
    prepared_reviews lemmatized_reviews scored_reviews stop_words_or_default stored_index
    saved_word_vectors stored_topics update_stage delivered_records
""".split()

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and name not in SHARED_STEPS
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command is _list_jobs:
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewlens").setLevel(logging.INFO)
    spark_conf = SparkConf()
    for key, value in SPARK_DEFAULTS.items():
        spark_conf.setIfMissing(key, value)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(conf=spark_conf).getOrCreate()
    )
    try:
        options.command(spark, options)
    except storage.InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs() -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job, store its result as Parquet and show its first rows."""
    job = JOBS[options.name]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, options.input, options.output)
    else:
        result_df = job(spark, options.input)
    version_path = storage.new_version_path(f"{options.output}/results/{options.name}")
    result_df.write.parquet(f"{version_path}/table")
    stored_df = spark.read.parquet(f"{version_path}/table")
    stored_df.agg(F.count("*").alias("rows")).write.json(f"{version_path}/report")
    preview_df = stored_df.select(options.columns or stored_df.columns)
    preview_df.orderBy(options.order_by or preview_df.columns[0]).show(
        options.show, truncate=60
    )
    print(f"Stored in {version_path}/table")


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all incomplete stages, or rerun the specified ones."""
    for stage in options.stage:
        stages.STAGES[stage](spark, options.input, options.output)
    if not options.stage:
        stages.run_all_stages(spark, options.input, options.output).show(truncate=False)


def _write_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the report tables from stored stage outputs, without reading raw reviews."""
    stop_words = preprocessing.stop_words_or_default(spark, options.input)
    dashboard_df = stages.write_report_tables(spark, options.output, stop_words)
    dashboard_df.orderBy(F.desc("total_reviews"), "product_code").show(truncate=30)


def _answer_questions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer questions about one product from the stored search index."""
    index = questions.stored_index(spark, options.input, options.output, with_tone=True)
    stop_words = preprocessing.stop_words_or_default(spark, options.input)
    questions_df = spark.createDataFrame(
        [(i, options.product, question) for i, question in enumerate(options.question)],
        "question_id bigint, product_code string, question string",
    )
    routed_df = questions.route(questions_df, stop_words)
    modes = {row.mode for row in routed_df.select("mode").collect()}
    if "detail" in modes:
        answers_df = questions.detailed_answers(routed_df, index)
        for row in answers_df.orderBy("question_id", "answer_no").collect():
            if row.answer_no == 1:
                print(f"\n{row.question}")
            sentiment_label = f"{SENTIMENT_SYMBOLS[row.sentiment]} {row.sentiment:8}"
            print(
                f"  {row.stars or '     '} {sentiment_label} {row.score:.2f}  {row.excerpt}"
            )
    if "summary" in modes:
        answers_df = questions.build_overview_answers(routed_df, index, stop_words)
        for row in answers_df.orderBy("question_id").collect():
            print(f"\n{options.question[row.question_id]}")
            if row.features:
                print(f"  About {', '.join(row.features).upper()}")
            print(
                f"  {row.feedback} feedback in {row.reviews} reviews: {', '.join(row.key_words)}"
            )
            print(*(f'  "{quote}"' for quote in row.quotes), sep="\n")


def _load_reviews(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a folder of review CSV files and write all reviews ingested so far as a table."""
    data_dir = deliveries.load_csv_folder(spark, options.input, options.output)
    print(f"The reviews table is in {data_dir}")


def _locate_output(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the path of a result's current version, or the paths of a product's published files."""
    result_dir = f"{options.output}/{options.name}"
    if options.product:
        files_df = publishing.current_files(spark, result_dir)
        product_files_df = files_df.filter(F.col("product_code") == options.product)
        paths = product_files_df.select("export_path", "report_path").first()
    else:
        paths = list(filter(None, [storage.find_current_version(spark, result_dir)]))
    if not paths:
        raise storage.InputError(
            f"Nothing of that name has been finished in {result_dir}."
        )
    print(*paths, sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reviewlens", description="Review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, input_help: str | None = "folder of input tables"
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
            subparser.add_argument("--output", required=True, help="folder for results")
        return subparser

    add_command("list", _list_jobs, input_help=None)
    add_command("run", _run_stages).add_argument(
        "--stage", action="append", default=[], choices=stages.STAGES
    )
    job = add_command("job", _run_job)
    job.add_argument("name", choices=JOBS, metavar="NAME", help="a name from 'list'")
    job.add_argument("--show", type=int, default=10, metavar="ROWS")
    job.add_argument("--columns", nargs="+", help="the columns to show; by default all")
    job.add_argument(
        "--order-by", nargs="+", help="how to order them; by default the first column"
    )
    add_command("report", _write_reports, input_help="folder with the stop_words table")
    ask = add_command("ask", _answer_questions)
    ask.add_argument("--product", required=True, help="the product's code")
    ask.add_argument("question", nargs="+")
    add_command("load", _load_reviews, input_help="folder of CSV files")
    locate = add_command("locate", _locate_output, input_help=None)
    locate.add_argument(
        "name", nargs="?", default="published", help="like reports or topics"
    )
    locate.add_argument("--output", required=True, help="folder of results")
    locate.add_argument("--product", help="the code of a published product")
    return parser
