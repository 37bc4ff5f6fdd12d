"""The pipeline of materialized stages from raw reviews to answers and reports.

    preprocessed -> annotated -> sentiment -> topics -> embeddings | summaries | answers | reports

Each stage is a separate job that reads an upstream stage's table and appends its own columns.
Given an ``output_dir``, it runs standalone and fails with a message if that table is missing.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import (
    annotation,
    embeddings,
    preprocessing,
    questions,
    scaling,
    sentiment,
    summaries,
    topics,
)
from reviewlens.sources import storage

log = logging.getLogger(__name__)

STAGES = {
    "preprocessed": preprocessing.preprocess_reviews,
    "annotated": annotation.annotate_reviews,
    "sentiment": sentiment.score_review_sentiment,
    "topics": topics.model_review_topics,
    "embeddings": embeddings.embed_reviews,
    "summaries": summaries.summarize_reviews,
    "answers": questions.answer_questions,
    "reports": summaries.product_summary_report,
}


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every incomplete or stale stage and return row counts for each stage table."""
    output_dir = output_dir or storage.create_scratch_dir(spark)
    for stage in storage.STAGE_ORDER:
        update_stage(spark, data_dir, output_dir, stage)
    # The stages downstream of the topic stage are independent, so they can run concurrently.
    parallel_stages = [stage for stage in STAGES if stage not in storage.STAGE_ORDER]
    with ThreadPoolExecutor(len(parallel_stages)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(update_stage),
                spark,
                data_dir,
                output_dir,
                stage,
            )
            for stage in parallel_stages
        ]
    for future in futures:
        future.result()

    counts, source_stage = [], "reviews"
    for stage, job in STAGES.items():
        if stage != "reports":
            table = spark.read.parquet(
                f"{storage.find_current_stage_version(spark, output_dir, stage)}/table"
            )
            counts.append(
                table.select(
                    F.lit(job.__name__).alias("stage"),
                    F.lit(source_stage).alias("source_stage"),
                    F.count("*").alias("row_count"),
                    F.count_distinct("row_id").alias("review_count"),
                )
            )
        if stage in storage.STAGE_ORDER:
            source_stage = job.__name__
    return reduce(DataFrame.union, counts)


def update_stage(
    spark: SparkSession, data_dir: str, output_dir: str, stage: str
) -> None:
    """Run a stage unless it is complete, built from current inputs and newer than its upstreams."""
    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS.get(stage, ())
    )
    if version := storage.find_current_stage_version(
        spark, output_dir, stage, input_digest
    ):
        log.info("Reusing %s", version)
    else:
        log.info("Running the stage '%s'", stage)
        STAGES[stage](spark, data_dir, output_dir)
        scaling.release_unused(spark)


def report_from_stored_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product report tables from the topic stage and return a dashboard row per product.

    Any missing or stale stages up to and including the topic stage are run first.
    """
    output_dir = output_dir or storage.create_scratch_dir(spark)
    for stage in storage.STAGE_ORDER:
        update_stage(spark, data_dir, output_dir, stage)
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    return write_report_tables(spark, output_dir, stop_words)


def write_report_tables(
    spark: SparkSession, output_dir: str, stop_words: DataFrame
) -> DataFrame:
    """Write seven reports and a ``dashboard`` from a stored stage alone; return the dashboard.

    Reads the topic stage, falling back to the sentiment stage. In that case, topic summaries are
    skipped and the dashboard's topic columns are null. A metric is also null when the product has
    no row in the corresponding report.
    """
    required_cols = [
        "review",
        "tokens",
        "sentences",
        "rating_score",
        "date_parsed",
        "compound",
    ]
    stage, reviews = storage.load_latest_stage(
        spark, output_dir, ["sentiment", "topics"], required_cols
    )
    review_opinions = summaries.with_opinions(reviews, ["tokens"])
    reports = {
        "product_verdicts": summaries.compute_product_verdicts(review_opinions),
        "sentiment_distribution": sentiment.count_classes(reviews),
        "top_pros_cons": summaries.rank_pros_cons(review_opinions),
        "extreme_reviews": sentiment.rank_strongest_reviews(reviews),
        "feature_sentiment": summaries.aggregate_feature_sentiment(review_opinions),
        "monthly_review_trend": sentiment.aggregate_by_month(reviews),
    }
    if "dominant_topic" in reviews.columns:
        reports["topic_summaries"] = summaries.summarize_topics(reviews, stop_words)

    version = storage.new_version_path(f"{output_dir}/report_tables")
    scaling.run_concurrently(
        spark, lambda name: reports[name].write.parquet(f"{version}/{name}"), reports
    )
    saved_reports = {name: spark.read.parquet(f"{version}/{name}") for name in reports}

    is_negative = F.col("sentiment") == "negative"
    is_top_ranked = F.col("rank_no") == 1
    negative_counts = (
        saved_reports["sentiment_distribution"]
        .filter(is_negative)
        .select("product_code", F.col("reviews").alias("negative_reviews"))
    )
    top_opinions = (
        saved_reports["top_pros_cons"]
        .filter(is_top_ranked)
        .groupBy("product_code")
        .agg(
            F.max(F.when(F.col("kind") == "pro", F.col("phrase"))).alias("top_pro"),
            F.max(F.when(F.col("kind") == "con", F.col("phrase"))).alias("top_con"),
        )
    )
    worst_reviews = (
        saved_reports["extreme_reviews"]
        .filter(is_negative & is_top_ranked)
        .select("product_code", F.col("row_id").alias("worst_row_id"))
    )
    worst_features = (
        saved_reports["feature_sentiment"]
        .filter(F.col("con_sentences") > 0)
        .groupBy("product_code")
        .agg(
            F.min(F.struct(-F.col("con_sentences"), "feature"))["feature"].alias(
                "worst_feature"
            )
        )
    )
    latest_months = (
        saved_reports["monthly_review_trend"]
        .groupBy("product_code")
        .agg(F.max("month_start").alias("latest_month"))
    )
    empty_topics = spark.createDataFrame(
        [], "product_code string, topic int, reviews bigint, summary string"
    )
    main_topics = (
        saved_reports.get("topic_summaries", empty_topics)
        .groupBy("product_code")
        .agg(F.min(F.struct(-F.col("reviews"), "topic", "summary")).alias("main"))
    )
    (
        saved_reports["product_verdicts"]
        .join(negative_counts, "product_code", "left")
        .join(top_opinions, "product_code", "left")
        .join(main_topics, "product_code", "left")
        .join(worst_reviews, "product_code", "left")
        .join(worst_features, "product_code", "left")
        .join(latest_months, "product_code", "left")
        .select(
            "product_code",
            "total_reviews",
            "recommendation_score",
            "verdict",
            "negative_reviews",
            "top_pro",
            "top_con",
            F.col("main.topic").alias("main_topic"),
            F.col("main.summary").alias("topic_summary"),
            "worst_row_id",
            "worst_feature",
            "latest_month",
        )
        .write.parquet(f"{version}/dashboard")
    )
    dashboard = spark.read.parquet(f"{version}/dashboard")
    dashboard.agg(
        F.count("*").alias("products"), F.lit(stage).alias("stage_used")
    ).write.json(f"{version}/report")
    return dashboard


def latest_stage_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-product metrics from the furthest completed stage; unavailable ones are null."""
    if output_dir is None:
        output_dir = storage.create_scratch_dir(spark)
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
        sentiment.score_review_sentiment(spark, data_dir, output_dir)
    stage, reviews = storage.load_latest_stage(spark, output_dir, storage.STAGE_ORDER)
    optional_cols = {
        "rating_score": "double",
        "sentiment": "string",
        "dominant_topic": "int",
    }
    missing_cols = {
        name: F.lit(None).cast(optional_cols[name])
        for name in optional_cols.keys() - reviews.columns
    }
    topic_count = F.nullif(F.count_distinct("dominant_topic"), F.lit(0)).cast("int")
    return (
        reviews.withColumns(missing_cols)
        .groupBy("product_code", F.lit(stage).alias("stage_used"))
        .agg(
            F.count("*").alias("total_reviews"),
            F.avg("rating_score").alias("avg_rating"),
            *sentiment.class_percentages(),
            topic_count.alias("topics_found"),
        )
    )
