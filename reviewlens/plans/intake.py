"""Ingestion of crawled and delivered reviews into the analysis pipeline.

They can be merged with the loaded reviews into one raw table for a full pipeline rerun.
Between full runs, deliveries can be scored incrementally with the models saved by the stages.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.functions import text
from reviewlens.operators import classifiers, preprocessing, scaling, sentiment, topics
from reviewlens.operators.training import SoftmaxClassifier
from reviewlens.sources import deliveries, pages, schemas, storage

log = logging.getLogger(__name__)

# Review sources in priority order. Deduplication keeps the row from the source listed first.
SOURCES = ("reviews", "pages", "exports")

SCORED_SCHEMA = """
    file_id bigint, record_no int, product_code string, cleaned_text string, sentiment_label int,
    predicted string, confidence double, scores array<double>, dominant_topic int,
    topic_score double"""


def consolidate_review_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union loaded, crawled and delivered reviews into one raw table without blanks or duplicates.

    Duplicates have exactly the same product and text. The first by source, id and record number is
    kept, with the number of ``copies`` and the ``sources`` it appeared in; ``row_id`` increases in
    the same order. The table is written as ``reviews.parquet``, so its version directory can be
    used as input to the preprocessing stage. The report reconciles row counts for each source.
    """
    loaded = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    raw_pages = spark.read.schema(schemas.REVIEW_PAGES).parquet(
        f"{data_dir}/review_pages.parquet"
    )
    output_dir = output_dir or storage.create_scratch_dir(spark)
    _, crawled = pages.process_crawl_pages(raw_pages)
    delivered = deliveries.load_review_exports(spark, data_dir, output_dir)

    fields = ["product_code", *deliveries.EXPORT_COLUMNS.values()]
    records = (
        loaded.select(F.lit(0), "row_id", F.lit(0), *fields)
        .union(
            crawled.filter(F.col("review") != "").select(
                F.lit(1), "page_id", "record_no", *fields
            )
        )
        .union(delivered.select(F.lit(2), "file_id", "record_no", *fields))
        .toDF("source_no", "source_id", "record_no", *fields)
    )
    order_cols = ["source_no", "source_id", "record_no"]
    has_text = text.has_text(F.col("review"))
    # Partial aggregation collapses heavily duplicated texts before the shuffle.
    deduplicated = (
        records.filter(has_text)
        .groupBy("product_code", "review")
        .agg(
            F.min(F.struct(*records.drop("product_code", "review").columns)).alias(
                "first"
            ),
            F.count("*").alias("copies"),
            F.array(
                *(
                    F.bool_or(F.col("source_no") == index)
                    for index in range(len(SOURCES))
                )
            ).alias("found_in"),
        )
        .select("first.*", "product_code", "review", "copies", "found_in")
    )
    source_names = F.lit(list(SOURCES))
    source = source_names[F.col("source_no")].alias("source")
    consolidated = scaling.add_global_row_number(
        deduplicated, order_cols, "row_id"
    ).select(
        source,
        "source_id",
        "record_no",
        "row_id",
        *fields,
        "copies",
        F.filter(source_names, lambda _, index: F.col("found_in")[index]).alias(
            "sources"
        ),
    )

    version = storage.new_version_path(f"{output_dir}/consolidated")
    consolidated.write.parquet(f"{version}/reviews.parquet")
    saved_reviews = spark.read.parquet(f"{version}/reviews.parquet")
    retained_counts = saved_reviews.groupBy("source").agg(
        F.count("*").alias("kept_rows")
    )
    (
        records.groupBy(source)
        .agg(F.count("*").alias("read_rows"), F.count_if(~has_text).alias("blank_rows"))
        .join(retained_counts, "source", "left")
        .fillna(0, "kept_rows")
        .withColumn(
            "repeated_rows",
            F.col("read_rows") - F.col("blank_rows") - F.col("kept_rows"),
        )
        .write.json(f"{version}/report")
    )
    return saved_reviews


def score_delivered_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the sentiment and topic of each delivered review using the saved models.

    Models are trained on the ``reviews`` table alone, and only if none are saved for it. If it has
    too few ratings to train a classifier, the prediction columns are null. Blank records are
    dropped and duplicates are kept. Each run scores only new files and returns all records scored
    so far. New models start a new table, so no table mixes scores from different models.
    """
    output_dir = output_dir or storage.create_scratch_dir(spark)
    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS["preprocessed"]
    )
    if storage.load_reusable_stage(spark, data_dir, output_dir, "preprocessed") is None:
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
    if not storage.find_current_stage_version(spark, output_dir, "topics"):
        topics.model_review_topics(spark, data_dir, output_dir)
    if not storage.find_current_version(
        spark, f"{output_dir}/sentiment_classifier", input_digest
    ):
        classifiers.train_sentiment_classifier(spark, data_dir, output_dir)
    topic_version = storage.find_current_stage_version(spark, output_dir, "topics")
    topic_model = spark.read.parquet(f"{topic_version}/model").toArrow().sort_by("term")
    classifier_version = storage.find_current_version(
        spark, f"{output_dir}/sentiment_classifier", input_digest
    )

    scored_dir = f"{output_dir}/scored_deliveries/{input_digest}"
    runs = storage.list_completed_versions(spark, scored_dir)
    records = deliveries.load_review_exports(spark, data_dir, output_dir)
    if runs:
        scored_files = spark.read.parquet(*(f"{run}/files" for run in runs))
        records = records.join(scored_files, "file_id", "left_anti")
    records = records.filter(text.has_text(F.col("review"))).withColumn(
        "row_id", F.struct("file_id", "record_no")
    )
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    scored = (
        preprocessing.prepare_reviews(scaling.spread(records, "row_id"), data_dir)
        .transform(preprocessing.lemmatize, data_dir)
        .transform(topics.with_terms, "lemmatized_text", stop_words)
        .transform(topics.assign_topics, topic_model)
        .withColumn("sentiment_label", sentiment.rating_label(F.col("rating_score")))
    )
    if classifier_version:
        classifier = SoftmaxClassifier.load(spark, f"{classifier_version}/model")
        scored = classifiers.classify(scored, classifier)
    else:
        log.warning(
            "There is no sentiment classifier; deliveries get only their topics."
        )
        scored = scored.withColumns(
            {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
                "scores": F.lit(None).cast("array<double>"),
            }
        )

    # Write the report last as the commit marker: if a run fails earlier, its files are rescored.
    version = storage.new_version_path(scored_dir)
    scored.select(StructType.fromDDL(SCORED_SCHEMA).names).write.parquet(
        f"{version}/table"
    )
    newly_scored = spark.read.schema(SCORED_SCHEMA).parquet(f"{version}/table")
    newly_scored.select("file_id").distinct().write.parquet(f"{version}/files")
    newly_scored.agg(F.count("*").alias("scored_records")).write.json(
        f"{version}/report"
    )
    return spark.read.schema(SCORED_SCHEMA).parquet(
        *(f"{run}/table" for run in [*runs, version])
    )
