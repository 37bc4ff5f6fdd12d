"""Streaming jobs over the input directories for pages, reviews and questions.

Each job processes the data added since its last run with the same ``output_dir``, stops, and
returns its table. No job sets a watermark, because late rows must always be counted. State
therefore never expires; use the RocksDB state store for large inputs.

Mutable tables are stored as change logs: each batch appends its changed rows with its
``batch_no``, and the latest row per key is the current one. Retries are idempotent, because a
retried batch appends the same rows again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.functions.calendar import utc_day
from reviewlens.operators import preprocessing, questions, sentiment, summaries
from reviewlens.sources import pages, schemas, storage
from reviewlens.sources.changelog import ChangeLog, get_latest_records
from reviewlens.streaming.replay import append_idempotent

# The minimum number of batches to split a file backlog into, and the maximum files per batch.
MIN_BATCHES, MAX_FILES_PER_BATCH = 3, 1_000

SCORED_SCHEMA = """
    row_id bigint, product_code string, scraped_at timestamp, rating_score double,
    cleaned_text string, compound double, sentiment string, batch_no bigint"""
DAILY_SENTIMENT_SCHEMA = """
    product_code string, scrape_day date, reviews bigint, positive bigint, neutral bigint,
    negative bigint, avg_compound double, compound_ticks double"""
COUNTED_TEXTS_SCHEMA = (
    "product_code string, text_hash binary, row_id bigint, rating_score double"
)
PRODUCT_SCORES_SCHEMA = """
    product_code string, total_reviews bigint, avg_rating double, avg_compound double,
    recommendation_score double, ratings bigint, rating_sum double, compound_ticks double"""
ANSWERS_SCHEMA = """
    question_id bigint, answer_no int, asked_at timestamp, row_id bigint, score double,
    sentiment string, excerpt string, batch_no bigint"""


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and score each raw review as it arrives, and append it to a table exactly once.

    Scoring runs in ``foreachBatch``, so a lexicon of any size can be joined.
    """
    folder = f"{output_dir or storage.create_scratch_dir(spark)}/scored_reviews"
    source_dir, max_files = _prepare_stream_source(
        spark, f"{data_dir}/reviews.parquet", folder
    )
    reviews_df = (
        spark.readStream.schema(schemas.REVIEWS)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )
    lexicon_path = f"{data_dir}/sentiment_lexicon.parquet"
    lexicon_df = spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(lexicon_path)
    # Create the table up front so it is readable before any rows arrive.
    empty_df = spark.createDataFrame([], SCORED_SCHEMA).limit(0)
    empty_df.write.mode("ignore").partitionBy("batch_no").parquet(f"{folder}/table")

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        scored_df = (
            batch_df.filter(text.has_text(F.col("review")))
            .transform(preprocessing.segment)
            .transform(sentiment.score_sentiment, lexicon_df)
            .select(
                "row_id",
                "product_code",
                "scraped_at",
                text.parse_rating(F.col("rating")).alias("rating_score"),
                "cleaned_text",
                "compound",
                "sentiment",
            )
        )
        append_idempotent(scored_df, f"{folder}/table", batch_no, ["row_id"])

    (
        reviews_df.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{folder}/table").drop("batch_no")


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate review counts and sentiment by product and UTC scrape date.

    Each batch adds its sums to the totals as of the previous batch, so a retry never double-counts.
    When the history is large, a batch reads only the buckets for its own dates.
    """
    storage.ensure_checkpoint_dir(spark)
    folder = f"{output_dir or storage.create_scratch_dir(spark)}/daily_sentiment"
    source_dir, max_files = _prepare_stream_source(
        spark, f"{data_dir}/reviews.parquet", folder
    )
    reviews_df = (
        spark.readStream.schema(schemas.REVIEWS)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )
    lexicon_path = f"{data_dir}/sentiment_lexicon.parquet"
    lexicon_df = spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(lexicon_path)
    key_cols = ["product_code", "scrape_day"]
    epoch_day = F.unix_date("scrape_day")
    daily_log = ChangeLog(
        spark, f"{folder}/table", DAILY_SENTIMENT_SCHEMA, key_cols, epoch_day
    )

    agg_exprs = {
        "reviews": F.count("*"),
        "positive": F.count_if(F.col("sentiment") == "positive"),
        "neutral": F.count_if(F.col("sentiment") == "neutral"),
        "negative": F.count_if(F.col("sentiment") == "negative"),
        "compound_ticks": F.sum(F.rint(F.col("compound") * sentiment.SCORE_SCALE)),
    }
    avg_compound = F.col("compound_ticks") / (F.col("reviews") * sentiment.SCORE_SCALE)

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_totals_df = (
            batch_df.filter(text.has_text(F.col("review")))
            .transform(preprocessing.segment)
            .transform(sentiment.score_sentiment, lexicon_df)
            .groupBy("product_code", utc_day("scraped_at").alias("scrape_day"))
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .checkpoint()
        )
        updated_df = (
            daily_log.read(before=batch_no, only=batch_totals_df)
            .drop("avg_compound")
            .unionByName(batch_totals_df)
            .groupBy(*key_cols)
            .agg(*(F.sum(name).alias(name) for name in agg_exprs))
            .withColumn("avg_compound", avg_compound)
        )
        daily_log.write(updated_df, batch_no)

    (
        reviews_df.writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return daily_log.read().drop("compound_ticks")


def stream_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reviews across crawls, tracking earliest text, page count and first/last seen."""
    folder = f"{output_dir or storage.create_scratch_dir(spark)}/seen_reviews"
    source_dir, max_files = _prepare_stream_source(
        spark, f"{data_dir}/review_pages.parquet", folder
    )
    pages_df = (
        spark.readStream.schema(schemas.REVIEW_PAGES)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )

    def build_dedup_key(record: Column) -> Column:
        return F.array(
            record["review_id"],
            F.substring(record["review"], 1, pages.DEDUP_PREFIX_LENGTH),
        )

    # Keep only a review's first occurrence on each page, so its row count equals its page count.
    unique_records = F.transform(
        F.array_distinct("identities"),
        lambda key: F.element_at(
            "records", F.array_position("identities", key).cast("int")
        ),
    )
    key_cols = ["product_code", "review_id", "text_start"]
    seen_df = (
        pages_df.select(
            "page_id",
            "product_code",
            "fetched_at",
            pages.records(F.col("html")).alias("records"),
        )
        .dropDuplicates(["page_id"])
        .withColumn("identities", F.transform("records", build_dedup_key))
        .select("page_id", "product_code", "fetched_at", F.inline(unique_records))
        .filter(F.col("review") != "")
        .withColumn("text_start", F.substring("review", 1, pages.DEDUP_PREFIX_LENGTH))
        .groupBy(*key_cols)
        .agg(
            F.min(F.struct("fetched_at", "page_id", "review", "rating")).alias("first"),
            F.count("*").alias("page_count"),
            F.max("fetched_at").alias("last_seen"),
        )
        .select(
            *key_cols,
            "first.review",
            "first.rating",
            "page_count",
            F.col("first.fetched_at").alias("first_seen"),
            "last_seen",
        )
    )

    def append_changes(changes_df: DataFrame, batch_no: int) -> None:
        versioned_df = changes_df.withColumn("batch_no", F.lit(batch_no))
        versioned_df.write.mode("append").parquet(f"{folder}/table")

    if not storage.list_paths(spark, f"{folder}/table"):
        append_changes(spark.createDataFrame([], seen_df.schema).limit(0), -1)
    (
        seen_df.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return get_latest_records(spark.read.parquet(f"{folder}/table"), key_cols)


def stream_product_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each product's recommendation score from its distinct review texts.

    A late duplicate with a lower ``row_id`` replaces the rating for its text. This requires
    retractions, which streaming aggregations do not support, so the counted texts and the totals
    are stored as change logs. Each batch reads the affected buckets as of the previous batch and
    applies its deltas, which makes retries idempotent.
    """
    storage.ensure_checkpoint_dir(spark)
    folder = f"{output_dir or storage.create_scratch_dir(spark)}/product_scores"
    source_dir, max_files = _prepare_stream_source(
        spark, f"{data_dir}/reviews.parquet", folder
    )
    reviews_df = (
        spark.readStream.schema(schemas.REVIEWS)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )
    lexicon_path = f"{data_dir}/sentiment_lexicon.parquet"
    lexicon_df = spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(lexicon_path)
    key_cols = ["product_code", "text_hash"]
    product_hash = F.xxhash64("product_code")
    texts_log = ChangeLog(
        spark, f"{folder}/texts", COUNTED_TEXTS_SCHEMA, key_cols, product_hash
    )
    totals_log = ChangeLog(
        spark, f"{folder}/table", PRODUCT_SCORES_SCHEMA, ["product_code"]
    )

    sum_cols = ["total_reviews", "ratings", "rating_sum", "compound_ticks"]
    is_new = F.col("old_id").isNull()
    rating = F.col("rating_score")
    old_rating = F.col("old_rating")
    rating_delta = F.coalesce(rating, F.lit(0)) - F.coalesce(old_rating, F.lit(0))
    scaled_compound = F.rint(F.col("compound") * sentiment.SCORE_SCALE)

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        incoming_df = (
            preprocessing.prepare_reviews(
                preprocessing.deduplicate_reviews(batch_df), data_dir
            )
            .transform(sentiment.score_sentiment, lexicon_df)
            .withColumn("text_hash", F.unhex(F.sha2("original_text", 256)))
            .select(*key_cols, "row_id", "rating_score", "compound")
            .checkpoint()
        )
        existing_df = texts_log.read(before=batch_no, only=incoming_df)
        changes_df = (
            incoming_df.join(
                existing_df.toDF(*key_cols, "old_id", "old_rating"), key_cols, "left"
            )
            .filter(is_new | (F.col("row_id") < F.col("old_id")))
            .checkpoint()
        )
        deltas_df = changes_df.groupBy("product_code").agg(
            F.count_if(is_new).alias("total_reviews"),
            (F.count(rating) - F.count(old_rating)).alias("ratings"),
            F.sum(rating_delta).alias("rating_sum"),
            F.sum(F.when(is_new, scaled_compound)).alias("compound_ticks"),
        )
        avg_rating = F.try_divide("rating_sum", "ratings")
        avg_compound = F.col("compound_ticks") / (
            F.col("total_reviews") * sentiment.SCORE_SCALE
        )
        updated_df = (
            totals_log.read(before=batch_no, only=changes_df)
            .select("product_code", *sum_cols)
            .unionByName(deltas_df)
            .groupBy("product_code")
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
            .withColumns(
                {
                    "avg_rating": avg_rating,
                    "avg_compound": avg_compound,
                    "recommendation_score": summaries.recommendation_score(
                        avg_rating, avg_compound
                    ),
                }
            )
        )
        totals_log.write(updated_df, batch_no)
        texts_log.write(
            changes_df.select(*key_cols, "row_id", "rating_score"), batch_no
        )

    (
        reviews_df.writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return totals_log.read().drop("ratings", "rating_sum", "compound_ticks")


def stream_answer_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each question exactly once from the stored index, even if duplicated or late."""
    output_dir = output_dir or storage.create_scratch_dir(spark)
    folder = f"{output_dir}/streamed_answers"
    index = questions.stored_index(spark, data_dir, output_dir, with_tone=True)
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    source_dir, max_files = _prepare_stream_source(
        spark, f"{data_dir}/questions.parquet", folder
    )
    questions_df = (
        spark.readStream.schema(schemas.QUESTIONS)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )
    empty_df = spark.createDataFrame([], ANSWERS_SCHEMA).limit(0)
    empty_df.write.mode("ignore").partitionBy("batch_no").parquet(f"{folder}/table")

    def answer_batch(batch_df: DataFrame, batch_no: int) -> None:
        answers_df = questions.detailed_answers(
            questions.route(batch_df, stop_words), index
        ).select(
            "question_id",
            "answer_no",
            "asked_at",
            "row_id",
            "score",
            "sentiment",
            "excerpt",
        )
        append_idempotent(
            answers_df, f"{folder}/table", batch_no, ["question_id", "answer_no"]
        )

    (
        questions_df.dropDuplicates(["question_id"])
        .writeStream.foreachBatch(answer_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(ANSWERS_SCHEMA).parquet(f"{folder}/table").drop("batch_no")


def _prepare_stream_source(
    spark: SparkSession, table: str, folder: str
) -> tuple[str, int]:
    """Return the source directory and ``maxFilesPerTrigger`` value for streaming a table.

    A directory is streamed in place, even if empty. A single file cannot be streamed directly, so
    each run copies its new rows to a staging directory under ``folder``.
    """
    paths = storage.list_paths(spark, table)
    if not paths:
        raise storage.InputError(f"There is no table {table} to stream from.")
    if not all(paths.values()):
        source_df = spark.read.parquet(table)
        staging_dir = f"{folder}/inbox"
        staging_exists = bool(storage.list_paths(spark, staging_dir))
        if staging_exists:
            staged_df = spark.read.schema(source_df.schema).parquet(staging_dir)
            if not staged_df.exceptAll(source_df).isEmpty():
                raise storage.InputError(
                    f"{table} has lost or changed rows that the stream in {folder} has already"
                    " counted. Start again with a new output folder."
                )
            source_df = source_df.exceptAll(staged_df)
        row_count = source_df.count()
        if row_count or not staging_exists:
            # Write one file per core for each batch, unless that would produce tiny files.
            files_per_batch = min(
                spark.sparkContext.defaultParallelism, row_count // 5_000 + 1
            )
            source_df.repartition(MIN_BATCHES * files_per_batch).write.mode(
                "append"
            ).parquet(staging_dir)
        table = staging_dir
    num_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table)
        .count()
    )
    return table, min(max(num_files // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
