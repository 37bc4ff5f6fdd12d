"""Preprocess raw reviews into the text used by all analyses, and compute statistics on it.

Cleaning, tokenization and lemmatization use array column expressions rather than exploding rows.
Preparing the reviews takes one shuffle, for deduplication, with map-side aggregation collapsing
duplicates before the shuffle.
"""

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.functions.calendar import format_long_date
from reviewlens.operators import scaling
from reviewlens.sources import schemas, storage

log = logging.getLogger(__name__)

HINDI = "hi"

# Regular English noun suffixes, as (plural, singular).
PLURAL_SUFFIX_RULES = (
    ("men", "man"),
    ("ies", "y"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("ses", "s"),
    ("xes", "x"),
    ("zes", "z"),
    ("ves", "f"),
    ("s", ""),
)

PREPARED_COLUMNS = """
    row_id product_code reviewer colour title rating_score date_parsed language original_text
    review cleaned_text tokens token_count sentences sentence_count tokens_no_stopwords
    lemmatized_tokens lemmatized_text
""".split()

REPORT_SCHEMA = """
    raw_rows bigint, missing_rows bigint, duplicate_rows bigint, kept_rows bigint,
    valid_ratings bigint, avg_rating double, valid_dates bigint, first_date date, last_date date,
    date_range string"""


# Preprocessing stage


def preprocess_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, deduplicate, translate, clean and lemmatize reviews, then write the stage output."""
    path = f"{data_dir}/reviews.parquet"
    if not storage.list_paths(spark, path):
        raise storage.InputError(
            f"The input table 'reviews' is missing: expected {path}."
        )
    missing_cols = {"row_id", "product_code", "review"} - set(
        spark.read.parquet(path).columns
    )
    if missing_cols:
        raise storage.InputError(
            f"{path} lacks the column(s) {', '.join(sorted(missing_cols))}."
        )

    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS["preprocessed"]
    )
    stage_dir = f"{output_dir or storage.create_scratch_dir(spark)}/preprocessed"
    version_path = storage.new_version_path(stage_dir, input_digest)
    raw = scaling.spread(spark.read.schema(schemas.REVIEWS).parquet(path), "row_id")
    quality = Observation()
    prepared = lemmatize(
        prepare_reviews(_deduplicate_with_metrics(raw, quality), data_dir), data_dir
    )
    storage.write_stage(prepared.select(*PREPARED_COLUMNS), version_path)
    storage.write_report(spark, version_path, quality.get)
    return spark.read.parquet(f"{version_path}/table")


def _deduplicate_with_metrics(reviews: DataFrame, quality: Observation) -> DataFrame:
    """Deduplicate like ``deduplicate_reviews``, recording metrics for all raw rows in ``quality``.

    Metrics are aggregated per product and text, then observed after the shuffle. If they were
    observed before it, a task retried after executor loss would double-count its rows.
    """
    rating = F.col("rating_score")
    date = F.col("date_parsed")
    copies = F.col("copies")
    has_text = text.has_text(F.col("review"))
    min_date = F.min("first_date")
    max_date = F.max("last_date")
    return (
        reviews.withColumn("rating_score", text.parse_rating(F.col("rating")))
        .withColumn("date_parsed", text.parse_date(F.col("review_date")))
        .groupBy("product_code", "review")
        .agg(
            *_first_row_aggregates(reviews),
            F.count(rating).alias("ratings"),
            F.sum(rating).alias("stars"),
            F.count(date).alias("dates"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
        .observe(
            quality,
            *(
                F.coalesce(F.sum(count), F.lit(0)).alias(name)
                for name, count in {
                    "raw_rows": copies,
                    "valid_ratings": "ratings",
                    "valid_dates": "dates",
                    "missing_rows": F.when(~has_text, copies),
                    "duplicate_rows": F.when(has_text, copies - 1),
                    "kept_rows": has_text.cast("int"),
                }.items()
            ),
            F.try_divide(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
            min_date.cast("string").alias("first_date"),
            max_date.cast("string").alias("last_date"),
            F.concat(
                format_long_date(min_date), F.lit(" to "), format_long_date(max_date)
            ).alias("date_range"),
        )
        .filter(has_text)
        .select(*reviews.columns, "copies")
    )


def preprocess_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the data quality metrics recorded while writing the preprocessing stage."""
    output_dir = output_dir or storage.create_scratch_dir(spark)
    if storage.load_reusable_stage(spark, data_dir, output_dir, "preprocessed") is None:
        preprocess_reviews(spark, data_dir, output_dir)
    version_path = storage.find_current_stage_version(spark, output_dir, "preprocessed")
    return spark.read.schema(REPORT_SCHEMA).json(f"{version_path}/report")


def prepared_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated, parsed, translated and tokenized reviews.

    This is the entry point for reporting jobs. It reuses the stage in ``output_dir`` if it is up
    to date; otherwise Spark computes only the required columns, and nothing is persisted.
    """
    stored_stage = storage.load_reusable_stage(
        spark, data_dir, output_dir, "preprocessed"
    )
    if stored_stage is not None:
        return stored_stage
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    return prepare_reviews(
        deduplicate_reviews(scaling.spread(reviews, "row_id")), data_dir
    )


def lemmatized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared reviews with lemma columns added, without persisting them."""
    return lemmatize(prepared_reviews(spark, data_dir), data_dir)


def prepare_reviews(reviews: DataFrame, data_dir: str) -> DataFrame:
    """Parse, translate and segment raw reviews using the lookup tables in ``data_dir``."""
    return (
        reviews.withColumn("rating_score", text.parse_rating(F.col("rating")))
        .withColumn("date_parsed", text.parse_date(F.col("review_date")))
        .transform(readable_text, data_dir)
    )


def readable_text(reviews: DataFrame, data_dir: str) -> DataFrame:
    """Detect each review's language, then translate and segment its text.

    These are the steps of ``prepare_reviews`` that require only ``row_id`` and ``review``.
    """
    spark = reviews.sparkSession
    path = f"{data_dir}/translations.parquet"
    if storage.list_paths(spark, path):
        translations = spark.read.schema(schemas.TRANSLATIONS).parquet(path)
    else:
        log.warning("There is no table %s; Hindi reviews stay untranslated.", path)
        translations = spark.createDataFrame([], schemas.TRANSLATIONS)
    return (
        reviews.transform(detect_language, stop_words_or_default(spark, data_dir))
        .transform(translate, translations)
        .transform(segment)
    )


def stop_words_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop word table, falling back to Spark's English list if it is missing."""
    path = f"{data_dir}/stop_words.parquet"
    if storage.list_paths(spark, path):
        return spark.read.schema(schemas.STOP_WORDS).parquet(path)
    log.warning("There is no table %s; going on with Spark's English list.", path)
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(word, "en") for word in words], schemas.STOP_WORDS)


# Deduplication and parsing


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews, drop rows without text, and keep the first row per product and text."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    return deduplicate_reviews(
        reviews.select("row_id", "product_code", "reviewer", "rating", "review")
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_id`` per product and exact text, and count its ``copies``.

    Using an aggregate instead of a window collapses heavily duplicated texts before the shuffle
    and lets Spark prune unused columns at the scan.
    """
    return (
        reviews.filter(text.has_text(F.col("review")))
        .groupBy("product_code", "review")
        .agg(*_first_row_aggregates(reviews))
        .select(*reviews.columns, "copies")
    )


def _first_row_aggregates(reviews: DataFrame) -> list[Column]:
    value_cols = [
        name
        for name in reviews.columns
        if name not in ("row_id", "product_code", "review")
    ]
    return [
        F.min("row_id").alias("row_id"),
        *(F.min_by(name, "row_id").alias(name) for name in value_cols),
        F.count("*").alias("copies"),
    ]


def parse_ratings_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's star rating and review date into typed columns."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    return scaling.spread(reviews, "row_id").select(
        "row_id",
        text.parse_rating(F.col("rating")).alias("rating_score"),
        text.parse_date(F.col("review_date")).alias("date_parsed"),
    )


# Language detection and translation


def detect_review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each review's language from its stop words."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    return (
        scaling.spread(reviews, "row_id")
        .transform(detect_language, stop_words_or_default(spark, data_dir))
        .select("row_id", "language", "hits")
    )


def detect_language(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add the ``language`` with the most stop word matches in ``review``, and its ``hits`` count.

    English is preferred on ties and when nothing matches. Texts too short to classify are 'unknown'.
    """

    def select_top_language(matches: Column) -> Column:
        candidates = F.transform(
            F.array_union(matches, F.array(F.lit("en"))),
            lambda language: F.struct(
                F.size(F.array_remove(matches, language)).alias("against"),
                (language != "en").alias("foreign"),
                language.alias("language"),
                (F.size(matches) - F.size(F.array_remove(matches, language))).alias(
                    "hits"
                ),
            ),
        )
        return F.array_min(candidates)

    review = F.coalesce("review", F.lit(""))
    is_detectable = text.is_language_detectable(F.col("review"))
    return (
        reviews.withColumn(
            "words", F.regexp_extract_all(F.lower(review), F.lit(r"[\pL\pM]+"), 0)
        )
        .transform(
            scaling.look_up_words,
            "words",
            stop_words.groupBy("word").agg(F.collect_set("lang")),
            "languages",
        )
        .withColumn(
            "best",
            text.evaluate_once(
                F.flatten(F.array_compact("languages")), select_top_language
            ),
        )
        .select(
            *reviews.columns,
            F.when(is_detectable, F.col("best.language"))
            .otherwise("unknown")
            .alias("language"),
            F.when(is_detectable, F.col("best.hits")).otherwise(0).alias("hits"),
        )
    )


def translate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace Hindi reviews with their stored translations, preserving the original text."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    translations = spark.read.schema(schemas.TRANSLATIONS).parquet(
        f"{data_dir}/translations.parquet"
    )
    return (
        scaling.spread(reviews.select("row_id", "review"), "row_id")
        .transform(detect_language, stop_words_or_default(spark, data_dir))
        .transform(translate, translations)
        .select("row_id", "language", "original_text", "review", "translated")
    )


def translate(reviews: DataFrame, translations: DataFrame) -> DataFrame:
    """Replace a Hindi ``review`` with its latest successful translation, if one is stored.

    Adds ``original_text`` and the ``translated`` flag.
    """
    successful_translations = translations.filter(
        (F.col("source_lang") == HINDI) & F.col("translated_text").isNotNull()
    )
    recency_sort_key = F.struct(-F.unix_micros("translated_at"), "translated_text")
    latest_translations = successful_translations.groupBy(
        F.col("source_text").alias("original_text")
    ).agg(F.min(recency_sort_key)["translated_text"].alias("translation"))
    originals = reviews.withColumnRenamed("review", "original_text")
    is_hindi = F.col("language") == HINDI
    if scaling.fits_broadcast(successful_translations):
        joined = originals.join(
            F.broadcast(latest_translations), "original_text", "left"
        )
    else:
        # The translation log is too large to broadcast, so join only the small Hindi subset
        # to limit the shuffle.
        storage.ensure_checkpoint_dir(reviews.sparkSession)
        originals = originals.checkpoint()
        joined = scaling.skew_safe_join(
            originals.filter(is_hindi),
            latest_translations.checkpoint(),
            ["original_text"],
            "left",
        ).unionByName(originals.filter(~is_hindi), allowMissingColumns=True)
    # Operand order matters: short-circuiting skips language detection for unmatched rows
    # when the job does not output the language.
    is_translated = F.col("translation").isNotNull() & is_hindi
    return joined.select(
        *originals.columns,
        F.when(is_translated, F.col("translation"))
        .otherwise(F.col("original_text"))
        .alias("review"),
        is_translated.alias("translated"),
    )


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untranslated Hindi texts, deduplicated to avoid paying for a translation twice."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    translations = spark.read.schema(schemas.TRANSLATIONS).parquet(
        f"{data_dir}/translations.parquet"
    )
    hindi_texts = (
        scaling.spread(reviews, "row_id")
        .transform(detect_language, stop_words_or_default(spark, data_dir))
        .filter(F.col("language") == HINDI)
        .groupBy(F.col("review").alias("source_text"))
        .agg(F.count("*").alias("review_rows"), F.min("row_id").alias("first_row_id"))
    )
    failed_at = F.when(F.col("translated_text").isNull(), F.col("translated_at"))
    attempt_counts = (
        translations.filter(F.col("source_lang") == HINDI)
        .groupBy("source_text")
        .agg(
            F.count("translated_text").alias("successes"),
            F.count_distinct(failed_at).alias("failed_attempts"),
        )
    )
    return (
        hindi_texts.join(attempt_counts, "source_text", "left")
        .fillna(0, ["successes", "failed_attempts"])
        .filter(F.col("successes") == 0)
        .drop("successes")
    )


# Cleaning, sentence splitting, tokenization and lemmatization


def segment(reviews: DataFrame) -> DataFrame:
    """Add ``cleaned_text`` and its ``tokens`` and ``sentences``, with their counts."""
    cleaned = F.col("cleaned_text")
    return (
        reviews.withColumn("cleaned_text", text.clean_text(F.col("review")))
        .withColumns(
            {
                "tokens": text.tokenize(cleaned),
                "sentences": text.split_into_sentences(cleaned),
            }
        )
        .withColumns(
            {"token_count": F.size("tokens"), "sentence_count": F.size("sentences")}
        )
    )


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and strip markup, links, emoji and special characters."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    cleaned = text.clean_text(F.col("review"))
    return scaling.spread(reviews, "row_id").select(
        "row_id", cleaned.alias("cleaned_text")
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned review into one row per sentence."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    sentences = F.posexplode(
        text.split_into_sentences(text.clean_text(F.col("review")))
    )
    return scaling.spread(reviews, "row_id").select(
        "row_id", sentences.alias("sentence_no", "sentence")
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each cleaned review into an array of words and punctuation marks."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    return segment(scaling.spread(reviews, "row_id")).select(
        "row_id", "tokens", "token_count"
    )


def lemmatize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens with stop words removed and plural nouns singularized."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    return (
        segment(scaling.spread(reviews, "row_id"))
        .transform(lemmatize, data_dir)
        .select("row_id", "tokens_no_stopwords", "lemmatized_tokens", "lemmatized_text")
    )


def lemmatize(reviews: DataFrame, data_dir: str) -> DataFrame:
    """Add ``tokens_no_stopwords`` and the ``lemmatized_*`` columns, which singularize plurals.

    Plural forms are precomputed by applying the suffix rules in reverse to the known nouns, so
    each review token needs only one lookup. An irregular base form takes precedence, followed by
    the shortest matching noun.
    """
    spark = reviews.sparkSession
    path = f"{data_dir}/word_forms.parquet"
    if storage.list_paths(spark, path):
        word_forms = spark.read.schema(schemas.WORD_FORMS).parquet(path)
    else:
        log.warning("There is no table %s; plurals stay as they are.", path)
        word_forms = spark.createDataFrame([], schemas.WORD_FORMS)

    word = F.col("word")
    plurals = [
        F.when(
            word.endswith(singular), F.regexp_replace(word, rf"{singular}\z", plural)
        )
        for plural, singular in PLURAL_SUFFIX_RULES
    ]
    regular_forms = word_forms.filter(F.col("pos_tag") == "NN").select(
        F.explode(F.array_compact(F.array(word, *plurals))).alias("form"),
        F.length(word).alias("priority"),
        word.alias("lemma"),
    )
    irregular_forms = word_forms.dropna(subset="base_form").select(
        word, F.lit(-1), "base_form"
    )
    lemma_lookup = (
        regular_forms.union(irregular_forms)
        .groupBy("form")
        .agg(F.min(F.struct("priority", "lemma"))["lemma"].alias("lemma"))
        .filter(F.col("lemma") != F.col("form"))
    )
    tokens_col = "tokens_no_stopwords"
    return (
        reviews.withColumn(tokens_col, F.col("tokens"))
        .transform(
            blank_out_stop_words, tokens_col, stop_words_or_default(spark, data_dir)
        )
        .withColumn(tokens_col, F.array_compact(tokens_col))
        .transform(
            scaling.look_up_words,
            tokens_col,
            lemma_lookup,
            into="lemmatized_tokens",
            each=lambda token, lemma: F.coalesce(lemma, token),
        )
        .withColumn("lemmatized_text", F.array_join("lemmatized_tokens", " "))
    )


def blank_out_stop_words(
    texts: DataFrame,
    words: str,
    stop_words: DataFrame,
    row_key: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Replace English stop words with null in the array column ``words``."""
    english_stop_words = stop_words.filter(F.col("lang") == "en").select(
        "word", F.lit(True)
    )
    return scaling.look_up_words(
        texts,
        words,
        english_stop_words,
        words,
        row_key,
        lambda word, match: F.when(match.isNull(), word),
    )


# Review statistics


def preprocess_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality per product: dropped rows, valid ratings and dates, and text lengths."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    input_metrics = _input_quality_metrics(reviews, ["product_code"])
    output_metrics = (
        lemmatized_reviews(spark, data_dir)
        .groupBy("product_code")
        .agg(
            F.count("*").alias("kept_rows"),
            F.avg("token_count").alias("avg_tokens"),
            F.avg(F.size("tokens_no_stopwords")).alias("avg_content_tokens"),
            F.avg("sentence_count").alias("avg_sentences"),
            F.avg(F.length("lemmatized_text")).alias("avg_length"),
        )
    )
    duplicate_rows = F.col("raw_rows") - F.col("missing_rows") - F.col("kept_rows")
    avg_removed_tokens = F.col("avg_tokens") - F.col("avg_content_tokens")
    return (
        input_metrics.join(output_metrics, "product_code", "left")
        .fillna(0, "kept_rows")
        .select(
            *input_metrics.columns,
            duplicate_rows.alias("duplicate_rows"),
            *output_metrics.columns[1:],
            F.try_divide(100 * avg_removed_tokens, "avg_tokens").alias("reduction_pct"),
        )
    )


def _input_quality_metrics(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize valid ratings, valid dates and missing text in the raw rows, grouped by ``keys``."""
    return (
        scaling.spread(reviews, "row_id")
        .withColumn("rating_score", text.parse_rating(F.col("rating")))
        .withColumn("date_parsed", text.parse_date(F.col("review_date")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("rating_score").alias("valid_ratings"),
            F.avg("rating_score").alias("avg_rating"),
            F.count("date_parsed").alias("valid_dates"),
            F.min("date_parsed").alias("first_date"),
            F.max("date_parsed").alias("last_date"),
            F.count_if(~text.has_text(F.col("review"))).alias("missing_rows"),
        )
    )


def rating_and_language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of star ratings and languages for each product."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    facet_total = F.sum("reviews").over(Window.partitionBy("product_code", "facet"))
    return (
        deduplicate_reviews(scaling.spread(reviews, "row_id"))
        .transform(detect_language, stop_words_or_default(spark, data_dir))
        .groupBy(
            "product_code",
            "language",
            text.parse_rating(F.col("rating")).alias("rating_score"),
        )
        .count()
        .withColumn("rating", format_decimal(F.col("rating_score")))
        .unpivot(
            ["product_code", "count"], ["rating", "language"], "facet", "facet_value"
        )
        .filter(F.col("facet_value").isNotNull())
        .groupBy("product_code", "facet", "facet_value")
        .agg(F.sum("count").alias("reviews"))
        .withColumn("pct", 100 * F.col("reviews") / facet_total)
    )


def format_decimal(number: Column) -> Column:
    """Format as the shortest string with at least one decimal and no exponent ('4.0', '4.25')."""
    return F.call_function("format_number", number, F.lit("0.0" + "#" * 324))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank lemmas across all reviews, breaking ties by first occurrence."""
    counts = count_words(lemmatized_reviews(spark, data_dir), "lemmatized_tokens")
    ranked = scaling.add_global_row_number(
        counts, [F.desc("occurrences"), "first_use"], "rank_no"
    )
    return ranked.drop("first_use")


def count_words(reviews: DataFrame, words: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``occurrences``, ``reviews`` and ``first_use`` for each ``word`` in an array column.

    Each review's distinct words are appended to its word array. Counting the two parts separately
    gives term and document frequency in one aggregation, without a distinct count's extra shuffle.
    """
    is_occurrence = F.col("place") < F.col("length")
    exploded_words = F.posexplode(F.concat(words, F.array_distinct(words)))
    return (
        reviews.withColumn("length", F.size(words))
        .select(*keys, "row_id", "length", exploded_words.alias("place", "word"))
        .groupBy(*keys, "word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("reviews"),
            F.min(text.position_sort_key("place")).alias("first_use"),
        )
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer names per product, and overall by merging HyperLogLog sketches."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    # Hash the names because the sketch ignores empty strings. 2**14 registers give about 0.8% error.
    reviewer_hash = F.when(F.col("reviewer").isNotNull(), F.xxhash64("reviewer"))
    scopes = F.create_map(
        F.lit("product"), F.col("product_code"), F.lit("all"), F.lit("")
    )
    return (
        reviews.groupBy("product_code")
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(reviewer_hash, 14).alias("sketch"),
        )
        .select(F.explode(scopes).alias("scope", "product_code"), "raw_rows", "sketch")
        .groupBy("scope", "product_code")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"),
        )
    )


def approx_frequent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent lemma bigrams without keeping a counter for every rare one."""
    return frequent_word_pairs(
        lemmatized_reviews(spark, data_dir), share=0.0005, error=0.0001
    )


def frequent_word_pairs(reviews: DataFrame, share: float, error: float) -> DataFrame:
    """Find the lemma bigrams that make up at least ``share`` of all bigrams, in a single pass.

    Each task keeps a Misra-Gries summary of ``1 / error`` counters, and the summaries are merged
    (Agarwal et al., Mergeable Summaries, PODS 2012). Counts are never overestimated, and are
    underestimated by at most ``error`` of the total, so bigrams with a frequency as low as
    ``share - error`` may also be returned.
    """
    storage.ensure_checkpoint_dir(reviews.sparkSession)
    max_counters = math.ceil(1 / error)
    schema = pa.schema({"word_pair": pa.string(), "occurrences": pa.int64()})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, total = schema.empty_table(), 0
        for batch in batches:
            pairs = batch["pairs"].flatten().drop_null()
            total += len(pairs)
            combined = pa.concat_tables(
                [summary, pa.table(pc.value_counts(pairs).flatten(), schema=schema)]
            )
            summed = combined.group_by("word_pair", use_threads=False).aggregate(
                [("occurrences", "sum")]
            )
            counts = summed["occurrences_sum"].to_numpy()
            if len(counts) > max_counters:
                counts = (
                    counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
                )
            summary = pa.table([summed["word_pair"], counts], schema=schema).filter(
                counts > 0
            )
        yield from summary.to_batches()
        # Emit a sentinel row with a null word_pair that holds the partition's exact total.
        yield pa.record_batch([[None], [total]], schema=schema)

    words = F.transform(
        "lemmatized_tokens", lambda token: F.when(token.rlike("[a-z0-9]"), token)
    )
    merged = (
        reviews.select(text.bigrams(words).alias("pairs"))
        .mapInArrow(summarize_partition, "word_pair string, occurrences bigint")
        .groupBy("word_pair")
        .agg(F.sum("occurrences").alias("occurrences"))
        .checkpoint()
    )
    total = (
        merged.filter(F.col("word_pair").isNull()).agg(F.sum("occurrences")).first()[0]
        or 0
    )
    return merged.filter(
        F.col("word_pair").isNotNull()
        & (F.col("occurrences") >= (share - error) * total)
    ).withColumn("total_pairs", F.lit(total).cast("bigint"))
