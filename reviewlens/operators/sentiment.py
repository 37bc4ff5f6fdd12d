"""Lexicon-based sentiment scoring for reviews, and reports built on the scores.

The rules follow VADER (Hutto and Gilbert, ICWSM 2014): a word's valence is modified by boosters and
negations among the three preceding words, is weighted lower before 'but' than after it, and is
amplified by exclamation and question marks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import preprocessing, scaling
from reviewlens.sources import schemas, storage

# Sentiment classes; the index of a class is its numeric label.
SENTIMENTS = ("negative", "neutral", "positive")

# Empirical constants from VADER.
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION_MARK = 0.18
MANY_QUESTION_MARKS = 0.96
ALL_CAPS_INCREMENT = 0.733
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05

# Scores have four decimals. Scaling them to integers makes sums exact and independent of row order.
SCORE_SCALE = 10_000
EPSILON = 1e-9


# Scoring


def score_sentiment(
    reviews: DataFrame, lexicon: DataFrame, cased: bool = False
) -> DataFrame:
    """Score ``tokens``, adding ``word_scores``, ``emphasis``, ``compound`` and ``sentiment``.

    If ``cased`` is true, all-caps words get extra weight, unless the entire text is in all caps.
    """

    def boost_all_caps(entry: Column, is_all_caps: Column) -> Column:
        sign = F.when(entry["kind"] == "valence", F.signum(entry["weight"])).otherwise(
            1.0
        )
        boosted = entry.withField("weight", entry["weight"] + sign * ALL_CAPS_INCREMENT)
        return F.when(is_all_caps, boosted).otherwise(entry)

    def flag_all_caps(words: Column) -> Column:
        is_all_caps = F.transform(
            words, lambda word: word.rlike("^[^a-z]*[A-Z][^a-z]*$")
        )
        return F.when(F.exists(words, lambda word: word.rlike("[a-z]")), is_all_caps)

    def score_words(review: Column) -> Column:
        entries = review["entries"]
        but_pos = review["but"]

        def apply_modifier(score: Column, modifier: Column) -> Column:
            boost = F.when(score < 0, -modifier["weight"]).otherwise(modifier["weight"])
            return (
                F.when(modifier["kind"] == "negation", score * NEGATION_FACTOR)
                .when(modifier["kind"] == "booster", score + boost)
                .otherwise(score)
            )

        def score_word(entry: Column, pos: Column) -> Column:
            preceding = []
            for distance, decay in enumerate(BOOSTER_DECAY, start=1):
                prev = F.get(entries, pos - distance)
                weight = prev["weight"] * decay
                preceding.append(
                    F.struct(prev["kind"].alias("kind"), weight.alias("weight"))
                )
            contrast = (
                F.when(pos < but_pos, BEFORE_BUT)
                .when(pos > but_pos, AFTER_BUT)
                .otherwise(1.0)
            )
            valence = (
                F.aggregate(F.array(*preceding), entry["weight"], apply_modifier)
                * contrast
            )
            return F.when(entry["kind"] == "valence", valence).otherwise(0.0)

        return F.transform(entries, score_word)

    def compute_emphasis(punctuation: Column) -> Column:
        exclamations = F.least(
            F.size(F.array_remove(punctuation, "?")), F.lit(MAX_EXCLAMATIONS)
        )
        questions = F.size(F.array_remove(punctuation, "!"))
        return exclamations * PER_EXCLAMATION + (
            F.when(questions > 3, MANY_QUESTION_MARKS)
            .when(questions > 1, questions * PER_QUESTION_MARK)
            .otherwise(0.0)
        )

    def normalize(total: Column) -> Column:
        return total / F.sqrt(total * total + NORMALIZATION_ALPHA)

    def compute_compound(total: Column) -> Column:
        amplified = F.when(
            F.abs(total) > EPSILON, total + F.signum(total) * F.col("emphasis")
        )
        return F.round(text.evaluate_once(amplified.otherwise(0.0), normalize), 4)

    entries = lexicon.select("word", F.struct("kind", "weight"))
    first_but_pos = F.nullif(F.array_position("words", "but"), F.lit(0)) - 1
    punctuation = F.filter("tokens", lambda token: token.isin("!", "?"))
    raw_words = F.filter("tokens", lambda token: F.length(token) > 1)
    words = F.transform(raw_words, F.lower) if cased else raw_words
    enriched = scaling.look_up_words(
        reviews.withColumn("words", words), "words", entries, "entries"
    )
    if cased:
        caps_flags = F.coalesce(flag_all_caps(raw_words), F.array())
        enriched = enriched.withColumn(
            "entries", F.zip_with("entries", caps_flags, boost_all_caps)
        )
    return (
        enriched.select(
            *reviews.columns,
            text.evaluate_once(
                F.struct("entries", first_but_pos.alias("but")), score_words
            ).alias("word_scores"),
            text.evaluate_once(punctuation, compute_emphasis).alias("emphasis"),
        )
        .withColumn(
            "compound",
            F.aggregate(
                "word_scores", F.lit(0.0), lambda acc, x: acc + x, compute_compound
            ),
        )
        .withColumn("sentiment", sentiment_class(F.col("compound")))
    )


def emphatic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment, treating all-caps words as emphasis."""
    path = f"{data_dir}/sentiment_lexicon.parquet"
    lexicon = spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(path)
    tokens = text.tokenize(text.clean_text(F.col("review"), keep_case=True))
    reviews = preprocessing.prepared_reviews(spark, data_dir).withColumn(
        "tokens", tokens
    )
    return score_sentiment(reviews, lexicon, cased=True).select(
        "row_id", "product_code", "compound", "sentiment"
    )


def sentiment_class(compound: Column) -> Column:
    """Classify a compound score as 'positive', 'neutral' or 'negative'."""
    return (
        F.when(compound >= NEUTRAL_THRESHOLD, "positive")
        .when(compound <= -NEUTRAL_THRESHOLD, "negative")
        .otherwise("neutral")
    )


def rating_label(rating: Column) -> Column:
    """Map a star rating to a class label: 2 if >= 4, 0 if <= 2, otherwise 1; null if unrated."""
    return F.when(rating >= 4, 2).when(rating <= 2, 0).when(rating.isNotNull(), 1)


def avg_compound() -> Column:
    """Return an aggregate for the mean ``compound`` that is bit-identical for any row order."""
    return (
        F.sum(F.rint(F.col("compound") * SCORE_SCALE)) / (F.count("*") * SCORE_SCALE)
    ).alias("avg_compound")


def class_percentages() -> list[Column]:
    """Return the ``positive_pct``, ``neutral_pct`` and ``negative_pct`` aggregates.

    They are null if no row has a sentiment class.
    """
    return [
        F.try_divide(
            100 * F.count_if(F.col("sentiment") == name), F.count("sentiment")
        ).alias(f"{name}_pct")
        for name in reversed(SENTIMENTS)
    ]


def scored_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the prepared reviews with sentiment, reusing up-to-date stages in ``output_dir``."""
    stage_df = storage.load_reusable_stage(spark, data_dir, output_dir, "sentiment")
    if stage_df is not None:
        return stage_df
    path = f"{data_dir}/sentiment_lexicon.parquet"
    lexicon = spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(path)
    return score_sentiment(
        preprocessing.prepared_reviews(spark, data_dir, output_dir), lexicon
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw review, accounting for boosters, negation, contrast and punctuation."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    path = f"{data_dir}/sentiment_lexicon.parquet"
    lexicon = spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(path)
    return (
        scaling.spread(reviews, "row_id")
        .withColumn("tokens", text.tokenize(text.clean_text(F.col("review"))))
        .transform(score_sentiment, lexicon)
        .select("row_id", "compound", "sentiment")
    )


def score_review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sentiment stage, with each review's scores and its rating-derived label."""
    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS["sentiment"]
    )
    if output_dir is None:
        output_dir = storage.create_scratch_dir(spark)
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
    _, reviews = storage.load_latest_stage(
        spark, output_dir, ["preprocessed", "annotated"], ["tokens", "rating_score"]
    )
    path = f"{data_dir}/sentiment_lexicon.parquet"
    lexicon = spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(path)

    def sum_magnitudes(scores: Column) -> Column:
        return F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1))

    negative = F.col("negative")
    neutral = F.col("neutral")
    positive = F.col("positive")
    total = F.greatest(positive + negative + neutral, F.lit(1.0))
    scored_df = (
        score_sentiment(reviews, lexicon)
        .withColumns(
            {
                "negative": sum_magnitudes(
                    F.filter("word_scores", lambda score: score < 0)
                ),
                "neutral": F.size(F.filter("word_scores", lambda score: score == 0)),
                "positive": sum_magnitudes(
                    F.filter("word_scores", lambda score: score > 0)
                ),
            }
        )
        .withColumn("lead", positive - negative)
        .withColumns(
            {
                "negative": negative
                + F.when(F.col("lead") < -EPSILON, F.col("emphasis")).otherwise(0),
                "positive": positive
                + F.when(F.col("lead") > EPSILON, F.col("emphasis")).otherwise(0),
            }
        )
        .select(
            *reviews.columns,
            (negative / total).alias("neg_share"),
            (neutral / total).alias("neu_share"),
            (positive / total).alias("pos_share"),
            "compound",
            "sentiment",
            rating_label(F.col("rating_score")).alias("sentiment_label"),
        )
    )

    version_path = storage.new_version_path(f"{output_dir}/sentiment", input_digest)
    storage.write_stage(scored_df, version_path)
    stage_df = spark.read.parquet(f"{version_path}/table")
    stage_df.agg(
        *class_percentages(),
        avg_compound(),
        F.min("compound").alias("min_compound"),
        F.max("compound").alias("max_compound"),
    ).write.json(f"{version_path}/report")
    added_columns = [name for name in stage_df.columns if name not in reviews.columns]
    return stage_df.select("row_id", "product_code", "rating_score", *added_columns)


# Per-product reports


def sentiment_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the review count, percentage and score range per product and sentiment class."""
    return count_classes(scored_reviews(spark, data_dir, output_dir))


def count_classes(scored_df: DataFrame) -> DataFrame:
    """Compute per-product statistics for all three classes, including those with no reviews."""
    class_stats = F.struct(
        F.count("*").alias("reviews"),
        avg_compound(),
        F.min("compound").alias("min_compound"),
        F.max("compound").alias("max_compound"),
    )
    review_count = F.coalesce("own.reviews", F.lit(0))
    return (
        scored_df.groupBy("product_code", "sentiment")
        .agg(class_stats.alias("figures"))
        .groupBy("product_code")
        .agg(
            F.sum("figures.reviews").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("sentiment", "figures"))).alias(
                "classes"
            ),
        )
        .withColumn("sentiment", F.explode(F.lit(list(SENTIMENTS))))
        .withColumn("own", F.col("classes")[F.col("sentiment")])
        .select(
            "product_code",
            "sentiment",
            review_count.alias("reviews"),
            (100 * review_count / F.col("total")).alias("pct"),
            "own.avg_compound",
            "own.min_compound",
            "own.max_compound",
        )
    )


def extreme_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's top five positive, top five negative and first five neutral reviews."""
    return rank_strongest_reviews(scored_reviews(spark, data_dir, output_dir))


def rank_strongest_reviews(scored_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` strongest reviews per product and class; ties go to the lower ``row_id``."""
    strength = F.when(F.col("sentiment") == "neutral", 0.0).otherwise(F.abs("compound"))
    rank_window = Window.partitionBy("product_code", "sentiment").orderBy(
        strength.desc(), "row_id"
    )
    return (
        scored_df.withColumn(
            "preview", F.concat(F.substring("review", 1, 100), F.lit("..."))
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= k)
        .select("product_code", "sentiment", "rank_no", "row_id", "compound", "preview")
    )


def compound_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a 30-bin histogram of compound scores for each product."""
    return histogram(
        scored_reviews(spark, data_dir, output_dir), "compound", ["product_code"]
    )


def histogram(
    df: DataFrame, score_col: str, keys: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count each group's rows in equal-width ``bins`` between its min and max ``score_col``.

    Scores are rounded to four decimals and binned as integers, so a score on a bin edge always
    falls in the upper bin. Rows are pre-aggregated by value, which for scores between -1 and 1
    reduces a group of any size to at most 20,001 rows.
    """
    scaled = F.col("tick")
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    group_min, group_max = (
        agg(scaled).over(Window.partitionBy(*keys)) for agg in (F.min, F.max)
    )
    margin = F.when(group_min == group_max, SCORE_SCALE // 2).otherwise(0)
    bin_expr = F.least(
        F.floor((scaled - low) * bins / (high - low)), F.lit(bins - 1)
    ).cast("int")

    def compute_bin_edge(index: Column) -> Column:
        return F.round((low * bins + index * (high - low)) / (bins * SCORE_SCALE), 6)

    return (
        df.groupBy(
            *keys, F.rint(F.col(score_col) * SCORE_SCALE).cast("bigint").alias("tick")
        )
        .count()
        .withColumns({"low": group_min - margin, "high": group_max + margin})
        .groupBy(*keys, "low", "high", bin_expr.alias("bin_no"))
        .agg(F.sum("count").alias("count"))
        .groupBy(*keys, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *keys,
            "bin_no",
            compute_bin_edge(bin_no).alias("bin_low"),
            compute_bin_edge(bin_no + 1).alias("bin_high"),
            F.coalesce(F.col("counts")[bin_no], F.lit(0)).alias("reviews"),
        )
    )


def rating_box_by_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact rating quartiles, whiskers and outlier counts per product and sentiment.

    Quartiles are computed from rating frequencies, which avoids sorting each product's reviews.
    """
    rating = F.col("rating_score")
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[2]
    quartiles = F.percentile(rating, [0.25, 0.5, 0.75], F.col("count"))
    within_fences = rating.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    return (
        scored_reviews(spark, data_dir, output_dir)
        .filter(rating.isNotNull())
        .groupBy("product_code", "sentiment", "rating_score")
        .count()
        .withColumn(
            "quartiles", quartiles.over(Window.partitionBy("product_code", "sentiment"))
        )
        .groupBy("product_code", "sentiment")
        .agg(
            F.sum("count").alias("reviews"),
            F.min(q1).alias("q1"),
            F.min(F.col("quartiles")[1]).alias("median"),
            F.min(q3).alias("q3"),
            F.min(F.least(F.when(within_fences, rating), q1)).alias("whisker_low"),
            F.max(F.greatest(F.when(within_fences, rating), q3)).alias("whisker_high"),
            F.sum(F.when(within_fences, 0).otherwise(F.col("count"))).alias("outliers"),
        )
    )


def monthly_review_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's review volume, rating and sentiment by month of the review date."""
    return aggregate_by_month(scored_reviews(spark, data_dir, output_dir))


def aggregate_by_month(scored_df: DataFrame) -> DataFrame:
    """Aggregate volume, rating and sentiment per product and month, excluding undated reviews."""
    return (
        scored_df.filter(F.col("date_parsed").isNotNull())
        .groupBy("product_code", F.trunc("date_parsed", "month").alias("month_start"))
        .agg(
            F.count("*").alias("reviews"),
            F.avg("rating_score").alias("avg_rating"),
            avg_compound(),
            (100 * F.count_if(F.col("sentiment") == "negative") / F.count("*")).alias(
                "negative_pct"
            ),
        )
    )


def colour_variant_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate rating and sentiment per product and normalized colour.

    Spellings such as 'Fog_Grey' and 'FOG GREY' map to the same grouping key.
    """
    colour_key = F.regexp_replace(
        F.lower(F.coalesce("colour", F.lit(""))), r"[^\p{L}\p{Nd}]++", ""
    )
    return (
        scored_reviews(spark, data_dir, output_dir)
        .groupBy("product_code", colour_key.alias("colour_key"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("colour").alias("spellings"),
            F.avg("rating_score").alias("avg_rating"),
            avg_compound(),
        )
    )


# Reports across all products


def lexicon_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the confusion matrix of lexicon predictions against rating-derived labels."""
    labelled_df = (
        scored_reviews(spark, data_dir, output_dir)
        .filter(F.col("rating_score").isNotNull())
        .withColumn("sentiment_label", rating_label(F.col("rating_score")))
    )
    return confusion_matrix(labelled_df, "sentiment")


def confusion_matrix(labelled_df: DataFrame, predicted: str) -> DataFrame:
    """Count rows by ``sentiment_label`` and ``predicted`` for every pair of observed classes."""
    actual = F.lit(list(SENTIMENTS))[F.col("sentiment_label")]
    cell_key = F.array("actual", "predicted")
    return (
        labelled_df.groupBy(actual.alias("actual"), F.col(predicted).alias("predicted"))
        .count()
        .agg(
            F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias(
                "classes"
            ),
            F.map_from_entries(F.collect_list(F.struct(cell_key, "count"))).alias(
                "cells"
            ),
        )
        .withColumn("actual", F.explode("classes"))
        .withColumn("predicted", F.explode("classes"))
        .select(
            "actual",
            "predicted",
            F.coalesce(F.col("cells")[cell_key], F.lit(0)).alias("reviews"),
        )
    )


def approx_compound_quartiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approximate the compound score quartiles per star rating, with a rank error of 0.1%."""
    quartiles = F.percentile_approx("compound", [0.25, 0.5, 0.75], accuracy=1_000)
    return (
        scored_reviews(spark, data_dir, output_dir)
        .filter(F.col("rating_score").isNotNull())
        .groupBy("rating_score")
        .agg(F.count("*").alias("reviews"), quartiles.alias("quartiles"))
        .select("*", F.posexplode("quartiles").alias("place", "compound"))
        .select(
            "rating_score",
            (F.col("place") + 1).alias("quartile"),
            "reviews",
            "compound",
        )
    )
