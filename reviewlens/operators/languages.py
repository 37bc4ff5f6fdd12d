"""A statistical language detector trained on the reviews with weak supervision.

Stop words identify the language of most reviews, but not of short ones that contain none. The
reviews that they do identify are therefore the training set for a naive Bayes classifier over words
and character trigrams. Features are hashed so that the model size does not grow with the corpus.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import preprocessing, scaling, taggers
from reviewlens.operators.training import count_labels
from reviewlens.sources import schemas, storage

# Minimum number of stop words from one language for a review to be used as a training example.
MIN_HITS = 2
NUM_FEATURES = 2**16
DEFAULT_LANGUAGE = "en"

WORD = r"[\pL\pM]+"


def extract_words(review: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(review, F.lit(""))), F.lit(WORD), 0)


def clues(review: Column) -> Column:
    """Extract a text's distinct words and character trigrams, with word boundary markers.

    Features are deduplicated so that a repeated word cannot outweigh all the others.
    """

    def build_features(words: Column) -> Column:
        trigrams = F.regexp_extract_all(
            F.array_join(words, " "), F.lit(r"(?=(.[^ ].))"), 1
        )
        return F.array_distinct(F.concat(words, trigrams))

    padded_words = F.transform(
        extract_words(review), lambda word: F.concat(F.lit("<"), word, F.lit(">"))
    )
    return text.evaluate_once(padded_words, build_features)


def fit_detector(examples: DataFrame) -> PipelineModel:
    """Fit a classifier that predicts ``known_language`` from ``review``.

    Examples are deduplicated so that repeated texts do not skew a language's profile. With no
    examples, the model always predicts English.
    """
    spark = examples.sparkSession
    examples = examples.select("known_language", "review").distinct().checkpoint()
    if examples.isEmpty():
        examples = spark.createDataFrame([(DEFAULT_LANGUAGE, "")], examples.schema)
    languages = sorted(count_labels(examples, "known_language"))
    label_indexer = StringIndexerModel.from_labels(languages, "known_language", "label")
    stages = [
        HashingTF(inputCol="clues", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(smoothing=0.01),
        IndexToString(inputCol="prediction", outputCol="likeliest", labels=languages),
    ]
    training_df = label_indexer.transform(examples).withColumn(
        "clues", clues(F.col("review"))
    )
    return Pipeline(stages=stages).fit(training_df)


def with_language(
    texts: DataFrame, review: Column, detector: PipelineModel, into: str
) -> DataFrame:
    """Add the predicted language of ``review`` as the column ``into``."""
    predictions = detector.transform(texts.withColumn("clues", clues(review)))
    return predictions.select(*texts.columns, F.col("likeliest").alias(into))


def learned_review_language(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a language detector on reviews labelled by stop words, then score all reviews.

    A fifth of the labelled reviews is held out, with identical texts kept in the same split. The
    holdout set is also scored with its stop words removed, as ``blind_language``, to estimate how
    the detector performs on the reviews that stop words cannot identify.
    """
    storage.ensure_checkpoint_dir(spark)
    input_digest = storage.compute_input_digest(
        spark, data_dir, ["reviews", "stop_words"]
    )
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    raw_reviews = spark.read.schema(schemas.REVIEWS).parquet(
        f"{data_dir}/reviews.parquet"
    )
    known_language = F.when(F.col("hits") >= MIN_HITS, F.col("language")).alias(
        "known_language"
    )
    reviews = (
        scaling.spread(raw_reviews.select("row_id", "review"), "row_id")
        .transform(preprocessing.detect_language, stop_words)
        .select("row_id", "review", known_language)
        .checkpoint()
    )
    has_label = F.col("known_language").isNotNull()
    held_out = F.col("held_out")
    reviews = reviews.withColumn(
        "held_out", has_label & taggers.is_holdout(reviews.filter(has_label), "review")
    )

    folder = (
        f"{output_dir or storage.create_scratch_dir(spark)}/review_language_detector"
    )
    version_path = storage.new_version_path(folder, input_digest)
    fit_detector(reviews.filter(has_label & ~held_out)).save(f"{version_path}/model")
    detector = PipelineModel.load(f"{version_path}/model")

    review = F.col("review")
    stop_word_lookup = stop_words.select("word", F.lit(True)).distinct()
    (
        reviews.withColumn("unlisted", extract_words(F.when(held_out, review)))
        .transform(
            scaling.look_up_words,
            "unlisted",
            stop_word_lookup,
            into="unlisted",
            each=lambda word, is_stop_word: F.when(is_stop_word.isNull(), word),
        )
        .transform(with_language, review, detector, "language")
        .transform(
            with_language, F.array_join("unlisted", " "), detector, "blind_language"
        )
        .select(
            "row_id",
            "known_language",
            "held_out",
            F.when(text.is_language_detectable(review), F.col("language"))
            .otherwise("unknown")
            .alias("language"),
            F.when(held_out, F.col("blind_language")).alias("blind_language"),
        )
        .write.parquet(f"{version_path}/table")
    )
    result = spark.read.parquet(f"{version_path}/table")
    result.groupBy("language").agg(F.count("*").alias("reviews")).write.json(
        f"{version_path}/report"
    )
    return result
