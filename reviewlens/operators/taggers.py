"""Supervised models for part-of-speech tagging, named entity recognition and language detection.

Both taggers use the same linear classifier over token context features, with different labels.
Each training job holds out 20% of its examples, saves its model and reports holdout metrics.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import preprocessing, scaling
from reviewlens.operators.training import SEED, SoftmaxClassifier, count_labels
from reviewlens.sources import schemas, storage

HOLDOUT_FRACTION = 0.2

# Number of hash buckets for token features. Bounds the model size regardless of vocabulary size.
NUM_HASH_FEATURES = 2**18


def is_holdout(examples: DataFrame, key: str) -> Column:
    """Return a predicate that selects about 20% of the rows, keeping equal keys in the same split.

    Keys are hashed into 1,024 buckets, which are added in order if they fit the holdout size.
    A bucket that is too large because of a hot key is skipped to avoid skewing the split.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key), 54)
    bucket_counts = sorted(examples.groupBy(bucket).count().collect())
    remaining_rows = round(
        HOLDOUT_FRACTION * sum(row_count for _, row_count in bucket_counts)
    )
    holdout_buckets = []
    for bucket_id, row_count in bucket_counts:
        if row_count <= remaining_rows:
            holdout_buckets.append(bucket_id)
            remaining_rows -= row_count
    return bucket.isin(holdout_buckets)


# Entity spans from IOB tags


def merge_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entity spans from the IOB (inside, outside, begin) tags of annotated sentences."""
    path = f"{data_dir}/tagged_sentences.parquet"
    sentences = spark.read.schema(schemas.TAGGED_SENTENCES).parquet(path)
    tokens = sentences.select(
        "sentence_id", F.posexplode("tokens").alias("token_no", "token")
    )
    return merge_iob_tags(
        tokens.select("sentence_id", "token_no", "token.*"), ["sentence_id"], "iob"
    )


def merge_iob_tags(tokens: DataFrame, keys: Sequence[str], tag_col: str) -> DataFrame:
    """Merge token rows with ``token_no``, ``word`` and ``tag_col`` into one row per entity span.

    'B-TYPE' starts a span and any 'I-' tag extends it. An 'I-' with no span to extend starts an
    untyped span. All other tags, including null, count as outside and are filtered out before
    the shuffle.
    """
    token_no = F.col("token_no")
    is_begin = F.col(tag_col).startswith("B-")
    token_window = Window.partitionBy(*keys).orderBy("token_no")
    follows_entity_token = F.lag("token_no").over(token_window).eqNullSafe(token_no - 1)
    words = F.sort_array(F.collect_list(F.struct("token_no", "word")))["word"]
    return (
        tokens.filter(is_begin | F.col(tag_col).startswith("I-"))
        .withColumn("opens_at", F.when(is_begin | ~follows_entity_token, token_no))
        .withColumn("start", F.max("opens_at").over(token_window))
        .groupBy(*keys, "start")
        .agg(
            F.count("*").cast("int").alias("token_count"),
            F.array_join(words, " ", null_replacement="").alias("entity"),
            F.max(F.when(is_begin, F.substr(F.col(tag_col), F.lit(3)))).alias(
                "entity_type"
            ),
        )
        .withColumnRenamed("start", "token_no")
    )


# Token taggers


def token_features(words: Column) -> Column:
    """Return hashed word, suffix, shape and context features for each word in a sentence."""
    return F.transform(
        _context_windows(words),
        lambda context: _hash_features(context).cast("array<string>"),
    )


def _context_windows(words: Column) -> Column:
    """Return a five-token context window centered on each word in a sentence.

    Fields ``at0`` to ``at4`` each hold a token's lowercased ``word`` and its ``shape``.
    """

    def build_token_struct(word: Column) -> Column:
        shape = (
            # Skip the regexes for most tokens, which start with a-z or are punctuation.
            F.when((word >= "a") & (word < "{"), "x")
            .when(word.isin(*".,!?"), ".")
            .when(word.rlike(r"^\p{Lu}{2,}$"), "XX")
            .when(word.rlike(r"^\p{Lu}"), "Xx")
            .when(word.rlike(r"^\p{L}"), "x")
            .when(word.rlike(r"\p{Nd}"), "9")
            .otherwise(".")
        )
        return F.struct(F.lower(word).alias("word"), shape.alias("shape"))

    def build_sliding_windows(padded_tokens: Column) -> Column:
        return F.arrays_zip(
            *(
                F.slice(padded_tokens, n + 1, F.size(padded_tokens) - 4).alias(f"at{n}")
                for n in range(5)
            )
        )

    pad_token = F.struct(F.lit("<none>").alias("word"), F.lit("<none>").alias("shape"))
    padding = F.array_repeat(pad_token, 2)
    return text.evaluate_once(
        F.concat(padding, F.transform(words, build_token_struct), padding),
        build_sliding_windows,
    )


def _hash_features(context: Column) -> Column:
    """Return the hashed feature IDs for one window from ``_context_windows``."""
    word = {offset: context[f"at{2 + offset}"]["word"] for offset in range(-2, 3)}
    shape = {offset: context[f"at{2 + offset}"]["shape"] for offset in range(-1, 2)}
    feature_templates = {
        "word": [word[0]],
        "ending2": [F.substring(word[0], -2, 2)],
        "ending3": [F.substring(word[0], -3, 3)],
        "shape": [shape[0]],
        "shapes": [shape[-1], shape[0], shape[1]],
        "before": [word[-1]],
        "after": [word[1]],
        "before2": [word[-2], shape[-1], shape[0]],
        "after2": [shape[0], shape[1], word[2]],
        "lead": [word[-2], word[-1]],
        "tail": [word[1], word[2]],
        "into": [word[-1], word[0]],
        "onto": [word[0], word[1]],
    }
    hashes = [
        F.xxhash64(F.lit(name), *cols) for name, cols in feature_templates.items()
    ]
    return F.array(
        *(
            F.pmod(feature_hash, F.lit(NUM_HASH_FEATURES)).cast("int")
            for feature_hash in hashes
        )
    )


def train_pos_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a part-of-speech tagger, and return predictions on the annotated sentences."""
    path = f"{data_dir}/tagged_sentences.parquet"
    sentences = spark.read.schema(schemas.TAGGED_SENTENCES).parquet(path)
    tagger, tagged_tokens = fit_tagger(sentences, "pos_tag", "predicted_tag")

    version_path = storage.new_version_path(
        f"{output_dir or storage.create_scratch_dir(spark)}/pos_tagger"
    )
    tagger.save(spark, f"{version_path}/model")
    tagged_tokens.write.parquet(f"{version_path}/predictions")
    predictions = spark.read.parquet(f"{version_path}/predictions")
    accuracy = F.avg((F.col("pos_tag") == F.col("predicted_tag")).cast("double"))
    report = predictions.filter(F.col("held_out")).agg(
        accuracy.alias("held_out_accuracy")
    )
    report.write.json(f"{version_path}/report")
    return predictions


def train_entity_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a named entity tagger, and return predictions on the annotated sentences."""
    path = f"{data_dir}/tagged_sentences.parquet"
    sentences = spark.read.schema(schemas.TAGGED_SENTENCES).parquet(path)
    tagger, tagged_tokens = fit_tagger(sentences, "iob", "predicted_iob")

    version_path = storage.new_version_path(
        f"{output_dir or storage.create_scratch_dir(spark)}/entity_tagger"
    )
    tagger.save(spark, f"{version_path}/model")
    tagged_tokens.write.parquet(f"{version_path}/predictions")
    predictions = spark.read.parquet(f"{version_path}/predictions")
    compute_span_metrics(
        predictions.filter(F.col("held_out")), "predicted_iob"
    ).write.json(f"{version_path}/report")
    return predictions


def compute_span_metrics(tokens: DataFrame, predicted: str) -> DataFrame:
    """Compute span-level precision, recall and F1 of ``predicted`` against gold ``iob`` tags."""
    gold_spans = merge_iob_tags(tokens, ["sentence_id"], "iob").withColumn(
        "given", F.lit(1)
    )
    predicted_spans = merge_iob_tags(tokens, ["sentence_id"], predicted).withColumn(
        "found", F.lit(1)
    )
    true_positives = F.count(F.col("given") * F.col("found"))
    return (
        gold_spans.unionByName(predicted_spans, allowMissingColumns=True)
        .groupBy("sentence_id", "token_no", "token_count", "entity_type")
        .agg(F.max("given").alias("given"), F.max("found").alias("found"))
        .agg(
            F.try_divide(true_positives, F.count("found")).alias("span_precision"),
            F.try_divide(true_positives, F.count("given")).alias("span_recall"),
            F.try_divide(2 * true_positives, F.count("given") + F.count("found")).alias(
                "span_f1"
            ),
        )
    )


def fit_tagger(
    sentences: DataFrame, label_col: str, predicted: str
) -> tuple[SoftmaxClassifier, DataFrame]:
    """Fit a tagger for ``label_col`` on the training split, and predict tags for all tokens."""
    storage.ensure_checkpoint_dir(sentences.sparkSession)
    tokens_with_context = F.arrays_zip(
        "tokens", _context_windows(F.col("tokens.word")).alias("seen")
    )
    tokens = (
        scaling.spread(sentences, "sentence_id")
        .withColumn("held_out", is_holdout(sentences, "sentence_id"))
        .select(
            "sentence_id",
            "held_out",
            F.posexplode(tokens_with_context).alias("token_no", "own"),
        )
        .select(
            "sentence_id",
            "token_no",
            "own.tokens.word",
            f"own.tokens.{label_col}",
            "held_out",
            _hash_features(F.col("own.seen")).cast("array<string>").alias("features"),
        )
        .filter(F.col("word").isNotNull())
        .checkpoint()
    )
    train_examples = tokens.filter(~F.col("held_out") & F.col(label_col).isNotNull())
    *_, tagger = SoftmaxClassifier.fit_by_pass(
        train_examples.withColumnRenamed(label_col, "label"),
        key=["sentence_id", "token_no"],
        # Allow for every hash bucket plus the bias term, so no feature is dropped.
        max_features=NUM_HASH_FEATURES + 1,
        min_count=1,
        passes=4,
        learning_rate=1.5,
    )
    return tagger, tokens.withColumn(predicted, tagger.predict("features")).drop(
        "features"
    )


def learned_pos_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a part-of-speech tag for each review token, training a tagger if none is saved."""
    output_dir = output_dir or storage.create_scratch_dir(spark)
    if not storage.find_current_version(spark, f"{output_dir}/pos_tagger"):
        train_pos_tagger(spark, data_dir, output_dir)
    version_path = storage.find_current_version(spark, f"{output_dir}/pos_tagger")
    tagger = SoftmaxClassifier.load(spark, f"{version_path}/model")
    return _tag_reviews(preprocessing.prepared_reviews(spark, data_dir), tagger).drop(
        "product_code"
    )


def learned_entity_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract companies, places and people from the reviews, including those not in a gazetteer."""
    output_dir = output_dir or storage.create_scratch_dir(spark)
    if not storage.find_current_version(spark, f"{output_dir}/entity_tagger"):
        train_entity_tagger(spark, data_dir, output_dir)
    version_path = storage.find_current_version(spark, f"{output_dir}/entity_tagger")
    tagger = SoftmaxClassifier.load(spark, f"{version_path}/model")
    tagged_tokens = _tag_reviews(
        preprocessing.prepared_reviews(spark, data_dir), tagger
    )
    return merge_iob_tags(tagged_tokens, ["row_id", "product_code"], "tag")


def _tag_reviews(reviews: DataFrame, tagger: SoftmaxClassifier) -> DataFrame:
    """Return one row per token with its predicted tag. Case is preserved for the shape features."""
    sentences = text.split_into_sentences(
        text.clean_text(F.col("review"), keep_case=True)
    )
    tokens_with_context = F.arrays_zip(
        F.flatten("by_sentence").alias("word"),
        F.flatten(F.transform("by_sentence", _context_windows)).alias("seen"),
    )
    # The model stores feature IDs as strings, after the bias term. Integer lookups are much faster.
    feature_ids = pa.concat_arrays(
        [pa.array([-1], pa.int32()), tagger.features[1:].cast(pa.int32())]
    )
    # Weights are read one label at a time; column-major order keeps those reads contiguous.
    tagger = replace(
        tagger, features=feature_ids, weights=np.asfortranarray(tagger.weights)
    )
    return (
        reviews.withColumn(
            "by_sentence",
            F.transform(sentences, lambda sentence: text.tokenize(sentence)),
        )
        .select(
            "row_id",
            "product_code",
            F.posexplode(tokens_with_context).alias("token_no", "own"),
        )
        # Hash outside higher-order functions so Spark uses codegen, not interpreted evaluation.
        .withColumn("features", _hash_features(F.col("own.seen")))
        .select("row_id", "product_code", "token_no", "own.word", "features")
        .withColumn("tag", tagger.predict("features"))
        .drop("features")
    )


# Language detector


def train_language_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a statistical language detector, and return predictions on the documents.

    The model is naive Bayes over non-overlapping character n-grams of up to three letters. These
    are hashed into a fixed number of features, so the model size does not grow with the corpus.
    """
    storage.ensure_checkpoint_dir(spark)
    documents = spark.read.schema(schemas.DOCUMENTS).parquet(
        f"{data_dir}/documents.parquet"
    )
    documents = scaling.spread(documents, "doc_id")
    is_usable = F.col("lang").isNotNull() & text.is_language_detectable(F.col("text"))
    documents = documents.withColumn(
        "held_out", is_usable & is_holdout(documents.filter(is_usable), "text")
    )

    # Deduplicate so that repeated texts do not skew a language's n-gram distribution.
    train_examples = (
        documents.filter(is_usable & ~F.col("held_out"))
        .select("lang", "text")
        .distinct()
    )
    train_examples = train_examples.checkpoint()
    languages = sorted(count_labels(train_examples, "lang"))
    indexed_examples = StringIndexerModel.from_labels(
        languages, "lang", "label"
    ).transform(train_examples)
    detector = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text",
                outputCol="pieces",
                pattern=r"[\pL\pM]{1,3}",
                gaps=False,
            ),
            HashingTF(inputCol="pieces", outputCol="features", numFeatures=2**15),
            NaiveBayes(smoothing=0.1),
            IndexToString(
                inputCol="prediction", outputCol="likeliest", labels=languages
            ),
        ]
    ).fit(indexed_examples)

    version_path = storage.new_version_path(
        f"{output_dir or storage.create_scratch_dir(spark)}/language_detector"
    )
    detector.save(f"{version_path}/model")
    detected = apply_language_detector(documents, detector)
    detected.select("doc_id", "lang", "held_out", "predicted_lang").write.parquet(
        f"{version_path}/predictions"
    )
    predictions = spark.read.parquet(f"{version_path}/predictions")
    accuracy = F.avg((F.col("lang") == F.col("predicted_lang")).cast("double"))
    report = predictions.filter(F.col("held_out")).agg(
        accuracy.alias("held_out_accuracy")
    )
    report.write.json(f"{version_path}/report")
    return predictions


def apply_language_detector(texts: DataFrame, detector: PipelineModel) -> DataFrame:
    """Add ``predicted_lang`` for ``text``, using 'unknown' for texts under three characters."""
    predicted_lang = F.when(
        text.is_language_detectable(F.col("text")), F.col("likeliest")
    ).otherwise("unknown")
    return detector.transform(texts.fillna("", "text")).select(
        *texts.columns, predicted_lang.alias("predicted_lang")
    )
