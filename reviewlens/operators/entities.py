"""Named entity recognition by sentence-level decoding, and name extraction by capitalisation.

Tagging tokens independently can produce an orphan 'I-' tag, or an entity that changes type
mid-span. Viterbi decoding instead picks the best valid IOB sequence, using the recognizer's
probabilities and the tag transition frequencies in the annotated data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import matrices, text
from reviewlens.operators import preprocessing, scaling, taggers
from reviewlens.operators.training import SoftmaxClassifier
from reviewlens.sources import schemas, storage

OUTSIDE_TAG = "O"
# Transition scores are down-weighted because the token features already cover neighbouring words.
TRANSITION_WEIGHT = 0.5

# Words starting with an uppercase then a lowercase letter, separated by single spaces.
CAPITALISED_RUN = (
    r"(?<![\pL\pM\pN'’])\p{Lu}\p{Ll}[\pL\pM]*+(?: \p{Lu}\p{Ll}[\pL\pM]*+)*+"
)
# Matches the text before a sentence's first word, where capitalisation does not indicate a name.
SENTENCE_START = r"(?:\A|[.!?:>\n])[^\pL\pN.!?:>\n]*+\z"


def is_valid_transition(prev_tag: str, tag: str) -> bool:
    """Return whether ``tag`` may follow ``prev_tag``: 'I-' must continue a span of its type."""
    return not tag.startswith("I-") or prev_tag in (tag, f"B-{tag[2:]}")


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label sequences for concatenated sentences of the given lengths.

    ``scores`` has one row per token. ``transitions[a, b]`` is added when label b follows label a,
    and its last row holds the start scores. Sentences are decoded as one batch, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (lengths.cumsum() - lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    path_scores = np.zeros((len(lengths), scores.shape[1]))
    backpointers = np.zeros(scores.shape, np.intp)
    for position, batch_size in enumerate(batch_sizes):
        token_indices = starts[:batch_size] + position
        candidates = (
            path_scores[:batch_size, :, None] + transitions[:-1]
            if position
            else transitions[None, -1:]
        )
        backpointers[token_indices] = candidates.argmax(axis=1)
        path_scores[:batch_size] = candidates.max(axis=1) + scores[token_indices]

    labels = np.zeros(len(scores), np.intp)
    current_labels = path_scores.argmax(axis=1)
    for position, batch_size in reversed(list(enumerate(batch_sizes))):
        token_indices = starts[:batch_size] + position
        labels[token_indices] = current_labels[:batch_size]
        current_labels[:batch_size] = backpointers[
            token_indices, current_labels[:batch_size]
        ]
    return labels


@dataclass(frozen=True)
class SequenceRecognizer:
    """A token classifier with transition counts from each tag or the start (row) to each tag."""

    tagger: SoftmaxClassifier
    pair_counts: np.ndarray

    @classmethod
    def of(cls, tagger: SoftmaxClassifier, sentences: DataFrame) -> Self:
        """Build a recognizer by counting transitions between known tags in annotated ``tokens``."""
        tags = F.col("tokens.iob")
        prev_tags = F.concat(F.array(F.lit("")), F.slice(tags, 1, F.size(tags) - 1))
        labels = [*tagger.labels, ""]
        transition_counts = (
            sentences.filter(F.size("tokens") > 0)
            .select(
                F.inline(F.arrays_zip(prev_tags.alias("previous"), tags.alias("mark")))
            )
            .filter(F.col("previous").isin(labels) & F.col("mark").isin(tagger.labels))
            .groupBy("previous", "mark")
            .count()
        )
        counts = np.zeros((len(labels), len(tagger.labels)))
        for prev_tag, tag, count in transition_counts.collect():
            counts[labels.index(prev_tag), labels.index(tag)] = count
        return cls(tagger, counts)

    def steps(self) -> np.ndarray:
        """Return transition scores: the weighted log lift of each tag pair, or -inf if invalid."""
        labels = self.tagger.labels
        counts = self.pair_counts + 1
        lift = (
            counts
            / counts.sum(axis=1, keepdims=True)
            / (counts.sum(axis=0) / counts.sum())
        )
        is_valid = [
            [is_valid_transition(prev_tag, tag) for tag in labels]
            for prev_tag in [*labels, OUTSIDE_TAG]
        ]
        return np.where(is_valid, TRANSITION_WEIGHT * np.log(lift), -np.inf)

    def decode(self, sentences: DataFrame, words: Column) -> DataFrame:
        """Tag ``words``, adding Viterbi tags as ``marks`` and per-token tags as ``own_marks``."""
        transitions, tagger = self.steps(), self.tagger

        @F.arrow_udf("struct<marks: array<string>, own_marks: array<string>>")
        def predict_tags(features: pa.Array) -> pa.Array:
            lengths = matrices.list_sizes(features)
            label_names = pa.array(tagger.labels)
            scores = tagger.logits(features.flatten())
            predictions = viterbi(scores, lengths, transitions), scores.argmax(axis=1)
            tag_lists = [
                matrices.to_list_array(label_names.take(label_ids), lengths)
                for label_ids in predictions
            ]
            return pa.StructArray.from_arrays(tag_lists, ["marks", "own_marks"])

        return (
            sentences.withColumn("features", taggers.token_features(words))
            .withColumn("best", predict_tags(matrices.udf_input("features")))
            .select(*sentences.columns, "best.*")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.tagger.save(spark, f"{path}/model")
        counts = pa.Table.from_pylist([{"pair_counts": self.pair_counts.tolist()}])
        spark.createDataFrame(counts).write.parquet(f"{path}/transitions")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        (counts,) = spark.read.parquet(f"{path}/transitions").first()
        return cls(SoftmaxClassifier.load(spark, f"{path}/model"), np.array(counts))


def decode_entity_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a sequence recognizer, and use it to tag the annotated sentences.

    Each token gets a Viterbi ``decoded_iob`` and a per-token ``predicted_iob``. The report compares
    their span metrics on the holdout set. Null words are treated as empty strings.
    """
    input_digest = storage.compute_input_digest(spark, data_dir, ["tagged_sentences"])
    path = f"{data_dir}/tagged_sentences.parquet"
    sentences = spark.read.schema(schemas.TAGGED_SENTENCES).parquet(path)
    tagger, _ = taggers.fit_tagger(sentences, "iob", "predicted_iob")
    sentences = scaling.spread(sentences, "sentence_id").withColumn(
        "held_out", taggers.is_holdout(sentences, "sentence_id")
    )
    recognizer = SequenceRecognizer.of(tagger, sentences.filter(~F.col("held_out")))

    model_dir = f"{output_dir or storage.create_scratch_dir(spark)}/sequence_recognizer"
    version_path = storage.new_version_path(model_dir, input_digest)
    recognizer.save(spark, version_path)
    words = F.transform("tokens.word", lambda word: F.coalesce(word, F.lit("")))
    tokens = F.posexplode(F.arrays_zip("tokens", "own_marks", "marks")).alias(
        "token_no", "own"
    )
    recognizer.decode(sentences, words).select(
        "sentence_id", "held_out", tokens
    ).select(
        "sentence_id",
        "token_no",
        "own.tokens.word",
        "own.tokens.iob",
        "held_out",
        F.col("own.own_marks").alias("predicted_iob"),
        F.col("own.marks").alias("decoded_iob"),
    ).write.parquet(
        f"{version_path}/predictions"
    )

    predictions = spark.read.parquet(f"{version_path}/predictions")
    holdout = predictions.filter(F.col("held_out"))
    per_token_metrics, decoded_metrics = (
        taggers.compute_span_metrics(holdout, tag_col).withColumn(
            "marks", F.lit(tag_col)
        )
        for tag_col in ("predicted_iob", "decoded_iob")
    )
    per_token_metrics.union(decoded_metrics).write.json(f"{version_path}/report")
    return predictions


def decoded_entity_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract companies, places and people from each review sentence with the saved recognizer."""
    output_dir = output_dir or storage.create_scratch_dir(spark)
    model_dir = f"{output_dir}/sequence_recognizer"
    input_digest = (
        storage.compute_input_digest(spark, data_dir, ["tagged_sentences"]) or None
    )
    if not storage.find_current_version(spark, model_dir, input_digest):
        decode_entity_marks(spark, data_dir, output_dir)
    recognizer = SequenceRecognizer.load(
        spark, storage.find_current_version(spark, model_dir)
    )

    key_cols = ["row_id", "product_code", "sentence_no"]
    sentences = F.posexplode(
        text.split_into_sentences(text.clean_text(F.col("review"), keep_case=True))
    )
    tokens = F.posexplode(F.arrays_zip("words", "marks")).alias("token_no", "own")
    tagged_tokens = (
        preprocessing.prepared_reviews(spark, data_dir)
        .select("row_id", "product_code", sentences.alias("sentence_no", "sentence"))
        .select(*key_cols, text.tokenize(F.col("sentence")).alias("words"))
        .transform(recognizer.decode, F.col("words"))
        .select(*key_cols, tokens)
        .select(*key_cols, "token_no", F.col("own.words").alias("word"), "own.marks")
    )
    return taggers.merge_iob_tags(tagged_tokens, key_cols, "marks")


def extract_capitalised_runs(
    reviews: DataFrame, stop_words: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``entity`` and ``run_no`` for each run of capitalised words in the raw ``review``.

    A sentence's first word is kept only if it starts a multi-word run and is not a stop word.
    """
    review = F.coalesce("review", F.lit(""))
    runs = F.arrays_zip(
        F.regexp_extract_all(review, F.lit(CAPITALISED_RUN), 0).alias("run"),
        F.split(review, CAPITALISED_RUN).alias("gap"),
    )
    run, gap = F.col("own.run"), F.col("own.gap")
    # Prefix later gaps with a letter so that only the first can match the start-of-text anchor.
    preceding_text = F.when(F.col("run_no") == 0, gap).otherwise(
        F.concat(F.lit("x"), gap)
    )
    remaining_words = F.regexp_extract(run, " (.*)", 1)
    entity = (
        F.when(~preceding_text.rlike(SENTENCE_START), run)
        .when(
            F.col("first_word")[0].isNull() | (remaining_words == ""), remaining_words
        )
        .otherwise(run)
    )
    return (
        reviews.select(*keys, F.posexplode(runs).alias("run_no", "own"))
        .filter(run.isNotNull())
        .withColumn("first_word", F.array(F.lower(F.substring_index(run, " ", 1))))
        .transform(
            preprocessing.blank_out_stop_words,
            "first_word",
            stop_words,
            [*keys, "run_no"],
        )
        .select(*keys, "run_no", entity.alias("entity"))
        .filter(F.col("entity") != "")
    )


def capitalised_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capitalised names in the reviews, with the entity type of any in the gazetteer."""
    path = f"{data_dir}/entity_names.parquet"
    gazetteer = spark.read.schema(schemas.ENTITY_NAMES).parquet(path)
    key_cols = ["row_id", "product_code"]
    reviews = preprocessing.prepared_reviews(spark, data_dir)
    return (
        extract_capitalised_runs(
            reviews, preprocessing.stop_words_or_default(spark, data_dir), key_cols
        )
        .withColumn("phrase", F.array(F.lower("entity")))
        .transform(
            scaling.look_up_words, "phrase", gazetteer, "types", ["row_id", "run_no"]
        )
        .select(*key_cols, "run_no", "entity", F.col("types")[0].alias("entity_type"))
    )
