"""Tests that evaluate trained models on held-out data."""

import math
from collections import Counter
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewlens.operators import embeddings, taggers
from reviewlens.operators.sentiment import SENTIMENTS
from tests.support import JobOutput, group_by, rows


def check_sentiment_predictions(predictions: list[dict], report: dict):
    for row in predictions:
        assert sum(row["scores"]) == pytest.approx(1)
        assert (
            row["confidence"]
            == row["scores"][SENTIMENTS.index(row["predicted"])]
            >= 1 / 3
        )
        assert (row["subset"] is None) == (row["sentiment_label"] is None)
    subsets = group_by(predictions, "subset")
    y_train, y_test = (
        [row["sentiment_label"] for row in subsets[name]] for name in ("train", "test")
    )
    accuracy = fmean(
        row["predicted"] == SENTIMENTS[label]
        for row, label in zip(subsets["test"], y_test)
    )
    loss = fmean(
        -math.log(row["scores"][label]) for row, label in zip(subsets["test"], y_test)
    )
    assert accuracy > max(Counter(y_test).values()) / len(y_test) + 0.03
    assert loss < fmean(
        -math.log(y_train.count(label) / len(y_train)) for label in y_test
    )
    assert (report["test_accuracy"], report["test_loss"]) == pytest.approx(
        (accuracy, loss)
    )


def test_pos_tagger_beats_most_frequent_tag_baseline(spark, data_root, tmp_path):
    tokens = rows(taggers.train_pos_tagger(spark, data_root / "sf0.01", tmp_path))
    sentences = {(token["sentence_id"], token["held_out"]) for token in tokens}
    assert len(sentences) == len(dict(sentences))
    assert 0.15 < fmean(dict(sentences).values()) < 0.25
    splits = group_by((token for token in tokens if token["pos_tag"]), "held_out")
    word_tag_counts = Counter(
        (token["word"].lower(), token["pos_tag"]) for token in splits[False]
    )
    most_frequent_tag = dict(
        pair for pair, _ in reversed(word_tag_counts.most_common())
    )
    baseline = fmean(
        most_frequent_tag.get(t["word"].lower(), "NN") == t["pos_tag"]
        for t in splits[True]
    )
    accuracy = fmean(t["predicted_tag"] == t["pos_tag"] for t in splits[True])
    assert accuracy > baseline
    report = JobOutput(spark, tmp_path, "pos_tagger").report
    assert report["held_out_accuracy"] == pytest.approx(accuracy)


def spans(tokens: list[dict], tag_column: str) -> set[tuple]:
    entities, prev_position = [], None
    for token in sorted(tokens, key=itemgetter("sentence_id", "token_no")):
        tag = token[tag_column] or "O"
        position = (token["sentence_id"], token["token_no"])
        if tag[:2] == "I-" and prev_position == (position[0], position[1] - 1):
            entities[-1][1] += 1
        elif tag[:2] in ("B-", "I-"):
            entities.append([position, 1, tag[2:] if tag[0] == "B" else None])
        prev_position = position if tag[:2] in ("B-", "I-") else None
    return set(map(tuple, entities))


def test_language_detector(spark, data_root, tmp_path):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    predictions = taggers.train_language_detector(spark, data_root / "sf0.01", tmp_path)
    reloaded_model = PipelineModel.load(
        JobOutput(spark, tmp_path, "language_detector").path("model")
    )
    reloaded_predictions = taggers.apply_language_detector(
        documents, reloaded_model
    ).select("doc_id", "text", F.col("predicted_lang").alias("again"))
    results = rows(predictions.join(reloaded_predictions, "doc_id"))
    assert all(row["predicted_lang"] == row["again"] for row in results)
    held_out = [row for row in results if row["held_out"]]
    assert 0.15 < len(held_out) / len(results) < 0.25
    assert not {row["text"] for row in held_out} & {
        r["text"] for r in results if not r["held_out"]
    }
    assert fmean(row["predicted_lang"] == row["lang"] for row in held_out) > 0.85


def test_words_in_similar_contexts_have_similar_embeddings(spark, data_root):
    vectors = embeddings.train_word_vectors(spark, data_root / "sf0.01")
    word_forms = spark.read.parquet(f"{data_root}/sf0.01/word_forms.parquet")
    tagged = rows(vectors.filter(F.col("occurrences") >= 20).join(word_forms, "word"))
    adjectives, nouns = (
        np.array([row["embedding"] / np.linalg.norm(row["embedding"]) for row in group])
        for group in itemgetter("JJ", "NN")(group_by(tagged, "pos_tag"))
    )
    adjective_similarities = (adjectives @ adjectives.T)[
        np.triu_indices(len(adjectives), 1)
    ]
    assert adjective_similarities.mean() > (adjectives @ nouns.T).mean()
