import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm import language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_corpus,
    make_typical_rows,
    own_columns,
    generate_text,
)
from tests.support import create_local_df, rows


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        make_corpus(spark, make_typical_rows(150) + EDGE_CASE_ROWS)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 5])
    transitions = rng.normal(size=(3, 3))
    potentials = rng.uniform(0.01, 1, (lengths.sum(), 3)).astype(np.float32)
    expected_marginals = []
    expected_transition_counts = np.zeros((3, 3))
    for chain in np.split(potentials, lengths.cumsum()[:-1]):
        paths = list(product(range(3), repeat=len(chain)))
        weights = np.array(
            [
                chain[range(len(chain)), path].prod()
                * np.exp(sum(transitions[transition] for transition in pairwise(path)))
                for path in paths
            ]
        )
        weights /= weights.sum()
        expected_marginals.append(np.tensordot(weights, np.eye(3)[np.array(paths)], 1))
        for path, weight in zip(paths, weights):
            for transition in pairwise(path):
                expected_transition_counts[transition] += weight
    marginals, transition_counts = language.forward_backward(
        potentials, lengths, transitions
    )
    np.testing.assert_allclose(marginals, np.concatenate(expected_marginals), atol=1e-5)
    np.testing.assert_allclose(transition_counts, expected_transition_counts, atol=1e-4)


def test_detects_language_switches_at_exact_word_offsets(spark, model):
    text = " ".join(
        [
            generate_text(901, 12, "bb"),
            generate_text(902, 30, "cc"),
            generate_text(903, 8, "bb"),
        ]
    )
    documents = create_local_df(spark, [(text,)], "text string")
    (prediction,) = language.predict_languages(documents, model).collect()
    assert prediction.lang_pred == "cc" and prediction.score == pytest.approx(
        0.6, abs=0.03
    )
    assert prediction.lang_spans == [(0, 12, "bb"), (12, 30, "cc"), (42, 8, "bb")]
    assert (np.diag(model.transitions) > model.transitions.mean(axis=1)).all()


def test_labels_edge_case_rows_in_small_batches(spark, model, monkeypatch):
    monkeypatch.setattr(language, "BYTES_PER_SLICE", 200)
    input_rows = EDGE_CASE_ROWS + [(1, "kalo" * 50_000, None, None)]
    predictions = rows(
        language.predict_languages(
            make_corpus(spark, input_rows, "score").coalesce(1), model
        )
    )
    assert Counter(map(own_columns, predictions)) == Counter(input_rows)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] == "aa" and 0.5 < row["score"] <= 1
            assert sum(span["words"] for span in row["lang_spans"]) == len(
                row["text"].split()
            )
        else:
            assert (row["lang_pred"], row["score"], row["lang_spans"]) == (
                "und",
                0,
                None,
            )


def test_predictions_are_independent_of_word_form_batch_size(model, monkeypatch):
    texts = pa.array(
        [
            f"{generate_text(n, 9, 'aa')} 42 {generate_text(n, n, 'cc')}"
            for n in range(1, 20)
        ]
    )
    expected = language.predict_batch(model, texts)
    monkeypatch.setattr(language, "FORMS_PER_SLICE", 7)
    assert language.predict_batch(model, texts) == expected


def test_held_out_predictions_are_accurate_despite_corrupted_labels(
    spark, data_root, tmp_path
):
    documents = rows(spark.read.parquet(str(data_root / "sf0.001/documents.parquet")))
    held_out_ids = {
        row["doc_id"] for row in documents if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    corrupted_rows = [
        (
            row["doc_id"],
            row["text"],
            "lie" if row["doc_id"] in held_out_ids else row["lang"],
            None,
        )
        for row in documents
    ]
    create_local_df(spark, corrupted_rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = {
        row.doc_id: row
        for row in language.identify_languages(spark, str(tmp_path)).collect()
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    true_labels = {row["doc_id"]: row["lang"] for row in documents}
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.97
    )


def test_filter_drops_only_texts_without_dominant_language(spark):
    multilingual_text = " ".join(
        generate_text(n, 20, lang) for n, lang in enumerate(["aa", "bb", "cc"])
    )
    valid_rows = make_typical_rows(90)
    filtered_df = language.filter_by_language_score(
        make_corpus(
            spark,
            [*valid_rows, *EDGE_CASE_ROWS[:4], (99, multilingual_text, None, None)],
        )
    )
    assert Counter(map(own_columns, rows(filtered_df))) == Counter(valid_rows)


def test_no_usable_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    documents = make_corpus(spark, [(1, "kalo", None, None), (2, "42", "aa", None)])
    model = language.train_language_model(documents)
    predictions = language.predict_languages(documents, model).collect()
    assert {row.lang_pred for row in predictions} == {"und"}
    assert [
        row.doc_id for row in language.filter_by_language_score(documents).collect()
    ] == [1]
