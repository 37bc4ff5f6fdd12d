"""Tests for sequence decoding, capitalised names, keyword joins and self-trained language detection.

The reviews and keywords in this module are synthetic.
"""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import entities, keywords, languages, preprocessing
from tests.support import JobOutput, index_by, group_by, create_local_df, rows

IOB_TAGS = ["B-GPE", "B-PERSON", "I-GPE", "I-PERSON", "O"]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    valid_transitions = [
        [entities.is_valid_transition(prev_tag, tag) for tag in IOB_TAGS]
        for prev_tag in [*IOB_TAGS, "O"]
    ]
    transition_scores = np.where(valid_transitions, rng.normal(size=(6, 5)), -np.inf)
    lengths = rng.integers(0, 6, 60)
    emission_scores = rng.normal(size=(lengths.sum(), 5)) * 2

    expected = []
    for sentence_scores in np.split(emission_scores, lengths.cumsum()[:-1]):

        def score_sequence(labels: tuple) -> float:
            return sum(
                transition_scores[pair] for pair in pairwise((5, *labels))
            ) + sum(row[label] for row, label in zip(sentence_scores, labels))

        expected += max(
            product(range(5), repeat=len(sentence_scores)), key=score_sequence
        )
    assert (
        entities.viterbi(emission_scores, lengths, transition_scores).tolist()
        == expected
    )
    assert expected != emission_scores.argmax(axis=1).tolist()


def test_decoding_has_no_invalid_transitions_and_outperforms_per_token_tagging(
    spark, data_root, tmp_path
):
    tagged_tokens = rows(
        entities.decode_entity_marks(spark, str(data_root / "sf0.01"), str(tmp_path))
    )

    def count_invalid_transitions(column: str) -> int:
        return sum(
            not entities.is_valid_transition(*pair)
            for tokens in group_by(tagged_tokens, "sentence_id").values()
            for pair in pairwise(
                [
                    "O",
                    *(
                        row[column]
                        for row in sorted(tokens, key=lambda row: row["token_no"])
                    ),
                ]
            )
        )

    assert (
        count_invalid_transitions("decoded_iob")
        == 0
        < count_invalid_transitions("predicted_iob")
    )
    report = index_by(
        JobOutput(spark, tmp_path, "sequence_recognizer").report_rows, "marks"
    )
    assert report["decoded_iob"]["span_f1"] > report["predicted_iob"]["span_f1"] > 0.5


def reference_labels(texts: list[str | None], keyword_rows: list[tuple]) -> list[tuple]:
    first_positions = {label: position for position, label, _ in reversed(keyword_rows)}
    label_keyword_pairs = list(
        dict.fromkeys((label, word.lower()) for _, label, word in keyword_rows if word)
    )
    expected = []
    for text_id, text in enumerate(texts):
        matches, lowercased = {}, (text or "").lower()
        for label, keyword in label_keyword_pairs:
            if keyword in lowercased:
                matches.setdefault(label, []).append(keyword)
        for label_no, label in enumerate(
            sorted(matches, key=first_positions.get), start=1
        ):
            expected.append((text_id, label, label_no, tuple(matches[label])))
    return expected


@pytest.mark.parametrize("count, lowered", [(100_000, False), (300, True)])
def test_keyword_join_matches_nested_loop_reference(
    spark, lower_limits, capsys, count, lowered
):
    lower_limits({"keywords.PIECE_BYTES": 16})
    if lowered:
        lower_limits({"scaling.MAX_BROADCAST_BYTES": 0, "scaling.ROWS_PER_KEY": 50})
    rng = random.Random(count)

    def make_random_text(size: int) -> str:
        return "".join(rng.choices("abcDé😀 .", k=size))

    texts = [make_random_text(rng.randrange(200)) for _ in range(40)] + [
        None,
        "",
        "AAAA",
    ]
    words = ["", None, "a", "aa", "AA", texts[1][5:70]]
    words += [make_random_text(n % 12 + 1) for n in range(count)]
    labels = [None, *(f"label {n}" for n in range(30))]
    keyword_rows = [
        (position, rng.choice(labels), word) for position, word in enumerate(words)
    ]
    texts_df = create_local_df(
        spark, list(enumerate(texts)), "text_id int, text string"
    )
    keywords_df = create_local_df(spark, keyword_rows, keywords.KEYWORDS_SCHEMA)

    actual = keywords.label_texts(texts_df, keywords_df, ["text_id"]).collect()
    assert Counter((*row[:3], tuple(row.keywords)) for row in actual) == Counter(
        reference_labels(texts, keyword_rows)
    )
    keywords.find_keywords(texts_df, keywords_df, ["text_id"]).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_empty_keyword_table_returns_no_labels(spark):
    texts_df = create_local_df(spark, [(1, "text")], "text_id int, text string")
    assert keywords.label_texts(
        texts_df, keywords.build_keyword_table(spark, {}), ["text_id"]
    ).isEmpty()


def test_language_detector_accuracy_on_held_out_reviews(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = index_by(
        rows(languages.learned_review_language(spark, data_dir)), "row_id"
    )
    for row in rows(preprocessing.detect_review_language(spark, data_dir)):
        prediction = predictions[row["row_id"]]
        assert prediction["known_language"] == (
            row["language"] if row["hits"] >= 2 else None
        )
        assert (prediction["language"] == "unknown") == (row["language"] == "unknown")
        assert (prediction["blind_language"] is not None) == prediction["held_out"]

    labelled = [row for row in predictions.values() if row["known_language"]]
    held_out = [row for row in labelled if row["held_out"]]
    assert 0.15 <= len(held_out) / len(labelled) <= 0.25
    by_language = group_by(held_out, "known_language")
    large_groups = {
        code: group for code, group in by_language.items() if len(group) >= 20
    }
    assert len(large_groups) > 1
    for code, group in large_groups.items():
        assert sum(row["language"] == code for row in group) >= 0.9 * len(group)
        assert sum(row["blind_language"] == code for row in group) >= 0.8 * len(group)


def test_language_detector_defaults_to_english_without_training_data(spark):
    empty_df = create_local_df(spark, [], "known_language string, review string")
    texts_df = create_local_df(spark, [("hola amigos",), (None,)], "review string")
    result_df = languages.with_language(
        texts_df, F.col("review"), languages.fit_detector(empty_df), "code"
    )
    assert [row.code for row in result_df.collect()] == ["en", "en"]
