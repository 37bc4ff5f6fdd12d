"""Tests of job logic against hand-computed results, using synthetic reviews and word lists."""

import math

import pytest

from reviewlens.cli import JOBS
from reviewlens.operators import embeddings, sentiment
from tests.support import (
    index_by,
    group_by,
    create_local_df,
    rows,
    copy_tables_with_overrides,
)

# Sum of word valences and punctuation emphasis for each text; 'good' is 2 and 'bad' is -2.5.
TONES = {
    "good": 2,
    "very good": 2 + 0.293,
    "very plain good": 2 + 0.293 * 0.95,
    "very plain plain good": 2 + 0.293 * 0.9,
    "very plain plain plain good": 2,
    "very bad": -2.5 - 0.293,
    "slightly good": 2 - 0.293,
    "not good": 2 * -0.74,
    "not very good": (2 + 0.293) * -0.74,
    "not not good": 2 * 0.74 * 0.74,
    "good but bad": 2 * 0.5 - 2.5 * 1.5,
    "good!!": 2 + 2 * 0.292,
    "good!!!!!!": 2 + 4 * 0.292,
    "bad?": -2.5,
    "bad??": -2.5 - 2 * 0.18,
    "bad????": -2.5 - 0.96,
    "plain!!!": 0,
}
LANGUAGES = {
    "la casa": "es",
    "la the": "en",
    "la le": "fr",
    "xyz abc": "en",
    " a ": "unknown",
}
REVIEWS = {
    "TONES": list(TONES),
    "LANGUAGES": list(LANGUAGES),
    "WORDS": ["leaves policemen mice news", "New York City york city new yorker"],
    "STARS": ["one", "two", "three", "four", "five"],
    "MIXED": ["battery good", "Battery good", "battery bad", "screen plain"],
    "HAPPY": ["battery good", "battery very good"],
}
ROW_ID = {
    (product, text): 100 * n + position
    for n, (product, texts) in enumerate(REVIEWS.items())
    for position, text in enumerate(texts)
}
MIXED = [ROW_ID["MIXED", text] for text in REVIEWS["MIXED"]]
HAPPY = [ROW_ID["HAPPY", text] for text in REVIEWS["HAPPY"]]


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    ratings = dict(zip(REVIEWS["STARS"], "14455"))
    lexicon = [
        ("good", "valence", 2.0),
        ("bad", "valence", -2.5),
        ("very", "booster", 0.293),
        ("slightly", "booster", -0.293),
        ("not", "negation", 0.0),
    ]
    nouns = {
        "leaf": None,
        "leave": None,
        "policeman": None,
        "policemen": None,
        "mice": "mouse",
    }
    stop_words = [("the", "en"), ("la", "es"), ("la", "fr"), ("le", "fr")]
    input_dir = copy_tables_with_overrides(
        data_dir,
        tmp_path_factory.mktemp("by_hand"),
        reviews=[
            {
                "row_id": row_id,
                "product_code": product,
                "review": text,
                "rating": ratings.get(text),
            }
            for (product, text), row_id in ROW_ID.items()
        ],
        sentiment_lexicon=[
            dict(zip(("word", "kind", "weight"), entry)) for entry in lexicon
        ],
        stop_words=[{"word": word, "lang": lang} for word, lang in stop_words],
        word_forms=[
            {"word": w, "pos_tag": "NN", "base_form": base} for w, base in nouns.items()
        ],
        entity_names=[
            {"phrase": phrase, "entity_type": "GPE"}
            for phrase in ("new york", "new york city", "york city")
        ],
        questions=[{"question_id": 1, "product_code": "MIXED", "question": "Battery?"}],
    )
    return lambda name, **options: rows(JOBS[name](spark, input_dir, **options))


def test_boosters_negation_contrast_and_emphasis(run):
    actual = index_by(run("lexicon_sentiment"), "row_id")
    assert {text: actual[ROW_ID["TONES", text]]["compound"] for text in TONES} == {
        text: round(total / math.sqrt(total * total + 15), 4)
        for text, total in TONES.items()
    }


def test_language_ties_prefer_english_then_alphabetical_order(run):
    actual = index_by(run("detect_review_language"), "row_id")
    assert {
        text: actual[ROW_ID["LANGUAGES", text]]["language"] for text in LANGUAGES
    } == LANGUAGES


def test_lemmatizer_prefers_shortest_then_first_lemma(run):
    actual = index_by(run("lemmatize_reviews"), "row_id")[
        ROW_ID["WORDS", REVIEWS["WORDS"][0]]
    ]
    assert actual["lemmatized_text"] == "leaf policeman mouse news"


def test_box_plot_whiskers_exclude_outliers(run):
    # For ratings 1, 4, 4, 5, 5, the 1.5 * IQR fences are 2.5 and 6.5.
    (box_stats,) = run("rating_box_by_sentiment")
    stat_columns = "q1 median q3 whisker_low whisker_high outliers".split()
    assert [box_stats[name] for name in stat_columns] == [4, 4, 5, 4, 5, 1]


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    values = [(value,) for value in (0.0, 0.01, 0.0199, 0.28, 0.29, 0.3)]
    bins = rows(
        sentiment.histogram(
            create_local_df(spark, values, "compound double"), "compound", []
        )
    )
    non_empty_bins = {row["bin_no"]: row["reviews"] for row in bins if row["reviews"]}
    assert len(bins) == 30 and non_empty_bins == {0: 1, 1: 2, 28: 1, 29: 2}


@pytest.mark.parametrize("other_words, scores", [(157, []), (158, [161 / 16])])
def test_phrase_score_must_exceed_ten(spark, other_words, scores):
    # Both words and their bigram occur four times: (4 - 3) * (3 + other_words) / (4 * 4).
    texts = [["x", "y"]] * 4 + [[f"w{n}"] for n in range(other_words)]
    schema = "row_id bigint, lemmatized_tokens array<string>"
    reviews = create_local_df(spark, list(enumerate(texts)), schema)
    assert [row["score"] for row in rows(embeddings.score_phrases(reviews))] == scores


def test_search_breaks_ties_by_row_id_and_pads_with_unmatched_reviews(run):
    # Of four reviews, three have 'battery'; two of those also have 'good' and 'battery good'.
    battery_idf = math.log(5 / 4) + 1
    good_idf = math.log(5 / 3) + 1
    tied_score = battery_idf / math.sqrt(battery_idf**2 + 2 * good_idf**2)
    hits = sorted(run("search_reviews"), key=lambda row: row["rank_no"])
    assert [row["row_id"] for row in hits] == [MIXED[2], MIXED[0], MIXED[1], MIXED[3]]
    assert [row["score"] for row in hits] == pytest.approx(
        [1, tied_score, tied_score, 0]
    )


def test_answers_are_filtered_by_question_sentiment_unless_no_review_matches(run):
    questions = ["Any battery problem?", "Is the battery the best?", "Battery?"]
    results = run("answer_standard_questions", questions=questions)
    results.sort(key=lambda row: row["answer_no"])
    answers = {
        key: [row["row_id"] for row in group]
        for key, group in group_by(results, "product_code", "question").items()
    }
    assert answers.keys() == {
        (product, question) for product in REVIEWS for question in questions
    }
    assert [answers["MIXED", question] for question in questions] == [
        [MIXED[2]],
        MIXED[:2],
        [MIXED[2], MIXED[0], MIXED[1]],
    ]
    assert answers["HAPPY", questions[0]] == HAPPY
