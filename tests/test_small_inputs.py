"""Tests that jobs complete with sensible results on empty or minimal input."""

import pytest

from reviewlens.cli import JOBS
from reviewlens.sources import schemas
from tests.support import create_local_df, rows, copy_tables_with_overrides


@pytest.fixture(scope="module")
def wordless(data_dir, tmp_path_factory) -> str:
    """Return an input directory with one synthetic review that is empty after cleaning."""
    reviews = [
        {"row_id": 1, "product_code": "ODDPRODUCT", "review": "😍", "rating": "5"}
    ]
    return copy_tables_with_overrides(
        data_dir, tmp_path_factory.mktemp("wordless"), reviews=reviews
    )


@pytest.mark.parametrize(
    "name, expected_rows",
    [
        ("run_all_stages", 7),
        ("lda_topic_terms", 0),
        ("product_topic_models", 0),
        ("word_frequencies", 0),
        ("approx_similar_reviews", 0),
        ("project_review_vectors", 1),
        ("wide_topic_model", 0),
        ("update_lda_topics", 0),
        ("learned_review_language", 1),
    ],
)
def test_single_review_without_words(spark, wordless, name, expected_rows):
    assert len(rows(JOBS[name](spark, wordless))) == expected_rows


@pytest.mark.parametrize(
    "name",
    [
        "update_search_index",
        "compact_search_index",
        "withdraw_indexed_reviews",
        "stream_drop_recent_repeats",
        "preprocess_report",
    ],
)
def test_empty_reviews_table(spark, data_dir, tmp_path, name):
    input_dir = copy_tables_with_overrides(data_dir, tmp_path, reviews=None)
    create_local_df(spark, [], schemas.REVIEWS).write.parquet(
        f"{input_dir}/reviews.parquet"
    )
    actual = rows(JOBS[name](spark, input_dir))
    assert [row["raw_rows"] for row in actual] == [0] * (name == "preprocess_report")


def test_feature_neighbors_without_pretrained_vectors(spark, data_dir, tmp_path):
    reviews = [
        {"row_id": n, "product_code": "P", "review": f"battery lasts {n}"}
        for n in range(3)
    ]
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path, reviews=reviews, word_vectors=None
    )
    (actual,) = rows(JOBS["feature_word_neighbours"](spark, input_dir))
    assert (actual["feature"], actual["model"], actual["neighbour"]) == (
        "battery",
        "learned",
        "lasts",
    )


def test_preprocessing_without_any_word_lists(spark, data_dir, tmp_path):
    reviews = [{"row_id": 1, "product_code": "P", "review": "The batteries are fine"}]
    omitted_tables = dict.fromkeys(
        ["stop_words", "translations", "word_forms", "entity_names"]
    )
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path, reviews=reviews, **omitted_tables
    )
    (actual,) = rows(JOBS["preprocess_reviews"](spark, input_dir))
    assert (actual["language"], actual["lemmatized_text"]) == ("en", "batteries fine")
