"""Tests for jobs that reuse persisted stages and saved models, or consolidate review sources.

All reviews, files and vectors defined here are synthetic test data.
"""

from collections import Counter
from datetime import UTC, datetime
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from reviewlens import cli
from reviewlens.operators import embeddings, similarity
from reviewlens.plans import intake, stages
from reviewlens.sources.storage import InputError
from tests.odd_rows import CSV_HEADER
from tests.support import (
    JobOutput,
    assert_same_rows,
    index_by,
    create_local_df,
    select_columns,
    rows,
    copy_tables_with_overrides,
)

REPORT_TABLES = """
    product_verdicts sentiment_distribution top_pros_cons topic_summaries extreme_reviews
    feature_sentiment monthly_review_trend
""".split()

FIELDS = "product_code reviewer rating review colour review_date title".split()


# Thresholds that force every lookup to use a salted join and every search to span multiple tiles.
LOW_LIMITS = {
    "scaling.MAX_BROADCAST_BYTES": 0,
    "scaling.MAX_INLINE_WORDS": 0,
    "scaling.ROWS_PER_KEY": 2,
    "similarity.VECTORS_PER_TILE": 3,
}

SAMPLE_REVIEWS = [
    {"row_id": n, "product_code": "PQ"[n % 2], "review": f"{feature} {sentiment} {n}"}
    for n, (feature, sentiment) in enumerate(
        product(["batteries", "screen", "strap"], ["good", "bad"] * 2)
    )
]


def has_text(review: str | None) -> bool:
    return bool(regex.search(r"\P{White_Space}", review or ""))


def make_export_record(file_id: int, *lines: str) -> dict:
    return {
        "file_id": file_id,
        "product_code": "P",
        "delivered_at": datetime(2025, 3, 1, tzinfo=UTC),
        "csv_text": "\n".join([CSV_HEADER, *lines]),
    }


def test_report_requires_sentiment_stage_but_not_topics(
    spark, data_dir, tmp_path, capsys
):
    reviews = [{"row_id": 1, "product_code": "P", "review": "The battery is terrible."}]
    input_dir = copy_tables_with_overrides(data_dir, tmp_path / "in", reviews=reviews)
    output_dir = str(tmp_path / "out")
    word_lists_dir = copy_tables_with_overrides(
        data_dir, tmp_path / "lists", reviews=None
    )
    command = ["report", "--input", word_lists_dir, "--output", output_dir]
    assert cli.main(command) == 1
    assert "Run the stage 'sentiment' first" in capsys.readouterr().err

    stages.update_stage(spark, input_dir, output_dir, "preprocessed")
    stages.update_stage(spark, input_dir, output_dir, "sentiment")
    assert cli.main(command) == 0
    job_output = JobOutput(spark, output_dir, "report_tables")
    assert job_output.report == {"products": 1, "stage_used": "sentiment"}
    (row,) = rows(job_output.read("dashboard"))
    assert (row["top_con"], row["worst_feature"]) == ("battery is terrible.", "battery")
    assert row["top_pro"] is row["latest_month"] is None
    assert row["main_topic"] is row["topic_summary"] is None


def test_deduplication_keeps_review_from_first_source(spark, data_dir, tmp_path):
    reviews = [{"row_id": 9, "product_code": "P", "review": "Fine", "reviewer": ""}]
    exports = [make_export_record(1, "Ann,5,Fine,,,", "Bo,1,fine,,,", "Cy,3, ,,,")]
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path, reviews=reviews, review_exports=exports
    )
    consolidated_df = intake.consolidate_review_sources(spark, input_dir)
    product_df = consolidated_df.filter(consolidated_df.product_code == "P").orderBy(
        "row_id"
    )
    assert product_df.select(
        "source", "reviewer", "review", "copies", "sources"
    ).collect() == [
        ("reviews", "", "Fine", 2, ["reviews", "exports"]),
        ("exports", "Bo", "fine", 1, ["exports"]),
    ]


def test_delivered_reviews_match_original_scores_and_are_scored_once(
    spark, data_dir, stated, tmp_path
):
    reviews_by_id = index_by(stated("preprocess_reviews"), "row_id")
    copied_ids = sorted(
        row_id for row_id, row in reviews_by_id.items() if row["cleaned_text"]
    )[:30]
    # The ratings differ from the originals, which must not affect any prediction.
    lines = [
        'Ann,1,"{}",,,'.format(
            reviews_by_id[row_id]["original_text"].replace('"', '""')
        )
        for row_id in copied_ids
    ]
    exports = [make_export_record(1, *lines, "Bo,5, ,,,")]
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path / "in", review_exports=exports
    )
    output_dir = tmp_path / "out"
    scored = rows(intake.score_delivered_reviews(spark, input_dir, str(output_dir)))

    model_outputs = [
        JobOutput(spark, output_dir, name)
        for name in ("sentiment_classifier", "topics")
    ]
    predictions = index_by(rows(model_outputs[0].read("predictions")), "row_id")
    topic_assignments = index_by(rows(model_outputs[1].read("table")), "row_id")
    expected = [
        {
            "file_id": 1,
            "record_no": record_no,
            "product_code": "P",
            "sentiment_label": 0,
        }
        | select_columns(predictions[row_id], "predicted", "confidence", "scores")
        | select_columns(
            topic_assignments[row_id], "cleaned_text", "dominant_topic", "topic_score"
        )
        for record_no, row_id in enumerate(copied_ids, start=1)
    ]
    assert_same_rows(scored, expected)

    exports.append(
        make_export_record(2, "Cy,,Great battery,,,", "Cy,,Great battery,,,")
    )
    pq.write_table(pa.Table.from_pylist(exports), f"{input_dir}/review_exports.parquet")
    second_run = rows(intake.score_delivered_reviews(spark, input_dir, str(output_dir)))
    assert Counter(row["file_id"] for row in second_run) == {1: len(copied_ids), 2: 2}
    for name, model_output in zip(("sentiment_classifier", "topics"), model_outputs):
        assert JobOutput(spark, output_dir, name).folder == model_output.folder


def test_delivered_reviews_get_default_scores_without_models(spark, data_dir, tmp_path):
    reviews = [{"row_id": 1, "product_code": "P", "review": "ok"}]
    exports = [make_export_record(1, "Ann,5,Great battery,,,")]
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path, reviews=reviews, review_exports=exports
    )
    (row,) = rows(intake.score_delivered_reviews(spark, input_dir))
    assert row["predicted"] is row["confidence"] is row["scores"] is None
    assert (row["sentiment_label"], row["dominant_topic"], row["topic_score"]) == (
        2,
        0,
        0.0,
    )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS], ids=["usual", "lowered"])
def test_vector_queries_handle_edge_cases(spark, lower_limits, limits):
    lower_limits(limits)
    vector_rows = [
        ("a", [2.0, 0.0]),
        ("b", [0.0, 3.0]),
        ("c", [1.0, 1.0]),
        ("d", [0.0, 0.0]),
    ]
    vectors_df = create_local_df(
        spark, vector_rows, "word string, embedding array<float>"
    )
    requests = [
        ("twice", ["a"], None, 1),
        ("twice", ["a"], [], 1),
        ("cancelled", ["c"], ["c"], 9),
        ("unknown", ["a", "A"], ["z"], 1),
        ("wordless", None, None, 1),
    ]
    requests_df = create_local_df(spark, requests, similarity.REQUEST_SCHEMA)
    results_df, unknown_words_df = similarity.answer_vector_queries(
        requests_df, vectors_df
    )
    assert sorted(results_df.collect()) == [
        ("cancelled", 1, "a", 0.0),
        ("cancelled", 2, "b", 0.0),
        ("cancelled", 3, "d", 0.0),
        ("twice", 1, "c", pytest.approx(np.sqrt(0.5))),
    ]
    assert unknown_words_df.collect() == [("unknown", ["A", "z"])]

    duplicate_names_df = create_local_df(
        spark, [("x", ["a"], [], 1), ("x", ["b"], [], 1)], requests_df.schema.toDDL()
    )
    with pytest.raises(InputError, match="a name of its own"):
        similarity.answer_vector_queries(duplicate_names_df, vectors_df)


def test_word_vectors_are_retrained_only_when_reviews_change(spark, data_dir, tmp_path):
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path / "in", reviews=SAMPLE_REVIEWS
    )

    def get_vocabulary_and_version() -> tuple[set[str], str]:
        vectors_df = embeddings.saved_word_vectors(
            spark, input_dir, str(tmp_path / "out")
        )
        vocabulary = {row["word"] for row in rows(vectors_df)}
        return vocabulary, JobOutput(spark, tmp_path / "out", "word_vectors").folder

    first_run = get_vocabulary_and_version()
    assert "strap" in first_run[0] and get_vocabulary_and_version() == first_run
    pq.write_table(
        pa.Table.from_pylist(SAMPLE_REVIEWS[:8]), f"{input_dir}/reviews.parquet"
    )
    assert get_vocabulary_and_version()[0] == first_run[0] - {"strap"}


def test_similar_reviews_are_unchanged_with_low_limits(
    spark, data_dir, tmp_path, lower_limits
):
    io_dirs = copy_tables_with_overrides(
        data_dir, tmp_path / "in", reviews=SAMPLE_REVIEWS
    ), str(tmp_path / "out")
    query_ids_df = create_local_df(spark, [(0,), (2,), (4,), (6,)], "row_id bigint")
    expected = rows(similarity.find_similar_reviews(spark, *io_dirs, query_ids_df))
    assert len(expected) == 20
    lower_limits(LOW_LIMITS)
    assert_same_rows(
        rows(similarity.find_similar_reviews(spark, *io_dirs, query_ids_df)), expected
    )


def test_delivered_review_scores_are_unchanged_with_low_limits(
    spark, data_dir, tmp_path, lower_limits
):
    lines = [
        "Ann,5,Good batteries,,,",
        "Bo,1,The screen is bad,,,",
        "Cy,1,The screen is bad,,,",
    ]
    exports = [make_export_record(1, *lines)]
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path / "in", reviews=SAMPLE_REVIEWS, review_exports=exports
    )
    first_run = rows(
        intake.score_delivered_reviews(spark, input_dir, str(tmp_path / "out"))
    )
    assert all(row["topic_score"] > 0 for row in first_run)

    lower_limits(LOW_LIMITS)
    pq.write_table(
        pa.Table.from_pylist([make_export_record(2, *lines)]),
        f"{input_dir}/review_exports.parquet",
    )
    second_run = rows(
        intake.score_delivered_reviews(spark, input_dir, str(tmp_path / "out"))
    )
    assert_same_rows(
        second_run, first_run + [row | {"file_id": 2} for row in first_run]
    )
