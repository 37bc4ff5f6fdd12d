"""Tests for running, resuming and rebuilding pipeline stages, using synthetic reviews."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens.cli import JOBS
from reviewlens.plans import stages
from reviewlens.sources import storage
from reviewlens.sources.storage import InputError
from tests.support import (
    JobOutput,
    assert_same_rows,
    index_by,
    group_by,
    select_columns,
    rows,
    copy_tables_with_overrides,
)

SAMPLE_REVIEWS = [
    {
        "row_id": 1,
        "product_code": "P",
        "review": "Good battery. Nice screen. Poor box.",
    },
    {"row_id": 2, "product_code": "P", "review": "Bad battery and bad screen"},
    {"row_id": 3, "product_code": "P", "review": "Bad battery and bad screen"},
    {"row_id": 4, "product_code": "P", "review": "ok"},
    {"row_id": 5, "product_code": "Q", "review": None},
]


@pytest.fixture
def folders(data_dir, tmp_path) -> tuple[str, str]:
    """Return the input and output directories. The input reviews have no rating or date columns."""
    questions = [
        {"question_id": 1, "product_code": "P", "question": "Any battery problem?"}
    ]
    input_dir = copy_tables_with_overrides(
        data_dir, tmp_path / "in", reviews=SAMPLE_REVIEWS, questions=questions
    )
    return input_dir, str(tmp_path / "out")


def test_latest_stage_statistics(spark, data_dir, stated):
    columns = "product_code total_reviews avg_rating positive_pct neutral_pct negative_pct".split()
    expected = [
        select_columns(verdict, *columns)
        | {"stage_used": "sentiment", "topics_found": None}
        for verdict in stated("product_verdicts")
    ]
    assert_same_rows(rows(stages.latest_stage_statistics(spark, data_dir)), expected)


def test_downstream_stages_handle_missing_stages_and_columns(spark, folders):
    JOBS["preprocess_reviews"](spark, *folders)
    report = JobOutput(spark, folders[1], "preprocessed").report
    assert (report["missing_rows"], report["duplicate_rows"], report["kept_rows"]) == (
        1,
        1,
        3,
    )
    assert (report["valid_ratings"], report["valid_dates"]) == (0, 0)
    (stats,) = rows(stages.latest_stage_statistics(spark, *folders))
    assert (stats["total_reviews"], stats["positive_pct"]) == (3, None)
    unfiltered_answers = index_by(
        rows(JOBS["answer_questions"](spark, *folders)), "row_id"
    )
    assert (
        unfiltered_answers.keys() == {1, 2, 4}
        and unfiltered_answers[1]["sentiment"] is None
    )

    JOBS["score_review_sentiment"](spark, *folders)
    lines_by_section = group_by(
        rows(JOBS["product_summary_report"](spark, *folders)), "section"
    )
    assert lines_by_section.keys() == {"overall", "pros", "cons"}
    assert "Average Rating: n/a/5.0" in [
        row["line"] for row in lines_by_section["overall"]
    ]


def test_interrupted_run_resumes(spark, folders):
    data_dir, output_dir = folders

    def load_latest():
        return storage.load_latest_stage(spark, output_dir, storage.STAGE_ORDER)

    stages.update_stage(spark, *folders, "preprocessed")
    first_version = storage.find_current_stage_version(
        spark, output_dir, "preprocessed"
    )
    # Simulate a run that fails midway, leaving a partial table and no report.
    load_latest()[1].limit(1).write.parquet(
        f"{storage.new_version_path(f'{output_dir}/sentiment')}/table"
    )
    assert load_latest()[0] == "preprocessed"

    stages.update_stage(spark, *folders, "preprocessed")
    stages.update_stage(spark, *folders, "sentiment")
    assert (
        storage.find_current_stage_version(spark, output_dir, "preprocessed")
        == first_version
    )
    stage, stage_df = load_latest()
    assert (stage, stage_df.count()) == ("sentiment", 3)

    # Corrupt the table to verify that loading falls back to the previous stage.
    for file in Path(JobOutput(spark, output_dir, "sentiment").path("table")).glob(
        "*.parquet"
    ):
        file.write_bytes(b"not parquet")
    assert load_latest()[0] == "preprocessed"

    # New input triggers a rebuild of the first stage, which invalidates its downstream stages.
    pq.write_table(
        pa.Table.from_pylist(SAMPLE_REVIEWS[:1]), f"{data_dir}/reviews.parquet"
    )
    stages.update_stage(spark, *folders, "preprocessed")
    assert load_latest()[1].count() == 1
    assert storage.find_current_stage_version(spark, output_dir, "sentiment") is None


def test_stage_is_rebuilt_when_input_files_change(spark, data_dir, tmp_path):
    def update_and_count_rows(source_dir: str) -> int:
        stages.update_stage(spark, source_dir, str(tmp_path / "out"), "preprocessed")
        return JobOutput(spark, tmp_path / "out", "preprocessed").report["kept_rows"]

    # Write this input first so that its files are older than any stage output.
    older_input_dir = copy_tables_with_overrides(
        data_dir, tmp_path / "older", reviews=SAMPLE_REVIEWS
    )
    input_dir = copy_tables_with_overrides(data_dir, tmp_path / "in", reviews=None)
    partition_dir = tmp_path / "in/reviews.parquet/y=1/m=1"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist(SAMPLE_REVIEWS[:1]), partition_dir / "a.parquet"
    )
    assert update_and_count_rows(input_dir) == 1
    pq.write_table(
        pa.Table.from_pylist(SAMPLE_REVIEWS[1:2]), partition_dir / "b.parquet"
    )
    assert update_and_count_rows(input_dir) == 2
    (partition_dir / "a.parquet").unlink()
    assert (
        storage.load_reusable_stage(
            spark, input_dir, str(tmp_path / "out"), "preprocessed"
        )
        is None
    )
    assert update_and_count_rows(input_dir) == 1
    assert update_and_count_rows(older_input_dir) == 3
