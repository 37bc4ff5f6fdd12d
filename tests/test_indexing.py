"""Tests for the incremental search index and the pruned search shared by all indexes."""

import re
from datetime import UTC, datetime
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reviewlens.operators import indexing, preprocessing, questions
from reviewlens.sources import storage
from tests.support import (
    SCHEMAS,
    index_by,
    create_local_df,
    rows,
    copy_tables_with_overrides,
)

REVIEWS_SCHEMA = "row_id bigint, product_code string, review string"
# Synthetic reviews. The second batch contains a duplicate with a lower id, and a term
# ('strap') that enters the vocabulary and so changes the weights of an earlier review.
FIRST_BATCH = [
    (10, "A", "Good battery, weak strap"),
    (11, "A", "good battery"),
    (12, "B", "loud fan"),
]
SECOND_BATCH = [
    (3, "A", "good battery"),
    (20, "A", "The strap broke"),
    (21, "A", " "),
    (22, "C", "😀"),
]


def connect_as_of_month(
    data_dir: str, year: int, month: int
) -> duckdb.DuckDBPyConnection:
    """Open the input tables in DuckDB, with reviews up to the given month and that month's questions."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    filters = {
        "reviews": f"date_trunc('month', scraped_at) <= make_date({year}, {month}, 1)",
        "questions": f"date_trunc('month', asked_at) = make_date({year}, {month}, 1)",
    }
    for table in SCHEMAS:
        relation = conn.read_parquet(f"{data_dir}/{table}.parquet")
        relation.filter(filters.get(table, "true")).create_view(table)
    return conn


def test_incremental_add_handles_stripes_failed_write_and_duplicate_rows(
    spark, data_dir, tmp_path, lower_limits, monkeypatch, capsys
):
    lower_limits({"indexing.REVIEWS_PER_STRIPE": 1, "scaling.MAX_BROADCAST_BYTES": 0})
    index = indexing.IncrementalIndex(spark, f"{tmp_path}/it's", buckets=5)
    index.add(create_local_df(spark, FIRST_BATCH, REVIEWS_SCHEMA), data_dir, period=1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(indexing.IncrementalIndex, "_write_state", lambda *_: 1 / 0)
        index.add(
            create_local_df(spark, SECOND_BATCH, REVIEWS_SCHEMA), data_dir, period=2
        )
    index.add(
        create_local_df(spark, SECOND_BATCH + FIRST_BATCH[:1], REVIEWS_SCHEMA),
        data_dir,
        period=2,
    )

    queries = [(n, "A", ["strap"], n) for n in range(3)] + [
        (3, "B", ["fan"], 9),
        (4, "C", [], 1),
    ]
    queries_df = create_local_df(
        spark,
        queries,
        "question_id int, product_code string, query_words array<string>, period int",
    )
    hits = index.search(queries_df).orderBy("question_id", "rank_no")
    # Review 10 ends up with 'good', 'battery', 'good battery' and 'strap', all with the same IDF.
    assert [
        (row.question_id, row.row_id, round(row.score, 9)) for row in hits.collect()
    ] == [
        *[(1, 10, 0), (1, 11, 0)],
        *[(2, 20, 1), (2, 10, 0.5), (2, 3, 0)],
        (3, 12, 0),
    ]

    schema = "product_code string, term string, stripes long"
    query_terms_df = create_local_df(spark, [("A", "strap", 1)], schema)
    index.postings_of(query_terms_df, index.segments()).explain()
    plan = capsys.readouterr().out
    assert "SelectedBucketsCount: 1 out of 5" in plan and "SortMergeJoin" in plan
    assert not re.search(r"(?s)Exchange.*FileScan parquet \S*postings", plan)


def test_large_vocabularies_join_postings_without_a_sort(
    spark, data_dir, tmp_path, lower_limits, capsys
):
    lower_limits({"scaling.MAX_PUSHED_KEYS": 1})
    index = indexing.IncrementalIndex(spark, str(tmp_path), buckets=2)
    index.add(
        create_local_df(spark, FIRST_BATCH + SECOND_BATCH, REVIEWS_SCHEMA), data_dir
    )
    shared_terms = ["good", "battery", "good battery"]
    expected = {(3, term): 3**-0.5 for term in shared_terms} | {(20, "strap"): 1}
    expected |= {(10, term): 0.5 for term in [*shared_terms, "strap"]}
    for join_strategy in ("ShuffledHashJoin", "SortMergeJoin"):
        if join_strategy == "SortMergeJoin":
            lower_limits({"indexing.LISTS_PER_TASK": 1})
        weights = index.weights()
        weights.explain()
        assert f"{join_strategy} [posting_list" in capsys.readouterr().out
        actual = index_by(rows(weights), "row_id", "term")
        assert {key: row["weight"] for key, row in actual.items()} == pytest.approx(
            expected
        )


def test_withdrawn_reviews_are_excluded_from_weights_and_not_reindexed(
    spark, data_dir, tmp_path, lower_limits
):
    lower_limits({"indexing.REVIEWS_PER_STRIPE": 1})
    index = indexing.IncrementalIndex(spark, str(tmp_path), buckets=2)
    index.add(
        create_local_df(spark, FIRST_BATCH + SECOND_BATCH, REVIEWS_SCHEMA),
        data_dir,
        period=1,
    )
    # Covers an indexed text under a different id, a product's only review, and a text not yet indexed.
    withdrawn = [
        (99, "A", "The strap broke"),
        (12, "B", "loud fan"),
        (40, "A", "strap"),
        (7, "A", None),
    ]
    index.withdraw(
        create_local_df(spark, withdrawn, REVIEWS_SCHEMA), data_dir, period=2
    )
    index.withdraw(
        create_local_df(spark, withdrawn, REVIEWS_SCHEMA), data_dir, period=2
    )
    assert len(index.segments()) == 2
    index.add(
        create_local_df(spark, [*withdrawn, (41, "A", "new strap")], REVIEWS_SCHEMA),
        data_dir,
        period=3,
    )

    queries = [(n, "A", ["strap"], n) for n in (1, 2, 3)]
    queries += [(4, "A", ["battery"], 2), (5, "B", ["fan"], 1), (6, "B", ["fan"], 3)]
    queries_df = create_local_df(
        spark,
        queries,
        "question_id int, product_code string, query_words array<string>, period int",
    )
    hits = index.search(queries_df).orderBy("question_id", "rank_no")
    # 'strap' is out of vocabulary while only one review has it, so reviews 3 and 10 have the same three terms.
    assert [
        (row.question_id, row.row_id, round(row.score, 3)) for row in hits.collect()
    ] == [
        *[(1, 20, 1), (1, 10, 0.5), (1, 3, 0)],
        *[(2, 3, 0), (2, 10, 0)],
        *[(3, 41, 1), (3, 10, 0.5), (3, 3, 0)],
        *[(4, 3, 0.577), (4, 10, 0.577)],
        (5, 12, 0),
    ]


def test_compaction_adds_buckets_as_index_grows_and_preserves_search_results(
    spark, data_dir, tmp_path, lower_limits, monkeypatch
):
    lower_limits({"indexing.REVIEWS_PER_BUCKET": 1})
    index = indexing.IncrementalIndex(spark, str(tmp_path), buckets=2)
    index.compact()
    index.add(create_local_df(spark, FIRST_BATCH, REVIEWS_SCHEMA), data_dir, period=1)
    assert index.layout(index.segments()).buckets == 2
    index.add(create_local_df(spark, SECOND_BATCH, REVIEWS_SCHEMA), data_dir, period=2)
    (compacted_path,), buckets, uncompacted = compacted_layout = index.layout(
        index.segments()
    )
    assert (buckets, uncompacted) == (7, [])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "write_report", lambda *_: 1 / 0)
        index.compact(buckets=3)
    assert index.layout(index.segments()) == compacted_layout

    # Corrupt the files superseded by compaction to verify that they are no longer read.
    for table_name in ("postings", "term_counts"):
        for file in tmp_path.glob(f"0*/{table_name}/*.parquet"):
            file.write_bytes(b"not parquet")
    index.add(
        create_local_df(spark, [(30, "B", "quiet fan")], REVIEWS_SCHEMA),
        data_dir,
        period=3,
    )
    assert index.layout(index.segments()).parts == [
        compacted_path,
        index.segments()[-1].folder,
    ]

    queries = [(1, "A", ["strap"], 1), (2, "A", ["strap"], 2), (3, "B", ["fan"], 3)]
    queries_df = create_local_df(
        spark,
        queries,
        "question_id int, product_code string, query_words array<string>, period int",
    )
    hits = index.search(queries_df).orderBy("question_id", "rank_no")
    assert [
        (row.question_id, row.row_id, round(row.score, 9)) for row in hits.collect()
    ] == [
        *[(1, 10, 0), (1, 11, 0)],
        *[(2, 20, 1), (2, 10, 0.5), (2, 3, 0)],
        *[(3, 12, 1), (3, 30, 1)],
    ]


@pytest.mark.parametrize(
    ("loose", "rows_each", "is_due"),
    [(15, 900, False), (16, 900, True), (255, 1, False), (256, 1, True)],
)
def test_compaction_of_large_index_is_deferred_for_small_batches(
    spark, tmp_path, loose, rows_each, is_due
):
    storage.write_report(
        spark, f"{tmp_path}/compacted/00000001_time_4", {"segments": 1}
    )
    sizes = [10_000] + [rows_each] * loose
    segments = [
        indexing.Segment(n, 0, 4, f"{size}x0", str(n)) for n, size in enumerate(sizes)
    ]
    assert indexing.IncrementalIndex(spark, str(tmp_path))._is_due(segments) == is_due


def test_search_prunes_postings_for_most_reviewed_product(spark, data_root):
    products = rows(questions.search_effort(spark, str(data_root / "sf0.01")))
    assert all(
        0 < row["postings_scored"] <= row["postings_matched"] for row in products
    )
    most_reviewed = max(products, key=itemgetter("documents"))
    assert most_reviewed["postings_scored"] < most_reviewed["postings_matched"]


def test_new_questions_reuse_answer_stage_index(spark, stated, data_dir, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "out")
    base_question = {
        "question_id": 1,
        "product_code": stated("dedup_reviews")[0]["product_code"],
        "asked_at": datetime(2025, 5, 1, tzinfo=UTC),
    }
    copy_tables_with_overrides(
        data_dir,
        input_dir,
        questions=[base_question | {"question": "Any battery problems?"}],
    )
    preprocessing.preprocess_reviews(spark, str(input_dir), output_dir)
    questions.answer_questions(spark, str(input_dir), output_dir)
    new_question = base_question | {"question_id": 2, "question": "How is the screen?"}
    pq.write_table(
        pa.Table.from_pylist([new_question]), input_dir / "questions.parquet"
    )
    answers = questions.answer_questions(spark, str(input_dir), output_dir)
    assert {row.question_id for row in answers.collect()} == {2}
    assert len(storage.list_completed_versions(spark, f"{output_dir}/stage_index")) == 1
