import hashlib
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import infilling
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_typical_rows,
    own_columns,
    generate_text,
)
from tests.support import assert_same_rows, rows

UNIT_PATTERNS = {"character": r"(?s).", "word": r"(?a)\A\s+|\S+\s*", "line": r".*\n|.+"}
NEW_COLUMNS = ("units", "form", "prefix_chars", "middle_chars", "fim_text")


def make_edge_case_rows() -> list[tuple]:
    texts = [
        "<P>",
        "a <M",
        "<<S",
        "S>x<",
        "x" * 20_000,
        "😀" * 5_000,
        " \n" * 3_000,
        "é",
    ]
    texts += [
        generate_text(1, 900)[:offset] + "<S>" + generate_text(2, 9)
        for offset in range(0, 4_000, 61)
    ]
    texts += [
        "\n".join(generate_text(n * line, line % 30, "cc") for line in range(99))
        for n in range(20)
    ]
    return [(3000 + n, text, None, None) for n, text in enumerate(texts)]


def reference_fim_split(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[unit], text)
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if hash_values[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_fim_splits_match_reference_implementation(spark, unit):
    input_rows = make_typical_rows(100) + EDGE_CASE_ROWS + make_edge_case_rows()
    documents = make_corpus(spark, input_rows, *NEW_COLUMNS, "cuts", "digest")
    actual = rows(infilling.apply_fill_in_middle(documents, unit=unit))
    assert Counter(
        (*own_columns(row), *map(row.get, NEW_COLUMNS)) for row in actual
    ) == Counter((*row, *reference_fim_split(*row[:2], unit)) for row in input_rows)
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}


def test_text_round_trips_with_custom_sentinels(spark):
    sentinels = infilling.Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    texts = ["<|pre|", "|><|suf", "<|mid|> taken", "<" * 9] * 9
    input_rows = (
        EDGE_CASE_ROWS
        + make_edge_case_rows()
        + [(n, text, None, None) for n, text in enumerate(texts)]
    )
    fim_df = infilling.apply_fill_in_middle(
        make_corpus(spark, input_rows), 100, 50, sentinels=sentinels
    )
    restored = infilling.restore_original_text(
        F.col("fim_text"), F.col("form"), sentinels
    )
    for row in rows(fim_df.withColumn("restored", restored)):
        assert row["restored"] == (row["text"] or "")
        assert (row["form"] == "plain") == (not row["text"] or "<|mid|>" in row["text"])
    with pytest.raises(ValueError):
        infilling.Sentinels("aba", "<S>", "<M>")


def test_shared_passage_reuses_cached_chunks_at_different_offset():
    passage = generate_text(7, 4_000).encode()
    finder = infilling.SplitPointFinder("character", infilling.Sentinels())
    finder.cuts(passage, (1, 2))
    initial_cache_size = len(finder.memo)
    finder.cuts(b"Another opening. " + passage, (1, 2))
    assert initial_cache_size > 20 and len(finder.memo) <= initial_cache_size + 2


def test_detects_sentinel_across_chunk_boundary_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(infilling, "MEMO_BYTES", 3_000)
    monkeypatch.setattr(infilling, "MAX_CHUNK", 200)
    finder = infilling.SplitPointFinder("character", infilling.Sentinels())
    rng = random.Random(0)
    num_split_sentinels = 0
    for offset in range(150, 450):
        content = b"x" * offset + b"<M>" + rng.randbytes(200).hex().encode()
        boundaries = infilling.find_chunk_boundaries(content)
        num_split_sentinels += bool({offset + 1, offset + 2} & set(boundaries))
        assert all(end - start <= 200 for start, end in pairwise(boundaries))
        assert finder.cuts(content, (300, 7)) == (len(content), True, 7, 300)
        assert sum(map(len, finder.memo)) <= 3_000
    assert num_split_sentinels


@pytest.mark.parametrize("window", [1, 700, 5_000])
def test_chunk_boundaries_are_independent_of_window_size(monkeypatch, window):
    content = (
        generate_text(3, 4_000) + "x" * 9_000 + "😀" * 3_000 + generate_text(4, 900)
    ).encode()
    expected = infilling.find_chunk_boundaries(content)
    monkeypatch.setattr(infilling, "WINDOW_BYTES", window)
    assert len(expected) > 30 and infilling.find_chunk_boundaries(content) == expected


def test_chunking_peak_memory_stays_below_input_size():
    content = random.Random(0).randbytes(2**23).hex().encode()
    tracemalloc.start()
    boundaries = infilling.find_chunk_boundaries(content)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert boundaries[-1] == len(content) and peak < len(content)


def test_manifest_matches_reference_sql(spark, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    make_corpus(
        spark, make_typical_rows(200) + EDGE_CASE_ROWS + make_edge_case_rows(), "n"
    ).write.parquet(path)
    conn = duckdb.connect()
    conn.read_parquet(f"{path}/*.parquet").create_view("documents")
    expected = conn.sql(infilling.INFILLING_MANIFEST_SQL).to_arrow_table().to_pylist()
    assert_same_rows(rows(infilling.infilling_manifest(spark, str(tmp_path))), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(infilling.apply_fill_in_middle(make_corpus(spark, []))) == []
