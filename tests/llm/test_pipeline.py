import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reviewlens.llm import packing, screening
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_typical_rows,
    own_columns,
    generate_text,
)
from tests.support import create_local_df, rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    valid_rows = make_typical_rows(60)
    duplicate_rows = [
        (2000, *valid_rows[0][1:]),
        (2001, generate_text(1004, 9_000).upper(), "aa", "src1"),
    ]
    documents = make_corpus(
        spark,
        valid_rows + EDGE_CASE_ROWS + duplicate_rows,
        "kept",
        "score",
        "fingerprint",
        "offset",
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    ids_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == documents.dtypes
        ids_by_stage[name] = Counter(own_columns(row)[0] for row in rows(stage_df))
    input_ids = Counter(row[0] for row in valid_rows + EDGE_CASE_ROWS + duplicate_rows)
    assert input_ids - ids_by_stage["language_id"] == Counter(
        [1000, 1001, 1002, 1003, None]
    )
    assert ids_by_stage["language_id"] - ids_by_stage["exact_dedup"] == Counter(
        [0, 1005, 1005]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["simhash_dedup"] == Counter(
        [2001]
    )
    mixed_ids = ids_by_stage["source_mix"]
    deduped_ids = ids_by_stage["simhash_dedup"]
    assert (
        mixed_ids.total() > deduped_ids.total()
        and mixed_ids <= deduped_ids + deduped_ids
    )

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}"
    )
    expected, actual = Counter(), Counter()
    for row in rows(stage_df):
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            expected[
                row["doc_id"], chunk_index, tuple(token_ids[start : start + 4096])
            ] += 1
    for sequence in sequences:
        tokens = np.frombuffer(sequence.token_ids, f"<u{sequence.id_bytes}")
        assert len(tokens) <= 4096
        chunks = (
            tuple(chunk.tolist()) for chunk in np.split(tokens, sequence.offsets[1:])
        )
        actual.update(zip(sequence.doc_ids, sequence.pieces, chunks))
    assert actual == expected


def test_classify_urls_handles_empty_input_and_empty_blocklist(spark):
    empty_df = create_local_df(spark, [], "url string")
    single_url_df = create_local_df(spark, [("http://a.test",)], "url string")
    assert screening.classify_urls(empty_df, single_url_df).collect() == []
    assert [
        row.verdict
        for row in screening.classify_urls(single_url_df, empty_df).collect()
    ] == ["allow"]
