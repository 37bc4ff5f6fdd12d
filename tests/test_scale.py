"""Tests that the code paths for large or skewed data give the same results as the small-data paths."""

import re
import time
from collections import Counter
from contextlib import suppress
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from reviewlens.cli import JOBS
from reviewlens.operators.embeddings import (
    SkipGram,
    learn_word_vectors,
    mean_vectors,
    count_training_tasks,
)
from reviewlens.operators.questions import stored_index
from reviewlens.operators.scaling import (
    compare_in_tiles,
    add_global_row_number,
    checkpoint_and_clean_shuffles,
    skew_safe_join,
    sum_over_partitions,
)
from reviewlens.operators.similarity import (
    approximate_nearest_neighbors,
    sample_per_product,
)
from reviewlens.operators.taggers import is_holdout, token_features
from reviewlens.operators.topics import (
    fit_lda,
    compute_product_tfidf,
    build_product_vocabularies,
)
from tests.support import (
    assert_same_rows,
    index_by,
    group_by,
    create_local_df,
    rows,
    copy_tables_with_overrides,
)

NO_BROADCAST = {"scaling.MAX_BROADCAST_BYTES": 0, "scaling.ROWS_PER_KEY": 3}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which share one hot key."""
    key = F.when(F.col("id") < 10_000, -1).otherwise(F.floor(F.col("id") / 10))
    return (
        spark.range(30_000)
        .select(F.col("id").alias("row_id"), key.alias("key"))
        .checkpoint()
    )


def test_skew_safe_join_spreads_hot_key_across_partitions(
    spark, lopsided, lower_limits
):
    lookup = (
        lopsided.select("key")
        .distinct()
        .withColumn("double", F.col("key") * 2)
        .checkpoint()
    )
    lower_limits({"scaling.MAX_BROADCAST_BYTES": 0, "scaling.ROWS_PER_KEY": 100})
    # Disable auto-broadcast and AQE coalescing, which would mask the partition distribution.
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        joined = skew_safe_join(lopsided, lookup, ["key"]).filter(
            F.col("double") == F.col("key") * 2
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 5_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_safe_join_broadcasts_neither_side_above_size_limit(
    spark, lower_limits, capsys, how
):
    # Spark underestimates the size because it is based on the single row before the explode.
    keys = F.explode(F.sequence(F.col("id"), F.col("id") + 999)).alias("key")
    exploded_df = spark.range(1).select(F.col("id").alias("row_id"), keys).checkpoint()
    lower_limits({"scaling.MAX_BROADCAST_BYTES": 100})
    joined = skew_safe_join(
        exploded_df, exploded_df.select("key").distinct().checkpoint(), ["key"], how
    )
    # Run the query first: AQE replans at runtime once it finds that no key needs salting.
    assert len(joined.collect()) == 1_000
    joined.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "SortMergeJoin" in final_plan and "BroadcastHashJoin" not in final_plan


def test_tiles_are_bounded_and_cover_every_pair_once(lopsided):
    def count_tile_rows(left, right):
        return left.from_pydict({"lefts": [len(left)], "rights": [len(right)]})

    skewed_df = lopsided.filter(F.col("key") < 1_010)
    id_columns = ("row_id", "row_id")
    schema = "lefts bigint, rights bigint"
    tiles = compare_in_tiles(
        skewed_df, skewed_df, ["key"], id_columns, 2_000, count_tile_rows, schema
    ).collect()
    assert max(map(max, tiles)) < 2_200
    assert (
        sum(left_count * right_count for left_count, right_count in tiles)
        == 10_000**2 + 10 * 10**2
    )


def test_large_vocabularies_are_truncated_to_exact_top_terms(spark):
    terms = [f"t{n:04}" for n in range(2_000)]
    documents = [(1, "P", terms), (2, "P", terms + terms[1_000:])]
    df = create_local_df(
        spark, documents, "row_id bigint, product_code string, terms array<string>"
    )
    vocabulary = {
        row.term for row in build_product_vocabularies(df, size=1_500).collect()
    }
    assert vocabulary == {*terms[1_000:], *terms[:500]}


def test_tfidf_shuffles_reviews_without_exploding_terms(spark, lower_limits, capsys):
    documents = [(n, "P", ["a"] * 3 + ["b"] * 4 + [f"once{n}"]) for n in range(6)]
    documents += [(6, "Q", ["a"]), (7, "Q", []), (8, None, ["a"]), (9, None, ["a"])]
    df = create_local_df(
        spark, documents, "row_id bigint, product_code string, terms array<string>"
    )
    lower_limits({"topics.REVIEWS_PER_TILE": 1})
    weights = compute_product_tfidf(
        df, build_product_vocabularies(df, size=5).checkpoint()
    )
    weights.explain()
    assert "explode(terms" not in capsys.readouterr().out
    expected = [
        {"product_code": "P", "reviews": 6, "idf": 1.0, "row_id": n}
        | {"term": term, "term_count": count, "weight": count / 5}
        for n in range(6)
        for term, count in {"a": 3, "b": 4}.items()
    ]
    assert_same_rows(rows(weights), expected)


def test_review_term_weights_are_computed_without_a_shuffle(spark, data_dir, capsys):
    JOBS["review_term_weights"](spark, data_dir).explain()
    assert not re.search("Exchange|Aggregate|Sort", capsys.readouterr().out)


def test_sum_over_partitions_with_tree_aggregation(lopsided, lower_limits):
    def count_and_sum(batches):
        ids = [row_id for batch in batches for row_id in batch["row_id"].to_pylist()]
        return (np.array([len(ids), sum(ids)]),)

    lower_limits({"scaling.SUMMARIES_PER_TASK": 2})
    (totals,) = sum_over_partitions(lopsided.repartition(7).checkpoint(), count_and_sum)
    assert totals.tolist() == [30_000, sum(range(30_000))]


def test_global_row_numbers(lopsided):
    ranked = add_global_row_number(lopsided, [F.desc("row_id")], "rank_no")
    assert ranked.filter(F.col("rank_no") == 30_000 - F.col("row_id")).count() == 30_000


def test_per_product_limit_is_applied_before_the_shuffle(lopsided, capsys):
    sample_per_product(lopsided.withColumnRenamed("key", "product_code"), 20).explain()
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
    )


def test_holdout_fraction_is_not_skewed_by_hot_key(lopsided):
    assert lopsided.filter(is_holdout(lopsided, "key")).count() == pytest.approx(
        6_000, abs=50
    )


def test_approximate_neighbors_in_a_large_group(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 12))[rng.integers(40, size=3_000)]
    vectors += rng.normal(size=vectors.shape) * 0.7
    vectors[:1_000] = vectors[0]
    records = [(n, "P", vector.tolist()) for n, vector in enumerate(vectors)]
    df = create_local_df(
        spark, records, "row_id bigint, product_code string, vector array<double>"
    )
    neighbors_df = approximate_nearest_neighbors(
        df.checkpoint(), k=5, cell_size=40, probes=5
    )
    neighbors_df = neighbors_df.withColumnsRenamed(
        {"row_id": "id", "similar_row_id": "other"}
    )
    neighbors = group_by(index_by(rows(neighbors_df), "id", "other").values(), "id")
    assert len(neighbors) == 3_000 and {len(group) for group in neighbors.values()} == {
        5
    }

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(3_000)
    kth_similarity = np.sort(similarities, axis=1)[:, -5]
    matches = [
        match for group in neighbors.values() for match in group if match["id"] >= 1_000
    ]
    assert all(
        abs(m["similarity"] - similarities[m["id"], m["other"]]) < 1e-9 for m in matches
    )
    assert (
        fmean(m["similarity"] > kth_similarity[m["id"]] - 1e-6 for m in matches) > 0.9
    )


def test_approximate_neighbors_with_the_default_cell_size(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 12))[rng.integers(60, size=13_000)]
    vectors += rng.normal(size=vectors.shape) * 0.7
    records = [(n, "P", vector.tolist()) for n, vector in enumerate(vectors)]
    df = create_local_df(
        spark, records, "row_id bigint, product_code string, vector array<double>"
    )
    neighbors = rows(
        approximate_nearest_neighbors(df.checkpoint(), k=5).filter(
            F.col("row_id") < 500
        )
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    kth_similarity = np.sort(unit_vectors[:500] @ unit_vectors.T, axis=1)[:, -6]
    assert len(neighbors) == 2_500
    assert (
        fmean(
            row["similarity"] > kth_similarity[row["row_id"]] - 1e-6
            for row in neighbors
        )
        > 0.9
    )


@pytest.mark.parametrize("copies", [256, 6])
def test_all_repeated_words_are_trained_with_small_shards(spark, lower_limits, copies):
    texts = [
        [f"w{n // 2}", f"w{n // 2 + 1}", "common", f"once{n}"] for n in range(4_000)
    ]
    df = create_local_df(
        spark, list(enumerate(texts)), "row_id bigint, tokens array<string>"
    )
    lower_limits({"embeddings.TOKENS_PER_SHARD": 1_000})
    initial, trained = (
        {row["word"]: row["embedding"] for row in rows(learn_word_vectors(df, config))}
        for config in (
            SkipGram(size=4, passes=0),
            SkipGram(size=4, passes=2, copies=copies),
        )
    )
    assert trained.keys() == {"common", *(f"w{n}" for n in range(2_001))}
    assert all(trained[word] != initial[word] for word in trained)


def test_training_task_count_grows_sublinearly_when_vocabulary_fits(
    spark, lower_limits
):
    lower_limits({"embeddings.TOKENS_PER_SHARD": 100})
    small_vocab_df, large_vocab_df = (
        spark.range(40_000).select(
            F.array((F.col("id") % vocab_size).cast("string")).alias("tokens")
        )
        for vocab_size in (30, 20_000)
    )
    assert [
        count_training_tasks(small_vocab_df, shards, 2) for shards in (3, 9, 400, 6_400)
    ] == [3, 8, 20, 200]
    assert count_training_tasks(large_vocab_df, 400, 2) == 400


def test_each_task_trains_on_all_its_shards(spark, lower_limits):
    texts = [
        [f"w{n // 2}", *(f"c{(n + i) % 50}" for i in range(40))] for n in range(800)
    ]
    df = create_local_df(
        spark, list(enumerate(texts)), "row_id bigint, tokens array<string>"
    )
    lower_limits(
        {"embeddings.TOKENS_PER_SHARD": 1_000, "embeddings.VECTORS_PER_MEAN": 300}
    )
    assert count_training_tasks(df, 33, 2) == 8
    initial, trained = (
        {row["word"]: row["embedding"] for row in rows(learn_word_vectors(df, config))}
        for config in (SkipGram(size=4, passes=0), SkipGram(size=4, passes=2))
    )
    assert len(trained) == 450 and all(
        trained[word] != initial[word] for word in trained
    )


def test_checkpoint_and_clean_shuffles_leaves_no_shuffle_files(spark):
    def find_shuffle_files() -> set[Path]:
        # A shuffle index file has one offset for each of the 1,237 partitions, plus an end offset.
        local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
        index_files = set()
        for path in local_dir.glob("blockmgr-*/*/shuffle_*.index"):
            with suppress(FileNotFoundError):
                index_files |= {path} if path.stat().st_size == 8 * 1_238 else set()
        return index_files

    shuffled = spark.range(0, 50, 1, 1).repartition(1_237).coalesce(1)
    files_before = find_shuffle_files()
    assert (
        checkpoint_and_clean_shuffles(shuffled).count() == 50
        and find_shuffle_files() <= files_before
    )
    assert shuffled.checkpoint().count() == 50 and find_shuffle_files() - files_before


def test_large_vocabulary_is_shuffled_per_shard_not_per_token(
    spark, lower_limits, capsys
):
    texts = [
        None,
        [],
        ["unknown"],
        *([f"w{n % 7}", "w1", f"w{n % 5}", "w1"] for n in range(60)),
    ]
    reviews = create_local_df(
        spark, list(enumerate(texts)), "row_id bigint, tokens array<string>"
    )
    vectors = [(f"w{n}", [n / 3, 1 - n / 7]) for n in range(6)]
    vectors = create_local_df(spark, vectors, "word string, embedding array<float>")
    expected = rows(mean_vectors(reviews, "tokens", vectors))
    lower_limits({"scaling.MAX_BROADCAST_BYTES": 0, "embeddings.TOKENS_PER_SHARD": 10})
    means = mean_vectors(reviews, "tokens", vectors)
    means.explain()
    assert "explode(tokens" not in capsys.readouterr().out
    assert index_by(rows(means), "row_id") == index_by(expected, "row_id")


def test_lda_pass_counts_each_term_occurrence_once(spark):
    documents = [
        (n, "P", [f"t{n % 7}", f"t{n % 3}", "u" * (n % 2 + 1)]) for n in range(300)
    ]
    df = create_local_df(
        spark, documents, "row_id bigint, product_code string, terms array<string>"
    )
    terms, _, topics = fit_lda(df.repartition(5))
    term_counts = Counter(term for *_, doc_terms in documents for term in doc_terms)
    # The prior adds 1 to each term's total.
    assert topics.sum(axis=0) - 1 == pytest.approx(
        [term_counts[term] for term in terms]
    )


def test_search_reads_only_buckets_of_queried_products(
    spark, data_dir, tmp_path, lower_limits, capsys
):
    lower_limits({"questions.REVIEWS_PER_BUCKET": 50})
    index = stored_index(spark, data_dir, str(tmp_path), with_tone=False)
    queried_products = (
        index.products.select("product_code").orderBy("product_code").limit(1)
    )
    postings = index.narrowed_to(queried_products).postings
    postings.explain()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", capsys.readouterr().out)
    assert index.buckets > 5 and postings.select("bucket").distinct().count() == 1


@pytest.mark.parametrize(
    "name", ["summarize_reviews", "feature_sentiment", "build_search_index"]
)
def test_runtime_is_linear_in_text_length(spark, data_dir, tmp_path, name):
    # Each synthetic review has 140,000 tokens, so any step quadratic in token count would take hours.
    text = " ".join(f"The batteries n{n} not good battery." for n in range(20_000))
    reviews = [
        {"row_id": n, "product_code": "P", "review": text + "!" * n} for n in range(2)
    ]
    start_time = time.monotonic()
    assert rows(
        JOBS[name](
            spark, copy_tables_with_overrides(data_dir, tmp_path, reviews=reviews)
        )
    )
    assert time.monotonic() - start_time < 120
