"""Topic modeling for reviews: TF-IDF, latent semantic analysis (LSA), LDA, and topic reports.

The TF-IDF matrix has one row per review but at most 1,000 columns. For LSA, tasks aggregate their
rows into a small term-by-term Gram matrix, whose eigenvectors are the exact topics. This takes a
single scan of the reviews and never collects them to the driver.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import matrices, text
from reviewlens.operators import preprocessing, scaling, sentiment
from reviewlens.sources import storage

log = logging.getLogger(__name__)

VOCABULARY_SIZE = 1_000
# Document frequency bounds for a term: minimum review count and maximum percentage of reviews.
MIN_REVIEWS, MAX_PERCENT = 2, 80
# Number of term weights stored per topic for word clouds.
WORD_CLOUD_SIZE = 20
# LDA passes over all reviews, and updates of each review's topic mixture per pass.
LDA_PASSES, LDA_STEPS = 10, 25
# Reviews of a single product per task when computing per-product weights and models.
REVIEWS_PER_TILE = 10_000

# Business themes used to label topics, mapped to their keywords.
THEME_KEYWORDS = {
    "Quality": ("good", "quality", "excellent", "great", "best", "perfect", "amazing"),
    "Price/Value": ("price", "value", "money", "worth", "cheap", "expensive", "cost"),
    "Battery": ("battery", "charging", "charge", "power", "backup", "drain"),
    "Display/Screen": ("display", "screen", "brightness", "touch", "resolution"),
    "Camera": ("camera", "photo", "picture", "image", "quality", "lens"),
    "Performance": (
        "performance",
        "speed",
        "fast",
        "slow",
        "lag",
        "smooth",
        "processor",
    ),
    "Build/Design": ("build", "design", "look", "body", "material", "weight"),
    "Delivery/Service": (
        "delivery",
        "package",
        "received",
        "shipping",
        "arrived",
        "service",
    ),
    "Problems": ("problem", "issue", "bad", "poor", "worst", "defect", "broken"),
}

TOP_TERMS_SCHEMA = """
    topic int, rank_no int, term string, weight double, singular_value double,
    explained_variance double"""
PRODUCT_TOPICS_SCHEMA = """
    product_code string, topic int, reviews bigint, vocabulary_size int, singular_value double,
    top_terms array<string>"""


# Term extraction and TF-IDF


def with_terms(reviews: DataFrame, column: str, stop_words: DataFrame) -> DataFrame:
    """Add ``terms``: the unigrams and bigrams of ``column`` after stop word removal."""
    return (
        reviews.withColumn(
            "terms", text.words(F.coalesce(column, F.lit("")), min_length=2)
        )
        .transform(preprocessing.blank_out_stop_words, "terms", stop_words)
        .withColumn("terms", F.array_compact("terms"))
        .withColumn("terms", F.concat("terms", text.bigrams(F.col("terms"))))
    )


def build_topic_documents(
    reviews: DataFrame, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract lemmatized ``terms`` from prepared reviews, checkpointed as models read them twice."""
    spark = reviews.sparkSession
    storage.ensure_checkpoint_dir(spark)
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    return (
        preprocessing.lemmatize(reviews, data_dir)
        .transform(with_terms, "lemmatized_text", stop_words)
        .select("row_id", "product_code", "terms", *extra_cols)
        .checkpoint()
    )


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 unigrams and bigrams used by the topic models, with their frequencies."""
    documents = build_topic_documents(
        preprocessing.prepared_reviews(spark, data_dir), data_dir
    )
    return build_vocabulary(documents, documents.count())


def build_vocabulary(
    documents: DataFrame, reviews: int, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms within the document frequency bounds, with IDF."""
    doc_count = F.col("doc_count")
    eligible = (
        preprocessing.count_words(documents, "terms")
        .select(
            F.col("word").alias("term"),
            "occurrences",
            F.col("reviews").alias("doc_count"),
        )
        .filter((doc_count >= MIN_REVIEWS) & (doc_count * 100 <= reviews * MAX_PERCENT))
    )
    if size > VOCABULARY_SIZE:
        # Find the frequency cutoff first, or every task would send its full top N to one task.
        eligible = eligible.checkpoint()
        freq_buckets = (
            eligible.groupBy("occurrences")
            .count()
            .orderBy(F.desc("occurrences"))
            .take(size)
        )
        cumulative = zip(
            freq_buckets, accumulate(bucket["count"] for bucket in freq_buckets)
        )
        cutoff = next(
            (
                bucket.occurrences
                for bucket, num_terms in cumulative
                if num_terms >= size
            ),
            0,
        )
        eligible = eligible.filter(F.col("occurrences") >= cutoff)
    return (
        eligible.orderBy(F.desc("occurrences"), "term")
        .limit(size)
        .withColumn("idf", F.log((1 + reviews) / (1 + doc_count)) + 1)
    )


def review_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review-by-term count and TF-IDF matrices, one row per non-zero entry."""
    documents = build_topic_documents(
        preprocessing.prepared_reviews(spark, data_dir), data_dir
    )
    num_reviews = documents.count()
    vocabulary = (
        build_vocabulary(documents, num_reviews).select("term", "idf").toArrow()
    )
    log.info(
        "The term matrix has %d reviews by %d terms.", num_reviews, len(vocabulary)
    )

    def compute_partition_tfidf(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tfidf = _compute_tfidf_rows(pa.table(batch), vocabulary)
            yield from tfidf.select(
                ["row_id", "term", "term_count", "weight"]
            ).to_batches()

    return documents.select("row_id", "terms").mapInArrow(
        compute_partition_tfidf,
        "row_id bigint, term string, term_count int, weight double",
    )


def compute_normalized_tfidf(
    occurrences: DataFrame, doc_keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``term`` occurrences, each with its ``idf``, to one row per document and term.

    Adds ``term_count`` and the TF-IDF ``weight``, L2-normalized per document.
    """
    tfidf = F.col("term_count") * F.col("idf")
    return (
        # Repartition up front so the aggregation and the window share one shuffle.
        occurrences.repartition(*doc_keys)
        .groupBy(*occurrences.columns)
        .agg(F.count("*").cast("int").alias("term_count"))
        .withColumn(
            "weight",
            tfidf / F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*doc_keys))),
        )
    )


def build_product_vocabularies(
    documents: DataFrame, size: int, max_percent: int = 100
) -> DataFrame:
    """Return the ``size`` most frequent terms in each product's reviews, with their IDF."""
    review_counts = documents.groupBy("product_code").count().checkpoint()
    return select_top_terms(
        count_product_terms(documents), review_counts, size, max_percent
    )


def count_product_terms(documents: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and ``doc_count`` per product and term, additive across batches."""
    counts = preprocessing.count_words(documents, "terms", ["product_code"])
    return counts.select("product_code", "word", "occurrences", "reviews").toDF(
        "product_code", "term", "occurrences", "doc_count"
    )


def select_top_terms(
    counts: DataFrame, review_counts: DataFrame, size: int, max_percent: int = 100
) -> DataFrame:
    """Build vocabularies from precomputed term counts for the products in ``review_counts``."""
    doc_count = F.col("doc_count")
    num_reviews = F.col("reviews")
    counts = counts.filter(doc_count >= MIN_REVIEWS)
    eligible = scaling.checkpoint_and_clean_shuffles(
        scaling.skew_safe_join(
            counts,
            review_counts,
            ["product_code"],
            salt_by=["term"],
            key_counts=review_counts,
        )
        .withColumnRenamed("count", "reviews")
        .filter(doc_count * 100 <= num_reviews * max_percent)
    )
    # Most products are within the vocabulary size limit, so they skip the shuffle and ranking.
    over_limit = eligible.groupBy("product_code").count().filter(F.col("count") > size)
    within_limit, eligible = scaling.split_by_candidate_keys(
        eligible, over_limit, "product_code"
    )
    # Spark pushes window limits of up to 1,000 rows below the shuffle. For larger limits, rank
    # within salt buckets first so that a hot product's terms do not all land in one task.
    salt_stages = [[F.pmod(F.xxhash64("term"), F.lit(512))]] if size > 1_000 else []
    for salt_cols in [*salt_stages, []]:
        frequency_window = Window.partitionBy("product_code", *salt_cols).orderBy(
            F.desc("occurrences"), "term"
        )
        eligible = eligible.withColumn("rank_no", F.row_number().over(frequency_window))
        eligible = eligible.filter(F.col("rank_no") <= size).drop("rank_no")
    return within_limit.union(eligible).withColumn(
        "idf", F.log((1 + num_reviews) / (1 + doc_count)) + 1
    )


def compute_product_tfidf(documents: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Compute TF-IDF weights using each product's vocabulary, one row per review and term.

    Tiles of whole reviews are paired with the vocabulary to avoid shuffling a row per occurrence.
    """
    schema = """product_code string, term string, idf double, reviews bigint, row_id bigint,
        term_count int, weight double"""
    vocabulary_cols = ["product_code", "term", "idf", "reviews"]
    return scaling.compare_in_tiles(
        documents.select("row_id", "product_code", "terms").dropna(
            subset="product_code"
        ),
        vocabularies.select(vocabulary_cols),
        ["product_code"],
        # Using the product code as the vocabulary's ID keeps it from being split across tiles.
        ("row_id", "product_code"),
        REVIEWS_PER_TILE,
        lambda tile, vocabulary: _compute_tfidf_rows(
            tile, vocabulary.select(vocabulary_cols)
        ),
        schema,
    )


def _compute_tfidf_rows(documents: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Return each review's vocabulary rows, with ``row_id``, ``term_count`` and ``weight``."""
    row, term, count, weight = _compute_sparse_counts_and_tfidf(
        documents["terms"].combine_chunks(), vocabulary
    )
    return (
        vocabulary.take(term)
        .append_column("row_id", documents["row_id"].take(row))
        .append_column("term_count", pa.array(count, pa.int32()))
        .append_column("weight", pa.array(weight, pa.float64()))
    )


# Latent semantic analysis over all reviews


def choose_num_topics(reviews: int) -> int:
    """Return the topic count: one per 15 reviews, clamped between three and five."""
    return min(5, max(3, reviews // 15))


def fit_topics(documents: DataFrame) -> tuple[pa.Table, DataFrame]:
    """Fit LSA; return the model (``idf`` and ``loadings`` per term) and top 15 terms per topic."""
    num_reviews = documents.count()
    vocabulary = build_vocabulary(documents, num_reviews).toArrow().sort_by("term")
    num_terms = len(vocabulary)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[np.ndarray, np.ndarray]:
        gram = np.zeros(num_terms * num_terms)
        column_sums = np.zeros(num_terms)
        for batch in batches:
            row, term, weight = compute_sparse_tfidf(batch["terms"], vocabulary)
            column_sums += np.bincount(term, weight, num_terms)
            # Pair each entry with the one `offset` positions later, while both are in the same row.
            left = np.arange(len(row))
            offset = 0
            row = np.r_[row, -1]
            while len(left):
                right = left + offset
                np.add.at(
                    gram,
                    term[left] * num_terms + term[right],
                    weight[left] * weight[right],
                )
                left = left[row[right + 1] == row[left]]
                offset = offset + 1
        return gram.reshape(num_terms, num_terms), column_sums

    gram, column_sums = scaling.sum_over_partitions(
        documents.select("terms"), compute_partial_gram
    )
    singular_values, components = _svd_from_gram(gram, choose_num_topics(num_reviews))
    means = column_sums / max(num_reviews, 1)
    total_variance = np.trace(gram) - num_reviews * means @ means
    explained_variance = (
        singular_values**2 - num_reviews * (components @ means) ** 2
    ) / (total_variance or 1)

    terms = vocabulary["term"].to_pylist()
    top_terms = [
        (
            topic,
            rank_no,
            terms[idx],
            *map(
                float,
                (
                    components[topic, idx],
                    singular_values[topic],
                    explained_variance[topic],
                ),
            ),
        )
        for topic, top_indices in enumerate(matrices.top_k_indices(components, 15))
        for rank_no, idx in enumerate(top_indices, start=1)
    ]
    model = vocabulary.append_column("loadings", matrices.from_matrix(components.T))
    return model, documents.sparkSession.createDataFrame(top_terms, TOP_TERMS_SCHEMA)


def assign_topics(documents: DataFrame, model: pa.Table) -> DataFrame:
    """Replace ``terms`` with ``dominant_topic`` and its cosine similarity, ``topic_score``."""
    components = (
        matrices.to_matrix(model["loadings"]).T if len(model) else np.zeros((1, 0))
    )

    @F.arrow_udf("struct<dominant_topic: int, topic_score: double>")
    def find_dominant_topic(terms: pa.Array) -> pa.Array:
        row, term, weight = compute_sparse_tfidf(terms, model)
        projections = np.zeros((len(terms), len(components)))
        for topic, component in enumerate(components):
            projections[:, topic] = np.bincount(
                row, weight * component[term], len(terms)
            )
        projections = matrices.normalize_rows(projections, least_length=1e-9)
        return pa.StructArray.from_arrays(
            [projections.argmax(axis=1).astype(np.int32), projections.max(axis=1)],
            ["dominant_topic", "topic_score"],
        )

    return (
        documents.withColumn(
            "strongest", find_dominant_topic(matrices.udf_input("terms"))
        )
        .select("*", "strongest.*")
        .drop("terms", "strongest")
    )


def compute_sparse_tfidf(
    documents: pa.Array, vocabulary: pa.Table
) -> tuple[np.ndarray, ...]:
    """Convert a batch of term lists to a sparse TF-IDF matrix of sorted (row, term, weight)."""
    row, term, _, weight = _compute_sparse_counts_and_tfidf(documents, vocabulary)
    return row, term, weight


def _compute_sparse_counts_and_tfidf(
    documents: pa.Array, vocabulary: pa.Table
) -> tuple[np.ndarray, ...]:
    term = pc.index_in(documents.flatten(), vocabulary["term"]).fill_null(-1).to_numpy()
    stride = len(vocabulary) + 1
    flat_indices, count = np.unique(
        (matrices.list_parent_indices(documents) * stride + term)[term >= 0],
        return_counts=True,
    )
    row, term = np.divmod(flat_indices, stride)
    tfidf = count * vocabulary["idf"].to_numpy()[term]
    return row, term, count, tfidf / np.sqrt(np.bincount(row, tfidf * tfidf))[row]


def _svd_from_gram(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` non-zero singular values and right singular vectors of X, given X^T X."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="U")
    eigenvalues = eigenvalues[::-1][:k]
    eigenvectors = eigenvectors.T[::-1][:k]
    tolerance = eigenvalues.max(initial=0) * len(gram) * np.finfo(float).eps
    is_nonzero = eigenvalues > max(tolerance, 1e-12)
    return np.sqrt(eigenvalues[is_nonzero]), matrices.normalize_signs(
        eigenvectors[is_nonzero]
    )


def model_review_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit topics on all reviews, assign each its dominant topic, and write the topics stage."""
    storage.ensure_checkpoint_dir(spark)
    if output_dir is None:
        output_dir = storage.create_scratch_dir(spark)
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
    _, reviews = storage.load_latest_stage(
        spark, output_dir, ["preprocessed", "annotated", "sentiment"], ["cleaned_text"]
    )
    text_col = (
        "lemmatized_text" if "lemmatized_text" in reviews.columns else "cleaned_text"
    )
    documents = with_terms(
        reviews, text_col, preprocessing.stop_words_or_default(spark, data_dir)
    )
    model, top_terms = fit_topics(documents.select("row_id", "terms").checkpoint())

    version_path = storage.new_version_path(f"{output_dir}/topics")
    storage.write_stage(assign_topics(documents, model), version_path)
    assignments = spark.read.parquet(f"{version_path}/table")
    spark.createDataFrame(model).write.parquet(f"{version_path}/model")
    top_terms.repartition(1).write.parquet(f"{version_path}/top_terms")
    weight_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    (
        spark.read.parquet(f"{version_path}/model")
        .select("term", F.posexplode("loadings").alias("topic", "weight"))
        .withColumn("rank_no", F.row_number().over(weight_window))
        .filter((F.col("rank_no") <= WORD_CLOUD_SIZE) & (F.col("weight") > 0))
        .write.parquet(f"{version_path}/word_clouds")
    )
    sentiment.histogram(assignments, "topic_score", []).write.parquet(
        f"{version_path}/score_histogram"
    )
    _count_reviews_by_topic(assignments, []).write.json(f"{version_path}/report")
    return assignments.select("row_id", "product_code", "dominant_topic", "topic_score")


def stored_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None, with_tone: bool = False
) -> DataFrame | None:
    """Load the topics stage if it is current; ``with_tone`` also requires current sentiment."""
    if (
        with_tone
        and storage.load_reusable_stage(spark, data_dir, output_dir, "sentiment")
        is None
    ):
        return None
    return storage.load_reusable_stage(spark, data_dir, output_dir, "topics")


def assign_dominant_topics(
    reviews: DataFrame, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit topics on prepared reviews and assign dominant topics without writing a stage."""
    documents = build_topic_documents(reviews, data_dir, extra_cols)
    model, _ = fit_topics(documents)
    return assign_topics(documents, model)


def lsa_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms and explained variance of each LSA topic."""
    documents = build_topic_documents(
        preprocessing.prepared_reviews(spark, data_dir), data_dir
    )
    _, top_terms = fit_topics(documents)
    return top_terms


def topic_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each topic with the business theme whose keywords best match its top ten terms."""
    theme_scores = [
        F.struct(
            F.size(F.array_intersect("keywords", F.lit(list(keywords)))).alias("hits"),
            F.lit(-idx).alias("precedence"),
            F.lit(theme).alias("theme"),
        )
        for idx, (theme, keywords) in enumerate(
            {"General feedback": ("",), **THEME_KEYWORDS}.items()
        )
    ]
    return (
        lsa_topic_terms(spark, data_dir)
        .filter(F.col("rank_no") <= 10)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank_no", "term")))["term"].alias(
                "keywords"
            )
        )
        .withColumn("best", F.greatest(*theme_scores))
        .select("topic", "keywords", "best.theme", "best.hits")
    )


def sentiment_by_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count reviews per topic, broken down by sentiment."""
    assignments = stored_topics(spark, data_dir, output_dir, with_tone=True)
    if assignments is None:
        scored = sentiment.scored_reviews(spark, data_dir, output_dir)
        assignments = assign_dominant_topics(scored, data_dir, ["sentiment"])
    return _count_reviews_by_topic(assignments, [])


def product_topic_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the distribution of each product's reviews across topics."""
    assignments = stored_topics(spark, data_dir, output_dir)
    if assignments is None:
        reviews = preprocessing.prepared_reviews(spark, data_dir, output_dir)
        assignments = assign_dominant_topics(reviews, data_dir)
    return _count_reviews_by_topic(
        assignments.select("product_code", "dominant_topic"), ["product_code"]
    )


def _count_reviews_by_topic(assignments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count reviews per topic, with group percentages and a sentiment breakdown if available."""
    sentiment_labels = (
        sentiment.SENTIMENTS if "sentiment" in assignments.columns else ()
    )
    return (
        assignments.groupBy(*keys, F.col("dominant_topic").alias("topic"))
        .agg(
            F.count("*").alias("reviews"),
            *(
                F.count_if(F.col("sentiment") == label).alias(label)
                for label in sentiment_labels
            ),
        )
        .select(
            *keys,
            "topic",
            F.format_string("Topic %d", F.col("topic") + 1).alias("topic_label"),
            "reviews",
            (
                100
                * F.col("reviews")
                / F.sum("reviews").over(Window.partitionBy(*keys))
            ).alias("pct"),
            *sentiment_labels,
        )
    )


def topic_score_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a 30-bin histogram of the reviews' dominant topic scores."""
    assignments = stored_topics(spark, data_dir, output_dir)
    if assignments is None:
        reviews = preprocessing.prepared_reviews(spark, data_dir, output_dir)
        assignments = assign_dominant_topics(reviews, data_dir)
    return sentiment.histogram(assignments, "topic_score", [])


def representative_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return previews of the three highest-scoring reviews per product and topic."""
    preview = F.concat(
        F.substring("review", 1, 120),
        F.when(F.length("review") > 120, "...").otherwise(""),
    )
    assignments = stored_topics(spark, data_dir, output_dir)
    if assignments is None:
        reviews = preprocessing.prepared_reviews(spark, data_dir, output_dir)
        reviews = reviews.withColumn("preview", preview)
        assignments = assign_dominant_topics(reviews, data_dir, ["preview"])
    else:
        assignments = assignments.withColumn("preview", preview)
    # Round so that scores differing only by floating-point error are treated as ties.
    score_window = Window.partitionBy("product_code", "topic").orderBy(
        F.rint(F.col("topic_score") * 1e6).desc(), "row_id"
    )
    return (
        assignments.withColumnRenamed("dominant_topic", "topic")
        .withColumn("rank_no", F.row_number().over(score_window))
        .filter(F.col("rank_no") <= 3)
        .select("product_code", "topic", "rank_no", "row_id", "topic_score", "preview")
    )


# Latent semantic analysis per product


def product_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate topic model for each product, using its own reviews and vocabulary.

    Products with up to ``REVIEWS_PER_TILE`` reviews are fitted in one task. Larger ones are split
    into tiles of that size, whose Gram matrices are summed element-wise before decomposition.
    """
    documents = build_topic_documents(
        preprocessing.prepared_reviews(spark, data_dir), data_dir
    )
    vocabularies = build_product_vocabularies(
        documents, VOCABULARY_SIZE, MAX_PERCENT
    ).checkpoint()
    tfidf = (
        compute_product_tfidf(documents, vocabularies)
        .select("product_code", "reviews", "row_id", "term", "weight")
        .checkpoint()
    )

    def to_dense_matrix(rows: pa.Table) -> tuple[np.ndarray, pa.Array]:
        row_idx, row_ids = matrices.factorize(rows["row_id"])
        col_idx, terms = matrices.factorize(rows["term"])
        matrix = np.zeros((len(row_ids), len(terms)))
        matrix[row_idx, col_idx] = rows["weight"].to_numpy()
        return matrix, terms

    def build_topic_table(
        key: tuple, terms: pa.Array, singular_values: np.ndarray, components: np.ndarray
    ) -> pa.Table:
        product_code, num_reviews = key
        top_indices = matrices.top_k_indices(components, 10)
        top_terms = matrices.to_list_array(
            terms.take(top_indices.ravel()),
            np.full(len(top_indices), top_indices.shape[1]),
        )
        return pa.table(
            {
                "product_code": pa.repeat(product_code, len(singular_values)),
                "topic": np.arange(len(singular_values), dtype=np.int32),
                "reviews": pa.repeat(num_reviews, len(singular_values)),
                "vocabulary_size": np.full(
                    len(singular_values), len(terms), dtype=np.int32
                ),
                "singular_value": singular_values,
                "top_terms": top_terms,
            }
        )

    def fit_from_tfidf(key: tuple, rows: pa.Table) -> pa.Table:
        matrix, terms = to_dense_matrix(rows)
        k = choose_num_topics(key[1].as_py())
        if len(matrix) >= len(terms):
            return build_topic_table(key, terms, *_svd_from_gram(matrix.T @ matrix, k))
        # With fewer reviews than terms, the review-by-review Gram matrix is cheaper to decompose.
        singular_values, left_vectors = _svd_from_gram(matrix @ matrix.T, k)
        return build_topic_table(
            key,
            terms,
            singular_values,
            matrices.normalize_signs(left_vectors @ matrix / singular_values[:, None]),
        )

    def compute_partial_gram(key: tuple, rows: pa.Table) -> pa.Table:
        matrix, terms = to_dense_matrix(rows)
        gram = np.triu(matrix.T @ matrix)
        row_idx, col_idx = np.nonzero(gram)
        return pa.table(
            {
                "product_code": pa.repeat(key[0], len(row_idx)),
                "reviews": pa.repeat(key[1], len(row_idx)),
                "term": terms.take(row_idx),
                "other": terms.take(col_idx),
                "value": gram[row_idx, col_idx],
            }
        )

    def fit_from_gram(key: tuple, rows: pa.Table) -> pa.Table:
        # Every term has a diagonal entry, so both columns contain the full vocabulary.
        row_idx, terms = matrices.factorize(rows["term"])
        col_idx, _ = matrices.factorize(rows["other"])
        gram = np.zeros((len(terms), len(terms)))
        gram[row_idx, col_idx] = rows["value"].to_numpy()
        return build_topic_table(
            key, terms, *_svd_from_gram(gram, choose_num_topics(key[1].as_py()))
        )

    is_large = F.col("reviews") > REVIEWS_PER_TILE
    tile_id = F.pmod(F.xxhash64("row_id"), F.ceil(F.col("reviews") / REVIEWS_PER_TILE))
    small_product_topics = (
        tfidf.filter(~is_large)
        .groupBy("product_code", "reviews")
        .applyInArrow(fit_from_tfidf, PRODUCT_TOPICS_SCHEMA)
    )
    large_product_topics = (
        tfidf.filter(is_large)
        .withColumn("tile", tile_id)
        .groupBy("product_code", "reviews", "tile")
        .applyInArrow(
            compute_partial_gram,
            "product_code string, reviews bigint, term string, other string, value double",
        )
        .groupBy("product_code", "reviews", "term", "other")
        .agg(F.sum("value").alias("value"))
        .groupBy("product_code", "reviews")
        .applyInArrow(fit_from_gram, PRODUCT_TOPICS_SCHEMA)
    )
    return small_product_topics.union(large_product_topics)


# Latent Dirichlet allocation


def lda_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LDA topic's probability distribution over the vocabulary."""
    documents = build_topic_documents(
        preprocessing.prepared_reviews(spark, data_dir), data_dir
    )
    terms, encoded, topics = fit_lda(documents)

    def compute_partial_elbo(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray]:
        total = np.zeros(2)
        for batch in batches:
            doc_topics, _, normalizers = infer_topic_mixtures(batch["term_nos"], topics)
            total += np.log(normalizers).sum() - _dirichlet_kl_divergence(
                doc_topics, 1 / len(topics)
            ), len(normalizers)
        return (total,)

    rows = []
    if terms:
        ((doc_elbo, num_tokens),) = scaling.sum_over_partitions(
            encoded.select("term_nos"), compute_partial_elbo
        )
        perplexity = math.exp(
            (_dirichlet_kl_divergence(topics, 1 / len(topics)) - doc_elbo) / num_tokens
        )
        for topic, weights in enumerate(topics / topics.sum(axis=1, keepdims=True)):
            for rank_no, term_idx in enumerate(
                np.argsort(-weights, kind="stable"), start=1
            ):
                rows.append(
                    (
                        topic,
                        terms[term_idx],
                        float(weights[term_idx]),
                        rank_no,
                        perplexity,
                    )
                )
    return spark.createDataFrame(
        rows,
        "topic int, term string, probability double, rank_no int, perplexity double",
    )


def lda_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's LDA topic mixture and dominant topic.

    A review with no vocabulary terms gets a uniform mixture.
    """
    documents = build_topic_documents(
        preprocessing.prepared_reviews(spark, data_dir), data_dir
    )
    terms, encoded, topics = fit_lda(documents)

    @F.arrow_udf("array<double>")
    def infer_mixture(term_ids: pa.Array) -> pa.Array:
        doc_topics, _, _ = infer_topic_mixtures(term_ids, topics)
        return matrices.from_matrix(doc_topics / doc_topics.sum(axis=1, keepdims=True))

    uniform_mixture = F.array_repeat(F.lit(1 / len(topics)), len(topics))
    mixture = (
        infer_mixture(matrices.udf_input("term_nos")) if terms else uniform_mixture
    )
    score = F.array_max("topic_mix")
    return encoded.withColumn("topic_mix", mixture).select(
        "row_id",
        "product_code",
        (F.array_position("topic_mix", score) - 1).cast("int").alias("dominant_topic"),
        score.alias("topic_score"),
        "topic_mix",
    )


def fit_lda(documents: DataFrame) -> tuple[list[str], DataFrame, np.ndarray]:
    """Fit LDA; return the sorted vocabulary, reviews with ``term_nos``, and topic-term weights.

    Uses batch variational Bayes (Blei, Ng and Jordan, 2003): each pass computes and sums the topic
    responsibilities of every term occurrence. Spark ML's online optimizer is not used because it
    samples with replacement, which skips about a third of the reviews in each pass.
    """
    num_reviews = documents.count()
    terms = sorted(
        row.term for row in build_vocabulary(documents, num_reviews).collect()
    )
    encoded = number_terms(documents, terms)
    k = choose_num_topics(num_reviews)
    topics = np.random.default_rng(42).gamma(100, 0.01, (k, len(terms)))
    for _ in range(LDA_PASSES if terms else 0):
        topics = 1 / k + compute_expected_counts(encoded, topics)
    return terms, encoded, topics


def number_terms(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Encode each review as ``term_nos``, indices into ``terms``, and checkpoint the result."""
    term_lookup = documents.sparkSession.createDataFrame(
        pa.table(
            {"term": pa.array(terms, pa.string()), "number": np.arange(len(terms))}
        )
    )
    return (
        scaling.look_up_words(documents, "terms", term_lookup, "term_nos")
        .select("row_id", "product_code", F.array_compact("term_nos").alias("term_nos"))
        .checkpoint()
    )


def compute_expected_counts(encoded: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Compute the expected topic-term counts over all reviews in a single pass."""

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray]:
        total = np.zeros_like(topics)
        for batch in batches:
            _, responsibilities, _ = infer_topic_mixtures(batch["term_nos"], topics)
            term_idx = matrices.flatten_values(batch["term_nos"])
            total += [
                np.bincount(term_idx, weights, topics.shape[1])
                for weights in responsibilities
            ]
        return (total,)

    return scaling.sum_over_partitions(
        encoded.select("term_nos"), compute_partial_counts
    )[0]


def infer_topic_mixtures(
    term_ids: pa.Array, topics: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Infer Dirichlet parameters per review, and responsibilities and normalizers per token."""
    doc_idx = matrices.list_parent_indices(term_ids)
    term_idx = matrices.flatten_values(term_ids)
    term_weights = np.exp(_dirichlet_expectation(topics)).take(term_idx, axis=1)
    doc_topics = np.ones((len(term_ids), len(topics)))
    for _ in range(LDA_STEPS):
        responsibilities = (
            np.exp(_dirichlet_expectation(doc_topics)).T.take(doc_idx, axis=1)
            * term_weights
        )
        responsibilities /= responsibilities.sum(axis=0)
        topic_counts = np.array(
            [
                np.bincount(doc_idx, weights, len(doc_topics))
                for weights in responsibilities
            ]
        )
        doc_topics = 1 / len(topics) + topic_counts.T
    normalizers = (
        np.exp(_dirichlet_expectation(doc_topics)).T.take(doc_idx, axis=1)
        * term_weights
    ).sum(axis=0)
    return doc_topics, responsibilities, normalizers


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log p] for p ~ Dirichlet(alpha), with one distribution per row."""

    def digamma(x: np.ndarray) -> np.ndarray:
        shifted = x + 4
        series = (
            np.log(shifted)
            - 0.5 / shifted
            - (1 / 12 - 1 / (120 * shifted * shifted)) / (shifted * shifted)
        )
        return series - sum(1 / (x + step) for step in range(4))

    return digamma(alpha) - digamma(alpha.sum(axis=1, keepdims=True))


def _dirichlet_kl_divergence(alpha: np.ndarray, prior: float) -> float:
    """Sum the KL divergences of each row's Dirichlet distribution from a symmetric prior."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    dim = alpha.shape[1]
    posterior_log_norm = log_gamma(alpha.sum(axis=1)).sum() - log_gamma(alpha).sum()
    prior_log_norm = len(alpha) * (math.lgamma(prior * dim) - dim * math.lgamma(prior))
    return (
        posterior_log_norm
        - prior_log_norm
        + ((alpha - prior) * _dirichlet_expectation(alpha)).sum()
    )
