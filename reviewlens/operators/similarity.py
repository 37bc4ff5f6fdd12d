"""Word and review similarity search based on cosine similarity.

The full cross join is never materialized. Queries and candidates are compared in tiles of bounded
size, each of which returns only its top matches. To find neighbours for every review, products
with many reviews are first clustered into cells, so that the cost stays close to linear.
"""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.functions import matrices, text
from reviewlens.operators import (
    embeddings,
    preprocessing,
    questions,
    scaling,
    sentiment,
)
from reviewlens.operators.training import SEED
from reviewlens.sources import schemas, storage

log = logging.getLogger(__name__)

SAMPLE_SIZE = 20
# Number of vectors on each side of a tile.
VECTORS_PER_TILE = 4_000
# Splitting oversized cells: max centroids, samples per centroid, k-means iterations, max depth.
MAX_CENTRES = 1_000
SAMPLE_PER_CENTRE = 50
CLUSTERING_STEPS = 8
MAX_DEPTH = 5

# Words whose nearest neighbours best show what a model has learned, most informative first.
PROBE_WORDS = """
    battery camera display screen quality price charging performance delivery product
""".split()

# Product features compared in the pairwise similarity matrix.
KEY_FEATURES = ("battery", "camera", "display", "quality", "price", "performance")

# Analogies as (first, second, third), evaluated as first + second - third.
ANALOGIES = (
    ("good", "battery", "bad"),
    ("fast", "charging", "slow"),
    ("excellent", "camera", "poor"),
    ("high", "quality", "low"),
)

# Word vector request: name, words to add, words to subtract, and number of neighbours to return.
REQUEST_SCHEMA = (
    "request string, added array<string>, subtracted array<string>, neighbours int"
)


# Exact nearest neighbours


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    ids: tuple[str, str],
    k: int,
    keys: Sequence[str] = (),
    unwanted: Column | None = None,
    most_unwanted: int = 1,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates, with ``similarity`` and ``rank_no``.

    Only rows with the same ``keys`` are compared. Both DataFrames need a ``vector`` column and an
    id column, named in ``ids``; other columns are passed through. Matches that satisfy
    ``unwanted`` (self-matches by default) are excluded; a query may have up to ``most_unwanted``
    of them. Similarities equal to nine decimal places are ties, broken by the lowest candidate
    id. A zero vector has similarity 0 to every vector.
    """
    unwanted = F.col(ids[0]) == F.col(ids[1]) if unwanted is None else unwanted
    rank_window = Window.partitionBy(ids[0]).orderBy(
        F.rint(F.col("similarity") * 1e9).desc(), ids[1]
    )
    return (
        top_k_per_tile(queries, candidates, ids, k + most_unwanted, keys)
        .filter(~unwanted)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= k)
    )


def top_k_per_tile(
    queries: DataFrame,
    candidates: DataFrame,
    ids: tuple[str, str],
    k: int,
    keys: Sequence[str],
) -> DataFrame:
    """Return each query's top ``k`` candidates per tile, without ranking across tiles."""
    query_schema = queries.drop("vector").schema
    candidate_schema = candidates.drop("vector", *keys).schema
    schema = StructType([*query_schema, *candidate_schema]).add("similarity", "double")
    query_columns = query_schema.names
    candidate_columns = candidate_schema.names

    def find_top_matches(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by(ids[1])
        indices = np.empty((len(left), min(k, len(right))), dtype=np.int64)
        similarity = np.empty(indices.shape)
        if indices.size:
            indices, similarity = matrices.top_k_cosine(
                _normalized_matrix(left), _normalized_matrix(right), k
            )
        query_rows = left.select(query_columns).take(
            np.arange(len(left)).repeat(indices.shape[1])
        )
        candidate_rows = right.select(candidate_columns).take(indices.ravel())
        return pa.table(
            [*query_rows.columns, *candidate_rows.columns, similarity.ravel()],
            names=[*query_columns, *candidate_columns, "similarity"],
        )

    return scaling.compare_in_tiles(
        queries, candidates, keys, ids, VECTORS_PER_TILE, find_top_matches, schema
    )


def _normalized_matrix(table: pa.Table) -> np.ndarray:
    return matrices.normalize_rows(
        matrices.to_matrix(table["vector"]).astype(np.float64)
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )


def _l2_normalize(vector: Column) -> Column:
    """Cast ``vector`` to double precision and scale it to unit length; a zero vector stays zero."""
    vector = vector.cast("array<double>")
    return text.evaluate_once(
        F.sqrt(_dot(vector, vector)),
        lambda norm: F.transform(
            vector, lambda x: F.when(norm > 0, x / norm).otherwise(0.0)
        ),
    )


# Word similarity


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest pretrained words for each word in the review vocabulary."""
    storage.ensure_checkpoint_dir(spark)
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    reviews = preprocessing.lemmatized_reviews(spark, data_dir)
    vocabulary = reviews.select(
        F.explode_outer("lemmatized_tokens").alias("word")
    ).distinct()
    queries = (
        vectors.join(vocabulary, "word", "left_semi")
        .toDF("word", "vector")
        .checkpoint()
    )
    matches = find_nearest_neighbours(
        queries, vectors.toDF("neighbour", "vector"), ("word", "neighbour"), k=10
    )
    return matches.select("word", "rank_no", "neighbour", "similarity")


def feature_word_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five nearest words to five key features, using learned and pretrained vectors."""
    learned = embeddings.saved_word_vectors(spark, data_dir, output_dir)
    known_words = {
        row.word for row in learned.filter(F.col("word").isin(PROBE_WORDS)).collect()
    }
    features = [word for word in PROBE_WORDS if word in known_words][:5]

    def find_neighbours(model: str, vectors: DataFrame) -> DataFrame:
        queries = vectors.filter(F.col("word").isin(features)).toDF("feature", "vector")
        matches = find_nearest_neighbours(
            queries, vectors.toDF("neighbour", "vector"), ("feature", "neighbour"), k=5
        )
        return matches.select(
            "feature", F.lit(model).alias("model"), "rank_no", "neighbour", "similarity"
        )

    path = f"{data_dir}/word_vectors.parquet"
    if not storage.list_paths(spark, path):
        log.warning(
            "There are no pretrained word vectors; using the learned ones alone."
        )
        return find_neighbours("learned", learned)
    pretrained = spark.read.schema(schemas.WORD_VECTORS).parquet(path)
    return find_neighbours("learned", learned).union(
        find_neighbours("pretrained", pretrained)
    )


def learned_word_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words: Sequence[str] = PROBE_WORDS,
    k: int = 10,
) -> DataFrame:
    """Return each word's ``k`` nearest neighbours in the saved vectors, skipping unknown words."""
    storage.ensure_checkpoint_dir(spark)
    vectors = embeddings.saved_word_vectors(spark, data_dir, output_dir)
    queries = vectors.filter(F.col("word").isin(list(words))).toDF("word", "vector")
    matches = find_nearest_neighbours(
        queries, vectors.toDF("neighbour", "vector"), ("word", "neighbour"), k=k
    )
    return matches.select("word", "rank_no", "neighbour", "similarity")


def learned_word_analogies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    analogies: Sequence[tuple[str, str, str]] = ANALOGIES,
) -> DataFrame:
    """Return the top three answers to analogies like good + battery - bad, using saved vectors."""
    return solve_analogies(
        embeddings.saved_word_vectors(spark, data_dir, output_dir), analogies
    )


def query_learned_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Answer a batch of similar-word and analogy requests using the saved word vectors.

    ``requests`` follows ``REQUEST_SCHEMA``. By default it asks for ten neighbours of every word
    that shoppers search for, and three answers to each of ``ANALOGIES``. Vectors are trained only
    if none are saved for these reviews. An ``unknown_words`` table is written alongside the
    answers, listing the unanswered requests and their out-of-vocabulary words.
    """
    output_dir = output_dir or storage.create_scratch_dir(spark)
    if requests is None:
        search_requests = (
            questions.route_questions(spark, data_dir)
            .select(F.explode("query_words").alias("word"))
            .distinct()
            .select("word", F.array("word"), F.array(), F.lit(10))
        )
        analogies = [(f"{a}+{b}-{c}", [a, b], [c], 3) for a, b, c in ANALOGIES]
        requests = spark.createDataFrame(analogies, REQUEST_SCHEMA).union(
            search_requests
        )
    vectors = embeddings.saved_word_vectors(spark, data_dir, output_dir)
    answers, unknown_words = answer_vector_queries(requests, vectors)

    version_path = storage.new_version_path(f"{output_dir}/vector_requests")
    answers.write.parquet(f"{version_path}/table")
    unknown_words.write.parquet(f"{version_path}/unknown_words")
    unanswered = spark.read.parquet(f"{version_path}/unknown_words")
    unanswered.agg(F.count("*").alias("requests_with_unknown_words")).write.json(
        f"{version_path}/report"
    )
    return spark.read.parquet(f"{version_path}/table")


def answer_vector_queries(
    requests: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each request's nearest words, and the ``unknown_words`` of unanswered requests.

    The query vector is the sum of the unit vectors of the ``added`` words, minus those of the
    ``subtracted`` words. A request's own words are excluded from its results. Null lists are
    treated as empty, and a request with no words returns no rows. Identical requests are
    deduplicated; distinct requests must have unique names.
    """
    storage.ensure_checkpoint_dir(requests.sparkSession)
    added, subtracted = (
        F.coalesce(name, F.array()) for name in ("added", "subtracted")
    )
    requests = (
        requests.select(
            "request",
            F.concat(added, subtracted).alias("given"),
            F.size(added).alias("additions"),
            "neighbours",
        )
        .distinct()
        .checkpoint()
    )
    row_count, name_count, k, max_words = requests.agg(
        F.count("*"),
        F.count_distinct("request"),
        F.max("neighbours"),
        F.max(F.size("given")),
    ).first()
    if row_count != name_count:
        raise storage.InputError(
            "Every request needs a name of its own in the column 'request'."
        )

    def add_operand(total: Column, operand: Column) -> Column:
        sign = F.when(operand["place"] < F.col("additions"), 1).otherwise(-1)
        return F.zip_with(
            total,
            operand["vector"],
            lambda acc, x: F.coalesce(acc, F.lit(0.0)) + sign * x,
        )

    request_words = requests.select("*", F.posexplode("given").alias("place", "word"))
    operand = F.struct(
        "place", "word", _l2_normalize(F.col("embedding")).alias("vector")
    )
    unknown_words = F.filter("operands", lambda x: x["vector"].isNull())["word"]
    queries = (
        scaling.skew_safe_join(
            request_words, vectors, ["word"], "left", salt_by=["request"]
        )
        .groupBy(*requests.columns)
        .agg(F.sort_array(F.collect_list(operand)).alias("operands"))
        .select(
            "request",
            "given",
            "neighbours",
            F.aggregate("operands", F.array().cast("array<double>"), add_operand).alias(
                "vector"
            ),
            F.array_distinct(unknown_words).alias("unknown_words"),
        )
        .checkpoint()
    )
    all_words_known = F.size("unknown_words") == 0
    answers = find_nearest_neighbours(
        queries.filter(all_words_known).drop("unknown_words"),
        vectors.toDF("neighbour", "vector"),
        ("request", "neighbour"),
        k=k or 1,
        unwanted=F.array_contains("given", F.col("neighbour")),
        most_unwanted=max_words or 0,
    ).filter(F.col("rank_no") <= F.col("neighbours"))
    return (
        answers.select("request", "rank_no", "neighbour", "similarity"),
        queries.filter(~all_words_known).select("request", "unknown_words"),
    )


def word_analogies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three answers to each of ``ANALOGIES`` whose words all have pretrained vectors."""
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    return solve_analogies(vectors, ANALOGIES)


def solve_analogies(
    vectors: DataFrame, triples: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Return the three words nearest to first + second - third, excluding the input words.

    Triples with repeated or out-of-vocabulary words are skipped.
    """
    storage.ensure_checkpoint_dir(vectors.sparkSession)
    analogies = F.explode(F.lit([list(words) for words in dict.fromkeys(triples)]))
    given = F.col("given")
    operands = F.col("operands")
    partial_sum = F.zip_with(
        operands[0], operands[1], lambda first, second: first + second
    )
    queries = (
        vectors.filter(
            F.col("word").isin([word for words in triples for word in words])
        )
        .select(
            "word",
            _l2_normalize(F.col("embedding")).alias("vector"),
            analogies.alias("given"),
        )
        .filter(F.array_contains(given, F.col("word")))
        .withColumn("place", F.array_position(given, F.col("word")))
        .groupBy("given")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "vector")))["vector"].alias(
                "operands"
            )
        )
        .filter(F.size(operands) == 3)
        .select(
            F.format_string("%s+%s-%s", given[0], given[1], given[2]).alias("analogy"),
            "given",
            F.zip_with(
                partial_sum, operands[2], lambda total, third: total - third
            ).alias("vector"),
        )
        .checkpoint()
    )
    matches = find_nearest_neighbours(
        queries,
        vectors.toDF("word", "vector"),
        ("analogy", "word"),
        k=3,
        unwanted=F.array_contains(given, F.col("word")),
        most_unwanted=3,
    )
    return matches.select("analogy", "rank_no", "word", "similarity")


def feature_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise cosine similarities of ``KEY_FEATURES``; empty if under three have vectors."""
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    feature = F.struct("word", _l2_normalize(F.col("embedding")).alias("vector"))
    return (
        vectors.filter(F.col("word").isin(*KEY_FEATURES))
        .agg(F.collect_list(feature).alias("features"))
        .filter(F.size("features") >= 3)
        .withColumn("a", F.explode("features"))
        .withColumn("b", F.explode("features"))
        .select(
            F.col("a.word").alias("feature_a"),
            F.col("b.word").alias("feature_b"),
            _dot(F.col("a.vector"), F.col("b.vector")).alias("similarity"),
        )
    )


def frequent_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 of the 100 most frequent review words that have a pretrained vector."""
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    reviews = preprocessing.lemmatized_reviews(spark, data_dir)
    by_frequency = [F.desc("occurrences"), "first_use"]
    top_words = (
        preprocessing.count_words(reviews, "lemmatized_tokens")
        .orderBy(*by_frequency)
        .limit(100)
    )
    return (
        vectors.join(F.broadcast(top_words), "word")
        .withColumn("map_no", F.row_number().over(Window.orderBy(*by_frequency)))
        .filter(F.col("map_no") <= 50)
        .select("map_no", "word", "occurrences", "embedding")
    )


def word_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the vectors of the 50 most frequent review words to two dimensions with PCA."""
    storage.ensure_checkpoint_dir(spark)
    words = frequent_word_vectors(spark, data_dir).withColumnRenamed(
        "embedding", "vector"
    )
    return _add_pca_coordinates(words.checkpoint()).drop("vector")


# Review similarity


def _embed_reviews(
    reviews: DataFrame, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Embed prepared reviews as the mean of their lemmas' pretrained vectors, then checkpoint."""
    spark = reviews.sparkSession
    storage.ensure_checkpoint_dir(spark)
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    return (
        preprocessing.lemmatize(reviews, data_dir)
        .transform(embeddings.mean_vectors, "lemmatized_tokens", vectors)
        .select("product_code", "row_id", *extra_columns, "vector")
        .checkpoint()
    )


def sample_per_product(reviews: DataFrame, size: int) -> DataFrame:
    """Sample ``size`` reviews per product without replacement, numbered by ``sample_no``.

    Rows are ordered by a seeded hash of the id. Unlike ``rand()``, this gives the same sample after
    a task is retried or the table is rewritten. The hash is salted with a fixed tag, so the sample
    is independent of the train/test split.
    """
    sample_window = Window.partitionBy("product_code").orderBy(
        F.xxhash64(F.lit(SEED), F.lit("sample"), "row_id"), "row_id"
    )
    numbered = reviews.withColumn("sample_no", F.row_number().over(sample_window))
    return numbered.filter(F.col("sample_no") <= size)


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 reviews per product."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    # Sample first, so that only the sampled reviews are translated and cleaned.
    sampled = sample_per_product(
        preprocessing.deduplicate_reviews(reviews), SAMPLE_SIZE
    )
    return preprocessing.prepare_reviews(sampled, data_dir).select(
        "product_code", "sample_no", "row_id", "cleaned_text"
    )


def review_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise cosine similarities within each product's sample of 20 reviews."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    sampled = sample_per_product(
        preprocessing.deduplicate_reviews(reviews), SAMPLE_SIZE
    )
    review_struct = F.struct(
        "sample_no", "row_id", _l2_normalize(F.col("vector")).alias("vector")
    )
    return (
        _embed_reviews(
            preprocessing.prepare_reviews(sampled, data_dir), data_dir, ["sample_no"]
        )
        .groupBy("product_code")
        .agg(F.collect_list(review_struct).alias("sample"))
        .withColumn("a", F.explode("sample"))
        .select("product_code", "a", F.explode("sample").alias("b"))
        .select(
            "product_code",
            F.col("a.sample_no").alias("sample_a"),
            F.col("b.sample_no").alias("sample_b"),
            F.col("a.row_id").alias("row_id_a"),
            F.col("b.row_id").alias("row_id_b"),
            _dot(F.col("a.vector"), F.col("b.vector")).alias("similarity"),
        )
    )


def similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours of each product's first three sampled reviews."""
    vectors = _embed_reviews(preprocessing.prepared_reviews(spark, data_dir), data_dir)
    queries = sample_per_product(vectors, 3).checkpoint()
    candidates = vectors.withColumnRenamed("row_id", "similar_row_id")
    matches = find_nearest_neighbours(
        queries, candidates, ("row_id", "similar_row_id"), k=3, keys=["product_code"]
    )
    return matches.select(
        "product_code", "sample_no", "rank_no", "row_id", "similar_row_id", "similarity"
    )


def learned_similar_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_ids: Sequence[int] | None = None,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` most similar reviews of the same product for each of ``row_ids``.

    Uses the embedding stage's vectors and defaults to each product's first review. To pass the ids
    as a DataFrame, use ``find_similar_reviews``.
    """
    if row_ids is None:
        reviews = preprocessing.prepared_reviews(spark, data_dir, output_dir)
        chosen = reviews.groupBy("product_code").agg(F.min("row_id").alias("row_id"))
    else:
        chosen = spark.createDataFrame(
            [(row_id,) for row_id in row_ids], "row_id bigint"
        )
    matches = find_similar_reviews(spark, data_dir, output_dir, chosen, k)
    return matches.select(
        "product_code", "row_id", "rank_no", "similar_row_id", "similarity"
    )


def find_similar_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chosen: DataFrame | None = None,
    k: int = 5,
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each ``chosen`` review within its product.

    ``chosen`` needs a ``row_id`` column; ids are deduplicated and unknown ids return no rows. It
    defaults to each product's reviews with the most extreme sentiment. Vectors come from the
    embedding stage, which is built only if ``output_dir`` has none for these reviews.
    """
    storage.ensure_checkpoint_dir(spark)
    output_dir = output_dir or storage.create_scratch_dir(spark)
    if storage.load_reusable_stage(spark, data_dir, output_dir, "preprocessed") is None:
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
    if not storage.find_current_stage_version(spark, output_dir, "embeddings"):
        embeddings.embed_reviews(spark, data_dir, output_dir)
    reviews = spark.read.parquet(
        f"{storage.find_current_stage_version(spark, output_dir, 'embeddings')}/table"
    )
    if chosen is None:
        chosen = sentiment.extreme_reviews(spark, data_dir, output_dir)

    queries = (
        reviews.select("product_code", "row_id", F.col("doc_vector").alias("vector"))
        .join(chosen.select("row_id").distinct(), "row_id", "left_semi")
        .checkpoint()
    )
    all_candidates = reviews.select(
        "product_code",
        F.col("row_id").alias("similar_row_id"),
        F.concat(F.substring("review", 1, 100), F.lit("...")).alias("preview"),
        F.col("doc_vector").alias("vector"),
    )
    products = queries.select("product_code").distinct().checkpoint()
    candidates = scaling.skew_safe_join(
        all_candidates,
        products,
        ["product_code"],
        "left_semi",
        salt_by=["similar_row_id"],
    )
    matches = find_nearest_neighbours(
        queries, candidates, ("row_id", "similar_row_id"), k=k, keys=["product_code"]
    )
    return matches.select(
        "row_id", "rank_no", "product_code", "similar_row_id", "similarity", "preview"
    )


def similar_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five reviews most similar to each product's most negative review.

    This shows whether a complaint is isolated or recurring.
    """
    scored = sentiment.scored_reviews(spark, data_dir)
    vectors = _embed_reviews(scored, data_dir, ["compound", "sentiment"])
    sentiment_window = Window.partitionBy("product_code").orderBy("compound", "row_id")
    queries = (
        vectors.filter(F.col("sentiment") == "negative")
        .withColumn("place", F.row_number().over(sentiment_window))
        .filter(F.col("place") == 1)
        .select("product_code", "row_id", "vector")
        .checkpoint()
    )
    candidates = vectors.drop("compound").withColumnRenamed("row_id", "similar_row_id")
    matches = find_nearest_neighbours(
        queries, candidates, ("row_id", "similar_row_id"), k=5, keys=["product_code"]
    )
    return matches.select(
        "product_code", "rank_no", "row_id", "similar_row_id", "similarity", "sentiment"
    )


def project_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project review vectors onto two principal components, with sentiment for colouring plots."""
    vectors = _embed_reviews(
        sentiment.scored_reviews(spark, data_dir), data_dir, ["sentiment"]
    )
    return _add_pca_coordinates(vectors).select("row_id", "pc1", "pc2", "sentiment")


def _add_pca_coordinates(vectors: DataFrame) -> DataFrame:
    """Add ``pc1`` and ``pc2``, the mean-centred projections on the first two principal components.

    Component signs are normalized so that plots do not flip between runs.
    """
    features = vectors.select(array_to_vector(F.col("vector")).alias("features"))
    row_count, mean = features.agg(
        F.count("*"), Summarizer.mean(F.col("features"))
    ).first()
    if row_count < 2:
        return vectors.withColumns({"pc1": F.lit(0.0), "pc2": F.lit(0.0)})
    components = matrices.normalize_signs(
        PCA(k=2, inputCol="features").fit(features).pc.toArray().T
    )
    return vectors.withColumns(
        {
            name: _dot(F.col("vector"), F.lit(component.tolist()))
            - float(mean.dot(component))
            for name, component in zip(("pc1", "pc2"), components)
        }
    )


# Approximate nearest neighbours


def approx_similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours of every review within its product."""
    vectors = _embed_reviews(preprocessing.prepared_reviews(spark, data_dir), data_dir)
    return approximate_nearest_neighbors(
        vectors.filter(F.exists("vector", lambda value: value != 0)), k=5
    )


def approximate_nearest_neighbors(
    vectors: DataFrame, k: int, cell_size: int = 1_000, probes: int = 12
) -> DataFrame:
    """Return ``k`` approximate neighbours of each ``(product_code, row_id, vector)`` in its product.

    Products with up to ``probes * cell_size`` rows are searched exactly. Larger ones are clustered
    into cells, and oversized cells are split recursively. Each row is indexed in its nearest cell
    and probes its ``probes`` nearest cells, so only neighbours outside those cells are missed.
    """
    storage.ensure_checkpoint_dir(vectors.sparkSession)
    assignments = vectors.withColumns(
        {"cell": F.lit(0).cast("bigint"), "resident": F.lit(True)}
    )
    large_products = (
        vectors.groupBy("product_code")
        .count()
        .filter(F.col("count") > probes * cell_size)
    )
    large_products = large_products.checkpoint()
    if not large_products.isEmpty():
        with_counts = scaling.skew_safe_join(
            assignments,
            large_products,
            ["product_code"],
            "left",
            key_counts=large_products,
        )
        rows_to_cluster = with_counts.filter(F.col("count").isNotNull()).select(
            *vectors.columns
        )
        assignments = (
            with_counts.filter(F.col("count").isNull())
            .drop("count")
            .unionByName(_assign_cells(rows_to_cluster, k, cell_size, probes))
        )

    candidates = assignments.filter(F.col("resident")).withColumnRenamed(
        "row_id", "similar_row_id"
    )
    matches = find_nearest_neighbours(
        assignments.drop("resident"),
        candidates.drop("resident"),
        ("row_id", "similar_row_id"),
        k,
        keys=["product_code", "cell"],
    )
    return matches.select(
        "row_id", "rank_no", "product_code", "similar_row_id", "similarity"
    )


def _assign_cells(vectors: DataFrame, k: int, cell_size: int, probes: int) -> DataFrame:
    """Return one row per vector and probed ``cell``; ``resident`` marks where it is indexed."""
    # Among duplicate vectors, only the k + 1 lowest ids can be neighbours. The rest are query-only.
    duplicate_window = Window.partitionBy("product_code", F.xxhash64("vector")).orderBy(
        "row_id"
    )
    indexed_ids = vectors.select(
        "row_id", F.row_number().over(duplicate_window).alias("copy_no")
    ).filter(F.col("copy_no") <= k + 1)
    assignments = (
        vectors.join(indexed_ids, "row_id", "left")
        .withColumns(
            {
                "cell": F.lit(0).cast("bigint"),
                "closeness": F.lit(1.0),
                "probe": F.lit(1),
            }
        )
        .checkpoint()
    )
    is_indexed = F.col("copy_no").isNotNull() & (F.col("probe") == 1)
    cell_keys = ["product_code", "cell"]
    probe_window = Window.partitionBy("row_id").orderBy(F.desc("closeness"), "cell")
    for _ in range(MAX_DEPTH):
        cell_counts = assignments.filter(is_indexed).groupBy(*cell_keys).count()
        oversized_cells = cell_counts.filter(
            F.col("count") > probes * cell_size
        ).checkpoint()
        if oversized_cells.isEmpty():
            break
        # Reassign rows probing an oversized cell to its nearest subcells; keep each row's top probes.
        with_counts = scaling.skew_safe_join(
            assignments, oversized_cells, cell_keys, "left", key_counts=oversized_cells
        )
        to_reassign = with_counts.filter(F.col("count").isNotNull())
        centroids = _fit_centroids(
            to_reassign.filter(is_indexed), cell_size
        ).checkpoint()
        reassigned = top_k_per_tile(
            to_reassign.select(*cell_keys, "row_id", "vector"),
            centroids,
            ("row_id", "part"),
            probes,
            cell_keys,
        ).select("row_id", F.xxhash64("cell", "part"), "similarity")
        top_probes = (
            with_counts.filter(F.col("count").isNull())
            .select("row_id", "cell", "closeness")
            .union(reassigned)
            .withColumn("probe", F.row_number().over(probe_window))
            .filter(F.col("probe") <= probes)
        )
        base_rows = assignments.filter(F.col("probe") == 1).drop(
            "cell", "closeness", "probe"
        )
        assignments = base_rows.join(top_probes, "row_id").checkpoint()
    return assignments.select(*vectors.columns, "cell", is_indexed.alias("resident"))


def _fit_centroids(indexed_vectors: DataFrame, cell_size: int) -> DataFrame:
    """Fit subcell centroids for each cell of ``count`` rows, by spherical k-means on a sample."""

    def fit_k_means(key: tuple, table: pa.Table) -> pa.Table:
        points = _normalized_matrix(table.sort_by("lottery"))
        centroids = points[: table["parts"][0].as_py()]
        batches = np.array_split(
            points, len(points) * len(centroids) // matrices.COSINE_BATCH_SIZE + 1
        )
        for _ in range(CLUSTERING_STEPS):
            labels = np.concatenate(
                [(batch @ centroids.T).argmax(axis=1) for batch in batches]
            )
            cluster_sizes = np.bincount(labels)
            sums = matrices.sum_rows_by_group(
                points, labels.argsort(), cluster_sizes[cluster_sizes > 0]
            )
            centroids = matrices.normalize_rows(sums)
        return pa.table(
            {
                "product_code": pa.repeat(key[0], len(centroids)),
                "cell": pa.repeat(key[1], len(centroids)),
                "part": np.arange(len(centroids)),
                "vector": matrices.from_matrix(centroids),
            }
        )

    return (
        indexed_vectors.withColumn(
            "parts", F.least(F.ceil(F.col("count") / cell_size), F.lit(MAX_CENTRES))
        )
        .withColumn(
            "lottery", F.xxhash64("row_id", "cell", F.lit(SEED)) / 2.0**64 + 0.5
        )
        .filter(F.col("lottery") * F.col("count") < F.col("parts") * SAMPLE_PER_CENTRE)
        .select("product_code", "cell", "parts", "lottery", "vector")
        .groupBy("product_code", "cell")
        .applyInArrow(
            fit_k_means,
            "product_code string, cell bigint, part bigint, vector array<double>",
        )
    )
