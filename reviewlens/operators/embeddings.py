"""Phrase detection, word embedding training, and review vectors as mean word embeddings.

Phrase detection and skip-gram training with negative sampling follow Mikolov et al. (NIPS 2013).
The model is a table with one row per word, so the vocabulary size is unbounded. Spark ML's Word2Vec
is not used because it holds the whole vocabulary on the driver and in every task.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.functions import matrices, parcels, text
from reviewlens.functions.matrices import list_parent_indices
from reviewlens.operators import preprocessing, scaling
from reviewlens.operators.training import (
    FEWEST_ROWS,
    SEED,
    DEFAULT_NUM_REPLICAS,
    sum_updates_by_row,
)
from reviewlens.sources import schemas, storage
from reviewlens.sources.buckets import BucketedTable, one_key_per_bucket

log = logging.getLogger(__name__)

# Discount subtracted from bigram counts to exclude rare pairs, and the score a phrase must exceed.
PHRASE_DISCOUNT, PHRASE_THRESHOLD = 3, 10
# Tokens a task processes at a time, which also bounds the number of word vectors it holds.
TOKENS_PER_SHARD = 500_000
# Maximum number of shards a task trains on sequentially with one replica of their word vectors.
SHARDS_PER_TASK = 32
# Number of word vector replicas averaged per group.
VECTORS_PER_MEAN = 20_000

# Words are batched into blocks so that one small matrix multiplication scores all pairs within the
# context window and the block's shared negative samples (Ji et al., IEEE TPDS 2019).
_WORDS_PER_BLOCK = 48
_NEGATIVES_PER_BLOCK = 12
_BLOCKS_PER_STEP = 16

# Words whose relative frequency exceeds this threshold are randomly subsampled.
_COMMON_WORD_SHARE = 1e-3


@dataclass(frozen=True)
class SkipGram:
    size: int = 100
    window: int = 5
    min_count: int = 2
    passes: int = 10
    negatives: int = 5
    learning_rate: float = 0.025
    # Maximum number of replicas trained in parallel before their vectors are averaged.
    copies: int = 256


# Embedding stage


def embed_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect phrases, train word vectors, embed each review and write the embeddings stage."""
    storage.ensure_checkpoint_dir(spark)
    if output_dir is None:
        output_dir = storage.create_scratch_dir(spark)
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
    _, reviews = storage.load_latest_stage(
        spark, output_dir, storage.STAGE_ORDER, ["lemmatized_tokens"]
    )

    version_path = storage.new_version_path(f"{output_dir}/embeddings")
    score_phrases(reviews).write.parquet(f"{version_path}/phrases")
    merged = join_phrases(reviews, spark.read.parquet(f"{version_path}/phrases"))
    corpus = merged.select(
        "row_id", F.col("phrase_tokens").alias("tokens")
    ).checkpoint()
    learn_word_vectors(corpus).write.parquet(f"{version_path}/word_vectors")
    vectors = spark.read.parquet(f"{version_path}/word_vectors")
    means = mean_vectors(merged, "phrase_tokens", vectors)
    embedded = means.withColumn(
        "doc_vector", F.col("vector").cast("array<float>")
    ).drop("vector")
    storage.write_stage(embedded, version_path)
    vectors.agg(
        F.count("*").alias("vocabulary_size"),
        F.max(F.size("embedding")).alias("vector_size"),
    ).write.json(f"{version_path}/report")
    stage_df = spark.read.parquet(f"{version_path}/table")
    return stage_df.select("row_id", "product_code", "known_tokens", "doc_vector")


# Phrase detection


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur often enough to qualify as phrases, with their scores."""
    return score_phrases(preprocessing.lemmatized_reviews(spark, data_dir))


def score_phrases(reviews: DataFrame) -> DataFrame:
    """Return the bigrams in ``lemmatized_tokens`` that score above the phrase threshold.

    The score is (pair count - discount) * V / (first count * second count), where V is the number
    of distinct unigrams and bigrams. Both are counted in a single aggregation.
    """
    storage.ensure_checkpoint_dir(reviews.sparkSession)
    ngrams = F.concat("lemmatized_tokens", text.bigrams(F.col("lemmatized_tokens")))
    counts = scaling.checkpoint_and_clean_shuffles(
        reviews.select(F.explode(ngrams).alias("gram")).groupBy("gram").count()
    )
    num_ngrams = counts.count()
    # A word is at least as frequent as its bigrams, so both can be pruned at the same count.
    frequent = counts.where(F.col("count") > PHRASE_DISCOUNT)
    is_bigram = F.col("gram").contains(" ")
    bigrams = frequent.where(is_bigram).select(
        F.substring_index("gram", " ", 1).alias("first_word"),
        F.substring_index("gram", " ", -1).alias("second_word"),
        F.col("count").alias("pair_count"),
    )
    for side in ("first", "second"):
        unigrams = frequent.where(~is_bigram).toDF(f"{side}_word", f"{side}_count")
        bigrams = scaling.skew_safe_join(
            bigrams, unigrams, [f"{side}_word"], salt_by=["first_word", "second_word"]
        )

    # Use decimals to keep the comparison exact when the products would overflow 64 bits.
    numerator = (F.col("pair_count") - PHRASE_DISCOUNT).cast(
        "decimal(18, 0)"
    ) * num_ngrams
    denominator = F.col("first_count").cast("decimal(17, 0)") * F.col("second_count")
    return bigrams.where(numerator > denominator * PHRASE_THRESHOLD).select(
        "first_word",
        "second_word",
        "pair_count",
        "first_count",
        "second_count",
        (numerator.cast("double") / denominator.cast("double")).alias("score"),
    )


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lemmas with the detected phrases merged into single tokens."""
    storage.ensure_checkpoint_dir(spark)
    reviews = preprocessing.lemmatized_reviews(spark, data_dir)
    lemmas = reviews.select("row_id", "lemmatized_tokens").checkpoint()
    merged = (
        join_phrases(lemmas, score_phrases(lemmas))
        .drop("lemmatized_tokens")
        .checkpoint()
    )
    top_rows = _most_frequent_phrases(merged).collect()
    log.info(
        "Most frequent phrases: %s",
        {row.phrase: row.occurrences for row in sorted(top_rows)},
    )
    return merged


def join_phrases(reviews: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``phrase_tokens``, the lemmas with phrases joined by '_' from left to right."""
    delimited_tokens = F.zip_with(
        "lemmatized_tokens",
        "joints",
        lambda word, separator: F.concat(word, F.coalesce(separator, F.lit(" "))),
    )
    # Join every phrase, then split overlapping ones at every second '_': a_b_c_d becomes a_b c_d.
    merged = F.regexp_replace(F.array_join(delimited_tokens, ""), "(_[^_ ]++)_", "$1 ")
    return (
        reviews.withColumn("pairs", text.bigrams(F.col("lemmatized_tokens")))
        .transform(_add_phrase_separators, phrases)
        .select(
            *reviews.columns,
            F.array_remove(F.split(merged, " "), "").alias("phrase_tokens"),
        )
        .withColumn(
            "phrase_count", F.size("lemmatized_tokens") - F.size("phrase_tokens")
        )
    )


def _add_phrase_separators(reviews: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``joints``: for each bigram in ``pairs``, '_' if it is a phrase and null otherwise.

    A phrase table too large to inline in the query plan is broadcast if it fits the broadcast
    limit, to avoid shuffling the bigrams or the reviews.
    """
    phrase_keys = phrases.select(
        F.concat_ws(" ", "first_word", "second_word").alias("pair")
    )
    num_phrases, size_bytes = phrase_keys.agg(
        F.count("*"), F.sum(F.octet_length("pair") + 4)
    ).first()
    if (
        num_phrases <= scaling.MAX_INLINE_WORDS
        or size_bytes > scaling.MAX_BROADCAST_BYTES
    ):
        return scaling.look_up_words(
            reviews, "pairs", phrase_keys.select("pair", F.lit("_")), "joints"
        )

    broadcast_phrases = reviews.sparkSession.sparkContext.broadcast(
        phrase_keys.toArrow()["pair"].combine_chunks()
    )

    @F.arrow_udf("array<string>")
    def look_up_separators(bigrams: pa.Array) -> pa.Array:
        separators = pc.if_else(
            pc.is_in(bigrams.flatten(), broadcast_phrases.value), "_", None
        )
        return matrices.to_list_array(separators, matrices.list_sizes(bigrams))

    return reviews.withColumn("joints", look_up_separators(matrices.udf_input("pairs")))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent phrases in the reviews."""
    storage.ensure_checkpoint_dir(spark)
    reviews = preprocessing.lemmatized_reviews(spark, data_dir)
    lemmas = reviews.select("row_id", "lemmatized_tokens").checkpoint()
    return _most_frequent_phrases(join_phrases(lemmas, score_phrases(lemmas)))


def _most_frequent_phrases(merged: DataFrame, k: int = 10) -> DataFrame:
    sort_order = [F.desc("occurrences"), "first_use"]
    return (
        merged.withColumn(
            "phrases", F.filter("phrase_tokens", lambda token: token.contains("_"))
        )
        .transform(preprocessing.count_words, "phrases")
        .orderBy(*sort_order)
        .limit(k)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
            F.col("word").alias("phrase"),
            "occurrences",
            "reviews",
        )
    )


# Review vectors


def review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each review as the mean of its pretrained word vectors."""
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    return (
        preprocessing.lemmatized_reviews(spark, data_dir)
        .transform(mean_vectors, "lemmatized_tokens", vectors)
        .select(
            "row_id",
            "product_code",
            "known_tokens",
            F.col("vector").alias("review_vector"),
        )
    )


def mean_vectors(reviews: DataFrame, tokens: str, word_vectors: DataFrame) -> DataFrame:
    """Add the in-vocabulary token count, ``known_tokens``, and their mean embedding, ``vector``.

    Reviews with no known tokens get a zero vector. Embeddings within the broadcast limit are
    broadcast as one matrix to avoid shuffling the reviews; otherwise each shard of reviews is
    joined with only the words it uses. Both paths sum in a deterministic order, so reviews with
    the same words get identical vectors.
    """
    word_vectors = word_vectors.select("word", "embedding")
    embedding_size = F.size("embedding")
    vocab_size, dim, size_bytes = word_vectors.agg(
        F.count("*"),
        F.max(embedding_size),
        F.sum(F.octet_length("word") + 4 * embedding_size),
    ).first()
    if (size_bytes or 0) > scaling.MAX_BROADCAST_BYTES:
        return _mean_vectors_by_join(reviews, tokens, word_vectors, dim)

    table = word_vectors.toArrow().sort_by("word")
    matrix = matrices.flatten_values(table["embedding"]).reshape(vocab_size, dim or 0)
    broadcast_vectors = reviews.sparkSession.sparkContext.broadcast(
        (table["word"].combine_chunks(), np.asfortranarray(matrix))
    )

    @F.arrow_udf("struct<known_tokens: int, vector: array<double>>")
    def mean_pool(token_lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _mean_in_vocabulary_vectors(token_lists, *broadcast_vectors.value),
            ["known_tokens", "vector"],
        )

    means = reviews.withColumn("mean", mean_pool(matrices.udf_input(tokens)))
    return means.select(*reviews.columns, "mean.*")


def _mean_vectors_by_join(
    reviews: DataFrame, tokens: str, word_vectors: DataFrame, dim: int
) -> DataFrame:
    added_fields = StructType.fromDDL("known_tokens int, vector array<double>")
    schema = StructType([*reviews.schema, *added_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def mean_pool_shard(shard: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("word")
        matrix = matrices.flatten_values(vectors["embedding"]).reshape(
            len(vectors), dim
        )
        means = _mean_in_vocabulary_vectors(
            shard[tokens].combine_chunks(), vectors["word"], np.asfortranarray(matrix)
        )
        columns = [*shard.drop_columns("shard_no").columns, *means]
        return pa.table(columns, arrow_schema.names).cast(arrow_schema)

    # Checkpoint only the tokens; the other columns are shuffled directly to their shard.
    corpus = scaling.checkpoint_and_clean_shuffles(reviews.select("row_id", tokens))
    # Add a per-row overhead, since a review uses memory even when it has no tokens.
    (total_size,) = corpus.agg(F.sum(F.greatest(F.size(tokens), F.lit(0)) + 10)).first()
    shard_no = F.pmod(
        F.xxhash64("row_id"), F.lit((total_size or 0) // TOKENS_PER_SHARD + 1)
    )
    shard_tokens = corpus.select(
        shard_no.alias("shard_no"), F.explode(tokens).alias("word")
    )
    shard_words = scaling.checkpoint_and_clean_shuffles(shard_tokens.distinct())
    shard_vectors = scaling.skew_safe_join(
        shard_words, word_vectors, ["word"], salt_by=["shard_no"]
    )
    return (
        reviews.withColumn("shard_no", shard_no)
        .groupBy("shard_no")
        .cogroup(shard_vectors.groupBy("shard_no"))
        .applyInArrow(mean_pool_shard, schema)
    )


def _mean_in_vocabulary_vectors(
    token_lists: pa.Array, vocabulary: pa.Array, embeddings: np.ndarray
) -> list[pa.Array]:
    """Return each list's in-vocabulary token count and mean vector, given a sorted vocabulary."""
    word_ids = pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    review_ids = list_parent_indices(token_lists)[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]
    counts = np.bincount(review_ids, minlength=len(token_lists))
    sums = matrices.sum_rows_by_group(
        embeddings, word_ids[np.lexsort((word_ids, review_ids))], counts
    )
    return [
        pa.array(counts, pa.int32()),
        matrices.from_matrix(sums / np.maximum(counts, 1)[:, None]),
    ]


# Word vector training


def train_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a 100-dimensional vector for each word and phrase used at least twice."""
    storage.ensure_checkpoint_dir(spark)
    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS["preprocessed"]
    )
    reviews = preprocessing.lemmatized_reviews(spark, data_dir)
    lemmas = scaling.checkpoint_and_clean_shuffles(
        reviews.select("row_id", "lemmatized_tokens")
    )

    model_dir = f"{output_dir or storage.create_scratch_dir(spark)}/word_vectors"
    version_path = storage.new_version_path(model_dir, input_digest)
    score_phrases(lemmas).write.parquet(f"{version_path}/phrases")
    merged = join_phrases(lemmas, spark.read.parquet(f"{version_path}/phrases"))
    corpus = merged.select(
        "row_id", F.col("phrase_tokens").alias("tokens")
    ).checkpoint()
    learn_word_vectors(corpus).write.parquet(f"{version_path}/table")
    vectors = spark.read.parquet(f"{version_path}/table")
    vectors.agg(F.count("*").alias("vocabulary_size")).write.json(
        f"{version_path}/report"
    )
    return vectors


def saved_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Load the ``(word, embedding)`` rows saved for these reviews, training them if none exist.

    If ``data_dir`` has no reviews, the latest saved vectors are used regardless of their inputs.
    """
    input_digest = None
    if storage.list_paths(spark, f"{data_dir}/reviews.parquet"):
        input_digest = storage.compute_input_digest(
            spark, data_dir, storage.STAGE_INPUTS["preprocessed"]
        )
    if output_dir:
        if version_path := storage.find_current_version(
            spark, f"{output_dir}/word_vectors", input_digest
        ):
            return spark.read.parquet(f"{version_path}/table").select(
                "word", "embedding"
            )
        stage_path = storage.find_current_stage_version(spark, output_dir, "embeddings")
        if stage_path and storage.find_current_stage_version(
            spark, output_dir, "preprocessed", input_digest
        ):
            return spark.read.parquet(f"{stage_path}/word_vectors").select(
                "word", "embedding"
            )
    return train_word_vectors(spark, data_dir, output_dir).select("word", "embedding")


def learn_word_vectors(corpus: DataFrame, config: SkipGram = SkipGram()) -> DataFrame:
    """Return ``(word, occurrences, embedding)`` for each token that meets ``config.min_count``.

    The corpus is partitioned across tasks once and stored as a bucketed table, so it is never
    shuffled again. Each task receives only the vectors of the words it uses and trains them shard
    by shard. Replicas are averaged after each step of up to ``config.copies`` tasks, so a larger
    corpus takes more steps.
    """
    spark = corpus.sparkSession
    storage.ensure_checkpoint_dir(spark)
    num_rows, num_tokens = corpus.agg(F.count("*"), F.sum(F.size("tokens"))).first()
    num_shards = max(
        min(DEFAULT_NUM_REPLICAS, num_rows // FEWEST_ROWS),
        (num_tokens or 0) // TOKENS_PER_SHARD + 1,
    )
    num_tasks = count_training_tasks(corpus, num_shards, config.min_count)
    num_replicas = min(num_tasks, config.copies)
    num_steps = -(-num_tasks // num_replicas)
    shards_per_task = -(-num_shards // num_tasks)
    row_hash = F.xxhash64(F.lit(SEED), "row_id")
    task_no = F.pmod(row_hash, F.lit(num_replicas * num_steps))
    bucket_key = F.lit(one_key_per_bucket(spark, num_replicas))[
        (task_no % num_replicas).cast("int")
    ]
    schema = "seat int, step int, turn bigint, tokens array<string>"
    corpus_table = BucketedTable(
        spark,
        storage.create_scratch_dir(spark),
        "texts",
        schema,
        ["seat"],
        num_replicas,
    )
    keyed_corpus = corpus.select(
        bucket_key, (task_no / num_replicas).cast("int"), row_hash, "tokens"
    )
    corpus_table.write(
        keyed_corpus.toDF("seat", "step", "turn", "tokens"), "all", then_by=["step"]
    )
    bucketed_corpus = corpus_table.read(["all"])
    task_tokens = bucketed_corpus.select(
        "seat", "step", F.explode("tokens").alias("word")
    )
    # Store the tasks that use each word, so its vector can be routed to them without a join.
    vocabulary = scaling.checkpoint_and_clean_shuffles(
        task_tokens.groupBy("seat", "step", "word")
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("occurrences"),
            F.collect_list(F.struct("seat", "step", "count")).alias("users"),
        )
        .where(F.col("occurrences") >= config.min_count)
    )
    total_tokens, vectors_per_pass = vocabulary.agg(
        F.sum("occurrences"), F.sum(F.size("users"))
    ).first()
    word_group = F.pmod(
        F.xxhash64("word"),
        F.lit((vectors_per_pass or 0) // num_steps // VECTORS_PER_MEAN + 1),
    )
    vocabulary = vocabulary.dropna(subset="word").withColumn(
        "word_group", word_group.cast("int")
    )

    # During training, each row holds the word vector followed by the context vector.
    dims = F.sequence(F.lit(1), F.lit(config.size))
    random_init = F.transform(
        dims, lambda dim: F.xxhash64("word", dim) / 2.0**63 / config.size
    )
    initial_weights = F.concat(
        random_init, F.array_repeat(F.lit(0.0), config.size)
    ).cast("array<float>")
    model = vocabulary.withColumn("weights", initial_weights)
    model_schema = model.schema.toNullable()
    arrow_schema = to_arrow_schema(model_schema)

    def average_group(packed_replicas: pa.Table, words: pa.Table) -> pa.Table:
        if not len(packed_replicas):
            return arrow_schema.empty_table()
        return _average_replicas(packed_replicas, words).cast(arrow_schema)

    for pass_no, step in product(range(1, config.passes + 1), range(num_steps)):
        is_first_step = (pass_no, step) == (1, 0)

        def scatter_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _weights_by_task(batch, step)

        def train_replica(task_corpus: pa.Table, task_weights: pa.Table) -> pa.Table:
            if not len(task_weights):
                return parcels.ARROW_SCHEMA.empty_table()
            if is_first_step:
                words = task_weights.sort_by("word")
                words, weights = words.drop_columns("weights"), matrices.to_matrix(
                    words["weights"]
                )
            else:
                words, weights = parcels.unpack(task_weights, "word")
            weights = np.vstack(np.hsplit(weights, 2))
            for shard_indices in np.array_split(
                pc.sort_indices(task_corpus["turn"]).to_numpy(), shards_per_task
            ):
                token_lists = task_corpus["tokens"].take(shard_indices).combine_chunks()
                _train_shard(weights, token_lists, words, total_tokens, config, pass_no)
            word_vectors, context_vectors = np.vsplit(weights, 2)
            # Context vectors are only needed for further training, so drop them on the last step.
            is_last_step = (pass_no, step) == (config.passes, num_steps - 1)
            return _weights_by_group(
                words,
                (
                    word_vectors
                    if is_last_step
                    else np.hstack([word_vectors, context_vectors])
                ),
            )

        if is_first_step:
            # Initial weights depend only on the word, so generate them after the shuffle.
            task_words = _words_by_task(vocabulary, step).repartition(
                num_replicas, "address"
            )
            step_weights = task_words.sortWithinPartitions("address").withColumn(
                "weights", initial_weights
            )
        else:
            step_weights = model.mapInArrow(
                scatter_weights, parcels.SCHEMA
            ).repartition(num_replicas, "address")
        updated_model = scaling.checkpoint_and_clean_shuffles(
            bucketed_corpus.where(F.col("step") == step)
            .groupBy("seat")
            .cogroup(step_weights.groupBy("address"))
            .applyInArrow(train_replica, parcels.SCHEMA)
            .groupBy("address")
            # toDF assigns new attribute IDs; Spark rejects a self-cogroup as ambiguous otherwise.
            .cogroup(vocabulary.toDF(*vocabulary.columns).groupBy("word_group"))
            .applyInArrow(average_group, model_schema)
        )
        if num_steps > 1:
            unchanged = model.join(updated_model.hint("merge"), "word", "left_anti")
            updated_model = scaling.checkpoint_and_clean_shuffles(
                updated_model.union(unchanged).repartition("word")
            )
        model = updated_model
    return model.select(
        "word", "occurrences", F.slice("weights", 1, config.size).alias("embedding")
    )


def count_training_tasks(corpus: DataFrame, shards: int, min_count: int) -> int:
    """Return the number of tasks to split a pass of ``shards`` shards across.

    Every pass shuffles word vectors to each task and back, and most words recur across shards.
    The task count therefore grows only with the square root of the shard count, as long as the
    per-task limits on shards and memory allow.
    """
    if shards <= DEFAULT_NUM_REPLICAS:
        return shards
    min_tasks = max(
        DEFAULT_NUM_REPLICAS, math.ceil(shards**0.5), -(-shards // SHARDS_PER_TASK)
    )
    candidates = [min_tasks << n for n in range((shards // min_tasks).bit_length())]
    word_counts = (
        corpus.select(F.explode("tokens").alias("word")).groupBy("word").count()
    )
    vector_counts = word_counts.where(F.col("count") >= min_count).agg(
        *(F.sum(F.least("count", F.lit(num_tasks))) for num_tasks in candidates)
    )
    for num_tasks, num_vectors in zip(candidates, vector_counts.first()):
        # A task holds three copies of each vector: the input, the working copy and the output.
        if 3 * (num_vectors or 0) <= num_tasks * TOKENS_PER_SHARD:
            return num_tasks
    return shards


def _words_by_task(vocabulary: DataFrame, step: int) -> DataFrame:
    """Return the same words as ``_weights_by_task``, one row per task and word, without weights."""
    return (
        vocabulary.select("word", "occurrences", "word_group", F.inline("users"))
        .where(F.col("step") == step)
        .select(
            F.col("seat").alias("address"), "word", "occurrences", "word_group", "count"
        )
    )


def _weights_by_task(model: pa.RecordBatch, step: int) -> Iterator[pa.RecordBatch]:
    """Yield a packed batch per task in ``step`` with its words, local ``count`` and weights."""
    bucket_keys, steps, counts = (
        field.to_numpy() for field in model["users"].flatten().flatten()
    )
    word_ids = list_parent_indices(model["users"])
    weights = matrices.to_matrix(model["weights"])
    words = pa.table(model).select(["word", "occurrences", "word_group"])
    for bucket_key in np.unique(bucket_keys[steps == step]):
        mask = (bucket_keys == bucket_key) & (steps == step)
        task_words = words.take(word_ids[mask]).append_column(
            "count", pa.array(counts[mask])
        )
        yield parcels.pack(bucket_key, task_words, weights[word_ids[mask]])


def _weights_by_group(words: pa.Table, weights: np.ndarray) -> pa.Table:
    group_ids = words["word_group"].to_numpy()
    batches = []
    for group_id in np.unique(group_ids):
        indices = np.flatnonzero(group_ids == group_id)
        batches.append(
            parcels.pack(
                group_id, words.select(["word"]).take(indices), weights[indices]
            )
        )
    return pa.Table.from_batches(batches)


def _average_replicas(packed_replicas: pa.Table, words: pa.Table) -> pa.Table:
    """Return the ``words`` that have trained replicas, with the replica mean as ``weights``."""
    replicas, weights = parcels.unpack(packed_replicas, "word")
    word_ids, unique_words = matrices.factorize(replicas["word"])
    replica_counts = np.bincount(word_ids)
    sums = matrices.sum_rows_by_group(
        np.asfortranarray(weights), np.arange(len(word_ids)), replica_counts
    )
    means = matrices.from_matrix((sums / replica_counts[:, None]).astype(np.float32))
    return words.take(pc.index_in(unique_words, words["word"])).append_column(
        "weights", means
    )


def _train_shard(
    weights: np.ndarray,
    token_lists: pa.Array,
    vocabulary: pa.Table,
    total_tokens: int,
    config: SkipGram,
    pass_no: int,
) -> None:
    """Train one pass over a shard in place. ``weights`` stacks word above context vectors."""
    counts = vocabulary["occurrences"].to_numpy()
    word_ids = (
        pc.index_in(token_lists.flatten(), vocabulary["word"]).fill_null(-1).to_numpy()
    )
    rng = np.random.default_rng([SEED, pass_no, len(word_ids)])
    subsample_ratio = _COMMON_WORD_SHARE * total_tokens / counts[word_ids]
    keep_mask = (word_ids >= 0) & (
        rng.random(len(word_ids)) < np.sqrt(subsample_ratio) + subsample_ratio
    )
    # Pad with tokens that belong to no document so the first and last blocks stay in bounds.
    padding = (config.window, _WORDS_PER_BLOCK + config.window)
    word_ids = np.pad(word_ids[keep_mask], padding)
    doc_ids = np.pad(
        list_parent_indices(token_lists)[keep_mask], padding, constant_values=-1
    )

    offsets = np.arange(_WORDS_PER_BLOCK + 2 * config.window)
    centre_slice = slice(config.window, -config.window)
    distance = np.abs(offsets - offsets[centre_slice, None])
    window_weights = (
        (distance > 0) * np.maximum(1 - (distance - 1) / config.window, 0)
    ).astype(weights.dtype)
    noise_cdf = np.cumsum(vocabulary["count"].to_numpy() * counts**-0.25)
    learning_rate = config.learning_rate * (1 - (pass_no - 1) / config.passes)
    blocks = np.arange(0, keep_mask.sum(), _WORDS_PER_BLOCK)[:, None] + offsets
    for start in range(0, len(blocks), _BLOCKS_PER_STEP):
        positions = blocks[start : start + _BLOCKS_PER_STEP]
        centre_doc_ids = doc_ids[positions[:, centre_slice, None]]
        pair_weights = window_weights * (
            (centre_doc_ids == doc_ids[positions[:, None]]) & (centre_doc_ids >= 0)
        )
        noise_samples = (
            rng.random((len(positions), _NEGATIVES_PER_BLOCK)) * noise_cdf[-1]
        )
        context_ids = np.hstack(
            [word_ids[positions], np.searchsorted(noise_cdf, noise_samples)]
        ) + len(counts)
        _apply_sgd_step(
            weights,
            word_ids[positions[:, centre_slice]],
            context_ids,
            pair_weights,
            config.negatives,
            learning_rate,
        )


def _apply_sgd_step(
    weights: np.ndarray,
    centre_ids: np.ndarray,
    context_ids: np.ndarray,
    pair_weights: np.ndarray,
    num_negatives: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place from each block's positive pairs and negative samples."""
    centres = weights[centre_ids]
    contexts = weights[context_ids]
    num_positives = pair_weights.shape[2]
    error = np.tanh(centres @ contexts.mT / 2) / -2 - 0.5
    error[..., :num_positives] = (error[..., :num_positives] + 1) * pair_weights
    error[..., num_positives:] *= pair_weights.sum(axis=2, keepdims=True) * (
        num_negatives / _NEGATIVES_PER_BLOCK
    )
    for row_ids, gradients in (
        (centre_ids, error @ contexts),
        (context_ids, error.mT @ centres),
    ):
        unique_ids, updates = sum_updates_by_row(row_ids, gradients)
        # Scale by the learning rate and clip to unit norm, since the summed gradients of a word
        # that dominates a step would otherwise overshoot.
        updates /= np.maximum(np.sqrt(np.vecdot(updates, updates)), 1 / learning_rate)[
            :, None
        ]
        weights[unique_ids] += updates
