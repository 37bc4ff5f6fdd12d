"""Select the documents in a corpus that are most similar to a target dataset.

Implements importance resampling with hashed n-grams (Xie et al., 2023). Unigrams and bigrams are
hashed into a fixed number of buckets. Each bucket gets the log ratio of its probability in the
target to that in the corpus, and a document's weight is the mean log ratio of its features. Adding
Gumbel noise to the weights and taking the top k yields a sample without replacement.

Tasks hash each distinct feature once per batch. Features of equal length are packed into a byte
matrix so that their checksums can be vectorized, one column at a time.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.scaling import add_global_row_number
from reviewlens.sources.storage import ensure_checkpoint_dir

NUM_BUCKETS = 10_000
# Fixed-point scale: log ratios, weights and scores are natural logs stored in units of 1 / SCALE.
SCALE = 1000
# A task processes its buffered text once it reaches this many bytes. Longer texts are chunked.
BYTES_PER_SLICE = 2**21
# Maximum width of a byte matrix. Longer features are split into rows of this width.
MAX_COLUMNS = 128

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)
_NEXT_WORD = re.compile(rb" [^ ]+")


def _build_crc_table() -> np.ndarray:
    """Build the CRC-32 lookup table, with one entry per byte value."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(0xEDB88320))
    return table


_CRC_TABLE = _build_crc_table()


# Checksums


def _update_crc_states(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each CRC state with its row of the byte matrix, vectorized across rows."""
    for column in np.ascontiguousarray(matrix.T):
        states = _CRC_TABLE.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
    return states


def _compute_folded_crc_states(matrix: np.ndarray) -> np.ndarray:
    """Compute the CRC states of long rows in a number of steps logarithmic in their length.

    A CRC is linear, so the blocks of a row can be processed as independent rows. Adjacent states
    are then combined by advancing the left one over as many zero bytes as the right one covers.
    """

    def advance_states(states: np.ndarray, table: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [table[n][(states >> 8 * n) & 0xFF] for n in range(4)]
        )

    padding = -matrix.shape[1] % MAX_COLUMNS
    padded = np.pad(matrix, ((0, 0), (padding, 0)))
    padded[:, padding : padding + 4] ^= 0xFF
    blocks = padded.reshape(-1, MAX_COLUMNS)
    states = _update_crc_states(np.zeros(len(blocks), np.uint32), blocks).reshape(
        len(matrix), -1
    )
    byte_states = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * n for n in range(4)]
    )
    table = _update_crc_states(
        byte_states, np.zeros((1024, MAX_COLUMNS), np.uint8)
    ).reshape(4, 256)
    while states.shape[1] > 1:
        states = np.pad(states, ((0, 0), (states.shape[1] % 2, 0)))
        states, table = advance_states(states[:, ::2], table) ^ states[
            :, 1::2
        ], advance_states(table, table)
    return states[:, 0]


def compute_crc32(features: pa.LargeStringArray) -> np.ndarray:
    """Compute the CRC-32 of each string's UTF-8 bytes, using one byte matrix per string length."""
    checksums = np.zeros(len(features), np.uint32)
    lengths = pc.binary_length(features).to_numpy()
    order = pc.sort_indices(pa.array(lengths)).to_numpy()
    widths, group_starts = np.unique(lengths[order], return_index=True)
    for width, indices in zip(widths, np.split(order, group_starts[1:])):
        packed = features.take(indices).buffers()[2]
        matrix = np.frombuffer(packed, np.uint8, len(indices) * width).reshape(
            len(indices), width
        )
        if width > MAX_COLUMNS:
            checksums[indices] = ~_compute_folded_crc_states(matrix)
        else:
            checksums[indices] = ~_update_crc_states(
                np.full(len(indices), 0xFFFFFFFF, np.uint32), matrix
            )
    return checksums


# Feature hashing


class TextChunk(NamedTuple):
    """A chunk of normalized text. If ``continues``, it repeats the previous chunk's last word."""

    text_no: int
    continues: bool
    spelled: bytes


class FeatureBatch(NamedTuple):
    """Per-chunk text indices and unigram and bigram counts, plus the features' buckets in order."""

    text_no: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    word_buckets: np.ndarray
    pair_buckets: np.ndarray


def _iter_chunks(texts: pa.Array) -> Iterator[TextChunk]:
    for text_idx, content in enumerate(texts.cast(pa.large_binary())):
        normalized = (content.as_py() or b"").translate(_NORMALIZATION_TABLE)
        start = 0
        while overlap := _NEXT_WORD.search(normalized, start + BYTES_PER_SLICE):
            yield TextChunk(text_idx, start > 0, normalized[start : overlap.end()])
            start = overlap.start()
        yield TextChunk(text_idx, start > 0, normalized[start:])


def _iter_chunk_batches(texts: pa.Array) -> Iterator[list[TextChunk]]:
    batch, batch_bytes = [], 0
    for chunk in _iter_chunks(texts):
        batch.append(chunk)
        if (batch_bytes := batch_bytes + len(chunk.spelled)) >= BYTES_PER_SLICE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def iter_hashed_features(texts: pa.Array, buckets: int) -> Iterator[FeatureBatch]:
    """Yield batches of hashed features, covering each unigram and bigram occurrence exactly once."""
    for chunks in _iter_chunk_batches(texts):
        text_indices, continues, normalized = zip(*chunks)
        tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.large_string()))
        is_word = pc.not_equal(tokens.flatten(), "")
        chunk_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).dictionary_encode()
        word_ids = words.indices.to_numpy().astype(np.int64)
        vocabulary = words.dictionary

        pair_keys = (word_ids[:-1] << 32 | word_ids[1:])[
            chunk_ids[:-1] == chunk_ids[1:]
        ]
        pairs = pa.array(pair_keys).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), 2**32)
        bigrams = pc.binary_join_element_wise(
            vocabulary.take(left),
            vocabulary.take(right),
            pa.scalar(" ", pa.large_string()),
        )
        bucket_ids = compute_crc32(pa.concat_arrays([vocabulary, bigrams])) % buckets
        sizes = np.bincount(chunk_ids, minlength=len(chunks))
        has_overlap = np.array(continues)
        yield FeatureBatch(
            np.array(text_indices),
            sizes - has_overlap,
            np.maximum(sizes - 1, 0),
            np.delete(bucket_ids[word_ids], (sizes.cumsum() - sizes)[has_overlap]),
            bucket_ids[len(vocabulary) :][pairs.indices.to_numpy()],
        )


def compute_bucket_counts(texts: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count the features of ``text`` per bucket, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for hashed in iter_hashed_features(batch["text"], buckets):
                counts += np.bincount(hashed.word_buckets, minlength=buckets)
                counts += np.bincount(hashed.pair_buckets, minlength=buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_partition, "bucket long, features long")
        .groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    documents: DataFrame, target: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Compute each bucket's log probability ratio, ``target`` to ``documents``, scaled and floored.

    Counts use add-one smoothing, so an empty table gives a uniform distribution.
    """
    source_counts, target_counts = (
        compute_bucket_counts(df, buckets) + 1.0 for df in (documents, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


# Weighting and sampling


def add_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray, seed: int = 7
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` (mean log ratio) and ``score`` (weight + noise).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Null texts
    and texts without words have weight 0, and long texts are not truncated. The Gumbel noise is
    derived from a SHA-256 of the seed and ``doc_id`` (a null id is treated as empty), so duplicate
    rows get the same score. No shuffle is needed. Existing columns with the four output names are
    replaced; all others are preserved.
    """

    def sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, values.cumsum()][np.r_[0, sizes.cumsum()]])

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def compute_weights(texts: pa.Array) -> pa.Array:
        word_counts, feature_counts, totals = np.zeros((3, len(texts)), np.int64)
        for hashed in iter_hashed_features(texts, len(log_ratios)):
            np.add.at(word_counts, hashed.text_no, hashed.words)
            np.add.at(feature_counts, hashed.text_no, hashed.words + hashed.pairs)
            np.add.at(
                totals,
                hashed.text_no,
                sum_segments(log_ratios[hashed.word_buckets], hashed.words),
            )
            np.add.at(
                totals,
                hashed.text_no,
                sum_segments(log_ratios[hashed.pair_buckets], hashed.pairs),
            )
        columns = [word_counts, feature_counts, totals // np.maximum(feature_counts, 1)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("row.doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    return (
        documents.drop("n_words", "n_features", "weight", "score")
        .select(F.struct("*").alias("row"), compute_weights("text").alias("found"))
        .select("row.*", "found.*", (F.col("found.weight") + noise).alias("score"))
    )


def rank_top_percent(
    weighted_df: DataFrame, percent: int = 25, min_words: int = 20
) -> DataFrame:
    """Add a 1-based ``rank`` for the top ``percent`` of eligible rows by score, and null otherwise.

    Rows with at least ``min_words`` words are eligible, and the sample size is rounded down. Ties
    are broken by ascending ``doc_id``, nulls last; rows equal in both still get distinct ranks. A
    score histogram determines the cutoff, so only rows at or above it are range-partitioned and
    sorted. An existing ``rank`` column is replaced.
    """
    ensure_checkpoint_dir(weighted_df.sparkSession)
    rows = (
        weighted_df.drop("rank")
        .select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")
        )
        .checkpoint()
    )
    score = F.col("row.score")
    is_eligible = F.col("row.n_words") >= min_words
    # Safe to collect: scores are scaled logs, with on the order of 10,000 distinct values at most.
    histogram = sorted(
        rows.filter(is_eligible).groupBy(score).count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([0, *(count for _, count in histogram)])
    sample_size = int(cumulative_counts[-1]) * percent // 100
    if not sample_size:
        return rows.select("row.*", F.lit(None).cast("long").alias("rank"))

    meets_cutoff = is_eligible & (
        score >= histogram[np.searchsorted(cumulative_counts[1:-1], sample_size)][0]
    )
    order = [score.desc(), F.asc_nulls_last("row.doc_id"), "row_no"]
    rank = F.when(F.col("place") <= sample_size, F.col("place")).alias("rank")
    return (
        add_global_row_number(rows.filter(meets_cutoff), order, "place")
        .select("row.*", rank)
        .union(rows.filter(~meets_cutoff).select("row.*", F.lit(None)))
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    buckets: int = NUM_BUCKETS,
    seed: int = 7,
) -> DataFrame:
    """Return the sampled documents with their original columns plus the weight and rank columns.

    Features are counted over both tables in full. An empty corpus gives an empty result, and an
    empty ``target`` favours documents with rare features.
    """
    weighted_df = add_importance_weights(
        documents, compute_bucket_log_ratios(documents, target, buckets), seed
    )
    return rank_top_percent(weighted_df, percent, min_words).filter(
        F.col("rank").isNotNull()
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if sampled."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    log_ratios = compute_bucket_log_ratios(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return rank_top_percent(
        add_importance_weights(documents, log_ratios).drop("text")
    ).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
