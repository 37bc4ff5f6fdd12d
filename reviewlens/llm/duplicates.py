"""Exact deduplication, SimHash near-duplicate detection and Order MinHash document signatures."""

import math
from collections import defaultdict
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import evaluate_once
from reviewlens.operators.scaling import split_by_candidate_keys, skew_safe_join
from reviewlens.sources.storage import ensure_checkpoint_dir

# Maximum duplicates of one text that a task processes before the group is salted.
DUPLICATES_PER_TASK = 1_000
# A text outside the N most frequent accounts for less than 1/N of the rows and needs no salting.
MAX_SALTED_TEXTS = 100_000

SIMHASH_SEED = 42
# Variants are shuffled to at least 2**10 buckets, and to more when one would exceed this size.
MIN_BUCKET_BITS = 10
VARIANTS_PER_BUCKET = 2_000_000
# Target fingerprints or edges per task. They are much smaller than texts, so using the session's
# shuffle partition count would leave most tasks nearly empty in each of the many stages.
FINGERPRINTS_PER_TASK = 500_000

# Order MinHash packs a k-mer's position into the low bits of its hash so it can sort plain longs.
# This many bits fit any valid array index.
POSITION_BITS = 31
# Bit layout of a visit, from low to high: k-mer index, hash bits, round number, tuple index.
TURN_SHIFT, TUPLE_SHIFT, MAX_TUPLES = 44, 50, 64
# Visits per signature position. With five, 1 in 2,000 tuples takes a k-mer from the next tuple.
VISITS_PER_POSITION = 5
# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, Chinese, Japanese and Yi.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff"
WORD_CHARACTER = rf"[^\s{UNSPACED_SCRIPT_RANGES}]"
# Matches a word of up to 32 code points, or one character in longer runs and unspaced scripts.
WORD_OR_CHARACTER = (
    rf"(?<!{WORD_CHARACTER}){WORD_CHARACTER}{{1,32}}+(?!{WORD_CHARACTER})|\S"
)

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


# Exact deduplication


def content_hash(content: Column) -> Column:
    """Return the 128-bit MD5 hash used as the grouping key for identical texts."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking one row to keep per distinct text.

    Rows are grouped by a 128-bit hash and then compared by content, so hash collisions never merge
    different texts. The row with the ``"smallest"`` or ``"largest"`` ``doc_id`` is kept. Hashes are
    counted first to avoid shuffling texts whose hash is unique. Large groups are salted across
    tasks and get their totals from a separate aggregation.

    Null text is treated as empty, long texts are compared in full, and empty input gives an empty
    result. If several rows share the retained id and text, exactly one is kept. A null id is kept
    only if its group has no non-null id. Input columns with the three new names are replaced; all
    others are preserved.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'.")
    ensure_checkpoint_dir(documents.sparkSession)
    keep_id_agg = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    documents = documents.drop("keep_id", "group_size", "kept")
    content = F.coalesce("text", F.lit(""))
    hashed_df = documents.select(
        "doc_id",
        # Shuffle the text only once, as ``content``; the struct stores only whether it was null.
        F.struct("*").withField("text", F.col("text").isNull()).alias("row"),
        content.alias("content"),
        content_hash(content).alias("hash"),
    )

    duplicate_hashes_df = (
        hashed_df.groupBy("hash").count().filter(F.col("count") > 1).checkpoint()
    )
    unique_df, candidates_df = split_by_candidate_keys(
        hashed_df, duplicate_hashes_df, "hash"
    )
    hot_keys_df = (
        duplicate_hashes_df.filter(F.col("count") > DUPLICATES_PER_TASK)
        .orderBy(F.desc("count"), "hash")
        .limit(MAX_SALTED_TEXTS)
        .select("hash", F.ceil(F.col("count") / DUPLICATES_PER_TASK).alias("salts"))
        .checkpoint()
    )
    large_groups_df = (
        hashed_df.join(F.broadcast(hot_keys_df), "hash")
        .groupBy("hash", "content", "salts")
        .agg(
            F.struct(
                keep_id_agg.alias("keep_id"), F.count("*").alias("group_size")
            ).alias("large")
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .drop("salts")
    )

    group_keys = ["hash", "salt", "content"]
    window = Window.partitionBy(*group_keys)
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    row_num = F.row_number().over(window.orderBy(id_order, F.col("row").cast("string")))
    keep_id = F.when(F.col("large").isNull(), F.col("own_id")).otherwise(
        F.col("large.keep_id")
    )
    original_row = F.col("row").withField(
        "text", F.when(~F.col("row.text"), F.col("content"))
    )
    return (
        candidates_df.join(F.broadcast(hot_keys_df), "hash", "left")
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.coalesce("salts", F.lit(1))))
        .withColumns(
            {
                "own_id": keep_id_agg.over(window),
                "own_size": F.count("*").over(window),
                "place": row_num,
            }
        )
        .join(large_groups_df, group_keys, "left")
        .select(
            original_row.alias("row"),
            keep_id.alias("keep_id"),
            F.coalesce("large.group_size", "own_size").alias("group_size"),
            (F.col("doc_id").eqNullSafe(keep_id) & (F.col("place") == 1)).alias("kept"),
        )
        .union(unique_df.select(original_row, "doc_id", F.lit(1), F.lit(True)))
        .select("row.*", "keep_id", "group_size", "kept")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest (largest) id and the size of each document's exact-duplicate group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return mark_exact_duplicates(documents, keep="largest").select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
    )


# Near-duplicate detection with SimHash


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash as the bitwise majority of the word shingles' XXH64 hashes.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle; null text or text without words has fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SIMHASH_SEED)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(votes > len(hashes) // 2).view("<i8")[0])

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value.as_py() or b"") for value in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def find_hamming_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``other``) connecting distinct fingerprints within ``max_distance``.

    Uses a meet-in-the-middle search: two fingerprints within that Hamming distance reach a common
    variant by each flipping at most half that many bits. Variants are bucketed by a parity
    checksum. The checksum is linear, so all variants of a fingerprint in one bucket can be shuffled
    as a single row and expanded afterwards: 56 rows instead of 2,081 at a distance of 4.

    Fingerprints that share a variant are connected to the smallest of them rather than pairwise.
    To avoid duplicates, each edge is emitted only at one canonical variant determined by its
    endpoints. The result has the same connected components as the graph of all close pairs.
    """
    inner_radius = max_distance // 2
    outer_radius = -(-max_distance // 2)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(64), n)
    ]
    num_buckets = max(
        fingerprints_df.count() * len(flip_masks) / VARIANTS_PER_BUCKET,
        2**MIN_BUCKET_BITS,
    )
    bucket_bits = math.ceil(math.log2(num_buckets))
    shifts = range(0, 64, bucket_bits)
    bucket_mask = 2**bucket_bits - 1
    masks_by_checksum = defaultdict(list)
    for mask in flip_masks:
        masks_by_checksum[
            reduce(int.__xor__, (mask >> n for n in shifts)) & bucket_mask
        ].append(mask)
    mask_groups = [np.array(masks, np.uint64) for masks in masks_by_checksum.values()]

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
        group_ids = bucket["step"].to_numpy()
        source_groups = [fingerprints[group_ids == i] for i in range(len(mask_groups))]
        variants = np.concatenate(
            [(s[:, None] ^ m).ravel() for s, m in zip(source_groups, mask_groups)]
        )
        sources = np.concatenate(
            [s.repeat(len(m)) for s, m in zip(source_groups, mask_groups)]
        )

        sort_order = np.argsort(variants)
        duplicate_idx = np.flatnonzero(np.diff(variants[sort_order]) == 0)
        collision_idx = sort_order[np.union1d(duplicate_idx, duplicate_idx + 1)]
        variants = variants[collision_idx]
        sources = sources[collision_idx]
        unique_variants, variant_idx = np.unique(variants, return_inverse=True)
        in_inner_radius = np.bitwise_count(variants ^ sources) <= inner_radius
        min_sources = np.full(len(unique_variants), np.iinfo(np.uint64).max)
        np.minimum.at(
            min_sources, variant_idx[in_inner_radius], sources[in_inner_radius]
        )
        min_sources = min_sources[variant_idx]

        # An edge's canonical variant is its smaller endpoint with the lowest differing bits flipped.
        remaining_bits = min_sources ^ sources
        for _ in range(inner_radius):
            remaining_bits &= remaining_bits - np.uint64(1)
        is_edge = (min_sources < sources) & (variants == sources ^ remaining_bits)
        return pa.table(
            {
                "node": sources[is_edge].view(np.int64),
                "other": min_sources[is_edge].view(np.int64),
            }
        )

    checksum = reduce(
        Column.bitwiseXOR, (F.shiftrightunsigned("fingerprint", n) for n in shifts)
    )
    return (
        fingerprints_df.select(
            "fingerprint",
            checksum.bitwiseAND(bucket_mask).alias("home"),
            F.posexplode(F.lit(list(masks_by_checksum))).alias("step", "move"),
        )
        .select(
            F.col("home").bitwiseXOR(F.col("move")).alias("bucket"),
            "step",
            "fingerprint",
        )
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "node long, other long")
        .filter(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance)
    )


def connected_components(input_edges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Map each ``node`` in the edge list to its ``root``, the smallest node in its component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) redirect edges to smaller
    nodes until every component is a star. The edge count never grows, and long chains shrink
    geometrically. The neighbours of a high-degree node are only brought together in an aggregation
    and in a join that Spark splits when skewed. The result is coalesced to ``num_partitions``.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("least")
    edges_df = input_edges_df.checkpoint().coalesce(num_partitions)
    while True:
        symmetric_edges_df = edges_df.union(edges_df.select(other, node))
        nodes_df = (
            symmetric_edges_df.groupBy("node")
            .agg(F.least(node, F.min(other)).alias("least"), F.max(other).alias("most"))
            .coalesce(num_partitions)
            .checkpoint()
        )
        if nodes_df.filter((min_node < node) & (min_node < F.col("most"))).isEmpty():
            return nodes_df.select("node", min_node.alias("root"))
        large_star_df = (
            symmetric_edges_df.filter(other > node)
            .join(nodes_df, "node")
            .select(other.alias("node"), min_node.alias("other"))
        )
        neighbour_window = Window.partitionBy("node").orderBy("other")
        edges_df = (
            large_star_df.withColumn("least", F.first(other).over(neighbour_window))
            .withColumn("previous", F.lag(other).over(neighbour_window))
            .filter(~other.eqNullSafe(F.col("previous")))
            .select(F.when(other == min_node, node).otherwise(other), min_node)
            .toDF("node", "other")
            .coalesce(num_partitions)
            .checkpoint()
        )


def document_key() -> Column:
    """Build a composite key that tells apart documents sharing an id; sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    ).alias("document")


def simhash_components(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its component's ``first`` document.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and documents are grouped
    by connected component. Fingerprints are deduplicated before the search. Texts are not shuffled.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate
    input rows each produce an output row. A null id is ``first`` only if its component has no
    non-null id. Only ``doc_id`` and ``text`` are read, long texts are processed in full, and empty
    input gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    fingerprints_df = documents.select(
        document_key(), simhash(F.col("text"), shingle_words).alias("fingerprint")
    ).checkpoint()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, fingerprints_df.count() // FINGERPRINTS_PER_TASK)
    distinct_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("document").alias("first"), F.count("*").alias("count"))
        .coalesce(num_partitions)
        .checkpoint()
    )
    roots_df = connected_components(
        find_hamming_edges(distinct_df, max_distance), num_partitions
    )

    # Most documents have no duplicates, so only multi-row components need to be joined back.
    members_df = (
        distinct_df.join(roots_df.toDF("fingerprint", "root"), "fingerprint", "left")
        .filter(F.col("root").isNotNull() | (F.col("count") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .checkpoint()
    )
    components_df = (
        members_df.groupBy("root")
        .agg(F.min("first").alias("first"), F.count("*").alias("count"))
        .coalesce(num_partitions)
        .checkpoint()
    )
    representatives_df = (
        skew_safe_join(
            members_df.select("fingerprint", "root"),
            components_df.drop("count"),
            ["root"],
            salt_by=["fingerprint"],
            key_counts=components_df,
        )
        .drop("root")
        .checkpoint()
    )
    return skew_safe_join(
        fingerprints_df,
        representatives_df,
        ["fingerprint"],
        "left",
        salt_by=["document"],
        key_counts=distinct_df,
    ).select("document", "fingerprint", F.coalesce("first", "document").alias("first"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``simhash_components``.

    Rows that are first in their component and have a unique key are split off to skip the shuffle.
    """
    duplicate_keys_df = (
        simhash_components(documents, shingle_words, max_distance)
        .groupBy("document", (F.col("document") != F.col("first")).alias("loses"))
        .count()
        .filter(F.col("loses") | (F.col("count") > 1))
        .checkpoint()
    )
    keyed_df = documents.select(document_key(), F.struct("*").alias("row"))
    unique_df, candidates_df = split_by_candidate_keys(
        keyed_df, duplicate_keys_df, "document"
    )
    dedup_window = Window.partitionBy("document").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        candidates_df.join(duplicate_keys_df.filter("loses"), "document", "left_anti")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select("row")
        .union(unique_df.select("row"))
        .select("row.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component.

    Uses 4-word shingles and a maximum Hamming distance of 4.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_components(documents, shingle_words=4, max_distance=4).select(
        "document.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


# Locality-sensitive hashing for edit distance


def order_minhash(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    num_tuples: int = 64,
    token_pattern: str = WORD_OR_CHARACTER,
) -> Column:
    """Compute an Order MinHash signature (Marcais et al., 2019) with 8 hex digits per tuple.

    A k-mer is ``k`` consecutive matches of ``token_pattern``. The default matches words, or single
    characters in unspaced scripts; use ``(?s).`` for character tokens throughout. Each k-mer is
    tagged with its occurrence number, so repeats affect the result. A tuple holds the
    ``tuple_size`` smallest k-mers under one permutation, in text order, so moving a passage changes
    the signature even if the k-mers stay the same.

    Each tuple has its own permutation, generated as in SuperMinHash (Ertl, 2017): a k-mer visits
    one tuple per round in an order derived from its hash, and each tuple ranks k-mers by visit
    order. Only the earliest visits matter, so long texts need one round and short texts a few more,
    all in a single sort. A tuple with too few visits takes the remaining k-mers from the next one.

    Null text is treated as empty. A text with fewer than ``k`` tokens forms a single k-mer, and
    long texts are processed in full. The signature depends only on the text, so duplicate rows get
    equal signatures, other columns are unaffected, and empty input gives an empty result.
    """
    if not 1 < num_tuples <= MAX_TUPLES or num_tuples.bit_count() != 1:
        raise ValueError(f"tuples must be a power of two from 2 to {MAX_TUPLES}.")
    tuple_mask = (num_tuples - 1) << TUPLE_SHIFT
    rank_mask = 2**TURN_SHIFT - 2**POSITION_BITS
    position_mask = 2**POSITION_BITS - 1
    powers_of_two = F.lit([2**bit for bit in reversed(range(31))])

    def lower_bound(sorted_array: Column, value: Column) -> Column:
        num_bits = F.log2(F.size(sorted_array)).cast("int") + 1
        return F.aggregate(
            F.slice(powers_of_two, -num_bits, num_bits),
            F.lit(0),
            lambda acc, step: F.when(
                F.get(sorted_array, acc + step - 1) < value, acc + step
            ).otherwise(acc),
        )

    def mask_position(kmer: Column) -> Column:
        return kmer.bitwiseAND(~position_mask)

    def build_sorted_kmers(tokens: Column) -> Column:
        def encode_kmer(start: Column) -> Column:
            kmer_hash = F.xxhash64(
                *(F.get(tokens, start + offset) for offset in range(k))
            )
            return mask_position(kmer_hash).bitwiseOR(start)

        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
        return F.sort_array(F.transform(starts, encode_kmer))

    def tag_occurrences(kmers: Column) -> Column:
        def rehash_if_repeated(kmer: Column, index: Column) -> Column:
            kmer_hash = mask_position(kmer)
            rehashed = mask_position(
                F.xxhash64(kmer_hash, index - lower_bound(kmers, kmer_hash))
            )
            is_repeat = F.get(kmers, index - 1) >= kmer_hash
            return F.when(is_repeat, rehashed.bitwiseOR(kmer - kmer_hash)).otherwise(
                kmer
            )

        return F.transform(kmers, rehash_if_repeated)

    def build_sorted_visits(kmers: Column) -> Column:
        def build_round_visits(round_num: Column) -> Column:
            def encode_visit(kmer: Column, index: Column) -> Column:
                # An odd stride visits every tuple once; each step also increments the round number.
                stride = F.shiftright(kmer, 6).bitwiseAND(tuple_mask)
                packed = kmer.bitwiseAND(
                    tuple_mask | rank_mask
                ) + round_num * stride.bitwiseOR(2**TUPLE_SHIFT | 2**TURN_SHIFT)
                return packed.bitwiseAND(tuple_mask | 2**TUPLE_SHIFT - 1).bitwiseOR(
                    index
                )

            return F.transform(kmers, encode_visit)

        required_rounds = F.ceil(
            VISITS_PER_POSITION * tuple_size * num_tuples / F.size(kmers)
        )
        rounds = F.sequence(F.lit(0), F.least(required_rounds, F.lit(num_tuples)) - 1)
        return F.sort_array(F.flatten(F.transform(rounds, build_round_visits)))

    def build_signature(kmers: Column) -> Column:
        def hash_all_tuples(visits: Column) -> Column:
            def hash_tuple(offset: Column) -> Column:
                earliest = (
                    visits[(offset + n) % F.size(visits)] for n in range(tuple_size)
                )
                selected = (
                    kmers[visit.bitwiseAND(position_mask).cast("int")]
                    for visit in earliest
                )
                positioned_kmers = (
                    F.struct(
                        kmer.bitwiseAND(position_mask).alias("at"),
                        mask_position(kmer).alias("kmer"),
                    )
                    for kmer in selected
                )
                tuple_hash = F.xxhash64(
                    F.sort_array(F.array(*positioned_kmers))["kmer"]
                )
                return F.lpad(F.hex(F.shiftrightunsigned(tuple_hash, 32)), 8, "0")

            start_keys = F.array(
                *(F.lit(n << TUPLE_SHIFT).cast("long") for n in range(num_tuples))
            )
            offsets = F.transform(start_keys, lambda key: lower_bound(visits, key))
            return F.lower(F.array_join(F.transform(offsets, hash_tuple), ""))

        return evaluate_once(build_sorted_visits(kmers), hash_all_tuples)

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token_pattern), 0)
    return evaluate_once(
        evaluate_once(evaluate_once(tokens, build_sorted_kmers), tag_occurrences),
        build_signature,
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two ``order_minhash`` signatures (1 if equal)."""
    left, right = (F.regexp_extract_all(sig, F.lit(".{8}"), 0) for sig in (left, right))
    matches = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(
        matches,
        F.struct(F.lit(0).alias("equal"), F.lit(0).alias("tuples")),
        lambda acc, is_match: F.struct(
            (acc["equal"] + is_match).alias("equal"),
            (acc["tuples"] + 1).alias("tuples"),
        ),
        lambda counts: counts["equal"] / counts["tuples"],
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash signature, for use with ``signature_similarity``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", order_minhash(F.col("text")).alias("fingerprint"))
