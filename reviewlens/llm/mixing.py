"""Source mixing, shuffling and sharding of training data.

``assign_shards`` assigns each document to one shard, giving all shards the same source mixture.
``mix_blocks`` changes the mixture by upsampling or downsampling each source to meet its target.
All randomness is seeded, so reruns and task retries produce the same result.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.sources.storage import InputError, ensure_checkpoint_dir

# Each source is split into this many ranges, so that no single task ranks a whole source.
RANGES = 4096
# The mix weights table is broadcast, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000
# Slots represented by one row during repartitioning, and slots computed per task.
SLOTS_PER_ROW, SLOTS_PER_TASK = 10_000, 1_000_000
SWAP_ROUNDS = 32

WORD = r"[^\x20\x09-\x0D]++"
WORD_AND_SPACE = rf"{WORD}[\x20\x09-\x0D]*+"

# Default mix settings: weights cycled over the sources in name order, the size of the mix
# relative to the corpus, and the maximum number of epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

Source = str | None


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: str
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before``, and its sum as ``total``.

    Rows are ordered by ``range_no``, then by ``order_cols``. Each range is summed in its own window
    partition and offset by the preceding ranges, so a group is never sorted in a single task.
    """
    keys = [*group_cols, "range_no"]
    group_window = Window.partitionBy(*group_cols)
    range_offsets_df = (
        df.groupBy(*keys)
        .agg(F.sum(weight).alias("in_range"))
        .select(
            *keys,
            (
                F.sum("in_range").over(group_window.orderBy("range_no"))
                - F.col("in_range")
            ).alias("shift"),
            F.sum("in_range").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(range_offsets_df, keys)
        .withColumn(
            "before",
            F.col("shift") + F.sum(weight).over(running_window) - F.col(weight),
        )
        .drop("range_no", "shift")
    )


# Sharding


def assign_shards(documents: DataFrame, shards: int = 40, seed: int = 42) -> DataFrame:
    """Add ``shard`` and ``slot`` by proportional stratified interleaving.

    Each source is shuffled by a seeded hash of ``doc_id``. A row's fractional rank in its source
    is the global sort key, which spreads every source evenly over the table. Each source has its
    own seeded offset, so that small sources do not cluster at the same position. Splitting this
    order into equal parts gives shards whose row counts differ by at most one. Regardless of shard
    size, a source deviates from its share by about one row, plus that share times the square root
    of the number of sources. Slots are contiguous and zero-based within each shard.

    Only ids are ranked; the other columns are shuffled once, to join in their positions. A null
    source is treated as a separate source, and the text may be null or of any length. Rows with a
    null id are hashed by content. Rows with the same id and source get adjacent slots. With fewer
    rows than shards some shards are empty, and empty input gives an empty result.
    Existing ``shard`` and ``slot`` columns are replaced; all others are kept.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    ensure_checkpoint_dir(documents.sparkSession)
    fallback_key = F.when(F.col("doc_id").isNull(), F.struct("*").cast("string"))
    keyed_df = documents.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.struct("source").alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id", "source", fallback_key).alias("draw"),
    )
    key_counts_df = (
        keyed_df.groupBy("stratum", "draw")
        .agg(F.count("*").alias("copies"))
        .withColumn("range_no", F.pmod("draw", F.lit(RANGES)))
    )
    offset = F.xxhash64(F.lit(seed), "stratum.source") / 2.0**64 + 0.5
    fractional_rank = (F.col("before") + F.col("copies") * offset) / F.col("total")
    ranked_df = (
        add_running_totals(key_counts_df, ["stratum"], ["draw"], "copies")
        .select("stratum", "draw", "copies", fractional_rank.alias("fraction"))
        .withColumn("range_no", F.floor(F.col("fraction") * RANGES))
        .checkpoint()
    )
    positions_df = add_running_totals(
        ranked_df, [], ["fraction", "draw", "stratum"], "copies"
    )

    key_window = Window.partitionBy("stratum", "draw").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    position = F.col("before") + F.col("copy") - 1
    shard = F.call_function("div", position * shards, F.col("total"))
    shard_start = F.call_function(
        "div", shard * F.col("total") + shards - 1, F.lit(shards)
    )
    return (
        keyed_df.withColumn("copy", F.row_number().over(key_window))
        .join(positions_df, ["stratum", "draw"])
        .select(
            "row.*",
            shard.cast("int").alias("shard"),
            (position - shard_start).alias("slot"),
        )
    )


def write_shards(
    documents: DataFrame, path: str, shards: int = 40, seed: int = 42
) -> None:
    """Write a new Parquet dataset with one ``shard=<n>`` partition per shard, sorted by slot."""
    (
        assign_shards(documents, shards, seed)
        .checkpoint()
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position among 40 shards, with its size and checksum for verification.

    ``size`` includes 16 bytes of framing per record. ``law`` names the shard balancing criterion.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    ensure_checkpoint_dir(spark)
    metadata_df = documents.select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df.checkpoint(), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


# Mixing


def document_key() -> Column:
    """Return a composite key that identifies a document even if ids are duplicated or null."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("digest")).alias(
        "document"
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return the ``document`` key, ``copy`` number and word count (``size``) of each input row."""
    ensure_checkpoint_dir(documents.sparkSession)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return (
        documents.groupBy(document_key(), size.alias("size"))
        .count()
        .select(
            "document", F.explode(F.sequence(F.lit(1), "count")).alias("copy"), "size"
        )
        .checkpoint()
    )


def compute_source_targets(
    word_counts_df: DataFrame,
    weights: Mapping[Source, float] | Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> dict[Source, tuple[int, float]]:
    """Return each source's size and target from ``count_words`` output, sorted by name, null last.

    A budget of ``share`` times the corpus size is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed to the others by weight.
    ``weights`` maps names to weights (0 if missing), or is a list cycled over the sources in order.
    """
    totals = (
        word_counts_df.groupBy("document.source")
        .agg(F.sum("size"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise InputError(
            f"A mix can weigh at most {MAX_SOURCES} sources; group them first."
        )
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    if not isinstance(weights, Mapping):
        weights = dict(zip(sizes, cycle(weights)))
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }

    targets = dict.fromkeys(sizes, 0)
    words_left = Fraction(share) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    # Start with the sources that reach their cap first, so their excess goes to all the others.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        max_words = Fraction(max_epochs) * sizes[source]
        targets[source] = min(
            words_left * active_weights[source] / weight_left, max_words
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return {source: (sizes[source], float(targets[source])) for source in sizes}


def sample_block_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Sample the number of blocks from each source (columns) in each shard (rows).

    Each shard samples from a multinomial over the remaining quotas and resamples any excess.
    The mixture varies randomly between shards, but each source's total equals its quota exactly.
    """
    rng = np.random.default_rng(seed)
    remaining = quotas.copy()
    counts = np.zeros((shards, len(quotas)), np.int64)
    for shard in range(shards):
        open_slots = -(-remaining.sum() // (shards - shard))
        while open_slots:
            sampled = np.minimum(
                rng.multinomial(open_slots, remaining / remaining.sum()), remaining
            )
            counts[shard] += sampled
            remaining -= sampled
            open_slots -= sampled.sum()
    return counts


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle, which works for any size and needs no lookup table.
    """

    def swap(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, round_no), size) - position, size)
        swap_hash = F.xxhash64(*key, round_no, F.greatest(position, partner))
        return F.when(swap_hash < 0, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SWAP_ROUNDS)), index.cast("long"), swap
    )


def mix_blocks(
    word_counts_df: DataFrame,
    targets: Mapping[Source, tuple[int, float]],
    words_per_block: int = 2048,
    shards: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Build the mix, with one row per document segment in a slot of an output shard.

    Each source's documents are shuffled, concatenated and split into blocks. Each shard samples
    its block count per source, and a source's blocks are read in a new permutation in every
    ``epoch``. The partial block comes last in each epoch, and the final block read is truncated,
    so each source contributes exactly its target, rounded down to whole words.

    Each row places ``length`` words of ``document``, beginning at word ``start``, at ``offset`` in
    ``slot`` of ``shard``. Null, empty and blank texts have no words and are omitted; long texts
    span several blocks. Duplicate rows count separately and are distinguished by ``copy``. An
    empty corpus gives an empty mix.
    """
    spark = word_counts_df.sparkSession
    sizes = np.array([size for size, _ in targets.values()], np.int64)
    target_words = np.array([int(target) for _, target in targets.values()], np.int64)
    num_blocks = -(-sizes // words_per_block)
    epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
    counts = sample_block_counts(
        epochs * num_blocks - (-remainder // words_per_block), shards, seed
    )
    shard_indices, source_indices = np.nonzero(counts)
    allocations_df = spark.createDataFrame(
        pa.table(
            {
                "shard": shard_indices.astype(np.int32),
                "source": pa.array(list(targets), pa.string()).take(source_indices),
                "source_size": sizes[source_indices],
                "source_words": target_words[source_indices],
                "blocks": num_blocks[source_indices],
                "count": counts[shard_indices, source_indices],
                "first_draw": (counts.cumsum(axis=0) - counts)[
                    shard_indices, source_indices
                ],
                "first_slot": (counts.cumsum(axis=1) - counts)[
                    shard_indices, source_indices
                ],
                "shard_slots": counts.sum(axis=1)[shard_indices],
            }
        )
    )

    draw_index = F.col("first_draw") + F.col("nth")
    epoch = F.call_function("div", draw_index, F.col("blocks"))
    step = draw_index % F.col("blocks")
    full_blocks = F.call_function("div", F.col("source_size"), F.lit(words_per_block))
    shuffled_block = permute_index(
        step, full_blocks, F.lit(seed), F.col("source"), epoch
    )
    slot = F.col("first_slot") + F.col("nth")
    words_left = (
        F.col("source_words") - epoch * F.col("source_size") - step * words_per_block
    )
    last_index = F.least(F.col("from") + SLOTS_PER_ROW, "count") - 1
    num_partitions = max(
        spark.sparkContext.defaultParallelism, int(counts.sum()) // SLOTS_PER_TASK
    )
    slots_df = (
        allocations_df.withColumn(
            "from",
            F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(SLOTS_PER_ROW))),
        )
        .repartition(num_partitions, "shard", "source", "from")
        .withColumn("nth", F.explode(F.sequence("from", last_index)))
        .select(
            "shard",
            permute_index(
                slot, F.col("shard_slots"), F.lit(seed), F.col("shard")
            ).alias("slot"),
            F.struct("source").alias("stratum"),
            F.when(step < full_blocks, shuffled_block).otherwise(step).alias("block"),
            epoch.cast("int").alias("epoch"),
            F.least(words_left, F.lit(words_per_block)).alias("block_size"),
        )
    )

    keyed_df = (
        word_counts_df.filter(F.col("size") > 0)
        .withColumn("stratum", F.struct("document.source"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "document", "copy"))
        .withColumn("range_no", F.pmod("draw", F.lit(RANGES)))
    )
    bounds = (F.col("before"), F.col("before") + F.col("size") - 1)
    block_ids = F.sequence(
        *(F.call_function("div", pos, F.lit(words_per_block)) for pos in bounds)
    )
    relative_start = F.col("before") - F.col("block") * words_per_block
    offset = F.greatest(relative_start, F.lit(0))
    return (
        add_running_totals(keyed_df, ["stratum"], ["draw", "document", "copy"], "size")
        .withColumn("block", F.explode(block_ids))
        # Force a sort-merge join: slots_df grows with the corpus, but Spark estimates its size
        # from the small allocations table and would broadcast it.
        .join(slots_df.hint("merge"), ["stratum", "block"])
        .select(
            "shard",
            "slot",
            offset.alias("offset"),
            "document",
            "copy",
            "epoch",
            (offset - relative_start).alias("start"),
            (F.least(relative_start + F.col("size"), "block_size") - offset).alias(
                "length"
            ),
            "size",
        )
        .filter(F.col("length") > 0)
    )


def assemble_block_texts(documents: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Build the text of each slot from ``mix_blocks``, separating documents with newlines."""
    segments_df = mix_df.groupBy("document").agg(
        F.collect_list(F.struct("shard", "slot", "offset", "start", "length")).alias(
            "stretches"
        )
    )
    words = F.regexp_extract_all("text", F.lit(WORD), 0)

    def with_text(segment: Column) -> Column:
        segment_words = F.slice("words", segment["start"] + 1, segment["length"])
        return segment.withField("text", F.array_join(segment_words, " "))

    return (
        documents.select(document_key(), "text")
        .dropDuplicates(["document"])
        .join(segments_df, "document")
        .select(
            "document.source", "stretches", F.explode(F.array(words)).alias("words")
        )
        .select("source", F.inline(F.transform("stretches", with_text)))
        .groupBy("shard", "slot", "source")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "text")))["text"].alias(
                "parts"
            )
        )
        .select("shard", "slot", "source", F.array_join("parts", "\n").alias("text"))
    )


def select_mixed_documents(documents: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Return the documents sampled by ``mix_blocks``, once for each epoch in which they appear.

    Fully sampled documents keep their text. Partially sampled documents keep only the sampled
    words, and ``n_chars`` is recomputed if present. All columns are preserved. Rows with the same
    id, source and text take their other columns from an arbitrary one of the duplicates. The
    result is ordered by the shard and slot where each row first appears in the mix.
    """
    usage_df = mix_df.groupBy("document", "copy", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("stretches"),
        (F.sum("length") < F.max("size")).alias("is_cut"),
        F.min(F.struct("shard", "slot", "offset")).alias("place"),
    )
    words = F.when(
        F.col("is_cut"), F.regexp_extract_all("row.text", F.lit(WORD_AND_SPACE), 0)
    )
    segments = F.transform(
        "stretches", lambda seg: F.slice("words", seg.start + 1, seg.length)
    )
    text = F.when(F.col("is_cut"), F.array_join(F.flatten(segments), "")).otherwise(
        F.col("row.text")
    )
    sampled_df = (
        documents.select(document_key(), F.struct("*").alias("row"))
        .repartition("document")
        .dropDuplicates(["document"])
        .join(usage_df, "document")
        .withColumn("words", F.explode(F.array(words)))
        .select(F.col("row").withField("text", text).alias("row"), "place")
        .orderBy("place")
        .select("row.*")
    )
    if "n_chars" in documents.columns:
        length_type = documents.schema["n_chars"].dataType
        sampled_df = sampled_df.withColumn(
            "n_chars", F.length("text").cast(length_type)
        )
    return sampled_df


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's target."""
    word_counts_df = count_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    targets = compute_source_targets(word_counts_df)
    usage_df = (
        mix_blocks(word_counts_df, targets)
        .groupBy("document", "copy")
        .agg(F.sum("length").alias("taken"))
    )
    targets_df = spark.createDataFrame(
        [(source, size, target) for source, (size, target) in targets.items()],
        "source string, source_size long, target double",
    )
    return (
        word_counts_df.join(usage_df, ["document", "copy"], "left")
        .join(
            F.broadcast(targets_df),
            F.col("document.source").eqNullSafe(F.col("source")),
        )
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )
    )
