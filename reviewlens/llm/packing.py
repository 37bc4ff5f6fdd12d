"""Tokenize documents and pack them into as few training sequences as possible.

Only documents longer than a sequence are split. The pieces are packed with best-fit decreasing in
groups of bounded size, then a local search swaps pieces between underfilled sequences to reduce
the sequence count.
"""

import heapq
import math
import os
import re
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate, chain, combinations, groupby, islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reviewlens.sources.storage import ensure_checkpoint_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Each task packs one group of pieces. The least-filled sequences of GROUPS_PER_MERGE groups are
# then repacked together, recursively, so that no group keeps its own half-empty sequence.
PIECES_PER_GROUP = 5_000
GROUPS_PER_MERGE = 64
CARRYOVER_SEQUENCES = 2
# The low bits of the write order key hold the row index; the high bits hold the file number.
ROW_BITS = 33

# Number of documents whose token ids a task keeps in memory at a time.
DOCUMENTS_PER_SLICE = 500
# Latin-1 letters, which are unchanged by Unicode normalization.
LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Word-level encoding is only used if it matches the tokenizer's output on this text.
TOKENIZER_PROBE_TEXT = (
    "Él l'a dit: \tStraße 42, IT'S  naïve...\nÀ bientôt!? café ΟΔΟΣ 東京 a_b <|x|>"
)


# Tokenization


def encode_distinct_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each distinct word. The tokenizer must not merge across whitespace.

    Normalization and pre-tokenization dominate tokenizer run time. A word's leading Latin letters
    only need a per-character translation, so they are passed directly to the tokenizer's model. The
    rest of the word, usually one of a few punctuation marks, goes through the full pipeline.
    """
    translation_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )[0][0]
        for letter in LATIN_LETTERS
    }
    parts = pc.extract_regex(
        words, rf"(?s)^(?P<head>[{LATIN_LETTERS}]+)(?P<tail>(?:[!-@\[-`{{-~].*)?)$"
    )
    heads = pc.ascii_lower(
        pc.struct_field(parts, "head").fill_null("")
    ).dictionary_encode()
    tails = pc.coalesce(pc.struct_field(parts, "tail"), words).dictionary_encode()
    del parts
    pa.default_memory_pool().release_unused()

    ids = array("I")
    offsets = array("i", [0])
    tokenize = tokenizer.model.tokenize
    for head in (
        " ".join(heads.dictionary.to_pylist()).translate(translation_table).split(" ")
    ):
        ids.extend([token.id for token in tokenize(head)])
        offsets.append(len(ids))
    for tail in tails.dictionary.to_pylist():
        ids.extend(tokenizer.encode(tail, add_special_tokens=False).ids)
        offsets.append(len(ids))
    id_lookup = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
    pairs = np.column_stack(
        [heads.indices, tails.indices.to_numpy() + len(heads.dictionary)]
    )
    part_ids = id_lookup.take(pairs.ravel())
    return pa.ListArray.from_arrays(
        part_ids.offsets.to_numpy()[::2].copy(), part_ids.values
    )


def encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token ids of each text, tokenizing each distinct word in the batch only once."""
    word_lists = pc.ascii_split_whitespace(texts)
    text_offsets = word_lists.offsets.to_numpy().copy()
    words = word_lists.values.dictionary_encode()
    # Arrow's memory pool retains freed memory, so release it for the Python objects created next.
    del word_lists
    pa.default_memory_pool().release_unused()
    vocabulary = encode_distinct_words(tokenizer, words.dictionary)
    for start in range(0, len(texts), DOCUMENTS_PER_SLICE):
        bounds = text_offsets[start : start + DOCUMENTS_PER_SLICE + 1]
        encoded_words = vocabulary.take(words.indices[bounds[0] : bounds[-1]])
        split_points = encoded_words.offsets.to_numpy()[bounds[1:-1] - bounds[0]]
        yield from np.split(encoded_words.values.to_numpy(), split_points)


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token ids of each text using the full pipeline. Works with any tokenizer."""
    for text in texts:
        yield np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )


def select_encoder(
    tokenizer: Tokenizer,
) -> Callable[[Tokenizer, pa.Array], Iterator[np.ndarray]]:
    """Return ``encode_by_word`` for a compatible end-of-word tokenizer, else ``encode_whole``."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and tokenizer.normalizer
        and tokenizer.pre_tokenizer
        and not any(re.search(r"^\w|\s", token) for token in added_tokens)
    ):
        probe = pa.array([TOKENIZER_PROBE_TEXT])
        if np.array_equal(
            *encode_by_word(tokenizer, probe), *encode_whole(tokenizer, probe)
        ):
            return encode_by_word
    return encode_whole


def _read_tokenizer_definition(tokenizer_file: str | None) -> str:
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return path.read_text(encoding="utf-8")


def _make_tokenize_task(
    spark: SparkSession,
    tokenizer_file: str | None,
    sequence_tokens: int,
    id_bytes: int,
    end_id: int = END_OF_DOCUMENT_ID,
    by_word: bool | None = None,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a batch function that emits one row per ``piece``, with ``token_ids`` replacing text."""
    definition = spark.sparkContext.broadcast(
        _read_tokenizer_definition(tokenizer_file)
    )
    by_word = tokenizer_file is None if by_word is None else by_word
    id_dtype = f"<u{id_bytes}"
    piece_bytes = id_bytes * sequence_tokens
    end_marker = np.array([end_id], id_dtype).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        encode = select_encoder(tokenizer) if by_word else encode_whole
        for batch in batches:
            pieces = []
            for row_idx, ids in enumerate(
                encode(tokenizer, batch["text"].fill_null(""))
            ):
                payload = ids.astype(id_dtype, copy=False).tobytes() + end_marker
                for piece_idx, start in enumerate(range(0, len(payload), piece_bytes)):
                    pieces.append(
                        (row_idx, piece_idx, payload[start : start + piece_bytes])
                    )
                if len(pieces) >= DOCUMENTS_PER_SLICE or row_idx == len(batch) - 1:
                    row_indices, piece_indices, payloads = zip(*pieces)
                    pieces = []
                    yield (
                        batch.drop_columns("text")
                        .take(pa.array(row_indices))
                        .append_column("piece", pa.array(piece_indices, pa.int32()))
                        .append_column("token_ids", pa.array(payloads, pa.binary()))
                    )
            pa.default_memory_pool().release_unused()

    return tokenize_batches


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    id_bytes: int = 4,
    by_word: bool | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into pieces of at most ``sequence_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian unsigned integers of ``id_bytes`` each). ``tokenizer_file`` is
    a ``tokenizers`` JSON file, by default in the ``TOKENIZER_DIR`` directory, and is read only on
    the driver. ``by_word`` allows the faster ``encode_by_word``. It defaults to on for the default
    tokenizer, where it is known to be exact, and to off otherwise.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and null ids
    are processed like any other row. Only ``doc_id`` and ``text`` are read. No shuffle is needed.
    """
    spark = documents.sparkSession
    tokenize = _make_tokenize_task(
        spark, tokenizer_file, sequence_tokens, id_bytes, end_id, by_word
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select("doc_id", "text")
        .mapInArrow(tokenize, f"doc_id {id_type}, piece int, token_ids binary")
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * sequence_tokens).alias("start"),
            (F.length("token_ids") / id_bytes).cast("long").alias("length"),
            "token_ids",
        )
    )


# Bin packing within a group


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return bins of indexes into ``lengths``, placed longest first in the fullest bin that fits."""
    bins, free_space = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit_idx = bisect_left(free_space, (lengths[item], 0))
        if best_fit_idx < len(free_space):
            remaining, bin_id = free_space.pop(best_fit_idx)
        else:
            remaining, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        insort(free_space, (remaining - lengths[item], bin_id))
    return bins


def refine_bins_by_swapping(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Move load from emptier to fuller bins until no swap helps, then drop the empty bins.

    The fullest bin with free space receives items from an emptier bin through a 1-for-0, 1-for-1,
    2-for-1 or 1-for-2 swap, whichever adds the most load. Each swap increases the sum of squared
    loads, so the search terminates with the free space concentrated in the emptiest bins.
    """
    loads = [sum(lengths[item] for item in items) for items in bins]

    def get_subsets(bin_id: int) -> dict[tuple[int, int], tuple[int, ...]]:
        """Map each (item count, total length) to one matching subset of one or two bin items."""
        items_by_length = defaultdict(list)
        for item in bins[bin_id]:
            items_by_length[lengths[item]].append(item)
        items = [
            item for same_length in items_by_length.values() for item in same_length[:2]
        ]
        subsets = chain(combinations(items, 1), combinations(items, 2))
        return {
            (len(subset), sum(lengths[item] for item in subset)): subset
            for subset in subsets
        }

    # Index of bins by (item count, total length), and a bitset of available totals per item count.
    subset_index = defaultdict(set)
    length_bitsets = {1: 0, 2: 0}

    def update_index(bin_id: int, available: bool) -> None:
        for count, total in get_subsets(bin_id):
            bin_ids = subset_index[count, total]
            was_available = bool(bin_ids)
            (bin_ids.add if available else bin_ids.discard)(bin_id)
            if bool(bin_ids) != was_available:
                length_bitsets[count] ^= 1 << total

    def find_best_swap(target: int) -> tuple[int, tuple[int, ...], tuple[int, int]]:
        best = (0, (), (0, 0))
        gain_mask = (2 << (capacity - loads[target])) - 2
        for (out_count, out_length), items in {
            (0, 0): (),
            **get_subsets(target),
        }.items():
            for in_count in (1, 2) if out_count == 1 else (1,):
                gain = (
                    (length_bitsets[in_count] >> out_length) & gain_mask
                ).bit_length() - 1
                if gain > best[0]:
                    best = gain, items, (in_count, out_length + gain)
        return best

    # The tie-break between equally loaded bins alternates, so convergence takes two idle passes.
    idle_passes, tie_break = 0, 1
    while idle_passes < 2:
        idle_passes, tie_break = idle_passes + 1, -tie_break
        heap = [
            (-load, tie_break * n, n)
            for n, load in enumerate(loads)
            if 0 < load < capacity
        ]
        heapq.heapify(heap)
        for *_, bin_id in heap:
            update_index(bin_id, True)
        while heap:
            neg_load, _, target = heapq.heappop(heap)
            if -neg_load != loads[target]:
                continue
            update_index(target, False)
            while (swap := find_best_swap(target))[0]:
                gain, outgoing, incoming_key = swap
                source = min(
                    subset_index[incoming_key],
                    key=lambda bin_id: (loads[bin_id], bin_id),
                )
                incoming = get_subsets(source)[incoming_key]
                update_index(source, False)
                bins[target] = [
                    item for item in bins[target] if item not in outgoing
                ] + list(incoming)
                bins[source] = [
                    item for item in bins[source] if item not in incoming
                ] + list(outgoing)
                loads[target] += gain
                loads[source] -= gain
                update_index(source, True)
                heapq.heappush(heap, (-loads[source], tie_break * source, source))
                idle_passes = 0
    return [items for items in bins if items]


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack with best-fit decreasing and local search, and return the bins by ascending load."""
    bins = refine_bins_by_swapping(
        best_fit_decreasing(lengths, capacity), lengths, capacity
    )
    return sorted(bins, key=lambda items: sum(lengths[item] for item in items))


def pack_in_order(
    pieces: Iterator[dict], capacity: int, id_bytes: int
) -> Iterator[list[dict]]:
    """Pack a stream of pieces group by group, so that no piece moves by more than two groups.

    A group's least-filled sequences are carried over and filled with the longest pieces of the next
    group that fit.
    """

    def count_tokens(piece: dict) -> int:
        return len(piece["token_ids"]) // id_bytes

    carryover = []
    while group := dict(enumerate(islice(pieces, PIECES_PER_GROUP))):
        for sequence in carryover:
            free_space = capacity - sum(map(count_tokens, sequence))
            for item in sorted(group, key=lambda item: -count_tokens(group[item])):
                if count_tokens(group[item]) <= free_space:
                    free_space -= count_tokens(group[item])
                    sequence.append(group.pop(item))
        yield from carryover
        remaining_pieces = list(group.values())
        bins = pack_bins(list(map(count_tokens, remaining_pieces)), capacity)
        sequences = [
            [remaining_pieces[item] for item in sorted(items)] for items in bins
        ]
        carryover = sequences[:CARRYOVER_SEQUENCES]
        yield from sequences[CARRYOVER_SEQUENCES:]
    yield from carryover


# Distributed packing


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_pieces``.

    No sequence exceeds ``sequence_tokens``, and its offsets are contiguous from 0. The packing
    tasks receive only lengths, grouped by hash, so the result does not depend on the input
    partitioning. Duplicate pieces are each packed. Empty input gives an empty result. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    indexed = (
        pieces.drop("sequence_id", "offset")
        .select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")
        )
        .checkpoint()
    )
    keys = indexed.select("row_no", "row.doc_id", "row.piece", "row.length")
    dup_rank = F.row_number().over(
        Window.partitionBy("doc_id", "piece", "length").orderBy("row_no")
    )
    pending = keys.select(
        "row_no",
        "length",
        F.xxhash64("doc_id", "piece", "length", dup_rank).alias("draw"),
    ).checkpoint()
    num_groups = math.ceil(pending.count() / PIECES_PER_GROUP) or 1
    pending = pending.withColumn("group", F.pmod("draw", F.lit(num_groups)))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        bins = pack_bins(group["length"].to_pylist(), sequence_tokens)
        packed = group.take(list(chain.from_iterable(bins)))
        counts = np.array([len(items) for items in bins])
        bin_starts = np.repeat(counts.cumsum() - counts, counts)
        group_offsets = (
            packed["length"].to_numpy().cumsum() - packed["length"].to_numpy()
        )
        return packed.append_column(
            "bin", pa.array(np.repeat(np.arange(len(bins)), counts))
        ).append_column("offset", pa.array(group_offsets - group_offsets[bin_starts]))

    schema = "row_no long, length long, draw long, group long, bin long, offset long"
    round_results, group_base = [], 0
    while True:
        packed = pending.groupBy("group").applyInArrow(pack_group, schema).checkpoint()
        is_carryover = F.col("bin") < (CARRYOVER_SEQUENCES if num_groups > 1 else 0)
        sequence_id = F.shiftleft(F.col("group") + group_base, 32) + F.col("bin")
        round_results.append(
            packed.where(~is_carryover).select(
                "row_no", sequence_id.alias("sequence_id"), "offset"
            )
        )
        if num_groups == 1:
            break
        group_base = group_base + num_groups
        num_groups = math.ceil(num_groups / GROUPS_PER_MERGE)
        pending = packed.where(is_carryover).select(
            "row_no", "length", "draw", (F.col("group") % num_groups).alias("group")
        )
    assignments = reduce(DataFrame.union, round_results)
    return indexed.join(assignments, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output to one row per sequence, with token ids and piece offsets."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.piece").alias("pieces"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def write_order_key(df: DataFrame) -> Column:
    """Return a sort key that follows the order in which Spark wrote the rows of a Parquet table.

    Spark does not read files in write order, so the key is derived from the file name and row
    index. Other sources fall back to the current row order within partitions.
    """
    read_order = F.monotonically_increasing_id()
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return read_order
    file_no = F.regexp_extract(metadata["file_name"], r"^part-([0-9]+)", 1).try_cast(
        "long"
    )
    return F.coalesce(
        F.shiftleft(file_no, ROW_BITS) + metadata["row_index"], read_order
    )


def build_training_sequences(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents that are already in training order into sequences that follow that order.

    Only nearby documents from the same file share a sequence, so no shuffle is needed, but each
    input split may end with an underfilled sequence. Returns the columns of ``assemble_sequences``,
    plus ``place`` (the ``write_order_key`` of the sequence's first document) and ``id_bytes`` (the
    smallest width that fits every token id). Read the result ordered by ``place``, then
    ``sequence_id``.

    A null or empty text yields only the end id, and a long text is split into pieces. Duplicate
    rows and null ids are each packed. Only ``doc_id`` and ``text`` are read. Empty input gives an
    empty result.
    """
    vocabulary = Tokenizer.from_str(
        _read_tokenizer_definition(tokenizer_file)
    ).get_vocab()
    id_bytes = 2 if max(vocabulary.values()) < 2**16 else 4
    tokenize = _make_tokenize_task(
        documents.sparkSession, tokenizer_file, sequence_tokens, id_bytes
    )
    schema = StructType.fromDDL(
        f"""token_ids binary, doc_ids array<{documents.schema["doc_id"].dataType.simpleString()}>,
        pieces array<int>, offsets array<long>, place long"""
    )
    arrow_schema = to_arrow_schema(schema)

    def concat_pieces(parts: list[dict]) -> dict:
        lengths = (len(part["token_ids"]) // id_bytes for part in parts[:-1])
        return {
            "token_ids": b"".join(part["token_ids"] for part in parts),
            "doc_ids": [part["doc_id"] for part in parts],
            "pieces": [part["piece"] for part in parts],
            "offsets": list(accumulate(lengths, initial=0)),
            "place": parts[0]["place"],
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = chain.from_iterable(batch.to_pylist() for batch in tokenize(batches))
        for _, file_pieces in groupby(pieces, lambda piece: piece["place"] >> ROW_BITS):
            sequences = map(
                concat_pieces, pack_in_order(file_pieces, sequence_tokens, id_bytes)
            )
            while output_rows := list(islice(sequences, DOCUMENTS_PER_SLICE)):
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        documents.select("doc_id", "text", write_order_key(documents).alias("place"))
        .mapInArrow(pack_partition, schema)
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
        .withColumn("id_bytes", F.lit(id_bytes))
    )


def write_sequences(
    documents: DataFrame, path: str, tokenizer_file: str | None = None
) -> None:
    """Tokenize, shuffle and pack documents, and write the sequences to a new Parquet directory."""
    packed = pack_pieces(tokenize_pieces(documents, tokenizer_file))
    assemble_sequences(packed).write.parquet(path)


def build_packing_manifest(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, with a CRC32 checksum in place of its token ids."""
    pieces = tokenize_pieces(documents, tokenizer_file)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing manifest for all documents, using sequences of 4,096 tokens."""
    return build_packing_manifest(spark.read.parquet(f"{data_dir}/documents.parquet"))
