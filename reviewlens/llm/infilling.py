"""Fill-in-the-middle (FIM) transformation for training left-to-right language models to infill.

Each text is split into prefix, middle and suffix, and the middle is moved to the end (Bavarian et
al., 2022). Split points are located with content-defined chunking: a rolling hash picks chunk
boundaries that depend only on the preceding bytes. Passages shared between documents therefore
produce the same chunks at any offset, and each task counts their units once and caches the result.
Prefix sums of the counts identify the chunk containing a split point, so only it is rescanned.

The UDF returns only offsets and metadata; sampling, slicing and concatenation run in native Spark.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Chunk size limits in bytes. Within them, 1 in 2**BORDER_BITS positions is a chunk boundary.
MIN_CHUNK, MAX_CHUNK, BORDER_BITS = 128, 4096, 9
# Size limit of each task's chunk cache in bytes; least recently used entries are evicted first.
MEMO_BYTES = 16 * 2**20
# Bytes of text hashed per window.
WINDOW_BYTES = 2**18

_GEAR_TABLE = np.random.default_rng(0).integers(0, 2**16, 256, dtype=np.uint16)
_BYTES = np.arange(256)
_ANY = _BYTES >= 0
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
# For each unit type, masks of the UTF-8 bytes that can start a unit and that can precede a start.
UNIT_BOUNDARY_MASKS = {
    "character": (_BYTES & 0xC0 != 0x80, _ANY),
    "word": (~_SPACE, _SPACE),
    "line": (_ANY, _BYTES == ord("\n")),
}

# DuckDB SQL equivalent of ``infilling_manifest``.
INFILLING_MANIFEST_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(coalesce(text, '')) AS n,
           [('0x' || substr(sha256(concat('1:', doc_id)), first, 8))::BIGINT
            FOR first IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), marked AS (
    SELECT *, '<P>' || substr(whole, 1, low) AS opening, '<S>' || substr(whole, high + 1) AS ending,
           '<M>' || substr(whole, low + 1, high - low) AS gap
    FROM cut
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN opening || ending || gap
                        WHEN 'spm' THEN ending || opening || gap ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM marked
"""


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        # These checks prevent a spurious sentinel from forming where a segment joins the next one.
        tokens = self.encoded()
        if (
            not all(0 < len(token) <= MIN_CHUNK for token in tokens)
            or sum(token.startswith(other) for token in tokens for other in tokens)
            > len(tokens)
            or any(token[:1] in other[1:] for token in tokens for other in tokens)
        ):
            raise ValueError(
                "Sentinels must be short, and must not be able to overlap."
            )

    def encoded(self) -> list[bytes]:
        return [token.encode() for token in (self.prefix, self.suffix, self.middle)]


class Summary(NamedTuple):
    """Per-chunk metadata needed to combine a chunk with its neighbours."""

    inner_starts: int
    can_open: bool
    can_close: bool
    has_sentinel: bool
    head: bytes
    tail: bytes


def find_chunk_boundaries(content: bytes) -> list[int]:
    """Return the chunk start offsets followed by the text length, using a 16-byte gear hash.

    Each window starts at a boundary and reads one full chunk past its end, so windowing does not
    affect the boundaries.
    """
    data = np.frombuffer(content, np.uint8)
    boundaries = [0]
    while (offset := boundaries[-1]) < len(content):
        end = min(offset + WINDOW_BYTES, len(content))
        rolling_hash = _GEAR_TABLE.take(data[offset : end + MAX_CHUNK])
        for shift in (1, 2, 4, 8):
            rolling_hash[shift:] += rolling_hash[:-shift] << shift
        candidates = np.flatnonzero(rolling_hash < 2 ** (16 - BORDER_BITS)) + (
            offset + 1
        )
        candidates = [*candidates.tolist(), len(content)]
        while (start := boundaries[-1]) < end:
            candidate = candidates[
                bisect_left(candidates, start + MIN_CHUNK, hi=len(candidates) - 1)
            ]
            boundaries.append(min(candidate, start + MAX_CHUNK))
    return boundaries


class SplitPointFinder:
    """Count units and locate split points, keeping chunk summaries in an LRU cache."""

    def __init__(self, unit: str, sentinels: Sentinels):
        self.opens, self.closes = UNIT_BOUNDARY_MASKS[unit]
        self.marks = sentinels.encoded()
        self.edge = max(map(len, self.marks))
        # Keyed by the chunk's bytes, so a hash collision cannot cause a false cache hit.
        self.memo: dict[bytes, Summary] = {}
        self.remembered_bytes = 0

    def summary(self, chunk: bytes) -> Summary:
        entry = self.memo.pop(chunk, None)
        if entry is None:
            entry = Summary(
                len(self._inner_starts(chunk)),
                bool(self.opens[chunk[0]]),
                bool(self.closes[chunk[-1]]),
                self._holds_sentinel(chunk),
                chunk[: self.edge],
                chunk[-self.edge :],
            )
            self.remembered_bytes += len(chunk) + MIN_CHUNK
        self.memo[chunk] = entry
        if self.remembered_bytes > MEMO_BYTES:
            self.memo = dict(list(self.memo.items())[len(self.memo) // 2 + 1 :])
            self.remembered_bytes = sum(map(len, self.memo)) + MIN_CHUNK * len(
                self.memo
            )
        return entry

    def cuts(
        self, content: bytes, random_values: tuple[int, int]
    ) -> tuple[int, bool, int, int]:
        """Return the unit count, whether a sentinel is present, and both split byte offsets."""
        boundaries = find_chunk_boundaries(content)
        chunks = [
            self.summary(content[start:end]) for start, end in pairwise(boundaries)
        ]
        chunk_pairs = list(pairwise(chunks))
        starts_unit = [
            True,
            *(left.can_close and right.can_open for left, right in chunk_pairs),
        ]
        counts = (
            chunk.inner_starts + is_start
            for chunk, is_start in zip(chunks, starts_unit)
        )
        prefix_sums = list(accumulate(counts, initial=0))
        has_sentinel = any(chunk.has_sentinel for chunk in chunks) or any(
            self._holds_sentinel(left.tail + right.head) for left, right in chunk_pairs
        )

        def get_unit_offset(unit_idx: int) -> int:
            if unit_idx == prefix_sums[-1]:
                return len(content)
            chunk_idx = bisect_right(prefix_sums, unit_idx) - 1
            start = boundaries[chunk_idx]
            inner_idx = unit_idx - prefix_sums[chunk_idx] - starts_unit[chunk_idx]
            if inner_idx < 0:
                return start
            return start + int(
                self._inner_starts(content[start : boundaries[chunk_idx + 1]])[
                    inner_idx
                ]
            )

        low, high = sorted(
            get_unit_offset(value % (prefix_sums[-1] + 1)) for value in random_values
        )
        return prefix_sums[-1], has_sentinel, low, high

    def _inner_starts(self, chunk: bytes) -> np.ndarray:
        content = np.frombuffer(chunk, np.uint8)
        return (
            self.opens.take(content[1:]) & self.closes.take(content[:-1])
        ).nonzero()[0] + 1

    def _holds_sentinel(self, content: bytes) -> bool:
        return any(token in content for token in self.marks)


def apply_fill_in_middle(
    documents: DataFrame,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "character",
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add the FIM columns ``fim_text``, ``form``, ``units``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the documents are split at two random unit boundaries. ``unit`` is a key of
    ``UNIT_BOUNDARY_MASKS`` and selects code points, words with trailing whitespace, or lines. Of
    the split documents, ``suffix_first_percent`` use the form 'spm' (suffix, prefix, middle) and
    the others 'psm'. The rest are 'plain': unchanged, with null segment lengths. Sampling is
    deterministic, based on a SHA-256 of the seed and ``doc_id``. No shuffle is required.

    Null text is treated as empty. Empty texts and texts that already contain a sentinel stay plain,
    so ``restore_original_text`` can always recover the input. Long texts are processed in full. A
    null id is hashed as an empty string, and duplicate rows give identical results. Empty input
    gives an empty result. Input columns with the five new names are replaced; all others are
    preserved.
    """
    if unit not in UNIT_BOUNDARY_MASKS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_BOUNDARY_MASKS)}.")
    fields = {
        "units": pa.int64(),
        "taken": pa.bool_(),
        "low": pa.int32(),
        "high": pa.int32(),
    }

    @F.arrow_udf("struct<units: long, taken: boolean, low: int, high: int>")
    def find_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        finder = SplitPointFinder(unit, sentinels)
        for texts, *random_arrays in batches:
            pairs = zip(*(array.to_pylist() for array in random_arrays))
            splits = [
                finder.cuts(value.as_py(), pair) for value, pair in zip(texts, pairs)
            ]
            yield pa.array(splits, pa.struct(fields))

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("row.doc_id").cast("string")), 256
    )
    random_cols = [
        F.conv(F.substring("digest", 8 * n + 1, 8), 16, 10).cast("long")
        for n in range(4)
    ]
    text = F.coalesce("row.text", F.lit(""))
    content = text.cast("binary")
    low, high = F.col("cuts.low"), F.col("cuts.high")
    prefix = F.substring(content, 1, low).cast("string")
    middle = F.substring(content, low + 1, high - low).cast("string")
    suffix = F.substr(content, high + 1).cast("string")

    is_plain = (
        (F.col("cuts.units") == 0)
        | F.col("cuts.taken")
        | (random_cols[2] % 100 >= percent)
    )
    form = (
        F.when(is_plain, "plain")
        .when(random_cols[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    prefix_parts = (F.lit(sentinels.prefix), prefix)
    suffix_parts = (F.lit(sentinels.suffix), suffix)
    middle_parts = (F.lit(sentinels.middle), middle)
    is_split = F.col("form") != "plain"
    return (
        documents.drop("units", "form", "prefix_chars", "middle_chars", "fim_text")
        .select(F.struct("*").alias("row"))
        .withColumn("digest", digest)
        .withColumn("cuts", find_splits(content, random_cols[0], random_cols[1]))
        .withColumn("form", form)
        .select(
            "row.*",
            "cuts.units",
            "form",
            F.when(is_split, F.length(prefix)).cast("long").alias("prefix_chars"),
            F.when(is_split, F.length(middle)).cast("long").alias("middle_chars"),
            F.when(
                F.col("form") == "psm",
                F.concat(*prefix_parts, *suffix_parts, *middle_parts),
            )
            .when(is_split, F.concat(*suffix_parts, *prefix_parts, *middle_parts))
            .otherwise(text)
            .alias("fim_text"),
        )
    )


def restore_original_text(
    fim_text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``fim_text`` produced by ``apply_fill_in_middle``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(fim_text, end_token, 1), start_token, -1
        )

    prefix = sentinels.prefix
    suffix = sentinels.suffix
    middle = sentinels.middle
    middle_text = F.substring_index(fim_text, middle, -1)
    return (
        F.when(
            form == "psm",
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(fim_text)
    )


def infilling_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM form, segment lengths, and output and restored text hashes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return apply_fill_in_middle(documents).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("fim_text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
