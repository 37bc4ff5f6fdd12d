"""Detect and redact passwords, keys and tokens in text.

Secrets with a recognizable format are matched by regex. The rest are detected by their low
characters-per-token ratio: a BPE vocabulary trained on text encodes words and names as a few long
tokens, but needs nearly one token per character for a random string. Hash digests and identifiers
also have a low ratio without being secrets, so they are excluded before this check.
"""

import base64
import os
import re
from collections.abc import Callable, Collection, Iterator
from itertools import starmap
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that the tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps each secret kind to (regex, minimum value length); group 1 captures the value. The order of
# the entries breaks ties between spans with the same start offset.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Covers the base64, URL-safe base64, base32 and hex alphabets.
KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# UUIDs, hex-encoded MD5 and SHA digests, and Subresource Integrity hashes.
DIGEST = re.compile(
    r"""(?<![A-Za-z0-9])(?:
          (?i: [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
             | [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96}
             | [0-9a-f]{128} )
        | sha256-[A-Za-z0-9+/]{43} | sha384-[A-Za-z0-9+/]{64} | sha512-[A-Za-z0-9+/]{86}
        )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# Words and numbers combined as in identifiers, constants and paths.
_NAME_PART = r"(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]*+)[0-9]*+"
IDENTIFIER = re.compile(rf"{_NAME_PART}(?:[+/_-]{_NAME_PART})*+")
# A standalone word in a path or identifier, including its surrounding separators.
SEPARATE_WORD = re.compile(
    r"[/_-]?(?<![A-Za-z0-9+])(?:[A-Za-z][a-z]{2,22}|[A-Z]{3,23})(?![A-Za-z0-9+])[/_-]?"
)
# A run of this many same-case letters is too long to be assumed to be a word.
OVERLONG_WORD = re.compile(r"[a-z]{24}|[A-Z]{24}")
# The vocabulary contains nearly all lowercase letter pairs, so random lowercase strings average
# this factor more characters per token than other random strings. Real words are still far higher.
LOWERCASE_ALLOWANCE = 1.12
# BPE merging takes superlinear time, so long runs are tokenized in chunks of this many characters.
SLICE_SIZE = 256

Span = tuple[str, int, int, float | None]


def is_identifier(value: str) -> bool:
    """Check whether a value is a substring of the alphabet or looks like an identifier or path."""
    if value.lower() in ascii_lowercase:
        return True
    return bool(IDENTIFIER.fullmatch(value)) and not OVERLONG_WORD.search(value)


def find_random_spans(
    text: str,
    count_tokens: Callable[[str], int],
    min_length: int,
    max_ratio: float,
    allowlist: Collection[str],
) -> Iterator[Span]:
    """Yield spans of key characters that tokenize like random strings.

    Digests, identifiers and allowlisted values are skipped. Words in a path or identifier raise the
    characters-per-token ratio and could hide an embedded key, so if a run is not flagged as a
    whole, the substrings between its words are also checked.
    """
    key_regex = re.compile(f"{KEY_CHARACTER}{{{min_length},}}")

    def find_candidates(
        value: str, start: int, exclude: re.Pattern
    ) -> Iterator[tuple[str, int]]:
        for match in key_regex.finditer(exclude.sub(lambda m: " " * len(m[0]), value)):
            if match[0] not in allowlist and not is_identifier(match[0]):
                yield match[0], start + match.start()

    def detect_span(value: str, start: int) -> Span | None:
        multiplier = LOWERCASE_ALLOWANCE if value.isalpha() and value.islower() else 1
        chunks = (value[i : i + SLICE_SIZE] for i in range(0, len(value), SLICE_SIZE))
        if (
            ratio := len(value) / sum(map(count_tokens, chunks))
        ) > max_ratio * multiplier:
            return None
        return "random", start, start + len(value), ratio

    for key_match in key_regex.finditer(text):
        if key_match[0] in allowlist:
            continue
        for candidate in find_candidates(key_match[0], key_match.start(), DIGEST):
            if span := detect_span(*candidate):
                yield span
            elif SEPARATE_WORD.search(candidate[0]):
                yield from filter(
                    None,
                    starmap(detect_span, find_candidates(*candidate, SEPARATE_WORD)),
                )


def mask_spans(text: str, spans: list[Span], mask: str) -> str:
    """Replace each span in ``text`` with ``mask``, merging overlaps. Spans must be sorted."""
    parts, masked_end = [], 0
    for _, start, end, _ in spans:
        if start >= masked_end:
            parts += text[masked_end:start], mask
        masked_end = max(masked_end, end)
    return "".join(parts) + text[masked_end:]


def scan_secrets(
    documents_df: DataFrame,
    vocabulary_file: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 1.7,
    allowlist: Collection[str] = (),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``secret_spans`` and ``redacted_text``, in which each span is replaced with ``mask``.

    Each span has a ``kind`` from ``SECRET_KINDS`` and ``start`` and ``end`` offsets (code points,
    end exclusive). Spans are sorted by start, then kind. A regex span covers the entire match.

    A 'random' span is a run of at least ``min_length`` key characters whose ``chars_per_token`` is
    at most ``max_chars_per_token``, unless it is contained in a regex span or is in ``allowlist``.
    Up to 23 same-case letters are treated as a word; longer runs are checked, with a 12% higher
    threshold for lowercase. If a path or identifier is not flagged as a whole, the substrings
    between its words are checked separately.

    ``vocabulary_file`` is a tiktoken rank file, located in ``TOKENIZER_DIR`` by default and read
    only on the driver. No shuffle is required.

    A null text has no spans and stays null. Texts are scanned in linear time without truncation.
    Only ``text`` is read, so duplicate rows and null IDs need no special handling, and empty input
    gives an empty result. The two output columns are overwritten if they already exist; all other
    columns are preserved.
    """
    path = Path(vocabulary_file or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    broadcast = documents_df.sparkSession.sparkContext.broadcast(
        (path.read_bytes(), frozenset(allowlist))
    )
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "chars_per_token": "double",
        }
    )
    span_schema = "struct<kind: string, start: int, end: int, chars_per_token: double>"

    @F.arrow_udf(f"struct<spans: array<{span_schema}>, redacted: string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary_bytes, allowed_values = broadcast.value
        lines = map(bytes.split, vocabulary_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def count_tokens(value: str) -> int:
            return len(encoding.encode_ordinary(value))

        def iter_matching_texts(
            texts: pa.Array, pattern: str
        ) -> Iterator[tuple[int, str]]:
            # Prefilter in Arrow, which skips the many non-matching texts far faster than Python.
            for i in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                yield i, texts[i].as_py()

        for texts in batches:
            spans = [[] for _ in range(len(texts))]
            redacted = [None] * len(texts)
            for kind, (pattern, min_value_length) in SECRET_PATTERNS.items():
                for i, text in iter_matching_texts(texts, pattern):
                    for match in re.finditer(pattern, text, re.ASCII):
                        if len(match[1]) >= min_value_length:
                            spans[i].append((kind, *match.span(), None))
            for i, text in iter_matching_texts(
                texts, f"{KEY_CHARACTER}{{{min_length}}}"
            ):
                spans[i] += find_random_spans(
                    text, count_tokens, min_length, max_chars_per_token, allowed_values
                )
            for i, row_spans in enumerate(spans):
                if row_spans:
                    spans[i] = _sort_and_deduplicate_spans(row_spans)
                    redacted[i] = mask_spans(texts[i].as_py(), spans[i], mask)
            yield pa.StructArray.from_arrays(
                [pa.array(spans, pa.list_(span_type)), pa.array(redacted, pa.string())],
                ["spans", "redacted"],
            )

    return (
        documents_df.drop("secret_spans", "redacted_text")
        .select(F.struct("*").alias("row"), scan("text").alias("found"))
        .select(
            "row.*",
            F.col("found.spans").alias("secret_spans"),
            F.coalesce("found.redacted", "row.text").alias("redacted_text"),
        )
    )


def _sort_and_deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start and kind, dropping 'random' spans contained in another span."""
    sorted_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))):
        if span[0] != "random" or span[2] > max_end:
            sorted_spans.append(span)
        max_end = max(max_end, span[2])
    return sorted_spans


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and its spans as ``kind:start:end``.

    Secret values are not included. ``base_sha256`` hashes only the regex spans, which do not depend
    on the vocabulary.
    """
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("secret_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    regex_spans = F.filter("secret_spans", lambda span: span["kind"] != "random")
    return scan_secrets(documents_df).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("secret_spans")).alias("spans"),
        count_spans("random"),
    )
