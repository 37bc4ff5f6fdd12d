"""URL blocklist filtering and license detection for crawled data."""

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import evaluate_once
from reviewlens.operators.scaling import salt_frequent_keys
from reviewlens.sources.storage import InputError, ensure_checkpoint_dir

# A Bloom filter block is one cache line of eight 64-bit words. A URL sets one bit in each word.
BLOCK_WORDS = 8
URLS_PER_BLOCK = 32
# The filter is broadcast, so it is capped at 32 MiB, enough for 16 million URLs. A larger
# blocklist only sends more false positives to the exact join.
MAX_BLOCKS = 2**19
# Query parameters that track the traffic source and do not identify the page.
TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid|ref)(?:=|$)"

# License notice templates as (SPDX identifier, license family, notice text).
LICENSE_TEMPLATES = (
    ("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    *(
        (f"CC-{terms}-{version}", "CC", f"CC {terms} {version}")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
    ("CC-BY-4.0", "CC", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "CC", "Creative Commons Attribution-ShareAlike 4.0 International"),
    (
        "CC-BY-NC-4.0",
        "CC",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    ("CC0-1.0", "CC", "CC0 1.0 Universal"),
    ("AGPL-3.0", "GNU", "GNU Affero General Public License, version 3"),
    ("LGPL-3.0", "GNU", "GNU Lesser General Public License, version 3"),
    ("GPL-2.0", "GNU", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU", "GNU General Public License, version 3"),
    *(
        (
            f"GPL-{version}.0",
            "GNU",
            "the GNU General Public License as published by the Free Software Foundation, either"
            f" version {version} of the License",
        )
        for version in (2, 3)
    ),
    ("MIT", "MIT", "under the MIT License"),
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("MPL-2.0", "MPL", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "Unlicense",
        "free and unencumbered software released into the public domain",
    ),
    ("All-Rights-Reserved", "Reserved", "All rights reserved"),
)
# Templates are broadcast, so a template set with more words than this is rejected.
MAX_TEMPLATE_WORDS = 1_000_000
# Bytes of text that a task MinHashes at a time, small enough to fit in the CPU cache.
BYTES_PER_SLICE = 1_000_000


# URLs


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no ``://`` or no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters, repeated
    slashes, and a trailing slash or ``index.html``. Lowercases the host and sorts the query.
    """
    authority, path, query = (
        F.regexp_extract(url, r"://([^/?#]*+)([^?#]*+)\??([^#]*+)", group)
        for group in (1, 2, 3)
    )
    host = F.lower(F.substring_index(authority, "@", -1))
    host = F.regexp_replace(host, r"^www\.|\.?(?::(?:80|443)?)?\z", "")
    path = F.regexp_replace(
        F.regexp_replace(path, "//++", "/"), r"/(?:index\.html?)?\z", ""
    )
    params = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[tuple[str, str, str]] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (allow or block) from ``url``.

    A page is ``listed`` if its canonical URL matches that of a ``url`` in ``blocklist``, which may
    be of any size. A blocked Bloom filter rules out most pages map-side. Only possible hits are
    shuffled to an exact join, so false positives never block a page. Skewed URLs are salted with a
    hash of all the page's columns to spread them over several tasks of that join.

    ``rules`` are (verdict, host, path prefix) tuples and take precedence over the blocklist. A rule
    matches its host and all subdomains. The longest matching rule applies, and block wins ties.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Duplicate
    pages are preserved, and duplicate or null blocklist entries have no effect. URLs are never
    truncated for comparison, and either table may be empty. Existing columns with the five output
    names are replaced; all others are preserved.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    blocked_urls = (
        blocklist.select(canonical_url(F.col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    blocked_urls = blocked_urls.checkpoint()
    num_blocks = min(blocked_urls.count() // URLS_PER_BLOCK + 1, MAX_BLOCKS)
    block = F.pmod(F.xxhash64("canonical"), F.lit(num_blocks)).alias("block")
    bit_hash = F.xxhash64("canonical", F.lit(1))
    one = F.lit(1).cast("long")
    masks = {
        f"word_{n}": F.call_function(
            "shiftleft",
            one,
            F.shiftrightunsigned(bit_hash, 6 * n).bitwiseAND(63).cast("int"),
        )
        for n in range(BLOCK_WORDS)
    }
    bloom = blocked_urls.groupBy(block).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )

    all_bits_set = F.least(
        *(F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    probed_df = (
        pages.drop("host", "path", "rule", "listed", "verdict")
        # Explode a one-element array so Spark does not inline the expression in every filter below.
        .select(
            F.struct("*").alias("row"),
            F.explode(F.array(canonical_url(F.col("url")))).alias("canonical"),
        )
        .select("row", "canonical", block)
        .join(F.broadcast(bloom), "block", "left")
        .select("row", "canonical", all_bits_set.eqNullSafe(True).alias("possible"))
    )
    salted_hits, salted_blocklist = salt_frequent_keys(
        probed_df.filter(F.col("possible")),
        blocked_urls.withColumn("listed", F.lit(True)),
        ["canonical"],
        salt_by=[F.col("row").cast("string")],
    )
    flagged_df = (
        salted_hits.join(
            salted_blocklist.hint("shuffle_hash"), ["canonical", "salt"], "left"
        )
        .select("row", F.col("listed").isNotNull().alias("listed"))
        .union(probed_df.filter(~F.col("possible")).select("row", F.lit(False)))
    )

    url = F.coalesce("row.url", F.lit(""))
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule[1] + rule[2]), rule[0] != "block")
    )
    rule_matches = [
        F.when(
            ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix),
            F.struct(
                F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")
            ),
        )
        for verdict, domain, prefix in sorted_rules
    ]
    matched_rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule string, verdict string>")
    )
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    authority = F.regexp_extract(url, "://([^/?#]*+)", 1)
    return (
        flagged_df.withColumn(
            "host", F.translate(authority, ascii_uppercase, ascii_lowercase)
        )
        .withColumn("path", F.regexp_extract(url, "://[^/?#]*+([^?#]*+)", 1))
        .withColumn("winner", matched_rule)
        .select(
            "row.*",
            "host",
            "path",
            "winner.rule",
            "listed",
            F.coalesce("winner.verdict", blocklist_verdict).alias("verdict"),
        )
    )


def write_allowed_pages(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    rules: Sequence[tuple[str, str, str]] = (),
) -> None:
    """Write the ``pages`` allowed by ``rules`` and the ``blocklist`` table to a new directory."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    blocklist = spark.read.parquet(f"{data_dir}/blocklist.parquet")
    classified_df = classify_urls(
        pages.select(F.struct("*").alias("page"), "url"), blocklist, rules
    )
    classified_df.filter(F.col("verdict") == "allow").select("page.*").write.parquet(
        output_path
    )


# Licenses


@dataclass
class TemplateGroup:
    """Templates of similar length, with their sliding window parameters and LSH band keys.

    A window spans ``blocks`` blocks of ``stride`` shingles, each ``width`` words long, and slides
    one block at a time. ``multipliers`` has one row of hash permutations per band. ``band_keys``
    has one row per band and one column per template id in ``numbers``.
    """

    width: int
    stride: int
    blocks: int
    numbers: list[int]
    multipliers: np.ndarray
    band_keys: np.ndarray


def normalize_text(text: Column) -> Column:
    """Lowercase the text, replace each run of non-alphanumeric characters with a space and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^a-z\p{L}\p{M}\p{N}]++", " "))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash for each shingle of ``width`` consecutive word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint32)
    for offset in range(width):
        hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 15
    return hashes


def band_key(
    blocks: np.ndarray, window_size: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return one band's MinHash key for each window of ``window_size`` columns of ``blocks``."""
    num_windows = blocks.shape[1] - window_size + 1
    keys = np.zeros(num_windows, np.uint32)
    for multiplier in multipliers:
        min_hashes = (blocks * multiplier).min(axis=0)
        keys ^= reduce(
            np.minimum,
            (
                min_hashes[offset : offset + num_windows]
                for offset in range(window_size)
            ),
        )
    return keys


def index_templates(
    texts: list[str],
    shingle_words: int,
    containment: float,
    rows_per_band: int,
    miss_rate: float,
) -> list[TemplateGroup]:
    """Build a MinHash LSH index of the templates, grouped by length.

    Windows overlap so that any passage as long as a group's longest template fits within one. If
    that window contains a ``containment`` fraction of a template's shingles, their Jaccard
    similarity has a lower bound J, and b bands of r rows all miss with probability at most
    (1 - J**r)**b. Each group's b is chosen to keep this within ``miss_rate``.
    """
    shingles_by_group = defaultdict(dict)
    for template_id, text in enumerate(texts):
        word_hashes = np.fromiter(map(zlib.crc32, text.encode().split()), np.uint32)
        width = min(shingle_words, len(word_hashes))
        shingles = shingle_hashes(word_hashes, width)
        shingles_by_group[width, 1 << (len(shingles) - 1).bit_length()][template_id] = (
            np.unique(shingles)
        )

    groups, rng = [], np.random.default_rng(0)
    for (width, span), shingle_sets in shingles_by_group.items():
        stride = max(span // 2, 1)
        num_blocks = math.ceil((span - 1) / stride) + 1
        min_overlaps = [
            (math.ceil(containment * len(s) - 1e-9), len(s))
            for s in shingle_sets.values()
        ]
        jaccard = min(
            overlap / (size + num_blocks * stride - overlap)
            for overlap, size in min_overlaps
        )
        num_bands = (
            math.log(miss_rate) / math.log1p(-(jaccard**rows_per_band))
            if jaccard < 1
            else 1
        )
        multipliers = (
            rng.integers(0, 2**32, (math.ceil(num_bands), rows_per_band), np.uint32) | 1
        )
        keys = [
            [band_key(s[:, None], 1, band)[0] for s in shingle_sets.values()]
            for band in multipliers
        ]
        groups.append(
            TemplateGroup(
                width,
                stride,
                num_blocks,
                list(shingle_sets),
                multipliers,
                np.array(keys),
            )
        )
    return groups


def find_candidate_windows(
    groups: list[TemplateGroup], texts: list[bytes]
) -> list[list[tuple]]:
    """Return each text's distinct LSH candidates as (template id, passage, first word offset)."""
    tokens = [text.split() for text in texts]
    lengths = np.array([len(words) for words in tokens])
    starts = lengths.cumsum() - lengths
    word_hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(tokens)), np.uint32)
    candidates = [{} for _ in texts]
    for group in groups:
        # Pad each text with its last shingle to fill whole blocks and complete its last window.
        shingle_counts = lengths - group.width + 1
        window_counts = np.maximum(-(-shingle_counts // group.stride), 0)
        block_counts = np.where(window_counts > 0, window_counts + group.blocks - 1, 0)
        if not block_counts.any():
            continue
        text_ids = np.repeat(np.arange(len(texts)), block_counts)
        block_offsets = (
            np.arange(len(text_ids)) - (block_counts.cumsum() - block_counts)[text_ids]
        )
        positions = (
            starts[text_ids]
            + block_offsets * group.stride
            + np.arange(group.stride)[:, None]
        )
        last_positions = (starts + shingle_counts - 1)[text_ids]
        blocks = shingle_hashes(word_hashes, group.width).take(
            np.minimum(positions, last_positions)
        )

        hits = set()
        for multipliers, template_keys in zip(group.multipliers, group.band_keys):
            keys = band_key(blocks, group.blocks, multipliers)
            collisions = np.flatnonzero(np.isin(keys, template_keys, kind="sort"))
            rows, columns = np.nonzero(keys[collisions, None] == template_keys)
            hits.update(zip(collisions[rows].tolist(), columns.tolist()))
        for window, column in sorted(hits):
            text_id, start = text_ids[window], int(block_offsets[window]) * group.stride
            if start < shingle_counts[text_id]:
                passage = tokens[text_id][
                    start : start + group.blocks * group.stride + group.width - 1
                ]
                candidates[text_id].setdefault(
                    (group.numbers[column], b" ".join(passage)), start
                )
    return [
        [(*key, start) for key, start in text_candidates.items()]
        for text_candidates in candidates
    ]


def read_templates(df: DataFrame) -> list[tuple[str, str, str]]:
    """Collect templates, such as full license texts, from ``license``, ``family`` and ``text``.

    The table's size is validated before it is collected to the driver. Rows are deduplicated, and
    a null ``family`` defaults to the license.
    """
    templates = df.select("license", F.coalesce("family", "license"), "text").distinct()
    word_count = F.regexp_count(F.col("text"), F.lit(r"(?U)\w+"))
    is_invalid = F.col("license").isNull() | (F.coalesce(word_count, F.lit(0)) == 0)
    total_words, invalid_count = templates.agg(
        F.sum(word_count), F.count_if(is_invalid)
    ).first()
    if invalid_count or not total_words:
        raise InputError(
            "A table of license templates needs rows, each with a license and words."
        )
    if total_words > MAX_TEMPLATE_WORDS:
        raise InputError(
            f"License templates may hold at most {MAX_TEMPLATE_WORDS} words."
        )
    return sorted(map(tuple, templates.collect()))


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str, str]] = LICENSE_TEMPLATES,
    shingle_words: int = 5,
    containment: float = 0.8,
    rows_per_band: int = 2,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return each document's ``doc_id``, its detected ``licenses`` and the supporting ``matches``.

    MinHash LSH over sliding windows of the full text retrieves candidate templates, with a false
    negative rate of at most ``miss_rate``. A window matches if it contains at least a
    ``containment`` fraction of the template's word shingles, verified exactly and ignoring case and
    punctuation. A template shorter than a shingle must occur in full. Each template's best window
    is reported (the earliest in a tie) unless an overlapping match in the same license family has
    higher containment.

    Null texts, empty texts and texts without a notice get empty arrays. Each input row is evaluated
    independently and produces one output row, even if ids are duplicated or null. Only ``doc_id``
    and ``text`` are read, and an empty table gives an empty result. Only candidate windows are
    shuffled.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    if (
        sum(len(re.findall(r"\w+", text)) for *_, text in templates)
        > MAX_TEMPLATE_WORDS
    ):
        raise InputError(
            f"License templates may hold at most {MAX_TEMPLATE_WORDS} words."
        )
    template_table = pa.table(
        [*zip(*templates), range(len(templates))],
        ["license", "family", "text", "template"],
    )
    templates_df = spark.createDataFrame(template_table).withColumn(
        "text", normalize_text(F.col("text"))
    )
    texts = [
        row.text for row in sorted(templates_df.collect(), key=lambda row: row.template)
    ]
    if not all(texts):
        raise InputError("Every license template needs at least one word.")
    index = index_templates(texts, shingle_words, containment, rows_per_band, miss_rate)
    # Broadcast plain dicts, since unpickling the class would need the library installed on workers.
    broadcast_index = spark.sparkContext.broadcast([vars(group) for group in index])

    @F.arrow_udf("array<struct<template int, passage string, first_word int>>")
    def find_candidates(batch: pa.Array) -> pa.Array:
        groups = [TemplateGroup(**fields) for fields in broadcast_index.value]
        batch = batch.fill_null(b"")
        slice_ids = pc.binary_length(batch).to_numpy().cumsum() // BYTES_PER_SLICE
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        candidates = [
            windows
            for start, end in zip(boundaries, boundaries[1:])
            for windows in find_candidate_windows(groups, batch[start:end].to_pylist())
        ]
        fields = {
            "template": pa.int32(),
            "passage": pa.string(),
            "first_word": pa.int32(),
        }
        return pa.array(candidates, pa.list_(pa.struct(fields)))

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - F.col("width") + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, "width"), " ")
        )

    template_shingles_df = (
        templates_df.withColumn(
            "width", F.least(F.size(F.split("text", " ")), F.lit(shingle_words))
        )
        .withColumn(
            "shingles",
            F.array_distinct(evaluate_once(F.split("text", " "), build_shingles)),
        )
        .drop("text")
    )
    common_shingles = F.array_intersect(
        "shingles", evaluate_once(F.split("passage", " "), build_shingles)
    )
    match = F.struct(
        "license",
        "family",
        "containment",
        "first_word",
        F.size(F.split("passage", " ")).alias("words"),
        "passage",
    )
    is_match = F.col("containment") >= containment
    sort_key = F.struct(-F.col("containment"), "first_word", "passage")

    def has_better_match(current: Column) -> Column:
        return F.exists(
            "matches",
            lambda other: (other["family"] == current["family"])
            & (other["containment"] > current["containment"])
            & (other["first_word"] < current["first_word"] + current["words"])
            & (current["first_word"] < other["first_word"] + other["words"]),
        )

    # Checkpoint so that the row ids stay stable across task retries.
    candidates_df = documents.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
        find_candidates(normalize_text(F.col("text")).cast("binary")).alias("windows"),
    ).checkpoint()
    return (
        candidates_df.select("doc_id", "row_no", F.inline("windows"))
        .join(F.broadcast(template_shingles_df), "template")
        .withColumn("containment", F.size(common_shingles) / F.size("shingles"))
        .groupBy("doc_id", "row_no", "template")
        .agg(F.min_by(F.when(is_match, match), sort_key).alias("match"))
        .groupBy("doc_id", "row_no")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .select(
            "doc_id",
            F.filter("matches", lambda m: ~has_better_match(m)).alias("matches"),
        )
        .union(candidates_df.filter(F.size("windows") == 0).select("doc_id", F.array()))
        .select(
            "doc_id", F.array_distinct("matches.license").alias("licenses"), "matches"
        )
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document using the built-in templates."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
