"""Detect and redact PII, along with the terms that could re-identify it after masking.

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers.
Masking them is not enough if another term, such as a surname, co-occurs with one entity throughout
the corpus. Following Sanchez and Batet (2016), a term discloses the fraction
PMI(entity; term) / IC(entity) of an entity's information, estimated from document frequencies.
Terms whose disclosure reaches a threshold are sanitised too.

On frequencies alone, any word used only once would disclose the entity in its document. An
association therefore also needs supporting evidence: either the pair co-occurs in unrelated texts
more often than expected by chance, or the term appears in a context that, across the corpus, is
typical of names associated with that kind of entity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import evaluate_once
from reviewlens.operators.scaling import salt_frequent_keys
from reviewlens.sources.storage import ensure_checkpoint_dir

# Candidate patterns per kind, in span output order. The lookbehinds and possessive quantifiers do
# not change the matches; they keep matching linear and avoid stack overflows on very long runs.
ENTITY_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Prefilter: every entity contains at least one of these characters.
ENTITY_HINT = "[0-9@]"
TERM = r"[\p{L}\p{M}\p{N}]++"
PII_KINDS = (*ENTITY_PATTERNS, "term")

# Names and codes start with an uppercase letter or a digit.
NAME_START = r"^[\p{Lu}\p{N}]"
# Generalisation hierarchy per kind, most specific first: email domains and IP network prefixes.
GENERALISATIONS = {
    "email": (r"@.+", r"\.[^.]+$"),
    "ip": (r"^(?:[0-9]+\.){3}", r"^(?:[0-9]+\.){2}", r"^[0-9]+\."),
}
REDACTION_PLACEHOLDER = "[REMOVED]"

# Repeated co-occurrence is significant if its probability by chance is at most this value.
MAX_CHANCE = 0.01
# Number of MinHash seeds, and the minimum Hamming distance between sketches of unrelated texts.
SKETCH_SEEDS, UNRELATED_BITS = 31, 16
# A cue is significant if more than MIN_EXCESS of its co-occurrences with an entity kind are in
# excess of chance, after subtracting MARGIN standard deviations from their count.
MIN_EXCESS, MARGIN = 0.8, 3


def locate(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return the ``kind``, ``value``, ``start`` and ``end`` of each pattern match in ``text``.

    Offsets are in code points, and ``end`` is exclusive. They are computed as the running sum of
    the lengths of the matches and the gaps between them. Rows with the same ``document`` key are
    deduplicated, with their count in ``copies``.
    """
    matches = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
            F.split("text", pattern).alias("gap"),
        )
        for kind, pattern in patterns.items()
    ]
    match_window = Window.partitionBy("document", "kind").orderBy("nth")
    return (
        texts.select("document", F.inline(F.array(*matches)))
        .select(
            "document",
            "kind",
            F.posexplode(F.arrays_zip("value", "gap")).alias("nth", "hit"),
        )
        .filter(F.col("hit.value").isNotNull())
        .select(
            "document", "kind", "nth", "hit.value", F.length("hit.gap").alias("gap")
        )
        .repartition("document")
        .groupBy("document", "kind", "nth", "value", "gap")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(match_window).cast("int"),
        )
        .select(
            "document",
            "copies",
            "kind",
            "value",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
        )
    )


def find_entities(texts: DataFrame) -> DataFrame:
    """Return the ``ENTITY_PATTERNS`` matches that pass validation, with a normalized ``entity``.

    ``is_first`` marks each entity's first mention in its document.
    """
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")

    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    passes_luhn = F.aggregate(luhn_values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    is_valid = (
        F.when(kind == "email", True)
        .when(
            kind == "ip",
            F.forall(F.split("value", r"\."), lambda n: n.try_cast("int") <= 255),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(F.length(digits).between(16, 19), passes_luhn)
    )
    normalized = F.when(kind.isin("card", "phone"), digits).otherwise(F.lower("value"))
    mention_window = Window.partitionBy("document", "entity").orderBy("start")
    return (
        locate(texts.filter(F.col("text").rlike(ENTITY_HINT)), ENTITY_PATTERNS)
        .filter(is_valid)
        .withColumn("entity", F.concat_ws(":", kind, normalized))
        .withColumn("is_first", F.row_number().over(mention_window) == 1)
        .drop("value")
    )


def term_hashes(text: Column) -> Column:
    """Return the hashes of a text's distinct terms, including terms inside entities."""
    words = F.regexp_extract_all(text, F.lit(TERM), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(F.lower(word))))


def extract_context_cues(text: Column) -> Column:
    """Return (``term``, ``cue``) pairs for each term that starts like a name or a code.

    A cue is the hash of a neighbouring word with its punctuation, the side it is on, and whether
    the term is a number. The word before a two-part name is a cue for both parts.
    """

    def extract_cues(words: Column) -> Column:
        def get_cues_at(index: Column) -> Column:
            term = F.xxhash64(F.lower(F.regexp_extract(words[index], TERM, 0)))
            is_number = words[index].rlike(r"^\p{N}")
            prev_word = F.get(words, index - 1)
            before_name = F.when(prev_word.rlike(NAME_START), F.get(words, index - 2))
            cues = (
                F.when(
                    word.isNotNull(), F.xxhash64(F.lit(side), is_number, F.lower(word))
                )
                for side, word in (
                    (-1, prev_word),
                    (-1, before_name),
                    (1, F.get(words, index + 1)),
                )
            )
            return F.array(
                *(F.struct(term.alias("term"), cue.alias("cue")) for cue in cues)
            )

        name_indices = F.transform(
            words, lambda word, index: F.when(word.rlike(NAME_START), index)
        )
        pairs = F.flatten(F.transform(F.array_compact(name_indices), get_cues_at))
        return F.filter(pairs, lambda pair: pair["cue"].isNotNull())

    return evaluate_once(F.split(text, r"\s++"), extract_cues)


def minhash_sketch(text: Column) -> Column:
    """Compute a 2-bit MinHash sketch of five-word shingles. Near-duplicates differ in few bits."""

    def hash_shingles(words: Column) -> Column:
        return F.transform(
            words, lambda _, index: F.xxhash64(F.slice(words, index + 1, 5))
        )

    def build_sketch(hashes: Column) -> Column:
        def append_bits(bits: Column, seed: Column) -> Column:
            min_hash = F.array_min(
                F.transform(hashes, lambda shingle: F.xxhash64(shingle, seed))
            )
            return bits * 4 + min_hash.bitwiseAND(3)

        seeds = F.sequence(F.lit(1), F.lit(SKETCH_SEEDS))
        return F.aggregate(seeds, F.lit(0).cast("long"), append_bits)

    words = F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)
    return evaluate_once(evaluate_once(words, hash_shingles), build_sketch)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join with skewed keys salted. ``lookup`` grows with the corpus: never broadcast."""
    salted, replicated = salt_frequent_keys(df, lookup, on, ["document"], counts)
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def find_significant_cues(
    pii_docs: DataFrame, counts: DataFrame, corpus_bytes: int
) -> DataFrame:
    """Return each ``cue`` and entity ``kind`` that co-occur far more often than expected by chance.

    The baseline rate is the fraction of corpus bytes in documents containing that kind. In both the
    observed and baseline rates, all documents of one entity are weighted as a single document, so
    duplicates add no evidence.
    """
    by_kind = pii_docs.select("copies", "text", "cues", F.inline("kinds"))
    size = F.col("copies") * F.octet_length("text")
    sizes = (
        by_kind.groupBy("kind")
        .agg(F.sum(size), F.sum(size * F.col("weight")))
        .collect()
    )
    shares = {
        kind: weighted / (weighted + corpus_bytes - total)
        for kind, total, weighted in sizes
    }
    baseline_rate = F.coalesce(
        *(
            F.when(F.col("kind") == kind, shares.get(kind, 1.0))
            for kind in ENTITY_PATTERNS
        )
    )
    cooccurrences = F.col("meetings")
    lower_bound = F.pow(F.greatest(F.sqrt(cooccurrences) - MARGIN / 2, F.lit(0)), 2)
    rate = lower_bound / (cooccurrences + F.col("count") - F.col("with_kind"))
    return (
        by_kind.withColumn("key", F.explode(F.array_distinct("cues.cue")))
        .groupBy("key", "kind")
        .agg(
            F.sum(F.col("copies") * F.col("weight")).alias("meetings"),
            F.sum("copies").alias("with_kind"),
        )
        .filter(lower_bound > 0)
        .join(counts.hint("merge"), "key")
        .filter(rate - baseline_rate > MIN_EXCESS * rate * (1 - baseline_rate))
        .select(F.col("key").alias("cue"), "kind")
    )


def find_disclosing_terms(
    texts: DataFrame, entities: DataFrame, min_disclosure: float
) -> DataFrame:
    """Return every occurrence of a term that discloses an entity anywhere in the same document.

    With N documents, of which n(e) contain the entity, n(t) contain the term and n(e, t) contain
    both, the disclosure is log(P(e | t) / P(e)) / log(1 / P(e)), where P(e) = n(e) / N and
    P(e | t) = n(e, t) / n(t). Every entity is scored, however rare.

    An association is credible if its repeat co-occurrences are unlikely by chance and are not all
    in near-duplicates of one text. With weaker evidence, the term must have a significant cue in
    that document (see ``find_significant_cues``). A lowercase word that co-occurs with its entity
    in only one text is therefore not flagged.
    """
    num_documents, corpus_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    entity_docs = entities.filter(F.col("is_first")).select(
        "entity", "kind", "document", "copies"
    )
    # Entities that occur in exactly the same documents score the same against every term, so keep
    # one representative. This avoids pairing every address in a long list with every name.
    document_set = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "document")) for seed in (0, 1))
    )
    entity_counts = (
        entity_docs.groupBy("entity", "kind")
        .agg(F.sum("copies").alias("count"), document_set.alias("document_set"))
        .groupBy("kind", "document_set", "count")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "count")
        .checkpoint()
    )
    # Since n(e, t) <= n(e), a term in more than max_with_term documents cannot reach the threshold.
    entity_prob = F.col("with_entity") / num_documents
    max_with_term = F.ceil(
        F.col("with_entity") * F.pow(entity_prob, min_disclosure - 1)
    )
    mentions = (
        _salted_join(entity_docs, entity_counts, ["entity"], entity_counts)
        .withColumnRenamed("count", "with_entity")
        .withColumn("max_with_term", max_with_term)
        .checkpoint()
    )
    kind_weights = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.max(F.when(F.col("kind") == kind, 1 / F.col("with_entity"))).alias(
                "weight"
            ),
        )
        for kind in ENTITY_PATTERNS
    ]
    document_stats = mentions.groupBy("document", "copies").agg(
        F.count("*").alias("entities"),
        F.max("max_with_term").alias("max_with_term"),
        F.filter(
            F.array(*kind_weights), lambda entry: entry["weight"].isNotNull()
        ).alias("kinds"),
    )
    text = F.col("text")
    pii_docs = (
        texts.filter(text.rlike(ENTITY_HINT))
        .dropDuplicates(["document"])
        .join(document_stats.hint("merge"), "document")
        .withColumns(
            {"cues": extract_context_cues(text), "sketch": minhash_sketch(text)}
        )
        .checkpoint()
    )

    # Compute term and cue document frequencies in one pass, keeping keys found in PII documents.
    def explode_keys(cues: Column) -> Column:
        return F.explode(
            F.concat(term_hashes(text), F.array_distinct(cues["cue"]))
        ).alias("key")

    counts = (
        texts.select(
            explode_keys(extract_context_cues(text)), F.lit(True).alias("counted")
        )
        .union(pii_docs.select(explode_keys(F.col("cues")), F.lit(False)))
        .groupBy("key")
        .agg(
            F.count_if("counted").alias("count"), F.bool_and("counted").alias("unasked")
        )
        .filter(~F.col("unasked"))
        .drop("unasked")
        .checkpoint()
    )
    term_counts = counts.withColumnRenamed("key", "term")
    doc_terms = pii_docs.select(
        "document",
        "entities",
        "max_with_term",
        "sketch",
        F.explode(term_hashes(text)).alias("term"),
    )
    can_disclose = F.col("with_term") <= F.col("max_with_term")
    candidates = (
        _salted_join(doc_terms, term_counts, ["term"], term_counts)
        .withColumnRenamed("count", "with_term")
        .filter(can_disclose)
        .drop("max_with_term")
        .checkpoint()
    )

    pair_counts = candidates.groupBy("document").agg(F.sum("entities").alias("count"))
    salted, replicated = salt_frequent_keys(
        candidates, mentions, ["document"], ["term"], pair_counts
    )
    cooccurrences = (
        salted.join(replicated.hint("merge"), ["document", "salt"])
        .filter(can_disclose)
        .withColumn("pair", F.xxhash64("entity", "term"))
        .select(
            "pair",
            "kind",
            "with_entity",
            "term",
            "with_term",
            "document",
            "copies",
            "sketch",
        )
        .checkpoint()
    )
    joint_freq = F.col("count")
    term_freq = F.col("with_term")
    chance = F.pow(
        F.try_divide(term_freq - 1, joint_freq - 1) * entity_prob, joint_freq - 1
    )
    disclosing_pairs = (
        cooccurrences.groupBy("pair", "with_entity", "with_term")
        .agg(
            F.sum("copies").alias("count"),
            F.bit_count(F.min("sketch").bitwiseXOR(F.max("sketch"))).alias("apart"),
        )
        .select(
            "pair",
            "count",
            (1 - F.try_divide(F.log(joint_freq / term_freq), F.log(entity_prob))).alias(
                "disclosure"
            ),
            ((F.col("apart") >= UNRELATED_BITS) & (chance <= MAX_CHANCE)).alias(
                "recurs"
            ),
        )
        .filter(F.col("disclosure") >= min_disclosure)
        .checkpoint()
    )

    significant_cues = find_significant_cues(
        pii_docs, counts, corpus_bytes or 1
    ).checkpoint()
    doc_cues = pii_docs.select("document", F.inline(F.array_distinct("cues")))
    cue_hits = _salted_join(
        doc_cues, significant_cues, ["cue"], counts.withColumnRenamed("key", "cue")
    )
    risky_terms = (
        _salted_join(
            cooccurrences, disclosing_pairs.drop("count"), ["pair"], disclosing_pairs
        )
        .select(
            "document", "term", "kind", "disclosure", F.col("recurs").alias("credible")
        )
        .union(cue_hits.select("document", "term", "kind", F.lit(None), F.lit(True)))
        .groupBy("document", "term", "kind")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.bool_or("credible").alias("credible"),
        )
        .filter(F.col("credible") & F.col("disclosure").isNotNull())
        .groupBy("document", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .checkpoint()
    )

    # Terms inside an entity are masked with it, so they do not get separate spans.
    span_window = Window.partitionBy("document").orderBy("start")
    masked_until = F.max(F.when(F.col("kind") != "term", F.col("end"))).over(
        span_window
    )
    return (
        locate(
            pii_docs.join(risky_terms.hint("merge"), "document", "left_semi"),
            {"term": TERM},
        )
        .withColumn("term", F.xxhash64(F.lower("value")))
        .join(risky_terms.hint("merge"), ["document", "term"])
        .unionByName(entities, allowMissingColumns=True)
        .withColumn("masked_until", F.coalesce(masked_until, F.lit(0)))
        .filter((F.col("kind") == "term") & (F.col("start") >= F.col("masked_until")))
        .select("document", "value", "start", "end", "disclosure")
    )


def generalise_entities(
    entities: DataFrame, documents: int, max_disclosure: float
) -> DataFrame:
    """Return each mention with a ``replacement`` made of its kind and most specific safe group.

    A group from ``GENERALISATIONS`` discloses the fraction IC(group) / IC(entity) of the entity's
    information, and is safe if that is below ``max_disclosure``.
    """
    value = F.substring_index("entity", ":", -1)
    parent_groups = (
        F.when(
            F.col("kind") == kind,
            F.array(*(F.regexp_extract(value, p, 0) for p in patterns)),
        )
        for kind, patterns in GENERALISATIONS.items()
    )
    levels = F.concat(F.array("entity"), F.coalesce(*parent_groups, F.array()))
    mention_groups = entities.select("*", F.posexplode(levels).alias("level", "group"))
    group_counts = (
        mention_groups.select("group", "document", "copies")
        .distinct()
        .groupBy("group")
        .agg(F.sum("copies").alias("count"))
        .checkpoint()
    )
    mention_key = ["document", "kind", "start", "end"]
    information_content = -F.log(F.col("count") / documents)
    threshold = max_disclosure * F.max(information_content).over(
        Window.partitionBy(*mention_key)
    )
    return (
        _salted_join(mention_groups, group_counts, ["group"], group_counts)
        .withColumn(
            "safe_level", F.when(information_content < threshold, F.col("level"))
        )
        .groupBy(*mention_key)
        .agg(
            F.concat_ws(" ", F.upper("kind"), F.min_by("group", "safe_level")).alias(
                "label"
            )
        )
        .select(*mention_key, F.format_string("[%s]", "label").alias("replacement"))
    )


def sanitise(
    documents: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    name_groups: bool = False,
) -> DataFrame:
    """Add ``pii_spans`` and ``sanitised_text``, the text with each span replaced.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive) and ``replacement``. Spans are
    sorted in ``PII_KINDS`` order, then by start. An entity is replaced by its kind, such as
    ``[EMAIL]``. With ``name_groups`` it keeps its most specific domain or network whose disclosure
    is below ``generalise_at``, such as ``[IP 10.1.]``. A term is removed if its disclosure of an
    entity in the same document is at least ``remove_at``; otherwise it is generalised to
    ``[NUMBER]``, ``[NAME]`` or ``[WORD]`` if the disclosure is at least ``generalise_at``.
    Overlapping spans are replaced together. Documents without entities are never changed.

    A null text has no spans and stays null, and long texts are not truncated. Duplicate rows and
    null ids are processed like any other row and count as documents. Empty input gives an empty
    result. Existing ``pii_spans`` and ``sanitised_text`` columns are replaced; all other columns
    are preserved.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.drop("pii_spans", "sanitised_text")
    document_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias(
        "document"
    )
    texts = documents.select(document_key, "text")
    entities = find_entities(texts).checkpoint()
    terms = find_disclosing_terms(texts, entities, min(generalise_at, remove_at))

    replacement = (
        F.when(F.col("disclosure") >= remove_at, REDACTION_PLACEHOLDER)
        .when(F.col("value").rlike(r"\p{N}"), "[NUMBER]")
        .when(F.col("value").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    kind_order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", F.desc("end"), kind_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("kind", "start", "end", "replacement").alias("span")
    edit = F.struct("start", "clear_from", "replacement")
    if name_groups:
        masks = generalise_entities(entities, texts.count(), generalise_at)
    else:
        masks = entities.select(
            "document", "kind", "start", "end", F.format_string("[%s]", F.upper("kind"))
        ).toDF("document", "kind", "start", "end", "replacement")
    spans = (
        masks.union(
            terms.select("document", F.lit("term"), "start", "end", replacement)
        )
        .withColumn(
            "clear_from", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct(kind_order, span)))["span"].alias(
                "spans"
            ),
            F.sort_array(F.collect_list(edit)).alias("cuts"),
            F.max("end").alias("last_end"),
        )
    )

    def apply_replacements(chars: Column) -> Column:
        def render_segment(edit: Column) -> Column:
            unmasked = F.slice(
                chars, edit["clear_from"] + 1, edit["start"] - edit["clear_from"]
            )
            segment = F.concat(F.array_join(unmasked, ""), edit["replacement"])
            return F.when(edit["start"] >= edit["clear_from"], segment)

        suffix = F.substring("row.text", F.col("last_end") + 1, F.size(chars))
        return F.concat(F.array_join(F.transform("cuts", render_segment), ""), suffix)

    return (
        documents.select(document_key, F.struct("*").alias("row"))
        .join(spans, "document", "left")
        .select(
            "row",
            F.coalesce("spans", F.array()).alias("pii_spans"),
            F.when(F.col("spans").isNull(), F.col("row.text"))
            .otherwise(evaluate_once(F.split("row.text", ""), apply_replacements))
            .alias("sanitised_text"),
        )
        .select("row.*", "pii_spans", "sanitised_text")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document PII counts by kind and all spans as ``kind:start:end``, without text.

    ``base_sha256`` is a digest of the entity spans only, which do not depend on other documents.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("pii_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    entity_spans = F.filter("pii_spans", lambda span: span["kind"] != "term")
    return sanitise(documents).select(
        "doc_id",
        *map(count_spans, ENTITY_PATTERNS),
        F.sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        count_spans("term"),
    )
