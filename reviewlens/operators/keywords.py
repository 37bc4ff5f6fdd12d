"""Label texts by substring matching against a keyword table, including matches inside words.

Testing every keyword against every text would be a nested loop join. Instead, each keyword is
indexed by its anchor: its n-gram that is shared by the fewest keywords. The n-grams of the texts
are equi-joined to the anchors, and each candidate is verified at the offset that its anchor implies.
Matching operates on UTF-8 bytes, where a byte match is also a character match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import preprocessing, questions, scaling
from reviewlens.sources import schemas, storage

# An anchor uses the largest of these lengths that fits its keyword. Each length in use costs a pass
# over the text, while longer anchors produce fewer false positives.
NGRAM_LENGTHS = (1, 2, 3, 5, 8)
# Long texts are split into overlapping chunks that start this many bytes apart.
PIECE_BYTES = 1_024

KEYWORDS_SCHEMA = "place bigint, label string, keyword string"


def build_keyword_table(
    spark: SparkSession, keywords: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a DataFrame of label and keyword pairs, numbered in input order."""
    pairs = [
        (label, keyword)
        for label, label_keywords in keywords.items()
        for keyword in label_keywords
    ]
    return spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], KEYWORDS_SCHEMA
    )


def _ngram_hash(content: Column | str, start: Column, length: Column) -> Column:
    return F.xxhash64(F.substring(content, start, length)).alias("gram")


def select_anchors(keywords: DataFrame) -> DataFrame:
    """Return each distinct lowercased ``keyword`` with its anchor: ``gram``, ``length``, ``lead``."""
    keyword_bytes = F.col("keyword").cast("binary")
    keyword_length = F.length(keyword_bytes)
    ngram_length = F.col("length")
    anchor_length = F.array_max(
        F.filter(F.lit(list(NGRAM_LENGTHS)), lambda n: n <= keyword_length)
    )
    ngrams = (
        keywords.select(F.lower("keyword").alias("keyword"))
        .filter(keyword_length > 0)
        .distinct()
        .withColumn("length", anchor_length)
        .withColumn(
            "lead", F.explode(F.sequence(F.lit(0), keyword_length - ngram_length))
        )
        .select("*", _ngram_hash(keyword_bytes, F.col("lead") + 1, ngram_length))
        .checkpoint()
    )
    ngram_counts = ngrams.groupBy("gram").count().checkpoint()
    return (
        scaling.skew_safe_join(
            ngrams, ngram_counts, ["gram"], salt_by=["keyword"], key_counts=ngram_counts
        )
        .groupBy("keyword", "length")
        .agg(F.min(F.struct("count", "gram", "lead")).alias("rarest"))
        .select("keyword", "length", "rarest.gram", "rarest.lead")
    )


def find_keywords(
    texts: DataFrame, keywords: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per text ``key`` and lowercased ``keyword`` found in its ``text``.

    If the anchors fit the broadcast limit, they are broadcast and only matches are shuffled.
    Otherwise they are joined to the n-grams with a salted join, and the candidates are joined back
    to their text chunks.
    """
    storage.ensure_checkpoint_dir(texts.sparkSession)
    anchors = select_anchors(keywords).checkpoint()
    length_stats = anchors.agg(
        F.collect_set("length"), F.max(F.octet_length("keyword"))
    )
    ngram_lengths, max_keyword_bytes = length_stats.first()
    chunk_keys = [*key, "piece_start"]
    chunk_starts = F.sequence(F.lit(1), F.length("content"), F.lit(PIECE_BYTES))
    chunk_length = PIECE_BYTES + (max_keyword_bytes or 1) - 1
    chunks = (
        texts.select(*key, F.lower("text").cast("binary").alias("content"))
        .filter(F.length("content") > 0)
        .withColumn("piece_start", F.explode(chunk_starts))
        .select(
            *chunk_keys,
            F.substring("content", F.col("piece_start"), chunk_length).alias("content"),
        )
    )

    def explode_ngrams(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "size", F.explode(F.lit(sorted(ngram_lengths)).cast("array<int>"))
            )
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("content"))))
            .select(
                *df.columns, "at", _ngram_hash("content", F.col("at"), F.col("size"))
            )
        )

    anchors = anchors.drop("length")
    if scaling.fits_broadcast(anchors):
        candidates = explode_ngrams(chunks).join(F.broadcast(anchors), "gram")
    else:
        chunks = chunks.checkpoint()
        ngrams = explode_ngrams(chunks).drop("content")
        candidates = scaling.skew_safe_join(
            ngrams, anchors, ["gram"], salt_by=chunk_keys
        ).join(chunks, chunk_keys)
    keyword_bytes = F.col("keyword").cast("binary")
    start = F.col("at") - F.col("lead")
    is_match = (start > 0) & (
        F.substring("content", start, F.length(keyword_bytes)) == keyword_bytes
    )
    return candidates.filter(is_match).select(*key, "keyword").distinct()


def label_texts(texts: DataFrame, keywords: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per text and matching ``label``, with ``label_no`` and the ``keywords`` found.

    ``keywords`` follows ``KEYWORDS_SCHEMA`` and can be any size. Matching is case-insensitive. A
    label's keywords are deduplicated and ordered by ``place``, and a text's labels are numbered by
    their lowest ``place`` in the whole table. Null texts and null or empty keywords match nothing.
    """
    storage.ensure_checkpoint_dir(texts.sparkSession)
    # Wrap the label in a struct: null is a valid label, but a null join key would never match.
    keywords = keywords.select(
        "place", F.struct("label").alias("named"), "keyword"
    ).checkpoint()
    labels = (
        keywords.groupBy("named").agg(F.min("place").alias("first_place")).checkpoint()
    )
    label_keywords = keywords.groupBy("named", F.lower("keyword").alias("keyword")).agg(
        F.min("place").alias("place")
    )
    label_keywords = scaling.skew_safe_join(
        label_keywords, labels, ["named"], salt_by=["keyword"]
    ).checkpoint()
    matches = find_keywords(texts, keywords, key).checkpoint()
    sorted_keywords = F.sort_array(F.collect_list(F.struct("place", "keyword")))[
        "keyword"
    ]
    label_no = F.row_number().over(
        Window.partitionBy(*key).orderBy("first_place", "named")
    )
    return (
        scaling.skew_safe_join(matches, label_keywords, ["keyword"], salt_by=key)
        .repartition(*key)
        .groupBy(*key, "first_place", "named")
        .agg(sorted_keywords.alias("keywords"))
        .select(*key, "named.label", label_no.alias("label_no"), "keywords")
    )


def match_keyword_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keywords: DataFrame | None = None,
) -> DataFrame:
    """Label all reviews and questions using a keyword table, such as features, themes or a watchlist.

    The default table holds the product features used for question routing, then the entity names.
    """
    if keywords is None:
        features = build_keyword_table(spark, questions.QUESTION_FEATURES)
        entity_names = spark.read.schema(schemas.ENTITY_NAMES).parquet(
            f"{data_dir}/entity_names.parquet"
        )
        shifted_position = F.col("place") + sum(
            map(len, questions.QUESTION_FEATURES.values())
        )
        numbered_names = scaling.add_global_row_number(
            entity_names, ["phrase"], "place"
        )
        keywords = features.union(
            numbered_names.select(shifted_position, "entity_type", "phrase")
        )
    questions_df = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    questions_df = questions_df.dropDuplicates(["question_id"])
    reviews = preprocessing.prepared_reviews(spark, data_dir, output_dir)
    key = ["source", "text_id", "product_code"]
    texts = (
        questions_df.select(
            F.lit("question"), "question_id", "product_code", "question"
        )
        .union(reviews.select(F.lit("review"), "row_id", "product_code", "review"))
        .toDF(*key, "text")
    )

    version_path = storage.new_version_path(
        f"{output_dir or storage.create_scratch_dir(spark)}/keyword_labels"
    )
    label_texts(texts, keywords, key).select(
        "source", "text_id", "label", "product_code", "label_no", "keywords"
    ).write.parquet(f"{version_path}/table")
    result = spark.read.parquet(f"{version_path}/table")
    result.groupBy("source", "label").agg(F.count("*").alias("texts")).write.json(
        f"{version_path}/report"
    )
    return result
