"""An incremental search index that supports point-in-time queries as of any batch.

TF-IDF weights cannot be stored permanently, since each new review changes the IDF of its product's
terms. The index therefore stores raw counts, which are immutable, and frequencies, which are
additive. Each batch appends a segment with these tables:

    postings, term_counts             the batch's new texts only, bucketed by term
    vocabulary, documents, products   IDF, vector norms and sizes of the products that it changed

Earlier reviews are never reprocessed, and a search never shuffles stored postings by term. A
segment is committed once its report is written, so a failed batch can simply be retried.

A batch can also withdraw texts. Its frequencies are negative, and each text stays in ``documents``
as a tombstone with a null ``row_id``. That hides its postings and stops the next crawl from
re-adding it.

Each segment adds a file to every bucket, and the buckets keep growing. All postings and counts are
therefore periodically compacted into one part, with a bucket count that fits the current size.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import matrices
from reviewlens.functions.calendar import in_month, utc_month
from reviewlens.operators import preprocessing, questions, retrieval, scaling, topics
from reviewlens.sources import schemas, storage
from reviewlens.sources.buckets import BucketedTable

log = logging.getLogger(__name__)

# A term's postings are split into stripes of about this many reviews, so that the frequent terms of
# a popular product are spread over many buckets.
REVIEWS_PER_STRIPE = 100_000
# Target number of reviews per bucket, and the maximum bucket count that Spark allows.
REVIEWS_PER_BUCKET, MAX_BUCKETS = 200_000, 100_000
# Compact at the minimum segment count if they hold this share of all rows; always at the maximum.
MIN_LOOSE_SEGMENTS = 16
LOOSE_SHARE = 0.2
MAX_LOOSE_SEGMENTS = 256
# Maximum posting lists per task for a shuffle hash join; above this, use a sort-merge join.
LISTS_PER_TASK = 1_000_000

# Matches reviews that link to other sites, which shops commonly remove as advertising.
ADVERTISING_PATTERN = r"(?i)https?://|www\."

POSTINGS_SCHEMA = "posting_list string, text_id bigint, term_count int, written_in int"
TERM_COUNTS_SCHEMA = (
    "product_code string, term string, occurrences bigint, doc_count bigint"
)
STATE_SCHEMAS = {
    "products": "product_code string, documents bigint, terms bigint",
    "vocabulary": "product_code string, term string, idf double, stripes bigint",
    "documents": """product_code string, text_hash binary, text_id bigint, row_id bigint,
        length double""",
}

# A product's state is versioned by the segment that wrote it.
_STATE_KEYS = ["product_code", "segment"]
_FREQUENCY_COLUMNS = ("occurrences", "doc_count")
_TERM_FREQUENCY_SCHEMA = (
    "row_id bigint, product_code string, stripe bigint, term string, term_count int"
)


class Segment(NamedTuple):
    number: int
    period: int
    buckets: int
    batch_id: str
    folder: str

    @property
    def rows(self) -> int:
        return int(self.batch_id.split("x")[0])


class IndexLayout(NamedTuple):
    """The folders that hold all postings and counts, and the segments not yet compacted."""

    parts: list[str]
    buckets: int
    loose: Sequence[Segment]


@dataclass(frozen=True)
class IncrementalIndex:
    """An index stored in ``folder``. It starts with ``buckets`` buckets and adds more as it grows."""

    spark: SparkSession
    folder: str
    buckets: int = 64

    def segments(self) -> list[Segment]:
        """Return the committed segments, oldest first."""
        names = [
            path.split("/")[-1]
            for path in storage.list_completed_versions(self.spark, self.folder)
        ]
        split_names = (name.split("_") for name in names)
        return [
            Segment(*map(int, fields[:3]), fields[3], name)
            for fields, name in zip(split_names, names)
        ]

    def add(self, reviews: DataFrame, data_dir: str, period: int = 0) -> None:
        """Index a batch of raw reviews, using the word lists and translations in ``data_dir``.

        The result equals a full rebuild from all rows so far. An existing text is not reindexed,
        but takes a lower ``row_id`` if the batch has one. A batch with exactly the same rows as an
        earlier one is skipped. ``period`` is the time, in any unit, from which the batch is visible
        to searches; it is raised to at least that of the last batch, so past periods never change.
        """
        self._take(reviews, data_dir, period, withdraws=False)

    def withdraw(self, reviews: DataFrame, data_dir: str, period: int = 0) -> None:
        """Remove the texts of the given raw reviews, and all duplicates, from their products' indexes.

        The result equals an index built without them, whether they were added before or are added
        later. Only these texts are reprocessed, so ``data_dir`` must hold the word lists and
        translations that they were indexed with. This is a soft delete: searches of an earlier
        ``period`` still find them, and their postings stay on disk.
        """
        self._take(reviews, data_dir, period, withdraws=True)

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite all postings and counts as one part, with one sorted file per bucket.

        By default the bucket count grows to fit the row count. Postings keep their original segment
        number, so search results are unchanged, even for past periods. The new part is committed
        once its report is written, and the old ones are left in place. Do not add a batch while
        compaction is running.
        """
        if not (segments := self.segments()):
            return
        buckets = buckets or max(
            self.layout(segments).buckets, _required_bucket_count(segments)
        )
        timestamp = datetime.now(UTC).strftime(storage.VERSION_FORMAT)
        part = f"compacted/{len(segments):08}_{timestamp}_{buckets}"
        tables = {
            "postings": self._stored("postings", segments),
            "term_counts": self._term_counts(segments),
        }
        scaling.run_concurrently(
            self.spark,
            lambda name: self._bucketed(name, buckets).write(tables[name], part),
            tables,
        )
        report = {"segments": len(segments), "buckets": buckets}
        storage.write_report(self.spark, f"{self.folder}/{part}", report)
        log.info("Compacted the index: %s", report)

    def layout(self, segments: Sequence[Segment]) -> IndexLayout:
        """Locate the postings of ``segments``: the latest compaction plus any later segments."""
        parts = []
        num_compacted = 0
        buckets = segments[0].buckets if segments else self.buckets
        if compactions := storage.list_completed_versions(
            self.spark, f"{self.folder}/compacted"
        ):
            name = compactions[-1].split("/")[-1]
            parts, (num_compacted, buckets) = [f"compacted/{name}"], map(
                int, name.split("_")[::2]
            )
        uncompacted = segments[num_compacted:]
        return IndexLayout(
            parts + [segment.folder for segment in uncompacted], buckets, uncompacted
        )

    def search(self, routed_questions: DataFrame, k: int = 10) -> DataFrame:
        """Return one row per question and hit, adding ``rank_no``, ``row_id``, ``score``, ``documents``.

        A question with a ``period`` searches the batches up to that period; others search all of
        them. A question whose product has no reviews by then yields no rows. If fewer than ``k``
        reviews match, the results are padded with the product's first reviews at a score of 0.
        """
        storage.ensure_checkpoint_dir(self.spark)
        segments = self.segments()
        questions_df = (
            self._with_state(routed_questions, segments)
            .withColumn("wording", retrieval.wording("query_words"))
            .checkpoint()
        )
        segment_numbers = {
            row.segment for row in questions_df.select("segment").distinct().collect()
        }
        state_segments = [
            segment for segment in segments if segment.number in segment_numbers
        ]
        query_keys = [*_STATE_KEYS, "wording"]
        term_keys = [*_STATE_KEYS, "term"]
        queries = questions_df.select(query_keys).distinct()
        matched_terms = retrieval.query_terms(queries).join(
            self._read("vocabulary", state_segments), term_keys
        )
        query_weights = topics.compute_normalized_tfidf(
            matched_terms, query_keys
        ).checkpoint()

        documents = self._documents_in(
            questions_df.select(_STATE_KEYS).distinct(), state_segments
        )
        documents = documents.filter(F.col("row_id").isNotNull())
        query_vocabulary = (
            query_weights.select(*term_keys, "idf", "stripes").distinct().checkpoint()
        )
        postings = (
            self.postings_of(query_vocabulary, segments)
            .filter(F.col("written_in") <= F.col("segment"))
            .join(documents, [*_STATE_KEYS, "text_id"])
            .select(
                *term_keys,
                "row_id",
                (_raw_tfidf_weight() / F.col("length")).alias("weight"),
            )
            .checkpoint()
        )
        fallbacks = queries.join(
            retrieval.first_reviews(documents, _STATE_KEYS, k), _STATE_KEYS
        )
        fallbacks = fallbacks.withColumn("row_id", F.explode("first_ids"))
        hits = retrieval.top_reviews(
            query_weights, postings, fallbacks, _STATE_KEYS, k
        ).checkpoint()
        return questions_df.join(hits, query_keys).drop("wording", "segment")

    def weights(self) -> DataFrame:
        """Return the current TF-IDF weights of the index, one row per review and vocabulary term."""
        segments = self.segments()
        vocabulary, documents = (
            self._read(name, segments).join(
                self._newest(segments), _STATE_KEYS, "left_semi"
            )
            for name in ("vocabulary", "documents")
        )
        weight = (_raw_tfidf_weight() / F.col("length")).alias("weight")
        return (
            self.postings_of(vocabulary, segments)
            .join(
                documents.filter(F.col("row_id").isNotNull()), [*_STATE_KEYS, "text_id"]
            )
            .select("row_id", "term", "product_code", "idf", weight)
        )

    def postings_of(
        self, vocabulary: DataFrame, segments: Sequence[Segment]
    ) -> DataFrame:
        """Join each vocabulary row to its term's postings without shuffling the postings.

        If there are few terms, bucket pruning limits the scan to their buckets.
        """
        stripe = F.explode(F.sequence(F.lit(0), F.col("stripes") - 1))
        list_keys = vocabulary.withColumn("stripe", stripe).withColumn(
            "posting_list", _posting_list_key()
        )
        postings = self._stored("postings", segments)
        num_lists = vocabulary.agg(F.sum("stripes")).first()[0] or 0
        # Vocabularies grow with the index, so shuffle them to the buckets instead of broadcasting.
        join_hint = "merge"
        if num_lists <= scaling.MAX_PUSHED_KEYS * len(segments):
            postings = scaling.prefilter_by_keys(postings, list_keys, "posting_list")
        elif num_lists <= LISTS_PER_TASK * self.layout(segments).buckets:
            join_hint = "shuffle_hash"
        return postings.join(list_keys.hint(join_hint), "posting_list")

    def _take(
        self, reviews: DataFrame, data_dir: str, period: int, withdraws: bool
    ) -> None:
        storage.ensure_checkpoint_dir(self.spark)
        prior_segments = self.segments()
        row_count, digest = reviews.agg(
            F.count("*"), F.bit_xor(F.xxhash64("row_id"))
        ).first()
        batch_id = f"{row_count}x{(digest or 0) % 2**64:016x}" + "w" * withdraws
        if any(segment.batch_id == batch_id for segment in prior_segments):
            return
        period = max([period, *(segment.period for segment in prior_segments)])
        fields = (
            len(prior_segments),
            period,
            self.layout(prior_segments).buckets,
            batch_id,
        )
        timestamp = datetime.now(UTC).strftime(storage.VERSION_FORMAT)
        segment = Segment(*fields, "{:08}_{}_{}_{}_{}".format(*fields, timestamp))

        texts = self._merge_texts(reviews, prior_segments, withdraws).checkpoint()
        product_sizes = (
            texts.groupBy("product_code")
            .agg(
                F.count("row_id").alias("count"),
                # Include withdrawn texts so that no stripe that holds postings is ever dropped.
                F.ceil(F.count("*") / REVIEWS_PER_STRIPE).alias("stripes"),
                F.bool_or("changed").alias("changed"),
            )
            .filter(F.col("changed"))
            .drop("changed")
            .checkpoint()
        )
        texts = scaling.skew_safe_join(
            texts, product_sizes, ["product_code"], key_counts=product_sizes
        )
        self._write_counts(
            texts.filter(F.col("review").isNotNull()), data_dir, segment, withdraws
        )
        self._write_state(texts, product_sizes, [*prior_segments, segment])
        log.info(
            "%s %d rows as %s",
            "Withdrew" if withdraws else "Indexed",
            row_count,
            segment.folder,
        )
        if self._is_due([*prior_segments, segment]):
            self.compact()

    def _merge_texts(
        self, reviews: DataFrame, prior_segments: Sequence[Segment], withdraws: bool
    ) -> DataFrame:
        """Merge the batch with the indexed texts of its products.

        ``review`` is set only for texts being added or withdrawn. A text keeps the ``text_id`` under
        which it was indexed, even if its ``row_id`` decreases.
        """
        incoming = (
            preprocessing.deduplicate_reviews(
                reviews.select("row_id", "product_code", "review")
            )
            .withColumn("text_hash", F.unhex(F.sha2("review", 256)))
            .select(
                "product_code", "text_hash", F.col("row_id").alias("new_id"), "review"
            )
            .checkpoint()
        )
        products = incoming.select("product_code").distinct()
        existing = self._documents_in(
            self._newest(prior_segments).join(products, "product_code"), prior_segments
        )
        is_new = F.col("text_id").isNull()
        is_active = F.col("row_id").isNotNull()
        if withdraws:
            row_id = F.when(F.col("new_id").isNull(), F.col("row_id"))
            affects_counts = is_active & F.col("new_id").isNotNull()
        else:
            row_id = F.when(is_new | is_active, F.least("row_id", "new_id"))
            affects_counts = is_new
        return existing.join(incoming, ["product_code", "text_hash"], "full").select(
            "product_code",
            "text_hash",
            F.coalesce("text_id", "new_id").alias("text_id"),
            row_id.alias("row_id"),
            F.when(affects_counts, F.col("review")).alias("review"),
            (is_new | ~row_id.eqNullSafe(F.col("row_id"))).alias("changed"),
        )

    def _write_counts(
        self, texts: DataFrame, data_dir: str, segment: Segment, withdraws: bool
    ) -> None:
        stop_words = preprocessing.stop_words_or_default(self.spark, data_dir)
        stripe = F.pmod(F.xxhash64("text_id"), F.col("stripes")).alias("stripe")
        documents = (
            texts.select(
                F.col("text_id").alias("row_id"), "product_code", "review", stripe
            )
            .transform(scaling.spread, "row_id")
            .transform(preprocessing.readable_text, data_dir)
            .transform(topics.with_terms, "cleaned_text", stop_words)
            .select("row_id", "product_code", "stripe", "terms")
            .checkpoint()
        )
        postings = documents.mapInArrow(_count_terms, _TERM_FREQUENCY_SCHEMA).select(
            _posting_list_key().alias("posting_list"),
            F.col("row_id").alias("text_id"),
            "term_count",
            F.lit(segment.number).alias("written_in"),
        )
        postings_table = self._bucketed("postings", segment.buckets)
        postings_table.write(
            postings.limit(0) if withdraws else postings, segment.folder
        )
        if withdraws:
            counts = topics.count_product_terms(documents)
            counts = counts.withColumns(
                {name: -F.col(name) for name in _FREQUENCY_COLUMNS}
            )
        else:
            counts = _aggregate_term_counts(postings_table.read([segment.folder]))
        self._bucketed("term_counts", segment.buckets).write(counts, segment.folder)

    def _write_state(
        self, texts: DataFrame, product_sizes: DataFrame, segments: Sequence[Segment]
    ) -> None:
        path = f"{self.folder}/{segments[-1].folder}"
        latest = segments[-1:]
        counts = scaling.prefilter_by_keys(
            self._term_counts(segments), product_sizes, "product_code"
        )
        top_terms = topics.select_top_terms(
            counts, product_sizes, questions.MAX_INDEX_TERMS
        )
        top_terms.select("product_code", "term", "idf", "stripes").write.parquet(
            f"{path}/vocabulary"
        )
        vocabulary = self._read("vocabulary", latest)

        norms = (
            self.postings_of(vocabulary, segments)
            .groupBy("text_id")
            .agg(F.sqrt(F.sum(F.pow(_raw_tfidf_weight(), 2))).alias("length"))
        )
        vocabulary_sizes = vocabulary.groupBy("product_code").agg(
            F.count("*").alias("terms")
        )
        tables = {
            "documents": texts.select(
                "product_code", "text_hash", "text_id", "row_id"
            ).join(norms, "text_id", "left"),
            "products": product_sizes.withColumnRenamed("count", "documents")
            .join(vocabulary_sizes, "product_code", "left")
            .fillna(0, "terms"),
        }
        scaling.run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(f"{path}/{name}"),
            tables,
        )
        products = self._read("products", segments)
        current_products = products.join(
            self._newest(segments), _STATE_KEYS, "left_semi"
        )
        current_products.drop("segment").write.json(f"{path}/report")

    def _with_state(
        self, routed_questions: DataFrame, segments: Sequence[Segment]
    ) -> DataFrame:
        """As-of join each question to its product's state, adding ``segment`` and ``documents``."""
        last_visible = F.lit(len(segments) - 1)
        if "period" in routed_questions.columns:
            periods = F.lit([segment.period for segment in segments]).cast(
                "array<bigint>"
            )
            last_visible = (
                F.size(F.filter(periods, lambda period: period <= F.col("period"))) - 1
            )
        next_segment = F.lead("segment", default=len(segments))
        states = self._read("products", segments).withColumn(
            "replaced_by",
            next_segment.over(Window.partitionBy("product_code").orderBy("segment")),
        )
        return (
            routed_questions.withColumn("last_seen", last_visible)
            .join(states, "product_code")
            .filter(
                F.col("last_seen").between(F.col("segment"), F.col("replaced_by") - 1)
            )
            .select(*routed_questions.columns, "segment", "documents")
        )

    def _documents_in(
        self, states: DataFrame, segments: Sequence[Segment]
    ) -> DataFrame:
        documents = self._read("documents", segments)
        return scaling.skew_safe_join(
            documents, states.checkpoint(), _STATE_KEYS, "left_semi"
        )

    def _newest(self, segments: Sequence[Segment]) -> DataFrame:
        products = self._read("products", segments)
        return products.groupBy("product_code").agg(F.max("segment").alias("segment"))

    def _read(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        """Read a product state table from the given segments, adding a ``segment`` column."""
        if not segments:
            return self.spark.createDataFrame(
                [], f"{STATE_SCHEMAS[name]}, segment int"
            ).limit(0)
        paths = [f"{self.folder}/{segment.folder}/{name}" for segment in segments]
        folder = F.element_at(F.split("_metadata.file_path", "/"), -3)
        df = self.spark.read.schema(STATE_SCHEMAS[name]).parquet(*paths)
        return df.withColumn("segment", F.substring_index(folder, "_", 1).cast("int"))

    def _is_due(self, segments: Sequence[Segment]) -> bool:
        """Return whether the index needs compaction.

        Compactions are triggered by proportional growth, so their total cost is a small multiple of
        the last one's.
        """
        _, buckets, uncompacted = self.layout(segments)
        uncompacted_rows, total_rows = (
            sum(segment.rows for segment in group) for group in (uncompacted, segments)
        )
        threshold = (
            MIN_LOOSE_SEGMENTS
            if uncompacted_rows >= LOOSE_SHARE * total_rows
            else MAX_LOOSE_SEGMENTS
        )
        return (
            len(uncompacted) >= threshold
            or _required_bucket_count(segments) >= 2 * buckets
        )

    def _term_counts(self, segments: Sequence[Segment]) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _FREQUENCY_COLUMNS)
        return (
            self._stored("term_counts", segments)
            .groupBy("product_code", "term")
            .agg(*sums)
        )

    def _stored(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        parts, buckets, _ = self.layout(segments)
        return self._bucketed(name, buckets).read(parts)

    def _bucketed(self, name: str, buckets: int) -> BucketedTable:
        schema, bucket_keys = {
            "postings": (POSTINGS_SCHEMA, ["posting_list"]),
            "term_counts": (TERM_COUNTS_SCHEMA, ["product_code", "term"]),
        }[name]
        return BucketedTable(
            self.spark, self.folder, name, schema, bucket_keys, buckets
        )


def _required_bucket_count(segments: Sequence[Segment]) -> int:
    return min(
        sum(segment.rows for segment in segments) // REVIEWS_PER_BUCKET, MAX_BUCKETS
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and distinct term in its ``terms``, with the ``term_count``."""
    for batch in batches:
        tokens = batch["terms"].flatten().dictionary_encode()
        stride = len(tokens.dictionary) + 1
        pair_ids = (
            matrices.list_parent_indices(batch["terms"]) * stride
            + tokens.indices.to_numpy()
        )
        pair_ids, counts = np.unique(pair_ids, return_counts=True)
        text_indices, term_indices = np.divmod(pair_ids, stride)
        yield from (
            pa.table(batch)
            .drop_columns("terms")
            .take(text_indices)
            .append_column("term", tokens.dictionary.take(term_indices))
            .append_column("term_count", pa.array(counts, pa.int32()))
            .to_batches()
        )


def _posting_list_key() -> Column:
    """Combine product, stripe and term into one key, since Spark prunes buckets by one column only."""
    return F.concat_ws("/", "product_code", "stripe", "term")


def _aggregate_term_counts(postings: DataFrame) -> DataFrame:
    """Aggregate stored postings into term counts within their buckets, one row per stripe."""
    list_key = F.col("posting_list")
    suffix_length = F.length(F.substring_index(list_key, "/", -2)) + 1
    return (
        postings.groupBy(list_key)
        .agg(F.sum("term_count").alias("occurrences"), F.count("*").alias("doc_count"))
        .select(
            F.left(list_key, F.length(list_key) - suffix_length).alias("product_code"),
            F.substring_index(list_key, "/", -1).alias("term"),
            *_FREQUENCY_COLUMNS,
        )
    )


def _raw_tfidf_weight() -> Column:
    return F.col("term_count") * F.col("idf")


def _get_or_create_index(
    reviews: DataFrame, data_dir: str, output_dir: str | None, name: str
) -> IncrementalIndex:
    """Return the index for the current word lists. A new index is sized to fit ``reviews``."""
    spark = reviews.sparkSession
    word_lists_digest = storage.compute_input_digest(
        spark, data_dir, ["stop_words", "translations"]
    )
    folder = f"{output_dir or storage.create_scratch_dir(spark)}/{name}/of-{word_lists_digest}"
    buckets = max(
        reviews.count() // REVIEWS_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    return IncrementalIndex(spark, folder, min(buckets, MAX_BUCKETS))


def _update_monthly_index(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> IncrementalIndex:
    """Add any missing monthly batches of reviews to the stored index, and return it."""
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    index = _get_or_create_index(reviews, data_dir, output_dir, "growing_index")
    months = sorted(reviews.select(utc_month("scraped_at")).distinct().collect())
    for (month,) in months:
        index.add(reviews.filter(in_month("scraped_at", month)), data_dir, period=month)
    return index


def compact_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Update the incremental index, compact its segments, and return all its weights."""
    index = _update_monthly_index(spark, data_dir, output_dir)
    layout = index.layout(index.segments())
    if len(layout.parts) > 1 or buckets not in (None, layout.buckets):
        index.compact(buckets)
    return index.weights()


def withdraw_indexed_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Soft-delete moderated reviews from a stored search index, and return the remaining weights.

    ``withdrawn`` holds raw reviews, by default those containing a link. The index is separate from
    that of ``update_search_index``, and any missing texts are added to it first.
    """
    reviews = spark.read.schema(schemas.REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    if withdrawn is None:
        withdrawn = reviews.filter(F.col("review").rlike(ADVERTISING_PATTERN))
    index = _get_or_create_index(reviews, data_dir, output_dir, "moderated_index")
    index.add(reviews, data_dir)
    index.withdraw(withdrawn, data_dir)
    return index.weights()


def update_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each month's reviews to the stored index, and search every question as of its month."""
    index = _update_monthly_index(spark, data_dir, output_dir)
    questions_df = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    return (
        questions_df.dropDuplicates(["question_id"])
        .transform(
            questions.route, preprocessing.stop_words_or_default(spark, data_dir)
        )
        .filter(F.col("mode") != "none")
        .withColumn("period", utc_month("asked_at"))
        .transform(index.search)
        .select(
            "question_id",
            "rank_no",
            "row_id",
            "score",
            F.col("documents").alias("indexed_reviews"),
        )
    )
