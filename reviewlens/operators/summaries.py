"""Review summarization: extractive summaries, pros and cons, verdicts and text reports.

Sentence scores depend only on the text they belong to, so they are computed without a shuffle, one
Arrow batch at a time. Time and memory are linear in the length of the texts.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import matrices, text
from reviewlens.operators import annotation, preprocessing, sentiment, topics
from reviewlens.sources import product_files, storage

# PageRank damping factor, iteration limit and convergence tolerance.
DAMPING, MAX_STEPS, TOLERANCE = 0.85, 100, 1e-6

# Keywords that indicate a positive sentence.
POSITIVE_WORDS = """
    good great excellent amazing best perfect love awesome fantastic wonderful impressive
    outstanding superb brilliant nice beautiful solid smooth fast quality worth recommend
    satisfied happy
""".split()

# Keywords that indicate a negative sentence.
NEGATIVE_WORDS = """
    bad poor worst terrible horrible awful disappointing disappointed waste not issue problem
    broken defect useless slow cheap overpriced fail failed never dont cant wont hate
""".split()

# Leading filler words to strip, so that "the strap is great" and "strap is great" group together.
FILLER_PREFIX_PATTERN = "^(?:the|this|it|product) "

# Columns of the scored reviews required to build a report without topics.
REPORT_INPUT_COLUMNS = [
    "row_id",
    "product_code",
    "sentences",
    "rating_score",
    "compound",
    "sentiment",
]

REPORT_HEADINGS = {
    "overall": "OVERALL SUMMARY",
    "pros": "TOP PROS",
    "cons": "TOP CONS",
    "topics": "TOPIC SUMMARIES",
}


# Sentence scores and extractive summaries


def textrank_sentence_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-sentence TextRank scores for reviews with more than two sentences."""
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    return (
        score_by_textrank(
            preprocessing.prepared_reviews(spark, data_dir, output_dir), stop_words
        )
        .select("row_id", F.posexplode_outer("textrank").alias("sentence_no", "score"))
        .filter(F.col("sentence_no").isNotNull())
    )


def score_by_textrank(
    texts: DataFrame,
    stop_words: DataFrame,
    length: int = 2,
    row_key: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add a ``textrank`` array of sentence scores for texts with more than ``length`` sentences.

    Runs PageRank on the TF-IDF cosine similarity graph (Mihalcea and Tarau, 2004). With the
    L2-normalized sentence vectors as the rows of X, the similarity matrix is ``X @ X.T``.
    Multiplying by ``X.T`` and then by ``X`` avoids materializing sentence pairs.
    """

    @F.arrow_udf("array<double>")
    def textrank(words: pa.Array, word_counts: pa.Array) -> pa.Array:
        sentence_counts = matrices.list_sizes(word_counts)
        text_idx = matrices.list_parent_indices(word_counts)
        n = sentence_counts[text_idx]
        sentence_idx, term_ids = _encode_content_words(words, word_counts)
        stride = len(term_ids) + 1
        flat_idx, term_freq = np.unique(
            sentence_idx * stride + term_ids, return_counts=True
        )
        sentence_idx, term_ids = np.divmod(flat_idx, stride)
        tfidf = term_freq * (
            np.log((1 + n[sentence_idx]) / (1 + np.bincount(term_ids)[term_ids])) + 1
        )
        tfidf /= np.sqrt(np.bincount(sentence_idx, tfidf**2))[sentence_idx]

        def multiply_by_similarity(vector: np.ndarray) -> np.ndarray:
            term_totals = np.bincount(term_ids, tfidf * vector[sentence_idx])
            return np.bincount(sentence_idx, tfidf * term_totals[term_ids], len(n))

        degree = multiply_by_similarity(np.ones(len(n)))
        is_dangling = degree == 0
        degree = np.where(is_dangling, 1.0, degree)
        scores, unconverged = 1.0 / n, sentence_counts > 0
        for _ in range(MAX_STEPS):
            dangling_share = (
                np.bincount(text_idx, scores * is_dangling, len(sentence_counts))[
                    text_idx
                ]
                / n
            )
            new_scores = (
                DAMPING * (multiply_by_similarity(scores / degree) + dangling_share)
                + (1 - DAMPING) / n
            )
            delta = np.bincount(
                text_idx, np.abs(new_scores - scores), len(sentence_counts)
            )
            scores = np.where(unconverged[text_idx], new_scores, scores)
            unconverged &= delta >= sentence_counts * TOLERANCE
            if not unconverged.any():
                break
        return matrices.to_list_array(scores, sentence_counts)

    sentences_to_score = F.when(
        F.size("sentences") > length, F.col("sentences")
    ).otherwise(F.array())
    return (
        texts.withColumn(
            "words",
            F.transform(
                sentences_to_score, lambda sentence: text.words(sentence, min_length=2)
            ),
        )
        .withColumn("word_counts", F.transform("words", lambda words: F.size(words)))
        .withColumn("words", F.flatten("words"))
        .transform(preprocessing.blank_out_stop_words, "words", stop_words, row_key)
        .withColumn(
            "textrank", textrank(*map(matrices.udf_input, ("words", "word_counts")))
        )
        .drop("words", "word_counts")
    )


def frequency_sentence_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-sentence word frequency scores for reviews with more than two sentences."""
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    exploded_scores = F.posexplode(F.arrays_zip("word_counts", "frequency"))
    return (
        score_by_frequency(
            preprocessing.prepared_reviews(spark, data_dir, output_dir), stop_words
        )
        .select("row_id", exploded_scores.alias("sentence_no", "own"))
        .select(
            "row_id",
            "sentence_no",
            F.col("own.word_counts").alias("word_count"),
            F.col("own.frequency").alias("score"),
        )
    )


def score_by_frequency(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``word_counts`` and ``frequency`` arrays for reviews with more than two sentences.

    A sentence's score is the mean frequency of its words in the review. Stop words count as 0.
    """

    @F.arrow_udf("array<double>")
    def mean_frequency(words: pa.Array, word_counts: pa.Array) -> pa.Array:
        sentence_idx, term_ids = _encode_content_words(words, word_counts)
        lengths = matrices.flatten_values(word_counts)
        totals = np.bincount(
            sentence_idx, np.bincount(term_ids)[term_ids], len(lengths)
        )
        return matrices.to_list_array(
            totals / np.maximum(lengths, 1), matrices.list_sizes(word_counts)
        )

    def tokenize_without_punctuation(sentence: Column) -> Column:
        return F.filter(text.tokenize(sentence), lambda token: ~token.rlike("[.,!?]"))

    sentences_to_score = F.when(F.size("sentences") > 2, F.col("sentences")).otherwise(
        F.array()
    )
    return (
        reviews.withColumn(
            "words", F.transform(sentences_to_score, tokenize_without_punctuation)
        )
        .withColumn("word_counts", F.transform("words", lambda words: F.size(words)))
        .withColumn("words", F.flatten("words"))
        .transform(preprocessing.blank_out_stop_words, "words", stop_words)
        .withColumn(
            "frequency",
            mean_frequency(*map(matrices.udf_input, ("words", "word_counts"))),
        )
        .drop("words")
    )


def _encode_content_words(
    words: pa.Array, word_counts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-null word's sentence index and a term ID unique per (text, word) pair."""
    lengths = matrices.flatten_values(word_counts)
    flat_words = words.flatten()
    valid_mask = flat_words.is_valid().to_numpy(zero_copy_only=False)
    codes, vocabulary = matrices.factorize(flat_words.drop_null())
    text_term_keys = (
        matrices.list_parent_indices(words)[valid_mask] * len(vocabulary) + codes
    )
    return (
        np.arange(len(lengths)).repeat(lengths)[valid_mask],
        np.unique(text_term_keys, return_inverse=True)[1],
    )


def _top_sentences(scores: str, k: int) -> Column:
    """Concatenate up to ``k`` top-scoring ``sentences`` in text order; earlier ones win ties."""

    def mask_top_score(acc: Column, iteration: Column) -> Column:
        is_near_max = text.evaluate_once(
            F.array_max(acc),
            lambda max_score: F.transform(acc, lambda s: s >= max_score - 1e-9),
        )
        return text.evaluate_once(
            F.array_position(is_near_max, True) - 1,
            lambda top_idx: F.transform(
                acc, lambda score, idx: F.when(idx != top_idx, score)
            ),
        )

    # A null score marks a selected sentence. Short texts have no scores, so they are kept in full.
    masked_scores = F.aggregate(
        F.sequence(F.lit(1), F.lit(k)), F.col(scores), mask_top_score
    )
    selected = F.zip_with(
        "sentences",
        masked_scores,
        lambda sentence, score: F.when(score.isNull(), sentence),
    )
    return F.array_join(selected, " ")


def summarize_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summaries stage: two-sentence TextRank and frequency summaries of each review."""
    if output_dir is None:
        output_dir = storage.create_scratch_dir(spark)
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
    _, reviews = storage.load_latest_stage(
        spark, output_dir, storage.STAGE_ORDER, ["sentences"]
    )
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    summarized = (
        reviews.transform(score_by_textrank, stop_words)
        .transform(score_by_frequency, stop_words)
        .select(
            *reviews.columns,
            _top_sentences("textrank", 2).alias("summary_textrank"),
            _top_sentences("frequency", 2).alias("summary_frequency"),
        )
    )

    version_path = storage.new_version_path(f"{output_dir}/summaries")
    storage.write_stage(summarized, version_path)
    summaries = spark.read.parquet(f"{version_path}/table")
    summaries_agree = F.col("summary_textrank") == F.col("summary_frequency")
    report = summaries.agg(
        F.count("*").alias("reviews"),
        F.count_if(summaries_agree).alias("summaries_agree"),
    )
    report.write.json(f"{version_path}/report")
    return summaries.select(
        "row_id", "product_code", "summary_textrank", "summary_frequency"
    )


def topic_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a summary, review count, mean sentiment and mean rating per product and topic."""
    reviews = topics.stored_topics(spark, data_dir, output_dir, with_tone=True)
    if reviews is None:
        scored_reviews = sentiment.scored_reviews(spark, data_dir, output_dir)
        passthrough_cols = ["cleaned_text", "compound", "rating_score"]
        reviews = topics.assign_dominant_topics(
            scored_reviews, data_dir, passthrough_cols
        ).checkpoint()
    return summarize_topics(
        reviews, preprocessing.stop_words_or_default(spark, data_dir)
    )


def summarize_topics(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute metrics and an extractive summary per product and topic.

    The summary is the top five sentences from the five reviews with the highest topic score.
    """
    reviews = reviews.withColumnRenamed("dominant_topic", "topic")
    group_keys = ["product_code", "topic"]
    metrics = reviews.groupBy(*group_keys).agg(
        F.count("*").alias("reviews"),
        sentiment.avg_compound(),
        F.avg("rating_score").alias("avg_rating"),
    )
    # Round so that scores differing only by floating-point noise are treated as ties.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.rint(F.col("topic_score") * 1e6).desc(), "row_id"
    )
    texts = F.sort_array(F.collect_list(F.struct("rank_no", "cleaned_text")))[
        "cleaned_text"
    ]
    summaries = (
        reviews.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= 5)
        .groupBy(*group_keys)
        .agg(
            text.split_into_sentences(
                F.array_join(F.array_remove(texts, ""), " ")
            ).alias("sentences")
        )
        .transform(score_by_textrank, stop_words, 5, group_keys)
        .select(*group_keys, _top_sentences("textrank", 5).alias("summary"))
    )
    return metrics.join(summaries, group_keys)


# Pros and cons


def _extract_opinions(sentences: Column) -> Column:
    """Label sentences 'pro' or 'con' by positive versus negative keyword count, dropping ties."""

    def classify_sentence(sentence: Column, sentence_no: Column) -> Column:
        def build_opinion(hits: Column) -> Column:
            positive_hits = F.size(
                F.filter(hits, lambda token: token.isin(POSITIVE_WORDS))
            )
            negative_hits = F.size(hits) - positive_hits
            opinion = F.struct(
                sentence_no.alias("sentence_no"),
                F.when(positive_hits > negative_hits, "pro")
                .otherwise("con")
                .alias("kind"),
                sentence.alias("sentence"),
                positive_hits.alias("positive_hits"),
                negative_hits.alias("negative_hits"),
            )
            return F.when(positive_hits != negative_hits, opinion)

        hits = F.filter(
            text.tokenize(sentence),
            lambda token: token.isin(POSITIVE_WORDS + NEGATIVE_WORDS),
        )
        return text.evaluate_once(hits, build_opinion)

    return F.array_compact(F.transform(sentences, classify_sentence))


def with_opinions(
    scored_reviews: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace ``sentences`` with ``opinions`` and checkpoint the result for reuse by reports."""
    storage.ensure_checkpoint_dir(scored_reviews.sparkSession)
    review_opinions = scored_reviews.select(
        *REPORT_INPUT_COLUMNS,
        *passthrough_cols,
        _extract_opinions(F.col("sentences")).alias("opinions"),
    )
    return review_opinions.drop("sentences").checkpoint()


def _get_opinions_column(reviews: DataFrame) -> Column:
    return (
        _extract_opinions(F.col("sentences"))
        if "sentences" in reviews.columns
        else F.col("opinions")
    )


def pros_cons_sentences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per sentence classified as a pro or a con."""
    return (
        preprocessing.prepared_reviews(spark, data_dir, output_dir)
        .select(
            "row_id", "product_code", F.inline(_extract_opinions(F.col("sentences")))
        )
        .select(
            "row_id",
            "sentence_no",
            "product_code",
            "kind",
            "sentence",
            "positive_hits",
            "negative_hits",
        )
    )


def top_pros_cons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 15 most frequent pros and 15 most frequent cons for each product."""
    return rank_pros_cons(preprocessing.prepared_reviews(spark, data_dir, output_dir))


def rank_pros_cons(reviews: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent phrases per product and kind; earlier phrases win ties."""
    rank_window = Window.partitionBy("product_code", "kind").orderBy(
        F.desc("mentions"), "first"
    )
    return (
        reviews.select(
            "row_id", "product_code", F.inline(_get_opinions_column(reviews))
        )
        .withColumn("phrase", F.regexp_replace("sentence", FILLER_PREFIX_PATTERN, ""))
        .filter(F.length("phrase") > 10)
        .groupBy("product_code", "kind", "phrase")
        .agg(
            F.count("*").alias("mentions"),
            F.min(text.position_sort_key("sentence_no")).alias("first"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= k)
        .select("product_code", "kind", "rank_no", "phrase", "mentions")
    )


def feature_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return review sentiment and pro and con counts per product and mentioned feature."""
    return aggregate_feature_sentiment(
        sentiment.scored_reviews(spark, data_dir, output_dir)
    )


def aggregate_feature_sentiment(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate mentions, sentiment, ratings and pro and con counts by product and feature.

    Each review is pre-aggregated to one row per mentioned feature, so only one shuffle is needed.
    """
    features = F.filter("tokens", lambda token: token.isin(annotation.PRODUCT_FEATURES))

    def build_feature_rows(review: Column) -> Column:
        def compute_feature_metrics(feature: Column) -> Column:
            feature_opinions = F.filter(
                review["opinions"],
                lambda opinion: F.array_contains(opinion["words"], feature),
            )
            mentions = F.size(review["named"]) - F.size(
                F.array_remove(review["named"], feature)
            )
            return F.struct(
                feature.alias("feature"),
                mentions.alias("mentions"),
                feature_opinions["kind"].alias("kinds"),
            )

        return F.transform(F.array_distinct(review["named"]), compute_feature_metrics)

    opinions = F.transform(
        F.when(F.size("named") > 0, _get_opinions_column(scored_reviews)),
        lambda opinion: opinion.withField("words", text.tokenize(opinion["sentence"])),
    )
    feature_rows = F.inline(
        text.evaluate_once(
            F.struct("named", opinions.alias("opinions")), build_feature_rows
        )
    )
    return (
        scored_reviews.withColumn("named", features)
        .select("product_code", "compound", "rating_score", feature_rows)
        .groupBy("product_code", "feature")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("reviews"),
            sentiment.avg_compound(),
            F.avg("rating_score").alias("avg_rating"),
            F.sum(F.size(F.array_remove("kinds", "con"))).alias("pro_sentences"),
            F.sum(F.size(F.array_remove("kinds", "pro"))).alias("con_sentences"),
        )
    )


# Verdicts and reports


def recommendation_score(avg_rating: Column, avg_compound: Column) -> Column:
    """Return a 0-100 score: up to 50 points each for mean star rating and mean compound score."""
    return F.coalesce(avg_rating * 10, F.lit(0.0)) + (avg_compound + 1) * 25


def product_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the key metrics, recommendation score and verdict for each product."""
    return compute_product_verdicts(
        sentiment.scored_reviews(spark, data_dir, output_dir)
    )


def compute_product_verdicts(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate metrics per product and bucket them into tone, verdict and gauge labels."""
    score = recommendation_score(F.col("avg_rating"), F.col("avg_compound"))
    tone = (
        F.when(F.col("positive_pct") > 60, "overwhelmingly positive")
        .when(F.col("positive_pct") > 40, "mostly positive")
        .when(F.col("negative_pct") > 40, "mostly negative")
        .otherwise("mixed")
    )
    verdict = (
        F.when(score > 75, "Highly Recommended")
        .when(score > 60, "Recommended")
        .when(score > 40, "Consider with Caution")
        .otherwise("Not Recommended")
    )
    gauge = (
        F.when(score < 20, "Not Recommended")
        .when(score < 40, "Poor")
        .when(score < 60, "Fair")
        .when(score < 80, "Good")
        .otherwise("Excellent")
    )
    metrics = (
        scored_reviews.withColumn("kinds", _get_opinions_column(scored_reviews)["kind"])
        .groupBy("product_code")
        .agg(
            F.count("*").alias("total_reviews"),
            F.avg("rating_score").alias("avg_rating"),
            sentiment.avg_compound(),
            *sentiment.class_percentages(),
            F.sum(F.size(F.array_remove("kinds", "con"))).alias("pros"),
            F.sum(F.size(F.array_remove("kinds", "pro"))).alias("cons"),
        )
    )
    return metrics.select(
        *metrics.drop("pros", "cons").columns,
        score.alias("recommendation_score"),
        tone.alias("tone"),
        verdict.alias("verdict"),
        gauge.alias("gauge"),
        "pros",
        "cons",
    )


def product_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a text report per product: key metrics, top pros, top cons and topic summaries."""
    if output_dir is None:
        output_dir = storage.create_scratch_dir(spark)
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
        sentiment.score_review_sentiment(spark, data_dir, output_dir)
        topics.model_review_topics(spark, data_dir, output_dir)
    _, reviews = storage.load_latest_stage(
        spark,
        output_dir,
        ["sentiment", "topics"],
        ["sentences", "rating_score", "compound"],
    )

    version_path = storage.new_version_path(f"{output_dir}/reports")
    build_report_lines(reviews, data_dir).write.parquet(f"{version_path}/table")
    report_lines = spark.read.parquet(f"{version_path}/table")
    product_files.partitioned_writer(render_report_pages(report_lines)).text(
        f"{version_path}/text"
    )
    report_lines.agg(F.count_distinct("product_code").alias("products")).write.json(
        f"{version_path}/report"
    )
    return report_lines


def build_report_lines(reviews: DataFrame, data_dir: str) -> DataFrame:
    """Build each product's report lines by section, including topics if the reviews have them."""
    overall_lines = F.array(
        F.format_string("Total Reviews: %d", "total_reviews"),
        F.format_string(
            "Average Rating: %s/5.0", format_decimal(F.col("avg_rating"), 2)
        ),
        F.format_string(
            "Recommendation Score: %s/100",
            format_decimal(F.col("recommendation_score"), 1),
        ),
        F.format_string("Positive: %s%%", format_decimal(F.col("positive_pct"), 1)),
        F.format_string("Neutral: %s%%", format_decimal(F.col("neutral_pct"), 1)),
        F.format_string("Negative: %s%%", format_decimal(F.col("negative_pct"), 1)),
    )
    review_opinions = with_opinions(reviews)
    # Each row is one block of lines; blocks are numbered from 1 within a product's section.
    blocks = compute_product_verdicts(review_opinions).select(
        "product_code",
        F.lit("overall").alias("section"),
        F.lit(1).alias("block_no"),
        overall_lines.alias("lines"),
    )
    opinion_line = F.format_string("%d. [%dx] %s", "rank_no", "mentions", "phrase")
    blocks = blocks.union(
        rank_pros_cons(review_opinions).select(
            "product_code",
            F.concat("kind", F.lit("s")),
            "rank_no",
            F.array(opinion_line),
        )
    )
    if "dominant_topic" in reviews.columns:
        stop_words = preprocessing.stop_words_or_default(reviews.sparkSession, data_dir)
        topic_lines = F.array(
            F.format_string("Topic %d:", F.col("topic") + 1),
            F.format_string("Reviews: %d", "reviews"),
            F.format_string(
                "Avg Sentiment: %s", format_decimal(F.col("avg_compound"), 3)
            ),
            F.format_string(
                "Avg Rating: %s/5.0", format_decimal(F.col("avg_rating"), 2)
            ),
            F.format_string("Summary: %s", "summary"),
        )
        block_no = F.row_number().over(
            Window.partitionBy("product_code").orderBy("topic")
        )
        blocks = blocks.union(
            summarize_topics(reviews, stop_words).select(
                "product_code", F.lit("topics"), block_no, topic_lines
            )
        )
    line_no = (F.col("block_no") - 1) * F.size("lines") + F.col("place") + 1
    return blocks.select("*", F.posexplode("lines").alias("place", "line")).select(
        "product_code", "section", line_no.alias("line_no"), "line"
    )


def render_report_pages(lines: DataFrame) -> DataFrame:
    """Render each product's lines as one ``page`` of text with headings and separators."""
    section = F.col("section")
    heading = F.create_map(*map(F.lit, chain(*REPORT_HEADINGS.items())))[section]
    section_header = F.when(
        F.col("line_no") == 1, F.format_string(f"\n%s\n{'-' * 80}\n", heading)
    )
    indent = F.when((section == "topics") & ~F.col("line").startswith("Topic "), "  ")
    sortable_line = F.struct(
        F.array_position(F.lit(list(REPORT_HEADINGS)), section),
        "line_no",
        F.concat_ws("", section_header, indent, "line").alias("text"),
    )
    body = F.array_join(F.sort_array(F.collect_list(sortable_line))["text"], "\n")
    page = F.format_string(f"REVIEW REPORT: %s\n{'=' * 80}\n%s", "product_code", body)
    # Repartition explicitly: Spark sizes partitions by bytes, which would leave a single task
    # writing thousands of files, one per page.
    repartitioned = lines.repartition(
        product_files.get_num_tasks(lines.sparkSession), "product_code"
    )
    return repartitioned.groupBy("product_code").agg(page.alias("page"))


def format_decimal(number: Column, decimals: int) -> Column:
    """Format ``number`` to exactly ``decimals`` places, rounding half to even; null becomes 'n/a'.

    Casting to decimal first removes floating-point noise, so a mean that is exactly halfway
    rounds the same way regardless of summation order.
    """
    rounded = F.bround(number.try_cast("decimal(38, 12)"), decimals).cast("string")
    overflow_fallback = F.when(
        number.isNotNull(), F.format_string(f"%.{decimals}f", number)
    )
    return F.coalesce(rounded, overflow_fallback, F.lit("n/a"))
