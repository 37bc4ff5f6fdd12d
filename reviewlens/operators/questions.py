"""Answer shoppers' questions about a product using its reviews.

Each product has its own TF-IDF index, stored as rows in shared document, vocabulary and weighted
postings tables. The tables are partitioned by a hash bucket of the product, so a search reads
only the relevant buckets. Questions are deduplicated by product and query words before searching.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import preprocessing, retrieval, scaling, sentiment, topics
from reviewlens.sources import schemas, storage

MAX_INDEX_TERMS = 5_000
# Target reviews per index bucket, and a cap on the bucket count to keep directory listing fast.
REVIEWS_PER_BUCKET, MAX_BUCKETS = 100_000, 10_000
# Leading review IDs stored per product to pad search results; a larger k recomputes them.
FIRST_IDS = 20

INDEX_SCHEMAS = {
    "documents": """row_id bigint, product_code string, cleaned_text string, rating_score double,
        sentiment string""",
    "vocabulary": "product_code string, term string, idf double",
    "postings": "row_id bigint, term string, product_code string, idf double, weight double",
    "products": "product_code string, documents bigint, terms bigint, first_ids array<bigint>",
}

# Question types and the keywords that identify them.
QUESTION_TYPES = {
    "quality": ("how is", "quality", "good or bad", "worth"),
    "problem": ("problem", "issue", "defect", "complaint", "bad", "wrong"),
    "positive": ("good", "best", "pros", "advantage", "like", "love"),
    "negative": ("bad", "worst", "cons", "disadvantage", "dislike", "hate"),
    "recommendation": ("should i buy", "recommend", "worth buying", "good choice"),
    "comparison": ("better", "compared", "versus", "vs", "difference"),
}

# Product features a question can refer to and the keywords that identify them.
QUESTION_FEATURES = {
    "battery": ("battery", "backup", "charge", "charging", "power", "drain", "life"),
    "camera": ("camera", "photo", "picture", "image", "quality", "lens", "zoom"),
    "display": ("display", "screen", "brightness", "touch", "resolution", "panel"),
    "performance": (
        "performance",
        "speed",
        "fast",
        "slow",
        "lag",
        "smooth",
        "processor",
        "ram",
    ),
    "quality": ("quality", "build", "design", "material", "sturdy", "premium"),
    "price": ("price", "value", "money", "worth", "expensive", "cheap", "cost"),
    "delivery": ("delivery", "shipping", "package", "arrived", "received", "packaging"),
    "service": ("service", "customer", "support", "warranty", "replacement"),
}

# Question-specific stop words, removed from the search query.
QUESTION_WORDS = "what how is are does do can will should about the a an".split()

# Inputs that are not treated as questions when matched exactly.
EXIT_COMMANDS = ("", "exit", "quit", "q")

# Keywords that request a summary instead of individual reviews.
OVERVIEW_KEYWORDS = ("summary", "overall")

# Common shopper questions that apply to any product.
STANDARD_QUESTIONS = (
    "Does it hold its charge through a working day?",
    "Which defects or complaints keep coming up?",
    "What do owners love most about it?",
    "Is it good value for the money?",
    "Did the package arrive on time and undamaged?",
)

ANSWER_COLUMNS = (
    "answer_no question_type row_id score rating_score stars sentiment excerpt".split()
)

# Deduplication key: questions with the same product and query words share one query.
_QUERY_KEYS = ["product_code", "wording"]
_INDEX_INPUTS = ["reviews", "stop_words", "translations"]


class SearchIndex(NamedTuple):
    documents: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    products: DataFrame
    buckets: int

    def narrowed_to(self, questions: DataFrame) -> Self:
        """Prune the index to the buckets that contain the products in ``questions``."""
        if self.buckets == 1:
            return self
        bucket_rows = (
            questions.select(_product_bucket(self.buckets)).distinct().collect()
        )
        bucket_filter = F.col("bucket").isin([row.bucket for row in bucket_rows])
        return self._replace(
            **{
                name: getattr(self, name).filter(bucket_filter)
                for name in INDEX_SCHEMAS
            }
        )


def _product_bucket(buckets: int) -> Column:
    return (
        F.pmod(F.xxhash64("product_code"), F.lit(buckets)).cast("int").alias("bucket")
    )


# Question routing


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer mode, question type and query words for each question."""
    questions = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    return (
        questions.dropDuplicates(["question_id"])
        .transform(route, preprocessing.stop_words_or_default(spark, data_dir))
        .select("question_id", "mode", "question_type", "query_words")
    )


def route(questions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``question_type``, ``query_words`` and the answer ``mode`` to each question.

    The mode is 'summary' for an overview, 'detail' for individual reviews, and 'none' for empty
    input or an exit command.
    """
    normalized_text = F.col("asked")
    mode = (
        F.when(normalized_text.isin(*EXIT_COMMANDS), "none")
        .when(normalized_text.rlike("|".join(OVERVIEW_KEYWORDS)), "summary")
        .otherwise("detail")
    )
    question_type = F.coalesce(
        F.get(match_categories(normalized_text, QUESTION_TYPES), 0), F.lit("general")
    )
    words = text.words(F.translate(normalized_text, "_?", " "))
    return (
        questions.withColumn(
            "asked", text.strip(F.lower(F.coalesce("question", F.lit(""))))
        )
        .select(
            *questions.columns,
            mode.alias("mode"),
            question_type.alias("question_type"),
            F.filter(words, lambda word: ~word.isin(QUESTION_WORDS)).alias(
                "query_words"
            ),
        )
        .transform(
            preprocessing.blank_out_stop_words,
            "query_words",
            stop_words,
            ["question_id"],
        )
        .withColumn("query_words", F.array_compact("query_words"))
    )


def question_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product features mentioned in each question."""
    questions = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    features = match_categories(F.lower("question"), QUESTION_FEATURES)
    return questions.dropDuplicates(["question_id"]).select(
        "question_id", "product_code", features.alias("features")
    )


def match_categories(
    question: Column, category_keywords: Mapping[str, Sequence[str]]
) -> Column:
    """Return the categories with a keyword that is a substring of the question, in mapping order."""
    matches = [
        F.when(question.rlike("|".join(keywords)), name)
        for name, keywords in category_keywords.items()
    ]
    return F.array_compact(F.array(*matches))


# Search index


def build_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store a TF-IDF index of each product's reviews for reuse by later searches."""
    input_digest = storage.compute_input_digest(spark, data_dir, _INDEX_INPUTS)
    index_dir = f"{output_dir or storage.create_scratch_dir(spark)}/search_index"
    reviews = preprocessing.prepared_reviews(spark, data_dir)
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    index = write_index(
        reviews, stop_words, storage.new_version_path(index_dir, input_digest)
    )
    return index.postings.drop("bucket")


def write_index(reviews: DataFrame, stop_words: DataFrame, path: str) -> SearchIndex:
    """Index ``cleaned_text`` per product and write the index and a size report to ``path``."""
    spark = reviews.sparkSession
    storage.ensure_checkpoint_dir(spark)
    if "sentiment" not in reviews.columns:
        reviews = reviews.withColumn("sentiment", F.lit(None).cast("string"))
    review_details = reviews.select(
        "row_id", "product_code", "cleaned_text", "rating_score", "sentiment"
    )
    documents = scaling.checkpoint_and_clean_shuffles(
        topics.with_terms(review_details, "cleaned_text", stop_words)
    )
    vocabulary = topics.build_product_vocabularies(
        documents, MAX_INDEX_TERMS
    ).checkpoint()
    buckets = min(documents.count() // REVIEWS_PER_BUCKET + 1, MAX_BUCKETS)

    first_ids = retrieval.first_reviews(documents, ["product_code"], FIRST_IDS)
    vocabulary_sizes = vocabulary.groupBy("product_code").agg(
        F.count("*").alias("terms")
    )
    products = (
        documents.groupBy("product_code")
        .agg(F.count("*").alias("documents"))
        .join(first_ids, "product_code")
        .join(vocabulary_sizes, "product_code", "left")
        .fillna(0, "terms")
    )
    postings = topics.compute_product_tfidf(documents, vocabulary).drop(
        "reviews", "term_count"
    )
    tables = {
        "documents": (documents.drop("terms"), "row_id"),
        "vocabulary": (vocabulary.select("product_code", "term", "idf"), "term"),
        "postings": (postings, "term"),
        "products": (products, "product_code"),
    }

    def write_table(name: str) -> None:
        df, sort_column = tables[name]
        (
            df.select("*", _product_bucket(buckets))
            # Rebalancing colocates each bucket's rows but splits skewed buckets across tasks.
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "product_code", sort_column)
            .write.partitionBy("bucket")
            .parquet(f"{path}/{name}")
        )

    scaling.run_concurrently(spark, write_table, tables)
    spark.range(0, 1, 1, 1).select(F.lit(buckets).alias("buckets")).write.json(
        f"{path}/layout"
    )
    index = read_index(spark, path)
    index.products.select("product_code", "documents", "terms").write.json(
        f"{path}/report"
    )
    return index


def read_index(spark: SparkSession, path: str) -> SearchIndex:
    """Read the index that ``write_index`` wrote to ``path``."""
    tables = {
        name: spark.read.schema(f"{schema}, bucket int").parquet(f"{path}/{name}")
        for name, schema in INDEX_SCHEMAS.items()
    }
    (layout,) = spark.read.schema("buckets int").json(f"{path}/layout").collect()
    return SearchIndex(**tables, buckets=layout.buckets)


def stored_index(
    spark: SparkSession, data_dir: str, output_dir: str | None, with_tone: bool
) -> SearchIndex:
    """Load the index from ``output_dir``, building it if it is missing or its inputs have changed.

    Answers need review sentiment and plain searches do not, so each has a separate index.
    """
    index_name = "answer_index" if with_tone else "search_index"
    index_dir = f"{output_dir or storage.create_scratch_dir(spark)}/{index_name}"
    input_tables = [*_INDEX_INPUTS, "sentiment_lexicon"] if with_tone else _INDEX_INPUTS
    input_digest = storage.compute_input_digest(spark, data_dir, input_tables)
    if index_path := storage.find_current_version(spark, index_dir, input_digest):
        return read_index(spark, index_path)
    load_reviews = (
        sentiment.scored_reviews if with_tone else preprocessing.prepared_reviews
    )
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    reviews = load_reviews(spark, data_dir, output_dir)
    return write_index(
        reviews, stop_words, storage.new_version_path(index_dir, input_digest)
    )


# Search


def search_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most relevant reviews of the product for each question."""
    questions = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    return (
        questions.dropDuplicates(["question_id"])
        .transform(route, preprocessing.stop_words_or_default(spark, data_dir))
        .filter(F.col("mode") != "none")
        .transform(
            search, stored_index(spark, data_dir, output_dir, with_tone=False), k=10
        )
        .select("question_id", "rank_no", "row_id", "score")
    )


def search(
    questions: DataFrame, index: SearchIndex, k: int, with_reviews: bool = False
) -> DataFrame:
    """Return one row per routed question and hit, with ``rank_no``, ``row_id`` and ``score``.

    ``with_reviews`` adds the review's text, rating and sentiment. Adaptive query execution handles
    join skew from popular products, terms or reviews.

    If fewer than ``k`` reviews match, results are padded with the product's first reviews, scored 0.
    """
    storage.ensure_checkpoint_dir(questions.sparkSession)
    keyed_questions = questions.withColumn(
        "wording", retrieval.wording("query_words")
    ).checkpoint()
    queries = keyed_questions.select(*_QUERY_KEYS).distinct()
    index = index.narrowed_to(keyed_questions)

    first_ids = index.products
    if k > FIRST_IDS:
        first_ids = retrieval.first_reviews(index.documents, ["product_code"], k)
    fallback_hits = queries.join(
        _select_without_broadcast(first_ids, "product_code", "first_ids"),
        "product_code",
    )
    fallback_hits = fallback_hits.withColumn(
        "row_id", F.explode(F.slice("first_ids", 1, k))
    )
    weights, postings = _weights_and_postings(queries, index)
    hits = scaling.checkpoint_and_clean_shuffles(
        retrieval.top_reviews(weights, postings, fallback_hits, ["product_code"], k)
    )
    if with_reviews:
        review_details = _select_without_broadcast(
            index.documents, "row_id", "cleaned_text", "rating_score", "sentiment"
        )
        hits = hits.join(review_details, "row_id")
    return keyed_questions.join(_select_without_broadcast(hits, "*"), _QUERY_KEYS).drop(
        "wording"
    )


def _weights_and_postings(
    queries: DataFrame, index: SearchIndex
) -> tuple[DataFrame, DataFrame]:
    """Return unit query vectors over each product's vocabulary, and the postings of their terms."""
    join_keys = ["product_code", "term"]
    matched_terms = retrieval.query_terms(queries).join(
        _select_without_broadcast(index.vocabulary, *join_keys, "idf"), join_keys
    )
    weights = scaling.checkpoint_and_clean_shuffles(
        topics.compute_normalized_tfidf(matched_terms, _QUERY_KEYS)
    )
    # Most postings match no query term, so prune them with a Bloom filter before the shuffle.
    keyed_dfs = (
        df.withColumn("key", F.xxhash64(*join_keys)) for df in (index.postings, weights)
    )
    _, candidates = scaling.split_by_candidate_keys(*keyed_dfs, "key")
    postings = candidates.join(
        _select_without_broadcast(weights, *join_keys), join_keys, "left_semi"
    )
    return weights, scaling.checkpoint_and_clean_shuffles(
        postings.select(*join_keys, "row_id", "weight")
    )


def _select_without_broadcast(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` with a sort-merge join hint so that neither join side is broadcast.

    Spark estimates the size of an index from its compressed files, and of hits from their source
    questions. Both are many times larger than that once collected to the driver.
    """
    return df.select(*columns).hint("merge")


def search_effort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count, per product, the postings its questions match and those a search has to score."""
    questions = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    index = stored_index(spark, data_dir, output_dir, with_tone=False)
    storage.ensure_checkpoint_dir(spark)
    queries = (
        questions.dropDuplicates(["question_id"])
        .transform(route, preprocessing.stop_words_or_default(spark, data_dir))
        .filter(F.col("mode") != "none")
        .select("product_code", retrieval.wording("query_words").alias("wording"))
        .distinct()
    )
    posting_counts = retrieval.effort(
        *_weights_and_postings(queries, index), ["product_code"], k=10
    )
    return _select_without_broadcast(index.products, "product_code", "documents").join(
        posting_counts, "product_code"
    )


# Answers


def answer_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the answers stage: excerpts from up to five sentiment-matched reviews per question."""
    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS["answers"]
    )
    if output_dir is None:
        output_dir = storage.create_scratch_dir(spark)
        preprocessing.preprocess_reviews(spark, data_dir, output_dir)
        sentiment.score_review_sentiment(spark, data_dir, output_dir)
    stage, reviews = storage.load_latest_stage(
        spark, output_dir, storage.STAGE_ORDER, ["cleaned_text", "rating_score"]
    )
    questions = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)

    # Key the index on its source stage version, so changing the questions does not invalidate it.
    stage_version = (
        storage.find_current_stage_version(spark, output_dir, stage)
        .rpartition("/")[2]
        .partition("Z")[0]
    )
    cache_key = stage_version + storage.compute_input_digest(
        spark, data_dir, ["stop_words"]
    )
    index_dir = f"{output_dir}/stage_index"
    if index_path := storage.find_current_version(spark, index_dir, cache_key):
        index = read_index(spark, index_path)
    else:
        index = write_index(
            reviews, stop_words, storage.new_version_path(index_dir, cache_key)
        )

    answers_path = storage.new_version_path(f"{output_dir}/answers", input_digest)
    answers = detailed_answers(
        route(questions.dropDuplicates(["question_id"]), stop_words), index
    )
    answers.select("question_id", *ANSWER_COLUMNS).write.parquet(
        f"{answers_path}/table"
    )
    stored_answers = spark.read.parquet(f"{answers_path}/table")
    answered_count = F.count_if(F.col("answer_no") == 1).alias("questions_answered")
    stored_answers.agg(answered_count, F.count("*").alias("answers")).write.json(
        f"{answers_path}/report"
    )
    return stored_answers


def answer_standard_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    questions: Sequence[str] = STANDARD_QUESTIONS,
) -> DataFrame:
    """Answer a list of common questions for every product, with up to three reviews each."""
    index = stored_index(spark, data_dir, output_dir, with_tone=True)
    return (
        index.products.select("product_code")
        .withColumn("question", F.explode(F.lit(list(dict.fromkeys(questions)))))
        .withColumn("question_id", F.concat_ws(" ", "product_code", "question"))
        .transform(route, preprocessing.stop_words_or_default(spark, data_dir))
        .transform(detailed_answers, index, k=3)
        .select("product_code", "question", *ANSWER_COLUMNS)
    )


def detailed_answers(routed: DataFrame, index: SearchIndex, k: int = 5) -> DataFrame:
    """Return up to ``k`` reviews per 'detail' question, each with a two-sentence excerpt.

    Retrieves ``2 * k`` hits so that questions about strengths or problems can be filtered to
    reviews with the matching sentiment. If no hit matches, the sentiment filter is skipped.
    """
    hits = search(
        routed.filter(F.col("mode") == "detail"), index, 2 * k, with_reviews=True
    )
    question_type = F.col("question_type")
    target_sentiment = F.when(question_type == "positive", "positive").when(
        question_type.isin("negative", "problem"), "negative"
    )
    matches_sentiment = F.coalesce(F.col("sentiment") == target_sentiment, F.lit(False))
    question_window = Window.partitionBy("question_id")
    return (
        hits.withColumn("any_fits", F.bool_or(matches_sentiment).over(question_window))
        .filter(matches_sentiment | ~F.col("any_fits"))
        .withColumn(
            "answer_no", F.row_number().over(question_window.orderBy("rank_no"))
        )
        .filter(F.col("answer_no") <= k)
        .withColumns(
            {"stars": stars(F.col("rating_score")), "excerpt": _relevant_sentences(2)}
        )
        .drop("any_fits", "rank_no", "cleaned_text")
    )


def summary_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the ten most relevant reviews for each question that requests an overview."""
    questions = spark.read.schema(schemas.QUESTIONS).parquet(
        f"{data_dir}/questions.parquet"
    )
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    routed = route(questions.dropDuplicates(["question_id"]), stop_words)
    index = stored_index(spark, data_dir, output_dir, with_tone=True)
    return build_overview_answers(routed, index, stop_words)


def build_overview_answers(
    routed: DataFrame, index: SearchIndex, stop_words: DataFrame
) -> DataFrame:
    """Aggregate each 'summary' question's hits into statistics, seven keywords and three quotes."""
    summary_questions = routed.filter(F.col("mode") == "summary")
    hits = scaling.checkpoint_and_clean_shuffles(
        search(summary_questions, index, k=10, with_reviews=True)
    )

    words = F.filter(
        text.tokenize(F.col("cleaned_text")), lambda token: token.rlike(r"\A\w{4,}\z")
    )
    sort_key = F.struct(-F.col("count"), "first_use", "word")
    keywords = (
        hits.withColumn("words", words)
        .transform(
            preprocessing.blank_out_stop_words,
            "words",
            stop_words,
            ["question_id", "rank_no"],
        )
        .select(
            "question_id",
            "rank_no",
            F.posexplode(F.array_compact("words")).alias("place", "word"),
        )
        .groupBy("question_id", "word")
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct("rank_no", "place")).alias("first_use"),
        )
        .groupBy("question_id")
        .agg(
            F.slice(F.sort_array(F.collect_list(sort_key))["word"], 1, 7).alias(
                "key_words"
            )
        )
    )
    quote = F.concat(F.substring(_relevant_sentences(1), 1, 100), F.lit("...")).alias(
        "quote"
    )
    ranked_quote = F.when(F.col("rank_no") <= 3, F.struct("rank_no", quote))
    hit_stats = hits.groupBy("question_id", "question").agg(
        F.count("*").cast("int").alias("reviews"),
        F.avg("rating_score").alias("avg_rating"),
        *(
            F.count_if(F.col("sentiment") == c).cast("int").alias(c)
            for c in sentiment.SENTIMENTS
        ),
        F.sort_array(F.collect_list(ranked_quote))["quote"].alias("quotes"),
    )
    feedback = (
        F.when(F.col("positive") > F.col("negative"), "positive")
        .when(F.col("negative") > F.col("positive"), "negative")
        .otherwise("mixed")
    )
    return hit_stats.join(
        _select_without_broadcast(keywords, "*"), "question_id", "left"
    ).select(
        "question_id",
        match_categories(F.lower("question"), QUESTION_FEATURES).alias("features"),
        "reviews",
        "avg_rating",
        "positive",
        "neutral",
        "negative",
        feedback.alias("feedback"),
        F.coalesce("key_words", F.array()).alias("key_words"),
        "quotes",
    )


def _relevant_sentences(k: int) -> Column:
    """Build an excerpt of the ``k`` sentences matching the most ``query_words``, best first.

    A text with at most ``k`` sentences is returned whole, in its original order.
    """

    def score_sentence(sentence: Column, position: Column) -> Column:
        overlap = F.size(
            F.array_intersect(text.tokenize(sentence), F.col("query_words"))
        )
        return F.struct(
            (-overlap).alias("misses"),
            position.alias("place"),
            sentence.alias("sentence"),
        )

    def build_excerpt(sentences: Column) -> Column:
        top_k = F.slice(
            F.sort_array(F.transform(sentences, score_sentence))["sentence"], 1, k
        )
        return F.array_join(
            F.when(F.size(sentences) <= k, sentences).otherwise(top_k), " "
        )

    return text.evaluate_once(
        text.split_into_sentences(F.col("cleaned_text")), build_excerpt
    )


def stars(rating: Column) -> Column:
    """Format ``rating`` as five stars, one filled per whole point; null if the rating is null."""
    filled_count = F.when(rating > 5, 5).otherwise(F.floor(rating)).cast("int")
    return F.concat(
        F.repeat(F.lit("★"), filled_count), F.repeat(F.lit("☆"), 5 - filled_count)
    )
