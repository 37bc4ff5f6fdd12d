"""Five-stage pipeline that turns a raw ``documents`` table into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. Its result
is written to Parquet and read back, so losing an executor only reruns tasks of the current stage,
and every stage's output can be inspected afterwards.

All stages process texts without truncation and return an empty result for empty input. All but the
last preserve their input columns, even if the names collide with an operator's intermediate or
output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import duplicates, language, mixing, packing
from reviewlens.sources.storage import create_scratch_dir

# Each Arrow batch sent to Python is copied several times in off-heap memory, and Spark's default
# lets a batch of full texts grow to 64 MiB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 12 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless the session already configures one."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    Duplicate rows get the same score, so they are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return language.filter_by_language_score(docs, min_score=0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ID. Null counts as empty."""
    # Nest the row in a struct so input columns cannot collide with the operator's output columns.
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    return (
        duplicates.mark_exact_duplicates(
            docs.select("doc_id", "text", row_struct), keep="largest"
        )
        .filter(F.col("kept"))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates with SimHash, keeping the row with the smallest ID in each cluster.

    Uses 4-word shingles and a maximum Hamming distance of 4. Null texts and texts without words
    form a single cluster. Duplicate rows are reduced to one.
    """
    limit_arrow_batch_size(spark)
    return duplicates.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match the standard data mix.

    Rows are returned in mix order, and a document sampled twice yields two rows. Texts without
    words are dropped, null is treated as a separate source, and duplicate rows count individually.
    """
    counts_df = mixing.count_words(docs)
    return mixing.select_mixed_documents(
        docs, mixing.mix_blocks(counts_df, mixing.compute_source_targets(counts_df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and nulls, into sequences of at most 4,096 tokens.

    Returns one row per sequence, with its token IDs and each segment's document, piece and offset.
    Sorting by ``place`` puts the sequences in mix order.
    """
    limit_arrow_batch_size(spark)
    return packing.build_training_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to ``<output_dir>/<stage name>``, which must not exist yet. ``output_dir``
    defaults to a new directory under ``spark.checkpoint.dir``. Empty input gives an empty result.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
