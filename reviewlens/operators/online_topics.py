"""A persisted online LDA topic model that learns from new reviews without rereading old ones.

The model holds a Dirichlet weight per topic and term: a prior plus the token counts assigned to the
topic. An update is a step of stochastic variational inference (Hoffman et al., 2013) whose step size
is the batch's share of all tokens, which is equivalent to adding the batch's expected counts to the
weights (Broderick et al., 2013). A ``retention`` below 1 decays old counts, increasing the step size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import matrices
from reviewlens.functions.calendar import in_month, utc_month
from reviewlens.operators import preprocessing, scaling, topics
from reviewlens.sources import deliveries, storage

# Number of passes per batch. Each recomputes the expected counts under the latest topic weights.
UPDATE_PASSES = 5
# Smoothing for the first pass: every term gets this fraction of its topic's mean weight. Without
# it, a topic could never pick up a term that it has not seen yet.
UPDATE_WEIGHT = 0.1

MODEL_SCHEMA = "term string, weights array<double>"
REPORT_SCHEMA = """
    version int, absorbed_records bigint, perplexity_before double, perplexity_after double"""


@dataclass(frozen=True)
class OnlineLda:
    terms: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        """Fit a model to checkpointed documents with batch LDA, which fixes the vocabulary."""
        terms, _, weights = topics.fit_lda(documents)
        return cls(terms, weights)

    def absorb(self, encoded_docs: DataFrame, retention: float = 1.0) -> Self:
        """Return the model updated with a batch of documents encoded by ``topics.number_terms``."""
        prior = 1 / len(self.weights)
        decayed_weights = prior + retention * (self.weights - prior)
        weights = decayed_weights + UPDATE_WEIGHT * decayed_weights.mean(
            axis=1, keepdims=True
        )
        for _ in range(UPDATE_PASSES if self.terms else 0):
            weights = decayed_weights + topics.compute_expected_counts(
                encoded_docs, weights
            )
        return replace(self, weights=weights)

    def perplexity(self, encoded_docs: DataFrame) -> float | None:
        """Return the per-token perplexity of the documents, or None if they have no known terms."""
        probabilities = self.weights / self.weights.sum(axis=1, keepdims=True)

        def sum_log_likelihood(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray]:
            totals = np.zeros(2)
            for batch in batches:
                term_ids = batch["term_nos"]
                mixtures, _, _ = topics.infer_topic_mixtures(term_ids, self.weights)
                mixtures = (mixtures / mixtures.sum(axis=1, keepdims=True))[
                    matrices.list_parent_indices(term_ids)
                ]
                token_probs = np.vecdot(
                    mixtures, probabilities.T[matrices.flatten_values(term_ids)]
                )
                totals += np.log(token_probs).sum(), len(token_probs)
            return (totals,)

        if not self.terms:
            return None
        ((log_likelihood, num_tokens),) = scaling.sum_over_partitions(
            encoded_docs.select("term_nos"), sum_log_likelihood
        )
        return math.exp(-log_likelihood / num_tokens) if num_tokens else None

    def save(self, spark: SparkSession, path: str) -> None:
        terms = pa.array(self.terms, pa.string())
        weights = matrices.from_matrix(self.weights.T)
        table = pa.table({"term": terms, "weights": weights})
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        table = spark.read.schema(MODEL_SCHEMA).parquet(path).toArrow().sort_by("term")
        weights = (
            matrices.to_matrix(table["weights"]).T if len(table) else np.zeros((1, 0))
        )
        return cls(table["term"].to_pylist(), weights)


def update_model_from_deliveries(
    records: DataFrame, data_dir: str, folder: str, retention: float = 1.0
) -> None:
    """Update the model in ``folder`` with delivered records and save it as a new version.

    Files processed by an earlier version are skipped; if no records remain, nothing is saved.
    Apart from the batch, only the saved model, the word lists and the translations are read.
    """
    spark = records.sparkSession
    storage.ensure_checkpoint_dir(spark)
    versions = storage.list_completed_versions(spark, folder)
    if not versions:
        raise storage.InputError(
            f"There is no saved topic model in {folder} to update."
        )
    processed_files = spark.read.schema("file_id bigint").parquet(
        *(f"{path}/files" for path in versions)
    )
    records = records.join(processed_files, "file_id", "left_anti").checkpoint()
    if not (record_count := records.count()):
        return

    model = OnlineLda.load(spark, f"{versions[-1]}/model")
    stop_words = preprocessing.stop_words_or_default(spark, data_dir)
    encoded_docs = (
        deliveries.lemmatized_records(records, data_dir)
        .transform(topics.with_terms, "lemmatized_text", stop_words)
        .transform(topics.number_terms, model.terms)
    )
    updated_model = model.absorb(encoded_docs, retention)
    previous_report = (
        spark.read.schema(REPORT_SCHEMA).json(f"{versions[-1]}/report").first()
    )
    report = {
        "version": previous_report.version + 1,
        "absorbed_records": previous_report.absorbed_records + record_count,
        "perplexity_before": model.perplexity(encoded_docs),
        "perplexity_after": updated_model.perplexity(encoded_docs),
    }
    _save_version(updated_model, records.select("file_id").distinct(), folder, report)


def _save_version(
    model: OnlineLda, files: DataFrame, folder: str, report: dict
) -> None:
    spark = files.sparkSession
    version_path = storage.new_version_path(folder)
    model.save(spark, f"{version_path}/model")
    files.write.parquet(f"{version_path}/files")
    storage.write_report(spark, version_path, report)


def update_lda_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: float = 1.0,
) -> DataFrame:
    """Update the saved topic model with each month of deliveries, and return all its versions.

    Version 0 is fitted to the ``reviews`` table, unless a model is already saved for that input.
    """
    output_dir = output_dir or storage.create_scratch_dir(spark)
    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS["preprocessed"]
    )
    folder = f"{output_dir}/lda_model/{input_digest}"
    records = deliveries.delivered_records(spark, data_dir, output_dir)
    if not storage.list_completed_versions(spark, folder):
        reviews = preprocessing.prepared_reviews(spark, data_dir, output_dir)
        model = OnlineLda.fit(topics.build_topic_documents(reviews, data_dir))
        initial_report = {"version": 0, "absorbed_records": 0}
        _save_version(model, records.select("file_id").limit(0), folder, initial_report)
    for (month,) in sorted(
        records.select(utc_month("delivered_at")).distinct().collect()
    ):
        batch = records.filter(in_month("delivered_at", month))
        update_model_from_deliveries(batch, data_dir, folder, retention)

    def read_all_versions(name: str, reader: DataFrameReader) -> DataFrame:
        df = reader.load(
            [
                f"{path}/{name}"
                for path in storage.list_completed_versions(spark, folder)
            ]
        )
        return df.withColumn(
            "folder", F.element_at(F.split("_metadata.file_path", "/"), -3)
        )

    reports = read_all_versions(
        "report", spark.read.format("json").schema(REPORT_SCHEMA)
    )
    topic_total = F.sum("weight").over(Window.partitionBy("folder", "topic"))
    return (
        read_all_versions("model", spark.read.format("parquet").schema(MODEL_SCHEMA))
        .select("folder", "term", F.posexplode("weights").alias("topic", "weight"))
        .withColumn("probability", F.col("weight") / topic_total)
        .join(reports, "folder")
        .select("version", "topic", "term", "probability", "absorbed_records")
    )
