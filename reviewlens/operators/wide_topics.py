"""Latent topic modeling for vocabularies too large for a term-by-term Gram matrix.

With 100,000 terms that matrix would take 80 GB. A thick-restart block Lanczos iteration finds its
top eigenvectors without materializing it: each pass multiplies a small block of vectors by the
document-term matrix and its transpose on the executors. Only these blocks are transferred, so
driver memory scales with terms times topics, regardless of the number of reviews.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import matrices
from reviewlens.operators import preprocessing, scaling, topics
from reviewlens.operators.training import SEED
from reviewlens.sources import storage

log = logging.getLogger(__name__)

# Extra vectors per block beyond the requested topics, to speed up convergence of the last topics.
OVERSAMPLING_VECTORS = 12
# Maximum subspace size in blocks, and the number of blocks of top Ritz vectors kept on restart.
MAX_BLOCKS, KEPT_BLOCKS = 4, 2
MAX_PASSES = 200


def compute_top_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return up to ``k`` positive eigenvalues, their eigenvectors as rows, and the pass count.

    ``multiply`` applies a positive semi-definite matrix to each row of a block. Iteration stops
    once every residual is below ``tolerance`` times its eigenvalue. The relative error of each
    eigenvalue is then at most ``tolerance``, and usually about ``tolerance`` squared.
    """
    block_size = min(k + OVERSAMPLING_VECTORS, size)
    basis = np.zeros((0, size))
    image = np.zeros((0, size))
    new_block = _orthonormalize(
        np.random.default_rng(SEED).normal(size=(block_size, size)), basis
    )
    for passes in range(1, MAX_PASSES + 1):
        basis = np.vstack([basis, new_block])
        image = np.vstack([image, multiply(new_block)])
        eigvals, rotation = np.linalg.eigh(basis @ image.T)
        eigvals = eigvals[::-1]
        rotation = rotation.T[::-1]
        eigvecs = rotation[:block_size] @ basis
        residuals = rotation[:block_size] @ image - eigvals[:block_size, None] * eigvecs
        noise_floor = max(eigvals[0] * size * np.finfo(float).eps, 1e-12)
        unconverged = np.linalg.norm(residuals, axis=1) > np.maximum(
            tolerance * eigvals[:block_size], noise_floor
        )
        if not unconverged[:k].any():
            nonzero = eigvals[: min(k, block_size)] > noise_floor
            return (
                eigvals[: len(nonzero)][nonzero],
                eigvecs[: len(nonzero)][nonzero],
                passes,
            )
        if len(basis) > (MAX_BLOCKS - 1) * block_size:
            restart_rotation = rotation[: KEPT_BLOCKS * block_size]
            basis = restart_rotation @ basis
            image = restart_rotation @ image
        new_block = _orthonormalize(residuals[unconverged], basis)
    raise ArithmeticError(f"The topics did not settle within {MAX_PASSES} passes.")


def _orthonormalize(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``rows`` against an orthonormal ``basis``, dropping dependent directions."""
    # The second pass reorthogonalizes to remove rounding error from the first.
    for _ in range(2):
        rows = matrices.normalize_rows(rows)
        rows -= rows @ basis.T @ basis
        eigvals, eigvecs = np.linalg.eigh(rows @ rows.T)
        nonzero = eigvals > 1e-10
        rows = (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])).T @ rows
    return rows


@dataclass(frozen=True)
class WideTopicModel:
    """Per-term ``idf`` and ``loadings``, with per-topic singular values and explained variances."""

    terms: pa.Table
    singular_values: list[float]
    explained_variances: list[float]
    reviews: int
    passes: int

    @classmethod
    def fit(
        cls, documents: DataFrame, k: int, max_terms: int, tolerance: float = 1e-3
    ) -> Self:
        """Fit up to ``k`` topics to a checkpointed DataFrame of ``row_id`` and ``terms``."""
        if k < 1 or max_terms < 1:
            raise ValueError("There must be at least one topic and one term.")
        sc = documents.sparkSession.sparkContext
        num_reviews = documents.count()
        vocabulary = (
            topics.build_vocabulary(documents, num_reviews, max_terms)
            .toArrow()
            .sort_by("term")
        )
        vocabulary, size = vocabulary.select(["term", "idf"]).combine_chunks(), len(
            vocabulary
        )
        if not size:
            empty_loadings = pa.array([], pa.list_(pa.float64()))
            return cls(
                vocabulary.append_column("loadings", empty_loadings),
                [],
                [],
                num_reviews,
                0,
            )

        def encode_tfidf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, term, weight = topics.compute_sparse_tfidf(
                    batch["terms"], vocabulary
                )
                sizes = np.bincount(row, minlength=len(batch))
                columns = (
                    matrices.to_list_array(values, sizes)
                    for values in (term.astype(np.int32), weight)
                )
                yield pa.record_batch(dict(zip(["term_nos", "weights"], columns)))

        tfidf_df = (
            documents.select("terms")
            .mapInArrow(encode_tfidf, "term_nos array<int>, weights array<double>")
            .checkpoint()
        )

        def multiply_gram(block: np.ndarray) -> np.ndarray:
            broadcast_block = sc.broadcast(block)

            def multiply_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> tuple[np.ndarray]:
                total = np.zeros_like(broadcast_block.value)
                for row, term, weight in map(_unpack_sparse_batch, batches):
                    for vector, acc in zip(broadcast_block.value, total):
                        projections = np.bincount(row, weight * vector[term])
                        acc += np.bincount(term, weight * projections[row], size)
                return (total,)

            (product,) = scaling.sum_over_partitions(tfidf_df, multiply_partition)
            broadcast_block.destroy()
            return product

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> tuple[np.ndarray, np.ndarray]:
            sums, sum_sq = np.zeros(size), np.zeros(1)
            for _, term, weight in map(_unpack_sparse_batch, batches):
                sums = sums + np.bincount(term, weight, size)
                sum_sq = sum_sq + weight @ weight
            return sums, sum_sq

        eigvals, eigvecs, passes = compute_top_eigenvectors(
            multiply_gram, size, k, tolerance
        )
        eigvecs = matrices.normalize_signs(eigvecs)
        sums, (sum_sq,) = scaling.sum_over_partitions(tfidf_df, compute_moments)
        variance = sum_sq - sums @ sums / num_reviews
        explained = (eigvals - (eigvecs @ sums) ** 2 / num_reviews) / (variance or 1)
        terms = vocabulary.append_column("loadings", matrices.from_matrix(eigvecs.T))
        return cls(
            terms, np.sqrt(eigvals).tolist(), explained.tolist(), num_reviews, passes
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write terms and their per-topic ranks to ``model``, and statistics to ``topics``."""
        ranks = pa.array([], pa.list_(pa.int32()))
        if len(self.terms):
            sort_keys = -np.rint(matrices.to_matrix(self.terms["loadings"]) * 1e9)
            positions = np.argsort(np.argsort(sort_keys, axis=0, kind="stable"), axis=0)
            ranks = matrices.from_matrix(positions.astype(np.int32) + 1)
        terms = spark.createDataFrame(self.terms.append_column("ranks", ranks))
        terms.write.parquet(f"{path}/model")
        stats = [
            (self.singular_values, self.explained_variances, self.reviews, self.passes)
        ]
        spark.createDataFrame(
            stats,
            "singular array<double>, explained array<double>, reviews long, passes int",
        ).coalesce(1).write.parquet(f"{path}/topics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        terms = (
            spark.read.parquet(f"{path}/model").drop("ranks").toArrow().sort_by("term")
        )
        return cls(terms, *spark.read.parquet(f"{path}/topics").first())

    def assign(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with the ``dominant_topic`` and its ``topic_score``."""
        return topics.assign_topics(documents, self.terms)


def _unpack_sparse_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    term = matrices.flatten_values(batch["term_nos"]).astype(np.intp)
    return (
        matrices.list_parent_indices(batch["term_nos"]),
        term,
        matrices.flatten_values(batch["weights"]),
    )


def wide_topic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    max_terms: int = 100_000,
) -> DataFrame:
    """Fit and save ``k`` topics over up to ``max_terms`` terms; return per-topic term weights.

    Each review's dominant topic is written to ``table``, alongside the model.
    """
    input_digest = storage.compute_input_digest(
        spark, data_dir, storage.STAGE_INPUTS["preprocessed"]
    )
    reviews = preprocessing.prepared_reviews(spark, data_dir, output_dir)
    documents = topics.build_topic_documents(reviews, data_dir)
    model = WideTopicModel.fit(documents, k, max_terms)

    base_dir = f"{output_dir or storage.create_scratch_dir(spark)}/wide_topics"
    version = storage.new_version_path(base_dir, input_digest)
    model.save(spark, version)
    model.assign(documents).write.parquet(f"{version}/table")
    report = {
        "reviews": model.reviews,
        "terms": len(model.terms),
        "topics": len(model.singular_values),
        "explained_variance": float(sum(model.explained_variances)),
        "passes": model.passes,
    }
    storage.write_report(spark, version, report)

    topic = F.col("topic")
    singular_value, explained_variance = (
        F.lit(values).cast("array<double>")[topic]
        for values in (model.singular_values, model.explained_variances)
    )
    return (
        spark.read.parquet(f"{version}/model")
        .select("term", "ranks", F.posexplode("loadings").alias("topic", "weight"))
        .select(
            topic,
            "term",
            "weight",
            F.col("ranks")[topic].alias("rank_no"),
            singular_value.alias("singular_value"),
            explained_variance.alias("explained_variance"),
        )
    )
