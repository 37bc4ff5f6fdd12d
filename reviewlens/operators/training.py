"""Data-parallel training and the linear classifier used by the sentiment and tagging jobs.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010): in each epoch, every
partition trains a local replica of the weights on its rows, and the replicas are averaged. Only the
weights are sent over the network, and their size is fixed by the model's vocabulary. Spark ML's
estimators are not used here because they do not expose the model between epochs.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import matrices
from reviewlens.operators import scaling
from reviewlens.sources import storage

SEED = 42

# Rows per replica: enough to learn from, but few enough to finish an epoch in reasonable time.
FEWEST_ROWS, MOST_ROWS = 1_000, 500_000
# Number of model replicas for inputs within those bounds. It is independent of cluster size, so
# the same input produces the same model on any cluster.
DEFAULT_NUM_REPLICAS = 8
MAX_LABELS = 500
BATCH_SIZE = 128
BIAS_FEATURE = "<always>"

# Updates the weights in place, given a partition's batches and the 1-based epoch number.
UpdateFn = Callable[[np.ndarray, Iterator[pa.RecordBatch], int], None]


def train_epochs(
    examples: DataFrame,
    key: Sequence[str],
    num_rows: int,
    weights: np.ndarray,
    update_fn: UpdateFn,
    passes: int,
) -> Iterator[np.ndarray]:
    """Yield the weights after each epoch over about ``num_rows`` examples with a unique ``key``.

    Each weight row is averaged only over the partitions that updated it, so updates for a rare
    word are not diluted by partitions that do not contain it.
    """
    storage.ensure_checkpoint_dir(examples.sparkSession)
    sc = examples.sparkSession.sparkContext
    num_partitions = max(
        min(DEFAULT_NUM_REPLICAS, num_rows // FEWEST_ROWS), num_rows // MOST_ROWS + 1
    )
    shuffled = (
        examples.repartition(num_partitions, *key)
        .sortWithinPartitions(F.xxhash64(*key))
        .drop(*key)
        .checkpoint()
    )
    for epoch in range(1, passes + 1):
        broadcast_weights = sc.broadcast(weights)

        def compute_weight_delta(
            batches: Iterator[pa.RecordBatch],
        ) -> tuple[np.ndarray, np.ndarray]:
            local_weights = broadcast_weights.value.copy()
            update_fn(local_weights, batches, epoch)
            local_weights -= broadcast_weights.value
            return local_weights, local_weights.any(axis=1, keepdims=True).astype(
                local_weights.dtype
            )

        total_delta, update_counts = scaling.sum_over_partitions(
            shuffled, compute_weight_delta
        )
        broadcast_weights.unpersist()
        weights = weights + total_delta / np.maximum(update_counts, 1)
        yield weights


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sum_updates_by_row(
    row_indices: np.ndarray, updates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique weight matrix ``row_indices`` and the sum of ``updates`` for each."""
    unique_rows, inverse = np.unique(row_indices, return_inverse=True)
    dim = updates.shape[-1]
    total = np.zeros(len(unique_rows) * dim, updates.dtype)
    np.add.at(
        total, (inverse[..., None] * dim + np.arange(dim)).ravel(), updates.ravel()
    )
    return unique_rows, total.reshape(-1, dim)


def count_labels(examples: DataFrame, column: str) -> dict[str, int]:
    """Count rows per label, raising ``InputError`` if there are no rows or too many labels."""
    label_counts = dict(
        examples.groupBy(column).count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise storage.InputError(
            f"'{column}' has more than {MAX_LABELS} distinct values to learn."
        )
    if not label_counts:
        raise storage.InputError(f"There is no row with a '{column}' to learn from.")
    return label_counts


@dataclass
class SoftmaxClassifier:
    """Multinomial logistic regression over named features, for text and token classification.

    ``weights`` has one row per feature, starting with the bias, and one column per label.
    """

    labels: list[str]
    features: pa.Array
    weights: np.ndarray

    @classmethod
    def fit_by_pass(
        cls,
        examples: DataFrame,
        key: Sequence[str],
        max_features: int,
        passes: int,
        learning_rate: float,
        labels: Sequence[str] | None = None,
        min_count: int = 2,
    ) -> list[Self]:
        """Fit on a checkpoint of ``key``, ``features`` and ``label``; return a model per epoch."""
        label_counts = count_labels(examples, "label")
        labels = list(labels or sorted(label_counts))
        top_features = (
            examples.select(F.explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .filter(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "feature")
            .limit(max_features - 1)
            .toArrow()
        )
        features = pa.array([BIAS_FEATURE, *top_features["feature"].to_pylist()])

        @F.arrow_udf("array<int>")
        def to_feature_indices(feature_lists: pa.Array) -> pa.Array:
            return matrices.to_list_array(*_encode_features(feature_lists, features))

        def update_weights(
            weights: np.ndarray, batches: Iterator[pa.RecordBatch], epoch: int
        ) -> None:
            _adagrad(weights, batches, learning_rate / epoch)

        label_idx = F.array_position(F.lit(labels), F.col("label")) - 1
        encoded = examples.select(
            *key,
            to_feature_indices("features").alias("features"),
            label_idx.alias("label"),
        )
        initial_weights = np.zeros((len(features), len(labels)), dtype=np.float32)
        epoch_weights = train_epochs(
            encoded,
            key,
            sum(label_counts.values()),
            initial_weights,
            update_weights,
            passes,
        )
        return [cls(labels, features, weights) for weights in epoch_weights]

    def probabilities(self, features: str) -> Column:
        """Return the probability of each label, in the order of ``labels``."""

        @F.arrow_udf("array<double>")
        def predict_proba(examples: pa.Array) -> pa.Array:
            return matrices.from_matrix(softmax(self.logits(examples)))

        return predict_proba(matrices.udf_input(features))

    def predict(self, features: str) -> Column:
        """Return the most probable label."""

        @F.arrow_udf("string")
        def predict_label(examples: pa.Array) -> pa.Array:
            return pa.array(self.labels).take(self.logits(examples).argmax(axis=1))

        return predict_label(matrices.udf_input(features))

    def logits(self, examples: pa.Array) -> np.ndarray:
        """Compute one logit per label for each feature list. Runs on the executors."""
        indices, sizes = _encode_features(examples, self.features)
        return (
            matrices.sum_rows_by_group(self.weights, indices, sizes)
            / np.sqrt(sizes)[:, None]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row to preserve feature order."""
        fields = {
            "labels": self.labels,
            "features": self.features,
            "weights": self.weights.ravel(),
        }
        row = {
            name: matrices.to_list_array(pa.array(values), [len(values)])
            for name, values in fields.items()
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        row = spark.read.parquet(path).toArrow()
        labels = row["labels"][0].as_py()
        features = row["features"][0].values
        return cls(
            labels,
            features,
            matrices.flatten_values(row["weights"]).reshape(-1, len(labels)),
        )


def _encode_features(
    feature_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's in-vocabulary feature indices, bias first, and their counts."""
    indices = _lookup_feature_indices(feature_lists.flatten(), vocabulary)
    sizes = np.bincount(
        matrices.list_parent_indices(feature_lists)[indices > 0],
        minlength=len(feature_lists),
    )
    return np.insert(indices[indices > 0], np.cumsum(sizes) - sizes, 0), sizes + 1


def _lookup_feature_indices(features: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each feature's vocabulary index, or 0 (the bias index) if it is unknown."""
    if not pa.types.is_integer(vocabulary.type):
        return pc.index_in(features, vocabulary).fill_null(0).to_numpy()
    # Zero-based integer IDs can index a lookup array, which avoids building a hash table per batch.
    feature_ids = vocabulary[1:].to_numpy()
    lookup = np.zeros(feature_ids.max(initial=0) + 2, np.int32)
    lookup[feature_ids] = np.arange(1, len(vocabulary))
    return lookup[features.fill_null(-1).to_numpy().clip(-1, len(lookup) - 1)]


def _adagrad(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch], learning_rate: float
) -> None:
    """Minimize log loss with mini-batch AdaGrad, which takes larger steps for rare features."""
    grad_sq_sum = np.full_like(weights, 0.1)
    for batch in batches:
        for start in range(0, len(batch), BATCH_SIZE):
            examples = batch.slice(start, BATCH_SIZE)
            features = examples["features"]
            sizes = matrices.list_sizes(features)
            active_features, col_idx = np.unique(
                matrices.flatten_values(features), return_inverse=True
            )
            inputs = np.zeros(
                (len(examples), len(active_features)), dtype=weights.dtype
            )
            np.add.at(
                inputs,
                (matrices.list_parent_indices(features), col_idx),
                sizes.repeat(sizes) ** -0.5,
            )
            error = softmax(inputs @ weights[active_features])
            error[np.arange(len(examples)), examples["label"].to_numpy()] -= 1
            gradient = inputs.T @ error
            grad_sq_sum[active_features] += gradient**2
            weights[active_features] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[active_features])
            )
