"""Classify document quality with a factorization machine (Rendle, 2010).

Each feature has a weight and a short latent vector, and pairwise interactions are dot products of these vectors.
The sum over all pairs is computed in linear time, as half the difference of a squared sum and a sum of squares.
Tasks train on shards of the examples, and Spark averages their parameters after each epoch (McDonald et al., 2010).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    limit_arrow_batch_size,
    counts_to_offsets,
    expand_group_indices,
)
from blotter.llm.examples import MAX_EXAMPLES, labelled_sample
from blotter.llm.expressions import text_or_empty
from blotter.llm.quality_features import (
    FEATURES_SCHEMA,
    METADATA_BUCKETS,
    STATISTICS,
    WORD_BUCKETS,
    build_character_class_lookup,
    metadata_buckets,
    text_features,
)
from blotter.operators.staging import stage

# Feature 0 is the bias term and is always 1. It is followed by the statistics, metadata and word features.
METADATA_OFFSET = 1 + len(STATISTICS)
WORD_OFFSET = METADATA_OFFSET + METADATA_BUCKETS
N_FEATURES = WORD_OFFSET + WORD_BUCKETS

# Clip standardized statistics so that a single outlier cannot dominate the score.
MAX_Z_SCORE = 5.0

EXAMPLES_PER_SHARD = 4096
PASSES = 3
STEPS_PER_PASS = 128
EXAMPLES_PER_STEP = 64
LEARNING_RATE = 0.3
PENALTY = 1e-4
INITIAL_SPREAD = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A row-major sparse matrix: the indices (`features`), `values` and per-row `counts` of its non-zero entries."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        output_rows, positions = expand_group_indices(self.counts[row_indices])
        entry_indices = (
            counts_to_offsets(self.counts)[row_indices][output_rows] + positions
        )
        return SparseRows(
            self.counts[row_indices],
            self.features[entry_indices],
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. `parameters` has one column per feature, with weights in row 0 and one row per latent factor."""

    parameters: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or overwrite `output_col` with the probability that a document is high quality, using its full `text`.

        Null text is scored as an empty string, and null metadata is treated as its own category. Rows are scored
        independently, including duplicates.
        """
        limit_arrow_batch_size(docs.sparkSession)
        class_lookup = build_character_class_lookup()

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            margins, _ = margins_and_sums(
                self.parameters, self.rows(text_features(texts, class_lookup), metadata)
            )
            return pa.array(_sigmoid(margins.astype(float)))

        return docs.withColumn(
            output_col,
            predict_probability(text_or_empty(), metadata_buckets(docs, self.metadata)),
        )

    def rows(self, features: pa.StructArray, metadata: pa.ListArray) -> SparseRows:
        """Build the sparse feature matrix. Each text's word features are L2-normalized."""
        statistics = (
            features.field("statistics")
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        z_scores = np.clip(
            (statistics - self.means) / self.deviations, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        dense = np.column_stack([np.ones(len(features)), z_scores])
        word_ids = features.field("words").flatten().to_numpy()
        metadata_ids = metadata.flatten().to_numpy()
        n_words = features.field("words").value_lengths().to_numpy()
        sizes = [
            np.full(len(dense), METADATA_OFFSET),
            metadata.value_lengths().to_numpy(),
            n_words,
        ]
        row_order = np.argsort(
            np.concatenate([expand_group_indices(counts)[0] for counts in sizes]),
            kind="stable",
        )
        feature_ids = np.concatenate(
            [
                expand_group_indices(sizes[0])[1],
                METADATA_OFFSET + metadata_ids,
                WORD_OFFSET + word_ids,
            ]
        )
        values = np.concatenate(
            [
                dense.ravel(),
                np.ones(len(metadata_ids)),
                np.repeat(n_words, n_words) ** -0.5,
            ]
        )
        return SparseRows(
            sum(sizes), feature_ids[row_order], values[row_order].astype(np.float32)
        )


def margins_and_sums(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's log-odds and its weighted sum per row of `parameters`, which the gradient reuses."""
    terms = parameters.take(rows.features, axis=1) * rows.values
    row_offsets = counts_to_offsets(rows.counts)[:-1]
    sums = np.add.reduceat(terms, row_offsets, axis=1)
    sums_of_squares = np.add.reduceat(np.square(terms[1:]).sum(axis=0), row_offsets)
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sums_of_squares) / 2, sums


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a quality model on the text and `metadata` columns of at most `max_examples` labelled document IDs.

    Training is deterministic and independent of input partitioning. Examples are deduplicated. With no training
    examples, the model scores every document 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = stage(
        _build_training_examples(docs, labels, label, metadata, max_examples)
    )
    statistics = [
        F.col("features.statistics")[index] for index in range(len(STATISTICS))
    ]
    means = F.array(
        *(F.round(F.coalesce(F.avg(stat), F.lit(0.0)), 6) for stat in statistics)
    )
    stddevs = F.array(
        *(
            F.round(F.greatest(F.stddev_pop(stat), F.lit(0.05)), 6)
            for stat in statistics
        )
    )
    n_examples, *moments = examples.agg(F.count("*"), means, stddevs).first()

    model = QualityModel(
        np.zeros((1 + rank, N_FEATURES), np.float32),
        *map(np.array, moments),
        tuple(metadata),
    )
    if not n_examples:
        return model
    model.parameters[1:] = np.random.default_rng(0).normal(
        0, INITIAL_SPREAD, (rank, N_FEATURES)
    )
    n_shards = math.ceil(n_examples / EXAMPLES_PER_SHARD)
    shards = examples.withColumn("shard", F.pmod("order", F.lit(n_shards)).cast("int"))
    for epoch in range(PASSES):
        model = _train_averaged_epoch(
            shards.repartitionById(n_shards, "shard"), model, epoch
        )
    return model


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    metadata: Sequence[str],
    max_examples: int,
) -> DataFrame:
    class_lookup = build_character_class_lookup()

    @F.arrow_udf(FEATURES_SCHEMA)
    def extract_features(texts: pa.Array) -> pa.Array:
        return text_features(texts, class_lookup)

    inputs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        metadata_buckets(docs, metadata).alias("metadata"),
    )
    sample = labelled_sample(inputs, labels, label, max_examples).distinct()
    sort_key = F.xxhash64("doc_id", "text", "metadata").alias("order")
    return sample.select(
        sort_key, "label", "metadata", extract_features("text").alias("features")
    )


def _train_averaged_epoch(
    examples: DataFrame, model: QualityModel, epoch: int
) -> QualityModel:
    """Train one epoch on each shard, then average each feature's parameters over the shards that contain it."""
    parameter_cols = [f"parameter_{row}" for row in range(len(model.parameters))]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        rows = model.rows(
            shard["features"].combine_chunks(), shard["metadata"].combine_chunks()
        )
        updated_parameters = _run_adagrad(
            model.parameters.copy(), rows, shard["label"].to_numpy(), epoch
        )
        feature_ids = np.unique(rows.features).astype(np.int32)
        return pa.table(
            [feature_ids, *updated_parameters.take(feature_ids, axis=1)],
            ["feature", *parameter_cols],
        )

    schema = ", ".join(["feature int", *(f"{name} float" for name in parameter_cols)])
    shard_parameters = examples.groupBy("shard").applyInArrow(train_shard, schema)
    feature_ids, *averages = (
        column.to_numpy()
        for column in shard_parameters.groupBy("feature")
        .avg(*parameter_cols)
        .toArrow()
        .columns
    )
    parameters = model.parameters.copy()
    parameters[:, feature_ids] = averages
    return replace(model, parameters=parameters)


def _run_adagrad(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray, epoch: int
) -> np.ndarray:
    """Run mini-batch AdaGrad on the logistic loss, with a learning rate that decays each epoch."""
    rng = np.random.default_rng(epoch)
    learning_rate = LEARNING_RATE / (1 + epoch)
    squared_gradients = np.full_like(parameters, 0.01)
    for batch_indices in rng.integers(
        len(labels), size=(STEPS_PER_PASS, EXAMPLES_PER_STEP)
    ):
        batch = rows.take(batch_indices)
        margins, sums = margins_and_sums(parameters, batch)
        errors = (
            np.repeat(
                (_sigmoid(margins) - labels[batch_indices]) / len(batch_indices),
                batch.counts,
            )
            * batch.values
        )
        partials = (
            np.repeat(sums, batch.counts, axis=1)
            - parameters.take(batch.features, axis=1) * batch.values
        )
        partials[0] = 1
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        gradient = (
            np.array([np.bincount(inverse, errors * partial) for partial in partials])
            + PENALTY * parameters[:, feature_ids]
        )
        squared_gradients[:, feature_ids] += np.square(gradient)
        parameters[:, feature_ids] -= (
            learning_rate * gradient / np.sqrt(squared_gradients[:, feature_ids])
        )
    return parameters


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
