"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Features use sublinear term frequency, 1 + log(count), without length normalisation, so a few insults weigh as
much in a long document as in a short one. Spark counts the n-grams by class, and MLlib fits the logistic regression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blotter.llm.batches import (
    GOLDEN_RATIO_64,
    code_points,
    distinct_per_text,
    limit_arrow_batch_size,
    to_list_array,
    counts_to_offsets,
    expand_group_indices,
)
from blotter.llm.examples import MAX_EXAMPLES, labelled_sample
from blotter.llm.expressions import text_or_empty
from blotter.operators.staging import stage

NGRAM_SIZES = range(3, 9)
HASH_BITS = 22

# Feature selection threshold on an n-gram's log-likelihood ratio against the label (Dunning, 1993): p = 0.00001.
MIN_ASSOCIATION = 19.5

# Counting holds all n-grams of its input in memory at once, so split each batch into this many slices.
SLICES_PER_BATCH = 8

# Examples are sparse across the corpus. Repartition them into fewer tasks, as each task shuffles its own count table.
EXAMPLES_PER_TASK = 8192

# Count tables are dense, so shuffle each as this many arrays rather than as one row per bucket.
COUNT_BLOCKS = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the selected n-gram hash `buckets`. Each weight is a coefficient times a log-count ratio."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that the full `text` is toxic.

        Null texts are treated as empty and scored by the intercept. Rows are scored independently, duplicates included.
        """
        limit_arrow_batch_size(docs.sparkSession)

        @F.arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = _build_feature_index(self.buckets)
            for texts in batches:
                features, values, counts = _extract_features(texts, feature_index)
                margins = self.intercept + np.bincount(
                    expand_group_indices(counts)[0],
                    values * self.weights[features],
                    len(texts),
                )
                yield pa.array(0.5 + 0.5 * np.tanh(margins / 2))

        return docs.withColumn(output_col, predict_probability(text_or_empty()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 1 << 15,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the texts of at most `max_examples` labelled ids, with an L2 `penalty` on the summed loss.

    If either class has no examples or no n-gram is informative, return an intercept-only model that predicts the
    smoothed fraction of toxic examples.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = labelled_sample(texts, labels, label, max_examples)
    examples = stage(
        sample.repartition(
            math.ceil(max_examples / EXAMPLES_PER_TASK), "doc_id"
        ).select("text", "label")
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    selected = (
        _select_informative_ngrams(examples, n_toxic, n_examples - n_toxic)
        .limit(max_features)
        .toArrow()
    )
    buckets, toxic_counts, clean_counts = (
        selected[name].to_numpy() for name in ("bucket", "in_toxic", "in_clean")
    )
    if not len(buckets):
        return ToxicityModel(
            buckets,
            np.zeros(0),
            float(np.log((n_toxic + 1) / (n_examples - n_toxic + 1))),
        )

    log_ratios = np.log((toxic_counts + 1) / (n_toxic + 2)) - np.log(
        (clean_counts + 1) / (n_examples - n_toxic + 2)
    )
    estimator = LogisticRegression(
        regParam=penalty / n_examples, standardization=False, maxIter=60, tol=1e-4
    )
    model = estimator.fit(stage(_scaled_vectors(examples, buckets, log_ratios)))
    return ToxicityModel(
        buckets, model.coefficients.toArray() * log_ratios, model.intercept
    )


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in `buckets`, or -1 if absent."""
    feature_index = np.full(1 << HASH_BITS, -1, dtype=np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _extract_features(
    texts: pa.Array, feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted feature indices, their values, and the number of features per text."""
    characters, lengths = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    # Map control characters to spaces so a word has the same leading n-grams at the start of a line as mid-line.
    characters = np.maximum(characters, ord(" ")).astype(np.uint64)
    ends = counts_to_offsets(lengths)[1:]
    text_idx = np.repeat(np.arange(len(texts)), lengths)
    hashes = characters * GOLDEN_RATIO_64
    matched_texts = []
    matched_features = []
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] ^ characters[size - 1 :]) * GOLDEN_RATIO_64
        if size in NGRAM_SIZES:
            features = feature_index[
                (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
            ]
            starts = np.flatnonzero(features >= 0)
            starts = starts[starts + size <= ends[text_idx[starts]]]
            matched_texts.append(text_idx[starts])
            matched_features.append(features[starts])
    matches = np.concatenate(matched_texts), np.concatenate(matched_features)
    features, frequencies, counts = distinct_per_text(*matches, len(texts))
    return features, 1 + np.log(frequencies), counts


def _select_informative_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return the n-gram buckets associated with the label, strongest first, with per-class document frequencies."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_buckets = np.arange(1 << HASH_BITS, dtype=np.int32)
        totals = np.zeros((2, 1 << HASH_BITS), dtype=np.int32)
        for batch in batches:
            slice_size = len(batch) // SLICES_PER_BATCH + 1
            for rows in (
                batch.slice(start, slice_size)
                for start in range(0, len(batch), slice_size)
            ):
                buckets, _, counts = _extract_features(rows["text"], all_buckets)
                flat_idx = buckets + (
                    np.repeat(rows["label"].to_numpy(), counts) << HASH_BITS
                )
                np.add.at(totals.ravel(), flat_idx, np.int32(1))
        for block, (clean_counts, toxic_counts) in enumerate(
            np.split(totals, COUNT_BLOCKS, axis=1)
        ):
            yield pa.record_batch(
                {
                    "block": [block],
                    "in_clean": [clean_counts],
                    "in_toxic": [toxic_counts],
                }
            )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        clean_counts, toxic_counts = (
            blocks[name].to_numpy().sum() for name in ("in_clean", "in_toxic")
        )
        nonzero = np.flatnonzero(clean_counts + toxic_counts)
        buckets = nonzero + blocks["block"][0].as_py() * len(clean_counts)
        return pa.table(
            {
                "bucket": buckets,
                "in_clean": clean_counts[nonzero],
                "in_toxic": toxic_counts[nonzero],
            }
        )

    partial_counts = examples.mapInArrow(
        count_ngrams, "block bigint, in_clean array<int>, in_toxic array<int>"
    )
    counts = partial_counts.groupBy("block").applyInArrow(
        merge_counts, "bucket bigint, in_clean int, in_toxic int"
    )
    association = _log_likelihood_ratio(
        F.col("in_toxic"), F.col("in_clean"), n_toxic, n_clean
    )
    return counts.where(association >= MIN_ASSOCIATION).orderBy(
        association.desc(), "bucket"
    )


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, n_toxic: int, n_clean: int
) -> Column:
    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return sum(
            n * F.log(F.greatest(n, F.lit(1)) / max(total, 1))
            for n in (doc_freq, total - doc_freq)
        )

    per_class_ll = log_likelihood(toxic_count, n_toxic) + log_likelihood(
        clean_count, n_clean
    )
    return 2 * (
        per_class_ll - log_likelihood(toxic_count + clean_count, n_toxic + n_clean)
    )


def _scaled_vectors(
    examples: DataFrame, buckets: np.ndarray, log_ratios: np.ndarray
) -> DataFrame:
    """Convert the examples to MLlib sparse vectors scaled by `log_ratios`, stored as (0, size, indices, values)."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(buckets)
        for batch in batches:
            features, values, counts = _extract_features(batch["text"], feature_index)
            header = np.zeros(len(batch), np.int8), np.full(
                len(batch), len(buckets), np.int32
            )
            entries = to_list_array(features.astype(np.int32), counts), to_list_array(
                values * log_ratios[features], counts
            )
            arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip((*header, *entries), fields)
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=fields)
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )
