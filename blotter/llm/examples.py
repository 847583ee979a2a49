"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 50_000


def is_held_out() -> Column:
    """Check whether `doc_id` is in the deterministic one-third evaluation holdout; false for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Join `docs` to a `label` of 0 or 1, sampling the `max_examples` labelled ids with the smallest hashes.

    Null ids and other label values are ignored, and conflicting labels resolve to 1. The limit keeps the labels
    small enough to broadcast, which avoids shuffling the text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return docs.join(
        F.broadcast(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)),
        "doc_id",
    )
