"""Feature extraction for the quality classifier: hashed words, text statistics and hashed metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from blotter.llm.batches import (
    WordHashes,
    count_character_classes,
    distinct_per_text,
    to_list_array,
    expand_group_indices,
)

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10

CHARACTER_CLASSES = {
    "upper_case": str.isupper,
    "other_letters": str.isalpha,
    "digits": str.isdigit,
    "line_ends": "\n".__eq__,
    "spaces": str.isspace,
    "sentence_marks": ".,;:".__contains__,
    "exclamations": "!?".__contains__,
    "symbols": bool,
}
STATISTICS = (
    "length",
    "word_length",
    "repeated_words",
    "repeated_word_pairs",
    "stutter",
    *CHARACTER_CLASSES,
)

FEATURES_SCHEMA = "words array<int>, statistics array<float>"


def build_character_class_lookup() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to the index of its first match in `CHARACTER_CLASSES`."""
    predicates = list(CHARACTER_CLASSES.values())
    return np.array(
        [
            [predicate(chr(code)) for predicate in predicates].index(True)
            for code in range(1 << 16)
        ],
        dtype=np.uint8,
    )


def text_features(texts: pa.Array, class_lookup: np.ndarray) -> pa.StructArray:
    """Extract each text's distinct word buckets and `STATISTICS`. Ratios are square-rooted to spread small values."""
    words = WordHashes(pc.ascii_lower(texts))
    n_texts = len(texts)
    text_indices, positions = expand_group_indices(words.counts)
    buckets, _, n_buckets = distinct_per_text(
        text_indices, words.hashes % np.uint64(WORD_BUCKETS), n_texts
    )
    bigrams, n_bigrams = words.shingles(2)
    *_, n_distinct_bigrams = distinct_per_text(
        expand_group_indices(n_bigrams)[0], bigrams >> np.uint64(32), n_texts
    )
    n_adjacent_repeats = np.bincount(
        text_indices,
        (positions > 0) & (words.hashes == np.roll(words.hashes, 1)),
        n_texts,
    )
    class_counts = count_character_classes(texts, class_lookup)

    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(class_counts.sum(axis=1), 1)
    word_ratios = (
        np.column_stack(
            [
                words.counts - n_buckets,
                n_bigrams - n_distinct_bigrams,
                n_adjacent_repeats,
            ]
        )
        / n_words[:, None]
    )
    ratios = np.column_stack([word_ratios, class_counts / n_characters[:, None]])
    statistics = np.column_stack(
        [np.log(n_words), np.log(n_characters / n_words), np.sqrt(ratios)]
    )
    columns = [
        to_list_array(buckets.astype(np.int32), n_buckets),
        to_list_array(
            statistics.astype(np.float32).ravel(), np.full(n_texts, len(STATISTICS))
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["words", "statistics"])


def metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket. Numbers are first binned on a log2 scale, and null is its own category."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.select(name).schema[0].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double"))))
        return F.pmod(
            F.hash(F.lit(name), value.cast("string")), F.lit(METADATA_BUCKETS)
        )

    return F.array(*map(hash_column, columns)).cast("array<int>")
