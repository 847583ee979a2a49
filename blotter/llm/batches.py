"""Vectorised NumPy helpers for hashing words and shingles in an Arrow batch of texts on the executors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20

# Odd multipliers of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a byte limit on Arrow batches unless already configured: a worker uses many times the batch's memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    for multiplier in MIX_MULTIPLIERS:
        values = values ^ (values >> np.uint64(31))
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of `width` values to its hash (or minimum, with `np.minimum`) by window doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def distinct_per_text(
    text_idx: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct 32-bit `values`, their frequencies, and the distinct count per text."""
    pairs = np.sort(text_idx << 32 | values.astype(np.int64))
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    distinct = pairs[starts]
    return (
        distinct & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
        np.bincount(distinct >> 32, minlength=n_texts),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    encoded = "".join(texts.to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, dtype=np.uint32), pc.utf8_length(texts).to_numpy()


def count_character_classes(texts: pa.Array, class_lookup: np.ndarray) -> np.ndarray:
    """Count each text's characters by class. Code points past the end of `class_lookup` use its last entry."""
    characters, lengths = code_points(texts)
    n_classes = int(class_lookup.max()) + 1
    bin_idx = np.repeat(np.arange(len(texts)) * n_classes, lengths) + class_lookup.take(
        characters, mode="clip"
    )
    return np.bincount(bin_idx, minlength=len(texts) * n_classes).reshape(
        len(texts), n_classes
    )


class WordHashes:
    """Per-text word `counts` and flattened, ordered word `hashes` for non-null texts split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.counts = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self._firsts = counts_to_offsets(self.counts)
        delimited_words = pc.binary_join_element_wise(words.flatten(), "", " ")
        self._offsets = counts_to_offsets(pc.binary_length(delimited_words).to_numpy())
        self._bytes = bytes(delimited_words.buffers()[2] or b"") + bytes(8)
        self.hashes = self._hash_words()

    def passage(self, text_idx: int, start: int, end: int) -> bytes:
        """Return the words of a text in the range [`start`, `end`), each followed by one space."""
        word_offset = self._firsts[text_idx]
        return self._bytes[
            self._offsets[word_offset + start] : self._offsets[word_offset + end]
        ]

    def padded(self, pad_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes with `pad_width` zeros around each text, and each text's offset in the padded array."""
        hashes = np.insert(self.hashes, np.repeat(self._firsts, pad_width), 0)
        return hashes, self._firsts[:-1] + pad_width * np.arange(
            1, len(self.counts) + 1
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and their count per text. A shorter non-empty text yields one shingle."""
        hashes, text_offsets = self.padded(width - 1)
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_idx, start = expand_group_indices(counts)
        return rolling_reduce(hashes, width)[text_offsets[text_idx] + start], counts

    def _hash_words(self) -> np.ndarray:
        """Hash each word by mixing its 8-byte blocks and summing the results."""
        n_blocks = (np.diff(self._offsets) + 7) // 8
        word_idx, block_idx = expand_group_indices(n_blocks)
        start = self._offsets[word_idx] + 8 * block_idx
        excess_bits = 8 * np.maximum(start + 8 - self._offsets[word_idx + 1], 0).astype(
            np.uint64
        )
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        blocks = uint64_view[start] & (~np.uint64(0) >> excess_bits)
        return np.add.reduceat(
            mix64(blocks + (block_idx + 1).astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(n_blocks)[:-1],
        )
