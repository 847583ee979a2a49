"""Task-local sketches of shingle sets: MinHash labels, and bitmaps that give an upper bound on similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import (
    WordHashes,
    chain,
    to_list_array,
    counts_to_offsets,
    expand_group_indices,
)

# A label consists of a root (the hash of its leading MinHash values) and a tail (one byte per remaining value).
ROOT_DEPTH, TAIL_DEPTH = 5, 4

MIN_BITMAP_BITS, BITS_PER_SHINGLE = 1024, 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their word shingles have a Jaccard similarity of at least `min_percent`.

    ASCII letters are lowercased, and a text shorter than `shingle_words` words is a single shingle. `miss_rate` is the
    probability that a pair exactly at the threshold shares no root in any tree; it drops sharply as similarity rises.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 50 < self.min_percent < 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, min_percent must be 51 to 99, and miss_rate between 0 and 1."
            )

    @property
    def n_trees(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(1 - (self.min_percent / 100) ** ROOT_DEPTH)
        )

    def shingle_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        n_shared = len(left & right)
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)


class ShingleSets:
    """The distinct shingle hashes of each text in a batch, with the set cardinalities in `sizes`."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        hashes, counts = WordHashes(pc.ascii_lower(texts)).shingles(
            similarity.shingle_words
        )
        for shingles in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            shingles.sort()
        text_idx, positions = expand_group_indices(counts)
        is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
        self._hashes = hashes[is_first]
        self._text = text_idx[is_first]
        self._n_trees = similarity.n_trees
        self.sizes = np.bincount(self._text, minlength=len(texts))

    def labels(self) -> pa.ListArray:
        """Return each text's (`root`, `tail`) per tree, or no labels for an empty set. Trees do not share roots."""
        values = self._hashes.astype(np.uint32)
        starts = counts_to_offsets(self.sizes)[:-1][self.sizes > 0]
        shape = ROOT_DEPTH + TAIL_DEPTH, self._n_trees
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=math.prod(shape), dtype=np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        minhashes = minhashes.reshape(*shape, len(starts)).transpose(0, 2, 1)
        roots = np.arange(1, self._n_trees + 1, dtype=np.uint64)
        for level in minhashes[:ROOT_DEPTH]:
            roots = chain(roots, level.astype(np.uint64))
        tails = np.zeros(roots.shape, dtype=np.uint32)
        for level in minhashes[ROOT_DEPTH:]:
            tails = tails << 8 | level & 0xFF
        columns = roots.ravel().view(np.int64), tails.ravel().view(np.int32)
        labels = pa.StructArray.from_arrays(columns, ["root", "tail"])
        return to_list_array(labels, np.where(self.sizes > 0, self._n_trees, 0))

    def bitmaps(self) -> pa.ListArray:
        """Return one bitmap per text, with a power-of-two length. Each shingle toggles one bit."""
        n_bits = 1 << np.ceil(
            np.log2(np.maximum(BITS_PER_SHINGLE * self.sizes, MIN_BITMAP_BITS))
        ).astype(np.int64)
        offsets = counts_to_offsets(n_bits)
        bit_idx = offsets[self._text] + (
            self._hashes.view(np.int64) & n_bits[self._text] - 1
        )
        bits = np.bincount(bit_idx, minlength=offsets[-1]) % 2 == 1
        return to_list_array(np.packbits(bits).view(np.int64), n_bits // 64)


class BitmapFilter:
    """Prunes candidate pairs without reading their shingle sets (Sandes et al., 2020).

    Shared shingles cancel when two bitmaps are XORed, so the popcount is a lower bound on the size of the sets'
    symmetric difference. The filter has no false negatives.
    """

    def __init__(
        self, sizes: pa.Array, bitmaps: pa.ListArray, similarity: SimilarityConfig
    ):
        self._sizes = sizes.to_numpy()
        self._percent = similarity.min_percent
        self._blocks = bitmaps.flatten().to_numpy().view(np.uint64)
        self._widths = bitmaps.value_lengths().to_numpy()
        self._firsts = counts_to_offsets(self._widths)

    def possible_links(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass both the size filter and the bitmap filter."""
        size_mask = self._allows(
            left, right, np.abs(self._sizes[left] - self._sizes[right])
        )
        left, right = left[size_mask], right[size_mask]
        widths = np.minimum(self._widths[left], self._widths[right])
        pair_idx, block_idx = expand_group_indices(widths)
        xor_blocks = np.zeros(len(pair_idx), dtype=np.uint64)
        for rows in (left, right):
            positions = self._firsts[rows][pair_idx] + block_idx
            xor_blocks ^= self._blocks[positions]
            # XOR-fold the wider bitmap in half. For sets of similar size, widths differ by at most a factor of two.
            is_wider = (self._widths[rows] > widths)[pair_idx]
            xor_blocks[is_wider] ^= self._blocks[
                positions[is_wider] + widths[pair_idx[is_wider]]
            ]
        bitmap_mask = self._allows(
            left, right, np.bincount(pair_idx, np.bitwise_count(xor_blocks), len(left))
        )
        return left[bitmap_mask], right[bitmap_mask]

    def _allows(
        self, left: np.ndarray, right: np.ndarray, n_unshared: np.ndarray
    ) -> np.ndarray:
        return n_unshared * (100 + self._percent) <= (
            self._sizes[left] + self._sizes[right]
        ) * (100 - self._percent)


def iter_neighbour_pairs(
    n_following: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays pairing each row with its next `n_following` rows, one offset at a time."""
    rows = np.arange(len(n_following))
    for offset in range(1, int(n_following.max(initial=0)) + 1):
        rows = rows[n_following[rows] >= offset]
        yield rows, rows + offset
