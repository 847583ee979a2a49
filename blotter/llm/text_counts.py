"""Word, symbol and repetition counts for each text in a batch."""

import numpy as np
import pyarrow as pa

from blotter.llm.batches import (
    WordHashes,
    count_character_classes,
    mix64,
    counts_to_offsets,
    expand_group_indices,
)

COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
REPEAT_WORDS = 5


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNTS_SCHEMA` columns for each text.

    A duplicate line is a non-blank line equal to an earlier one. A word counts as repeated if it is part of a
    five-word window that occurs more than once in the text.
    """
    words = WordHashes(texts)
    classes = np.array(
        [(chr(code) in SYMBOLS) + 2 * (chr(code) in SPACES) for code in range(129)],
        dtype=np.uint8,
    )
    n_other_chars, n_symbols, _ = count_character_classes(texts, classes).T
    return {
        "n_words": words.counts,
        "word_chars": n_other_chars + n_symbols,
        "n_symbols": n_symbols,
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.to_pylist()]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    windows, counts = words.shingles(REPEAT_WORDS)
    text_idx, starts = expand_group_indices(counts)
    _, inverse, freqs = np.unique(
        windows + mix64(text_idx.astype(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    text_idx = text_idx[freqs[inverse] > 1]
    starts = starts[freqs[inverse] > 1]
    # Windows can overlap, so count only the words not covered by the previous repeated window.
    start_deltas = np.diff(
        counts_to_offsets(words.counts)[text_idx] + starts, prepend=-REPEAT_WORDS
    )
    return np.bincount(
        text_idx, np.minimum(start_deltas, REPEAT_WORDS), len(counts)
    ).astype(np.int64)
