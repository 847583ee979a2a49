"""Substring deduplication by compacting the De Bruijn graph of the corpus.

Each word k-gram is an edge between two nodes: its first k - 1 words and its last k - 1 words. A document is a walk
through this graph. A node is a junction if its occurrences differ in the preceding or following word. Paths cannot
branch between junctions, so any walk that enters one traverses all of it. Splitting documents at their junctions
therefore compacts the graph (Minkin et al., 2017), and an edge is repeated if and only if its whole path is.

1. Group consecutive nodes with the same minimiser (smallest shingle hash) into runs. Junctions can only occur where
   the runs of a minimiser differ, so elsewhere only about one row per thirteen words is shuffled.
2. Find the junctions by joining the nodes of those runs with the nodes that occur in multiple contexts.
3. Read each path from its document by word offsets, and group the paths by a digest of their words.

All grouping by content uses count, min or max, so partial aggregation reduces even a passage in a third of all
documents to one row per task, and skewed joins back can be split. The three joins with the texts share one shuffle.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    WordHashes,
    chain,
    limit_arrow_batch_size,
    counts_to_offsets,
    rolling_reduce,
    expand_group_indices,
)
from blotter.llm.expressions import (
    DOCUMENT_KEY,
    document_key,
    let,
    merge_spans,
    text_or_empty,
    total_span_length,
)
from blotter.operators.groups import filter_groups

# Long enough to be rare in ordinary text, and short enough to be shared by many consecutive nodes.
MINIMISER_WORDS = 10

KEY_SCHEMA = "doc_key bigint, text_key int"


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return each row's `doc_id`, half-open word ranges `removed`, their total `n_removed`, and remaining `text`.

    A word is removed if it is in a window of `window_words` words that also occurs elsewhere, even within the same
    document. All occurrences are removed. Words are compared verbatim, and retained words keep trailing whitespace.

    Texts shorter than the window are unchanged, and null texts stay null. Each input row produces one output row, even
    if its id is null or duplicated; duplicate rows count as repeats of each other. Other columns are ignored.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    limit_arrow_batch_size(docs.sparkSession)
    node_words = window_words - 1
    texts = docs.select("doc_id", F.col("text").cast("string"))

    runs = _filter_multi_context_keys(
        _extract_minimiser_runs(texts.withColumns(document_key()), node_words),
        "minimiser",
    )
    candidate_docs = _with_collected_positions(
        texts, runs, F.struct("start", "n_nodes"), "inner"
    )
    junctions = _filter_multi_context_keys(
        _extract_node_occurrences(candidate_docs, node_words), "node"
    )
    paths = _split_into_paths(
        _with_collected_positions(texts, junctions, F.col("start"), "left"), node_words
    )
    duplicate_paths = filter_groups(paths, "digest", F.count("*") > 1)

    annotated = _with_collected_positions(
        texts, duplicate_paths, F.struct("start", "end"), "left"
    )
    annotated = annotated.withColumn("removed", merge_spans(F.col("gathered")))
    n_removed = total_span_length(F.col("removed")).alias("n_removed")
    return annotated.select(
        "doc_id",
        "removed",
        n_removed,
        _remove_spans(F.col("text"), F.col("removed")).alias("text"),
    )


def _filter_multi_context_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` occurs with more than one distinct `context`."""
    return filter_groups(df, key, F.min("context") != F.max("context"))


def _with_collected_positions(
    texts: DataFrame, positions: DataFrame, position_col: Column, how: str
) -> DataFrame:
    """Add the document key and `gathered`, each text's sorted distinct positions (at most one per word)."""
    doc_positions = positions.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(position_col)).alias("gathered")
    )
    joined = texts.withColumns(document_key()).join(doc_positions, DOCUMENT_KEY, how)
    return joined.withColumn("gathered", F.coalesce("gathered", F.array()))


class _NodeOccurrences:
    """All node occurrences in a batch: `text`, `start`, `hashes`, and `contexts` (one extra word on each side)."""

    def __init__(self, texts: pa.Array, node_words: int):
        words = WordHashes(texts)
        self.counts = np.where(
            words.counts > node_words, words.counts - node_words + 1, 0
        )
        self.text, self.start = expand_group_indices(self.counts)
        self._words, offsets = words.padded(1)
        self._places = offsets[self.text] + self.start
        self._node_words = node_words
        self.hashes = rolling_reduce(self._words, node_words)[self._places]
        self.contexts = chain(
            chain(self._words[self._places - 1], self.hashes),
            self._words[self._places + node_words],
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and minimiser of each run. No run contains the same node twice."""
        shingle_words = min(MINIMISER_WORDS, self._node_words)
        shingles = rolling_reduce(self._words, shingle_words)
        minimisers = rolling_reduce(
            shingles, self._node_words - shingle_words + 1, np.minimum
        )[self._places]
        previous = np.roll(minimisers, 1)
        starts = np.flatnonzero(
            (self.start == 0)
            | (minimisers != previous)
            | (shingles[self._places - 1] == previous)
        )
        return starts, minimisers[starts]


def _map_batches(docs: DataFrame, batch_fn, schema: str) -> DataFrame:
    """Apply `batch_fn` to each batch. It must return each output row's document index and the non-key columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_idx, columns = batch_fn(batch)
            yield pa.record_batch(
                {name: batch[name].take(doc_idx) for name in DOCUMENT_KEY} | columns
            )

    return docs.withColumn("text", text_or_empty()).mapInArrow(
        map_partition, f"{KEY_SCHEMA}, {schema}"
    )


def _extract_minimiser_runs(docs: DataFrame, node_words: int) -> DataFrame:
    def extract_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        nodes = _NodeOccurrences(batch["text"], node_words)
        run_starts, minimisers = nodes.stretches()
        return nodes.text[run_starts], {
            "start": nodes.start[run_starts].astype(np.int32),
            "n_nodes": np.diff(run_starts, append=len(nodes.start)).astype(np.int32),
            "minimiser": minimisers.view(np.int64),
            "context": np.add.reduceat(nodes.contexts, run_starts).view(np.int64),
        }

    return _map_batches(
        docs, extract_runs, "start int, n_nodes int, minimiser bigint, context bigint"
    )


def _extract_node_occurrences(docs: DataFrame, node_words: int) -> DataFrame:
    """Expand the runs in each document's `gathered` column into one row per node occurrence."""

    def extract_nodes(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        nodes = _NodeOccurrences(batch["text"], node_words)
        doc_idx = batch["gathered"].value_parent_indices().to_numpy()
        starts, lengths = (
            field.to_numpy() for field in batch["gathered"].flatten().flatten()
        )
        run_idx, offset_in_run = expand_group_indices(lengths)
        node_idx = (counts_to_offsets(nodes.counts)[doc_idx] + starts)[
            run_idx
        ] + offset_in_run
        return nodes.text[node_idx], {
            "start": nodes.start[node_idx].astype(np.int32),
            "node": nodes.hashes[node_idx].view(np.int64),
            "context": nodes.contexts[node_idx].view(np.int64),
        }

    return _map_batches(docs, extract_nodes, "start int, node bigint, context bigint")


def _split_into_paths(docs: DataFrame, node_words: int) -> DataFrame:
    """Split documents at the junctions in `gathered`, returning each path's word range and a digest of its words."""

    def extract_paths(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        words, paths = WordHashes(batch["text"]), []
        for i, (n_words, junctions) in enumerate(
            zip(words.counts.tolist(), batch["gathered"].to_pylist())
        ):
            boundaries = sorted({0, *junctions, max(n_words - node_words, 0)})
            paths += [
                (i, first, last + node_words)
                for first, last in zip(boundaries, boundaries[1:])
            ]
        digests = [
            hashlib.blake2b(words.passage(*path), digest_size=16).digest()
            for path in paths
        ]
        doc_idx, starts, ends = np.array(paths, dtype=np.int32).reshape(-1, 3).T
        return doc_idx, {
            "start": starts,
            "end": ends,
            "digest": pa.array(digests, pa.binary()),
        }

    return _map_batches(docs, extract_paths, "start int, end int, digest binary")


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    return F.when(
        F.size(spans) > 0,
        let(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_remaining),
    ).otherwise(text)
