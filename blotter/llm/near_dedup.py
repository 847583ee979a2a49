"""Near-duplicate document detection with a MinHash LSH forest (Bawa et al., 2005).

Each tree sorts documents by a label made of MinHash values. Documents that share the label's root form a bucket.

1. Link exact duplicates to the copy with the smallest id, and index only that copy in the forest.
2. In each tree, pair every document with its neighbours by longest common prefix. Large buckets are split by
   longer prefixes until their branches are small, so the candidate count stays linear even in a group of millions.
3. Verify candidate pairs on their full shingle sets, then group them by connected components.
4. Recover pairs missed by the pruning in step 2. If a bucket still holds several groups, compare the documents
   outside its largest group (outsiders) with all the others, in tiles and using a filter with no false negatives,
   then verify the pairs that pass. This costs outsiders times bucket size, and nothing for a single-group bucket.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import limit_arrow_batch_size, expand_group_indices
from blotter.llm.expressions import doc_id_or_surrogate, text_or_empty
from blotter.llm.sketches import (
    TAIL_DEPTH,
    BitmapFilter,
    ShingleSets,
    SimilarityConfig,
    iter_neighbour_pairs,
)
from blotter.operators.bounded import materialize_lookup
from blotter.operators.components import connected_components, with_component
from blotter.operators.groups import filter_groups, prepare_for_skew_join
from blotter.operators.staging import stage

# Branches are split until they hold at most this many documents. All pairs within such a leaf are candidates.
LEAF_SIZE = 3

# Approximate number of documents on each side of a tile.
TILE_SIDE = 256

# Bit flags for the sides of a tile that a document belongs to.
OUTSIDER, MEMBER = 1, 2

PAIRS = "first bigint, second bigint"


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. Text that
    is null or has no words has no shingles and matches nothing. Rows that share an id count as one document, which
    can match on any of its texts. A row with a null id gets a surrogate key above 2^62, so it is kept only if its
    group has no real id. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, config)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.expr("id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicate rows, leaving all columns unchanged. Rows with the same id and text are deduplicated too."""
    id_counts = (
        _assign_duplicate_groups(docs, config).groupBy("id", "component_id").count()
    )
    dup_ids = materialize_lookup(
        id_counts.filter("id != component_id OR count > 1").selectExpr(
            "id", "id = component_id AS kept"
        )
    )
    unique_docs = docs.join(dup_ids, doc_id_or_surrogate() == dup_ids["id"], "anti")
    repeated_ids = dup_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids, doc_id_or_surrogate() == repeated_ids["id"], "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        "doc_id", doc_id_or_surrogate().alias("id"), text_or_empty().alias("text")
    )
    fingerprints = stage(_compute_fingerprints(texts, config))
    non_empty = fingerprints.filter("n_shingles > 0")
    exact_matches = non_empty.join(
        prepare_for_skew_join(
            non_empty.groupBy("digest").agg(F.min("id").alias("original")), "digest"
        ),
        "digest",
    )
    forest = stage(_find_shared_buckets(non_empty))
    candidates = stage(_load_candidate_docs(texts, forest, config))

    near_matches = _verify_pairs(
        _prefix_neighbours(forest, candidates, config), candidates, config
    )
    groups = connected_components(
        near_matches.union(
            exact_matches.select("id", "original").filter("id != original")
        )
    )
    cross_group_matches = _verify_pairs(
        _find_candidate_pairs(forest, candidates, groups, config), candidates, config
    )
    merged_groups = connected_components(
        cross_group_matches.select("first_group", "second_group")
    )

    grouped = with_component(
        fingerprints.select("doc_id", "id", "n_shingles"), "id", groups, "group"
    )
    return with_component(grouped, "group", merged_groups, "component_id")


def _compute_fingerprints(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("n_shingles bigint, labels array<struct<root: bigint, tail: int>>")
    def fingerprint(batch: pa.Array) -> pa.Array:
        shingles = ShingleSets(batch, config)
        return pa.StructArray.from_arrays(
            [shingles.sizes, shingles.labels()], ["n_shingles", "labels"]
        )

    digest = F.unhex(F.sha2("text", 256)).substr(1, 16).alias("digest")
    fingerprints = texts.select(
        "doc_id", "id", digest, fingerprint("text").alias("print")
    )
    return fingerprints.select("doc_id", "id", "digest", "print.*")


def _find_shared_buckets(fingerprints: DataFrame) -> DataFrame:
    """Return (`id`, `root`, `tail`) for each distinct text in each tree, excluding single-document buckets."""
    deduplicated = fingerprints.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("labels").alias("labels")
    )
    bucket_entries = deduplicated.select("id", F.inline("labels"))
    return filter_groups(bucket_entries, "root", F.count("*") > 1)


def _load_candidate_docs(
    texts: DataFrame, forest: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Load the `text`, shingle set `size` and `bitmap` of documents in shared buckets. No other text is reread."""

    @F.arrow_udf("size bigint, bitmap array<bigint>")
    def sketch(batch: pa.Array) -> pa.Array:
        shingles = ShingleSets(batch, config)
        return pa.StructArray.from_arrays(
            [shingles.sizes, shingles.bitmaps()], ["size", "bitmap"]
        )

    candidates = (
        texts.join(materialize_lookup(forest.select("id").distinct()), "id", "semi")
        .select("id", "text")
        .distinct()
    )
    return candidates.withColumn("sketch", sketch("text")).select(
        "id", "text", "sketch.*"
    )


def _prefix_neighbours(
    forest: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Sort the trees and return the neighbour pairs that pass the bitmap filter.

    Range partitioning lets a large bucket be spread over several tasks.
    """

    def pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = BitmapFilter(batch["size"], batch["bitmap"], config)
            for pairs in iter_neighbour_pairs(
                count_leaf_neighbours(
                    batch["root"].to_numpy(), batch["tail"].to_numpy()
                )
            ):
                left, right = bitmaps.possible_links(*pairs)
                yield pa.record_batch(
                    {"first": batch["id"].take(left), "second": batch["id"].take(right)}
                )

    # Break ties differently in each tree, so that chains of equal labels are not always split at the same point.
    sort_keys = "root", "tail", F.hash("root", "id")
    trees = (
        forest.join(candidates.drop("text"), "id")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    pairs = trees.mapInArrow(pair_neighbours, PAIRS)
    return pairs.selectExpr(
        "least(first, second) AS first", "greatest(first, second) AS second"
    )


def count_leaf_neighbours(roots: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Count how many subsequent labels each label is paired with. The labels must be sorted.

    A label is paired with the rest of its leaf (the shallowest branch with at most `LEAF_SIZE` documents) and at
    least with the next label under the same root, which connects adjacent leaves.
    """
    counts = np.zeros(len(roots), dtype=np.int64)
    for depth in range(TAIL_DEPTH + 1):
        prefixes = tails.view(np.uint32).astype(np.int64) >> 8 * (TAIL_DEPTH - depth)
        ends = (
            np.flatnonzero((roots[1:] != roots[:-1]) | (prefixes[1:] != prefixes[:-1]))
            + 1
        )
        sizes = np.diff(ends, prepend=0, append=len(roots))
        branch, offset = expand_group_indices(sizes)
        n_following = sizes[branch] - offset - 1
        counts = np.maximum(
            counts,
            np.where(
                sizes[branch] <= LEAF_SIZE, n_following, np.minimum(n_following, 1)
            ),
        )
    return counts


def _find_candidate_pairs(
    forest: DataFrame,
    candidates: DataFrame,
    groups: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return pairs that share a bucket, belong to different groups and pass the bitmap filter."""

    def compare_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = (
                batch["rows"].flatten(),
                batch["rows"].value_lengths().to_numpy(),
            )
            ids, group, sides = (
                rows.field(name).to_numpy() for name in ("id", "group", "sides")
            )
            bitmaps, (tile, offset) = BitmapFilter(
                rows.field("size"), rows.field("bitmap"), config
            ), expand_group_indices(sizes)
            for left, right in iter_neighbour_pairs(sizes[tile] - offset - 1):
                is_candidate = (group[left] != group[right]) & (
                    sides[left] | sides[right] == OUTSIDER | MEMBER
                )
                left, right = bitmaps.possible_links(
                    left[is_candidate], right[is_candidate]
                )
                if len(left):
                    yield pa.record_batch(
                        [ids[left], ids[right], group[left], group[right]],
                        output_columns,
                    )

    output_columns = ["first", "second", "first_group", "second_group"]
    tiled = _tile_buckets(
        with_component(forest.drop("tail"), "id", groups, "group"), candidates
    )
    rows = F.sort_array(
        F.collect_list(F.struct("id", "group", "sides", "size", "bitmap"))
    ).alias("rows")
    tiles = tiled.groupBy("root", "tile").agg(rows).select("rows")
    return tiles.mapInArrow(
        compare_within_tiles, f"{PAIRS}, first_group bigint, second_group bigint"
    )


def _tile_buckets(bucket_entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Partition each multi-group bucket into a grid of tiles, with outsiders as rows and all members as columns."""
    group_sizes = bucket_entries.groupBy("root", "group").count()
    buckets = group_sizes.groupBy("root").agg(
        F.sum("count").alias("n"), F.max(F.struct("count", "group")).alias("main")
    )
    buckets = buckets.filter("n > main.count").select(
        "root",
        F.col("main.group").alias("main_group"),
        F.ceil((F.col("n") - F.col("main.count")) / TILE_SIDE).alias("n_rows"),
        F.ceil(F.col("n") / TILE_SIDE).alias("n_columns"),
    )

    def list_tiles(count_col: str, tile_at) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), tile_at)

    row = F.pmod(F.xxhash64("id"), "n_rows")
    column = F.pmod(F.hash("id"), "n_columns")
    is_outsider = F.col("group") != F.col("main_group")
    row_tiles = F.when(
        is_outsider, list_tiles("n_columns", lambda i: F.array(row, i))
    ).otherwise(F.array())
    column_tiles = list_tiles("n_rows", lambda i: F.array(i, column))
    tiled = bucket_entries.join(prepare_for_skew_join(buckets, "root"), "root").join(
        candidates.drop("text"), "id"
    )
    tiled = tiled.withColumn("tile", F.explode(F.array_union(row_tiles, column_tiles)))
    outsider_flag = F.when(is_outsider & (F.col("tile")[0] == row), OUTSIDER).otherwise(
        0
    )
    return tiled.withColumn(
        "sides", outsider_flag + F.when(F.col("tile")[1] == column, MEMBER).otherwise(0)
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs whose full shingle sets meet the similarity threshold, comparing words, not hashes."""

    @F.arrow_udf("boolean")
    def are_similar(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
        shingle_set = functools.lru_cache(maxsize=16)(config.shingle_set)
        text_pairs = zip(first_texts.to_pylist(), second_texts.to_pylist())
        return pa.array(
            [
                config.links(shingle_set(first), shingle_set(second))
                for first, second in text_pairs
            ]
        )

    joined_pairs = pairs.distinct()
    for side in ("first", "second"):
        joined_pairs = joined_pairs.join(
            candidates.select("id", "text").toDF(side, f"{side}_text"), side
        )
    # Staging also runs this UDF and the next in separate tasks, so each core needs only one Python worker.
    return stage(
        joined_pairs.filter(are_similar("first_text", "second_text")).select(
            *pairs.columns
        )
    )
