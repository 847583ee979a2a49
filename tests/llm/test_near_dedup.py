import itertools

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import near_dedup
from blotter.llm.near_dedup import (
    drop_near_duplicates,
    count_leaf_neighbours,
    near_duplicate_groups,
)
from blotter.llm.sketches import BitmapFilter, ShingleSets, SimilarityConfig
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def find_near_duplicate_pairs(texts, shingle_size=5):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in tokenized
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]


def brute_force_duplicate_groups(texts):
    groups = list(range(len(texts)))
    for pair in find_near_duplicate_pairs(texts):
        low, high = sorted(groups[doc_id] for doc_id in pair)
        groups = [low if group == high else group for group in groups]
    return groups


@pytest.fixture(scope="module")
def families():
    """Return edited copies near the similarity threshold, plus a chain of cumulative edits.

    Many of the copies match only their original.
    """
    texts = [
        replace_random_words(generate_text(0, 200), 1 + seed % 7, seed)
        for seed in range(250)
    ] + [generate_text(0, 200)]
    for seed in range(300, 340):
        texts += [
            generate_text(seed, 500 + seed % 40),
            replace_random_words(generate_text(seed, 505), seed % 14, seed),
        ]
    chain = itertools.accumulate(
        range(400, 430),
        lambda text, seed: replace_random_words(text, 3, seed),
        initial=generate_text(1, 160),
    )
    return [*texts, *chain]


def test_groups_match_brute_force(spark, families):
    assert collect_sorted_by_id(
        near_duplicate_groups(documents(spark, families)), "component_id"
    ) == brute_force_duplicate_groups(families)


def test_small_tiles_match_brute_force_without_prefix_neighbours(
    spark, families, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 16)
    monkeypatch.setattr(
        near_dedup,
        "_prefix_neighbours",
        lambda *_: spark.createDataFrame([], near_dedup.PAIRS),
    )
    assert collect_sorted_by_id(
        near_duplicate_groups(documents(spark, families)), "component_id"
    ) == brute_force_duplicate_groups(families)


def test_bitmap_filter_prunes_most_pairs_without_false_negatives(families):
    shingles = ShingleSets(pa.array(families), SimilarityConfig())
    bitmap_filter = BitmapFilter(
        pa.array(shingles.sizes), shingles.bitmaps(), SimilarityConfig()
    )
    candidates = set(
        zip(*bitmap_filter.possible_links(*np.triu_indices(len(families), 1)))
    )
    true_pairs = set(find_near_duplicate_pairs(families))
    assert true_pairs <= candidates and len(candidates) < 1.5 * len(true_pairs)


def test_only_dense_prefix_buckets_are_split():
    suffixes = np.array([1, 2, 3, 1, 1, 1, 2, 3], dtype=np.int32) << 24
    assert count_leaf_neighbours(
        np.array([7, 7, 7, 9, 9, 9, 9, 9]), suffixes
    ).tolist() == [2, 1, 0, 2, 1, 1, 1, 0]


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    texts = [
        "a b c d e f g h i",
        "A  b c d e f g h",
        "k l m n o p q r",
        "k l m n o p q",
    ]
    texts += ["x y", "X\ny", "y x", "É", "é"]
    groups = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert [row.n_shingles for row in groups] == [5, 4, 4, 3, 1, 1, 1, 1, 1]


def test_handles_edge_cases_and_empty_input(spark):
    copies = documents(
        spark,
        [
            replace_random_words(generate_text(1, 150_000), 50, 0),
            generate_text(2, 60),
            generate_text(5, 60),
            "",
        ],
        [10, 11, 12, 13],
    )
    docs = make_edge_case_documents(spark).unionByName(copies, allowMissingColumns=True)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_by_id(
        deduped_df, "doc_id"
    ) == [0, 1, 2, 3, 5, 7, 7, 11, 13]
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
