import math
import random
import re

import pytest

from blotter.llm import decontamination, expressions
from blotter.llm.decontamination import drop_contaminated, find_contamination
from blotter.llm.tables import SCHEMAS
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.staging import stage
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def benchmark(spark, *items):
    return create_local_dataframe(spark, items, SCHEMAS["benchmark"])


def brute_force_contamination(text, items, window_words, shingle_words, min_percent):
    words = re.findall("[a-z]+", text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = item.split()
        window_size = min(window_words, len(item))
        shingle_size = min(shingle_words, window_size)
        for item_start in range(len(item) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                offsets = range(window_size - shingle_size + 1)
                n_shared = sum(
                    item[item_start + i :][:shingle_size]
                    == words[doc_start + i :][:shingle_size]
                    for i in offsets
                )
                if n_shared >= math.ceil(len(offsets) * min_percent / 100):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("shingle", "percent", "filter_blocks"),
    [(5, 100, 1 << 20), (2, 70, 1 << 20), (3, 100, 1)],
)
def test_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, shingle, percent, filter_blocks
):
    monkeypatch.setattr(decontamination, "FILTER_BLOCKS", filter_blocks)
    monkeypatch.setattr(expressions, "TERMS_PER_BLOCK", 7)
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abc", k=size)))
        for item_id, size in zip((2, 9, 10, 11), (4, 7, 8, 30))
    ]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(60)] + [
        text for _, text in items
    ]
    options = {"window_words": 8, "shingle_words": shingle, "min_percent": percent}
    actual = (
        find_contamination(documents(spark, texts), benchmark(spark, *items), **options)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        brute_force_contamination(text, items, 8, shingle, percent) for text in texts
    ]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected


def test_match_requires_ten_words_ignoring_case_and_punctuation(spark):
    item = "one two three four five six seven eight nine ten École"
    texts = [
        "x ONE, two-three\nfour five_six seven (eight) nine ten! y",
        item[:-10],
        item[4:].replace("É", "é"),
    ]
    result = find_contamination(documents(spark, texts), benchmark(spark, (1, item)))
    assert collect_sorted_by_id(result, "spans") == [[{"start": 1, "end": 11}], [], []]


def test_handles_edge_case_documents_and_benchmark_items(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "stage", lambda df: assert_runs_in_the_jvm(df) or stage(df)
    )
    tail = " ".join(generate_text(1, 150_000).split()[-12:])
    items = benchmark(
        spark,
        (1, tail),
        (1, tail),
        (None, generate_text(2, 10)),
        (3, generate_text(3, 11)),
        (4, generate_text(4, 10)),
    )
    docs = make_edge_case_documents(spark)
    items = with_clashing_columns(items.union(benchmark(spark, (5, None), (6, "?!"))))
    result = find_contamination(docs, items)
    assert_runs_in_the_jvm(result)
    rows = [
        tuple(row) for row in result.drop("spans").orderBy("doc_id", "n_hit").collect()
    ]
    assert rows[:5] == [
        (None, 60, 10, []),
        (0, 0, 0, []),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 150_000, 12, ["1"]),
    ]
    assert rows[5:] == [
        (5, 60, 11, ["3"]),
        (5, 60, 11, ["3"]),
        (7, 60, 0, []),
        (7, 60, 10, ["4"]),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and collect_sorted_by_id(
        clean_docs, "doc_id"
    ) == [0, 1, 2, 7]


def test_handles_empty_input(spark):
    assert collect_sorted_by_id(
        find_contamination(documents(spark, ["some words"]), benchmark(spark)), "n_hit"
    ) == [0]
    assert find_contamination(
        documents(spark, []), benchmark(spark, (1, "some words"))
    ).isEmpty()
