import random
from collections import Counter

import pytest

from blotter.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def brute_force_dedup(texts, size):
    docs = [text.split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[start : start + size]) for start in range(len(words) - size + 1)]
        for words in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(docs, ngrams_by_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        yield len(removed), [word for i, word in enumerate(words) if i not in removed]


def assert_equals_brute_force(spark, texts, size):
    rows = (
        remove_repeated_passages(documents(spark, texts), size)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_removed, row.text.split()) for row in rows] == list(
        brute_force_dedup(texts, size)
    )


@pytest.mark.parametrize(
    ("alphabet", "size"), [(range(150), 2), ("abcd", 7), ("ab", 16), ("aaaaaaaaab", 35)]
)
def test_random_overlapping_repeats_match_brute_force(spark, alphabet, size):
    rng = random.Random(size)
    texts = [
        " ".join(map(str, rng.choices(alphabet, k=rng.randrange(150))))
        for _ in range(150)
    ]
    assert_equals_brute_force(spark, texts, size)


def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(spark):
    passage = generate_text(0, 80).split()
    base = generate_text(1, 400)
    texts = [
        f"{generate_text(n + 10, n)} {' '.join(passage[n : n + 33 + n % 6])} {generate_text(n + 99, n % 3)}"
        for n in range(45)
    ]
    texts += [
        base,
        base,
        *(replace_random_words(base, 5, seed) for seed in range(10)),
        generate_text(2, 300),
    ]
    texts += [
        "x " * 35,
        "y " * 36,
        "p q r " * 40,
        f"{generate_text(3, 35)} and {generate_text(3, 35)}",
        generate_text(4, 34),
        generate_text(4, 34),
    ]
    assert_equals_brute_force(spark, texts, 35)


def test_preserves_remaining_whitespace_and_is_case_sensitive(spark):
    texts = ["One\ntwo  a b c three\n\nfour", "a\tb\nc", " A b c "]
    cleaned = remove_repeated_passages(documents(spark, texts), 3)
    assert collect_sorted_by_id(cleaned, "text") == [
        "One\ntwo  three\n\nfour",
        "",
        " A b c ",
    ]
    assert collect_sorted_by_id(cleaned, "removed") == [
        [{"start": 2, "end": 5}],
        [{"start": 0, "end": 3}],
        [],
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = (
        remove_repeated_passages(make_edge_case_documents(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in rows] == [0, 0, 0, 0, 0, 60, 60, 0, 0]
    assert [row.text for row in rows[:5]] == [
        generate_text(2, 60),
        None,
        "",
        " \n\t",
        generate_text(1, 150_000),
    ]
    assert collect_sorted_by_id(
        remove_repeated_passages(documents(spark, [None, ""])), "n_removed"
    ) == [0, 0]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
