"""All sentences and corrupted texts in this module are synthetic test data."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx
from sentencepiece import SentencePieceProcessor

from blotter.llm.fertility import QualityThresholds, assess_quality, drop_low_quality
from blotter.llm.queries import load_piece_model
from blotter.llm.text_counts import text_counts
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

ORDINARY_TEXTS = [
    (
        "LATIN",
        "The ferry left the harbour at dawn, and by noon the passengers could already see the island's cliffs.",
    ),
    (
        "LATIN",
        "Chiếc phà rời bến cảng lúc bình minh, và đến trưa hành khách đã có thể nhìn thấy vách đá của hòn đảo.",
    ),
    (
        "CYRILLIC",
        "Паром вышел из гавани на рассвете, и к полудню пассажиры уже видели скалы далёкого острова.",
    ),
    (
        "GREEK",
        "Το πλοίο έφυγε από το λιμάνι την αυγή και το μεσημέρι οι επιβάτες έβλεπαν ήδη τα βράχια του νησιού.",
    ),
    (
        "ARABIC",
        "غادرت العبارة الميناء عند الفجر، وبحلول الظهر كان الركاب يرون بالفعل منحدرات الجزيرة البعيدة.",
    ),
    (
        "HANGUL",
        "여객선은 새벽에 항구를 떠났고, 정오가 되자 승객들은 이미 멀리 있는 섬의 절벽을 볼 수 있었다.",
    ),
    (
        "OTHER",
        "नाव भोर में बंदरगाह से निकली और दोपहर तक यात्री दूर के द्वीप की चट्टानें देख सकते थे।",
    ),
]
TEXT_FRAGMENTS = [*"a \n\r\v\x1c\xa0#😀\0", "a a a ", "longer_word\n"]
JARGON = """international responsibility infrastructure communication administration transportation organizations
    opportunities relationships understanding environmental implementation transformation characteristics
    recommendations representation sustainability collaboration configuration entrepreneurs technological
    accountability sophisticated comprehensive functionality accessibility"""


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated),
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_text_counts_match_reference_implementation(texts):
    assert list(zip(*text_counts(pa.array(texts)).values())) == list(
        map(plain_counts, texts)
    )


def test_ordinary_text_is_kept_in_every_script(spark):
    assessed = assess_quality(
        documents(spark, [text for _, text in ORDINARY_TEXTS]).drop("lang")
    )
    assert [
        (row["script"], row["reasons"])
        for row in collect_sorted_by_id(assessed, "quality")
    ] == [(s, []) for s, _ in ORDINARY_TEXTS]


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    rng = random.Random(0)
    text_by_reason = {
        "too_short": generate_text(0, 9),
        "repetitive": f"{generate_text(1, 39)} {generate_text(2, 5)} {generate_text(2, 5)}",
        "short_tokens": " ".join(rng.randbytes(8).hex() for _ in range(80)),
        "raw_bytes": " ".join(
            f"{word} {chr(rng.randrange(0xE000, 0xF000))}"
            for word in generate_text(3, 80).split()
        ),
        "markup": " | ".join(generate_text(4, 80).split()),
        "low_entropy": " ".join(
            rng.choices("buy cheap now best deal offer free".split(), k=200)
        ),
        "long_tokens": " ".join(rng.choices(JARGON.split(), k=60)),
    }
    borderline = [
        generate_text(0, 10),
        f"{generate_text(1, 40)} {generate_text(2, 5)} {generate_text(2, 5)}",
    ]
    borderline.append(
        "If you get lost on the way up, call +1 (777) 555-7427 or +1 (807) 555-6237 at once."
    )
    reasons = collect_sorted_by_id(
        assess_quality(documents(spark, [*text_by_reason.values(), *borderline])),
        "quality.reasons",
    )
    assert [
        reason
        for reason, doc_reasons in zip(text_by_reason, reasons)
        if reason not in doc_reasons
    ] == []
    assert reasons[-3:] == [[], [], []]


def test_markup_rule_flags_all_caps_exclamations_but_not_dialogue_prices_or_headings(
    spark,
):
    ordinary = [
        " ".join(
            f'"{generate_text(n, 2)}?" - "{generate_text(-n, 2)}, (yes)!"'
            for n in range(1, 30)
        ),
        "Shares of Smith & Sons rose by 4% to $12, while the index fell by 1% in a quiet week.",
        f"## {generate_text(1, 4)}\n\n{generate_text(2, 40)} **{generate_text(3, 2)}** {generate_text(4, 40)}",
    ]
    all_caps = "!! ".join(generate_text(5, 80).upper().split())
    reasons = collect_sorted_by_id(
        assess_quality(documents(spark, [*ordinary, all_caps])), "quality.reasons"
    )
    assert ["markup" in doc_reasons for doc_reasons in reasons] == [
        False,
        False,
        False,
        True,
    ]


def test_metrics_cover_full_text_and_thresholds_apply_per_language(spark):
    text = generate_text(0, 2000) + " " * 500
    ids = np.array(
        SentencePieceProcessor(model_proto=load_piece_model().content).encode(text)
    )
    docs = documents(
        spark, [text, generate_text(1, 99), generate_text(1, 99)]
    ).withColumn("lang", F.expr("if(doc_id = 2, 'xx', NULL)"))
    metrics = collect_sorted_by_id(
        assess_quality(
            docs, language_bands={("xx", "LATIN"): QualityThresholds(1, 2, 1, 0)}
        ),
        "quality",
    )
    assert metrics[0]["fallback_share"] == approx(np.mean((ids >= 3) & (ids < 259)))
    assert metrics[0]["n_tokens"] >= len(ids) and metrics[0][
        "chars_per_token"
    ] == approx(len(text) / metrics[0]["n_tokens"])
    assert [row["reasons"] for row in metrics[1:]] == [[], ["long_tokens"]]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and collect_sorted_by_id(
        filtered_df, "doc_id"
    ) == [None, 3, 5, 5, 7, 7]
    assert drop_low_quality(
        documents(spark, [" " * 1_500_000, "x" * 500_000])
    ).isEmpty()
    assert drop_low_quality(documents(spark, [])).isEmpty()
