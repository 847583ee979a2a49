import pytest

from blotter.errors import InputError
from blotter.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from blotter.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def matches(spark, *texts):
    results = collect_sorted_by_id(scan_licenses(documents(spark, texts)), "matches")
    return [
        [
            (match["label"], match["start"], match["end"], round(match["coverage"], 2))
            for match in row
        ]
        for row in results
    ]


def test_each_template_matches_only_its_own_license(spark):
    results = matches(
        spark,
        *(
            f"{generate_text(0, 30)}\n{template.text}\n{generate_text(1, 30)}"
            for template in TEMPLATES
        ),
    )
    for template, row in zip(TEMPLATES, results, strict=True):
        assert {label for label, *_ in row} == {template.label}
        assert any(start == 30 and coverage == 1 for _, start, _, coverage in row)


def test_phrase_matches_every_occurrence_but_not_partial_or_interrupted_ones(spark):
    texts = (
        "CC BY-NC, cc_by nc",
        "under the MIT x the mit license",
        "under the mit",
        "Apache License Version 20",
    )
    assert matches(spark, *texts) == [
        [("cc-by-nc", 0, 3, 1), ("cc-by-nc", 3, 6, 1)],
        [],
        [],
        [],
    ]


def test_nearby_alignments_merge_into_one_span_and_copies_stay_separate(spark):
    words = NOTICES[0].text.replace("and/or", "and or").split()
    edited = words[:20] + ["three", "inserted", "words"] + words[20:45] + words[47:]
    n_words = len(words)
    results = matches(
        spark,
        " ".join(edited),
        " ".join(words + words),
        " ".join(words[:30]),
        " ".join(words[::-1]),
    )
    assert results[0] == [("mit", 0, n_words + 1, round((n_words - 2) / n_words, 2))]
    assert results[1:] == [
        [("mit", 0, n_words, 1), ("mit", n_words, 2 * n_words, 1)],
        [],
        [],
    ]


def test_handles_edge_cases_and_empty_input(spark):
    templates = [
        LicenseTemplate("tail", " ".join(generate_text(1, 150_000).split()[-9:])),
        LicenseTemplate("head", generate_text(3, 9)),
    ]
    scanned_df = scan_licenses(make_edge_case_documents(spark), templates)
    assert_runs_in_the_jvm(scanned_df)
    assert collect_sorted_by_id(scanned_df, "n_words") == [
        60,
        0,
        0,
        0,
        150_000,
        60,
        60,
        60,
        60,
    ]
    assert collect_sorted_by_id(scanned_df, "matches.start") == [
        [],
        [],
        [],
        [],
        [149_991],
        [0],
        [0],
        [],
        [],
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_too_short_template_raises_input_error(spark):
    with pytest.raises(InputError):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("public-domain", "public domain")]
        )
