"""License detection by diagonal voting, as in sequence alignment (Wilbur and Lipman, 1983).

Each word trigram in a document is joined to its occurrences in the templates. A match votes for the diagonal
`document position - template position`. An exact copy puts all its votes on one diagonal; insertions and
deletions shift later votes to a nearby one. Implemented entirely with native Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.errors import InputError, SizeLimitExceededError
from blotter.llm.expressions import (
    DOCUMENT_KEY,
    document_key,
    let,
    term_count,
    explode_terms,
    slice_terms,
    split_terms,
    text_or_empty,
)
from blotter.llm.license_templates import TEMPLATES, LicenseTemplate

NGRAM_WORDS = 3

# Diagonals at most this many words apart are merged into one span.
MAX_DRIFT = 8

# Limit the total template size because the templates are broadcast.
MAX_TEMPLATE_CHARS = 4_000_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches` (sorted by start position) for each row of `docs`.

    Each match has the half-open word range [`start`, `end`), the `label`, the `template` index and `coverage`, the
    fraction of template words matched. Null or empty text has no words and no matches. Every input row produces
    one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    keyed_docs = docs.select("doc_id", "text").withColumns(document_key())
    catalogue = _build_template_catalogue(docs.sparkSession, templates)
    spans = _filter_valid_spans(
        _merge_diagonals(_collect_diagonal_votes(keyed_docs, catalogue), catalogue)
    )
    match = F.struct("start", "end", "label", "template", "coverage")
    doc_matches = spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    word_counts = keyed_docs.select(
        "doc_id", *DOCUMENT_KEY, term_count(text_or_empty()).alias("n_words")
    )
    matches = F.coalesce("matches", F.array()).alias("matches")
    return word_counts.join(doc_matches, DOCUMENT_KEY, "left").select(
        "doc_id", "n_words", matches
    )


def _ngrams(text: Column) -> Column:
    """Return all word n-grams of a short text in order, or null if it has too few words."""

    def build_ngrams(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= NGRAM_WORDS,
            F.sequence(F.lit(1), F.size(words) - NGRAM_WORDS + 1),
        )
        return F.transform(starts, lambda start: F.slice(words, start, NGRAM_WORDS))

    return let(split_terms(text), build_ngrams)


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise SizeLimitExceededError(
            f"Expected at most {MAX_TEMPLATE_CHARS} characters of license templates."
        )
    fields = {
        "label": "string",
        "text": "string",
        "min_coverage": "double",
        "required": "array<string>",
    }
    values = [
        (t.label, t.text, float(t.min_coverage), list(t.required)) for t in templates
    ]
    columns = [
        F.lit([row[i] for row in values]).cast(f"array<{data_type}>").alias(name)
        for i, (name, data_type) in enumerate(fields.items())
    ]
    rows = (
        spark.range(1, numPartitions=1)
        .select(*columns)
        .select(F.posexplode(F.arrays_zip(*fields)))
    )
    catalogue = rows.select(
        F.col("pos").alias("template"),
        "col.label",
        "col.min_coverage",
        _ngrams(F.col("col.text")).alias("grams"),
        F.flatten(F.transform("col.required", _ngrams)).alias("required"),
    )
    if too_short := catalogue.filter("grams IS NULL OR required IS NULL").first():
        raise InputError(
            f"A phrase of the template for {too_short.label} has fewer than {NGRAM_WORDS} words."
        )
    return catalogue


def _collect_diagonal_votes(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Collect the template `offsets` of matching n-grams, grouped by document, template and diagonal."""
    template_ngrams = catalogue.select(
        "template", F.posexplode("grams").alias("offset", "expected")
    )
    doc_terms = explode_terms(docs, reach=NGRAM_WORDS)
    ngram = slice_terms(F.col("position"), NGRAM_WORDS)
    candidates = doc_terms.join(
        F.broadcast(template_ngrams), F.xxhash64(ngram) == F.xxhash64("expected")
    )
    # The join key is a hash, so compare the actual words to rule out collisions.
    votes = F.collect_set(F.when(ngram == F.col("expected"), F.col("offset"))).alias(
        "offsets"
    )
    return candidates.groupBy(
        *DOCUMENT_KEY, "template", F.expr("position - offset AS diagonal")
    ).agg(votes)


def _merge_diagonals(votes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans. Drop single-vote diagonals as noise unless the template has one n-gram."""
    diagonals = votes.join(F.broadcast(catalogue), "template").filter(
        "size(offsets) >= least(2, size(grams))"
    )
    diagonals = diagonals.select(
        *votes.columns,
        "label",
        "min_coverage",
        "required",
        (F.size("grams") + NGRAM_WORDS - 1).alias("n_template_words"),
        F.array_intersect(
            "required", F.transform("offsets", lambda offset: F.get("grams", offset))
        ).alias("present"),
    )
    window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    extends_span = (F.col("min_coverage") < 1) & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= MAX_DRIFT
    )
    flagged = diagonals.repartition(*DOCUMENT_KEY).withColumn(
        "opens", F.when(extends_span, 0).otherwise(1)
    )
    numbered = flagged.withColumn("span", F.sum("opens").over(window))
    spans = numbered.groupBy(
        *DOCUMENT_KEY,
        "template",
        "span",
        "label",
        "min_coverage",
        "required",
        "n_template_words",
    )
    return spans.agg(
        F.min(F.col("diagonal") + F.array_min("offsets")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("offsets") + NGRAM_WORDS).alias("end"),
        F.flatten(F.collect_set("offsets")).alias("offsets"),
        F.flatten(F.collect_set("present")).alias("present"),
    )


def _filter_valid_spans(spans: DataFrame) -> DataFrame:
    """Keep spans that meet their template's minimum coverage and contain all its required phrases."""
    positions = F.flatten(
        F.transform(
            "offsets", lambda offset: F.sequence(offset, offset + NGRAM_WORDS - 1)
        )
    )
    scored_spans = spans.withColumn(
        "coverage", F.size(F.array_distinct(positions)) / F.col("n_template_words")
    )
    return scored_spans.filter(
        "coverage >= min_coverage AND size(array_except(required, present)) = 0"
    )
