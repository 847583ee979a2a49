"""Benchmark decontamination as a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each benchmark item is split into sliding windows, represented as sets of shingles with their offsets. A passage
that meets the overlap threshold must contain one of the window's rarest shingles (its prefix). Only those are joined
to the corpus, so common phrases within an item generate no candidates. Uses only native Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.expressions import (
    DOCUMENT_KEY,
    document_key,
    merge_spans,
    term_count,
    explode_terms,
    slice_terms,
    split_terms,
    text_or_empty,
    total_span_length,
)
from blotter.operators.bounded import materialize_lookup
from blotter.operators.staging import stage

# Maximum number of 64-bit blocks in the Bloom filter, regardless of benchmark size. The false positive rate is
# about 5% for ten million benchmark shingles; false positives affect runtime, never the matches.
FILTER_BLOCKS = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return `doc_id`, `n_words`, matching word `spans`, their total length `n_hit` and `item_ids` per document.

    `options` are passed to `find_benchmark_matches`. Item ids are deduplicated and sorted as strings. A null or empty
    text has no words or matches. Each input row yields one output row, even if its id is null or duplicated. Items
    with a null id contribute to `spans` but are omitted from `item_ids`. Other columns are ignored.
    """
    hits = find_benchmark_matches(docs, benchmark, **options).groupBy(*DOCUMENT_KEY)
    hits = hits.agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.collect_set("item_id").alias("items"),
    )
    lengths = _with_document_key(docs).select(
        "doc_id", *DOCUMENT_KEY, term_count(text_or_empty()).alias("n_words")
    )
    report = lengths.join(hits, DOCUMENT_KEY, "left").withColumn(
        "spans", merge_spans(F.coalesce("spans", F.array()))
    )
    item_ids = F.sort_array(F.coalesce("items", F.array())).alias("item_ids")
    return report.select(
        "doc_id",
        "n_words",
        "spans",
        total_span_length(F.col("spans")).alias("n_hit"),
        item_ids,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of `docs` with no benchmark match, unchanged. Rows with null or empty text are always kept."""
    matched_keys = materialize_lookup(
        find_benchmark_matches(docs, benchmark, **options)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return docs.join(
        matched_keys,
        [key == matched_keys[name] for name, key in document_key().items()],
        "anti",
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_percent: int = 100,
) -> DataFrame:
    """Return the document key, `start`, `end` and `item_id` of every passage that matches a benchmark window.

    A window is `window_words` consecutive words of an item, or the entire item if shorter; empty items have none.
    A passage of the same length matches if it has at least `min_percent` of the window's shingles at the same offsets:
    100 requires an exact match, while lower values allow word substitutions. Case and punctuation are ignored.
    """
    if not 0 < min_percent <= 100 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "Windows and shingles need at least one word, and min_percent must be 1 to 100."
        )
    windows = stage(_item_windows(benchmark, window_words))
    shingles = _window_shingles(
        windows.select("window").distinct(), shingle_words, min_percent
    )
    length = F.size("window")
    widths, max_window_words = windows.agg(
        F.collect_set(F.least(length, F.lit(shingle_words))), F.max(length)
    ).first()

    occurrences = stage(
        _find_candidate_shingles(
            docs, shingles, widths or [shingle_words], max_window_words or 1
        )
    )
    candidates = occurrences.join(
        _select_prefix_shingles(shingles, occurrences), "shingle"
    )
    candidates = candidates.withColumn("start", F.expr("position - offset")).withColumn(
        "end", F.col("start") + length
    )
    has_enough_words = F.col("n_words") >= length
    in_bounds = (F.col("start") >= 0) & (F.col("end") <= F.col("n_words"))
    verified = candidates.filter(
        F.when(
            has_enough_words & in_bounds, _count_aligned_shingles() >= F.col("n_needed")
        )
    )
    return verified.join(windows, "window").select(
        *DOCUMENT_KEY, "start", "end", "item_id"
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").withColumns(document_key())


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), split_terms(text_or_empty()).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .distinct()
    )


def _window_shingles(
    windows: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    return (
        windows.withColumn("width", F.least(F.size("window"), F.lit(shingle_words)))
        .withColumn("n_shingles", F.size("window") - F.col("width") + 1)
        .withColumn("n_needed", F.ceil(F.col("n_shingles") * min_percent / 100))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1)))
        .withColumn(
            "shingle",
            F.xxhash64(F.slice("window", F.col("offset") + 1, F.col("width"))),
        )
    )


def _find_candidate_shingles(
    docs: DataFrame, shingles: DataFrame, widths: list[int], max_window_words: int
) -> DataFrame:
    """Return the corpus shingles that pass the benchmark's Bloom filter, with enough context to verify a match."""
    block = F.pmod(F.shiftright("shingle", 18), F.lit(FILTER_BLOCKS)).alias("block")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = shingles.groupBy(block).agg(F.bit_or(bitmask).alias("set_bits"))

    position = F.col("position")
    width = F.col("width")
    doc_shingles = explode_terms(docs, reach=max_window_words).withColumn(
        "width", F.explode(F.lit(widths))
    )
    doc_shingles = doc_shingles.filter("position + width <= n_words")
    doc_shingles = doc_shingles.withColumn(
        "shingle", F.xxhash64(slice_terms(position, width))
    )
    candidates = doc_shingles.select("*", block).join(
        F.broadcast(bloom_filter), "block"
    )
    candidates = candidates.filter(F.col("set_bits").bitwiseAND(bitmask) == bitmask)
    context_start = F.greatest(position + width - max_window_words, F.lit(0))
    return candidates.select(
        *DOCUMENT_KEY,
        "shingle",
        "position",
        "n_words",
        context_start.alias("context_start"),
        slice_terms(context_start, position + max_window_words - context_start).alias(
            "context"
        ),
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency: one more than the number of allowed mismatches."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rank_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter("rank <= n_shingles - n_needed + 1").select(
        "shingle", "window", "offset", "width", "n_needed"
    )


def _count_aligned_shingles() -> Column:
    """Count the window's shingles found at the same offset in the candidate passage, comparing words, not hashes."""
    width = F.col("width")
    shift = F.col("start") - F.col("context_start")
    starts = F.sequence(F.lit(1), F.size("window") - width + 1)
    return F.size(
        F.filter(
            starts,
            lambda i: F.slice("window", i, width)
            == F.slice("context", i + shift, width),
        )
    )
