"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java tests a class of single characters against a bitmap, which is several times faster than a list of ranges.
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"

# Every non-alphanumeric ASCII character is a term separator.
TERM_SEPARATORS = (
    f"[{''.join(rf'\x{code:02X}' for code in range(128) if not chr(code).isalnum())}]+"
)

# Long texts are split into blocks of this many terms before being exploded to one row per position.
TERMS_PER_BLOCK = 256

DOCUMENT_KEY = ["doc_key", "text_key"]


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalising them."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def split_terms(text: Column) -> Column:
    """Tokenise text for passage matching: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, TERM_SEPARATORS), "")


def term_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, TERM_SEPARATORS), "")).cast("long")


def doc_id_or_surrogate() -> Column:
    """Return `doc_id` or, if it is null, a surrogate key above 2^62 derived from a hash of the text."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2).bitwiseOR(
        F.lit(1 << 62)
    )
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_id)


def document_key() -> dict[str, Column]:
    """Return the `DOCUMENT_KEY` columns. They are never null and distinguish different texts that share an id."""
    return dict(zip(DOCUMENT_KEY, [doc_id_or_surrogate(), F.hash(text_or_empty())]))


def explode_terms(docs: DataFrame, reach: int) -> DataFrame:
    """Explode documents to one row per term, with the document key, `n_words` and the zero-based `position`.

    Use `slice_terms` to read terms up to `reach` positions before or after a row's own. Each row carries one block
    rather than the full text, so the cost stays linear even when Spark copies rows instead of fusing the operators.
    """
    keys = [key.alias(name) for name, key in document_key().items()]
    terms = docs.select(*keys, split_terms(text_or_empty()).alias("terms")).withColumn(
        "n_words", F.size("terms")
    )

    def build_block(block_start: Column) -> Column:
        start = F.greatest(block_start - reach, F.lit(0))
        context = F.slice("terms", start + 1, TERMS_PER_BLOCK + 2 * reach)
        return F.struct(
            block_start.alias("first"),
            start.alias("nearby_start"),
            context.alias("nearby"),
        )

    block_starts = F.when(
        F.col("n_words") > 0,
        F.sequence(F.lit(0), F.col("n_words") - 1, F.lit(TERMS_PER_BLOCK)),
    )
    blocks = terms.select(
        *DOCUMENT_KEY, "n_words", F.inline(F.transform(block_starts, build_block))
    )
    last_position = F.least(F.col("first") + TERMS_PER_BLOCK, F.col("n_words")) - 1
    return blocks.withColumn(
        "position", F.explode(F.sequence("first", last_position))
    ).drop("first")


def slice_terms(start: Column, length: Column | int) -> Column:
    """Return `length` terms from position `start` for an `explode_terms` row, or fewer at the end of the text."""
    return F.slice("nearby", start - F.col("nearby_start") + 1, length)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column) -> Column:
    """Sort an array of half-open (`start`, `end`) intervals and merge those that overlap or are adjacent."""

    def merge(bounds: Column) -> Column:
        # Sorting starts and ends independently preserves the covered positions and exposes every gap.
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
