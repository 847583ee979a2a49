"""Read the portal's CSV downloads into two tables: files with their headers, and data lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.functions.formats import decoded, field_count, is_utf8, strip_quoted_fields
from blotter.operators.bounded import materialize_lookup, create_local_dataframe
from blotter.operators.staging import materialize, stage, with_column_evaluated_once
from blotter.session import configure_session
from blotter.sources.files import exists, glob_escaped, list_files
from blotter.sources.tables import SCHEMAS, read_table

# A quoted field that spans more lines than this is treated as malformed, and its line is quarantined.
MAX_RECORD_LINES = 100_000

# Sentinel field count staged for lines with invalid quoting. A null would prevent Parquet data skipping on nearby rows.
MALFORMED_FIELD_COUNT = 0


@dataclass(frozen=True)
class Downloads:
    """Downloaded CSV data: `files` has the `export_files` schema and `lines` has the `export_lines` schema.

    When read from files, `lines` also includes each line's `field_count` as `n_fields`, and `figures` holds per-file
    statistics: the number of non-empty lines (`n_lines`) and whether any line is Latin-1 encoded (`is_latin_1`).
    """

    files: DataFrame
    lines: DataFrame
    figures: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Downloads":
        return cls(
            read_table(spark, data_dir, "export_files"),
            read_table(spark, data_dir, "export_lines"),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, directory: str) -> "Downloads":
        return cls.from_files(spark, list_download_files(spark, directory))

    @classmethod
    def from_files(cls, spark: SparkSession, paths: Sequence[str]) -> "Downloads":
        """Read plain and gzipped files, numbered from 1. Each `line` holds a record's raw bytes, with embedded newlines.

        Gzip files are not splittable, so the lines are staged once in a splittable format. Field counts are
        computed during staging, and headers and malformed lines are then extracted in a single pass.
        """
        configure_session(spark)
        if not paths:
            return cls(
                *(
                    create_local_dataframe(spark, [], SCHEMAS[name])
                    for name in ("export_files", "export_lines")
                )
            )
        file_paths = create_local_dataframe(
            spark, enumerate(paths, 1), "file_id bigint, path string"
        )
        lines, splits = _number_lines(
            spark.read.text(list(map(glob_escaped, paths)), lineSep="\n"), file_paths
        )
        header_or_malformed = stage(
            lines.filter(f"number = 0 OR n_fields = {MALFORMED_FIELD_COUNT}").drop(
                "n_fields"
            )
        )
        header = decoded("line", is_latin_1=~is_utf8("line"))
        header_lines = _strip_carriage_return(header_or_malformed.filter("number = 0"))
        headers = header_lines.select("file_id", header.alias("header"))
        files = file_paths.join(headers, "file_id", "left").select(
            "file_id",
            F.regexp_extract("path", "(.*)/", 1).alias("folder"),
            F.substring_index("path", "/", -1).alias("file_name"),
            "header",
        )
        valid = lines.filter(f"number > 0 AND n_fields > {MALFORMED_FIELD_COUNT}")
        malformed = header_or_malformed.filter("number > 0")
        multiline_records, single_lines = _merge_multiline_records(valid, malformed)
        records = _strip_carriage_return(
            multiline_records.drop("n_pieces").unionByName(single_lines)
        )
        return cls(
            stage(files),
            records,
            _aggregate_file_stats(splits, header_lines, multiline_records),
        )


def list_download_files(spark: SparkSession, directory: str) -> list[str]:
    if not exists(spark, directory):
        raise InputError(f"The download folder {directory} does not exist.")
    return list_files(spark, directory)


def _number_lines(
    raw_lines: DataFrame, file_paths: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their `file_id`, `n_fields` and per-file line `number`, and the line counts per split.

    Line numbers are derived from the line counts of the file's preceding splits.
    """
    split_keys = ["uri", "split_start"]
    lines = raw_lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary").alias("line"),
    )
    line_flags = {"is_filled": _is_non_empty_line(), "is_latin_1": ~is_utf8("line")}
    lines = stage(
        _with_field_count(lines)
        .fillna(MALFORMED_FIELD_COUNT, "n_fields")
        .withColumns(line_flags)
    )
    splits = lines.groupBy(*split_keys).agg(
        F.min("line_id").alias("first_id"),
        F.count("*").alias("n"),
        F.count_if("is_filled").alias("n_filled"),
        F.count_if("is_latin_1").alias("n_latin_1"),
    )
    offset = (
        F.sum("n").over(Window.partitionBy("uri").orderBy("split_start"))
        - F.col("n")
        - F.col("first_id")
    )
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    splits = materialize(
        splits.withColumns({"shift": offset, "path": path}).join(file_paths, "path")
    )
    with_offsets = lines.join(
        materialize_lookup(splits.select(*split_keys, "file_id", "shift")), split_keys
    )
    return (
        with_offsets.selectExpr(
            "line_id", "file_id", "line_id + shift AS number", "line", "n_fields"
        ),
        splits,
    )


def _aggregate_file_stats(
    splits: DataFrame, header_lines: DataFrame, multiline_records: DataFrame
) -> DataFrame:
    """Sum the split counts per file, excluding the header and counting each multiline record as one line."""
    header_adjustments = [
        -flag.cast("bigint") for flag in (F.length("line") > 0, ~is_utf8("line"))
    ]
    counts = (
        splits.select("file_id", "n_filled", "n_latin_1")
        .union(header_lines.select("file_id", *header_adjustments))
        .union(multiline_records.select("file_id", 1 - F.col("n_pieces"), F.lit(0)))
    )
    is_latin_1 = F.sum("n_latin_1") > 0
    return counts.groupBy("file_id").agg(
        F.sum("n_filled").alias("n_lines"), is_latin_1.alias("is_latin_1")
    )


def _merge_multiline_records(
    valid: DataFrame, malformed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge lines spanned by a quoted field. Input lines are `valid` or `malformed` based on their own quoting.

    Only a line with an odd number of quotes can open or close a multiline field, so a record spans from one such line
    to the next, provided the merged text has valid quoting. Otherwise the lines stay separate, so a corrupt line
    cannot affect its neighbours.
    Returns the merged records, each with its non-empty line count as `n_pieces`, and the remaining single lines.
    """
    latin_1_text = decoded("line", F.lit(True))
    quote = F.lit('"')
    line_window = Window.partitionBy("file_id").orderBy("number")
    odd_quote_lines = malformed.filter(
        (F.length(latin_1_text) - F.length(F.replace(latin_1_text, quote))) % 2 == 1
    ).select(
        "file_id",
        "number",
        _has_valid_quoting(F.concat(latin_1_text, quote)).alias("opens"),
        _has_valid_quoting(F.concat(quote, latin_1_text)).alias("closes"),
    )
    paired = odd_quote_lines.withColumn(
        "last", F.lead(F.when(F.col("closes"), F.col("number"))).over(line_window)
    )
    spans = paired.filter(f"opens AND last - number < {MAX_RECORD_LINES}")
    spans = spans.selectExpr("file_id", "number AS first", "last")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("number", latin_1_text.alias("text")))
    )["text"]
    # A valid line cannot start or end a span, so valid lines are only scanned if a span has more than two lines.
    span_lookup = materialize_lookup(_explode_line_spans(spans))
    line_keys = ["file_id", "number"]
    inner_lines = valid.drop("n_fields").join(
        span_lookup.filter("first < number AND number < last"), line_keys
    )
    lines_by_span = (
        malformed.join(span_lookup, line_keys)
        .unionByName(inner_lines)
        .groupBy("file_id", "first", "last")
    )
    record = F.encode(F.array_join(sorted_lines, "\n"), "ISO-8859-1").alias("line")
    merged = lines_by_span.agg(
        F.min("line_id").alias("line_id"),
        F.count_if(_is_non_empty_line()).alias("n_pieces"),
        record,
    )
    merged = stage(_with_field_count(merged).filter("n_fields IS NOT NULL"))

    # A line that could both close a record and open the next is treated as closing, so keep every other span in a chain.
    span_window = Window.partitionBy("file_id").orderBy("first")
    chain_columns = {
        "place": F.row_number().over(span_window),
        "follows": F.col("first") == F.lag("last").over(span_window),
    }
    chain_start = F.max(F.when(F.expr("follows IS NOT TRUE"), F.col("place"))).over(
        span_window
    )
    chained_spans = (
        merged.select(*spans.columns)
        .withColumns(chain_columns)
        .withColumn("step", F.col("place") - chain_start)
    )
    covered_lines = materialize_lookup(
        _explode_line_spans(chained_spans.filter("step % 2 = 0").select(*spans.columns))
    )
    records = merged.join(covered_lines, ["file_id", "first"], "semi")
    single_lines = valid.unionByName(malformed, allowMissingColumns=True).join(
        covered_lines, line_keys, "anti"
    )
    columns = "line_id", "file_id", "line", "n_fields"
    return records.select(*columns, "n_pieces"), single_lines.select(*columns)


def _explode_line_spans(spans: DataFrame) -> DataFrame:
    return spans.withColumn("number", F.explode(F.sequence("first", "last")))


def _has_valid_quoting(text: Column) -> Column:
    return ~strip_quoted_fields(F.regexp_replace(text, r"\r\z", "")).contains('"')


def _is_non_empty_line() -> Column:
    return F.length(_line_without_carriage_return()) > 0


def _with_field_count(lines: DataFrame) -> DataFrame:
    """Add `n_fields`, the `field_count` of each line excluding its line ending."""
    stripped = strip_quoted_fields(
        F.decode(_line_without_carriage_return(), "ISO-8859-1")
    )
    return (
        with_column_evaluated_once(lines, "bare", stripped)
        .withColumn("n_fields", field_count(F.col("bare")))
        .drop("bare")
    )


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return left by CRLF line endings."""
    return lines.withColumn("line", _line_without_carriage_return())


def _line_without_carriage_return() -> Column:
    return F.substr(
        "line",
        F.lit(1),
        F.length("line") - F.endswith("line", F.lit(b"\r")).cast("int"),
    )
