"""Data profiling and quality checks on raw incident records, before cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.incident import in_city_bounds
from blotter.functions.numbers import nan_to_null, percentage
from blotter.functions.text import is_valid_boolean
from blotter.operators.bounded import materialize_lookup, create_local_dataframe
from blotter.operators.groups import value_counts
from blotter.operators.ordering import with_index_in_group
from blotter.plans.inputs import FLAGS, with_timestamp, with_mixed_format_timestamp
from blotter.session import run_concurrently
from blotter.sources.tables import read_table

NON_NULL_COLUMNS = (
    "beat",
    "district",
    "ward",
    "community_area",
    "primary_type",
    "location_description",
)

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def diagnose_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's null count, exact distinct count and min/max in one scan and one shuffle."""
    incidents = read_table(spark, data_dir, "incidents")

    def cell_struct_sql(position: int, name: str, dtype: str) -> str:
        value = f"nanvl({name}, NULL)" if dtype == "double" else name
        fields = {"whole": "bigint", "decimal": "double", "text": "string"}
        casts = [
            f"CAST({value if dtype == target else 'NULL'} AS {target}) AS {field}"
            for field, target in fields.items()
        ]
        return f"struct({position} AS position, {', '.join(casts)})"

    structs = ", ".join(
        cell_struct_sql(position, *column)
        for position, column in enumerate(incidents.dtypes)
    )
    counts = (
        incidents.selectExpr(f"inline(array({structs}))")
        .groupBy("position", "whole", "decimal", "text")
        .count()
    )
    numeric_value = F.coalesce("decimal", F.col("whole").cast("double"))
    has_value = numeric_value.isNotNull() | F.col("text").isNotNull()
    range_aggs = {
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "min_text": F.min("text"),
        "max_text": F.max("text"),
    }
    profiles = counts.groupBy("position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(~has_value, F.col("count"))).alias("n_null"),
        F.count_if(has_value).alias("n_distinct"),
        *[expr.alias(name) for name, expr in range_aggs.items()],
    )
    columns = create_local_dataframe(
        spark, enumerate(incidents.columns), "position int, column_name string"
    )
    profiles = columns.join(profiles, "position", "left").fillna(
        0, ["n_null", "n_distinct"]
    )
    null_pct = percentage("n_null", "n_rows").alias("null_pct")
    return profiles.select(
        "column_name", "position", "n_null", null_pct, "n_distinct", *range_aggs
    )


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and sort position of each distinct raw value of the flags and offence type."""
    counts = value_counts(
        read_table(spark, data_dir, "incidents"), [*FLAGS, "primary_type"]
    )
    indexed = with_index_in_group(counts, ["column_name"], "value", "place")
    totals = materialize_lookup(
        indexed.groupBy("column_name").agg(F.sum("n").alias("n_values"))
    )
    return indexed.join(totals, "column_name").select(
        *counts.columns,
        percentage("n", "n_values").alias("share_pct"),
        (F.col("place") + 1).alias("position"),
    )


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw incidents that fail each data quality expectation for cleaned data."""
    incidents = read_table(spark, data_dir, "incidents")
    missing_coordinates = (
        nan_to_null("latitude").isNull() | nan_to_null("longitude").isNull()
    )
    violations = {
        **{f"{name}_filled": F.col(name).isNull() for name in NON_NULL_COLUMNS},
        "coordinates_filled": missing_coordinates,
        "coordinates_in_box": ~missing_coordinates & ~in_city_bounds(),
        "date_valid": F.col("ts").isNull(),
        "year_matches": F.col("ts").isNotNull()
        & ~F.year("ts").eqNullSafe(F.col("year")),
        **{f"{name}_boolean": ~is_valid_boolean(name) for name in FLAGS},
    }
    counts = with_timestamp(incidents).agg(
        F.count("*"), *map(F.count_if, violations.values())
    )
    (n_rows, *n_failed), n_cases = run_concurrently(
        spark, counts.first, incidents.select("case_number").distinct().count
    )
    failures = {**dict(zip(violations, n_failed)), "case_unique": n_rows - n_cases}
    return create_local_dataframe(
        spark,
        [(name, n, n_rows, n == 0) for name, n in failures.items()],
        "expectation string, n_failed bigint, n_rows bigint, passed boolean",
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases, blocks and locations per district using fixed-size HyperLogLog sketches."""

    def estimate_distinct(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    districts = (
        read_table(spark, data_dir, "incidents")
        .filter("district IS NOT NULL")
        .groupBy("district")
    )
    return districts.agg(
        F.count("*").alias("n_rows"),
        estimate_distinct("case_number").alias("n_cases"),
        estimate_distinct("block").alias("n_blocks"),
        estimate_distinct("location").alias("n_locations"),
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incident's date in any supported format, returning the timestamp and the matched format's name."""
    return with_mixed_format_timestamp(read_table(spark, data_dir, "incidents")).select(
        "id", "ts", "form"
    )
