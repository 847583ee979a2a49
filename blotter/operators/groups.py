"""Per-group top-N rows, modes and totals. Each reduces rows before shuffling, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.bounded import materialize_lookup
from blotter.operators.staging import materialize, with_column_evaluated_once


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a one-based rank in `place`. Null keys form their own group.

    Spark applies a small rank limit within each task before the shuffle.
    """
    # Lead with a hash: Spark sorts fast when the first eight bytes differ, which is rare for keys like case numbers.
    rank = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows overall, with a one-based rank in `place`. The limit is applied before the window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order` regardless of input order."""
    return top_per_group(df, keys, order, 1).drop("place")


def anti_join_archive(df: DataFrame, archive: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `archive`, using null-safe equality. Keys must be unique in `df`.

    A plain anti-join would shuffle every key in a large archive. A semi-join first filters it to the keys
    in `df`, which needs only a scan as long as `df` is small.
    """
    input_keys = materialize_lookup(df.select(F.col(key).alias("wanted_key")))
    known_keys = archive.select(F.col(key).alias("known_key")).join(
        input_keys, F.expr("known_key <=> wanted_key"), "semi"
    )
    return df.join(
        known_keys.distinct(), F.col(key).eqNullSafe(F.col("known_key")), "anti"
    )


def prepare_for_skew_join(aggregate: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate to be joined back to its source rows on a potentially skewed `key`.

    Spark would reuse the aggregate's partitioning, but it splits a skewed join only if both sides are shuffled for it.
    """
    return with_column_evaluated_once(aggregate, key, F.col(key))


def filter_groups(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Keep rows whose `key` group satisfies an aggregate `condition`, without collecting a group in one task."""
    matching_groups = (
        df.groupBy(key).agg(condition.alias("is_chosen")).filter("is_chosen")
    )
    return df.join(prepare_for_skew_join(matching_groups, key), key, "semi")


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode, given one row per value. Ties go to the smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def total(column: Column | str) -> Column:
    """Return a sum aggregate that is 0 rather than null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row without using a single-partition window."""
    df = materialize(df)
    totals = df.agg(
        F.struct(*[expr.alias(name) for name, expr in aggregates.items()])
    ).scalar()
    return df.withColumn("totals", totals).select(*df.columns, "totals.*")


def melt(df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`. Unlike `DataFrame.unpivot`, this preserves partitioning."""
    stack_args = ", ".join(f"'{name}', `{name}`" for name in columns)
    return df.selectExpr(
        *id_columns, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value of several string columns in one pass, returning `column_name`, `value` and `n`."""
    melted = melt(df, [], columns).filter(F.col("value").isNotNull())
    return melted.groupBy("column_name", "value").agg(F.count("*").alias("n"))
