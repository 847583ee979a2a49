"""Missing value imputation using per-group statistics, with a column-wide fallback."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import nan_to_null
from blotter.operators.bounded import materialize_lookup
from blotter.operators.groups import mode_from_counts, melt
from blotter.operators.quantiles import exact_quantile
from blotter.operators.staging import materialize

# Computes the `fill` per key from rows of `value` and its count `n`.
Statistic = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class ImputationModel:
    """Fitted fill values. `by_group` has the `group` column and `<column>_fill`; `overall` holds the fallbacks.

    Rows with a null group are first assigned to `default_group`, if set.
    """

    group: str
    by_group: DataFrame
    overall: dict[str, object]
    default_group: object = None

    def apply(self, df: DataFrame, with_sources: bool = False) -> DataFrame:
        """Impute nulls and NaNs. `with_sources` adds `<column>_source`: `given`, the group column name or `overall`."""
        dtypes, filled, sources = dict(df.dtypes), {}, {}
        for column, fallback in self.overall.items():
            original = (
                nan_to_null(column)
                if dtypes[column] in ("double", "float")
                else F.col(column)
            )
            group_fill = F.col(f"{column}_fill")
            filled[column] = F.coalesce(original, group_fill, F.lit(fallback))
            if with_sources:
                source = F.when(original.isNotNull(), "given").when(
                    group_fill.isNotNull(), self.group
                )
                sources[f"{column}_source"] = source.otherwise("overall")
        with_group = df.withColumn(
            self.group, F.coalesce(self.group, F.lit(self.default_group))
        )
        joined = with_group.join(self.by_group, self.group, "left")
        return joined.withColumns(filled | sources).select(*df.columns, *sources)


def fit_medians(
    df: DataFrame, group: str, columns: Sequence[str], count_filled: bool = True
) -> ImputationModel:
    """Fit exact per-group medians on the rows with no missing values in `columns`.

    The overall median is computed after per-group imputation if `count_filled` is true, and from the
    complete rows otherwise.
    """

    def compute_medians(melted: DataFrame, keys: list[str]) -> DataFrame:
        return exact_quantile(melted, keys, 0.5, "fill")

    row_counts = _count_distinct_rows(
        df.select(group, *[nan_to_null(column).alias(column) for column in columns])
    )
    complete_rows = row_counts.dropna(subset=list(columns))
    model = _fit_group_fills(complete_rows, group, columns, compute_medians)
    return _fit_overall_fills(
        model,
        model.apply(row_counts) if count_filled else complete_rows,
        compute_medians,
    )


def fit_modes(df: DataFrame, group: str, columns: Sequence[str]) -> ImputationModel:
    """Fit per-group modes, then overall modes after per-group imputation.

    The most frequent group becomes the default group. Ties go to the smallest value.
    """

    def compute_modes(melted: DataFrame, keys: list[str]) -> DataFrame:
        counts = melted.groupBy(*keys, "value").agg(F.sum("n").alias("n"))
        return counts.groupBy(*keys).agg(mode_from_counts("value", "n").alias("fill"))

    row_counts = _count_distinct_rows(df.select(group, *columns))
    group_mode = (
        compute_modes(row_counts.withColumnRenamed(group, "value"), []).first().fill
    )
    grouped = row_counts.withColumn(group, F.coalesce(group, F.lit(group_mode)))
    # Each group has few distinct rows, so one shuffle by group can serve all three aggregations that follow.
    model = replace(
        _fit_group_fills(grouped.repartition(group), group, columns, compute_modes),
        default_group=group_mode,
    )
    return _fit_overall_fills(model, model.apply(row_counts), compute_modes)


def _count_distinct_rows(df: DataFrame) -> DataFrame:
    """Materialize the distinct rows with their counts `n`, so later fitting steps do not rescan the table."""
    return materialize(df.groupBy(*df.columns).agg(F.count("*").alias("n")))


def _fit_group_fills(
    row_counts: DataFrame, group: str, columns: Sequence[str], statistic: Statistic
) -> ImputationModel:
    fills = statistic(
        melt(row_counts, [group, "n"], columns).dropna(), [group, "column_name"]
    )
    pivot_exprs = [
        F.expr(f"max(if(column_name = '{name}', fill, NULL)) AS `{name}_fill`")
        for name in columns
    ]
    return ImputationModel(
        group,
        materialize_lookup(fills.groupBy(group).agg(*pivot_exprs)),
        dict.fromkeys(columns),
    )


def _fit_overall_fills(
    model: ImputationModel, row_counts: DataFrame, statistic: Statistic
) -> ImputationModel:
    overall = statistic(
        melt(row_counts, ["n"], list(model.overall)).dropna(), ["column_name"]
    )
    return replace(model, overall=model.overall | dict(overall.collect()))
