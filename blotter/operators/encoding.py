"""Label encoding for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import coalesce_unknown
from blotter.operators.bounded import materialize_lookup
from blotter.operators.groups import value_counts
from blotter.operators.ordering import with_index_in_group


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in code-point order, treating null as UNKNOWN."""
    counts = value_counts(
        df.select(*[coalesce_unknown(column).alias(column) for column in columns]),
        columns,
    )
    indexed = with_index_in_group(counts, ["column_name"], "value", "code")
    return materialize_lookup(indexed.select("column_name", "value", "code", "n"))


def apply_label_encoding(
    df: DataFrame, codes: DataFrame, code_columns: Mapping[str, str]
) -> DataFrame:
    """Replace nulls with UNKNOWN in each source column and add its code column. Unseen values get a null code."""
    encoded = df
    for column, code_column in code_columns.items():
        lookup = (
            codes.filter(F.col("column_name") == column)
            .select("value", "code")
            .toDF(column, code_column)
        )
        encoded = encoded.withColumn(column, coalesce_unknown(column)).join(
            lookup, column, "left"
        )
    return encoded.select(*df.columns, *code_columns.values())
