"""Helpers for small tables, with a size check on every broadcast and collect."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.errors import SizeLimitExceededError
from blotter.operators.staging import materialize_with_sums

MAX_BROADCAST_BYTES = 32 << 20


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect an inherently small table to the driver. Raise rather than truncate if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise SizeLimitExceededError(f"Expected at most {max_rows} {description}.")
    return table


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, estimating its size in the same pass, and add a broadcast hint if small.

    Larger lookups use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return materialize_lookup_with_sums(df)[0]


def materialize_lookup_with_sums(
    df: DataFrame, *sum_cols: Column
) -> tuple[DataFrame, list[int]]:
    """Return the materialized lookup and the sums of the integer `sum_cols`, computed in the same pass."""
    varlen_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    lengths = (
        F.coalesce(F.octet_length(df[name].cast("string")), F.lit(0))
        for name in varlen_cols
    )
    lookup_df, (n_bytes, *sums) = materialize_with_sums(
        df, sum(lengths, F.lit(8 + 8 * len(df.columns))), *sum_cols
    )
    return F.broadcast(lookup_df) if n_bytes <= MAX_BROADCAST_BYTES else lookup_df, sums


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples. Using Arrow embeds them in the plan and avoids starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
