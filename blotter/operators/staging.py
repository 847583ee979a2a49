"""Helpers that avoid recomputation. Materialized data is written to shared storage and survives executor loss."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blotter.session import get_checkpoint_dir
from blotter.sources.files import create_temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for reuse by downstream steps."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back, so downstream steps benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_temp_dir(spark, get_checkpoint_dir(spark))}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_sums(df: DataFrame, *exprs: Column) -> tuple[DataFrame, list[int]]:
    """Checkpoint `df` and sum each integer expression in `exprs` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, *[F.sum(expr).alias(str(i)) for i, expr in enumerate(exprs)]
        )
    )
    return checkpointed_df, [
        observation.get.get(str(i)) or 0 for i in range(len(exprs))
    ]


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Predicate pushdown moves a filter on an ordinary column below its projection, evaluating the expression again.
    Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
