"""Schemas and reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.tables import require_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (file or directory). Columns in `SCHEMAS` are required but are not cast."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, StructType.fromDDL(SCHEMAS[name]).names)
    return df
