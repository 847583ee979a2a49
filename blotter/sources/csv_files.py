"""Read and write gzipped CSV with lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.functions.formats import CSV_QUOTING
from blotter.sources.workspace import Workspace

RFC_4180 = {
    **CSV_QUOTING,
    "header": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Write `df` as gzipped CSV, one file per task, and return a DataFrame that reads the output.

    Nulls are written as empty fields and empty strings as `""`.
    """
    df.write.mode("overwrite").options(**RFC_4180, compression="gzip").csv(
        workspace.path_to_write(name)
    )
    return read_csv(workspace.spark, workspace.path(name), df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    # Spark reads `""` as null by default. A random `nullValue` sentinel preserves empty strings.
    options = {"multiLine": "true", "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**RFC_4180, **options).csv(path)
