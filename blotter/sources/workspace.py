"""Read and write artifacts in a job's output directory."""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.errors import InputError, MissingArtifactError
from blotter.session import get_checkpoint_dir
from blotter.sources import files

logger = logging.getLogger(__name__)

# Always overwrite the whole table and write a _SUCCESS marker, regardless of the cluster defaults.
TABLE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Guards the ownership markers, since a job writes several artifacts to one directory concurrently.
CLAIM_LOCK = threading.Lock()


@dataclass(frozen=True)
class Workspace:
    """Named tables and documents under one root directory. Writing to an existing name overwrites only that artifact."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None) -> "Workspace":
        """Open the workspace at `out_dir`, defaulting to a new one under the shared checkpoint directory."""
        root = (
            str(out_dir)
            if out_dir
            else f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        )
        logger.info("Working in %s", root)
        return cls(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def path_to_write(self, name: str) -> str:
        """Return the path for `name`, checking ownership of its top-level directory so only job output is overwritten."""
        top_level = name.partition("/")[0]
        marker = f".{top_level}.blotter"
        with CLAIM_LOCK:
            if not self.has(marker):
                if self.has(top_level):
                    raise InputError(
                        f"{self.path(top_level)} was not made by these jobs; choose another output folder."
                    )
                files.write_text(self.spark, self.path(marker), "")
        return self.path(name)

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def is_complete(self, table: str) -> bool:
        return self.has(f"{table}/_SUCCESS")

    def names_in(self, directory: str) -> list[str]:
        return files.list_names(self.spark, self.path(directory))

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        writer = (
            df.write.mode("overwrite")
            .options(**TABLE_OPTIONS, **(options or {}))
            .partitionBy(*partition_by)
        )
        writer.parquet(self.path_to_write(name))
        saved_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return saved_df.select(*df.columns) if partition_by else saved_df

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._existing(name))

    def table_built_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it is complete; otherwise call `build` and write the result."""
        return (
            self.read_table(name)
            if self.is_complete(name)
            else self.write_table(name, build())
        )

    def write_records(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as JSON Lines and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").options(**JSON_OPTIONS).json(
            self.path_to_write(name)
        )
        return self.read_records(name, df.schema)

    def read_records(self, name: str, schema: StructType | str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**JSON_OPTIONS)
            .json(self._existing(name))
        )

    def write_document(self, name: str, content: Any) -> None:
        """Atomically write a small value, such as a model or its metrics, to a single JSON file."""
        text = json.dumps(content, indent=2, ensure_ascii=False, default=_to_json_value)
        files.write_text(self.spark, self.path_to_write(name), text + "\n")

    def read_document(self, name: str) -> Any:
        return json.loads(files.read_text(self.spark, self._existing(name)))

    def _existing(self, name: str) -> str:
        if not self.has(name):
            raise MissingArtifactError(
                f"{self.path(name)} does not exist; run the job that saves it first."
            )
        return self.path(name)


def _to_json_value(value: Any) -> Any:
    """Convert NumPy values to numbers or lists, and dates and times to ISO 8601 strings."""
    return value.tolist() if hasattr(value, "tolist") else value.isoformat()
