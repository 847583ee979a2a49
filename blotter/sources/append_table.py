"""An append-only Parquet table with exactly-once writes keyed by batch ID."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blotter.operators.bounded import create_local_dataframe
from blotter.sources.workspace import Workspace

# Number of same-level parts compacted into one next-level part. Limits reads to a few dozen directories.
PARTS_PER_LEVEL = 16


class TablePart(NamedTuple):
    last_batch: int
    level: int


@dataclass(frozen=True)
class AppendTable:
    """A table that writes each batch to its own directory and commits it by updating the `parts.json` manifest.

    The optional `merge` must be associative and commutative, such as a sum or top record per key. It is applied to each
    batch, on compaction and on read. Directories superseded by compaction are left to the storage retention policy.
    """

    workspace: Workspace
    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping IDs at or below the last committed batch ID."""
        parts = self._parts()
        if parts and parts[-1].last_batch >= batch_id:
            return
        parts.append(self._write(df, TablePart(batch_id, 0)))
        while (
            len(parts) >= PARTS_PER_LEVEL
            and parts[-PARTS_PER_LEVEL].level == parts[-1].level
        ):
            compacted = self._write(
                self._read(parts[-PARTS_PER_LEVEL:]),
                TablePart(batch_id, parts[-1].level + 1),
            )
            parts[-PARTS_PER_LEVEL:] = [compacted]
        self.workspace.write_document(
            f"{self.name}/parts.json", [part._asdict() for part in parts]
        )

    def last_batch(self) -> int | None:
        return max((part.last_batch for part in self._parts()), default=None)

    def read(self) -> DataFrame:
        return self.merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        return self._read(self._parts())

    def _parts(self) -> list[TablePart]:
        manifest_path = f"{self.name}/parts.json"
        return (
            [TablePart(**part) for part in self.workspace.read_document(manifest_path)]
            if self.workspace.has(manifest_path)
            else []
        )

    def _write(self, df: DataFrame, part: TablePart) -> TablePart:
        self.workspace.write_table(
            self._folder(part), self.merge(df).select(*self.schema.names)
        )
        return part

    def _read(self, parts: Sequence[TablePart]) -> DataFrame:
        spark = self.workspace.spark
        paths = [self.workspace.path(self._folder(part)) for part in parts]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], self.schema)
        )

    def _folder(self, part: TablePart) -> str:
        return f"{self.name}/through-{part.last_batch}-level-{part.level}"
