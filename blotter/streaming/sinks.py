"""Parquet sinks for `foreachBatch` whose per-batch cost scales with batch size rather than table size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.bounded import materialize_lookup
from blotter.operators.groups import first_per_group
from blotter.sources.append_table import AppendTable
from blotter.sources.workspace import Workspace

# Every task writes one file per partition directory, so batches spanning more hours are partitioned by month instead.
MAX_HOUR_FOLDERS = 7 * 24


@dataclass(frozen=True)
class HourlyLog:
    """Append-only log partitioned by the hour of the `time` column. Replaying a batch appends duplicates.

    Backlog batches are partitioned by month and sorted by hour, so readers can skip the hours they do not need.
    """

    workspace: Workspace
    name: str
    time: str

    def hours_of(self, df: DataFrame) -> list[str]:
        return [
            hour for (hour,) in df.select(self._hour()).distinct().collect() if hour
        ]

    def append(self, df: DataFrame, hours: Sequence[str] = ()) -> None:
        """Append `df`, treating it as a backlog batch if `hours` has more than `MAX_HOUR_FOLDERS` entries."""
        df = df.withColumn("hour", self._hour())
        name = self.name
        partition_col = "hour"
        if len(hours) > MAX_HOUR_FOLDERS:
            df = df.withColumn(
                "month", F.trunc(self.time, "month")
            ).sortWithinPartitions("month", "hour")
            name, partition_col = self._backlog, "month"
        df.write.mode("append").partitionBy(partition_col).parquet(
            self.workspace.path_to_write(name)
        )

    def read_hours_of(
        self, df: DataFrame, hours: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all logged rows for `hours` (by default, those in `df`). Only matching partitions are listed."""
        hours = self.hours_of(df) if hours is None else hours
        spark, logged = df.sparkSession, df.limit(0)
        if paths := self._existing(self.name, {f"hour={hour}" for hour in hours}):
            logged = spark.read.schema(df.schema).parquet(*paths)
        if paths := self._existing(
            self._backlog, {f"month={hour.rpartition('-')[0]}-01" for hour in hours}
        ):
            backlog = spark.read.schema(
                StructType(list(df.schema)).add("hour", "string")
            ).parquet(*paths)
            logged = logged.union(
                backlog.filter(F.col("hour").isin(*hours)).select(*df.columns)
            )
        return logged

    @property
    def _backlog(self) -> str:
        return f"{self.name}_backlog"

    def _existing(self, name: str, partitions: Iterable[str]) -> list[str]:
        entries = (
            [f"{name}/{partition}" for partition in sorted(partitions)]
            if self.workspace.has(name)
            else []
        )
        return [
            self.workspace.path(entry) for entry in entries if self.workspace.has(entry)
        ]

    def _hour(self) -> Column:
        return F.date_format(self.time, "yyyy-MM-dd_HH")


def create_latest_per_key_table(
    workspace: Workspace, schema: StructType, keys: Sequence[str]
) -> AppendTable:
    """Create a table for recomputed rows that keeps the latest row per key, ordered by an extra `batch` column."""
    versioned_schema = StructType(list(schema)).add("batch", "long")
    return AppendTable(
        workspace,
        "table",
        versioned_schema,
        lambda df: first_per_group(df, keys, [F.desc("batch")]),
    )


class UpsertTable:
    """Table that keeps the first row per key by `precedence`, across the seed data and all upserted batches.

    The seed data, which may be a full archive, is written on the first run and never rewritten.
    """

    def __init__(
        self,
        workspace: Workspace,
        seed: DataFrame,
        schema: StructType,
        key: str,
        precedence: Sequence[Column],
    ):
        self._key = key
        self._seed = workspace.table_built_once(
            "seed", lambda: seed.select(*schema.names)
        )
        self._changes = AppendTable(
            workspace,
            "table",
            schema,
            lambda df: first_per_group(df, [key], precedence),
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._changes.append(df, batch_id)

    def read(self) -> DataFrame:
        # Only seed rows whose keys have been upserted are shuffled for deduplication.
        upserted = self._changes.read_unmerged()
        changed_keys = materialize_lookup(upserted.select(self._key).distinct())
        candidates = self._seed.join(changed_keys, self._key, "semi").unionByName(
            upserted
        )
        return self._seed.join(changed_keys, self._key, "anti").unionByName(
            self._changes.merge(candidates)
        )
