"""Global row indexing and positional lookups without a single-partition sort."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.operators.bounded import collect_bounded
from blotter.operators.staging import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
PLACE_BITS = 33

# Below this index, a per-task heap finds a row more cheaply than a distributed sort.
MAX_HEAP_ROWS = 10_000

# Enough for one bucket per day of every four-digit year.
MAX_BANDS = 4_000_000


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global row index in `order`, which must have no ties.

    Rows are range-partitioned and numbered within their partition, then offset by the sizes of the preceding
    partitions. The checkpoint fixes the sampled range boundaries, so task retries give consistent results.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, PLACE_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return with_ids.withColumn(
        name, partition_offset + F.col(name).bitwiseAND((1 << PLACE_BITS) - 1)
    )


def with_index_in_group(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add a zero-based index by ascending `value`, which must be unique within a group. Groups can be any size."""
    indexed = with_row_index(df, [*keys, value], name)
    offsets = indexed.groupBy(*keys).agg(F.min(name).alias("group_start"))
    return indexed.join(offsets, list(keys)).select(
        *df.columns, F.expr(f"int(`{name}` - group_start)").alias(name)
    )


def row_at(df: DataFrame, order: Sequence[Column | str], index: int) -> Row:
    """Return the row at zero-based `index` when sorted by `order`."""
    if index < MAX_HEAP_ROWS:
        return df.orderBy(*order).offset(index).first()
    indexed = with_row_index(materialize(df), order, "row_index")
    return indexed.filter(F.col("row_index") == index).drop("row_index").first()


@dataclass(frozen=True)
class Bands:
    """Cumulative row counts by ascending bucket key, used to find the bucket that contains a row index."""

    values: list
    ends: list[int]

    @classmethod
    def count(cls, df: DataFrame, band: Column) -> "Bands":
        """Count rows by the bucket key `band`, which must not be null."""
        counts = collect_bounded(
            df.groupBy(band.alias("band")).count(), MAX_BANDS, "bands"
        ).sort_by("band")
        return cls(
            counts["band"].to_pylist(), list(accumulate(counts["count"].to_pylist()))
        )

    @property
    def n_rows(self) -> int:
        return self.ends[-1] if self.ends else 0

    def locate(self, index: int) -> tuple[object, int]:
        """Return the key of the bucket containing zero-based `index`, and the offset within that bucket."""
        bucket = bisect_right(self.ends, index)
        return self.values[bucket], index - (self.ends[bucket - 1] if bucket else 0)
