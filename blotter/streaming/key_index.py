"""An index of archived keys that lets a stream look up each batch without scanning the archive."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.groups import anti_join_archive
from blotter.sources.workspace import Workspace

KEYS_PER_BUCKET = 4_000_000

# Maximum number of key hashes to push down to the Parquet reader for page skipping.
# A larger batch reads most pages of its buckets anyway.
MAX_PUSHED_HASHES = 2_000


@dataclass(frozen=True)
class KeyIndex:
    """Distinct keys, partitioned into hash buckets and sorted by hash, with a Bloom filter per row group."""

    entries: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def built_once(
        cls, workspace: Workspace, archive: DataFrame, key: str
    ) -> "KeyIndex":
        table_name = f"{key}_index"
        metadata_file = f"{key}_index.json"
        entries = archive.select(key, F.xxhash64(key).alias("hash"))
        if not workspace.has(metadata_file):
            n_buckets = max(1, math.ceil(archive.count() / KEYS_PER_BUCKET))
            bucketed = (
                entries.distinct()
                .withColumn("bucket", _hash_bucket(n_buckets))
                .repartition("bucket")
            )
            options = {
                "parquet.bloom.filter.enabled#hash": "true",
                "parquet.bloom.filter.max.bytes": KEYS_PER_BUCKET,
            }
            workspace.write_table(
                table_name,
                bucketed.sortWithinPartitions("bucket", "hash"),
                ["bucket"],
                options,
            )
            workspace.write_document(metadata_file, {"n_buckets": n_buckets})
        index_df = workspace.spark.read.schema(
            f"{entries.schema.toDDL()}, bucket int"
        ).parquet(workspace.path(table_name))
        return cls(index_df, key, workspace.read_document(metadata_file)["n_buckets"])

    def without_known(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the archive (null-safe). `df` must be materialized, with one row per key."""
        hashes = df.select(F.xxhash64(self.key).alias("hash"))
        buckets = hashes.agg(F.collect_set(_hash_bucket(self.n_buckets))).first()[0]
        candidates = self.entries.filter(F.col("bucket").isin(buckets))
        pushdown_hashes = (
            hashes.limit(MAX_PUSHED_HASHES + 1).toArrow()["hash"].to_pylist()
        )
        if 0 < len(pushdown_hashes) <= MAX_PUSHED_HASHES:
            candidates = candidates.filter(
                f"hash IN ({', '.join(f'{key_hash}L' for key_hash in pushdown_hashes)})"
            )
        return anti_join_archive(df, candidates, self.key)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod("hash", F.lit(n_buckets)).cast("int")
