"""Nearest-centre assignment. Centres are embedded in the expression to avoid a join or shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import array_literal, double_sql
from blotter.operators.arrays import to_matrix, squared_distances


@dataclass(frozen=True)
class Centres:
    """Cluster centres over the feature `columns`, with one row of `points` per id. `ids` are in ascending order."""

    columns: tuple[str, ...]
    ids: tuple[int, ...]
    points: np.ndarray

    @classmethod
    def numbered(cls, columns: Sequence[str], points: np.ndarray) -> "Centres":
        return cls(tuple(columns), tuple(range(len(points))), points)

    @classmethod
    def none(cls, columns: Sequence[str]) -> "Centres":
        """Return a model with no centres, for empty input."""
        return cls.numbered(columns, np.empty((0, len(columns))))

    @classmethod
    def from_table(cls, table: pa.Table, columns: Sequence[str]) -> "Centres":
        table = table.sort_by("cluster_id")
        return cls(
            tuple(columns),
            tuple(table["cluster_id"].to_pylist()),
            to_matrix(table, columns),
        )

    @classmethod
    def from_document(cls, document: Mapping) -> "Centres":
        columns = tuple(document["columns"])
        return cls(
            columns,
            tuple(document["ids"]),
            np.array(document["points"]).reshape(-1, len(columns)),
        )

    def to_document(self) -> dict:
        return {"columns": self.columns, "ids": self.ids, "points": self.points}

    def candidates(self) -> Column:
        """Return a struct of all centre `ids` and the row's squared `distances` to those centres."""
        distances = [
            " + ".join(
                f"pow(double(`{name}`) - {double_sql(coord)}, 2)"
                for name, coord in zip(self.columns, point)
            )
            for point in self.points
        ]
        return F.expr(
            f"struct(CAST(array({', '.join(map(str, self.ids))}) AS ARRAY<BIGINT>) AS ids, "
            f"CAST(array({', '.join(distances)}) AS ARRAY<DOUBLE>) AS distances)"
        )


def with_nearest_centre(df: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre's `cluster_id` and the `squared_distance` to it. Ties go to the smallest id."""
    return _pick_nearest(df.withColumn("candidates", centres.candidates()))


def with_nearest_centre_per_model(
    df: DataFrame, models: Mapping[str, Centres]
) -> DataFrame:
    """Assign clusters for several models in one pass, returning one row per input row and `model`."""
    exploded = df.select(
        "*",
        F.posexplode(array_literal(models, "string")).alias("model_number", "model"),
    )
    return with_nearest_centre_for_model(
        exploded, "model_number", list(models.values())
    ).drop("model_number")


def with_nearest_centre_for_model(
    df: DataFrame, model_idx_col: str, models: Sequence[Centres]
) -> DataFrame:
    """Assign each row a cluster from the model indexed by `model_idx_col`, or null if there is none."""
    return _pick_nearest(
        df.withColumn("candidates", _candidate_centres(models, F.col(model_idx_col)))
    )


def nearest_cluster_ids(models: Sequence[Centres]) -> Column:
    """Return an array of the row's cluster id for each model. All models must use the same feature columns."""
    if not models:
        return F.array().cast("array<bigint>")

    @F.arrow_udf("array<bigint>")
    def assign_clusters(features: pa.Array) -> pa.Array:
        points = to_matrix(
            pa.RecordBatch.from_struct_array(features), models[0].columns
        )
        nearest_indices = (
            squared_distances(points, model.points).argmin(axis=1) for model in models
        )
        ids = np.column_stack(
            [
                np.take(model.ids, indices)
                for model, indices in zip(models, nearest_indices)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, ids.size + 1, len(models), dtype=np.int32), ids.ravel()
        )

    return assign_clusters(F.struct(*models[0].columns))


def _candidate_centres(models: Sequence[Centres], model_idx: Column) -> Column:
    """Return the candidates of the model at `model_idx`. Array literals keep code size independent of model count."""
    ids = [
        F.get(array_literal(values, "bigint"), model_idx)
        for values in zip_longest(*(model.ids for model in models))
    ]
    distances = [F.lit(0.0)] * len(ids)
    for axis, name in enumerate(models[0].columns if models else ()):
        for i, coords in enumerate(
            zip_longest(*(model.points[:, axis] for model in models))
        ):
            distances[i] += F.pow(
                F.col(name).cast("double")
                - F.get(array_literal(coords, "double"), model_idx),
                2,
            )
    return F.struct(
        F.array(*ids).cast("array<bigint>").alias("ids"),
        F.array(*distances).cast("array<double>").alias("distances"),
    )


def _pick_nearest(df: DataFrame) -> DataFrame:
    min_distance = "array_min(candidates.distances)"
    return df.selectExpr(
        "* EXCEPT (candidates)",
        f"get(candidates.ids, int(array_position(candidates.distances, {min_distance})) - 1) AS cluster_id",
        f"{min_distance} AS squared_distance",
    )
