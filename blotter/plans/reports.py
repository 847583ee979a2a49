"""Aggregates for the exploration charts and the dashboard. Each report scans the incidents once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import DAY_NAMES, MONTH_NAMES, is_weekend, name_at, season
from blotter.functions.incident import SEVERITY_BANDS, severity_band
from blotter.functions.literals import map_lookup
from blotter.functions.numbers import percentage
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.groups import (
    mode_from_counts,
    top_per_group,
    top_rows,
    total,
    with_global_aggregates,
)
from blotter.operators.sampling import sample_rows
from blotter.operators.smoothing import density_curves
from blotter.operators.staging import materialize
from blotter.plans.inputs import (
    FLAGS,
    read_city_incidents,
    read_dated_incidents,
    with_boolean_flags,
    with_severity,
)
from blotter.settings import COORDINATES
from blotter.sources.tables import read_table
from blotter.sources.workspace import Workspace

TOP_CATEGORIES = {"primary_type": 15, "location_description": 15, "district": 20}
TOP_TYPES_BY_RATE = {"arrest": 20, "domestic": 12}


def _count_aggregates() -> list[Column]:
    """Return aggregate expressions for the incident count `n` and the number of incidents with each flag set."""
    return [F.count("*").alias("n"), *[F.count_if(name).alias(name) for name in FLAGS]]


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: record count, date range, offence type count, rates, and peak hour and season."""
    counts = (
        with_boolean_flags(read_dated_incidents(spark, data_dir))
        .groupBy("primary_type", "hour", "season")
        .agg(
            *_count_aggregates(),
            F.count_if("is_weekend").alias("weekend"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("n", *FLAGS, "weekend")]
    subtotals = counts.groupingSets(
        [["primary_type"], ["hour"], ["season"]], "primary_type", "hour", "season"
    ).agg(*sums, F.min("first").alias("first"), F.max("last").alias("last"))

    def grand_total(column: str) -> Column:
        return total(F.when(F.col("hour").isNotNull(), F.col(column)))

    return subtotals.agg(
        grand_total("n").alias("n_records"),
        F.to_date(F.min("first")).alias("date_min"),
        F.to_date(F.max("last")).alias("date_max"),
        F.count("primary_type").alias("crime_types"),
        *[
            percentage(grand_total(name), grand_total("n")).alias(f"{name}_pct")
            for name in (*FLAGS, "weekend")
        ],
        mode_from_counts("hour", "n").alias("peak_hour"),
        mode_from_counts("season", "n").alias("peak_season"),
    )


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the count, share, arrest rate and domestic rate across ten dimensions, partitioned by dimension."""
    incidents = with_severity(
        with_boolean_flags(read_dated_incidents(spark, data_dir)), data_dir
    )
    # Expand rows into four grouping sets instead of ten, then derive the dimensions from the much smaller result.
    grouping_sets = [
        ["primary_type", "severity"],
        ["location_description"],
        ["district"],
        ["event_year", "month", "day_of_week", "hour"],
    ]
    counts = incidents.groupingSets(
        grouping_sets, *[name for names in grouping_sets for name in names]
    ).agg(*_count_aggregates())
    weekend = is_weekend(F.col("day_of_week"))
    dimensions = {
        **{
            name: F.col(name)
            for names in grouping_sets
            for name in names
            if name != "event_year"
        },
        "year": F.col("event_year"),
        "season": season(F.col("month")),
        "day_type": F.when(weekend, "Weekend").when(~weekend, "Weekday"),
    }
    dimension_counts = (
        counts.select(
            "n",
            *FLAGS,
            *[expr.cast("string").alias(name) for name, expr in dimensions.items()],
        )
        .unpivot(["n", *FLAGS], list(dimensions), "dimension", "value")
        .filter("value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(*[F.sum(name).alias(name) for name in ("n", *FLAGS)])
    )
    # Every dated incident has an hour, so summing that dimension gives the grand totals.
    n_all, n_arrests = (
        F.sum(F.when(F.col("dimension") == "hour", F.col(name)))
        for name in ("n", "arrest")
    )
    report = with_global_aggregates(
        dimension_counts, n_all=n_all, arrests=n_arrests
    ).select(
        "dimension",
        "value",
        "n",
        percentage("n", "n_all").alias("share_pct"),
        *[percentage(name, "n").alias(f"{name}_pct") for name in FLAGS],
        (percentage("arrest", "n") >= percentage("arrests", "n_all")).alias(
            "high_arrest"
        ),
    )
    return Workspace.open(spark, out_dir).write_table(
        "exploration", report, partition_by=["dimension"]
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent offence types, location types and districts."""
    dimensions = list(TOP_CATEGORIES)
    counts = (
        read_table(spark, data_dir, "incidents")
        .groupingSets([[name] for name in dimensions], *dimensions)
        .count()
    )
    dimension_counts = counts.select(
        F.coalesce(
            *[F.when(F.col(name).isNotNull(), name) for name in dimensions]
        ).alias("dimension"),
        F.coalesce(*[F.col(name).cast("string") for name in dimensions]).alias("value"),
        F.col("count").alias("n"),
        "district",
    ).filter("value IS NOT NULL")
    ranked = top_per_group(
        dimension_counts,
        ["dimension"],
        [F.desc("n"), "district", "value"],
        max(TOP_CATEGORIES.values()),
    )
    within_limit = F.col("place") <= map_lookup(F.col("dimension"), TOP_CATEGORIES)
    return ranked.filter(within_limit).select("dimension", "place", "value", "n")


def type_share_top_ten(
    spark: SparkSession, data_dir: str, slices: int = 10
) -> DataFrame:
    """Return the shares of the most frequent offence types, grouping the rest into an "Others" slice."""
    incidents = read_table(spark, data_dir, "incidents").filter(
        "primary_type IS NOT NULL"
    )
    counts = with_global_aggregates(
        incidents.groupBy("primary_type").agg(F.count("*").alias("n")), n_all=F.sum("n")
    )
    top_types = counts.orderBy(F.desc("n"), "primary_type").take(slices)
    n_all = top_types[0].n_all if top_types else 0
    rows = [(rank, row.primary_type, row.n) for rank, row in enumerate(top_types, 1)]
    rows.append((slices + 1, "Others", n_all - sum(row.n for row in top_types)))
    slice_counts = create_local_dataframe(
        spark, rows, "slice int, label string, n bigint"
    )
    return slice_counts.withColumn("share_pct", percentage("n", F.lit(n_all)))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot incident counts by day of week and hour into a zero-filled 7 x 24 grid."""
    counts = (
        read_dated_incidents(spark, data_dir).groupBy("day_of_week", "hour").count()
    )
    hours = {f"h{hour:02d}": hour for hour in range(24)}
    grid = (
        create_local_dataframe(
            spark, enumerate(DAY_NAMES), "day_of_week int, day_name string"
        )
        .join(counts, "day_of_week", "left")
        .groupBy("day_of_week", "day_name")
        .pivot("hour", list(hours.values()))
        .sum("count")
    )
    return grid.toDF("day_of_week", "day_name", *hours).fillna(0)


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each calendar month's incident count over the years with data for it, and flag the peak month."""
    monthly_averages = (
        read_dated_incidents(spark, data_dir)
        .groupBy("month", "event_year")
        .count()
        .groupBy("month")
        .agg(
            F.count("*").cast("int").alias("n_years"), F.avg("count").alias("avg_count")
        )
    )
    return top_rows(
        monthly_averages, [F.desc("avg_count"), "month"], len(MONTH_NAMES)
    ).select(
        "month",
        name_at(MONTH_NAMES, F.col("month") - 1).alias("month_name"),
        "n_years",
        "avg_count",
        (F.col("place") == 1).alias("is_peak"),
    )


def district_arrest_ranking(
    spark: SparkSession, data_dir: str, min_incidents: int = 100, size: int = 20
) -> DataFrame:
    """Return the top districts by arrest rate, among those with at least `min_incidents`, with the citywide rate."""
    district_counts = (
        with_boolean_flags(read_table(spark, data_dir, "incidents"))
        .groupBy("district")
        .agg(*_count_aggregates()[:2])
    )
    ranking = _rank_by_rate(
        materialize(district_counts), "district", "arrest", min_incidents, size
    )
    return ranking.withColumnRenamed("rate_pct", "arrest_pct")


def type_rate_rankings(
    spark: SparkSession, data_dir: str, min_incidents: int = 50
) -> DataFrame:
    """Return the top offence types by arrest rate and by domestic rate."""
    type_counts = materialize(
        with_boolean_flags(read_table(spark, data_dir, "incidents"))
        .groupBy("primary_type")
        .agg(*_count_aggregates())
    )
    arrest_ranking, domestic_ranking = (
        _rank_by_rate(type_counts, "primary_type", measure, min_incidents, size).select(
            F.lit(measure).alias("measure"), "*"
        )
        for measure, size in TOP_TYPES_BY_RATE.items()
    )
    return arrest_ranking.union(domestic_ranking)


def _rank_by_rate(
    counts: DataFrame, key: str, measure: str, min_incidents: int, size: int
) -> DataFrame:
    overall_rate = counts.agg(percentage(F.sum(measure), F.sum("n"))).scalar()
    eligible = counts.filter(F.col(key).isNotNull() & (F.col("n") >= min_incidents))
    ranked = top_rows(
        eligible.withColumn("rate_pct", percentage(measure, "n")),
        [F.desc("rate_pct"), key],
        size,
    )
    comparison = ranked.select(
        key, "place", "n", "rate_pct", overall_rate.alias("overall_pct")
    )
    return comparison.withColumn(
        "above_average", F.col("rate_pct") >= F.col("overall_pct")
    )


def severity_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count, share and arrest rate for the low, medium and high severity bands."""
    incidents = with_severity(
        with_boolean_flags(read_table(spark, data_dir, "incidents")), data_dir
    )
    counts = incidents.groupBy(severity_band(F.col("severity")).alias("band")).agg(
        *_count_aggregates()[:2]
    )
    zero_counts = create_local_dataframe(
        spark,
        [(band, 0, 0) for band in SEVERITY_BANDS],
        "band string, n bigint, arrest bigint",
    )
    bands = (
        counts.union(zero_counts)
        .groupBy("band")
        .agg(F.sum("n").alias("n"), F.sum("arrest").alias("arrest"))
    )
    bands = with_global_aggregates(bands, n_all=F.sum("n"), arrests=F.sum("arrest"))
    return bands.filter("band IS NOT NULL").select(
        "band",
        "n",
        percentage("n", "n_all").alias("share_pct"),
        F.coalesce(percentage("arrest", "n"), F.lit(0.0)).alias("arrest_pct"),
        percentage("arrests", "n_all").alias("overall_arrest_pct"),
    )


def hour_density_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of incident hour per severity band, to compare the bands' peak hours."""
    incidents = with_severity(read_dated_incidents(spark, data_dir), data_dir)
    banded = incidents.withColumns(
        {
            "band": severity_band(F.col("severity")),
            "value": F.col("hour").cast("double"),
        }
    )
    counts = materialize(
        banded.filter("band IS NOT NULL")
        .groupBy("band", "value")
        .agg(F.count("*").alias("n"))
    )
    upper_bounds = create_local_dataframe(
        spark, [(band, 23.0) for band in SEVERITY_BANDS], "band string, top double"
    )
    return density_curves(counts, "band", upper_bounds)


def map_sample(spark: SparkSession, data_dir: str, size: int = 20_000) -> DataFrame:
    """Return a deterministic uniform sample of incidents within the city bounds, with severity, for the map."""
    points = read_city_incidents(spark, data_dir).select(
        "id", *COORDINATES, "primary_type"
    )
    return with_severity(sample_rows(points, "id", size), data_dir)
