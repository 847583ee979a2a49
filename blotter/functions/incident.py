"""Business rules for city bounds, incident severity and risk levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.settings import LATITUDE_RANGE, LONGITUDE_RANGE

# Inclusive (min, max) severity score of each band.
SEVERITY_BANDS = {"Low (1-3)": (1, 3), "Medium (4-6)": (4, 6), "High (7-10)": (7, 10)}

# Minimum mean severity for a zone to be rated high or medium risk.
HIGH_RISK_SEVERITY = 7
MEDIUM_RISK_SEVERITY = 4


def in_city_bounds() -> Column:
    """Check whether `latitude` and `longitude` are in the city's bounding box; never true for null or NaN."""
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


def severity_band(severity: Column) -> Column:
    """Return the band label for a severity score, or null for a score outside 1..10."""
    return F.coalesce(
        *[
            F.when(severity.between(*bounds), band)
            for band, bounds in SEVERITY_BANDS.items()
        ]
    )


def risk_level(mean_severity: Column) -> Column:
    """Classify risk by mean severity rather than incident count, so many minor offences do not imply high risk."""
    return (
        F.when(mean_severity >= HIGH_RISK_SEVERITY, "HIGH")
        .when(mean_severity >= MEDIUM_RISK_SEVERITY, "MEDIUM")
        .otherwise("LOW")
    )
