"""Constants shared across jobs."""

SEED = 42

# City bounding box in degrees; bounds are inclusive.
LATITUDE_RANGE = (41.6, 42.0)
LONGITUDE_RANGE = (-87.9, -87.5)
COORDINATES = ("latitude", "longitude")

# Placeholder for a missing offence type or location type.
UNKNOWN = "UNKNOWN"

# Fallback for offence types missing from the severity lookup table.
DEFAULT_SEVERITY = 2

# Inputs with fewer rows are flagged as too small to train on.
MIN_TRAINING_ROWS = 10_000

# Default model version used to serve requests.
SERVED_VERSION = "v1"

# Clusters are considered well separated above this mean silhouette score.
SILHOUETTE_TARGET = 0.5
