"""Expressions for parsing portal timestamps and deriving calendar fields."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.literals import doubles_sql

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# (name, pattern) pairs for the non-portal formats found in downloads. The month always precedes the day.
FALLBACK_DATE_FORMATS = (
    ("us_24h", "MM/dd/yyyy HH:mm:ss"),
    ("us_24h", "MM/dd/yyyy HH:mm"),
    ("us_day", "MM/dd/yyyy"),
    ("iso", "yyyy-MM-dd HH:mm:ss"),
    ("iso", "yyyy-MM-dd'T'HH:mm:ss"),
    ("iso_day", "yyyy-MM-dd"),
)

# (feature prefix, calendar column, period) for each cyclical encoding.
CYCLES = (("hour", "hour", 24), ("day", "day_of_week", 7), ("month", "month", 12))
CYCLICAL_FEATURES = tuple(
    f"{prefix}_{suffix}" for prefix, _, _ in CYCLES for suffix in ("sin", "cos")
)
TIME_FEATURES = (*CYCLICAL_FEATURES, "is_weekend")


def parse_portal_timestamp(column: str) -> Column:
    """Parse the exact format `MM/dd/yyyy hh:mm:ss AM` (or PM, case-insensitive); return null otherwise.

    Nearly every job evaluates this for every row, so the string is rearranged for an ISO cast, which is much
    cheaper than pattern parsing. Appending fractional seconds makes the cast reject unpadded fields and time zones.
    """

    def substr(start: int, length: int) -> str:
        return f"substr(`{column}`, {start}, {length})"

    year = substr(7, 4)
    month = substr(1, 2)
    day = substr(4, 2)
    hour = substr(12, 2)
    time_part = substr(11, 9)
    is_pm = f"{substr(21, 1)} IN ('P', 'p')"
    return F.expr(f"""
        CASE WHEN {substr(20, 4)} IN (' PM', ' AM', ' pm', ' am', ' Pm', ' Am', ' pM', ' aM')
              AND {substr(3, 1)} = '/' AND {substr(6, 1)} = '/' AND {substr(11, 1)} = ' '
              AND {hour} >= '01' AND {hour} <= '12' AND {year} != '0000'
        THEN try_cast(concat({year}, '-', {month}, '-', {day}, {time_part}, '.0') AS TIMESTAMP)
             + if({hour} = '12', if({is_pm}, INTERVAL 0 HOURS, INTERVAL -12 HOURS),
                                 if({is_pm}, INTERVAL 12 HOURS, INTERVAL 0 HOURS))
        END""")


def parse_mixed_timestamp(column: str, portal_ts: Column) -> Column:
    """Parse any supported format into a struct of timestamp `ts` and format name `form` (`unparsed` on failure).

    `portal_ts` is the column's `parse_portal_timestamp` result; fallback formats are tried only where it is null.
    """
    text = F.col(column)

    def build_result(ts: Column, format_name: str) -> Column:
        return F.struct(ts.alias("ts"), F.lit(format_name).alias("form"))

    attempts = [("portal", portal_ts)]
    for format_name, pattern in FALLBACK_DATE_FORMATS:
        # The parser matches literals case-insensitively, but no supported format has a lowercase "t".
        is_candidate = (
            F.octet_length(text) == len(pattern.replace("'", ""))
        ) & ~text.contains("t")
        attempts.append(
            (
                format_name,
                F.when(is_candidate, F.try_to_timestamp(text, F.lit(pattern))),
            )
        )
    results = [
        F.when(F.year(ts) > 0, build_result(ts, format_name))
        for format_name, ts in attempts
    ]
    return F.coalesce(*results, build_result(F.lit(None).cast("timestamp"), "unparsed"))


def calendar_fields(ts: str) -> dict[str, Column]:
    """Derive `hour`, `day_of_week` (Monday is 0), `month`, `event_year`, `season` and `is_weekend` from `ts`."""
    day_of_week, month = F.weekday(ts), F.month(ts)
    return {
        "hour": F.hour(ts),
        "day_of_week": day_of_week,
        "month": month,
        "event_year": F.year(ts),
        "season": season(month),
        "is_weekend": is_weekend(day_of_week),
    }


def name_at(names: tuple[str, ...], index: Column) -> Column:
    """Return the element of `names` at a zero-based index."""
    return F.get(F.lit(list(names)), index)


def season(month: Column) -> Column:
    return name_at(SEASONS, (month % 12 / 3).cast("int"))


def is_weekend(day_of_week: Column) -> Column:
    return day_of_week >= 5


def cyclical_features(decimals: int | None = None) -> dict[str, Column]:
    """Encode `hour`, `day_of_week` and `month` as sine and cosine, so that 23:00 is adjacent to midnight.

    Each cycle has few distinct values, so they are precomputed rather than calculated and rounded per row.
    """
    features = {}
    for prefix, column, period in CYCLES:
        for trig_fn in (math.sin, math.cos):
            values = [trig_fn(math.tau * step / period) for step in range(period + 1)]
            if decimals is not None:
                values = [round(value, decimals) + 0.0 for value in values]
            features[f"{prefix}_{trig_fn.__name__}"] = F.expr(
                f"get({doubles_sql(values)}, {column})"
            )
    return features


def decode_cyclical_hour(sine: Column, cosine: Column) -> Column:
    """Convert a sine/cosine encoding back to an hour in [0, 24)."""
    return (F.atan2(sine, cosine) * (24 / math.tau) + 24) % 24


def hour_span_label(hour: Column, duration_hours: int = 2) -> Column:
    """Format an hour range as a label such as `23:00 – 01:00`."""
    return F.format_string("%02d:00 – %02d:00", hour, (hour + duration_hours) % 24)
