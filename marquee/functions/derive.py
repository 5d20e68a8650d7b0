"""Derived event attributes: region, converted prices, calendar attributes.

Everything is a built-in expression over instants. Calendar fields are taken
from explicit zones (UTC, or the mart's reporting zone), so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zone whose wall clock names the part of day, for every event.
PART_OF_DAY_ZONE = "America/Chicago"

# Price conversion: currency code (exact, case-sensitive) -> multiplier to the
# reporting currency. Other codes and NULL pass unconverted.
DEFAULT_RATES = {"CAD": 0.73}

# Default region of each state or province name, matched exactly (case and
# accents count). Used when no region lookup table is given.
DEFAULT_STATE_REGIONS = {
    "Canada - Atlantic": ["New Brunswick", "Nova Scotia"],
    "Canada - Central": ["Manitoba"],
    "Canada - East": ["Ontario", "Quebec"],
    "Canada - West": ["Alberta", "British Columbia"],
    "Europe - British Isles": ["England", "Northern Ireland", "Scotland", "Wales"],
    "Europe - Central Europe": [
        "Baden-Württemberg", "Basel-Landschaft", "Berlin", "Brandenburg", "Bremen", "Hamburg",
        "Mecklenburg-Vorpommern", "Rheinland-Pfalz", "Saarland", "Salzburg", "Schleswig-Holstein",
    ],
    "Europe - Northern Europe": ["Aust-Agder", "Nordland", "Oslo", "Uusimaa", "Vest-Agder", "Østfold"],
    "Europe - Southern Europe": ["Extremadura"],
    "Europe - Western Europe": [
        "Leinster", "Munster", "Pays de la Loire", "Provence-Alpes-Côte d'Azur", "Utrecht", "Île-de-France",
    ],
    "Oceania - Australia": ["New South Wales", "Queensland", "South Australia", "Victoria"],
    "USA - Midwest": [
        "Illinois", "Indiana", "Iowa", "Kansas", "Michigan", "Minnesota", "Missouri", "Nebraska", "Ohio",
        "Wisconsin",
    ],
    "USA - Northeast": [
        "Connecticut", "Delaware", "Maryland", "Massachusetts", "New Jersey", "New York", "Pennsylvania",
        "Rhode Island",
    ],
    "USA - Southeast": [
        "Alabama", "Florida", "Georgia", "Kentucky", "Mississippi", "North Carolina", "South Carolina",
        "Tennessee", "Virginia", "West Virginia",
    ],
    "USA - Southwest": ["Arizona", "New Mexico", "Oklahoma", "Texas"],
    "USA - West": ["California", "Colorado", "Hawaii", "Idaho", "Nevada", "Oregon", "Utah", "Washington"],
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_map_column(mapping: dict[str, list[str]] | None = None) -> Column:
    """A literal map column state name -> region."""
    mapping = mapping or DEFAULT_STATE_REGIONS
    pairs = []
    for region, states in mapping.items():
        for state in states:
            pairs += [F.lit(state), F.lit(region)]
    return F.create_map(*pairs)


def state_to_region(df: DataFrame, state_col: str, out_col: str, regions: DataFrame | None = None,
                    max_lookup_rows: int = 100_000) -> DataFrame:
    """Adds the region of an exact state-name match, else NULL.

    ``regions`` is a (state_name, region) lookup table; it is broadcast after
    its row count is checked against ``max_lookup_rows``, otherwise joined by a
    shuffle. Without a table the built-in mapping is used as a literal map.
    """
    if regions is None:
        return df.withColumn(out_col, F.try_element_at(region_map_column(), _col(state_col)))
    from marquee.operators.relational import broadcast_if_small

    lookup = regions.select(
        F.col("state_name").alias("__state"), F.col("region").alias(out_col)
    ).dropDuplicates(["__state"])
    lookup = broadcast_if_small(lookup, max_lookup_rows)
    return df.join(lookup, _col(state_col) == F.col("__state"), "left").drop("__state")


def convert_currency(amount, currency, rates: dict[str, float] | None = None) -> Column:
    """Amount times the rate of its currency code; other codes and NULL unchanged."""
    rates = DEFAULT_RATES if rates is None else rates
    a, c = _col(amount), _col(currency)
    out = a
    for code, rate in rates.items():
        out = F.when(c == F.lit(code), a * F.lit(rate)).otherwise(out)
    return out


def price_midpoint(lo, hi) -> Column:
    """(min + max) / 2, NULL when either side is NULL."""
    return (_col(lo) + _col(hi)) / F.lit(2.0)


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of an instant (timestamp_ntz)."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))


def event_year(ts) -> Column:
    """UTC calendar year of an instant, as bigint."""
    return F.year(utc_wall_clock(ts)).cast("bigint")


def event_season(ts) -> Column:
    """Northern season of the UTC month; NULL stays NULL."""
    m = F.month(utc_wall_clock(ts))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
    )


def event_part_of_day(ts, zone: str = PART_OF_DAY_ZONE) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, else Night (NULL too), by the zone's hour."""
    h = F.hour(F.convert_timezone(None, F.lit(zone), _col(ts)))
    return (
        F.when(h.between(5, 11), "Morning")
        .when(h.between(12, 16), "Afternoon")
        .when(h.between(17, 20), "Evening")
        .otherwise("Night")
    )


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def window_days(start_ts, end_ts) -> Column:
    """UTC calendar days from the start's date to the end's date (may be 0 or negative)."""
    return F.datediff(utc_date(end_ts), utc_date(start_ts)).cast("bigint")


def landing_hour(year="year", month="month", day="day", hour="hour") -> Column:
    """The UTC instant at the start of a landing hour given by partition columns."""
    return F.make_timestamp(_col(year), _col(month), _col(day), _col(hour), F.lit(0), F.lit(0), F.lit("UTC"))


def landing_order(year="year", month="month", day="day", hour="hour", file="landed_file") -> Column:
    """Sort key of landed files: landing hour, then file path."""
    return F.struct(_col(year).alias("y"), _col(month).alias("mo"), _col(day).alias("d"),
                    _col(hour).alias("h"), _col(file).alias("f"))


def start_time_fallback(ts_text, date_text) -> Column:
    """The parsed start time; else the local date at 00:00:00 UTC; else NULL."""
    from marquee.functions import parsing

    return F.coalesce(parsing.parse_timestamp(ts_text), parsing.date_start_utc(date_text))


def presale_window_days(start_ts, end_ts) -> Column:
    """Calendar days (UTC) from the earliest presale start to the latest end."""
    return window_days(start_ts, end_ts)


def landed_before(instant) -> Column:
    """Rows whose landing hour starts before ``instant`` (an aware datetime), written
    on the partition columns themselves so the scan can prune partitions and
    push the comparison into Parquet row-group filters."""
    import datetime as _dt

    t = instant.astimezone(_dt.timezone.utc)
    # The hour partitions before t: earlier year, or same year and earlier
    # month, ... ; an instant inside an hour also admits that hour.
    inside = (t.minute, t.second, t.microsecond) != (0, 0, 0)
    y, mo, d, h = F.col("year"), F.col("month"), F.col("day"), F.col("hour")
    last_hour = (h <= t.hour) if inside else (h < t.hour)
    return (
        (y < t.year)
        | ((y == t.year) & (mo < t.month))
        | ((y == t.year) & (mo == t.month) & (d < t.day))
        | ((y == t.year) & (mo == t.month) & (d == t.day) & last_hour)
    )
