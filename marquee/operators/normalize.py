"""Normalization of nested feed records into the flat raw layout.

The steps mirror what a landing job does to each page: keep allow-listed keys,
flatten nested objects into ``_``-joined columns (arrays stay whole), replace
dots in names, drop the unstable place postal code, lower-case field names
inside arrays, and type the place coordinates. Together they are one
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from marquee import schemas
from marquee.functions import parsing

# Top-level record keys kept from each listing (the feed's allow-list, in its
# natural order); everything else in a record is dropped.
RECORD_KEYS = [
    "name", "type", "id", "locale", "sales", "dates", "info", "classifications", "promoter",
    "promoters", "priceRanges", "products", "accessibility", "location", "units", "description",
    "ageRestrictions", "ticketing", "place", "_embedded",
]
# Keys the allow-list names but the declared record schema does not carry.
UNSTABLE_COLUMNS = ["place_postalCode"]


def keep_fields(df: DataFrame, names=RECORD_KEYS) -> DataFrame:
    """Keep allow-listed top-level columns (case-sensitive); absent names are ignored."""
    present = [c for c in df.columns if c in set(names)]
    return df.select(*[F.col(f"`{c}`") for c in present])


def _flat_fields(dtype: DataType, prefix: list[str]):
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            yield from _flat_fields(f.dataType, prefix + [f.name])
    else:
        yield prefix


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand nested structs into columns at any depth, stopping at arrays and maps."""
    cols = []
    for f in df.schema.fields:
        for path in _flat_fields(f.dataType, [f.name]):
            ref = F.col(f"`{path[0]}`")
            for part in path[1:]:
                ref = ref.getField(part)
            cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace every '.' in column names by '_', keeping case; collisions are an error."""
    names = [c.replace(".", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after replacing dots: {names}")
    return df.toDF(*names)


def drop_unstable_columns(df: DataFrame, names=UNSTABLE_COLUMNS) -> DataFrame:
    """Drop columns whose type is not stable across pages."""
    return df.drop(*[n for n in names if n in df.columns])


def _lower_type(dtype: DataType, inside: bool) -> DataType:
    if isinstance(dtype, StructType):
        fields = []
        seen = set()
        for f in dtype.fields:
            name = f.name.lower() if inside else f.name
            if name in seen:
                raise ValueError(f"field names collide after lower-casing: {name}")
            seen.add(name)
            fields.append(StructField(name, _lower_type(f.dataType, inside), f.nullable))
        return StructType(fields)
    if isinstance(dtype, ArrayType):
        return ArrayType(_lower_type(dtype.elementType, True), dtype.containsNull)
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, _lower_type(dtype.valueType, True), dtype.valueContainsNull)
    return dtype


def lowercase_nested_keys(df: DataFrame) -> DataFrame:
    """Lower-case field names inside arrays (and structs within them), recursively.

    A cast to the same type with renamed fields; values and column names stay.
    """
    cols = []
    for f in df.schema.fields:
        target = _lower_type(f.dataType, False)
        ref = F.col(f"`{f.name}`")
        cols.append(ref.cast(target).alias(f.name) if target != f.dataType else ref)
    return df.select(*cols)


def raw_events(records: DataFrame, extra=()) -> DataFrame:
    """Nested records (one column per record key) to the raw layout, one row per record.

    Columns of ``extra`` are carried through unchanged after the raw columns.
    """
    kept = keep_fields(records, list(RECORD_KEYS) + [c for c in extra if c not in RECORD_KEYS])
    flat = lowercase_nested_keys(drop_unstable_columns(sanitize_column_names(flatten_structs(kept))))
    out = []
    present = set(flat.columns)
    for name in schemas.column_names(schemas.RAW_EVENT_COLUMNS):
        if name in ("place_location_latitude", "place_location_longitude"):
            src = F.col(name) if name in present else F.lit(None).cast("string")
            out.append(parsing.parse_double(src).alias(name))
        elif name in present:
            out.append(F.col(f"`{name}`"))
        else:
            out.append(F.lit(None).alias(name))
    raw = flat.select(*out, *[F.col(c) for c in extra])
    target = schemas.struct_type(schemas.RAW_EVENT_COLUMNS)
    return raw.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields],
        *[F.col(c) for c in extra],
    )


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    """Top-level string columns, in order."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]


def _long_text_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, v) rows: every text column of every row, NULLs included."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("v")) for c in columns
    ])).alias("p")
    return df.select(pairs).select("p.*")


def json_column_profile(df: DataFrame, columns=None, exclude=("landed_file",)) -> DataFrame:
    """Per text column: non-NULL values, values that are one complete JSON text, and
    whether the whole column may be decoded.

    The columns are unpivoted into (column, value) rows and aggregated by
    column with partial aggregation, one JSON check per value; the decision is
    over all rows, never per file or page.
    """
    columns = columns or string_columns(df, exclude)
    marker = parsing.new_marker()
    long = parsing.hold(_long_text_values(df, columns), parsing.json_candidate(F.col("v"), marker), "__p")
    counts = long.groupBy("column_name").agg(
        F.count("v").alias("non_null"),
        F.count_if(parsing.single_json_value(F.col("__p"), marker)).alias("json_values"),
    )
    return counts.withColumn("decodable", F.col("json_values") == F.col("non_null"))


def _spark_type_of_variant_schema(text: str) -> str | None:
    """Turn a variant schema string into a cast target; None when it has no single type."""
    if any(part in text for part in ("VARIANT", "VOID", "OBJECT<>")):
        return None
    import re

    out = text.replace("OBJECT<", "STRUCT<")
    # Fractions become doubles, also beside 64-bit integers, which count as 20 digits;
    # integers beyond that, and columns that hold some, stay decimals.
    out = re.sub(r"DECIMAL\((\d+),(\d+)\)", lambda m: "DOUBLE" if m[2] != "0" and int(m[1]) - int(m[2]) <= 20 else m[0], out)
    return out


def decode_json_columns(df: DataFrame, columns=None, exclude=("landed_file",)) -> DataFrame:
    """Decode every text column whose non-NULL values are all JSON into typed values.

    The decision and the type are taken per column over the whole data set
    (one aggregate pass), never per file or page. Columns with no values, or
    whose values have no common type (only ``null``, ``[]`` or ``{}``), stay text.
    Fractions become doubles; integers over 64 bits stay exact decimals.
    """
    columns = columns or string_columns(df, exclude)
    marker = parsing.new_marker()
    # The checks run in a projection ahead of the aggregate, so they stay in
    # generated code; the schema aggregate only sees the parsed JSON values.
    long = parsing.hold(_long_text_values(df, columns), parsing.json_candidate(F.col("v"), marker), "__p")
    ok = parsing.single_json_value(F.col("__p"), marker)
    checked = long.select("column_name", "v", ok.alias("ok"),
                          F.when(ok, F.variant_get(F.col("__p"), "$[0]", "variant")).alias("pv"))
    stats = {
        r["column_name"]: r
        for r in checked.groupBy("column_name").agg(
            F.count("v").alias("n"), F.count_if("ok").alias("j"),
            F.schema_of_variant_agg("pv").alias("s"),
        ).collect()
    }
    out = []
    for i, c in enumerate(df.columns):
        ref = F.col(f"`{c}`")
        if c not in columns:
            out.append(ref)
            continue
        row = stats.get(c)
        n, j, schema = (row["n"], row["j"], row["s"]) if row is not None else (0, 0, None)
        target = _spark_type_of_variant_schema(schema) if (n and n == j and schema) else None
        if target is None:
            out.append(ref)
        else:
            out.append(F.variant_get(F.parse_json(ref), "$", target).alias(c))
    return df.select(*out)


def lower_keys_column(col: Column, dtype: DataType) -> Column:
    """Cast a nested column to the same type with field names lower-cased inside arrays."""
    return col.cast(_lower_type(dtype, False))


# Reference SQL (DuckDB) for the JSON column profile.
def _json_column_profile_sql() -> str:
    from marquee import schemas

    cols = [c for c in schemas.column_names(schemas.RAW_EVENT_COLUMNS)
            if f"{c} string" in schemas.RAW_EVENT_COLUMNS or f"`{c}` string" in schemas.RAW_EVENT_COLUMNS]
    parts = []
    for c in cols:
        q = '"' + c + '"'
        parts.append(
            f"SELECT '{c}' AS column_name, count({q}) AS non_null, "
            f"count(*) FILTER (WHERE json_valid({q})) AS json_values, "
            f"count({q}) = count(*) FILTER (WHERE json_valid({q})) AS decodable FROM landed_events"
        )
    return " UNION ALL ".join(parts)

JSON_COLUMN_PROFILE_SQL = _json_column_profile_sql()
