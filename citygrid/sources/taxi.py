"""Taxi trip exports: raw text fields by position, typed trips and trip points.

The monthly CSV files are read under an all-text schema, so a dirty row never
aborts the scan; every value is parsed afterwards with Spark expressions and
becomes NULL when it does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citygrid.operators.grid import fence
from citygrid.functions.fields import (
    blank_to_null,
    failed_parse,
    file_period,
    parse_double,
    parse_int,
    parse_iso_time,
)

# Field order of the taxi export, 0-based positions 0 to 17.
TAXI_FIELDS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "rate_code",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]
HEADER_VENDOR_VALUES = ("vendor_id", "vendor_name")
INT_FIELDS = ("passenger_count", "rate_code")
TEXT_FIELDS = ("vendor_id", "store_and_fwd_flag", "payment_type")
TIME_FIELDS = ("pickup_datetime", "dropoff_datetime")
COORDINATES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

TEXT_SCHEMA = StructType([StructField(n, StringType()) for n in TAXI_FIELDS])


def taxi_text(df: DataFrame) -> DataFrame:
    """Name the first 18 columns by export position; keep source_file."""
    cols = [F.col(df.columns[i]).alias(n) for i, n in enumerate(TAXI_FIELDS)]
    return df.select(*cols, F.col("source_file"))


def read_taxi_table(spark: SparkSession, path: str) -> DataFrame:
    """Taxi export rows stored as a text table (one column per field, plus source_file)."""
    return taxi_text(spark.read.parquet(path))


def read_taxi_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Taxi export CSV files under a text schema; source_file is the file name. Quoted fields may hold commas and line breaks."""
    raw = spark.read.schema(TEXT_SCHEMA).options(header=False, mode="PERMISSIVE", escape='"', multiLine=True).csv(paths)
    return raw.select(*TAXI_FIELDS, F.col("_metadata.file_name").alias("source_file"))


def is_header(df_vendor="vendor_id"):
    v = F.lower(F.trim(F.col(df_vendor)))
    return F.coalesce(v.isin(*HEADER_VENDOR_VALUES), F.lit(False))


def all_fields_empty():
    """All 18 fields are empty strings (an empty line of the export)."""
    cond = F.lit(True)
    for c in TAXI_FIELDS:
        cond = cond & F.coalesce(F.col(c) == "", F.lit(False))
    return cond


def any_field_null():
    cond = F.lit(False)
    for c in TAXI_FIELDS:
        cond = cond | F.col(c).isNull()
    return cond


def trip_points(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed coordinates and metered distance of every row (NULL where unparsable).

    Columns: plon, plat, dlon, dlat, dist, plus the raw columns named in ``keep``.
    """
    parsed = text.select(
        *[F.col(c) for c in keep],
        parse_double("pickup_longitude").alias("plon"),
        parse_double("pickup_latitude").alias("plat"),
        parse_double("dropoff_longitude").alias("dlon"),
        parse_double("dropoff_latitude").alias("dlat"),
        parse_double("trip_distance").alias("dist"),
    )
    # Parse each field once: later filters on these columns would otherwise be
    # pushed below this projection and repeat the text parsing for every use.
    return fence(parsed)


def has_coordinates():
    return F.col("plon").isNotNull() & F.col("plat").isNotNull() & F.col("dlon").isNotNull() & F.col("dlat").isNotNull()


def _typed_value(name: str):
    if name in TEXT_FIELDS:
        return blank_to_null(name)
    if name in TIME_FIELDS:
        return parse_iso_time(name)
    if name in INT_FIELDS:
        return parse_int(name)
    return parse_double(name)


def typed_trips(text: DataFrame) -> DataFrame:
    """Typed trips plus a ``bad`` flag for rows holding non-empty text that failed to parse.

    Header lines and empty lines are dropped; repeated rows stay.
    """
    rows = text.where(~is_header() & ~all_fields_empty())
    typed = [_typed_value(n).alias(n) for n in TAXI_FIELDS]
    bad = F.lit(False)
    for n in TAXI_FIELDS:
        if n not in TEXT_FIELDS:
            bad = bad | failed_parse(n, _typed_value(n))
    return rows.select(*typed, file_period("source_file").alias("period"), bad.alias("bad"), *[
        F.col(n).alias(f"raw_{n}") for n in TAXI_FIELDS
    ], F.col("source_file").alias("raw_source_file"))


TYPED_COLUMNS = TAXI_FIELDS + ["period"]


def ingest_taxi_trips(text: DataFrame) -> DataFrame:
    """The typed trip table (quarantined rows included, with their bad values NULL)."""
    return typed_trips(text).select(*TYPED_COLUMNS)


def quarantined_rows(text: DataFrame) -> DataFrame:
    """Rows with a value that failed to parse, unchanged as text."""
    t = typed_trips(text).where("bad")
    return t.select(*[F.col(f"raw_{n}").alias(n) for n in TAXI_FIELDS], F.col("raw_source_file").alias("source_file"))


def write_ingested(text: DataFrame, out: str, quarantine: str | None = None) -> None:
    """Write the typed table partitioned by period, and the quarantine as text fields."""
    t = typed_trips(text).persist()
    t.select(*TYPED_COLUMNS).write.mode("overwrite").partitionBy("period").parquet(out)
    if quarantine:
        t.where("bad").select(
            *[F.col(f"raw_{n}").alias(n) for n in TAXI_FIELDS], F.col("raw_source_file").alias("source_file")
        ).write.mode("overwrite").parquet(quarantine)
    t.unpersist()
