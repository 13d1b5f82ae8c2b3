"""The bike station list export: text fields by position and typed station rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.fields import parse_double, parse_int

# Field order of the station feed export, 0-based positions 0 to 17.
STATION_FIELDS = [
    "station_id",
    "station_name",
    "available_docks",
    "total_docks",
    "latitude",
    "longitude",
    "status_value",
    "status_key",
    "available_bikes",
    "st_address1",
    "st_address2",
    "city",
    "postal_code",
    "location",
    "altitude",
    "test_station",
    "last_communication_time",
    "land_mark",
]
IN_SERVICE = "In Service"


def station_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(df.columns[i]).alias(n) for i, n in enumerate(STATION_FIELDS)])


def read_station_table(spark: SparkSession, path: str) -> DataFrame:
    return station_text(spark.read.parquet(path))


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station CSV with a header line; fields are taken by position."""
    raw = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    return station_text(raw)


def is_test_station():
    return F.coalesce(F.lower(F.trim(F.col("test_station"))) == "true", F.lit(False))


def typed_stations(text: DataFrame) -> DataFrame:
    """(station_id, station_name, lon, lat, total_docks, in_service, is_test)."""
    return text.select(
        F.trim("station_id").alias("station_id"),
        F.trim("station_name").alias("station_name"),
        parse_double("longitude").alias("lon"),
        parse_double("latitude").alias("lat"),
        parse_int("total_docks").alias("total_docks"),
        F.coalesce(F.trim("status_value") == IN_SERVICE, F.lit(False)).alias("in_service"),
        is_test_station().alias("is_test"),
    )


def station_points(text: DataFrame) -> DataFrame:
    """Stations whose two coordinates parse, as points labelled lon/lat (EPSG:4326)."""
    t = typed_stations(text)
    return t.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "station_id", F.col("lon").alias("x"), F.col("lat").alias("y"), F.lit(4326).alias("srid")
    )
