"""Bike-share trip exports: raw fields by position, cleaned fields and typed trips.

Early monthly files wrap most fields in double quotes and later ones do not;
time text comes in three layouts. Fields are stripped of blanks and one pair of
surrounding quotes before anything else looks at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citygrid.operators.grid import fence
from citygrid.functions.fields import file_period, is_digits, parse_any_time, parse_double, parse_int, parse_long, strip_field

# Field order of the bike export, 0-based positions 0 to 14.
BIKE_FIELDS = [
    "trip_duration",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
]
HEADER_DURATION = "tripduration"
NULL_MARKER = "\\N"

TEXT_SCHEMA = StructType([StructField(n, StringType()) for n in BIKE_FIELDS])


def bike_text(df: DataFrame) -> DataFrame:
    """Name the first 15 columns by export position; keep source_file."""
    cols = [F.col(df.columns[i]).alias(n) for i, n in enumerate(BIKE_FIELDS)]
    return df.select(*cols, F.col("source_file"))


def read_bike_table(spark: SparkSession, path: str) -> DataFrame:
    return bike_text(spark.read.parquet(path))


def read_bike_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Bike export CSV files, quoted or plain, as text; commas and line breaks inside quotes are part of their field.

    For that, each file is read by one task.
    """
    raw = spark.read.schema(TEXT_SCHEMA).options(header=False, escape='"', multiLine=True).csv(paths)
    return raw.select(*BIKE_FIELDS, F.col("_metadata.file_name").alias("source_file"))


def stripped(text: DataFrame, *fields: str) -> DataFrame:
    """Fields stripped of blanks and one pair of surrounding quotes.

    The fence keeps each field from being stripped again by later filters, and with that
    every field named here in the scan, so name those that are needed. All by default.
    """
    if not fields:
        return fence(text.select(*[strip_field(n).alias(n) for n in BIKE_FIELDS], F.col("source_file")))
    return fence(text.select(*[strip_field(n).alias(n) for n in dict.fromkeys(fields)]))


def not_header():
    """Rows whose stripped trip_duration is not the header word (NULL counts as data)."""
    return F.coalesce(F.col("trip_duration") != HEADER_DURATION, F.lit(True))


def trip_rows(text: DataFrame, *fields: str) -> DataFrame:
    """Stripped rows with header lines removed; repeated rows stay. All fields by default."""
    return stripped(text, *(("trip_duration", *fields) if fields else ())).where(not_header())


STATION_IDS = ("start_station_id", "end_station_id")


def station_rows(text: DataFrame, *more: str) -> DataFrame:
    """Stripped station ids, and more fields, of rows where both are digit strings (headers never are)."""
    return stripped(text, *STATION_IDS, *more).where(is_digits("start_station_id") & is_digits("end_station_id"))


def trip_coordinates(text: DataFrame, *more: str) -> DataFrame:
    """Parsed start and end points, and more stripped fields; latitude comes first in the export."""
    points = {
        "slon": "start_station_longitude",
        "slat": "start_station_latitude",
        "elon": "end_station_longitude",
        "elat": "end_station_latitude",
    }
    s = stripped(text, *points.values(), *more)
    return fence(s.select(*more, *[parse_double(field).alias(name) for name, field in points.items()]))


def _value(c):
    return F.when(F.col(c) != NULL_MARKER, F.col(c))


TYPED_COLUMNS = [
    "trip_duration",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lon",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lon",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
    "period",
]


def typed_bike_trips(text: DataFrame) -> DataFrame:
    """The typed trip table; unparsable values become NULL, no range checks."""
    s = trip_rows(text)
    return s.select(
        parse_long(_value("trip_duration")).alias("trip_duration"),
        parse_any_time(_value("start_time")).alias("start_time"),
        parse_any_time(_value("stop_time")).alias("stop_time"),
        parse_long(_value("start_station_id")).alias("start_station_id"),
        F.col("start_station_name"),
        parse_double(_value("start_station_latitude")).alias("start_lat"),
        parse_double(_value("start_station_longitude")).alias("start_lon"),
        parse_long(_value("end_station_id")).alias("end_station_id"),
        F.col("end_station_name"),
        parse_double(_value("end_station_latitude")).alias("end_lat"),
        parse_double(_value("end_station_longitude")).alias("end_lon"),
        parse_long(_value("bike_id")).alias("bike_id"),
        F.when((F.col("user_type") != "") & (F.col("user_type") != NULL_MARKER), F.col("user_type")).alias("user_type"),
        parse_int(_value("birth_year")).alias("birth_year"),
        parse_int(_value("gender")).alias("gender"),
        file_period("source_file").alias("period"),
    )


def write_typed(text: DataFrame, out: str) -> None:
    typed_bike_trips(text).write.mode("overwrite").partitionBy("period").parquet(out)


MERGED_COLUMNS = BIKE_FIELDS + ["period"]


def merged_monthly(text: DataFrame) -> DataFrame:
    """All monthly rows as one table: header lines dropped, fields unchanged, period added."""
    head = strip_field("trip_duration")
    keep = F.coalesce(head != HEADER_DURATION, F.lit(True))
    return text.where(keep).select(*BIKE_FIELDS, file_period("source_file").alias("period"))


def merge_monthly_files(text: DataFrame, out: str) -> None:
    """Write the merged table partitioned by period, replacing earlier output.

    Overwriting (never appending) makes a rerun over the same input leave the
    same table as a single run.
    """
    merged_monthly(text).write.mode("overwrite").partitionBy("period").parquet(out)
