"""Trip tables: ingestion, located trips, data-quality reports and per-borough summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.fields import file_period, iso_clock, parse_double
from citygrid.functions.geo import SQFT_PER_SQMI, haversine_miles
from citygrid.functions.sqltext import dec, integer, period, strip
from citygrid.operators.grid import fence
from citygrid.operators.locate import locate_ends
from citygrid.plans.catalog import CityData
from citygrid.sources import bike as bike_src
from citygrid.sources import taxi as taxi_src
from citygrid.sources.taxi import TAXI_FIELDS, has_coordinates, trip_points

TAXI_ENDS = {"pickup": ("plon", "plat"), "dropoff": ("dlon", "dlat")}
# Metered distances outside (0, MAX_METERED] are not trusted in summaries.
MAX_METERED = 100.0
QUANTILE_ACCURACY = 10000


def ingest_taxi_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed taxi trips: headers and empty lines dropped, unparsable values NULL."""
    return taxi_src.ingest_taxi_trips(CityData(spark, root).taxi())


def ingest_bike_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed bike trips from quoted or plain fields in three time layouts."""
    return bike_src.typed_bike_trips(CityData(spark, root).bike())


def ingest_bike_exports(spark: SparkSession, files: list[str], out: str) -> DataFrame:
    """Write monthly bike CSV files as one typed table by ``period`` and read it back.

    The month comes from the file's name, as in ``2014-08 - trip data.csv`` or ``201409-tripdata.csv``.
    A rerun replaces the months it reads and leaves others alone.
    """
    typed = bike_src.typed_bike_trips(bike_src.read_bike_csv(spark, files))
    names = {c: F.nullif(F.col(c), F.lit("")) for c in ("start_station_name", "end_station_name")}
    typed = typed.withColumns(names)
    typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(out)
    return spark.read.schema(typed.schema).parquet(out).select(*typed.columns)


def merge_monthly_bike_files(spark: SparkSession, root: str) -> DataFrame:
    """The monthly bike files as one table: header lines dropped, fields kept as text."""
    return bike_src.merged_monthly(CityData(spark, root).bike())


def locate_trips_df(data: CityData) -> DataFrame:
    t = trip_points(data.taxi(), ("source_file", "pickup_datetime", "trip_distance")).where(has_coordinates())
    indexes = {
        "blocks": data.block_index(),
        "boroughs": data.borough_index(),
        "neighborhoods": data.neighborhood_index(),
    }
    loc = locate_ends(t, TAXI_ENDS, indexes)
    return loc.select(
        "source_file", "pickup_datetime", "trip_distance",
        "pickup_block", "pickup_borough", "pickup_neighborhood",
        "dropoff_block", "dropoff_borough", "dropoff_neighborhood",
    )


def locate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Both ends of every trip placed in its block, borough and neighborhood."""
    return locate_trips_df(CityData(spark, root))


def write_located_trips(spark: SparkSession, root: str, out: str) -> None:
    locate_trips(spark, root).write.mode("overwrite").partitionBy("source_file").parquet(out)


def taxi_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file: header, empty, short, unparsable, zero-position, bad-distance, repeated and late rows."""
    text = CityData(spark, root).taxi()
    header = taxi_src.is_header()
    empty = taxi_src.all_fields_empty()
    short = ~header & ~empty & taxi_src.any_field_null()
    plain = ~header & ~empty & ~taxi_src.any_field_null()
    pts = text.select(
        "*",
        header.alias("is_header"), empty.alias("is_empty"), short.alias("is_short"), plain.alias("is_plain"),
        parse_double("pickup_longitude").alias("plon"), parse_double("pickup_latitude").alias("plat"),
        parse_double("dropoff_longitude").alias("dlon"), parse_double("dropoff_latitude").alias("dlat"),
        parse_double("trip_distance").alias("dist"),
        F.date_format(F.try_to_timestamp(F.trim("pickup_datetime"), F.lit("yyyy-MM-dd HH:mm:ss")), "yyyy-MM").alias("pmonth"),
    )
    bad_coord = ~has_coordinates()
    zero = ((F.col("plon") == 0) & (F.col("plat") == 0)) | ((F.col("dlon") == 0) & (F.col("dlat") == 0))
    bad_dist = ~F.coalesce((F.col("dist") > 0) & (F.col("dist") <= MAX_METERED), F.lit(False))
    late = F.col("pmonth").isNotNull() & (F.col("pmonth") != file_period("source_file"))
    plainc = F.col("is_plain")

    def n(cond):
        return F.count(F.when(cond, 1))

    per_file = pts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("is_header")).alias("header"),
        n(F.col("is_empty")).alias("empty"),
        n(F.col("is_short")).alias("short"),
        n(plainc & bad_coord).alias("bad_coordinates"),
        n(plainc & F.coalesce(zero, F.lit(False))).alias("zero_coordinates"),
        n(plainc & bad_dist).alias("bad_distance"),
        n(plainc & late).alias("late"),
    )
    # Copies: rows beyond the first of each set of identical rows (NULL equal to NULL).
    dup = text.groupBy(*TAXI_FIELDS, "source_file").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
    copies = dup.groupBy("source_file").agg(F.sum(F.col("c") - 1).alias("copies"))
    out = per_file.join(copies, "source_file", "left")
    return out.select(
        "source_file", "rows", "header", "empty", "short", "bad_coordinates", "zero_coordinates",
        "bad_distance", "late", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
    )


def unmatched_endpoint_report(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file: trip ends outside every borough and pickups at zero coordinates."""
    data = CityData(spark, root)
    t = trip_points(data.taxi(), ("source_file",)).where(has_coordinates())
    loc = locate_ends(t, TAXI_ENDS, {"boroughs": data.borough_index()})
    return loc.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("pickup_borough").isNull(), 1)).alias("pickups_outside"),
        F.count(F.when(F.col("dropoff_borough").isNull(), 1)).alias("dropoffs_outside"),
        F.count(F.when((F.col("plon") == 0) & (F.col("plat") == 0), 1)).alias("zero_pickups"),
    )


def _pickup_borough_trips(data: CityData, keep=()) -> DataFrame:
    t = trip_points(data.taxi(), keep).where(has_coordinates())
    t = t.where((F.col("dist") > 0) & (F.col("dist") <= MAX_METERED))
    loc = locate_ends(t, {"pickup": ("plon", "plat")}, {"boroughs": data.borough_index()})
    return loc.where(F.col("pickup_borough").isNotNull()).withColumnRenamed("pickup_borough", "borough")


def trip_distance_summary_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup borough: trips, mean metered miles, mean great-circle miles and their ratio."""
    t = _pickup_borough_trips(CityData(spark, root))
    agg = t.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("dist").alias("mean_metered"),
        F.avg(haversine_miles("plon", "plat", "dlon", "dlat")).alias("mean_gc"),
    )
    return agg.select("*", F.when(F.col("mean_gc") != 0, F.col("mean_metered") / F.col("mean_gc")).alias("detour"))


def approx_distance_quantiles_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of metered distance per pickup borough."""
    t = _pickup_borough_trips(CityData(spark, root))
    q = F.percentile_approx("dist", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = t.groupBy("borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return agg.select("borough", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def hourly_activity_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Taxi pickups per borough and hour of the day, as written (no time-zone shift)."""
    data = CityData(spark, root)
    t = data.taxi().select(
        parse_double("pickup_longitude").alias("plon"), parse_double("pickup_latitude").alias("plat"),
        iso_clock("pickup_datetime").alias("ts"),
    )
    t = fence(t).where(F.col("plon").isNotNull() & F.col("plat").isNotNull() & F.col("ts").isNotNull())
    loc = locate_ends(t, {"pickup": ("plon", "plat")}, {"boroughs": data.borough_index()})
    loc = loc.where(F.col("pickup_borough").isNotNull())
    return loc.groupBy(F.col("pickup_borough").alias("borough"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def block_activity_density(spark: SparkSession, root: str) -> DataFrame:
    """Short-trip activity per square mile of each active block."""
    from citygrid.plans.hotspots import count_activity_df
    from citygrid.plans.layers import projected_geom
    from citygrid.functions.polygon import geom_area

    data = CityData(spark, root)
    z = data.zones("blocks").where(F.col("zone_id").isNotNull() & F.col("geom").isNotNull())
    area = z.groupBy(F.col("zone_id").alias("block_id")).agg(F.min_by("geom", "feature_idx").alias("geom")).select(
        "block_id", (geom_area(projected_geom(F.col("geom"))) / SQFT_PER_SQMI).alias("area_sqmi")
    )
    counts = count_activity_df(data)
    j = counts.join(F.broadcast(area), "block_id", "left")
    return j.select("borough", "block_id", "n", "area_sqmi", F.try_divide(F.col("n"), F.col("area_sqmi")).alias("density"))


# Reference SQL over the raw tables (registered as views named like the tables).

_BIKE_COLS = ["trip_duration", "start_time", "stop_time", "start_station_id", "start_station_name",
              "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
              "end_station_latitude", "end_station_longitude", "bike_id", "user_type", "birth_year", "gender"]


def _nv(c: str) -> str:
    return f"(CASE WHEN {c} <> '\\N' THEN {c} END)"


def _bike_time(c: str) -> str:
    v = _nv(c)
    return (f"coalesce(try_strptime({v}, '%Y-%m-%d %H:%M:%S'), try_strptime({v}, '%m/%d/%Y %H:%M:%S'), "
            f"try_strptime({v}, '%m/%d/%Y %H:%M'))")


_STRIPPED = ", ".join(f"{strip(c)} AS {c}" for c in _BIKE_COLS)

INGEST_BIKE_TRIPS_SQL = f"""
WITH s AS (SELECT {_STRIPPED}, source_file FROM bike_trips),
  r AS (SELECT * FROM s WHERE trip_duration IS DISTINCT FROM 'tripduration')
SELECT {integer(_nv("trip_duration"))} AS trip_duration,
       {_bike_time("start_time")} AS start_time, {_bike_time("stop_time")} AS stop_time,
       {integer(_nv("start_station_id"))} AS start_station_id, start_station_name,
       {dec(_nv("start_station_latitude"))} AS start_lat, {dec(_nv("start_station_longitude"))} AS start_lon,
       {integer(_nv("end_station_id"))} AS end_station_id, end_station_name,
       {dec(_nv("end_station_latitude"))} AS end_lat, {dec(_nv("end_station_longitude"))} AS end_lon,
       {integer(_nv("bike_id"))} AS bike_id,
       (CASE WHEN user_type <> '' AND user_type <> '\\N' THEN user_type END) AS user_type,
       {integer(_nv("birth_year"), "INTEGER")} AS birth_year, {integer(_nv("gender"), "INTEGER")} AS gender,
       {period("source_file")} AS period
FROM r
"""

MERGE_MONTHLY_BIKE_FILES_SQL = f"""
SELECT {", ".join(_BIKE_COLS)}, {period("source_file")} AS period
FROM bike_trips WHERE {strip("trip_duration")} IS DISTINCT FROM 'tripduration'
"""

_TAXI_COLS = TAXI_FIELDS
_TAXI_TEXT = ("vendor_id", "store_and_fwd_flag", "payment_type")
_TAXI_TIME = ("pickup_datetime", "dropoff_datetime")
_TAXI_INT = ("passenger_count", "rate_code")


def _taxi_typed(c: str) -> str:
    if c in _TAXI_TEXT:
        return f"(CASE WHEN trim({c}) <> '' THEN trim({c}) END)"
    if c in _TAXI_TIME:
        return f"try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S')"
    if c in _TAXI_INT:
        return integer(c, "INTEGER")
    return dec(c)


_HEADER = "coalesce(lower(trim(vendor_id)) IN ('vendor_id', 'vendor_name'), false)"
_EMPTY = "coalesce(" + " AND ".join(f"{c} = ''" for c in _TAXI_COLS) + ", false)"
_ANY_NULL = "(" + " OR ".join(f"{c} IS NULL" for c in _TAXI_COLS) + ")"

INGEST_TAXI_TRIPS_SQL = f"""
SELECT {", ".join(f"{_taxi_typed(c)} AS {c}" for c in _TAXI_COLS)}, {period("source_file")} AS period
FROM taxi_trips WHERE NOT {_HEADER} AND NOT {_EMPTY}
"""

TAXI_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT source_file, {_HEADER} AS h, {_EMPTY} AS e, {_ANY_NULL} AS nul,
         {dec("pickup_longitude")} AS plon, {dec("pickup_latitude")} AS plat,
         {dec("dropoff_longitude")} AS dlon, {dec("dropoff_latitude")} AS dlat, {dec("trip_distance")} AS dist,
         strftime(try_strptime(trim(pickup_datetime), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS pmonth
  FROM taxi_trips),
  c AS (SELECT *, NOT h AND NOT e AND nul AS short, NOT h AND NOT e AND NOT nul AS plain FROM t),
  f AS (
  SELECT source_file, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE h)::BIGINT AS header,
         count(*) FILTER (WHERE e)::BIGINT AS empty,
         count(*) FILTER (WHERE short)::BIGINT AS short,
         count(*) FILTER (WHERE plain AND (plon IS NULL OR plat IS NULL OR dlon IS NULL OR dlat IS NULL))::BIGINT AS bad_coordinates,
         count(*) FILTER (WHERE plain AND coalesce((plon = 0 AND plat = 0) OR (dlon = 0 AND dlat = 0), false))::BIGINT AS zero_coordinates,
         count(*) FILTER (WHERE plain AND NOT coalesce(dist > 0 AND dist <= 100, false))::BIGINT AS bad_distance,
         count(*) FILTER (WHERE plain AND pmonth IS NOT NULL AND pmonth <> {period("source_file")})::BIGINT AS late
  FROM c GROUP BY source_file),
  d AS (SELECT source_file, count(*) AS k FROM taxi_trips GROUP BY {", ".join(_TAXI_COLS)}, source_file),
  cp AS (SELECT source_file, sum(k - 1)::BIGINT AS copies FROM d GROUP BY source_file)
SELECT f.*, coalesce(cp.copies, 0)::BIGINT AS copies FROM f LEFT JOIN cp ON f.source_file = cp.source_file
"""
