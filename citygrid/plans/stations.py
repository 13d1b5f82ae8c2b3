"""Bike station activity: departures, arrivals, destinations, distinct counts and positions.

Station ids are counted with partial aggregation, so the busiest terminal (a
tenth of all departures) costs one partial row per task, never one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.fields import any_clock, is_digits
from citygrid.functions.geo import haversine_miles
from citygrid.operators import grid
from citygrid.operators.ranking import top_k_per_group
from citygrid.plans.catalog import CityData
from citygrid.sources.bike import STATION_IDS, station_rows, trip_coordinates, trip_rows
from citygrid.functions.sqltext import dec, haversine, strip
from citygrid.sources.stations import station_points, typed_stations

TOP_DESTINATIONS = 5
# Relative standard deviation asked of the distinct-count sketches: three figures for the whole
# table, and one per station, whose sketches are many and so a smaller size.
DISTINCT_RSD = 0.005
STATION_DISTINCT_RSD = 0.0125


def station_activity_df(data: CityData) -> DataFrame:
    rows = station_rows(data.bike())
    ends = rows.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        )
    )
    agg = ends.groupBy("station_id").agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    return agg.select("station_id", "departures", "arrivals", (F.col("departures") + F.col("arrivals")).alias("total"))


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and their total for every station id seen in the trips."""
    return station_activity_df(CityData(spark, root))


def _nonempty(c):
    return F.when(F.col(c) != "", F.col(c))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and the exact numbers of distinct start, end and overall station ids."""
    rows = trip_rows(CityData(spark, root).bike(), *STATION_IDS)
    side = lambda c, start: F.struct(_nonempty(c).alias("id"), F.lit(start).alias("st"), F.lit(1 - start).alias("en"))
    ends = rows.select(F.inline(F.array(side("start_station_id", 1), side("end_station_id", 0))))
    # rows without an id count as trips too, so one scan answers everything
    by_id = ends.groupBy("id").agg(F.sum("st").alias("st"), F.sum("en").alias("en"))
    return by_id.agg(
        F.coalesce(F.sum("st"), F.lit(0)).alias("trips"),
        F.count(F.when(F.col("st") > 0, F.col("id"))).alias("start_stations"),
        F.count(F.when(F.col("en") > 0, F.col("id"))).alias("end_stations"),
        F.count("id").alias("stations"),
    )


def approx_distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """Trip count with sketch estimates of the distinct start, end and overall station ids."""
    rows = trip_rows(CityData(spark, root).bike(), *STATION_IDS)
    s, e = _nonempty("start_station_id"), _nonempty("end_station_id")
    agg = rows.agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(s, DISTINCT_RSD).alias("start_stations"),
        F.approx_count_distinct(e, DISTINCT_RSD).alias("end_stations"),
        F.hll_sketch_agg(s, 14).alias("hs"),
        F.hll_sketch_agg(e, 14).alias("he"),
    )
    return agg.select(
        "trips",
        "start_stations",
        "end_stations",
        F.hll_sketch_estimate(F.hll_union("hs", "he")).alias("stations"),
    )


def distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """The distinct start and end station ids used by bike trips, by role."""
    rows = trip_rows(CityData(spark, root).bike(), *STATION_IDS)
    ends = rows.select(
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("role"), F.col("start_station_id").alias("station_id")),
                F.struct(F.lit("end").alias("role"), F.col("end_station_id").alias("station_id")),
            )
        )
    )
    return ends.where(F.col("station_id") != "").distinct()


def top_station_destinations(spark: SparkSession, root: str) -> DataFrame:
    """For each start station, the five end stations its riders go to most."""
    rows = station_rows(CityData(spark, root).bike())
    pairs = rows.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("n"))
    digits = F.ltrim("end_station_id", F.lit("0"))  # numeric order for ids of any length
    order = [F.col("n").desc(), F.length(digits).asc(), digits.asc(), F.col("end_station_id").asc()]
    return top_k_per_group(pairs, ["start_station_id"], order, TOP_DESTINATIONS).select(
        "start_station_id", "rank", "end_station_id", "n"
    )


def approx_distinct_bikes_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Departures per start station with a sketch estimate of the distinct bikes."""
    rows = station_rows(CityData(spark, root).bike(), "bike_id").where(F.col("bike_id") != "")
    return rows.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("departures"),
        F.approx_count_distinct("bike_id", STATION_DISTINCT_RSD).alias("approx_bikes"),
    )


def station_rebalancing_need(spark: SparkSession, root: str) -> DataFrame:
    """Departures minus arrivals per station and hour of the day, over all days.

    Above zero the station loses bikes in that hour, below zero it fills up. The hour is
    the one written; a time that does not parse leaves out its own side of the trip only.
    """
    rows = station_rows(CityData(spark, root).bike(), "start_time", "stop_time")
    end = lambda side, time, dep: F.struct(
        F.col(f"{side}_station_id").alias("station_id"), F.hour(any_clock(time)).alias("hour"), F.lit(dep).alias("dep"), F.lit(1 - dep).alias("arr")
    )
    ends = rows.select(F.inline(F.array(end("start", "start_time", 1), end("end", "stop_time", 0)))).where("hour is not null")
    both = ends.groupBy("station_id", "hour").agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))
    return both.withColumn("need", F.col("departures") - F.col("arrivals"))


def station_coordinate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose written position varies over time or differs from the station list."""
    data = CityData(spark, root)
    rows = trip_coordinates(data.bike(), "trip_duration", *STATION_IDS)
    trips = rows.where(F.coalesce(F.col("trip_duration") != "tripduration", F.lit(True)))
    pos = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("slat").alias("lat"), F.col("slon").alias("lon")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("elat").alias("lat"), F.col("elon").alias("lon")),
            )
        )
    ).where(is_digits("station_id") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # Count positions as numbers: -0.0 and 0.0 are the same position.
    pos = pos.select("station_id", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).distinct()
    listed = typed_stations(data.stations()).select(
        F.col("station_id"), F.col("lat").alias("slat"), F.col("lon").alias("slon")
    )
    j = pos.join(F.broadcast(listed), "station_id", "left")
    return j.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.max(haversine_miles("lon", "lat", "slon", "slat")).alias("max_shift_miles"),
    )


def bike_activity_by_block_df(data: CityData) -> DataFrame:
    rows = trip_coordinates(data.bike())
    rows = rows.where(F.col("slon").isNotNull() & F.col("slat").isNotNull() & F.col("elon").isNotNull() & F.col("elat").isNotNull())
    idx = data.block_index()
    loc = grid.lookup(rows.select("slon", "slat", "elon", "elat"), "slon", "slat", idx, "sb")
    loc = grid.fence(grid.lookup(loc, "elon", "elat", idx, "eb"))
    ends = loc.select(
        F.inline(
            F.array(
                F.struct(F.col("sb").alias("block_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("eb").alias("block_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        )
    ).where(F.col("block_id").isNotNull())
    agg = ends.groupBy("block_id").agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    return agg.select("block_id", "departures", "arrivals", (F.col("departures") + F.col("arrivals")).alias("total"))


def bike_activity_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Bike departures and arrivals per block, located from the coordinates on each trip."""
    return bike_activity_by_block_df(CityData(spark, root))


def make_points(spark: SparkSession, root: str) -> DataFrame:
    """Station points from the listed coordinates, labelled lon/lat, untransformed."""
    return station_points(CityData(spark, root).stations())


def ingest_stations(spark: SparkSession, root: str) -> DataFrame:
    """Typed station rows: label, position, capacity and service flags."""
    return typed_stations(CityData(spark, root).stations())


# Reference SQL over the raw tables (registered as views named like the tables).

_BIKE_IDS = f"""
  s AS (SELECT {strip("trip_duration")} AS d, {strip("start_station_id")} AS a, {strip("end_station_id")} AS b,
               {strip("bike_id")} AS bike FROM bike_trips),
  r AS (SELECT * FROM s WHERE d IS DISTINCT FROM 'tripduration'),
  ids AS (SELECT * FROM s WHERE regexp_full_match(a, '[0-9]+') AND regexp_full_match(b, '[0-9]+'))"""

STATION_ACTIVITY_SQL = f"""
WITH {_BIKE_IDS},
  e AS (SELECT a AS station_id, 1 AS dep, 0 AS arr FROM ids UNION ALL SELECT b, 0, 1 FROM ids)
SELECT station_id, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, (sum(dep) + sum(arr))::BIGINT AS total
FROM e GROUP BY station_id
"""

TABLE_COUNTS_SQL = f"""
WITH {_BIKE_IDS},
  u AS (SELECT a AS x FROM r WHERE a <> '' UNION SELECT b FROM r WHERE b <> '')
SELECT count(*)::BIGINT AS trips,
       count(DISTINCT CASE WHEN a <> '' THEN a END)::BIGINT AS start_stations,
       count(DISTINCT CASE WHEN b <> '' THEN b END)::BIGINT AS end_stations,
       (SELECT count(*) FROM u)::BIGINT AS stations
FROM r
"""

DISTINCT_STATIONS_SQL = f"""
WITH {_BIKE_IDS}
SELECT DISTINCT 'start' AS role, a AS station_id FROM r WHERE a <> ''
UNION
SELECT DISTINCT 'end' AS role, b AS station_id FROM r WHERE b <> ''
"""

TOP_STATION_DESTINATIONS_SQL = f"""
WITH {_BIKE_IDS},
  p AS (SELECT a AS start_station_id, b AS end_station_id, count(*) AS n FROM ids GROUP BY 1, 2),
  k AS (SELECT *, row_number() OVER (PARTITION BY start_station_id
                                     ORDER BY n DESC, CAST(end_station_id AS HUGEINT), end_station_id) AS rank FROM p)
SELECT start_station_id, rank::INTEGER AS rank, end_station_id, n::BIGINT AS n FROM k WHERE rank <= 5
"""

INGEST_STATIONS_SQL = f"""
SELECT trim(station_id) AS station_id, trim(station_name) AS station_name,
       {dec("longitude")} AS lon, {dec("latitude")} AS lat,
       (CASE WHEN regexp_full_match(trim(total_docks), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_docks) AS INTEGER) END) AS total_docks,
       coalesce(trim(status_value) = 'In Service', false) AS in_service,
       coalesce(lower(trim(test_station)) = 'true', false) AS is_test
FROM bike_stations
"""

MAKE_POINTS_SQL = f"""
SELECT station_id, x, y, 4326 AS srid FROM (
  SELECT trim(station_id) AS station_id, {dec("longitude")} AS x, {dec("latitude")} AS y FROM bike_stations)
WHERE x IS NOT NULL AND y IS NOT NULL
"""

STATION_COORDINATE_DRIFT_SQL = f"""
WITH s AS (
  SELECT {strip("trip_duration")} AS d,
         {strip("start_station_id")} AS sa, {dec(strip("start_station_latitude"))} AS slat, {dec(strip("start_station_longitude"))} AS slon,
         {strip("end_station_id")} AS ea, {dec(strip("end_station_latitude"))} AS elat, {dec(strip("end_station_longitude"))} AS elon
  FROM bike_trips),
  r AS (SELECT * FROM s WHERE d IS DISTINCT FROM 'tripduration'),
  p AS (SELECT sa AS station_id, slat AS lat, slon AS lon FROM r UNION ALL SELECT ea, elat, elon FROM r),
  q AS (SELECT DISTINCT station_id, lat + 0.0 AS lat, lon + 0.0 AS lon FROM p
        WHERE regexp_full_match(station_id, '[0-9]+') AND lat IS NOT NULL AND lon IS NOT NULL),
  l AS (SELECT trim(station_id) AS station_id, {dec("latitude")} AS llat, {dec("longitude")} AS llon FROM bike_stations)
SELECT q.station_id, count(*)::BIGINT AS n_positions, max({haversine("lon", "lat", "llon", "llat")}) AS max_shift_miles
FROM q LEFT JOIN l ON q.station_id = l.station_id GROUP BY q.station_id
"""
