"""How the bike network works: relocated bikes, each station's daily swing, reach, and taxi times between stations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.functions.fields import any_clock, is_digits, iso_clock, parse_any_time, parse_long
from citygrid.functions.geo import EARTH_RADIUS_MILES, haversine_miles, project_point_struct
from citygrid.functions.polygon import GEOM_TYPE, geom_area
from citygrid.operators import overlay
from citygrid.operators.buffer import buffered
from citygrid.operators.grid import fence
from citygrid.plans.catalog import CityData
from citygrid.plans.layers import projected_geom
from citygrid.sources.bike import station_rows
from citygrid.sources.stations import typed_stations
from citygrid.sources.taxi import has_coordinates, trip_points

NEAR_MILES = 0.25
REACH_FEET = 1320.0
#: Feet in a unit of the plane on which reach is measured; overlays want small coordinates.
PLANE_FEET = 10_000.0


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """How often bikes were moved from one station to another between two rides.

    A bike was moved when a trip starts elsewhere than the same bike's previous trip ended. Trips
    that agree in bike, stations and times are one trip, whatever files they came in.
    """
    rows = station_rows(CityData(spark, root).bike(), "bike_id", "start_time", "stop_time").where(is_digits("bike_id"))
    start, stop = parse_any_time("start_time").alias("start_time"), parse_any_time("stop_time").alias("stop_time")
    trips = fence(rows.select("bike_id", start, stop, "start_station_id", "end_station_id")).where("start_time is not null and stop_time is not null")
    # one shuffle by bike serves both the removal of copies and the order of its trips
    once = trips.repartition("bike_id").distinct()
    order = Window.partitionBy("bike_id").orderBy("start_time", "stop_time", "start_station_id", "end_station_id")
    moves = once.select(F.lag("end_station_id").over(order).alias("from_station_id"), F.col("start_station_id").alias("to_station_id"))
    return moves.where("from_station_id != to_station_id").groupBy("from_station_id", "to_station_id").agg(F.count("*").alias("n"))


def station_daily_swing(spark: SparkSession, root: str) -> DataFrame:
    """How far each station's stock of bikes fell and rose within each day, against its docks.

    A day starts at 0; each departure takes a bike and each arrival brings one. What happens at the same
    written time is one step. A time that does not parse leaves out its own side of the trip only.
    """
    data = CityData(spark, root)
    rows = station_rows(data.bike(), "start_time", "stop_time")
    event = lambda side, time, change: F.struct(F.col(f"{side}_station_id").alias("station_id"), any_clock(time).alias("at"), F.lit(change).alias("change"))
    events = rows.select(F.inline(F.array(event("start", "start_time", -1), event("end", "stop_time", 1)))).where("at is not null")
    # a range frame takes in all events of the same time
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stock = events.withColumn("day", F.col("at").cast("date")).withColumn("balance", F.sum("change").over(so_far))
    days = stock.groupBy("station_id", "day").agg(
        F.greatest(-F.min("balance"), F.lit(0)).cast("long").alias("shortfall"), F.greatest(F.max("balance"), F.lit(0)).cast("long").alias("overflow"), F.sum("change").alias("net")
    )
    docks = typed_stations(data.stations()).groupBy("station_id").agg(F.max("total_docks").alias("total_docks"))
    return days.join(docks, "station_id", "left").select(
        "station_id", "day", "shortfall", "overflow", "net", "total_docks", (F.col("shortfall") + F.col("overflow") > F.col("total_docks")).alias("exceeds_docks")
    )


def placed_stations(data: CityData) -> DataFrame:
    """Stations with a position, without test stations: ``station_id``, ``lon``, ``lat``."""
    return typed_stations(data.stations()).where("not is_test and lon is not null and lat is not null").select("station_id", "lon", "lat")


def nearest_within(points: DataFrame, lon: str, lat: str, stations: DataFrame, miles: float, name: str) -> DataFrame:
    """Rows of ``points`` with a station at most ``miles`` away; ``name`` is the nearest, by id where two are equally near.

    Each station is listed in its own cell of a grid and in the eight around it, so a point looks into one cell.
    """
    high = math.degrees(miles / EARTH_RADIUS_MILES) * 1.001
    north = stations.agg(F.max(F.abs("lat"))).first()[0] or 0.0
    wide = high / max(math.cos(math.radians(min(north + high, 89.0))), 1e-3)
    cell = lambda x, y: (F.floor(x / wide), F.floor(y / high))
    cx, cy = cell(F.col("lon"), F.col("lat"))
    around = F.sequence(F.lit(-1), F.lit(1))
    listed = stations.select("*", F.explode(F.transform(around, lambda i: cx + i)).alias("cx"), cy.alias("own"))
    listed = listed.select("*", F.explode(F.transform(around, lambda i: F.col("own") + i)).alias("cy"))
    cells = listed.groupBy("cx", "cy").agg(F.collect_list(F.struct("station_id", "lon", "lat")).alias("stations"))
    px, py = cell(F.col(lon), F.col(lat))
    seen = points.withColumn("cx", px).withColumn("cy", py).join(cells, ["cx", "cy"])
    gaps = F.transform("stations", lambda s: F.struct(haversine_miles(F.col(lon), F.col(lat), s["lon"], s["lat"]).alias("miles"), s["station_id"].alias("id")))
    best = fence(seen.withColumn("best", F.array_min(gaps)).drop("stations", "cx", "cy"))
    return best.where(F.col("best.miles") <= miles).withColumn(name, F.col("best.id")).drop("best")


def written_seconds(clock: Column) -> Column:
    """A time without zone as seconds, so that two times differ by what clocks show."""
    return F.unix_date(clock.cast("date")).cast("long") * 86400 + F.hour(clock) * 3600 + F.minute(clock) * 60 + F.second(clock)


def median_seconds(trips: DataFrame, name: str) -> DataFrame:
    """Trips and their exact median duration for each pair of different stations, from counts of equal durations."""
    counts = trips.where("start_station_id != end_station_id").groupBy("start_station_id", "end_station_id", "seconds").agg(F.count("*").alias("n"))
    return counts.groupBy("start_station_id", "end_station_id").agg(
        F.sum("n").alias(f"{name}_trips"), F.percentile("seconds", 0.5, F.col("n")).alias(f"{name}_seconds")
    )


def taxi_bike_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """The usual taxi time between the surroundings of two stations, next to the usual bike time between them.

    A taxi trip belongs to the stations nearest to its ends, both at most a quarter mile away.
    """
    data = CityData(spark, root)
    stations = placed_stations(data)
    taxi = trip_points(data.taxi(), ("pickup_datetime", "dropoff_datetime")).where(has_coordinates())
    seconds = written_seconds(iso_clock("dropoff_datetime")) - written_seconds(iso_clock("pickup_datetime"))
    taxi = fence(taxi.select("plon", "plat", "dlon", "dlat", seconds.alias("seconds"))).where("seconds > 0")
    taxi = nearest_within(taxi, "plon", "plat", stations, NEAR_MILES, "start_station_id")
    taxi = nearest_within(taxi, "dlon", "dlat", stations, NEAR_MILES, "end_station_id")
    bike = station_rows(data.bike(), "trip_duration").withColumn("seconds", parse_long("trip_duration")).where("seconds is not null")
    pair = ["start_station_id", "end_station_id"]
    return median_seconds(taxi, "taxi").join(median_seconds(bike, "bike"), pair).select(*pair, "taxi_trips", "taxi_seconds", "bike_trips", "bike_seconds")


def station_reach_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """The share of each neighborhood's area that lies within a quarter mile of a station.

    The circles around all stations become one region, which is laid over the neighborhoods.
    """
    data = CityData(spark, root)
    zones = data.zones("neighborhoods").where(F.col("geom").isNotNull())
    plane = lambda geom: F.transform(geom, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.struct((p["x"] / PLANE_FEET).alias("x"), (p["y"] / PLANE_FEET).alias("y")))))
    zones = zones.select("feature_idx", F.col("name").alias("neighborhood"), projected_geom(F.col("geom")).alias("feet")).withColumn("area_sqft", geom_area(F.col("feet")))
    spot = project_point_struct(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")))
    spots = placed_stations(data).select(F.array(F.array(spot)).alias("part")).distinct()
    circles = buffered(spots.agg(F.lit("reach").alias("group"), plane(F.collect_list("part")).alias("geom")).where(F.size("geom") > 0), REACH_FEET / PLANE_FEET, quad_segments=64)
    shape = "struct<type:string,coordinates:{}>"
    many = F.from_json("geometry", shape.format("array<array<array<array<double>>>>"))["coordinates"]
    one = F.from_json("geometry", shape.format("array<array<array<double>>>"))["coordinates"]
    parts = F.when(F.get_json_object("geometry", "$.type") == "Polygon", F.array(one)).otherwise(many)
    points = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))))
    reach = circles.select(F.lit(-1).cast("long").alias("pid"), points.cast(GEOM_TYPE).alias("geom"))
    layer = zones.select(F.col("feature_idx").alias("pid"), plane(F.col("feet")).alias("geom")).unionByName(reach)
    common = overlay.intersection_areas(layer.select(F.lit("city").alias("group"), "pid", "geom")).where("pid_a = -1")
    reached = common.select(F.col("pid_b").alias("feature_idx"), (F.col("area") * PLANE_FEET**2).alias("reached"))
    share = F.least(F.greatest(F.coalesce(F.col("reached"), F.lit(0.0)) / F.col("area_sqft"), F.lit(0.0)), F.lit(1.0))
    return zones.join(reached, "feature_idx", "left").select("feature_idx", "neighborhood", "area_sqft", share.alias("share"))
