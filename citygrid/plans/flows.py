"""Origin-destination flows between neighborhoods and boroughs, for taxi and bike trips.

Trips are located with the strict region rule (holes and boundary outside) and
counted per ordered zone pair with a partial aggregate; the pair space is
bounded by the layer, so the shuffle after partial aggregation is small
whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.functions.geo import haversine_miles
from citygrid.operators.locate import locate_ends
from citygrid.operators.ranking import ranked_counts
from citygrid.plans.catalog import CityData
from citygrid.sources.bike import trip_coordinates
from citygrid.sources.taxi import has_coordinates, trip_points

TAXI_ENDS = {"pickup": ("plon", "plat"), "dropoff": ("dlon", "dlat")}
BIKE_ENDS = {"start": ("slon", "slat"), "end": ("elon", "elat")}
SHORT_GC_MILES = 2.0
TOP_ORIGINS = 5


def taxi_with_gc(data: CityData, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trips with four parsable coordinates and their great-circle miles ``gc``."""
    pts = trip_points(data.taxi(), keep).where(has_coordinates())
    return pts.withColumn("gc", haversine_miles("plon", "plat", "dlon", "dlat"))


def count_flows_df(data: CityData) -> DataFrame:
    """(dest, origin, n) of taxi trips under two great-circle miles, both ends in a neighborhood."""
    t = taxi_with_gc(data).where(F.col("gc") < SHORT_GC_MILES)
    loc = locate_ends(t, TAXI_ENDS, {"neighborhoods": data.neighborhood_index()})
    loc = loc.where(F.col("pickup_neighborhood").isNotNull() & F.col("dropoff_neighborhood").isNotNull())
    return loc.groupBy(
        F.col("dropoff_neighborhood").alias("dest"), F.col("pickup_neighborhood").alias("origin")
    ).agg(F.count(F.lit(1)).alias("n"))


def count_flows(spark: SparkSession, root: str) -> DataFrame:
    """Full neighborhood origin-destination matrix of short taxi trips."""
    return count_flows_df(CityData(spark, root))


def top_origins(spark: SparkSession, root: str) -> DataFrame:
    """Per destination neighborhood, the five origins sending the most short taxi trips."""
    flows = count_flows_df(CityData(spark, root))
    return ranked_counts(flows, ["dest"], "origin", TOP_ORIGINS).select("dest", "rank", "origin", "n")


def bike_flows_df(data: CityData) -> DataFrame:
    """(dest, origin, n) of bike trips located from the station coordinates on each row."""
    t = trip_coordinates(data.bike()).select("slon", "slat", "elon", "elat")
    t = t.where(F.col("slon").isNotNull() & F.col("slat").isNotNull() & F.col("elon").isNotNull() & F.col("elat").isNotNull())
    loc = locate_ends(t, BIKE_ENDS, {"neighborhoods": data.neighborhood_index()})
    loc = loc.where(F.col("start_neighborhood").isNotNull() & F.col("end_neighborhood").isNotNull())
    return loc.groupBy(
        F.col("end_neighborhood").alias("dest"), F.col("start_neighborhood").alias("origin")
    ).agg(F.count(F.lit(1)).alias("n"))


def bike_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bike trips per ordered pair of end and start neighborhoods."""
    return bike_flows_df(CityData(spark, root))


def bike_taxi_flow_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of short taxi and bike flows over neighborhood pairs seen on either side."""
    data = CityData(spark, root)
    taxi = count_flows_df(data).withColumnRenamed("n", "taxi")
    bike = bike_flows_df(data).withColumnRenamed("n", "bike")
    pairs = taxi.join(bike, ["dest", "origin"], "full").select(
        F.coalesce("taxi", F.lit(0)).cast("double").alias("t"), F.coalesce("bike", F.lit(0)).cast("double").alias("b")
    )
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("t").cast("bigint").alias("taxi_total"),
        F.sum("b").cast("bigint").alias("bike_total"),
        F.var_pop("t").alias("vt"),
        F.var_pop("b").alias("vb"),
        F.corr("t", "b").alias("r"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("vt") > 0) & (F.col("vb") > 0)
    return agg.select(
        F.col("n_pairs").cast("bigint"),
        F.coalesce("taxi_total", F.lit(0)).cast("bigint").alias("taxi_total"),
        F.coalesce("bike_total", F.lit(0)).cast("bigint").alias("bike_total"),
        F.when(ok, F.col("r")).alias("correlation"),
    )


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Taxi trips between ordered borough pairs, with the share of the origin's trips."""
    data = CityData(spark, root)
    t = trip_points(data.taxi()).where(has_coordinates())
    loc = locate_ends(t, TAXI_ENDS, {"boroughs": data.borough_index()})
    loc = loc.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    m = loc.groupBy(F.col("pickup_borough").alias("origin"), F.col("dropoff_borough").alias("dest")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("origin"))
    return m.select("origin", "dest", "n", (F.col("n") / total).alias("share"))


def short_trip_share_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Share of taxi trips from each neighborhood that are under two great-circle miles."""
    data = CityData(spark, root)
    t = taxi_with_gc(data)
    loc = locate_ends(t, {"pickup": ("plon", "plat")}, {"neighborhoods": data.neighborhood_index()})
    loc = loc.where(F.col("pickup_neighborhood").isNotNull())
    agg = loc.groupBy(F.col("pickup_neighborhood").alias("origin")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("gc") < SHORT_GC_MILES, 1)).alias("short"),
    )
    return agg.select("origin", "trips", "short", (F.col("short") / F.col("trips")).alias("share"))
