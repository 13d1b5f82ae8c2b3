"""Reports on which to decide about new stations.

All of them start from one table, the number of short trips between each two blocks in each
monthly file. It is counted in a single pass over the trips and stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.fields import file_period
from citygrid.operators.setops import remove_bag
from citygrid.plans import siting
from citygrid.plans.catalog import CityData
from citygrid.plans.hotspots import both_ends_located, located_taxi, period_of_file, save_table, short_trip_filter
from citygrid.session import checkpoint_df
from citygrid.sources.taxi import trip_points

#: The first month with shared bikes.
LAUNCH = "2013-07"


def block_flows(data: CityData) -> DataFrame:
    """The number ``n`` of short trips by file and by borough and block of both ends."""
    trips = trip_points(data.taxi(), ("source_file",)).where(short_trip_filter())
    located = located_taxi(data, trips).where(both_ends_located())
    return located.groupBy("source_file", "pickup_borough", "pickup_block", "dropoff_borough", "dropoff_block").agg(F.count("*").alias("n"))


def end_counts(flows: DataFrame, *group: str) -> DataFrame:
    """Pickups plus dropoffs ``n`` of each borough and block, by ``group``."""
    end = lambda side: F.struct(F.col(f"{side}_borough").alias("borough"), F.col(f"{side}_block").alias("block_id"))
    ends = flows.select("n", *group, F.inline(F.array(end("pickup"), end("dropoff"))))
    return ends.groupBy(*group, "borough", "block_id").agg(F.sum("n").alias("n"))


def candidates_of(flows: DataFrame, served: DataFrame) -> DataFrame:
    """The blocks of the candidate map."""
    periods = end_counts(flows.withColumn("period", period_of_file()).where("period is not null"), "period")
    return remove_bag(siting.ranked_periods(periods), served, "block_id", siting.pool_order()).select("block_id").distinct()


def links_of(flows: DataFrame, candidates: DataFrame, served: DataFrame) -> DataFrame:
    """Trips of each candidate block, and how many have their other end in a block with a station or in another candidate."""
    low, high = F.least("pickup_block", "dropoff_block"), F.greatest("pickup_block", "dropoff_block")
    pairs = flows.groupBy(low.alias("a"), high.alias("b")).agg(F.sum("n").alias("n"))
    end = lambda block, other: F.struct(F.col(block).alias("block_id"), F.when(F.col("a") != F.col("b"), F.col(other)).alias("other"))
    ends = pairs.select("a", "b", "n", F.inline(F.array(end("a", "b"), end("b", "a"))))
    # a trip within a block has two equal ends there and counts once
    ends = ends.select("block_id", "other", F.when(F.col("a") == F.col("b"), F.col("n") / 2).otherwise(F.col("n")).alias("n"))
    station = served.distinct().select(F.col("block_id").alias("other"), F.lit(True).alias("station"))
    candidate = candidates.select(F.col("block_id").alias("other"), F.lit(True).alias("candidate"))
    rows = ends.join(candidates, "block_id").join(station, "other", "left").join(candidate, "other", "left")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
    found = rows.groupBy("block_id").agg(
        total("n").alias("trips"), total(F.when(F.col("station"), F.col("n"))).alias("to_station"), total(F.when(F.col("candidate"), F.col("n"))).alias("to_candidate")
    )
    return found.withColumn("share", F.col("to_station") / F.col("trips"))


def candidate_station_links(spark: SparkSession, root: str) -> DataFrame:
    """How many short trips of each candidate block could be ridden: their other end has a station, or would get one."""
    data = CityData(spark, root)
    flows, served = checkpoint_df(block_flows(data)), checkpoint_df(siting.served_lines(data))
    return links_of(flows, checkpoint_df(candidates_of(flows, served)), served)


def bike_launch_effect(spark: SparkSession, root: str) -> DataFrame:
    """Monthly short-trip activity before and after shared bikes came, in blocks with and without a station.

    A trip belongs to the month of its file. Months in which a group of blocks was idle count as well.
    """
    data = CityData(spark, root)
    month = F.when(file_period("source_file") != "", file_period("source_file"))
    early, late = F.col("month") < LAUNCH, F.col("month") >= LAUNCH
    months = data.taxi().select(month.alias("month")).distinct().agg(F.count_if(early), F.count_if(late)).first()
    counts = end_counts(block_flows(data).withColumn("month", month), "month")
    served = siting.served_lines(data).distinct().withColumn("served", F.lit(True))
    groups = counts.join(served, "block_id", "left").groupBy("borough", F.coalesce("served", F.lit(False)).alias("served"))
    monthly = lambda when, n: (F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)) / n if n else F.lit(None)).cast("double")
    found = groups.agg(monthly(early, months[0]).alias("monthly_before"), monthly(late, months[1]).alias("monthly_after"))
    return found.withColumn("change", F.when(F.col("monthly_before") > 0, F.col("monthly_after") / F.col("monthly_before") - 1))


def candidate_site_report(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate block with its activity, the years in which it stays a candidate, the nearest
    station, the share of its trips that lead to a station, and the bike trips to expect there.

    What cannot be told of a block is null; the block stays.
    """
    data = CityData(spark, root)
    flows, served = checkpoint_df(block_flows(data)), checkpoint_df(siting.served_lines(data))
    sites = checkpoint_df(candidates_of(flows, served))
    by_year = end_counts(flows.withColumn("year", siting.year_of_file()).where("year is not null"), "year")
    years = siting.yearly_candidates(by_year, served).groupBy("block_id").agg(F.count_distinct("year").alias("n_years"))
    demand = end_counts(flows).groupBy("block_id").agg(F.sum("n").alias("demand"))
    nearest = siting.nearest_stations(data, sites).withColumnRenamed("station_id", "nearest_station_id")
    links = links_of(flows, sites, served).select("block_id", F.col("share").alias("to_station_share"))
    line = siting.demand_line(data, demand).first()  # one row
    rows = sites
    for part in (demand, years, nearest, links):
        rows = rows.join(part, "block_id", "left")
    activity = F.coalesce("demand", F.lit(0)).cast("long")
    return rows.select(
        "block_id", activity.alias("activity"), F.coalesce("n_years", F.lit(0)).cast("long").alias("n_years"), "nearest_station_id", "miles",
        "to_station_share", (F.lit(line.intercept) + F.lit(line.slope) * activity).cast("double").alias("predicted"),
    )


def write_site_report(spark: SparkSession, root: str, out: str) -> None:
    """Run the whole chain from the raw tables and write the report to ``out``, replacing an earlier one."""
    save_table(candidate_site_report(spark, root), out)
