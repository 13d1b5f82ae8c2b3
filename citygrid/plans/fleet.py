"""What bike trips tell about the fleet: bikes out at once, and where each station stood over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.functions.fields import any_clock, is_digits, parse_double
from citygrid.operators.grid import fence
from citygrid.plans.catalog import CityData
from citygrid.session import checkpoint_df
from citygrid.sources.bike import stripped


def bikes_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Each day's number of bikes used, the most out at one moment, and the first moment with that many.

    A bike is out from the start of a trip until just before its end, and counts once however many rows
    say so. A trip over midnight counts on each of its days.
    """
    rows = stripped(CityData(spark, root).bike(), "bike_id", "start_time", "stop_time").where(is_digits("bike_id"))
    rides = fence(rows.select("bike_id", any_clock("start_time").alias("out"), any_clock("stop_time").alias("back"))).where("back > out")
    days = F.sequence(F.col("out").cast("date"), (F.col("back") - F.expr("INTERVAL 1 SECOND")).cast("date"))
    daily = rides.select("bike_id", "out", "back", F.explode(days).alias("day"))
    midnight = lambda day: day.cast("timestamp_ntz")
    begin, end = F.greatest("out", midnight(F.col("day"))), F.least("back", midnight(F.date_add("day", 1)))
    spans = daily.groupBy("bike_id", "day", begin.alias("begin")).agg(F.max(end).alias("end"))
    earlier = Window.partitionBy("bike_id", "day").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    # of each span, only what no earlier one of the same bike covers
    spans = spans.withColumn("covered", F.max("end").over(earlier))
    spans = spans.withColumn("begin", F.greatest("begin", "covered")).where("end > begin")
    step = lambda at, change, bikes: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), bikes.alias("bikes"))
    steps = spans.select("day", F.inline(F.array(step("begin", 1, F.col("covered").isNull().cast("int")), step("end", -1, F.lit(0)))))
    # a day has no more moments than seconds, whatever the number of trips
    moments = steps.groupBy("day", "at").agg(F.sum("change").alias("change"), F.sum("bikes").alias("bikes"))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.min(F.struct((-F.col("out")).alias("n"), "at")).alias("peak")
    found = moments.withColumn("out", F.sum("change").over(so_far)).groupBy("day").agg(F.sum("bikes").alias("bikes_used"), peak)
    return found.select("day", "bikes_used", (-F.col("peak.n")).alias("peak_bikes"), F.col("peak.at").cast("timestamp").alias("peak_time"))


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every station that trips ever used, with a row for each place where it stood and since when.

    A station's place on a day is the one most rows give, then the southern, then the western one.
    A version lasts until the station is seen elsewhere; moving back starts another.
    """
    sides = [[f"{side}_station_{field}" for field in ("id", "name", "latitude", "longitude")] for side in ("start", "end")]
    rows = stripped(CityData(spark, root).bike(), "start_time", *sides[0], *sides[1])
    seen = lambda i, name, lat, lon: F.struct(
        F.col(i).alias("station_id"), F.when(F.col(name) != "", F.col(name)).alias("name"), parse_double(lat).alias("lat"), parse_double(lon).alias("lon")
    )
    seen_at = rows.select(any_clock("start_time").cast("date").alias("day"), F.inline(F.array(*[seen(*side) for side in sides])))
    known = fence(seen_at).where(is_digits("station_id") & F.col("day").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    counts = checkpoint_df(known.groupBy("station_id", "day", "name", "lat", "lon").agg(F.count("*").alias("n")))

    places = counts.groupBy("station_id", "day", "lat", "lon").agg(F.sum("n").alias("n"))
    days = places.groupBy("station_id", "day").agg(F.min(F.struct((-F.col("n")).alias("n"), "lat", "lon")).alias("place"))
    days = days.select("station_id", "day", F.struct("place.lat", "place.lon").alias("place"))
    in_order = Window.partitionBy("station_id").orderBy("day")
    moved = days.withColumn("moved", (~F.col("place").eqNullSafe(F.lag("place").over(in_order))).cast("int"))
    days = moved.withColumn("version", F.sum("moved").over(in_order).cast("int"))

    names = counts.where("name is not null").join(days, ["station_id", "day"]).groupBy("station_id", "version", "name").agg(F.sum("n").alias("n"))
    names = names.groupBy("station_id", "version").agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("station_name"))
    versions = days.groupBy("station_id", "version").agg(F.first("place").alias("place"), F.min("day").alias("valid_from"), F.max("day").alias("last_seen"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("version")), 1)
    return versions.withColumn("valid_to", until).join(names, ["station_id", "version"], "left").select(
        "station_id", "version", "station_name", "place.lat", "place.lon", "valid_from", "last_seen", "valid_to"
    )
