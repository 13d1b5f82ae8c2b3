"""Busiest blocks: short taxi trips located in blocks and boroughs, counted and ranked.

All variants share one plan: parse the four coordinates and the metered
distance, filter, look each end up in the block and borough grids (broadcast
equi-joins on grid cell), unpivot pickups and dropoffs in one pass, aggregate
with a map-side partial count and keep the top rows per group with a window
group limit. The trip table is scanned once and shuffled once, by the small
(borough, block) key, after partial aggregation; a hot block therefore costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.fields import iso_clock
from citygrid.operators.locate import attach_by_id, endpoints, locate_ends
from citygrid.operators.ranking import nest_ranking, number_rows, ranked_counts
from citygrid.plans.catalog import CityData
from citygrid.sources.geojson import feature_text, write_feature_collection
from citygrid.sources.taxi import has_coordinates, trip_points

TAXI_ENDS = {"pickup": ("plon", "plat"), "dropoff": ("dlon", "dlat")}
TOP_BLOCKS = 10
# Boroughs of the fixed-order map, in map order.
MAP_BOROUGHS = ["Manhattan", "Queens", "Bronx", "Brooklyn", "Staten Island"]
# The saved rankings pooled into the candidate map: (period label, file rule).
CANDIDATE_PERIODS = ["2009", "2011-05"]


def period_of_file():
    """The candidate period of a taxi file: '2009' for any 2009 month, '2011-05' for May 2011."""
    f = F.col("source_file")
    return F.when(f.rlike(r"2009-[0-9]{2}\.csv$"), F.lit("2009")).when(f.rlike(r"2011-05\.csv$"), F.lit("2011-05"))


def short_trip_filter(max_miles: float = 1.0, exclusive_min: float | None = 0.0):
    """Metered distance within (min, max]; no lower bound when exclusive_min is None."""
    cond = F.col("dist") <= max_miles
    if exclusive_min is not None:
        cond = cond & (F.col("dist") > exclusive_min)
    return has_coordinates() & cond


def located_taxi(data: CityData, trips: DataFrame, layers=("blocks", "boroughs")) -> DataFrame:
    """Trip points with ``{pickup,dropoff}_{block,borough,...}`` columns."""
    indexes = {}
    for layer in layers:
        indexes[layer] = data.block_index() if layer == "blocks" else data.region_index(layer)
    return locate_ends(trips, TAXI_ENDS, indexes)


def both_ends_located():
    return (
        F.col("pickup_block").isNotNull()
        & F.col("pickup_borough").isNotNull()
        & F.col("dropoff_block").isNotNull()
        & F.col("dropoff_borough").isNotNull()
    )


def block_endpoints(located: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per end: (role, borough, block_id, *keep)."""
    roles = {
        "pickup": {"borough": "pickup_borough", "block_id": "pickup_block"},
        "dropoff": {"borough": "dropoff_borough", "block_id": "dropoff_block"},
    }
    return endpoints(located, roles, keep)


def short_trip_endpoints(data: CityData, trips: DataFrame | None = None, keep: tuple[str, ...] = (),
                         max_miles: float = 1.0, exclusive_min: float | None = 0.0) -> DataFrame:
    """Endpoints of short trips whose both ends have a block and a borough."""
    text = data.taxi() if trips is None else trips
    pts = trip_points(text, keep).where(short_trip_filter(max_miles, exclusive_min))
    located = located_taxi(data, pts).where(both_ends_located())
    return block_endpoints(located, keep)


def activity_counts(ends: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    return ends.groupBy(*group, "borough", "block_id").agg(F.count(F.lit(1)).alias("n"))


def count_activity_df(data: CityData) -> DataFrame:
    """(borough, block_id, n): pickups plus dropoffs of trips with 0 < d <= 1, both ends located."""
    return activity_counts(short_trip_endpoints(data))


def hotspot_blocks_df(data: CityData, trips: DataFrame | None = None) -> DataFrame:
    counts = activity_counts(short_trip_endpoints(data, trips))
    return ranked_counts(counts, ["borough"], "block_id", TOP_BLOCKS).select("borough", "rank", "block_id", "n")


def count_activity(spark: SparkSession, root: str) -> DataFrame:
    """Short-trip pickups plus dropoffs per borough and block, every block."""
    return count_activity_df(CityData(spark, root))


def hotspot_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest blocks of each borough by short-trip pickups plus dropoffs."""
    return hotspot_blocks_df(CityData(spark, root))


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace_partitions: bool = False) -> None:
    """Write a result as Parquet, replacing earlier output (or only the partitions written)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if replace_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def hotspot_blocks_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest short-trip blocks per borough for every monthly file."""
    data = CityData(spark, root)
    ends = short_trip_endpoints(data, keep=("source_file",))
    ends = ends.withColumn("period", F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})", 1))
    counts = activity_counts(ends, ("period",))
    return ranked_counts(counts, ["period", "borough"], "block_id", TOP_BLOCKS).select(
        "period", "borough", "rank", "block_id", "n"
    )


def monthly_block_activity(spark: SparkSession, root: str) -> DataFrame:
    """Short-trip activity per block and month of pickup (late rows in their real month)."""
    data = CityData(spark, root)
    text = data.taxi().withColumn(
        "month", F.date_format(F.try_to_timestamp(F.trim("pickup_datetime"), F.lit("yyyy-MM-dd HH:mm:ss")), "yyyy-MM")
    ).where(F.col("month").isNotNull())
    ends = short_trip_endpoints(data, text, keep=("month",))
    return activity_counts(ends, ("month",)).select("month", "borough", "block_id", "n")


def block_trip_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Short-trip activity per block by weekday (1 is Monday) and hour of pickup.

    Both ends of a trip count in the hour its pickup is written with.
    """
    data = CityData(spark, root)
    clock = iso_clock("pickup_datetime")
    text = data.taxi().withColumns({"weekday": F.weekday(clock) + 1, "hour": F.hour(clock)}).where(F.col("hour").isNotNull())
    ends = short_trip_endpoints(data, text, keep=("weekday", "hour"))
    return ends.groupBy("block_id", "weekday", "hour").agg(F.count(F.lit(1)).alias("n"))


def role_counts(data: CityData, trips: DataFrame | None = None, each_alone: bool = False) -> DataFrame:
    """(role, borough, block_id, n) over trips with d <= 2.

    With ``each_alone`` an end counts whenever it has a block and a borough;
    otherwise the trip needs both ends located.
    """
    text = data.taxi() if trips is None else trips
    pts = trip_points(text).where(short_trip_filter(2.0, None))
    located = located_taxi(data, pts)
    if not each_alone:
        located = located.where(both_ends_located())
    ends = block_endpoints(located)
    if each_alone:
        ends = ends.where(F.col("borough").isNotNull() & F.col("block_id").isNotNull())
    return ends.groupBy("role", "borough", "block_id").agg(F.count(F.lit(1)).alias("n"))


def hotspots_by_role_df(data: CityData, trips: DataFrame | None = None) -> DataFrame:
    counts = role_counts(data, trips)
    return ranked_counts(counts, ["role", "borough"], "block_id", TOP_BLOCKS).select("role", "borough", "rank", "block_id", "n")


def hotspots_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest blocks per borough for pickups and for dropoffs, trips of at most 2 miles."""
    return hotspots_by_role_df(CityData(spark, root))


def borough_hotspot_map(spark: SparkSession, root: str) -> DataFrame:
    """Ranked pickup and dropoff blocks of five named boroughs in fixed order, as map features."""
    data = CityData(spark, root)
    counts = role_counts(data, each_alone=True).where(F.col("borough").isin(*MAP_BOROUGHS))
    order = F.array_position(F.array(*[F.lit(b) for b in MAP_BOROUGHS]), F.col("borough")).cast("int")
    ranked = ranked_counts(counts, ["role", "borough"], "block_id", TOP_BLOCKS).withColumn("borough_order", order)
    numbered = number_rows(ranked, [F.col("borough_order"), F.col("rank")], partition=["role"])
    withgeo = attach_by_id(numbered, "block_id", data.zones("blocks"), ["properties_json", "geometry_json"])
    return withgeo.select(
        "role", "borough_order", "borough", "rank", "block_id", "n", "feature_id",
        feature_text(F.col("feature_id"), F.col("properties_json"), F.col("geometry_json")).alias("feature"),
    )


def write_borough_maps(maps: DataFrame, folder: str) -> None:
    """One FeatureCollection per role, in ``{folder}/{role}_map``."""
    for role in ("pickup", "dropoff"):
        write_feature_collection(maps.where(F.col("role") == role), f"{folder}/{role}_map")


def nest_ranking_query(spark: SparkSession, root: str) -> DataFrame:
    """The busiest-block ranking as one ordered list per borough."""
    ranked = hotspot_blocks_df(CityData(spark, root))
    return nest_ranking(ranked, "borough", ["rank", "block_id", "n"])


HEAD_FILE = "taxi_2011-05.csv"
HEAD_ROWS = 20000


def head_rows(text_with_order: DataFrame, n: int) -> DataFrame:
    """The first n rows in stored order (file path, then row position in the file)."""
    return text_with_order.orderBy("__file", "__row").limit(n)


def head_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and dropoff hotspots from the first 20,000 lines of one monthly file.

    A sampling job by design: the limit is taken over the raw rows in stored
    order, before any filter, as a quick look at one month.
    """
    data = CityData(spark, root)
    raw = spark.read.parquet(data.path("taxi_trips")).select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    from citygrid.sources.taxi import taxi_text

    raw = raw.where(F.col("source_file") == HEAD_FILE)
    first = head_rows(raw, HEAD_ROWS)
    return hotspots_by_role_df(data, taxi_text(first))


def period_hotspots(data: CityData, period: str) -> DataFrame:
    """The busiest-block ranking of one candidate period ('2009' or '2011-05')."""
    text = data.taxi().where(period_of_file() == period)
    return hotspot_blocks_df(data, text)


def save_rankings_text(spark: SparkSession, root: str) -> DataFrame:
    """The busiest-block ranking as one compact text line per borough."""
    from citygrid.sources.rankings import ranking_lines

    return ranking_lines(hotspot_blocks_df(CityData(spark, root))).select("borough", "line")


def write_rankings_text(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Save the ranking lines as a text folder, replacing earlier output."""
    from citygrid.sources.rankings import write_ranking_text

    lines = save_rankings_text(spark, root)
    write_ranking_text(lines, out)
    return lines
