"""Where should new bike stations go? Busy short-trip blocks without a station.

The candidate map pools the busiest blocks of two periods and removes the
blocks that already hold a station; further jobs rank every unserved block,
measure station coverage, find the nearest station to each candidate, group
touching candidates, pick sites greedily by covered demand and relate station
demand to taxi activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.functions.fields import file_period, parse_double
from citygrid.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from citygrid.functions.polygon import geom_centroid
from citygrid.operators import grid
from citygrid.operators.locate import attach_by_id
from citygrid.operators.ranking import number_rows, ranked_counts
from citygrid.operators.setops import remove_bag, remove_set
from citygrid.plans.catalog import CityData, ExportFiles
from citygrid.plans.hotspots import (
    CANDIDATE_PERIODS,
    TOP_BLOCKS,
    activity_counts,
    count_activity_df,
    period_of_file,
    short_trip_endpoints,
)
from citygrid.plans.stations import station_activity_df
from citygrid.session import checkpoint_df
from citygrid.sources.geojson import feature_text, write_feature_collection
from citygrid.sources.stations import is_test_station

COVER_MILES = 0.25
GREEDY_STEPS = 10


def station_blocks_df(data: CityData) -> DataFrame:
    """Every listed station with the block holding it (NULL when none) and its outline."""
    st = data.stations().select(
        F.trim("station_id").alias("station_id"),
        F.col("station_name"),
        parse_double("longitude").alias("lon"),
        parse_double("latitude").alias("lat"),
        is_test_station().alias("is_test"),
    )
    loc = grid.fence(grid.lookup(st, "lon", "lat", data.block_index(), "block_id"))
    z = data.zones("blocks").where(F.col("zone_id").isNotNull())
    geo = z.groupBy(F.col("zone_id").alias("block_id")).agg(F.min_by("geometry_json", "feature_idx").alias("geometry"))
    return loc.join(geo, "block_id", "left").select(
        "station_id", "station_name", "lon", "lat", "block_id", "geometry", "is_test"
    )


def station_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The block holding each listed station, with that block's outline; unmatched stations kept."""
    return station_blocks_df(CityData(spark, root)).drop("is_test")


def served_lines(data: CityData) -> DataFrame:
    """One row per station in a block: (block_id). A block with two stations gives two rows."""
    return station_blocks_df(data).where(F.col("block_id").isNotNull()).select("block_id")


def pooled_rankings(data: CityData) -> DataFrame:
    """The busiest blocks of each candidate period, with the pooled order columns."""
    text = data.taxi().withColumn("period", period_of_file()).where(F.col("period").isNotNull())
    ends = short_trip_endpoints(data, text, keep=("period",))
    return ranked_periods(activity_counts(ends, ("period",)))


def ranked_periods(counts: DataFrame) -> DataFrame:
    """The busiest blocks of each borough and period, with the pooled order columns."""
    ranked = ranked_counts(counts, ["period", "borough"], "block_id", TOP_BLOCKS)
    order = F.array_position(F.array(*[F.lit(p) for p in CANDIDATE_PERIODS]), F.col("period"))
    return ranked.withColumn("period_order", order)


def pool_order():
    """Pooled order: period as listed, borough name in binary order, rank."""
    return [F.col("period_order"), F.col("borough"), F.col("rank")]


def _as_map(data: CityData, rows: DataFrame) -> DataFrame:
    return _with_features(data, number_rows(rows, pool_order()), "feature_id", "period", "borough", "rank", "block_id", "n")


def _with_features(data: CityData, numbered: DataFrame, *columns: str) -> DataFrame:
    """These columns of numbered rows, and the GeoJSON feature of each row's block."""
    g = attach_by_id(numbered, "block_id", data.zones("blocks"), ["properties_json", "geometry_json"])
    return g.select(
        *columns,
        feature_text(F.col("feature_id"), F.col("properties_json"), F.col("geometry_json")).alias("feature"),
    )


def candidate_sites_df(data: CityData, mode: str = "bag") -> DataFrame:
    pooled = pooled_rankings(data)
    served = served_lines(data)
    if mode == "bag":
        kept = remove_bag(pooled, served, "block_id", pool_order())
    else:
        kept = remove_set(pooled, served, "block_id")
    return _as_map(data, kept)


def year_of_file() -> Column:
    return F.substring(file_period("source_file"), 1, 4).try_cast("int")


def year_order() -> list[Column]:
    return [F.col("borough"), F.col("rank")]


def yearly_candidates(counts: DataFrame, served: DataFrame) -> DataFrame:
    """The busiest blocks of each year that are left when its stations are taken away."""
    ranked = ranked_counts(counts, ["year", "borough"], "block_id", TOP_BLOCKS)
    return remove_bag(ranked, served, "block_id", year_order(), within=("year",))


def candidate_sites_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The candidate map of every year of taxi files, and in how many years each block survives.

    Each year ranks its own trips and starts again from the full list of stations.
    """
    data = CityData(spark, root)
    ends = short_trip_endpoints(data, data.taxi().withColumn("year", year_of_file()).where(F.col("year").isNotNull()), keep=("year",))
    kept = checkpoint_df(yearly_candidates(activity_counts(ends, ("year",)), served_lines(data)))
    years = kept.groupBy("block_id").agg(F.count_distinct("year").alias("n_years"))
    numbered = number_rows(kept, year_order(), ["year"]).join(years, "block_id")
    return _with_features(data, numbered, "year", "feature_id", "borough", "rank", "block_id", "n", "n_years")


def write_yearly_maps(spark: SparkSession, root: str, folder: str) -> None:
    """Write one FeatureCollection for each year with candidates, to ``<folder>/year=<year>``."""
    maps = checkpoint_df(candidate_sites_by_year(spark, root))
    for row in maps.select("year").distinct().collect():  # one row per year
        write_feature_collection(maps.where(F.col("year") == row.year), f"{folder}/year={row.year}")


def candidate_sites(spark: SparkSession, root: str) -> DataFrame:
    """Busiest short-trip blocks of two periods, pooled, minus one pooled row per station in the block."""
    return candidate_sites_df(CityData(spark, root), "bag")


def candidate_sites_from_exports(files: ExportFiles, out: str | None = None) -> DataFrame:
    """The candidate map from published files alone; written as one FeatureCollection when ``out`` is given."""
    sites = candidate_sites_df(files)
    if out:
        sites = checkpoint_df(sites)
        write_feature_collection(sites, out)
    return sites


def candidate_sites_set_mode(spark: SparkSession, root: str) -> DataFrame:
    """The candidate map where any station in a block removes every pooled row of that block."""
    return candidate_sites_df(CityData(spark, root), "set")


def write_candidate_map(spark: SparkSession, root: str, out: str, mode: str = "bag") -> DataFrame:
    """Run the whole chain from the raw tables and write one FeatureCollection of the survivors."""
    sites = candidate_sites_df(CityData(spark, root), mode)
    sites = checkpoint_df(sites)
    write_feature_collection(sites, out)
    return sites


def candidate_blocks(data: CityData) -> DataFrame:
    return candidate_sites_df(data, "bag").select("block_id").distinct()


def unserved_block_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every active block without a station, ranked within its borough, with no cut."""
    data = CityData(spark, root)
    rows = remove_set(count_activity_df(data), served_lines(data), "block_id")
    return ranked_counts(rows, ["borough"], "block_id", None).select("borough", "rank", "block_id", "n")


def stations_per_block(spark: SparkSession, root: str) -> DataFrame:
    """Blocks that hold stations, with how many and which (ids in binary order)."""
    sb = station_blocks_df(CityData(spark, root)).where(F.col("block_id").isNotNull())
    return sb.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("n_stations"), F.array_sort(F.collect_list("station_id")).alias("station_ids")
    )


def station_coverage_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Per borough: active blocks, served blocks, activity and the served share of it."""
    data = CityData(spark, root)
    served = served_lines(data).distinct().withColumn("served", F.lit(True))
    rows = count_activity_df(data).join(F.broadcast(served), "block_id", "left")
    s = F.coalesce(F.col("served"), F.lit(False))
    agg = rows.groupBy("borough").agg(
        F.count(F.lit(1)).alias("active_blocks"),
        F.count(F.when(s, 1)).alias("served_blocks"),
        F.sum("n").alias("activity"),
        F.coalesce(F.sum(F.when(s, F.col("n"))), F.lit(0)).cast("bigint").alias("served_activity"),
    )
    return agg.select("*", (F.col("served_activity") / F.col("activity")).alias("served_share"))


def block_points(data: CityData) -> DataFrame:
    """(block_id, x, y): the centroid of the block feature with that OBJECTID (lowest feature_idx)."""
    z = data.zones("blocks").where(F.col("zone_id").isNotNull() & F.col("geom").isNotNull())
    z = z.groupBy("zone_id").agg(F.min_by("geom", "feature_idx").alias("geom"))
    c = geom_centroid(F.col("geom"))
    return z.select(F.col("zone_id").alias("block_id"), c["x"].alias("x"), c["y"].alias("y"))


def _neighbour_pairs(a: DataFrame, b: DataFrame, radius_miles: float, cell_deg: float) -> DataFrame:
    """All (a, b) point pairs within ``radius_miles`` by haversine, found on a grid.

    Points of ``b`` are copied to the 3 x 3 cells around their own, so each
    close pair meets in exactly one cell (the cell of the ``a`` point); the
    cell side is at least the radius in degrees, so no close pair is missed.
    """
    bx = b.select("*", F.floor(F.col("bx") / cell_deg).alias("gx"), F.floor(F.col("by") / cell_deg).alias("gy"))
    near = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    bx = bx.select("*", F.explode(near).alias("d")).select(
        "*", (F.col("gx") + F.col("d.dx")).alias("cx"), (F.col("gy") + F.col("d.dy")).alias("cy")
    ).drop("d", "gx", "gy")
    ax = a.select("*", F.floor(F.col("ax") / cell_deg).alias("cx"), F.floor(F.col("ay") / cell_deg).alias("cy"))
    j = ax.join(bx, ["cx", "cy"]).drop("cx", "cy")
    return j.withColumn("miles", haversine_miles("ax", "ay", "bx", "by")).where(F.col("miles") <= radius_miles)


# Grid searches assume points within this latitude, where a degree of longitude
# still spans at least half its length at the equator.
MAX_ABS_LATITUDE = 60.0
MILES_PER_DEGREE = EARTH_RADIUS_MILES * 3.141592653589793 / 180.0


def _miles_to_degrees(miles: float) -> float:
    """A cell side in degrees that spans at least ``miles`` in both directions."""
    import math

    return miles / (MILES_PER_DEGREE * math.cos(math.radians(MAX_ABS_LATITUDE)))


def _degrees_to_miles(deg: float) -> float:
    """The distance in miles that a cell side of ``deg`` degrees is sure to span."""
    import math

    return deg * MILES_PER_DEGREE * math.cos(math.radians(MAX_ABS_LATITUDE))


def nearest_points(a: DataFrame, b: DataFrame, key: str, b_key: str, start_miles: float = 0.25, max_levels: int = 16) -> DataFrame:
    """For every ``a`` point (key, ax, ay), the nearest ``b`` point (b_key, bx, by) by haversine.

    Ties go to the ``b_key`` first in binary order. The search runs on grids of
    growing cell size: at each level the points still unresolved look in the
    3 x 3 cells around them, and a point is resolved once its nearest find lies
    within the distance the grid is sure to cover, which makes the answer exact.
    """
    spark = a.sparkSession
    out = None
    todo = a
    cell = _miles_to_degrees(start_miles)
    for _ in range(max_levels):
        reach = _degrees_to_miles(cell)
        pairs = _neighbour_pairs(todo, b, reach, cell)
        w = Window.partitionBy(key).orderBy(F.col("miles").asc(), F.col(b_key).asc())
        best = pairs.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(key, b_key, "miles")
        best = checkpoint_df(best)
        out = best if out is None else out.unionByName(best)
        todo = checkpoint_df(todo.join(best.select(key), key, "left_anti"))
        if todo.isEmpty():
            break
        cell *= 4.0
    return out if out is not None else spark.createDataFrame([], f"{key} bigint, {b_key} string, miles double")


def nearest_station_to_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For each candidate block, the nearest non-test station by great-circle distance."""
    data = CityData(spark, root)
    return nearest_stations(data, candidate_blocks(data))


def nearest_stations(data: CityData, blocks: DataFrame) -> DataFrame:
    """The station nearest to the middle of each of ``blocks`` (block_id), and how many miles away it is."""
    cand = blocks.join(block_points(data), "block_id")
    cand = cand.select("block_id", F.col("x").alias("ax"), F.col("y").alias("ay"))
    st = data.stations().where(~is_test_station()).select(
        F.trim("station_id").alias("station_id"), parse_double("longitude").alias("bx"), parse_double("latitude").alias("by")
    ).where(F.col("bx").isNotNull() & F.col("by").isNotNull())
    return nearest_points(cand, st, "block_id", "station_id")


def block_demand(data: CityData) -> DataFrame:
    """(block_id, demand): short-trip activity summed over boroughs."""
    return count_activity_df(data).groupBy("block_id").agg(F.sum("n").alias("demand"))


def greedy_station_siting(spark: SparkSession, root: str) -> DataFrame:
    """Ten unserved blocks picked one at a time, each covering the most uncovered demand nearby."""
    data = CityData(spark, root)
    demand = block_demand(data).join(block_points(data), "block_id")
    demand = checkpoint_df(demand)
    sites = remove_set(demand, served_lines(data), "block_id")
    cell = _miles_to_degrees(COVER_MILES)
    a = sites.select(F.col("block_id").alias("site"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    b = demand.select(F.col("block_id").alias("covered_block"), F.col("demand"), F.col("x").alias("bx"), F.col("y").alias("by"))
    cover = _neighbour_pairs(a, b, COVER_MILES, cell).select("site", "covered_block", "demand")
    cover = checkpoint_df(cover)
    chosen: list[tuple[int, int, int, int]] = []
    covered_ids = spark.createDataFrame([], "covered_block bigint")
    total = 0
    for step in range(1, GREEDY_STEPS + 1):
        live = cover.join(covered_ids, "covered_block", "left_anti")
        if chosen:
            live = live.where(~F.col("site").isin([c[1] for c in chosen]))
        gains = live.groupBy("site").agg(F.sum("demand").alias("gain"))
        best = gains.orderBy(F.col("gain").desc(), F.col("site").asc()).limit(1).collect()
        if not best or best[0]["gain"] <= 0:
            break
        site, gain = best[0]["site"], int(best[0]["gain"])
        total += gain
        chosen.append((step, site, gain, total))
        newly = cover.where(F.col("site") == site).select("covered_block")
        covered_ids = checkpoint_df(covered_ids.unionByName(newly).distinct())
    return spark.createDataFrame(chosen, "step int, block_id bigint, gain bigint, covered bigint")


def demand_line(data: CityData, demand: DataFrame) -> DataFrame:
    """One row with the line of station trips against ``demand`` (block_id, demand) of the station's block."""
    sb = station_blocks_df(data).where(F.col("block_id").isNotNull() & ~F.col("is_test"))
    act = station_activity_df(data).select("station_id", "total")
    obs = sb.join(act, "station_id", "left").join(demand, "block_id", "left")
    return _fit(obs.select(
        F.coalesce("total", F.lit(0)).cast("double").alias("y"),
        F.coalesce("demand", F.lit(0)).cast("double").alias("x"),
    ))


def _fit(obs: DataFrame) -> DataFrame:
    agg = obs.agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.var_pop("x").alias("vx"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    )
    ok = F.col("vx") > 0
    return agg.select(
        F.col("n_obs").cast("bigint"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("r2")).alias("r2"),
    )


def station_demand_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of station bike trips against the short taxi activity of its block."""
    data = CityData(spark, root)
    return demand_line(data, block_demand(data))


def predict_candidate_demand(spark: SparkSession, root: str) -> DataFrame:
    """Predicted bike trips at each candidate block from the fitted station demand line."""
    data = CityData(spark, root)
    fit = demand_line(data, block_demand(data)).withColumn("__k", F.lit(0))
    cand = candidate_blocks(data).join(block_demand(data), "block_id", "left").withColumn("__k", F.lit(0))
    j = cand.join(F.broadcast(fit), "__k")
    activity = F.coalesce(F.col("demand"), F.lit(0)).cast("bigint")
    return j.select(
        "block_id",
        activity.alias("activity"),
        (F.col("intercept") + F.col("slope") * activity).alias("predicted"),
    )


def block_taxi_bike_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each block's short taxi activity beside its bike departures plus arrivals."""
    from citygrid.plans.stations import bike_activity_by_block_df

    data = CityData(spark, root)
    taxi = block_demand(data).withColumnRenamed("demand", "taxi")
    bike = bike_activity_by_block_df(data).select("block_id", F.col("total").alias("bike"))
    j = taxi.join(bike, "block_id", "full")
    return j.select(
        "block_id", F.coalesce("taxi", F.lit(0)).cast("bigint").alias("taxi"), F.coalesce("bike", F.lit(0)).cast("bigint").alias("bike")
    ).where((F.col("taxi") > 0) | (F.col("bike") > 0))
