"""Measures and transforms of whole zone layers, and point transforms of trip tables.

Every per-feature measure is a row expression over the nested coordinate
arrays; group measures (hulls of a county or of a layer) reduce in two levels,
first per grid tile and then per group, so no single task ever holds more than
a bounded set of hull vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.geo import haversine_miles, project_point_struct, project_xy
from citygrid.functions.polygon import convex_hull, geom_area, geom_bounds, geom_centroid, ring_stats
from citygrid.functions.sqltext import dec, haversine
from citygrid.operators import grid
from citygrid.plans.catalog import CityData
from citygrid.sources.geojson import feature_text, write_feature_collection
from citygrid.sources.stations import station_points
from citygrid.sources.taxi import has_coordinates, trip_points
from citygrid.sources.zones import ZONE_COLUMNS, property_text

# Tile side, in coordinate units, for the first level of group hulls.
HULL_TILE = 0.05


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The three layers as one zone table, a row per feature."""
    return CityData(spark, root).all_zones().select(*ZONE_COLUMNS)


def zone_at(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The feature at 0-based position k of each layer."""
    z = CityData(spark, root).all_zones()
    return z.where(F.col("feature_idx") == k).select("layer", "feature_idx", "zone_id", "name", "geom_type", "n_vertices")


def _with_geometry(z: DataFrame) -> DataFrame:
    return z.where(F.col("geom").isNotNull())


def zone_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of every feature with a geometry, in the three layers."""
    z = _with_geometry(CityData(spark, root).all_zones())
    b = geom_bounds(F.col("geom"))
    return z.select("layer", "feature_idx", b["min_x"].alias("min_x"), b["min_y"].alias("min_y"), b["max_x"].alias("max_x"), b["max_y"].alias("max_y"))


def projected_geom(geom) -> F.Column:
    """Every vertex projected to EPSG:2263 feet, keeping parts and rings."""
    return F.transform(geom, lambda part: F.transform(part, lambda ring: F.transform(ring, project_point_struct)))


def zone_areas(spark: SparkSession, root: str) -> DataFrame:
    """Planar area of every feature in square degrees, and in square feet after projection."""
    z = _with_geometry(CityData(spark, root).all_zones())
    return z.select(
        "layer", "feature_idx",
        geom_area(F.col("geom")).alias("area_deg2"),
        geom_area(projected_geom(F.col("geom"))).alias("area_sqft"),
    )


def zone_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centroid of every feature, holes subtracted and parts added."""
    z = _with_geometry(CityData(spark, root).all_zones())
    c = geom_centroid(F.col("geom"))
    return z.select("layer", "feature_idx", c["x"].alias("cx"), c["y"].alias("cy"))


def feature_hulls(z: DataFrame) -> DataFrame:
    """Adds ``hull``: the convex hull of every vertex of the feature."""
    return z.withColumn("hull", convex_hull(F.flatten(F.flatten(F.col("geom")))))


def hull_area(hull) -> F.Column:
    return F.abs(ring_stats(hull)["a"])


def zone_hulls(spark: SparkSession, root: str) -> DataFrame:
    """Convex hull of every block feature, with its area."""
    z = _with_geometry(CityData(spark, root).zones("blocks"))
    h = feature_hulls(z)
    return h.select("feature_idx", "hull", hull_area(F.col("hull")).alias("hull_area"))


def group_hulls(features: DataFrame, group: list[str]) -> DataFrame:
    """Hull of all vertices per group, from the features' own hulls, in two levels.

    Level one reduces the hull vertices of each grid tile of each group; level
    two reduces the survivors of every tile of the group.
    """
    h = feature_hulls(features).select(*group, F.explode("hull").alias("p"))
    h = h.withColumn("tx", F.floor(F.col("p.x") / HULL_TILE)).withColumn("ty", F.floor(F.col("p.y") / HULL_TILE))
    tiles = h.groupBy(*group, "tx", "ty").agg(convex_hull(F.collect_list("p")).alias("th"))
    pts = tiles.select(*group, F.explode("th").alias("p"))
    return pts.groupBy(*group).agg(convex_hull(F.collect_list("p")).alias("hull"))


def _hull_measures(hull) -> list:
    st = ring_stats(hull)
    return [F.abs(st["a"]).alias("hull_area"), st["cx"].alias("hull_x"), st["cy"].alias("hull_y")]


def group_hull(spark: SparkSession, root: str) -> DataFrame:
    """One convex hull around all blocks of each county, with its area and centroid."""
    z = _with_geometry(CityData(spark, root).zones("blocks")).withColumn("countyfp", property_text("COUNTYFP"))
    n = z.groupBy("countyfp").agg(F.count(F.lit(1)).alias("n_features"))
    hulls = group_hulls(z, ["countyfp"]).withColumnRenamed("countyfp", "hull_countyfp")
    # Blocks without COUNTYFP form their own group, so match keys NULL-safely.
    j = n.join(hulls, n["countyfp"].eqNullSafe(hulls["hull_countyfp"]), "left")
    return j.select("countyfp", "n_features", *_hull_measures(F.col("hull")))


def layer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per layer: feature count, summed area and the area and centroid of the hull around it."""
    z = _with_geometry(CityData(spark, root).all_zones())
    sizes = z.groupBy("layer").agg(
        F.count(F.lit(1)).alias("n_features"), F.sum(geom_area(F.col("geom"))).alias("total_area")
    )
    hulls = group_hulls(z, ["layer"])
    return sizes.join(hulls, "layer").select("layer", "n_features", "total_area", *_hull_measures(F.col("hull")))


def project_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex of the block layer projected to EPSG:2263 feet, with its position."""
    z = _with_geometry(CityData(spark, root).zones("blocks"))
    parts = z.select("feature_idx", F.posexplode("geom").alias("part", "rings"))
    rings = parts.select("feature_idx", "part", F.posexplode("rings").alias("ring", "pts"))
    v = rings.select("feature_idx", "part", "ring", F.posexplode("pts").alias("vertex", "p"))
    x, y = project_xy(F.col("p.x"), F.col("p.y"))
    return v.select(
        "feature_idx", F.col("part").cast("int"), F.col("ring").cast("int"), F.col("vertex").cast("int"),
        x.alias("x"), y.alias("y"),
    )


def project_points(spark: SparkSession, root: str) -> DataFrame:
    """Both ends of every trip projected to EPSG:2263 feet."""
    t = trip_points(CityData(spark, root).taxi(), ("source_file", "pickup_datetime")).where(has_coordinates())
    t = t.where(F.col("plat").between(-80.0, 80.0) & F.col("dlat").between(-80.0, 80.0))
    px, py = project_xy(F.col("plon"), F.col("plat"))
    dx, dy = project_xy(F.col("dlon"), F.col("dlat"))
    return t.select(
        "source_file", "pickup_datetime",
        px.alias("pickup_x"), py.alias("pickup_y"), dx.alias("dropoff_x"), dy.alias("dropoff_y"),
    )


def with_great_circle(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle miles between the ends of every trip, next to the metered distance."""
    t = trip_points(CityData(spark, root).taxi(), ("source_file", "pickup_datetime")).where(has_coordinates())
    return t.select(
        "source_file", "pickup_datetime", F.col("dist").alias("metered"),
        haversine_miles("plon", "plat", "dlon", "dlat").alias("gc_miles"),
    )


def zone_spatial_join(spark: SparkSession, root: str) -> DataFrame:
    """Every block feature strictly containing each station point; stations in none kept."""
    data = CityData(spark, root)
    pts = station_points(data.stations())
    hit = grid.lookup(pts, "x", "y", data.block_feature_index(), "feature_idx", how="all")
    rows = grid.fence(hit).select("station_id", F.explode_outer("feature_idx").alias("feature_idx"))
    ids = data.zones("blocks").select("feature_idx", F.col("zone_id").alias("block_id"))
    return rows.join(F.broadcast(ids), "feature_idx", "left").select("station_id", "feature_idx", "block_id")


def block_layer_features(spark: SparkSession, root: str) -> DataFrame:
    """Block features with a geometry as map features numbered 0, 1, 2, ... in file order."""
    from citygrid.operators.ranking import number_rows

    z = _with_geometry(CityData(spark, root).zones("blocks"))
    n = number_rows(z, [F.col("feature_idx")])
    return n.select(
        "feature_id", F.col("zone_id").alias("block_id"),
        feature_text(F.col("feature_id"), F.col("properties_json"), F.col("geometry_json")).alias("feature"),
    )


def write_zone_geojson(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The block layer as map features; written as one FeatureCollection when ``out`` is given."""
    f = block_layer_features(spark, root)
    if out:
        write_feature_collection(f, out)
    return f



# Reference SQL over the raw taxi table.
WITH_GREAT_CIRCLE_SQL = f"""
WITH t AS (SELECT source_file, pickup_datetime, {dec("trip_distance")} AS metered,
                  {dec("pickup_longitude")} AS plon, {dec("pickup_latitude")} AS plat,
                  {dec("dropoff_longitude")} AS dlon, {dec("dropoff_latitude")} AS dlat FROM taxi_trips)
SELECT source_file, pickup_datetime, metered, {haversine("plon", "plat", "dlon", "dlat")} AS gc_miles
FROM t WHERE plon IS NOT NULL AND plat IS NOT NULL AND dlon IS NOT NULL AND dlat IS NOT NULL
"""
