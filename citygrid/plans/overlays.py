"""Layer overlays: dissolved county hulls, grown blocks and overlapping block features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.polygon import close_ring, convex_hull
from citygrid.operators import overlay
from citygrid.operators.buffer import buffered
from citygrid.operators.outline import outlines
from citygrid.plans.catalog import CityData
from citygrid.session import checkpoint_df
from citygrid.sources.zones import property_text

BUFFER_DISTANCE = 0.01
# Side, in degrees, of the squares whose boundary pieces are joined by themselves.
OUTLINE_TILE = 0.02
NULL_GROUP = "\u0000"


def dissolve_zones(spark: SparkSession, root: str) -> DataFrame:
    """Union of the convex hulls of each county's blocks: area, boundary length and outline."""
    z = CityData(spark, root).zones("blocks").where(F.col("geom").isNotNull())
    z = z.select("feature_idx", F.coalesce(property_text("COUNTYFP"), F.lit(NULL_GROUP)).alias("group"), "geom")
    hulls = z.select("group", F.col("feature_idx").cast("bigint").alias("pid"),
                     convex_hull(F.flatten(F.flatten("geom"))).alias("hull"))
    polys = hulls.where(F.size("hull") >= 3).select("group", "pid", F.array(F.array(close_ring(F.col("hull")))).alias("geom"))
    pieces = checkpoint_df(overlay.union_pieces(polys))
    m = overlay.piece_measures(pieces)
    g = outlines(pieces, OUTLINE_TILE)
    out = m.join(g, "group", "left")
    return out.select(
        F.when(F.col("group") != NULL_GROUP, F.col("group")).alias("countyfp"), "area", "perimeter", "geometry"
    )


def buffer_zones(spark: SparkSession, root: str, distance: float = BUFFER_DISTANCE) -> DataFrame:
    """Every block grown by a fixed distance with rounded corners, with the exact grown area."""
    z = CityData(spark, root).zones("blocks").where(F.col("geom").isNotNull())
    grown = buffered(z.select(F.col("feature_idx").cast("string").alias("group"), "geom"), distance)
    ids = z.select("feature_idx", F.col("zone_id").alias("block_id"))
    grown = grown.select(F.col("group").cast("bigint").alias("feature_idx"), "area", "geometry")
    return ids.join(grown, "feature_idx").select("feature_idx", "block_id", "area", "geometry")


def overlapping_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of block features whose regions overlap in positive area, with that area."""
    z = CityData(spark, root).zones("blocks").where(F.col("geom").isNotNull())
    polys = z.select(F.lit("blocks").alias("group"), F.col("feature_idx").cast("bigint").alias("pid"), "geom")
    areas = overlay.intersection_areas(polys).where(F.col("area") > 0)
    ids = z.select("feature_idx", "zone_id")
    a = ids.select(F.col("feature_idx").alias("pid_a"), F.col("zone_id").alias("block_id_a"))
    b = ids.select(F.col("feature_idx").alias("pid_b"), F.col("zone_id").alias("block_id_b"))
    out = areas.join(F.broadcast(a), "pid_a").join(F.broadcast(b), "pid_b")
    return out.select(
        F.col("pid_a").alias("feature_idx_a"), F.col("pid_b").alias("feature_idx_b"),
        "block_id_a", "block_id_b", F.col("area").alias("overlap_area"),
    )
