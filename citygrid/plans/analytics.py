"""Analytics on top of the located trips: service-area clusters, demand forecasts,
heavy-hitter blocks and contiguous clusters of candidate sites."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.functions.fields import file_period
from citygrid.functions.geo import project_xy
from citygrid.operators import overlay
from citygrid.plans.catalog import CityData
from citygrid.plans.hotspots import activity_counts, both_ends_located, count_activity_df, located_taxi, short_trip_endpoints, short_trip_filter
from citygrid.session import checkpoint_df
from citygrid.sources.taxi import trip_points

KMEANS_K = 10
# Centers that move less are settled; averages differ in their last digits from run to run.
SETTLED_FEET = 1e-6
HEAVY_HITTER_SHARE = 0.0045


def short_trip_pickups(data: CityData) -> DataFrame:
    """(x, y): projected pickups of the trips kept by the busiest-block job, one per trip."""
    pts = trip_points(data.taxi()).where(short_trip_filter())
    kept = located_taxi(data, pts).where(both_ends_located())
    x, y = project_xy(F.col("plon"), F.col("plat"))
    return kept.select(x.alias("x"), y.alias("y"))


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    """Nearest center per point (ties to the lower id); centers are a small literal array."""
    arr = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(cx).alias("cx"), F.lit(cy).alias("cy")) for i, (cx, cy) in enumerate(centers)])
    d = F.transform(arr, lambda c: F.struct(
        (F.pow(F.col("x") - c["cx"], 2) + F.pow(F.col("y") - c["cy"], 2)).alias("d2"), c["id"].alias("id")
    ))
    best = F.array_min(d)
    return points.select("x", "y", best["id"].alias("cluster_id"), best["d2"].alias("d2"))


def kmeans_short_trip_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Ten service-area clusters of short-trip pickup points (projected feet).

    Spark ML's k-means|| gives the start; Lloyd rounds then run until the
    assignment no longer changes, so every point is at its nearest center and
    every center is the mean of its points.
    """
    data = CityData(spark, root)
    pts = checkpoint_df(short_trip_pickups(data))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=KMEANS_K, seed=7, maxIter=50, tol=1e-9).fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while True:
        found = _assign(pts, centers).groupBy("cluster_id").agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.max(F.struct("d2", "x", "y")).alias("far")).collect()
        means = {r.cluster_id: (r.x, r.y) for r in found}
        new = [means.get(i, c) for i, c in enumerate(centers)]
        empty = [i for i in range(len(centers)) if i not in means]
        far = max((r.far for r in found), default=None)
        if empty and far and far.d2 > 0:  # the point farthest from its center starts the cluster anew
            new[empty[0]] = (far.x, far.y)
        moved = max(abs(p - q) for c, d in zip(centers, new) for p, q in zip(c, d))
        centers = new
        if moved < SETTLED_FEET:
            break
    final = _assign(pts, centers)
    agg = final.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"), F.sum("d2").alias("sse"))
    cdf = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centers)], "cluster_id int, x double, y double")
    return cdf.join(agg, "cluster_id", "left").select(
        "cluster_id", "x", "y", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
    )


def forecast_monthly_block_demand(spark: SparkSession, root: str) -> DataFrame:
    """Next month's short-trip activity per block from a linear trend over all monthly files.

    A trip counts in the month of its file, so a mistyped pickup date moves nothing. A block
    without activity in a file's month counts zero there; months without a file say nothing.
    The forecast month follows the last file; forecasts below zero are clipped.
    """
    data = CityData(spark, root)
    day = F.to_date(F.concat(file_period("source_file"), F.lit("-01")))
    month = F.when(file_period("source_file") != "", F.year(day) * 12 + F.month(day) - 1)
    text = data.taxi().withColumn("m", month).where(F.col("m").isNotNull())
    t = F.col("m").cast("double")
    files = text.select("m").distinct().agg(F.count("*").alias("months"), F.avg(t).alias("mid"), F.var_pop(t).alias("spread"), F.max("m").alias("last"))
    blocks = activity_counts(short_trip_endpoints(data, text, keep=("m",)), ("m",)).groupBy("block_id").agg(F.sum("n").alias("total"), F.sum(F.col("n") * t).alias("moment"))
    fit = blocks.join(F.broadcast(files))  # one row
    mean = F.col("total") / F.col("months")
    slope = F.coalesce(F.try_divide(F.col("moment") / F.col("months") - F.col("mid") * mean, F.col("spread")), F.lit(0.0))
    nxt = F.col("last") + 1
    return fit.select(
        "block_id", F.format_string("%04d-%02d", F.floor(nxt / 12), nxt % 12 + 1).alias("month"),
        F.greatest(F.lit(0.0), mean + slope * (nxt - F.col("mid"))).alias("forecast"), F.col("total").alias("history_n"),
    )


def approx_top_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks holding at least about half a percent of all short-trip endpoint activity.

    The (borough, block) key space is bounded by the block layer, so the
    one-pass map-side partial count is already as small as a heavy-hitter
    summary would be, and its counts are exact; the cut lies between the
    must-report share (0.5%) and the may-report share (0.4%).
    """
    counts = count_activity_df(CityData(spark, root))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("borough", "block_id", F.col("n").alias("est_n"), total.alias("total")).where(
        F.col("est_n") >= F.col("total") * HEAVY_HITTER_SHARE
    ).select("borough", "block_id", "est_n")


def touching_pairs(polys: DataFrame) -> DataFrame:
    """(a, b) ids of polygons whose boundaries share a stretch of positive length."""
    pieces, _ = overlay.edge_pieces(checkpoint_df(polys))
    shared = pieces.select("pid", F.explode("ovs").alias("o")).select(F.col("pid").alias("a"), F.col("o.q").alias("b"))
    return shared.where(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each node, by label propagation.

    Each round is one join and one aggregate over the edges; lineage is cut
    every round so long chains stay cheap to plan and to recover.
    """
    labels = nodes.select(F.col("id"), F.col("id").alias("label"))
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = checkpoint_df(both)
    labels = checkpoint_df(labels)
    while True:
        prop = both.join(labels, both.a == labels.id).select(F.col("b").alias("id"), F.col("label"))
        new = labels.unionByName(prop).groupBy("id").agg(F.min("label").alias("label"))
        new = checkpoint_df(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def candidate_block_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Candidate site blocks grouped into clusters of blocks that share boundary stretches."""
    from citygrid.plans.siting import candidate_blocks

    data = CityData(spark, root)
    cand = candidate_blocks(data)
    z = data.zones("blocks").where(F.col("geom").isNotNull() & F.col("zone_id").isNotNull())
    feats = z.join(F.broadcast(cand.withColumnRenamed("block_id", "zone_id")), "zone_id")
    polys = feats.select(F.lit("c").alias("group"), F.col("zone_id").cast("bigint").alias("pid"), "geom")
    pairs = touching_pairs(polys)
    comp = connected_components(cand.select(F.col("block_id").alias("id")), pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("block_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
