
import pytest
from pyspark.sql import functions as F

from citygrid.functions.geo import haversine_miles, project_xy
from citygrid.functions.polygon import convex_hull, geom_area, geom_centroid, ring_stats

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def geom_df(spark, geoms):
    return spark.createDataFrame([(i, g) for i, g in enumerate(geoms)], f"id int, geom {GEOM}")


def test_area_subtracts_holes_whatever_the_winding(spark):
    square = ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))
    hole = ring((4, 4), (4, 6), (6, 6), (6, 4), (4, 4))
    cw_square = list(reversed(square))
    df = geom_df(spark, [[[square, hole]], [[cw_square, list(reversed(hole))]]])
    got = [r[0] for r in df.orderBy("id").select(geom_area(F.col("geom"))).collect()]
    assert got == [96.0, 96.0]


def test_l_shape_area_centroid_and_hull(spark):
    l_shape = ring((0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4), (0, 0))
    df = geom_df(spark, [[[l_shape]]])
    r = df.select(
        geom_area(F.col("geom")).alias("a"),
        geom_centroid(F.col("geom")).alias("c"),
        convex_hull(F.flatten(F.flatten("geom"))).alias("h"),
    ).first()
    assert r.a == pytest.approx(12.0)
    assert r.c.x == pytest.approx(5 / 3) and r.c.y == pytest.approx(5 / 3)
    hull = [(p.x, p.y) for p in r.h]
    assert hull == [(0.0, 0.0), (4.0, 0.0), (4.0, 2.0), (2.0, 4.0), (0.0, 4.0)]
    area = spark.createDataFrame([(r.h,)], "h array<struct<x:double,y:double>>").select(ring_stats("h")["a"]).first()[0]
    assert area == pytest.approx(14.0)


def test_hull_drops_collinear_and_duplicate_points(spark):
    pts = ring((0, 0), (1, 0), (2, 0), (2, 2), (0, 2), (0, 0), (1, 1))
    df = spark.createDataFrame([(pts,)], "p array<struct<x:double,y:double>>")
    hull = [(p.x, p.y) for p in df.select(convex_hull("p")).first()[0]]
    assert hull == [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(-74.0, 40.0, -74.0, 41.0)], "a double, b double, c double, d double")
    assert df.select(haversine_miles("a", "b", "c", "d")).first()[0] == pytest.approx(69.045225, abs=1e-6)


def test_projection_origin(spark):
    df = spark.createDataFrame([(-74.0, 40.0 + 10 / 60)], "lon double, lat double")
    x, y = project_xy(F.col("lon"), F.col("lat"))
    r = df.select(x, y).first()
    assert r[0] == pytest.approx(984250.0, abs=1e-6)
    assert r[1] == pytest.approx(0.0, abs=1e-6)
