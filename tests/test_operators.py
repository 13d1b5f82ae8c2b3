import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from citygrid.operators import overlay
from citygrid.operators.setops import remove_bag, remove_set
from citygrid.sources.geojson import feature_text, write_feature_collection
from citygrid.sources.rankings import parse_ranking_lines, ranking_lines

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def test_bag_and_set_difference_keep_order(spark):
    rows = spark.createDataFrame([(0, 1), (1, 1), (2, 2), (3, 3)], "pos int, block_id bigint")
    served = spark.createDataFrame([(1,), (3,), (3,), (9,)], "block_id bigint")
    bag = [r.block_id for r in remove_bag(rows, served, "block_id", [F.col("pos")]).orderBy("pos").collect()]
    st = [r.block_id for r in remove_set(rows, served, "block_id").orderBy("pos").collect()]
    assert bag == [1, 2]
    assert st == [2]


def test_bag_difference_removes_earliest_occurrence(spark):
    rows = spark.createDataFrame([(0, 7), (1, 8), (2, 7)], "pos int, block_id bigint")
    served = spark.createDataFrame([(7,)], "block_id bigint")
    kept = remove_bag(rows, served, "block_id", [F.col("pos")]).orderBy("pos").collect()
    assert [(r.pos, r.block_id) for r in kept] == [(1, 8), (2, 7)]


def test_feature_collection_is_strict_json(spark):
    # Made-up block properties and geometry for the test.
    props = ['{"OBJECTID":7,"TRACTCE":"000300","ALAND":12.5}', '{"OBJECTID":7,"TRACTCE":"000300","ALAND":12.5}']
    geom = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'
    df = spark.createDataFrame([(i, p, geom) for i, p in enumerate(props)], "feature_id long, p string, g string")
    df = df.select("feature_id", feature_text(F.col("feature_id"), F.col("p"), F.col("g")).alias("feature"))
    out = os.path.join(tempfile.mkdtemp(prefix="fc-"), "map")
    write_feature_collection(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    doc = json.loads(text)
    assert doc["type"] == "FeatureCollection"
    assert [f["id"] for f in doc["features"]] == [0, 1]
    assert doc["features"][0]["properties"]["TRACTCE"] == "000300"
    assert doc["features"][1]["geometry"]["coordinates"][0][1] == [1, 0]


def test_ranking_text_round_trip_in_both_forms(spark):
    # Made-up rankings and saved lines for the test.
    ranked = spark.createDataFrame(
        [("Staten Island", 1, 7, 30), ("Staten Island", 2, 9, 12), ("Bronx", 1, 3, 5)],
        "borough string, rank int, block_id bigint, n bigint",
    )
    lines = {r.borough: r.line for r in ranking_lines(ranked).collect()}
    assert lines["Staten Island"] == "u'StatenIsland',[7,30,9,12]"
    raw = spark.createDataFrame(
        [("(u'Staten Island', [(7, 30), (9, 12)])",), ("(u'Bronx', [(3, 5), (4)])",), ("",)], "value string"
    )
    down = spark.createDataFrame([(v,) for v in lines.values()], "value string")
    for text in (raw, down):
        got = sorted(tuple(r) for r in parse_ranking_lines(text).collect())
        assert got == [("Bronx", 1, 3, 5), ("StatenIsland", 1, 7, 30), ("StatenIsland", 2, 9, 12)]


def _polys(spark, rows):
    return spark.createDataFrame(rows, f"group string, pid bigint, geom {GEOM}")


def test_union_and_intersection_of_overlapping_squares(spark):
    a = [[ring((0, 0), (2, 0), (2, 2), (0, 2), (0, 0))]]
    b = [[ring((1, 1), (3, 1), (3, 3), (1, 3), (1, 1))]]
    polys = _polys(spark, [("g", 1, a), ("g", 2, b)])
    m = overlay.piece_measures(overlay.union_pieces(polys, cell_size=0.5)).first()
    assert m.area == pytest.approx(7.0)
    assert m.perimeter == pytest.approx(12.0)
    inter = overlay.intersection_areas(polys, cell_size=0.5).collect()
    assert [(r.pid_a, r.pid_b) for r in inter] == [(1, 2)]
    assert inter[0].area == pytest.approx(1.0)


def test_union_merges_shared_edges_and_keeps_holes(spark):
    left = [[ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]]
    right = [[ring((1, 0), (2, 0), (2, 1), (1, 1), (1, 0))]]
    frame = [[ring((10, 0), (14, 0), (14, 4), (10, 4), (10, 0)), ring((11, 1), (13, 1), (13, 3), (11, 3), (11, 1))]]
    polys = _polys(spark, [("a", 1, left), ("a", 2, right), ("b", 3, frame)])
    got = {r.group: (r.area, r.perimeter) for r in overlay.piece_measures(overlay.union_pieces(polys, cell_size=0.5)).collect()}
    assert got["a"][0] == pytest.approx(2.0) and got["a"][1] == pytest.approx(6.0)
    assert got["b"][0] == pytest.approx(12.0) and got["b"][1] == pytest.approx(24.0)
    inter = overlay.intersection_areas(polys, cell_size=0.5).where("area > 0").collect()
    assert inter == []
