"""Jobs by hour, weekday and year, forecasts and clusters, against plain Python over the raw tables."""

import json
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from citygrid.functions.fields import any_clock
from citygrid.operators import grid
from citygrid.plans import analytics, hotspots, siting, stations
from citygrid.sources.zones import zone_table


def strip(value):
    value = (value or "").strip(" ")
    return value[1:-1].strip(" ") if len(value) > 1 and value[0] == value[-1] == '"' else value


def hour(value):
    for layout in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return datetime.strptime(value, layout).hour
        except ValueError:
            pass


def test_rebalancing_need(spark, small_dir):
    departures, arrivals = Counter(), Counter()
    for r in pq.read_table(f"{small_dir}/bike_trips.parquet").to_pylist():
        a, b = strip(r["start_station_id"]), strip(r["end_station_id"])
        if re.fullmatch("[0-9]+", a) and re.fullmatch("[0-9]+", b):
            departures[a, hour(strip(r["start_time"]))] += 1
            arrivals[b, hour(strip(r["stop_time"]))] += 1
    want = {(s, h, departures[s, h], arrivals[s, h], departures[s, h] - arrivals[s, h]) for s, h in departures | arrivals if h is not None}
    got = stations.station_rebalancing_need(spark, small_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hours_are_those_written(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2009-03-08 02:30:00", "3/8/2009 2:30", "3/8/2009 2:30:59", "2009-02-30 02:30:00", "2009-3-8 2:30", "", None]
        rows = spark.createDataFrame([(t,) for t in times], "t string")
        assert [r[0] for r in rows.select(F.hour(any_clock("t"))).collect()] == [2, 2, 2, None, None, None, None]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_time_profile_adds_up_to_monthly_activity(spark, small_dir):
    profile = hotspots.block_trip_time_profile(spark, small_dir)
    months = hotspots.monthly_block_activity(spark, small_dir).groupBy("block_id").agg(F.sum("n"))
    assert {tuple(r) for r in profile.groupBy("block_id").agg(F.sum("n")).collect()} == {tuple(r) for r in months.collect()}
    assert profile.where("weekday not between 1 and 7 or hour not between 0 and 23").isEmpty()


def test_yearly_candidates(spark, small_dir):
    served = Counter(r.block_id for r in siting.station_blocks(spark, small_dir).where("block_id is not null").collect())
    monthly = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    want = set()
    for year in sorted({r[0][5:9] for r in monthly.select("source_file").distinct().collect()}):
        data = siting.CityData(spark, small_dir)
        left = Counter(served)
        survivors = []
        for r in hotspots.hotspot_blocks_df(data, data.taxi().where(F.col("source_file").contains(f"_{year}-"))).orderBy("borough", "rank").collect():
            if left[r.block_id] > 0:
                left[r.block_id] -= 1
            else:
                survivors.append(r)
        want |= {(int(year), i, r.borough, r.rank, r.block_id, r.n) for i, r in enumerate(survivors)}
    got = siting.candidate_sites_by_year(spark, small_dir).collect()
    assert {(r.year, r.feature_id, r.borough, r["rank"], r.block_id, r.n) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.n_years == len({w[0] for w in want if w[4] == r.block_id})
        assert json.loads(r.feature)["id"] == r.feature_id


def test_forecast_follows_the_trend_of_all_files(spark, small_dir):
    rows = analytics.forecast_monthly_block_demand(spark, small_dir).collect()
    active = hotspots.count_activity(spark, small_dir).groupBy("block_id").agg(F.sum("n").alias("n"))
    assert {(r.block_id, r.history_n) for r in rows} == {tuple(r) for r in active.collect()}
    assert {r.month for r in rows} == {"2015-01"} and all(r.forecast >= 0 for r in rows)


def test_clusters_are_settled_and_none_is_empty(spark, small_dir):
    rows = analytics.kmeans_short_trip_pickups(spark, small_dir).collect()
    assert [r.cluster_id for r in sorted(rows)] == list(range(10)) and all(r.n_points > 0 for r in rows)
    assert 2 * sum(r.n_points for r in rows) == hotspots.count_activity(spark, small_dir).agg(F.sum("n")).first()[0]


@pytest.mark.parametrize("text", ["", '{"foo":1}', '{"type":"Feature","geometry":{"type":"Point","coordinates":[1,2]}}', '{"type":"Feature","geometry":{"type":"GeometryCollection","geometries":[]}}'])
def test_features_without_a_polygon_stop_the_job(spark, text):
    with pytest.raises(PySparkException):
        zone_table(spark.createDataFrame([(0, text)], "feature_idx long, feature string"), "blocks").collect()


def test_null_geometry_is_kept(spark):
    rows = spark.createDataFrame([(0, '{"type":"Feature","properties":{"OBJECTID":4},"geometry":null},')], "feature_idx long, feature string")
    assert zone_table(rows, "blocks").select("zone_id", "geom", "n_vertices").first() == Row(zone_id=4, geom=None, n_vertices=0)


def test_features_that_share_an_id_do_not_cancel(spark):
    def square(i, x):
        ring = [[x, 0], [x + 0.02, 0], [x + 0.02, 0.02], [x, 0.02], [x, 0]]
        return i, json.dumps({"type": "Feature", "properties": {"OBJECTID": 7}, "geometry": {"type": "Polygon", "coordinates": [ring]}})

    z = zone_table(spark.createDataFrame([square(0, 0.0), square(1, 0.01)], "feature_idx long, feature string"), "blocks")
    index = grid.build_zone_index(z.select(F.struct("zone_id", "feature_idx").alias("ord"), F.col("zone_id").alias("value"), "geom"), grid.EXTERIOR)
    points = spark.createDataFrame([(0.015, 0.013), (0.005, 0.013), (0.05, 0.013)], "x double, y double")
    assert [r.block for r in grid.lookup(points, "x", "y", index, "block").orderBy("x").collect()] == [7, 7, None]
