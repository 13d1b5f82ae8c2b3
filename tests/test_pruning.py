"""Station and flow jobs read only the fields they use from the bike trips, the largest table."""

import re

import pytest

from citygrid.plans import flows, stations
from citygrid.sources.bike import read_bike_csv

IDS = {"start_station_id", "end_station_id"}
POINTS = {f"{end}_station_{axis}" for end in ("start", "end") for axis in ("latitude", "longitude")}


@pytest.mark.parametrize(
    "job,fields",
    [
        (stations.station_activity, IDS),
        (stations.table_counts, IDS | {"trip_duration"}),
        (stations.distinct_stations, IDS | {"trip_duration"}),
        (stations.top_station_destinations, IDS),
        (stations.approx_distinct_bikes_per_station, IDS | {"bike_id"}),
        (stations.station_coordinate_drift, IDS | POINTS | {"trip_duration"}),
        (stations.bike_activity_by_block, POINTS),
        (flows.bike_flows, POINTS),
    ],
)
def test_bike_scans_are_pruned_and_single(spark, small_dir, job, fields):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [set(re.findall(r"(\w+):", x)) for x in re.findall(r"ReadSchema: struct<(.*?)>", plan)]
    assert [x for x in scans if x & (IDS | POINTS)] == [fields]


def test_commas_inside_quotes_stay(spark, tmp_path):
    path = tmp_path / "2014-09.csv"
    path.write_text('"300","t","t","1","Broadway, W 24 St","40.7","-73.9"\n300,t,t,1,Plain St,40.7,-73.9\n')
    assert [(r.start_station_name, r.start_station_latitude) for r in read_bike_csv(spark, [str(path)]).collect()] == [("Broadway, W 24 St", "40.7"), ("Plain St", "40.7")]
