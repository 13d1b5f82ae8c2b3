"""Each query with a plain SQL statement of its result is compared with DuckDB over the same tables."""

import datetime
import glob
import math
import os

import duckdb
import pytest

from citygrid.plans import layers, stations, trips

CASES = {
    "station_activity": (stations.station_activity, stations.STATION_ACTIVITY_SQL),
    "table_counts": (stations.table_counts, stations.TABLE_COUNTS_SQL),
    "distinct_stations": (stations.distinct_stations, stations.DISTINCT_STATIONS_SQL),
    "top_station_destinations": (stations.top_station_destinations, stations.TOP_STATION_DESTINATIONS_SQL),
    "ingest_stations": (stations.ingest_stations, stations.INGEST_STATIONS_SQL),
    "make_points": (stations.make_points, stations.MAKE_POINTS_SQL),
    "station_coordinate_drift": (stations.station_coordinate_drift, stations.STATION_COORDINATE_DRIFT_SQL),
    "ingest_bike_trips": (trips.ingest_bike_trips, trips.INGEST_BIKE_TRIPS_SQL),
    "merge_monthly_bike_files": (trips.merge_monthly_bike_files, trips.MERGE_MONTHLY_BIKE_FILES_SQL),
    "ingest_taxi_trips": (trips.ingest_taxi_trips, trips.INGEST_TAXI_TRIPS_SQL),
    "taxi_quality_report": (trips.taxi_quality_report, trips.TAXI_QUALITY_REPORT_SQL),
    "with_great_circle": (layers.with_great_circle, layers.WITH_GREAT_CIRCLE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duck(folder):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    df = fn(spark, path)
    got = _rows(df.collect())
    cur = duck(path).execute(sql)
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want
