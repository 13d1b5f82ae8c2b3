"""After the whole table has streamed in, each streaming job equals its batch version."""

from pyspark.sql import functions as F

from citygrid.functions.fields import is_digits, parse_any_time
from citygrid.plans import flows, hotspots
from citygrid.plans.catalog import CityData
from citygrid.sources.bike import BIKE_FIELDS, stripped, typed_bike_trips
from citygrid.streaming import queries


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_departures_equal_batch_counts(spark, small_dir):
    got = queries.streaming_station_departures_hourly(spark, small_dir)
    s = stripped(CityData(spark, small_dir).bike()).select(
        "start_station_id", parse_any_time(F.col("start_time")).alias("ts")
    ).where(is_digits("start_station_id") & F.col("ts").isNotNull())
    want = s.groupBy("start_station_id", F.date_trunc("hour", "ts").alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
    assert _rows(got.select("start_station_id", "window_start", "n")) == _rows(want)


def test_streamed_flows_equal_batch_flows(spark, small_dir):
    got = queries.streaming_neighborhood_flows(spark, small_dir)
    want = flows.bike_flows(spark, small_dir)
    assert _rows(got.select("dest", "origin", "n")) == _rows(want.select("dest", "origin", "n"))


def test_streamed_ingest_keeps_each_distinct_row_once(spark, small_dir):
    got = queries.streaming_bike_ingest(spark, small_dir)
    raw = CityData(spark, small_dir).bike().dropDuplicates(BIKE_FIELDS + ["source_file"])
    want = typed_bike_trips(raw)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_streamed_hotspots_equal_batch_hotspots(spark, small_dir):
    got = queries.streaming_hotspot_blocks(spark, small_dir)
    assert _rows(got) == _rows(hotspots.hotspot_blocks(spark, small_dir))
