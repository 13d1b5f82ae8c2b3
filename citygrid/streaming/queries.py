"""Run each streaming job over a table's files until caught up, then read its output.

The table file itself serves as the landing folder: every Parquet file that
matches it is new input to the stream. State and output live in a fresh folder
under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citygrid.plans.catalog import CityData
from citygrid.session import scratch_path
from citygrid.streaming import jobs


def _source(spark: SparkSession, data: CityData, table: str) -> DataFrame:
    path = data.path(table)
    return jobs.stream_table(spark, path, path + "*")


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def streaming_block_activity(spark: SparkSession, root: str) -> DataFrame:
    """Short-trip endpoint counts per borough and block, maintained by a stream."""
    data = CityData(spark, root)
    out, ckpt = _work(spark, "stream-block-activity")
    jobs.block_activity(data, _source(spark, data, "taxi_trips"), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def streaming_hotspot_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The top ten short-trip blocks per borough, republished after each batch."""
    data = CityData(spark, root)
    out, ckpt = _work(spark, "stream-hotspots")
    jobs.hotspot_blocks(data, _source(spark, data, "taxi_trips"), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def streaming_station_departures_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly departures per station by event time, late rows included."""
    data = CityData(spark, root)
    out, ckpt = _work(spark, "stream-departures")
    jobs.station_departures_hourly(_source(spark, data, "bike_trips"), out, ckpt).awaitTermination()
    return jobs.read_latest(spark, out)


def streaming_bike_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed bike trips ingested once per distinct raw row."""
    data = CityData(spark, root)
    out, ckpt = _work(spark, "stream-bike-ingest")
    jobs.bike_ingest(_source(spark, data, "bike_trips"), out, ckpt).awaitTermination()
    from citygrid.sources.bike import TYPED_COLUMNS

    return spark.read.parquet(out).select(*TYPED_COLUMNS)


def streaming_neighborhood_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bike neighborhood flows merged batch by batch into a running table."""
    data = CityData(spark, root)
    out, ckpt = _work(spark, "stream-flows")
    jobs.neighborhood_flows(data, _source(spark, data, "bike_trips"), out, ckpt).awaitTermination()
    return jobs.read_latest(spark, out)
