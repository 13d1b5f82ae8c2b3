"""Structured Streaming versions of the trip jobs.

Trip rows arrive as files in a landing folder (or a glob of files). Every job
keeps its progress and state in a checkpoint folder, so a stopped job restarts
where it left off without losing or recounting rows:

* ``block_activity``: short-trip endpoint counts per (borough, block) as
  streaming aggregation state; every batch replaces the published count table.
* ``hotspot_blocks``: the same state; every batch republishes the top ten
  blocks per borough.
* ``station_departures_hourly``: event-time hourly windows per start station,
  with a 32-day watermark so rows up to a month late still count; each batch's
  updated windows are merged into the window table.
* ``bike_ingest``: typed bike trips, exact repeats dropped across batches by a
  row hash kept in state; the file sink appends each batch exactly once.
* ``neighborhood_flows``: each batch's bike flows are merged into the running
  flow table, adding counts per (dest, origin).

Merged tables are written as one snapshot per batch under ``batch=<id>``; a
replayed batch rewrites its own snapshot from the previous one, so no batch is
applied twice. ``read_latest`` reads the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citygrid.functions.fields import is_digits, parse_any_time
from citygrid.operators.locate import locate_ends
from citygrid.operators.ranking import ranked_counts
from citygrid.plans.catalog import CityData
from citygrid.plans.hotspots import TOP_BLOCKS, activity_counts, short_trip_endpoints
from citygrid.sources.bike import BIKE_FIELDS, bike_text, stripped, trip_coordinates, typed_bike_trips
from citygrid.sources.taxi import taxi_text

LATE_ALLOWANCE = "32 days"
WINDOW = "1 hour"


def stream_table(spark: SparkSession, like_path: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files at ``source`` with the schema of the table at ``like_path``."""
    schema = spark.read.parquet(like_path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def snapshot_path(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id}"


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest snapshot of a merged table."""
    t = spark.read.parquet(table)
    last = t.agg(F.max("batch").alias("batch"))
    return t.join(F.broadcast(last), "batch").drop("batch")


def _previous(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(snapshot_path(table, batch_id - 1))


def block_activity(data: CityData, source: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep short-trip endpoint counts per (borough, block_id) current in ``out``."""
    counts = activity_counts(short_trip_endpoints(data, taxi_text(source)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("borough", "block_id", "n").write.mode("overwrite").parquet(out)

    return _start(counts, checkpoint, "complete", publish, available_now)


def hotspot_blocks(data: CityData, source: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Republish the ten busiest short-trip blocks per borough after every batch."""
    counts = activity_counts(short_trip_endpoints(data, taxi_text(source)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = ranked_counts(batch, ["borough"], "block_id", TOP_BLOCKS)
        ranked.select("borough", "rank", "block_id", "n").write.mode("overwrite").parquet(out)

    return _start(counts, checkpoint, "complete", publish, available_now)


DEPARTURE_SCHEMA = "start_station_id string, window_start timestamp, n bigint"


def station_departures_hourly(source: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hourly departures per start station by event time, late rows up to 32 days included."""
    s = stripped(bike_text(source), "start_station_id", "start_time").select(
        "start_station_id", parse_any_time(F.col("start_time")).alias("ts")
    ).where(is_digits("start_station_id") & F.col("ts").isNotNull())
    counts = s.withWatermark("ts", LATE_ALLOWANCE).groupBy(F.window("ts", WINDOW), "start_station_id").agg(
        F.count(F.lit(1)).alias("n")
    ).select("start_station_id", F.col("window.start").alias("window_start"), "n")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _previous(spark, out, batch_id, DEPARTURE_SCHEMA)
        keys = ["start_station_id", "window_start"]
        kept = prev.join(batch.select(*keys), keys, "left_anti")
        kept.unionByName(batch.select(*keys, "n")).write.mode("overwrite").parquet(snapshot_path(out, batch_id))

    return _start(counts, checkpoint, "update", merge, available_now)


def row_hash(cols: list[str]) -> F.Column:
    """A 256-bit hash of all fields, NULL kept distinct from empty text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def bike_ingest(source: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append typed bike trips partitioned by period, each distinct raw row once."""
    raw = bike_text(source)
    keyed = raw.withColumn("__row", row_hash(BIKE_FIELDS + ["source_file"])).dropDuplicates(["__row"]).drop("__row")
    typed = typed_bike_trips(keyed)
    w = typed.writeStream.format("parquet").outputMode("append").partitionBy("period").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start(out)


FLOW_SCHEMA = "dest string, origin string, n bigint"


def neighborhood_flows(data: CityData, source: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch's bike flows into the running flow table, adding counts."""
    idx = data.neighborhood_index()
    pts = trip_coordinates(bike_text(source)).select("slon", "slat", "elon", "elat")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.where(
            F.col("slon").isNotNull() & F.col("slat").isNotNull() & F.col("elon").isNotNull() & F.col("elat").isNotNull()
        )
        loc = locate_ends(b, {"start": ("slon", "slat"), "end": ("elon", "elat")}, {"neighborhoods": idx})
        loc = loc.where(F.col("start_neighborhood").isNotNull() & F.col("end_neighborhood").isNotNull())
        inc = loc.groupBy(F.col("end_neighborhood").alias("dest"), F.col("start_neighborhood").alias("origin")).agg(
            F.count(F.lit(1)).alias("n")
        )
        prev = _previous(spark, out, batch_id, FLOW_SCHEMA)
        merged = prev.unionByName(inc).groupBy("dest", "origin").agg(F.sum("n").cast("bigint").alias("n"))
        merged.write.mode("overwrite").parquet(snapshot_path(out, batch_id))

    return _start(pts, checkpoint, "append", merge, available_now)
