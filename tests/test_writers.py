import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from citygrid.plans.hotspots import save_table
from citygrid.sources.bike import merge_monthly_files, read_bike_table
from citygrid.sources.taxi import TAXI_FIELDS, read_taxi_table, write_ingested


def test_ingest_writes_periods_and_quarantines_bad_rows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    text = read_taxi_table(spark, os.path.join(small_dir, "taxi_trips.parquet"))
    write_ingested(text, os.path.join(out, "typed"), os.path.join(out, "quarantine"))
    typed = spark.read.parquet(os.path.join(out, "typed"))
    periods = {r.period for r in typed.select("period").distinct().collect()}
    assert periods and all(len(p) == 7 and p[4] == "-" for p in periods)
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.columns == TAXI_FIELDS + ["source_file"]
    raw = {tuple(r) for r in text.collect()}
    assert all(tuple(r) in raw for r in q.collect())


def test_monthly_merge_does_not_double_on_rerun(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="merge-"), "merged")
    text = read_bike_table(spark, os.path.join(small_dir, "bike_trips.parquet"))
    merge_monthly_files(text, out)
    once = spark.read.parquet(out).count()
    merge_monthly_files(text, out)
    twice = spark.read.parquet(out)
    assert twice.count() == once
    assert twice.where(F.col("trip_duration").contains("tripduration")).count() == 0


def test_partition_replace_keeps_other_periods(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="periods-"), "t")
    a = spark.createDataFrame([("2009-01", 1), ("2009-02", 2)], "period string, n int")
    save_table(a, out, ["period"], replace_partitions=True)
    b = spark.createDataFrame([("2009-02", 5)], "period string, n int")
    save_table(b, out, ["period"], replace_partitions=True)
    got = sorted((r.period, r.n) for r in spark.read.parquet(out).collect())
    assert got == [("2009-01", 1), ("2009-02", 5)]
    assert pq.ParquetDataset(out).files
