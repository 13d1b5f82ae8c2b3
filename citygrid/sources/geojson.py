"""GeoJSON output: feature text and a FeatureCollection written as one valid file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def feature_text(feature_id, properties_json, geometry_json) -> Column:
    """A GeoJSON Feature with the given id; properties and geometry pass through as text."""
    def c(v):
        return F.col(v) if isinstance(v, str) else v

    return F.concat(
        F.lit('{"type":"Feature","id":'),
        c(feature_id).cast("string"),
        F.lit(',"properties":'),
        F.coalesce(c(properties_json), F.lit("{}")),
        F.lit(',"geometry":'),
        F.coalesce(c(geometry_json), F.lit("null")),
        F.lit("}"),
    )


def write_feature_collection(features: DataFrame, path: str, id_col: str = "feature_id", feature_col: str = "feature") -> None:
    """Write one FeatureCollection text file that parses as strict JSON.

    Features are written in id order, separated by commas with none after the
    last. The output is one file, so this is meant for maps of bounded size
    such as rankings and zone layers.
    """
    f = features.select(F.col(id_col).alias("k"), F.col(feature_col).alias("t"))
    body = f.withColumn("last", F.max("k").over(Window.partitionBy())).select(
        F.lit(1).alias("sec"), "k",
        F.when(F.col("k") == F.col("last"), F.col("t")).otherwise(F.concat(F.col("t"), F.lit(","))).alias("line"),
    )
    spark = features.sparkSession
    ends = spark.createDataFrame(
        [(0, 0, '{"type":"FeatureCollection","features":['), (2, 0, "]}")], "sec int, k long, line string"
    )
    lines = body.unionByName(ends)
    lines.repartition(1).sortWithinPartitions("sec", "k").select("line").write.mode("overwrite").text(path)
