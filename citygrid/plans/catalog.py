"""Access to the input tables of one data folder, with zone indexes built once per session.

The zone layers do not grow with the trip data, so their parsed form and their
grid indexes are computed once per Spark application and reused by every job
that locates points in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.operators import grid
from citygrid.sources.bike import read_bike_csv, read_bike_table
from citygrid.sources.stations import read_station_csv, read_station_table
from citygrid.sources.taxi import read_taxi_csv, read_taxi_table
from citygrid.sources.zones import read_feature_rows, read_geojson_file, zone_table

LAYER_TABLES = {
    "blocks": "block_features",
    "boroughs": "borough_features",
    "neighborhoods": "neighborhood_features",
}

_cache: dict = {}


class CityData:
    """The trip, station and zone tables stored as Parquet files in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, f"{table}.parquet")

    def _key(self, *parts):
        return (self.spark.sparkContext.applicationId, os.path.abspath(self.root), *parts)

    def layer_features(self, layer: str) -> DataFrame:
        """Rows (feature_idx, feature) of one zone layer."""
        return read_feature_rows(self.spark, self.path(LAYER_TABLES[layer]))

    def taxi(self) -> DataFrame:
        return read_taxi_table(self.spark, self.path("taxi_trips"))

    def bike(self) -> DataFrame:
        return read_bike_table(self.spark, self.path("bike_trips"))

    def stations(self) -> DataFrame:
        return read_station_table(self.spark, self.path("bike_stations"))

    def zones(self, layer: str) -> DataFrame:
        """The zone table of one layer (see ``zone_table``), kept in memory."""
        key = self._key("zones", layer)
        if key not in _cache:
            # Spread the features before parsing: a layer file is often one split.
            rows = self.layer_features(layer).repartition(16, "feature_idx")
            z = zone_table(rows, layer).persist()
            _cache[key] = z
        return _cache[key]

    def all_zones(self) -> DataFrame:
        out = None
        for layer in LAYER_TABLES:
            z = self.zones(layer)
            out = z if out is None else out.unionByName(z)
        return out

    def _index(self, name: str, build) -> grid.ZoneIndex:
        key = self._key("index", name)
        if key not in _cache:
            _cache[key] = build()
        return _cache[key]

    def block_index(self) -> grid.ZoneIndex:
        """Blocks by OBJECTID: exterior rings only, lowest OBJECTID first. Features that share one stay apart."""

        def build():
            z = self.zones("blocks").where(F.col("zone_id").isNotNull())
            return grid.build_zone_index(
                z.select(F.struct("zone_id", "feature_idx").alias("ord"), F.col("zone_id").alias("value"), "geom"), grid.EXTERIOR
            )

        return self._index("blocks", build)

    def block_feature_index(self) -> grid.ZoneIndex:
        """Every block feature by feature_idx, strict containment (holes and boundary outside)."""

        def build():
            z = self.zones("blocks")
            return grid.build_zone_index(
                z.select(F.col("feature_idx").alias("ord"), F.col("feature_idx").alias("value"), "geom"), grid.STRICT
            )

        return self._index("block_features", build)

    def region_index(self, layer: str) -> grid.ZoneIndex:
        """Boroughs or neighborhoods by name, strict containment."""

        def build():
            z = self.zones(layer)
            return grid.build_zone_index(
                z.select(F.col("feature_idx").alias("ord"), F.col("name").alias("value"), "geom"), grid.STRICT
            )

        return self._index(layer, build)

    def borough_index(self) -> grid.ZoneIndex:
        return self.region_index("boroughs")

    def neighborhood_index(self) -> grid.ZoneIndex:
        return self.region_index("neighborhoods")


class ExportFiles(CityData):
    """The same data as published: monthly CSV files, a station CSV file and one GeoJSON file for each zone layer.

    Name only the files that a job needs. ``layers`` maps blocks, boroughs and neighborhoods to files.
    """

    def __init__(self, spark: SparkSession, taxi: list[str] = (), bike: list[str] = (), stations: str = "", layers: dict[str, str] | None = None):
        super().__init__(spark, "")
        self.taxi_files, self.bike_files, self.station_file, self.layer_files = list(taxi), list(bike), stations, dict(layers or {})

    def _key(self, *parts):
        return (self.spark.sparkContext.applicationId, tuple(sorted(self.layer_files.items())), *parts)

    def taxi(self) -> DataFrame:
        return read_taxi_csv(self.spark, self.taxi_files)

    def bike(self) -> DataFrame:
        return read_bike_csv(self.spark, self.bike_files)

    def stations(self) -> DataFrame:
        return read_station_csv(self.spark, self.station_file)

    def layer_features(self, layer: str) -> DataFrame:
        return read_geojson_file(self.spark, self.layer_files[layer])
