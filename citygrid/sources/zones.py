"""GeoJSON zone layers as a zone table: one row per feature, coordinates as nested arrays.

A layer arrives as rows of (feature_idx, feature) where feature is the text of
one GeoJSON Feature, possibly followed by the comma of a one-feature-per-line
export. A feature that does not parse, or whose geometry is neither null nor a
polygon type, stops the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.polygon import geom_vertex_count

# Properties and geometry are first kept as raw JSON text; coordinates are
# decoded in a second step once the geometry type is known.
FEATURE_SCHEMA = "type STRING, id STRING, properties STRING, geometry STRUCT<type: STRING, coordinates: STRING>"
POLYGON_COORDS = "array<array<array<double>>>"
MULTIPOLYGON_COORDS = "array<array<array<array<double>>>>"

# How each layer names its features: the id property and the name property.
# None as the id property means the feature position is the id.
LAYER_KEYS = {
    "blocks": ("OBJECTID", "GEOID"),
    "boroughs": (None, "boroname"),
    "neighborhoods": (None, "neighborhood"),
}

ZONE_COLUMNS = [
    "layer",
    "feature_idx",
    "zone_id",
    "name",
    "geom_type",
    "geom",
    "n_vertices",
    "properties_json",
]


def read_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of (feature_idx, feature) from a Parquet table of exported features."""
    return spark.read.parquet(path).select(F.col("feature_idx").cast("bigint"), "feature")


def read_geojson_file(spark: SparkSession, path: str) -> DataFrame:
    """A whole FeatureCollection file as rows of (feature_idx, feature), in file order.

    The file is one JSON document, read by one task; the features are spread
    over the cluster right after, since the rest of the work is per feature. A
    comma after the last feature is accepted. A file without a list of features
    stops the job.
    """
    text = F.regexp_replace("value", r",\s*(\]\s*\}\s*)$", "$1")
    features = F.from_json(text, "features ARRAY<STRING>")["features"]
    refused = F.raise_error(F.concat(F.lit("no list of features in "), F.input_file_name()))
    doc = spark.read.text(path, wholetext=True).select(F.coalesce(features, refused.cast("array<string>")).alias("features"))
    return (
        doc.select(F.posexplode("features").alias("feature_idx", "feature"))
        .select(F.col("feature_idx").cast("bigint"), "feature")
        .repartition(F.col("feature_idx"))
    )


def _to_points(arr):
    return F.transform(arr, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))


def parse_features(rows: DataFrame) -> DataFrame:
    """Decode feature text: (feature_idx, geom_type, geom, properties_json, feature_id_text,
    geometry_json), the last being the geometry object as JSON text."""
    raw = F.regexp_replace(F.col("feature"), r",\s*$", "")
    kind, shape = F.get_json_object(raw, "$.geometry.type"), F.get_json_object(raw, "$.geometry.coordinates")
    no_shape = F.array_contains(F.json_object_keys(raw), "geometry") & F.get_json_object(raw, "$.geometry").isNull()
    readable = no_shape | (kind.isin("Polygon", "MultiPolygon") & shape.isNotNull())
    refused = F.raise_error(F.concat(F.lit("not a polygon feature: "), F.coalesce(F.left(raw, F.lit(200)), F.lit("NULL"))))
    text = F.when(F.coalesce(readable, F.lit(False)), raw).otherwise(refused.cast("string"))
    f = F.from_json(text, FEATURE_SCHEMA, {"mode": "FAILFAST"})
    parsed = rows.select("feature_idx", f.alias("f"), F.get_json_object(text, "$.geometry").alias("geometry_json"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    polygon = F.from_json(coords, POLYGON_COORDS, {"mode": "FAILFAST"})
    multi = F.from_json(coords, MULTIPOLYGON_COORDS, {"mode": "FAILFAST"})
    parts = (
        F.when(gtype == "Polygon", F.array(polygon))
        .when(gtype == "MultiPolygon", multi)
    )
    geom = F.transform(parts, lambda part: F.transform(part, _to_points))
    return parsed.select(
        "feature_idx",
        gtype.alias("geom_type"),
        geom.alias("geom"),
        F.col("f.properties").alias("properties_json"),
        F.col("f.id").alias("feature_id_text"),
        "geometry_json",
    )


def zone_table(rows: DataFrame, layer: str) -> DataFrame:
    """The zone table of one layer, columns as in ZONE_COLUMNS."""
    id_prop, name_prop = LAYER_KEYS[layer]
    p = parse_features(rows)
    props = F.col("properties_json")
    if id_prop is None:
        zone_id = F.col("feature_idx").cast("bigint")
    else:
        zone_id = F.get_json_object(props, f"$.{id_prop}").try_cast("bigint")
    return p.select(
        F.lit(layer).alias("layer"),
        "feature_idx",
        zone_id.alias("zone_id"),
        F.get_json_object(props, f"$.{name_prop}").alias("name"),
        "geom_type",
        "geom",
        geom_vertex_count(F.col("geom")).alias("n_vertices"),
        "properties_json",
        "geometry_json",
    )


def read_zones(spark: SparkSession, layers: dict[str, str]) -> DataFrame:
    """All given layers, {layer name: Parquet path}, as one zone table."""
    out = None
    for layer, path in layers.items():
        z = zone_table(read_feature_rows(spark, path), layer).select(*ZONE_COLUMNS)
        out = z if out is None else out.unionByName(z)
    return out


def property_text(name: str):
    """A feature property as text, read from properties_json."""
    return F.get_json_object(F.col("properties_json"), f"$.{name}")
