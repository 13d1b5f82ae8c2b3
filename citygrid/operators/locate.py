"""Locate trip ends and stations in zone layers, and attach zone geometry to ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrid.operators import grid

# Output column suffix per layer.
LAYER_COLUMN = {"blocks": "block", "boroughs": "borough", "neighborhoods": "neighborhood"}


def locate_points(df: DataFrame, x: str, y: str, lookups: list[tuple[grid.ZoneIndex, str]]) -> DataFrame:
    """Add one column per (index, column name): the first zone of that index holding (x, y)."""
    for index, out in lookups:
        df = grid.lookup(df, x, y, index, out)
    return df


def locate_ends(df: DataFrame, ends: dict[str, tuple[str, str]], indexes: dict[str, grid.ZoneIndex]) -> DataFrame:
    """Look up every end in every layer: columns ``{end}_{block|borough|neighborhood}``.

    Each end is located from its own point; the borough of an end comes from the
    point, never from its block, so one block can appear under two boroughs.
    The result is fenced so that later filters do not re-run the polygon tests.
    """
    for end, (x, y) in ends.items():
        df = locate_points(df, x, y, [(idx, f"{end}_{LAYER_COLUMN[layer]}") for layer, idx in indexes.items()])
    return grid.fence(df)


def endpoints(located: DataFrame, roles: dict[str, dict[str, str]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot each row into one row per role, in a single pass over the input.

    ``roles`` maps a role name to {output column: input column}.
    """
    structs = []
    for role, cols in roles.items():
        structs.append(
            F.struct(
                F.lit(role).alias("role"),
                *[F.col(src).alias(dst) for dst, src in cols.items()],
                *[F.col(k) for k in keep],
            )
        )
    return located.select(F.inline(F.array(*structs)))


def attach_by_id(ids: DataFrame, id_col: str, zones: DataFrame, zone_cols: list[str]) -> DataFrame:
    """Inner equi-join of ids with the zone of that id (the lowest feature_idx when an id repeats).

    Input rows and repeats are kept; unknown ids vanish. Outlines are heavy and ids
    mostly few, so no side is forced on every executor: the measured sizes decide.
    """
    z = zones.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        F.min_by(F.struct(*zone_cols), F.col("feature_idx")).alias("z")
    )
    z = z.select(F.col("zone_id").alias(id_col), *[F.col(f"z.{c}").alias(c) for c in zone_cols])
    return ids.join(z, id_col)
