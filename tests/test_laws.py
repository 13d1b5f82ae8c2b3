"""Laws the site maps and hull measures must obey on real layers."""

import json

from pyspark.sql import functions as F

from citygrid.plans import layers, siting


def test_candidate_maps(spark, small_dir):
    bag = siting.candidate_sites(spark, small_dir).collect()
    st = siting.candidate_sites_set_mode(spark, small_dir).collect()
    for rows in (bag, st):
        assert [r.feature_id for r in sorted(rows, key=lambda r: r.feature_id)] == list(range(len(rows)))
        order = [(["2009", "2011-05"].index(r.period), r.borough, r.rank) for r in sorted(rows, key=lambda r: r.feature_id)]
        assert order == sorted(order)
        for r in rows:
            f = json.loads(r.feature)
            assert f["id"] == r.feature_id and f["properties"]["OBJECTID"] == r.block_id
    def keys(rows):
        return {(r.period, r.borough, r.rank) for r in rows}

    assert keys(st) <= keys(bag)
    served = {r.block_id for r in siting.station_blocks(spark, small_dir).collect() if r.block_id is not None}
    assert not any(r.block_id in served for r in st)


def test_hull_area_is_never_below_the_feature_area(spark, small_dir):
    hulls = layers.zone_hulls(spark, small_dir)
    areas = layers.zone_areas(spark, small_dir).where(F.col("layer") == "blocks")
    j = hulls.join(areas, "feature_idx")
    assert j.where(F.col("hull_area") < F.col("area_deg2") * (1 - 1e-9)).count() == 0
    prof = {r.layer: r for r in layers.layer_profile(spark, small_dir).collect()}
    assert prof["blocks"].hull_area >= max(r.hull_area for r in hulls.collect())
