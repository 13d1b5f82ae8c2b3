"""Reports about new stations against plain Python over the located trips, and against the jobs they combine."""

import os
import re
from collections import Counter, defaultdict

import pytest

from citygrid.plans import decisions, siting
from citygrid.plans.catalog import CityData
from citygrid.plans.hotspots import both_ends_located, count_activity, located_taxi, short_trip_filter
from citygrid.sources.taxi import trip_points


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def city(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    data = CityData(spark, folder)
    trips = located_taxi(data, trip_points(data.taxi(), ("source_file",)).where(short_trip_filter())).where(both_ends_located())
    return {
        "folder": folder,
        "trips": trips.select("source_file", "pickup_borough", "pickup_block", "dropoff_borough", "dropoff_block").collect(),
        "files": [r.source_file for r in data.taxi().select("source_file").distinct().collect()],
        "served": {r.block_id for r in siting.station_blocks(spark, folder).collect()} - {None},
        "candidates": {r.block_id for r in siting.candidate_sites(spark, folder).collect()},
    }


def test_links_of_candidates(spark, city):
    want = {block: [0, 0, 0] for block in city["candidates"]}
    for t in city["trips"]:
        for block in {t.pickup_block, t.dropoff_block} & set(want):
            other = t.dropoff_block if block == t.pickup_block else t.pickup_block
            want[block][0] += 1
            want[block][1] += other != block and other in city["served"]
            want[block][2] += other != block and other in want
    got = decisions.candidate_station_links(spark, city["folder"]).collect()
    assert want and {r.block_id: [r.trips, r.to_station, r.to_candidate] for r in got} == want and len(got) == len(want)
    assert all(r.share == r.to_station / r.trips for r in got)


def test_effect_of_the_launch(spark, city):
    month = lambda file: re.search("[0-9]{4}-[0-9]{2}", file)[0]
    months = Counter(m >= "2013-07" for m in {month(f) for f in city["files"]})
    ends = defaultdict(Counter)
    for t in city["trips"]:
        for borough, block in ((t.pickup_borough, t.pickup_block), (t.dropoff_borough, t.dropoff_block)):
            ends[borough, block in city["served"]][month(t.source_file) >= "2013-07"] += 1
    want = {}
    for group, n in ends.items():
        before, after = (n[late] / months[late] if months[late] else None for late in (False, True))
        want[group] = (before, after, after / before - 1 if before and after is not None else None)
    got = {(r.borough, r.served): tuple(r)[2:] for r in decisions.bike_launch_effect(spark, city["folder"]).collect()}
    assert want and got == {k: pytest.approx(v) for k, v in want.items()}


def test_report_agrees_with_the_jobs_it_combines(spark, city):
    folder = city["folder"]
    activity = Counter()
    for r in count_activity(spark, folder).collect():
        activity[r.block_id] += r.n
    years = {r.block_id: r.n_years for r in siting.candidate_sites_by_year(spark, folder).collect()}
    nearest = {r.block_id: (r.station_id, r.miles) for r in siting.nearest_station_to_candidates(spark, folder).collect()}
    share = {r.block_id: r.share for r in decisions.candidate_station_links(spark, folder).collect()}
    predicted = {r.block_id: r.predicted for r in siting.predict_candidate_demand(spark, folder).collect()}
    got = decisions.candidate_site_report(spark, folder).collect()
    assert sorted(r.block_id for r in got) == sorted(city["candidates"])
    for r in got:
        b = r.block_id
        assert (r.activity, r.n_years, r.nearest_station_id, r.miles, r.to_station_share) == (activity[b], years.get(b, 0), *nearest.get(b, (None, None)), share[b])
        assert r.predicted == pytest.approx(predicted[b])
