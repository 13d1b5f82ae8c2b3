"""Bikes in use and the station register against the same rules in plain Python."""

import os
import re
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pyarrow.parquet as pq
import pytest

from citygrid.plans import fleet
from test_network import bare, bike_time, number


@pytest.fixture(params=["sf0.001", "odd"])
def rows(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, [{k: bare(v) for k, v in r.items()} for r in pq.read_table(os.path.join(folder, "bike_trips.parquet")).to_pylist()]


def test_bikes_in_use(spark, rows):
    folder, trips = rows
    days = defaultdict(set)
    for r in trips:
        start, stop = bike_time(r["start_time"]), bike_time(r["stop_time"])
        if start and stop and stop > start and re.fullmatch("[0-9]+", r["bike_id"] or ""):
            day = datetime.combine(start.date(), time())
            while day < stop:
                days[day].add((r["bike_id"], max(start, day), min(stop, day + timedelta(1))))
                day += timedelta(1)
    want = {}
    for day, own in days.items():
        out = lambda t: len({bike for bike, a, b in own if a <= t < b})
        peak = max((out(t), -t.timestamp(), t) for t in {a for _, a, _ in own})
        want[day.date()] = (len({bike for bike, _, _ in own}), peak[0], peak[2])
    assert want
    assert {r.day: tuple(r)[1:] for r in fleet.bikes_in_use(spark, folder).collect()} == want


def test_station_history(spark, rows):
    folder, trips = rows
    places, names = defaultdict(Counter), defaultdict(Counter)
    for r in trips:
        at = bike_time(r["start_time"])
        for side in ("start", "end"):
            station, name, lat, lon = (r[f"{side}_station_{k}"] for k in ("id", "name", "latitude", "longitude"))
            if at and re.fullmatch("[0-9]+", station or "") and number(lat) is not None and number(lon) is not None:
                places[station, at.date()][number(lat), number(lon)] += 1
                names[station, at.date()][name or ""] += 1
    versions = []
    for station, day in sorted(places):
        place = min(places[station, day].items(), key=lambda p: (-p[1], p[0]))[0]
        if not versions or versions[-1]["id"] != station or versions[-1]["place"] != place:
            if versions and versions[-1]["id"] == station:
                versions[-1]["to"] = day - timedelta(1)
                number_ = versions[-1]["version"] + 1
            else:
                number_ = 1
            versions.append({"id": station, "version": number_, "place": place, "from": day, "to": None, "names": Counter()})
        versions[-1]["last"] = day
        versions[-1]["names"].update(names[station, day])
    best = lambda found: min(((-n, name.encode(), name) for name, n in found.items() if name), default=(0, b"", None))[2]
    want = {(v["id"], v["version"], best(v["names"]), *v["place"], v["from"], v["last"], v["to"]) for v in versions}
    got = fleet.station_history(spark, folder).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
