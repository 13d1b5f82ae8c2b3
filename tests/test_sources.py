import json
import os
import tempfile

from pyspark.sql import functions as F

from citygrid.plans import layers
from citygrid.sources.bike import read_bike_csv, typed_bike_trips
from citygrid.sources.taxi import ingest_taxi_trips, read_taxi_csv
from citygrid.sources.zones import read_geojson_file, zone_table


def test_zone_layer_geojson_round_trip(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="layer-"), "blocks")
    written = layers.write_zone_geojson(spark, small_dir, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    doc = json.loads(text)
    assert len(doc["features"]) == written.count()
    back = zone_table(read_geojson_file(spark, os.path.join(out, "part-*")), "blocks")
    orig = layers.CityData(spark, small_dir).zones("blocks").where(F.col("geom").isNotNull())
    ids = written.select("feature_id", "block_id")
    o = {r.feature_idx: (json.loads(r.properties_json), r.geom) for r in orig.collect()}
    order = sorted(o)
    b = {r.feature_idx: (json.loads(r.properties_json), r.geom) for r in back.collect()}
    assert sorted(b) == list(range(len(order)))
    for fid, idx in enumerate(order):
        assert b[fid] == o[idx]
    assert ids.where(F.col("block_id").isNull()).count() == sum(1 for i in order if "OBJECTID" not in o[i][0])


def test_csv_readers_take_fields_by_position(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up export lines: a header, a good row, an empty line and a row with a broken number.
    taxi = [
        "vendor_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,"
        "rate_code,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,surcharge,mta_tax,"
        "tip_amount,tolls_amount,total_amount",
        "VTS,2009-01-01 06:41:39,2009-01-01 06:59:21,3,3.32,-73.91,40.71,1,,-73.91,40.74,Cash,10.9,0.5,0,0,0,11.4",
        "",
        "CMT,2009-01-02 10:00:00,2009-01-02 10:10:00,1,1..2,-73.9,40.7,1,N,-73.9,40.7,CASH,5,0,0,0,0,5",
    ]
    tpath = os.path.join(folder, "taxi_2009-01.csv")
    open(tpath, "w").write("\n".join(taxi) + "\n")
    typed = ingest_taxi_trips(read_taxi_csv(spark, [tpath])).orderBy("pickup_datetime").collect()
    assert len(typed) == 2
    assert typed[0].trip_distance == 3.32 and typed[0].period == "2009-01" and typed[0].store_and_fwd_flag is None
    assert typed[1].trip_distance is None and typed[1].pickup_longitude == -73.9
    bike = [
        '"tripduration","starttime","stoptime","start station id","start station name","start station latitude",'
        '"start station longitude","end station id","end station name","end station latitude","end station longitude",'
        '"bikeid","usertype","birth year","gender"',
        '634,"2013-07-01 00:00:00","2013-07-01 00:10:34",164,"E 47 St & 2 Ave","40.75323098","-73.97032517",504,'
        '"1 Ave & E 15 St","40.73221853","-73.98165557",16950,"Customer",\\N,0',
    ]
    bpath = os.path.join(folder, "bike_2013-07.csv")
    open(bpath, "w").write("\n".join(bike) + "\n")
    rows = typed_bike_trips(read_bike_csv(spark, [bpath])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.trip_duration, r.start_station_id, r.start_lat, r.birth_year, r.period) == (634, 164, 40.75323098, None, "2013-07")
    assert r.start_station_name == "E 47 St & 2 Ave"
