import pytest

from citygrid.sources.zones import read_geojson_file, zone_table

# made-up features: one name holds a comma before a bracket
A = '{"type":"Feature","properties":{"boroname":"a ,]} b"},"geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}}'
B = '{"type":"Feature","properties":{"boroname":"c"},"geometry":null}'


@pytest.mark.parametrize("end", ["]}", ",]}", " ,\n ] \n}\n"])
def test_a_comma_after_the_last_feature_is_accepted(spark, tmp_path, end):
    path = tmp_path / "layer.geojson"
    path.write_text('{"type":"FeatureCollection","features":[\n' + A + ",\n" + B + end)
    rows = zone_table(read_geojson_file(spark, str(path)), "boroughs").orderBy("feature_idx").collect()
    assert [(r.feature_idx, r.name, r.n_vertices) for r in rows] == [(0, "a ,]} b", 4), (1, "c", 0)]


@pytest.mark.parametrize("text", ["{}", '{"features": 3}', "not json", '{"features":[{"a":1},'])
def test_a_file_without_features_stops_the_job(spark, tmp_path, text):
    path = tmp_path / "layer.geojson"
    path.write_text(text)
    with pytest.raises(Exception, match="no list of features"):
        read_geojson_file(spark, str(path)).collect()


def test_months_are_replaced_and_quoted_line_breaks_kept(spark, tmp_path):
    from citygrid.plans.trips import ingest_bike_exports

    # made-up trips: a station name with a comma, a quote and a line break
    line = '"{}","2014-08-01 00:00:01","2014-08-01 00:10:01","72","A, ""B""\nC","40.7","-73.9","79","","40.7","-73.9","1","Subscriber","1980","1"\n'
    august, september = tmp_path / "2014-08 - trip data.csv", tmp_path / "201409-tripdata.csv"
    august.write_text(line.format(600) * 2)
    september.write_text("700,9/1/2014 00:00:01,9/1/2014 00:10:01,72,D,40.7,-73.9,79,E,40.7,-73.9,1,Customer,,0\n")
    out = str(tmp_path / "typed")
    ingest_bike_exports(spark, [str(august), str(september)], out)
    august.write_text(line.format(601))
    rows = ingest_bike_exports(spark, [str(august)], out).orderBy("period").collect()
    assert [(r.period, r.trip_duration, r.start_station_name, r.end_station_name, r.end_station_id) for r in rows] == [
        ("2014-08", 601, 'A, "B"\nC', None, 79), ("2014-09", 700, "D", "E", 79)
    ]
