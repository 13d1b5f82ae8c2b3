from pyspark.sql import functions as F

from citygrid.functions.fields import parse_any_time, parse_double, parse_long, strip_field


def test_parse_double_odd_text(spark):
    # Made-up field values, including the dirt seen in exports.
    rows = [(" 40.7 ",), ("40.7x3",), ("NaN",), ("1..2",), ("",), (None,), ("1e999",), ("-0",), ("1.5d",), ("+3.",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(parse_double("v")).collect()]
    assert got == [40.7, None, None, None, None, None, None, 0.0, None, 3.0]


def test_parse_long_rejects_fractions(spark):
    got = [r[0] for r in spark.createDataFrame([("7",), (" 08 ",), ("1.0",), ("x",)], "v string").select(parse_long("v")).collect()]
    assert got == [7, 8, None, None]


def test_strip_field_removes_one_pair_of_quotes(spark):
    rows = [('"abc"',), ('  "40.1"  ',), ('""x""',), ('"',), ("plain",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(strip_field("v")).collect()]
    assert got == ["abc", "40.1", '"x"', '"', "plain"]


def test_three_time_layouts(spark):
    rows = [("2013-07-01 06:02:43",), ("9/1/2014 08:05:09",), ("1/1/2015 0:01",), ("nonsense",)]
    got = spark.createDataFrame(rows, "v string").select(F.date_format(parse_any_time("v"), "yyyy-MM-dd HH:mm:ss")).collect()
    assert [r[0] for r in got] == ["2013-07-01 06:02:43", "2014-09-01 08:05:09", "2015-01-01 00:01:00", None]
