"""Column expressions on small made-up rows with hand-written expected values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kelpline.functions import measurement as M
from kelpline.functions import numeric, spatial, text


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


MEAS = "m struct<value:double,undetected:boolean,estimated:boolean,rejected:boolean,greater_than:boolean>"


def test_qualifiers_three_valued(spark):
    rows = [
        ((1.0, False, False, False, False),),
        ((1.0, True, True, True, True),),
        ((1.0, None, False, False, False),),
        ((1.0, None, None, None, None),),
        ((1.0, False, True, None, True),),
        (None,),
    ]
    got = one(spark, M.qualifiers(F.col("m")), rows, MEAS)
    assert got == [None, "UJR>", "", "", "J>", ""]


def test_detected(spark):
    rows = [((1.0, True, None, None, None),), ((1.0, False, None, None, None),), ((1.0, None, None, None, None),), (None,)]
    assert one(spark, M.detected(F.col("m")), rows, MEAS) == ["False", "True", "True", "True"]


@pytest.mark.parametrize(
    "flags, expected",
    [
        ("<RDL", (False, False, False, False)),
        ("<RDL,R", (False, False, True, False)),
        ("<MDL,J", (True, True, False, False)),
        ("j", (False, False, False, False)),
        ("E", (False, False, False, True)),
        ("R", (False, False, True, False)),
        (None, (False, False, False, False)),
    ],
)
def test_parse_qualifiers(spark, flags, expected):
    got = one(spark, M.parse_qualifiers(F.lit(1.0), F.col("f")), [(flags,)], "f string")[0]
    assert (got["undetected"], got["estimated"], got["rejected"], got["greater_than"]) == expected


def test_signif_half_even(spark):
    rows = [(12345.0,), (1.125,), (0.0,), (None,), (-2.345,), (0.000123456,)]
    got = one(spark, numeric.signif(F.col("x"), 3), rows, "x double")
    assert got[:4] == [12300.0, 1.12, 0.0, None]
    assert got[4] == pytest.approx(-2.35)  # the double nearest -2.345 lies just beyond it
    assert got[5] == pytest.approx(0.000123)


def test_combine_flags(spark):
    got = one(spark, text.combine_flags(F.col("a"), F.col("b"), F.col("c")), [("2", None, "1")], "a string, b string, c string")
    assert got == ["2_#_1"]


def test_strip_and_slug(spark):
    rows = [("  Twin Bays\t",), (" North  Strait ",), ("Shellfish Closure 12",)]
    assert one(spark, text.strip(F.col("s")), rows, "s string") == ["Twin Bays", "North  Strait", "Shellfish Closure 12"]
    assert one(spark, text.slug(F.col("s")), rows, "s string") == ["twin-bays", "north-strait", "shellfish-closure-12"]


def test_to_number_and_fixed3(spark):
    rows = [("-99.0",), ("NA",), ("1d",), ("NaN",), ("5",), (" 5",), ("1e3",)]
    assert one(spark, numeric.to_number(F.col("s")), rows, "s string") == [-99.0, None, None, None, 5.0, None, 1000.0]
    assert one(spark, numeric.fixed3(F.col("x")), [(5.0,), (7.25,), (2.0005,), (-1.0005,)], "x double") == [
        "5.000", "7.250", "2.001", "-1.001",
    ]


def test_distinct_list_null_when_empty(spark):
    df = spark.createDataFrame([("g", "b"), ("g", "a"), ("g", "b"), ("g", None), ("h", None)], "k string, v string")
    got = {r["k"]: r["l"] for r in df.groupBy("k").agg(text.distinct_list(F.col("v")).alias("l")).collect()}
    assert got == {"g": "a; b", "h": None}


def test_lon_lat(spark):
    rows = [((-122.5, 48.0, 4326),), ((-122.5, 48.0, 4269),), ((-13637000.0, 6106854.0, 3857),), ((1.0, 2.0, 2927),)]
    df = spark.createDataFrame(rows, "p struct<x:double,y:double,srid:int>")
    lon, lat, ok = spatial.lon_lat(F.col("p"))
    got = df.select(lon.alias("lon"), lat.alias("lat"), ok.alias("ok")).collect()
    assert (got[0]["lon"], got[0]["lat"], got[0]["ok"]) == (-122.5, 48.0, True)
    assert got[1]["ok"] is True
    assert got[2]["lon"] == pytest.approx(-122.504, abs=1e-3) and got[2]["lat"] == pytest.approx(48.0, abs=1e-2)
    assert (got[3]["lon"], got[3]["lat"], got[3]["ok"]) == (None, None, False)


def test_ewkt(spark):
    rows = [((-122.5, 48.25, 4326),), ((-13774423.32, 6297644.36, 3857),), (None,)]
    got = one(spark, spatial.ewkt_point(F.col("p")), rows, "p struct<x:double,y:double,srid:int>")
    assert got == ["SRID=4326;POINT(-122.5 48.25)", "SRID=3857;POINT(-13774423.32 6297644.36)", None]
