"""Parsing of geo lines and labelled lines, including malformed input."""

from postlytics.sources import geo, reviews


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_geo_lines_read_from_the_left(spark):
    values = [
        "1,2,3,4,0,hi",
        "1,2,3,4,hi",
        "1,2,3,4,a, b",
        "1,2,3,4,1",
        "1,2,3,4,1,000 fans",
        "1,2,3,4,1,a,b,c",
        "1,2,3,4,0,",
        " 1.5 , -2e1 ,1749925665068,7301555100042,msg\r",
        "1,95,12345678901234,4,lat above ninety",
    ]
    rows = geo.load_geo_posts(_lines(spark, values)).orderBy("line_id").collect()
    got = [(r.spam, r.text) for r in rows]
    assert got == [
        (0, "hi"), (None, "hi"), (None, "a, b"), (None, "1"), (1, "000 fans"), (1, "a,b,c"), (0, ""),
        (None, "msg"), (None, "lat above ninety"),
    ]
    assert (rows[7].lon, rows[7].lat) == (1.5, -20.0)
    assert rows[8].ts_ms == 12345678901234


def test_geo_quarantine_reasons(spark):
    values = ["x", "", "1,2", "1;2;3;4;5;t", "NaN,2,3,4,t", "1,Infinity,3,4,t", "1,2,3.5,4,t",
              "1,2,3,99999999999999999999,t", "lon,lat,ts_ms,user_id,text", "1,2,3,4,ok"]
    q = geo.geo_quarantine(_lines(spark, values)).orderBy("line_id").collect()
    assert [r.line_id for r in q] == list(range(9))
    assert {r.value for r in q} == set(values[:9])
    assert all(r.reason for r in q)


def test_labelled_lines(spark):
    values = [
        "good  \t1", "good\t1", "bad  \t 0 ", "fine  \t1.0\r", "x  \tpositive", "y  \t1\textra",
        "", "no label  \t", "  \t1", "two  \t0  \tignored",
    ]
    parsed = reviews.parse_labelled_lines(_lines(spark, values)).orderBy("line_id").collect()
    valid = [(r.text, r.label) for r in parsed if r.reason is None]
    assert valid == [("good", 1.0), ("bad", 0.0), ("fine", 1.0), ("", 1.0), ("two", 0.0)]
    assert [r.line_id for r in parsed if r.reason] == [1, 4, 5, 6, 7]
