"""Web captures made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from riftlens.llm import revisits


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    def at(day: int, hour: int = 0) -> datetime:
        return datetime(2024, 1, day, hour)

    rows = [
        (1, "http://www.A.example/x", at(1), 200, {"ETag": '"1"', "Content-Type": "t", "Age": "0"}, "one"),
        (2, "https://a.example:443/x#f", at(3), 200, {"ETag": '"2"'}, "two"),
        (3, "http://a.example/x", at(2), 304, {"etag": 'W/"1"', "age": "5", "content-type": "no"}, None),
        (4, "http://a.example/x", at(9), 304, {"etag": '"1"'}, None),
        (5, "http://a.example/x", at(3), 304, None, None),
        (6, "http://b.example", at(3), 304, {"etag": '"1"'}, None),
        (7, None, at(3), 304, None, None),
        (8, "http://a.example/x", None, 304, None, None),
        (9, "http://a.example/x", at(3, 5), 304, {"Last-Modified": "x"}, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, "
                                     "headers map<string,string>, body string").withColumn("page", F.lit("clash"))
    got = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in got.items()} == {
        3: (1, "confirmed"), 4: (2, "changed"), 5: (1, "unchecked"), 6: (None, "missing"), 7: (None, "missing"),
        8: (None, "missing"), 9: (2, "unchecked")}
    assert got[3].headers == {"etag": 'W/"1"', "age": "5", "content-type": "t"}
    full = {r.record_id: r.body for r in revisits.with_bodies(revisits.resolve_revisits(df), df).collect()}
    assert full == {3: "one", 5: "one", 9: "two"}
    assert revisits.resolve_revisits(df.limit(0)).count() == 0
