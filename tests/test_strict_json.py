"""Bodies count only if they are one JSON value and nothing else; the broken ones are made up."""

import json

import pytest
from pyspark.sql import types as T

from riftlens.operators import collection, monitoring
from riftlens.schemas import API_RESPONSES, LADDER_BODY
from riftlens.sources import responses

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
GOOD = '{"name": "x", "entries": []}'
BAD = [GOOD + end for end in ("]x", "x", "}}}junk", "," + GOOD, "]", ',{"_end":"1"}]', " 1", "[]")] + [
    "[1]", "1", '"text"', "", " ", "null", "[" + GOOD + "]", GOOD[:-1], "x" + GOOD]


@pytest.mark.parametrize("schema", [TEXT_MAP, LADDER_BODY])
def test_only_one_object(spark, schema):
    bodies = [(GOOD,), (f" \n{GOOD}\t\r\n",), *[(b,) for b in BAD], (None,)]
    rows = spark.createDataFrame(bodies, "body string").select(
        "body", responses.one_value("body", schema).isNotNull().alias("read")).collect()
    assert {r["body"] for r in rows if r["read"]} == {b for b, in bodies[:2]}


def landed(spark, rows):
    return spark.createDataFrame(rows, "kind string, key string, status int, body string, fetched_at string").withColumn(
        "fetched_at", responses.F.col("fetched_at").cast("timestamp")).select(*API_RESPONSES.fieldNames())


def test_null_among_listed_ids_hides_no_other(spark):
    rows = landed(spark, [("match_ids", "p", 200, body, "2026-01-01 00:00:00") for body in
                          ('["A", null, ""]', "[null]", '["B"]]', '["C" "D"]', "[nullx]", '["E", 1]')])
    none = spark.createDataFrame([], "matchId string")
    assert [r["matchId"] for r in collection.match_fetch_plan(rows, none).collect()] == ["A"]


def test_freshness_ignores_bodies_with_trailing_text(spark):
    body = json.dumps({"info": {"gameCreation": 1_767_225_600_000, "gameDuration": 60}})
    rows = landed(spark, [("match", str(i), 200, body + end, "2026-01-01 01:00:00") for i, end in enumerate(("", "x", "]x", "}}"))])
    assert [r["documents"] for r in monitoring.ingest_freshness(rows).collect()] == [1]
