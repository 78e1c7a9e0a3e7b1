"""The command-line runner writes a query's result."""

import os

import pyarrow.parquet as pq

from riftlens.__main__ import main


def test_cli_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "ranks")
    main(["reports.ladder_ranks", sf001, "--out", out])
    want = spark.read.parquet(os.path.join(sf001, "summoners.parquet"))
    assert pq.read_table(out).num_rows > 0
    assert pq.read_table(out).num_rows <= want.count()
