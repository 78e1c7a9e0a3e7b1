"""Properties of the ranking and merges over generated cohorts."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from riftlens.sinks import merge

POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY", ""]
SCHEMA = ("matchId string, puuid string, teamPosition string, championId bigint, "
          "championName string, kda double, win boolean, bansChampionId bigint")

row = st.tuples(
    st.sampled_from(POSITIONS),
    st.integers(1, 6),
    st.sampled_from(["", "x"]),
    st.one_of(st.none(), st.floats(0, 20, allow_nan=False)),
    st.booleans(),
    st.integers(-1, 6),
)
cohorts = st.lists(row, min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(f"M{i}", f"P{i}", pos, champ, f"C{champ}{suffix}", kda, win, ban)
            for i, (pos, champ, suffix, kda, win, ban) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@SETTINGS
@given(a=st.lists(st.integers(0, 30), max_size=20), b=st.lists(st.integers(0, 30), max_size=20),
       t=st.lists(st.integers(0, 30), max_size=20))
def test_two_batches_equal_their_union(spark, a, b, t):
    def df(keys):
        return spark.createDataFrame([(f"M{k}", f"P{k % 3}", k) for k in keys],
                                     "matchId string, puuid string, v bigint")
    keys = merge.PARTICIPANT_KEYS
    once = merge.insert_if_absent(df(t), df(a + b), keys)
    twice = merge.insert_if_absent(merge.insert_if_absent(df(t), df(a), keys), df(b), keys)
    assert sorted(once.collect()) == sorted(twice.collect())
    replay = merge.insert_if_absent(once, df(a + b), keys)
    assert sorted(replay.collect()) == sorted(once.collect())
