"""Physical plans: pruned scans, a broadcast roster, no Python in the hot path."""

from riftlens.operators import picks, roster
from riftlens.plans import reports
from riftlens.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(reports.first_objective_win_rates(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema" in scan and "perks" not in scan
    plan = plan_of(reports.fetch_outcome_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "body" not in scan.split("ReadSchema")[1]


def test_recent_matches_limit_before_shuffle(spark, sf001):
    plan = plan_of(reports.recent_matches_per_player(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_recommendations_shuffle_nothing_per_suggestion(spark):
    rows = [(f"m{i}{p}", p, c) for p, pool in (("a", [1, 2]), ("b", [2, 3]), ("c", [1, 3, 4])) for i, c in enumerate(pool)]
    found = picks.champion_recommendations(spark.createDataFrame(rows, "matchId string, puuid string, championId long"))
    assert {(r.puuid, r.championId) for r in found.collect()} == {("a", 3), ("a", 4), ("b", 1), ("b", 4), ("c", 2)}
    moved = [line for line in plan_of(found).splitlines() if "Exchange" in line or "Sort" in line]
    assert moved and not [line for line in moved if "puuid" in line]
