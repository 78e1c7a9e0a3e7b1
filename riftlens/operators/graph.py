"""Teammate graph and its connected components.

Two players are linked when they played on the same team in at least
``min_matches`` distinct matches.  Pairs are counted by a self join of the
(match, team) groups; a team has at most five players in this game, so a
group yields at most ten pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.operators.components import connected_components
from riftlens.operators.matches import distinct_rows

MIN_SHARED_MATCHES = 3


def teammate_links(participants: DataFrame, min_matches: int = MIN_SHARED_MATCHES) -> DataFrame:
    """Undirected links (a < b) between players who shared a team in enough matches."""
    rows = distinct_rows(participants, ["teamId"]).select("matchId", "teamId", "puuid")
    a = rows.alias("a")
    b = rows.alias("b")
    pairs = a.join(b, (F.col("a.matchId") == F.col("b.matchId"))
                   & (F.col("a.teamId") == F.col("b.teamId"))
                   & (F.col("a.puuid") < F.col("b.puuid")))
    counts = pairs.groupBy(F.col("a.puuid").alias("src"), F.col("b.puuid").alias("dst")).agg(
        F.count(F.lit(1)).alias("shared"))
    return counts.where(F.col("shared") >= min_matches).select("src", "dst")


def coplay_components(participants: DataFrame,
                      min_matches: int = MIN_SHARED_MATCHES) -> DataFrame:
    """Each linked player's component (its smallest puuid) and the component's size."""
    comp = (connected_components(teammate_links(participants, min_matches))
            .withColumnRenamed("node", "puuid"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("puuid", "component", "size")
