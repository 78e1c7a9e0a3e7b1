"""Skill ratings fitted to team game outcomes.

Model: a team's strength is the mean rating of its players, and the chance
that a team beats the other is the logistic function of the strength gap
(a Bradley-Terry model on teams).  Ratings are fitted by accelerated gradient
ascent on the log-likelihood with a small L2 pull towards zero:
every round computes each match's predicted result from the current ratings,
spreads the prediction error back to the match's players, and moves each rating
by its mean error.  The fit ends when no rating is pulled any more; step and
momentum follow from bounds on the curvature, which guarantee that.  Ratings stay distributed (one row per player); each round is a
few joins and aggregations; the games are kept clustered by player and by match
under short numbers, so a round shuffles only two numbers per participant row
each way, never ids or stored games.  Ratings are checkpointed to the shared folder
after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.operators.matches import distinct_rows

L2 = 0.01
# A chance changes by at most a quarter of the strength gap, which the ten players' ratings, a fifth each, make up.
STEEPEST = 0.25 * 10 / 5
# The fit ends when no rating's gradient is larger.
TOLERANCE = 1e-3


def team_games(participants: DataFrame) -> DataFrame:
    """(matchId, puuid, side, won) for matches with exactly two teams.

    ``side`` is +1 for the team with the lower team id and -1 for the other,
    so each round needs only one aggregation per match.
    """
    rows = distinct_rows(participants, ["teamId", "win"])
    teams = rows.groupBy("matchId").agg(F.count_distinct("teamId").alias("_teams"),
                                        F.min("teamId").alias("_first"))
    two = rows.join(teams.where(F.col("_teams") == 2), "matchId")
    return two.select("matchId", "puuid",
                      F.when(F.col("teamId") == F.col("_first"), 1.0).otherwise(-1.0).alias("side"),
                      F.col("win").cast("double").alias("won"))


def _match_errors(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per match: first team's result minus its predicted chance under ``ratings``."""
    rated = games.join(ratings, "puuid").select("matchId", "side", "won", "rating")
    per = rated.groupBy("matchId").agg(
        F.avg(F.when(F.col("side") > 0, F.col("rating"))).alias("a"),
        F.avg(F.when(F.col("side") < 0, F.col("rating"))).alias("b"),
        F.max(F.when(F.col("side") > 0, F.col("won"))).alias("y"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("a") - F.col("b"))))
    return per.select("matchId", p.alias("p"), (F.col("y") - p).alias("err"))


# Rounds between two tests for the end.
TEST_EVERY = 5


def fit_ratings(games: DataFrame, l2: float = L2, tolerance: float = TOLERANCE) -> DataFrame:
    """(puuid, rating), settled to ``tolerance`` from all-zero ratings.

    A player's gradient is the mean, over their games, of their side's result
    minus its predicted chance, less the pull towards zero.  ``ahead`` is the
    rating moved on by its momentum, where the next gradient is taken.
    """
    step = 1 / (STEEPEST + l2)
    slow = (l2 * step) ** 0.5
    momentum = (1 - slow) / (1 + slow)
    players, matches = _numbered(games)
    # The games are kept twice, clustered by player and by match, so each round
    # only shuffles shares of the strength gap (to their match) and errors (to
    # their player); ratings stay clustered by player from round to round.
    by_match = matches.repartition("match").persist()
    size = F.when(F.col("p.side") > 0, F.col("first")).otherwise(F.col("second"))
    by_player = (matches.select("match", "first", "second", F.explode("line_up").alias("p"))
                 .select("p.player", "match", (F.col("p.side") / size).alias("share")).repartition("player").persist())
    state = (players.select("player").join(by_player.groupBy("player").agg(F.count("*").alias("games")), "player", "left")
             .select("player", "games", F.lit(0.0).alias("rating"), F.lit(0.0).alias("ahead"), F.lit(0.0).alias("pull"))
             .repartition("player").checkpoint())
    largest, done = float("inf"), 0
    while largest is not None and largest >= tolerance:
        gaps = (by_player.join(state.select("player", "ahead"), "player").groupBy("match")
                .agg(F.sum(F.col("share") * F.col("ahead")).alias("gap")))
        error = F.col("won") - F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("gap")))
        errors = (by_match.join(gaps, "match").select(F.explode("line_up").alias("p"), error.alias("error"))
                  .groupBy("p.player").agg(F.sum(F.col("p.side") * F.col("error")).alias("errors")))
        pull = F.coalesce(F.col("errors") / F.col("games"), F.lit(0.0)) - l2 * F.col("ahead")
        moved = F.col("ahead") + step * F.col("pull")
        state = (state.drop("pull").join(errors, "player", "left").withColumn("pull", pull)
                 .select("player", "games", moved.alias("rating"),
                         (moved + momentum * (moved - F.col("rating"))).alias("ahead"), "pull").checkpoint())
        done += 1
        if done % TEST_EVERY == 0:
            largest = state.agg(F.max(F.abs("pull"))).first()[0]
    for c in (by_player, by_match):
        c.unpersist()
    return players.join(state, "player").select("puuid", "rating")


def _numbered(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Players as (puuid, player) and decided matches with players on both sides, all under short numbers.

    A match has its ``line_up`` of (player, side), the sizes of both sides and
    whether the first one ``won``.  Numbers are checkpointed, as another
    run would give others.
    """
    known = games.where("puuid is not null")
    players = known.select("puuid").distinct().withColumn("player", F.monotonically_increasing_id()).checkpoint()
    matches = (known.join(players, "puuid").groupBy("matchId").agg(
        F.collect_list(F.struct("player", "side")).alias("line_up"), F.count_if(F.col("side") > 0).alias("first"),
        F.count_if(F.col("side") < 0).alias("second"), F.max(F.when(F.col("side") > 0, F.col("won"))).alias("won"))
        .where("first > 0 and second > 0 and won is not null").drop("matchId")
        .withColumn("match", F.monotonically_increasing_id()).checkpoint())
    return players, matches


def player_skill_ratings(participants: DataFrame) -> DataFrame:
    """Every player's fitted rating with their games and wins."""
    games = team_games(participants)
    ratings = fit_ratings(games)
    record = games.groupBy("puuid").agg(F.count(F.lit(1)).alias("games"),
                                        F.sum("won").cast("long").alias("wins"))
    return ratings.join(record, "puuid").select("puuid", "rating", "games", "wins")


def predicted_win_rate(participants: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per match: the first team's fitted chance of winning and its actual result."""
    games = team_games(participants)
    err = _match_errors(games, ratings)
    return err.select("matchId", F.col("p").alias("p_win"), (F.col("err") + F.col("p")).alias("won"))
