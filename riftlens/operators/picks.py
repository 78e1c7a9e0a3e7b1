"""What champions say about each other: team compositions, and suggestions from similar pools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import count_true
from riftlens.operators.matches import distinct_rows

# Champions on one team.
LARGEST_SET = 5


def _subsets(items: str, most: int) -> Column:
    """Every subset of a sorted array with up to ``most`` elements, the empty one included."""
    none = F.array().cast("array<bigint>")
    return F.aggregate(items, F.array(none), lambda found, item: F.concat(found, F.transform(
        F.filter(found, lambda s: F.size(s) < most), lambda s: F.concat(s, F.array(item)))))


def champion_combinations(participants: DataFrame, min_games: int = 30) -> DataFrame:
    """Sets of two to five champions that at least ``min_games`` teams hold in full.

    ``lift`` compares a set's share of all teams with the product of its
    champions' own shares: above 1, they are picked together more often than
    chance would have it.  A team of five has 32 subsets, which are counted
    where its row is read before any count is shuffled.  The empty subset
    counts all teams, and those of one champion give the shares.
    """
    teams = participants.groupBy("matchId", "teamId").agg(
        F.array_sort(F.collect_set("championId")).alias("team"),
        F.coalesce(F.max("win"), F.lit(False)).alias("won"))
    counts = (teams.select(F.explode(_subsets("team", LARGEST_SET)).alias("ids"), "won")
              .groupBy("ids").agg(F.count("*").alias("games"), count_true("won").alias("wins"))
              .where((F.size("ids") < 2) | (F.col("games") >= min_games)).checkpoint())
    # One row: the number of teams.
    total = F.broadcast(counts.where(F.size("ids") == 0).select(F.col("games").alias("teams")))
    shares = (counts.where(F.size("ids") == 1).join(total)
              .select(F.get("ids", F.lit(0)).alias("championId"), (F.col("games") / F.col("teams")).alias("share"), "teams"))
    sets = counts.where(F.size("ids") >= 2)
    chance = (sets.select("ids", F.explode("ids").alias("championId")).join(shares, "championId")
              .groupBy("ids").agg(F.product("share").alias("chance"), F.first("teams").alias("teams")))
    return sets.join(chance, "ids").select(
        F.array_join("ids", ",").alias("champions"), F.size("ids").alias("size"), "games", "wins",
        (F.col("wins") / F.col("games")).alias("win_rate"),
        (F.col("games") / F.col("teams") / F.col("chance")).alias("lift"))


def champion_recommendations(participants: DataFrame, count: int = 5) -> DataFrame:
    """Up to ``count`` champions for each player that the player hasn't played yet.

    Two champions are similar if the same players play both: the cosine of
    their columns in the table of players by champions, where a cell is
    ln(1 + games), so one player's favourite doesn't outweigh many players.
    A champion's score for a player is the mean similarity to the player's own
    champions, weighted by the same cells, from 0 to 1.  ``because_of`` is the
    own champion that adds most to it.  Ties go to the smaller champion id.
    Players whose champions nobody else combines with others get no rows.

    The similarities are one value per pair of champions, however many players
    there are.  They are sent to all players, each in one row with their
    champions, so that nothing is sorted or shuffled per suggestion.
    """
    pools = (distinct_rows(participants, ["championId"]).where("puuid is not null").groupBy("puuid", "championId")
             .agg(F.log1p(F.count("*")).alias("weight")))
    players = pools.groupBy("puuid").agg(
        F.array_sort(F.collect_list(F.when(F.col("championId").isNotNull(), F.struct("championId", "weight")))).alias("pool"),
        F.sum("weight").alias("total")).checkpoint()
    return (players.crossJoin(F.broadcast(_similarities(players)))
            .select("puuid", F.posexplode(_suggestions(count)).alias("place", "best"))
            .select("puuid", (F.col("place") + 1).alias("rank"), "best.championId", "best.score", "best.because_of"))


def _similarities(players: DataFrame) -> DataFrame:
    """One row: ``ids``, all champions in order, and ``similar``, from each champion to its similarities in that order.

    A champion has no similarity to itself (NULL).
    """
    dots = (players.select("pool", F.explode("pool").alias("own")).select("own", F.explode("pool").alias("other"))
            .groupBy(F.col("own.championId").alias("championId"), F.col("other.championId").alias("other"))
            .agg(F.sum(F.col("own.weight") * F.col("other.weight")).alias("dot")).checkpoint())
    # A champion's product with itself is its squared length.
    lengths = dots.where("championId = other").select("championId", F.sqrt("dot").alias("length"))
    others = lengths.select(F.col("championId").alias("other"), F.col("length").alias("other_length"))
    cosine = F.coalesce(F.col("dot"), F.lit(0.0)) / F.col("length") / F.col("other_length")
    rows = (lengths.crossJoin(others).join(dots, ["championId", "other"], "left")
            .select("championId", F.struct("other", F.when(F.col("championId") != F.col("other"), cosine).alias("value")).alias("cell"))
            .groupBy("championId").agg(F.array_sort(F.collect_list("cell"))["value"].alias("row")))
    return rows.agg(F.array_sort(F.collect_list("championId")).alias("ids"),
                    F.map_from_entries(F.collect_list(F.struct("championId", "row"))).alias("similar"))


def _suggestions(count: int) -> Column:
    """A player's best new champions from ``pool``, ``total``, ``ids`` and ``similar``."""
    similar = F.col("similar")

    def reason(place: Column) -> Column:
        added = F.transform("pool", lambda own: F.struct(
            F.round(own["weight"] * F.get(similar[own["championId"]], place), 9).alias("added"), (-own["championId"]).alias("id")))
        return -F.array_max(added)["id"]

    def best(sums: Column) -> Column:
        # Sums of own champions are NULL, as these have no similarity to themselves.
        scored = F.filter(F.transform(sums, lambda s, place: F.struct(
            (-F.round(s / F.col("total"), 9)).alias("order"), F.get("ids", place).alias("championId"), place.alias("place"),
            (s > 0).alias("found"))), lambda c: c["found"])
        return F.transform(F.slice(F.array_sort(scored), 1, count), lambda c: F.struct(
            c["championId"].alias("championId"), (-c["order"]).alias("score"), reason(c["place"]).alias("because_of")))

    return F.aggregate("pool", F.transform("ids", lambda _: F.lit(0.0)), lambda sums, own: F.zip_with(
        sums, similar[own["championId"]], lambda s, value: s + own["weight"] * value), best)
