"""Reports over all stored matches: matchups, duos, objectives, pools, sessions, patches.

Pairwise reports (lane matchups, bottom duos) first collapse the rows of each
(match, team, position, champion) into a count and a win count, then join
those groups; pair counts are products of group counts.  The join output is
therefore bounded by distinct champions per match side, never by the number
of rows a malformed match may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import POSITIONS, count_true, epoch_ms_date, patch_of, patch_order

OBJECTIVES = ["firstBaron", "firstDragon", "firstInhibitor", "riftHerald"]


def distinct_rows(participants: DataFrame, columns: list[str]) -> DataFrame:
    """Stored participant rows, one per (matchId, puuid), narrowed to ``columns``."""
    keep = ["matchId", "puuid"] + [c for c in columns if c not in ("matchId", "puuid")]
    return participants.select(*keep).distinct()


def distinct_headers(match_result: DataFrame, columns: list[str]) -> DataFrame:
    """Stored headers, one per matchId, narrowed to ``columns``."""
    keep = ["matchId"] + [c for c in columns if c != "matchId"]
    return match_result.select(*keep).distinct()


def with_header(participants: DataFrame, match_result: DataFrame, p_cols: list[str],
                h_cols: list[str]) -> DataFrame:
    """Distinct participant rows of matches that have a stored header, with header columns."""
    rows = distinct_rows(participants, p_cols)
    heads = distinct_headers(match_result, h_cols)
    return rows.join(heads, "matchId")


def _sides(rows: DataFrame, position_col: str = "teamPosition") -> DataFrame:
    return rows.groupBy("matchId", "teamId", position_col, "championId").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("win")).alias("w"))


def champion_matchups(participants: DataFrame) -> DataFrame:
    """Per position, champion and opposing champion: lane games, wins and win rate."""
    rows = (distinct_rows(participants, ["teamPosition", "teamId", "championId", "win"])
            .where(F.col("teamPosition").isin(POSITIONS)))
    sides = _sides(rows)
    a = sides.alias("a")
    b = sides.alias("b")
    pairs = a.join(b, (F.col("a.matchId") == F.col("b.matchId"))
                   & (F.col("a.teamPosition") == F.col("b.teamPosition"))
                   & (F.col("a.teamId") != F.col("b.teamId")))
    agg = pairs.groupBy(F.col("a.teamPosition").alias("teamPosition"),
                        F.col("a.championId").alias("championId"),
                        F.col("b.championId").alias("opponentId")).agg(
        F.sum(F.col("a.n") * F.col("b.n")).alias("games"),
        F.sum(F.col("a.w") * F.col("b.n")).alias("wins"))
    return agg.withColumn("win_rate", F.col("wins") / F.col("games"))


def duo_synergy(participants: DataFrame) -> DataFrame:
    """Per (BOTTOM champion, UTILITY champion) on one team: games, wins, win rate."""
    rows = (distinct_rows(participants, ["teamPosition", "teamId", "championId", "win"])
            .where(F.col("teamPosition").isin("BOTTOM", "UTILITY")))
    sides = _sides(rows)
    bot = sides.where(F.col("teamPosition") == "BOTTOM").alias("b")
    sup = sides.where(F.col("teamPosition") == "UTILITY").alias("u")
    pairs = bot.join(sup, ["matchId", "teamId"])
    agg = pairs.groupBy(F.col("b.championId").alias("bottomId"),
                        F.col("u.championId").alias("utilityId")).agg(
        F.sum(F.col("b.n") * F.col("u.n")).alias("games"),
        F.sum(F.col("b.w") * F.col("u.n")).alias("wins"))
    return agg.withColumn("win_rate", F.col("wins") / F.col("games"))


def first_objective_win_rates(participants: DataFrame) -> DataFrame:
    """Win rate of teams that took, or did not take, each first objective."""
    rows = distinct_rows(participants, ["teamId", "win", *OBJECTIVES])
    stack = ", ".join(f"'{o}', `{o}`" for o in OBJECTIVES)
    teams = (rows.select("matchId", "teamId", "win",
                         F.expr(f"stack({len(OBJECTIVES)}, {stack}) as (objective, took_first)"))
             .where(F.col("took_first").isNotNull())
             .distinct())
    agg = teams.groupBy("objective", "took_first").agg(
        F.count(F.lit(1)).alias("teams"), F.count_if(F.col("win")).alias("wins"))
    return agg.withColumn("win_rate", F.col("wins") / F.col("teams"))


def champion_position_spread(participants: DataFrame) -> DataFrame:
    """How each champion's games split over the five positions."""
    rows = (distinct_rows(participants, ["championId", "teamPosition"])
            .where(F.col("teamPosition").isin(POSITIONS)))
    agg = rows.groupBy("championId", "teamPosition").agg(F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy("championId")
    return agg.withColumn("share", F.col("games") / F.sum("games").over(w))


def player_champion_pool(participants: DataFrame) -> DataFrame:
    """Per player and champion: games, wins, win rate, mean kda and share of the player's games."""
    rows = distinct_rows(participants, ["championId", "win", "kda"])
    agg = rows.groupBy("puuid", "championId").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"),
        F.avg("kda").alias("avg_kda"))
    w = Window.partitionBy("puuid")
    return agg.select("puuid", "championId", "games", "wins",
                      (F.col("wins") / F.col("games")).alias("win_rate"), "avg_kda",
                      (F.col("games") / F.sum("games").over(w)).alias("share"))


SUMMARY_MEASURES = ["kills", "deaths", "assists", "damagePerMinute", "goldPerMinute",
                    "visionScorePerMinute"]


def player_position_summary(participants: DataFrame) -> DataFrame:
    """Per player and position: games, wins and mean combat, gold and vision measures."""
    rows = (distinct_rows(participants, ["teamPosition", "win", *SUMMARY_MEASURES])
            .where(F.col("teamPosition").isin(POSITIONS)))
    return rows.groupBy("puuid", "teamPosition").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"),
        *[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in SUMMARY_MEASURES])


SESSION_GAP_MS = 30 * 60 * 1000


def player_sessions(participants: DataFrame, match_result: DataFrame,
                    gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each player's games grouped into sessions split by breaks longer than ``gap_ms``.

    A game opens a session when it starts more than ``gap_ms`` after the
    latest end of all the player's earlier games.  This runs in two levels so
    that no player's whole history is sorted in one task: sessions are first
    formed within each (player, UTC day); then, per player, those day-level
    sessions are merged in start order, a day-level session joining its
    predecessor unless it starts more than ``gap_ms`` after the latest end of
    all earlier ones.  Both levels apply the same rule, so the result equals
    one pass over all games; the second level sees one row per day-level
    session, a number bounded by the days played rather than the games.
    """
    games = with_header(participants, match_result, ["championId", "win"],
                        ["gameCreation", "gameDuration"])
    games = games.select("puuid", "matchId", "championId", "win",
                         F.col("gameCreation").alias("start"),
                         (F.col("gameCreation") + F.col("gameDuration") * 1000).alias("end"),
                         epoch_ms_date("gameCreation").alias("_day"))
    local = _sessionize(games, ["puuid", "_day"], "_local", gap_ms)
    spans = local.groupBy("puuid", "_day", "_local").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.min_by("matchId", F.struct("start", "matchId")).alias("matchId"))
    merged = _sessionize(spans, ["puuid"], "_session", gap_ms).select(
        "puuid", "_day", "_local", "_session")
    tagged = local.join(merged, ["puuid", "_day", "_local"])
    return tagged.groupBy("puuid", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"),
        F.count_distinct("championId").alias("champions")).drop("_session")


def _sessionize(rows: DataFrame, by: list[str], name: str, gap_ms: int) -> DataFrame:
    """Number rows within ``by`` into sessions by start order and the running latest end."""
    w = Window.partitionBy(*by).orderBy("start", "matchId")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.col("start") > F.max("end").over(before) + F.lit(gap_ms), F.lit(True))
    flagged = rows.withColumn("_new", opened.cast("int"))
    return flagged.withColumn(name, F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def patch_rows(participants: DataFrame, match_result: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct participant rows of stored matches with the header's patch."""
    rows = with_header(participants, match_result, columns, ["gameVersion"])
    return rows.withColumn("patch", patch_of("gameVersion")).drop("gameVersion")


def champion_patch_trends(participants: DataFrame, match_result: DataFrame) -> DataFrame:
    """Champion win rates per patch and the change since the champion's previous patch."""
    rows = patch_rows(participants, match_result, ["championId", "win"])
    agg = rows.groupBy("patch", "championId").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"))
    agg = agg.withColumn("win_rate", F.col("wins") / F.col("games"))
    # Rows of an unknown (NULL) patch form their own group with no predecessor.
    w = Window.partitionBy("championId", F.col("patch").isNull()).orderBy(*patch_order("patch"))
    return agg.select("patch", "championId", "games", "wins", "win_rate",
                      F.lag("patch").over(w).alias("previous_patch"),
                      (F.col("win_rate") - F.lag("win_rate").over(w)).alias("win_rate_change"))


REMAKE_SECONDS = 300


def queue_mix_by_day(match_result: DataFrame) -> DataFrame:
    """Per UTC day, platform and queue: matches, mean duration and remakes."""
    heads = distinct_headers(match_result, ["gameCreation", "platformId", "queueId",
                                            "gameDuration"])
    return (heads.withColumn("day", epoch_ms_date("gameCreation"))
            .groupBy("day", "platformId", "queueId")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg(F.col("gameDuration").cast("double")).alias("avg_duration"),
                 F.count_if(F.col("gameDuration") < REMAKE_SECONDS).alias("remakes")))


def orphan_match_audit(match_result: DataFrame, participants: DataFrame,
                       team_size: int = 10) -> DataFrame:
    """Stored matches whose header and participant rows disagree.

    'no_header': participant rows without a header; 'no_participants': a
    queue-420 header without rows; 'wrong_count': a queue-420 header whose
    match has neither zero nor exactly ``team_size`` distinct players.
    """
    per_match = (participants.select("matchId", "puuid").distinct()
                 .groupBy("matchId").agg(F.count(F.lit(1)).alias("participant_rows")))
    heads = distinct_headers(match_result, ["queueId"]).withColumn("_head", F.lit(True))
    both = heads.join(per_match, "matchId", "full_outer")
    n = F.coalesce(F.col("participant_rows"), F.lit(0))
    ranked = F.col("queueId") == 420
    problem = (F.when(F.col("_head").isNull(), F.lit("no_header"))
               .when(ranked & (n == 0), F.lit("no_participants"))
               .when(ranked & (n != team_size), F.lit("wrong_count")))
    return (both.select("matchId", problem.alias("problem"), n.alias("participant_rows"),
                        "queueId")
            .where(F.col("problem").isNotNull()))


def ranked_by_patch_cohort(participants: DataFrame, match_result: DataFrame,
                           columns: list[str]) -> DataFrame:
    """All stored participant rows with their match's patch, for per-patch rankings."""
    return patch_rows(participants, match_result, columns)


def champion_result_totals(participants: DataFrame, match_result: DataFrame) -> DataFrame:
    """Games and wins of each champion by patch, platform and position, with every subtotal.

    by_patch, by_platform and by_position tell which of the three a row is
    split by.  Rows are counted at the finest grain first, so the eight
    combinations are formed from few rows.
    """
    split = ["patch", "platformId", "teamPosition"]
    heads = match_result.select("matchId", patch_of("gameVersion").alias("patch"), "platformId").distinct()
    fine = (distinct_rows(participants, ["championId", "teamPosition", "win"]).join(heads, "matchId")
            .groupBy("championId", *split).agg(F.count("*").alias("games"), count_true("win").alias("wins")))
    sets = [[F.col("championId"), *[F.col(c) for i, c in enumerate(split) if kept >> i & 1]] for kept in range(8)]
    return (fine.groupingSets(sets, "championId", *split).agg(
        *[(F.grouping(c) == 0).alias(flag) for c, flag in zip(split, ("by_patch", "by_platform", "by_position"))],
        F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        .select("championId", "by_patch", "by_platform", "by_position", *split, "games", "wins",
                (F.col("wins") / F.col("games")).alias("win_rate")))


RUNE_SETUP = ("array<struct<styles: array<struct<description: string, style: bigint, "
              "selections: array<struct<perk: bigint>>>>>>")


def rune_win_rates(participants: DataFrame) -> DataFrame:
    """Games and wins of each champion by keystone and secondary rune style.

    Rune setups are stored as JSON or, in older rows, in Python notation; both
    are read alike.  A missing or unreadable setup has neither keystone nor
    style, and its games form a group of their own.  Players share few
    different setups, so games are counted by setup before any is parsed.
    """
    by_setup = (distinct_rows(participants, ["championId", "win", "perks"]).groupBy("championId", "perks")
                .agg(F.count("*").alias("games"), count_true("win").alias("wins")))
    text = F.regexp_replace("perks", r"(?<=[:,\[]\s{0,2})None\b", "null")
    text = F.regexp_replace(text, r"(?<=[:,\[]\s{0,2})True\b", "true")
    text = F.regexp_replace(text, r"(?<=[:,\[]\s{0,2})False\b", "false")
    # As the one element of an array, a setup followed by other text is unreadable.
    setup = F.from_json(F.concat(F.lit("["), text, F.lit("]")), RUNE_SETUP)
    styles = F.when(F.size(setup) == 1, F.get(setup, F.lit(0))["styles"])

    def style(kind: str) -> Column:
        return F.get(F.filter(styles, lambda s: s["description"] == kind), F.lit(0))

    return (by_setup.select("championId", F.get(style("primaryStyle")["selections"], F.lit(0))["perk"].alias("keystone"),
                            style("subStyle")["style"].alias("sub_style"), "games", "wins")
            .groupBy("championId", "keystone", "sub_style")
            .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("games")))
