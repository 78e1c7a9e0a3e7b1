"""Ladder, match, approximate and collection-health reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.operators import activity, approx, ladder, matches, monitoring, picks, ranking, roster
from riftlens.session import shared_root
from riftlens.sources import tables


def ladder_latest_entry(spark: SparkSession, folder: str) -> DataFrame:
    return ladder.latest_entry(tables.summoners(spark, folder))


def ladder_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return ladder.ladder_ranks(tables.summoners(spark, folder))


def lp_history(spark: SparkSession, folder: str) -> DataFrame:
    return ladder.lp_history(tables.summoners(spark, folder))


def ladder_churn(spark: SparkSession, folder: str) -> DataFrame:
    return ladder.ladder_churn(tables.summoners(spark, folder))


def name_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ladder.name_changes(tables.summoners(spark, folder))


def ladder_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return roster.ladder_snapshot(tables.summoners(spark, folder))


def profile_fetch_keys(spark: SparkSession, folder: str) -> DataFrame:
    return roster.profile_fetch_keys(tables.summoners(spark, folder))


def player_directory(spark: SparkSession, folder: str) -> DataFrame:
    return roster.player_directory(tables.profiles(spark, folder))


def latest_roster(spark: SparkSession, folder: str) -> DataFrame:
    return roster.latest_roster(tables.profiles(spark, folder))


def recent_matches_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return roster.recent_matches_per_player(tables.match_result(spark, folder))


def champion_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return matches.champion_matchups(tables.participants(spark, folder))


def duo_synergy(spark: SparkSession, folder: str) -> DataFrame:
    return matches.duo_synergy(tables.participants(spark, folder))


def first_objective_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return matches.first_objective_win_rates(tables.participants(spark, folder))


def champion_position_spread(spark: SparkSession, folder: str) -> DataFrame:
    return matches.champion_position_spread(tables.participants(spark, folder))


def player_champion_pool(spark: SparkSession, folder: str) -> DataFrame:
    return matches.player_champion_pool(tables.participants(spark, folder))


def player_position_summary(spark: SparkSession, folder: str) -> DataFrame:
    return matches.player_position_summary(tables.participants(spark, folder))


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return matches.player_sessions(tables.participants(spark, folder),
                                   tables.match_result(spark, folder))


def champion_patch_trends(spark: SparkSession, folder: str) -> DataFrame:
    return matches.champion_patch_trends(tables.participants(spark, folder),
                                         tables.match_result(spark, folder))


def queue_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return matches.queue_mix_by_day(tables.match_result(spark, folder))


def orphan_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    return matches.orphan_match_audit(tables.match_result(spark, folder),
                                      tables.participants(spark, folder))


def best_champions_by_patch(spark: SparkSession, folder: str) -> DataFrame:
    """The best-champion ranking per game patch, over every stored participant row."""
    rows = matches.patch_rows(tables.participants(spark, folder),
                              tables.match_result(spark, folder), ranking.RANKING_COLUMNS)
    return ranking.best_champions(rows, groups=["patch"])


def approx_distinct_players_per_champion(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_players_per_champion(tables.participants(spark, folder))


def approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_players(tables.participants(spark, folder),
                                              tables.match_result(spark, folder))


def game_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.game_duration_quantiles(tables.match_result(spark, folder))


def fetch_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.fetch_outcome_summary(tables.responses(spark, folder))


def ingest_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.ingest_freshness(tables.responses(spark, folder))


def ladder_climb(spark: SparkSession, folder: str) -> DataFrame:
    return ladder.ladder_climb(tables.summoners(spark, folder), tables.profiles(spark, folder),
                               tables.participants(spark, folder), tables.match_result(spark, folder))


def rune_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return matches.rune_win_rates(tables.participants(spark, folder))


def champion_result_totals(spark: SparkSession, folder: str) -> DataFrame:
    return matches.champion_result_totals(tables.participants(spark, folder), tables.match_result(spark, folder))


def concurrent_games(spark: SparkSession, folder: str) -> DataFrame:
    return activity.concurrent_games(tables.match_result(spark, folder))


def best_champions_past_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """The champion ranking over games that players began while they were top players."""
    return ranking.best_champions(roster.past_cohort(
        tables.participants(spark, folder), tables.match_result(spark, folder), tables.profiles(spark, folder),
        tables.summoners(spark, folder), ranking.RANKING_COLUMNS))


def champion_combinations(spark: SparkSession, folder: str) -> DataFrame:
    shared_root(spark)
    return picks.champion_combinations(tables.participants(spark, folder))


def champion_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    shared_root(spark)
    return picks.champion_recommendations(tables.participants(spark, folder))
