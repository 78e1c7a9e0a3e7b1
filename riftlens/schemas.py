"""Typed schemas of the stored tables and of the API documents.

The stored tables keep the API's camelCase column names.  Landed bodies are
parsed with explicit schemas (here, and the open-map schemas of
``riftlens.operators.documents``), so no inference pass runs over them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LADDER_ENTRY_FIELDS: list[tuple[str, T.DataType]] = [
    ("summonerId", S),
    ("summonerName", S),
    ("leaguePoints", L),
    ("rank", S),
    ("wins", L),
    ("losses", L),
    ("veteran", B),
    ("inactive", B),
    ("freshBlood", B),
    ("hotStreak", B),
]

SUMMONERS = _struct(*LADDER_ENTRY_FIELDS, ("regDate", NTZ))

PROFILE_FIELDS: list[tuple[str, T.DataType]] = [
    ("puuid", S),
    ("id", S),
    ("accountId", S),
    ("name", S),
    ("profileIconId", L),
    ("summonerLevel", L),
    ("revisionDate", L),
]

SUMMONERS_PUUID = _struct(*PROFILE_FIELDS, ("regDate", NTZ))

# Profiles as the jobs keep them: the stored columns plus every other key of
# the profile documents, as text.  Files written without it read it as NULL.
SUMMONERS_PUUID_KEPT = _struct(*PROFILE_FIELDS, ("regDate", NTZ),
                               ("extra", T.MapType(S, S)))

# Header fields other than matchId and participants, in stored order.
HEADER_FIELDS: list[tuple[str, T.DataType]] = [
    ("gameCreation", L),
    ("gameDuration", L),
    ("gameEndTimestamp", L),
    ("gameId", L),
    ("gameMode", S),
    ("gameName", S),
    ("gameStartTimestamp", L),
    ("gameType", S),
    ("gameVersion", S),
    ("mapId", L),
    ("platformId", S),
    ("queueId", L),
]

MATCH_RESULT = _struct(("matchId", S), ("participants", S), *HEADER_FIELDS)

# Participant columns taken from a participant object or its challenges
# object (challenges win), in stored order.  The team columns follow.
PARTICIPANT_FIELDS: list[tuple[str, T.DataType]] = [
    ("puuid", S),
    ("summonerId", S),
    ("summonerName", S),
    ("participantId", L),
    ("teamId", L),
    ("championId", L),
    ("championName", S),
    ("teamPosition", S),
    ("individualPosition", S),
    ("lane", S),
    ("role", S),
    ("win", B),
    ("kills", L),
    ("deaths", L),
    ("assists", L),
    ("champLevel", L),
    ("goldEarned", L),
    ("totalMinionsKilled", L),
    ("visionScore", L),
    ("totalDamageDealtToChampions", L),
    ("totalDamageTaken", L),
    ("turretKills", L),
    ("inhibitorKills", L),
    ("pentaKills", L),
    ("firstBloodKill", B),
    ("firstTowerKill", B),
    ("perks", S),
    ("kda", D),
    ("gameLength", D),
    ("damagePerMinute", D),
    ("visionScorePerMinute", D),
    ("goldPerMinute", D),
    ("soloKills", L),
    ("quickSoloKills", L),
    ("soloBaronKills", L),
    ("killParticipation", D),
    ("playedChampSelectPosition", L),
]

TEAM_FIELDS: list[tuple[str, T.DataType]] = [
    ("bansChampionId", L),
    ("pickTurn", L),
    ("firstBaron", B),
    ("firstDragon", B),
    ("firstInhibitor", B),
    ("riftHerald", B),
]

MATCH_BY_SUMMONERS = _struct(("matchId", S), *PARTICIPANT_FIELDS, *TEAM_FIELDS)

API_RESPONSES = _struct(
    ("kind", S), ("key", S), ("status", T.IntegerType()), ("body", S), ("fetched_at", TS)
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "summoners": SUMMONERS,
    "summoners_puuid": SUMMONERS_PUUID,
    "match_result": MATCH_RESULT,
    "match_by_summoners": MATCH_BY_SUMMONERS,
    "api_responses": API_RESPONSES,
}

LADDER_BODY = _struct(
    ("leagueId", S),
    ("entries", T.ArrayType(_struct(*LADDER_ENTRY_FIELDS))),
)
