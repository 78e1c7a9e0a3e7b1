"""Graph, rating and prediction queries over the stored participant rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.operators import graph, model, rating
from riftlens.session import shared_root
from riftlens.sources import tables


def coplay_components(spark: SparkSession, folder: str) -> DataFrame:
    shared_root(spark)
    return graph.coplay_components(tables.participants(spark, folder))


def player_skill_ratings(spark: SparkSession, folder: str) -> DataFrame:
    shared_root(spark)
    return rating.player_skill_ratings(tables.participants(spark, folder))


def win_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.win_prediction_model(tables.participants(spark, folder))
