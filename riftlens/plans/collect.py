"""Queries over the landed API responses (and the stored tables they are checked against)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.operators import collection, documents
from riftlens.plans.jobs import open_store, quarantine_documents
from riftlens.sources import responses as resp
from riftlens.sources import tables


def response_triage(spark: SparkSession, folder: str) -> DataFrame:
    return resp.response_triage(tables.responses(spark, folder))


def ladder_entries(spark: SparkSession, folder: str) -> DataFrame:
    return resp.ladder_entries(tables.responses(spark, folder))


def player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return resp.player_profiles(tables.responses(spark, folder))


def match_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    return resp.match_id_lists(tables.responses(spark, folder))


def match_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    return collection.match_fetch_plan(tables.responses(spark, folder),
                                       tables.match_result(spark, folder))


def seen_matches(spark: SparkSession, folder: str) -> DataFrame:
    return collection.seen_matches(tables.responses(spark, folder),
                                   tables.match_result(spark, folder))


def validate_match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid accepted match responses with reasons; the documents go whole to quarantine."""
    responses = tables.responses(spark, folder)
    checked = documents.checked_documents(responses)
    quarantine_documents(open_store(spark, folder, "validate_match_documents"), responses, checked)
    return documents.validate_match_documents(responses, checked)


def match_header(spark: SparkSession, folder: str) -> DataFrame:
    return documents.match_header(documents.chosen_documents(tables.responses(spark, folder)))


def participant_facts(spark: SparkSession, folder: str) -> DataFrame:
    return documents.participant_facts(
        documents.chosen_documents(tables.responses(spark, folder)))
