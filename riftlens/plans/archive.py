"""The archive of landed responses: each stored once, split by kind and UTC day.

Jobs that need one kind and day read only that folder.  A run adds what has
landed since and is not archived yet, for whatever day it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.functions.columns import epoch_ms_date
from riftlens.plans.jobs import open_store
from riftlens.schemas import API_RESPONSES
from riftlens.sinks.store import TableStore
from riftlens.sources import tables
from riftlens.sources.responses import body_digest

ARCHIVE = "response_archive"
# Folder names can't be empty or NULL, so a folder is named after the kind with a mark before it.
SPLIT = ["kind_folder", "day"]
ARCHIVE_SCHEMA = T.StructType([
    *API_RESPONSES.fields, T.StructField("response_id", T.StringType()), T.StructField("body_bytes", T.LongType()),
    T.StructField("kind_folder", T.StringType()), T.StructField("day", T.DateType())])


def _identified(responses: DataFrame) -> DataFrame:
    """Responses with their place in the archive and an id that only equal responses share."""
    rest = F.to_json(F.struct("kind", "key", "status", F.unix_micros("fetched_at").alias("at")))
    return responses.select(
        *API_RESPONSES.fieldNames(),
        F.sha2(F.concat(rest, F.coalesce(body_digest(), F.lit(""))), 256).alias("response_id"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("body_bytes"),
        F.coalesce(F.concat(F.lit("kind-"), "kind"), F.lit("none")).alias("kind_folder"),
        epoch_ms_date(F.unix_millis("fetched_at")).alias("day"))


def archive_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """Add the responses that the archive lacks; returns those added, whole.

    Of the archive only ids are read, and only those of the kinds and days that
    ``responses`` touch.  A day's responses are spread over tasks by their size.
    """
    new = _identified(responses).dropDuplicates(["response_id"])
    if store.has(ARCHIVE):
        # One row per kind and day.
        touched = responses.select(
            F.coalesce(F.concat(F.lit("kind-"), "kind"), F.lit("none")).alias("kind_folder"),
            epoch_ms_date(F.unix_millis("fetched_at")).alias("day")).distinct()
        known = store.read(ARCHIVE, ARCHIVE_SCHEMA).join(F.broadcast(touched), SPLIT, "left_semi").select("response_id")
        new = new.join(known, "response_id", "left_anti")
    return store.append(ARCHIVE, new.hint("rebalance", *SPLIT), ARCHIVE_SCHEMA, SPLIT).select(*API_RESPONSES.fieldNames())


def archived_responses(store: TableStore, kind: str | None = None) -> DataFrame:
    """The archived responses with their ``day``; of one ``kind``, only its folders are read."""
    rows = store.read(ARCHIVE, ARCHIVE_SCHEMA)
    if kind is not None:
        rows = rows.where(F.col("kind_folder") == f"kind-{kind}")
    return rows.select(*API_RESPONSES.fieldNames(), "day")


def archive_summary(store: TableStore, responses: DataFrame) -> DataFrame:
    """Per kind and day of ``responses``: rows landed, and what the archive holds; reads no bodies."""
    landed = responses.groupBy("kind", epoch_ms_date(F.unix_millis("fetched_at")).alias("day")).agg(
        F.count("*").alias("rows_landed"))
    held = store.read(ARCHIVE, ARCHIVE_SCHEMA).groupBy(F.col("kind").alias("k"), F.col("day").alias("d")).agg(
        F.count("*").alias("responses"), F.count_distinct("key").alias("keys"), F.sum("body_bytes").alias("body_bytes"))
    same = F.col("kind").eqNullSafe(F.col("k")) & F.col("day").eqNullSafe(F.col("d"))
    return landed.join(held, same).select("kind", "day", "rows_landed", "responses", "keys", "body_bytes")


def landed_response_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all landed responses and summarise each kind and day."""
    store = open_store(spark, folder, "landed_response_archive")
    responses = tables.responses(spark, folder)
    archive_responses(store, responses)
    return archive_summary(store, responses)
