"""Resolve not-modified captures of a web archive to the responses they stand for.

A capture with status 304 has no body: it says that the page was unchanged.
Each is matched to the latest earlier full response of the same canonical URL;
its validators are checked against that response, and the headers it may
update are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields that describe the stored body or one connection; a 304 never replaces them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-authentication-info", "te", "trailer",
                 "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, then path and query; no fragment.

    http and https addresses of one page are the same.  Text that is no web
    address stays as it is.
    """
    parts = r"^\s*(?i:https?)://(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]+)(?::(\d*))?([^?#]*)(\?[^#]*)?"
    host, port = F.lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    path, query = F.regexp_extract(url, parts, 3), F.regexp_extract(url, parts, 4)
    return F.when(host == "", url).otherwise(F.concat(
        host, F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path == "", "/").otherwise(path), F.when(query == "?", "").otherwise(query)))


def lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only by case, one is kept."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.map_values(
        F.map_filter(headers, lambda k, v: F.lower(k) == n)), 1)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per not-modified capture.

    ``records`` has record_id, url, fetched_at, status, headers (a map) and
    body.  Returns record_id, url, fetched_at, refers_to (record_id of the
    latest strictly earlier response with status 200 and a body), outcome,
    headers and body_sha256.  Outcomes: ``confirmed``; ``unchecked`` when the
    two share no validator; ``changed`` when entity tags differ (weak ones
    compare equal to strong ones), or, without tags, modification dates;
    ``missing`` without any earlier response.  Only confirmed and unchecked
    captures get merged headers and a body digest.

    Captures without url or time are missing; NULL headers are empty; equal
    times resolve to the larger record_id; repeated captures are resolved
    each; other columns are ignored.

    An address with very many captures is handled day by day: each day's last
    response is carried forward to later days.
    """
    headers = lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    rows = (records.where(full | (F.col("status") == 304))
            .select("record_id", "url", "fetched_at", "status", canonical_url(F.col("url")).alias("page"),
                    F.to_date("fetched_at").alias("day"), headers.alias("headers"),
                    F.when(full, F.sha2("body", 256)).alias("body_sha256")))
    rows = rows.withColumn("response", F.when(
        (F.col("status") == 200) & F.col("page").isNotNull() & F.col("fetched_at").isNotNull(),
        F.struct("fetched_at", "record_id", "headers", "body_sha256")))
    within = (Window.partitionBy("page", "day").orderBy("fetched_at", F.desc("status"), "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    days = (rows.groupBy("page", "day").agg(F.max_by("response", F.struct(
        F.col("response").isNotNull(), "fetched_at", "record_id")).alias("last")))
    carried = days.select("page", "day", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = (rows.withColumn("today", F.last("response", ignorenulls=True).over(within))
             .where("status = 304")
             .join(carried.withColumnsRenamed({"page": "of_page", "day": "of_day"}),
                   (F.col("page") == F.col("of_page")) & (F.col("day") == F.col("of_day")), "left")
             .withColumn("stored", F.coalesce("today", "before")))

    def both(name: str) -> tuple[Column, Column]:
        new, old = (F.element_at(F.col(c), name) for c in ("headers", "stored.headers"))
        return F.regexp_replace(new, "^W/", ""), F.regexp_replace(old, "^W/", "")

    tag, date = both("etag"), both("last-modified")
    same = F.coalesce(tag[0] == tag[1], date[0] == date[1])
    outcome = (F.when(F.col("stored").isNull() | F.col("page").isNull() | F.col("fetched_at").isNull(), "missing")
               .when(same, "confirmed").when(~same, "changed").otherwise("unchecked"))
    update = F.map_filter("headers", lambda k, v: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("stored.headers", lambda k, v: ~F.map_contains_key(update, k)), update)
    usable = F.col("outcome").isin("confirmed", "unchecked")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", F.when(F.col("outcome") != "missing", F.col("stored.record_id")).alias("refers_to"),
        "outcome", F.when(usable, merged).alias("headers"),
        F.when(usable, F.col("stored.body_sha256")).alias("body_sha256"))


def with_bodies(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Usable captures as full responses: their merged headers with the stored body."""
    bodies = records.where("status = 200").select(F.col("record_id").alias("refers_to"), "body").dropDuplicates(["refers_to"])
    return resolved.where(F.col("outcome").isin("confirmed", "unchecked")).join(bodies, "refers_to")
