"""How busy the platforms are: games running at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000, 86_400_000


def concurrent_games(match_result: DataFrame) -> DataFrame:
    """Per platform and day on which games start: how many, the most running at once, and when first.

    Starts and ends become changes of the number of running games, which is
    their running sum.  Changes are summed per instant and per hour first: the
    sum over earlier hours gives the games carried into an hour, so a task
    only orders the instants of one hour.  Games without an end, or that end
    before they start, are left out.
    """
    start = F.coalesce("gameStartTimestamp", "gameCreation")
    end = F.coalesce("gameEndTimestamp", F.col("gameCreation") + 1000 * F.col("gameDuration"))
    games = (match_result.select("matchId", "platformId", start.alias("start"), end.alias("end")).distinct()
             .where("end > start"))
    changes = games.select("platformId", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
        # Games carried into a day count from its midnight on.
        F.struct((F.col("start") - F.pmod("start", F.lit(DAY))).alias("at"), F.lit(0).alias("change"),
                 F.lit(0).alias("started")))).alias("c")).select("platformId", "c.*")
    instants = (changes.groupBy("platformId", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
                .withColumn("hour", F.floor(F.col("at") / HOUR)))
    earlier = Window.partitionBy("of_platform").orderBy("of_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (instants.groupBy(F.col("platformId").alias("of_platform"), F.col("hour").alias("of_hour"))
               .agg(F.sum("change").alias("change"))
               .select("of_platform", "of_hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    within = Window.partitionBy("platformId", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = (instants.withColumn("within", F.sum("change").over(within))
               .join(carried, F.col("platformId").eqNullSafe(F.col("of_platform")) & (F.col("hour") == F.col("of_hour")))
               .withColumn("running", F.col("carried") + F.col("within"))
               .withColumn("day", F.date_from_unix_date(F.floor(F.col("at") / DAY).cast("int"))))
    best = F.max(F.struct("running", (-F.col("at")).alias("first")))
    return (running.groupBy("day", "platformId").agg(F.sum("started").alias("games"), best.alias("best"))
            .where("games > 0")
            .select("day", "platformId", "games", F.col("best.running").alias("peak"), (-F.col("best.first")).alias("peak_at")))
