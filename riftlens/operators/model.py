"""Win prediction from both teams' champions by position.

Each match becomes one example seen from the first team (teamId 100): for
every (position, champion) of that team the feature is +1, for the other
team's -1, and the label is whether the first team won.  The feature space
is the distinct (position, champion) pairs, a few hundred columns, so the
examples are small dense vectors and a logistic regression is trained with
Spark ML's distributed optimizer.  Matches are split into training and
held-out sets by a hash of the match id, so the split is stable.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import POSITIONS
from riftlens.operators.matches import distinct_rows

FIRST_TEAM = 100
HOLDOUT_PERCENT = 20
REG = 0.1


def pick_vocabulary(rows: DataFrame) -> DataFrame:
    """Feature index of every (position, champion) pair; one row per pair."""
    pairs = rows.select("teamPosition", "championId").distinct()
    # At most five positions times the champion pool: a small table.
    w = Window.orderBy("teamPosition", "championId")
    return pairs.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def match_examples(participants: DataFrame) -> tuple[DataFrame, int]:
    """One row per two-team match: matchId, label, features, heldout; and the feature count."""
    rows = (distinct_rows(participants, ["teamId", "teamPosition", "championId", "win"])
            .where(F.col("teamPosition").isin(POSITIONS)))
    vocab = pick_vocabulary(rows).persist()
    size = vocab.count()
    signed = rows.join(F.broadcast(vocab), ["teamPosition", "championId"]).select(
        "matchId", "idx",
        F.when(F.col("teamId") == FIRST_TEAM, 1.0).otherwise(-1.0).alias("v"),
        F.when(F.col("teamId") == FIRST_TEAM, F.col("win").cast("double")).alias("y"))
    per = signed.groupBy("matchId", "idx").agg(F.sum("v").alias("v"), F.max("y").alias("y"))
    ex = per.groupBy("matchId").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "v"))).alias("m"),
        F.max("y").alias("label"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    out = ex.where(F.col("label").isNotNull()).select(
        "matchId", "label", array_to_vector(dense).alias("features"),
        (F.pmod(F.xxhash64("matchId"), F.lit(100)) < HOLDOUT_PERCENT).alias("heldout"))
    return out, size


def train(examples: DataFrame, reg: float = REG) -> LogisticRegressionModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=100)
    return lr.fit(examples.where(~F.col("heldout")))


def win_prediction_model(participants: DataFrame) -> DataFrame:
    """Every two-team match scored: the first team's predicted win chance and the result."""
    examples, _ = match_examples(participants)
    examples = examples.persist()
    model = train(examples)
    scored = model.transform(examples)
    return scored.select(
        "matchId", F.lit(FIRST_TEAM).cast("long").alias("teamId"),
        vector_to_array("probability")[1].alias("win_probability"),
        F.col("label").cast("boolean").alias("won"), "heldout")


def heldout_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy of the 0.5-threshold prediction on held-out and training matches."""
    right = ((F.col("win_probability") >= 0.5) == F.col("won")).cast("double")
    return scored.groupBy("heldout").agg(F.avg(right).alias("accuracy"),
                                         F.count(F.lit(1)).alias("matches"))
