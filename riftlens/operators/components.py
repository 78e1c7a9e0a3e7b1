"""Connected components of a large graph by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest node it knows:
large-star for its larger neighbours, small-star for its smaller ones and
itself.  Every component ends as one star around its smallest node.  The links
never outnumber those of the input by more than its nodes, and the steps needed
grow with the logarithm of the component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.session import shared_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return (both.join(least, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(least, "src").where("dst > low").select(
        F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(least.withColumnRenamed("low", "dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    ``links`` has columns src and dst of one orderable type, in any direction;
    repeated links, links of a node to itself and links with NULL are harmless,
    though a node without any other link is not returned.  No links, no rows.
    """
    shared_root(links.sparkSession)  # names the folder that checkpoints go to
    links = (links.where("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    return (links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()))
