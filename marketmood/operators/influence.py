"""Influence of people in a network of reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.session import checkpoint_dir

DAMPING = 0.85
# Steps between two checkpoints, and the relative change that ends the search.
STEPS, TOLERANCE = 4, 1e-6


def influence(shares: DataFrame, people: DataFrame) -> DataFrame:
    """``person`` and ``influence``: who is reposted by people of influence; all add up to 1.

    ``shares`` has one row per pair of people, ``reposter`` and ``person``, with
    the ``share`` of the reposter's reposts that are of the person. Each passes
    on its influence by these shares, damped. Those who repost nobody pass
    theirs on to all alike, which only scales every value equally, so it is
    left to the final division by the sum.
    """
    checkpoint_dir(people.sparkSession)
    scores = people.select("person", F.lit(1.0).alias("score"), F.lit(0.0).alias("previous"))
    while True:
        for _ in range(STEPS):
            passed = (shares.join(scores.select(F.col("person").alias("reposter"), "score"), "reposter")
                      .groupBy("person").agg(F.sum(F.col("share") * F.col("score")).alias("passed")))
            scores = scores.join(passed, "person", "left").select(
                "person", (1 + DAMPING * F.coalesce("passed", F.lit(0.0))).alias("score"), F.col("score").alias("previous"))
        scores = scores.checkpoint()
        change, total = scores.agg(F.max(F.col("score") / F.col("previous") - 1), F.sum("score")).first()
        if change is None or change < TOLERANCE:
            return scores.select("person", (F.col("score") / F.lit(total)).alias("influence"))
