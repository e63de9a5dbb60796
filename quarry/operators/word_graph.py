"""Importance of words in the graph of which word follows which.

A random reader goes from a word to one that follows it, as often as it does in
the corpus, and with a chance of 0.15 (or after a word that nothing follows) to
any word. A word's rank is the share of time spent there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.words import bigram_count, words
from quarry.session import fresh_dir

DAMPING = 0.85
#: The solution is reached when no rank changes by a larger part of itself in one step. As changes
#: shrink by a factor of 0.85 or less, what is missing then is at most six times as much.
TOLERANCE = 5e-4
#: Steps taken in one Spark job, and in all before the search is given up.
STEPS_AT_ONCE, MOST_STEPS = 5, 200


def _next(x: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One step: ``id, x``. Edges are many, so the words' values are hashed and the edges are not sorted."""
    flow = edges.join(x.withColumnRenamed("id", "source").hint("shuffle_hash"), "source")
    flow = flow.select(F.col("target").alias("id"), (F.lit(DAMPING) * F.col("x") * F.col("share")).alias("x"))
    return nodes.select("id", F.lit(1.0).alias("x")).unionByName(flow).groupBy("id").agg(F.sum("x").alias("x"))


def _best_mix(products: list[list[float]]) -> list[float]:
    """The parts, adding up to 1, in which to mix steps so that the least change remains.

    ``products`` holds the products of the steps' changes with one another.
    """
    parts = np.linalg.lstsq(np.array(products), np.ones(len(products)), rcond=1e-13)[0]
    return (parts / parts.sum()).tolist()


def ranks(spark: SparkSession, lines: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The rank of every non-empty token of ``lines``: ``word, rank``. Ranks add up to 1.

    All words are reached at random equally often, so ranks are in proportion to
    the solution of x = 1 + 0.85 * (what flows in), whatever part of the flow
    ends at words without a successor. It is approached step by step, starting
    from how often words follow others. Every few steps are written to the shared
    folder, so a lost executor costs no more than those, and plans don't grow.
    The next steps start from the mix of these that comes closest to the solution
    (reduced rank extrapolation), which takes less than half of the steps.
    """
    store = fresh_dir(spark, "word_graph")
    pairs = bigram_count(lines).filter((F.col("first") != "") & (F.col("second") != ""))
    pairs.write.parquet(f"{store}/pairs")
    pairs = spark.read.parquet(f"{store}/pairs")
    leaving = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("leaving"))
    arriving = pairs.groupBy(F.col("second").alias("word")).agg(F.sum("n").alias("arriving"))
    nodes = words(lines).filter("word != ''").distinct().join(leaving, "word", "left").join(arriving, "word", "left")
    nodes.fillna(0, ["arriving"]).withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{store}/nodes")
    nodes = spark.read.parquet(f"{store}/nodes")
    size = nodes.agg(F.count(F.lit(1)).alias("words"), F.sum("arriving").alias("pairs")).first()
    if not size.words:
        return spark.createDataFrame([], "word string, rank double")
    sources = nodes.select(F.col("word").alias("first"), F.col("id").alias("source"), "leaving").hint("shuffle_hash")
    targets = nodes.select(F.col("word").alias("second"), F.col("id").alias("target")).hint("shuffle_hash")
    edges = pairs.join(sources, "first").join(targets, "second").select("source", "target", (F.col("n") / F.col("leaving")).alias("share"))
    edges.write.parquet(f"{store}/edges")
    edges = spark.read.parquet(f"{store}/edges")
    usual = DAMPING / (1 - DAMPING) * size.words / max(size.pairs, 1)
    x, change, step = nodes.select("id", (1 + F.col("arriving") * F.lit(usual)).alias("x")), 1.0, 0
    xs = [F.col(f"x{i}") for i in range(STEPS_AT_ONCE + 1)]
    changes = [(now - old) / xs[-1] for old, now in zip(xs, xs[1:])]
    products = F.array(*[F.array(*[F.sum(a * b) for b in changes]) for a in changes])
    while change > tolerance:
        if step >= MOST_STEPS:
            raise RuntimeError(f"ranks still change by {change} after {step} steps")
        steps = x.withColumnRenamed("x", "x0")
        for i in range(1, STEPS_AT_ONCE + 1):
            x = _next(x, nodes, edges)
            steps = steps.join(x.withColumnRenamed("x", f"x{i}"), "id")
        steps.write.parquet(f"{store}/x{step}")
        steps = spark.read.parquet(f"{store}/x{step}")
        total = steps.agg(F.max(F.abs(changes[-1])).alias("change"), F.sum(xs[-1]).alias("sum"), products.alias("products")).first()
        change, step = total.change, step + STEPS_AT_ONCE
        if change > tolerance:
            mix = sum(F.lit(part) * now for part, now in zip(_best_mix(total.products), xs[1:]))
            x = steps.select("id", F.greatest(mix, F.lit(1.0)).alias("x"))  # no solution is below 1
    return steps.join(nodes, "id").select("word", (xs[-1] / F.lit(total.sum)).alias("rank"))
