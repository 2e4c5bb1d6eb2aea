"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target in words. Dividing it by the source's size gives
the times each of its documents should be taken on average, say 1.4: once
for certain, and once more with probability 0.4. The cube method turns those
probabilities into yes or no without letting the totals drift: it takes three
undecided documents at a time, moves their probabilities along the one
direction that changes neither the expected number of documents nor the
expected number of words, and stops when one of them reaches 0 or 1.

The flight runs in blocks of a bounded size, so a source that holds most of
the corpus is spread over many tasks. A block leaves at most two documents
undecided, and ten that don't take part. Those of many blocks
form the next round's blocks, until one block is left per source. What that one
leaves is the landing problem, small enough to try every choice and take the
one that comes nearest to the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulus.llm.tables import WORD, table
from regulus.session import shared_folder, ship_package

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK = 1000
LANDING = 10

_UNIT = "id long, source string, size long, whole int, share double, block long, last boolean"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source with its size and its target; input columns ``source`` and ``size``.

    Sources in code point order, null last, get the weights in turn. They share
    the total size by weight, but no target exceeds ``repeats`` times the
    source's size; what is cut off goes to the others, again by weight. This is a
    water level: sources are filled in the order in which they run full, and
    the level is found at the first one that doesn't.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("full_at", "turn")
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("turn", F.row_number().over(names))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leveled = (
        per_source.withColumn("left_over", F.sum("source_size").over(everything) - F.sum("most").over(filling) + F.col("most"))
        .withColumn("level", F.col("left_over") / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.first(F.when(F.col("full_at") >= F.col("level"), F.col("level")), ignorenulls=True).over(everything))
    )
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return leveled.select("source", "source_size", "documents", target.alias("target"))


def fly(sizes: Sequence[int], shares: list[float], rng: random.Random) -> list[float]:
    """Move the shares to 0 or 1, all but two at most, keeping their sum and the sum of share times size."""
    undecided: list[int] = []
    for unit in range(len(shares)):
        undecided.append(unit)
        while len(undecided) == 3:
            a, b, c = undecided
            step = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(step):
                step = (1, -1, 0)
            up = min((1 - shares[k]) / s if s > 0 else -shares[k] / s for k, s in zip(undecided, step) if s)
            down = min(shares[k] / s if s > 0 else (shares[k] - 1) / s for k, s in zip(undecided, step) if s)
            move = up if rng.random() * (up + down) < down else -down
            for k, s in zip(undecided, step):
                shares[k] += move * s
                if shares[k] < 1e-9 or shares[k] > 1 - 1e-9:
                    shares[k] = float(round(shares[k]))
            undecided = [k for k in undecided if 0 < shares[k] < 1]
    return shares


def land(sizes: Sequence[int], shares: list[float]) -> list[float]:
    """Decide what the flight left open: all choices are tried, and the one nearest to both expected totals wins.

    The number of documents may be off by one at most where that can be had; the words decide next.
    """
    undecided = [k for k, share in enumerate(shares) if 0 < share < 1]
    if not undecided:
        return shares
    size, share = np.array([sizes[k] for k in undecided], float), np.array([shares[k] for k in undecided])
    choices = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    count_error = np.abs(choices.sum(1) - share.sum())
    best = np.lexsort((count_error, np.abs(choices @ size - share @ size), count_error > 1))[0]
    for k, x in zip(undecided, choices[best]):
        shares[k] = float(x)
    return shares


def _decide(block: pd.DataFrame) -> pd.DataFrame:
    # The order is fixed by content, so that reruns agree whatever the partitions were.
    block = block.sort_values(["size", "id"], ascending=False, kind="stable").reset_index(drop=True)
    sizes, shares = block["size"].tolist(), block["share"].tolist()
    rng = random.Random(f"{len(block)} {block['id'].iloc[0]} {sum(sizes)}")
    last = bool(block["last"].iloc[0])
    # Some documents of any size stay open for the landing: their many sums come close to any target.
    order = rng.sample(range(len(shares)), len(shares))[LANDING:]
    moved = fly([sizes[k] for k in order], [shares[k] for k in order], rng)
    for k, share in zip(order, moved):
        shares[k] = share
    block["share"] = land(sizes, shares) if last else shares
    return block


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document: columns ``id``, ``source`` and ``size`` in, ``copies`` and more out.

    Null ids and sources are values like any other; a null size counts as 0. A
    source without words has target 0 and takes none of its documents. Rows
    that repeat are decided one by one. Takes at most ``repeats`` copies.
    """
    spark = documents.sparkSession
    shared_folder(spark)
    ship_package(spark)
    documents = documents.select("id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")).checkpoint()
    targets = source_targets(documents, weights, repeats).checkpoint()
    same = documents["source"].eqNullSafe(targets["source"])
    times = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(repeats)))).otherwise(0.0)
    units = documents.join(targets, same).select(
        "id",
        documents["source"],
        "size",
        F.floor(times).cast("int").alias("whole"),
        (times - F.floor(times)).alias("share"),
        F.ceil(F.col("documents") / BLOCK).alias("blocks"),
    )
    blocks = targets.select(F.ceil(F.max("documents") / BLOCK)).first()[0] or 0
    open_units = units.withColumn("block", F.pmod(F.xxhash64("id", "size"), F.col("blocks"))).drop("blocks")
    decided = []
    while blocks:
        last = blocks == 1
        flown = (
            open_units.withColumn("last", F.lit(last))
            .groupBy("source", "block")
            .applyInPandas(_decide, _UNIT)
            .checkpoint()
        )
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        decided.append(flown.filter(~is_open))
        # a block leaves two documents undecided at most, and those kept for the landing
        blocks = 0 if last else -(-blocks * (LANDING + 2) // BLOCK)
        open_units = flown.filter(is_open).drop("last").withColumn("block", F.pmod("block", F.lit(blocks or 1)))
    out = decided[0] if decided else units.withColumn("share", F.lit(0.0))
    for more in decided[1:]:
        out = out.unionByName(more)
    copies = out.select("id", "source", "size", (F.col("whole") + F.col("share")).cast("int").alias("copies"))
    return copies.join(targets, copies["source"].eqNullSafe(targets["source"])).select(
        "id", copies["source"], "size", "source_size", "target", "copies"
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Every document as many times as the mix takes it, with its own columns; ids must be unique."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    plan = mix(documents.select(F.col("doc_id").alias("id"), "source", words.alias("size"))).filter("copies > 0")
    whole = documents.select(F.col("doc_id").alias("id"), F.struct("*").alias("document"))
    repeated = whole.join(plan.select("id", "copies"), "id").select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("document.*")


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """The words that the mix takes of every document, next to its source's size and target."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    docs = table(spark, source, "documents").select(F.col("doc_id").alias("id"), "source", words.alias("size"))
    return mix(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
