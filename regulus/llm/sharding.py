"""Sharding by weighted rendezvous hashing.

Every shard draws a score for a record from the hash of the record's key and
the shard's number, and the highest score takes the record. The draws of the
other shards don't change when a shard is added, so a new shard only takes
records into itself, and about as many as its weight entitles it to.

The choice is an expression on the key alone: no shuffle, no state, and the
same answer in every run and on every executor. Only the numbering of the
records within a shard shuffles, and it moves keys, not texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulus.llm.tables import table

SHARDS = 16

# Numbering is done in so many pieces per shard, so that no task ever orders a whole shard.
PIECES = 4096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) whose weighted draw for the key is highest.

    A null key is a key like any other: all records without a key share a shard.
    A shard of weight 0 takes nothing as long as another one has weight.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one at least must be above 0")

    def draw(weight: Column, shard: Column) -> Column:
        # 53 bits of the hash as a number between 0 and 1, both excluded
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-weight / F.ln(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw))["shard"]


def number_within_shards(records: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``: the record's place within its shard, gapless from 0.

    The key's hash cuts each shard into pieces. Each piece numbers its own
    records, and the record counts of the pieces before it are added. The
    resulting order is as good as random and the same in every run. Records
    that share a key share a piece; their order among themselves is open.
    """
    piece = F.pmod(F.xxhash64(F.col(key), F.lit("piece")), F.lit(PIECES))
    cut = records.withColumn("_piece", piece)
    earlier = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(shard, "_piece").count().select(
        shard, "_piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(shard, "_piece").orderBy(key)
    return (
        cut.withColumn("_place", F.row_number().over(within))
        .join(offsets, [shard, "_piece"])
        .withColumn(slot, F.col("_before") + F.col("_place") - 1)
        .drop("_piece", "_place", "_before")
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Shard, place within it and checksum of every document, and its shard after one more is added.

    A document weighs the UTF-8 bytes of its text plus 1. A null text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * SHARDS).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).cast("int").alias("grown_shard"),
    )
    return number_within_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint"), "grown_shard"
    )
