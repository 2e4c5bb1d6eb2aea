"""Bet and bet-leg jobs: legs per day and sport, orphan slips, KPI reconciliation.

Slips are joined to bets on bet_id (an equi-join Spark plans as a sort-merge
or, when one side is small at run time, a broadcast join). Bets with no slip
are counted from a per-bet slip count instead of a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import calendar_day
from regulus.sources.tables import read_table


def bet_legs_by_day(bet: DataFrame, bet_slip: DataFrame) -> DataFrame:
    bets = bet.where(F.col("created").isNotNull()).select(
        "bet_id", calendar_day("created").alias("bet_day")
    )
    per_bet = bet_slip.where(F.col("bet_id").isNotNull()).groupBy("bet_id").agg(
        F.count(F.lit(1)).alias("_slips"), F.sum("total_games").alias("_legs")
    )
    joined = bets.join(per_bet, "bet_id", "left")
    return joined.groupBy("bet_day").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count(F.when(F.col("_slips").isNull(), True)).alias("bets_without_slip"),
        F.coalesce(F.sum("_slips"), F.lit(0)).cast("bigint").alias("slips"),
        F.sum("_legs").cast("bigint").alias("legs"),
    )


def daily_bet_legs(spark: SparkSession, source: str) -> DataFrame:
    """Per day of bet creation: bets, bets without legs, slips and legs, over all history."""
    return bet_legs_by_day(read_table(spark, source, "bet"), read_table(spark, source, "bet_slip"))


def legs_by_sport(bet: DataFrame, bet_slip: DataFrame) -> DataFrame:
    bets = bet.where(F.col("created").isNotNull()).select(
        "bet_id", calendar_day("created").alias("bet_day")
    )
    joined = bet_slip.select("bet_id", "sport", "total_games").join(bets, "bet_id", "inner")
    return joined.groupBy("bet_day", "sport").agg(
        F.count_distinct("bet_id").alias("bets"),
        F.count(F.lit(1)).alias("slips"),
        F.sum("total_games").cast("bigint").alias("legs"),
    )


def legs_by_sport_day(spark: SparkSession, source: str) -> DataFrame:
    """Per day of bet creation and sport: bets, slips and legs."""
    return legs_by_sport(read_table(spark, source, "bet"), read_table(spark, source, "bet_slip"))


def orphan_slips(bet: DataFrame, bet_slip: DataFrame) -> DataFrame:
    known = bet.select("bet_id")
    slips = bet_slip.select("slip_id", "bet_id", "total_games", "sport")
    # Null bet_ids never match; they bypass the join so they cannot pile into one task.
    unkeyed = slips.where(F.col("bet_id").isNull())
    keyed = slips.where(F.col("bet_id").isNotNull()).join(known, "bet_id", "left_anti")
    return keyed.select("slip_id", "bet_id", "total_games", "sport").unionByName(unkeyed)


def orphan_bet_slips(spark: SparkSession, source: str) -> DataFrame:
    """Bet slips whose bet does not exist, which the daily leg count ignores."""
    return orphan_slips(read_table(spark, source, "bet"), read_table(spark, source, "bet_slip"))


def bet_reconciliation(sportsbook_kpi: DataFrame, bet: DataFrame) -> DataFrame:
    kpi = (
        sportsbook_kpi.where(F.col("summary_date").isNotNull())
        .groupBy(calendar_day("summary_date").alias("bet_day"))
        .agg(F.sum("total_bet_qty").alias("kpi_bets"))
    )
    table = (
        bet.where(F.col("created").isNotNull())
        .groupBy(calendar_day("created").alias("bet_day"))
        .agg(F.count(F.lit(1)).alias("table_bets"))
    )
    joined = kpi.join(table, "bet_day", "full")
    kpi_bets = F.coalesce(F.col("kpi_bets"), F.lit(0)).cast("bigint")
    table_bets = F.coalesce(F.col("table_bets"), F.lit(0)).cast("bigint")
    return joined.select(
        "bet_day",
        kpi_bets.alias("kpi_bets"),
        table_bets.alias("table_bets"),
        (kpi_bets - table_bets).alias("difference"),
    )


def kpi_bet_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per day, bets counted by the sportsbook summary against rows of the bet table."""
    return bet_reconciliation(read_table(spark, source, "sportsbook_kpi"), read_table(spark, source, "bet"))
