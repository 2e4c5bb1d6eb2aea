"""Fixed-odds (sportsbook) summary: one row per day with players, bets, legs and money.

Both sides are aggregated to one row per day before they meet, so bet legs
never multiply KPI money: the KPI rows become per-day totals, and bets joined
to their slips become per-day leg counts. The two per-day tables are tiny and
Spark broadcasts one of them at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import as_date, between_days, calendar_day
from regulus.plans import defaults
from regulus.plans.casino import movements_of
from regulus.schemas import MONEY_SUM
from regulus.sources.tables import read_table

_SUMS = (
    ("bets_placed_cnt", "total_bet_qty"),
    ("stake_amt", "total_to"),
    ("free_stake_amt", "free_to"),
    ("refund_amt", "cancelled_to"),
    ("base_win_amt", "total_payout"),
    ("tax_player_income_amt", "withheld_tax"),
    ("revenue_amt", "ggr"),
    ("cash_wager_amt", "cash_to"),
    ("cash_win_amt", "cash_payout"),
    ("bonus_wager_amt", "total_bonus_to"),
    ("bonus_win_amt", "bonus_payout"),
)

SUMMARY_COLUMNS = (
    "summary_date",
    "player_cnt",
    "bets_placed_cnt",
    "games_played_cnt",
    *[name for name, _ in _SUMS[1:]],
)


def kpi_player_totals(rows: DataFrame) -> DataFrame:
    """Per (summary_date, profile_id): the eleven KPI sums (summary_date already a date)."""
    return rows.groupBy("summary_date", "profile_id").agg(*[F.sum(src).alias(name) for name, src in _SUMS])


def kpi_day_totals(per_player: DataFrame) -> DataFrame:
    """Per summary_date: distinct players and the eleven sums, from player-level totals."""
    out = per_player.groupBy("summary_date").agg(
        F.count("profile_id").alias("player_cnt"), *[F.sum(name).alias(name) for name, _ in _SUMS]
    )
    return out.select(
        "summary_date",
        "player_cnt",
        F.col("bets_placed_cnt").cast("bigint").alias("bets_placed_cnt"),
        *[F.col(name).cast(MONEY_SUM).alias(name) for name, _ in _SUMS[1:]],
    )


def kpi_daily_totals(sportsbook_kpi: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per calendar day of summary_date: distinct players and the eleven sums."""
    rows = sportsbook_kpi.where(between_days("summary_date", first, last)).withColumn(
        "summary_date", calendar_day("summary_date")
    )
    return rows.groupBy("summary_date").agg(
        F.count_distinct("profile_id").alias("player_cnt"),
        *[F.sum(src).alias(name) for name, src in _SUMS],
    )


def daily_legs(bet: DataFrame, bet_slip: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day of bet creation: the sum of total_games over the slips of that day's bets."""
    bets = bet.where(between_days("created", first, last)).select(
        "bet_id", calendar_day("created").alias("summary_date")
    )
    slips = bet_slip.select("bet_id", "total_games")
    return (
        bets.join(slips, "bet_id", "inner")
        .groupBy("summary_date")
        .agg(F.sum("total_games").alias("games_played_cnt"))
    )


def fixed_odds_summary_between(
    sportsbook_kpi: DataFrame, bet: DataFrame, bet_slip: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    kpi = kpi_daily_totals(sportsbook_kpi, first, last)
    legs = daily_legs(bet, bet_slip, first, last)
    joined = kpi.join(legs, "summary_date", "left")
    return joined.select(
        "summary_date",
        "player_cnt",
        F.col("bets_placed_cnt").cast("bigint").alias("bets_placed_cnt"),
        F.col("games_played_cnt").cast("bigint").alias("games_played_cnt"),
        *[F.col(name).cast(MONEY_SUM).alias(name) for name, _ in _SUMS[1:]],
    )


def fixed_odds_summary_range(
    spark: SparkSession,
    source: str,
    first: dt.date | str = defaults.PERIOD_START,
    last: dt.date | str = defaults.PERIOD_END,
) -> DataFrame:
    """Sportsbook report table for every day of a range that has KPI rows."""
    return fixed_odds_summary_between(
        read_table(spark, source, "sportsbook_kpi"),
        read_table(spark, source, "bet"),
        read_table(spark, source, "bet_slip"),
        as_date(first),
        as_date(last),
    )


def fixed_odds_summary_table(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE
) -> DataFrame:
    """Sportsbook report table for one day, without delivering documents."""
    day = as_date(report_date)
    return fixed_odds_summary_range(spark, source, day, day)


# Movements of the sportsbook report in rendered order: (seq, transType, fundsType, measure).
FIXED_ODDS_MOVEMENTS = (
    (1, "RRI_wager", "RRI_realMoney", "cash_wager_amt"),
    (2, "RRI_baseGameWin", "RRI_realMoney", "cash_win_amt"),
    (3, "RRI_wager", "RRI_bonusMoney", "bonus_wager_amt"),
    (4, "RRI_baseGameWin", "RRI_bonusMoney", "bonus_win_amt"),
    (5, "RRI_refund", "RRI_realMoney", "refund_amt"),
)


def fixed_odds_movements(
    spark: SparkSession,
    source: str,
    report_date: dt.date | str = defaults.REPORT_DATE,
    currency_code: str = "XXX",
) -> DataFrame:
    """Flat movements of the sportsbook report: cash and bonus wagers and wins, and refunds."""
    summary = fixed_odds_summary_table(spark, source, report_date)
    return movements_of(summary, ["summary_date"], FIXED_ODDS_MOVEMENTS, currency_code)
