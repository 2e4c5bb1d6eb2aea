"""Casino game summary: per day and game, players, plays, stakes, wins, tax, refunds, revenue.

The daily report is the one-day case of the range job, so a backfill over a
month gives exactly the rows of thirty daily runs. Distinct player counts are
computed in two aggregation steps (player level, then game level), which
avoids the row copies Spark's ``Expand`` makes for two distinct aggregates
and lets both steps combine partially on the map side; the hot game that
holds a third of the rows is therefore reduced before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import as_date
from regulus.plans import defaults
from regulus.schemas import MONEY_SUM
from regulus.sources.tables import read_table

SUMMARY_COLUMNS = (
    "summary_date",
    "game_name",
    "player_cnt",
    "free_player_cnt",
    "games_played_cnt",
    "stake_amt",
    "base_win_amt",
    "tax_player_income_amt",
    "refund_amt",
    "revenue_amt",
)

# Report measure <- source column, summed.
_SUMS = (
    ("games_played_cnt", "total_bet_qty"),
    ("stake_amt", "total_bet_amt"),
    ("base_win_amt", "total_payout"),
    ("tax_player_income_amt", "withheld_tax_amt"),
    ("refund_amt", "cancelled_bet_amt"),
    ("revenue_amt", "ggr"),
)


def casino_player_totals(rows: DataFrame) -> DataFrame:
    """Per (summary_date, game_name, profile_id): a free-play flag and the six sums."""
    return rows.groupBy("summary_date", "game_name", "profile_id").agg(
        F.max(F.col("free_bet_qty") > 0).alias("_free"),
        *[F.sum(src).alias(name) for name, src in _SUMS],
    )


def casino_game_totals(per_player: DataFrame) -> DataFrame:
    """Per (summary_date, game_name) report row from player-level totals."""
    out = per_player.groupBy("summary_date", "game_name").agg(
        F.count("profile_id").alias("player_cnt"),
        F.count(F.when(F.col("_free") & F.col("profile_id").isNotNull(), True)).alias(
            "free_player_cnt"
        ),
        *[F.sum(name).alias(name) for name, _ in _SUMS],
    )
    return out.select(
        "summary_date",
        "game_name",
        "player_cnt",
        "free_player_cnt",
        F.col("games_played_cnt").cast("bigint").alias("games_played_cnt"),
        *[F.col(name).cast(MONEY_SUM).alias(name) for name, _ in _SUMS[1:]],
    )


def summarize_casino(rows: DataFrame) -> DataFrame:
    """Per (summary_date, game_name) totals of already-filtered casino rows."""
    return casino_game_totals(casino_player_totals(rows))


def casino_summary_between(casino_kpi: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Casino summary rows for every day from ``first`` to ``last`` and game present that day."""
    rows = casino_kpi.where(F.col("summary_date").between(F.lit(first), F.lit(last)))
    return summarize_casino(rows)


def casino_summary_for_day(casino_kpi: DataFrame, report_date: dt.date) -> DataFrame:
    """Casino summary for report day D: one row per game_name (exact text, null its own group)."""
    return casino_summary_between(casino_kpi, report_date, report_date)


def casino_summary_range(
    spark: SparkSession,
    source: str,
    first: dt.date | str = defaults.PERIOD_START,
    last: dt.date | str = defaults.PERIOD_END,
) -> DataFrame:
    """Casino report table for every day and game of a date range, in one job."""
    return casino_summary_between(read_table(spark, source, "casino_kpi"), as_date(first), as_date(last))


def casino_summary_table(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE
) -> DataFrame:
    """Casino report table for one day, without delivering documents."""
    return casino_summary_for_day(read_table(spark, source, "casino_kpi"), as_date(report_date))


# Flat movements of the casino report, in the order they are rendered:
# (seq, transType, fundsType, measure).
CASINO_MOVEMENTS = (
    (1, "RRI_wager", "RRI_realMoney", "stake_amt"),
    (2, "RRI_baseGameWin", "RRI_realMoney", "base_win_amt"),
)


def movements_of(summary: DataFrame, keys: list[str], spec, currency_code: str) -> DataFrame:
    """Unpivot report measures into one movement row per (key, seq); nulls stay null."""
    entries = F.array(
        *[
            F.struct(
                F.lit(seq).cast("int").alias("seq"),
                F.lit(trans).alias("trans_type"),
                F.lit(funds).alias("funds_type"),
                F.col(measure).cast(MONEY_SUM).alias("trans_amt"),
            )
            for seq, trans, funds, measure in spec
        ]
    )
    return summary.select(*keys, F.inline(entries)).select(
        *keys,
        "seq",
        F.lit("RRI_online").alias("trans_class"),
        "trans_type",
        "funds_type",
        "trans_amt",
        F.lit(currency_code).alias("currency_code"),
    )


def casino_movements(
    spark: SparkSession,
    source: str,
    report_date: dt.date | str = defaults.REPORT_DATE,
    currency_code: str = "XXX",
) -> DataFrame:
    """Flat game movements of the casino report: a real-money wager and a win per game."""
    summary = casino_summary_table(spark, source, report_date)
    return movements_of(summary, ["summary_date", "game_name"], CASINO_MOVEMENTS, currency_code)
