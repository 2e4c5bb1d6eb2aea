"""Player ledger jobs: activity report, balances, balance series and ledger reviews.

Balances are recomputed from the whole cashier ledger, as the activity
report requires: every (profile_id, payment_method) pair ever seen is
reported, including dormant pairs and pairs with only future-dated rows. All
periods come out of one conditional aggregation, so the ledger is scanned and
shuffled once; map-side partial aggregation collapses the house accounts that
hold a large share of rows before the shuffle. Pairs are grouped exactly,
with null player or method as groups of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from regulus.functions.dates import as_date, calendar_day
from regulus.functions.money import zero_if_null
from regulus.functions.text import spelling_normal_form
from regulus.plans import defaults
from regulus.schemas import BALANCE, MONEY_SUM
from regulus.session import ship_package
from regulus.sources.tables import read_table

PAIR = ["profile_id", "payment_method"]

ACTIVITY_COLUMNS = (
    "profile_id",
    "payment_method",
    "registration_date",
    "opening_balance",
    "closing_balance",
    "deposit_amt",
    "withdrawal_amt",
    "activity_date",
)


def _net() -> F.Column:
    return zero_if_null("deposit_amt") - zero_if_null("withdrawal_amt")


def _sum_when(cond: F.Column, value: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def ledger_positions(cashier: DataFrame, report_date: dt.date, nulls: str = "zero") -> DataFrame:
    """Per pair: opening and closing balance and the day's movements for day D.

    ``nulls='zero'`` counts null amounts as 0 before subtracting.
    ``nulls='propagate'`` keeps the original behaviour: a period's deposit
    and withdrawal totals are sums of non-null values (null when there are
    none) and the balance is 0 when either total is null.
    """
    d = F.col("summary_date")
    day = F.lit(report_date)
    before = d <= F.lit(report_date - dt.timedelta(days=1))
    through = d <= day
    on_day = d == day
    aggs = [
        _sum_when(on_day, zero_if_null("deposit_amt")).cast(MONEY_SUM).alias("deposit_amt"),
        _sum_when(on_day, zero_if_null("withdrawal_amt")).cast(MONEY_SUM).alias("withdrawal_amt"),
        F.max(on_day).alias("_active"),
    ]
    if nulls == "zero":
        aggs += [
            _sum_when(before, _net()).cast(BALANCE).alias("opening_balance"),
            _sum_when(through, _net()).cast(BALANCE).alias("closing_balance"),
        ]
    elif nulls == "propagate":
        def period_balance(cond: F.Column) -> F.Column:
            deposits = F.sum(F.when(cond, F.col("deposit_amt")))
            withdrawals = F.sum(F.when(cond, F.col("withdrawal_amt")))
            return F.coalesce(deposits - withdrawals, F.lit(0)).cast(BALANCE)

        aggs += [
            period_balance(before).alias("opening_balance"),
            period_balance(through).alias("closing_balance"),
        ]
    else:
        raise ValueError(f"nulls must be 'zero' or 'propagate', not {nulls!r}")
    return cashier.groupBy(*PAIR).agg(*aggs)


def player_activity(
    cashier: DataFrame, player_dim: DataFrame, report_date: dt.date, nulls: str = "zero"
) -> DataFrame:
    """The activity report table for day D (see :func:`ledger_positions`)."""
    positions = ledger_positions(cashier, report_date, nulls)
    players = player_dim.select("profile_id", "registration_date")
    joined = positions.join(players, "profile_id", "left")
    activity_date = F.when(F.col("_active"), F.lit(report_date)).otherwise(
        calendar_day("registration_date")
    )
    return joined.select(
        "profile_id",
        "payment_method",
        "registration_date",
        "opening_balance",
        "closing_balance",
        "deposit_amt",
        "withdrawal_amt",
        activity_date.alias("activity_date"),
    )


def player_activity_table(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE
) -> DataFrame:
    """Activity report table for one day, without delivering documents."""
    return player_activity(
        read_table(spark, source, "cashier"),
        read_table(spark, source, "player_dim"),
        as_date(report_date),
    )


def player_activity_reference_nulls(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE
) -> DataFrame:
    """Activity report with the original null handling of period balances."""
    return player_activity(
        read_table(spark, source, "cashier"),
        read_table(spark, source, "player_dim"),
        as_date(report_date),
        nulls="propagate",
    )


ACTIVITY_MOVEMENTS = (
    (1, "RRI_deposit", "RRI_realMoney", "deposit_amt"),
    (2, "RRI_withdrawal", "RRI_realMoney", "withdrawal_amt"),
)


def player_movements(
    spark: SparkSession,
    source: str,
    report_date: dt.date | str = defaults.REPORT_DATE,
    currency_code: str = "XXX",
) -> DataFrame:
    """Flat player movements: one deposit and one withdrawal per pair, zeros included."""
    from regulus.plans.casino import movements_of

    activity = player_activity_table(spark, source, report_date)
    moves = movements_of(activity, PAIR, ACTIVITY_MOVEMENTS, currency_code)
    return moves.withColumn("activity_desc", F.col("payment_method"))


def balances_as_of(cashier: DataFrame, as_of: dt.date) -> DataFrame:
    """Per pair with a row dated on or before ``as_of``: deposits, withdrawals, balance."""
    rows = cashier.where(F.col("summary_date") <= F.lit(as_of))
    out = rows.groupBy(*PAIR).agg(
        F.sum(zero_if_null("deposit_amt")).alias("deposits"),
        F.sum(zero_if_null("withdrawal_amt")).alias("withdrawals"),
    )
    return out.select(
        *PAIR,
        F.col("deposits").cast(MONEY_SUM).alias("deposits"),
        F.col("withdrawals").cast(MONEY_SUM).alias("withdrawals"),
        (F.col("deposits") - F.col("withdrawals")).cast(BALANCE).alias("balance"),
    )


def player_balances_as_of(
    spark: SparkSession, source: str, as_of: dt.date | str = defaults.REPORT_DATE
) -> DataFrame:
    """Ledger balance per player and payment method at the end of a date."""
    return balances_as_of(read_table(spark, source, "cashier"), as_date(as_of))


def balance_series(
    cashier: DataFrame, first: dt.date, last: dt.date, with_activity: bool = False
) -> DataFrame:
    """Opening and closing balance and movements for every pair and day of a range.

    One aggregation reduces the ledger to a row per pair and day, with all
    days before the range as one, so busy accounts shrink before the shuffle.
    Each of these rows then stands for the days up to the pair's next one.
    """
    d = F.col("summary_date")
    start, end, before = F.lit(first), F.lit(last), F.lit(first - dt.timedelta(days=1))
    # Rows after the range or without a date count for nothing, but their pair is listed.
    counted = F.when(d <= end, 1).otherwise(0)
    moves = cashier.select(
        *PAIR,
        F.when(d.between(start, end), d).otherwise(before).alias("_day"),
        (zero_if_null("deposit_amt") * counted).cast("decimal(18,2)").alias("_dep"),
        (zero_if_null("withdrawal_amt") * counted).cast("decimal(18,2)").alias("_wd"),
    )
    daily = moves.groupBy(*PAIR, "_day").agg(F.sum("_dep").alias("_dep"), F.sum("_wd").alias("_wd"))
    by_day = Window.partitionBy(*PAIR).orderBy("_day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = daily.select(
        *PAIR,
        "_day",
        "_dep",
        "_wd",
        F.sum(F.col("_dep") - F.col("_wd")).over(running).alias("_closing"),
        F.when(F.lag("_day").over(by_day).isNull(), start).otherwise(F.col("_day")).alias("_from"),
        F.coalesce(F.date_sub(F.lead("_day").over(by_day), 1), end).alias("_to"),
    )
    days = F.when(F.col("_from") <= F.col("_to"), F.sequence("_from", "_to"))
    listed = spans.select("*", F.explode(days).alias("balance_date"))
    moved = F.col("balance_date") == F.col("_day")
    deposits, withdrawals = (F.when(moved, F.col(c)).otherwise(0) for c in ("_dep", "_wd"))
    # Days before the pair's first movement have no balance yet.
    closing = F.when(F.col("balance_date") >= F.col("_day"), F.col("_closing")).otherwise(0)
    extra = [moved.alias("active")] if with_activity else []
    return listed.select(
        *PAIR,
        "balance_date",
        (closing - deposits + withdrawals).cast(BALANCE).alias("opening_balance"),
        closing.cast(BALANCE).alias("closing_balance"),
        deposits.cast(MONEY_SUM).alias("deposit_amt"),
        withdrawals.cast(MONEY_SUM).alias("withdrawal_amt"),
        *extra,
    )


def activity_between(
    cashier: DataFrame, player_dim: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """The activity report for every day of a range, with ``report_date``."""
    if first == last:
        return player_activity(cashier, player_dim, first).withColumn("report_date", F.lit(first))
    series = balance_series(cashier, first, last, with_activity=True)
    players = player_dim.select("profile_id", "registration_date")
    joined = series.join(players, "profile_id", "left")
    return joined.select(
        F.col("balance_date").alias("report_date"),
        "profile_id",
        "payment_method",
        "registration_date",
        "opening_balance",
        "closing_balance",
        "deposit_amt",
        "withdrawal_amt",
        F.when(F.col("active"), F.col("balance_date"))
        .otherwise(calendar_day("registration_date"))
        .alias("activity_date"),
    )


def daily_balance_series(
    spark: SparkSession,
    source: str,
    first: dt.date | str = defaults.MONTH_START,
    last: dt.date | str = defaults.MONTH_END,
) -> DataFrame:
    """The activity report's balances for every pair and day of a range, in one job."""
    return balance_series(read_table(spark, source, "cashier"), as_date(first), as_date(last))


def negative_balances(cashier: DataFrame, as_of: dt.date) -> DataFrame:
    rows = cashier.where(F.col("summary_date") <= F.lit(as_of))
    out = rows.groupBy(*PAIR).agg(
        F.sum(_net()).alias("balance"), F.max("summary_date").alias("last_date")
    )
    return out.where(F.col("balance") < 0).select(
        *PAIR, F.col("balance").cast(BALANCE).alias("balance"), "last_date"
    )


def negative_balance_players(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE
) -> DataFrame:
    """Pairs whose ledger balance is below zero at the end of day D."""
    return negative_balances(read_table(spark, source, "cashier"), as_date(report_date))


def dormant(cashier: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    rows = cashier.where(F.col("profile_id").isNotNull() & (F.col("summary_date") <= F.lit(as_of)))
    out = rows.groupBy("profile_id").agg(
        F.sum(_net()).alias("balance"), F.max("summary_date").alias("last_date")
    )
    cutoff = F.lit(as_of - dt.timedelta(days=days))
    return out.where((F.col("balance") != 0) & (F.col("last_date") <= cutoff)).select(
        "profile_id", F.col("balance").cast(BALANCE).alias("balance"), "last_date"
    )


def dormant_balances(
    spark: SparkSession,
    source: str,
    report_date: dt.date | str = defaults.REPORT_DATE,
    days: int = defaults.DORMANT_DAYS,
) -> DataFrame:
    """Players with a non-zero balance at D and no cashier activity in the last N days."""
    return dormant(read_table(spark, source, "cashier"), as_date(report_date), days)


def unknown_players(cashier: DataFrame, player_dim: DataFrame) -> DataFrame:
    known = player_dim.select("profile_id")
    # Reduce the ledger to one row per player before the anti join, so a house
    # account holding a large share of rows is collapsed map-side.
    per_player = cashier.where(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(zero_if_null("deposit_amt")).cast(MONEY_SUM).alias("deposits"),
        F.sum(zero_if_null("withdrawal_amt")).cast(MONEY_SUM).alias("withdrawals"),
        F.min("summary_date").alias("first_date"),
        F.max("summary_date").alias("last_date"),
    )
    return per_player.join(known, "profile_id", "left_anti")


def unknown_ledger_players(spark: SparkSession, source: str) -> DataFrame:
    """Players with cashier rows who are missing from the player dimension."""
    return unknown_players(read_table(spark, source, "cashier"), read_table(spark, source, "player_dim"))


def method_daily_flows(cashier: DataFrame) -> DataFrame:
    rows = cashier.where(F.col("summary_date").isNotNull())
    out = rows.groupBy("summary_date", "payment_method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("profile_id").alias("players"),
        F.sum(zero_if_null("deposit_amt")).alias("deposits"),
        F.sum(zero_if_null("withdrawal_amt")).alias("withdrawals"),
    )
    return out.select(
        "summary_date",
        "payment_method",
        "rows",
        "players",
        F.col("deposits").cast(MONEY_SUM).alias("deposits"),
        F.col("withdrawals").cast(MONEY_SUM).alias("withdrawals"),
        (F.col("deposits") - F.col("withdrawals")).cast(BALANCE).alias("net"),
    )


def payment_method_daily_flows(spark: SparkSession, source: str) -> DataFrame:
    """Daily deposits and withdrawals per payment method, with paying players."""
    return method_daily_flows(read_table(spark, source, "cashier"))


def method_normal_form_flows(cashier: DataFrame) -> DataFrame:
    """Daily flows per normal form of the payment method; null methods stay a group of their own."""
    ship_package(cashier.sparkSession)
    dated = cashier.where(F.col("summary_date").isNotNull())
    # One row per player, day and spelling first, so busy accounts shrink before the join.
    per_player = dated.groupBy("summary_date", "payment_method", "profile_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(zero_if_null("deposit_amt")).alias("deposits"),
        F.sum(zero_if_null("withdrawal_amt")).alias("withdrawals"),
    )
    spellings = dated.select("payment_method").where(F.col("payment_method").isNotNull()).distinct()
    forms = spellings.select("payment_method", spelling_normal_form("payment_method").alias("method"))
    out = per_player.join(forms, "payment_method", "left").groupBy("summary_date", "method").agg(
        F.size(F.collect_set("payment_method")).cast("bigint").alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("profile_id").alias("players"),
        F.sum("deposits").cast(MONEY_SUM).alias("deposits"),
        F.sum("withdrawals").cast(MONEY_SUM).alias("withdrawals"),
    )
    return out.withColumn("net", (F.col("deposits") - F.col("withdrawals")).cast(BALANCE))


def payment_method_normal_form_flows(spark: SparkSession, source: str) -> DataFrame:
    """Daily deposits and withdrawals per payment method, with its spellings taken as one."""
    return method_normal_form_flows(read_table(spark, source, "cashier"))
