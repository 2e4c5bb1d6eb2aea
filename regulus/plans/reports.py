"""The four daily reports as delivered jobs: each writes its table, documents, archive and manifest row.

Each returns the report table as written for day D. For the table alone,
without delivery, use the ``*_table`` functions of the report modules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from regulus.config import ReportSettings
from regulus.functions.dates import as_date
from regulus.plans import defaults
from regulus.plans.delivery import DeliveryStore, default_store, deliver


def deliver_report(
    spark: SparkSession,
    source: str,
    job: str,
    report_date: dt.date | str,
    settings: ReportSettings | None = None,
    store: DeliveryStore | None = None,
) -> DataFrame:
    day = as_date(report_date)
    store = store or default_store(spark, source, job)
    return deliver(spark, source, day, day, settings, store, jobs=[job])[job].table.drop("report_date")


def casino_summary_report(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE,
    settings: ReportSettings | None = None, store: DeliveryStore | None = None,
) -> DataFrame:
    """Daily casino report for D: per game totals, delivered as XML, zip and manifest row."""
    return deliver_report(spark, source, "casino", report_date, settings, store)


def fixed_odds_summary_report(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE,
    settings: ReportSettings | None = None, store: DeliveryStore | None = None,
) -> DataFrame:
    """Daily sportsbook report for D, delivered as XML, zip and manifest row."""
    return deliver_report(spark, source, "fixed_odds", report_date, settings, store)


def player_activity_report(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE,
    settings: ReportSettings | None = None, store: DeliveryStore | None = None,
) -> DataFrame:
    """Daily player activity report for D in size-bounded XML parts, zip and manifest row."""
    return deliver_report(spark, source, "player_activity", report_date, settings, store)


def player_registration_report(
    spark: SparkSession, source: str, report_date: dt.date | str = defaults.REPORT_DATE,
    settings: ReportSettings | None = None, store: DeliveryStore | None = None,
) -> DataFrame:
    """Daily registration report for D in size-bounded XML parts, zip and manifest row."""
    return deliver_report(spark, source, "player_registration", report_date, settings, store)
