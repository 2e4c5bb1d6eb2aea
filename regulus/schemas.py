"""Declared schemas of the source tables.

Every job reads its inputs through these declarations: columns are selected
by name and cast to the declared type at the boundary, so a missing column or
a value that cannot take its type fails the job instead of flowing on.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money widen by ten digits of precision, as Spark's sum() does.
MONEY_SUM = T.DecimalType(28, 2)
# A difference of two sums (a balance) needs one more digit.
BALANCE = T.DecimalType(29, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CASINO_KPI = _schema(
    ("summary_date", T.DateType()),
    ("profile_id", T.LongType()),
    ("game_name", T.StringType()),
    ("free_bet_qty", T.LongType()),
    ("total_bet_qty", T.LongType()),
    ("total_bet_amt", MONEY),
    ("total_payout", MONEY),
    ("withheld_tax_amt", MONEY),
    ("cancelled_bet_amt", MONEY),
    ("ggr", MONEY),
    ("loaded_at", T.TimestampType()),
)

SPORTSBOOK_KPI = _schema(
    ("summary_date", T.TimestampNTZType()),
    ("profile_id", T.LongType()),
    ("total_bet_qty", T.LongType()),
    ("total_to", MONEY),
    ("free_to", MONEY),
    ("cancelled_to", MONEY),
    ("total_payout", MONEY),
    ("withheld_tax", MONEY),
    ("cash_to", MONEY),
    ("cash_payout", MONEY),
    ("total_bonus_to", MONEY),
    ("bonus_payout", MONEY),
    ("ggr", MONEY),
    ("loaded_at", T.TimestampType()),
)

BET = _schema(
    ("bet_id", T.LongType()),
    ("profile_id", T.LongType()),
    ("created", T.TimestampNTZType()),
    ("stake_amt", MONEY),
    ("bet_type", T.StringType()),
    ("status", T.StringType()),
)

BET_SLIP = _schema(
    ("slip_id", T.LongType()),
    ("bet_id", T.LongType()),
    ("total_games", T.LongType()),
    ("sport", T.StringType()),
)

CASHIER = _schema(
    ("profile_id", T.LongType()),
    ("summary_date", T.DateType()),
    ("payment_method", T.StringType()),
    ("deposit_amt", MONEY),
    ("withdrawal_amt", MONEY),
    ("loaded_at", T.TimestampType()),
)

PLAYER_DIM = _schema(
    ("profile_id", T.LongType()),
    ("registration_date", T.TimestampNTZType()),
    ("first_deposit_date", T.DateType()),
    ("last_activity_date", T.DateType()),
)

PLAYER_PROFILE = _schema(
    ("profile_id", T.LongType()),
    ("msisdn", T.StringType()),
    ("country_code", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
)

REPORT_FILES = _schema(
    ("path", T.StringType()),
    ("modification_time", T.TimestampType()),
    ("length", T.LongType()),
    ("content", T.BinaryType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "casino_kpi": CASINO_KPI,
    "sportsbook_kpi": SPORTSBOOK_KPI,
    "bet": BET,
    "bet_slip": BET_SLIP,
    "cashier": CASHIER,
    "player_dim": PLAYER_DIM,
    "player_profile": PLAYER_PROFILE,
    "report_files": REPORT_FILES,
}

# Columns that identify a row of each source; audits count rows missing any.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "casino_kpi": ("summary_date", "profile_id", "game_name"),
    "sportsbook_kpi": ("summary_date", "profile_id"),
    "cashier": ("profile_id", "summary_date", "payment_method"),
    "bet": ("bet_id",),
    "bet_slip": ("slip_id", "bet_id"),
    "player_dim": ("profile_id",),
    "player_profile": ("profile_id",),
    "report_files": ("path",),
}
