"""XML rendering of report records and the document envelope.

Records are nested structs whose ``_``-prefixed fields are attributes, so
Spark's ``to_xml`` renders them on the executors with escaping and with null
attributes left out. Free text is stripped of characters XML 1.0 cannot
carry before rendering. The envelope (declaration, namespaced root element
with the report header, closing tag) is plain text around the records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regulus.config import LEGACY_ATTRIBUTE_NAMES, RRI_NAMESPACE, XSI_NAMESPACE, Job, ReportSettings
from regulus.functions.dates import iso_timestamp
from regulus.functions.text import xml_safe

DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
ROOT = "rri:gamingReport"
CLOSING = f"</{ROOT}>"
# Serial digits reserved when measuring the envelope: the widest serial a part can get.
SERIAL_WIDTH_RESERVED = 10


def _s(value: str | None) -> Column:
    return F.lit(value).cast("string")


def _money(col: str) -> Column:
    return F.col(col).cast("decimal(28,2)").cast("string")


def _movement(trans_type: str, funds_type: str, amount: Column, currency: str) -> Column:
    return F.struct(
        _s("RRI_online").alias("_transClass"),
        _s(trans_type).alias("_transType"),
        _s(funds_type).alias("_fundsType"),
        amount.alias("_transAmt"),
        _s(currency).alias("_currencyCode"),
    )


def casino_record(settings: ReportSettings) -> Column:
    cur = settings.currency_code
    return F.struct(
        _s("RRI_day").alias("_periodType"),
        F.date_format("summary_date", "yyyy-MM-dd").alias("_periodStart"),
        _s(settings.brand_id).alias("_brandId"),
        F.struct(
            xml_safe(F.col("game_name")).alias("_gameName"),
            _s("RRI_casinoGame").alias("_gameCategory"),
            _s("RRI_other").alias("_gameType"),
            _s("RRI_none").alias("_gameVariant"),
        ).alias("game"),
        F.struct(
            F.struct(
                _money("stake_amt").alias("_stakeAmt"),
                _money("refund_amt").alias("_refundAmt"),
                _money("base_win_amt").alias("_baseWinAmt"),
                F.col("games_played_cnt").cast("string").alias("_gamesPlayedCnt"),
                _s(cur).alias("_currencyCode"),
            ).alias("casinoGameSummary")
        ).alias("gameSummaryDetail"),
        F.struct(
            F.array(
                _movement("RRI_wager", "RRI_realMoney", _money("stake_amt"), cur),
                _movement("RRI_baseGameWin", "RRI_realMoney", _money("base_win_amt"), cur),
            ).alias("gameMovement")
        ).alias("gameMovementList"),
    )


def fixed_odds_record(settings: ReportSettings) -> Column:
    cur = settings.currency_code
    return F.struct(
        _s("RRI_day").alias("_periodType"),
        F.date_format("summary_date", "yyyy-MM-dd").alias("_periodStart"),
        F.struct(
            _s("RRI_fixedOdds").alias("_gameCategory"),
            _s("RRI_sports").alias("_gameType"),
        ).alias("game"),
        F.struct(
            F.struct(
                _money("stake_amt").alias("_stakeAmt"),
                _money("free_stake_amt").alias("_freeStakeAmt"),
                _money("refund_amt").alias("_refundAmt"),
                _money("base_win_amt").alias("_baseWinAmt"),
                F.col("bets_placed_cnt").cast("string").alias("_betsPlacedCnt"),
                _money("revenue_amt").alias("_revenueAmt"),
                _money("tax_player_income_amt").alias("_taxPlayerIncomeAmt"),
                _s(cur).alias("_currencyCode"),
            ).alias("fixedOddsSummary")
        ).alias("gameSummaryDetail"),
        F.struct(
            F.array(
                _movement("RRI_wager", "RRI_realMoney", _money("cash_wager_amt"), cur),
                _movement("RRI_baseGameWin", "RRI_realMoney", _money("cash_win_amt"), cur),
                _movement("RRI_wager", "RRI_bonusMoney", _money("bonus_wager_amt"), cur),
                _movement("RRI_baseGameWin", "RRI_bonusMoney", _money("bonus_win_amt"), cur),
                _movement("RRI_refund", "RRI_realMoney", _money("refund_amt"), cur),
            ).alias("gameMovement")
        ).alias("gameMovementList"),
    )


def activity_record(settings: ReportSettings, report_date: Column) -> Column:
    cur = settings.currency_code
    method = xml_safe(F.col("payment_method"))
    day = F.date_format(report_date, "yyyy-MM-dd")

    def detail(kind: str) -> Column:
        return F.struct(
            _s(kind).alias("_playerActivity"),
            method.alias("_playerActivityDesc"),
            day.alias("_playerActivityDateTime"),
        )

    def balance(col: str) -> Column:
        return F.struct(
            F.struct(
                _s("RRI_realMoney").alias("_fundsType"),
                F.col(col).cast("string").alias("_balanceAmt"),
                _s(cur).alias("_currencyCode"),
            ).alias("summaryBalance")
        )

    return F.struct(
        _s(settings.brand_id).alias("_brandId"),
        F.struct(F.col("profile_id").cast("string").alias("_playerId")).alias("player"),
        F.array(detail("RRI_deposit"), detail("RRI_withdrawal")).alias("playerActivityDetail"),
        balance("opening_balance").alias("startingBalanceList"),
        F.struct(
            F.array(
                _movement("RRI_deposit", "RRI_realMoney", _money("deposit_amt"), cur),
                _movement("RRI_withdrawal", "RRI_realMoney", _money("withdrawal_amt"), cur),
            ).alias("playerMovement")
        ).alias("playerMovementList"),
        balance("closing_balance").alias("endingBalanceList"),
    )


def registration_record(settings: ReportSettings) -> Column:
    registered = F.date_format("trans_date_time", "yyyy-MM-dd")
    return F.struct(
        _s(settings.brand_id).alias("_brandId"),
        F.date_format("trans_date_time", "yyyy-MM-dd'T'HH:mm:ss").alias("_transDateTime"),
        F.struct(F.col("player_id").cast("string").alias("_playerId")).alias("player"),
        F.struct(registered.alias("_fromDateTime")).alias("playerInfo"),
        F.struct(
            _s("RRI_active").alias("_playerStatus"),
            _s("ACTV").alias("_operatorStatus"),
            registered.alias("_fromDateTime"),
            registered.alias("_verifiedDateTime"),
        ).alias("playerStatusInfo"),
        F.struct(
            F.array(
                F.struct(
                    _s("RRI_mobile").alias("_phoneType"),
                    xml_safe(F.col("phone_country")).alias("_phoneCountry"),
                    xml_safe(F.col("phone_number")).alias("_phoneNumber"),
                    registered.alias("_verifiedDateTime"),
                )
            ).alias("playerPhone")
        ).alias("playerPhoneList"),
        F.struct(
            F.array(F.struct(_s(settings.country_code).alias("_countryCode"))).alias(
                "playerIdentification"
            )
        ).alias("playerIdentificationList"),
        F.struct(
            F.array(F.struct(_s("RRI_player").alias("_exclusionSource"))).alias("playerExclusion")
        ).alias("playerExclusionList"),
    )


RECORD_TAGS = {
    "casino": "gameSummary",
    "fixed_odds": "gameSummary",
    "player_activity": "playerActivity",
    "player_registration": "playerRegistration",
}


def record_struct(job: Job, settings: ReportSettings) -> Column:
    if job.name == "casino":
        return casino_record(settings)
    if job.name == "fixed_odds":
        return fixed_odds_record(settings)
    if job.name == "player_activity":
        return activity_record(settings, F.col("report_date"))
    if job.name == "player_registration":
        return registration_record(settings)
    raise KeyError(job.name)


def render_record(job: Job, settings: ReportSettings) -> Column:
    """The record as compact XML text ending with a line feed."""
    return F.to_xml(record_struct(job, settings), {"rowTag": RECORD_TAGS[job.name], "indent": ""})


def header_values(job: Job, settings: ReportSettings, report_date: Column, report_id: Column, serial: Column):
    """(attribute name, column) pairs of the root element, in document order.

    With ``settings.legacy_attribute_names`` the three attributes earlier
    deliveries misspelled keep those spellings.
    """
    rename = LEGACY_ATTRIBUTE_NAMES if settings.legacy_attribute_names else {}
    pairs = [
        ("xmlns:rri", F.lit(RRI_NAMESPACE)),
        ("xmlns:xsi", F.lit(XSI_NAMESPACE)),
        ("version", F.lit("1.0")),
        ("operatorId", F.lit(settings.operator_id)),
        ("partitionId", F.lit(settings.partition_id)),
        ("periodType", F.lit("RRI_day")),
        ("periodStart", F.date_format(report_date, "yyyy-MM-dd")),
        ("reportType", F.lit(job.report_type)),
        ("reportId", report_id),
        ("seqNumber", serial),
        ("dateTime", F.lit(iso_timestamp(settings.generated_at))),
    ]
    return [(rename.get(name, name), value) for name, value in pairs]


def _escape_attr(col: Column) -> Column:
    c = F.regexp_replace(col, "&", "&amp;")
    c = F.regexp_replace(c, "<", "&lt;")
    c = F.regexp_replace(c, '"', "&quot;")
    return xml_safe(c)


def opening_tag(job: Job, settings: ReportSettings, report_date: Column, report_id: Column, serial: Column) -> Column:
    parts = [F.lit("<" + ROOT)]
    for name, value in header_values(job, settings, report_date, report_id, serial):
        parts += [F.lit(f" {name}=\""), _escape_attr(value), F.lit('"')]
    parts.append(F.lit(">"))
    return F.concat(*parts)


def serial_text(serial: Column) -> Column:
    """A serial as decimal text of at least three digits, never cut."""
    return F.format_string("%03d", serial)


def envelope_bytes(job: Job, settings: ReportSettings, report_date: Column, report_id: Column) -> Column:
    """Bytes of declaration, header (with the widest serial) and closing tag of one part."""
    widest = F.lit("9" * SERIAL_WIDTH_RESERVED)
    head = opening_tag(job, settings, report_date, report_id, widest)
    return (
        F.lit(len(DECLARATION.encode()) + 1 + len(CLOSING.encode()) + 1)
        + F.octet_length(head)
        + F.lit(1)
    ).cast("bigint")


def document_piece(head: Column, record: Column, first: Column, last: Column) -> Column:
    """A record as its part's text has it: the first one after declaration and header line, the last one before the closing tag."""
    return F.concat(
        F.when(first, F.concat(F.lit(DECLARATION + "\n"), head, F.lit("\n"))).otherwise(""),
        F.coalesce(record, F.lit("")),
        F.when(last, CLOSING + "\n").otherwise(""),
    )
