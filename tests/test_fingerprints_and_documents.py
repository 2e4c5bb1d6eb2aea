"""Report ids, XML rendering and parsing of documents."""

import datetime as dt
import xml.parsers.expat
from decimal import Decimal as Dec

from regulus.config import CASINO, ReportSettings
from regulus.functions.xml import render_record

D = dt.date(2024, 1, 15)
SCHEMA = "report_date date, game_name string, stake_amt decimal(28,2)"


def test_casino_record_escapes_and_omits_nulls(spark):
    row = spark.createDataFrame(
        [(D, "Hi & Lo\u0001", 2, Dec("20.00"), None, Dec("0.00"), 1)],
        "summary_date date, game_name string, player_cnt long, stake_amt decimal(28,2), "
        "base_win_amt decimal(28,2), refund_amt decimal(28,2), games_played_cnt long",
    )
    text = row.select(render_record(CASINO, ReportSettings()).alias("x")).first().x
    assert 'gameName="Hi &amp; Lo"' in text
    assert "baseWinAmt" not in text.split("<gameMovementList>")[0]
    assert 'transType="RRI_baseGameWin"' in text
    xml.parsers.expat.ParserCreate().Parse(text.encode(), True)
