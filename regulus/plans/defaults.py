"""Default parameters of the jobs when run against a source folder as a whole.

The report day is the one the daily schedule would produce on the morning of
2024-01-16; ranges cover the regular reporting period of the sources.
"""

import datetime as dt

REPORT_DATE = dt.date(2024, 1, 15)
PERIOD_START = dt.date(2023, 10, 1)
PERIOD_END = dt.date(2024, 1, 31)
MONTH_START = dt.date(2024, 1, 1)
MONTH_END = dt.date(2024, 1, 31)
# Delivered-report days whose folders already hold files from earlier runs.
DELIVERED_FIRST = dt.date(2023, 12, 1)
DELIVERED_LAST = dt.date(2024, 1, 15)
DORMANT_DAYS = 90
