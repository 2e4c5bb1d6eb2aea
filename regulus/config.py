"""Report settings and the four daily report jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Namespaces of the report vocabulary.
RRI_NAMESPACE = "urn:GSA:RRI:1.0:GSA:rri"
XSI_NAMESPACE = "http://www.w3.org/2001/XMLSchema-instance"

# Header attribute spellings of earlier deliveries, for receivers that still expect them.
LEGACY_ATTRIBUTE_NAMES = {"operatorId": "operatiorId", "partitionId": "partionId", "reportId": "reportid"}
# Namespace declarations as those deliveries spelled them, without the colon.
LEGACY_NAMESPACE_NAMES = {"xmlns:rri": "xmlnsrri", "xmlns:xsi": "xmlnsxsi"}

# Byte cap of one XML part file (64 MiB).
PART_CAP_BYTES = 67_108_864


@dataclass(frozen=True)
class Job:
    """One daily report job: its key, folder, file stem and document type."""

    name: str
    folder: str
    stem: str
    report_type: str
    archive_in_zip_folder: bool


CASINO = Job("casino", "Online_Casino_Games", "RRI_gameSummary", "RRI_gameSummary", False)
FIXED_ODDS = Job(
    "fixed_odds", "onlineFixedOddsBetting", "RRI_gameSummary", "RRI_gameSummary", False
)
PLAYER_ACTIVITY = Job(
    "player_activity", "playerActivity", "playerActivity", "RRI_playerActivity", True
)
PLAYER_REGISTRATION = Job(
    "player_registration",
    "playerRegistration",
    "playerRegistration",
    "RRI_playerRegistration",
    True,
)

JOBS: dict[str, Job] = {
    job.name: job for job in (CASINO, FIXED_ODDS, PLAYER_ACTIVITY, PLAYER_REGISTRATION)
}
JOB_ORDER = tuple(JOBS)


@dataclass(frozen=True)
class ReportSettings:
    """Operator settings written into every document.

    ``generated_at`` is the one generation time shared by all jobs of a run;
    ``part_cap_bytes`` bounds each XML part file.
    """

    operator_id: str = "op-demo"
    brand_id: str = "brand-a"
    currency_code: str = "XXX"
    partition_id: str = "1"
    country_code: str = "XX"
    generated_at: dt.datetime = field(
        default_factory=lambda: dt.datetime(2024, 1, 16, 5, 0, tzinfo=dt.timezone.utc)
    )
    part_cap_bytes: int = PART_CAP_BYTES
    legacy_attribute_names: bool = False
