"""Reference SQL of the jobs, for checking them against another engine.

Each ``sql/<job>.sql`` states in plain SQL what a job returns for its default
parameters over the source tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("regulus.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def reference_jobs() -> list[str]:
    folder = resources.files("regulus.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
