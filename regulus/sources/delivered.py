"""Report files already delivered: listings, path parsing and content scans.

A delivered file lives at
``<root>/Reports/<job folder>/<yyyy>/<MM_MonthName>/<yyyyMMdd>/<stem>_<NNN>_<yyyyMMdd>.xml``;
archives sit beside the parts, in a ``Zip`` subfolder, or (those of reruns) in
a folder of ``Zip`` named for their first serial. A listing is any
DataFrame with ``path``, ``modification_time`` and ``length`` (and optionally
``content``): the ``report_files`` table, or a scan of a report root with
Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import period_folder

PATH_PATTERN = r"^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/(?:[0-9]{3,}/)?)?([^/]+)$"
REPORT_NAME = r"^(.+)_([0-9]{3,})_([0-9]{8})\.xml$"


def parse_listing(files: DataFrame) -> DataFrame:
    """Add root, job_folder, report_date, in_zip_folder, file_name, kind, stem and serial.

    ``kind`` is ``report`` for ``<stem>_<N>_<yyyyMMdd>.xml`` directly in the
    folder of that day, under its year and month, ``archive`` for ``.zip``,
    ``leftover`` for ``.tmp`` and ``other`` otherwise. Paths outside the layout
    get a null job folder, and folders that name no real day a null date.
    Serials beyond a 32-bit integer are not the library's: such files are ``other``.
    """
    parts = "root job_folder year month month_name day below_day zip file_name".split()
    paths = files.select("*", *[F.regexp_extract("path", PATH_PATTERN, i).alias(f"_{name}") for i, name in enumerate(parts, 1)])
    matched, name = F.col("_file_name") != "", F.col("_file_name")
    date = F.try_to_date(F.when(matched, F.col("_day")), "yyyyMMdd")
    serial = F.regexp_extract(name, REPORT_NAME, 2).try_cast("int")
    is_report = (
        (F.concat_ws("/", "_year", F.concat("_month", F.lit("_"), "_month_name"), "_day") == period_folder(F.col("report_date")))
        & (F.regexp_extract(name, REPORT_NAME, 3) == F.col("_day"))
        & (F.col("_below_day") == "")
        & F.col("_serial").isNotNull()
    )
    kind = (
        F.when(~matched, F.lit(None))
        .when(F.coalesce(is_report, F.lit(False)), "report")
        .when(name.endswith(".zip"), "archive")
        .when(name.endswith(".tmp"), "leftover")
        .otherwise("other")
    )
    report = F.col("kind") == "report"
    return (
        paths.withColumns({"report_date": date, "_serial": serial})
        .withColumn("kind", kind)
        .select(
            *files.columns,
            F.when(matched, F.col("_root")).alias("root"),
            F.when(matched, F.col("_job_folder")).alias("job_folder"),
            "report_date",
            F.when(matched, F.col("_zip") == "Zip").alias("in_zip_folder"),
            F.when(matched, name).alias("file_name"),
            "kind",
            F.when(report, F.regexp_extract(name, REPORT_NAME, 1)).alias("stem"),
            F.when(report, F.col("_serial")).alias("serial"),
        )
    )


def scan_report_root(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``<root>/Reports`` (content not read)."""
    from regulus.operators.files import make_folder

    reports = f"{root.rstrip('/')}/Reports"
    make_folder(reports)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(reports)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            F.col("length"),
        )
    )
    return listing


def read_report_root(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``<root>/Reports`` with their content, like the report_files table."""
    reports = f"{root.rstrip('/')}/Reports"
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(reports)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            F.col("length"),
            F.col("content"),
        )
    )
