"""A new batch of accounts, from the text lines of the workbook export to checked accounts ready for scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..operators import validation as VA
from ..sources import sheet as SH
from ..sources.versions import next_version

log = logging.getLogger(__name__)
REPORT_DDL = "lines bigint, account_lines bigint, dropped_lines bigint, quarantined bigint, accepted bigint"


def latest_accounts(sheet: DataFrame) -> DataFrame:
    """One row per account number of the export; the line with the highest number counts."""
    names = [n for n, _ in C.ACCOUNT_COLUMNS]
    lines = SH.typed_lines(sheet).where("id IS NOT NULL")
    return lines.groupBy("id").agg(F.max_by(F.struct(*names[1:]), "line_no").alias("_a")).select("id", "_a.*")


def admit_batch(sheet: DataFrame, table: str) -> DataFrame:
    """Writes the batch to a new version of ``table``, with the accounts that break the code book kept apart in ``quarantined``, each with its
    violations, and a ``report`` of dropped lines, quarantined and accepted accounts. Returns the accepted accounts."""
    spark, version = sheet.sparkSession, next_version(sheet.sparkSession, table)
    checked = VA.with_violations(latest_accounts(sheet)).withColumn("quarantined", F.size("violations") > 0)
    checked.write.partitionBy("quarantined").parquet(version)
    accounts = spark.read.schema(checked.schema).parquet(version)
    numbers = accounts.agg(F.count_if("quarantined").alias("quarantined"), F.count_if(~F.col("quarantined")).alias("accepted"))
    report = spark.createDataFrame([(*SH.load_report(sheet).first(), *numbers.first())], REPORT_DDL)
    report.coalesce(1).write.json(f"{version}/_report")
    log.info("new batch in %s: %s", version, report.first().asDict())
    return accounts.where("NOT quarantined").drop("quarantined", "violations")
