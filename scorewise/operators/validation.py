"""Code-book validation: list every out-of-domain value and split accounts into clean and
quarantined sets in one pass (no join: each row carries its own violations)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C


def _violations(domains: Mapping[str, tuple]) -> F.Column:
    entries = []
    for field, (lo, hi) in domains.items():
        tests = ([f"{field} < {lo}"] if lo is not None else []) + ([f"{field} > {hi}"] if hi is not None else [])
        # A null never violates: a null comparison is null, and coalesce makes it false.
        bad = f"coalesce({' OR '.join(tests)}, false)"
        entries.append(f"CASE WHEN {bad} THEN named_struct('field', '{field}', 'value', CAST({field} AS BIGINT)) END")
    return F.expr(f"filter(array({', '.join(entries)}), e -> e IS NOT NULL)")


def with_violations(accounts: DataFrame, domains: Mapping[str, tuple] = C.DOMAINS) -> DataFrame:
    """Add ``violations``: array<struct<field, value>> of the row's out-of-domain values."""
    return accounts.withColumn("violations", _violations(domains))


def violation_rows(checked: DataFrame, key: str = C.KEY) -> DataFrame:
    """(id, field, value): one row per account and violated column."""
    return checked.select(key, F.inline("violations"))


def clean_accounts(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("violations") == 0).drop("violations")


def quarantined_accounts(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("violations") > 0)
