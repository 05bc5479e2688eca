"""Row-local column expressions. Everything here is a built-in Spark expression, so it fuses into
one whole-stage-codegen projection and never leaves the JVM.

Expressions are written as Spark SQL text and turned into a ``Column`` with one ``expr`` call:
building the same tree node by node from Python costs one gateway round trip per node, which for
the wide when-chains used here would dominate the job on small inputs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C


# -- SQL literal helpers --------------------------------------------------------------------------
def dlit(x: float | None) -> str:
    """An exact DOUBLE literal (Spark reads an undecorated 0.1 as a DECIMAL)."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({repr(x)}D)" if "e" in repr(x) or "." in repr(x) else f"({repr(x)}.0D)"


def slit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_sql(branches: Sequence[tuple[str, str]], default: str) -> str:
    if not branches:
        return default
    return "CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v in branches) + f" ELSE {default} END"


# -- numeric helpers ------------------------------------------------------------------------------
def clip_sql(x: str, lo: float, hi: float) -> str:
    """Clip to [lo, hi], keeping null (least/greatest would turn null into a bound)."""
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {dlit(lo)} THEN {dlit(lo)} WHEN {x} > {dlit(hi)} THEN {dlit(hi)} ELSE {x} END"


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.when(c.isNull(), F.lit(None)).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def row_mean_sql(cols: Sequence[str]) -> str:
    """Mean of the non-null values of a row: an exact integer sum, then one division; null if all null."""
    total = " + ".join(f"coalesce(CAST({ident(c)} AS BIGINT), 0L)" for c in cols)
    present = " + ".join(f"CASE WHEN {ident(c)} IS NULL THEN 0 ELSE 1 END" for c in cols)
    return f"try_divide(CAST(({total}) AS DOUBLE), CAST(({present}) AS DOUBLE))"


def base_feature_sql() -> dict[str, str]:
    """Features computed straight from the raw columns."""
    md = "CAST(greatest(" + ", ".join(ident(c) for c in C.STATUS_COLS) + ") AS INT)"
    count = "CAST(" + " + ".join(f"CASE WHEN {ident(c)} > 0 THEN 1 ELSE 0 END" for c in C.STATUS_COLS) + " AS INT)"
    return {"avg_paid": row_mean_sql(C.PAID_COLS), "avg_bill": row_mean_sql(C.BILL_COLS), "max_delay": md,
            "delay_count": count}


def ratio_feature_sql() -> dict[str, str]:
    """Features computed from the base features (avg_paid, avg_bill, max_delay) and limit_bal."""
    util = ("CASE WHEN avg_bill IS NULL OR limit_bal IS NULL THEN CAST(NULL AS DOUBLE) "
            "ELSE avg_bill / CAST(CASE WHEN limit_bal < 1 THEN 1L ELSE limit_bal END AS DOUBLE) END")
    ratio = clip_sql("try_divide(avg_paid, avg_bill)", 0.0, 2.0)
    repay = f"CASE WHEN avg_bill > 100 THEN {ratio} ELSE 1.0D END"
    severe = "CAST(CASE WHEN max_delay >= 3 THEN 1 ELSE 0 END AS INT)"
    return {"utilization": util, "repay_ratio": repay, "severe_delay": severe}


# -- categories -----------------------------------------------------------------------------------
def recode_sql(code: str, codebook: Mapping[int, str]) -> str:
    """Map integer codes to labels; unlisted codes and null give null."""
    return case_sql([(f"{code} = {k}", slit(v)) for k, v in codebook.items()], "CAST(NULL AS STRING)")


def recoded_columns() -> list[Column]:
    return [F.expr(f"{recode_sql(ident(g), book)} AS {g}") for g, book in C.CATEGORY_CODEBOOKS.items()]


def dummy_sql(label_sql: Mapping[str, str] | None = None) -> dict[str, str]:
    """k-1 dummies over recoded labels; a null label gives 0 in every column of its group."""
    out = {}
    for name, group, level in C.DUMMIES:
        src = label_sql[group] if label_sql else ident(group)
        out[name] = f"coalesce(CAST(({src}) = {slit(level)} AS INT), 0)"
    return out


def dummy_columns(label_sql: Mapping[str, str] | None = None) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in dummy_sql(label_sql).items()]


def encoded_dummy_columns() -> list[Column]:
    """Dummies straight from the raw codes (recode and encode fused)."""
    labels = {g: recode_sql(ident(g), book) for g, book in C.CATEGORY_CODEBOOKS.items()}
    return dummy_columns(labels)


def decoded_columns() -> list[Column]:
    """First dummy equal to 1, in the decode order; the baseline when none is set."""
    out = []
    levels = {n: lv for n, _, lv in C.DUMMIES}
    for group, dummies in C.DECODE_ORDER.items():
        sql = case_sql([(f"{ident(d)} = 1", slit(levels[d])) for d in dummies], slit(C.BASELINES[group]))
        out.append(F.expr(f"{sql} AS {group}"))
    return out


# -- bands ----------------------------------------------------------------------------------------
def band_index_sql(x: str, edges: Sequence[float]) -> str:
    """Index of the left-closed band [edges[i], edges[i+1]) holding x; null outside all bands."""
    return case_sql([(f"{x} >= {dlit(edges[i])} AND {x} < {dlit(edges[i + 1])}", str(i)) for i in range(len(edges) - 1)],
                    "CAST(NULL AS INT)")


def band_bound_sql(index: str, edges: Sequence[float], upper: bool) -> str:
    return case_sql([(f"{index} = {i}", dlit(edges[i + 1] if upper else edges[i])) for i in range(len(edges) - 1)],
                    "CAST(NULL AS DOUBLE)")


# -- hashing and links ----------------------------------------------------------------------------
def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A non-negative 63-bit hash of the seed and the columns; the basis of every seeded draw, so a
    draw depends only on the data, never on partitioning or row order."""
    return F.xxhash64(F.lit(seed), *[col_or(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
