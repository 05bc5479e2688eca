"""Typed accounts from the issuer's workbook export, delivered as text lines of 25 string cells.

The export carries a banner line, header lines (repeated inside the body), totals, notes and
blank lines. A line is an account line exactly when its first cell reads as an account number;
everything else is dropped. Parsing is a projection of built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C

CELL_COLUMNS = tuple(f"c{i:02d}" for i in range(25))
_INTEGER = r"^[+-]?[0-9]+$"


def parse_integer(cell: Column, kind: str) -> Column:
    """Cell text with surrounding white space removed, read as an optionally signed decimal integer
    without separators; anything else, or a number outside the type, gives null."""
    text = F.regexp_replace(cell, r"^(?U)\s+|(?U)\s+$", "")
    return F.when(text.rlike(_INTEGER), text.try_cast(kind)).otherwise(F.lit(None).cast(kind))


def typed_lines(sheet: DataFrame) -> DataFrame:
    """Every line with its cells typed as card_accounts columns, plus line_no."""
    typed = [parse_integer(F.col(cell), kind).alias(name)
             for cell, (name, kind) in zip(CELL_COLUMNS, C.ACCOUNT_COLUMNS)]
    return sheet.select("line_no", *typed)


def load_accounts(sheet: DataFrame) -> DataFrame:
    """Account lines typed with the card_accounts schema; a line repeated under another line number
    stays repeated."""
    return typed_lines(sheet).where(F.col("id").isNotNull()).drop("line_no")


def dropped_lines(sheet: DataFrame) -> DataFrame:
    """(line_no, reason): the lines that are not account lines, with a coarse reason."""
    first = F.coalesce(F.regexp_replace(F.col("c00"), r"^(?U)\s+|(?U)\s+$", ""), F.lit(""))
    rest = F.trim(F.concat_ws("", *[F.coalesce(F.col(c), F.lit("")) for c in CELL_COLUMNS[1:]]))
    reason = (F.when((first == "") & (rest == ""), F.lit("blank"))
              .when(first == "", F.lit("banner or note"))
              .when(F.upper(first) == "ID", F.lit("header"))
              .when(first.rlike(_INTEGER), F.lit("account number out of range"))
              .otherwise(F.lit("text")))
    is_account = parse_integer(F.col("c00"), "bigint").isNotNull()
    return sheet.where(~is_account).select("line_no", reason.alias("reason"))


def load_report(sheet: DataFrame) -> DataFrame:
    """(lines, account_lines, dropped_lines): one row, from one aggregate."""
    is_account = parse_integer(F.col("c00"), "bigint").isNotNull()
    return sheet.agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_account).alias("account_lines"),
                     F.count_if(~is_account).alias("dropped_lines"))
