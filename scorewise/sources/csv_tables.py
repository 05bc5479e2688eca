"""Tables as headed CSV files that other tools read, and that come back without loss.

Null is an empty cell and empty text a quoted empty one. Text is quoted where needed, with quotes doubled, so white space at the ends,
separators, backslashes and line breaks stay. Other types are written as the text that casts back to the same value, doubles to the last bit.
Files are gzipped, as numbers take several times their size as text; tools that read CSV open such files as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from .versions import latest_version, next_version

FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: A cell may hold line breaks, so one task reads a whole file; files are kept small enough for that.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, table: str) -> str:
    """Writes a new version of the table, which replaces the one before for all readers; returns its folder."""
    nested = [f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))]
    if nested:
        raise ValueError(f"CSV cells hold single values; these columns do not: {', '.join(nested)}")
    path = next_version(df.sparkSession, table)
    cells = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    cells.write.options(**FORMAT, nullValue="", emptyValue='""', compression="gzip", maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_csv(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The latest finished version of a table, with its declared schema. A cell that does not fit its type raises an error."""
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no finished CSV table in {table}")
    text = StructType()
    for field in schema:
        text = text.add(field.name, StringType())
    # The reader gives empty cells this text before it makes them null; no cell can hold it.
    cells = spark.read.options(**FORMAT, multiLine="true", mode="FAILFAST", enforceSchema="false", emptyValue="", nullValue=uuid.uuid4().hex).schema(text).csv(path)
    return cells.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def digest(df: DataFrame) -> tuple:
    """Row count and an order-free checksum of all values."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0null")) for c in df.columns])
                                                 .cast("decimal(38,0)"))).first())


def exchange(df: DataFrame, table: str) -> DataFrame:
    """Writes a table as CSV and returns it as read back, after checking that no value has changed."""
    write_csv(df, table)
    back = read_csv(df.sparkSession, table, df.schema)
    if digest(df) != digest(back):
        raise ValueError(f"{table} does not come back from CSV as it was written")
    return back
