"""Bulk-load text renderings of a table.

Two dialects: pipe-delimited text with ``\\N`` for NULL and backslash escapes
(what a text-mode COPY reads), and RFC 4180-style CSV with empty NULLs and
quoting. Both are a single projection per row, so rendering scales with the
table and never passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _render(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        # Cast renders yyyy-MM-dd HH:mm:ss with a fraction only when non-zero.
        return c.cast("string")
    return c.cast("string")


def pipe_line(df: DataFrame) -> Column:
    """One pipe-delimited line: '\\N' for NULL; '\\', '|', LF and CR escaped in text."""
    parts = []
    for f in df.schema.fields:
        v = _render(f)
        if isinstance(f.dataType, T.StringType):
            v = F.regexp_replace(v, r"\\", r"\\\\")
            v = F.regexp_replace(v, r"\|", r"\\|")
            v = F.regexp_replace(v, "\n", r"\\n")
            v = F.regexp_replace(v, "\r", r"\\r")
        parts.append(F.coalesce(v, F.lit("\\N")))
    return F.concat_ws("|", *parts)


def csv_line(df: DataFrame) -> Column:
    """One CSV record: empty for NULL; text with , \" CR or LF quoted, inner quotes doubled."""
    parts = []
    for f in df.schema.fields:
        v = _render(f)
        if isinstance(f.dataType, T.StringType):
            needs = v.rlike('[,"\r\n]') | (v == "")
            v = F.when(needs, F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))).otherwise(v)
        parts.append(F.coalesce(v, F.lit("")))
    return F.concat_ws(",", *parts)


def export_lines(df: DataFrame, dialect: str) -> DataFrame:
    """The table as one ``line`` per row in the 'pipe' or 'csv' dialect."""
    line = pipe_line(df) if dialect == "pipe" else csv_line(df)
    return df.select(line.alias("line"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Writes the lines as text files under a new folder."""
    w = lines.write
    if compression:
        w = w.option("compression", compression)
    w.text(path)
