"""Scans of raw extracts and the CSV format the load jobs exchange.

Raw extracts are all-text tables. A scan trims column names and turns the scan
tokens into nulls in every text column; nothing else is changed, so each later
step decides for itself how to trim, pad or parse a cell.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstar.functions.text import SCAN_NULL_TOKENS

# Timestamps keep their microseconds and offset when written as text.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(folder: str, table: str) -> str:
    """Location of one extract inside a folder of ``<table>.parquet`` files."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names."""
    names = [c.strip() for c in df.columns]
    return df.toDF(*names) if names != df.columns else df


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKEN_LIST = ", ".join(_sql_text(t) for t in SCAN_NULL_TOKENS)


def null_tokens_in_text(df: DataFrame) -> DataFrame:
    """Apply the scan tokens to every string column in one projection.

    The projection is written as SQL expression text, so building it costs one
    call into the JVM however wide the extract is.
    """
    exprs = []
    for f in df.schema.fields:
        name = "`" + f.name.replace("`", "``") + "`"
        if isinstance(f.dataType, T.StringType):
            exprs.append(f"CASE WHEN {name} IN ({_TOKEN_LIST}) THEN NULL ELSE {name} END AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def scan_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract stored as Parquet, as every load step receives it."""
    return null_tokens_in_text(trim_headers(spark.read.parquet(path)))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write a headered CSV folder that round-trips exactly.

    Null is an empty field, while an empty string is written as a quoted empty
    field; values with commas, quotes or line breaks are quoted with inner quotes
    doubled; nothing is trimmed. With ``compression``, such as ``gzip``, the files are
    packed; :func:`read_csv_text` unpacks them.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
        .option("compression", compression)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a headered CSV folder with every column as text.

    ``multiLine`` is on because quoted fields may hold line breaks. The scan
    tokens are then nulled, so an empty field and null both come back as null.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return null_tokens_in_text(trim_headers(reader.csv(path)))


def column_name(header: str) -> str:
    """The column that a header of a delivered file stands for: ``City/Town`` is ``city_town``."""
    return re.sub(r"[^a-z0-9_]+", "_", header.strip().lower())


def stage_csv(spark: SparkSession, source: str, target: str) -> None:
    """Store a delivered CSV extract, with its original headers, as Parquet for the load.

    The text is parsed once, however many steps read the extract afterwards. Cells stay
    text but for the line number and the time of receipt.
    """
    df = read_csv_text(spark, source)
    df = df.toDF(*[column_name(c) or f"_c{k}" for k, c in enumerate(df.columns)])
    typed = {"line_no": T.LongType(), "received_at": T.TimestampType()}
    schema = T.StructType([T.StructField(c, typed.get(c, T.StringType())) for c in df.columns])
    restore_types(df, schema).write.parquet(target)


def restore_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse text columns back to the types of ``schema`` (timestamps in UTC text form)."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp(c, TIMESTAMP_TEXT_FORMAT)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
