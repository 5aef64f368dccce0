"""Headed CSV exports that read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampType

UTC_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS'+00'"


def export_text(df: DataFrame) -> DataFrame:
    """Every column as the text written: UTC timestamps with microseconds and
    '+00', decimals with all their places, integers plain."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.date_format(c, UTC_FORMAT)
        elif isinstance(f.dataType, DecimalType):
            c = c.cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "new") -> None:
    """Write `df` as headed CSV (a folder of parts) into a new folder, or
    append part files to an existing one (`mode` 'new' or 'append'). Values
    are quoted when needed and never trimmed; NULL is an empty field, '' is
    written quoted. Nothing existing is overwritten."""
    if mode not in ("new", "append"):
        raise ValueError(f"unknown write mode {mode!r}; use 'new' or 'append'")
    (export_text(df).write.mode("errorifexists" if mode == "new" else "append")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", None).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text, an empty field as NULL."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .csv(path))
