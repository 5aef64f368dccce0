"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One word: a run of anything but the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


# Texts that travel to a Python worker together.
TEXTS_PER_BATCH = 1_000


def send_few_texts(spark: SparkSession) -> None:
    """Send texts to Python workers in smaller batches than Spark does by
    default, as rows with whole documents are large. Holds for the session."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)


def free_names(df: DataFrame, *bases: str) -> list[str]:
    """Names for working columns that no column of df uses (case-insensitively)."""
    taken = {c.lower() for c in df.columns}
    names = []
    for base in bases:
        name = base
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def landed(spark, folder: str, table: str) -> DataFrame:
    """A landed corpus table below a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")
