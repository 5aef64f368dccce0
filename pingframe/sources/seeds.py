"""Readers of landed seed files: headed CSVs and headerless gazetteer TSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from pingframe.schemas import GAZETTEER_CITIES, GAZETTEER_REGIONS


def read_seed_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A headed CSV read as text: only an empty field is NULL.

    Quoted fields keep commas, doubled quotes and newlines; 'NA', 'NULL' or
    'nan' stay text; nothing is trimmed. A missing file gives no rows.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = (spark.read.schema(schema)
              .option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("nullValue", "").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST")
              .option("encoding", "UTF-8"))
    try:
        return reader.csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless tab-separated UTF-8 lines bound by position.

    Fields are unquoted, so each line is split on tabs: empty fields stay ''
    (a CSV reader would turn them into NULL) and missing trailing fields are
    NULL.
    """
    fields = F.split(F.regexp_replace(F.col("value"), "\r$", ""), "\t", -1)
    return spark.read.text(path).select(*[
        F.get(fields, i).alias(f.name) for i, f in enumerate(schema.fields)])


def read_gazetteer_cities(spark: SparkSession, path: str) -> DataFrame:
    """The gazetteer city file: nineteen text columns."""
    return _read_tsv(spark, path, GAZETTEER_CITIES)


def read_gazetteer_regions(spark: SparkSession, path: str) -> DataFrame:
    """The gazetteer first-level region file: four text columns."""
    return _read_tsv(spark, path, GAZETTEER_REGIONS)
