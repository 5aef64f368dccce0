"""Text expressions: blank handling and gazetteer field splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def nullify_blank(c: Column) -> Column:
    """'' becomes NULL; white space and case are left alone."""
    return F.nullif(c, F.lit(""))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into NULL in every top-level text column, without trimming."""
    return df.select(*[
        nullify_blank(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields])


def alternate_name(alternates: Column, position: int) -> Column:
    """The `position`-th (0-based) comma-separated alternate name, untrimmed.

    Missing and '' items give NULL.
    """
    return nullify_blank(F.get(F.split(alternates, ",", -1), position))


def split_admin_code(code: Column) -> tuple[Column, Column]:
    """Split 'CC.NN' at its first dot into (country code, region code).

    A code without a dot gives NULL for both parts.
    """
    has_dot = F.instr(code, ".") > 0
    country = F.when(has_dot, F.substring_index(code, ".", 1))
    region = F.when(has_dot, F.substr(code, F.instr(code, ".") + F.lit(1)))
    return country, region
