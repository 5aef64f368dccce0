"""Table constraints as data: each row gets the sorted list of rules it breaks.

Stored tables declare NOT NULL columns, text lengths, numeric ranges and keys.
Rather than failing a whole batch on the first bad row, rows are split into
accepted ones and rejected ones that carry their reasons; a strict mode fails
on the first rejected row instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pingframe.constants import DECIMAL_LIMIT


@dataclass(frozen=True)
class Check:
    """One rule: a column expression that is true when the row breaks it."""

    reason: str
    broken: Callable[[], Column] | None = None
    key: tuple[str, ...] = ()

    @staticmethod
    def not_null(col: str) -> "Check":
        return Check(f"null:{col}", lambda: F.col(col).isNull())

    @staticmethod
    def max_length(col: str, n: int) -> "Check":
        return Check(f"too_long:{col}", lambda: F.char_length(F.col(col)) > n)

    @staticmethod
    def in_range(col: str, limit: int = DECIMAL_LIMIT) -> "Check":
        return Check(f"out_of_range:{col}", lambda: F.abs(F.col(col)) >= limit)

    @staticmethod
    def parses(col: str, raw: str) -> "Check":
        """`col` is the typed form of `raw`; a non-NULL raw value that did not
        convert breaks the rule."""
        return Check(f"unparsed:{col}",
                     lambda: F.col(raw).isNotNull() & F.col(col).isNull())

    @staticmethod
    def unique_key(cols: list[str]) -> "Check":
        """Every copy of a key that occurs more than once is rejected."""
        return Check("duplicate_key:" + ",".join(cols), None, tuple(cols))


def with_reasons(df: DataFrame, checks: list[Check],
                 reasons_col: str = "reasons") -> DataFrame:
    """Add `reasons` (sorted, distinct, empty when the row is accepted)."""
    parts = []
    for check in checks:
        if check.key:
            copies = F.count(F.lit(1)).over(Window.partitionBy(*check.key))
            parts.append(F.when(copies > 1, F.lit(check.reason)))
        else:
            parts.append(F.when(F.coalesce(check.broken(), F.lit(False)), F.lit(check.reason)))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))
    return df.withColumn(reasons_col, reasons)


def split_by_checks(df: DataFrame, checks: list[Check],
                    strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with the input's columns, rejected rows plus `reasons`)."""
    marked = with_reasons(df, checks)
    if strict:
        marked = fail_on_rejects(marked)
    accepted = marked.where(F.size("reasons") == 0).drop("reasons")
    rejected = marked.where(F.size("reasons") > 0)
    return accepted, rejected


def fail_on_rejects(marked: DataFrame, reasons_col: str = "reasons") -> DataFrame:
    """Fail the job at the first row that breaks a rule."""
    return marked.where(F.assert_true(
        F.size(reasons_col) == 0,
        F.concat(F.lit("row breaks table constraints: "),
                 F.array_join(F.col(reasons_col), ","))).isNull())
