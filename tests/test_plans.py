"""Physical plans: filters reach the scan, no Python UDFs, no cross joins."""

import pytest

from pingframe.plans import feeds, servers
from pingframe.plans.args import as_month, month_range, parse_range_text, past_day
import datetime as dt


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_scan(spark, data_root):
    plan = physical(feeds.scan_ndt(spark, f"{data_root}/sf0.001", "2024-01-02", "2024-01-03"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-02)" in plan


def test_nested_columns_pruned(spark, data_root):
    plan = physical(feeds.cf_quality_filter(spark, f"{data_root}/sf0.001"))
    assert "loadedJitterMs" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("build", [servers.ndt_best_servers
                                   ])
def test_no_python_or_cross_joins(spark, data_root, build):
    plan = physical(build(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


TODAY = dt.date(2025, 10, 1)


def test_argument_rules():
    assert past_day("2023-10-01", dt.date(2024, 5, 12)) == dt.date(2023, 10, 1)
    for bad, today in [("2023-10-01", dt.date(2022, 5, 12)), ("2023-10-01", dt.date(2023, 10, 1)),
                       ("15-11-2024", TODAY)]:
        with pytest.raises(ValueError):
            past_day(bad, today)
    assert parse_range_text("2023-10-01:2023-10-31", TODAY) == (dt.date(2023, 10, 1),
                                                                dt.date(2023, 10, 31))
    assert parse_range_text("2024-11-12", dt.date(2025, 1, 25)) == (dt.date(2024, 11, 12),
                                                                    dt.date(2025, 1, 24))
    for bad, today in [("2024-11-12 to 2025-01-24", TODAY), ("2024-11-12:2024-10-28", TODAY),
                       ("2024-11-12:2024-11-27", dt.date(2024, 11, 22)),
                       ("2024-11-12:2024-11-27", dt.date(2024, 11, 12))]:
        with pytest.raises(ValueError):
            parse_range_text(bad, today)
    assert month_range("2024-11", "2025-02") == [(2024, 11), (2024, 12), (2025, 1), (2025, 2)]
    assert month_range("2024-03", None) == [(2024, 3)]
    with pytest.raises(ValueError):
        month_range("2024-03", "2024-01")
    with pytest.raises(ValueError):
        as_month("2024-13")
