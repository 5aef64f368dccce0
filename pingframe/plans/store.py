"""Warehouses for job runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pingframe.session import new_run_dir
from pingframe.sources.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder below the shared checkpoint folder."""
    return Warehouse(spark, new_run_dir(spark, label))


def open_warehouse(spark: SparkSession, label: str, folder: str | None = None) -> Warehouse:
    """The warehouse in `folder`, continuing from what earlier runs stored
    there; without a folder, a fresh one."""
    return Warehouse(spark, folder) if folder else fresh_warehouse(spark, label)
