"""The daily transforms of both feeds, shared by the ingest jobs and reports.

A flow is built for a set of landing days (or all days). The day filter is
written on the raw `date` column, so it prunes partitions and reaches the
scan before any flattening.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingframe.operators import facts, feeds
from pingframe.plans.context import Context
from pingframe.schemas import FEED_FLAT_COLUMNS
from pingframe.sources.feeds import between_days


class Flows:
    """Staged, validated and standardized rows of both feeds for some days."""

    def __init__(self, ctx: Context, days: DataFrame | dt.date | None = None,
                 starlink_only: bool = False, materialize: bool = False,
                 span: tuple[dt.date, dt.date] | None = None, counted: bool = False):
        """`materialize` checkpoints each feed's marked staging rows once, so a
        job that writes facts, rejects and counts scans the raw feed once;
        `counted` does so with the standardized rows, for jobs that both count
        and load them. `span` is the first and last of several days: literal
        bounds prune the scan, which a join with the days does not."""
        self.ctx = ctx
        self.days = days
        self.starlink_only = starlink_only
        self.materialize = materialize
        self.span = span
        self.counted = counted

    def _restrict(self, raw: DataFrame) -> DataFrame:
        if self.days is None:
            return raw
        if isinstance(self.days, dt.date):
            return raw.where(F.col("date") == F.lit(self.days))
        if self.span is not None:
            raw = between_days(raw, *self.span)
        # One row per requested day: bounded by the length of the range.
        return raw.join(F.broadcast(self.days.select(F.col("pending_date").alias("date"))),
                        "date", "left_semi")

    @cached_property
    def asns(self) -> DataFrame:
        return self.ctx.asns_for(self.starlink_only)

    def ndt_flat(self) -> DataFrame:
        return feeds.ndt_flatten(feeds.ndt_quality_filter(self._restrict(self.ctx.ndt())))

    def cf_flat(self) -> DataFrame:
        return feeds.cf_flatten(feeds.cf_quality_filter(self._restrict(self.ctx.cf())))

    def _marked(self, flat: DataFrame, columns, checks) -> DataFrame:
        marked = facts.mark_flat(flat, self.asns, columns, checks)
        return marked.checkpoint(eager=True) if self.materialize else marked

    @cached_property
    def ndt_stage(self) -> tuple[DataFrame, DataFrame]:
        marked = self._marked(self.ndt_flat(), facts.NDT_FLAT_COLUMNS, facts.NDT_STAGE_CHECKS)
        accepted, rejected = facts.split_marked(marked)
        return facts.dedup_staged(accepted, facts.NDT_FLAT_COLUMNS), rejected

    @cached_property
    def cf_stage(self) -> tuple[DataFrame, DataFrame]:
        marked = self._marked(self.cf_flat(), facts.CF_FLAT_COLUMNS, facts.CF_STAGE_CHECKS)
        accepted, rejected = facts.split_marked(marked)
        return facts.dedup_staged(accepted, facts.CF_FLAT_COLUMNS), rejected

    def conformed_before_dedup(self) -> DataFrame:
        """Both feeds' accepted staging rows, stacked, before deduplication."""
        ndt, _ = facts.conform_flat(self.ndt_flat(), self.asns, facts.NDT_FLAT_COLUMNS,
                                    facts.NDT_STAGE_CHECKS)
        cf, _ = facts.conform_flat(self.cf_flat(), self.asns, facts.CF_FLAT_COLUMNS,
                                   facts.CF_STAGE_CHECKS)
        return feeds.stack_feeds(ndt, cf).select(*FEED_FLAT_COLUMNS)

    @cached_property
    def _ndt_marked(self) -> DataFrame:
        rows = facts.ndt_standardized(self.ndt_stage[0], self.ctx.ndt_sets,
                                      self.ctx.client_index, self.ctx.server_index)
        return rows.checkpoint() if self.counted else rows

    @cached_property
    def _cf_marked(self) -> DataFrame:
        rows = facts.cf_standardized(self.cf_stage[0], self.ctx.cf_sets,
                                     self.ctx.client_index, self.ctx.airport_table)
        return rows.checkpoint() if self.counted else rows

    def ndt_marked(self) -> DataFrame:
        return self._ndt_marked

    def cf_marked(self) -> DataFrame:
        return self._cf_marked

    def unified(self) -> DataFrame:
        return facts.unify(self.ndt_marked(), self.cf_marked())

    @cached_property
    def _checked(self) -> DataFrame:
        return facts.check_facts(self.unified())

    def checked(self) -> DataFrame:
        return self._checked

    def accepted(self) -> DataFrame:
        return self.checked().where(F.col("accepted")).drop("accepted", "reasons")
