"""Streaming sinks that incrementally update the NAV tables as extracts arrive.

A correction can invalidate a valuation and reinstate an older one, so these jobs need each fund's full history.
They persist it in fact tables and recompute only the funds or fund dates affected by each micro-batch, using the
same transformations as the full refresh.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navforge.models import company_nav, staging, star
from navforge.models.fund_nav import (
    fund_nav,
    latest_nav,
    nav_trail,
    filter_rows_with_nav,
)
from navforge.operators.joins import union_by_name
from navforge.plans import incremental
from navforge.session import run_concurrently
from navforge.sources.scratch import ScratchSpace
from navforge.sources.warehouse import Warehouse
from navforge.streaming.runner import start


class CurrentFundNavSink:
    """Maintains each fund's latest NAV on or before the run date in the ``current`` table.

    Events after the run date are retained. Restarting with a different run date first recomputes the funds that have
    events between the old and new dates.
    """

    LAYER = "streamed_fund_nav"

    def __init__(self, warehouse: Warehouse, run_date: date):
        self.warehouse = warehouse
        self.run_date = run_date
        self.events = incremental.get_event_table(warehouse, self.LAYER)
        self.current = warehouse.keyed_table(
            self.LAYER,
            "current_nav",
            ["fund_name"],
            "fund_name string, nav_date date, nav decimal(38,9), anchor_date date, anchor_amount decimal(38,9)",
            bucket_by="fund_name",
        )
        self.run_dates = warehouse.table(self.LAYER, "run_dates", "run_date date")

    def start(self, fund_data: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw fund rows."""
        self._catch_up()
        versions = staging.clean_fund(fund_data).select(*star.EVENT_COLUMNS)
        return start(
            versions.writeStream.foreachBatch(self.apply),
            self.warehouse,
            self.LAYER,
            every,
        )

    def apply(self, fund_rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of cleaned fund rows idempotently."""
        self._recompute(
            incremental.merge_events(self.events, fund_rows, batch_id).select(
                "fund_name"
            )
        )

    def _catch_up(self) -> None:
        """Update ``current`` to this run date. Until that completes, ``run_dates`` lists every date it may reflect."""
        stored_dates = {row.run_date for row in self.run_dates.read().collect()}
        if stored_dates == {self.run_date}:
            return
        run_date_df = self.warehouse.spark.range(1, numPartitions=1).select(
            F.lit(self.run_date).alias("run_date")
        )
        if stored_dates:
            self.run_dates.append(run_date_df, self.run_dates.next_batch())
            in_range = F.col("transaction_date").between(
                min(self.run_date, *stored_dates), max(self.run_date, *stored_dates)
            )
            self._recompute(self.events.read().filter(in_range).select("fund_name"))
        self.run_dates.replace(run_date_df, self.run_dates.next_batch())

    def _recompute(self, affected_funds: DataFrame) -> None:
        """Recompute current NAV for the given funds. Idempotent, because only changed rows are written."""
        history = self.events.read(among=affected_funds).filter(
            F.col("transaction_date") <= self.run_date
        )
        latest = (
            filter_rows_with_nav(nav_trail(history))
            .groupBy("fund_name")
            .agg(latest_nav().alias("latest"))
        )
        current_navs = latest.select("fund_name", "latest.*").withColumnRenamed(
            "date", "nav_date"
        )
        incremental.replace_groups(
            self.current, affected_funds, current_navs, self.current.next_batch()
        )


class ScaledCompanyNavSink:
    """Maintains scaled company NAV over all ingested rows in ``mart``, regardless of which extract arrives first."""

    LAYER = "streamed_company_nav"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.events = incremental.get_event_table(warehouse, self.LAYER)
        self.valuations = incremental.get_valuation_table(warehouse, self.LAYER)
        self.navs = incremental.get_nav_table(warehouse, self.LAYER)
        self.mart = warehouse.keyed_table(
            self.LAYER,
            "company_nav_scaled",
            ["company_id", "nav_date", "fund_name"],
            "fund_name string, company_id bigint, company_name string, nav_date date, company_valuation decimal(38,9), "
            "fund_nav decimal(38,9), total_company_valuation decimal(38,9), scale_pct decimal(38,9), "
            "company_nav decimal(38,9)",
            **incremental.fund_year_partitioning("nav_date"),
        )

    def start(
        self, fund_data: DataFrame, company_data: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start one query over both raw extracts, so they share a checkpoint and the mart has a single writer."""
        events = staging.clean_fund(fund_data).select(
            F.struct(*star.EVENT_COLUMNS).alias("event")
        )
        valuations = star.valuation_versions(staging.clean_company(company_data))
        combined_df = union_by_name(
            [events, valuations.select(F.struct("*").alias("valuation"))]
        )
        return start(
            combined_df.writeStream.foreachBatch(self.apply),
            self.warehouse,
            self.LAYER,
            every,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently. Each row holds either an ``event`` or a ``valuation`` struct."""

        def extract_records(struct_col: str) -> DataFrame:
            return batch_df.filter(F.col(struct_col).isNotNull()).select(
                f"{struct_col}.*"
            )

        changed_navs, changed_valuations = run_concurrently(
            self.warehouse.spark,
            lambda: self._update_navs(extract_records("event"), batch_id),
            lambda: incremental.merge_valuations(
                self.valuations, extract_records("valuation"), batch_id
            ),
        )
        valuation_keys = changed_valuations.select("fund_name", "valuation_date")
        with ScratchSpace(self.warehouse.spark) as scratch:
            # Materialize the distinct fund dates: they filter three tables and are far fewer than the changed rows.
            affected_keys = scratch.store(
                changed_navs.select("fund_name", "date")
                .union(valuation_keys)
                .distinct()
            )
            scaled_navs = company_nav.compute_scaled_nav(
                self.valuations.read(among=affected_keys.toDF(*valuation_keys.columns)),
                self.navs.read(among=affected_keys),
            )
            incremental.replace_groups(
                self.mart,
                affected_keys.toDF(*company_nav.FUND_DATE_KEY),
                scaled_navs,
                batch_id,
            )

    def _update_navs(self, fund_rows: DataFrame, batch_id: int) -> DataFrame:
        affected_funds = incremental.merge_events(
            self.events, fund_rows, batch_id
        ).select("fund_name")
        navs = fund_nav(nav_trail(self.events.read(among=affected_funds)))
        return incremental.replace_groups(self.navs, affected_funds, navs, batch_id)
