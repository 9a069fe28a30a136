"""Warehouse of raw trades, raw metrics and their derived models, registered under fixed names in the catalog."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from tickloom.jobs import refresh
from tickloom.jobs.alerting import check_spikes
from tickloom.jobs.maintenance import find_missing_windows
from tickloom.operators import marts
from tickloom.operators.alerts import SPIKE_THRESHOLD_PCT
from tickloom.operators.staging import (
    STAGED_METRICS,
    STAGED_TRADES,
    most_complete,
    stage_trades,
)
from tickloom.session import run_concurrently
from tickloom.sources import catalog
from tickloom.sources.batches import BY_TRADE_DATE, BY_WINDOW_DATE
from tickloom.sources.catalog import CatalogTable

VIEWS = ("stg_trades", "stg_metrics")


@dataclass(frozen=True)
class Warehouse:
    """Manages the raw tables in the ``raw`` namespace and the staging views and marts in the ``models`` namespace.

    Any session that shares the catalog can read them by name. Pause other writers during ``repair`` and ``expire``.
    """

    raw: str
    models: str

    def __post_init__(self) -> None:
        catalog.validate_identifier(self.models)

    @property
    def trades(self) -> CatalogTable:
        """The raw trades table."""
        return CatalogTable(f"{self.raw}.raw_trades", BY_TRADE_DATE)

    @property
    def metrics(self) -> CatalogTable:
        """The raw windowed metrics table."""
        return CatalogTable(f"{self.raw}.raw_metrics", BY_WINDOW_DATE)

    @property
    def summaries(self) -> CatalogTable:
        """The summary table for expired trades, with one row per symbol and hour."""
        return CatalogTable(
            f"{self.raw}.trade_summaries",
            BY_TRADE_DATE._replace(millis="unix_millis(hour)"),
        )

    def model(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a staging view or mart by name."""
        return CatalogTable(f"{self.models}.{name}").read(spark)

    def load(self, trades: DataFrame, metrics: DataFrame) -> None:
        """Append to the raw tables, creating them if needed. Views update immediately, marts after a refresh."""
        self._finish_expiry(trades.sparkSession)
        run_concurrently(
            trades.sparkSession,
            lambda: self.trades.append(trades),
            lambda: self.metrics.append(metrics),
        )

    def publish(self, spark: SparkSession) -> DataFrame:
        """Create or replace the staging views in the catalog, then run ``refresh``."""
        catalog.create_namespace(spark, self.models)
        for name, view, table in zip(
            VIEWS, (STAGED_TRADES, STAGED_METRICS), (self.trades, self.metrics)
        ):
            spark.sql(
                f"create or replace view {self.models}.{name} as {view.sql(table.name)}"
            )
        return self.refresh(spark)

    def refresh(self, spark: SparkSession) -> DataFrame:
        """Fully rebuild the three marts, including expired trades, then validate their keys and return their sizes."""
        self._finish_expiry(spark)
        if any(
            table.beside("repair").exists(spark)
            for table in (self.trades, self.metrics)
        ):
            raise refresh.RefreshError(
                "A repair of the raw tables was interrupted; run it again first"
            )
        totals = marts.compute_hourly_totals(stage_trades(self.trades.read(spark)))
        if self.summaries.exists(spark):
            expired = (
                self.summaries.read(spark)
                .filter("trade_count > 0")
                .select(*totals.columns)
            )
            totals = marts.merge_hourly_totals(totals.union(expired))
        return refresh.verify_marts(
            refresh.build_marts(
                totals, self.metrics.read(spark), catalog.PREFIX + self.models
            )
        )

    def repair(self, spark: SparkSession) -> DataFrame:
        """Deduplicate trades and metric windows, backfill missing windows, then run ``refresh``.

        Each step reads the previous step's output. Rerun to complete a failed repair.
        """
        self._leave_one_of_each(spark, self.trades, DataFrame.distinct)
        self._leave_one_of_each(spark, self.metrics, most_complete)
        self.metrics.append(
            find_missing_windows(self.trades.read(spark), self.metrics.read(spark))
        )
        return self.refresh(spark)

    def expire(self, spark: SparkSession, cutoff: date) -> None:
        """Replace trades before the UTC date ``cutoff`` with hourly summaries. Trades with no timestamp never expire.

        The new summaries are written to a draft table and committed by renaming it. If the job is interrupted after
        the commit, the next job on this warehouse completes the expiry, so no trade is lost or double-counted.
        """
        self._finish_expiry(spark)
        expired = self.trades.read(spark).filter(col("trade_date") < cutoff)
        summaries = marts.compute_hourly_summaries(expired)
        if self.summaries.exists(spark):
            existing = self.summaries.read(spark).join(
                expired.select("trade_date").distinct(), "trade_date", "semi"
            )
            summaries = marts.merge_hourly_totals(
                summaries.union(existing.select(*summaries.columns))
            )
        draft_table = self.summaries.beside("draft")
        draft_table.replace(summaries)
        draft_table.rename(spark, self.summaries.beside("pending"))
        self._finish_expiry(spark)

    def spikes(
        self, spark: SparkSession, threshold: float = SPIKE_THRESHOLD_PCT
    ) -> DataFrame:
        """Check the movers mart for spikes and log each one."""
        return check_spikes(self.model(spark, refresh.MOVERS), threshold)

    def sizes(self, spark: SparkSession) -> DataFrame:
        """Return the kind, row count, distinct symbol count and total trade count of each view and mart."""

        def compute_model_stats(name: str) -> DataFrame:
            df = self.model(spark, name)
            is_view = (
                spark.catalog.getTable(f"{self.models}.{name}").tableType == "VIEW"
            )
            return df.agg(
                lit(name).alias("model"),
                lit("view" if is_view else "table").alias("kind"),
                count("*").alias("row_count"),
                count_distinct("symbol").alias("symbol_count"),
                zeroifnull(
                    F.sum("trade_count" if "trade_count" in df.columns else lit(1))
                ).alias("trade_total"),
            )

        return reduce(DataFrame.union, map(compute_model_stats, VIEWS + refresh.MARTS))

    def _finish_expiry(self, spark: SparkSession) -> None:
        pending_table = self.summaries.beside("pending")
        if pending_table.exists(spark):
            summaries = pending_table.read(spark)
            self.summaries.replace(summaries, only_their_dates=True)
            self.trades.drop_dates(
                spark,
                (day for (day,) in summaries.select("trade_date").distinct().collect()),
            )
            pending_table.drop(spark)

    @staticmethod
    def _leave_one_of_each(
        spark: SparkSession, table: CatalogTable, deduplicate: Callable
    ) -> None:
        """Deduplicate a table via a backup. A retry appends to the existing backup, so ``deduplicate`` is reapplied."""
        backup_table = table.beside("repair")
        is_retry = backup_table.exists(spark)
        backup_table.append(deduplicate(table.read(spark)))
        table.replace(
            deduplicate(backup_table.read(spark))
            if is_retry
            else backup_table.read(spark)
        )
        backup_table.drop(spark)
