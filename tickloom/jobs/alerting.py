"""Alerting job: detect price spikes in the movers mart and write a report."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.operators import alerts
from tickloom.sources.folders import Draft
from tickloom.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


class AlertRunResult(NamedTuple):
    """The alerts detected and the report written by one run."""

    alerts: DataFrame
    alert_count: int
    report: DataFrame
    report_folder: str


def check_spikes(
    movers: DataFrame, threshold: float = alerts.SPIKE_THRESHOLD_PCT
) -> DataFrame:
    """Log and return the price spikes in ``movers``, at most one per symbol."""
    spikes = alerts.spikes(movers, threshold).drop("direction")
    if log.isEnabledFor(logging.INFO):
        for (line,) in (
            spikes.orderBy("row_no")
            .select(alerts.format_spike_line())
            .toLocalIterator()
        ):
            log.info("%s", line)
    return spikes


def run_alerts(
    movers: DataFrame, report_path: str, threshold: float = alerts.SPIKE_THRESHOLD_PCT
) -> AlertRunResult:
    """Check ``movers`` for spikes and write a new report snapshot as text files, to be read in filename order."""
    spikes = check_spikes(movers, threshold)
    alert_count = spikes.count()
    log.info("%d alerts detected", alert_count)
    report_lines = alerts.report(spikes)
    with Draft(movers.sparkSession, report_path) as draft:
        report_lines.orderBy("line_no").select("line").write.text(draft.path)
        return AlertRunResult(
            spikes,
            alert_count,
            report_lines,
            SnapshotTable(report_path).adopt(movers.sparkSession, draft),
        )
