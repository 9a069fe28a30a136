"""Price spike notifications, rate-limited by a per-symbol cooldown."""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.operators.alerts import SPIKE_THRESHOLD_PCT
from tickloom.operators.staging import filter_valid_windows
from tickloom.session import register_module_by_value
from tickloom.sources.batches import BY_WINDOW_DATE
from tickloom.streaming.outputs import TableOutput, create_append_output

register_module_by_value(__name__)

_NOTIFICATION_SCHEMA = (
    "symbol string, end_us bigint, change double, suppressed_before bigint"
)
_COOLDOWN_STATE_SCHEMA = (
    "notified_us array<bigint>, seen_us array<bigint>, suppressed bigint"
)


def notifications(
    metrics: DataFrame,
    path: str,
    threshold: float = SPIKE_THRESHOLD_PCT,
    cooldown_seconds: int = 300,
    memory_seconds: int = 86_400,
) -> TableOutput:
    """Append each symbol's first spike to an outbox, then each spike ending at least a cooldown after the last sent.

    Only spikes leave the JVM, and each task deduplicates its windows before the shuffle. A symbol's
    state holds its spikes from the last ``memory_seconds``. An out-of-order spike is sent if no
    notification falls within one cooldown period of it. Otherwise, or if it predates the state retention
    period, it is counted as suppressed in the next notification.
    """
    spikes = (
        filter_valid_windows(metrics)
        .where(F.abs("price_change_pct") > threshold)
        .selectExpr(
            "symbol", "unix_micros(window_end) as end_us", "price_change_pct as change"
        )
    )
    notify = partial(
        _emit_notifications, cooldown_seconds * 1_000_000, memory_seconds * 1_000_000
    )
    outbox = (
        spikes.mapInPandas(_deduplicate_windows, spikes.schema)
        .groupBy("symbol")
        .applyInPandasWithState(
            notify,
            _NOTIFICATION_SCHEMA,
            _COOLDOWN_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("window_end", timestamp_micros("end_us"))
        .selectExpr(
            "symbol", "window_end", "change as price_change_pct", "suppressed_before"
        )
    )
    return create_append_output(outbox, path, BY_WINDOW_DATE)


def _get_largest_change_per_window(*chunks: pd.DataFrame) -> pd.DataFrame:
    """Return the row with the largest absolute change per window, in time order. Ties prefer the positive change."""
    spikes = pd.concat(chunks)
    changes = spikes["change"].to_numpy()
    sorted_spikes = spikes.iloc[
        np.lexsort((changes, np.abs(changes), spikes["end_us"]))
    ]
    return sorted_spikes.drop_duplicates(["symbol", "end_us"], keep="last")


def _deduplicate_windows(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if deduplicated_chunks := [
        _get_largest_change_per_window(chunk) for chunk in chunks
    ]:
        yield _get_largest_change_per_window(*deduplicated_chunks)


def _emit_notifications(
    cooldown_us: int,
    memory_us: int,
    key: tuple,
    chunks: Iterator[pd.DataFrame],
    wait: GroupState,
) -> Iterator[pd.DataFrame]:
    notified_us, seen_us, suppressed_count = wait.get if wait.exists else ([], [], 0)
    notified_us = list(notified_us)
    spikes = _get_largest_change_per_window(
        *map(_get_largest_change_per_window, chunks)
    )
    spikes = spikes[~spikes["end_us"].isin(seen_us)]
    end_times = spikes["end_us"].to_numpy()
    changes = spikes["change"].to_numpy()
    output_rows, reported_count = [], 0
    index = int(np.searchsorted(end_times, seen_us[-1] - memory_us)) if seen_us else 0
    while index < len(end_times):
        end_us = int(end_times[index])
        notified_index = bisect_right(notified_us, end_us - cooldown_us)
        if (
            notified_index == len(notified_us)
            or notified_us[notified_index] >= end_us + cooldown_us
        ):
            output_rows.append(
                (
                    key[0],
                    end_us,
                    changes[index],
                    suppressed_count + index - reported_count,
                )
            )
            notified_us.insert(notified_index, end_us)
            suppressed_count, reported_count = 0, index + 1
        index = max(
            index + 1,
            int(np.searchsorted(end_times, notified_us[notified_index] + cooldown_us)),
        )
    seen_us = np.union1d(np.array(seen_us, np.int64), end_times)
    cutoff_us = int(seen_us[-1]) - memory_us
    retained_us = notified_us[bisect_right(notified_us, cutoff_us - cooldown_us) :]
    wait.update(
        (
            retained_us,
            seen_us[seen_us >= cutoff_us].tolist(),
            suppressed_count + len(end_times) - reported_count,
        )
    )
    if output_rows:
        yield pd.DataFrame(
            output_rows, columns=["symbol", "end_us", "change", "suppressed_before"]
        )
