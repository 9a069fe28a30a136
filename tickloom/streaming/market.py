"""The main streaming job: one trade topic feeds the trades table, the metrics table and the metric topic."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tickloom import schemas
from tickloom.operators.messages import encode_metric, parse_trades
from tickloom.operators.metrics import (
    METRIC_INPUTS,
    Windowing,
    compute_streaming_metrics,
)
from tickloom.session import cached
from tickloom.sources import folders
from tickloom.sources.batches import BY_TRADE_DATE, BY_WINDOW_DATE, AppendTarget, Batch
from tickloom.sources.tables import AppendTable, stream_table
from tickloom.sources.topics import Topic
from tickloom.streaming.outputs import Output, await_outputs

PREVIEW_ROWS = 20
# A stored trade plus its topic partition and offset, which break ties for the first and last trade of a window.
_TRADE_WITH_OFFSET_SCHEMA = schemas.extend_schema(
    schemas.STORED_TRADE, partition_id=LongType(), record_offset=LongType()
)


def trades_table(path: str) -> AppendTable:
    """Return the table of stored trades."""
    return AppendTable(path, schemas.STORED_TRADE, BY_TRADE_DATE)


def metrics_table(path: str) -> AppendTable:
    """Return the table of metrics for closed windows."""
    return AppendTable(path, schemas.METRIC, BY_WINDOW_DATE)


@dataclass(frozen=True)
class MarketStream:
    """Configuration of the streaming job. Omitted sinks are not written."""

    source: Topic
    checkpoint: str
    trades: AppendTarget | None = None
    """Sink for all parsed records."""
    metrics: AppendTarget | None = None
    """Sink that receives each window once, when it closes."""
    updates: Topic | None = None
    """Topic that receives a window as keyed JSON whenever a batch updates it."""
    preview: bool = False
    """Whether to print each batch's updated windows."""
    preview_rows: int | None = PREVIEW_ROWS
    """Maximum number of windows to print as a table. None prints all of them as JSON lines."""
    windowing: Windowing = Windowing()
    from_newest: bool = False
    """Whether the first run starts from the latest offsets, skipping records already on the topic."""
    decode_once: bool = False
    """Whether to compute windows from the trades table, so that only the trades query decodes the topic.

    This saves most of the window queries' work, but they see a trade only after it is stored. The table must be a
    folder owned by this job.
    """
    trades_every_seconds: int = 30
    metrics_every_seconds: int = 30
    updates_every_seconds: int = 15

    def start(
        self, spark: SparkSession, catch_up: bool = False
    ) -> dict[str, StreamingQuery]:
        """Start or resume the queries and return them by name. With ``catch_up`` they stop once caught up."""
        queries = {}
        try:
            for name, (output, trigger_seconds) in self._outputs(spark).items():
                queries[name] = output.start(
                    self.checkpoint_of(name), None if catch_up else trigger_seconds
                )
                if catch_up and self.decode_once and name == "trades":
                    queries[name].awaitTermination()
        except BaseException:
            for query in queries.values():
                query.stop()
            raise
        return queries

    def run(self, spark: SparkSession, catch_up: bool = False) -> None:
        """Start the queries and await termination, raising as soon as any of them fails."""
        await_outputs(self.start(spark, catch_up))

    def checkpoint_of(self, output_name: str) -> str:
        """Return the checkpoint location of the named output."""
        return f"{self.checkpoint}/{output_name}"

    def _outputs(self, spark: SparkSession) -> dict[str, tuple[Output, int]]:
        if self.from_newest:
            records = self.source.subscribe_at_end(spark, self.checkpoint)
        else:
            records = self.source.subscribe(spark)
        trades_sink = self.trades
        schema = schemas.STORED_TRADE
        parsed_trades = parse_trades(records, *METRIC_INPUTS)
        if self.decode_once:
            if not isinstance(trades_sink, AppendTable):
                raise ValueError("Decoding once needs a trades table in a folder")
            trades_sink = replace(trades_sink, schema=_TRADE_WITH_OFFSET_SCHEMA)
            schema = _TRADE_WITH_OFFSET_SCHEMA
            folders.make_folder(spark, trades_sink.path)
            parsed_trades = stream_table(
                spark, trades_sink.path, schema, self.checkpoint
            )
        windows = compute_streaming_metrics(parsed_trades, self.windowing)
        outputs = {}
        if trades_sink:
            trades_to_store = parse_trades(records).select(*schema.names)
            outputs["trades"] = (
                Output(trades_to_store, trades_sink.append),
                self.trades_every_seconds,
            )
        if self.metrics:
            outputs["metrics"] = (
                Output(windows, self.metrics.append),
                self.metrics_every_seconds,
            )
        if self.updates or self.preview:
            write_updates = self._publish_and_preview if self.preview else self._publish
            outputs["updates"] = (
                Output(windows, write_updates, mode="update"),
                self.updates_every_seconds,
            )
        if not outputs:
            raise ValueError("The job has no target and no preview")
        return outputs

    def _publish(self, updated_windows: DataFrame, batch: Batch) -> None:
        if self.updates:
            self.updates.publish(updated_windows.withColumns(encode_metric()), batch)

    def _publish_and_preview(self, updated_windows: DataFrame, batch: Batch) -> None:
        """Publish to the topic and print the preview from one aggregation, so that they share its state."""
        with cached(updated_windows):
            # count() evaluates the whole batch, as the state store requires; show() would stop after a few rows.
            if updated_windows.count():
                self._publish(updated_windows, batch)
                self._print(updated_windows)

    def _print(self, updated_windows: DataFrame) -> None:
        if self.preview_rows is not None:
            updated_windows.show(self.preview_rows, truncate=False)
            return
        for (line,) in updated_windows.select(
            encode_metric()["record_value"]
        ).toLocalIterator():
            print(line)
