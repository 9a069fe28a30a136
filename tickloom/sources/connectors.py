"""Tables in external systems, such as a data warehouse, accessed through a Spark data source connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import cached
from tickloom.sources.batches import Batch


@dataclass(frozen=True)
class ConnectorTable:
    """A table backed by an arbitrary Spark data source.

    The external system cannot detect replayed batches, so delivery is at-least-once.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table through the connector."""
        return spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the rows of one batch, skipping the write if it is empty."""
        with cached(df):
            if df.count():
                df.write.format(self.format).options(**self.options).mode(
                    "append"
                ).save()


def parse_connector_address(address: str) -> ConnectorTable | None:
    """Parse ``connector:<format>?<option>=<value>&...`` into a table, or return None for any other scheme."""
    if not address.startswith("connector:"):
        return None
    format_name, _, query_string = address.removeprefix("connector:").partition("?")
    return ConnectorTable(format_name, dict(parse_qsl(query_string)))
