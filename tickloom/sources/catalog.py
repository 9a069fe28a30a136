"""Standard tables and views in the session catalog, readable by name from any other session or tool.

The catalog manages the underlying files. This module only issues table-level statements and never modifies a table
that the library did not create.
"""

import re
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.session import session_settings, unsorted_writes
from tickloom.sources.batches import Batch, DatePartitioning

PREFIX = "catalog:"
_OWNER_PROPERTY = "tickloom.owned"


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a dot-separated identifier safe to interpolate into SQL, or raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
        raise ValueError(f"{name!r} is no plain name of a namespace, table or view")
    return name


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, by default under the session's warehouse directory."""
    location_clause = (
        " location '{}'".format(re.sub(r"['\\]", r"\\\g<0>", location))
        if location
        else ""
    )
    spark.sql(
        f"create namespace if not exists {validate_identifier(name)}{location_clause}"
    )


@dataclass(frozen=True)
class CatalogTable:
    """A managed Parquet table, created on first write and partitioned by date if ``dating`` is set."""

    name: str
    dating: DatePartitioning | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists in the catalog."""
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, so writes from other sessions are visible."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. The catalog cannot detect replayed batches, so streaming delivery is at-least-once."""
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame, only_their_dates: bool = False) -> DataFrame:
        """Overwrite and return the table. With ``only_their_dates``, overwrite only the date partitions in ``df``."""
        overwrite_conf = {
            "spark.sql.sources.partitionOverwriteMode": (
                "dynamic" if only_their_dates else "static"
            )
        }
        with session_settings(df.sparkSession, overwrite_conf if self.dating else {}):
            self._insert(df, overwrite=True)
        return self.read(df.sparkSession)

    def drop_dates(self, spark: SparkSession, dates: Iterable[date]) -> None:
        """Drop the partitions for the given dates."""
        if partitions := ", ".join(
            f"partition ({self.dating.column} = '{day.isoformat()}')" for day in dates
        ):
            spark.sql(f"alter table {self._owned(spark)} drop if exists {partitions}")

    def rename(self, spark: SparkSession, target: "CatalogTable") -> None:
        """Rename the table to ``target``, which must not already exist."""
        spark.sql(f"alter table {self._owned(spark)} rename to {target.name}")

    def drop(self, spark: SparkSession) -> None:
        """Drop the table."""
        spark.sql(f"drop table {self._owned(spark)}")

    def beside(self, suffix: str) -> "CatalogTable":
        """Return an auxiliary table ``<name>_<suffix>`` with the same partitioning, for jobs that process this one."""
        return CatalogTable(f"{self.name}_{suffix}", self.dating)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        spark = df.sparkSession
        df = self.dating.gathered(df) if self.dating else df
        self._create(spark, df.schema)
        with unsorted_writes(spark) if self.dating else nullcontext():
            df.select(*spark.table(self.name).columns).write.insertInto(
                self._owned(spark), overwrite
            )

    def _create(self, spark: SparkSession, schema: StructType) -> None:
        if not self.exists(spark):
            if namespace := self.name.rpartition(".")[0]:
                create_namespace(spark, namespace)
            partition_clause = (
                f"partitioned by ({self.dating.column})" if self.dating else ""
            )
            spark.sql(
                f"""create table if not exists {self.name} ({schema.toNullable().toDDL()}) using parquet {partition_clause}
                    tblproperties ('{_OWNER_PROPERTY}' = 'true')"""
            )

    def _owned(self, spark: SparkSession) -> str:
        if (
            spark.sql(f"show tblproperties {self.name} ('{_OWNER_PROPERTY}')")
            .first()
            .value
            != "true"
        ):
            raise PermissionError(
                f"The table {self.name} was not created by this library, which leaves it as it is"
            )
        return self.name


def parse_catalog_address(
    address: str, partitioning: DatePartitioning | None = None
) -> CatalogTable | None:
    """Parse ``catalog:<namespace>.<name>`` into a table, or return None for any other scheme."""
    return (
        CatalogTable(address.removeprefix(PREFIX), partitioning)
        if address.startswith(PREFIX)
        else None
    )
