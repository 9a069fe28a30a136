"""Parquet tables with three write modes: append, replace and upsert.

All modes share one layout, which is resolved only by ``_resolve_current_generations``::

    <table>/[generation-<n>/]<partition>=<value>/[generation-<n>/][batch-<name>/]part-*

Replacing a table or partition creates a new generation. Reads and appends use only the latest generation.
Spark writes to a staging folder that is then renamed into place, so a failed write leaves no partial partition and
existing files are never overwritten. For a table with a fixed name and no old generations, see ``catalog``.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from tickloom.session import cached, unsorted_writes
from tickloom.sources import folders
from tickloom.sources.batches import Batch, DatePartitioning
from tickloom.sources.catalog import parse_catalog_address
from tickloom.sources.connectors import parse_connector_address
from tickloom.sources.folders import Draft, RunOwnedFolder

_GENERATION_GLOB = "generation-[0-9]*"
# Marks a table that uses partition overwrites. Tables without it can skip the per-partition generation lookup.
_PARTITION_OVERWRITE_MARKER = "_replaced_by_partition"


class LayoutError(ValueError):
    """Raised when a folder's layout would cause an operation to miss or double-count rows."""


def read_table(
    spark: SparkSession, address: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current rows of a Parquet file or folder, a catalog table, or a connector table."""
    if table := parse_catalog_address(address) or parse_connector_address(address):
        return table.read(spark) if schema is None else table.read(spark).to(schema)
    root, partition_generations = _resolve_current_generations(spark, address)
    partitions = folders.list_paths(spark, root, "*=*") if partition_generations else []
    current_paths = [
        partition_generations.get(name, f"{root}/{name}") for name in partitions
    ] or [root]
    return _read(spark, current_paths, schema, root).drop("shard")


def replace_table(
    df: DataFrame, address: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of a folder or catalog table with ``df`` and return the written rows."""
    if table := parse_catalog_address(address):
        return table.replace(df)
    return SnapshotTable(address).replace(df, partition_by)


def list_superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List the obsolete paths of a replaced or upserted table, for a retention job to delete."""
    root, partition_generations = _resolve_current_generations(spark, path)
    splits = [
        folder.rpartition("/")
        for folder in {root, *partition_generations.values()} - {path}
    ]
    return sorted(
        f"{base}/{name}"
        for base, _, latest in splits
        for name in _list_visible_paths(spark, base)
        if name != latest
    )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target equals, contains or is inside the source, since both would be read as one table."""
    if (
        source == target
        or is_folder(source)
        and is_folder(target)
        and folders.overlap(spark, source, target)
    ):
        raise ValueError(f"The target {target} overlaps the source {source}")


def is_folder(address: str) -> bool:
    """Return whether ``address`` is a filesystem path rather than a catalog or connector table name."""
    return not (parse_catalog_address(address) or parse_connector_address(address))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    checkpoint: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream the current rows of a Parquet file or folder, picking up new files as they arrive.

    If the stream's ``checkpoint`` is given, resuming after the table has been replaced raises ``LayoutError``.
    """
    root, partition_generations = _resolve_current_generations(spark, path)
    if partition_generations:
        raise LayoutError(
            f"Partitions of {path} get replaced, so a stream would see their rows more than once"
        )
    if checkpoint:
        generation_marker = f"follows{root.removeprefix(path).replace('/', '-')}"
        if folders.list_paths(spark, checkpoint, "follows*") not in (
            [],
            [generation_marker],
        ):
            raise LayoutError(
                f"{path} was replaced since this stream began; start it anew, with a new target"
            )
        folders.make_folder(spark, f"{checkpoint}/{generation_marker}")
    if folders.is_file(spark, root):
        # Spark only streams from folders and globs, so express the file path as a glob.
        folder, slash, name = folders.escape_glob(root).rpartition("/")
        root = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(root)
    )


@dataclass(frozen=True)
class AppendTable:
    """A date-partitioned table in which each batch adds one folder to every partition it writes to."""

    path: str
    schema: StructType
    dating: DatePartitioning

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append one batch, creating the table if needed. A replay writes only the batch's missing partitions."""
        spark = df.sparkSession
        partition_prefix = f"{self.dating.column}="
        root = _root(spark, self.path)
        if not all(
            name.startswith(partition_prefix)
            for name in _list_visible_paths(spark, root)
        ):
            raise LayoutError(
                f"{self.path} is not partitioned by {self.dating.column}, so nothing can be appended"
            )
        with Draft(spark, self.path) as staging, unsorted_writes(spark):
            # Replayed batches must still be computed to advance the streaming state.
            self.dating.gathered(df.select(*self.schema.names)).write.parquet(
                staging.path, None, self.dating.column
            )
            for name in folders.list_paths(spark, staging.path, f"{partition_prefix}*"):
                target = f"{_root(spark, f'{root}/{name}')}/batch-{batch.name}"
                if not folders.exists(spark, target):
                    staging.publish(target, name)

    def read(self, spark: SparkSession, batch: Batch | None = None) -> DataFrame:
        """Read the whole table or a single batch. The result is empty before the first append."""
        if batch is None:
            return _read_table_or_empty(spark, self.path, self.schema)
        root = _root(spark, self.path)
        patterns = (
            f"{parent_glob}/batch-{batch.name}"
            for parent_glob in ("*=*", f"*=*/{_GENERATION_GLOB}")
        )
        batch_paths = [
            f"{root}/{name}"
            for pattern in patterns
            for name in folders.list_paths(spark, root, pattern)
        ]
        return _read(spark, batch_paths, self.schema)


class SnapshotTable:
    """A table that is replaced in full or by partition.

    Each writer deletes its own older generations, except the previous one, which readers may still
    be using. Generations from earlier runs are retained; see ``list_superseded_paths``.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self._own: dict[str, deque[RunOwnedFolder]] = defaultdict(deque)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table. The result is empty before the first write."""
        return _read_table_or_empty(spark, self.path, schema)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable | None = None,
        whole: bool = True,
    ) -> DataFrame:
        """Replace the table with ``df``, or only the partitions in ``df`` if ``whole`` is false, and return the table.

        The table is left unchanged if ``verify`` raises on the staged data.
        """
        self.write(df, partition_by, verify, whole)
        return self.read(df.sparkSession, df.schema)

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable | None = None,
        whole: bool = True,
    ) -> None:
        """Write like ``replace``, but skip the file listing needed to read the table back."""
        spark = df.sparkSession
        with Draft(spark, self.path) as staging:
            df.write.partitionBy(*partition_by).parquet(staging.path)
            if verify:
                verify(_read(spark, [staging.path], df.schema))
            if whole:
                self.adopt(spark, staging)
                return
            root = _root(spark, self.path)
            folders.make_folder(spark, f"{root}/{_PARTITION_OVERWRITE_MARKER}")
            for name in folders.list_paths(spark, staging.path, "*=*"):
                self._add_generation(spark, staging, name, f"{root}/{name}")

    def adopt(self, spark: SparkSession, staging: Draft) -> str:
        """Commit staged data as the table's latest generation and return its path."""
        return self._add_generation(spark, staging, "", self.path)

    def _add_generation(
        self, spark: SparkSession, staging: Draft, subfolder: str, base_path: str
    ) -> str:
        latest_generation = folders.get_last_path(spark, base_path, _GENERATION_GLOB)
        next_number = (
            int(latest_generation.rpartition("-")[2]) + 1 if latest_generation else 0
        )
        owned_generations = self._own[base_path]
        owned_generations.append(
            staging.publish(f"{base_path}/generation-{next_number:010d}", subfolder)
        )
        if len(owned_generations) > 2:
            owned_generations.popleft().remove()
        return owned_generations[-1].path


class UpsertTable:
    """A table sharded by key, in which a merge rewrites only the affected shards.

    Each shard is replaced atomically, so a failed merge can be completed by retrying it.
    Concurrent writers are not supported.
    """

    def __init__(self, path: str, schema: StructType, shard: Column) -> None:
        """``shard`` is an integer expression derived from the row key, such as an hour number or a hash bucket."""
        self.path = path
        self.schema = schema
        self._shard = shard
        self._table = SnapshotTable(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. The result is empty before the first merge."""
        return self._table.read(spark, self.schema)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the shards affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        ``changes`` must have one row per key, and ``merge_fn`` must be idempotent.
        """
        spark = changes.sparkSession
        if not folders.get_last_path(spark, self.path, "shard=*"):
            if _list_visible_paths(spark, self.path):
                raise LayoutError(
                    f"{self.path} holds a table without shards, so nothing can be merged into it"
                )
            self._replace_shards(changes)
            return
        with cached(changes):
            shard_paths = [
                f"{self.path}/shard={shard}"
                for shard in changes.agg(collect_set(self._shard)).first()[0]
            ]
            if shard_paths:
                existing_paths = [
                    _root(spark, shard)
                    for shard in shard_paths
                    if folders.exists(spark, shard)
                ]
                self._replace_shards(
                    merge_fn(_read(spark, existing_paths, self.schema), changes)
                )

    def _replace_shards(self, df: DataFrame) -> None:
        # Rebalance to avoid small files and to split skewed shards across several tasks.
        sharded_df = df.select(*self.schema.names, self._shard.alias("shard")).hint(
            "rebalance", "shard"
        )
        self._table.write(sharded_df, ["shard"], whole=False)


def _root(spark: SparkSession, base_path: str) -> str:
    """Return the path of a table's or partition's latest generation, or ``base_path`` if it was never replaced."""
    latest_generation = folders.get_last_path(spark, base_path, _GENERATION_GLOB)
    return f"{base_path}/{latest_generation}" if latest_generation else base_path


def _resolve_current_generations(
    spark: SparkSession, path: str
) -> tuple[str, dict[str, str]]:
    """Return the table's current root and the latest generation path of each individually replaced partition."""
    root = _root(spark, path)
    if not folders.get_last_path(spark, root, f"{_PARTITION_OVERWRITE_MARKER}*"):
        return root, {}
    generations = folders.list_paths(spark, root, f"*=*/{_GENERATION_GLOB}")
    return root, {name.partition("/")[0]: f"{root}/{name}" for name in generations}


def _list_visible_paths(spark: SparkSession, folder: str) -> list[str]:
    return folders.list_paths(spark, folder, "[^_.]*")


def _read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    return (
        read_table(spark, path, schema)
        if folders.exists(spark, path)
        else _read(spark, [], schema)
    )


def _read(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None,
    root: str | None = None,
) -> DataFrame:
    if not paths:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    reader = (
        spark.read
        if root is None or paths == [root]
        else spark.read.option("basePath", root)
    )
    return (
        reader.parquet(*paths)
        if schema is None
        else reader.schema(schema).parquet(*paths).select(*schema.names)
    )
