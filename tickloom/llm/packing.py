"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Documents are split only if they exceed the maximum sequence length. Each piece, longest first, is assigned to the open
sequence with the tightest fit. If it fits in none, a new sequence is opened with the capacity that minimises cost per
token. Finally, each sequence shrinks to the smallest capacity that fits its contents. Pieces are hash-partitioned into
shards of a fixed target size that are packed independently, so task size does not grow with the corpus.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.session import register_module_by_value
from tickloom.sources.folders import checkpoint_to_shared_folder

register_module_by_value(__name__)


@dataclass(frozen=True)
class SequenceLengths:
    """Allowed sequence lengths in tokens, and the training cost model used to choose between them.

    A sequence of n tokens costs ``overhead + n + n ** 2 / attention_parity`` token equivalents, where
    ``attention_parity`` is the length at which attention takes as long as the rest of the model.
    """

    capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 64.0
    attention_parity: float = 24_576.0

    def __post_init__(self) -> None:
        if (
            min(self.capacities, default=0) < 1
            or self.overhead < 0
            or self.attention_parity <= 0
        ):
            raise ValueError(
                "Give at least one length. Lengths and costs must be positive."
            )

    def cost(self, capacity: int) -> float:
        """Return the training cost of one sequence, including padding."""
        return self.overhead + capacity + capacity**2 / self.attention_parity

    def cheapest(self, piece_length: int, remaining_tokens: int) -> int:
        """Return the capacity that fits the piece at the lowest cost per token, counting up to ``remaining_tokens``."""
        candidates = (
            capacity for capacity in self.capacities if capacity >= piece_length
        )
        return min(
            candidates,
            key=lambda capacity: (
                self.cost(capacity) / min(capacity, remaining_tokens),
                capacity,
            ),
        )

    def shortest(self, n_tokens: int) -> int:
        """Return the smallest capacity that fits ``n_tokens`` tokens."""
        return min(capacity for capacity in self.capacities if capacity >= n_tokens)


def pack_sequences(
    token_counts: DataFrame,
    lengths: SequenceLengths = SequenceLengths(),
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into sequences and return one row per document piece.

    Each row maps ``length`` tokens from ``start`` in the document to ``offset`` in sequence ``sequence_id``, which is
    padded to ``capacity``. A document with a null or non-positive token count gets one row with length 0 and no
    sequence. Duplicate rows are treated as one document. Ties on length are broken by the id as a string, nulls last,
    so the result does not depend on input order or partitioning.
    """
    max_capacity = max(lengths.capacities)
    n_tokens = col("n_tokens")
    clamped_count = greatest(n_tokens, lit(0)).cast("long")
    docs = checkpoint_to_shared_folder(
        token_counts.select("doc_id", clamped_count.alias("n_tokens")).distinct()
    )
    n_shards = math.ceil(
        (docs.agg(F.sum(ceil(n_tokens / max_capacity))).first()[0] or 1) / shard_pieces
    )
    start_offsets = explode(sequence(lit(0), n_tokens - 1, lit(max_capacity)))
    pieces = docs.where(n_tokens > 0).select("*", start_offsets.alias("start"))
    pieces = pieces.select(
        "doc_id",
        "start",
        least(n_tokens - col("start"), lit(max_capacity)).alias("length"),
    )

    def pack_shard(key: tuple[int], pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(
            ["length", "doc_id", "start"], ascending=[False, True, True]
        ).drop(columns="shard")
        seq_indices, offsets, capacities = zip(
            *best_fit(pdf["length"].tolist(), lengths)
        )
        sequence_ids = [seq_index * n_shards + int(key[0]) for seq_index in seq_indices]
        return pdf.assign(sequence_id=sequence_ids, offset=offsets, capacity=capacities)

    shard_id = pmod(xxhash64("*"), lit(n_shards))
    # Cast ids to strings so that large and null ids survive the round trip through pandas unchanged.
    sharded_pieces = pieces.withColumns(
        {"shard": shard_id, "doc_id": col("doc_id").cast("string")}
    )
    schema = StructType.fromDDL(
        "doc_id string, start long, length long, sequence_id long, offset long, capacity long"
    )
    packed_pieces = sharded_pieces.groupBy("shard").applyInPandas(pack_shard, schema)
    packed_pieces = packed_pieces.withColumn(
        "doc_id", col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    empty_docs = docs.where(n_tokens == 0).select(
        "doc_id", n_tokens.alias("start"), n_tokens.alias("length")
    )
    return packed_pieces.unionByName(empty_docs, allowMissingColumns=True)


def best_fit(
    pieces: Sequence[int], lengths: SequenceLengths
) -> list[tuple[int, int, int]]:
    """Pack the given piece lengths in order and return the sequence index, offset and final capacity for each."""
    used_tokens: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    assignments, remaining_tokens = [], sum(pieces)
    for piece_length in pieces:
        best_fit_index = bisect_left(open_sequences, (piece_length, 0))
        if best_fit_index < len(open_sequences):
            free_capacity, seq_index = open_sequences.pop(best_fit_index)
        else:
            free_capacity, seq_index = lengths.cheapest(
                piece_length, remaining_tokens
            ), len(used_tokens)
            used_tokens.append(0)
        assignments.append((seq_index, used_tokens[seq_index]))
        used_tokens[seq_index] += piece_length
        remaining_tokens -= piece_length
        if free_capacity > piece_length:
            insort(open_sequences, (free_capacity - piece_length, seq_index))
    capacities = [lengths.shortest(n_tokens) for n_tokens in used_tokens]
    return [
        (seq_index, offset, capacities[seq_index]) for seq_index, offset in assignments
    ]
