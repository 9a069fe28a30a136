"""MinHash signatures and exact Jaccard similarity over character shingles of lines, using Spark expressions or NumPy.

Lines are trimmed and lowercased. A character is a UTF-16 code unit, and a line shorter than a shingle is one shingle.
Both backends hash each shingle once and take the minimum hash per bin (one-permutation hashing; Li, Owen and Zhang,
2012). Densification fills empty bins from non-empty ones, with a separate probe order per bin (Shrivastava, 2017).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import batched
from operator import or_
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    btrim,
    coalesce,
    col,
    count,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    pandas_udf,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.columns import WHITE_SPACE, with_columns_evaluated_once, let
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

# Hashing several shingles per row amortises the cost of looking up and updating a line's minima. Must be a power of two.
_SHINGLES_PER_ROW = 32
_BIN_WIDTH = 2**32
_BINS_PER_STEP = 8
# Batch size that keeps the arrays small enough to fit in the CPU cache.
_LINES_PER_ARRAY = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleBackend(Protocol):
    """Interface for shingle operations on non-blank lines."""

    def signatures(
        self,
        lines: DataFrame,
        keys: Sequence[str],
        bin_cols: Sequence[str],
        **derived_cols: Column,
    ) -> DataFrame:
        """Return each distinct ``line``'s ``keys``, ``copies`` and columns derived from the MinHashes in ``bin_cols``."""

    def with_jaccard(self, pairs: DataFrame, at_least: float = 0.0) -> DataFrame:
        """Add the ``jaccard`` similarity of ``text_a`` and ``text_b``, and drop pairs scoring below ``at_least``."""

    def elements(self, texts: DataFrame) -> DataFrame:
        """Return one (``id``, ``element``) row per distinct shingle of ``text``."""


@dataclass(frozen=True)
class NativeShingleBackend:
    """Shingle backend that uses only built-in Spark expressions."""

    chars: int

    def signatures(
        self,
        lines: DataFrame,
        keys: Sequence[str],
        bin_cols: Sequence[str],
        **derived_cols: Column,
    ) -> DataFrame:
        """Compute MinHash signatures with one min aggregate per bin.

        A hash XORed with a bin's start is below the bin width only if it falls in that bin. Each minimum is initialised
        to that width, so hashes from other bins never update it and CPU branch mispredictions are rare.
        """
        code_units = col("units")
        last_start = col("last")
        lines = with_columns_evaluated_once(
            lines, units=coalesce(_encode_code_units(col("line")), lit(b""))
        )
        lines = with_columns_evaluated_once(lines, last=self._last_start(code_units))
        starts = explode(sequence(lit(1), last_start, lit(2 * _SHINGLES_PER_ROW)))

        def hash_to_bin_range(position: Column) -> Column:
            scaled = shiftright(
                shiftrightunsigned(self._hash(code_units, position), 16)
                * len(bin_cols),
                16,
            )
            return when(position <= last_start, scaled).otherwise(
                len(bin_cols) * _BIN_WIDTH
            )

        def get_bin_min(bin_index: int) -> Column:
            offsets = ", ".join(
                f"{name} ^ {bin_index * _BIN_WIDTH}L" for name in hashes
            )
            return expr(f"nullif(min(least({_BIN_WIDTH}, {offsets})), {_BIN_WIDTH})")

        hashes = {
            f"hash_{n}": hash_to_bin_range(col("start").bitwiseOR(2 * n))
            for n in range(_SHINGLES_PER_ROW)
        }
        minhashes = (
            lines.select(*keys, "units", "last", starts.alias("start"))
            .withColumns(hashes)
            .groupBy(*keys)
            .agg(
                expr("count_if(start = 1) as copies"),
                *(get_bin_min(n).alias(name) for n, name in enumerate(bin_cols)),
            )
        )
        return (
            _densify_bins(minhashes, bin_cols).withColumns(derived_cols).drop(*bin_cols)
        )

    def with_jaccard(self, pairs: DataFrame, at_least: float = 0.0) -> DataFrame:
        """Add ``jaccard`` and drop pairs scoring below ``at_least``.

        The union size gives an upper bound that prunes most dissimilar pairs before the intersection is computed.
        Set operations are projected separately from the lambdas so that Spark can use codegen for them.
        """
        pairs = with_columns_evaluated_once(
            pairs, one=self._hashes("text_a"), other=self._hashes("text_b")
        )
        pairs = with_columns_evaluated_once(
            pairs, either=size(array_union("one", "other"))
        )
        pairs = pairs.where(
            expr("(size(one) + size(other) - either) / either") >= at_least
        )
        pairs = with_columns_evaluated_once(
            pairs, jaccard=expr("size(array_intersect(one, other)) / either")
        )
        return pairs.where(col("jaccard") >= at_least)

    def elements(self, texts: DataFrame) -> DataFrame:
        hashed = with_columns_evaluated_once(texts, hashes=self._hashes("text"))
        return hashed.select("id", explode(array_distinct("hashes")).alias("element"))

    def _hashes(self, line_col: str) -> Column:
        def hash_shingles(code_units: Column) -> Column:
            starts = sequence(lit(1), self._last_start(code_units), lit(2))
            return transform(starts, lambda start: self._hash(code_units, start))

        return let(_encode_code_units(col(line_col)), hash_shingles)

    def _last_start(self, code_units: Column) -> Column:
        return greatest(length(code_units) - 2 * self.chars + 1, lit(1))

    def _hash(self, code_units: Column, start: Column) -> Column:
        return xxhash64(substring(code_units, start, lit(2 * self.chars)))


@dataclass(frozen=True)
class NumpyShingleBackend:
    """Shingle backend that uses NumPy, where each shingle costs a single update instead of one per bin."""

    chars: int

    def signatures(
        self,
        lines: DataFrame,
        keys: Sequence[str],
        bin_cols: Sequence[str],
        **derived_cols: Column,
    ) -> DataFrame:
        probe_orders = np.array(_build_probe_orders(len(bin_cols)))

        @pandas_udf(", ".join(f"{name} long" for name in bin_cols))
        def minhash_udf(texts: pd.Series) -> pd.DataFrame:
            batch_signatures = [
                self._minima(batch, probe_orders)
                for batch in batched(texts, _LINES_PER_ARRAY)
            ]
            return pd.DataFrame(
                np.concatenate(batch_signatures).view(np.int64), columns=bin_cols
            )

        hashed = lines.select(*keys, minhash_udf("line").alias("minima")).select(
            *keys, "minima.*"
        )
        return (
            hashed.withColumns(derived_cols)
            .groupBy(*keys, *derived_cols)
            .agg(count("*").alias("copies"))
        )

    def with_jaccard(self, pairs: DataFrame, at_least: float = 0.0) -> DataFrame:
        def compute_jaccard(hashes_a: np.ndarray, hashes_b: np.ndarray) -> float:
            union_size = len(_sorted_unique(np.concatenate((hashes_a, hashes_b))))
            return (len(hashes_a) + len(hashes_b) - union_size) / union_size

        @pandas_udf("double")
        def jaccard_udf(texts_a: pd.Series, texts_b: pd.Series) -> pd.Series:
            return pd.Series(
                map(compute_jaccard, self._sets(texts_a), self._sets(texts_b)),
                dtype=float,
            )

        return with_columns_evaluated_once(
            pairs, jaccard=jaccard_udf("text_a", "text_b")
        ).where(col("jaccard") >= at_least)

    def elements(self, texts: DataFrame) -> DataFrame:
        @pandas_udf("array<long>")
        def shingle_sets_udf(lines: pd.Series) -> pd.Series:
            return pd.Series(hashes.view(np.int64) for hashes in self._sets(lines))

        return texts.select("id", explode(shingle_sets_udf("text")).alias("element"))

    def _minima(self, lines: Sequence[str], probe_orders: np.ndarray) -> np.ndarray:
        n_bins = len(probe_orders)
        hashes, counts = self._hashes(lines)
        flat_indices = np.repeat(np.arange(len(lines)) * n_bins, counts) + (
            (hashes >> 32) * n_bins >> 32
        ).view(np.int64)
        empty_sentinel = np.iinfo(np.uint64).max
        minhashes = np.full((len(lines), n_bins), empty_sentinel, np.uint64)
        np.minimum.at(minhashes.reshape(-1), flat_indices, hashes)
        first_filled = (minhashes != empty_sentinel)[:, probe_orders].argmax(axis=2)
        return np.take_along_axis(
            minhashes, probe_orders[np.arange(n_bins), first_filled], axis=1
        )

    def _sets(self, lines: Iterable[str]) -> Iterator[np.ndarray]:
        for batch in batched(lines, _LINES_PER_ARRAY):
            hashes, counts = self._hashes(batch)
            yield from map(_sorted_unique, np.split(hashes, np.cumsum(counts[:-1])))

    def _hashes(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the shingle hashes of all lines, and the shingle count per line."""
        encoded_lines = [
            line.strip(WHITE_SPACE)
            .lower()
            .encode("utf-16-le")
            .ljust(2 * self.chars, b"\xff")
            for line in lines
        ]
        lengths = np.fromiter(map(len, encoded_lines), np.int64) // 2
        ends = np.cumsum(lengths)
        buffer = b"".join([*encoded_lines, bytes(2 * self.chars + 8)])
        hashes = np.zeros(ends[-1], np.uint64)
        for offset in range(0, self.chars, 4):
            # Read four characters at each position as one uint64, shifting out any past the end of the shingle.
            hashes ^= np.ndarray(
                len(hashes), "<u8", buffer, 2 * offset, (2,)
            ) << 16 * max(offset + 4 - self.chars, 0)
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        within_line_mask = np.ones(len(hashes), bool)
        within_line_mask[ends[:, None] - np.arange(1, self.chars)] = False
        return hashes[within_line_mask], lengths - self.chars + 1


def _densify_bins(minhashes: DataFrame, bin_cols: Sequence[str]) -> DataFrame:
    """Fill each null bin from the first non-null bin in its probe order.

    Every bin references all the others, so bins are filled in batches. A single projection would generate a method too
    large for the JVM to compile.
    """
    raw_cols = [f"own_{name}" for name in bin_cols]
    minhashes = with_columns_evaluated_once(
        minhashes, **dict(zip(raw_cols, map(col, bin_cols)))
    ).drop(*bin_cols)
    fill_exprs = (
        expr(f"coalesce({', '.join(raw_cols[source_bin] for source_bin in order)})")
        for order in _build_probe_orders(len(bin_cols))
    )
    for batch in batched(zip(bin_cols, fill_exprs), _BINS_PER_STEP):
        minhashes = with_columns_evaluated_once(minhashes, **dict(batch))
    return minhashes.drop(*raw_cols)


def _build_probe_orders(n_bins: int) -> list[list[int]]:
    """Return each bin's probe order: the bin itself, then the others in a deterministic pseudo-random order.

    With a shared order, a single shingle of a short line would fill many consecutive bins and bias every LSH band.
    """
    return [
        sorted(
            range(n_bins),
            key=lambda source_bin: (
                source_bin != target_bin,
                sha256(f"{target_bin} {source_bin}".encode()).digest(),
            ),
        )
        for target_bin in range(n_bins)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    ]


def _encode_code_units(line: Column) -> Column:
    """Normalise the line and encode it at two bytes per character, so that slicing a shingle takes constant time."""
    is_trimmed = (line >= "!") & ~reduce(or_, map(line.endswith, WHITE_SPACE))
    return encode(
        lower(when(is_trimmed, line).otherwise(btrim(line, lit(WHITE_SPACE)))),
        "UTF-16BE",
    )
