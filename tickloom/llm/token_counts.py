"""Count tokens exactly, splitting long texts into overlapping chunks that are tokenized in parallel.

A tokenizer splits a text into pieces from left to right and encodes each piece independently. A chunk that starts
mid-piece is tokenized incorrectly until it reaches a piece boundary shared with the full text. The previous chunk has
the correct boundaries, except for the last few, which truncation may have changed. A position where both chunks start
the same two pieces, away from their edges, is therefore a safe anchor, and the chunks are merged there. If two adjacent
chunks share no anchor, the text is retried with a larger overlap; in the worst case it becomes a single chunk.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    every,
    get,
    isnotnull,
    lead,
    lit,
    map_keys,
    octet_length,
    pandas_udf,
    posexplode,
    when,
)

from tickloom.llm.columns import document_key, text_or_empty
from tickloom.llm.encoders import PieceBoundaries, Encoder, Vocabulary
from tickloom.llm.workspace import Workspace, workspace
from tickloom.session import register_module_by_value, get_shuffle_partitions
from tickloom.sources.folders import checkpoint_to_shared_folder

register_module_by_value(__name__)

_CHUNK_GROWTH_FACTOR = 8
_ANCHOR_PIECES = 2


@dataclass(frozen=True)
class Chunking:
    """Chunking settings: a chunk starts every ``step`` characters and overlaps the next by ``overlap`` characters."""

    step: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.step:
            raise ValueError(
                "The overlap must be positive, and no longer than the step."
            )

    def widened(self) -> "Chunking":
        """Return settings with a larger overlap, for retrying texts whose chunks could not be aligned."""
        return Chunking(
            max(self.step, self.overlap * _CHUNK_GROWTH_FACTOR),
            self.overlap * _CHUNK_GROWTH_FACTOR,
        )

    def chunks(self, text: str) -> list[str]:
        """Split a text into overlapping chunks, always returning at least one."""
        starts = range(0, max(len(text) - self.overlap, 1), self.step)
        return [text[start : start + self.step + self.overlap] for start in starts]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` for each row of ``docs``.

    The count matches tokenizing the whole text at once, without added special tokens. A null text is treated as empty
    and has no tokens. Null and duplicate ids are passed through.
    """

    @pandas_udf("long")
    def count_tokens_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return (
            batch.map(encoder.count)
            for batch, encoder in _with_encoder(batches, vocabulary)
        )

    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = F.length("text") > chunking.step + chunking.overlap
    with workspace(docs.sparkSession) as ws:
        long_texts = ws.store(texts.where(is_long))
        counts = _count_tokens_in_chunks(
            ws, long_texts.dropDuplicates(["doc"]), vocabulary, chunking
        )
        long_text_counts = checkpoint_to_shared_folder(
            long_texts.join(counts, "doc").select(
                "doc.doc_id", "n_bytes", "n_tokens", "n_chunks"
            )
        )
    return long_text_counts.union(
        texts.where(~is_long).select(
            "doc.doc_id", "n_bytes", count_tokens_udf("text"), lit(1)
        )
    )


def _count_tokens_in_chunks(
    ws: Workspace, texts: DataFrame, vocabulary: Vocabulary, chunking: Chunking
) -> DataFrame:
    attempts = []
    while True:
        attempts.append(
            ws.store(_merge_chunk_counts(_tokenize_chunks(texts, vocabulary, chunking)))
        )
        unaligned = attempts[-1].where("not aligned")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, attempts).where("aligned")
        texts = texts.join(unaligned, "doc", "semi")
        chunking = chunking.widened()


def _tokenize_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunking: Chunking
) -> DataFrame:
    """Return each chunk's token count and the token offsets of the anchors in its ``head`` and ``tail`` overlaps."""

    @pandas_udf("array<string>")
    def split_chunks_udf(batch: pd.Series) -> pd.Series:
        return batch.map(chunking.chunks)

    def tokenize_chunk(
        chunk: str, encoder: Encoder
    ) -> tuple[int, dict[str, int], dict[str, int]]:
        boundaries = encoder.cuts(chunk)
        head, tail = (
            _find_overlap_anchors(boundaries, start, chunking.overlap, encoder.margin)
            for start in (0, chunking.step)
        )
        return boundaries.n_tokens, head, tail

    @pandas_udf("n_tokens long, head map<string, long>, tail map<string, long>")
    def tokenize_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch, encoder in _with_encoder(batches, vocabulary):
            yield pd.DataFrame(
                [tokenize_chunk(chunk, encoder) for chunk in batch],
                columns=["n_tokens", "head", "tail"],
            )

    chunks = texts.select(
        "doc", posexplode(split_chunks_udf("text")).alias("nth", "chunk")
    )
    partitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc", "nth"
    )
    return partitioned.select(
        "doc", "nth", tokenize_udf("chunk").alias("chunk")
    ).select("doc", "nth", "chunk.*")


def _find_overlap_anchors(
    boundaries: PieceBoundaries, start: int, length: int, margin: int
) -> dict[str, int]:
    """Return the token offset of each anchor in an overlap, excluding its margins, keyed by span and token count."""
    offsets = boundaries.offsets
    tokens_before = boundaries.tokens_before
    interior_indices = range(
        bisect_right(offsets, start + margin),
        bisect_right(offsets, start + length - margin - 1),
    )
    return {
        f"{offsets[start_idx] - start}-{offsets[end_idx] - start}:{tokens_before[end_idx] - tokens_before[start_idx]}": tokens_before[
            start_idx
        ]
        for start_idx, end_idx in zip(
            interior_indices, interior_indices[_ANCHOR_PIECES:]
        )
    }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document without double-counting overlaps.

    Each chunk contributes its tokens before the anchor shared with the next chunk, minus that chunk's tokens before it.
    """
    next_head = col("following")
    anchor = get(array_intersect(map_keys("tail"), map_keys(next_head)), 0)
    contribution = when(next_head.isNull(), col("n_tokens")).otherwise(
        col("tail")[anchor] - next_head[anchor]
    )
    return (
        chunks.withColumn(
            "following", lead("head").over(Window.partitionBy("doc").orderBy("nth"))
        )
        .select("doc", contribution.alias("share"))
        .groupBy("doc")
        .agg(
            F.sum("share").alias("n_tokens"),
            count("*").alias("n_chunks"),
            every(isnotnull("share")).alias("aligned"),
        )
    )


def _with_encoder(
    batches: Iterator[pd.Series], vocabulary: Vocabulary
) -> Iterator[tuple[pd.Series, Encoder]]:
    encoder = None
    for batch in batches:
        encoder = encoder or vocabulary.encoder()
        yield batch, encoder
