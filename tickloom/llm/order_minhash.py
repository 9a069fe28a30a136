"""Cluster near-duplicate documents with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each document is represented as a sequence of k-mers (k consecutive lower-cased words), each labelled with its
occurrence number. A sketch samples the few labelled k-mers with the smallest hashes and keeps them in text order, so
two sketches match only if the texts share those k-mers with the same occurrence numbers and order. Documents with a
matching sketch are verified by banded alignment, and the verified pairs are merged into clusters.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    first,
    lower,
    monotonically_increasing_id,
    pandas_udf,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.alignment import has_common_subsequence
from tickloom.llm.buckets import Similarity, find_shared_buckets, find_verified_links
from tickloom.llm.columns import (
    with_columns_evaluated_once,
    document_key,
    split_words,
    text_or_empty,
)
from tickloom.llm.forest import union_find
from tickloom.llm.workspace import Workspace, workspace
from tickloom.session import register_module_by_value
from tickloom.sources.folders import checkpoint_to_shared_folder

register_module_by_value(__name__)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Maximum number of hash values held in memory at once when sketching a long document.
_MAX_MATRIX_CELLS = 2**20
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash settings and sketching for near-duplicate document detection.

    The edit similarity of sequences of n and m k-mers is ``1 - d / (n + m)``, where d is their insertion/deletion edit
    distance. Texts with similarity s collide in a given sketch with probability about ``(s / (2 - s)) ** sampled``, so
    the defaults give a recall of 0.999 for pairs exactly at the threshold. Short texts collide less often and get more
    sketches to compensate.
    """

    threshold: float = 0.8
    kmer_words: int = 5
    sampled: int = 4
    sketches: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.kmer_words, self.sampled, self.sketches) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the other settings must be positive."
            )

    def kmers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute k-mer hashes from word hashes. A non-empty text with fewer than k words yields a single k-mer."""
        window_size = max(min(self.kmer_words, len(word_hashes)), 1)
        n_kmers = len(word_hashes) - window_size + 1
        hashes = np.zeros(n_kmers, np.uint64)
        for offset in range(window_size):
            hashes = (hashes ^ hashes >> 29) * _GOLDEN + word_hashes[
                offset : offset + n_kmers
            ].astype(np.uint64)
        return hashes

    def labelled_kmers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash each k-mer together with its number of previous occurrences."""
        kmers = self.kmers(word_hashes)
        sort_order = np.argsort(kmers, kind="stable")
        sorted_kmers = kmers[sort_order]
        prior_counts = np.empty(len(kmers), np.uint64)
        prior_counts[sort_order] = np.arange(len(kmers)) - np.searchsorted(
            sorted_kmers, sorted_kmers
        )
        return _mix_bits(kmers + prior_counts * _GOLDEN)

    def sketch_counts(self, n_kmers: int) -> dict[int, int]:
        """Return the number of sketches needed per sample size for a text with ``n_kmers`` k-mers.

        A near duplicate may share fewer than ``sampled`` k-mers, in which case only smaller samples can match. Sampling
        is without replacement, so the fewer k-mers are shared, the more likely a sample is to include an unshared one.
        """
        jaccard = self.threshold / (2 - self.threshold)
        min_shared = max(math.ceil(round(jaccard * n_kmers, 6)), 1)
        p_baseline = jaccard**self.sampled
        counts = {}
        for sample_size in range(
            min(min_shared, self.sampled), min(n_kmers, self.sampled) + 1
        ):
            n_shared = max(sample_size, min_shared)
            p_collision = math.prod(
                (n_shared - i) / (n_shared / jaccard - i) for i in range(sample_size)
            )
            scale_factor = (
                math.log1p(-p_baseline) / math.log1p(-p_collision)
                if p_collision < p_baseline
                else 1
            )
            counts[sample_size] = int(self.sketches * scale_factor)
        return counts

    def sketch(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return one hash per sketch, over its sampled k-mers in text order. Empty if there are no words."""
        labelled_kmers = self.labelled_kmers(word_hashes)
        if not len(labelled_kmers):
            return labelled_kmers
        counts = self.sketch_counts(len(labelled_kmers))
        return np.concatenate(
            [
                _sample_hashes(labelled_kmers, size, count)
                for size, count in counts.items()
            ]
        )

    def similar(
        self, left_word_hashes: np.ndarray, right_word_hashes: np.ndarray
    ) -> bool:
        """Check whether the edit similarity of two documents meets the threshold."""
        left = self.kmers(left_word_hashes)
        right = self.kmers(right_word_hashes)
        return has_common_subsequence(
            left,
            right,
            math.ceil(round(self.threshold * (len(left) + len(right)) / 2, 6)),
        )


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``keep`` for each document.

    A cluster is a connected component of near duplicates. ``keep`` is true only for its first document, with null ids
    sorted last. Case and punctuation are ignored. Text without words matches only its exact duplicates, and null text
    is treated as empty. Rows with the same id and text are treated as one document.
    """
    return _cluster_documents(docs, minhash).select(
        "doc.doc_id", "class_id", "class_size", "keep"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per cluster found by ``cluster_near_duplicates``."""
    retained_keys = _cluster_documents(docs, minhash).where("keep").select("doc")
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["doc"])
        .join(retained_keys, "doc", "semi")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as ws:
        sketches = ws.store(_compute_sketches(keyed_docs, minhash))
        doc_hashes = ws.store(sketches.select("doc", "wording").distinct())
        assignments = ws.store(
            doc_hashes.join(
                _find_connected_components(ws, keyed_docs, sketches, minhash), "wording"
            ).drop("wording")
        )
        clusters = ws.store(
            assignments.groupBy("root").agg(
                F.min("doc").alias("first"), F.count("*").alias("size")
            )
        )
        return checkpoint_to_shared_folder(
            assignments.join(clusters, "root").selectExpr(
                "doc",
                "first.doc_id as class_id",
                "size as class_size",
                "doc = first as keep",
            )
        )


def _compute_sketches(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each ``doc`` with its sketches (``buckets``) and a content hash (``wording``) for exact deduplication."""

    @pandas_udf("array<long>")
    def sketch_udf(hashed_texts: pd.Series) -> pd.Series:
        return hashed_texts.map(
            lambda word_hashes: minhash.sketch(word_hashes).view(np.int64)
        )

    normalised_text = when(F.size("words") > 0, array_join("words", " ")).otherwise(
        col("text")
    )
    return with_columns_evaluated_once(docs, words=_tokenize(col("text"))).select(
        "doc",
        unhex(sha2(normalised_text, 256)).alias("wording"),
        sketch_udf(_hashes(col("words"))).alias("buckets"),
    )


def _find_connected_components(
    ws: Workspace, docs: DataFrame, sketches: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Map each content hash (``wording``) to its component ``root``, comparing only one document per hash."""
    deduplicated = sketches.groupBy("wording").agg(
        F.min("doc").alias("doc"),
        first("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    unique_docs = ws.store(deduplicated.withColumn("id", monotonically_increasing_id()))
    bucket_members = find_shared_buckets(ws, unique_docs)
    candidates = unique_docs.join(bucket_members, "id", "semi").select("id", "doc")
    texts = ws.store(
        docs.join(candidates.hint("shuffle_hash"), "doc")
        .select("id", "text")
        .dropDuplicates(["id"])
    )
    roots = union_find(
        ws, find_verified_links(ws, bucket_members, texts, _edit_similarity(minhash))
    )
    with_roots = unique_docs.join(roots.toDF("id", "root"), "id", "left")
    return ws.store(with_roots.select("wording", coalesce("root", "id").alias("root")))


def _edit_similarity(minhash: OrderMinHash) -> Similarity:
    @pandas_udf("boolean")
    def is_similar_udf(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(map(minhash.similar, left, right), dtype=bool)

    @pandas_udf("array<long>")
    def label_kmers_udf(hashed_texts: pd.Series) -> pd.Series:
        return hashed_texts.map(
            lambda word_hashes: minhash.labelled_kmers(word_hashes).view(np.int64)
        )

    def hash_words(col_name: str) -> Column:
        return _hashes(_tokenize(col(col_name)))

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(
            pairs, similar=is_similar_udf(hash_words("text_a"), hash_words("text_b"))
        ).where("similar")

    def explode_kmers(texts: DataFrame) -> DataFrame:
        return texts.select(
            "id", explode(label_kmers_udf(hash_words("text"))).alias("element")
        )

    return Similarity(filter_similar_pairs, explode_kmers, 1 - minhash.threshold)


def _tokenize(text: Column) -> Column:
    return split_words(lower(text), _WORD_SEPARATOR_PATTERN)


def _hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _sample_hashes(
    labelled_kmers: np.ndarray, sample_size: int, n_sketches: int
) -> np.ndarray:
    multipliers = _mix_bits(np.arange(1, n_sketches + 1, dtype=np.uint64) * _GOLDEN) | 1
    batch_size = max(_MAX_MATRIX_CELLS // len(labelled_kmers), 1)
    sample_indices = [
        np.sort(
            np.argpartition(
                multipliers[start : start + batch_size, None] * labelled_kmers,
                sample_size - 1,
            )[:, :sample_size]
        )
        for start in range(0, n_sketches, batch_size)
    ]
    hashes = multipliers
    for kmers in labelled_kmers[np.concatenate(sample_indices)].T:
        hashes = hashes * _GOLDEN + kmers
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
