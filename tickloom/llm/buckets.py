"""Build verified similarity links from hash buckets without enumerating every pair in a bucket.

Each bucket member is first compared with the bucket's leader, which resolves a cluster of near-duplicates in linear
time. Only members that do not match the leader are compared with the rest of the bucket, using a tiled join in which
an exact bound on the symmetric set difference prunes most pairs. Bucket sizes are not capped, so two similar items
that share a bucket always end up connected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tickloom.llm.workspace import CODEGEN_SETTINGS, Workspace, broadcast_if_small
from tickloom.session import session_settings

_TILE_SIZE = 128
_BITMAP_WORDS = 32
# High-cardinality keys immediately fill the small first-level aggregation hash map, so further lookups in it are wasted.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


@dataclass(frozen=True)
class Similarity:
    """Similarity criteria for a pair of texts.

    ``keep_similar`` is the exact check: it filters rows on ``text_a`` and ``text_b``. ``elements`` maps ``id`` and
    ``text`` to distinct rows of ``id`` and a 64-bit ``element``, such that the sets A and B of similar texts
    differ in at most ``max_difference * (|A| + |B|)`` elements.
    """

    keep_similar: Callable[[DataFrame], DataFrame]
    elements: Callable[[DataFrame], DataFrame]
    max_difference: float


def find_shared_buckets(
    workspace: Workspace,
    signatures: DataFrame,
    prefilter: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return ``bucket``, ``id``, ``size`` and ``leader`` for buckets with at least two members.

    ``signatures`` must have ``id``, ``copies`` and ``buckets``. The leader is the member whose buckets have the
    largest total size, with ties broken by exact duplicate count. It is the most likely original of a cluster, and the
    original matches more of the cluster than any edited copy does.
    ``prefilter`` is an optional predicate on two ``sketch`` values that removes chance collisions from small buckets.
    """
    sketch_cols = ["sketch"] if prefilter else []
    entries = signatures.select(
        "id", "copies", *sketch_cols, explode("buckets").alias("bucket")
    )
    with session_settings(signatures.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
        bucket_sizes = workspace.store(
            entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )
    members = workspace.store(
        entries.join(broadcast_if_small(bucket_sizes, lit(40)), "bucket")
    )
    if prefilter:
        members = workspace.store(_filter_candidate_members(members, prefilter))
    leaders = workspace.store(
        members.withColumn("mates", F.sum("size").over(Window.partitionBy("id")))
        .groupBy("bucket")
        .agg(F.max(struct("mates", "copies", -col("id"), "id"))["id"].alias("leader"))
    )
    return workspace.store(members.drop("copies").join(leaders, "bucket"))


def find_verified_links(
    workspace: Workspace, members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links (``a``, ``b``) that connect all similar members of each bucket.

    ``texts`` must contain each member's ``id`` and ``text``.
    """
    non_leaders = members.filter("id != leader")
    leader_pairs = non_leaders.selectExpr("id as a", "leader as b").distinct()
    leader_links = workspace.store(_verify_pairs(leader_pairs, texts, similarity))
    unresolved = _find_unresolved_members(workspace, non_leaders, leader_links)
    if unresolved.isEmpty():
        return leader_links
    bitmaps = _build_bitmaps(texts.join(unresolved, "id", "semi"), similarity)
    with session_settings(members.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
        candidates = _generate_candidate_pairs(
            workspace.store(unresolved.join(bitmaps, "id")), similarity
        )
    with session_settings(members.sparkSession, CODEGEN_SETTINGS):
        return leader_links.union(
            workspace.store(_verify_pairs(candidates, texts, similarity))
        )


def _filter_candidate_members(
    members: DataFrame, prefilter: Callable[[Column, Column], Column]
) -> DataFrame:
    is_small = col("size") <= _TILE_SIZE
    small = members.filter(is_small)
    condition = expr("x.bucket = y.bucket and x.id != y.id") & prefilter(
        col("x.sketch"), col("y.sketch")
    )
    return (
        small.alias("x")
        .join(small.alias("y"), condition, "semi")
        .union(members.filter(~is_small))
        .drop("sketch")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            texts.selectExpr(f"id as {side}", f"text as text_{side}"), side
        )
    return similarity.keep_similar(pairs).select("a", "b")


def _find_unresolved_members(
    workspace: Workspace, non_leaders: DataFrame, leader_links: DataFrame
) -> DataFrame:
    """Return each non-leader's memberships (``seats``) in buckets where some member does not match the leader.

    Members with the same ``family`` are already connected.
    """
    matches = leader_links.groupBy(col("a").alias("id")).agg(
        collect_list("b").alias("matched")
    )
    flagged = workspace.store(
        non_leaders.filter("size > 2")
        .join(matches, "id", "left")
        .select(
            "bucket",
            "id",
            ceil(col("size") / _TILE_SIZE).alias("tiles"),
            coalesce(array_min("matched"), "id").alias("family"),
            coalesce(~array_contains("matched", col("leader")), lit(True)).alias(
                "outsider"
            ),
        )
    )
    is_unresolved = expr("bool_or(outsider) and min(family) < max(family) as is_open")
    unresolved_buckets = workspace.store(
        flagged.groupBy("bucket").agg(is_unresolved).filter("is_open").select("bucket")
    )
    memberships = collect_list(struct("bucket", "tiles", "outsider")).alias("seats")
    return workspace.store(
        flagged.join(unresolved_buckets, "bucket")
        .groupBy("id", "family")
        .agg(memberships)
    )


def _build_bitmaps(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an XOR bitmap for each text, in which each element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. Bitmap
    words are aggregated as rows and then pivoted to columns, so each element updates one word instead of all of them.
    """
    word_idx = shiftright("element", 6).bitwiseAND(_BITMAP_WORDS - 1)
    bits = expr("bit_xor(shiftleft(1L, cast(element & 63 as int))) as bits")
    words = (
        similarity.elements(texts)
        .groupBy("id", word_idx.alias("word"))
        .agg(count("*").alias("elements"), bits)
    )
    word_cols = (
        expr(f"bit_xor(if(word = {i}, bits, 0L))").alias(f"bits_{i}")
        for i in range(_BITMAP_WORDS)
    )
    return words.groupBy("id").agg(F.sum("elements").alias("elements"), *word_cols)


def _generate_candidate_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair members that did not match the leader with the rest of their bucket, pruning by bitmap distance.

    Two members may share many buckets, so each pair is emitted only from the first eligible one.
    """
    unmatched = F.filter("seats", lambda membership: membership["outsider"])["bucket"]
    members = members.withColumns(
        {"buckets": col("seats.bucket"), "outside": unmatched}
    ).select("*", inline("seats"))
    left = members.filter("outsider").withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    right = members.withColumn("tile", pmod(xxhash64("id"), "tiles"))
    # Sum as doubles to avoid overflow checks.
    hamming_distance = " + ".join(
        f"double(bit_count(x.bits_{i} ^ y.bits_{i}))" for i in range(_BITMAP_WORDS)
    )
    max_distance = ceil(expr("x.elements + y.elements") * similarity.max_difference)
    condition = (
        expr(
            "x.bucket = y.bucket and x.tile = y.tile and x.family != y.family and (x.id < y.id or not y.outsider)"
        )
        & (expr("abs(x.elements - y.elements)") <= max_distance)
        & (expr(hamming_distance) <= max_distance)
        & expr(
            "x.bucket = array_min(array_intersect(x.outside, y.buckets) || array_intersect(y.outside, x.buckets))"
        )
    )
    pairs = left.alias("x").join(right.alias("y").hint("merge"), condition)
    return pairs.selectExpr("least(x.id, y.id) as a", "greatest(x.id, y.id) as b")
