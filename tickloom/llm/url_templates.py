"""Classify URLs as allowed or blocked using explicit rules, falling back to templates learned from labelled URLs.

The paths of a host form a tree. Numbers, identifiers and rare segments become wildcards, and sibling branches whose
bad-URL rates do not differ significantly are merged. Each path then maps to a template, such as
``/*/{n}.html``, which is blocked if its smoothed bad-URL rate is high. Everything runs as built-in Spark
expressions, and no task has to hold all of a host's URLs.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.columns import with_columns_evaluated_once, text_or_empty
from tickloom.llm.workspace import Workspace, broadcast_if_small, workspace
from tickloom.sources.folders import checkpoint_to_shared_folder

ALLOW, BLOCK = "allow", "block"
# Keywords that suggest gambling, pornography, drug sales or spam.
SUSPECT_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "gambling", "jackpot"),
    *("porn", "xxx", "adult", "escort"),
    *("viagra", "cialis", "pills"),
    *("spam", "ads", "malware", "phishing", "warez"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for generalising paths into templates and scoring them.

    A segment becomes a wildcard if fewer than ``min_support`` of the host's paths have it at that depth. A branch
    differs significantly from its siblings beyond ``max_z`` standard errors. A template's purity is its bad-label rate
    after adding ``smoothing`` pseudo-counts with bad rate ``prior``; it is blocked at or above ``min_purity``.
    """

    min_support: int = 5
    max_z: float = 2.0
    smoothing: float = 2.0
    prior: float = 0.5
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    labels_df: DataFrame | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each page.

    The longest matching rule takes precedence; ties go to the longer host, and then to ``block``.
    ``labels_df`` has ``url`` and ``bad`` columns and defaults to the output of ``generate_weak_labels``. Paths are
    deduplicated before counting, and a path is bad if any of its labels is; null labels are ignored. A null URL, or
    one without ``://``, has an empty host and path. Null and duplicate ids are passed through.
    """
    labels_df = (
        generate_weak_labels(pages_df, rules) if labels_df is None else labels_df
    )
    urls_df = _parse_urls(
        pages_df.select("url", lit(None).cast("boolean").alias("bad")).union(
            labels_df.select("url", "bad")
        )
    )
    with workspace(pages_df.sparkSession) as ws:
        templates_df = checkpoint_to_shared_folder(_learn_templates(ws, urls_df, tree))
    templates_df = broadcast_if_small(
        templates_df, octet_length(concat("host", "shape", "template")) + 100
    )
    parsed_df = with_columns_evaluated_once(
        _parse_urls(pages_df.select("page_id", "url")), fitting=_match_rule(rules)
    )
    template_verdict = when(col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    return parsed_df.join(templates_df, ["host", "shape"], "left").select(
        *("page_id", "host", "path", "fitting.rule"),
        coalesce("fitting.verdict", template_verdict).alias("verdict"),
        *("template", "purity"),
    )


def generate_weak_labels(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    keywords: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Label a ``url`` as ``bad`` if a rule blocks it or its host or path contains one of ``keywords``.

    Used when no reviewed labels are available. Templates smooth out the label noise: an isolated article on poker is
    allowed, while a harmless-looking URL among spam is blocked.
    """
    host_and_path = lower(concat("host", "path"))
    has_keyword = (
        host_and_path.rlike(
            f"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
        )
        if keywords
        else lit(False)
    )
    is_bad = has_keyword | _match_rule(rules)["verdict"].eqNullSafe(BLOCK)
    return _parse_urls(pages_df.select("url")).select("url", is_bad.alias("bad"))


def _parse_urls(urls_df: DataFrame) -> DataFrame:
    url = text_or_empty("url")
    urls_df = with_columns_evaluated_once(
        urls_df, host=url_host(url), path=regexp_extract(url, _HOST_AND_PATH, 2)
    )
    return with_columns_evaluated_once(
        urls_df,
        shape=regexp_replace(
            regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
        ),
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    host = concat(lit("."), "host")
    match_exprs = []
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
        reverse=True,
    ):
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(
            when(
                host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
                outcome,
            )
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _learn_templates(
    ws: Workspace, urls_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Compute ``template`` and ``purity`` per ``host`` and ``shape`` (a path with numbers and identifiers masked)."""
    paths_df = urls_df.groupBy("host", "path", "shape").agg(F.max("bad").alias("bad"))
    count_exprs = (
        count("*").alias("paths"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    shapes_df = ws.store(
        paths_df.groupBy("host", "shape")
        .agg(*count_exprs)
        .withColumn("id", monotonically_increasing_id())
    )
    segments_df = _merge_similar_branches(
        ws, ws.store(_build_tree_edges(ws, shapes_df, tree)), tree
    )
    sorted_segments = sort_array(collect_list(struct("depth", "segment")))["segment"]
    templates_df = ws.store(
        shapes_df.join(
            segments_df.groupBy("id").agg(
                array_join(sorted_segments, "/").alias("template")
            ),
            "id",
        )
    )
    purity = try_divide(
        F.sum("bad") + tree.smoothing * tree.prior, F.sum("labelled") + tree.smoothing
    )
    purity_df = ws.store(
        templates_df.groupBy("host", "template").agg(purity.alias("purity"))
    )
    return templates_df.join(purity_df, ["host", "template"]).select(
        "host", "shape", "template", "purity"
    )


def _build_tree_edges(
    ws: Workspace, shapes_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Explode shapes into segments, replacing rare ones with ``*``. ``parent`` hashes the host and path prefix."""
    base_cols = ("id", "host", "paths", "labelled", "bad")
    segments_df = shapes_df.select(
        *base_cols, posexplode(split("shape", "/")).alias("depth", "segment")
    )
    segment_keys = ["host", "depth", "segment"]
    support_df = ws.store(
        segments_df.groupBy(segment_keys).agg(F.sum("paths").alias("support"))
    )
    is_rare = (col("support") < tree.min_support) & (col("segment") != "")
    ancestors_window = (
        Window.partitionBy("id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments_df.join(support_df, segment_keys)
        .withColumn("segment", when(is_rare, "*").otherwise(col("segment")))
        .withColumn(
            "parent",
            xxhash64(
                "host", bit_xor(xxhash64("depth", "segment")).over(ancestors_window)
            ),
        )
    )


def _merge_similar_branches(
    ws: Workspace, edges_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Merge siblings by bad-label rate: ``*`` if close to the parent's, ``*+`` if higher and ``*-`` if lower."""
    branches_df = ws.store(
        edges_df.groupBy("parent", "segment").agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
        )
    ).filter("labelled > 0")
    parent_rates_df = ws.store(
        branches_df.groupBy("parent").agg(
            (F.sum("bad") / F.sum("labelled")).alias("rate")
        )
    )
    z_score = expr(
        "try_divide(bad - labelled * rate, sqrt(labelled * rate * (1 - rate)))"
    )
    wildcard = (
        when(z_score > tree.max_z, "*+")
        .when(z_score < -tree.max_z, "*-")
        .otherwise("*")
    )
    classified_df = ws.store(
        branches_df.join(parent_rates_df, "parent").select(
            "parent", "segment", wildcard.alias("wildcard")
        )
    )
    mergeable_df = ws.store(
        classified_df.groupBy("parent", "wildcard").count().filter("count > 1")
    )
    merged_df = edges_df.join(
        classified_df.join(mergeable_df, ["parent", "wildcard"]),
        ["parent", "segment"],
        "left",
    )
    return merged_df.select(
        "id", "depth", coalesce("wildcard", "segment").alias("segment")
    )
