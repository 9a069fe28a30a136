"""Remove exact and near-duplicate lines across a corpus.

Lines are trimmed, lower-cased and compared as sets of character shingles. MinHash LSH generates candidate pairs, exact
Jaccard similarity verifies them, and union-find groups the matches into connected components. Only the first line of
each component is kept, ordered by ``doc_id`` and line number. By default, only built-in Spark expressions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    btrim,
    coalesce,
    col,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.buckets import Similarity, find_shared_buckets, find_verified_links
from tickloom.llm.columns import (
    WHITE_SPACE,
    with_columns_evaluated_once,
    document_key,
    indices,
    text_or_empty,
)
from tickloom.llm.forest import union_find
from tickloom.llm.shingles import (
    NumpyShingleBackend,
    NativeShingleBackend,
    ShingleBackend,
)
from tickloom.llm.workspace import (
    CODEGEN_SETTINGS,
    Workspace,
    broadcast_if_small,
    workspace,
)
from tickloom.session import session_settings
from tickloom.sources.folders import checkpoint_to_shared_folder

_SKETCH_LANES = 32
_MAX_SKETCH_FALSE_NEGATIVE_RATE = 1e-4
# The JVM lower-cases non-ASCII text faster than ICU does.
_NON_ICU_CASE_MAPPING_CONF = {"spark.sql.icu.caseMappings.enabled": "false"}


@dataclass(frozen=True)
class LineMatchingConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    Recall for pairs with similarity s is about ``1 - (1 - s ** rows) ** bands``: by default, 0.997 at 0.8 and 0.99997
    at 0.9. For lines with only a few shingles, two of which may collide in a bin, it is about 0.995 at 0.8.
    With ``native=False``, shingles are hashed with NumPy, which requires Python workers but uses less CPU time.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    rows: int = 3
    native: bool = True

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the other settings must be positive."
            )

    @property
    def shingles(self) -> ShingleBackend:
        """The backend used to hash and compare lines."""
        return (NativeShingleBackend if self.native else NumpyShingleBackend)(
            self.shingle_chars
        )


def dedupe_lines(
    docs: DataFrame, config: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row of ``docs``.

    Text is split on line feeds. Blank lines are preserved as formatting and are not counted. Null and empty texts are
    unchanged. Documents with a null id sort last. Rows with the same id and text are treated as one document and all
    get the same result.
    """
    return _rewrite_documents(docs, config).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Return ``docs`` with text deduplicated as in ``dedupe_lines``, dropping documents that had every line removed."""
    retained_docs = _rewrite_documents(docs, config).filter(
        "n_removed = 0 or n_removed < n_lines"
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_documents(docs: DataFrame, config: LineMatchingConfig) -> DataFrame:
    spark = docs.sparkSession
    with workspace(spark) as ws, session_settings(
        spark, _NON_ICU_CASE_MAPPING_CONF | CODEGEN_SETTINGS
    ):
        duplicates = checkpoint_to_shared_folder(
            _find_duplicate_lines(ws, _explode_lines(docs), config)
        )
    duplicates = broadcast_if_small(duplicates, 4 * size("removed") + 100)
    df = docs.select(document_key().alias("doc"), struct("*").alias("row")).join(
        duplicates, "doc", "left"
    )
    df = with_columns_evaluated_once(df, lines=split(text_or_empty("row.text"), "\n"))
    lines = col("lines")
    retained_lines = transform(
        array_except(indices(size(lines)), "removed"), lambda i: lines[i]
    )
    return df.select(
        "row",
        when(isnull("removed"), col("row.text"))
        .otherwise(array_join(retained_lines, "\n"))
        .alias("text"),
        size(F.filter(lines, _is_non_blank)).cast("long").alias("n_lines"),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position (``place``) and a 128-bit hash (``high`` and ``low``)."""
    lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", posexplode(split("text", "\n"))
    )
    lines = lines.selectExpr(
        "struct(doc, pos as line_no) as place", "col as line"
    ).filter(_is_non_blank(col("line")))
    return with_columns_evaluated_once(
        lines, high=xxhash64("line"), low=xxhash64(lit(1), "line")
    )


def _find_duplicate_lines(
    ws: Workspace, lines: DataFrame, config: LineMatchingConfig
) -> DataFrame:
    """Return the line numbers to remove per ``doc``: all but the first line of each connected component.

    Most lines have no exact duplicate or LSH candidate. Only those that do are joined back to their occurrences, and
    text is read only for the candidates.
    """
    signatures = ws.store(
        _compute_signatures(lines, config).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    bucket_members = find_shared_buckets(
        ws,
        signatures.withColumn("buckets", array("bands.*")),
        _build_sketch_filter(config),
    )
    candidates = ws.store(bucket_members.select("id").distinct())
    candidates = broadcast_if_small(
        candidates.withColumn("candidate", lit(True)), lit(40)
    )
    possible_duplicates = signatures.join(candidates, "id", "left").filter(
        "candidate or copies > 1"
    )
    possible_duplicates = broadcast_if_small(
        ws.store(possible_duplicates.select("high", "low", "id", "candidate")), lit(80)
    )
    occurrences = lines.join(possible_duplicates, ["high", "low"])
    occurrences = ws.store(
        occurrences.selectExpr("id", "place", "if(candidate, line, null) as text")
    )
    first_seen = ws.store(
        occurrences.groupBy("id").agg(
            F.min("place").alias("place"), first("text").alias("text")
        )
    )
    roots = union_find(
        ws,
        find_verified_links(
            ws,
            bucket_members,
            first_seen.filter("text is not null"),
            _jaccard_similarity(config),
        ),
    )
    with_roots = first_seen.join(roots.toDF("id", "root"), "id", "left")
    retained_lines = with_roots.groupBy(coalesce("root", "id")).agg(
        F.min("place").alias("place")
    )
    return _collect_removed_line_numbers(occurrences, retained_lines)


def _collect_removed_line_numbers(
    occurrences: DataFrame, retained_lines: DataFrame
) -> DataFrame:
    """Collect the line numbers in ``occurrences`` but not in ``retained_lines`` into ``removed``, per ``doc``."""
    positions = occurrences.selectExpr("place.*", "false as kept").union(
        retained_lines.selectExpr("place.*", "true")
    )
    removed = expr(
        "array_except(collect_set(line_no), collect_set(if(kept, line_no, null))) as removed"
    )
    # Spark uses sort-based aggregation for collect_set, and a leading numeric key sorts much faster than a struct.
    return (
        positions.groupBy("doc.digest", "doc")
        .agg(removed)
        .filter("size(removed) > 0")
        .select("doc", "removed")
    )


def _compute_signatures(lines: DataFrame, config: LineMatchingConfig) -> DataFrame:
    """Compute each distinct line's occurrence count (``copies``), LSH buckets (``bands``) and MinHash ``sketch``.

    The sketch packs two bits per MinHash. The bands are a struct, which avoids Parquet's storage overhead for arrays.
    """
    bin_cols = [f"min_{i}" for i in range(config.bands * config.rows)]
    band_hashes = [
        xxhash64(lit(band), *bin_cols[band :: config.bands])
        for band in range(config.bands)
    ]
    sketch_sql = " | ".join(
        f"shiftleft({name} & 3, {2 * lane})"
        for lane, name in enumerate(bin_cols[:_SKETCH_LANES])
    )
    return config.shingles.signatures(
        lines,
        ["high", "low"],
        bin_cols,
        bands=struct(*band_hashes),
        sketch=expr(sketch_sql),
    )


def _build_sketch_filter(
    config: LineMatchingConfig,
) -> Callable[[Column, Column], Column]:
    """Build a predicate that prefilters candidate pairs by comparing their sketches.

    A pair at the similarity threshold is rejected with probability below ``_MAX_SKETCH_FALSE_NEGATIVE_RATE``.
    """
    lanes = min(config.bands * config.rows, _SKETCH_LANES)
    p_mismatch = 0.75 * (1 - config.threshold)
    cdf = accumulate(
        math.comb(lanes, n) * p_mismatch**n * (1 - p_mismatch) ** (lanes - n)
        for n in range(lanes + 1)
    )
    max_mismatches = next(
        n
        for n, probability in enumerate(cdf)
        if probability > 1 - _MAX_SKETCH_FALSE_NEGATIVE_RATE
    )

    def sketches_match(left: Column, right: Column) -> Column:
        diff = left.bitwiseXOR(right)
        return (
            bit_count(
                diff.bitwiseOR(shiftright(diff, 1)).bitwiseAND(0x5555555555555555)
            )
            <= max_mismatches
        )

    return sketches_match


def _jaccard_similarity(config: LineMatchingConfig) -> Similarity:
    filter_similar_pairs = partial(
        config.shingles.with_jaccard, at_least=config.threshold
    )
    return Similarity(
        filter_similar_pairs,
        config.shingles.elements,
        (1 - config.threshold) / (1 + config.threshold),
    )


def _is_non_blank(line: Column) -> Column:
    """Check whether a line is non-blank. Short-circuits on the first byte because trimming scans the whole line."""
    return (line >= "!") | (btrim(line, lit(WHITE_SPACE)) != "")
