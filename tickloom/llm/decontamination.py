"""Detect overlap between training documents and a benchmark using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and keeps the minimum hash in each window.
Two texts that share a window select the same fingerprint from it, so a join on fingerprints finds every shared window.
Each hit is then extended by comparing the actual words, which makes the result exact. The implementation uses only
built-in Spark expressions and makes a single pass over the documents.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.columns import (
    with_columns_evaluated_once,
    document_key,
    indices,
    let,
    split_words,
    text_or_empty,
)
from tickloom.llm.workspace import BROADCAST_BYTES, broadcast_if_small

# Every ASCII character except digits and lowercase letters is a word separator.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class _WinnowingScale:
    """Winnowing parameters guaranteed to detect every shared sequence of ``window`` consecutive words."""

    window: int

    @property
    def gram(self) -> int:
        return (self.window + 1) // 2

    def places(self, hashes: Column) -> Column:
        """Return fingerprint positions: the start of the minimum-hash k-gram in each window, leftmost on ties."""

        def rank_kgram(pos: Column) -> Column:
            return (
                xxhash64(*_consecutive_elements(hashes, pos, self.gram))
                .bitwiseAND(~_POSITION_MASK)
                .bitwiseOR(pos)
            )

        def find_window_minima(ranks: Column) -> Column:
            starts = indices(size(hashes) - self.window + 1)
            width = self.window - self.gram + 1
            return (
                ranks
                if width == 1
                else transform(
                    starts, lambda pos: least(*_consecutive_elements(ranks, pos, width))
                )
            )

        minima = array_distinct(
            let(
                transform(indices(size(hashes) - self.gram + 1), rank_kgram),
                find_window_minima,
            )
        )
        return transform(
            minima, lambda rank: rank.bitwiseAND(_POSITION_MASK).cast("int")
        )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the matched ``item_ids`` and ``spans`` for each document.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A word is a hit if it is part
    of a match of ``window`` consecutive words of a benchmark item, or of an entire shorter item. Spans are maximal
    zero-based ranges of hits, from ``start`` (inclusive) to ``end`` (exclusive). Item IDs are sorted as strings.

    Null and empty texts have no words and never match. A null ``item_id`` is treated as an empty string, and duplicate
    item IDs count once. Rows of ``docs`` with the same ID and text are treated as one document.
    """
    overlap = _compute_overlap(docs, benchmark, window, broadcast_bytes)
    return overlap.select("doc.doc_id", "n_words", "n_hit", "item_ids", "spans")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` for which ``compute_benchmark_overlap`` finds no hits."""
    contaminated = (
        _compute_overlap(docs, benchmark, window, BROADCAST_BYTES)
        .filter("n_hit > 0")
        .select("doc")
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return keyed_docs.join(contaminated.hint("shuffle_hash"), "doc", "anti").select(
        "row.*"
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = _prepare_benchmark_items(benchmark, window)
    scales = [
        _WinnowingScale(row.item_scale)
        for row in items.select("item_scale").distinct().collect()
    ] or [_WinnowingScale(window)]
    item_fingerprints = (
        _compute_fingerprints(
            items, ["item_id", "item_scale", "needed"], scales, window
        )
        .filter("scale = item_scale")
        .selectExpr(
            "scale",
            "fingerprint",
            "item_id",
            "needed",
            "lead as item_lead",
            "context as item_context",
        )
        .distinct()
    )
    row_bytes = (
        octet_length(concat_ws("", "item_id", "item_context"))
        + 16 * size("item_context")
        + 100
    )
    texts = with_columns_evaluated_once(
        docs.select(document_key().alias("doc"), "text"), words=_tokenize()
    )
    doc_fingerprints = _compute_fingerprints(
        texts.withColumn("n_words", size("words").cast("long")),
        ["doc", "n_words"],
        scales,
        window,
    )
    hits = doc_fingerprints.join(
        broadcast_if_small(item_fingerprints, row_bytes, broadcast_bytes),
        ["scale", "fingerprint"],
        "left",
    )
    # Keep each document's first row even without a hit, so clean documents are reported in the same pass.
    return _aggregate_hits_by_document(
        _extend_matches(hits.filter("needed is not null or is_first"), window)
    )


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenize benchmark items and drop those with no words.

    Each item gets the largest scale that fits its length, chosen from ``window`` and its successive halves.
    """
    normalized = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    n_words = size("words")
    candidate_scales = [
        when(n_words >= window >> shift, window >> shift)
        for shift in range(window.bit_length())
    ]
    items = with_columns_evaluated_once(normalized, words=_tokenize()).filter(
        n_words > 0
    )
    return items.withColumns(
        {
            "needed": least(n_words, lit(window)),
            "item_scale": coalesce(*candidate_scales),
        }
    )


def _compute_fingerprints(
    texts: DataFrame, keys: list[str], scales: list[_WinnowingScale], window: int
) -> DataFrame:
    """Return one row per fingerprint at each scale, or one row with a null fingerprint if there are none.

    ``context`` holds the words of every window that contains the k-gram. The k-gram starts at word index ``at`` in the
    text and at word index ``lead`` in the context.
    """
    hashed = with_columns_evaluated_once(
        texts.select(*keys, "words"),
        hashes=transform("words", lambda word: xxhash64(word)),
    )
    winnowed = [
        struct(
            lit(scale.window).alias("scale"),
            lit(scale.gram).alias("gram"),
            scale.places(col("hashes")).alias("places"),
        )
        for scale in scales
    ]
    exploded = hashed.select("*", inline(array(*winnowed))).select(
        "*", posexplode_outer("places").alias("nth", "at")
    )
    return exploded.withColumn("lead", expr(f"least(at, {window} - gram)")).selectExpr(
        *keys,
        "scale",
        "at",
        "lead",
        "coalesce(nth, 0) = 0 as is_first",
        "if(at is null, null, xxhash64(slice(hashes, at + 1, gram))) as fingerprint",
        f"slice(words, at - lead + 1, lead + {window}) as context",
    )


def _extend_matches(hits: DataFrame, window: int) -> DataFrame:
    """Add ``hit``: the positions of matching words around the k-gram's start, or null if the match is too short."""

    def count_consecutive_matches(offsets: range) -> Column:
        def matches_at(offset: Column) -> Column:
            is_match = get("context", col("lead") + offset) == get(
                "item_context", col("item_lead") + offset
            )
            return coalesce(is_match, lit(False))

        return (
            array_position(
                array_append(transform(lit(list(offsets)), matches_at), False), False
            )
            - 1
        )

    runs = with_columns_evaluated_once(
        hits,
        before=count_consecutive_matches(range(-1, -window - 1, -1)),
        after=count_consecutive_matches(range(window)),
    )
    return runs.withColumn(
        "hit",
        expr(
            "if(before + after >= needed, sequence(at - before, at + after - 1), null)"
        ),
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    doc_hits = hits.groupBy("doc", "n_words").agg(
        sort_array(collect_set(when(isnotnull("hit"), col("item_id")))).alias(
            "item_ids"
        ),
        collect_set("hit").alias("hits"),
    )
    doc_hits = with_columns_evaluated_once(
        doc_hits, places=sort_array(array_distinct(flatten("hits")))
    )
    starts = F.filter(
        "places", lambda pos, i: ~get("places", i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter("places", lambda pos, i: ~get("places", i + 1).eqNullSafe(pos + 1))
    spans = zip_with(
        starts,
        ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    n_hit = size("places").cast("long")
    return doc_hits.select(
        "doc", "n_words", n_hit.alias("n_hit"), "item_ids", spans.alias("spans")
    )


def _consecutive_elements(values: Column, start: Column, length: int) -> list[Column]:
    return [values[start], *(values[start + offset] for offset in range(1, length))]


def _tokenize() -> Column:
    return split_words(
        translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        _WORD_SEPARATOR_PATTERN,
    )
