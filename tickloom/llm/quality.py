"""Filter out documents whose character or word distribution deviates from the reference for their language.

Each language has two reference histograms: one over character classes, one over its most frequent short words. A
document is compared with both by Jensen-Shannon distance. Short texts have high sampling noise, so very short ones are
rejected outright and the thresholds are relaxed for the rest. Only built-in Spark expressions are used. A single pass
reduces each text to a profile, which is used both to fit the references and to score the document.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    lower,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zip_with,
)

from tickloom.llm.columns import (
    WHITE_SPACE,
    with_columns_evaluated_once,
    document_key,
    indices,
    split_words,
    text_or_empty,
)
from tickloom.llm.workspace import Workspace, broadcast_if_small, workspace
from tickloom.sources.folders import checkpoint_to_shared_folder

# Character classes counted within words. The histogram has two more bins: lowercase or caseless letters, and all others.
CHARACTER_CLASSES = {
    "upper": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "pause": "[.,;:、。，]",
    "emphasis": "[!?¡¿！？]",
    "symbol": "[#*$%&|<>]",
}
_PLAIN_TEXT_PATTERN = r"[ \p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Punctuation that is attached to a word but is not part of it.
_TRAILING_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and the maximum Jensen-Shannon distances (base 2, so at most 1) for a long document.

    For a document of n words, ``noise / n`` is added to each squared distance threshold. The word histogram has a bin
    for each of the ``common_words`` most frequent words of at most ``short_word_chars`` characters, and one for all
    other words. The word threshold is also applied with the common words pooled into one bin. A single bin has far less
    sampling noise, so that check divides the noise by ``common_words``, and even a short text must contain common words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 20
    short_word_chars: int = 5
    min_reference_docs: int = 10
    max_char_distance: float = 0.17
    char_noise: float = 2.0
    max_word_distance: float = 0.25
    word_noise: float = 6.0


def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit ``char_shares``, ``common`` and ``word_shares`` for each ``lang`` with enough texts passing the base rules.

    The fit is robust to low-quality input: texts are deduplicated, each character class uses its median share, and all
    texts are weighted equally in the word shares. Texts without a language get a character reference only.
    """
    with workspace(docs.sparkSession) as ws:
        return checkpoint_to_shared_folder(
            _build_references(ws, ws.store(_build_profiles(docs, rules)), rules)
        )


def score_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return counts, both distances and the ``kept`` flag for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts the words in trigrams that occur more than once. ``base_failed`` flags too few words or too
    many repeated words. Null and empty texts have no words, so they fail and have null distances.

    ``references`` is the output of ``fit_references`` and is fitted on ``docs`` by default. For a language without a
    reference, the distances are null and only the base rules apply. Duplicate rows each get the same result.
    """
    return (
        _compute_scores(docs, references, rules)
        .select("doc.doc_id", "*")
        .drop("doc", "lang")
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``."""
    rejected = _compute_scores(docs, references, rules).filter("not kept")
    keyed_docs = docs.select(
        document_key().alias("doc"),
        text_or_empty("lang").alias("lang"),
        struct("*").alias("row"),
    )
    return keyed_docs.join(
        rejected.hint("shuffle_hash"), ["doc", "lang"], "anti"
    ).select("row.*")


def jensen_shannon_distance(counts: Column, total: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance between ``counts / total`` and ``reference``, or null if ``total`` is 0."""

    def bin_divergence(count: Column, expected: Column) -> Column:
        observed = count / total
        mean = (observed + expected) / 2
        return sum(
            when(prob > 0, prob * log2(prob / mean)).otherwise(0.0)
            for prob in (observed, expected)
        )

    return when(
        total > 0,
        sqrt(F.abs(_array_sum(zip_with(counts, reference, bin_divergence))) / 2),
    )


def _compute_scores(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    with workspace(docs.sparkSession) as ws:
        profiles = ws.store(_build_profiles(docs, rules))
        if references is None:
            references = ws.store(_build_references(ws, profiles, rules))
        references = broadcast_if_small(references, octet_length(to_json(struct("*"))))
        return checkpoint_to_shared_folder(
            _apply_quality_rules(profiles.join(references, "lang", "left"), rules)
        )


def _apply_quality_rules(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")

    def is_within_threshold(
        distance_col: str, threshold: float, noise: float
    ) -> Column:
        return isnull(distance_col) | (
            col(distance_col) ** 2 <= threshold**2 + try_divide(lit(noise), n_words)
        )

    def count_occurrences(word: Column) -> Column:
        other_words = replace("short_words", _pad_with_spaces(word), lit(""))
        return (octet_length("short_words") - octet_length(other_words)) / (
            octet_length(word) + 2
        )

    df = with_columns_evaluated_once(
        profiles,
        found=transform("common", count_occurrences),
        base_failed=_fails_base_rules(rules),
    )
    n_common = _array_sum(col("found"))
    other_share = element_at("word_shares", -1)
    word_counts = array_append("found", n_words - n_common)
    pooled_counts = array(n_common, n_words - n_common)
    pooled_shares = array(1 - other_share, other_share)
    df = with_columns_evaluated_once(
        df,
        char_distance=jensen_shannon_distance(
            col("char_counts"), col("word_chars"), col("char_shares")
        ),
        word_distance=jensen_shannon_distance(word_counts, n_words, col("word_shares")),
        pooled_distance=jensen_shannon_distance(pooled_counts, n_words, pooled_shares),
    )
    passes_char_check = is_within_threshold(
        "char_distance", rules.max_char_distance, rules.char_noise
    )
    passes_word_check = is_within_threshold(
        "word_distance", rules.max_word_distance, rules.word_noise
    )
    passes_word_check &= is_within_threshold(
        "pooled_distance",
        rules.max_word_distance,
        rules.word_noise / max(rules.common_words, 1),
    )
    return df.select(
        *("doc", "lang", "n_words", "word_chars"),
        col("char_counts")[list(CHARACTER_CLASSES).index("symbol")].alias("n_symbols"),
        *("n_dup_lines", "n_repeat_words", "base_failed"),
        (~col("base_failed") & passes_char_check & passes_word_check).alias("kept"),
        *("char_distance", "word_distance"),
    )


def _build_references(
    ws: Workspace, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    valid_profiles = (
        profiles.filter(~_fails_base_rules(rules))
        .filter("n_words > 0")
        .withColumn("digest", col("doc.digest"))
    )
    word_references = _build_word_references(
        ws, valid_profiles.filter("lang != ''"), rules
    )
    return _build_char_references(valid_profiles, rules).join(
        word_references, "lang", "left"
    )


def _build_char_references(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    unique_profiles = profiles.select(
        "lang", "digest", "char_counts", "word_chars"
    ).distinct()
    # Rounding limits shares to 1,001 distinct values, which keeps the aggregation state of the exact median small.
    shares = [
        F.round(col("char_counts")[i] / col("word_chars"), 3)
        for i in range(len(CHARACTER_CLASSES) + 2)
    ]
    normalised_shares = transform(
        "medians", lambda share: try_divide(share, _array_sum(col("medians")))
    )
    return (
        unique_profiles.groupBy("lang")
        .agg(F.count("*").alias("texts"), array(*map(median, shares)).alias("medians"))
        .filter(col("texts") >= rules.min_reference_docs)
        .select("lang", normalised_shares.alias("char_shares"))
    )


def _build_word_references(
    ws: Workspace, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    unique_profiles = profiles.select(
        "lang", "digest", "n_words", "short_words"
    ).distinct()
    unique_profiles = unique_profiles.withColumn(
        "terms", split_words(col("short_words"), " ")
    )
    # A null term carries the total weight of a text. Integer weights make the sum independent of aggregation order.
    occurrences = unique_profiles.selectExpr(
        "lang", "n_words", "explode(array_append(terms, null)) as term"
    )
    weight = expr("if(term is null, n_words, 1) * (10000000 div n_words)")
    term_weights = ws.store(
        occurrences.groupBy("lang", "term").agg(F.sum(weight).alias("weight"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("weight"), "term"))
    top_terms = (
        term_weights.withColumn("rank", rank)
        .filter(col("rank") <= rules.common_words + 1)
        .groupBy("lang")
        .agg(
            F.max("weight").alias("total"),
            sort_array(
                collect_list(when(isnotnull("term"), struct("rank", "term", "weight")))
            ).alias("top"),
        )
    )
    weights = array_append(
        col("top.weight").cast("array<double>"),
        col("total") - _array_sum(col("top.weight")),
    )
    shares = transform(weights, lambda weight: try_divide(weight, "total"))
    return top_terms.select(
        "lang", col("top.term").alias("common"), shares.alias("word_shares")
    )


def _build_profiles(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the per-document features used for fitting and scoring. Each short word is padded with spaces."""
    df = docs.select(
        document_key().alias("doc"),
        text_or_empty("lang").alias("lang"),
        text_or_empty().alias("text"),
    )
    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    df = with_columns_evaluated_once(
        df,
        lines=lines,
        spaced=_replace_chars(col("text"), WHITE_SPACE.replace(" ", ""), " "),
    )
    # Strip plain letters first so that the character class regexes have little text to scan.
    df = with_columns_evaluated_once(
        df,
        words=split_words(col("spaced"), " "),
        unusual=regexp_replace("spaced", _PLAIN_TEXT_PATTERN, ""),
    )
    df = with_columns_evaluated_once(
        df,
        n_words=size("words").cast("long"),
        word_chars=length(concat_ws("", "words")).cast("long"),
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("long"),
        classed=array(
            *(
                regexp_count("unusual", lit(pattern))
                for pattern in CHARACTER_CLASSES.values()
            )
        ),
    )
    remaining_counts = array(
        col("word_chars") - length("unusual"),
        length("unusual") - _array_sum(col("classed")),
    )
    short_words = array_join(
        F.filter("words", lambda word: length(word) <= rules.short_word_chars), "  "
    )
    return _with_repeat_words(df).select(
        *("doc", "lang", "n_words", "word_chars", "n_dup_lines", "n_repeat_words"),
        concat("classed", remaining_counts).cast("array<long>").alias("char_counts"),
        _pad_with_spaces(
            lower(_replace_chars(short_words, _TRAILING_PUNCTUATION, ""))
        ).alias("short_words"),
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Word trigrams are sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size("words") - 2, lit(0))
    fields = [
        F.slice("words", offset + 1, n_trigrams).alias(f"word_{offset}")
        for offset in range(3)
    ]
    df = with_columns_evaluated_once(
        df, runs=sort_array(arrays_zip(*fields, indices(n_trigrams).alias("at")))
    )
    trigrams = col("runs")

    def equals_next(index: Column) -> Column:
        return reduce(
            and_,
            (
                trigrams[index][f"word_{offset}"]
                == trigrams[index + 1][f"word_{offset}"]
                for offset in (2, 1, 0)
            ),
        )

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index + pair_offset]["at"] + offset
                for pair_offset in range(2)
                for offset in range(3)
            )
        )

    repeated_positions = flatten(
        transform(F.filter(indices(n_trigrams - 1), equals_next), get_word_positions)
    )
    return df.withColumn(
        "n_repeat_words", size(array_distinct(repeated_positions)).cast("long")
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    return (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _replace_chars(text: Column, chars: str, replacement: str) -> Column:
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(replacement)), chars, text
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
