"""Corpus operators configured with production settings. Each query reads a directory of ``<table>.parquet`` files.

The SQL constants are DuckDB reference queries that define the expected output of a query, or of some of its columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from tickloom.llm.decontamination import compute_benchmark_overlap
from tickloom.llm.encoders import Vocabulary
from tickloom.llm.extraction import extract_text
from tickloom.llm.fuzzy_lines import dedupe_lines
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.order_minhash import cluster_near_duplicates
from tickloom.llm.packing import pack_sequences
from tickloom.llm.quality import score_quality
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.url_templates import ALLOW, BLOCK, UrlRule, classify_urls
from tickloom.sources import captures

CONTEXT_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
# The same vocabulary in rank file format, which encodes special token strings as plain text, as training data requires.
PACKING_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(captures.path(data_dir, name))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distances from the language reference, and whether it passes the filter."""
    return score_quality(table(spark, data_dir, "documents"))


QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS run
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT * FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(3) steps(step) GROUP BY doc_id
),
counted AS (
    SELECT *, list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    return compute_benchmark_overlap(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
),
items AS (SELECT item, words, least(len(words), 10) AS width FROM texts WHERE item IS NOT NULL AND len(words) > 0),
windows AS (
    SELECT item, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items) WHERE item IS NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS covered, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE item IS NULL
"""


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the reason."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


MATCHING_URL_RULES_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, urls.host, urls.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicate lines removed across the corpus."""
    return dedupe_lines(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return pack_sequences(
        count_tokens(
            table(spark, data_dir, "documents"), Vocabulary.load(PACKING_TOKENIZER_FILE)
        )
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        table(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER_FILE)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )
