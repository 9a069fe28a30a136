"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import collect_tuples

_STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa ze ar en il os ut".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc row id words lines kept bucket buckets root host path shape wrapper node depth level text_a
    n_words n_tokens count size start verdict template class_id licenses""".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate one line of synthetic English-like text."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(
                _STOP_WORDS, [1 / rank for rank in range(1, len(_STOP_WORDS) + 1)]
            )[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))

    sentences = (
        " ".join(random_word() for _ in range(min(10, n_words - start)))
        for start in range(0, n_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(24):x}"
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with extra columns that collide with internal column names, plus one that needs quoting."""
    extra_columns = {
        name: lit("extra")
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if f" {name} " not in f" {schema}"
    }
    return spark.createDataFrame(list(rows), schema).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of English documents from ``(doc_id, text)`` pairs."""
    return make_df(spark, rows, "doc_id long, text string").withColumn(
        "lang", lit("en")
    )


def write_corpus(
    directory: Path, texts: list[str | None], benchmark_items: Iterable[tuple] = ()
) -> str:
    """Write English ``documents`` with sequential IDs and a ``benchmark`` table, and return the directory path."""
    columns = [
        ("doc_id", "int64"),
        ("text", "string"),
        ("lang", "string"),
        ("source", "string"),
        ("n_chars", "int64"),
    ]
    rows = [
        (doc_id, text, "en", "test", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    write_table(directory, "documents", columns, rows)
    write_table(
        directory,
        "benchmark",
        [("item_id", "int64"), ("text", "string")],
        benchmark_items,
    )
    return str(directory)


def write_table(
    directory: Path, name: str, columns: list[tuple[str, str]], rows: Iterable[tuple]
) -> None:
    schema = pa.schema(columns)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, directory / f"{name}.parquet")


def collect_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL with the corpus tables registered as views, and return the rows as tuples."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return collect_tuples(pa.table(connection.sql(statement).arrow()))


def brute_force_components(n_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for j in range(n_nodes):
        for i in range(j):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
