"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.session import register_module_by_value

register_module_by_value(__name__)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def document_key() -> Column:
    """Build a composite document key that handles null or duplicate IDs. It sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("digest"),
    )


def split_words(text: Column, separator: str) -> Column:
    """Split ``text`` on the regular expression ``separator`` and drop empty tokens."""
    return array_remove(split(text, separator), "")


def indices(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst may inline a projected column into a filter, or into a lambda that runs for each element of an array,
    which makes the cost quadratic in the text length. It never inlines the output of a generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    This is the expression-level equivalent of ``with_columns_evaluated_once``.
    """
    return transform(array(value), lambda x: body(x))[0]
