import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    physical_plan,
    prose,
    collect_sql_rows,
    write_corpus,
)
from tickloom.llm import queries
from tickloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def make_spans(*bounds):
    return [{"start": start, "end": end} for start, end in bounds]


@pytest.mark.parametrize(
    "broadcast_bytes, join", [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_overlap_matches_expected_for_both_join_strategies(
    spark, broadcast_bytes, join
):
    items = [
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (9, "Short Ünd sweet"),
        (None, "nameless"),
        (1, None),
        (2, "?!"),
    ]
    rows = [
        (
            1,
            "So: TWO, three-four five_six seven eight nine ten\neleven! short Ünd SWEET",
        ),
        (2, "one two three four five six seven eight nine stop; short ünd sweet"),
        (2, "one two three four five six seven eight nine stop; short ünd sweet"),
        (None, "nameless and nameless"),
        (3, None),
    ]
    result = compute_benchmark_overlap(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert join in physical_plan(result)
    expected = [
        (1, 14, 13, ["10", "9"], make_spans((1, 14))),
        (2, 13, 0, [], []),
        (3, 0, 0, [], []),
    ]
    assert_rows_equal(
        result, expected + [(None, 3, 2, [""], make_spans((0, 1), (2, 3)))]
    )


def test_report_matches_sql_for_repetitive_texts_and_varied_item_lengths(
    spark, tmp_path
):
    rng = random.Random(0)

    def random_text(alphabet: str, n_words: int) -> str:
        return " ".join(rng.choices(alphabet, k=n_words))

    items = [
        (length, random_text("ab" if length > 5 else "bcd", length))
        for length in range(1, 25)
    ] + [(99, "a " * 30)]
    texts = [
        random_text(rng.choice(["ab", "aaaab", "abc", "abcd"]), rng.randint(0, 60))
        for _ in range(300)
    ]
    data_dir = write_corpus(
        tmp_path, texts + [None, "a " * 500, f"{prose(1, 3000)} {items[15][1]}"], items
    )
    assert_rows_equal(
        queries.contamination_report(spark, data_dir),
        collect_sql_rows(queries.CONTAMINATION_SQL, data_dir),
    )


def test_corpus_report_matches_sql_without_python_udfs(spark, small_capture):
    report = queries.contamination_report(spark, small_capture)
    assert "Python" not in physical_plan(report)
    assert_rows_equal(
        report, collect_sql_rows(queries.CONTAMINATION_SQL, small_capture)
    )


def test_drop_contaminated_detects_overlap_at_end_of_long_document(spark):
    docs = make_documents_df(
        spark,
        [
            (1, f"{prose(1, 100_000)} {TWELVE_WORDS}"),
            (2, prose(2)),
            (2, prose(2)),
            (3, None),
        ],
    )
    result = drop_contaminated(docs, make_benchmark_df(spark, [(1, TWELVE_WORDS)]))
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id"), [(2,), (2,), (3,)])


def test_handles_empty_documents_or_benchmark(spark):
    assert compute_benchmark_overlap(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, TWELVE_WORDS)])
    ).isEmpty()
    assert_rows_equal(
        compute_benchmark_overlap(
            make_documents_df(spark, [(1, TWELVE_WORDS)]), make_benchmark_df(spark, [])
        ),
        [(1, 12, 0, [], [])],
    )
