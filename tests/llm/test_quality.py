import math

import pytest
from pyspark.sql.functions import avg, col, isnull, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    prose,
    collect_sql_rows,
    write_corpus,
)
from tickloom.llm import queries
from tickloom.llm.quality import (
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    score_quality,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_DOCS = [(seed, prose(seed, 50 + 10 * seed)) for seed in range(30)]
# Synthetic texts, deliberately corrupted for these tests.
LOW_QUALITY_DOCS = [
    (100, prose(100).upper().replace(" ", "!! ")),
    (101, prose(101).replace(" ", "$$$ ")),
    (102, " ".join(word for word in prose(102, 900).split() if len(word) > 5)),
    (103, " ".join(str(i**3) for i in range(80))),
]


def test_counts_match_hand_computed_values(spark):
    rows = [
        (1, "a b c a b c a\n \n#é<\r\n \n#é<\r\n#é<"),
        (2, "x x x x"),
        (3, None),
        (None, " \t"),
    ]
    rows += [(4, "a\xa0b")] * 2
    assert_rows_equal(
        score_quality(make_documents_df(spark, rows)).select(
            *COUNT_COLUMNS, "kept", "char_distance"
        ),
        [
            (1, 10, 16, 6, 1, 7, True, False, None),
            (2, 4, 4, 0, 0, 4, True, False, None),
            (3, 0, 0, 0, 0, 0, True, False, None),
            (None, 0, 0, 0, 0, 0, True, False, None),
            *[(4, 1, 3, 0, 0, 0, True, False, None)] * 2,
        ],
    )


def test_counts_for_edge_case_texts_match_sql(spark, tmp_path):
    half_repeated = (
        " ".join(f"w{i}" for i in range(50))
        + " "
        + " ".join(f"r{i % 25}" for i in range(50))
    )
    texts = [
        None,
        "",
        "😀 😀\x0b😀\x0c😀\u2028😀",
        prose(1, 49),
        prose(1, 50),
        half_repeated,
        half_repeated[3:],
    ]
    texts += [prose(2, 50_000), "a b\n" * 9000]
    data_dir = write_corpus(tmp_path, texts)
    assert_rows_equal(
        queries.quality_report(spark, data_dir).select(COUNT_COLUMNS),
        collect_sql_rows(queries.QUALITY_COUNTS_SQL, data_dir),
    )


def test_quality_report_matches_sql_and_corpus_labels(spark, small_capture):
    report_df = queries.quality_report(spark, small_capture)
    assert_rows_equal(
        report_df.select(COUNT_COLUMNS),
        collect_sql_rows(queries.QUALITY_COUNTS_SQL, small_capture),
    )
    labeled_df = report_df.filter("not base_failed").join(
        queries.table(spark, small_capture, "labels"), "doc_id"
    )
    retention_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_drops_low_quality_docs_even_when_their_duplicates_outnumber_clean_docs(spark):
    docs_df = make_documents_df(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + [(200 + i, LOW_QUALITY_DOCS[1][1]) for i in range(60)]
        + CLEAN_DOCS[:1],
    )
    result_df = drop_low_quality(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), CLEAN_DOCS + CLEAN_DOCS[:1])


def test_drops_short_texts_without_common_words_and_keeps_clean_texts(spark):
    def make_keyword_text(seed: int, count: int) -> str:
        return " ".join(
            [word for word in prose(seed, 200).split() if len(word) > 5][:count]
        )

    # Synthetic data: texts with just over 25% common words, and keyword lists with at most one common word.
    references_df = fit_references(
        make_documents_df(
            spark,
            [
                (n, f"{prose(n, 150)} {make_keyword_text(n + 50, 45)}")
                for n in range(30)
            ],
        )
    )
    clean_docs = [
        (seed, f"{prose(seed, 40)} {make_keyword_text(seed + 500, 10)}")
        for seed in range(100, 200)
    ]
    keyword_docs = [
        (count, make_keyword_text(count, count)) for count in range(50, 70)
    ] + [(70, f"the {make_keyword_text(70, 49)}")]
    assert_rows_equal(
        drop_low_quality(
            make_documents_df(spark, clean_docs + keyword_docs), references_df
        ).select("doc_id", "text"),
        clean_docs,
    )


def test_references_apply_to_unseen_documents_in_same_language_only(spark):
    references_df = fit_references(make_documents_df(spark, CLEAN_DOCS))
    assert references_df.first().common[:3] == ["the", "of", "and"]
    rows = [
        (1, prose(77), "en"),
        (2, LOW_QUALITY_DOCS[0][1], "en"),
        (3, LOW_QUALITY_DOCS[0][1], "xx"),
        (4, prose(77), None),
    ]
    scores_df = score_quality(
        make_df(spark, rows, "doc_id long, text string, lang string"), references_df
    )
    expected = [(1, True, False), (2, False, False), (3, True, True), (4, True, True)]
    assert_rows_equal(
        scores_df.select("doc_id", "kept", isnull("word_distance")), expected
    )


def test_null_language_documents_are_scored_by_character_distance_only(spark):
    docs_df = make_documents_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS).withColumn(
        "lang", lit(None).cast("string")
    )
    assert_rows_equal(
        drop_low_quality(docs_df).select("doc_id", "text"),
        [*CLEAN_DOCS, LOW_QUALITY_DOCS[2]],
    )


def test_jensen_shannon_distance(spark):
    rows = [
        ([2, 0], 2, [1.0, 0.0]),
        ([0, 3], 3, [1.0, 0.0]),
        ([1, 1], 2, [1.0, 0.0]),
        ([0, 0], 0, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        rows, "counts array<int>, total int, shares array<double>"
    )
    distances = [
        row[0]
        for row in df.select(jensen_shannon_distance(*map(col, df.columns))).collect()
    ]
    assert distances == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_handles_empty_input(spark):
    assert score_quality(make_documents_df(spark, [])).isEmpty()
