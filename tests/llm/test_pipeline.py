import corpus_pipeline
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import replace_random_words, prose, write_corpus
from tests.test_recovery import losing_intermediate_data
from tickloom.llm.queries import table

BENCHMARK_ITEM = prose(99, 20)
TEXTS = [
    *(f"{prose(seed)}\nSubscribe to our letter." for seed in range(20)),
    None,
    prose(21).replace(" ", "### "),
    prose(1),
    prose(2).replace(". ", ".\n"),
    f"{prose(24)} {BENCHMARK_ITEM}",
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS, [(1, BENCHMARK_ITEM)])
    docs_df = source_df = table(spark, data_dir, "documents")
    for (name, stage), remaining_bad_ids in zip(
        corpus_pipeline.STAGES, [[22, 23, 24], [23, 24], [24], []]
    ):
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == source_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == [
            *range(20),
            *remaining_bad_ids,
        ]
    expected_texts = [TEXTS[0], *(prose(seed) for seed in range(1, 20))]
    assert_rows_equal(
        docs_df,
        [
            (doc_id, text, "en", "test", len(text))
            for doc_id, text in enumerate(expected_texts)
        ],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(row["doc_id"] for row in collect_dicts(packed_df)) == list(range(20))
    assert_rows_equal(packed_df, corpus_pipeline.packing(spark, docs_df, data_dir))


def test_deduplication_recovers_from_repeated_intermediate_data_loss(spark, tmp_path):
    docs_df = table(
        spark,
        write_corpus(
            tmp_path, [prose(1), replace_random_words(prose(1), 0, 1), prose(3)]
        ),
        "documents",
    )
    with losing_intermediate_data(spark) as losses:
        deduplicated_dfs = [
            stage(spark, docs_df, "")
            for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_dedup)
        ]
    assert losses
    for result_df in deduplicated_dfs:
        assert_rows_equal(result_df.select("doc_id"), [(0,), (2,)])


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
