import random
import re
from dataclasses import replace
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, xxhash64

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    prose,
)
from tickloom.llm.fuzzy_lines import (
    LineMatchingConfig,
    dedupe_lines,
    drop_repeated_lines,
)
from tickloom.session import session_settings


@pytest.fixture(params=[True, False], ids=["native", "numpy"])
def matching(request):
    return LineMatchingConfig(native=request.param)


def brute_force_dedupe_lines(texts: list[str]) -> list[tuple]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    normalized_lines = [line.strip().lower() for _, line in lines]
    shingles = [
        {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for line in normalized_lines
    ]
    labels = brute_force_components(
        len(lines),
        lambda a, b: len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        >= 0.8,
    )
    results = []
    for doc_id, text in enumerate(texts):
        deduped_lines = [
            line
            for i, (line_doc_id, line) in enumerate(lines)
            if line_doc_id == doc_id and labels[i] == i
        ]
        results.append(
            (
                doc_id,
                "\n".join(deduped_lines),
                text.count("\n") + 1,
                text.count("\n") + 1 - len(deduped_lines),
            )
        )
    return results


def test_line_clusters_near_threshold_match_brute_force(spark, matching):
    rng = random.Random(0)
    lines = [prose(seed, 30 + seed) for seed in range(25)]
    for seed in range(375):
        lines.append(
            replace_random_words(
                rng.choice(lines[-150:] + lines[:1] * 150), seed, rng.randint(0, 3)
            )
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    assert_rows_equal(
        dedupe_lines(make_documents_df(spark, enumerate(texts)), matching),
        brute_force_dedupe_lines(texts),
    )


def test_recall_for_short_lines_at_threshold_is_at_least_99_percent(spark, matching):
    # Synthetic lines of random letters, each followed by a copy missing the last 20% of its shingles.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices(ascii_lowercase, k=length))
        for length in (12, 17, 22, 27, 30)
        for _ in range(160)
    ]
    texts = [f"{line}\n{line[: -((len(line) - 7) // 5)]}" for line in lines]
    expected = brute_force_dedupe_lines(texts)
    assert all(n_removed == 1 for *_, n_removed in expected)
    actual = set(
        map(
            tuple,
            dedupe_lines(
                make_documents_df(spark, enumerate(texts)), matching
            ).collect(),
        )
    )
    assert len(actual.intersection(expected)) >= 0.99 * len(expected)


@pytest.mark.parametrize("chars", [3, 8])
def test_minhash_approximates_jaccard_similarity(spark, matching, chars):
    shingles = replace(matching, shingle_chars=chars).shingles
    bins = [f"bin_{i}" for i in range(24)]
    pairs = [
        (line := prose(seed, 3 + seed % 20), replace_random_words(line, seed, 1))
        for seed in range(400)
    ]
    lines = spark.createDataFrame(
        [(line,) for pair in pairs for line in pair], "line string"
    )
    signatures = dict(
        shingles.signatures(lines, ["line"], bins, minima=array(*bins))
        .select("line", "minima")
        .collect()
    )
    estimated_jaccard = np.mean(
        [np.equal(signatures[left], signatures[right]) for left, right in pairs]
    )
    jaccard = shingles.with_jaccard(
        spark.createDataFrame(pairs, "text_a string, text_b string")
    ).agg(avg("jaccard"))
    assert estimated_jaccard == pytest.approx(jaccard.first()[0], abs=0.02)


def test_signature_codegen_stays_within_jit_method_size_limit(spark, capsys):
    lines = spark.range(3).selectExpr("id", "string(id) as line")
    bins = [f"bin_{i}" for i in range(24)]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        LineMatchingConfig().shingles.signatures(
            lines, ["id"], bins, digest=xxhash64(*bins)
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_handles_edge_case_rows(spark, matching):
    long_line = prose(1, 20_000)
    rows = [
        (1, "Menu\n\n  menu \r\nÜber uns 😀\n \n"),
        (1, "Menu\n\n  menu \r\nÜber uns 😀\n \n"),
        (2, "über uns 😀\nOwn"),
        (None, "own\nLast"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, replace_random_words(long_line, 1, 100)),
    ]
    assert_rows_equal(
        dedupe_lines(make_documents_df(spark, rows), matching),
        [
            (1, "Menu\n\nÜber uns 😀\n \n", 3, 1),
            (1, "Menu\n\nÜber uns 😀\n \n", 3, 1),
            (2, "Own", 2, 1),
            (None, "Last", 2, 1),
            (3, None, 0, 0),
            (4, "", 0, 0),
            (5, long_line, 1, 0),
            (6, "", 1, 1),
        ],
    )


def test_drop_repeated_lines_preserves_columns_and_drops_emptied_documents(spark):
    docs = make_documents_df(
        spark, [(1, "one\ntwo"), (2, "two\n\none"), (3, "two\nthree"), (4, None)]
    )
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    expected = [(1, "one\ntwo", "extra"), (3, "three", "extra"), (4, None, "extra")]
    assert_rows_equal(result.select("doc_id", "text", "row"), expected)


def test_handles_empty_input(spark, matching):
    assert dedupe_lines(make_documents_df(spark, []), matching).isEmpty()


def test_config_rejects_zero_threshold():
    with pytest.raises(ValueError):
        LineMatchingConfig(threshold=0)
