import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    prose,
)
from tickloom.llm import alignment
from tickloom.llm.order_minhash import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)

SEQUENCE_STRATEGY = st.lists(st.integers(0, 4), max_size=40)


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row = row[:]
        for j, right_token in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_token == right_token
                else max(row[j], prev_row[j + 1])
            )
    return row[-1]


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
@settings(deadline=None)
def test_alignment_matches_reference_lcs(left, right):
    lcs_len = lcs_length(left, right)
    arrays = (np.array(left, int), np.array(right, int))
    assert alignment.has_common_subsequence(
        *arrays, lcs_len
    ) and not alignment.has_common_subsequence(*arrays, lcs_len + 1)


def test_alignment_is_exact_across_blocks_and_widened_bands(monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK_ROWS", 3)
    monkeypatch.setattr(alignment, "_FIRST_BAND", 1)
    rng = random.Random(0)
    for _ in range(300):
        left = rng.choices(range(5), k=rng.randint(1, 50))
        right = rng.choices(range(5), k=rng.randint(0, 9)) + [
            token for token in left if rng.random() < 0.85
        ]
        lcs_len = lcs_length(left, right)
        arrays = (np.array(left, int), np.array(right, int))
        assert alignment.has_common_subsequence(
            *arrays, lcs_len
        ) and not alignment.has_common_subsequence(*arrays, lcs_len + 1)


def test_sketches_are_sensitive_to_order_and_multiplicity():
    minhash = OrderMinHash(kmer_words=1)
    words = np.arange(1, 201)
    assert (minhash.sketch(words) == minhash.sketch(words.copy())).all()
    assert not (minhash.sketch(words) == minhash.sketch(words[::-1])).any()
    assert (minhash.sketch(words) == minhash.sketch(np.tile(words, 3))).mean() < 0.2


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(1), [prose(seed, 70) for seed in range(15)]
    for seed in range(75):
        texts.append(
            replace_random_words(
                rng.choice(texts + texts[:1] * 20), seed, rng.randint(0, 5)
            )
        )
    texts += [f"{prose(0, 30)} {prose(100 + seed, 40)}" for seed in range(10)]
    rng.shuffle(texts)
    tokenized = [text.lower().replace(".", "").split() for text in texts]
    kmers = [
        [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        for words in tokenized
    ]

    def is_similar(a: int, b: int) -> bool:
        min_overlap = 0.4 * (len(kmers[a]) + len(kmers[b]))
        return (
            len(set(kmers[a]) & set(kmers[b])) >= min_overlap
            and lcs_length(kmers[a], kmers[b]) >= min_overlap
        )

    labels = brute_force_components(len(texts), is_similar)
    assert 15 < len(set(labels)) < 70
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts))), expected
    )


@pytest.mark.parametrize(
    "shared, own, other",
    [(6, 0, 1), (7, 0, 1), (8, 1, 1), (8, 0, 2), (10, 1, 2), (12, 2, 2)],
)
def test_sketch_recall_stays_high_for_short_texts_at_similarity_threshold(
    shared, own, other
):
    minhash = OrderMinHash()
    texts = np.random.default_rng(0).integers(2**62, size=(2000, shared + own + other))
    pairs = [
        (words[: shared + own], np.delete(words, range(shared, shared + own)))
        for words in texts
    ]
    assert minhash.similar(*pairs[0])
    assert (
        np.mean(
            [
                np.isin(minhash.sketch(left), minhash.sketch(right)).any()
                for left, right in pairs
            ]
        )
        > 0.997
    )


def test_short_text_clusters_match_brute_force(spark):
    prefixes = [[f"w{seed}x{i}" for i in range(6 + seed % 6)] for seed in range(60)]
    tokenized = [
        prefix + suffix for prefix in prefixes for suffix in ([], ["one"], ["two"])
    ]
    kmers = [
        [tuple(words[i : i + 5]) for i in range(len(words) - 4)] for words in tokenized
    ]
    labels = brute_force_components(
        len(tokenized),
        lambda a, b: 5 * lcs_length(kmers[a], kmers[b]) >= 2 * len(kmers[a] + kmers[b]),
    )
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, tokenized)))
    )
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), list(enumerate(labels)))


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    first = prose(2)
    second = prose(3)
    rows = [
        (1, None),
        (2, ""),
        (3, "!!!"),
        (4, "???"),
        (5, "Two words"),
        (5, "Two words"),
        (None, "two, WORDS"),
    ]
    rows += [
        (6, long_text),
        (7, replace_random_words(long_text[300:], 1, 500)),
        (8, f"{first} {second}"),
        (9, f"{second} {first}"),
    ]
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
    ]
    expected += [
        (None, 5, 2, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]
    assert_rows_equal(cluster_near_duplicates(make_documents_df(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, prose(1)),
            (2, prose(1)),
            (3, replace_random_words(prose(1), 0, 1)),
            (4, prose(2)),
        ],
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(2, prose(1)), (4, prose(2))]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
