import random
from collections import defaultdict
from itertools import accumulate

from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import make_df
from tickloom.llm.packing import SequenceLengths, best_fit, pack_sequences

# Fully packed sequences of these lengths cost 2, 1.875 and 2.1875 per token.
LENGTHS = SequenceLengths((4, 8, 16), overhead=3, attention_parity=16)


def make_token_counts_df(spark, rows):
    return make_df(spark, rows, "doc_id long, n_tokens long")


def test_best_fit_picks_cheapest_length_and_shrinks_sequences_to_fit():
    assert [LENGTHS.cheapest(*case) for case in [(3, 100), (3, 4), (9, 100)]] == [
        8,
        4,
        16,
    ]
    assert best_fit([10, 7, 5, 4, 1], LENGTHS) == [
        (0, 0, 16),
        (1, 0, 8),
        (0, 10, 16),
        (2, 0, 4),
        (0, 15, 16),
    ]
    assert best_fit([6, 6, 3, 2, 2], LENGTHS) == [
        (0, 0, 8),
        (1, 0, 8),
        (2, 0, 4),
        (0, 6, 8),
        (1, 6, 8),
    ]


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(0)
    token_counts = {
        doc_id: int(rng.lognormvariate(6, 1.3)) + 1 for doc_id in range(4000)
    }
    packed_df = pack_sequences(
        make_token_counts_df(spark, token_counts.items()), shard_pieces=1000
    )
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in collect_dicts(packed_df):
        by_doc[row["doc_id"]].append((row["start"], row["length"]))
        by_sequence[row["sequence_id"]].append(
            (row["offset"], row["length"], row["capacity"])
        )
    for doc_id, n_tokens in token_counts.items():
        assert sorted(by_doc[doc_id]) == [
            (start, min(8192, n_tokens - start)) for start in range(0, n_tokens, 8192)
        ]
    for segments in by_sequence.values():
        offsets, lengths, capacities = zip(*sorted(segments))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert set(capacities) == {SequenceLengths().shortest(sum(lengths))}
    assert sum(segments[0][2] for segments in by_sequence.values()) < 1.01 * sum(
        token_counts.values()
    )
    assert_rows_equal(
        pack_sequences(
            make_token_counts_df(spark, reversed(token_counts.items())).repartition(5),
            shard_pieces=1000,
        ),
        packed_df,
    )


def test_handles_edge_case_rows(spark):
    large_id = 2**62 + 1
    rows = [(1, None), (2, 0), (3, -5), (large_id, 20), (large_id, 20), (None, 4)]
    expected = [(doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)]
    expected += [
        (large_id, 0, 16, 0, 0, 16),
        (large_id, 16, 4, 1, 0, 8),
        (None, 0, 4, 1, 4, 8),
    ]
    assert_rows_equal(
        pack_sequences(make_token_counts_df(spark, rows), LENGTHS), expected
    )


def test_handles_empty_input(spark):
    assert pack_sequences(make_token_counts_df(spark, [])).isEmpty()
