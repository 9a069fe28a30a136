import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, prose
from tickloom.llm import queries
from tickloom.llm.encoders import Vocabulary
from tickloom.llm.token_counts import Chunking, count_tokens

FRAGMENTS = [
    *"ab1.é漢😀\n\t\xa0\x85\x1c\u180e\u0301',   ",
    "  ",
    "'ll",
    "'s",
    "the",
    " été",
    "<|endoftext|>",
]


def whole_text_counter(vocabulary: Vocabulary):
    if vocabulary.suffix == ".json":
        tokenizer = Tokenizer.from_buffer(vocabulary.content)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if vocabulary.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda text: len(model.encode(text))
    return vocabulary.encoder().count


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE)


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_chunked_counts_match_whole_text_counts(spark, name):
    rng = random.Random(0)
    vocabulary = Vocabulary.load(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 900))) for _ in range(150)]
    texts += [
        prose(1, 5000),
        "x" * 3000,
        f"{prose(2)}{' ' * 700}{prose(3)}",
        "<|endoftext|>" * 200,
    ]
    reference_counter = whole_text_counter(vocabulary)
    result_df = count_tokens(
        make_documents_df(spark, enumerate(texts)),
        vocabulary,
        Chunking(step=101, overlap=70),
    )
    assert_rows_equal(
        result_df.drop("n_chunks"),
        [
            (doc_id, len(text.encode()), reference_counter(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    chunk_counts = dict(result_df.select("doc_id", "n_chunks").collect())
    assert chunk_counts[150] > 50 and chunk_counts[151] == 1


def test_equivalent_bpe_ranks_match_reference_tokenizer_counts(vocabulary):
    assert vocabulary.ranks == Vocabulary.load("byte_bpe_50k.tiktoken").ranks
    encoder = vocabulary.encoder()
    reference_counter = whole_text_counter(vocabulary)

    @given(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
    @settings(deadline=None, max_examples=500)
    def assert_counts_match(text):
        assert encoder.count(text) == reference_counter(text)

    assert_counts_match()


def test_handles_edge_case_rows(spark, vocabulary):
    long_text = " word" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "héllo <|endoftext|>"),
        (3, long_text),
        (3, long_text),
        (None, long_text),
    ]
    expected = [
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (None, 20, 5, 1),
        *[(doc_id, 100_000, 20_000, 4) for doc_id in (3, 3, None)],
    ]
    assert_rows_equal(
        count_tokens(make_documents_df(spark, rows), vocabulary), expected
    )


def test_token_report_matches_reference_tokenizer(spark, small_capture, vocabulary):
    reference_counter = whole_text_counter(vocabulary)
    docs = queries.table(spark, small_capture, "documents").collect()
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            n_tokens := reference_counter(doc.text),
            n_tokens > 1024,
        )
        for doc in docs
    ]
    assert_rows_equal(
        queries.token_report(spark, small_capture).drop("n_chunks"), expected
    )


def test_handles_empty_input(spark, vocabulary):
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_rejects_unknown_vocabulary_format_and_invalid_chunking():
    with pytest.raises(ValueError):
        Vocabulary.load("vocabulary.txt")
    with pytest.raises(ValueError):
        Chunking(step=10, overlap=11)
