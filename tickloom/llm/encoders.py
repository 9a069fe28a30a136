"""A common interface to Hugging Face, SentencePiece and tiktoken tokenizers for token counts and split points."""

import base64
import json
import os
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers

from tickloom.session import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenization pattern that byte-level BPE uses to split a text into independently encoded pieces.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The rank encoder can overflow its stack on longer texts.
_MAX_RANK_ENCODER_CHARS = 200_000
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u017f]")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_BY_CODE_POINT = {0x100 + i: byte for i, byte in enumerate(_UNPRINTABLE_BYTES)}


class PieceBoundaries(NamedTuple):
    """The character offsets of a text's independently encoded pieces, and the number of tokens before each."""

    offsets: Sequence[int]
    tokens_before: Sequence[int]
    n_tokens: int


class Encoder(Protocol):
    """Encodes without special tokens, truncation or padding. ``margin`` is the length of the longest added token."""

    margin: int

    def count(self, text: str) -> int: ...

    def cuts(self, text: str) -> PieceBoundaries: ...


@dataclass(frozen=True)
class Vocabulary:
    """A loaded tokenizer file. Its content is serialized with the tasks, so executors do not need a local copy."""

    suffix: str
    content: bytes = field(repr=False)
    ranks: dict[bytes, int] | None = field(default=None, repr=False)
    split_pattern: str = BYTE_LEVEL_PATTERN

    @classmethod
    def load(
        cls,
        name: str,
        folder: str | None = None,
        split_pattern: str = BYTE_LEVEL_PATTERN,
    ) -> "Vocabulary":
        """Load a ``.json``, ``.model`` or ``.tiktoken`` file. ``split_pattern`` applies only to ``.tiktoken`` files.

        A relative name is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix == ".model":
            return cls(path.suffix, path.read_bytes())
        if path.suffix == ".json":
            return cls(
                path.suffix, content := path.read_bytes(), _derive_bpe_ranks(content)
            )
        if path.suffix == ".tiktoken":
            lines = map(bytes.split, path.read_bytes().splitlines())
            return cls(
                path.suffix,
                b"",
                {base64.b64decode(token): int(rank) for token, rank in lines},
                split_pattern,
            )
        raise ValueError(f"{path} is no .json, .model or .tiktoken file.")

    def encoder(self) -> Encoder:
        """Create an encoder for use by a single task."""
        if self.suffix == ".model":
            return _SentencePieceEncoder(self.content)
        if self.suffix == ".tiktoken":
            return _RankEncoder(self.ranks, self.split_pattern)
        return (
            _ByteLevelEncoder(self.content, self.ranks)
            if self.ranks
            else _JsonEncoder(self.content)
        )


class _JsonEncoder:
    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.margin = max(map(len, self.added), default=0)

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def cuts(self, text: str) -> PieceBoundaries:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
        return PieceBoundaries(
            [encoding.token_to_chars(i)[0] for i in word_starts],
            word_starts,
            len(encoding),
        )


class _RankEncoder:
    margin = 0

    def __init__(self, ranks: dict[bytes, int], split_pattern: str) -> None:
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._pattern = regex.compile(split_pattern)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def count(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))

    def cuts(self, text: str) -> PieceBoundaries:
        token_ends = np.cumsum(self._token_bytes[self._encoding.encode_ordinary(text)])
        offsets = [piece.start() for piece in self._pattern.finditer(text)]
        char_starts = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return PieceBoundaries(
            offsets,
            np.searchsorted(token_ends, char_starts[offsets], "right").tolist(),
            len(token_ends),
        )


class _ByteLevelEncoder:
    """A JSON tokenizer that delegates to an equivalent rank encoder (five times faster) when possible.

    The fast path requires text with no added tokens, whose characters are classified the same in all Unicode versions.
    """

    def __init__(self, content: bytes, ranks: dict[bytes, int]) -> None:
        self._general = _JsonEncoder(content)
        self._ranked = _RankEncoder(ranks, BYTE_LEVEL_PATTERN)
        self.margin = self._general.margin

    def count(self, text: str) -> int:
        return self._suited(text).count(text)

    def cuts(self, text: str) -> PieceBoundaries:
        return self._suited(text).cuts(text)

    def _suited(self, text: str) -> Encoder:
        is_eligible = len(text) <= _MAX_RANK_ENCODER_CHARS and not any(
            token in text for token in self._general.added
        )
        return (
            self._ranked
            if is_eligible
            and all(
                map(_has_stable_unicode_category, set(_NON_LATIN_PATTERN.findall(text)))
            )
            else self._general
        )


class _SentencePieceEncoder:
    margin = 0
    _SPACE = "▁"

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._spans_words = any(
            self._SPACE in piece.lstrip(self._SPACE) for piece in pieces
        )

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def cuts(self, text: str) -> PieceBoundaries:
        encoded = self._model.encode(text, out_type="offset_mapping")
        pieces = encoded["pieces"]
        spans = encoded["offsets"]
        candidate_starts = () if self._spans_words else range(1, len(pieces))
        word_starts = [
            i
            for i in candidate_starts
            if pieces[i][0] == self._SPACE != pieces[i - 1][-1]
        ]
        return PieceBoundaries(
            [spans[i][0] for i in word_starts], word_starts, len(pieces)
        )


def _derive_bpe_ranks(content: bytes) -> dict[bytes, int] | None:
    """Derive BPE ranks equivalent to a JSON tokenizer, or return None if it is not plain byte-level BPE.

    Merge rules join only the listed pairs, while ranks join any two tokens whose concatenation is also a token. The
    two are equivalent if every token is produced by exactly one merge and encodes to itself.
    """
    config = json.loads(content)
    tokenize = tokenizers.Tokenizer.from_buffer(content).model.tokenize
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    options = (
        config.get("normalizer"),
        config.get("post_processor"),
        splitter.get("add_prefix_space"),
    )
    options += (
        model.get("dropout"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    )
    if (
        any(options)
        or "merges" not in model
        or splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex")
    ):
        return None
    tokens = [token for token in model["vocab"] if len(token) == 1]
    tokens += ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if len(set(tokens)) != 256 + len(model["merges"]) or any(
        len(tokenize(token)) != 1 for token in tokens
    ):
        return None
    return {
        token.translate(_BYTE_BY_CODE_POINT).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


def _has_stable_unicode_category(character: str) -> bool:
    """Return whether a character is assigned and its class (letter, number or other) is the same as in Unicode 3.2."""
    current = unicodedata.category(character)
    legacy = unicodedata.ucd_3_2_0.category(character)
    return current != "Cn" and (
        current[0] == legacy[0] or not {current[0], legacy[0]} & {"L", "N"}
    )
