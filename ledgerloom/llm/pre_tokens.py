"""Split texts into pre-tokens: substrings whose token counts add up to that of the whole text.

Each tokenizer format yields a lookup table of the byte pairs between which a text can be safely split. This lets NumPy
split whole batches, so the tokenizer itself runs only on the distinct pre-tokens.
"""

import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm.batches import chunks, to_utf8_buffer

_SPACE_MARK = "▁"
# A private-use character that occurs in no piece. Prepended to a pre-token to isolate it from the model's leading space.
_SENTINEL_CHAR = "\U0010fffd"
# Probe strings that cover each kind of input that can follow a space.
_SPACE_SPLIT_PROBES = (" ", " a", " A", " 1", " !", " 's", " é", "  a", " \n", " \na")

_TokenCounter = Callable[[list[str]], list[int]]


class Vocabulary(ABC):
    """A broadcast tokenizer model, with a lookup table of the byte pairs between which a text can be split."""

    def __init__(self, spark: SparkSession, model: bytes):
        self._may_cut = self._find_cuts(model).ravel()
        self._model = spark.sparkContext.broadcast(model)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the pre-tokens of all texts, and each text's offsets into it."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pre_tokens.cast(pa.string()), np.searchsorted(boundaries, offsets)

    def pieces(self, pre_token_col: str) -> Column:
        """Return a column with the number of tokens that the model encodes each pre-token into."""

        @arrow_udf("long")
        def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_tokens = self._counter(self._model.value)
            for batch in batches:
                for rows in chunks(batch):
                    yield pa.array(count_tokens(batch[rows].to_pylist()), pa.int64())

        return count_pieces(pre_token_col)

    @abstractmethod
    def _find_cuts(self, model: bytes) -> np.ndarray:
        """Build a boolean matrix of safe split points, indexed by the preceding byte and then the following byte."""

    @abstractmethod
    def _counter(self, model: bytes) -> _TokenCounter:
        """Return a single-threaded function that counts the tokens in each pre-token."""


class _SentencePieceTokenizer(Vocabulary):
    """Splits between any two bytes that are never adjacent in a piece, since no merge can cross such a boundary."""

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        return super().pre_tokens(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def _find_cuts(self, model: bytes) -> np.ndarray:
        processor = SentencePieceProcessor(model_proto=model)
        probe = " ﬁ  A\t\n "
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        if not preserves_text or processor.unk_id() in processor.encode(_SENTINEL_CHAR):
            raise ValueError(
                "The model must have byte fallback, and change a text only by a leading space."
            )
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece_id in range(len(processor)):
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id)):
                piece = np.frombuffer(
                    processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(),
                    np.uint8,
                )
                can_split[piece[:-1], piece[1:]] = False
        return can_split

    def _counter(self, model: bytes) -> _TokenCounter:
        processor = SentencePieceProcessor(model_proto=model)
        n_sentinel_pieces = len(processor.encode(_SENTINEL_CHAR))

        def count_tokens(pre_tokens: list[str]) -> list[int]:
            encoded = processor.encode(
                [_SENTINEL_CHAR + pre_token for pre_token in pre_tokens], num_threads=1
            )
            return [len(pieces) - n_sentinel_pieces for pieces in encoded]

        return count_tokens


class _JsonTokenizer(Vocabulary):
    """Splits before a space, but only after bytes where probing shows that the tokenizer itself also splits."""

    def _find_cuts(self, model: bytes) -> np.ndarray:
        tokenizer = Tokenizer.from_buffer(model)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer

        def split(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if pre_tokenizer is None
                else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        can_split = np.zeros((256, 256), bool)
        before_space = can_split[:, ord(" ")]
        before_space[:0xC0] = True
        # Latin-1 covers every byte that can end a character. Other whitespace shares those bytes but splits differently.
        for last_char in {
            *map(chr, range(256)),
            *filter(str.isspace, map(chr, range(sys.maxunicode + 1))),
        }:
            word = f"a{last_char}"
            before_space[last_char.encode()[-1]] &= all(
                split(word + probe) == split(word) + split(probe)
                for probe in _SPACE_SPLIT_PROBES
            )
        for added_token in tokenizer.get_added_tokens_decoder().values():
            # An added token may contain spaces or consume trailing whitespace, and may match in either case.
            variants = (
                added_token.content,
                added_token.content.lower(),
                added_token.content.upper(),
            )
            token_bytes = np.frombuffer(
                "".join(text + " " * added_token.rstrip for text in variants).encode(),
                np.uint8,
            )
            can_split[token_bytes[:-1], token_bytes[1:]] = False
        if not can_split.any():
            raise ValueError(
                "The tokenizer must split texts at spaces before it merges."
            )
        return can_split

    def _counter(self, model: bytes) -> _TokenCounter:
        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pre_tokens: [
            len(tokenizer.encode(pre_token, add_special_tokens=False))
            for pre_token in pre_tokens
        ]


def load_vocabulary(spark: SparkSession, path: str | Path) -> Vocabulary:
    """Load a ``.json`` file with the ``tokenizers`` library, or any other file as a SentencePiece model."""
    tokenizer_cls = (
        _JsonTokenizer if Path(path).suffix == ".json" else _SentencePieceTokenizer
    )
    return tokenizer_cls(spark, Path(path).read_bytes())
