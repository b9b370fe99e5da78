"""Tokenizer files that are shipped to the executors and loaded there with the matching library."""

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm.pretokens import SPACE_MARK, SPACES, Pretokens, cut

# The tokenizers library is fastest on inputs of a sentence or two: twice as fast as on single words.
_PRETOKENS_PER_INPUT = 48


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory, name))


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizers ``.json`` or SentencePiece ``.model`` file. Only the driver needs its path."""

    suffix: str
    digest: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file.")
        content = Path(path).read_bytes()
        return cls(Path(path).suffix, hashlib.sha256(content).hexdigest(), content)

    def open(self) -> "JsonTokenizer | PieceTokenizer":
        return (
            JsonTokenizer(self.content)
            if self.suffix == ".json"
            else PieceTokenizer(self.content)
        )


class JsonTokenizer:
    """Encodes without adding special tokens, truncating or padding. Special tokens in the text map to their ids."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.stops_at_spaces = self._is_plain_byte_level()

    def cut(self, texts: list[bytes]) -> tuple[Pretokens, np.ndarray]:
        return cut(texts, self.stops_at_spaces)

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [pretoken.decode(errors="replace") for pretoken in pretokens]
        if not self.stops_at_spaces:
            return _flatten_token_ids(map(self._ids_of, decoded))
        ids, _ = _flatten_token_ids(map(self._ids_of, _join_pretokens(decoded)))
        ends = np.cumsum([len(pretoken.encode()) for pretoken in decoded])
        return ids, np.diff(
            np.searchsorted(np.cumsum(self._bytes_per_token[ids]), ends, side="right"),
            prepend=0,
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _bytes_per_token(self) -> np.ndarray:
        """Byte length by token id. A byte-level vocabulary represents each byte as one character."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and settings.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        )


class PieceTokenizer:
    """Encodes without BOS or EOS ids. Special tokens in the text are treated as ordinary text."""

    def __init__(self, content: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=content)
        self.size = self.processor.get_piece_size()
        self.pieces = self.processor.id_to_piece(list(range(self.size)))
        probe = (
            " \N{FULLWIDTH LATIN CAPITAL LETTER A}  \N{LATIN SMALL LIGATURE FI}\tB\n "
        )
        self.keeps_text = self.processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        self.joins_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.pieces
        )
        self.stops_at_spaces = self.keeps_text and not self.joins_words

    def is_unigram(self) -> bool:
        """Probe for n-best encoding, which only unigram models support. The library does not expose the model type."""
        try:
            return bool(self.processor.nbest_encode_as_ids("a", 2))
        except RuntimeError:
            return False

    def cut(self, texts: list[bytes]) -> tuple[Pretokens, np.ndarray]:
        """Pre-tokenize texts. When splitting at spaces, add the model's prefix space so that each pre-token has one."""
        return (
            cut([text and b" " + text for text in texts])
            if self.stops_at_spaces
            else cut(texts, at_spaces=False)
        )

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not self.stops_at_spaces:
            return _flatten_token_ids(self.processor.encode(pretokens, num_threads=1))
        space_ids = [self.processor.piece_to_id(SPACE_MARK)]
        encoded = self.processor.encode(
            [pretoken[1:] for pretoken in pretokens], num_threads=1
        )
        return _flatten_token_ids(ids or space_ids for ids in encoded)


def _join_pretokens(pretokens: list[str]) -> Iterator[str]:
    """Concatenate adjacent pre-tokens, but only at boundaries where `cut` would split them again."""
    buffer: list[str] = []
    for pretoken in pretokens:
        if buffer and (
            len(buffer) == _PRETOKENS_PER_INPUT
            or pretoken[0] != " "
            or buffer[-1][-1] in SPACES
        ):
            yield "".join(buffer)
            buffer = []
        buffer.append(pretoken)
    yield "".join(buffer)


def _flatten_token_ids(encoded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sequences = list(encoded)
    return np.fromiter(chain.from_iterable(sequences), np.int32), np.fromiter(
        map(len, sequences), np.int64
    )
