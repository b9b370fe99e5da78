"""SentencePiece encoding and decoding of documents, matching the reference library's output.

Pre-tokens in a batch that miss the worker's cache are concatenated and indexed with a suffix array. Binary search
finds each piece's occurrences, which form lattice edges that are sorted by position and relaxed. The library is only
used to load the model file and, if the model requires it, to normalise the text.

BPE and unigram models are supported, with or without byte fallback, provided no piece spans a word boundary. When
two unigram paths tie, the library's choice depends on rounding in the cumulative score of all preceding text. This
implementation always segments a word the same way, so it may choose the other path.
"""

import codecs
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from cartlake.llm.arrays import lengths_to_offsets, ranges
from cartlake.llm.piece_lattice import MergeLattice, PieceLattice, UnigramLattice
from cartlake.llm.pretokens import SPACE_MARK, CachedEncoder, Pretokens, cut
from cartlake.llm.tasks import annotate, stateless_task, kept_on_worker, to_utf8_bytes
from cartlake.llm.vocabularies import PieceTokenizer, TokenizerFile

# Each batch searches the whole vocabulary once, so use larger batches than usual to amortise the cost.
BATCH_BYTES = 1 << 20

# Encoded by both this codec and the library to validate a model; unsupported model types segment it differently.
_PROBE_TEXT = "Unquestionably  internationalization's thermodynamically überschwänglich 12345 \N{NAZAR AMULET}\n"
# Surrogates never occur in a text or a piece, so one can safely separate pre-tokens.
_SEPARATOR_CODE_POINT = 0xD800
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_WIDTH_BOUNDARIES = [0, 0x80, 0x800, 0x10000]

codecs.register_error(
    "replace_each_byte", lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding the ids reproduces the text).

    ``round_trip`` is false if normalisation changes the text, if a character has neither a piece nor byte fallback,
    or if the text contains the space marker, which decodes to a space. No BOS or EOS id is added.

    Null or empty text produces no ids. Each row is encoded independently and without truncation, regardless of its
    id. Other columns are preserved unless they share a name with an output column. Empty input gives empty output.
    """
    task = stateless_task(partial(_encode, _broadcast_model(docs, model_path)))
    return annotate(
        docs,
        task,
        "ids array<int>, n_tokens long, round_trip boolean",
        chunk_bytes=BATCH_BYTES,
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``.

    BOS, EOS and null ids are skipped. A null or empty array decodes to an empty string. Each invalid UTF-8 byte is
    replaced with U+FFFD, and out-of-vocabulary ids are treated as the unknown token.
    """
    task = stateless_task(partial(_decode, _broadcast_model(df, model_path)))
    ids = coalesce(array_compact(col("ids").cast("array<long>")), array()).alias("ids")
    return annotate(df, task, "text string", [ids])


class PieceCodec:
    """Encoder and decoder for one SentencePiece model, reused across a worker's batches."""

    def __init__(self, tokenizer: PieceTokenizer) -> None:
        self._tokenizer = tokenizer
        model = tokenizer.processor
        if tokenizer.joins_words or SPACE_MARK not in tokenizer.pieces:
            raise ValueError(
                "The model must split the text before spaces, and have a piece for the space."
            )
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._byte_ids = byte_ids[byte_ids != model.unk_id()]
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(tokenizer.pieces)
            if not any(check(piece_id) for check in special_checks)
        }

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        return self._encoder(*self._cut(texts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each text to bytes, stripping the dummy prefix space from its first non-empty piece."""
        (surfaces, is_empty), vocab_size = self._surfaces, self._tokenizer.size
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._tokenizer.processor.unk_id()
        )
        non_empty = np.append(np.flatnonzero(~is_empty[ids]), len(ids))
        first_non_empty = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ids[
            ranges(
                offsets[:-1],
                np.minimum(first_non_empty + 1, offsets[1:]) - offsets[:-1],
            )
        ] += vocab_size
        parts = pa.LargeListArray.from_arrays(offsets, surfaces.take(ids))
        return pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _cut(self, texts: list[bytes]) -> tuple[Pretokens, np.ndarray]:
        if self._tokenizer.keeps_text:
            return self._tokenizer.cut(texts)
        normalised = (
            self._tokenizer.processor.normalize(text.decode(errors="replace_each_byte"))
            for text in texts
        )
        return cut([text.replace(SPACE_MARK, " ").encode() for text in normalised])

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """The id-to-bytes decoding table, and a mask of the ids to skip when locating a text's first piece.

        The table holds every id's mid-text form, followed by every id's start-of-text form. Depending on its
        settings, a model strips no leading spaces, only the first, or all of them.
        """
        model = self._tokenizer.processor
        space_id = self._ids[SPACE_MARK]
        n_stripped = 2 - len(model.decode([space_id, space_id]))
        surfaces = [b""] * self._tokenizer.size
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        start_surfaces = surfaces.copy()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
            start_surfaces[piece_id] = surfaces[piece_id].removeprefix(
                b" " if n_stripped else b""
            )
        is_empty = np.array([not surface for surface in surfaces])
        is_empty[space_id] = n_stripped > 1
        return pa.array(surfaces + start_surfaces, pa.large_binary()), is_empty

    @cached_property
    def _encoder(self) -> CachedEncoder:
        """The cached encoder, validated against the library on a probe text.

        The probe includes pieces that no merge can produce, to detect symbols that the model handles specially.
        """
        model = self._tokenizer.processor
        ids = {
            piece: piece_id
            for piece, piece_id in self._ids.items()
            if not model.is_unused(piece_id)
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        lattice = (UnigramLattice if self._tokenizer.is_unigram() else MergeLattice)(
            scores, ids
        )
        encoder = CachedEncoder(partial(self._encode_new, lattice), np.int32)
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(piece for piece in self._ids if piece not in lattice.pieces),
            ]
        )
        # Compare sorted ids, because tied unigram paths contain the same pieces in a different order.
        if sorted(encoder(*self._cut([probe.encode()]))[0].tolist()) != sorted(
            model.encode(probe)
        ):
            raise ValueError("The model is neither plain BPE nor plain unigram.")
        return encoder

    def _encode_new(
        self, lattice: PieceLattice, pretokens: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        decoded = [
            pretoken.decode(errors="replace_each_byte") for pretoken in pretokens
        ]
        text = chr(_SEPARATOR_CODE_POINT).join([*decoded, ""]).replace(" ", SPACE_MARK)
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        positions, pieces = lattice.encode(code_points)

        is_separator = code_points[positions] == _SEPARATOR_CODE_POINT
        is_unknown = (pieces < 0) & ~is_separator
        counts = 1 - is_separator
        fallback_ids, counts[is_unknown] = self._stand_ins(
            code_points, positions[is_unknown]
        )
        offsets = lengths_to_offsets(counts)
        ids = np.repeat(pieces, counts)
        ids[ids < 0] = fallback_ids
        return ids, np.diff(offsets[:-1][is_separator], prepend=0)

    def _stand_ins(
        self, code_points: np.ndarray, unknown_positions: np.ndarray
    ) -> tuple[np.ndarray | int, np.ndarray]:
        """Return fallback ids for out-of-vocabulary characters and the number of ids per character.

        Uses byte fallback if the model supports it. Otherwise, each run of such characters gets one unknown id.
        """
        if not len(self._byte_ids):
            return (
                self._tokenizer.processor.unk_id(),
                np.diff(unknown_positions, prepend=-2) > 1,
            )
        characters = code_points[unknown_positions]
        utf8_bytes = np.frombuffer(
            characters.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        return self._byte_ids[utf8_bytes], np.searchsorted(
            _UTF8_WIDTH_BOUNDARIES, characters, side="right"
        )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(TokenizerFile.read(model_path))


@kept_on_worker
def _load_codec(file: TokenizerFile) -> PieceCodec:
    return PieceCodec(PieceTokenizer(file.content))


def _encode(file: Broadcast, chunk: pa.RecordBatch) -> list:
    codec = _load_codec(file.value)
    texts = to_utf8_bytes(chunk)
    ids, offsets = codec.encode(texts)
    round_trip = [
        decoded == text for decoded, text in zip(codec.decode(ids, offsets), texts)
    ]
    return [
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
        np.diff(offsets),
        round_trip,
    ]


def _decode(file: Broadcast, chunk: pa.RecordBatch) -> list:
    offsets = lengths_to_offsets(pc.list_value_length(chunk["ids"]).to_numpy())
    decoded = _load_codec(file.value).decode(chunk["ids"].flatten().to_numpy(), offsets)
    return [[text.decode(errors="replace_each_byte") for text in decoded]]
