"""Test encoding and decoding against the SentencePiece library for each model type, using small hand-built models."""

import random
import struct
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from cartlake.llm.pretokens import SPACE_MARK
from cartlake.llm.vocabularies import PieceTokenizer
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, deterministic_settings

# Enum values for model types and piece types in the SentencePiece model protobuf.
UNIGRAM, BPE, WORD = 1, 2, 3
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6

MODEL_CONFIGS = list(
    product([UNIGRAM, BPE], [False, True], [False, True], [False, True])
)
TEXTS = st.lists(st.text(f"aaabbé  \n?文{SPACE_MARK}", max_size=40), max_size=4)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Serialize a mapping of field numbers to values in the protobuf wire format."""

    def encode_field(field_number: int, value: int | float | bytes) -> bytes:
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(map(encode_field, fields, fields.values()))


def encode_piece(token: str, piece_type: int, score: float = 0) -> bytes:
    return encode_message(
        {1: encode_message({1: token.encode(), 2: float(score), 3: piece_type})}
    )


def build_model_proto(
    model_type: int,
    byte_fallback: bool = False,
    add_dummy_prefix: bool = True,
    remove_extra_whitespaces: bool = True,
) -> bytes:
    """Build a serialized model. Unigram scores are small integers so that their sums are exact and often tie."""
    rng = random.Random(model_type)
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("abé", repeat=size)
    ]
    tokens = [
        *rng.sample([*words[3:], *(SPACE_MARK + word for word in words)], 150),
        SPACE_MARK,
        *words[:3],
    ]
    tokens += ["a?", "?b?"] * (model_type == UNIGRAM)
    scores = [
        -rng.randint(1, 6) if model_type == UNIGRAM else -rank
        for rank in range(len(tokens))
    ]
    pieces = [
        encode_piece("<unk>", UNKNOWN),
        encode_piece("<s>", CONTROL),
        encode_piece("</s>", CONTROL),
    ]
    pieces += [
        encode_piece(token, NORMAL, score) for token, score in zip(tokens, scores)
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", BYTE) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_message({3: model_type, 35: byte_fallback})
    normalizer_spec = encode_message({3: add_dummy_prefix, 4: remove_extra_whitespaces})
    return b"".join(pieces) + encode_message({2: trainer_spec, 3: normalizer_spec})


@cache
def opened(settings: tuple):
    tokenizer = PieceTokenizer(build_model_proto(*settings))
    return PieceCodec(tokenizer), tokenizer.processor


@pytest.mark.parametrize("settings", MODEL_CONFIGS, ids=str)
@deterministic_settings
@given(texts=TEXTS)
@example(
    texts=[
        "ab" * 400,
        "".join(random.Random(0).choices("aabb?é", k=3000)),
        "é" * 333,
        "?" * 200,
    ]
)
def test_encode_matches_sentencepiece(settings, texts):
    codec, processor = opened(settings)
    ids, offsets = codec.encode([text.encode() for text in texts])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(processor.encode, texts)
    )


@pytest.mark.parametrize("settings", MODEL_CONFIGS[:8], ids=str)
@deterministic_settings
@given(
    lists=st.lists(
        st.lists(st.sampled_from([0, 1, 153]) | st.integers(0, 156), max_size=6),
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(settings, lists):
    codec, processor = opened(settings)
    ids = np.array([token_id for sequence in lists for token_id in sequence], np.int64)
    decoded = codec.decode(
        ids, lengths_to_offsets([len(sequence) for sequence in lists])
    )
    assert [text.decode() for text in decoded] == [
        processor.decode(sequence) for sequence in lists
    ]


def test_unigram_model_handles_edge_case_rows(spark, tmp_path):
    path, (_, processor) = tmp_path / "unigram.model", opened((UNIGRAM,))
    path.write_bytes(build_model_proto(UNIGRAM))
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_ROWS), str(path)), str(path)
    )
    expected = [
        (doc_id, processor.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "ids", "text"),
        [(*row, processor.decode(row[1])) for row in expected],
    )


@pytest.mark.parametrize(
    "content",
    [
        build_model_proto(WORD),
        build_model_proto(UNIGRAM) + encode_piece(f"a{SPACE_MARK}b", NORMAL),
        build_model_proto(BPE) + encode_piece("ab" * 9, USER_DEFINED),
    ],
    ids=["whole words", "piece across words", "symbol that is never merged"],
)
def test_rejects_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceCodec(PieceTokenizer(content)).encode([b"ab"])
