"""Check token counts, token files and SentencePiece IDs against the reference tokenizers run on unsplit texts."""

import random
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from cartlake.llm.pretokens import SPACE_MARK, CachedEncoder
from cartlake.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from cartlake.llm.token_counts import _build_token_count_lookup, count_tokens
from cartlake.llm.token_files import (
    SequenceLayout,
    TokenSequences,
    read_documents,
    write_token_files,
)
from cartlake.llm.vocabularies import TokenizerFile, tokenizer_path
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    deterministic_settings,
)

WORD_TOKENIZER = "word_bpe_49k.json"
LAYOUT = SequenceLayout(end_id=2, sequence_length=500, sequences_per_batch=3)
FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        SPACE_MARK,
    ),
    *(
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\N{ZERO WIDTH SPACE}",
    ),
    *(
        "the",
        "ing",
        "Über",
        "é",
        "à",
        "ß",
        "文字",
        "\N{GRINNING FACE}",
        "\N{NAZAR AMULET}",
        "\N{REPLACEMENT CHARACTER}",
    ),
    *(
        "'s",
        "'",
        "12",
        ".",
        "--",
        "==",
        ");",
        "#",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    max_size=4,
)
RNG = random.Random(0)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, "".join(RNG.choices(FRAGMENTS, k=n)) + generate_text(n, n % 7))
        for n in range(99, 0, -1)
    ),
]


@cache
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@cache
def library(name: str):
    if name == PIECE_MODEL:
        return cache(lambda text: pieces().encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@cache
def opened(name: str):
    return TokenizerFile.read(tokenizer_path(name)).open()


@cache
def codec() -> PieceCodec:
    return PieceCodec(opened(PIECE_MODEL))


def split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER])
@deterministic_settings
@given(texts=TEXTS)
def test_cached_encoder_matches_reference_on_cache_overflow(name, texts):
    assert opened(name).stops_at_spaces == (name != WORD_TOKENIZER)
    encoder = CachedEncoder(opened(name).encode, np.int32, capacity=8, most_ids=40)
    for _ in range(2):
        encoded = encoder(*opened(name).cut([text.encode() for text in texts]))
        assert split_by_offsets(*encoded) == list(map(library(name), texts))


@deterministic_settings
@given(TEXTS)
@example([" " * length for length in range(70)])
@example(
    [
        "ab" * 400,
        "-" * 333,
        " " * 500,
        "".join(RNG.choices("acgt", k=3000)),
        generate_text(0, 500).replace(" ", ""),
    ]
)
def test_lattice_encoding_matches_sentencepiece(texts):
    assert split_by_offsets(*codec().encode([text.encode() for text in texts])) == list(
        map(library(PIECE_MODEL), texts)
    )


def test_lattice_encoding_matches_sentencepiece_on_full_vocabulary():
    shuffled = RNG.sample(opened(PIECE_MODEL).pieces, 32_000)
    texts = ["".join(shuffled[start : start + 50]) for start in range(0, 32_000, 50)]
    texts += [text.replace(SPACE_MARK, "") for text in texts]
    assert split_by_offsets(
        *codec().encode([text.encode() for text in texts])
    ) == pieces().encode(texts)


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 28705])
            | st.integers(0, 300)
            | st.integers(0, 31999)
        )
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(sequences):
    ids = np.array([token_id for seq in sequences for token_id in seq], np.int64)
    decoded = codec().decode(ids, lengths_to_offsets([len(seq) for seq in sequences]))
    assert [text.decode(errors="replace_each_byte") for text in decoded] == [
        pieces().decode(seq) for seq in sequences
    ]


@pytest.mark.parametrize(
    ("name", "table_size"), [(PIECE_MODEL, 50), (BYTE_TOKENIZER, 1 << 16)]
)
def test_token_counts_match_reference_tokenizer(spark, name, table_size):
    counts_df = count_tokens(
        documents(spark, ROWS), tokenizer_path(name), limit=100, table_size=table_size
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text)))
        for doc_id, text in ROWS
    ]
    actual_df = counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "result"
    )
    assert_same_rows(actual_df, [(*row, row[2] > 100, "theirs") for row in expected])


@pytest.mark.parametrize("partitions", [1, 20])
def test_lookup_table_includes_word_frequent_only_late_in_corpus(spark, partitions):
    early_text = repeat(lit("commencement "), 40_000)
    late_text = repeat(lit("zqx "), 200_000)
    docs_df = spark.range(0, 20, 1, partitions).select(
        when(col("id") < 16, early_text).otherwise(late_text).alias("text")
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(
        TokenizerFile.read(tokenizer_path(PIECE_MODEL))
    )
    pretokens, _ = opened(PIECE_MODEL).cut([b"commencement zqx"])
    assert _build_token_count_lookup(docs_df, tokenizer_broadcast, 1).get(
        pretokens.hashes
    ).tolist() == [0, len(library(PIECE_MODEL)("zqx")) + 1]


def test_encodes_and_decodes_documents(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(documents(spark, ROWS), model_path)
    decoded_df = decode_pieces(encoded_df.drop("text"), model_path).select(
        "doc_id", "ids", "n_tokens", "round_trip", "text"
    )
    expected = [
        (doc_id, library(PIECE_MODEL)(text), text or "") for doc_id, text in ROWS
    ]
    assert_same_rows(
        decoded_df,
        [
            (doc_id, ids, len(ids), SPACE_MARK not in text, pieces().decode(ids))
            for doc_id, ids, text in expected
        ],
    )


def test_decodes_null_and_out_of_range_ids(spark):
    ids_df = spark.sql(
        "VALUES (1, NULL), (2, array()), (3, array(NULL, 264, 2)), (4, array(-1, 32000)) AS rows(n, ids)"
    )
    expected = [(1, ""), (2, ""), (3, "a"), (4, pieces().decode([0, 0]))]
    assert_same_rows(
        decode_pieces(ids_df, tokenizer_path(PIECE_MODEL)).select("n", "text"), expected
    )


@pytest.mark.parametrize("operator", [count_tokens, encode_pieces])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        collect_rows(
            operator(documents(spark, []), tokenizer_path(PIECE_MODEL)).select(
                "n_tokens"
            )
        )
        == []
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "files"
    write_token_files(
        documents(spark, ROWS),
        str(output_dir),
        tokenizer_path(BYTE_TOKENIZER),
        LAYOUT,
        shards=4,
    )
    return output_dir


@pytest.fixture(scope="module")
def written(spark, folder):
    rows = sorted(
        collect_rows(read_documents(spark, str(folder))), key=lambda row: row[1]
    )
    return [(*row, np.frombuffer(ids, "<u4").tolist()) for *row, ids in rows]


def test_token_files_store_documents_in_doc_id_order(written):
    doc_ids, starts, counts, ids = zip(*written)
    assert_same_rows(
        zip(doc_ids, ids),
        [(doc_id, [*library(BYTE_TOKENIZER)(text), 2]) for doc_id, text in ROWS],
    )
    assert list(doc_ids) == sorted(doc_ids, key=nulls_last)
    assert counts == tuple(map(len, ids)) and starts == (0, *accumulate(counts[:-1]))


def test_sequences_support_zero_copy_indexing(folder, written):
    sequences = list(TokenSequences(str(folder)))
    assert {len(column) for sequence in sequences for column in sequence.values()} == {
        500
    }
    assert not any(sequence["input_ids"].flags.writeable for sequence in sequences)
    ids, mask, is_start = (
        np.concatenate([sequence[name] for sequence in sequences])
        for name in sequences[0]
    )
    assert ids[mask].tolist() == [
        token_id for *_, doc_tokens in written for token_id in doc_tokens
    ]
    assert np.flatnonzero(is_start[mask]).tolist() == [
        start for _, start, *_ in written
    ]
    assert (~mask).sum() < 4 * 500 and set(ids[~mask]) == {2}


def test_shard_is_standard_arrow_ipc_stream(folder):
    assert len(list(folder.glob("tokens-*.arrows"))) == 4 and not list(
        folder.glob(".*.arrows.*")
    )
    table = pa.ipc.open_stream(
        pa.memory_map(str(folder / "tokens-000000.arrows"))
    ).read_all()
    assert table.schema.types == [
        pa.list_(pa.uint16(), 500),
        pa.list_(pa.bool_(), 500),
        pa.list_(pa.bool_(), 500),
    ]


def test_empty_input_writes_no_sequences_and_overwrite_raises(spark, tmp_path):
    output_dir = str(tmp_path / "files")
    write = partial(
        write_token_files,
        documents(spark, []),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER),
        LAYOUT,
    )
    write()
    assert (
        collect_rows(read_documents(spark, output_dir)) == []
        and len(TokenSequences(output_dir)) == 0
    )
    with pytest.raises(FileExistsError):
        write()
