import random
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blotter.errors import InputError
from blotter.llm.piece_model import (
    BatchEncoder,
    PieceType,
    PieceModel,
    load_sentencepiece_encoder,
)
from blotter.llm.queries import load_piece_model
from blotter.llm.tokenization import decode_documents, encode_documents
from blotter.operators.bounded import create_local_dataframe
from tests.llm.corpus import collect_sorted_by_id, documents, make_edge_case_documents

TEXT_FRAGMENTS = [
    "the",
    "ing",
    " ",
    "  ",
    " " * 7,
    "\n",
    "\t",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "é",
    "梦",
    "😀",
    "\0",
    "12",
    "--",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
    | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
).map("".join)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def backends(model):
    word_encoder = BatchEncoder(
        load_sentencepiece_encoder(model.content), by_word=model.keeps_words_apart
    )
    return (
        model.rebuild(),
        word_encoder,
        SentencePieceProcessor(model_proto=model.content),
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(text=TEXT_STRATEGY)
def test_rebuilt_tokenizer_matches_sentencepiece_and_round_trips(backends, text):
    rebuilt, word_encoder, processor = backends
    ids = rebuilt.encode(text).ids
    assert (
        ids
        == processor.encode(text)
        == word_encoder.encode(pa.array([text]))[0][0].as_py()
    )
    assert rebuilt.decode(ids) == text


def test_consecutive_spaces_match_sentencepiece(backends):
    rebuilt, _, processor = backends
    texts = [
        f"{prefix}{' ' * n}{suffix}"
        for n in range(100)
        for prefix in ("", "a\n")
        for suffix in ("", "the", "7")
    ]
    assert [
        encoding.ids for encoding in rebuilt.encode_batch(texts)
    ] == processor.encode(texts)


def encode_length_delimited_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@pytest.mark.parametrize("squeezes", [0, 1])
def test_handcrafted_unigram_model_matches_sentencepiece(squeezes):
    rng = random.Random(0)
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
    pieces += [
        (text, -rng.uniform(1, 9), PieceType.NORMAL)
        for text in "▁ a b c < s > ▁a ab bc abc ▁ab ca cab".split()
    ]
    model_proto = b"".join(
        encode_length_delimited_field(
            1,
            encode_length_delimited_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    # TrainerSpec field 35 enables byte_fallback; NormalizerSpec field 4 sets remove_extra_whitespaces.
    model_proto += encode_length_delimited_field(
        2, b"\x98\x02\x01"
    ) + encode_length_delimited_field(3, bytes([4 << 3, squeezes]))
    texts = [
        "".join(rng.choices([*"aabbcc  é", "<s>"], k=rng.randrange(25)))
        for _ in range(500)
    ]
    rebuilt = PieceModel.parse(model_proto).rebuild()
    processor = SentencePieceProcessor(model_proto=model_proto)
    assert [
        encoding.ids for encoding in rebuilt.encode_batch(texts)
    ] == processor.encode(texts)


def test_invalid_model_files_raise_input_error(model):
    for content in (b"", b'{"model": 1}', model.content[:1001]):
        with pytest.raises(InputError):
            PieceModel.parse(content)


def test_edge_case_documents_round_trip(spark, model, backends):
    rows = (
        decode_documents(
            encode_documents(make_edge_case_documents(spark), model), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in rows] == [row.text for row in rows]
    assert [row.ids for row in rows[2:]] == backends[2].encode(
        [row.text for row in rows[2:]]
    )
    assert (
        [row.parity for row in rows]
        == [row.round_trip for row in rows]
        == [True, None, *[True] * 7]
    )
    assert (rows[1].ids, rows[2].ids, rows[0].score) == (None, [], "extra")
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()


def test_misconfigured_tokenizer_fails_parity_check(spark, model):
    faulty_model = replace(model, adds_leading_space=False)
    assert collect_sorted_by_id(
        encode_documents(documents(spark, ["the end"]), faulty_model), "parity"
    ) == [False]


def test_literal_metaspace_decodes_to_space_and_fails_round_trip_check(spark, model):
    row = decode_documents(
        encode_documents(documents(spark, ["a▁b"]), model), model
    ).first()
    assert (row.decoded, row.parity, row.round_trip) == ("a b", True, False)


def test_decoding_skips_special_null_and_out_of_range_ids(spark, model, backends):
    ids = [1, *backends[0].encode("the end").ids, None, -5, 99_999, 2]
    assert (
        decode_documents(
            create_local_dataframe(spark, [(ids,)], "ids array<int>"), model
        )
        .first()
        .decoded
        == "the end"
    )
