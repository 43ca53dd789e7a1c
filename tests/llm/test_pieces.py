import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from barlake.llm.character_map import CharacterMap
from barlake.llm.piece_model import (
    BYTE,
    CONTROL,
    DEFAULT_MODEL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    read_piece_model,
)
from barlake.llm.pieces import Transducer, decode, encode
from tests.llm.support import documents, random_text, table
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    " " * 75,
    "\n\t\r\0",
    "<s> <0x41>",
    "日本語 𝔘 🙂 ﬁ é",
    "-" * 99,
    "a" * 50_000,
]
UNIGRAM_SCORES = {
    "▁": -3.1,
    "a": -2.2,
    "b": -2.45,
    "c": -4.7,
    "ab": -3.3,
    "bc": -3.05,
    "▁a": -2.9,
    "abc": -9,
    "cab": -4.1,
}


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def random_texts(alphabet):
    rng = random.Random(0)
    return [
        "".join(rng.choices(rng.sample(alphabet, 4), k=rng.randrange(60)))
        for _ in range(3000)
    ]


def field(number, payload):
    return bytes([number << 3 | 2, len(payload)]) + payload


def serialise_pieces(piece_type, texts):
    encoded_pieces = (
        (
            text.encode(),
            struct.pack("<BfBB", 0x15, UNIGRAM_SCORES.get(text, 0), 0x18, piece_type),
        )
        for text in texts
    )
    return b"".join(
        field(1, field(1, text) + score_and_type)
        for text, score_and_type in encoded_pieces
    )


def build_unigram_model(byte_fallback=True):
    """Build a serialised synthetic unigram model that removes extra whitespace."""
    byte_pieces = serialise_pieces(
        BYTE, (f"<0x{byte:02X}>" for byte in range(256) if byte_fallback)
    )
    pieces = (
        serialise_pieces(UNKNOWN, ["<unk>"])
        + serialise_pieces(CONTROL, ["<s>"])
        + byte_pieces
        + serialise_pieces(NORMAL, UNIGRAM_SCORES)
    )
    return pieces + field(2, bytes([0x98, 2, byte_fallback]))


def load_bpe_model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def build_normaliser(rule_name, collapse_whitespace=True):
    settings = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": collapse_whitespace,
    }
    return SentencePieceNormalizer(
        rule_name=rule_name, **settings
    ).serialized_model_proto()


def write_model(model_dir, *messages):
    """Write the messages to one model file and return its path. Concatenated protobuf messages merge when parsed."""
    (model_dir / "test.model").write_bytes(b"".join(messages))
    return str(model_dir / "test.model")


def assert_encoding_matches_sentencepiece(path, texts):
    actual = Transducer(read_piece_model(path)).encode(pa.array(texts)).to_pylist()
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert (
        next(
            (
                case
                for case in zip(texts, actual, expected, strict=True)
                if case[1] != case[2]
            ),
            None,
        )
        is None
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000), random_text(2), random_text(2)]
    encoded = encode(
        documents(spark, [*enumerate(texts), (None, None)], ["token_ids"]), model
    )
    actual = collect_sorted_rows(
        decode(encoded.drop("text"), model), "doc_id", "token_ids", "text"
    )
    assert actual == [
        *zip(range(len(texts)), library.encode(texts), texts),
        (None, None, None),
    ]


def test_shortest_path_encoding_matches_sentencepiece_bpe(model, library, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += random_texts("  ▁aeinrst.-=*\néж語🙂") + model.texts
    assert Transducer(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_shortest_path_encoding_matches_sentencepiece_unigram(tmp_path, byte_fallback):
    assert_encoding_matches_sentencepiece(
        write_model(tmp_path, build_unigram_model(byte_fallback)),
        random_texts("abc  é語"),
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_matches_sentencepiece_normaliser(tmp_path, rules):
    text = "".join(
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point < 0xE000
    )
    serialised_map = read_piece_model(
        write_model(tmp_path, build_unigram_model(), build_normaliser(rules))
    ).character_map
    whitespace_settings = {
        "add_dummy_prefix": False,
        "escape_whitespaces": False,
        "remove_extra_whitespaces": False,
    }
    expected = SentencePieceNormalizer(
        rule_name=rules, **whitespace_settings
    ).normalize(text)
    assert CharacterMap(serialised_map).rewrite(text.encode()) == expected.encode()


@pytest.mark.parametrize(
    ("rules", "squeezes"), [("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)]
)
def test_encoding_applies_model_normalisation_rules(tmp_path, rules, squeezes):
    texts = EDGE_CASE_TEXTS + random_texts(
        " ▁\t\x01\xa0\u3000¨aeE\u0301\u0302\u0323ﬁ①ｶﾞ\u1100\u1161\u11a8Ж\ufdfa"
    )
    assert_encoding_matches_sentencepiece(
        write_model(tmp_path, load_bpe_model(), build_normaliser(rules, squeezes)),
        ["\x01", *texts],
    )


@pytest.mark.parametrize("base", [load_bpe_model, build_unigram_model])
def test_user_defined_pieces_are_not_normalised_or_split(tmp_path, base):
    user_pieces = ["<Mask>", "<Mask>b", "ＡＢ", "▁<eod>", "\n\n\t"]
    path = write_model(
        tmp_path,
        base(),
        serialise_pieces(USER_DEFINED, user_pieces),
        build_normaliser("nmt_nfkc_cf"),
    )
    assert_encoding_matches_sentencepiece(
        path, random_texts([*user_pieces, *"abc <>Ａ\n", "<eod>", "Mask"])
    )


def test_decoding_matches_sentencepiece_with_normalisation_and_no_byte_fallback(
    spark, tmp_path
):
    path = write_model(
        tmp_path,
        build_unigram_model(False),
        serialise_pieces(USER_DEFINED, ["<Mask>"]),
        build_normaliser("nmt_nfkc_cf"),
    )
    model = read_piece_model(path)
    processor = SentencePieceProcessor(model_file=path)
    texts = [*EDGE_CASE_TEXTS, "ＡＢ\tC <Mask> 語語 a"]
    actual = collect_sorted_rows(
        decode(encode(documents(spark, enumerate(texts)), model), model),
        "doc_id",
        "token_ids",
        "text",
    )
    assert actual == [
        (doc_id, ids, processor.decode(ids))
        for doc_id, ids in enumerate(processor.encode(texts))
    ]


def test_rejects_model_with_unused_pieces(tmp_path):
    with pytest.raises(ValueError, match="unused pieces"):
        read_piece_model(
            write_model(
                tmp_path, build_unigram_model(), serialise_pieces(UNUSED, ["ca"])
            )
        )


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("Hello there")
    valid_sequences = [
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [library.piece_to_id("<0xFF>")],
    ]
    df = table(
        spark,
        list(enumerate([*valid_sequences, [None, -5, 10**6]])),
        id=pa.int64(),
        token_ids=pa.list_(pa.int32()),
    )
    assert [
        text for _, text in collect_sorted_rows(decode(df, model), "id", "text")
    ] == [*map(library.decode, valid_sequences), " ⁇ " * 3]


def test_token_ids_are_computed_once_when_selected_and_decoded(spark, model):
    decoded = decode(encode(documents(spark, [(1, "a")]), model), model)
    assert (
        decoded._jdf.queryExecution().optimizedPlan().toString().count("piece_ids(")
        == 1
    )


def test_empty_text_and_empty_input(spark, model):
    assert collect_sorted_rows(
        decode(encode(documents(spark, [(1, "")]), model), model)
    ) == [(1, "", [])]
    assert decode(encode(documents(spark, []), model), model).collect() == []
