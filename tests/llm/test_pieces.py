"""Parity tests for the rebuilt SentencePiece tokenizer against the reference library."""

import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from clipledger.llm import piece_model as spec
from clipledger.llm import pieces
from clipledger.llm.piece_model import WORD_BOUNDARY_MARKER, PieceType
from clipledger.llm.pieces import PieceTokenizer
from clipledger.llm.queries import PIECE_MODEL
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *edge_case_texts()[:7],
    *(
        "<s> <0x41> </s><unk>",
        f"marked{WORD_BOUNDARY_MARKER}already {WORD_BOUNDARY_MARKER}",
    ),
    *("  padded  ", " " * 41 + "x", "ﬁne Ａ½", "aaaaaaa ...."),
    *(generate_text(seed, 50) for seed in range(20)),
]


def field(field_number, value):
    """Encode a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_model_file(algorithm, *, byte_fallback=True, normaliser=b"", more_pieces=()):
    """Serialise a small SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(0)
    alphabet = sorted({WORD_BOUNDARY_MARKER, *"".join(SYLLABLES), *"<>/0x41"})
    vocab = [
        *alphabet,
        *SYLLABLES,
        *(WORD_BOUNDARY_MARKER + prefix for prefix in SYLLABLES),
        *(f"ka{suffix}" for suffix in SYLLABLES[1:]),
    ]
    entries = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    entries += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    entries += [
        *((text, -rng.uniform(2, 9), PieceType.NORMAL) for text in vocab),
        *more_pieces,
    ]
    messages = (
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in entries
    )
    trainer_spec = field(spec.ALGORITHM, algorithm) + field(
        spec.BYTE_FALLBACK, byte_fallback
    )
    specs = field(spec.TRAINER, trainer_spec) + field(spec.NORMALISER, normaliser)
    return b"".join(field(spec.PIECES, message) for message in messages) + specs


@pytest.fixture(scope="module")
def content():
    return (Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL).read_bytes()


def test_token_ids_and_decoded_texts_match_reference(spark, content):
    tokenizer = PieceTokenizer(content)
    reference = SentencePieceProcessor(model_proto=content)
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in (*TEXTS, *edge_case_texts())]),
        "token_ids",
        "parity",
    )
    encoded_df = tokenizer.encode(docs_df)
    assert get_executed_plan(encoded_df).count("encode_batch(") == 1
    rows = encoded_df.withColumn("decoded", tokenizer.decoded()).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        text = row.text or ""
        assert (row.token_ids, row.n_tokens, row.parity) == (
            reference.encode(text),
            len(row.token_ids),
            True,
        )
        assert row.decoded == text.replace(
            WORD_BOUNDARY_MARKER, " "
        ) and row.round_trip == (WORD_BOUNDARY_MARKER not in text)
    assert tokenizer.encode(make_df(spark, [])).collect() == []


def test_encoding_matches_reference_for_arbitrary_text(content):
    codec = pieces._Codec(content)
    reference = SentencePieceProcessor(model_proto=content)

    @settings(deadline=None, max_examples=300, derandomize=True)
    @given(
        st.lists(
            st.text() | st.text(f" \nab-=*{WORD_BOUNDARY_MARKER}", max_size=60),
            min_size=1,
            max_size=5,
        )
    )
    def check(texts):
        encoded = codec.encode([text.encode() for text in texts])
        assert encoded.field("token_ids").to_pylist() == list(
            map(reference.encode, texts)
        )

    check()


@pytest.mark.parametrize("algorithm", [spec.UNIGRAM, spec.BPE])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"byte_fallback": False},
        {"normaliser": field(spec.DUMMY_PREFIX, 0) + field(spec.SQUEEZE_SPACES, 0)},
        {
            "normaliser": SentencePieceNormalizer(
                rule_name="nmt_nfkc"
            ).serialized_normalizer_spec()
        },
        {"more_pieces": [(f"a{WORD_BOUNDARY_MARKER}", -1.0, PieceType.NORMAL)]},
        {
            "more_pieces": [
                (text, 0.0, PieceType.USER_DEFINED)
                for text in ("ami", "amit", f"{WORD_BOUNDARY_MARKER}pad", "\n")
            ]
        },
    ],
    ids=[
        "byte fallback",
        "unknown piece",
        "spaces as they are",
        "character map",
        "pieces across words",
        "symbols",
    ],
)
def test_model_variants_match_reference(algorithm, options, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 0)
    model_proto = build_model_file(algorithm, **options) + field(
        spec.NORMALISER, field(spec.ESCAPE_SPACES, 1)
    )
    codec = pieces._get_codec(PieceTokenizer(model_proto).content)
    reference = SentencePieceProcessor(model_proto=model_proto)
    encoded = codec.encode([(text or "").encode() for text in TEXTS])
    expected = [reference.encode(text or "") for text in TEXTS]
    assert encoded.field("token_ids").to_pylist() == expected and all(
        encoded.field("parity").to_pylist()
    )
    assert codec.decode(encoded.field("token_ids")).to_pylist() == reference.decode(
        expected
    )


def test_parity_is_false_when_encoding_differs_from_reference(content):
    codec = pieces._Codec(content)
    codec.tokenizer.model.byte_fallback = False
    assert codec.encode([b"plain", b"", b"a line\nbreak"]).field(
        "parity"
    ).to_pylist() == [True, True, False]


def test_parity_is_false_when_normalisation_differs_from_reference():
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    model_proto = build_model_file(
        spec.BPE, normaliser=normaliser + field(spec.ESCAPE_SPACES, 1)
    )
    codec = pieces._get_codec(PieceTokenizer(model_proto).content)
    reference = SentencePieceProcessor(model_proto=model_proto)
    # Synthetic inputs: the libraries normalise a ligature or full-width letter differently before a combining accent.
    texts = ["kami ﬁ", "kami ﬁ\u0301", "", "Ａ\u0301 tora"]
    encoded = codec.encode([text.encode() for text in texts]).to_pylist()
    ids_match = [
        row["token_ids"] == reference.encode(text)
        for row, text in zip(encoded, texts, strict=True)
    ]
    assert [row["parity"] for row in encoded] == ids_match == [True, False, True, False]


def test_decodes_edge_case_token_ids(spark, content):
    reference = SentencePieceProcessor(model_proto=content)
    word_ids = reference.encode("word")
    truncated_utf8_ids = reference.piece_to_id(["<0xE2>", "<0x96>"])
    sequences = [
        [1, *word_ids, 2],
        word_ids + truncated_utf8_ids,
        [0, None, 10**6],
        [],
        None,
    ]
    token_ids_df = spark.createDataFrame(list(zip(sequences)), "x array<int>")
    decoded = [
        text
        for (text,) in token_ids_df.coalesce(1)
        .select(PieceTokenizer(content).decoded("x"))
        .collect()
    ]
    assert decoded == ["word", "word��", " ⁇ " * 3, "", None]


@pytest.mark.parametrize(
    "broken",
    [
        b"",
        b"not a model",
        build_model_file(3),
        build_model_file(spec.BPE, more_pieces=[("<x>", 0.0, PieceType.UNUSED)]),
    ],
)
def test_rejects_invalid_or_unsupported_models(broken):
    with pytest.raises(ValueError, match="model"):
        PieceTokenizer(broken)
