"""Tests that token IDs and byte spans match SentencePiece, including with a precompiled character map."""

import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hemline.llm.pieces import DEFAULT_MODEL, PieceModel, decode_pieces, encode_pieces
from hemline.llm.texts import Texts
from tests.llm.corpus import prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\0",
    "▁",
    "the",
    "ing",
    "é",
    "é",
    "ﬁ",
    "㈱",
    "ｶﾞ",
    "¨",
    "​",
    "　",
    "𠀀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(
    scope="module", params=["as given", "nmt_nfkc", "nfkc_cf", "no byte pieces"]
)
def models(request):
    """Build a PieceModel and a SentencePiece reference from the default model or a normalisation variant."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )
    if request.param == "no byte pieces":
        proto.trainer_spec.byte_fallback = proto.normalizer_spec.add_dummy_prefix = (
            False
        )
        del proto.pieces[3:259]
    elif request.param != "as given":
        spec_bytes = SentencePieceNormalizer(
            rule_name=request.param
        ).serialized_normalizer_spec()
        proto.normalizer_spec.precompiled_charsmap = (
            model_pb2.NormalizerSpec.FromString(spec_bytes).precompiled_charsmap
        )
        proto.normalizer_spec.remove_extra_whitespaces = request.param == "nmt_nfkc"
    return PieceModel(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["", " ", "▁", " ¨ a ▁ ", prose(1, lang="cc")])
def test_token_ids_and_spans_match_sentencepiece(models, texts):
    model, reference_tokeniser = models
    encoded = model.encode(
        Texts.of([text.encode() for text in texts]), add_start=False, add_end=False
    )
    for text, ids, starts, ends in zip(
        texts, *(column.to_pylist() for column in encoded.values())
    ):
        expected = reference_tokeniser.encode(text, return_type="proto").pieces
        assert list(zip(ids, starts, ends)) == [
            (piece.id, piece.begin, piece.end) for piece in expected
        ]


def test_spans_cover_text_contiguously_and_encoding_round_trips(docs):
    model = PieceModel.load()
    texts = [None, "", " é  𠀀\n", prose(1, 2000, "bb")]
    rows = decode_pieces(
        encode_pieces(docs(texts), model, add_start=True), model
    ).collect()
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert (row.ids[0], row.ids[-1], row.decoded.encode()) == (1, 2, text_bytes)
        assert [0, *row.ends] == [*row.starts, len(text_bytes)]


def test_decoding_skips_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 272, 32_000],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_pieces(ids_df, PieceModel.load()).collect()
    ] == ["", "", "the"]
