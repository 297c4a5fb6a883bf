"""Token IDs, byte offsets and decoded text match the sentencepiece library."""

from __future__ import annotations

import random
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from duebook.llm.character_map import normalise
from duebook.llm.corpus import tokenizer_file
from duebook.llm.sentence_pieces import decode_pieces, encode_pieces, parse_model
from tests.llm.corpora import (
    collect_checked_rows,
    documents,
    prose,
    with_edge_case_rows,
)

# Characters that the precompiled character maps expand, compose, replace with spaces or delete.
EDGE_CASE_FRAGMENTS = [
    *"aeAX .\t\n\x00\x01\xa0\xa8\u200b\u3000\u0301\u0323▁ﬁ㍿ｶﾞ①é日😀\u1100\u1161ﷺ",
    "  ",
    "Ⅷx",
]

# Protobuf fields to append to a model: a user-defined symbol and the whitespace-as-suffix flag.
USER_SYMBOL = b"\x0a\x08\x0a\x04" + "Ⅷx".encode() + b"\x18\x04"
WHITESPACE_AS_SUFFIX = bytes.fromhex("1203 c001 01")


@cache
def variant(rule, add_space=True, squeeze=True, extra=b""):
    """Return the base model with a built-in normalization rule, as (proto, model, processor)."""
    normaliser = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=add_space,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeeze,
    )
    base_proto = tokenizer_file("piece_bpe_32k.model").read_bytes()
    model_proto = base_proto + normaliser.serialized_model_proto() + extra
    return (
        model_proto,
        parse_model(model_proto),
        SentencePieceProcessor(model_proto=model_proto),
    )


@pytest.mark.parametrize(
    "options",
    [
        *product(["nmt_nfkc"], [False, True], [False, True]),
        ("nfkc_cf", True, True, USER_SYMBOL),
        ("nmt_nfkc", True, True, WHITESPACE_AS_SUFFIX),
        ("identity", True, True),
        ("identity", True, False),
    ],
)
@settings(database=None, max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
def test_normalized_text_and_offsets_match_sentencepiece(options, text):
    _, model, processor = variant(*options)
    actual, actual_offsets = normalise(model.normaliser, text.encode())
    expected, expected_offsets = processor.normalize(text.encode(), with_offsets=True)
    assert actual == expected and (
        not actual or actual_offsets.tolist() == list(expected_offsets)
    )


@pytest.mark.parametrize("rule", [None, "nmt_nfkc"])
def test_ids_and_decoded_text_match_sentencepiece(spark, tmp_path, rule):
    path = tokenizer_file("piece_bpe_32k.model")
    rng = random.Random(1)
    if rule:
        path = tmp_path / "mapped.model"
        path.write_bytes(variant(rule)[0])
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(100)]
    rows = with_edge_case_rows([*texts, prose(rng, 50_000, "fr"), "<s> <unk> <0x41>"])
    docs_df = documents(spark, [(*row, "old") for row in rows], "piece_ids string")
    results = collect_checked_rows(decode_pieces(encode_pieces(docs_df, path), path))
    assert len(results) == len(rows)
    for row in results:
        assert row.piece_ids == processor.encode(row.text or "")
        assert row.decoded == (processor.decode(row.piece_ids) or "")
        assert row.piece_starts[1:] == row.piece_ends[:-1]
        if row.text and not rule:
            assert (row.piece_starts[0], row.piece_ends[-1]) == (
                0,
                len(row.text.encode()),
            )


def test_piece_offsets_map_to_source_bytes(spark, tmp_path):
    model_proto, _, processor = variant("nmt_nfkc")
    (tmp_path / "mapped.model").write_bytes(model_proto)
    text = "  ﬁne \t cafe\u0301 ① 🜁 "
    [row] = encode_pieces(
        documents(spark, [(1, text)]), tmp_path / "mapped.model"
    ).collect()
    spans = zip(row.piece_starts, row.piece_ends)
    substrings = (text.encode()[start:end].decode() for start, end in spans)
    assert list(zip(processor.id_to_piece(row.piece_ids), substrings)) == [
        ("▁fine", "ﬁne"),
        ("▁café", " \t cafe\u0301"),
        ("▁", " "),
        ("1", "①"),
        ("▁", " "),
        ("<0xF0>", ""),
        ("<0x9F>", ""),
        ("<0x9C>", ""),
        ("<0x81>", "🜁"),
    ]


def test_handles_empty_input_and_null_ids(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 272],)], "piece_ids array<int>"
    )
    assert sorted(row.decoded for row in decode_pieces(ids_df, path).collect()) == [
        "",
        "",
        "the",
    ]
