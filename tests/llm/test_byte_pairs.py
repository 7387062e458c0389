import os
import sys
from itertools import batched

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quantloom.llm import byte_pairs
from quantloom.llm.byte_pairs import PrefixTable, Vocabulary, create_encoder
from tests.helpers import collect_sorted_rows, create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    with_clashing_columns,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]

texts = st.text(
    st.sampled_from("aaeeinstht0 0'-=.\n\t\x1c\x85\xa0é漢🙂"), max_size=60
) | st.text(max_size=30)


def build_reference_encoder(
    vocabulary: Vocabulary, pattern: str = byte_pairs.SPLIT_PATTERN
):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<i4").tolist()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def both_encoders(request, vocabulary):
    loaded_vocabulary = byte_pairs.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return create_encoder(loaded_vocabulary), build_reference_encoder(loaded_vocabulary)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=texts)
def test_encode_matches_tiktoken(both_encoders, text):
    encoder, reference_encode = both_encoders
    assert unpacked(encoder.encode(text)) == reference_encode(text)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(batch=st.lists(texts, max_size=8))
def test_batch_encode_matches_tiktoken(both_encoders, batch):
    encoder, reference_encode = both_encoders
    encoder.clear()
    assert list(map(unpacked, encoder.encode_all(batch))) == list(
        map(reference_encode, batch)
    )


def test_batch_encode_cache_is_bounded_and_skips_long_pieces(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_PIECES", 4)
    encoder = create_encoder(vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    for batch in (["one two", "", "three four"], [f"one {'ab' * 15} {'c' * 99}"] * 2):
        assert list(map(unpacked, encoder.encode_all(batch))) == list(
            map(reference_encode, batch)
        )
    assert set(encoder) == {"one", " " + "ab" * 15}


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(head=texts, old=texts, new=texts, tail=texts)
def test_reencode_after_edit_matches_full_encode(both_encoders, head, old, new, tail):
    encoder, reference_encode = both_encoders
    assert unpacked(
        encoder.reencode(reference_encode(head + old + tail), head + new + tail)
    ) == reference_encode(head + new + tail)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(head=texts, suffix=texts)
def test_append_matches_full_encode(both_encoders, head, suffix):
    encoder, reference_encode = both_encoders
    assert unpacked(encoder.append(reference_encode(head), suffix)) == reference_encode(
        head + suffix
    )


def test_pretokenization_matches_tiktoken_for_all_code_points(vocabulary):
    """Contractions and newlines encode differently depending on the adjacent character's class."""
    encoder = create_encoder(vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    for chars in batched(
        map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]), 256
    ):
        text = "".join(f"{char}'s\n\n{char}1 " for char in chars)
        assert unpacked(encoder.encode(text)) == reference_encode(text)


def test_append_pretokenizes_only_tail_and_reuses_prefix_table(vocabulary, monkeypatch):
    def make_spy(method, calls):
        return lambda self, data: calls.append(data) or method(self, data)

    encoder = create_encoder(vocabulary)
    text = "word " * 5000 + "ab" * 500
    split_calls = []
    append_calls = []
    ids = unpacked(encoder.append([], text))
    monkeypatch.setattr(
        byte_pairs.Encoder, "_pieces", make_spy(byte_pairs.Encoder._pieces, split_calls)
    )
    monkeypatch.setattr(
        PrefixTable, "append", make_spy(PrefixTable.append, append_calls)
    )
    assert unpacked(encoder.append(ids, "le")) == build_reference_encoder(vocabulary)(
        text + "le"
    )
    assert (split_calls, append_calls) == ([" " + "ab" * 500 + "le"], [b"le"])


def test_prefix_table_encodes_all_prefixes_across_appends_and_edits(vocabulary):
    encode_unsplit = build_reference_encoder(vocabulary, "(?s).+")
    text = "aaaaaaainternationalisation=========thethethe"
    table = PrefixTable(vocabulary)
    for char in text:
        table.append(char.encode())
    assert [table.tokens(length) for length in range(len(text))] == [
        encode_unsplit(text[:length]) for length in range(len(text))
    ]
    table.truncate(12)
    table.append(b"esting")
    assert table.tokens() == encode_unsplit("aaaaaaainteresting")


def test_reencode_encodes_only_edited_pieces(vocabulary):
    old_ids = build_reference_encoder(vocabulary)("one two three four")
    encoder = create_encoder(vocabulary)
    encoder.reencode(old_ids, "one twenty three four")
    assert list(encoder) == [" twenty"]


def test_vocabulary_rejects_unreachable_tokens_and_missing_bytes():
    assert PrefixTable(
        Vocabulary([*BYTE_TOKENS, b"bc", b"ab", b"abc"]), b"abcab"
    ).tokens() == [258, 257]
    with pytest.raises(ValueError, match="Token 256"):
        Vocabulary([*BYTE_TOKENS, b"abc"])
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(BYTE_TOKENS[1:])


def in_two_steps(docs, vocabulary):
    return byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary)


@pytest.mark.parametrize(
    ("round_trip", "processes"), [(in_two_steps, 2), (byte_pairs.round_trip, 1)]
)
def test_edge_case_rows_round_trip(spark, vocabulary, round_trip, processes):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|>")]
    reference_encode = build_reference_encoder(vocabulary)
    assert (
        get_executed_plan(round_trip(documents(spark, rows), vocabulary)).count(
            "ArrowEvalPython"
        )
        == processes
    )
    decoded_df = round_trip(
        with_clashing_columns(documents(spark, rows)), vocabulary
    ).checkpoint()
    assert decoded_df.count() == len(rows)
    for row in decoded_df.collect():
        assert (row.token_ids, row.decoded) == (
            reference_encode(row.text or ""),
            (row.text or "").encode(),
        )
    assert_clashing_columns_preserved(decoded_df)
    assert round_trip(documents(spark, []), vocabulary).collect() == []


def test_reencode_updates_stored_token_ids(spark, vocabulary):
    reference_encode = build_reference_encoder(vocabulary)
    rows = [
        (1, "Hello worlds!", reference_encode("Hello world")),
        (2, "new", None),
        (3, None, reference_encode("gone")),
    ]
    updated_df = byte_pairs.reencode(
        create_dataframe(spark, "id int, text string, token_ids array<int>", rows),
        vocabulary,
    )
    assert collect_sorted_rows(updated_df, "id") == [
        (row_id, text, reference_encode(text or "")) for row_id, text, _ in rows
    ]


def test_append_extends_stored_token_ids_without_original_text(spark, vocabulary):
    reference_encode = build_reference_encoder(vocabulary)
    rows = [
        (1, "lds!", reference_encode("Hello wor")),
        (2, "new", None),
        (3, None, reference_encode("kept")),
    ]
    stored_df = create_dataframe(
        spark, "id int, more string, token_ids array<int>", rows
    )
    extended_rows = collect_sorted_rows(
        byte_pairs.append(stored_df, vocabulary, "more"), "id"
    )
    assert [row[-1] for row in extended_rows] == list(
        map(reference_encode, ["Hello worlds!", "new", "kept"])
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = create_dataframe(
        spark,
        "id int, token_ids array<int>",
        enumerate([[64], [], None, [64, None], [-1], [50256]]),
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            byte_pairs.decode(token_ids_df, vocabulary), "id"
        )
    ] == [b"a", b"", *[None] * 4]
