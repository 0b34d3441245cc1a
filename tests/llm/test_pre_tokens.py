"""Tests comparing pre-tokenization with regex matching, and its character classes with tiktoken's."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from threadloom.llm.pre_tokens import SPLIT_PATTERN, split

FRAGMENTS = [*"'stmdrevlS 1.\n\t\x1c\x85\xa0　é²日🙂\0", "'re", "'ll", "'ve", "  "]


def assert_splits_match_regex(
    texts: list[str | None], pattern: str = SPLIT_PATTERN
) -> None:
    expected = [regex.findall(pattern, text or "") for text in texts]
    pre_tokens, counts = split(pa.array(texts, pa.string()), pattern)
    assert pre_tokens.cast(pa.string()).to_pylist() == [
        pre_token for matches in expected for pre_token in matches
    ]
    assert counts.tolist() == list(map(len, expected))


def test_split_matches_regex_for_all_short_texts_in_one_batch():
    assert_splits_match_regex(
        [
            "".join(characters)
            for n in range(6)
            for characters in product("'slé1. \n", repeat=n)
        ]
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_split_matches_regex_for_mixed_null_and_empty_texts(texts):
    assert_splits_match_regex(texts)


@pytest.mark.parametrize("texts", [[], [None, ""], ["1234567 it's", None, "é9"]])
def test_split_supports_custom_pattern(texts):
    assert_splits_match_regex(texts, r"\p{N}{1,3}|\p{L}+")


@pytest.mark.parametrize(
    "member, character_class", [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken(member, character_class):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    _, counts = split(pa.array([member + character for character in characters]))
    class_members = {
        character for character, count in zip(characters, counts) if count == 1
    }
    assert class_members == set(
        encoding.decode(encoding.encode_ordinary("".join(characters)))
    )
