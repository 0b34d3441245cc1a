"""Split texts into pre-tokens, the units within which byte-pair encoding applies merges.

With the default pattern, token boundaries depend on only a few neighbouring characters, so splitting is
vectorized over the batch with no Python object per token. Other patterns fall back to per-text regex matching.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from threadloom.llm.common import arrays

# Pre-tokenizer pattern for the common 50,000-token vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

SYMBOL, LETTER, NUMBER, WHITE_SPACE = range(4)


def split(
    texts: pa.Array, pattern: str = SPLIT_PATTERN
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened matches of `pattern` and the match count per text. Null texts have no matches."""
    if pattern != SPLIT_PATTERN:
        matches = pa.array(
            [regex.findall(pattern, text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        return matches.flatten().cast(pa.binary()), matches.value_lengths().to_numpy()
    data, lengths = arrays.unpack(texts)
    text_offsets = arrays.lengths_to_offsets(lengths)
    starts = _find_token_starts(data, text_offsets)
    return arrays.pack(data, np.diff(starts, append=len(data))), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def _find_token_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each `SPLIT_PATTERN` match in concatenated UTF-8 texts delimited by `text_offsets`."""
    char_offsets = np.flatnonzero(data >> 6 != 0b10)
    first_bytes = data[char_offsets]
    char_classes = _ASCII_CHAR_CLASSES[first_bytes & 0x7F]
    is_multibyte = first_bytes > 0x7F
    multibyte_chars = arrays.pack(
        data[data > 0x7F], np.diff(char_offsets, append=len(data))[is_multibyte]
    )
    char_classes[is_multibyte] = _classify_characters(multibyte_chars.cast(pa.string()))

    is_text_start = np.zeros(len(char_offsets) + 1, dtype=bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    is_token_start = is_text_start | np.append(arrays.is_run_start(char_classes), True)

    # Split off the last character of a whitespace run if more text follows. A plain space joins the next token.
    last_whitespace = np.flatnonzero(
        (char_classes == WHITE_SPACE) & is_token_start[1:] & ~is_text_start[1:]
    )
    is_token_start[last_whitespace] = True
    is_token_start[last_whitespace[first_bytes[last_whitespace] == ord(" ")] + 1] = (
        False
    )

    apostrophes = np.flatnonzero(is_token_start[:-1] & (first_bytes == ord("'")))
    lookahead = arrays.sliding_uint64_view(data)[char_offsets[apostrophes]]
    bytes_left = (
        text_offsets[np.searchsorted(text_offsets, char_offsets[apostrophes], "right")]
        - char_offsets[apostrophes]
    )
    for contraction in CONTRACTIONS:
        is_match = lookahead & arrays.BYTE_MASKS[len(contraction)] == int.from_bytes(
            contraction, "little"
        )
        match_starts = apostrophes[is_match & (bytes_left >= len(contraction))]
        (
            is_token_start[match_starts + 1],
            is_token_start[match_starts + len(contraction)],
        ) = (False, True)
    return char_offsets[is_token_start[:-1]]


def _classify_characters(characters: pa.StringArray) -> np.ndarray:
    """Classify each character as a letter, number, whitespace or symbol using Arrow's Unicode tables."""
    # Arrow's built-in whitespace check would also match the four ASCII separator control characters.
    is_whitespace = pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]")
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        is_whitespace,
    )
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in masks]
    return np.select(conditions, [LETTER, NUMBER, WHITE_SPACE], SYMBOL).astype(np.uint8)


_ASCII_CHAR_CLASSES = _classify_characters(pa.array(map(chr, range(128))))
