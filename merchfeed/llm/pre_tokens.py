"""Vectorized pre-tokenization that splits batches of texts into `SPLIT_PATTERN` matches.

Whether a match starts at a character depends only on nearby characters, so all start positions can
be found by comparing shifted arrays. This is several times faster than running the regex.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Matches contractions, words, numbers and symbols. All but contractions allow a leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers added after Unicode 16, which tiktoken therefore treats as symbols.
NEWER_CHARACTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D"
    " 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F"
    " 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA"
    " 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24"
    " 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479"
    " 3D000-3FC3F"
)
SIGN, LETTER, NUMBER, SPACE, BETWEEN_TEXTS = range(5)
# Valid text never contains a lone surrogate, so it is a safe delimiter between texts.
_SEPARATOR = "\ud800"


def build_character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.full(len(characters), SIGN, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            class_table[match.start() : match.end()] = char_class
    for bounds in (span.split("-") for span in NEWER_CHARACTERS.split()):
        class_table[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = SIGN
    class_table[ord(_SEPARATOR)] = BETWEEN_TEXTS
    return class_table


def pre_tokenize(texts: pa.Array, class_table: np.ndarray) -> pa.ListArray:
    """Split each text into UTF-8 encoded pre-tokens. `texts` must not contain nulls."""
    strings = texts.to_pylist()
    joined = _SEPARATOR.join(["", *strings, "", ""])
    code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    char_classes = class_table[code_points]
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    is_start = data & 0xC0 != 0x80
    is_start[is_start] = _find_match_starts(code_points, char_classes)[
        char_classes != BETWEEN_TEXTS
    ]
    token_offsets = np.append(np.flatnonzero(is_start), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(data)]
    text_offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()], dtype=np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_offsets, text_offsets),
        pa.Array.from_buffers(pa.binary(), len(token_offsets) - 1, buffers),
    )


def _find_match_starts(code_points: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a match."""
    is_start = np.append(True, char_classes[1:] != char_classes[:-1])
    # The last character of a whitespace run is its own match or, if a space, prefixes the next one.
    is_last_whitespace = np.append(
        (char_classes[:-1] == SPACE) & (char_classes[1:] < SPACE), False
    )
    is_start |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points == ord(" ")))[:-1]
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = [
            code_points[apostrophes + 1 + i] == ord(char)
            for i, char in enumerate(suffix)
        ]
        contraction_starts = apostrophes[np.all(matches, axis=0)]
        is_start[contraction_starts + 1] = False
        is_start[contraction_starts + 1 + len(suffix)] = True
    return is_start
