"""Split texts into pre-tokens, the units within which BPE merges are applied.

The tokenizer's split pattern is evaluated on arrays of character classes, a whole block at a time.
Character classes and lowercase mappings vary between Unicode versions, so they are looked up in the
``tokenizers`` library instead of Python, and cached for each character encountered.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from meterspark.llm.kernels.ragged import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from meterspark.llm.kernels.words import Words

# Two tokenizer configurations are supported: word-level (lowercased, whitespace removed) and byte-level.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_LEVEL_CONFIG = (
    {"type": "Sequence", "normalizers": WORD_NORMALIZERS},
    {"type": "Sequence", "pretokenizers": WORD_PRE_TOKENIZERS},
)
BYTE_LEVEL_CONFIG = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# _GAP marks separators, which are excluded from all pre-tokens.
_UNSEEN, _GAP, _SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(7)
_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}
# The only character that lowercases to two code points.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


class PreTokenizer:
    """Applies the normalizer and split pattern from a tokenizer file's parsed JSON."""

    def __init__(self, description: dict):
        config = description["normalizer"], description["pre_tokenizer"]
        added_tokens = description["added_tokens"]
        if config not in (WORD_LEVEL_CONFIG, BYTE_LEVEL_CONFIG):
            raise ValueError(
                "the tokenizer's normalizer or pre-tokenizer is not supported"
            )
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "only added tokens that are matched literally are supported"
            )
        self._by_word = config == WORD_LEVEL_CONFIG
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._classes = self._lower_case = None

    def split(self, texts: Sequence[bytes]) -> Words:
        """Split each text into pre-tokens. A special token is always a single pre-token, wherever it occurs."""
        code_points, text_starts, special_indices, gap_indices = self._code_points(
            texts
        )
        classes = self._classify(code_points)
        if self._by_word:
            special_code_points = code_points[special_indices]
            code_points = self._lower_case.take(code_points)
            code_points[special_indices] = special_code_points
        classes[special_indices], classes[gap_indices] = _SPECIAL, _GAP

        is_start = run_start_mask(classes)
        if self._by_word:
            is_start |= classes == _NUMBER
        else:
            _attach_spaces(code_points, classes, is_start)
        _split_contractions(code_points, classes, is_start)

        data = code_points.tobytes().decode("utf-32-le").encode()
        boundaries = np.flatnonzero(is_start)
        token_indices = np.flatnonzero(classes[boundaries] != _GAP)
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            boundaries
        ]
        return Words(
            data,
            byte_offsets[token_indices],
            byte_offsets[token_indices + 1],
            np.searchsorted(boundaries[token_indices], text_starts),
        )

    def _code_points(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated code points, with a separator after each special token and plain-text segment.

        Also returns the text offsets, the indices of special-token code points, and the separator indices.
        """
        parts, is_special, part_counts = [], [], []
        for text in texts:
            text_parts = self._special.split(text.decode(errors="replace"))
            text_parts[::2] = map(self._composed, text_parts[::2])
            parts += text_parts
            is_special += [False, True] * (len(text_parts) // 2) + [False]
            part_counts.append(len(text_parts))
        lengths = np.array([len(part) for part in parts], np.int64)
        starts = counts_to_offsets(lengths + 1)
        is_special = np.array(is_special, bool)
        code_points = np.frombuffer("\n".join([*parts, ""]).encode("utf-32-le"), "<u4")
        special_indices = concat_ranges(starts[:-1][is_special], lengths[is_special])
        return (
            code_points,
            starts[counts_to_offsets(part_counts)],
            special_indices,
            starts[1:] - 1,
        )

    def _composed(self, text: str) -> str:
        """Apply the normalization steps that can change the number of characters."""
        if not self._by_word or text.isascii():
            return text
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text.replace(_DOTTED_I, _DOTTED_I.lower())

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        if self._classes is None:
            self._classes, self._lower_case = (
                np.zeros(sys.maxunicode + 1, dtype) for dtype in ("u1", "<u4")
            )
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        splitters = {
            char_class: pre_tokenizers.Split(Regex(pattern), "removed")
            for char_class, pattern in _CLASS_PATTERNS.items()
        }
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            character = (
                normalizers.Lowercase().normalize_str(chr(code_point))[0]
                if self._by_word
                else chr(code_point)
            )
            char_class = next(
                (
                    char_class
                    for char_class, splitter in splitters.items()
                    if not splitter.pre_tokenize_str(character)
                ),
                _OTHER,
            )
            self._classes[code_point] = (
                _GAP if self._by_word and char_class == _SPACE else char_class
            )
            self._lower_case[code_point] = ord(character)
        return self._classes.take(code_points)


def _attach_spaces(
    code_points: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    """Split off the last whitespace character before a word, and attach it to the word if it is a plain space."""
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] >= _LETTER) & (classes[1:] <= _OTHER)
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False


def _split_contractions(
    code_points: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    """Make each contraction suffix its own pre-token, provided its apostrophe already starts a pre-token."""
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & (classes[matches + offset] == _LETTER)
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
