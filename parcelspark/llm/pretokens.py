"""Split texts into pre-tokens, the units within which a BPE tokenizer applies merges.

Texts are first split into chunks at positions guaranteed to be pre-token boundaries. Chunks repeat
heavily within a batch, and most are a single plain word. Only the remaining chunks go through the
normaliser and split pattern of the ``tokenizers`` library, so that rare characters are classified
with the same Unicode tables the tokenizer was built with.
"""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from parcelspark.llm.arrays import (
    to_list_array,
    to_string_array,
    from_string_array,
    is_space,
)

# Marks a pre-token as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Tokenizer pipeline steps for which the chunk boundaries are known to be safe.
_LOWERCASE = {"type": "Lowercase"}
_KNOWN_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
]
_SPLIT_KEEPING_SPACE = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPLIT_DROPPING_SPACE = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Latin and Cyrillic letters that are already normalised and lowercase to a single character.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+$"
_PUNCTUATION = ".,;:!?"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(0x100)
    ]


def split_into_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return chunks that can be encoded independently, and the offsets of each text's chunks.

    A chunk ends where whitespace begins, or between an ASCII letter and punctuation. Whether a
    position is a boundary depends only on the two adjacent characters.
    """
    data, offsets = from_string_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_mask = is_space(data)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends + 1] = ~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)
    before_punct = np.flatnonzero(_is_in_charset(data[1:], _PUNCTUATION))
    is_boundary[before_punct + 1] = _is_in_charset(
        data[before_punct], string.ascii_letters
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


class PreTokenizer:
    """Applies the special tokens, normaliser and split pattern defined in a tokenizer file."""

    def __init__(self, spec: dict):
        normalizers = _get_pipeline_steps(spec["normalizer"], "normalizers")
        splitters = _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
        if any(step not in _KNOWN_NORMALIZERS for step in normalizers):
            raise ValueError(f"unsupported normaliser: {normalizers}")
        if splitters not in (_SPLIT_KEEPING_SPACE, _SPLIT_DROPPING_SPACE):
            raise ValueError(f"unsupported pre-tokenizer: {splitters}")
        for token in spec["added_tokens"]:
            has_options = any(
                map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            )
            if (
                has_options
                or len(split_into_chunks(pa.array([token["content"]]))[0]) != 1
            ):
                raise ValueError(f"unsupported added token: {token}")

        self._lowers = _LOWERCASE in normalizers
        self._drops_space = splitters == _SPLIT_DROPPING_SPACE
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        special_tokens.sort(key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._to_bytes = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        empty_model_spec = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules = Tokenizer.from_str(json.dumps(spec | empty_model_spec))

    def split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Split each chunk into pre-tokens, returned as bytes."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain)
        words = pc.utf8_lower(words) if self._lowers else words
        words = pc.ascii_ltrim_whitespace(words) if self._drops_space else words
        plain_tokens = to_list_array(words.cast(pa.binary()), np.arange(len(words) + 1))
        fallback_tokens = pa.array(
            self._split_by_rules(chunks.filter(~is_plain).to_pylist()),
            plain_tokens.type,
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()) - 1
        )
        return pa.concat_arrays([plain_tokens, fallback_tokens]).take(indices)

    def token_bytes(self, token: str) -> bytes:
        """Convert a token from the byte-level alphabet to raw bytes."""
        return token.translate(self._to_bytes).encode("latin-1")

    def _split_by_rules(self, chunks: list[str]) -> list[list[bytes]]:
        normalizer = self._rules.normalizer
        splitter = self._rules.pre_tokenizer

        def split_chunk(chunk: str) -> list[bytes]:
            tokens = []
            for i, part in enumerate(self._special.split(chunk)):
                if i % 2:
                    tokens.append(SPECIAL_TOKEN_MARKER + part.encode())
                else:
                    part = normalizer.normalize_str(part) if normalizer else part
                    tokens += [
                        self.token_bytes(word)
                        for word, _ in splitter.pre_tokenize_str(part)
                    ]
            return tokens

        return [split_chunk(chunk) for chunk in chunks]


def _get_pipeline_steps(section: dict | None, steps_key: str) -> list[dict]:
    steps = section.get(steps_key, [section]) if section else []
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(np.arange(0x100), list(charset.encode()))[data]
