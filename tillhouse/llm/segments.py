"""Cutting texts into segments that a byte-level BPE tokenizer encodes independently of each other.

Most segments are single words, and most words have been seen before, so an operator works out each
distinct segment once and puts whole texts together from remembered results.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.texts import binary_array, flatten_binary_array

MEMO_BYTES = 96 << 20
MEMO_ENTRY_OVERHEAD = 110

# The GPT-2 and CLIP pre-tokenizers, whose pre-tokens never cross a segment boundary.
_SEPARABLE_PRE_TOKENIZERS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
]
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Boundary flags: split where a character's `after` flags share a bit with the next one's `before` flags.
_AT_SPACE, _AT_PUNCTUATION = 1, 2


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Relative names resolve against `folder`, or else $TOKENIZER_DIR."""
    path = (
        Path(name)
        if Path(name).is_absolute()
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    return path.read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens: strings that encode as a single token wherever they appear."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def is_separable(tokenizer: Tokenizer) -> bool:
    """Return whether texts can safely be split into segments for this tokenizer."""
    pre_tokenizer, normalizer = (
        (
            json.loads(component.__getstate__())
            if component is not None
            else {"normalizers": []}
        )
        for component in (tokenizer.pre_tokenizer, tokenizer.normalizer)
    )
    return (
        pre_tokenizer in _SEPARABLE_PRE_TOKENIZERS
        and all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        and not any(map(str.isspace, "".join(get_added_tokens(tokenizer))))
    )


def _build_boundary_flags(tokenizer: Tokenizer) -> np.ndarray:
    """Return one byte per code point, with `before` flags in the low nibble and `after` flags in the high.

    Boundaries fall at the start of whitespace and between a letter and punctuation. Only letters common
    to all Unicode versions count, because the tokenizer and Python may use different versions.
    """
    flags = np.zeros(0x110000, np.uint8)
    if not is_separable(tokenizer):
        return flags
    flags[:] = _AT_SPACE << 4
    added_token_chars = "".join(get_added_tokens(tokenizer))
    for code_point in range(0x10000):
        character = chr(code_point)
        categories = {
            unicodedata.category(character)[0],
            unicodedata.ucd_3_2_0.category(character)[0],
        }
        if character.isspace() or "Z" in categories:
            flags[code_point] = _AT_SPACE if character in " \t\r\n" else 0
        elif (
            categories == {"L"}
            and unicodedata.normalize("NFC", character).lower().isalpha()
        ):
            flags[code_point] |= _AT_PUNCTUATION << 4
        elif categories <= {"P", "S"} and character not in added_token_chars:
            flags[code_point] |= _AT_PUNCTUATION
    return flags


class SegmentCache:
    """Caches per-segment results and concatenates them for each text. `compute` only gets cache misses.

    If the tokenizer is not known to be separable, each text is treated as a single segment.
    """

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[list[str]], Iterable[bytes]]
    ) -> None:
        self._flags = _build_boundary_flags(tokenizer)
        self._compute = compute
        self._known: dict[bytes, bytes] = {}
        self._held_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return the concatenated results and per-text offsets for a chunk of valid UTF-8 texts."""
        data, text_offsets = flatten_binary_array(texts)
        segment_offsets = self._cuts(data, text_offsets)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        results = pa.array(
            self._results(segments.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        result_data, result_offsets = flatten_binary_array(
            results.take(segments.indices)
        )
        return (
            result_data,
            result_offsets[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        flags = self._flags.take(
            np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        )
        is_char_start = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][is_char_start] = (np.roll(flags, 1) >> 4) & flags != 0
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _results(self, segments: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, segments))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([segments[i].decode() for i in miss_indices])
        ):
            results[i] = self._known[segments[i]] = result
            self._held_bytes += len(segments[i]) + len(result) + MEMO_ENTRY_OVERHEAD
        # Evict the newest entries first (LIFO): a segment first seen this late is likely to be rare.
        while self._held_bytes > MEMO_BYTES:
            self._held_bytes -= (
                sum(map(len, self._known.popitem())) + MEMO_ENTRY_OVERHEAD
            )
        return results
