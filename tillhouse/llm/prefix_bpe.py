"""Count the tokens in every prefix of a text segment using dynamic programming.

A token sequence is the BPE encoding of a string if and only if every adjacent pair is the BPE encoding
of its own concatenation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the
tokens that end at a position, exactly one is therefore compatible with the last token of the preceding
prefix, and the count at that position is that prefix's count plus one.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import regex
from tokenizers import Tokenizer

from tillhouse.llm.segments import get_added_tokens

PAIR_CACHE_SIZE = 1 << 20

# Positions where a prefix is pre-tokenized differently from the full text: inside a contraction, and at
# the end of a whitespace run, whose last character would otherwise attach to the next piece.
_RESPLIT_PATTERN = regex.compile(
    r"(?i)'[rvl](?=[el])|\p{White_Space}{2}(?=\P{White_Space})"
)
# Truncating a text does not affect piece boundaries at least this many characters from the cut.
_STABILITY_MARGIN = 4


class _PrefixTable(NamedTuple):
    """DP table by byte offset: each prefix's count, plus its `last` token and `inner` count if its piece continues."""

    counts: list[int]
    last: list[int]
    inner: list[int]

    def between(self, start: int, end: int) -> _PrefixTable:
        return _PrefixTable(*(column[start : end + 1] for column in self))


def _drop_leading_bytes(pieces: list[str], n_bytes: int) -> list[str]:
    """Drop the first `n_bytes` bytes from a sequence of pieces."""
    ends = accumulate(map(len, pieces))
    return [piece[n_bytes - end :] for piece, end in zip(pieces, ends) if end > n_bytes]


class PrefixCounter:
    """Counts for a byte-level BPE tokenizer, with or without marks at the ends of words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._word_end = self._model.end_of_word_suffix or ""
        self._added = regex.compile(
            "|".join(map(regex.escape, get_added_tokens(tokenizer))) or "(?!)"
        )
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._spellings = [
            "",
            *sorted({token.removesuffix(self._word_end) for token in vocabulary}),
        ]
        self._longest = max(map(len, self._spellings))
        self._endings = ahocorasick.Automaton()
        for token_id, token_text in enumerate(self._spellings):
            self._endings.add_word(token_text, (token_id, len(token_text)))
        self._endings.make_automaton()
        self._fits: dict[int, int] = {}
        self._spell = lru_cache(1 << 16)(lambda text: "".join(self._pieces(text)))

    def counts(self, segment: str) -> list[int]:
        """Return the token count of `segment[:n]` for every n from 0 to `len(segment)` inclusive."""
        counts, start, base_count = [], 0, 0
        for added_token in self._added.finditer(segment):
            counts += [
                base_count + count
                for count in self._plain_counts(segment[start : added_token.end() - 1])
            ]
            start, base_count = added_token.end(), counts[added_token.start()] + 1
        tail_counts = self._plain_counts(segment[start:])
        return (
            counts + [base_count + count for count in tail_counts]
            if counts
            else tail_counts
        )

    def _pieces(self, text: str) -> list[str]:
        return [
            piece for piece, _ in self._splitter.pre_tokenize_str(self._normalize(text))
        ]

    def _plain_counts(self, text: str) -> list[int]:
        """Map per-byte counts to per-character counts, re-splitting where truncation changes the pieces."""
        pieces = self._pieces(text)
        encoded_chars = list(map(self._spell, text))
        mid_cluster_cuts = []
        table = self._filled(_PrefixTable([0], [0], [0]), pieces)
        encoded_text = "".join(pieces)
        if "".join(encoded_chars) != encoded_text:
            encoded_chars, mid_cluster_cuts = self._align_clusters(text, encoded_text)
        byte_offsets = list(accumulate(map(len, encoded_chars), initial=0))
        counts = [table.counts[offset] for offset in byte_offsets]
        unstable_cuts = mid_cluster_cuts + [
            match.end() for match in _RESPLIT_PATTERN.finditer(text)
        ]
        if not unstable_cuts:
            return counts

        # Re-split only the last few characters, resuming the DP table one token before them.
        boundaries = sorted(set(range(len(byte_offsets))).difference(mid_cluster_cuts))
        piece_starts = list(accumulate(map(len, pieces), initial=0))
        for cut in unstable_cuts:
            index = bisect_right(boundaries, cut) - 1
            context_start, stable_end = (
                boundaries[max(index - margin, 0)]
                for margin in (2 * _STABILITY_MARGIN, _STABILITY_MARGIN)
            )
            stable_offset = byte_offsets[stable_end]
            resume_offset = max(
                piece_starts[bisect_right(piece_starts, stable_offset) - 1],
                stable_offset - self._longest,
            )
            continuation, *next_pieces = _drop_leading_bytes(
                self._pieces(text[context_start:cut]),
                stable_offset - byte_offsets[context_start],
            ) or [""]
            tail_pieces = [
                encoded_text[resume_offset:stable_offset] + continuation,
                *next_pieces,
            ]
            counts[cut] = self._filled(
                table.between(resume_offset, stable_offset), tail_pieces
            ).counts[-1]
        return counts

    def _align_clusters(
        self, text: str, encoded_text: str
    ) -> tuple[list[str], list[int]]:
        """Align characters to `encoded_text` when normalization composes them.

        Returns the bytes each character contributes and the cut positions inside composed clusters.
        """
        clusters = regex.findall(r"\X", text)
        if "".join(map(self._spell, clusters)) != encoded_text:
            clusters = [text]
        encoded_chars, mid_cluster_cuts = [], []
        for cluster in clusters:
            parts = list(map(self._spell, cluster))
            if "".join(parts) != self._spell(cluster):
                mid_cluster_cuts += range(
                    len(encoded_chars) + 1, len(encoded_chars) + len(cluster)
                )
                parts = [""] * (len(cluster) - 1) + [self._spell(cluster)]
            encoded_chars += parts
        return encoded_chars, mid_cluster_cuts

    def _filled(self, table: _PrefixTable, pieces: list[str]) -> _PrefixTable:
        """Extend the DP table in place over all pieces. It must already cover the start of the first one."""
        (counts, last, inner), pair_cache, stride, piece_start = (
            table,
            self._fits,
            len(self._spellings),
            0,
        )
        for piece in pieces:
            for end, (token_id, token_length) in self._endings.iter(piece):
                stop = piece_start + end + 1
                needs_inner = len(last) == stop
                needs_final = len(counts) == stop
                if needs_inner or needs_final:
                    start = stop - token_length
                    pair_key = last[start] * stride + token_id
                    flags = (
                        pair_cache[pair_key]
                        if pair_key in pair_cache
                        else self._fit(pair_key)
                    )
                    if needs_inner and flags & 1:
                        last.append(token_id)
                        inner.append(inner[start] + 1)
                    if needs_final and flags & 2:
                        counts.append(inner[start] + 1)
            piece_start += len(piece)
            last[piece_start], inner[piece_start] = 0, counts[piece_start]
        return table

    def _fit(self, pair_key: int) -> int:
        """Compute and cache a token pair's bit flags: 1 if BPE preserves it inside a piece, 2 if at its end."""
        *left, right = [
            self._spellings[token_id]
            for token_id in divmod(pair_key, len(self._spellings))
            if token_id
        ]
        joined = "".join(left) + right
        # A plain space is not a byte-level symbol, so the model drops it along with the end-of-word suffix.
        inner_tokens, final_tokens = (
            [token.value for token in self._model.tokenize(s)]
            for s in (joined + " ", joined)
        )
        if len(self._fits) >= PAIR_CACHE_SIZE:
            self._fits.clear()
        self._fits[pair_key] = (inner_tokens == [*left, right]) + 2 * (
            final_tokens == [*left, right + self._word_end]
        )
        return self._fits[pair_key]
