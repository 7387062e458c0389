"""Pre-tokenization regexes that match tiktoken's behaviour exactly.

Which characters count as letters or numbers depends on the Unicode version a regex library was built with, and a
mismatch silently changes token IDs. Every character class in a pattern is therefore expanded to explicit code point
ranges, obtained once on the driver from the installed tiktoken. Tasks need only the standard library's ``re``.
"""

from __future__ import annotations

import functools
import re
import sys

import numpy as np
import tiktoken

_BMP_SIZE = 1 << 16
_REGEX_TOKEN_PATTERN = re.compile(r"(?P<named>\\[pP]\{[^}]+\}|\\[sSdDwW])|\\.|\[|\]")


class ExpandedPattern:
    """A regex with its character classes expanded to explicit code point ranges.

    ``re`` looks up Basic Multilingual Plane (BMP) characters in constant time, but scans supplementary ranges linearly.
    Texts with no characters in those ranges therefore use a faster, BMP-only pattern.
    """

    def __init__(self, basic: re.Pattern, full: re.Pattern, needs_full: re.Pattern):
        self.basic = basic
        self.full = full
        self.needs_full = needs_full

    def for_text(self, text: str) -> re.Pattern:
        return (
            self.basic
            if text.isascii() or not self.needs_full.search(text)
            else self.full
        )


@functools.cache
def pinned(pattern: str) -> ExpandedPattern:
    named_classes = (
        match["named"]
        for match in _REGEX_TOKEN_PATTERN.finditer(pattern)
        if match["named"]
    )
    in_any_class = np.any(
        [
            _class_membership_mask(r"\s"),
            *map(_class_membership_mask, map(_to_positive_class, named_classes)),
        ],
        axis=0,
    )
    needs_full = rf"[^\x00-\uffff](?<=[{_format_ranges(in_any_class)}])"
    basic, full = (
        _expand_character_classes(pattern, limit)
        for limit in (_BMP_SIZE, sys.maxunicode + 1)
    )
    return ExpandedPattern(*map(re.compile, (basic, full, needs_full)))


def _expand_character_classes(pattern: str, limit: int) -> str:
    """Replace named classes in ``pattern`` with ranges, treating code points >= ``limit`` as belonging to no class."""
    in_brackets = False

    def expand_token(match: re.Match) -> str:
        nonlocal in_brackets
        in_brackets = {"[": True, "]": False}.get(match[0], in_brackets)
        if not match["named"]:
            return match[0]
        mask = _class_membership_mask(_to_positive_class(match[0])) & (
            np.arange(sys.maxunicode + 1) < limit
        )
        ranges = _format_ranges(mask if match[0][1].islower() else ~mask)
        return ranges if in_brackets else f"[{ranges}]"

    return _REGEX_TOKEN_PATTERN.sub(expand_token, pattern)


def _to_positive_class(named: str) -> str:
    return named[:2].lower() + named[2:]


@functools.cache
def _class_membership_mask(named: str) -> np.ndarray:
    """Return a boolean mask of the code points in a class. Relies on tiktoken dropping text its pattern misses."""
    surrogates = np.arange(0xD800, 0xE000)
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), surrogates)
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        named, pat_str=f"{named}{{1,8}}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(encoding.encode_ordinary(all_chars)).decode()
    return (
        np.bincount(
            np.frombuffer(matched.encode("utf-32-le"), "<u4"),
            minlength=sys.maxunicode + 1,
        )
        > 0
    )


def _format_ranges(mask: np.ndarray) -> str:
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return "".join(rf"\U{start:08x}-\U{end - 1:08x}" for start, end in bounds.tolist())
