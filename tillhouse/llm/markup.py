"""Column expressions for parsing HTML and URLs.

The patterns never backtrack over more than one tag, so they run in linear time even on malformed HTML.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps country-code TLDs that have one dominant language to that language.
COUNTRY_LANGUAGES = {
    suffix: language
    for language, suffixes in {
        "de": "at de",
        "en": "au ie nz uk us",
        "es": "ar cl es mx pe",
        "fr": "fr",
        "it": "it",
        "ja": "jp",
        "ko": "kr",
        "nl": "nl",
        "pl": "pl",
        "pt": "br pt",
        "ru": "ru",
        "sv": "se",
        "tr": "tr",
        "zh": "cn tw",
    }.items()
    for suffix in suffixes.split()
}

_COMMENT_PATTERN = r"<!--.*?(?:-->|\z)"
_BOILERPLATE_PATTERN = r"<(script|style|nav|footer|aside)(?=[\s>]).*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w{1,8};"
_ROOT_LANGUAGE_PATTERN = r"""<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_META_LANGUAGE_PATTERN = r"""<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"


def extract_main_text(html: Column | str) -> Column:
    """Extract page text by stripping comments, scripts, styles, navigation, footers, asides, tags and entities."""
    return F.regexp_replace(
        html,
        f"(?is){_COMMENT_PATTERN}|{_BOILERPLATE_PATTERN}|{_TAG_OR_ENTITY_PATTERN}",
        " ",
    )


def _extract_lowercase_match(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(text, f"(?i){pattern}", 1)), F.lit(""))


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language code, without region, from `<html lang>` or else a content-language meta tag."""
    return F.coalesce(
        _extract_lowercase_match(html, _ROOT_LANGUAGE_PATTERN),
        _extract_lowercase_match(html, _META_LANGUAGE_PATTERN),
    )


def host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, or null if there is none."""
    return _extract_lowercase_match(
        url,
        r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]{1,253}?)\.?(?:[/?#:\s]|$)",
    )


def extract_public_suffix(host_name: Column | str) -> Column:
    """Extract a host's public suffix, such as `fr` or `co.uk`, or null for an IP address."""
    return _extract_lowercase_match(host_name, rf"(?:^|\.)({_PUBLIC_SUFFIX_PATTERN})")


def extract_registered_domain(host_name: Column | str) -> Column:
    """Extract a host's public suffix plus the preceding label, falling back to the full host."""
    return F.coalesce(
        _extract_lowercase_match(
            host_name, rf"(?:^|\.)([^.]+\.{_PUBLIC_SUFFIX_PATTERN})"
        ),
        host_name,
    )
