"""Phrase and notice templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text pattern and the label assigned to documents that match it.

    A span matches if its similarity is at least `min_similarity` and it contains the words of
    `required` unchanged. Similarity is 1 - (word-level edit distance / number of words in `text`).
    """

    label: str
    text: str
    min_similarity: float = 1.0
    required: str = ""


def make_notice_template(label: str, required: str, text: str) -> Template:
    """Create a fuzzy-match template that tolerates edits to up to 20% of its words."""
    return Template(label, text, 0.8, required)


# Exact-match phrases. Every occurrence is counted.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Licence short names and the standard notices published by the licence stewards.
NOTICE_TEMPLATES = (
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    make_notice_template("agpl", "Affero", "GNU Affero General Public License"),
    make_notice_template(
        "apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0"
    ),
    make_notice_template(
        "bsd",
        "binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    make_notice_template(
        "cc-by",
        "Commons Attribution",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    make_notice_template("cc0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    make_notice_template(
        "gpl-2.0",
        "version 2",
        "licensed under the GNU General Public License, version 2",
    ),
    make_notice_template(
        "gpl-3.0",
        "version 3",
        "licensed under the GNU General Public License, version 3",
    ),
    make_notice_template(
        "gpl",
        "GNU General",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation",
    ),
    make_notice_template(
        "isc",
        "with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted",
    ),
    make_notice_template("lgpl", "Lesser", "GNU Lesser General Public License"),
    make_notice_template("mit", "MIT", "Released under the MIT License"),
    make_notice_template(
        "mit",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
    ),
    make_notice_template(
        "mpl-2.0",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    make_notice_template(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
)
