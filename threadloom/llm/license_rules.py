"""Phrase normalisations, sentence patterns and matching rules for licence detection.

Patterns are Java regular expressions applied to normalised sentences: lowercase, single-spaced, and
with no punctuation except dots inside numbers.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """Maps a sequence of sentences to the licence it grants. `sentences` is a regex over `<identifier>` tokens."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Prefilter: a lowercased sentence must contain one of these to be treated as legal text.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "misrepresented",
    "advertising materials",
    "public domain",
    "creative",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# (pattern, replacement) pairs that map equivalent phrases to a canonical form, applied in order.
NORMALISATION_RULES = (
    (r"licenc(?=[ei])", "licens"),
    (r"\b(?:gnu )?(?:affero general public license|agpl)(?=\b|v[0-9])", "agpl "),
    (
        r"\b(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?=\b|v[0-9])",
        "lgpl ",
    ),
    (r"\b(?:gnu )?(?:general public license|gpl)(?=\b|v[0-9])", "gpl "),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (
        r"\bcreativecommons org publicdomain zero\b|\b(?:creative commons|cc) zero\b",
        "cc0",
    ),
    (
        r"\bcreativecommons org licenses by\b|\b(?:creative commons|cc) attribution\b",
        "cc by",
    ),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    (
        r"\bor (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?\b",
        "or later",
    ),
    (r"\b(?:version |ver |v ?)(?=[0-9])", ""),
    (r"(?<=[0-9])\.0\b", ""),
)

# Matches the phrase that precedes the licence name in a grant.
LICENSED_UNDER_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    r"|governed by|subject to|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_GNU_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: inc)?(?: either)? "
_OR_LATER = r"(?: of the license)? or later"
_ISC_GRANT = r"permission to use copy modify and(?: or)? distribute this software for any purpose"

NEGATION_PATTERN = r"(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|available|distributed) under"

# In a sentence with a grant and no negation, each of these conjunctions introduces another licence.
_LICENSE_NAMES = "mit|apache|[al]?gpl|[me]pl|0?bsd|isc|zlib|cc by|cc0|unlicense"
CONJUNCTION_PATTERN = (
    rf" (?<=(?:{_LICENSE_NAMES}|license|[0-9]|later|only|clause) )(?:and or|or|and) (?:at your option )?(?:under )?"
    rf"(?=(?:the )?(?:{_LICENSE_NAMES})\b)"
)

# GNU licence versions and Creative Commons variants, with their categories.
_GNU_LICENSES = (
    ("agpl", "3", "copyleft"),
    ("gpl", "3", "copyleft"),
    ("gpl", "2", "copyleft"),
    ("lgpl", "3", "weak_copyleft"),
    ("lgpl", "2.1", "weak_copyleft"),
    ("lgpl", "2", "weak_copyleft"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("by nc sa", "non_commercial"),
    ("by nc nd", "non_commercial"),
    ("by nc", "non_commercial"),
    ("by nd", "no_derivatives"),
    ("by sa", "copyleft"),
    ("by", "permissive"),
)


def _format_spdx_id(name: str, version: str = "") -> str:
    return "-".join(
        [*name.upper().split(), *([f"{float(version):.1f}"] if version else [])]
    )


# Single-sentence licence grants as (name, category, pattern), with more specific patterns first.
_GRANTS = (
    *(
        (
            f"{_format_spdx_id(name, version)}-{suffix}",
            category,
            f"{LICENSED_UNDER_PATTERN}{name}{_GNU_VERSION}{version}{suffix_pattern}",
        )
        for name, version, category in _GNU_LICENSES
        for suffix, suffix_pattern in (("or-later", _OR_LATER), ("only", ""))
    ),
    ("AGPL", "copyleft", LICENSED_UNDER_PATTERN + "agpl"),
    ("GPL", "copyleft", LICENSED_UNDER_PATTERN + "gpl"),
    ("LGPL", "weak_copyleft", LICENSED_UNDER_PATTERN + "lgpl"),
    *(
        (
            _format_spdx_id(f"cc {variant}", version),
            category,
            f"(?:{LICENSED_UNDER_PATTERN}|^|https? (?:www )?)cc {variant} {version}".rstrip(),
        )
        for variant, category in _CREATIVE_COMMONS_LICENSES
        for version in ("4", "3", "")
    ),
    (
        "Apache-2.0",
        "permissive",
        LICENSED_UNDER_PATTERN + "apache(?: software)?(?: license)? 2",
    ),
    ("MIT-0", "permissive", LICENSED_UNDER_PATTERN + "mit (?:0|no attribution)"),
    ("MIT", "permissive", LICENSED_UNDER_PATTERN + "mit"),
    (
        "0BSD",
        "permissive",
        LICENSED_UNDER_PATTERN + "(?:0bsd|bsd zero clause|zero clause bsd)",
    ),
    (
        "BSD-4-Clause",
        "permissive",
        LICENSED_UNDER_PATTERN + "(?:bsd 4 clause|4 clause bsd|original bsd)",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        LICENSED_UNDER_PATTERN
        + "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        LICENSED_UNDER_PATTERN + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    ),
    ("BSD", "permissive", LICENSED_UNDER_PATTERN + "bsd"),
    ("ISC", "permissive", LICENSED_UNDER_PATTERN + "isc"),
    ("Zlib", "permissive", LICENSED_UNDER_PATTERN + "zlib"),
    (
        "BSL-1.0",
        "permissive",
        LICENSED_UNDER_PATTERN + "(?:boost software license|bsl 1(?![.]))",
    ),
    ("MPL-2.0", "weak_copyleft", LICENSED_UNDER_PATTERN + "mpl 2"),
    ("EPL-2.0", "weak_copyleft", LICENSED_UNDER_PATTERN + "epl 2"),
    (
        "CC0-1.0",
        "public_domain",
        f"(?:{LICENSED_UNDER_PATTERN}(?:creative commons )?|^|https? (?:www )?)cc0",
    ),
    (
        "Unlicense",
        "public_domain",
        f"{LICENSED_UNDER_PATTERN}unlicense|free and unencumbered software released into the public domain",
    ),
    (
        "Public-Domain",
        "public_domain",
        "(?:dedicated to|released into|placed in(?:to)?|work is in) the public domain",
    ),
)

# Known sentences as (identifier, pattern). Each sentence gets the identifier of the first matching pattern.
SENTENCE_PATTERNS = (
    ("denial", NEGATION_PATTERN),
    *((f"under:{name}", pattern) for name, _, pattern in _GRANTS),
    (
        "mit-grant",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-notice",
        r"copyright notice and this permission notice (?:[a-z]+ ){0,5}shall be included in all copies",
    ),
    (
        "boost-grant",
        r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("boost-notice", r"copyright notices in the software and this entire statement"),
    ("0bsd-grant", _ISC_GRANT + " with or without fee is hereby granted$"),
    ("isc-grant", _ISC_GRANT),
    (
        "zlib-grant",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("zlib-origin", r"origin of this software must not be misrepresented"),
    ("zlib-altered", r"altered source versions must be plainly marked"),
    (
        "bsd-grant",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-source",
        r"redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "bsd-binary",
        r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "bsd-advertising",
        r"advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-endorsement",
        r"to endorse or promote products derived from this software without",
    ),
    (
        "apache-compliance",
        r"you may not use this file except in compliance with the license",
    ),
    (
        "where-to-read",
        r"(?:(?:obtain|received|view) a copy of|see) th(?:e|is) (?:license|[al]?gpl)",
    ),
    ("as-is", r"(?:provided|distributed) (?:[a-z]+ ){0,8}as is"),
    ("no-warranty", r"without any warranty"),
    ("rights-reserved", r"all rights reserved"),
    (
        "no-copying",
        r"(?:not|no part) (?:[a-z]+ ){0,6}be (?:copied|reproduced)(?: [a-z]+){0,30} permission",
    ),
    ("copyright", r"copyright (?:c |copyright )?[0-9]{4}|^copyright"),
)

# Rules are applied in order, and each consumes the sentences it matches. This stops an "all rights
# reserved" in a BSD header, or just before another grant, from marking the text as proprietary.
_HEADING = "(?:<rights-reserved>(?:<copyright>|<unknown>){0,3})?"
_BSD = _HEADING + "<bsd-grant><bsd-source><bsd-binary>"
RULES = (
    Rule("BSD-4-Clause", "permissive", _BSD + "<bsd-advertising><bsd-endorsement>"),
    Rule("BSD-3-Clause", "permissive", _BSD + "<bsd-endorsement>"),
    Rule("BSD-2-Clause", "permissive", _BSD + "(?!<bsd-advertising>)"),
    Rule("MIT", "permissive", _HEADING + "<mit-grant><mit-notice>"),
    Rule("MIT-0", "permissive", _HEADING + "<mit-grant><as-is>"),
    Rule("BSL-1.0", "permissive", _HEADING + "<boost-grant><boost-notice>"),
    Rule("0BSD", "permissive", _HEADING + "<0bsd-grant><as-is>"),
    Rule("ISC", "permissive", _HEADING + "<isc-grant><as-is>"),
    Rule(
        "Zlib",
        "permissive",
        _HEADING + "<as-is><zlib-grant><zlib-origin><zlib-altered>",
    ),
    *(
        Rule(name, category, rf"{_HEADING}\Q<under:{name}>\E")
        for name, category, _ in _GRANTS
    ),
    Rule("All-Rights-Reserved", "proprietary", "<rights-reserved>|<no-copying>"),
)
