"""Patterns for known licence sentences, and rules that identify a licence from a sequence of them.

Patterns apply to normalised sentences: lower-case words and numbers separated by single spaces, in
American spelling, so "Licence, v2.0" becomes "license v2 0". Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "reserved",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, RESERVED = CATEGORIES

# A lower-case sentence containing any of these counts as legal text, even if it matches no known sentence or notice.
LEGAL_TERMS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "©",
        "rights reserved",
        "public domain",
        "creative commons",
        "creativecommons",
    ),
    *(
        "permission",
        "redistribut",
        "warrant",
        "liable",
        "advertising",
        "misrepresented",
    ),
    *("cc by", "cc-by", "cc0", "gpl", "apache", "bsd", "under mit", "under mpl"),
)
# Every match of SENTENCE_PATTERNS or GRANT_PATTERN must contain one of these words or a single-word legal term.
CUE_WORDS = (
    "under",
    "subject",
    "governed",
    "distribute",
    "provided",
    "endorse",
    "domain",
    "reserved",
)

# The key phrase of each sentence in common licence texts and headers.
SENTENCE_PATTERNS = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "BoostGrant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "IscGrant": "distribute this software for any purpose with or without fee is hereby granted provided that",
    "ZeroBsdGrant": "distribute this software for any purpose with or without fee is hereby granted",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the (?:above )?copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "UnlicenseRelease": "this is free and unencumbered software released into the public domain",
    "PublicDomain": "(?<!not )(?:is in|released into|placed in|placed into|dedicated to) the public domain",
    "AsIs": r"(?:is provided|distributed on an) (?:\w+ ){0,12}?as is",
    "NoLiability": r"in no event (?:shall|will) (?:\w+ ){1,16}?liable",
    "NoWarranty": "distributed in the hope that it will be useful but without any warranty",
    "SeeLicense": r"(?:see|obtain a copy of|received a copy of) the (?:\w+ ){0,5}?license",
    "AllRightsReserved": "all rights reserved",
    "Copyright": r"copyright (?:copyright |c )?\d{4}",
}
UNKNOWN_SENTENCE = "Unknown"

# A notice is a sentence in which one of these phrases, not negated, precedes a licence name.
GRANT_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|offered|shared|modify it|used) under"
    "|subject to the terms of|governed by|spdx license identifier|^license"
)
NEGATED_GRANT_PATTERN = (
    r"\b(?:not|never|no longer|cannot|\w+n t) (?:\w+ ){0,2}" f"(?:{GRANT_PATTERN})"
)


class LicenseName(NamedTuple):
    license: str
    category: str
    pattern: str


class LicenseRule(NamedTuple):
    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    digits = (
        version[0] + "(?: 0)?" if version.endswith(".0") else version.replace(".", " ")
    )
    return f" ?(?:version |v ?)?{digits}"


def _build_gnu_names(
    family: str, category: str, title: str, versions: tuple[str, ...]
) -> list[LicenseName]:
    name = f"(?:{title} public license|{family.lower()})"
    published_by = (
        "(?: license)?(?: as published by the free software foundation)?(?: either)?"
    )
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?later"
    versioned = [
        LicenseName(
            f"{family}-{version}-{scope}",
            category,
            name + published_by + _version_pattern(version) + suffix,
        )
        for version in versions
        for scope, suffix in (("or-later", or_later), ("only", ""))
    ]
    return [*versioned, LicenseName(family, category, name)]


def _build_creative_commons_names() -> list[LicenseName]:
    terms = {
        "NC": " (?:nc|non ?commercial)",
        "SA": " (?:sa|share ?alike)",
        "ND": r" (?:nd|no ?deriv\w+)",
    }
    variants = {
        "-NC-SA": RESTRICTED,
        "-NC-ND": RESTRICTED,
        "-NC": RESTRICTED,
        "-ND": RESTRICTED,
        "-SA": COPYLEFT,
    }
    names = []
    for variant, category in {**variants, "": PERMISSIVE}.items():
        pattern = (
            "(?:cc|creative commons|creativecommons org licenses) (?:by|attribution)"
        )
        pattern += "".join(terms[term] for term in variant.split("-")[1:])
        for version in ("4.0", "3.0", "2.5", "2.0"):
            names.append(
                LicenseName(
                    f"CC-BY{variant}-{version}",
                    category,
                    f"{pattern}(?: license)?{_version_pattern(version)}",
                )
            )
        names.append(LicenseName(f"CC-BY{variant}", category, pattern))
    return names


# If several patterns match at the same position, the first one listed takes precedence.
LICENSE_NAMES = (
    LicenseName("MIT-0", PERMISSIVE, "mit (?:0|no attribution)"),
    LicenseName("MIT", PERMISSIVE, "mit"),
    LicenseName(
        "Apache-2.0",
        PERMISSIVE,
        f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
    ),
    LicenseName("Apache", PERMISSIVE, "apache(?: software)? license"),
    LicenseName(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd 3 clause|(?:3 clause|three clause|new|modified) bsd",
    ),
    LicenseName(
        "BSD-2-Clause",
        PERMISSIVE,
        "bsd 2 clause|(?:2 clause|two clause|simplified) bsd",
    ),
    LicenseName("BSD", PERMISSIVE, "bsd"),
    LicenseName("ISC", PERMISSIVE, "isc"),
    LicenseName("Zlib", PERMISSIVE, "zlib"),
    LicenseName("BSL-1.0", PERMISSIVE, "boost software license|bsl 1 0"),
    LicenseName("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    LicenseName("CC0-1.0", PUBLIC_DOMAIN, "cc0|creative commons zero"),
    LicenseName(
        "MPL-2.0",
        WEAK_COPYLEFT,
        f"(?:mozilla public license|mpl){_version_pattern('2.0')}",
    ),
    LicenseName(
        "EPL-2.0",
        WEAK_COPYLEFT,
        f"(?:eclipse public license|epl){_version_pattern('2.0')}",
    ),
    LicenseName(
        "EPL-1.0",
        WEAK_COPYLEFT,
        f"(?:eclipse public license|epl){_version_pattern('1.0')}",
    ),
    *_build_gnu_names("AGPL", COPYLEFT, "affero general", ("3.0",)),
    *_build_gnu_names(
        "LGPL", WEAK_COPYLEFT, "(?:lesser|library) general", ("3.0", "2.1", "2.0")
    ),
    *_build_gnu_names("GPL", COPYLEFT, "general", ("3.0", "2.0")),
    LicenseName("GFDL", COPYLEFT, "free documentation license|gfdl"),
    *_build_creative_commons_names(),
)


def notice_sentence_id(license_id: str) -> str:
    """Return the sentence id for a notice that grants this licence by name."""
    return f"Under:{license_id}"


# Rules are applied in this order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement"),
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("BsdGrant", "BsdSource", "BsdBinary")),
    LicenseRule("MIT", PERMISSIVE, ("MitGrant", "MitNotice")),
    LicenseRule("MIT-0", PERMISSIVE, ("MitGrant", "AsIs")),
    LicenseRule("BSL-1.0", PERMISSIVE, ("BoostGrant",)),
    LicenseRule("ISC", PERMISSIVE, ("IscGrant",)),
    LicenseRule("0BSD", PERMISSIVE, ("ZeroBsdGrant", "AsIs")),
    LicenseRule("Zlib", PERMISSIVE, ("ZlibGrant", "ZlibOrigin")),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("UnlicenseRelease",)),
    *(
        LicenseRule(name.license, name.category, (notice_sentence_id(name.license),))
        for name in LICENSE_NAMES
    ),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, ("PublicDomain",)),
)
# Open licence headers also say "all rights reserved", so this applies only when no other rule matches.
FALLBACK_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", RESERVED, ("AllRightsReserved",)
)
