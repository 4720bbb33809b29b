"""License detection signatures: patterns for public license texts and their standard notices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

# Confidence by match type: license text, name with version, name only, abbreviation.
WORDING = 1.0
VERSIONED = 0.9
NAMED = 0.75
HINTED = 0.5


@dataclass(frozen=True)
class Signature:
    """A regular expression that matches whole lowercase words separated by single spaces.

    Texts are prefiltered on the space-separated `keywords`, so every match must contain at least one of them. The
    label of a `binding` signature is reported even if another detection suppresses it.
    """

    label: str
    keywords: str
    pattern: str
    confidence: float
    binding: bool = False


_LICENSE_PATTERN = "licen[cs]e"
_VERSION_PREFIX = "(version |ver |v ?)?"

_BINDING_PHRASES = (
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
)

_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "nor the names of (its|their) contributors may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("bsl-1", "boost", "boost org license 1 0 txt"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("mpl-2", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "proprietary",
        "reproduced",
        "no part of this (book|publication|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file( via any medium)? is strictly prohibited",
    ),
)

# Versioned license families: label, keywords, full name pattern, abbreviation, versions.
_FAMILIES = (
    (
        "agpl",
        "affero",
        f"(gnu )?affero (general public {_LICENSE_PATTERN}|gpl)",
        "agpl",
        "1 3",
    ),
    (
        "lgpl",
        "lesser library",
        f"(gnu )?(lesser|library) (general public {_LICENSE_PATTERN}|gpl)",
        "lgpl",
        "2.1 2 3",
    ),
    ("gpl", "general", f"(gnu )?general public {_LICENSE_PATTERN}", "gpl", "1 2 3"),
    (
        "gfdl",
        "documentation",
        f"(gnu )?free documentation {_LICENSE_PATTERN}",
        "gfdl",
        "1.1 1.2 1.3",
    ),
    ("apache", "apache", f"apache (software )?{_LICENSE_PATTERN}", "apache", "1.1 1 2"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE_PATTERN}", "mpl", "1.1 1 2"),
    ("epl", "eclipse", f"eclipse public {_LICENSE_PATTERN}", "epl", "1 2"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {_LICENSE_PATTERN}",
        "cddl",
        "1.1 1",
    ),
    (
        "eupl",
        "european",
        f"european union public {_LICENSE_PATTERN}",
        "eupl",
        "1.1 1.2",
    ),
    (
        "artistic",
        "artistic",
        f"(perl )?artistic {_LICENSE_PATTERN}(?= {_VERSION_PREFIX}[12])",
        "artistic",
        "1 2",
    ),
    ("afl", "academic", f"academic free {_LICENSE_PATTERN}", "afl", "2.1 3"),
    ("osl", "software", f"open software {_LICENSE_PATTERN}", "osl", "2.1 3"),
    ("lppl", "latex", f"latex project public {_LICENSE_PATTERN}", "lppl", "1.2 1.3"),
    ("ofl", "font", f"(sil )?open font {_LICENSE_PATTERN}", "ofl", "1.1 1"),
    ("apsl", "apple", f"apple public source {_LICENSE_PATTERN}", "apsl", "2"),
    ("cpl", "common", f"common public {_LICENSE_PATTERN}", "cpl", "1"),
    ("ecl", "educational", f"educational community {_LICENSE_PATTERN}", "ecl", "2"),
    ("bsl", "boost", f"boost software {_LICENSE_PATTERN}", "bsl", "1"),
    ("busl", "business", f"business source {_LICENSE_PATTERN}", "busl", "1.1"),
    ("sspl", "server", f"server side public {_LICENSE_PATTERN}", "sspl", "1"),
    ("upl", "permissive", f"universal permissive {_LICENSE_PATTERN}", "upl", "1"),
    ("zpl", "zope", f"zope public {_LICENSE_PATTERN}", "zpl", "2.1"),
    (
        "odbl",
        "database",
        f"open (data commons open )?database {_LICENSE_PATTERN}",
        "odbl",
        "1",
    ),
    ("ogl", "government", f"open government {_LICENSE_PATTERN}", "ogl", "2 3"),
    (
        "cecill",
        "cecill",
        f"cecill (free software )?{_LICENSE_PATTERN}( agreement)?",
        "cecill",
        "2.1 2",
    ),
)

_LICENSE_NAMES = (
    ("mit-0", "mit", f"mit (no attribution|0) {_LICENSE_PATTERN}"),
    ("mit", "mit expat", f"(mit|expat) ({_LICENSE_PATTERN}d?|lizenz)"),
    ("mit", "mit", f"({_LICENSE_PATTERN}( identifier)?|licencia|licensed under) mit"),
    (
        "bsd-2-clause",
        "bsd",
        f"(bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( {_LICENSE_PATTERN})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(bsd (3|three) clause|(3|three) clause bsd|(new|modified|revised) bsd)( {_LICENSE_PATTERN})?",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(bsd (4|four) clause|(4|four) clause bsd)( {_LICENSE_PATTERN})?",
    ),
    (
        "0bsd",
        "0bsd bsd",
        f"(0bsd|bsd zero clause|zero clause bsd)( {_LICENSE_PATTERN})?",
    ),
    ("bsd", "bsd", f"bsd (style )?{_LICENSE_PATTERN}d?"),
    ("isc", "isc", f"(isc {_LICENSE_PATTERN}|{_LICENSE_PATTERN}( identifier)? isc)"),
    (
        "zlib",
        "zlib",
        f"(zlib( libpng)? {_LICENSE_PATTERN}|{_LICENSE_PATTERN}( identifier)? zlib)",
    ),
    (
        "unlicense",
        "unlicense",
        f"(the unlicense|unlicense org|{_LICENSE_PATTERN}( identifier)? unlicense)",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0 commons", "(cc0( 1 0)?|creative commons zero)"),
    ("python-2", "python psf", f"(python software foundation|psf) {_LICENSE_PATTERN}"),
    ("php", "php", f"php {_LICENSE_PATTERN}"),
    ("ruby", "ruby", f"ruby( s)? {_LICENSE_PATTERN}"),
    ("openssl", "openssl", f"openssl {_LICENSE_PATTERN}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE_PATTERN}"),
    ("x11", "x11", f"x11 {_LICENSE_PATTERN}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE_PATTERN}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE_PATTERN}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE_PATTERN}"),
    ("elastic", "elastic", f"elastic {_LICENSE_PATTERN}"),
    ("unicode", "unicode", f"unicode (inc )?{_LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c",
        f"w3c (software|document)( and document)?( notice and)? {_LICENSE_PATTERN}",
    ),
    ("pddl", "dedication", f"public domain dedication (and )?{_LICENSE_PATTERN}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE_PATTERN}"),
    ("cdla", "community", f"community data {_LICENSE_PATTERN} agreement"),
    ("openrail", "openrail", "(creativeml |bigscience )?openrail( m)?"),
    ("free-art", "art", f"(free art {_LICENSE_PATTERN}|licence art libre)"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (work|file|code|text|image) is in the public domain",
    ),
)

_HINTS = (
    ("agpl", "agpl", "(gnu )?agpl"),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
    ("gpl", "gpl", f"(gnu gpl|gpl {_LICENSE_PATTERN}d?)"),
    ("gfdl", "gfdl fdl", "(gfdl|gnu fdl)"),
    ("cc", "commons", f"creative commons {_LICENSE_PATTERN}"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti riservati"),
    (
        "proprietary",
        "proprietary",
        "(proprietary and confidential|confidential and proprietary)",
    ),
)

# Creative Commons conditions, mapped from abbreviation to full name pattern, and their valid combinations.
_CC_CONDITIONS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives|ative works)",
}
_CC_COMBINATIONS = (("nc", "sa"), ("nc", "nd"), ("nc",), ("sa",), ("nd",), ())


def _creative_commons_signatures() -> Iterator[Signature]:
    for conditions in _CC_COMBINATIONS:
        abbrev = " ".join(["by", *conditions])
        name_pattern = " ".join(["attribution", *map(_CC_CONDITIONS.get, conditions)])
        label = "-".join(["cc", "by", *conditions])
        yield Signature(
            label,
            "creativecommons",
            f"creativecommons org licenses {abbrev} [1-4] [05]",
            WORDING,
        )
        yield Signature(
            label,
            "attribution",
            f"creative commons {name_pattern}( [1-4] [05])?",
            VERSIONED,
        )
        yield Signature(
            label,
            "attribution",
            f"{name_pattern} [1-4] [05] (international|unported|generic)",
            VERSIONED,
        )
        yield Signature(label, "cc", f"cc {abbrev} [1-4] [05]", VERSIONED)
        yield Signature(label, "cc", f"cc {abbrev}", NAMED if conditions else HINTED)


def _family_signatures() -> Iterator[Signature]:
    publisher = "( as published by the free software foundation)?( either)?"
    for family, keywords, name_pattern, abbrev, versions in _FAMILIES:
        for version in versions.split():
            label = f"{family}-{version}"
            number = version.replace(".", " ") if "." in version else f"{version}( 0)?"
            # Most abbreviations are also ordinary words, so a bare digit after one is not enough to identify a version.
            strict_number = (
                number if "." in version or "gpl" in abbrev else f"{version} 0"
            )
            abbrev_keywords = f"{abbrev} {abbrev}v{version[0]} {abbrev}{version[0]}"
            yield Signature(
                label,
                keywords,
                f"{name_pattern}( {abbrev})?{publisher} {_VERSION_PREFIX}{number}",
                VERSIONED,
            )
            yield Signature(
                label, keywords, f"version {number} of the {name_pattern}", VERSIONED
            )
            yield Signature(
                label,
                abbrev_keywords,
                f"(gnu )?{abbrev}( ?{strict_number}|( version | v | ?v){number})",
                VERSIONED,
            )
        yield Signature(family, keywords, name_pattern, NAMED)


def _all_signatures() -> Iterator[Signature]:
    yield from (Signature(*row, VERSIONED, binding=True) for row in _BINDING_PHRASES)
    yield from _family_signatures()
    yield from _creative_commons_signatures()
    for rows, confidence in (
        (_LICENSE_TEXTS, WORDING),
        (_LICENSE_NAMES, NAMED),
        (_HINTS, HINTED),
    ):
        yield from (Signature(*row, confidence) for row in rows)


SIGNATURES = tuple(
    sorted(_all_signatures(), key=lambda signature: -signature.confidence)
)
"""All signatures in priority order, highest confidence first."""
