"""Signatures of licence statements, as regular expressions over lower-case words joined by one space.

Every rule belongs to a keyword, the word with which its match begins. Names are written out by hand; the
sentences in which licences are named are few, so they are combined with each name. Of overlapping
detections the one of higher priority stays: a whole statement says more than the name in it.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    keyword: str
    pattern: str
    label: str
    priority: int
    confidence: float


#: The phrases that count as places of their own, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_VERSION = r"(?: (?:version|v) ?| )"
_OR_LATER = r"(?: or (?:any )?later(?: version)?)?"

#: Label, first word of the name, rest of the name. Words that may be missing are optional groups.
NAMES = [
    ("agpl", "gnu", r" affero general public licen[sc]e(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl", "affero", r" general public licen[sc]e(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl", "agpl", r"(?: v?3(?: 0)?)?"),
    ("agpl", "agplv3", r""),
    ("apache", "apache", r"(?: software)? licen[sc]e(?: version)?(?: v?[12](?: [01])?)?"),
    ("apache", "asl", r" 2 0"),
    ("artistic", "artistic", r" licen[sc]e(?: version)?(?: [12](?: 0)?)?"),
    ("beerware", "beerware", r" licen[sc]e"),
    ("blueoak", "blue", r" oak model licen[sc]e(?: 1 0 0)?"),
    ("bsd", "bsd", r"(?: (?:[0234] clause|style))? licen[sc]e"),
    ("bsd", "new", r" bsd licen[sc]e"),
    ("bsd", "simplified", r" bsd licen[sc]e"),
    ("bsd", "modified", r" bsd licen[sc]e"),
    ("bsl", "boost", r" software licen[sc]e(?: version)?(?: 1 0)?"),
    ("busl", "business", r" source licen[sc]e(?: 1 1)?"),
    ("cc0", "cc0", r"(?: 1 0)?(?: universal)?"),
    ("cc0", "creative", r" commons (?:zero|cc0)(?: (?:v?1 0))?"),
    ("cddl", "common", r" development and distribution licen[sc]e(?: 1 [01])?"),
    ("cddl", "cddl", r"(?: 1 [01])?"),
    ("cecill", "cecill", r"(?: [bc])?(?: licen[sc]e)?"),
    ("cpl", "common", r" public licen[sc]e(?: 1 0)?"),
    ("epl", "eclipse", r" public licen[sc]e(?: version)?(?: v?[12] 0)?"),
    ("epl", "epl", r" [12] 0"),
    ("eupl", "european", r" union public licen[sc]e(?: v? ?1 [012])?"),
    ("eupl", "eupl", r"(?: v? ?1 [012])?"),
    ("fdl", "gnu", r" free documentation licen[sc]e(?: version)?(?: 1 [123])?"),
    ("gpl", "gnu", r" general public licen[sc]e(?: version)?(?: v?[123](?: 0)?)?" + _OR_LATER),
    ("gpl", "gnu", r" gpl(?: v?[123](?: 0)?)?"),
    ("gpl", "gpl", r"(?:" + _VERSION + r"[123](?: 0)?)?" + _OR_LATER),
    ("gpl", "gplv2", _OR_LATER),
    ("gpl", "gplv3", _OR_LATER),
    ("isc", "isc", r" licen[sc]e"),
    ("lgpl", "gnu", r" (?:lesser|library) general public licen[sc]e(?: version)?(?: v?[23](?: [01])?)?" + _OR_LATER),
    ("lgpl", "lesser", r" general public licen[sc]e"),
    ("lgpl", "lgpl", r"(?:" + _VERSION + r"[23](?: [01])?)?" + _OR_LATER),
    ("lppl", "latex", r" project public licen[sc]e(?: 1 3c?)?"),
    ("mit", "mit", r"(?: style)? licen[sc]e"),
    ("mit", "expat", r" licen[sc]e"),
    ("mpl", "mozilla", r" public licen[sc]e(?: version)?(?: v?[12] [01])?"),
    ("mpl", "mpl", r" [12] [01]"),
    ("ms-pl", "microsoft", r" public licen[sc]e"),
    ("ms-rl", "microsoft", r" reciprocal licen[sc]e"),
    ("odbl", "open", r" (?:data commons )?(?:open )?database licen[sc]e"),
    ("ofl", "sil", r" open font licen[sc]e(?: version)?(?: 1 1)?"),
    ("ofl", "open", r" font licen[sc]e"),
    ("openssl", "openssl", r" licen[sc]e"),
    ("php", "php", r" licen[sc]e(?: version)?(?: 3 01?)?"),
    ("postgresql", "postgresql", r" licen[sc]e"),
    ("psf", "python", r" software foundation licen[sc]e(?: version)?(?: 2)?"),
    ("sspl", "server", r" side public licen[sc]e"),
    ("unlicense", "unlicense", r""),
    ("upl", "universal", r" permissive licen[sc]e"),
    ("w3c", "w3c", r" software(?: notice and)? licen[sc]e"),
    ("wtfpl", "wtfpl", r""),
    ("zlib", "zlib", r"(?: libpng)? licen[sc]e"),
    ("zpl", "zope", r" public licen[sc]e(?: [12] [01])?"),
]

#: How a text says that a licence applies: first word, words up to the name, priority, confidence.
STATEMENTS = [
    ("licensed", r" under(?: the)?(?: terms of the)? ", 30, 0.95),
    ("released", r" under(?: the)?(?: terms of the)? ", 30, 0.95),
    ("distributed", r" under(?: the)?(?: terms of the)? ", 30, 0.95),
    ("available", r" under(?: the)?(?: terms of the)? ", 30, 0.9),
    ("covered", r" by(?: the)? ", 25, 0.85),
]

#: Statements that name no licence of the list above.
OTHERS = [
    Rule("all", r"all rights reserved", "proprietary", 20, 0.6),
    Rule("permission", r"permission is hereby granted free of charge to any person obtaining a copy", "mit", 40, 1.0),
    Rule("permission", r"permission to use copy modify and(?: or)? distribute this software", "isc", 40, 0.95),
    Rule("redistribution", r"redistribution and use in source and binary forms with or without modification", "bsd", 40, 1.0),
    Rule("this", r"this is free and unencumbered software released into the public domain", "unlicense", 40, 1.0),
    Rule("this", r"this program is free software you can redistribute it", "gpl", 35, 0.9),
    Rule("this", r"this library is free software you can redistribute it", "lgpl", 35, 0.9),
    Rule("public", r"public domain", "public-domain", 15, 0.5),
    Rule("spdx", r"spdx license identifier", "spdx", 5, 0.5),
]


def _creative_commons() -> list[tuple[str, str, str]]:
    """The six licences by their conditions, spelt out and abbreviated."""
    terms = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?", "sa": "share ?alike"}
    names = []
    for conditions in ("by", "by nc", "by nd", "by sa", "by nc nd", "by nc sa"):
        spelt = " ".join(terms[c] for c in conditions.split())
        label = "cc-" + conditions.replace(" ", "-")
        names += [(label, "creative", f" commons {spelt}(?: [1-4] 0)?(?: international)?(?: licen[sc]e)?"),
                  (label, "cc", f" {conditions}(?: [1-4] 0)?")]
    return names


def rules() -> list[Rule]:
    """All rules: names, statements with each name, machine-readable tags and the rest."""
    found = list(OTHERS)
    for label, first, rest in NAMES + _creative_commons():
        found.append(Rule(first, first + rest, label, 10, 0.8))
        found += [Rule(word, word + between + first + rest, label, priority, confidence) for word, between, priority, confidence in STATEMENTS]
        found.append(Rule("spdx", f"spdx license identifier {first}{rest}", label, 45, 1.0))
    return found


#: No match is longer than this many words.
LONGEST = 24
