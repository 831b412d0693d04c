"""License notices found by ordered signature rules.

A text is first reduced to its lower-case words. Keywords then gate the
rules in two steps: texts without any keyword are left at once, and a rule's
pattern runs only over texts that hold its own. Where
detections overlap, the more specific rule wins: one that lies inside the
words of a detection of higher priority is dropped, and so is a general
wording ("licensed under") that a known license's name follows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.spans import match_spans

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose every place counts, with the labels they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: License names as written in notices: label, keyword, name pattern, versions. Names that hold others come first.
FAMILIES = [
    ("apache", "apache", r"apache(?: software)?(?: license| licence)?", ["1 0", "1 1", "2", "2 0"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2", "2 1", "3", "3 0"]),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e", ["2", "2 1", "3", "3 0"]),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[sc]e", ["2", "2 0"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1", "3", "3 0"]),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ["1", "3", "3 0"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "2", "3", "2 0", "3 0"]),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e", ["1", "2", "3", "2 0", "3 0"]),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", ["1 1", "1 2", "1 3"]),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ["1 0", "1 1", "2 0"]),
    ("mpl", " mpl", r"mpl", ["1 0", "1 1", "2", "2 0"]),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ["1 0", "2 0"]),
    ("eupl", "european union", r"european union public licen[sc]e", ["1 0", "1 1", "1 2"]),
    ("cddl", "common development", r"common development and distribution licen[sc]e", ["1 0", "1 1"]),
    ("cpl", "common public", r"common public licen[sc]e", ["1 0"]),
    ("osl", "open software", r"open software licen[sc]e", ["1 0", "2 0", "2 1", "3 0"]),
    ("afl", "academic free", r"academic free licen[sc]e", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("artistic", "artistic", r"artistic licen[sc]e", ["1 0", "2 0"]),
    ("bsl", "boost", r"boost software licen[sc]e", ["1 0"]),
    ("zpl", "zope", r"zope public licen[sc]e", ["1 1", "2 0", "2 1"]),
    ("php", "php", r"php licen[sc]e", ["3 0", "3 01"]),
    ("python", "python", r"python software foundation licen[sc]e", ["2", "2 0"]),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", ["1 0", "1 1"]),
    ("odbl", "open database", r"open (?:data commons open )?database licen[sc]e", ["1 0"]),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-sa", " cc by", r"cc by nc sa", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-nd", " cc by", r"cc by nc nd", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc", " cc by", r"cc by nc", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-sa", " cc by", r"cc by sa", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nd", " cc by", r"cc by nd", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by", "creative commons", r"creative commons attribution", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by", " cc by", r"cc by", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc0", "cc0", r"cc0", ["1 0"]),
]

#: Ways to name the version after a license's name.
VERSION_FORMS = [r" {v}", r" v ?{v}", r" version {v}", r"v?{v}"]

#: Wordings that stand for a license without naming it: label, keyword, pattern, confidence.
WORDINGS = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("mit", " mit ", r"(?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit(?: licen[sc]e)?", 0.95),
    ("mit", " mit ", r"licen[sc]e mit", 0.9),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose", 0.95),
    ("isc", " isc ", r"isc licen[sc]e", 0.9),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 0.95),
    ("bsd", "bsd", r"(?:[234] clause |new |modified |simplified )?bsd(?: [234] clause)?(?: style)? licen[sc]e", 0.9),
    ("bsd", " clause", r"bsd [1234] clause", 0.9),
    ("apache", "apache", r"licensed under the apache licen[sc]e", 0.95),
    ("apache", "apache org", r"www apache org licenses license 2 0", 0.95),
    ("gpl", "gnu", r"redistribute it and or modify it under the terms of the gnu general public licen[sc]e", 0.95),
    ("unlicense", "public domain", r"free and unencumbered software released into the public domain", 0.95),
    ("unlicense", "unlicense", r"(?:the )?unlicense", 0.8),
    ("public-domain", "public domain", r"(?:released into|placed in|dedicated to) the public domain", 0.85),
    ("cc0", "creative commons", r"creative commons zero", 0.9),
    ("zlib", "implied warranty", r"this software is provided as is without any express or implied warranty", 0.85),
    ("zlib", "zlib", r"zlib licen[sc]e", 0.9),
    ("wtfpl", "wtfpl", r"wtfpl", 0.9),
    ("proprietary", "all rights reserved", r"all rights reserved", 0.5),
    ("proprietary", "confidential", r"proprietary and confidential", 0.8),
    ("unknown-license", "licen", r"(?:licensed|released|distributed) under(?: the)?(?: terms of)?", 0.3),
]

#: Characters after a general wording within which a known license's name makes it needless.
NAMED_WITHIN = 60

#: Confidence of a name without a version, and the names among them that also mean something else; these count only
#: where words for licensing stand within so many characters.
BARE = 0.7
AMBIGUOUS = ["apache", "cc-by", "mpl"]
WORDED_WITHIN = 60

#: SPDX identifiers, as they stand in the tag "SPDX-License-Identifier", besides those that the names above cover.
SPDX = """
    0BSD AAL Apache-1.0 Apache-1.1 APSL-2.0 Artistic-1.0 Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause
    BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CECILL-2.1 CECILL-B CECILL-C
    CPAL-1.0 curl ECL-2.0 EFL-2.0 Entessa EUDatagrid Fair FTL HPND ICU IJG Intel IPL-1.0 ISC JSON Libpng
    LPL-1.02 LPPL-1.3c MirOS MIT MIT-0 MS-PL MS-RL MulanPSL-2.0 Multics NASA-1.3 NCSA NGPL Nokia NPOSL-3.0 NTP
    OCLC-2.0 ODC-By-1.0 ODbL-1.0 OFL-1.1 OGTSL OLDAP-2.8 OpenSSL PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0
    QPL-1.0 RPL-1.5 RPSL-1.0 RSCPL Ruby SimPL-2.0 SISSL Sleepycat SPL-1.0 SSPL-1.0 TCL Unlicense UPL-1.0 Vim W3C
    Watcom-1.0 WTFPL X11 Xnet Zend-2.0 Zlib ZPL-2.1
""".split()


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules, most specific first: label, keyword, pattern over space-joined words, confidence.

    An SPDX identifier gives one rule for its tag, where others may stand
    before it. A family gives one rule for each version and way to write it,
    then one for its bare name.
    """
    tags = [(name.lower(), re.sub("[^a-z0-9]", " ", name.lower())) for name in sorted(SPDX, key=len, reverse=True)]
    tagged = [
        (label, "spdx license identifier", rf"{words}(?<= spdx license identifier (?:[a-z0-9 ]{{1,60}} (?:or|and) )?{words})", 1.0)
        for label, words in tags
    ]
    exact = [
        (f"{label}-{v.replace(' ', '.')}", key, name + form.format(v=v), 1.0)
        for label, key, name, versions in FAMILIES
        for v in sorted(versions, key=len, reverse=True)
        for form in VERSION_FORMS
    ]
    bare = [(label, key, name, BARE) for label, key, name, _ in FAMILIES]
    return tagged + exact + [w for w in WORDINGS if w[3] >= 0.5] + bare + [w for w in WORDINGS if w[3] < 0.5]


def _sql(x: str) -> str:
    return "r'" + x + "'"


def _rules_by_key() -> str:
    """SQL for an array with each keyword and the rules that it gates."""
    keyed: dict[str, list[str]] = {}
    for rank, (label, key, p, sure) in enumerate(signature_rules()):
        keyed.setdefault(key, []).append(
            f"named_struct('label', {_sql(label)}, 'pattern', {_sql(rf'(?<= ){p}(?= )')}, 'rank', {rank}, 'sure', {sure}D)"
        )
    return "array({})".format(", ".join(f"named_struct('key', '{k}', 'rules', array({', '.join(rules)}))" for k, rules in keyed.items()))


def gate_words() -> list[str]:
    """Words of which every notice holds one: ``licen`` where a rule's pattern needs it, else the rule's keyword."""
    must = {"licen" if "licen[sc]e" in re.sub(r"\(\?:[^)]*\)\?", "", p) else key for _, key, p, _ in signature_rules()}
    return sorted(k for k in must if not any(o != k and o in k for o in must))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the license notices of every text.

    Adds ``n_words``; ``phrase_places`` (``array<struct<word,label>>``, every
    place of a phrase of ``PHRASES``); and ``notices``
    (``array<struct<first_word,end_word,label,sure>>``, what the signature
    rules found, ends exclusive). A null text counts as an empty one. Repeated
    rows stay repeated; columns of these names are replaced.
    """
    own = {"n_words", "phrase_places", "notices", text_col}
    kept = [c for c in docs.columns if c not in own and not c.startswith("_l_")]
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), NOT_WORD, " "))
    # Lower-casing other letters than A-Z too neither adds nor hides a word of the phrases.
    lines = docs.select(*kept, F.concat(F.lit(" "), F.lower(words), F.lit(" ")).alias("_l_line"))
    gate = " or ".join(f"contains(_l_line, '{k}')" for k in gate_words())
    # Only texts with a keyword keep their words; for others the text is empty.
    lines = lines.select(
        *kept,
        F.expr("if(_l_line = '  ', 0L, cast(octet_length(_l_line) - octet_length(replace(_l_line, ' ', '')) - 1 as bigint))").alias("n_words"),
        F.expr(f"if({gate}, _l_line, '')").alias("_l_text"),
    )
    word_at = "cast(length(substring(_l_text, 1, {at})) - length(replace(substring(_l_text, 1, {at}), ' ', '')) - 1 as bigint)"
    places = []
    for phrase, label in PHRASES.items():
        spans = match_spans("_l_text", f"'(?<= ){phrase}(?= )'")
        places.append(
            f"if(contains(_l_text, ' {phrase} '), transform({spans}, x -> named_struct('word', {word_at.format(at='x.s')}, "
            f"'label', '{label}')), cast(array() as array<struct<word:bigint,label:string>>))"
        )
    found = f"""
        if(_l_text = '', cast(array() as array<struct<s:int,e:int,label:string,rank:int,sure:double>>),
           flatten(transform(flatten(transform(filter({_rules_by_key()}, k -> contains(_l_text, k.key)), k -> k.rules)),
               r -> transform({match_spans("_l_text", "r.pattern")},
                   x -> named_struct('s', x.s, 'e', x.e, 'label', r.label, 'rank', r.rank, 'sure', r.sure)))))
    """
    around = f"substring(_l_text, greatest(x.s - {WORDED_WITHIN}, 0) + 1, x.e - x.s + 2 * {WORDED_WITHIN})"
    clear = f"filter({found}, x -> x.sure != {BARE}D or x.label not in {tuple(AMBIGUOUS)} or {around} rlike 'licen[sc]|creative commons')"
    hits = lines.select(*kept, "n_words", "_l_text", F.expr(f"concat({', '.join(places)})").alias("phrase_places"), F.expr(clear).alias("_l_hits"))
    # Suppression: drop what lies within a detection of higher priority.
    notices = f"""
        transform(
            filter(_l_hits, x -> not exists(_l_hits, y -> y.rank < x.rank and (y.s <= x.s and y.e >= x.e
                or x.label = 'unknown-license' and y.label != x.label and y.s between x.s and x.e + {NAMED_WITHIN}))),
            x -> named_struct('first_word', {word_at.format(at='x.s')}, 'end_word', {word_at.format(at='x.e')} + 1,
                              'label', x.label, 'sure', x.sure))
    """
    return hits.select(*kept, "n_words", "phrase_places", F.expr(notices).alias("notices"))
