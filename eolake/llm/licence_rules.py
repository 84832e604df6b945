"""Signatures of software, content and data licences.

Patterns are regular expressions over words: a blank stands for whatever separates two words, case does not
count, and a match begins and ends at whole words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# What stands between words, and a word.
BETWEEN = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"

# Kinds of signature in order of priority, with how far each is to be trusted.
KINDS = {"tag": 1.0, "text": 0.95, "notice": 0.9, "link": 0.8, "name": 0.6, "phrase": 0.5}

# Families named by a plain phrase.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# (label, name, identifier, address)
LICENCES = [
    ("gpl-1.0", "(?:gnu )?general public licen[sc]e (?:v|version )?1(?: 0)?", "gpl 1 0", "gnu org licenses (?:old licenses )?gpl 1 0"),
    ("gpl-2.0", "(?:gnu )?general public licen[sc]e (?:v|version )?2(?: 0)?", "gpl 2 0", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "(?:gnu )?general public licen[sc]e (?:v|version )?3(?: 0)?", "gpl 3 0", "gnu org licenses gpl(?: 3 0)?"),
    ("lgpl-2.0", "(?:gnu )?library general public licen[sc]e(?: (?:v|version )?2(?: 0)?)?", "lgpl 2 0", "gnu org licenses old licenses lgpl 2 0"),
    ("lgpl-2.1", "(?:gnu )?lesser general public licen[sc]e (?:v|version )?2 1", "lgpl 2 1", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "(?:gnu )?lesser general public licen[sc]e (?:v|version )?3(?: 0)?", "lgpl 3 0", "gnu org licenses lgpl(?: 3 0)?"),
    ("agpl-3.0", "(?:gnu )?affero general public licen[sc]e(?: (?:v|version )?3(?: 0)?)?", "agpl 3 0", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl-1.3", "(?:gnu )?free documentation licen[sc]e(?: (?:v|version )?1 3)?", "gfdl 1 3", "gnu org licenses fdl(?: 1 3)?"),
    ("apache-1.0", "apache (?:software )?licen[sc]e (?:v|version )?1 0", "apache 1 0", "apache org licenses license 1 0"),
    ("apache-1.1", "apache (?:software )?licen[sc]e (?:v|version )?1 1", "apache 1 1", "apache org licenses license 1 1"),
    ("apache-2.0", "apache (?:software )?licen[sc]e (?:v|version )?2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    ("mit", "(?:the )?(?:mit|expat) (?:x11 )?licen[sc]e", "mit", "opensource org licen[sc]es? mit(?: license)?"),
    ("mit-0", "mit no attribution licen[sc]e", "mit 0", "opensource org licen[sc]es? mit 0"),
    ("x11", "x11 licen[sc]e", "x11", "xfree86 org 3 3 6 copyright2 html"),
    ("bsd-0-clause", "(?:zero|0) clause bsd licen[sc]e", "0bsd", "opensource org licen[sc]es? 0bsd"),
    ("bsd-1-clause", "(?:one|1) clause bsd licen[sc]e", "bsd 1 clause", "opensource org licen[sc]es? bsd 1 clause"),
    ("bsd-2-clause", "(?:(?:two|2) clause|simplified|freebsd) bsd licen[sc]e", "bsd 2 clause", "opensource org licen[sc]es? bsd 2 clause"),
    ("bsd-3-clause", "(?:(?:three|3) clause|new|revised|modified) bsd licen[sc]e", "bsd 3 clause", "opensource org licen[sc]es? bsd 3 clause"),
    ("bsd-4-clause", "(?:(?:four|4) clause|original) bsd licen[sc]e", "bsd 4 clause", "directory fsf org wiki license bsd 4clause"),
    ("isc", "isc licen[sc]e", "isc", "opensource org licen[sc]es? isc(?: license(?: txt)?)?"),
    ("mpl-1.0", "mozilla public licen[sc]e (?:v|version )?1 0", "mpl 1 0", "mozilla org mpl 1 0"),
    ("mpl-1.1", "mozilla public licen[sc]e (?:v|version )?1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    ("mpl-2.0", "mozilla public licen[sc]e (?:v|version )?2(?: 0)?", "mpl 2 0", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse public licen[sc]e (?:v|version )?1 0", "epl 1 0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse public licen[sc]e (?:v|version )?2(?: 0)?", "epl 2 0", "eclipse org legal epl (?:2 0|v20)"),
    ("edl-1.0", "eclipse distribution licen[sc]e(?: (?:v|version )?1 0)?", "edl 1 0", "eclipse org org documents edl v10"),
    ("cddl-1.0", "common development and distribution licen[sc]e(?: (?:v|version )?1 0)?", "cddl 1 0", "opensource org licen[sc]es? cddl 1 0"),
    ("cddl-1.1", "common development and distribution licen[sc]e (?:v|version )?1 1", "cddl 1 1", "glassfish java net public cddl gpl 1 1"),
    ("cpl-1.0", "common public licen[sc]e(?: (?:v|version )?1 0)?", "cpl 1 0", "opensource org licen[sc]es? cpl1 0"),
    ("ipl-1.0", "ibm public licen[sc]e(?: (?:v|version )?1 0)?", "ipl 1 0", "opensource org licen[sc]es? ipl 1 0"),
    ("artistic-1.0", "artistic licen[sc]e (?:v|version )?1 0", "artistic 1 0", "opensource org licen[sc]es? artistic 1 0"),
    ("artistic-2.0", "artistic licen[sc]e (?:v|version )?2(?: 0)?", "artistic 2 0", "opensource org licen[sc]es? artistic 2 0"),
    ("bsl-1.0", "boost software licen[sc]e(?: (?:v|version )?1 0)?", "bsl 1 0", "boost org license 1 0(?: txt)?"),
    ("busl-1.1", "business source licen[sc]e(?: (?:v|version )?1 1)?", "busl 1 1", "mariadb com bsl11"),
    ("sspl-1.0", "server side public licen[sc]e(?: (?:v|version )?1)?", "sspl 1 0", "mongodb com licensing server side public license"),
    ("elastic-2.0", "elastic licen[sc]e (?:v|version )?2(?: 0)?", "elastic 2 0", "elastic co licensing elastic license"),
    ("eupl-1.1", "european union public licen[sc]e (?:v|version )?1 1", "eupl 1 1", "joinup ec europa eu software page eupl licence eupl"),
    ("eupl-1.2", "european union public licen[sc]e (?:v|version )?1 2", "eupl 1 2", "joinup ec europa eu collection eupl eupl text eupl 12"),
    ("cecill-2.1", "cecill(?: free software)? licen[sc]e(?: agreement)?(?: (?:v|version )?2 1)?", "cecill 2 1", "cecill info licences licence cecill v2 1 en"),
    ("cecill-b", "cecill b(?: free software)? licen[sc]e(?: agreement)?", "cecill b", "cecill info licences licence cecill b v1 en"),
    ("cecill-c", "cecill c(?: free software)? licen[sc]e(?: agreement)?", "cecill c", "cecill info licences licence cecill c v1 en"),
    ("afl-3.0", "academic free licen[sc]e(?: (?:v|version )?3(?: 0)?)?", "afl 3 0", "opensource org licen[sc]es? afl 3 0"),
    ("osl-3.0", "open software licen[sc]e(?: (?:v|version )?3(?: 0)?)?", "osl 3 0", "opensource org licen[sc]es? osl 3 0"),
    ("ms-pl", "microsoft public licen[sc]e", "ms pl", "opensource org licen[sc]es? ms pl"),
    ("ms-rl", "microsoft reciprocal licen[sc]e", "ms rl", "opensource org licen[sc]es? ms rl"),
    ("ncsa", "(?:university of illinois )?ncsa open source licen[sc]e", "ncsa", "opensource org licen[sc]es? ncsa"),
    ("python-2.0", "python (?:software foundation )?licen[sc]e(?: agreement)?(?: (?:v|version )?2)?", "(?:python|psf) 2 0", "docs python org 3 license(?: html)?"),
    ("php-3.01", "php licen[sc]e(?: (?:v|version )?3 01)?", "php 3 01", "php net license 3 01(?: txt)?"),
    ("ruby", "ruby licen[sc]e", "ruby", "ruby lang org en about license(?: txt)?"),
    ("openssl", "openssl licen[sc]e", "openssl", "openssl org source license(?: html)?"),
    ("zlib", "zlib(?: libpng)? licen[sc]e", "zlib", "zlib net zlib license(?: html)?"),
    ("libpng-2.0", "png reference library licen[sc]e (?:v|version )?2", "libpng 2 0", "libpng org pub png src libpng license(?: txt)?"),
    ("ijg", "independent jpeg group licen[sc]e", "ijg", "dev w3 org cvsweb amaya libjpeg attic readme"),
    ("curl", "curl licen[sc]e", "curl", "curl se docs copyright(?: html)?"),
    ("w3c", "w3c software (?:notice and |and document )?licen[sc]e", "w3c", "w3 org consortium legal 2002 copyright software 20021231"),
    ("unicode", "unicode (?:data files and software )?licen[sc]e(?: agreement)?", "unicode (?:dfs 2016|3 0)", "unicode org (?:copyright|license)(?: html| txt)?"),
    ("ofl-1.1", "(?:sil )?open font licen[sc]e(?: (?:v|version )?1 1)?", "ofl 1 1", "scripts sil org ofl"),
    ("wtfpl", "do what the f[a-z]* you want to public licen[sc]e", "wtfpl", "wtfpl net(?: about)?"),
    ("unlicense", "the unlicense", "unlicense", "unlicense org"),
    ("beerware", "beer ?ware licen[sc]e", "beerware", "people freebsd org phk"),
    ("postgresql", "postgresql licen[sc]e", "postgresql", "postgresql org about licence"),
    ("upl-1.0", "universal permissive licen[sc]e(?: (?:v|version )?1 0)?", "upl 1 0", "opensource org licen[sc]es? upl"),
    ("odbl-1.0", "(?:open data commons )?open database licen[sc]e(?: (?:v|version )?1 0)?", "odbl 1 0", "opendatacommons org licenses odbl(?: 1 0)?"),
    ("odc-by-1.0", "open data commons attribution licen[sc]e(?: (?:v|version )?1 0)?", "odc by 1 0", "opendatacommons org licenses by(?: 1 0)?"),
    ("pddl-1.0", "public domain dedication and licen[sc]e(?: (?:v|version )?1 0)?", "pddl 1 0", "opendatacommons org licenses pddl(?: 1 0)?"),
    ("ogl-uk-3.0", "open government licen[sc]e(?: (?:v|version )?3 0)?", "ogl uk 3 0", "nationalarchives gov uk doc open government licence version 3"),
    ("etalab-2.0", "licence ouverte(?: (?:v|version )?2 0)?", "etalab 2 0", "etalab gouv fr licence ouverte open licence"),
    ("cdla-permissive-2.0", "community data licen[sc]e agreement permissive(?: (?:v|version )?2 0)?", "cdla permissive 2 0", "cdla dev permissive 2 0"),
    ("openrail", "(?:bigscience |creativeml )?(?:open )?responsible ai licen[sc]e", "(?:bigscience |creativeml )?openrail(?: m)?", "licenses ai"),
    ("cc0-1.0", "cc ?0(?: 1 0)?(?: universal)?", "cc0 1 0", "creativecommons org publicdomain zero 1 0"),
]

# Every signature has one of these within it; texts without any are not looked at further.
GATES = ("licen", "http", "cc", "commons", "permi", "software", "domain", "serv", "vorbehalten")

# Sentences that a licence's own text or notice has.
SENTENCES = [
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[sc]e"),
    ("agpl-3.0", "you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e"),
    ("apache-2.0", "you may not use this file except in compliance with the licen[sc]e"),
    ("apache-2.0", "distributed under the licen[sc]e is distributed on an as is basis"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public licen[sc]e version 1 1"),
    ("epl-2.0", "made available under the terms of the eclipse public licen[sc]e 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "(?:dedicated to|placed in|released into|in) the public domain"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "this font software is licensed under the sil open font licen[sc]e"),
    ("cc-by", "(?:licensed|available) under a creative commons attribution (?:[0-9] [0-9] )?(?:international |unported )?licen[sc]e"),
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "tous droits réservés"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
]

# Licence parts and versions of Creative Commons, with the long names of the parts.
COMMONS = ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
COMMONS_PARTS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s"}

GRANT = "(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"


class Rule(NamedTuple):
    """A signature: `number` orders rules of one priority, `keyword` stands in every lower-case text it can match.

    All `runs` stand in such a text once single blanks separate its words.
    """

    number: int
    priority: int
    kind: str
    label: str
    keyword: str
    pattern: str
    runs: list[str]


def compiled(words: str) -> str:
    """The pattern over words as a regular expression over text."""
    # A blank that may be missing stands for any separator, or none.
    pattern = words.replace(" ?", f"{BETWEEN}*").replace(" ", f"{BETWEEN}+")
    return f"(?i)(?<!{WORD})(?:{pattern})(?!{WORD})"


def pieces(words: str) -> list[str]:
    """Parts of words that every match of the pattern has."""
    while (fewer := re.sub("\\([^()]*\\)[?*]?", " * ", words)) != words:
        words = fewer
    found = [re.match("\\w*", piece)[0] for piece in re.sub("\\w[?*]", "*", words.replace(" ?", " ")).split()]
    return [piece for piece in found if piece]


def runs(words: str) -> list[str]:
    """Stretches of plain text that every match of the pattern has, longest first."""
    while (fewer := re.sub("\\([^()]*\\)[?*]?", "|", words)) != words:
        words = fewer
    plain = re.split("\\[[^]]*\\][?*]?|[^|][?*]|[|]", words)
    return sorted({run for run in plain if run.strip()}, key=lambda run: (-len(run), run))


def keyword(words: str) -> str:
    """The most telling piece of a pattern: the longest that is not the word licence."""
    return max(pieces(words), key=lambda piece: (not piece.startswith("licen") and len(piece) > 1, len(piece)))


def commons() -> list[tuple[str, str, str, str]]:
    """Licences of Creative Commons, each under its short and its long name."""
    found = []
    for parts in COMMONS:
        long_name = " ".join(COMMONS_PARTS[part] for part in parts.split())
        for version in COMMONS_VERSIONS:
            number = version.replace(".", " ")
            label = f"cc {parts} {version}".replace(" ", "-")
            link = f"creativecommons org licenses {parts} {number}"
            found.append((label, f"cc {parts} {number}", f"cc {parts} {number}", link))
            found.append((label, f"creative commons {long_name} {number}(?: international| unported)?", "", ""))
    return found


def rules() -> list[Rule]:
    """All signatures, most trusted kinds first."""
    found = []
    for label, name, tag, link in LICENCES + commons():
        found += [("notice", label, f"{GRANT}{name}", keyword(name)), ("name", label, name, keyword(name))]
        if tag:
            tag = f"spdx licen[sc]e identifier {tag}(?: only| or later)?"
            found += [("tag", label, tag, "identifier"), ("link", label, f"https? (?:www )?{link}", keyword(link))]
    found += [("text", label, words, keyword(words)) for label, words in SENTENCES]
    found += [("phrase", label, words, keyword(words)) for label, words in PHRASES.items()]
    kinds = list(KINDS)
    found.sort(key=lambda rule: kinds.index(rule[0]))
    return [
        Rule(number, kinds.index(kind) + 1, kind, label, word, compiled(words), runs(words))
        for number, (kind, label, words, word) in enumerate(found)
    ]
