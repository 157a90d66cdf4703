"""Licence recognition by sentences.

A text is cut into sentences, each is normalised, and those that licences are known
to use get an identifier.  Ordered rules then name the licence: a rule matches where
its identifiers follow one another in the text, other known sentences between them
not allowed, unknown text in between allowed.  Longer rules come first, and a sentence
serves one rule only.  Short notices ("licensed under the ...", or an SPDX tag) are read
by the names of licences that follow; without a version there, the name has none.

Licence notices are often wrapped, so a sentence may run over single line breaks; a
notice without a full stop ends with its line.  Null and empty texts have no licence.
Repeated rows are judged each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences that licences and notices use, by identifier, as they are cut: a colon or
# semicolon ends a sentence too.  `*` stands for any words.
SENTENCES = {
    "apache-2.0-header": "* under the apache license version 2.0 the license",
    "apache-2.0-may-not-use": "you may not use this file except in compliance with the license",
    "apache-2.0-copy": "you may obtain a copy of the license at *",
    "apache-2.0-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-2.0-see": "see the license for the specific language governing permissions and limitations under the license",
    "apache-2.0-title": "apache license version 2.0 january 2004 *",
    "mit-0-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files * to permit persons to whom the software is furnished to do so",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files * to deal in the software without restriction *",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied *",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-advertise": "all advertising materials mentioning features or use of this software must display the following acknowledgement *",
    "isc-grant": "permission to use copy modify and * distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and * distribute this software for any purpose with or without fee is hereby granted",
    "zlib-as-is": "this software is provided as is without any express or implied warranty",
    "zlib-liable": "in no event will the authors be held liable for any damages arising from the use of this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license *",
    "unlicense-domain": "this is free and unencumbered software released into the public domain",
    "unlicense-free": "anyone is free to copy modify publish use compile sell or distribute this software *",
    "wtfpl-copies": "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed",
    "gnu-copies": "* everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed",
    "gnu-combine": "notwithstanding any other provision of this license you have permission to link or combine any covered work with a work licensed under version 3 of the gnu * general public license into a single combined work and to convey the resulting work",
    "free-software": "* is free software",
    "no-warranty": "* distributed in the hope that it will be useful but without any warranty",
    "no-implied-warranty": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl-2-subject": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "mpl-1.1-title": "mozilla public license version 1.1 *",
    "mpl-2-title": "mozilla public license version 2.0 *",
    "epl-1.0-title": "eclipse public license v 1.0 *",
    "epl-2.0-title": "eclipse public license v 2.0 *",
    "eupl-1.2-title": "european union public licence v 1.2 *",
    "cddl-1.0-title": "common development and distribution license cddl version 1.0 *",
    "artistic-1.0-intent": "the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control over the development of the package *",
    "artistic-2.0-title": "the artistic license 2.0 *",
    "odbl-1.0-intent": "the open database license odbl is a license agreement intended to allow users to freely share modify and use this database while maintaining this same freedom for others",
    "cc0-1.0-title": "cc0 1.0 universal *",
    "cc0-1.0": "to the extent possible under law * has waived all copyright and related or neighboring rights to this work",
    "all-rights-reserved": "all rights reserved",
}

# Which sequences of sentences make a licence notice.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Apache-2.0", ["apache-2.0-header", "apache-2.0-may-not-use", "apache-2.0-copy", "apache-2.0-as-is", "apache-2.0-see"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT-0", ["mit-0-grant", "mit-as-is"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-as-is", "zlib-liable", "zlib-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-domain", "unlicense-free"]),
    ("Unlicense", ["unlicense-domain"]),
    ("WTFPL", ["wtfpl-copies"]),
    ("Apache-2.0", ["apache-2.0-title", "apache-2.0-header", "apache-2.0-may-not-use", "apache-2.0-copy", "apache-2.0-as-is", "apache-2.0-see"]),
    ("Apache-2.0", ["apache-2.0-title"]),
    ("Apache-2.0", ["apache-2.0-header"]),
    ("MPL-2.0", ["mpl-2-title", "mpl-2-subject"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("MPL-1.1", ["mpl-1.1-title"]),
    ("MPL-2.0", ["mpl-2-subject"]),
    ("EPL-1.0", ["epl-1.0-title"]),
    ("EPL-2.0", ["epl-2.0-title"]),
    ("EUPL-1.2", ["eupl-1.2-title"]),
    ("CDDL-1.0", ["cddl-1.0-title"]),
    ("Artistic-1.0", ["artistic-1.0-intent"]),
    ("Artistic-2.0", ["artistic-2.0-title"]),
    ("ODbL-1.0", ["odbl-1.0-intent"]),
    ("CC0-1.0", ["cc0-1.0-title"]),
    ("CC0-1.0", ["cc0-1.0"]),
    ("proprietary", ["all-rights-reserved"]),
]

# Before the BSD licences these words belong to the copyright line and forbid nothing.
RULES += [(name, ["all-rights-reserved", *rule]) for name, rule in RULES if rule[0] == "bsd-grant"]

# The GNU licences' grant stands in one sentence or is cut before the version; what frames it may be missing.
GNU = [("GPL", "general", ("2", "3")), ("LGPL", "lesser general", ("2.1", "3")), ("LGPL", "library general", ("2",)), ("AGPL", "affero general", ("3",))]
for name, kind, versions in GNU:
    terms = f"{kind.replace(' ', '-')}-terms"
    SENTENCES[terms] = f"you can redistribute it and or modify it under the terms of the gnu {kind} public license as published by the free software foundation"
    for version in versions:
        later, only = f"version-{version}-or-later", f"version-{version}-only"
        SENTENCES[later] = f"* version {version} of the license or at your option any later version"
        SENTENCES[only] = f"version {version} of the license"
        SENTENCES[f"{terms}-{later}"] = f"{SENTENCES[terms]} either version {version} of the license or at your option any later version"
        SENTENCES[f"{terms}-{only}"] = SENTENCES[terms].replace(" as published", f" version {version} as published")
        RULES += [
            (f"{name}-{float(version)}-{end}", [*before, *grant, *after])
            for end, part in (("or-later", later), ("only", only))
            for grant in ([terms, part], [f"{terms}-{part}"])
            for before in (["free-software"], [])
            for after in (["no-warranty", "no-implied-warranty"], [])
        ]

# Whole texts of the GNU licences start with a title and end with the notice to be put in programs.
GNU_TITLES = {
    "GPL-1.0": "general public license version 1 february 1989",
    "GPL-2.0": "general public license version 2 june 1991",
    "GPL-3.0": "general public license version 3 29 june 2007",
    "LGPL-2.0": "library general public license version 2 june 1991",
    "LGPL-2.1": "lesser general public license version 2.1 february 1999",
    "LGPL-3.0": "lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "affero general public license version 3 19 november 2007",
    "GFDL-1.2": "free documentation license version 1.2 november 2002",
    "GFDL-1.3": "free documentation license version 1.3 3 november 2008",
}
for name, title in GNU_TITLES.items():
    SENTENCES[f"{name.lower()}-title"] = f"gnu {title} *"
    start = [f"{name.lower()}-title", "gnu-copies"]
    notices = [rule for notice, rule in RULES if notice == f"{name}-or-later"]
    RULES += [(name, start[:1]), (name, start), *((name, [*start, *combine, *notice]) for notice in notices for combine in ([], ["gnu-combine"]))]

# The Creative Commons licences of version 4 name themselves in the sentence that binds the user.
for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    terms = " ".join({"BY": "attribution", "NC": "noncommercial", "SA": "sharealike", "ND": "noderivatives"}[part] for part in code.split("-"))
    SENTENCES[f"cc-{code.lower()}-4.0"] = f"by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons {terms} 4.0 international public license public license"
    RULES.append((f"CC-{code}-4.0", [f"cc-{code.lower()}-4.0"]))

# Short notices: words such as "licensed under the terms of the", then names of licences.
NOTICE_START = re.compile(
    r"(?<!not )\b(?:(?:licen[sc]ed|released|distributed|available|published|shared|provided|covered)\W+under[^\w<]+"
    r"(?:(?:either|both|of|the|an?|terms|conditions|and)[^\w<]+)*|SPDX-License-Identifier:\W*)",
    re.IGNORECASE,
)
NOTICE_HINT = rb"(?:d|able)[^a-z]+under|spdx"
ASIDE = re.compile(r"<[^<>]*>|\((?!v)[^()]*\)", re.IGNORECASE)  # links and short forms, but not "(version 3)"
VERSION_FIRST = re.compile(r"(version [\d.]+(?: or (?:at your option )?(?:any )?later(?: version)?)?) of the ((?:gnu )?(?:[a-z]+ )*?(?:license|a?l?gpl))\b")
NAME_END = r"(?= licenses?\b|$| (?:or|and|see|as|by|at|which|with|while|but|for|c|copyright)\b)"
VERSION = r"(?: license)? ?(?:version |v ?)?(?P<version>\d(?:\.\d)?)(?![\w.])(?P<later>(?: license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)?(?: only)?"
AND = re.compile(r"(?: licenses?)? (?:or|and)(?: (?:under|terms|of|the|an?))* ")

# Names of licences without and with versions, in the order in which they are tried.
PLAIN_NAMES = {
    "MIT-0": "mit 0|mit no attribution",
    "MIT": "(?:mit|expat)(?: x11| expat)?|x11",
    "ISC": "isc",
    "0BSD": "0bsd|(?:zero|0) clause bsd|bsd zero clause",
    "BSD-2-Clause": "bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd|bsd 2 clause simplified",
    "BSD-3-Clause": "bsd (?:3|three) clause(?: new or revised)?|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
    "BSD-4-Clause": "bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd",
    "BSD": "bsd(?: style)?",
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|zero)(?: (?:version |v)?1.0)?(?: universal)?(?: public domain dedication)?",
    "Unlicense": "(?:the )?unlicense",
    "Zlib": "zlib(?: libpng)?",
    "WTFPL": "wtfpl|do what the fuck you want to public",
}
VERSIONED_NAMES = {
    "AGPL": "(?:gnu )?(?:affero (?:general public license|gpl)|agpl)(?: agpl)?",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) (?:general public license|gpl)|lgpl)(?: lgpl)?",
    "GPL": "(?:gnu )?(?:general public license|gpl)(?: gpl)?",
    "GFDL": "(?:gnu )?(?:free documentation license|gfdl|fdl)",
    "Apache": "apache(?: software)?",
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl",
    "EUPL": "european union public license|eupl",
    "CDDL": "common development and distribution license|cddl",
    "BSL": "boost software license|boost|bsl",
    "Artistic": "artistic",
    "ODbL": "(?:open data commons )?(?:open database license|odbl)",
    "CC": "(?:creative commons|cc)(?P<terms>(?: (?:by|attribution|nc|non ?commercial|sa|share ?alike|nd|no ?deriv(?:ative)?s?(?: works)?))+)",
}
NAMES = [(name, re.compile(f"(?:{words}){NAME_END}")) for name, words in PLAIN_NAMES.items()]
NAMES += [(name, re.compile(f"(?:{words})(?:{VERSION}|{NAME_END})")) for name, words in VERSIONED_NAMES.items()]
CC_TERMS = [("BY", r"by|attribution"), ("NC", r"nc|non ?commercial"), ("SA", r"sa|share ?alike"), ("ND", r"nd|no ?deriv\w*")]

# The point of "v. 2.0" ends no sentence, nor does the colon of a licence tag.
SENTENCE_END = re.compile(r"(?<=[.!?:;])(?<!\b[vV]\.)(?<!License-Identifier:)\s+|\n[ \t#*/;-]*\n")
LINE_START = re.compile(r"\n[ \t#*/;-]*")
NOT_WORD = re.compile(r"[^\w.]+|\.(?!\d)|(?<!\d)\.")


def normalise(sentence: str) -> str:
    """Lower case, with words and version numbers only, one blank apart."""
    return " ".join(NOT_WORD.sub(" ", sentence.lower()).split())


def full_name(name: str, found: re.Match) -> str:
    """A licence's name with the terms and the version that a notice gives."""
    part = found.groupdict()
    if part.get("terms"):
        name = "-".join([name, *(code for code, words in CC_TERMS if re.search(rf"\b(?:{words})\b", part["terms"]))])
    if not part.get("version"):
        return name
    end = ("-or-later" if part["later"] else "-only") if name in ("GPL", "LGPL", "AGPL", "GFDL") else ""
    return f"{name}-{float(part['version'])}{end}"


def named_licences(words: str) -> list[str]:
    """The licences that a text starts with, joined by "or" and "and"."""
    names: list[str] = []
    words = VERSION_FIRST.sub(r"\2 \1", words, count=1) if words.startswith("version") else words
    while found := next(((name, m) for name, pattern in NAMES if (m := pattern.match(words))), None):
        names.append(full_name(*found))
        words = words[found[1].end() :]
        if not (more := AND.match(words)):
            break
        words = words[more.end() :]
    return names


def short_notices(piece: str) -> Iterator[tuple[int, str]]:
    """Place of the line and licence, for each licence that a short notice names."""
    starts = list(NOTICE_START.finditer(piece))
    for k, start in enumerate(starts):
        end = starts[k + 1].start() if k + 1 < len(starts) else len(piece)
        rest = re.sub(r"(?<=\d)\+", " or later", ASIDE.sub(" ", piece[start.end() : end])).replace("icence", "icense")
        # A name may run over the line's end, or other text may follow there.
        for name in named_licences(normalise(rest)) or named_licences(normalise(rest.split("\n")[0])):
            yield piece.rfind("\n", 0, start.start()) + 1, name


@dataclass
class Recogniser:
    """Known sentences and rules, ready to apply."""

    sentences: dict[str, str]
    rules: list[tuple[str, list[str]]]

    def __post_init__(self) -> None:
        self.rules = sorted(self.rules, key=lambda rule: -len(rule[1]))
        self.exact = {text: key for key, text in self.sentences.items() if "*" not in text}
        self.open = [(re.compile(re.escape(text).replace(r"\ \*", "( .*)?").replace(r"\*\ ", "(.* )?")), key) for key, text in self.sentences.items() if "*" in text]
        # A word that each sentence holds tells texts apart that need no closer look.
        self.hints = re.compile("|".join(sorted({re.escape(max(text.replace("*", " ").split(), key=len)) for text in self.sentences.values()})).encode())
        self.near = re.compile(self.hints.pattern + b"|" + NOTICE_HINT)

    def identify(self, sentence: str) -> str | None:
        return self.exact.get(sentence) or next((key for pattern, key in self.open if pattern.fullmatch(sentence)), None)

    def known_sentences(self, text: str) -> list[tuple[int, str, str | None]]:
        """Place and identifier of the known sentences, in order, and the licence that a short notice names."""
        found, at = [], 0
        ends = [*((m.start(), m.end()) for m in SENTENCE_END.finditer(text)), (len(text), len(text))]
        for end, after in ends:
            piece = text[at:end]
            if self.near.search(piece.lower().encode()):
                if key := self.identify(normalise(piece)):
                    found.append((at, key, None))
                else:  # perhaps a notice without a full stop before or after it
                    cuts = [0, *(x for m in LINE_START.finditer(piece) for x in m.span()), len(piece)]
                    lines = ((a, self.identify(normalise(piece[a:b]))) for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                    here = [(at + a, key, None) for a, key in lines if key]
                    here += [(at + a, "short-notice", name) for a, name in short_notices(piece)]
                    found += sorted(here, key=lambda x: x[0])
            at = after
        return found

    def licences(self, text: str) -> list[tuple[str, int, list[str]]]:
        """Licence, place of its first sentence and identifiers, for each rule or short notice that matches."""
        known, out, k = self.known_sentences(text), [], 0
        keys = [key for _, key, _ in known]
        while k < len(keys):
            place, key, named = known[k]
            name, rule = (named, [key]) if named else next(((n, r) for n, r in self.rules if keys[k : k + len(r)] == r), (None, [key]))
            if name:
                out.append((name, place, rule))
            k += len(rule)
        return out


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """One row for each licence notice in a document: ``doc_id``, ``license``,
    ``position`` (characters before it) and ``sentences``, their identifiers in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recogniser = Recogniser(sentences, rules)
        for batch in batches:
            place, found = [], []
            for k, text in enumerate(batch.column(1)):
                raw = text.as_buffer()
                if raw is not None and recogniser.near.search(bytes(raw).lower()):
                    notices = recogniser.licences(bytes(raw).decode("utf-8", "replace"))
                    found += notices
                    place += [k] * len(notices)
            columns = [batch.column(0).take(pa.array(place, pa.int64())), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64()), pa.array([x[2] for x in found], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "position", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, license string, position long, sentences array<string>")
