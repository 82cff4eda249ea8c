"""Licences named in texts, recognised by their sentences.

A text is cut into sentences, and those that belong to a known licence text
are replaced by their identifiers. Rules then match runs of identifiers, in
the order of the rules; a sentence counts for the first rule that takes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import slices

# Sentences of common licence texts and notices. Case, marks and spacing do not matter.
SENTENCES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions"),
    "mit-inclusion": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software"),
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version"),
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"),
    "reserved": "All rights reserved",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "gpl-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation"),
    "gpl-2-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
        "published by the Free Software Foundation"),
    "lgpl-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation"),
    "version-2-or-later": "either version 2 of the License, or (at your option) any later version",
    "version-2.1-or-later": "either version 2.1 of the License, or (at your option) any later version",
    "version-3-or-later": "either version 3 of the License, or (at your option) any later version",
    "lgpl-3-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version"),
    "agpl-3-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version"),
    "mpl-2-title": "Mozilla Public License Version 2.0",
    # The notice goes on with "v. 2.0"; its sentence ends at the first mark.
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-legal-title": "Creative Commons Legal Code CC0 1.0 Universal",
}

# Creative Commons notices written out in full.
CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
SENTENCES |= {f"cc-{code.lower()}-{article}": f"This work is licensed under {article} Creative Commons {terms} 4.0 "
              "International License" for code, terms in CC_TERMS.items() for article in ("a", "the")}

# Licence and the sentences that establish it, tried from top to bottom.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-title", "mit-grant", "mit-inclusion")),
    ("MIT", ("mit-grant", "mit-inclusion")),
    ("Apache-2.0", ("apache-2-header", "apache-compliance", "apache-copy")),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-or-later", ("gpl-or-later",)),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("GPL-2.0-or-later", ("gpl-terms", "version-2-or-later")),
    ("GPL-3.0-or-later", ("gpl-terms", "version-3-or-later")),
    ("LGPL-2.1-or-later", ("lgpl-terms", "version-2.1-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-terms", "version-3-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-3-or-later",)),
    ("AGPL-3.0-or-later", ("agpl-3-or-later",)),
    ("GPL-2.0-only", ("gpl-2-terms",)),
    ("GPL-2.0-only", ("gpl-2-title",)),
    ("GPL-3.0-only", ("gpl-3-title",)),
    ("LGPL-2.1-only", ("lgpl-2.1-title",)),
    ("LGPL-3.0-only", ("lgpl-3-title",)),
    ("AGPL-3.0-only", ("agpl-3-title",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-legal-title",)),
    *((f"CC-{code}-4.0", (f"cc-{code.lower()}-{article}",)) for code in CC_TERMS for article in ("a", "the")),
    ("All-rights-reserved", ("reserved",)),
)

# A sentence ends at a mark followed by white space, or at a blank line, but not at the short form of a company's kind.
ENDS = re.compile(r"(?<!\bInc)(?<!\bLtd)(?<!\bCorp)(?<!\bCo)[.;!?]+(?=\s|$)|\n[^\S\n]*(?=\n)")
WORDS = re.compile(r"[^\W_]+")
# A clause that names its holder counts like the one that says "the copyright holder".
HOLDER = re.compile(r"^(neither the name of) .+? (nor the names of)\b")
LONGEST_HOLDER = 200


def normalise(sentence: str) -> str:
    """The words of a sentence in lower case, without marks."""
    return " ".join(WORDS.findall(sentence.lower()))


class LicenceMatcher:
    def __init__(self, sentences: dict[str, str], rules: tuple[tuple[str, tuple[str, ...]], ...]) -> None:
        self.known = {normalise(sentence): name for name, sentence in sentences.items()}
        self.first_words = {sentence.split(" ")[0] for sentence in self.known}
        self.longest = max(map(len, self.known), default=0)
        self.rules = rules

    def identifiers(self, text: str) -> list[str]:
        """The known sentences of a text in order; others between them are passed over."""
        found = []
        for sentence in ENDS.split(text):
            lines, at = sentence.split("\n"), 0
            while at < len(lines):
                name, at = self._longest_match(lines, at)
                if name:
                    found.append(name)
        return found

    # A line break may end a sentence without a mark, or only wrap it.
    def _longest_match(self, lines: list[str], at: int) -> tuple[str | None, int]:
        """The longest known sentence that starts with line ``at``, and the line after it."""
        name, after = None, at + 1
        first = WORDS.search(lines[at])
        if first and first[0].lower() in self.first_words:
            words = ""
            for end in range(at, len(lines)):
                words = f"{words} {normalise(lines[end])}".strip()
                if len(words) > self.longest + LONGEST_HOLDER:
                    break
                known = self.known.get(HOLDER.sub(r"\1 the copyright holder \2", words))
                if known:
                    name, after = known, end + 1
        return name, after

    def licences(self, identifiers: list[str]) -> list[str]:
        """Licences by the place of their first sentence; each run of sentences counts once."""
        left, found = list(identifiers), []
        for licence, wanted in self.rules:
            for at in range(len(left) - len(wanted) + 1):
                if tuple(left[at:at + len(wanted)]) == wanted:
                    left[at:at + len(wanted)] = [""] * len(wanted)
                    found.append((at, licence))
        return list(dict.fromkeys(licence for _, licence in sorted(found)))


def find_licences(texts: DataFrame, id_col: str, text_col: str, sentences: dict[str, str] | None = None,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """``id_col, sentences, licences`` of every whole text.

    ``sentences`` lists the known sentences found, in order, and ``licences``
    the licences they establish; both are empty arrays where there are none,
    as for a NULL text.
    """
    known = SENTENCES if sentences is None else sentences

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(known, rules)
        for batch in slices(batches):
            found = [matcher.identifiers(t or "") for t in batch.column(1).to_pylist()]
            names = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, names), pa.array(map(matcher.licences, found), names)],
                names=[id_col, "sentences", "licences"])

    rows = texts.select(F.col(id_col), F.col(text_col).alias("text"))
    empty = F.array(F.lit(""))
    return rows.mapInArrow(run, rows.select(id_col, empty.alias("sentences"), empty.alias("licences")).schema)
