"""Licence recognition by known sentences and ordered rules.

Sentences end at full stops and the like, and may end at any line end; a sentence that is
known from a licence becomes its identifier, as does a licence named in an SPDX line.  Rules are sequences of identifiers and are tried in order, longest
first, so a full licence text is found as one licence and not as its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.shared_runs import keyed_text

# Sentences of common licences and notices, by identifier.  Case, punctuation and line breaks do not matter;
# {name} stands for up to NAME_WORDS words, such as a copyright holder or the name of a program.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
                 "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
                 "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
                     "the Software.",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                 "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-notice-3": "This project is licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                  "disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of {name} may be used to endorse or promote products derived from this software without specific prior "
                   "written permission.",
    "bsd-endorse-2": "The name of {name} may not be used to endorse or promote products derived from this software without specific prior "
                     "written permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                 "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
                 "version.",
    "lgpl2-free": "This {name} is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public "
            "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
            "version.",
    "lgpl21-free": "This {name} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
            "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
            "version.",
    "lgpl3-free": "This {name} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
            "version.",
    "agpl3-free": "This {name} is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
            "version.",
    "gpl3-notice-later": "This work is licensed under the GNU General Public License, version 3 or later.",
    "lgpl21-notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl3-notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl3-notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0-notice": "This work is dedicated to the public domain under CC0 1.0.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Licence (SPDX name) and the identifiers that state it, in the order of their sentences.
RULES = [
    ("MIT", ("mit-grant", "mit-condition", "mit-as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-2")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-notice-3",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("GPL-3.0-or-later", ("gpl3-notice-later",)),
    ("LGPL-2.0-or-later", ("lgpl2-free",)),
    ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("AGPL-3.0-or-later", ("agpl3-free",)),
    ("LGPL-2.1-only", ("lgpl21-notice",)),
    ("LGPL-3.0-only", ("lgpl3-notice",)),
    ("AGPL-3.0-only", ("agpl3-notice",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("MPL-2.0", ("mpl-notice",)),
]


NAME_WORDS = 40
_WORD = re.compile(r"[A-Za-z0-9]+")


def _known() -> dict[str, list[tuple[list[list[str]], str]]]:
    """Sentences by first word, longest first, as the words between their variable names."""
    found: dict[str, list[tuple[list[list[str]], str]]] = {}
    for name, sentence in sorted(SENTENCES.items(), key=lambda s: -len(s[1])):
        parts = [_WORD.findall(part.lower()) for part in sentence.split("{name}")]
        found.setdefault(parts[0][0], []).append((parts, name))
    return found


_KNOWN = _known()


def _end(words: list[str], at: int, parts: list[list[str]]) -> int | None:
    """Where the sentence that begins at a word ends, if it is the one of these parts."""
    first, *rest = parts
    if words[at:at + len(first)] != first:
        return None
    at += len(first)
    for part in rest:
        at = next((i for i in range(at + 1, at + NAME_WORDS + 1) if words[i:i + len(part)] == part), -1)
        if at < 0:
            return None
        at += len(part)
    return at


def _named(text: str) -> list[tuple[int, str]]:
    """Places and identifiers of the licences that SPDX lines name."""
    found = []
    for line in re.finditer(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", text, re.I):
        operand = True
        for m in re.finditer(r"[()\s]*([^()\s]+)", line[1]):
            word = m[1]
            if operand:
                if not re.fullmatch(r"[A-Za-z0-9][\w.:+-]*", word):
                    break
                if word.upper() not in ("NONE", "NOASSERTION"):
                    found.append((line.start(1) + m.start(1), f"spdx:{word}"))
            elif word.upper() == "WITH":  # an exception follows, which is no licence
                continue
            elif word.upper() not in ("AND", "OR"):
                if not line[1][:m.start(1)].rstrip().upper().endswith("WITH"):
                    break
                continue
            operand = not operand
    return found


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences and of licences in SPDX lines (``spdx:<name>``), in the order of the text."""
    found = _named(text) if "spdx" in text.lower() else []
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]

    def parted(at: int) -> bool:
        """Whether a sentence may end before this word."""
        if at in (0, len(words)):
            return True
        gap = text[spans[at - 1][1]:spans[at][0]]
        return "\n" in gap or "\r" in gap or re.search(r"[.;:!?]\S*\s", gap) is not None

    done = 0
    for at, word in enumerate(words):
        if at >= done and word in _KNOWN:
            for parts, name in _KNOWN[word]:
                end = _end(words, at, parts)
                if end and parted(at) and parted(end):
                    found.append((spans[at][0], name))
                    done = end
                    break
    return [name for _, name in sorted(found)]


def licences_of(ids: list[str]) -> list[str]:
    """Licences whose rules match, in the order of the text; sentences used by one rule serve no other."""
    used = [False] * len(ids)
    found = [(i, name[5:]) for i, name in enumerate(ids) if name.startswith("spdx:")]
    for licence, rule in RULES:
        at = 0
        while at < len(ids):
            places, seek = [], at
            for name in rule:
                seek = next((i for i in range(seek, len(ids)) if ids[i] == name and not used[i]), None)
                if seek is None:
                    break
                places.append(seek)
                seek += 1
            if len(places) < len(rule):
                break
            for i in places:
                used[i] = True
            found.append((places[0], licence))
            at = places[0] + 1
    return list(dict.fromkeys(name for _, name in sorted(found)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [sentence_ids(t.as_py().decode("utf-8", "replace")) if t.is_valid else [] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([licences_of(i) for i in ids], pa.list_(pa.string())), pa.array(ids, pa.list_(pa.string()))],
            ["doc_id", "licences", "sentences"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """For every document: ``doc_id``, ``licences`` (SPDX names in the order of the text) and the known ``sentences``.

    Texts without any word that all known sentences share are passed over.  A null text
    has no licence; repeated rows are scanned each on its own; other columns are ignored.
    """
    hint = F.col("text").cast("string").rlike("(?i)licen[cs]e|permission|redistribut|software|CC0")
    return keyed_text(docs).withColumn("text", F.when(hint, F.col("text"))).mapInArrow(
        _scan, "doc_id long, licences array<string>, sentences array<string>")
