"""Licence notices in documents, found by conditional compression.

A passage that may be a notice is compressed twice: alone, and with a licence's
wording as a raw zstandard dictionary. Wordings are tried in the order of the share
of bytes they save, until one agrees with the passage word by word. Only those that save nearly
as much are then compared with it, and the closest is reported with the words that
differ. Lines with SPDX identifiers are read as they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.wordhash import utf8

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License{2} "
    "as published by the Free Software Foundation"
)
_LATER = ", either version {} of the License, or (at your option) any later version."

#: Usual wording of licence notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
     "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
     "conditions: The above copyright notice and this permission notice shall be included in all copies or "
     "substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
     "be held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
     "this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
     "subject to the following restrictions"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
     "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
     "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", _GNU.format("program", "General", " version 2") + "."),
    ("GPL-2.0-or-later", _GNU.format("program", "General", "") + _LATER.format("2")),
    ("GPL-3.0-or-later", _GNU.format("program", "General", "") + _LATER.format("3")),
    ("LGPL-2.1-or-later", _GNU.format("library", "Lesser General", "") + _LATER.format("2.1")),
    ("LGPL-3.0-or-later", _GNU.format("program", "Lesser General", "") + _LATER.format("3")),
    ("AGPL-3.0-or-later", _GNU.format("program", "Affero General", "") + _LATER.format("3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
     "License 2.0 which is available at"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
     "to this work."),
    *(
        (f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
        for code, name in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
    ),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]

#: Every notice holds one of these, so a text without them holds none.
CUE = re.compile(
    rb"licen[cs]e|permission\s+(?:is\s+hereby|is\s+granted|to\s+use)|redistribution\s+and\s+use"
    rb"|public\s+domain|waived\s+all\s+copyright",
    re.IGNORECASE,
)
WORD = re.compile(r"[\w.]*\w")
#: Bytes that words are made of. A run ends after 256 of them, more than any word of a notice has.
RUN = re.compile(rb"[\w.\x80-\xff]{1,256}")
#: Share of the best wording's saving from which others are compared with it.
NEARLY = 0.75

_ID = rb"[A-Za-z0-9](?:[\w.+:-]*[\w+])?"
#: A line that names licences by identifier: one, or several with operators between.
TAG = re.compile(rb"(?i:SPDX-License-Identifier):[ \t]*(\(*%b\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*%b\)*)*)" % (_ID, _ID))
#: Its identifiers; what follows WITH is an exception, not a licence.
TAGGED = re.compile(rb"(WITH[ \t]+)?\b(?!(?:AND|OR|WITH)[ \t])(%b)" % _ID)


def words_in(text: str) -> list[str]:
    return WORD.findall(text.lower())


@cache
def _templates() -> list[tuple[str, list[str], Counter, zstandard.ZstdCompressor, list[int]]]:
    """For each notice: licence, words, their counts, compressor that knows it, places of its cues."""
    out = []
    for name, notice in NOTICES:
        words = words_in(notice)
        known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        cues = [len(words_in(notice[: m.start()])) for m in CUE.finditer(notice.encode())]
        out.append((name, words, Counter(words), zstandard.ZstdCompressor(dict_data=known, write_content_size=False), cues))
    return out


def judge(before: list[str], after: list[str], least: float) -> tuple[str, float, list[str], int] | None:
    """The licence whose wording stands around a cue: the words before it, and
    those from it on. Returns licence, share of agreeing words (at least `least`),
    differences, and how many of the words from the cue on the notice takes up.

    Of the wordings that save nearly as much as the first that agrees, the one with
    the most agreeing words less differing ones wins. So a whole notice goes before
    a shorter one that it begins with."""
    alone, ranked = zstandard.ZstdCompressor(write_content_size=False), []
    for name, words, counts, knowing, cues in _templates():
        for cue in cues:
            block = before[len(before) - min(cue, len(before)) :] + after[: len(words) - cue]
            text = " ".join(block).encode()
            saved = 1 - len(knowing.compress(text)) / len(alone.compress(text))
            if saved > 0:
                ranked.append((saved, name, words, counts, block, cue))
    best, top, enough = None, 0, 0.0
    for saved, name, words, counts, block, cue in sorted(ranked, key=lambda r: -r[0]):
        if saved < enough:
            break
        if 2 * (counts & Counter(block)).total() < least * (len(words) + len(block)):
            continue  # no order of the words agrees in enough of them
        same = SequenceMatcher(None, words, block, autojunk=False)
        runs = [m for m in same.get_matching_blocks() if m.size]
        agree = sum(m.size for m in runs)
        share, gain = 2 * agree / (len(words) + len(block)), 3 * agree - len(words) - len(block)
        if share >= least and (best is None or gain > top):
            changed = [
                f"{' '.join(words[a:b])} > {' '.join(block[c:d])}" for kind, a, b, c, d in same.get_opcodes() if kind != "equal"
            ]
            best, top = (name, share, changed, runs[-1].b + runs[-1].size - min(cue, len(before))), gain
            enough = enough or NEARLY * saved
    return best


def words_from(text: bytes, start: int, end: int) -> Iterator[tuple[str, int]]:
    """Words of text[start:end], each with the place where it ends. They are read as
    asked for, so white space between them may be of any length."""
    for run in RUN.finditer(text, start, end):
        part = run[0].decode(errors="surrogateescape")
        for word in WORD.finditer(part):
            yield word[0].lower(), run.start() + len(part[: word.end()].encode(errors="surrogateescape"))


def words_before(text: bytes, start: int, end: int, most: int) -> list[str]:
    """The last words of text[start:end], `most` of them or all."""
    reach = 16 * most
    while True:
        low = max(start, end - reach)
        words = [word for word, _ in words_from(text, low, end)]
        if low == start or len(words) > most:  # the first may be the rest of a word
            return words[-most:]
        reach *= 4


def licences(text: bytes, least: float) -> list[dict]:
    """The notices of one text, in order. Each word belongs to one notice at most,
    and the search goes on right after the last word of a notice."""
    found, upto = [], 0
    most = max(len(words) for _, words, *_ in _templates())
    for cue in CUE.finditer(text):
        if cue.start() < upto:
            continue
        tag = TAG.match(text, max(0, cue.start() - len("SPDX-")))
        if tag:
            for m in TAGGED.finditer(text, tag.start(1), tag.end()):
                if not m[1]:
                    found.append({"license": m[2].decode(), "agreement": 1.0, "differences": [], "at": m.start(2)})
            upto = tag.end()
            continue
        before = words_before(text, upto, cue.start(), most)
        after = list(islice(words_from(text, cue.start(), len(text)), most))
        best = judge(before, [word for word, _ in after], least)
        if best:
            found.append({"license": best[0], "agreement": best[1], "differences": best[2], "at": cue.start()})
            upto = max(cue.end(), after[best[3] - 1][1] if best[3] > 0 else 0)
    return found


def find_licences(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Licence notices in the texts of docs (doc_id, text).

    Returns a row per row: doc_id and notices, an array of license (SPDX
    identifier), agreement (share of words in common with the usual wording, at
    least `least`), differences ("usual > found") and at (byte offset of the
    word that gave it away). Other licences are found by SPDX identifier only. Null
    and empty texts have none, and an empty table gives an empty result. Rows are
    scanned on their own, so repeated rows get equal results.
    """
    notice = pa.struct(
        [("license", pa.string()), ("agreement", pa.float64()), ("differences", pa.list_(pa.string())), ("at", pa.int64())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([licences(t, least) for t in utf8(batch["text"])], pa.list_(notice))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, notices array<struct<license:string,agreement:double,differences:array<string>,at:long>>"
    )
