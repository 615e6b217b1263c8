"""Contamination, repetition, models, licences, packing and the pipeline."""

import os
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from payrisk.llm import license_scan
from payrisk.llm.decontamination import contamination
from payrisk.llm.language_model import score_texts
from payrisk.llm.license_scan import CUE, NOTICES, find_licences, licences
from payrisk.llm.markov import HiddenMarkov
from payrisk.llm.packing import Limits, Packer, pack_documents
from payrisk.llm.quality import fit_quality, quality_score
from payrisk.llm.repetition import repetition_rules
from payrisk.llm.tokens import WordIds

LOWER = {i: i + 32 for i in range(65, 91)}


def test_contamination_finds_every_window(spark, docs, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    items = [(1, texts[31][1][100:400]), (2, "ONE"), (3, None), (4, "--"), (None, texts[7][1]), (1, texts[31][1][100:400])]
    windows = defaultdict(set)
    for i, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(i)
    expected = []
    for i, text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        expected.append((i, len(own), len(hit), sorted(str(f) for f in found if f is not None), bool(hit) and 20 * len(hit) >= len(own)))
    rows = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(e[4] for e in expected) >= 10


def test_contamination_with_empty_sides(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).filter("n_hit > 0 OR contaminated").count() == 0
    assert contamination(no_docs, spark.createDataFrame([(1, "a b")], none.schema)).count() == 0


def test_repetition_rules(docs, no_docs):
    rows = {r.doc_id: r for r in repetition_rules(docs).collect()}
    assert (rows[309].n_words, rows[309].n_repeat_words, rows[309].longest_repeat) == (150, 150, 147)
    assert rows[309].base_failed and not rows[309].kept and rows[307].kept
    assert (rows[302].n_words, rows[302].base_failed, rows[308].n_words, rows[308].word_chars) == (0, True, 1, 70_000)
    assert repetition_rules(no_docs).count() == 0


def test_template_with_a_changing_word_is_rejected(spark):
    # Made-up spam and plain text.
    spam = " ".join(f"buy cheap pills now item{i}" for i in range(40))
    plain = " ".join(f"word{i}" for i in range(160)) + " one two three four then one two three four"
    rows = {r.doc_id: r for r in repetition_rules(spark.createDataFrame([(1, spam), (2, plain)], "doc_id long, text string")).collect()}
    assert (rows[1].n_repeat_words, rows[1].n_covered, rows[1].longest_repeat) == (0, 160, 4)
    assert not rows[1].base_failed and not rows[1].kept
    assert (rows[2].n_repeat_words, rows[2].n_covered) == (0, 8) and rows[2].kept


def test_quality_model_tells_held_out_texts_apart(spark, docs, no_docs):
    rows = [(i, f"plain words number {i} in a calm line" if i % 2 else f"buy$$$ now%%% {i} ###win") for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = fit_quality(made, labels)
    scored = quality_score(made, model).collect()
    assert np.mean([(r.score >= 0.3) == r.doc_id % 2 for r in scored]) > 0.98
    odd = [r.score for r in quality_score(docs, model).collect()]
    assert len(odd) == docs.count() and all(0 <= s <= 1 for s in odd)
    assert quality_score(docs, fit_quality(docs, labels.limit(0))).select("score").distinct().count() == 1
    assert quality_score(no_docs, model).count() == 0


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1, 1, 1], 2).T
    model, said = HiddenMarkov(start, move, emit), np.array([0, 2, 1, 1, 0])
    total = 0.0
    for path in np.ndindex(2, 2, 2):
        p = start[path[0]] * emit[said[0], path[0]]
        for t in (1, 2):
            p *= move[path[t - 1], path[t]] * emit[said[t], path[t]]
        total += p
    assert np.allclose(model.log10_likelihood(said, np.array([0, 3, 5]))[0], np.log10(total))


def test_language_model_counts_and_beats_word_frequency(docs, no_docs, texts):
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "\n"]

    seen = Counter(t for i, text in texts if i is None or i % 5 != 1 for t in tokens(text))
    total, kinds = sum(seen.values()), len(seen)
    rows = score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    by_id = {i: text for i, text in texts}
    for r in rows:
        if r.doc_id is not None:
            own = tokens(by_id[r.doc_id])
            base = sum(log10((seen[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in seen for t in own), total)
            assert abs(r.base_score - base) < 1e-6 * len(own)
    assert sum(r.score for r in rows if not r.learned) > sum(r.base_score for r in rows if not r.learned)
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_licences():
    assert all(CUE.search(notice.encode()) for _, notice in NOTICES)
    for name, notice in NOTICES:
        assert [n["license"] for n in licences(f"Some text.\n{notice}\nMore text.".encode(), 0.8)] == [name]
    changed = licences(b"This work is licensed under the GNU General Public Licence, version 2.", 0.8)
    assert changed[0]["license"] == "GPL-2.0" and changed[0]["differences"] == ["license > licence"]
    assert licences(b"I lost my driving licence on the way home.", 0.8) == []


def test_licence_notices_hold_any_white_space_and_are_chosen_by_compression(monkeypatch):
    gap = " " * 6000
    for name, notice in NOTICES:
        spaced = notice.replace(" ", "\n" + gap)
        assert [n["license"] for n in licences(f"Some text.{gap}{spaced}{gap}More text.".encode(), 0.8)] == [name]

    class Idle:  # saves nothing, whatever it knows
        def compress(self, text):
            return text

    known = [(*entry[:3], Idle(), entry[4]) for entry in license_scan._templates()]
    monkeypatch.setattr(license_scan, "_templates", lambda: known)
    monkeypatch.setattr(license_scan.zstandard, "ZstdCompressor", lambda **_: Idle())
    assert licences(NOTICES[0][1].encode(), 0.8) == []


def test_licence_table(spark):
    rows = [(1, "Released under the MIT License."), (2, None), (3, ""), (None, "SPDX-License-Identifier: ISC"), (1, "Released under the MIT License.")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, notices string")
    found = [(r.doc_id, [n.license for n in r.notices]) for r in find_licences(docs).collect()]
    assert sorted(found, key=repr) == sorted([(1, ["MIT"]), (2, []), (3, []), (None, ["ISC"]), (1, ["MIT"])], key=repr)
    assert find_licences(docs.limit(0)).count() == 0


def test_licences_that_share_a_line():
    text = "Caf\u00e9. Released under the MIT License. Licensed under the Apache License, Version 2.0. \u00c9t\u00e9. Licensed under CC BY 4.0."
    found = licences(text.encode(), 0.8)
    assert [n["license"] for n in found] == ["MIT", "Apache-2.0", "CC-BY-4.0"]
    assert [text.encode()[n["at"] :][:7] for n in found] == [b"License"] * 3


def test_common_notices_as_they_stand_in_source_files():
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer in the
 *    documentation and/or other materials provided with the distribution.
"""
    third = """ * 3. Neither the name of the University nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission.
"""
    end = " * THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    gpl = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# You should have received a copy of the GNU General Public License
# along with this program.  If not, see <https://www.gnu.org/licenses/>."""
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, " \
        "provided that the above copyright notice and this permission notice appear in all copies."
    for text, expected in [
        (bsd + end, ["BSD-2-Clause"]),
        (bsd + third + end, ["BSD-3-Clause"]),
        (gpl.format(":", ",", 3), ["GPL-3.0-or-later"]),
        (gpl.format(";", ";", 2), ["GPL-2.0-or-later"]),
        (isc, ["ISC"]),
        ("// Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;", ["GPL-2.0-only", "MIT"]),
        ("SPDX-License-Identifier: EUPL-1.2. And more", ["EUPL-1.2"]),
    ]:
        assert [n["license"] for n in licences(text.encode(), 0.8)] == expected, text


def test_packing_restores_every_text(docs, no_docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts:
        if i not in (None, 400):  # ids that stand on two rows
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            own = sorted(pieces[i], key=lambda r: r.start)
            assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
            assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(r.length for r in rows[:k]) for k in range(len(rows))]
        size = sum(r.length for r in rows)
        assert size <= 4096 and size & (size - 1) == 0
    assert pack_documents(no_docs).count() == 0


def test_word_ids_are_those_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordIds(file.read())
    texts = ["He said \u201cyes\u201d. And \u201cno\u201d, twice", "\u00abBon\u00bb, wait\u2026. (5 \u20ac) It's IT'S", "\u039f\u0394\u039f\u03a3 \u039f\u0394\u039f\u03a3, H\u0331 J\u030c."]
    texts += ["One.<|endoftext|> <|startoftext|>two <|ENDOFTEXT|>", "bell\x07. a\u00a0b\u2003c. \u0130x Stra\u00dfe!", "don't... 'tis a.b,c!? 12,5% --"]
    for text in texts:
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.text(text.encode()), "<u4").tolist() == expected, text


def test_packer_keeps_all_limits():
    limits = Limits(tokens=64, segments=3, loss_tokens=20)
    packer, rng = Packer(limits), np.random.default_rng(3)
    tokens = rng.integers(0, 150, 200)
    quiet = (tokens * rng.random(200)).astype(int)
    packer.add(np.arange(200), tokens, quiet)
    placed = Counter()
    for pieces in packer.sequences(last=True):
        loss = sum(max(0, start + n - max(start, quiet[i])) for i, start, n in pieces)
        assert sum(p[2] for p in pieces) <= 64 and len(pieces) <= 3 and loss <= 20
        placed.update({i: 0 for i, _, _ in pieces})
        for i, _, n in pieces:
            placed[i] += n
    assert all(placed[i] == tokens[i] for i in range(200))


def test_pipeline_stages_keep_columns_and_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "one two")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    now = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, now, str(tmp_path))
        assert after.dtypes == docs.dtypes
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < packed.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count()
