"""Deduplication operators against plain versions of their rules."""

import re
from collections import defaultdict

import pytest

from payrisk.llm import blocks, line_dedup, near_dedup, passage_dedup, substring_dedup

LAST = 1 << 63
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Spread the few test rows over several blocks."""
    for module in (line_dedup, passage_dedup, substring_dedup):
        monkeypatch.setattr(module, "text_blocks", lambda docs, rest=None: blocks.text_blocks(docs, rest, 1 << 14))


def by_order(rows):
    return sorted(((LAST if i is None else i, t or "") for i, t in rows), key=lambda r: (r[0], r[1].encode()))


def same(found, expected):
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_shared_lines_stay_in_the_last_document_only(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in by_order(texts):
        for line in text.split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, text in texts:
        lines, own = (text or "").split("\n"), LAST if i is None else i
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_shared_lines(docs, carry=True).collect()
    same([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found], expected)
    assert sum(e[3] for e in expected) == 7
    assert set(found[0]["rest"].asDict()) == set(docs.columns) - {"doc_id", "text"}


def test_passages_stay_in_the_first_document_only(docs, texts):
    first, expected = {}, []
    for i, text in by_order(texts):
        words = WORD.findall(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for i, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < (LAST if i is None else i):
                gone.update(range(k, k + 13))
        expected.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    found = passage_dedup.remove_repeated_passages(docs).collect()
    same([(r.doc_id, r.text, r.n_words, r.n_removed) for r in found], expected)
    assert sum(e[3] for e in expected) > 300


def test_strings_stay_where_they_start_first(docs, texts):
    seen, expected = set(), []
    for i, text in by_order(texts):
        data, gone = text.encode(), set()
        for k in range(len(data) - 99):
            string = data[k : k + 100]
            if string in seen:
                gone.update(range(k, k + 100))
            seen.add(string)
        spans = sum(k - 1 not in gone for k in gone)
        left = bytes(b for k, b in enumerate(data) if k not in gone)
        expected.append((None if i == LAST else i, left, len(data), len(gone), spans))
    found = substring_dedup.remove_repeated_strings(docs).collect()
    same([(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found], expected)
    assert next(e for e in expected if e[0] == 308)[3] > 69_000


@pytest.mark.parametrize("part, pilots", [(near_dedup.PART_SHINGLES, near_dedup.PILOTS), (300, 1)])
def test_near_duplicates_form_components(docs, texts, monkeypatch, part, pilots):
    """Also where a group is split over many tasks."""
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", part)
    monkeypatch.setattr(near_dedup, "PILOTS", pilots)
    sets = {}
    for i, text in texts:
        if i is not None:
            words = WORD.findall((text or "").translate(LOWER))
            sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_dedup.near_duplicates(docs, words=3, percent=85).collect()
    same([(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found], [(i, len(s), root[i], root[i] == i) for i, s in sets.items()])
    assert root[250] == 200 and root[300] == 3


def test_empty_tables(no_docs):
    for operator in (
        line_dedup.drop_shared_lines,
        passage_dedup.remove_repeated_passages,
        substring_dedup.remove_repeated_strings,
        near_dedup.near_duplicates,
    ):
        assert operator(no_docs).count() == 0
