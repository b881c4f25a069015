"""The text operators against plain re-statements of what they return."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from tidepool.llm.fingerprint import fingerprint_edits
from tidepool.llm.jaccard_join import Alike, alike_components, without_near_copies
from tidepool.llm.mixing import mix_sources, mixed_documents
from tidepool.llm.substrings import without_repeats

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df) -> dict:
    found = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r[1:] for r in found}


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_duplicates(docs, texts, weak_hash):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[(text or "").translate(LOWER)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    collide = {"content_hash": lambda text: F.char_length(text) % 3} if weak_hash else {}
    assert rows(exact_duplicates(docs, keep="max", **collide)) == want


def test_exact_duplicates_keep_columns_and_repeated_rows(docs, texts):
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({(t or "").translate(LOWER) for t in texts.values()})
    twice = exact_duplicates(docs.union(docs))
    assert twice.filter("group_size % 2 = 1").count() == 0


def test_without_exact_duplicates_goes_by_row(spark):
    """One id with two texts, of which one is a copy, and rows that repeat both id and text."""
    found = [(1, "copy"), (2, "Copy"), (2, "unique"), (3, "again"), (3, "again"), (None, "copy"), (None, "no id"), (None, "no id")]
    kept = without_exact_duplicates(spark.createDataFrame(found, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, "copy"), (2, "unique"), (3, "again"), (None, "no id")])


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 50)])
def test_alike_components(docs, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        found = WORD.findall((text or "").translate(LOWER))
        n = min(words, len(found))
        sets[i] = {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} if n else set()
    parent = {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and top(a) != top(b):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    want = {i: (len(sets[i]), top(i)) for i in texts}
    assert rows(alike_components(docs, Alike(words, percent))) == want


def test_alike_pages_of_two_templates(spark):
    """Made-up pages whose templates differ in one common word, which stands first in the order of n-grams."""
    alike = Alike(words=1, percent=85)
    one, other, *template = sorted((f"common{i}" for i in range(86)), key=lambda word: alike.ngrams(word)[0])
    pages = []
    for i in range(40):
        own = [f"rare{max(i, 1)}x{k}" for k in range(15)]
        pages.append((i, " ".join([other if i % 2 else one, *template, *own])))
    found = rows(alike_components(spark.createDataFrame(pages, "doc_id long, text string"), alike))
    assert found == {i: (100, 0 if i == 1 else i) for i in range(40)}


@pytest.mark.parametrize("window", [35, 5, 70])
def test_without_repeats(docs, texts, window):
    bodies = {i: WORD.findall(text or "") for i, text in texts.items()}
    starts = Counter(tuple(b[k : k + window]) for b in bodies.values() for k in range(len(b) - window + 1))
    want = {}
    for i, body in bodies.items():
        gone = set()
        for k in range(len(body) - window + 1):
            if starts[tuple(body[k : k + window])] > 1:
                gone.update(range(k, k + window))
        want[i] = (len(body), len(gone), " ".join(w for k, w in enumerate(body) if k not in gone))
    assert rows(without_repeats(docs, window)) == want


def test_fingerprints(docs, texts):
    ids = sorted(texts, reverse=True)
    got = rows(fingerprint_edits(docs))
    assert set(got) == set(texts)
    errors = []
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        n_chars, edited_sha, own, other, near_edited, near_next = got[i]
        assert (n_chars, edited_sha) == (len(text), sha(edited))
        assert near_next == 1.0 if own == got[after][2] else 0 <= near_next < 1

        def runs(t):
            w = WORD.findall(t)
            return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

        a, b = runs(text), runs(edited)
        errors.append(abs(near_edited - (len(a & b) / len(a | b) if a | b else 1.0)))
    assert got[9][2] == got[12][2] != got[11][2]
    assert max(errors) < 0.25 and sum(errors) / len(errors) < 0.04


def test_source_mix(docs, texts):
    got = rows(mix_sources(docs, (5, 2, 1), 1.5))
    assert got == rows(mix_sources(docs.repartition(3), (5, 2, 1), 1.5))
    names = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    sizes = {i: len(WORD.findall(text or "")) for i, text in texts.items()}
    totals = Counter()
    for i, n in sizes.items():
        totals[names[i]] += n
    order = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, left = set(), 1.5 * sum(totals.values())
    while True:  # share what is left by weight; whoever exceeds twice its size is full
        level = (left - sum(2 * totals[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 2 * totals[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for i, (size, source_size, target, words) in got.items():
        s = names[i]
        assert (size, source_size) == (sizes[i], totals[s])
        assert target == pytest.approx(2 * totals[s] if s in full else level * weight[s])
        assert words in (0, size, 2 * size)
        taken[s] += words
    largest = {s: max(n for i, n in sizes.items() if names[i] == s) for s in order}
    for s in order:
        assert abs(taken[s] - got[next(i for i in got if names[i] == s)][2]) <= largest[s]
    copies = Counter(r["doc_id"] for r in mixed_documents(docs, (5, 2, 1), 1.5).collect())
    assert all(copies[i] * size == words for i, (size, _, _, words) in got.items() if size)


def test_empty_tables(no_docs):
    for result in (
        exact_duplicates(no_docs), alike_components(no_docs), without_repeats(no_docs, 35), without_near_copies(no_docs),
        fingerprint_edits(no_docs), mix_sources(no_docs, (1,), 1.0), mixed_documents(no_docs, (1,), 1.0),
    ):
        assert result.count() == 0
