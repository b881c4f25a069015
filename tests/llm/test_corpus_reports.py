"""Phrase mining and the filter audit against plain re-statements; quality scores on held-out labels."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tidepool.llm import collocations as phrases
from tidepool.llm.filter_audit import failure_counts, played_in_all_orders
from tidepool.llm.quality import learn_quality, learn_word_vectors, with_quality

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def strongest_phrases(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    """Every phrase counted, with Python's exact numbers."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for length in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = set()
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= min_count}
        scored = []
        for phrase, a in frequent.items():
            if any(len(longer) > len(phrase) and 100 * n >= 50 * a and phrase in (longer[:-1], longer[1:]) for longer, n in frequent.items()):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("share", [0, 0.3])
def test_collocations(spark, docs, texts, monkeypatch, share):
    """Results do not depend on what the sample proposes, which is nothing at all in one case."""
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
    extra = [(1000 + i, None, "New York, new york new\tYork! a b\x0bc \xffé \x1fz") for i in range(12)]
    rows = [(i, "x" if i % 2 else None, text) for i, text in texts.items()] + extra + extra[:1]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    want = strongest_phrases([row[1:] for row in rows], 5, 300)
    assert any(len(row[2].split()) == 3 for row in want)
    assert {tuple(row) for row in phrases.collocations(table, 5, 300).collect()} == want


def test_collocations_of_no_texts(spark):
    for rows in ([], [(1, None, None), (2, "x", ""), (None, "x", " . ")]):
        assert phrases.collocations(spark.createDataFrame(rows, "doc_id long, lang string, text string")).count() == 0


def audit(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """The filters applied one after the other, for every order."""
    ids_of = defaultdict(list)
    for i, _, text in docs:
        ids_of[text or ""].append(i)
    fails = {}
    for i, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = lang or "", {
            letter for letter, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": re.search(r"[#$%&*|]", text) is not None,
                "E": min(ids_of[text]) < i,
            }.items() if failed
        }
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {part for part, _ in fails.values()}:
            left = {i for i, (of, _) in fails.items() if of == part}
            everyone = set(left)
            for step, letter in enumerate(order, 1):
                failing = {i for i in everyone if letter in fails[i][1]}
                gone, left = left & failing, left - failing
                shapley[part, letter] += len(gone)
                out[part, order, step] = (
                    len(left), len(gone), len(failing - gone), sum(fails[i][1] == {letter} for i in everyone),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                )
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_filter_audit(spark, texts):
    odd = {700: "SHOUT " * 120, 701: "a # b", 702: None, 703: "a # b"}
    rows = [(i, ["x", None, "", "y"][i % 4], text) for i, text in {**texts, **odd}.items()]
    labels = {i: (i % 3 % 2, i % 5 % 2) for i, _, _ in rows if i % 7} | {-5: (1, 1)}
    docs = spark.createDataFrame(rows + rows[:2] + [(None, "x", "no id")], "doc_id long, lang string, text string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(9, None, None)], "doc_id long, quality int, toxic int")
    found = played_in_all_orders(failure_counts(docs, marks)).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == audit(rows, labels)
    assert played_in_all_orders(failure_counts(docs.limit(0), marks)).count() == 0


def test_quality_scores(spark):
    """Made-up prose against made-up junk; labels of held-out rows are not shown to the network."""
    rng = np.random.default_rng(5)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "son") for b in ("", "ra", "ne", "dul")]
    rows = []
    for i in range(900):
        prose = [words[k] for k in rng.integers(0, len(words), rng.integers(20, 90))]
        junk = [word + "$$" for word in prose] if i % 2 else [prose[0]] * len(prose)
        rows.append((i, " ".join(prose if i % 3 else junk), int(i % 3 > 0)))
    odd = [(2000, None, None), (2001, "", 1), (2002, "é", None), (2003, "long " * 900_000, 0), (2003, "again", 0), (None, "no id", 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score int").repartition(4)
    labels = docs.selectExpr("doc_id", "score AS quality").filter("doc_id < 600 OR doc_id >= 2000 OR doc_id IS NULL")
    vectors = learn_word_vectors(docs)
    scored = with_quality(docs, vectors, learn_quality(docs, labels, vectors)).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= row.score <= 1 for row in scored)
    scores = {row.doc_id: row.score for row in scored}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows[600:]]
    assert np.mean(right) > 0.95
    confident = np.mean([abs(scores[i] - label) for i, _, label in rows[600:]])
    assert confident < 0.15


def test_quality_without_labels_or_texts(spark, docs, no_docs):
    vectors = learn_word_vectors(no_docs)
    assert not vectors.any()
    unknown = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), vectors)
    assert with_quality(no_docs, vectors, unknown).count() == 0
    assert {row.score for row in with_quality(docs, vectors, unknown).collect()} == {0.5}
