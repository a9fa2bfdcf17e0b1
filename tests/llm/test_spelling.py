"""Spelling variants against a comparison of all pairs; the words are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import spelling
from marketlake.llm.spelling import count_words, near_pairs, spelling_variants

from .test_operators import ODD, docs


def edits(word, letters):
    """Every text one inserted, deleted or replaced letter away."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}


def plain_variants(counts):
    letters = set("".join(counts))
    near = {w: (edits(w, letters) & counts.keys()) - {w} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def some_words(rng, n, letters="abcéüz"):
    words = Counter()
    while len(words) < n:
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 11)))
        words[word] = 10 ** rng.randrange(6)
        for other in rng.sample(sorted(edits(word, letters)), 4):
            if other:
                words[other] = 10 ** rng.randrange(6)
    return dict(words)


@pytest.mark.parametrize("block", [16, 2048])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    counts = some_words(random.Random(block), 700) | {"x" * 5000: 3, "x" * 4999 + "y": 40, "x" * 5001: 500}
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    assert set(map(tuple, rows)) == plain_variants(counts)


def test_pairs_within_a_bucket():
    words = sorted(some_words(random.Random(0), 150, "ab"))
    bucket = np.arange(len(words)) % 3
    got = {(words[a], words[b]) for a, b, *_ in near_pairs(words, bucket).T}
    assert got == {(a, b) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and (j - i) % 3 == 0 and b in edits(a, "ab")}


def test_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 3)
    texts = [*ODD, (20, "Straße, ÉTÉ été x9yŁz Zoë×2 don't"), (21, "straße " * 50)]
    want = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert {r["word"]: r["n"] for r in count_words(docs(spark, texts), "text").collect()} == want


def test_no_words(spark):
    assert spelling_variants(count_words(docs(spark, []), "text")).count() == 0
    assert [tuple(r) for r in spelling_variants(spark.createDataFrame([("alone", 2)], "word string, n long")).collect()] == [("alone", None, "alone", 2, 0, None)]
