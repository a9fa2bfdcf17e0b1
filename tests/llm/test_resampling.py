"""Importance resampling against a plain version; the texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from marketlake.llm import resampling
from marketlake.llm.resampling import bracket, highest, resample

from .test_operators import ODD, docs, words_of


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[k : k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain_resample(texts, target):
    s, t = (Counter(b for text in side for b in features(text)[1]) for side in ([x for _, x in texts], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    rows = []
    for k, text in texts:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append([k, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {id(r): place for place, r in enumerate(able[: 5 * len(able) // 100], 1)}
    return [(*r[:4], drawn.get(id(r))) for r in rows]


@pytest.mark.parametrize("piece", [11, 1 << 20])
def test_resampling_matches_a_plain_version(spark, monkeypatch, piece):
    monkeypatch.setattr("marketlake.llm.pieces.PIECE_BYTES", piece)
    rng = random.Random(1)
    texts = [(k, rng.choice([" ", ", ", " é-"]).join(words_of(rng, rng.randrange(1, 60), 50)).title()) for k in range(20, 320)]
    texts += [(k + 1000, t) for k, t in ODD if k]
    target = [" ".join(words_of(rng, 40, 20)) for _ in range(15)] + [None, ""]
    got = resample(docs(spark, texts), docs(spark, [(1, t) for t in target]), "doc_id", "text", "text")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_resample(texts, target)))


def test_empty_tables_and_missing_ids(spark):
    none = docs(spark, [])
    assert resample(none, none, "doc_id", "text", "text").count() == 0
    rows = resample(docs(spark, ODD), none, "doc_id", "text", "text").collect()
    assert len(rows) == len(ODD) and all(r["rank"] is None for r in rows)
    alike = docs(spark, [(None, "w " * 30)] * 200)
    assert sorted(r["rank"] for r in resample(alike, none, "doc_id", "text", "text").where("rank is not null").collect()) == list(range(1, 11))


@pytest.mark.parametrize("margin", [0.0, 0.002, 0.3])
def test_the_bracket_holds_the_cutoff(spark, monkeypatch, margin):
    monkeypatch.setattr(resampling, "SKETCH", 8)
    rng = random.Random(2)
    scores = [rng.choice([0, 7, rng.randrange(-500, 500)]) for _ in range(3000)]
    scored = spark.createDataFrame([(k % 700, s) for k, s in enumerate(scores)], "id long, score long").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    for n in (1, 150, 1500, 2999):
        low, high, above = bracket(scored, n, len(scores), margin)
        assert low <= sorted(scores, reverse=True)[n - 1] <= high and above == sum(s > high for s in scores)
        want = sorted(((-s, k % 700) for k, s in enumerate(scores)))[:n]
        assert sorted((-r["score"], r["id"]) for r in highest(scored, n).collect()) == want
