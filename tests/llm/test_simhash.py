"""SimHash groups against brute force over all pairs; the texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64

from marketlake.llm import simhash
from marketlake.llm.simhash import fingerprint, linked, near_fingerprints, simhash_groups

from .test_operators import ODD, docs, words_of


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest position reachable over all pairs within the radius."""
    group = list(range(len(prints)))
    near = [[bin(a ^ b).count("1") <= radius for b in prints] for a in prints]
    changed = True
    while changed:
        least = [min(group[b] for b in range(len(prints)) if near[a][b]) for a in range(len(prints))]
        changed, group = least != group, least
    return group


def altered(rng, value, flips):
    for b in rng.sample(range(64), flips):
        value ^= 1 << b
    return value


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_fingerprints_match_brute_force(monkeypatch, piece):
    monkeypatch.setattr("marketlake.llm.pieces.PIECE_BYTES", piece)
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one two", "É É É É", "a b c d e f g"]
    texts += [rng.choice([" ", "\t", "  "]).join(words_of(rng, rng.randrange(1, 80))) for _ in range(30)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_links_connect_what_all_pairs_connect(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = np.array(sorted({altered(rng, rng.choice(centres), rng.randrange(7)) for _ in range(300)}), np.uint64)
    pairs = linked(prints, radius)
    values = prints.tolist()
    assert all(bin(values[a] ^ values[b]).count("1") <= radius for a, b in pairs)
    group = components(values, radius)
    assert len(pairs) == len(values) - len(set(group))
    assert all(group[a] == group[b] for a, b in pairs)


@pytest.mark.parametrize("bucket", [3, 1024])
def test_buckets_lose_no_link(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(8)]
    values = sorted({altered(rng, rng.choice(centres), rng.randrange(6)) for _ in range(250)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = [tuple(r) for r in near_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long"), 3).collect()]
    group, at = components(values, 3), {v: k for k, v in enumerate(signed)}
    assert all(bin(values[at[u]] ^ values[at[v]]).count("1") <= 3 for u, v in found)
    parent = list(range(len(values)))
    for _ in values:
        for u, v in found:
            parent[at[u]] = parent[at[v]] = min(parent[at[u]], parent[at[v]])
    assert parent == group


def test_groups_of_documents(spark):
    rng = random.Random(4)
    long = words_of(rng, 900)
    near = [[*long[:k], "other", *long[k + 1 :]] for k in (100, 500)]
    texts = [(30, " ".join(long)), (20, " ".join(near[0])), (10, " ".join(near[1]).upper()), (40, " ".join(words_of(rng, 900))), (50, "")]
    texts += [(k + 100 if k else k, t) for k, t in ODD]
    want = [plain_fingerprint(t) for _, t in texts]
    ids = [k for k, _ in texts]
    group = components(want, 3)
    smallest = [min((i for i, g in zip(ids, group) if g == mine and i is not None), default=None) for mine in group]
    got = simhash_groups(docs(spark, texts), "doc_id", "text").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, f"{p:016x}", s)) for i, p, s in zip(ids, want, smallest))
    assert simhash_groups(docs(spark, []), "doc_id", "text").count() == 0


def test_a_larger_radius_is_refused(spark):
    with pytest.raises(ValueError):
        near_fingerprints(spark.createDataFrame([(1,)], "print long"), 4)
