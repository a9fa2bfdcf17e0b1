"""SimHash near duplicates by bit-sliced comparison.

A fingerprint has 64 bits, each decided by a majority of the text's shingle
hashes.  Two texts are linked when few bits of their fingerprints differ.

1. Equal fingerprints are one from here on, however many texts share them.
2. The bits are cut into `radius` + 3 parts.  Two linked fingerprints agree on
   at least three of the parts, so they meet in the bucket of one such triple.
3. Buckets of more than BUCKET fingerprints are cut again in the same way by
   their other bits.  That loses no link, and at the largest radius leaves at
   most 2**16 different fingerprints in a bucket, whatever the number of texts.
4. A bucket holds its fingerprints as bit planes: plane b has bit b of 64
   fingerprints in each word.  Distances to one fingerprint are counted for all
   of them at once with carry-save counters of two bits, and a word is abandoned
   as soon as all of its 64 counters are beyond the radius.
5. Connected components over all links give each text its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected_components
from .frames import column, small_side
from .pieces import folding, word_pieces
from .words import WHITE_SPACE

BITS = 64
SEED = 42
#: Differing bits that two counter bits can tell apart.
MAX_RADIUS = 3
#: Parts that linked fingerprints have in common.
COMMON = 3
#: Fingerprints of a bucket beyond which it is cut again.
BUCKET = 1024
#: Planes added to the counters between two looks for words to abandon.
STRIDE = 6

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_FOLD = folding(WHITE_SPACE)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text over its shingles of `words` words, repeats included; 0 without words."""
    ones, n, last = np.zeros(BITS, np.int64), 0, []

    def add(shingles) -> int:
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return len(hashes)

    for piece in word_pieces(text, _FOLD):
        piece = last + piece
        n += add(map(b" ".join, zip(*(piece[k:] for k in range(words)), strict=False)))
        last = piece[max(0, len(piece) - words + 1) :]
    if not n and last:
        n = add([b" ".join(last)])
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return run


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row for each of the 64 bits; word w of a row has that bit of fingerprints 64 w to 64 w + 63."""
    bits = np.zeros((-(-len(prints) // 64) * 64, BITS), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within(planes: np.ndarray, asked: np.ndarray, left: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with fingerprints near the asked one, and a bit for each near one.

    `asked` has a word of equal bits for each plane.  Only fingerprints with a
    bit in `left` count.
    """
    at = np.flatnonzero(left)
    beyond = ~left[at]
    # Counters start so that the first difference above the radius overflows them.
    low, high = (np.full(len(at), _ALL if (MAX_RADIUS - radius) & bit else 0, np.uint64) for bit in (1, 2))
    for first in range(0, len(planes), STRIDE):
        for plane, bit in zip(planes[first : first + STRIDE], asked[first : first + STRIDE], strict=True):
            differs = plane[at] ^ bit
            carry = low & differs
            low ^= differs
            beyond |= high & carry
            high ^= carry
        kept = beyond != _ALL
        if not kept.all():
            at, beyond, low, high = at[kept], beyond[kept], low[kept], high[kept]
            if not len(at):
                break
    return at, ~beyond


def linked(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of positions within the radius that connect all fingerprints which such pairs can connect.

    Each fingerprint is compared with those not reached yet, so a group of n
    gives n - 1 pairs.
    """
    planes = bit_planes(prints)
    left = np.zeros(planes.shape[1] * 64, np.uint8)
    left[: len(prints)] = 1
    left = np.packbits(left, bitorder="little").view("<u8")
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Bits that all share can't differ.
    varying = np.flatnonzero(bits.min(axis=0) != bits.max(axis=0))
    planes, bits = planes[varying], bits[:, varying]
    found = []
    for start in range(len(prints)):
        queue = [start] if left[start // 64] >> np.uint64(start % 64) & np.uint64(1) else []
        if queue:
            left[start // 64] ^= np.uint64(1 << start % 64)
        while queue:
            member = queue.pop()
            at, near = within(planes, np.where(bits[member], _ALL, np.uint64(0)), left, radius)
            if len(at):
                left[at] ^= near
                word, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                reached = (at[word] * 64 + bit).tolist()
                found += zip(repeat(member), reached)
                queue += reached
    return found


def _links(radius: int):
    """Links within each bucket of fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = batch.column(0).flatten().to_numpy(), batch.column(0).offsets.to_numpy()
            offsets = offsets - offsets[0]
            ends = []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                pairs = linked(values[a:b].view(np.uint64), radius)
                if pairs:
                    ends.append(values[a:b][np.array(pairs)])
            ends = np.concatenate(ends) if ends else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["u", "v"])

    return run


def _masks(bits: list[int], radius: int) -> list[list[int]]:
    """The bits of every choice of three among `radius` + 3 parts of the given bits."""
    parts = [part.tolist() for part in np.array_split(np.array(bits, int), radius + COMMON)]
    return [sum(chosen, []) for chosen in combinations(parts, COMMON)]


def _mask_column(bits: list[int]):
    return F.lit(int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0]))


def near_fingerprints(prints: DataFrame, radius: int = MAX_RADIUS) -> DataFrame:
    """(u, v) links that connect the fingerprints of column `print` which differ in at most `radius` bits.

    The fingerprints are different 64-bit numbers.  Not every close pair is
    listed, but any two are connected by the links if close pairs connect them.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius is 0 to {MAX_RADIUS}")
    masks = _masks(list(range(BITS)), radius)
    finer = [_masks([b for b in range(BITS) if b not in mask], radius) for mask in masks]
    bucket = lambda mask: F.struct(_mask_column(mask).alias("mask"), F.col("print").bitwiseAND(_mask_column(mask)).alias("key"))
    keyed = prints.select("print", F.explode(F.array(*map(bucket, masks))).alias("bucket")).select("print", "bucket.*")
    large = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET).select("mask", "key").checkpoint()
    large = small_side(large)
    cut = F.create_map(*[
        c for mask, parts in zip(masks, finer, strict=True) for c in (_mask_column(mask), F.array(*[_mask_column(mask + part) for part in parts]))
    ])
    again = (
        keyed.join(large, ["mask", "key"], "left_semi")
        .select("print", F.explode(cut[F.col("mask")]).alias("mask"))
        .select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
    )
    buckets = keyed.join(large, ["mask", "key"], "left_anti").unionByName(again)
    members = buckets.groupBy("mask", "key").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return members.select("prints").mapInArrow(_links(radius), "u long, v long").distinct()


def simhash_groups(docs: DataFrame, id_col: str, text_col: str, words: int = 3, radius: int = MAX_RADIUS) -> DataFrame:
    """One row per document: its id, its fingerprint as 16 hex digits, and component_id.

    Words are runs of non-white-space characters with A-Z lower-cased.  A text
    with fewer than `words` words is one shingle.  Null, empty and blank texts
    have the fingerprint 0, which is linked like any other.  `component_id` is
    the smallest id reachable over links, the document's own included; rows
    without an id get that of their group, or null if no row there has one.
    """
    texts = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col).cast("string").alias("text"))
    described = texts.mapInArrow(_fingerprints(words), "id long, print long").checkpoint()
    first = described.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(near_fingerprints(first.select("print"), radius))
    grouped = first.join(groups, first.print == groups.node, "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = small_side(grouped.join(smallest, "component").select("print", "component_id").checkpoint())
    return described.join(found, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
