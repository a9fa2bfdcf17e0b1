"""Personal data: exact patterns, extended by a skip-chain conditional random field.

E-mail addresses, IP addresses, payment cards and phone numbers that match their
pattern are certain.  Looser candidates (a number without its country code, an
address with spaces around the @ ...) are labelled by a random field over the
whole document: neighbouring candidates and, through skip links, distant ones
that repeat or resemble each other share potentials, and loopy message passing
settles one label per entity.  Certain spans never change; the field only adds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 8
#: Share of loose candidates taken to be no personal data before looking at their links.
_PLAIN = 0.9
_NEAR = 40

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
_LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,3}[0-9]){6,}(?![0-9A-Za-z])")
_LOOSE_EMAIL = re.compile(r"(?<![^\s<(\[])[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){0,4}")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches of local@domain.name, found from the @ so that long words cost linear time."""
    at, free = 0, 0
    while found := _DOMAIN.search(text, at):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start == found.start():
            at = start + 1
            continue
        yield Span(start, found.end(), "email")
        at = free = found.end()


def certain_spans(text: str) -> list[Span]:
    """Non-overlapping pattern matches of each kind, in order of start and kind."""
    if not _ANY.search(text):
        return []
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span(*m.span(), "card"))
    if "+" in text:
        found += [Span(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Candidates that overlap no certain span; `kind` is left empty."""
    matches = [m.span() for m in _LOOSE_NUMBER.finditer(text)]
    if "@" in text or "at)" in text or "at]" in text:
        matches += [m.span() for m in _LOOSE_EMAIL.finditer(text)]
    out, k, free = [], 0, 0
    for start, end in sorted(matches):
        while k < len(taken) and taken[k].end <= start:
            k += 1
        if start >= free and not any(s.start < end and s.end > start for s in taken[k : k + 4]):
            out.append(Span(start, end, ""))
            free = end
    return out


def _feature(text: str) -> str:
    """What the potentials know of a candidate: an address, a dotted quad, or how many digits it has."""
    if "@" in text or "at)" in text or "at]" in text:
        return "@"
    return "quad" if text.count(".") == 3 and text.replace(".", "").isdigit() else str(min(len(_digits(text)), 20))


def _likeness_keys(text: str) -> Iterator[str]:
    """Two candidates that share a key repeat or resemble each other."""
    if _feature(text) == "@":
        bare = re.sub(r"[^a-z0-9]", "", re.sub(r"[\[(](at|dot)[\])]", "", text.lower()))
        yield "@" + bare
        return
    digits = _digits(text)
    yield "end " + digits[-7:]
    half = len(digits) // 2
    yield f"{len(digits)} first {digits[:half]}"
    yield f"{len(digits)} last {digits[half:]}"


def _links(text: str, spans: list[Span]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain links between close neighbours, and skip links along the spans that share a key.

    A loose span is also linked to a certain one with that key, so that many loose
    repeats, each of them unlikely by itself, do not outvote it.
    """
    chain = [(k, k + 1) for k in range(len(spans) - 1) if spans[k + 1].start - spans[k].end <= _NEAR]
    keys = [list(_likeness_keys(text[s.start : s.end])) for s in spans]
    certain = {key: k for k, span in enumerate(spans) if span.kind for key in keys[k]}
    last: dict[str, int] = {}
    skips = set()
    for k, span in enumerate(spans):
        for key in keys[k]:
            if key in last:
                skips.add((last[key], k))
            if not span.kind and key in certain:
                skips.add((min(k, certain[key]), max(k, certain[key])))
            last[key] = k
    return chain, sorted(skips)


class Potentials(NamedTuple):
    """Log-potentials: of the kinds by feature, and of two linked spans by link type."""

    kinds: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts over certain spans: kind by feature, and agreement by link type."""
    seen: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            spans = certain_spans(text or "")
            seen.update((_feature(text[s.start : s.end]), s.kind) for s in spans)
            for name, links in zip(("chain", "skip"), _links(text or "", spans), strict=True):
                seen.update((name, "same" if spans[a].kind == spans[b].kind else "other") for a, b in links)
    keys = list(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array([seen[k] for k in keys], pa.int64())],
        ["feature", "value", "n"],
    )


def fit_potentials(docs: DataFrame, id_col: str, text_col: str) -> Potentials:
    """Learn the potentials piece by piece from the certain spans of all documents."""
    counts = (
        docs.select(column(docs, text_col).cast("string"))
        .mapInArrow(_observe, "feature string, value string, n long")
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    # A few dozen rows: features are digit counts.
    seen = {(r["feature"], r["value"]): r["n"] for r in counts.collect()}
    kinds = {}
    for feature in ["@", "quad", *map(str, range(21))]:
        n = np.array([seen.get((feature, k), 0) + 0.25 for k in KINDS])
        kinds[feature] = np.log(np.concatenate([[_PLAIN], (1 - _PLAIN) * n / n.sum()]))

    def agreement(name: str, same: float, other: float) -> np.ndarray:
        same, other = seen.get((name, "same"), 0) + same, seen.get((name, "other"), 0) + other
        size = len(KINDS) + 1
        table = np.full((size, size), other / (same + other) / (size - 1))
        np.fill_diagonal(table, same / (same + other))
        return np.log(table)

    return Potentials(kinds, agreement("chain", 10, 40), agreement("skip", 49, 1))


def label_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """The certain spans of a text and the spans that the field adds to them."""
    certain = certain_spans(text)
    if not certain:
        return certain, []
    loose = _loose_spans(text, certain)
    if not loose:
        return certain, []
    spans = sorted([*certain, *loose])
    chain, skips = _links(text, spans)
    if not skips:  # neighbours alone never outweigh the share of plain numbers
        return certain, []
    own = np.stack([
        np.where(np.arange(len(KINDS) + 1) == 1 + KINDS.index(s.kind), 0.0, -50.0) if s.kind else potentials.kinds[_feature(text[s.start : s.end])]
        for s in spans
    ])
    links = np.array([*chain, *skips])
    tables = np.stack([potentials.chain] * len(chain) + [potentials.skip] * len(skips))
    source, target = np.concatenate([links, links[:, ::-1]]).T
    tables = np.concatenate([tables, tables])
    reverse = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = (belief[source] - messages[reverse])[:, :, None] + tables
        top = sent.max(axis=1)
        sent = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, messages)
    best = belief.argmax(axis=1)
    return certain, [s._replace(kind=KINDS[b - 1]) for s, b in zip(spans, best, strict=True) if not s.kind and b]


def find_personal_data(docs: DataFrame, id_col: str, text_col: str, potentials: Potentials) -> DataFrame:
    """One row per document: its id, `certain` and `added` spans.

    A span has its kind and its start and end in code points (end exclusive).
    Null and empty texts have no spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    ddl = "array<struct<kind: string, start: int, end: int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [label_spans(text or "", potentials) for text in batch.column(1).to_pylist()]
            columns = [pa.array([[s._asdict() for s in spans[k]] for spans in both], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "certain", "added"])

    texts = docs.select(column(docs, id_col).cast("long").alias(id_col), column(docs, text_col).cast("string"))
    return texts.mapInArrow(run, f"`{id_col}` long, certain {ddl}, added {ddl}")
