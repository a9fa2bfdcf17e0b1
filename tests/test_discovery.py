"""Keys and references found in the exports, against plain set arithmetic."""

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from marketlake import jobs
from marketlake.sources.exports import EXPORT_SCHEMAS
from .conftest import data_dir


def columns_of(table, scale):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pydict()


def test_references_match_set_arithmetic(spark):
    values = {(t, c): {v for v in column if v is not None} for t in EXPORT_SCHEMAS for c, column in columns_of(t, "odd").items()}
    kind = {(t, f.name): f.dataType for t, schema in EXPORT_SCHEMAS.items() for f in schema}
    want = {
        (*a, *b, len(values[a]), len(values[a] - values[b])) for a in values for b in values
        if a != b and kind[a] == kind[b] and values[a] and 100 * len(values[a] - values[b]) <= 5 * len(values[a])
    }
    got = jobs.find_export_references(spark, data_dir("odd")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def plain_keys(rows, names):
    shared, total = {}, len(rows)
    for size in range(1, len(names) + 1):
        for s in combinations(range(len(names)), size):
            if total and not any(set(k) < set(s) for k in shared):
                n = sum(k for k in Counter(tuple(r[c] for c in s) for r in rows).values() if k > 1)
                if 100 * n <= 2 * total:
                    shared[s] = n
    return {(",".join(names[c] for c in s), n) for s, n in shared.items()}


def test_keys_match_a_count_of_every_set(spark):
    want = set()
    for t in EXPORT_SCHEMAS:
        columns = columns_of(t, "odd")
        want |= {(t, *k) for k in plain_keys(set(zip(*columns.values(), strict=True)), list(columns))}
    got = jobs.find_export_keys(spark, data_dir("odd")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
