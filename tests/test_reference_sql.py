"""Every job with reference SQL returns the same multiset of rows as that SQL."""

import pytest

from marketlake import jobs
from marketlake.sql import reference_sql

from .compare import assert_same_multiset, duck, rows_of_duck, rows_of_spark
from .conftest import data_dir

SQL = reference_sql()

#: Jobs that write hundreds of day folders; they run on the odd tables only here
#: (the lake tests cover them on hand-made rows).
WRITERS = {"backfill_all_days", "resume_backfill", "date_first_layout", "incremental_extract",
           "quarantine_bad_purchase_timestamps", "stream_orders_by_day", "stream_items_by_day",
           "stream_reviews_by_day", "stream_first_day_sellers", "stream_new_entity_counts"}
#: The relational jobs validate a chain of tables and write each; the odd tables
#: carry every kind of dirty row, so they are checked there.
RELATIONAL = {n for n in SQL if n.startswith("contract_")} | {
    "validate_relational_model", "rejected_rows_by_rule", "cascade_rejections"}
CASES = [(n, s) for n in sorted(SQL) for s in ("sf0.01", "odd")
         if not ((n in WRITERS or n in RELATIONAL) and s == "sf0.01")]


@pytest.mark.parametrize("name, scale", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), SQL[name])
    if name.startswith("approx_"):
        # The last column is an estimate; the SQL counts exactly.
        by_key = {row[:-1]: row[-1] for row in want}
        assert sorted(map(repr, by_key)) == sorted(repr(row[:-1]) for row in got)
        assert all(abs(row[-1] - by_key[row[:-1]]) <= 0.05 * by_key[row[:-1]] for row in got)
        return
    assert_same_multiset(got, want, f"{name}@{scale}")
    assert len(df.columns) == len(duck(root).execute(SQL[name]).description)
