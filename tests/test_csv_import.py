"""CSV files of unknown schema become typed tables that hold the same values."""

import pytest

from marketlake.plans.csv_import import import_csv_exports

# Made-up rows for the test, records apart by |: a quoted comma, doubled quotes, line breaks of
# both kinds inside values, outer spaces, "" beside a bare empty field, and codes with leading zeros.
ROWS = (
    'zip,flag,whole,number,huge,note,nothing|'
    '01037,TRUE,-5,1.50,9223372036854775808,"a, ""b""",|'
    '20000,false,,1e3,1,"two\r\nlines\nand\rmore",|'
    '30000,,9223372036854775807,-7,2," x ",|'
    '40000,true,0,,3,"",'
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("mark", ["", "﻿"])
def test_values_and_types_survive(spark, tmp_path, line_end, mark):
    (tmp_path / "t.csv").write_bytes((mark + ROWS.replace("|", line_end)).encode())
    report = {r.column_name: tuple(r)[2:] for r in import_csv_exports(spark, str(tmp_path), ["t"], str(tmp_path / "typed")).collect()}
    assert report == {
        "zip": ("string", 4, 0, 20),
        "flag": ("boolean", 4, 1, None),
        "whole": ("bigint", 4, 1, None),
        "number": ("double", 4, 1, None),
        "huge": ("double", 4, 0, None),
        "note": ("string", 4, 0, 28),
        "nothing": ("string", 4, 4, 0),
    }
    rows = {r.zip: r for r in spark.read.parquet(str(tmp_path / "typed" / "t.parquet")).collect()}
    assert [rows[z].note for z in sorted(rows)] == ['a, "b"', "two\r\nlines\nand\rmore", " x ", ""]
    assert [rows[z].whole for z in sorted(rows)] == [-5, None, 2**63 - 1, 0]
    assert [rows[z].flag for z in sorted(rows)] == [True, False, None, True]


def test_a_file_without_rows(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n")
    report = import_csv_exports(spark, str(tmp_path), ["t"], str(tmp_path / "typed")).collect()
    assert [tuple(r)[1:] for r in report] == [("a", "string", 0, 0, 0), ("b", "string", 0, 0, 0)]
    assert spark.read.parquet(str(tmp_path / "typed" / "t.parquet")).count() == 0


def test_long_ids_keep_their_digits(spark, tmp_path):
    ids = ["12345678901234567891", "12345678901234567892"]
    (tmp_path / "t.csv").write_text("id,even,sum,long\n" + "\n".join(f"{i},{k * 2**70},{k}.5,{'9' * 50}" for k, i in enumerate(ids)) + "\n")
    report = import_csv_exports(spark, str(tmp_path), ["t"], str(tmp_path / "typed")).collect()
    assert [r["column_type"] for r in report] == ["string", "double", "double", "string"]
    rows = spark.read.parquet(str(tmp_path / "typed" / "t.parquet")).collect()
    assert sorted(r["id"] for r in rows) == ids and sorted(r["even"] for r in rows) == [0.0, 2.0**70]
