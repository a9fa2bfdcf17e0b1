"""CSV scans of raw exports as they leave the shop system.

Quoted fields may hold commas, doubled quotes and line breaks.  A quoted empty
string stays an empty string while a bare empty field is null, and leading or
trailing spaces are kept (they make distinct codes).  Headers bind by
name, and a malformed record fails the scan instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A text no export contains, so that ``""`` is not mistaken for null.
_NULL_SENTINEL = "\u0000<null>\u0000"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some value spans several lines, so that the file can't be split at line ends.

    The line such a value starts on holds an odd number of quotes.
    """
    line = F.regexp_replace("value", r"\r$", "")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not _lines(spark, path).where((quotes % 2 == 1) | line.contains("\r")).isEmpty()


def _line_end(spark: SparkSession, path: str) -> str:
    header = _lines(spark, path).first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV with a header.

    With ``schema`` the columns are checked against the header by name
    (``enforceSchema=False``); without it every column is read as text, which
    keeps leading zeros and timestamp text intact, unless ``infer_types`` asks
    for one more pass over the file that finds the types.  ``multiline`` allows quoted
    line breaks but makes each file a single split, so use it for free text only.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", _NULL_SENTINEL)
        .option("emptyValue", "")
        .option("multiLine", multiline)
        .option("inferSchema", infer_types and schema is None)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if multiline:
        # Left to itself, the reader turns quoted line breaks into \n where records end in \r\n.
        reader = reader.option("lineSep", _line_end(spark, path))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)
