"""The raw marketplace exports and how jobs read them.

Each export is one table, stored as ``{table}.parquet`` or ``{table}.csv``.  Columns bind by name, never by position: a reader
selects the declared columns it needs and passes any others through untouched.
A missing required column fails the read and names the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .csv import csv_scan
from .files import exists

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Declared columns of every export, in their natural order.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", L), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", L),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "buyers": _schema(("customer_id", L), ("location_id", L), ("zip_code_prefix", S), ("city", S), ("state", S)),
    "merchants": _schema(("seller_id", L), ("location_id", L), ("zip_code_prefix", S), ("city", S), ("state", S)),
    "catalog_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
    ),
    "geo_points": _schema(
        ("location_id", L), ("zip_code_prefix", S), ("lat", D), ("lng", D), ("city", S), ("state", S),
    ),
    "category_names": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "lead_contacts": _schema(
        ("mql_id", S), ("first_contact_date", L), ("landing_page_id", L), ("origin", S),
    ),
    "won_deals": _schema(
        ("mql_id", S), ("seller_id", L), ("lead_type", S), ("business_segment", S), ("won_date", L),
    ),
}

#: Arrival times of order rows, as the nightly loads record them; no export, but stored beside them.
LOADS = "order_loads"

#: Columns the daily extraction cannot run without, per export.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id", "customer_id", "order_purchase_timestamp"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "buyers": ("customer_id",),
    "merchants": ("seller_id",),
    "catalog_products": ("product_id",),
    "geo_points": (),
    "category_names": ("product_category_name", "product_category_name_english"),
    "lead_contacts": ("mql_id",),
    "won_deals": ("mql_id", "seller_id"),
}

#: The nine exports the daily extraction loads.
EXTRACTION_SOURCES: tuple[str, ...] = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "buyers",
    "merchants", "catalog_products", "geo_points", "category_names",
)


#: Exports with free text, whose CSV fields may hold line breaks.
FREE_TEXT_EXPORTS = frozenset({"order_reviews"})


class MissingColumnError(ValueError):
    """An export lacks a column the jobs require."""


def require_columns(df: DataFrame, table: str, required: Iterable[str] | None = None) -> DataFrame:
    """Fail, naming the table, when ``df`` lacks any required column (matched by name)."""
    required = REQUIRED_COLUMNS.get(table, ()) if required is None else tuple(required)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"table {table} lacks required column(s): {', '.join(missing)}")
    return df


def conform_export(df: DataFrame, table: str, fill: bool = True) -> DataFrame:
    """Bind an export's columns by name and give declared columns their declared types.

    Declared columns come first in their declared order; extra columns follow,
    untouched.  Declared columns that are absent and not required are added as
    nulls, so later plans can rely on the schema, unless ``fill`` is off.
    """
    require_columns(df, table)
    schema = EXPORT_SCHEMAS.get(table)
    if schema is None:
        return df
    declared = []
    for f in schema.fields:
        if f.name in df.columns:
            cur = df.schema[f.name].dataType
            if cur == f.dataType:
                declared.append(F.col(f.name))
            elif isinstance(cur, T.StringType) and not isinstance(f.dataType, T.StringType):
                # Text exports leave a missing number blank; other malformed text still fails the cast.
                blank = F.trim(F.col(f.name)) == ""
                declared.append(F.when(~blank, F.col(f.name).cast(f.dataType)).alias(f.name))
            else:
                declared.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif fill:
            declared.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extra)


def export_path(source_root: str, table: str) -> str:
    return f"{source_root.rstrip('/')}/{table}.parquet"


def read_export_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export from CSV with its declared types, bound by header name."""
    return conform_export(csv_scan(spark, path, multiline=table in FREE_TEXT_EXPORTS), table)


def read_stored_export(spark: SparkSession, source_root: str, table: str) -> DataFrame:
    """One export exactly as stored: the Parquet file, or else the CSV file with every column as text."""
    csv = f"{source_root.rstrip('/')}/{table}.csv"
    if not exists(spark, export_path(source_root, table)) and exists(spark, csv):
        return csv_scan(spark, csv, multiline=table in FREE_TEXT_EXPORTS)
    return spark.read.parquet(export_path(source_root, table))


def read_export(spark: SparkSession, source_root: str, table: str) -> DataFrame:
    """Read one export lazily, bound by column name."""
    return conform_export(read_stored_export(spark, source_root, table), table)


def read_exports(spark: SparkSession, source_root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    return {t: read_export(spark, source_root, t) for t in tables}


def register_exports(frames: Mapping[str, DataFrame]) -> None:
    """Register each export as a temporary view under its table name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def load_summary(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per export: ``table_name``, ``row_count`` (repeats included) and ``column_count``.

    All counts are computed in a single job: the per-table global counts are
    unioned, and each branch reads no columns at all.
    """
    parts = [
        df.select().groupBy().count().select(
            F.lit(name).alias("table_name"),
            F.col("count").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
