"""Ready-made jobs over a folder of raw exports.

Every job takes a Spark session and ``source_root``, the folder holding one
``{table}.parquet`` or ``{table}.csv`` per export, and returns a DataFrame.  Jobs that write to the
lake put it under :func:`marketlake.sources.lake.lake_root` and return what they
committed (a manifest, counts or the rows set aside).  Jobs that take a day use
the middle of the purchase-day range unless a day is given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import slicing as S
from .plans import daily as D
from .plans import reports as R
from .plans import sales
from .sources import exports as X
from .sources import lake

ORDER_SOURCES = ("shop_orders", "order_reviews", "order_items", "order_payments", "buyers", "merchants", "catalog_products")


def _read(spark: SparkSession, source_root: str, *tables: str) -> dict[str, DataFrame]:
    return X.read_exports(spark, source_root, tables)


def middle_purchase_day(orders: DataFrame) -> _dt.date:
    """The day halfway between the first and the last purchase day (rounded down)."""
    row = S.dated_orders(orders).agg(F.min(S.DAY).alias("lo"), F.max(S.DAY).alias("hi")).first()
    if row is None or row.lo is None:
        raise ValueError("no dated orders")
    return row.lo + _dt.timedelta(days=(row.hi - row.lo).days // 2)


def first_order_day_from(orders: DataFrame, day: _dt.date) -> _dt.date:
    """The first purchase day on or after ``day`` that has an order."""
    row = S.dated_orders(orders).where(F.col(S.DAY) >= F.lit(day)).agg(F.min(S.DAY).alias("d")).first()
    return row.d


# --------------------------------------------------------------------------- daily datasets


def orders_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Every dated order row with its purchase day."""
    return D.orders_by_day(X.read_export(spark, source_root, "shop_orders"))


def reviews_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Reviews filed under the purchase day of their order."""
    s = _read(spark, source_root, "shop_orders", "order_reviews")
    return D.child_by_day(s["shop_orders"], s["order_reviews"])


def items_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines filed under the purchase day of their order."""
    s = _read(spark, source_root, "shop_orders", "order_items")
    return D.child_by_day(s["shop_orders"], s["order_items"])


def payments_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Payments filed under the purchase day of their order."""
    s = _read(spark, source_root, "shop_orders", "order_payments")
    return D.child_by_day(s["shop_orders"], s["order_payments"])


def orders_of_new_customers(spark: SparkSession, source_root: str) -> DataFrame:
    """Dated orders placed on their customer's first purchase day."""
    return D.orders_of_new_customers(X.read_export(spark, source_root, "shop_orders"))


def first_day_customers(spark: SparkSession, source_root: str) -> DataFrame:
    """The customers dataset: buyer records on their first purchase day, once per order."""
    s = _read(spark, source_root, "shop_orders", "buyers")
    return D.first_day_records(S.dated_orders(s["shop_orders"]), "customer_id", s["buyers"])


def items_of_new_sellers(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines sold on their seller's first selling day."""
    s = _read(spark, source_root, "shop_orders", "order_items")
    return D.items_of_new(s["shop_orders"], s["order_items"], "seller_id")


def first_day_sellers(spark: SparkSession, source_root: str) -> DataFrame:
    """The sellers dataset: merchant records on their first selling day, once per line."""
    s = _read(spark, source_root, "shop_orders", "order_items", "merchants")
    items = D.child_by_day(s["shop_orders"], s["order_items"])
    return D.first_day_records(items, "seller_id", s["merchants"])


def items_of_new_products(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines sold on their product's first selling day."""
    s = _read(spark, source_root, "shop_orders", "order_items")
    return D.items_of_new(s["shop_orders"], s["order_items"], "product_id")


def first_day_products(spark: SparkSession, source_root: str) -> DataFrame:
    """The products dataset: product records on their first selling day, once per line."""
    s = _read(spark, source_root, "shop_orders", "order_items", "catalog_products")
    items = D.child_by_day(s["shop_orders"], s["order_items"])
    return D.first_day_records(items, "product_id", s["catalog_products"])


def daily_products_sold(spark: SparkSession, source_root: str) -> DataFrame:
    """Product records of every line sold, new or not, under the line's purchase day."""
    s = _read(spark, source_root, "shop_orders", "order_items", "catalog_products")
    items = D.child_by_day(s["shop_orders"], s["order_items"])
    return S.with_dimension(items, s["catalog_products"], "product_id")


def orders_before_day(spark: SparkSession, source_root: str, day: _dt.date | None = None) -> DataFrame:
    """Orders purchased strictly before ``day`` (default: the middle purchase day)."""
    orders = X.read_export(spark, source_root, "shop_orders")
    return S.orders_before_day(orders, day or middle_purchase_day(orders))


def orders_on_day(spark: SparkSession, source_root: str, day: _dt.date | None = None) -> DataFrame:
    """Orders purchased on ``day`` (default: the middle purchase day), columns unchanged."""
    orders = X.read_export(spark, source_root, "shop_orders")
    return S.orders_on_day(orders, day or middle_purchase_day(orders))


def orders_through_day(spark: SparkSession, source_root: str, day: _dt.date | None = None) -> DataFrame:
    """Orders purchased on or before ``day`` (default: the middle purchase day)."""
    orders = X.read_export(spark, source_root, "shop_orders")
    return S.orders_through_day(orders, day or middle_purchase_day(orders))


def history_items(spark: SparkSession, source_root: str, day: _dt.date | None = None) -> DataFrame:
    """Lines of orders purchased before ``day`` (default: the middle purchase day)."""
    s = _read(spark, source_root, "shop_orders", "order_items")
    orders = s["shop_orders"]
    return S.history_items(s["order_items"], orders, day or middle_purchase_day(orders))


def distinct_order_days(spark: SparkSession, source_root: str) -> DataFrame:
    """Sorted purchase days with at least one order, the null day first when present."""
    return S.distinct_order_days(X.read_export(spark, source_root, "shop_orders"))


def purchase_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """Every order's purchase text parsed to a zone-less timestamp and its day."""
    return S.purchase_times(X.read_export(spark, source_root, "shop_orders"))


def dataset_day_paths(spark: SparkSession, source_root: str) -> DataFrame:
    """Object keys of every dataset slice in the dataset-first and day-first layouts."""
    return R.dataset_day_paths(X.read_export(spark, source_root, "shop_orders"))


def first_seen_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """First purchase day of every customer, seller and product ever bought."""
    return R.first_seen_dates(_read(spark, source_root, "shop_orders", "order_items", "buyers", "merchants", "catalog_products"))


def new_entity_counts_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders per day and customers, sellers and products first seen that day."""
    return R.new_entity_counts_by_day(_read(spark, source_root, "shop_orders", "order_items", "buyers", "merchants", "catalog_products"))


def orphan_children_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Child rows whose reference finds no parent, per reference."""
    tables = sorted({t for ref in R.REFERENCES for t in (ref[0], ref[2])})
    return R.orphan_children_report(_read(spark, source_root, *tables))


def approx_distinct_buyers_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders per day and an estimate of distinct buyers that day."""
    return R.approx_distinct_buyers_by_day(X.read_export(spark, source_root, "shop_orders"))


def approx_key_cardinality(spark: SparkSession, source_root: str) -> DataFrame:
    """Row counts, non-null counts and estimated distinct values of key columns."""
    tables = sorted({t for t, _ in R.PROFILED_COLUMNS})
    return R.approx_key_cardinality(_read(spark, source_root, *tables))


def load_sources(spark: SparkSession, source_root: str) -> DataFrame:
    """Read the nine exports by column name, register them as views and count them."""
    frames = {t: X.conform_export(X.read_stored_export(spark, source_root, t), t, fill=False) for t in X.EXTRACTION_SOURCES}
    X.register_exports(frames)
    return X.load_summary(frames)


def import_csv_exports(spark: SparkSession, source_root: str) -> DataFrame:
    """Type the nine CSV exports by their values and store them where every job can read them."""
    from .plans.csv_import import import_csv_exports as load

    return load(spark, source_root, X.EXTRACTION_SOURCES, imported_root(spark, source_root))


def imported_root(spark: SparkSession, source_root: str) -> str:
    """The folder of typed tables that :func:`import_csv_exports` fills."""
    return lake_root_for(spark, source_root) + "/imported"


# --------------------------------------------------------------------------- lake writers


def backfill_all_days(spark: SparkSession, source_root: str) -> DataFrame:
    """Rebuild the whole daily lake; returns the manifest."""
    return D.backfill_all_days(spark, _read(spark, source_root, *ORDER_SOURCES), lake_root_for(spark, source_root))


def resume_backfill(spark: SparkSession, source_root: str) -> DataFrame:
    """Finish an interrupted backfill (or run one); returns the manifest."""
    return D.backfill_all_days(
        spark, _read(spark, source_root, *ORDER_SOURCES), lake_root_for(spark, source_root), resume=True
    )


def extract_day(spark: SparkSession, source_root: str, day: _dt.date | None = None) -> DataFrame:
    """Write the seven slices of one day (default: first order day from the middle of the range)."""
    s = _read(spark, source_root, *ORDER_SOURCES)
    if day is None:
        day = first_order_day_from(s["shop_orders"], middle_purchase_day(s["shop_orders"]))
    return D.extract_day(spark, s, lake_root_for(spark, source_root), day)


def incremental_extract(spark: SparkSession, source_root: str, cutoff: _dt.date | None = None) -> DataFrame:
    """Extend the lake with days on or after ``cutoff`` (default: the middle purchase day)."""
    s = _read(spark, source_root, *ORDER_SOURCES)
    cutoff = cutoff or middle_purchase_day(s["shop_orders"])
    return D.incremental_extract(spark, s, lake_root_for(spark, source_root), cutoff)


def quarantine_bad_purchase_timestamps(spark: SparkSession, source_root: str) -> DataFrame:
    """Backfill from orders with usable purchase times; returns the rows set aside."""
    root = lake_root_for(spark, source_root) + "/quarantine-run"
    return D.quarantine_bad_purchase_timestamps(spark, _read(spark, source_root, *ORDER_SOURCES), root)


def date_first_layout(spark: SparkSession, source_root: str) -> DataFrame:
    """Write the seven datasets in the day-first layout; returns the manifest."""
    root = lake_root_for(spark, source_root) + "/by-day"
    return D.date_first_layout(spark, _read(spark, source_root, *ORDER_SOURCES), root)


def lake_root_for(spark: SparkSession, source_root: str) -> str:
    return lake.lake_root(spark, source_root)


# --------------------------------------------------------------------------- relational model

RELATIONAL_SOURCES = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "buyers", "merchants",
    "catalog_products", "geo_points", "lead_contacts", "won_deals",
)


def _relational(spark: SparkSession, source_root: str):
    from .plans import relational as REL

    return REL, _read(spark, source_root, *RELATIONAL_SOURCES), lake_root_for(spark, source_root)


def _contract_job(table: str):
    def job(spark: SparkSession, source_root: str) -> DataFrame:
        REL, sources, root = _relational(spark, source_root)
        return REL.load_table(spark, sources, root, table)

    job.__name__ = f"contract_{table}"
    job.__doc__ = f"Validate and write the {table} table (after its parents); returns its valid rows."
    return job


contract_location = _contract_job("location")
contract_order_status_type = _contract_job("order_status_type")
contract_payment_type = _contract_job("payment_type")
contract_product_category = _contract_job("product_category")
contract_origin = _contract_job("origin")
contract_lead_type = _contract_job("lead_type")
contract_customer = _contract_job("customer")
contract_seller = _contract_job("seller")
contract_product = _contract_job("product")
contract_marketing_qualified_lead = _contract_job("marketing_qualified_lead")
contract_orders = _contract_job("orders")
contract_closed_deal = _contract_job("closed_deal")
contract_order_item = _contract_job("order_item")
contract_order_payment = _contract_job("order_payment")
contract_order_review = _contract_job("order_review")
contract_order_step = _contract_job("order_step")
contract_review_message = _contract_job("review_message")


def validate_relational_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Load all 17 relational tables; returns input, valid and rejected counts per table."""
    REL, sources, root = _relational(spark, source_root)
    return REL.validate_relational_model(spark, sources, root)


def rejected_rows_by_rule(spark: SparkSession, source_root: str) -> DataFrame:
    """Candidates breaking each rule, per relational table."""
    REL, sources, root = _relational(spark, source_root)
    return REL.rejected_rows_by_rule(spark, sources, root)


def cascade_rejections(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows valid on their own but lost to a rejected parent, per relational table."""
    REL, sources, root = _relational(spark, source_root)
    return REL.cascade_rejections(spark, sources, root)


def reload_relational_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Load newer exports over the stored tables, known codes keeping their ids; returns rows per code."""
    REL, sources, root = _relational(spark, source_root)
    return REL.reload_relational_model(spark, sources, root)


def repair_exports(spark: SparkSession, source_root: str) -> DataFrame:
    """Write exports with tidy codes and places; returns valid rows per relational table before and after."""
    REL, sources, root = _relational(spark, source_root)
    return REL.repair_exports(spark, sources, root)


# --------------------------------------------------------------------------- integrity rules on the exports

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)


def conform_types(spark: SparkSession, source_root: str) -> DataFrame:
    """Order timestamp values that do not convert to the relational timestamp type."""
    from .operators import integrity as I

    orders = X.read_export(spark, source_root, "shop_orders")
    return I.conform_types(orders, {c: "timestamp" for c in ORDER_TIMESTAMPS}, ["order_id"])


def check_max_length(spark: SparkSession, source_root: str) -> DataFrame:
    """Buyer cities longer than 50 characters once trailing spaces are dropped."""
    from .operators import integrity as I

    return I.check_max_length(X.read_export(spark, source_root, "buyers"), "city", 50, ["customer_id", "city"])


def check_not_null(spark: SparkSession, source_root: str) -> DataFrame:
    """Required order-line values that are missing, one row per row and column."""
    from .operators import integrity as I

    items = X.read_export(spark, source_root, "order_items")
    required = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
    return I.check_not_null(items, required, ["order_id", "order_item_id"])


def check_primary_key(spark: SparkSession, source_root: str) -> DataFrame:
    """Order export rows whose order_id is null or repeated."""
    from .operators import integrity as I

    return I.check_primary_key(X.read_export(spark, source_root, "shop_orders"), ["order_id"], ["order_id"])


def check_composite_key(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines whose (order_id, order_item_id) is null or repeated."""
    from .operators import integrity as I

    items = X.read_export(spark, source_root, "order_items")
    return I.check_primary_key(items, ["order_id", "order_item_id"], ["order_id", "order_item_id"])


def check_unique(spark: SparkSession, source_root: str) -> DataFrame:
    """Reviews whose non-null review_id occurs on another review row too."""
    from .operators import integrity as I

    return I.check_unique(X.read_export(spark, source_root, "order_reviews"), "review_id", ["review_id", "order_id"])


def check_foreign_key(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines naming a product absent from the catalog."""
    from .operators import integrity as I

    s = _read(spark, source_root, "order_items", "catalog_products")
    bad = I.check_foreign_key(s["order_items"], "product_id", s["catalog_products"], "product_id")
    return bad.select("order_id", "order_item_id", "product_id")


def check_lowercase(spark: SparkSession, source_root: str) -> DataFrame:
    """Geolocation cities and states that are not in lower case."""
    from .operators import integrity as I

    return I.check_lowercase(X.read_export(spark, source_root, "geo_points"), ["city", "state"], ["location_id"])


def check_non_negative(spark: SparkSession, source_root: str) -> DataFrame:
    """Payment installments and values below zero (money judged after rounding to cents)."""
    from .operators import integrity as I

    pays = X.read_export(spark, source_root, "order_payments")
    kinds = {"payment_installments": "int", "payment_value": "money"}
    return I.check_non_negative(pays, kinds, ["order_id", "payment_sequential"])


def check_range(spark: SparkSession, source_root: str) -> DataFrame:
    """Reviews whose score lies outside 1 to 5."""
    from .operators import integrity as I

    reviews = X.read_export(spark, source_root, "order_reviews")
    return I.check_range(reviews, "review_score", 1, 5).select("review_id", "order_id", "review_score")


def assign_surrogate_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Generated ids 1..n for the distinct payment method codes, in code order."""
    from .operators.keys import assign_surrogate_keys as assign

    pays = X.read_export(spark, source_root, "order_payments")
    codes = pays.where(F.col("payment_type").isNotNull()).select(F.col("payment_type").alias("payment_type_code")).distinct()
    return assign(codes, "payment_type_id", ["payment_type_code"])


# --------------------------------------------------------------------------- lookups


def publish_lookups(spark: SparkSession, source_root: str) -> DataFrame:
    """Copy the category translation and geolocation exports to lookup snapshots."""
    from .plans import lookups

    s = {t: X.read_stored_export(spark, source_root, t) for t in ("category_names", "geo_points")}
    return lookups.publish_lookups(spark, s, lake_root_for(spark, source_root))


def flat_snapshot_publish(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the two lookup snapshots flat under the lake root."""
    from .plans import lookups

    s = {t: X.read_stored_export(spark, source_root, t) for t in ("category_names", "geo_points")}
    return lookups.publish_lookups(spark, s, lake_root_for(spark, source_root), flat=True)


# --------------------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, source_root: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of a streaming job.

    A checkpoint is bound to the stream it reads, so both are kept per source
    folder: restarting the same job on the same source resumes it, while another
    source gets its own.
    """
    import hashlib

    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    root = lake_root_for(spark, source_root) + f"/streams/{tag}/{name}"
    return root, root + "/_checkpoints"


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def stream_orders_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the order export into the orders dataset, filed by purchase day."""
    from .streaming import daily as SD
    from .streaming.sources import stream_export

    root, ck = _stream_dirs(spark, source_root, "orders_by_day")
    orders = stream_export(spark, source_root, "shop_orders")
    dated = SD.orders_by_day_stream(orders)
    _await([SD.write_partitioned_stream(dated, root + "/orders", ck + "/orders")])
    return SD.read_sink(spark, root + "/orders", dated.schema).select(*dated.columns)


def _stream_children(spark: SparkSession, source_root: str, child: str, dataset: str) -> DataFrame:
    from .streaming import daily as SD
    from .streaming.sources import stream_export

    root, ck = _stream_dirs(spark, source_root, f"{child}_by_day")
    joined = SD.children_by_day_stream(stream_export(spark, source_root, "shop_orders"),
                                       stream_export(spark, source_root, child))
    _await([SD.write_partitioned_stream(joined, f"{root}/{dataset}", f"{ck}/{dataset}")])
    return SD.read_sink(spark, f"{root}/{dataset}", joined.schema).select(*joined.columns)


def stream_items_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream orders and lines, filing each line under its order's purchase day."""
    return _stream_children(spark, source_root, "order_items", "order-items")


def stream_reviews_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream orders and reviews, filing each review under its order's purchase day."""
    return _stream_children(spark, source_root, "order_reviews", "order-reviews")


def stream_first_day_sellers(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep the sellers dataset current as orders and lines stream in."""
    from .streaming import daily as SD
    from .streaming.corrections import FirstDaySellers
    from .streaming.sources import stream_export

    root, ck = _stream_dirs(spark, source_root, "first_day_sellers")
    lines = SD.children_by_day_stream(stream_export(spark, source_root, "shop_orders"),
                                      stream_export(spark, source_root, "order_items"))
    handler = FirstDaySellers(spark, X.read_export(spark, source_root, "merchants"), root, root + "/_state")
    q = (lines.select("seller_id", S.DAY).writeStream.foreachBatch(handler)
         .option("checkpointLocation", ck + "/sellers").trigger(availableNow=True).start())
    _await([q])
    return handler.result()


def stream_new_entity_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Live daily growth dashboard: orders and first-time customers, sellers and products per day."""
    from .streaming import daily as SD
    from .streaming.corrections import EntityCounts, entity_facts
    from .streaming.sources import stream_export

    root, ck = _stream_dirs(spark, source_root, "new_entity_counts")
    orders = stream_export(spark, source_root, "shop_orders")
    dated = SD.orders_by_day_stream(orders)
    lines = SD.children_by_day_stream(orders, stream_export(spark, source_root, "order_items"))
    facts = entity_facts(dated, order=F.lit(None), customer=F.col("customer_id")).unionByName(
        entity_facts(lines, seller=F.col("seller_id"), product=F.col("product_id")))
    dims = {"customer": X.read_export(spark, source_root, "buyers"),
            "seller": X.read_export(spark, source_root, "merchants"),
            "product": X.read_export(spark, source_root, "catalog_products")}
    handler = EntityCounts(spark, dims, root + "/dashboard", root + "/_state")
    q = facts.writeStream.foreachBatch(handler).option("checkpointLocation", ck + "/counts").trigger(availableNow=True).start()
    _await([q])
    return handler.result()


def stream_validate_orders(spark: SparkSession, source_root: str) -> DataFrame:
    """Validate streamed order rows into the orders table or quarantine; returns the valid rows."""
    from .plans import relational as REL
    from .streaming.corrections import ValidatedOrders
    from .streaming.sources import stream_export

    root, ck = _stream_dirs(spark, source_root, "validate_orders")
    statics = _read(spark, source_root, "buyers", "geo_points")
    checked = REL.validate(statics, ["customer"])
    customers = REL.valid_rows(checked["customer"], REL.CONTRACTS["customer"]).checkpoint(eager=True)
    handler = ValidatedOrders(spark, customers, root, root + "/_state")
    q = (stream_export(spark, source_root, "shop_orders").writeStream.foreachBatch(handler)
         .option("checkpointLocation", ck + "/orders").trigger(availableNow=True).start())
    _await([q])
    return handler.result([c.name for c in REL.CONTRACTS["orders"].columns])


def stream_overdue_orders(spark: SparkSession, source_root: str) -> DataFrame:
    """Report each order once its estimated day has passed without delivery; withdraw it if a delivery arrives."""
    from .streaming.overdue import OverdueOrders, order_states
    from .streaming.sources import stream_export

    root, ck = _stream_dirs(spark, source_root, "overdue_orders")
    handler = OverdueOrders(spark, root)
    states = order_states(stream_export(spark, source_root, "shop_orders"))
    q = (states.writeStream.foreachBatch(handler).outputMode("update")
         .option("checkpointLocation", ck + "/orders").trigger(availableNow=True).start())
    _await([q])
    return handler.result()


def seller_daily_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Sales per seller and purchase day, run as a job on the read, transform and write template."""
    from .plans.template import SellerDailySales

    return SellerDailySales(spark, source_root, lake_root_for(spark, source_root)).run()


# --------------------------------------------------------------------------- sales reports


def monthly_category_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly lines and revenue per product category under its English name."""
    s = _read(spark, source_root, "shop_orders", "order_items", "catalog_products", "category_names")
    return sales.monthly_category_sales(*s.values())


def late_deliveries_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Delivered, late and unreadable deliveries per purchase day."""
    return sales.late_deliveries_by_day(X.read_export(spark, source_root, "shop_orders"))


def customer_cohort_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """Returning customers by the month of their first purchase."""
    return sales.customer_cohort_retention(X.read_export(spark, source_root, "shop_orders"))


def lead_funnel_by_origin(spark: SparkSession, source_root: str) -> DataFrame:
    """Leads, won leads, sellers gained and their revenue per marketing channel."""
    return sales.lead_funnel_by_origin(*_read(spark, source_root, "lead_contacts", "won_deals", "order_items").values())


def order_progress_at_review(spark: SparkSession, source_root: str) -> DataFrame:
    """Each review with the latest milestone that its order had reached when the review was created."""
    from .plans.progress import progress_at_review

    return progress_at_review(*_read(spark, source_root, "order_reviews", "shop_orders").values())


def late_arrivals_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """How long the orders of each purchase day keep arriving."""
    from .plans.orders_audit import late_arrivals_by_day as arrivals

    return arrivals(*_read(spark, source_root, "shop_orders", X.LOADS).values())


def reconcile_payments(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders whose payments don't add up to their lines."""
    from .plans.orders_audit import reconcile_payments as reconcile

    return reconcile(*_read(spark, source_root, "order_items", "order_payments").values())


def products_bought_together(spark: SparkSession, source_root: str) -> DataFrame:
    """Products of common orders, and how much more often than chance."""
    from .plans.orders_audit import products_bought_together as together

    return together(X.read_export(spark, source_root, "order_items"))


# --------------------------------------------------------------------------- discovery


def find_export_references(spark: SparkSession, source_root: str) -> DataFrame:
    """Which columns of the exports refer to which others, by the values they share."""
    from .plans.discovery import find_references

    return find_references(_read(spark, source_root, *X.EXPORT_SCHEMAS))


def find_export_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """The smallest sets of columns that identify a row in each export."""
    from .plans.discovery import minimal_keys
    from .plans.together import run_together

    tables = _read(spark, source_root, *X.EXPORT_SCHEMAS)
    found = run_together(spark, lambda name: minimal_keys(tables[name]), tables)
    rows = [(name, ",".join(key), n) for name, keys in zip(tables, found, strict=True) for key, n in keys]
    return spark.createDataFrame(rows, "table_name string, key_columns string, shared_rows bigint")


# --------------------------------------------------------------------------- stored summaries


def distinct_buyers_between_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """Buyers of every two calendar quarters and of both, estimated from stored daily sketches."""
    from .plans import summaries

    path = lake_root_for(spark, source_root) + "/summaries/daily-buyers"
    lake.write_snapshot(summaries.daily_buyers(X.read_export(spark, source_root, "shop_orders")), path)
    stored = spark.read.parquet(path)
    first = F.trunc(S.DAY, "quarter")
    quarters = stored.select(first.alias("first_day"), F.date_sub(F.add_months(first, 3), 1).alias("last_day")).distinct()
    pairs = summaries.compare_ranges(summaries.buyers_in_ranges(stored, quarters))
    return pairs.withColumnsRenamed({"first_a": "quarter_a", "first_b": "quarter_b"})


def delivery_time_percentiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Median and 95th percentile delivery hours per seller and quarter, estimated from stored daily sketches."""
    from .plans import summaries

    path = lake_root_for(spark, source_root) + "/summaries/delivery-times"
    lake.write_snapshot(summaries.daily_delivery_times(*_read(spark, source_root, "shop_orders", "order_items").values()), path)
    return summaries.delivery_percentiles(spark.read.parquet(path), F.trunc(S.DAY, "quarter")).withColumnRenamed("period", "quarter")


# --------------------------------------------------------------------------- places and stored layouts


def merge_city_spellings(spark: SparkSession, source_root: str) -> DataFrame:
    """One city spelling per location by vote; writes the geolocation rows with it and tells which locations load."""
    from .plans import places

    points = X.read_export(spark, source_root, "geo_points")
    winners = places.location_spellings(points).checkpoint()
    path = lake_root_for(spark, source_root) + "/respelled/geo_points.parquet"
    lake.write_snapshot(places.respelled(points, winners), path)
    before = places.valid_locations(points).withColumn("valid_before", F.lit(True))
    after = places.valid_locations(spark.read.parquet(path)).withColumn("valid_after", F.lit(True))
    valid = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    return winners.join(before, "location_id", "left").join(after, "location_id", "left").select(
        "location_id", "city", "state", "spellings", valid("valid_before"), valid("valid_after"))


def match_unknown_locations(spark: SparkSession, source_root: str) -> DataFrame:
    """Locations for buyers and merchants that lack a known one; writes both exports with them filled in."""
    from .plans import places

    s = _read(spark, source_root, "buyers", "merchants", "geo_points")
    points = s.pop("geo_points")
    found = places.match_locations(places.unknown_locations(s, points), points).checkpoint()
    for table, rows in places.with_found_locations(s, points, found).items():
        lake.write_snapshot(rows, f"{lake_root_for(spark, source_root)}/located/{table}.parquet")
    return found


def fast_line_lookup(spark: SparkSession, source_root: str) -> DataFrame:
    """Store the order lines for lookups by seller, product and week, and measure how little each reads."""
    from .plans import line_layout

    path = lake_root_for(spark, source_root) + "/order-lines-by-place"
    line_layout.write_lines(items_by_day(spark, source_root), path)
    return line_layout.busiest_lookups(spark, path)
