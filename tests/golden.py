"""A small marketplace built by hand, covering the daily extraction's edge cases.

Days: 2020-01-01 (empty history, two orders of one customer), 2020-01-02
(midnight boundary, returning customer, null customer), 2020-02-29 (gap in days,
nothing new, a customer missing from the dimension).  ``o7`` has no purchase
time and ``ox`` is an order line, payment and review of an unknown order.
"""

from pyspark.sql import types as T

ORDERS = [
    ("o1", "c1", "2020-01-01 09:00:00"),
    ("o2", "c1", "2020-01-01 23:59:59"),
    ("o3", "c2", "2020-01-02 00:00:00"),
    ("o4", "c1", "2020-01-02 12:00:00"),
    ("o5", "c2", "2020-02-29 08:00:00"),
    ("o6", "c9", "2020-02-29 09:00:00"),
    ("o7", "c2", None),
    ("o8", None, "2020-01-02 10:00:00"),
    ("o9", None, "2020-02-29 10:00:00"),
]
ITEMS = [("o1", 1, "p1", "s1"), ("o1", 2, "p1", "s1"), ("o2", 1, "p2", "s1"), ("o3", 1, "p1", "s2"),
         ("o4", 1, "p3", "s1"), ("o5", 1, "p3", "s2"), ("o7", 1, "p4", "s3"), ("ox", 1, "p3", "s2")]
PAYMENTS = [("o1", 1), ("o1", 2), ("o3", 1), ("ox", 1)]
REVIEWS = [("r1", "o1"), ("r2", "o5")]
CUSTOMERS = ["c1", "c2", "c3"]
SELLERS = ["s1", "s2", "s3"]
PRODUCTS = ["p1", "p2", "p3", "p4"]


def sources(spark, orders=ORDERS):
    s = T.StringType()
    return {
        "shop_orders": spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp string"),
        "order_items": spark.createDataFrame(ITEMS, "order_id string, order_item_id int, product_id string, seller_id string"),
        "order_payments": spark.createDataFrame(PAYMENTS, "order_id string, payment_sequential int"),
        "order_reviews": spark.createDataFrame(REVIEWS, "review_id string, order_id string"),
        "buyers": spark.createDataFrame([(c, 1) for c in CUSTOMERS], "customer_id string, location_id int"),
        "merchants": spark.createDataFrame([(x, 1) for x in SELLERS], "seller_id string, location_id int"),
        "catalog_products": spark.createDataFrame([(p, 1) for p in PRODUCTS], "product_id string, weight_g int"),
    }, s


#: Expected identifying values per dataset and day ('-' days are empty slices).
EXPECTED = {
    "orders": {"2020-01-01": ["o1", "o2"], "2020-01-02": ["o3", "o4", "o8"], "2020-02-29": ["o5", "o6", "o9"]},
    "order-reviews": {"2020-01-01": ["r1"], "2020-01-02": [], "2020-02-29": ["r2"]},
    "order-items": {"2020-01-01": ["o1/1", "o1/2", "o2/1"], "2020-01-02": ["o3/1", "o4/1"], "2020-02-29": ["o5/1"]},
    "order-payments": {"2020-01-01": ["o1/1", "o1/2"], "2020-01-02": ["o3/1"], "2020-02-29": []},
    "customers": {"2020-01-01": ["c1", "c1"], "2020-01-02": ["c2"], "2020-02-29": []},
    "sellers": {"2020-01-01": ["s1", "s1", "s1"], "2020-01-02": ["s2"], "2020-02-29": []},
    "products": {"2020-01-01": ["p1", "p1", "p2"], "2020-01-02": ["p3"], "2020-02-29": []},
}


def ident(dataset, row):
    if dataset == "orders":
        return row["order_id"]
    if dataset == "order-reviews":
        return row["review_id"]
    if dataset == "order-items":
        return f"{row['order_id']}/{row['order_item_id']}"
    if dataset == "order-payments":
        return f"{row['order_id']}/{row['payment_sequential']}"
    return row[{"customers": "customer_id", "sellers": "seller_id", "products": "product_id"}[dataset]]
