"""How far orders had come at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.conversions import to_timestamp
from ..operators.as_of import as_of_join

#: Milestones in the order in which an order reaches them, and the columns with their times.
MILESTONES = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def milestones(orders: DataFrame) -> DataFrame:
    """(order_id, reached_at, place, milestone) for every readable milestone time of every order row."""
    reached = [
        F.struct(to_timestamp(F.col(c), orders.schema[c].dataType).alias("reached_at"), F.lit(place).alias("place"), F.lit(name).alias("milestone"))
        for place, (name, c) in enumerate(MILESTONES.items())
    ]
    return orders.select("order_id", F.explode(F.array(*reached)).alias("m")).select("order_id", "m.*").where("reached_at is not null")


def progress_at_review(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Each review row with the latest milestone its order had reached when the review was created, or nulls."""
    created = to_timestamp(F.col("review_creation_date"), reviews.schema["review_creation_date"].dataType)
    joined = as_of_join(reviews.select("review_id", "order_id", "review_creation_date"), "order_id", created, milestones(orders), "reached_at", "place")
    return joined.select("review_id", "order_id", "event.milestone", "event.reached_at")
