"""The 17-table relational model: table contracts, candidates and one generic validator.

Each contract declares its columns (type, required, lower-case, non-negative or
range checks), its primary key, unique columns, foreign keys and an optional
generated id.  Candidates are built from the raw exports; the validator turns
them into ``valid`` rows (converted to the declared types) and ``rejected`` rows
(source values plus the names of every rule they broke):

``type``, ``max_length``, ``not_null``, ``primary_key``, ``unique``,
``foreign_key``, ``lowercase``, ``non_negative``, ``range``.

All row-level rules are evaluated in a single projection.  Candidates are dealt
out once by the first column of their key, which serves to merge repeated rows and
to count keys.  Foreign keys cost one join each, always against the parent's
*valid* rows, so a rejected parent rejects its children in turn.
Tables are processed level by level through the reference chain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import conversions as C
from ..operators.integrity import key_occurrences
from ..operators.keys import assign_surrogate_keys
from ..sources.files import commit_time, committed
from .together import run_together

RULES = ("type", "max_length", "not_null", "primary_key", "unique", "foreign_key", "lowercase", "non_negative", "range")


@dataclass(frozen=True)
class Col:
    name: str
    kind: str
    required: bool = False
    lowercase: bool = False
    non_negative: bool = False
    range: tuple[int, int] | None = None

    @property
    def max_length(self) -> int | None:
        if self.kind.startswith("varchar("):
            return int(self.kind[len("varchar("):-1])
        return None


@dataclass(frozen=True)
class FK:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Contract:
    name: str
    level: int
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[FK, ...] = ()
    generated: str | None = None
    sources: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, C.spark_type(c.kind), True) for c in self.columns])


V255 = "varchar(255)"

CONTRACTS: dict[str, Contract] = {c.name: c for c in (
    Contract("location", 0, (
        Col("location_id", "int"), Col("city", "varchar(50)", required=True, lowercase=True),
        Col("state", "varchar(50)", required=True, lowercase=True),
    ), key=("location_id",), sources=("geo_points",)),
    Contract("order_status_type", 0, (
        Col("order_status_type_id", "int"),
        Col("order_status_type_code", V255, required=True, lowercase=True),
        Col("order_status_type_description", V255),
    ), key=("order_status_type_id",), unique=("order_status_type_code",), generated="order_status_type_id",
        sources=("shop_orders",)),
    Contract("payment_type", 0, (
        Col("payment_type_id", "int"), Col("payment_type_code", V255, required=True, lowercase=True),
        Col("payment_type_description", V255),
    ), key=("payment_type_id",), unique=("payment_type_code",), generated="payment_type_id",
        sources=("order_payments",)),
    Contract("product_category", 0, (
        Col("product_category_id", "int"), Col("product_category_name", V255, required=True, lowercase=True),
        Col("product_category_description", V255),
    ), key=("product_category_id",), unique=("product_category_name",), generated="product_category_id",
        sources=("catalog_products",)),
    Contract("origin", 0, (
        Col("origin_id", "int"), Col("origin_code", V255, required=True, lowercase=True),
        Col("origin_description", V255),
    ), key=("origin_id",), unique=("origin_code",), generated="origin_id", sources=("lead_contacts",)),
    Contract("lead_type", 0, (
        Col("lead_type_id", "int"), Col("lead_type_code", V255, required=True, lowercase=True),
        Col("lead_type_description", "text"),
    ), key=("lead_type_id",), generated="lead_type_id", sources=("won_deals",)),
    Contract("customer", 1, (
        Col("customer_id", "int"), Col("location_id", "int", required=True),
    ), key=("customer_id",), foreign_keys=(FK("location_id", "location", "location_id"),),
        sources=("buyers",)),
    Contract("seller", 1, (
        Col("seller_id", "int"), Col("location_id", "int", required=True),
    ), key=("seller_id",), foreign_keys=(FK("location_id", "location", "location_id"),),
        sources=("merchants",)),
    Contract("product", 1, (
        Col("product_id", V255), Col("product_category_id", "int"),
        *[Col(n, "int", non_negative=True) for n in (
            "name_length", "description_length", "photos_qty", "weight_g", "length_cm", "height_cm", "width_cm")],
    ), key=("product_id",), foreign_keys=(FK("product_category_id", "product_category", "product_category_id"),),
        sources=("catalog_products",)),
    Contract("marketing_qualified_lead", 1, (
        Col("mql_id", V255), Col("first_contact_date", "int", required=True), Col("landing_page_id", "int"),
        Col("origin_id", "int"),
    ), key=("mql_id",), foreign_keys=(FK("origin_id", "origin", "origin_id"),), sources=("lead_contacts",)),
    Contract("orders", 2, (
        Col("order_id", V255), Col("customer_id", "int", required=True), Col("status_id", "int"),
        Col("purchase_timestamp", "timestamp"), Col("estimated_delivery_date", "timestamp"),
    ), key=("order_id",), foreign_keys=(
        FK("customer_id", "customer", "customer_id"), FK("status_id", "order_status_type", "order_status_type_id"),
    ), sources=("shop_orders",)),
    Contract("closed_deal", 2, (
        Col("mql_id", V255, required=True), Col("lead_type_id", "int"), Col("seller_id", "int", required=True),
        Col("won_date", "int", required=True), Col("business_segment", V255),
    ), key=("mql_id", "seller_id"), foreign_keys=(
        FK("mql_id", "marketing_qualified_lead", "mql_id"), FK("lead_type_id", "lead_type", "lead_type_id"),
        FK("seller_id", "seller", "seller_id"),
    ), sources=("won_deals",)),
    Contract("order_item", 3, (
        Col("order_id", V255, required=True), Col("item_id", "int", required=True),
        Col("product_id", V255, required=True), Col("seller_id", "int", required=True),
        Col("shipping_limit_date", "timestamp"),
        Col("price", "money", required=True, non_negative=True),
        Col("freight_value", "money", required=True, non_negative=True),
    ), key=("order_id", "item_id"), foreign_keys=(
        FK("order_id", "orders", "order_id"), FK("product_id", "product", "product_id"),
        FK("seller_id", "seller", "seller_id"),
    ), sources=("order_items",)),
    Contract("order_payment", 3, (
        Col("order_id", V255, required=True), Col("payment_seq", "int", required=True),
        Col("order_item_id", "int"), Col("payment_type_id", "int"),
        Col("installments", "int", non_negative=True),
        Col("value", "money", required=True, non_negative=True),
    ), key=("order_id", "payment_seq"), foreign_keys=(
        FK("order_id", "orders", "order_id"), FK("payment_type_id", "payment_type", "payment_type_id"),
    ), sources=("order_payments",)),
    Contract("order_review", 3, (
        Col("review_id", V255), Col("order_id", V255, required=True),
        Col("score", "int", required=True, range=(1, 5)), Col("creation_date", "timestamp"),
    ), key=("review_id",), foreign_keys=(FK("order_id", "orders", "order_id"),), sources=("order_reviews",)),
    Contract("order_step", 3, (
        Col("order_step_id", "int"), Col("order_id", V255, required=True),
        Col("order_status_type_id", "int", required=True), Col("creation_date", "timestamp"),
        Col("comment", V255),
    ), key=("order_step_id",), foreign_keys=(
        FK("order_id", "orders", "order_id"),
        FK("order_status_type_id", "order_status_type", "order_status_type_id"),
    ), generated="order_step_id", sources=("shop_orders",)),
    Contract("review_message", 4, (
        Col("review_message_id", "int"), Col("review_id", V255, required=True), Col("sender_role", V255),
        Col("message", V255), Col("creation_date", "timestamp"),
    ), key=("review_message_id",), foreign_keys=(FK("review_id", "order_review", "review_id"),),
        generated="review_message_id", sources=("order_reviews",)),
)}

TABLE_ORDER: tuple[str, ...] = tuple(sorted(CONTRACTS, key=lambda n: (CONTRACTS[n].level, list(CONTRACTS).index(n))))


# --------------------------------------------------------------------------- candidates


#: Where each code table's texts come from: (export, column).
CODE_TEXTS = {
    "order_status_type": ("shop_orders", "order_status"),
    "payment_type": ("order_payments", "payment_type"),
    "product_category": ("catalog_products", "product_category_name"),
    "origin": ("lead_contacts", "origin"),
    "lead_type": ("won_deals", "lead_type"),
}


def _code_texts(sources: Mapping[str, DataFrame], table: str) -> DataFrame:
    """The distinct non-null texts of a code table, under the table's own column name."""
    export, text = CODE_TEXTS[table]
    return sources[export].where(F.col(text).isNotNull()).select(F.col(text).alias(CONTRACTS[table].columns[1].name)).distinct()


def _codes(texts: DataFrame, contract: Contract, known: DataFrame | None = None) -> DataFrame:
    """Code texts with ids 1..n and a null description.

    ``known`` codes, all of which must still be there, keep their ids and new ones follow.
    """
    ident, code, description = (c.name for c in contract.columns)
    if known is None:
        numbered = assign_surrogate_keys(texts, ident, [code])
    else:
        new = assign_surrogate_keys(texts.join(known, code, "left_anti"), ident, [code], start_after=known.select(ident))
        numbered = known.select(ident, code).union(new.select(ident, code))
    return numbered.select(ident, code, F.lit(None).cast("string").alias(description))


def _mapped(df: DataFrame, text_col: str, codes: DataFrame, code_col: str, id_col: str, out: str) -> DataFrame:
    """Replace ``text_col`` by the id its exact text was given in ``codes`` (null text gives null)."""
    m = codes.select(F.col(code_col).alias("_code"), F.col(id_col).alias(out))
    return df.join(m, F.col(text_col) == F.col("_code"), "left").drop("_code")


#: The status an order has reached when each of its dates is recorded, in the order of the dates.
MILESTONES = {
    "order_purchase_timestamp": "created",
    "order_approved_at": "approved",
    "order_delivered_carrier_date": "shipped",
    "order_delivered_customer_date": "delivered",
}


def order_step_candidates(orders: DataFrame) -> DataFrame:
    """Status history: distinct (order, status text, time the status was reached).

    Every recorded milestone is a step.  So is the row's own status, dated by the
    latest milestone, which adds statuses without a date such as ``canceled``.
    """
    def step(status, time):
        return F.struct(status.alias("order_status"), time.alias("creation_date"))

    reached = F.filter(F.array(*[step(F.lit(s), F.col(c)) for c, s in MILESTONES.items()]), lambda x: x["creation_date"].isNotNull())
    own = F.array(step(F.col("order_status"), F.coalesce(*reversed(MILESTONES))))
    return orders.select("order_id", F.inline(F.concat(reached, own))).distinct()


def _different(rows: DataFrame, name: str) -> DataFrame:
    """A table's different candidates, dealt out once by the first column of its key.

    ``_by`` holds that column as it is stored, so counting keys and joining a parent
    on the same column need no further shuffle.
    """
    key = next(c for c in CONTRACTS[name].columns if c.name == CONTRACTS[name].key[0])
    by = F.col(key.name)
    if key.max_length is not None:
        by = C.to_varchar(by.cast("string"), key.max_length)
    return rows.withColumn("_by", by).repartition("_by").distinct()


class Candidates:
    """Builds every table's candidate rows from the raw exports, with generated ids.

    ``known`` holds codes of earlier loads whose ids stay as they are, ``ready``
    candidates that were built before, ``texts`` the texts of code tables that were.
    """

    def __init__(
        self, sources: Mapping[str, DataFrame], known: Mapping[str, DataFrame] | None = None, ready: Mapping[str, DataFrame] | None = None,
        texts: Mapping[str, DataFrame] | None = None,
    ):
        self.s = sources
        self._known = known or {}
        self._texts = texts or {}
        self._cache: dict[str, DataFrame] = dict(ready or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in CODE_TEXTS:
                texts = self._texts[name] if name in self._texts else _code_texts(self.s, name)
                self._cache[name] = _codes(texts, CONTRACTS[name], self._known.get(name))
            else:
                self._cache[name] = getattr(self, f"_{name}")()
        return self._cache[name]

    def use_stored(self, name: str, stored: DataFrame) -> None:
        """Take a table's candidates from their stored copy from now on, whose size the planner knows."""
        self._cache[name] = stored.select("source.*")

    def _location(self):
        # Most of these rows repeat one another, so they are merged before they are dealt out.
        return self.s["geo_points"].select("location_id", "city", "state").distinct()

    def _customer(self):
        return self.s["buyers"].select("customer_id", "location_id").transform(_different, "customer")

    def _seller(self):
        return self.s["merchants"].select("seller_id", "location_id").transform(_different, "seller")

    def _product(self):
        p = _mapped(self.s["catalog_products"], "product_category_name", self["product_category"], "product_category_name",
                    "product_category_id", "product_category_id")
        return p.select(
            "product_id", "product_category_id",
            *[F.col(f"product_{n}").alias(n) for n in (
                "name_length", "description_length", "photos_qty", "weight_g", "length_cm", "height_cm", "width_cm")],
        ).transform(_different, "product")

    def _marketing_qualified_lead(self):
        leads = self.s["lead_contacts"].select("mql_id", "first_contact_date", "landing_page_id", "origin")
        leads = _mapped(leads, "origin", self["origin"], "origin_code", "origin_id", "origin_id")
        return leads.select("mql_id", "first_contact_date", "landing_page_id", "origin_id").transform(_different, "marketing_qualified_lead")

    def _orders(self):
        o = self.s["shop_orders"].select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"
        )
        o = _mapped(o, "order_status", self["order_status_type"], "order_status_type_code",
                    "order_status_type_id", "status_id")
        return o.select(
            "order_id", "customer_id", "status_id",
            F.col("order_purchase_timestamp").alias("purchase_timestamp"),
            F.col("order_estimated_delivery_date").alias("estimated_delivery_date"),
        ).transform(_different, "orders")

    def _closed_deal(self):
        d = self.s["won_deals"].select("mql_id", "seller_id", "lead_type", "business_segment", "won_date")
        d = _mapped(d, "lead_type", self["lead_type"], "lead_type_code", "lead_type_id", "lead_type_id")
        return d.select("mql_id", "lead_type_id", "seller_id", "won_date", "business_segment").transform(_different, "closed_deal")

    def _order_item(self):
        return self.s["order_items"].select(
            "order_id", F.col("order_item_id").alias("item_id"), "product_id", "seller_id",
            "shipping_limit_date", "price", "freight_value",
        ).transform(_different, "order_item")

    def _order_payment(self):
        p = self.s["order_payments"].select(
            "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
        )
        p = _mapped(p, "payment_type", self["payment_type"], "payment_type_code", "payment_type_id", "payment_type_id")
        return p.select(
            "order_id", F.col("payment_sequential").alias("payment_seq"),
            F.lit(None).cast("int").alias("order_item_id"), "payment_type_id",
            F.col("payment_installments").alias("installments"), F.col("payment_value").alias("value"),
        ).transform(_different, "order_payment")

    def _order_review(self):
        return self.s["order_reviews"].select(
            "review_id", "order_id", F.col("review_score").alias("score"),
            F.col("review_creation_date").alias("creation_date"),
        ).transform(_different, "order_review")

    def _order_step(self):
        # Orders are dealt out before each is written out as several steps.
        orders = self.s["shop_orders"].select("order_id", "order_status", *MILESTONES).repartitionByRange(F.col("order_id").asc_nulls_first())
        numbered = assign_surrogate_keys(
            order_step_candidates(orders), "order_step_id", ["order_id", "order_status", "creation_date"], dealt_out=True)
        numbered = _mapped(numbered, "order_status", self["order_status_type"], "order_status_type_code",
                           "order_status_type_id", "order_status_type_id")
        return numbered.select(
            "order_step_id", "order_id", "order_status_type_id", "creation_date",
            F.lit(None).cast("string").alias("comment"),
        )

    def _review_message(self):
        m = self.s["order_reviews"].where(F.col("review_comment_message").isNotNull()).select(
            "review_id", F.col("review_comment_message").alias("message"),
            F.col("review_creation_date").alias("creation_date"),
        ).distinct()
        numbered = assign_surrogate_keys(m, "review_message_id", ["review_id", "message", "creation_date"])
        return numbered.select(
            "review_message_id", "review_id", F.lit(None).cast("string").alias("sender_role"), "message",
            "creation_date",
        )


# --------------------------------------------------------------------------- validation


def check(contract: Contract, candidates: DataFrame, parents: Mapping[str, DataFrame] | None) -> DataFrame:
    """Candidates with converted columns, a ``source`` struct of their raw values and ``failed_rules``.

    ``parents`` maps parent table names to their valid rows; ``None`` skips the
    foreign-key rule (the row is then judged on its own).
    """
    schema = candidates.schema
    raw = {c.name: F.col(f"`{c.name}`") for c in contract.columns}
    # Only the raw values pass through the shuffles of keys and parents.
    out = candidates
    by = ["_by"] if "_by" in candidates.columns else []
    flags: dict[str, list] = {r: [] for r in RULES}
    for k in contract.key:
        flags["primary_key"].append(raw[k].isNull())
    # Generated ids are different by construction.
    if contract.key and contract.key != (contract.generated,):
        out = out.withColumn("_pk_occ", F.count(F.lit(1)).over(Window.partitionBy(*by, *contract.key)))
        flags["primary_key"].append(~_any([raw[k].isNull() for k in contract.key]) & (F.col("_pk_occ") > 1))
    for u in contract.unique:
        out = key_occurrences(out, [u]).withColumnRenamed("_occ", f"_uq_occ_{u}")
        flags["unique"].append(F.coalesce(F.col(f"_uq_occ_{u}") > 1, F.lit(False)))
    values = {}
    for c in contract.columns:
        value = C.convert(raw[c.name], c.kind, schema[c.name].dataType)
        if c.max_length is not None:
            value = C.to_varchar(value, c.max_length)
        values[c.name] = value.cast(C.spark_type(c.kind))
    if parents is not None:
        # A parent on the column that the candidates are dealt out by comes first.
        for i, fk in sorted(enumerate(contract.foreign_keys), key=lambda x: x[1].column != contract.key[0]):
            # Valid parent rows have unique keys (shared keys are rejected), so this
            # join never multiplies candidates.
            keys = parents[fk.parent].select(F.col(fk.parent_column).alias(f"_fk{i}"))
            keys = keys.withColumn(f"_fk_hit{i}", F.lit(True))
            value = F.col("_by") if by and fk.column == contract.key[0] else values[fk.column]
            out = out.join(keys, value == F.col(f"_fk{i}"), "left").drop(f"_fk{i}")
            flags["foreign_key"].append(raw[fk.column].isNotNull() & F.col(f"_fk_hit{i}").isNull())
    # Values are converted once, for the table and for all of the rules.
    out = out.withColumns({f"_as_{name}": value for name, value in values.items()})
    converted = {name: F.col(f"_as_{name}") for name in values}
    for c in contract.columns:
        if c.max_length is not None:
            flags["max_length"].append(C.varchar_too_long(raw[c.name], c.max_length))
        flags["type"].append(C.type_violation(raw[c.name], c.kind, schema[c.name].dataType, converted[c.name]))
        if c.required:
            flags["not_null"].append(raw[c.name].isNull())
        if c.lowercase:
            flags["lowercase"].append(F.coalesce(raw[c.name] != F.lower(raw[c.name]), F.lit(False)))
        if c.non_negative:
            flags["non_negative"].append(F.coalesce(converted[c.name] < 0, F.lit(False)))
        if c.range is not None:
            lo, hi = c.range
            flags["range"].append(F.coalesce(~converted[c.name].between(lo, hi), F.lit(False)))
    failed = F.array_compact(F.array(*[F.when(_any(flags[r]), F.lit(r)) for r in RULES if flags[r]]))
    return out.select(
        *[converted[c.name].alias(c.name) for c in contract.columns],
        F.struct(*[raw[c.name].alias(c.name) for c in contract.columns]).alias("source"),
        failed.alias("failed_rules"),
    )


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def valid_rows(checked: DataFrame, contract: Contract) -> DataFrame:
    return checked.where(F.size("failed_rules") == 0).select(*[c.name for c in contract.columns])


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("failed_rules") > 0).select("source.*", "failed_rules")


def needed_tables(name: str) -> list[str]:
    """``name`` and every table it references, parents first."""
    seen: list[str] = []

    def visit(n: str):
        for fk in CONTRACTS[n].foreign_keys:
            visit(fk.parent)
        if n not in seen:
            seen.append(n)

    visit(name)
    return seen


def validate(sources: Mapping[str, DataFrame], tables=None) -> dict[str, DataFrame]:
    """Lazily check ``tables`` (default: all) and their parents; returns ``{table: checked}``."""
    cands = Candidates(sources)
    wanted = set()
    for t in tables or TABLE_ORDER:
        wanted.update(needed_tables(t))
    checked: dict[str, DataFrame] = {}
    valid: dict[str, DataFrame] = {}
    for name in TABLE_ORDER:
        if name in wanted:
            checked[name] = check(CONTRACTS[name], cands[name], valid)
            valid[name] = valid_rows(checked[name], CONTRACTS[name])
    return checked


def _folders(spark: SparkSession, root: str, table: str) -> list[str]:
    """A table's two folders, that of the last committed load first."""
    path = f"{root.rstrip('/')}/relational/{table}"
    return sorted([path, f"{path}-alternate"], key=lambda folder: -commit_time(spark, folder))


def relational_path(spark: SparkSession, root: str, table: str) -> str:
    """The folder of a stored table, with its valid and its rejected rows in partitions of their own.

    Loads take turns between two folders, so a table stays readable while it is
    replaced, and after a load that stopped.
    """
    return _folders(spark, root, table)[0]


def stored_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The valid rows of a stored table."""
    contract = CONTRACTS[table]
    schema = T.StructType([*contract.schema.fields, T.StructField("valid", T.BooleanType())])
    return spark.read.schema(schema).parquet(relational_path(spark, root, table)).where("valid").drop("valid")


def _stored_codes(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Ids and texts of a code table as last loaded, rejected codes included; None if it is not stored."""
    path = relational_path(spark, root, table)
    if not committed(spark, path):
        return None
    ident, code = (c.name for c in CONTRACTS[table].columns[:2])
    source = T.StructType([T.StructField(ident, T.IntegerType()), T.StructField(code, T.StringType())])
    rows = spark.read.schema(T.StructType([T.StructField("source", source)])).parquet(path)
    # Two loads later the folder is replaced, and this may still be in use.
    return rows.select(f"source.{ident}", f"source.{code}").checkpoint()


def _plan_reload(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str, tables, texts: dict[str, DataFrame],
    stored: Mapping[str, DataFrame | None],
) -> tuple[set[str], dict[str, DataFrame], set[str]]:
    """The tables to load for ``tables``, the codes that keep their ids, and the tables that must follow new ids.

    A code that vanished leaves a gap, so its table is numbered anew; then every
    stored table that refers to it has to be loaded again as well.  ``texts``
    receives the code texts that were looked up, which the load needs again;
    ``stored`` are the stored codes that were read before.
    """
    wanted: set[str] = set()
    known: dict[str, DataFrame] = {}
    renumbered: set[str] = set()
    # Tables that a stopped run left with old ids.
    path = f"{root.rstrip('/')}/relational/_outdated"
    more = outdated = {r[0] for r in spark.read.schema("name string").json(path).collect()} if committed(spark, path) else set()
    more = more | set(tables)
    while more - wanted:
        new = {n for t in more for n in needed_tables(t)} - wanted
        wanted |= new
        for name in new & CODE_TEXTS.keys():
            codes = stored[name] if name in stored else _stored_codes(spark, root, name)
            if codes is not None and name not in texts:
                texts[name] = _code_texts(sources, name).checkpoint()
            if codes is not None and codes.join(texts[name], CONTRACTS[name].columns[1].name, "left_anti").isEmpty():
                known[name] = codes
            else:
                renumbered.add(name)
        more = {
            n for n, c in CONTRACTS.items()
            if any(fk.parent in renumbered for fk in c.foreign_keys) and committed(spark, relational_path(spark, root, n))
        }
        outdated = outdated | more
    return wanted, known, outdated


def _note_outdated(spark: SparkSession, root: str, tables) -> None:
    """Record the stored tables whose ids are about to go out of date, so that a stopped run is made good by the next."""
    rows = spark.createDataFrame([(t,) for t in sorted(tables)], "name string")
    rows.coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/relational/_outdated")


def run_validation(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str, tables=None, counts: dict[str, dict[str, int]] | None = None,
    ready: Mapping[str, DataFrame] | None = None, texts: Mapping[str, DataFrame] | None = None,
    stored_codes: Mapping[str, DataFrame | None] | None = None,
) -> dict[str, DataFrame]:
    """Check and write ``tables`` (default: all) and their parents, parents first.

    Each table is written once, and replaces the old one when it is complete: its valid rows in one
    partition, its rejected rows with their raw values and failed rule names in
    another.  Children are then checked against the stored valid rows of their
    parents, which keeps every plan's lineage one level deep; tables of one
    level are loaded at the same time.  Codes keep the ids of earlier loads;
    where they cannot, the stored tables that use them are loaded again too.
    Returns the stored rows per table, valid and rejected.  ``counts`` receives each
    table's ``input_rows`` and ``valid_rows``, counted while they are written.
    ``ready`` holds candidates that were built before, ``texts`` the different
    texts of code tables that were, ``stored_codes`` what ``_stored_codes`` gave for them.
    """
    texts = dict(texts or {})
    wanted, known, outdated = _plan_reload(spark, sources, root, tables or TABLE_ORDER, texts, stored_codes or {})
    if outdated:
        _note_outdated(spark, root, outdated)
    cands = Candidates(sources, known, ready, texts)
    valid: dict[str, DataFrame] = {}
    stored: dict[str, DataFrame] = {}

    def load(name: str) -> None:
        current, other = _folders(spark, root, name)
        path = other if committed(spark, current) else current
        checked = check(CONTRACTS[name], cands[name], valid).withColumn("valid", F.size("failed_rules") == 0)
        if name not in CODE_TEXTS:
            # Raw values are kept where they differ from the table's: in rejected rows.
            checked = checked.withColumn("source", F.when(~F.col("valid"), F.col("source")))
        if counts is not None:
            written = Observation()
            checked = checked.observe(written, F.count(F.lit(1)).alias("input_rows"), F.count_if("valid").alias("valid_rows"))
        checked.write.mode("overwrite").option("compression", "zstd").partitionBy("valid").parquet(path)
        if counts is not None:
            counts[name] = written.get
        stored[name] = spark.read.schema(checked.schema).parquet(path)
        if name in CODE_TEXTS:
            cands.use_stored(name, stored[name])
        valid[name] = stored_rows(spark, root, name)

    for level in sorted({CONTRACTS[n].level for n in wanted}):
        run_together(spark, load, [n for n in TABLE_ORDER if n in wanted and CONTRACTS[n].level == level])
    if outdated:
        _note_outdated(spark, root, ())
    return {n: stored[n] for n in TABLE_ORDER if n in wanted}


def load_table(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, table: str) -> DataFrame:
    """Validate and write one table (after its parents); returns its committed valid rows."""
    run_validation(spark, sources, root, [table])
    return stored_rows(spark, root, table)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_relational_model(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str, ready: Mapping[str, DataFrame] | None = None,
    texts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Load all 17 tables; returns ``input_rows``, ``valid_rows`` and ``rejected_rows`` per table."""
    counts: dict[str, dict[str, int]] = {}
    stored = run_validation(spark, sources, root, counts=counts, ready=ready, texts=texts)
    rows = [(n, counts[n]["input_rows"], counts[n]["valid_rows"], counts[n]["input_rows"] - counts[n]["valid_rows"]) for n in stored]
    return spark.createDataFrame(rows, "table_name string, input_rows bigint, valid_rows bigint, rejected_rows bigint")


def rejected_rows_by_rule(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """How many candidates of each table break each rule; a row counts once under each rule it breaks."""
    stored = run_validation(spark, sources, root)
    out = _union([
        c.select(F.lit(n).alias("table_name"), F.explode("failed_rules").alias("rule_name")) for n, c in stored.items()
    ])
    return out.groupBy("table_name", "rule_name").agg(F.count(F.lit(1)).alias("rejected_rows"))


def cascade_rejections(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Rows valid on their own but lost because a parent, or a parent's parent, was rejected.

    ``self_valid_rows`` pass every rule but the foreign keys; ``lost_rows`` is
    ``self_valid_rows - valid_rows``.
    """
    stored = run_validation(spark, sources, root)
    parts = []
    for n, c in stored.items():
        own = F.filter("failed_rules", lambda r: r != F.lit("foreign_key"))
        parts.append(c.select(
            F.lit(n).alias("table_name"),
            (F.size(own) == 0).alias("_self"), (F.size("failed_rules") == 0).alias("_ok"),
        ))
    agg = _union(parts).groupBy("table_name").agg(
        F.count(F.when(F.col("_self"), 1)).alias("self_valid_rows"),
        F.count(F.when(F.col("_ok"), 1)).alias("valid_rows"),
    )
    return agg.select("table_name", "self_valid_rows", "valid_rows",
                      (F.col("self_valid_rows") - F.col("valid_rows")).alias("lost_rows"))


def reload_relational_model(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Load all tables again from newer exports, every known code keeping its id.

    Returns, for each table that stores code ids and each code its valid rows
    stand for, how many rows do (``row_count``) and whether the code was absent
    from the tables before this load (``is_new``).
    """
    before = {n: _stored_codes(spark, root, n) for n in CODE_TEXTS}
    run_validation(spark, sources, root, stored_codes=before)
    parts = []
    for name in TABLE_ORDER:
        for fk in CONTRACTS[name].foreign_keys:
            if fk.parent not in CODE_TEXTS:
                continue
            ident, code = (c.name for c in CONTRACTS[fk.parent].columns[:2])
            counts = stored_rows(spark, root, name).groupBy(F.col(fk.column).alias(ident)).agg(F.count(F.lit(1)).alias("row_count"))
            named = counts.join(stored_rows(spark, root, fk.parent), ident)
            if before[fk.parent] is None:
                named = named.withColumn("known", F.lit(None))
            else:
                named = named.join(before[fk.parent].select(code, F.lit(True).alias("known")), code, "left")
            parts.append(named.select(
                F.lit(name).alias("table_name"), F.col(code).alias("code"), F.col("known").isNull().alias("is_new"), "row_count"
            ))
    return _union(parts)


#: Columns whose texts the model wants in lower case and without outer spaces.
REPAIRED_COLUMNS = ("city", "state", "order_status", "payment_type", "product_category_name", "origin", "lead_type")


def repair_texts(df: DataFrame) -> DataFrame:
    """The same rows with codes and places in lower case and without leading and trailing spaces."""
    return df.withColumns({c: F.trim(F.lower(c)) for c in REPAIRED_COLUMNS if c in df.columns})


def _repaired_code_texts(texts: DataFrame, table: str) -> DataFrame:
    """The different texts of a code table as they are in the repaired exports."""
    code, text = CONTRACTS[table].columns[1].name, CODE_TEXTS[table][1]
    return repair_texts(texts.withColumnRenamed(code, text)).distinct().withColumnRenamed(text, code)


def repair_exports(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write repaired copies of the exports and load the model from both.

    The copies go to ``{root}/repaired/{export}.parquet``, a folder that every
    job can read; the exports stay as they are.  Returns the valid rows of each
    relational table from the raw and from the repaired exports.
    """
    def repaired(name: str) -> DataFrame:
        path = f"{root.rstrip('/')}/repaired/{name}.parquet"
        repair_texts(sources[name]).write.mode("overwrite").parquet(path)
        return spark.read.schema(sources[name].schema).parquet(path)

    clean = dict(zip(sources, run_together(spark, repaired, list(sources)), strict=True))
    # Messages hold no repaired text, so they are numbered once for both loads.
    ready = {"review_message": Candidates(sources)["review_message"]}
    # Codes are few: those of the repaired exports are told from the raw ones without another look at the rows.
    texts = dict(zip(CODE_TEXTS, run_together(spark, lambda name: _code_texts(sources, name).checkpoint(), CODE_TEXTS), strict=True))
    clean_texts = {name: _repaired_code_texts(raw, name) for name, raw in texts.items()}
    before = validate_relational_model(spark, sources, f"{root.rstrip('/')}/from-raw", ready, texts)
    after = validate_relational_model(spark, clean, f"{root.rstrip('/')}/from-repaired", ready, clean_texts)
    counts = _union([
        before.select("table_name", F.col("valid_rows").alias("valid_before"), F.lit(0).alias("valid_after")),
        after.select("table_name", F.lit(0).alias("valid_before"), F.col("valid_rows").alias("valid_after")),
    ])
    return counts.groupBy("table_name").agg(F.sum("valid_before").alias("valid_before"), F.sum("valid_after").alias("valid_after"))
