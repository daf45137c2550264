"""Output and state tables that jobs store in the warehouse alongside the shop's base tables."""

from dataclasses import replace

from tillwright.schemas import (
    BOOLEAN,
    CHANGE_LOG,
    CHECKOUT_ROWS,
    CUSTOMERS,
    DATE,
    DOUBLE,
    ENTITIES,
    INT,
    LINES,
    LONG,
    MONEY,
    ORDERS,
    PRODUCTS,
    TEXT,
    TIME,
    Table,
    declare_table,
)
from tillwright.sources.feeds import FEEDS


def _declare_like(table: Table, name: str, **extra_columns) -> Table:
    return declare_table(
        name,
        list(table.key),
        **{field.name: field.dataType for field in table.schema},
        **extra_columns,
    )


def _mark_derived(table: Table, *sources: Table) -> Table:
    return replace(table, derived_from=sources or tuple(ENTITIES.values()))


# Ingestion.
LOADED_CUSTOMERS = declare_table(
    "loaded_customers",
    ["customer_id"],
    customer_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    birth_date=DATE,
    zip=LONG,
)
ZIP_PLACES = declare_table(
    "zip_places",
    [],
    zip=LONG,
    city=TEXT,
    state=TEXT,
    customer_count=LONG,
    is_conflict=BOOLEAN,
)
ZIP_CONFLICTS = declare_table(
    "quarantine_zips", [], zip=LONG, city=TEXT, state=TEXT, customer_count=LONG
)
QUARANTINES = {
    feed: declare_table(
        f"quarantine_{feed.name}",
        [],
        feed=TEXT,
        file_name=TEXT,
        raw_line=TEXT,
        reason=TEXT,
    )
    for feed in FEEDS
}
UNIT_COUNTS = declare_table(
    "unit_counts",
    ["order_id", "product_id"],
    order_id=LONG,
    product_id=LONG,
    quantity=LONG,
)

# Reports and search.
REPORT = _mark_derived(
    declare_table(
        "product_customers", ["product_id"], app=TEXT, product_id=LONG, customers=TEXT
    )
)
BUYER_NAMES = _mark_derived(
    declare_table(
        "product_buyer_names",
        ["product_id", "last_name", "first_name"],
        product_id=LONG,
        last_name=TEXT,
        first_name=TEXT,
        customer_count=LONG,
        order_count=LONG,
    )
)
WORD_INDEX = replace(
    _mark_derived(
        declare_table(
            "buyer_tokens",
            ["token", "product_id"],
            token=TEXT,
            product_id=LONG,
            occurrences=LONG,
        )
    ),
    sorted_by=("token", "product_id"),
)
# Word index changes from the latest patch, for search services that replicate the index.
WORD_INDEX_CHANGES = declare_table(
    "buyer_token_changes",
    ["token", "product_id"],
    token=TEXT,
    product_id=LONG,
    old_occurrences=LONG,
    new_occurrences=LONG,
)
PRODUCTS_BY_NAME = replace(
    PRODUCTS,
    name="products_by_name",
    derived_from=(PRODUCTS,),
    sorted_by=("app", "product_id"),
)

# Change data capture. The first three tables hold the state needed to handle late or duplicate changes.
RECEIVED_CHANGES = _declare_like(CHANGE_LOG, "received_changes")
OPENING_PRODUCTS = _mark_derived(_declare_like(PRODUCTS, "opening_products"), PRODUCTS)
PARKED_TOTALS = _mark_derived(
    declare_table("parked_totals", ["order_id"], order_id=LONG, total_price=MONEY),
    ORDERS,
    LINES,
)
SKIPPED_CHANGES = _declare_like(CHANGE_LOG, "skipped_changes")
# Key constraint validation: the status of every change, and the full record of each rejected change.
CHANGE_VERDICTS = declare_table(
    "change_verdicts", ["seq"], seq=LONG, entity=TEXT, op=TEXT, status=TEXT
)
REFUSED_CHANGES = _declare_like(CHANGE_LOG, "quarantine_change_log", status=TEXT)
COMPACTED_CHANGES = declare_table(
    "compacted_changes",
    [],
    entity=TEXT,
    order_id=LONG,
    product_id=LONG,
    customer_id=LONG,
    net_action=TEXT,
    last_seq=LONG,
    change_count=LONG,
    buyer_id=LONG,
    quantity=LONG,
    app=TEXT,
    price=MONEY,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    address=TEXT,
    birth_date=DATE,
    zip=LONG,
)
COUNTED_CHANGES = declare_table(
    "counted_changes",
    ["seq"],
    seq=LONG,
    change_time=TIME,
    arrived_at=TIME,
    entity=TEXT,
    op=TEXT,
)
HOURLY_CHANGES = declare_table(
    "hourly_changes",
    ["hour_start", "entity", "op"],
    hour_start=TIME,
    entity=TEXT,
    op=TEXT,
    change_count=LONG,
    late_count=LONG,
)

# Submitted sales: every entry with its validation result, plus a quarantine copy of the rejected entries.
_OUTCOME_COLUMNS = dict(admitted=BOOLEAN, first_failed_entry=LONG, reason=TEXT)
_SALES_TABLES = (CUSTOMERS, ORDERS, LINES)
DECIDED_ENTRIES = _mark_derived(
    _declare_like(CHECKOUT_ROWS, "decided_entries", **_OUTCOME_COLUMNS), *_SALES_TABLES
)
REJECTED_ENTRIES = _mark_derived(
    _declare_like(CHECKOUT_ROWS, "quarantine_checkout_rows", **_OUTCOME_COLUMNS),
    *_SALES_TABLES,
)
# The number of lines that posted sales added to each order, and the total to restore if they are all rolled back.
ORDER_GAINS = _mark_derived(
    declare_table(
        "order_gains",
        ["order_id"],
        order_id=LONG,
        gained_lines=LONG,
        earlier_total=MONEY,
    ),
    *_SALES_TABLES,
)

# Fitted models and their predictions.
SEGMENT_SCALING = declare_table(
    "segment_scaling", ["measure"], measure=TEXT, mean=DOUBLE, deviation=DOUBLE
)
SEGMENT_CENTRES = declare_table(
    "segment_centres",
    ["segment"],
    segment=INT,
    order_count=DOUBLE,
    product_count=DOUBLE,
    spend=DOUBLE,
)
CUSTOMER_SEGMENTS = declare_table(
    "customer_segments",
    ["customer_id"],
    customer_id=LONG,
    order_count=LONG,
    product_count=LONG,
    spend=MONEY,
    segment=INT,
)
TASTE_MEMBERS = declare_table(
    "taste_members", ["customer_id"], customer_id=LONG, taste=INT
)
TASTE_RANKINGS = declare_table(
    "taste_rankings",
    ["taste", "rank"],
    taste=INT,
    rank=LONG,
    product_id=LONG,
    score=DOUBLE,
)
RECOMMENDATIONS = declare_table(
    "recommendations",
    ["customer_id", "place"],
    customer_id=LONG,
    place=LONG,
    product_id=LONG,
    score=DOUBLE,
)
RECOMMENDATION_HITS = declare_table(
    "recommendation_hits", ["method"], method=TEXT, suggested=LONG, hits=LONG
)
ORDER_NORMS = declare_table(
    "order_norms", ["measure"], measure=TEXT, median=DOUBLE, fence=DOUBLE
)
UNUSUAL_ORDERS = declare_table(
    "unusual_orders",
    ["order_id"],
    order_id=LONG,
    customer_id=LONG,
    line_count=LONG,
    score=DOUBLE,
    reasons=TEXT,
)
ORDERS_TO_REVIEW = declare_table(
    "orders_to_review",
    ["order_id"],
    order_id=LONG,
    line_count=LONG,
    score=DOUBLE,
    reasons=TEXT,
)
