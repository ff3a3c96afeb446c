"""Explicit schemas for the input tables. Schema inference is never used."""

AMOUNT = "decimal(38,18)"
CENTS = "decimal(38,2)"
PRICE = "decimal(10,2)"

ORDER_FIELDS = ["order_id", "customer_id", "status", "amount", "ordered_at"]
ORDER_VALUES = ORDER_FIELDS[1:]

TABLES = {
    "order_pages": (
        "shop_id bigint, run_day date, page_no bigint, attempt_no bigint, "
        "requested_at timestamp, http_status int, elapsed_ms int, body string"
    ),
    "api_answers": (
        "shop_id bigint, run_day date, page_no bigint, attempt_no bigint, http_status int, "
        "elapsed_ms int, body string"
    ),
    "stg_orders": (
        f"order_id bigint, customer_id bigint, status string, amount {AMOUNT}, "
        "ordered_at timestamp, loaded_at timestamp"
    ),
    "dead_letters": "run_day date, line_text string",
    "products": f"id bigint, title string, price {PRICE}, fetched_at timestamp",
    "product_feed": (
        "feed_seq bigint, load_id bigint, id bigint, title string, price double, "
        "fetched_at timestamp"
    ),
    "order_messages": (
        "message_id bigint, customer_key bigint, received_at timestamp, payload string"
    ),
    "order_changes": (
        "lsn bigint, committed_at timestamp, op string, order_id bigint, customer_id bigint, "
        f"status string, amount {AMOUNT}, ordered_at timestamp"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    # Star schema tables declare only the columns that the jobs read.
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "customer": "c_custkey bigint, c_nationkey bigint",
    "part": "p_partkey bigint",
    "nation": "n_nationkey bigint, n_name string, n_regionkey bigint",
    "region": "r_regionkey bigint, r_name string",
}

# Primary keys of the input tables that are also stored in the warehouse.
KEYS = {"stg_orders": ["order_id"], "products": ["id"]}
