"""Reference implementations of the marts and audits that read JSON or can't be expressed in SQL."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, groupby, pairwise, permutations

import numpy as np

from tests.brute_force import orders, products
from tests.brute_force.records import (
    ORDER_FIELDS,
    normalise_text,
    convert,
    decode,
    to_integer,
)
from tests.support import group_by, select_fields

TERMINAL_STATUSES = ("delivered", "cancelled", "refunded")


def log(data):
    return [
        change
        for _, change in sorted({c["lsn"]: c for c in data["order_changes"]}.items())
    ]


def lines(data):
    """Yield the valid line items from each order's latest basket."""
    baskets = {
        m["order_id"]: m
        for m in orders.messages(data)
        if m["is_valid"] and isinstance(m["value"].get("lines"), list)
    }
    for m in baskets.values():
        for line_no, line in enumerate(m["value"]["lines"], start=1):
            if isinstance(line, dict):
                product_id = to_integer(line.get("product_id"))
                qty = to_integer(line.get("qty"))
                if product_id is not None and qty is not None and qty > 0:
                    order = select_fields(m, "order_id", "customer_id", "ordered_at")
                    yield {
                        **order,
                        "line_no": line_no,
                        "product_id": product_id,
                        "qty": qty,
                    }


def fct_order_lines(data):
    feed_rows = sorted(products.committed(data), key=lambda row: row["feed_seq"])
    price_history = group_by(
        sorted([*data["products"], *feed_rows], key=lambda row: row["fetched_at"]), "id"
    )
    for line in lines(data):
        versions = price_history.get(line["product_id"], [])
        as_of_count = bisect_right(
            versions, line["ordered_at"], key=lambda row: row["fetched_at"]
        )
        price = versions[as_of_count - 1]["price"] if as_of_count else None
        value = None if price is None else price * line["qty"]
        yield {**line, "list_price": price, "line_value": value}


def top_products_by_week(data):
    titles = {row["id"]: row["title"] for row in products.upsert_products(data)}
    lines_with_week = []
    for line in fct_order_lines(data):
        day = line["ordered_at"].date()
        lines_with_week.append(
            {**line, "week_start": day.fromordinal(day.toordinal() - day.weekday())}
        )
    for week_start, week_lines in group_by(lines_with_week, "week_start").items():
        sales = [
            {
                "product_id": product_id,
                "title": titles.get(product_id),
                "units": sum(line["qty"] for line in group),
                "order_count": len(group_by(group, "order_id")),
                "list_value": sum(line["line_value"] or 0 for line in group),
            }
            for product_id, group in group_by(week_lines, "product_id").items()
        ]
        sales.sort(key=lambda sale: (-sale["units"], sale["product_id"]))
        for rank, sale in enumerate(sales[:20], start=1):
            share = sale["units"] / sum(line["qty"] for line in week_lines)
            yield {**sale, "week_start": week_start, "place": rank, "unit_share": share}


def products_bought_together(data):
    baskets = [
        set(group_by(order_lines, "product_id"))
        for order_lines in group_by(lines(data), "order_id").values()
    ]
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranks = Counter()
    for (product, other), pair_orders in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        if pair_orders >= 3:
            ranks[product] += 1
            yield {
                "product_id": product,
                "other_product_id": other,
                "pair_orders": pair_orders,
                "product_orders": product_counts[product],
                "other_orders": product_counts[other],
                "confidence": pair_orders / product_counts[product],
                "lift": pair_orders
                / product_counts[product]
                * len(baskets)
                / product_counts[other],
                "place": ranks[product],
            }


def landed_events(data):
    for event in {repr(event): event for event in data["events"]}.values():
        has_required_fields = None not in (
            event["ts"],
            event["user_id"],
            event["event_type"],
        )
        if has_required_fields and (
            event["props"] is None or isinstance(decode(event["props"]), dict)
        ):
            yield {**event, "event_day": event["ts"].date()}


def fct_sessions(data):
    sorted_events = sorted(landed_events(data), key=lambda event: event["ts"])
    for user_id, events in group_by(sorted_events, "user_id").items():
        sessions = [events[:1]]
        for previous, event in pairwise(events):
            if event["ts"] - previous["ts"] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event)
        for session_no, session in enumerate(sessions, start=1):
            events_by_type = group_by(session, "event_type")
            views, clicks, purchases = (
                events_by_type.get(k, []) for k in ("view", "click", "purchase")
            )
            values = [purchase["value"] or 0.0 for purchase in purchases]
            yield {
                "user_id": user_id,
                "session_no": session_no,
                "started_at": session[0]["ts"],
                "ended_at": session[-1]["ts"],
                "event_count": len(session),
                "views": len(views),
                "clicks": len(clicks),
                "purchases": len(purchases),
                "purchase_value": sum(filter(math.isfinite, values), 0.0),
                "converted": any(p["ts"] > v["ts"] for p in purchases for v in views),
            }


def build_warehouse_marts(data):
    accepted_statuses = (
        "new",
        "payment_failed",
        "paid",
        "on_hold",
        "shipped",
        *TERMINAL_STATUSES,
    )
    for customer_orders in group_by(
        orders.backfill_orders(data), "customer_id"
    ).values():
        customer_orders.sort(key=lambda row: (row["ordered_at"], row["order_id"]))
        net_amount = sum(
            row["amount"]
            for row in customer_orders
            if normalise_text(row["status"]) not in TERMINAL_STATUSES[1:]
        )
        rounded_amounts = [
            row["amount"].quantize(Decimal("0.01")) for row in customer_orders
        ]
        for index, (row, running_amount) in enumerate(
            zip(customer_orders, accumulate(rounded_amounts))
        ):
            failed = {
                "status_accepted": normalise_text(row["status"])
                not in accepted_statuses,
                "amount_whole_cents": rounded_amounts[index] != row["amount"],
                "ordered_before_loaded": row["ordered_at"] > row["loaded_at"],
            }
            yield row | {
                "status": normalise_text(row["status"]) or "unknown",
                "amount": rounded_amounts[index],
                "order_day": row["ordered_at"].date(),
                "customer_order_no": index + 1,
                "running_amount": running_amount,
                "customer_orders": len(customer_orders),
                "customer_net_amount": net_amount,
                "customer_last_order_id": customer_orders[-1]["order_id"],
                "failed_tests": ",".join(filter(failed.get, failed)) or None,
            }


def refresh_customers_after_ingest(data):
    loaded_order_ids = {r["order_id"] for r in orders.submitted(data, orders.RUN_DAY)}
    existing_customer_ids = {row["customer_id"] for row in data["stg_orders"]}
    for customer_id, customer_orders in group_by(
        orders.ingest_orders(data), "customer_id"
    ).items():
        if any(row["order_id"] in loaded_order_ids for row in customer_orders):
            customer_orders.sort(key=lambda row: (row["ordered_at"], row["order_id"]))
            net_orders = [
                row
                for row in customer_orders
                if normalise_text(row["status"]) not in ("cancelled", "refunded")
            ]
            yield {
                "customer_id": customer_id,
                "order_count": len(customer_orders),
                "net_amount": sum(row["amount"] for row in net_orders),
                "first_ordered_at": customer_orders[0]["ordered_at"],
                "last_ordered_at": customer_orders[-1]["ordered_at"],
                "active_days": len(
                    {row["ordered_at"].date() for row in customer_orders}
                ),
                "last_order_id": customer_orders[-1]["order_id"],
                "last_status": normalise_text(customer_orders[-1]["status"]),
                "is_new": customer_id not in existing_customer_ids,
            }


def reconcile_feed_with_changes(data):
    from_feed = {row["order_id"]: row for row in orders.backfill_orders(data)}
    from_log = orders.stored(data)
    for change in log(data):
        from_log[change["order_id"]] = None if change["op"] == "D" else change
    for order_id in from_feed.keys() | from_log.keys():
        sides = {"feed": from_feed.get(order_id), "log": from_log.get(order_id)}
        present = [side for side, row in sides.items() if row]
        differing_fields = len(present) == 2 and [
            c for c in ORDER_FIELDS if sides["feed"][c] != sides["log"][c]
        ]
        if differing_fields or len(present) == 1:
            yield {
                "order_id": order_id,
                "verdict": "different" if differing_fields else f"only_{present[0]}",
                "differing_fields": (
                    ",".join(differing_fields) if differing_fields else None
                ),
                **{
                    f"{side}_{c}": row and row[c]
                    for side, row in sides.items()
                    for c in ORDER_FIELDS
                },
            }


def status_outcome_probabilities(data):
    """Compute absorption probabilities by squaring the transition matrix 40 times (2**40 steps)."""
    status_records = [
        c for c in log(data) if c["op"] != "D" and c["status"] is not None
    ]
    transition_counts = Counter(
        transition
        for changes in group_by(status_records, "order_id").values()
        for transition in pairwise(
            status
            for status, _ in groupby(normalise_text(c["status"]) for c in changes)
        )
    )
    states = sorted(
        {status for transition in transition_counts for status in transition}.union(
            TERMINAL_STATUSES
        )
    )
    matrix = np.array(
        [
            [transition_counts[a, b] * (a not in TERMINAL_STATUSES) for b in states]
            for a in states
        ],
        float,
    )
    matrix += np.diag(matrix.sum(axis=1) == 0)
    for _ in range(40):
        matrix /= matrix.sum(axis=1, keepdims=True)
        matrix = matrix @ matrix
    for status, row in zip(states, matrix):
        if status not in TERMINAL_STATUSES:
            yield {
                "status": status,
                **{f"p_{o}": float(row[states.index(o)]) for o in TERMINAL_STATUSES},
            }


def order_id_gaps(data):
    rejected_ids = {
        convert(dead_letter["row"])["order_id"]
        for dead_letter in orders.parse_dead_letters(data)
    }
    rejected_ids = sorted(rejected_ids - {None})
    for low, high in pairwise(sorted(orders.stored(data))):
        if missing_count := high - low - 1:
            rejected_count = bisect_left(rejected_ids, high) - bisect_right(
                rejected_ids, low
            )
            gap = {
                "gap_start": low + 1,
                "gap_end": high - 1,
                "missing_ids": missing_count,
            }
            yield {
                **gap,
                "dead_lettered_ids": rejected_count,
                "explained": rejected_count == missing_count,
            }
