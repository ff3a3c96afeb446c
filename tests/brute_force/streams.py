"""Expected output of each streaming consumer, computed from its full input as one ordered batch."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from tests.brute_force import orders, warehouse
from tests.brute_force.records import normalise_text
from tests.support import group_by, select_fields

HOUR = timedelta(hours=1)


def _get_valid_messages(data):
    return [m for m in orders.messages(data) if m["is_valid"]]


def _truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def stream_order_ingest(data):
    table = orders.stored(data)
    for m in _get_valid_messages(data):
        existing = table.get(m["order_id"], m)
        table[m["order_id"]] = {
            **existing,
            **select_fields(m, *orders.UPDATE_COLUMNS),
            "loaded_at": m["received_at"],
        }
    return table.values()


def stream_landed_pages(data):
    for run in orders.runs(data):
        state = {"run_state": run.outcome, "awaited_page": None}
        if run.stop_reason == "absent":
            state = {"run_state": "waiting", "awaited_page": run.stop_page}
        yield {**run.key, **run.counts, **state}


stream_events_to_warehouse = warehouse.landed_events


def stream_hourly_orders(data):
    first_messages = [
        group[0] for group in group_by(_get_valid_messages(data), "order_id").values()
    ]
    windowed = [
        {**m, "hour": _truncate_to_hour(m["ordered_at"])} for m in first_messages
    ]
    for hour, group in group_by(windowed, "hour").items():
        yield {
            "hour_start": hour,
            "order_count": len(group),
            "amount": sum(m["amount"] for m in group),
            "late_orders": sum(
                m["received_at"] - m["ordered_at"] > HOUR for m in group
            ),
        }


def stream_reject_rate(data):
    counts = Counter()
    for m in orders.messages(data):
        for slide_offset in range(4):
            minutes = 15 * (m["received_at"].minute // 15 - slide_offset)
            counts[
                _truncate_to_hour(m["received_at"]) + timedelta(minutes=minutes),
                m["is_valid"],
            ] += 1
    for start in {start for start, _ in counts}:
        valid = counts[start, True]
        rejected = counts[start, False]
        rate = rejected / (valid + rejected)
        totals = {"valid_rows": valid, "rejected_rows": rejected, "reject_rate": rate}
        yield {
            "window_start": start,
            **totals,
            "gate_tripped": valid > 0 and rate > 0.01,
        }


def stream_unpaid_orders(data):
    max_received_at = max(
        (m["received_at"] for m in data["order_messages"]), default=None
    )
    for order_id, group in group_by(_get_valid_messages(data), "order_id").items():
        announced_at, settled_at = (
            min(
                (
                    m["received_at"]
                    for m in group
                    if normalise_text(m["status"]) in statuses
                ),
                default=None,
            )
            for statuses in (["new"], ["paid", "cancelled"])
        )
        if (
            announced_at
            and (due_at := announced_at + HOUR) < max_received_at
            and (settled_at is None or settled_at > due_at)
        ):
            yield {
                "order_id": order_id,
                "announced_at": announced_at,
                "due_at": due_at,
                "settled_at": settled_at,
            }


def stream_product_demand(data):
    catalogue = {
        row["id"]: select_fields(row, "title", "price") for row in data["products"]
    }
    for product_id, group in group_by(warehouse.lines(data), "product_id").items():
        product = catalogue.get(product_id, {"title": None, "price": None})
        units = sum(line["qty"] for line in group)
        yield {
            "product_id": product_id,
            **product,
            "units": units,
            "order_count": len(group_by(group, "order_id")),
            "list_value": (
                None if product["price"] is None else units * product["price"]
            ),
        }


def stream_late_message_quarantine(data):
    windowed, max_received_at = [], None
    for m in orders.messages(data):
        max_received_at = max(max_received_at or m["received_at"], m["received_at"])
        is_new_order = m["is_valid"] and normalise_text(m["status"]) == "new"
        hour = _truncate_to_hour(
            min(m["ordered_at"], m["received_at"]) if is_new_order else m["received_at"]
        )
        windowed.append(
            {
                **m,
                "announces": is_new_order,
                "hour": hour,
                "late": max_received_at - hour >= 3 * HOUR,
            }
        )
    for hour, group in group_by(windowed, "hour").items():
        on_time = [m for m in group if not m["late"]]
        yield {
            "hour_start": hour,
            "messages": len(on_time),
            "rejected_messages": sum(not m["is_valid"] for m in on_time),
            "new_orders": len({m["order_id"] for m in on_time if m["announces"]}),
            "late_messages": len(group) - len(on_time),
            "is_closed": max_received_at - hour >= 3 * HOUR,
        }
