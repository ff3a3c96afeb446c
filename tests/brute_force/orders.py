"""Reference implementations of the order jobs: sequential pagination and row-by-row upserts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import cache
from itertools import count
from statistics import median

from tests.brute_force import records as rules
from tests.brute_force.records import (
    ORDER_FIELDS,
    canonical,
    decode,
    json_type,
    validate_record,
)
from tests.support import group_by, select_fields

RUN_DAY = date(2026, 3, 20)
RERUN_AT = datetime(2026, 4, 1, tzinfo=timezone.utc)
UPDATE_COLUMNS = ("status", "amount", "ordered_at")


@dataclass
class IngestRun:
    key: dict
    answers: dict
    records: list
    stop_page: int
    stop_reason: str

    @property
    def valid(self):
        return [r for r in self.records if r["is_valid"]]

    @property
    def counts(self):
        valid_count = len(self.valid)
        page_count = len({r["page_no"] for r in self.records})
        return {
            "pages": page_count,
            "valid_rows": valid_count,
            "rejected_rows": len(self.records) - valid_count,
        }

    @property
    def outcome(self):
        if self.stop_reason in ("fetch_failed", "bad_body"):
            return self.stop_reason
        exceeds_threshold = self.valid and self.counts["rejected_rows"] * 100 > len(
            self.records
        )
        return "gate_failed" if exceeds_threshold else "loaded"

    @property
    def submitted(self):
        return self.valid if self.outcome == "loaded" else []


def get_successful_response(attempts):
    allowed_attempts = sorted(attempts, key=lambda a: a["attempt_no"])[:5]
    return next(
        (a for a in allowed_attempts if 200 <= (a["http_status"] or 0) <= 299), None
    )


def _extract_page_records(response):
    envelope = decode(response["body"]) if response else None
    data = envelope.get("data") if isinstance(envelope, dict) else None
    return data if isinstance(data, list) else []


def walk(key, responses):
    records = []
    for page_no in count(1):
        if page_no not in responses:
            return records, page_no, "absent"
        if responses[page_no] is None:
            return records, page_no, "fetch_failed"
        envelope = decode(responses[page_no]["body"])
        if not isinstance(envelope, dict):
            return records, page_no, "bad_body"
        if not envelope.get("data"):
            return records, page_no, "empty"
        if not isinstance(envelope["data"], list):
            return records, page_no, "bad_body"
        for pos, value in enumerate(envelope["data"]):
            records.append(
                {
                    **key,
                    "page_no": page_no,
                    "pos": pos,
                    "value": value,
                    **validate_record(value),
                }
            )
        if not envelope.get("has_more"):
            return records, page_no, "no_more"


@cache
def runs(data):
    """Return all ingest runs in load order."""
    result = []
    for (day, shop), rows in sorted(
        group_by(data["order_pages"], "run_day", "shop_id").items()
    ):
        key = {"shop_id": shop, "run_day": day}
        responses = {
            page: get_successful_response(attempts)
            for page, attempts in group_by(rows, "page_no").items()
        }
        result.append(IngestRun(key, responses, *walk(key, responses)))
    return result


def get_scanned_records(data):
    return [record for run in runs(data) for record in run.records]


def submitted(data, day=None):
    return [
        r for run in runs(data) for r in run.submitted if day in (None, r["run_day"])
    ]


def stored(data):
    return {row["order_id"]: row for row in data["stg_orders"]}


def load(table, records, loaded_at=None):
    table = dict(table)
    for r in records:
        midnight = datetime.combine(
            r["run_day"] + timedelta(days=1), time(), timezone.utc
        )
        existing = table.get(r["order_id"], select_fields(r, "order_id", "customer_id"))
        table[r["order_id"]] = {
            **existing,
            **select_fields(r, *UPDATE_COLUMNS),
            "loaded_at": loaded_at or midnight,
        }
    return table


@cache
def messages(data):
    """Return the deduplicated messages in topic order, with their validation results."""
    distinct = {m["message_id"]: m for m in data["order_messages"]}
    decoded = ((m, decode(m["payload"])) for _, m in sorted(distinct.items()))
    return [{**m, "value": value, **validate_record(value)} for m, value in decoded]


def parse_dead_letters(data):
    for line in data["dead_letters"]:
        dead_letter = decode(line["line_text"])
        if (
            isinstance(dead_letter, dict)
            and "row" in dead_letter
            and isinstance(dead_letter.get("error"), str)
        ):
            yield {**line, **select_fields(dead_letter, "row", "error")}


def ingest_orders(data):
    return load(stored(data), submitted(data, RUN_DAY)).values()


def backfill_orders(data):
    return load(stored(data), submitted(data)).values()


upsert_orders = backfill_orders


def load_orders_to_database(data):
    return load({}, submitted(data)).values()


def resume_backfill(data):
    table = stored(data)
    for day in sorted({run.key["run_day"] for run in runs(data)}):
        day_runs = [run for run in runs(data) if run.key["run_day"] == day]
        table = load(table, submitted(data, day))
        yield {
            "run_day": day,
            "start_no": 1 if day < date(2026, 3, 15) else 2,
            "loaded_rows": sum(len(run.submitted) for run in day_runs),
            "failed_runs": sum(run.outcome != "loaded" for run in day_runs),
            "table_rows": len(table),
        }


def rerun_order_day(data):
    before = load(stored(data), submitted(data))
    after = load(before, submitted(data, RUN_DAY), RERUN_AT)
    for order_id in {r["order_id"] for r in submitted(data, RUN_DAY)}:
        old, new = before[order_id], after[order_id]
        changed = select_fields(old, *UPDATE_COLUMNS) != select_fields(
            new, *UPDATE_COLUMNS
        )
        yield {**new, "status_before": old["status"], "set_back": changed}


def dead_letter_sink(data):
    for r in get_scanned_records(data):
        if not r["is_valid"]:
            yield {
                **r,
                "json_type": json_type(r["value"]),
                "line_text": canonical(r["value"]),
            }


json_encode = dead_letter_sink


def dead_letter_triage(data):
    errors = {
        dead_letter["line_text"]: dead_letter["error"]
        for dead_letter in parse_dead_letters(data)
    }
    lines = [
        {
            **line,
            "run_month": line["run_day"].replace(day=1),
            "error": errors.get(line["line_text"]),
        }
        for line in data["dead_letters"]
    ]
    for month, month_lines in group_by(lines, "run_month").items():
        month_distinct_count = len(group_by(month_lines, "run_day", "line_text"))
        for error, group in group_by(month_lines, "error").items():
            distinct_count = len(group_by(group, "run_day", "line_text"))
            yield {
                "run_month": month,
                "readable": error is not None,
                "error": error or "",
                "line_count": len(group),
                "distinct_lines": distinct_count,
                "first_day": min(line["run_day"] for line in group),
                "last_day": max(line["run_day"] for line in group),
                "month_share": distinct_count / month_distinct_count,
            }


def dead_letter_replay(data):
    recovered, existing_orders = [], stored(data)
    for dead_letter in parse_dead_letters(data):
        row = dead_letter["row"]
        if isinstance(row, dict):
            if isinstance(row.get("amount"), str) and re.fullmatch(
                "[0-9]+,[0-9]+", row["amount"]
            ):
                row["amount"] = row["amount"].replace(",", ".")
            row.setdefault("ordered_at", row.get("created_at"))
        if validate_record(row)["is_valid"]:
            recovered.append({**dead_letter, **validate_record(row)})
    for order_id, lines in group_by(recovered, "order_id").items():
        latest = max(
            lines, key=lambda line: (line["run_day"], line["line_text"].encode())
        )
        action = "skipped" if order_id in existing_orders else "inserted"
        yield {**latest, "line_count": len(lines), "action": action}


def rest_paginated_scan(data):
    for run in runs(data):
        for arrival_no, r in enumerate(run.records, start=1):
            json_fields = {
                "json_type": json_type(r["value"]),
                "record": canonical(r["value"]),
            }
            yield {**r, "arrival_no": arrival_no, **json_fields}


def coerce_order_fields(data):
    return messages(data)


def validate_orders(data):
    return [
        r if r["is_valid"] else {**r, **dict.fromkeys(ORDER_FIELDS)}
        for r in get_scanned_records(data)
    ]


def ingest_run_report(data):
    for run in runs(data):
        run_status = {"outcome": run.outcome, "exit_code": int(run.outcome != "loaded")}
        yield {**run.key, **run.counts, **run_status, "loaded_rows": len(run.submitted)}


def page_row_counts(data):
    for run in runs(data):
        seen, running_total = set(), 0
        for page_no, page in group_by(run.records, "page_no").items():
            ids = [r["order_id"] for r in page if r["is_valid"]]
            running_total += len(page)
            counts = {"records": len(page), "running_records": running_total}
            duplicate_count = sum(order_id in seen for order_id in ids)
            yield {
                **run.key,
                "page_no": page_no,
                **counts,
                "repeated_orders": duplicate_count,
            }
            seen.update(ids)


def batch_running_total(data, size=1000):
    for run in runs(data):
        valid = run.valid
        for start in range(0, len(valid), size):
            batch = valid[start : start + size]
            if len(batch) == size or run.outcome == "loaded":
                yield {
                    **run.key,
                    "batch_no": start // size,
                    "batch_rows": len(batch),
                    "running_total": start + len(batch),
                    "first_order_id": batch[0]["order_id"],
                    "last_order_id": batch[-1]["order_id"],
                    "committed": run.outcome == "loaded",
                }


def upsert_dry_run(data):
    before = stored(data)
    for order_id, group in group_by(submitted(data), "order_id").items():
        old, new = before.get(order_id), group[-1]
        changed_fields = ",".join(
            name for name in UPDATE_COLUMNS if old and old[name] != new[name]
        )
        yield {
            "order_id": order_id,
            "submissions": len(group),
            "action": (
                "insert" if not old else "update" if changed_fields else "restamp"
            ),
            "changed_fields": changed_fields or None,
            "amount_delta": new["amount"] - (old["amount"] if old else 0),
        }


def upsert_conflicts(data):
    table = stored(data)
    for r in submitted(data):
        existing = table.get(r["order_id"], r)
        flags = {
            "customer_ignored": r["customer_id"] != existing["customer_id"],
            "time_regressed": r["ordered_at"] < existing["ordered_at"],
        }
        if any(flags.values()):
            yield {
                **r,
                **flags,
                **{f"held_{c}": existing[c] for c in ("customer_id", "ordered_at")},
            }
        table[r["order_id"]] = {**existing, **select_fields(r, *UPDATE_COLUMNS)}


def unloaded_orders(data):
    final_table = load(stored(data), submitted(data))
    for order_id, group in group_by(get_scanned_records(data), "order_id").items():
        if order_id is not None and order_id not in final_table:
            yield {
                "order_id": order_id,
                "rejected_records": sum(not r["is_valid"] for r in group),
                "rolled_back_records": sum(r["is_valid"] for r in group),
                "first_day": group[0]["run_day"],
                "last_day": group[-1]["run_day"],
                "last_shop_id": group[-1]["shop_id"],
            }


def pagination_audit(data):
    for run in runs(data):
        page_sizes = [
            len(_extract_page_records(r))
            for page, r in run.answers.items()
            if page > run.stop_page
        ]
        unread_counts = {
            "stranded_pages": sum(map(bool, page_sizes)),
            "stranded_records": sum(page_sizes),
        }
        yield {
            **run.key,
            "stop_page": run.stop_page,
            "stop_reason": run.stop_reason,
            **unread_counts,
        }


def feed_schema_drift(data):
    objects = [r for r in get_scanned_records(data) if isinstance(r["value"], dict)]
    first_seen = {}
    for day, group in group_by(objects, "run_day").items():
        field_type_counts = Counter(
            (k, json_type(v)) for r in group for k, v in r["value"].items()
        )
        for (name, field_type), n in field_type_counts.items():
            yield {
                "run_day": day,
                "field_name": name,
                "json_type": field_type,
                "records": n,
                "day_share": n / len(group),
                "in_model": name in ORDER_FIELDS,
                "first_seen": first_seen.setdefault((name, field_type), day),
            }


def late_arrival_profile(data):
    existing_orders = stored(data)
    new_records = [
        r
        for r in get_scanned_records(data)
        if r["is_valid"] and r["order_id"] not in existing_orders
    ]
    first_arrivals = [
        {**first, "lag": (first["run_day"] - first["ordered_at"].date()).days}
        for first, *_ in group_by(new_records, "order_id").values()
    ]
    running_total = 0
    for lag, group in sorted(group_by(first_arrivals, "lag").items()):
        running_total += len(group)
        totals = {"order_count": len(group), "amount": sum(r["amount"] for r in group)}
        yield {
            "lag_days": lag,
            **totals,
            "cumulative_share": running_total / len(first_arrivals),
        }


def feed_volume_anomalies(data):
    loaded_counts = {
        (run.key["shop_id"], run.key["run_day"]): len(run.submitted)
        for run in runs(data)
    }
    days = [day for _, day in loaded_counts]
    for shop in {shop for shop, _ in loaded_counts}:
        history = []
        for day in map(
            date.fromordinal, range(min(days).toordinal(), max(days).toordinal() + 1)
        ):
            row_count = loaded_counts.get((shop, day), 0)
            baseline = median(history[-7:]) if len(history) >= 7 else None
            if (shop, day) not in loaded_counts:
                status = "missing"
            elif baseline is None:
                status = "unknown"
            else:
                status = (
                    "low"
                    if row_count < baseline / 2
                    else "high" if row_count > baseline * 2 else "ok"
                )
            key = {"shop_id": shop, "run_day": day}
            yield {
                **key,
                "loaded_rows": row_count,
                "baseline": baseline,
                "verdict": status,
            }
            history.append(row_count)


def day_filter(data):
    return [
        response for response in data["order_pages"] if response["run_day"] == RUN_DAY
    ]


def iso_day(data):
    for day, n in Counter(run.key["run_day"] for run in runs(data)).items():
        formatted = {
            "day_argument": day.isoformat(),
            "dead_letter_folder": f"dead_letters/run_day={day}",
        }
        yield {"run_day": day, "runs": n, **formatted}


def json_decode(data):
    for response in data["order_pages"]:
        body = decode(response["body"])
        members = body if isinstance(body, dict) else {}
        types = {
            f"{k}_type": json_type(members.get(k, rules.MALFORMED))
            for k in ("data", "has_more")
        }
        yield {**response, "body_type": json_type(body), **types}


def page_unnest(data):
    for run in runs(data):
        for page_no, response in run.answers.items():
            for pos, value in enumerate(_extract_page_records(response)):
                yield {
                    **run.key,
                    "page_no": page_no,
                    "pos": pos,
                    "record": canonical(value),
                }


def order_projection(data):
    for r in get_scanned_records(data):
        members = r["value"] if isinstance(r["value"], dict) else {}
        yield {
            **r,
            **{
                c: canonical(members[c]) if c in members else None for c in ORDER_FIELDS
            },
        }


def coerce_types(data):
    return get_scanned_records(data)


def required_fields(data):
    for r in get_scanned_records(data):
        if not isinstance(r["value"], dict):
            yield {**r, "field_name": "record", "fault": "not an object"}
            continue
        for name in ORDER_FIELDS:
            if r["value"].get(name) is None:
                yield {
                    **r,
                    "field_name": name,
                    "fault": "null" if name in r["value"] else "missing",
                }


def amount_range_check(data):
    for m in messages(data):
        if (
            m["amount"] is not None
            and (raw_amount := rules.to_unrounded_amount(m["value"]["amount"])) < 0
        ):
            yield {**m, "amount_as_sent": raw_amount}


def validate_split(data):
    return [{**m, "error": m["bad_fields"]} for m in messages(data)]


def validation_counts(data):
    for day, reports in group_by(ingest_run_report(data), "run_day").items():
        counts = {
            c: sum(report[c] for report in reports)
            for c in ("valid_rows", "rejected_rows")
        }
        yield {"run_day": day, **counts}


def reject_rate_gate(data):
    for run in runs(data):
        rate = run.counts["rejected_rows"] / len(run.records) if run.records else None
        exceeds_threshold = rate is not None and rate > 0.01
        flags = {
            "trips": exceeds_threshold and bool(run.valid),
            "trips_strict": exceeds_threshold,
        }
        yield {**run.key, "reject_rate": rate, **flags}


def loaded_total(data):
    for day, group in group_by(submitted(data), "run_day").items():
        order_count = len(group_by(group, "order_id"))
        yield {"run_day": day, "loaded_rows": len(group), "order_count": order_count}


def batch_assignment(data, size=1000):
    for run in runs(data):
        for index, r in enumerate(run.valid):
            yield {**r, "row_no": index + 1, "batch_no": index // size}


def collapse_repeated_keys(data):
    for group in group_by(submitted(data), "order_id").values():
        yield {**group[-1], "customer_id": group[0]["customer_id"]}


def load_timestamp(data):
    counts = Counter(
        row["loaded_at"]
        for row in load(stored(data), submitted(data), RERUN_AT).values()
    )
    return [
        {"loaded_at": loaded_at, "order_count": n} for loaded_at, n in counts.items()
    ]
