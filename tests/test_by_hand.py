"""Tests for reports on small synthetic inputs, compared with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from rowtide.cli import plans
from rowtide.functions.times import DAY_MS, MINUTE_MS
from rowtide.plans.common import midnight_ms
from tests.builders import SMALL_SHOP, event
from tests.helpers import assert_rows
from tests.rough_shop import write_tables

LAPTOPS = Decimal("3999.98")
KEYBOARDS = Decimal("199.00")


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, events=(), **tables):
        tables["cdc_events"] = [
            {"seq": seq, **row} for seq, row in enumerate(events, start=1)
        ]
        return plans()[name](spark, write_tables(tmp_path / name, tables))

    return run_report


def order(event_ms, operation, order_id, status="PENDING", user=1):
    return event(event_ms, "orders", operation, order_id, user, "10.00", status)


def item(item_id, order_id, product=1, quantity=1, price="2.50"):
    return event(
        1, "order_items", "INSERT", item_id, order_id, product, quantity, price
    )


def make_stock_event(event_ms, quantity, operation="UPDATE"):
    return event(
        event_ms, "products", operation, 1, "Lamp", "Home", "Acme", "2.50", quantity
    )


def make_wal_message(lsn, kind, written_ms=0, received_ms=0):
    timestamps = {"written_ms": written_ms, "received_ms": received_ms}
    return {
        "lsn": lsn,
        "kind": kind,
        "xid": 9,
        "relation_id": 7,
        "size_bytes": 10,
        **timestamps,
    }


def test_sales_use_latest_product_attributes_and_exclude_deleted_items(report):
    by_category = [("Electronics", LAPTOPS, 2, 2), ("Peripherals", KEYBOARDS, 1, 2)]
    assert_rows(report("sales_by_category", SMALL_SHOP), by_category)
    assert_rows(
        report("sales_by_brand", SMALL_SHOP),
        [("Acme", LAPTOPS, 2, 2), ("Bolt", KEYBOARDS, 1, 2)],
    )


def test_sales_cube_total_counts_distinct_orders(report):
    total_df = report("sales_cube", SMALL_SHOP).where("level = 'total'")
    assert_rows(total_df, [("total", "", "", "", LAPTOPS + KEYBOARDS, 2, 1, 4)])


def test_buyers_with_equal_revenue_share_a_rank(report):
    events = [order(1, "INSERT", key, user=key) for key in (1, 2, 3)]
    events += [
        event(1, "order_items", "INSERT", key, key, 1, 1, price)
        for key, price in enumerate("55x", start=1)
    ]
    assert_rows(
        report("customer_value", events).select("user_id", "revenue_rank"),
        [(1, 1), (2, 1), (3, 3)],
    )


def test_versions_are_ordered_by_event_time_then_seq(report):
    events = [order(20, "UPDATE", 1), order(20, "DELETE", 1), order(10, "INSERT", 1)]
    versions_df = report("history_versions", events).select(
        "version", "seq", "valid_from", "valid_to", "is_current"
    )
    assert_rows(
        versions_df,
        [(1, 3, 10, 20, False), (2, 1, 20, 20, False), (3, 2, 20, None, False)],
    )


def test_cohort_weeks_begin_on_monday(report):
    monday_ms = 4 * DAY_MS
    events = [
        order(0, "INSERT", 1),
        order(monday_ms - 1, "INSERT", 2, user=2),
        order(monday_ms, "INSERT", 3),
    ]
    cohort_week = date(1969, 12, 29)
    assert_rows(
        report("buyer_cohorts", events),
        [(cohort_week, 0, 2, 2, 2, 1.0), (cohort_week, 1, 1, 1, 2, 0.5)],
    )


def test_transition_duration_starts_when_status_was_entered(report):
    events = [
        order(0, "INSERT", 1),
        order(5, "UPDATE", 1),
        order(30, "UPDATE", 1, "SHIPPED"),
    ]
    events += [
        order(0, "INSERT", 2),
        order(10, "UPDATE", 2, "SHIPPED"),
        order(11, "DELETE", 2),
    ]
    expected = [
        ("PENDING", "SHIPPED", 2, 2, 10, 10, 30),
        ("SHIPPED", "DELETED", 1, 1, 1, 1, 1),
    ]
    assert_rows(report("order_status_transitions", events), expected)


def test_daily_backlog_carries_order_forward_until_deleted(report):
    backlog_df = report(
        "daily_order_backlog",
        [order(DAY_MS - 1, "INSERT", 1), order(2 * DAY_MS, "DELETE", 1)],
    )
    assert_rows(backlog_df, [(date(1970, 1, day), "PENDING", 1, 10) for day in (1, 2)])


def test_delete_ends_stockout_period(report):
    events = [
        make_stock_event(1, 0),
        make_stock_event(2, -3),
        make_stock_event(3, -3, "DELETE"),
        make_stock_event(4, 0, "INSERT"),
    ]
    assert_rows(
        report("stockout_periods", events), [(1, 1, 1, 3, -3, 2), (1, 4, 4, None, 0, 1)]
    )


def test_negative_stock_has_zero_inventory_value(report):
    inventory_df = report(
        "daily_inventory_value",
        [make_stock_event(0, 9), make_stock_event(1, 4), make_stock_event(DAY_MS, -1)],
    )
    assert_rows(
        inventory_df,
        [
            (date(1970, 1, 1), "Home", 1, 0, 4, 10),
            (date(1970, 1, 2), "Home", 1, 1, 0, 0),
        ],
    )


def test_second_begin_leaves_first_transaction_uncommitted(report):
    kinds = ["BEGIN", "INSERT", "BEGIN", "DELETE", "COMMIT", "UPDATE"]
    messages = [
        make_wal_message(lsn, kind, received_ms=lsn)
        for lsn, kind in enumerate(kinds, start=1)
    ]
    expected = [(1, 9, None, 1, 0, 0, 1, 20, 1), (3, 9, 5, 0, 0, 1, 1, 30, 2)]
    assert_rows(report("assemble_transactions", wal_messages=messages), expected)


def test_wal_message_is_pending_from_write_until_first_receipt(report):
    messages = [
        make_wal_message(1, "INSERT", 0, 30_000),
        make_wal_message(1, "INSERT", 0, 90_000),
        make_wal_message(2, "COMMIT", 14_000, 15_001),
    ]
    assert_rows(
        report("log_lag_monitor", wal_messages=messages),
        [(0, 1, 10, 0), (15_000, 2, 20, 15_000)],
    )


def test_unique_key_audit_flags_only_identical_current_emails_and_existing_ids(report):
    emails = [
        "a@example.test",
        "a@example.test",
        "A@example.test",
        "b@example.test",
        "b@example.test",
    ]
    events = [
        event(1, "users", "INSERT", key, email)
        for key, email in enumerate(emails, start=1)
    ]
    events += [
        event(2, "users", "DELETE", 5, emails[4]),
        event(2, "users", "UPDATE", 3, emails[2]),
    ]
    write_rows = [
        (1, 7, "INSERT"),
        (2, 8, "INSERT"),
        (2, 8, "INSERT"),
        (3, 7, "UPDATE"),
    ]
    writes = [
        dict(zip(("write_id", "product_id", "operation"), row)) for row in write_rows
    ]
    violations_df = report(
        "audit_unique_keys", events, src_products=[{"id": 7}], product_writes=writes
    )
    assert_rows(
        violations_df, [("users.email", "a@example.test", 2), ("products.id", "7", 2)]
    )


def test_foreign_key_audit_distinguishes_deleted_from_never_seen_parents(report):
    events = [
        order(1, "INSERT", 1, user=None),
        order(1, "INSERT", 2),
        order(2, "DELETE", 2),
        order(1, "INSERT", 3),
    ]
    events += [item(1, 2, product=9), item(2, 1, product=None)]
    expected = [
        ("orders.user_id", 3, 1, "never_seen"),
        ("order_items.order_id", 1, 2, "deleted"),
        ("order_items.product_id", 1, 9, "never_seen"),
    ]
    assert_rows(report("audit_foreign_keys", events), expected)


def test_image_chain_audit_classifies_each_violation(report):
    events = [
        order(1, "UPDATE", 1),
        order(2, "INSERT", 1),
        order(3, "DELETE", 1),
        order(4, "UPDATE", 1),
    ]
    pending = (1, 1, "10.00", "PENDING")
    events += [
        event(event_ms, "orders", "UPDATE", 1, 1, "10.00", "SHIPPED", before=pending)
        for event_ms in (5, 6)
    ]
    findings = {
        "no_insert": 1,
        "insert_on_live": 2,
        "change_after_delete": 4,
        "stale_before": 6,
    }
    expected = [
        ("orders", 1, finding, 1, seq, seq) for finding, seq in findings.items()
    ]
    assert_rows(report("audit_image_chain", events), expected)


def test_order_totals_are_reconciled_with_current_line_items(report):
    events = [order(1, "INSERT", key) for key in (1, 2, 3)]
    events += [item(1, 1, quantity=4), item(2, 2), item(3, 2, price="NaN"), item(4, 9)]
    expected = [
        (2, "mismatch", 10, Decimal("2.50"), 2, Decimal("7.50")),
        (3, "no_lines", 10, 0, 0, 10),
    ]
    assert_rows(report("audit_order_totals", events), expected)


def test_replays_and_restocks_do_not_count_as_stock_decreases(report):
    lamp = (1, "Lamp", "Home", "Acme", "2.50")
    stock_changes = enumerate([(10, 7), (10, 7), (7, 20)])
    events = [
        event(event_ms, "products", "UPDATE", *lamp, new, before=(*lamp, old))
        for event_ms, (old, new) in stock_changes
    ]
    events += [item(1, 1, quantity=3), item(1, 1, quantity=3), item(2, 2, quantity=2)]
    assert_rows(report("audit_stock_movements", events), [(1, 5, 3, 2)])


def test_burst_requires_three_orders_within_window(report):
    timestamps = [0, 1, 10 * MINUTE_MS - 1, 10 * MINUTE_MS, 11 * MINUTE_MS]
    events = [
        order(event_ms, "INSERT", key)
        for key, event_ms in enumerate(timestamps, start=1)
    ]
    assert_rows(
        report("stream_order_bursts", [*events, order(12 * MINUTE_MS, "INSERT", 1)]),
        [(0, 3, 0)],
    )


def test_order_is_stuck_after_more_than_two_days_without_status_change(report):
    events = [order(0, "INSERT", 1), order(50, "UPDATE", 1), order(1, "INSERT", 2)]
    events += [order(0, "INSERT", 3), order(5, "DELETE", 3), order(6, "INSERT", 3)]
    events += [
        order(0, "INSERT", 4),
        event(2 * DAY_MS + 1, "audit_log", "INSERT"),
        order(9, "UPDATE", 4, "SHIPPED"),
    ]
    assert_rows(
        report("stream_stuck_orders", events), [(1, 1, "PENDING", 0, 2 * DAY_MS + 1)]
    )


def test_session_continues_across_gap_of_exactly_30_minutes(report):
    gap_ms = 30 * MINUTE_MS
    events = [
        order(gap_ms, "INSERT", 2),
        order(0, "INSERT", 1),
        order(2 * gap_ms + 1, "INSERT", 3),
    ]
    events += [order(1, "DELETE", 1), order(0, "INSERT", 4, user=None)]
    expected = [(1, 0, gap_ms, 2, 20), (1, 2 * gap_ms + 1, 2 * gap_ms + 1, 1, 10)]
    assert_rows(report("stream_buyer_sessions", events), expected)


def test_event_is_counted_once_in_each_of_four_sliding_windows(report):
    slide_ms = 15 * MINUTE_MS
    late_event = order(slide_ms, "INSERT", 2) | {"seq": 2, "stored_ms": slide_ms + 7}
    metrics_by_window = {-3: (1, 0), -2: (2, 7), -1: (2, 7), 0: (2, 7), 1: (1, 7)}
    expected = [
        (index * slide_ms, "orders", "INSERT", *metrics)
        for index, metrics in metrics_by_window.items()
    ]
    assert_rows(
        report(
            "stream_change_rates",
            [order(slide_ms - 1, "INSERT", 1), late_event, late_event],
        ),
        expected,
    )


def test_consumer_lag_uses_rewound_commit_and_counts_records_not_offsets(report):
    record_rows = [
        (0, 5, 100, b"a"),
        (0, 9, 130, b"bc"),
        (0, 9, 130, b"bc"),
        (0, 20, 170, None),
        (1, 3, 50, b"def"),
    ]
    records = [
        dict(zip(("partition_no", "offset_no", "stored_ms", "msg_value"), row))
        for row in record_rows
    ]
    commits = [
        {
            "commit_id": commit_id,
            "group_name": "loader",
            "partition_no": 0,
            "next_offset": offset,
        }
        for commit_id, offset in enumerate([21, 9])
    ]
    lag_df = report("consumer_lag", topic_records=records, consumer_commits=commits)
    assert_rows(lag_df, [("loader", 0, 9, 2, 2, 40), ("loader", 1, None, 1, 3, 0)])


def test_state_as_of_includes_changes_at_cutoff_and_rows_deleted_later(report):
    cutoff_ms = midnight_ms("2025-02-15")
    events = [
        order(cutoff_ms, "INSERT", 1),
        order(cutoff_ms, "UPDATE", 1, "SHIPPED"),
        order(cutoff_ms + 1, "DELETE", 1),
    ]
    events += [
        order(0, "INSERT", 2),
        order(cutoff_ms, "DELETE", 2),
        order(cutoff_ms + 1, "INSERT", 3),
    ]
    assert_rows(
        report("state_as_of", events), [("orders", 1, cutoff_ms, "1|10.00|SHIPPED")]
    )


def test_net_changes_exclude_changes_reverted_within_period(report):
    start = midnight_ms("2025-02-01")
    end = midnight_ms("2025-03-01")
    events = [order(start - 1, "INSERT", key) for key in (1, 2, 3)]
    events += [
        order(start, "UPDATE", 1, "SHIPPED"),
        order(start, "UPDATE", 2, "SHIPPED"),
        order(start, "UPDATE", 2),
    ]
    events += [
        order(end - 1, "DELETE", 3),
        order(start, "INSERT", 4),
        order(end, "DELETE", 4),
    ]
    events += [order(start, "INSERT", 5), order(start, "DELETE", 5)]
    pending = "1|10.00|PENDING"
    shipped = "1|10.00|SHIPPED"
    expected = [
        (1, "UPDATE", pending, shipped),
        (3, "DELETE", pending, None),
        (4, "INSERT", None, pending),
    ]
    assert_rows(
        report("net_changes", events), [("orders", *change) for change in expected]
    )


def test_cascade_delete_requires_exact_cancelled_status(report):
    orders = [
        {"id": 1, "status": "CANCELLED", "total_amount": Decimal(5)},
        {"id": 2, "status": "cancelled"},
    ]
    items = [
        {"id": key, "order_id": order_id, "unit_price": Decimal(5)}
        for key, order_id in {7: 1, 8: 2, 9: None}.items()
    ]
    deletes_df = report(
        "cascade_order_deletes", src_orders=orders, src_order_items=items
    )
    expected = [
        ("orders:1", "DELETE", "1|0|5.00|CANCELLED||"),
        ("order_items:7", "DELETE", "7|1|0|0|5.00|"),
    ]
    assert_rows(deletes_df.select("msg_key", "operation", "before_text"), expected)


def test_schema_version_spans_resent_relation_messages_and_includes_end_lsn(report):
    old_columns = ["id", "email", "full_name", "created_at", "updated_at"]
    new_columns = ["id", "zip", "email", "Age", "zip"]
    relations = [
        {"lsn": lsn, "relation_id": 7, "table_name": "users", "column_names": columns}
        for lsn, columns in {1: old_columns, 4: old_columns, 8: new_columns}.items()
    ]
    messages = [make_wal_message(lsn, "UPDATE") for lsn in (1, 2, 2, 5, 8, 9)]
    expected = [
        (7, 1, 8, "users", "", "", 3),
        (7, 8, None, "users", "Age,zip", "created_at,full_name,updated_at", 1),
    ]
    assert_rows(
        report("schema_drift_report", wal_messages=messages, wal_relations=relations),
        expected,
    )


def test_item_arriving_before_its_order_is_not_backfilled(report):
    events = [
        make_stock_event(1, 9),
        item(1, 1),
        order(5, "INSERT", 1, "SHIPPED"),
        order(2, "UPDATE", 1),
        make_stock_event(3, 9, "DELETE"),
    ]
    sales_df = report("stream_enrich_sales", [*events, item(2, 1)])
    actual_df = sales_df.select(
        "order_item_id", "user_id", "order_status", "product_name"
    )
    assert_rows(actual_df, [(1, 0, "", "Lamp"), (2, 1, "SHIPPED", "")])
