"""Tests for the Bronze, Silver and Gold layers, using inputs small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.core.frames import union_by_name
from rowtide.functions.images import image_texts, routing_key
from rowtide.functions.times import utc_date, utc_week_start
from rowtide.functions.values import integer, parse_money
from rowtide.operators import audits, bronze, capture, gold, metrics, silver
from rowtide.shop import ORDERS, USERS
from rowtide.sources.inputs import source_schema
from tests.builders import SMALL_SHOP, event, feed
from tests.helpers import assert_rows

CURRENT_SALES_LINES = [
    (
        1,
        1,
        1,
        "Ana",
        1,
        "Laptop",
        "Electronics",
        "Acme",
        1,
        "1999.99",
        "2198.99",
        "SHIPPED",
        2000,
    ),
    (
        2,
        1,
        1,
        "Ana",
        2,
        "Keyboard",
        "Peripherals",
        "Bolt",
        2,
        "99.50",
        "2198.99",
        "SHIPPED",
        2000,
    ),
    (3, 9, 0, "", 1, "Laptop", "Electronics", "Acme", 1, "1999.99", "", "", 5000),
]


def current_emails(history):
    return silver.current(history, ["email"]).select("id", "email")


def test_sales_use_current_rows_and_price_at_time_of_sale(spark):
    sales = gold.sales(bronze.histories(feed(spark, SMALL_SHOP)))
    assert_rows(sales, CURRENT_SALES_LINES)
    assert_rows(metrics.sales_by(sales), [(Decimal("4198.98"), 2, 4)])


def test_ignoring_deletes_keeps_deleted_line_and_adds_blank_line(spark):
    sales = gold.sales(
        bronze.histories(feed(spark, SMALL_SHOP), bronze.DeleteMode.IGNORED),
        apply_deletes=False,
    )
    blank_line = (0, 0, 0, "", 0, "", "", "", 0, "", "", "", 7000)
    deleted_line = (
        4,
        2,
        2,
        "",
        2,
        "Keyboard",
        "Peripherals",
        "Bolt",
        1,
        "89.00",
        "89.00",
        "PENDING",
        6000,
    )
    assert_rows(sales, [*CURRENT_SALES_LINES, blank_line, deleted_line])
    assert_rows(metrics.sales_by(sales), [(Decimal("4287.98"), 4, 5)])


def test_disabling_zero_fill_preserves_nulls_without_fallback(spark):
    events = feed(
        spark, [*SMALL_SHOP, event(9000, "users", "UPDATE", 1, "a@example.test", None)]
    )
    sales = gold.sales(bronze.histories(events, zero_fill=False), zero_fill=False)
    buyers = sales.select("order_item_id", "user_id", "user_full_name")
    assert_rows(buyers, [(1, 1, None), (2, 1, None), (3, None, None)])


def test_events_for_unknown_tables_are_unrouted(spark):
    assert_rows(
        bronze.unrouted(feed(spark, SMALL_SHOP)).select("seq", routing_key()),
        [(16, "unknown:0")],
    )


def test_primary_key_change_deletes_old_key_only_when_enabled(spark):
    events = feed(
        spark,
        [
            event(1, "users", "INSERT", 1, "a"),
            event(2, "users", "UPDATE", 7, "a", before=(1, "a")),
        ],
    )
    assert_rows(current_emails(bronze.history(events, USERS)), [(1, "a"), (7, "a")])
    assert_rows(
        current_emails(bronze.history_with_key_changes(events, USERS)), [(7, "a")]
    )


operations = st.sampled_from(["INSERT", "UPDATE", "DELETE"])
changes = st.tuples(st.integers(0, 3), operations, st.integers(1, 3), st.text("ab"))


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(changes, max_size=25))
def test_current_state_matches_replay_in_event_time_order(spark, changelog):
    expected = {}
    for _, operation, key, email in sorted(changelog, key=lambda change: change[0]):
        expected[key] = None if operation == "DELETE" else email
    events = feed(
        spark,
        [
            event(ms, "users", operation, key, email)
            for ms, operation, key, email in changelog
        ],
    )
    unordered_df = events.union(events).orderBy(F.hash("seq"))
    assert_rows(
        current_emails(bronze.history(unordered_df, USERS)),
        [row for row in expected.items() if row[1] is not None],
    )


short_texts = st.text("ab", max_size=1)
snapshots = st.dictionaries(
    st.integers(1, 6), st.tuples(short_texts, st.none() | short_texts)
)


@settings(max_examples=5, deadline=None, database=None)
@given(snapshots, snapshots)
def test_applying_snapshot_diff_reproduces_new_snapshot(
    spark, old_snapshot, new_snapshot
):
    old_df, new_df = (
        spark.createDataFrame(
            [(key, *row, None, None) for key, row in rows.items()], source_schema(USERS)
        )
        for rows in (old_snapshot, new_snapshot)
    )
    events = union_by_name(
        [
            capture.capture_inserts(old_df, USERS, 1),
            capture.capture(capture.snapshot_diff(old_df, new_df), USERS, 2),
        ]
    )
    assert audits.reconcile(
        new_df, silver.current(bronze.history(events, USERS), USERS.current), USERS
    ).isEmpty()


def test_noop_update_is_captured_with_both_images_and_current_timestamp(spark):
    orders = spark.createDataFrame(
        [
            (
                5,
                None,
                Decimal("-0.5"),
                None,
                datetime(2025, 1, 31, 9, 5, 0, 250000),
                None,
            )
        ],
        source_schema(ORDERS),
    )
    events = capture.capture_updates(
        orders.selectExpr("struct(*) AS old", "struct(*) AS new"), ORDERS
    )
    image = "5|0|-0.50||2025-01-31 09:05:00.25|"
    assert_rows(
        events.select("msg_key", "operation", *image_texts()),
        [("orders:5", "UPDATE", image, image)],
    )
    assert events.first().event_ms == pytest.approx(
        datetime.now().timestamp() * 1000, abs=60_000
    )


def test_numeric_parsing_requires_full_match(spark):
    cases = [
        ("12", 12, "12.00"),
        ("+4", 4, "0.00"),
        ("-1.5", None, "-1.50"),
        ("1.505", None, "0.00"),
        (" 3", None, "0.00"),
        ("3\n", None, "0.00"),
        ("2147483648", None, "0.00"),
        ("", None, "0.00"),
        (None, None, "0.00"),
    ]
    raw_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    parsed_df = raw_df.select(
        "text", integer(F.col("text"), "int"), parse_money("text").cast("string")
    )
    assert_rows(parsed_df, cases)


def test_utc_date_and_week_start_before_and_after_epoch(spark):
    timestamps = spark.createDataFrame(
        [(-1,), (0,), (1735689599999,), (1736121600000,)], "ms bigint"
    )
    assert_rows(
        timestamps.select(
            utc_date("ms").cast("string"), utc_week_start("ms").cast("string")
        ),
        [
            ("1969-12-31", "1969-12-29"),
            ("1970-01-01", "1969-12-29"),
            ("2024-12-31", "2024-12-30"),
            ("2025-01-06", "2025-01-06"),
        ],
    )
