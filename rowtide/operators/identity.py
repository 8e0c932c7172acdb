"""Identity resolution: primary key lineage and accounts linked by email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup
from rowtide.core.graphs import connected_components
from rowtide.core.scratch import iterate_materialized, materialize
from rowtide.core.timeline import Timeline, next_non_null
from rowtide.functions.images import AFTER, BEFORE, image_field
from rowtide.operators.bronze import filter_table_events, key_changes
from rowtide.shop import USERS

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def key_lineage(events: DataFrame) -> DataFrame:
    """Resolve each primary key change to the row's final id and the number of hops to reach it.

    Uses pointer jumping, so each iteration halves the length of every chain.
    """
    columns = ["seq", "table_name", "event_ms", "old_id", "new_id"]
    changes = materialize(key_changes(events).select(*columns).distinct())
    # Each change is an edge from old_id to new_id; its successor is the next outgoing edge from new_id.
    endpoints = changes.selectExpr(
        "*", "stack(2, old_id, true, new_id, false) AS (id, leaves)"
    )
    next_outgoing_seq = next_non_null(F.when(F.col("leaves"), F.col("seq")))
    linked = (
        Timeline(endpoints, ["table_name", "id"], ["event_ms", "seq"])
        .add(successor=next_outgoing_seq)
        .rows
    )
    chains = linked.where("NOT leaves").selectExpr(
        "seq",
        "table_name",
        "old_id",
        "new_id",
        "new_id AS final_id",
        "1L AS hops",
        "successor",
    )

    def advance_pointers(df: DataFrame) -> DataFrame:
        successors = df.select(
            F.col("seq").alias("successor"),
            F.struct("final_id", "hops", "successor").alias("ahead"),
        )
        updates = {
            "final_id": F.coalesce("ahead.final_id", "final_id"),
            "hops": F.col("hops") + F.coalesce("ahead.hops", F.lit(0)),
            "successor": F.col("ahead.successor"),
        }
        return (
            join_lookup(df, successors, "successor").withColumns(updates).drop("ahead")
        )

    resolved = next(
        df
        for df in iterate_materialized(chains, advance_pointers)
        if df.where("successor IS NOT NULL").isEmpty()
    )
    return resolved.drop("successor")


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group user ids that ever shared an email, directly or transitively; ``group_id`` is the minimum id.

    Emails are trimmed and matched ignoring ASCII case. Each id is linked only to the minimum id for
    its email, so the edge count is linear rather than quadratic in the number of users sharing it.
    """
    images = [
        F.struct(*[image_field(side, USERS, name) for name in ("id", "email")])
        for side in (BEFORE, AFTER)
    ]
    user_images = (
        filter_table_events(events, USERS)
        .select(F.inline(F.array(*images)))
        .where("id IS NOT NULL")
    )
    email = F.translate(F.trim("email"), UPPER_CASE, UPPER_CASE.lower())
    user_emails = materialize(
        user_images.select(
            F.col("id").alias("user_id"), email.alias("email")
        ).distinct()
    )

    non_empty_emails = user_emails.where("email <> ''")
    email_stats = non_empty_emails.groupBy("email").agg(
        F.min("user_id").alias("low"), F.count("*").alias("holders")
    )
    edges = join_lookup(
        non_empty_emails, email_stats.where("holders > 1"), "email", "inner"
    ).where("user_id > low")
    components = connected_components(edges.withColumnRenamed("user_id", "high")).toDF(
        "user_id", "group_id"
    )

    members = (
        user_emails.select("user_id").distinct().join(components, "user_id", "left")
    )
    members = members.withColumn("group_id", F.coalesce("group_id", "user_id"))
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return join_lookup(members, group_sizes, "group_id").fillna({"group_size": 1})
