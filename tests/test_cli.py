"""End-to-end CLI tests, from WAL ingestion to SQL query results."""

import pytest

from rowtide.cli import main
from rowtide.jobs.warehouse import Warehouse
from rowtide.plans import ingest_sql, streams_sql
from rowtide.sources.topic import FolderTopic
from rowtide.streaming.live_sales import LiveSalesJob
from tests.helpers import assert_rows, connect_duckdb


def test_ingest_consume_maintain_and_query(spark, sample_dir, tmp_path, capsys):
    topic, warehouse, output = (
        str(tmp_path / name) for name in ("topic", "warehouse", "answer")
    )
    wal_args = [
        "--log",
        f"{sample_dir}/wal_messages.parquet",
        "--relations",
        f"{sample_dir}/wal_relations.parquet",
    ]
    main(
        [
            "ingest",
            *wal_args,
            "--topic",
            topic,
            "--position",
            str(tmp_path / "ingestor"),
            "--format",
            "json",
        ]
    )
    main(["consume", warehouse, "--topic", topic, "--format", "json"])
    main(["compact", warehouse])
    query = "SELECT count(DISTINCT order_id), sum(quantity) FROM analytics_sales_obt"
    main(["sql", warehouse, query, "--output", output])
    expected_sql = f"SELECT orders, units FROM ({ingest_sql.LOG_TO_DASHBOARD}) WHERE level = 'total'"
    assert_rows(
        spark.read.parquet(output),
        connect_duckdb(sample_dir).sql(expected_sql).fetchall(),
    )

    main(["reset", warehouse])
    main(["sql", warehouse, "SELECT 'rows: ' || count(*) FROM orders_history"])
    assert "rows: 0" in capsys.readouterr().out


def test_live_sales_match_warehouse_at_zero_consumer_lag(spark, sample_dir, tmp_path):
    topic, warehouse, live = (
        str(tmp_path / name) for name in ("topic", "warehouse", "live")
    )

    def get_partition_lags(label: str) -> list[int]:
        main(["lag", warehouse, "--topic", topic, "--output", str(tmp_path / label)])
        return [
            row.lag_records
            for row in spark.read.parquet(str(tmp_path / label))
            .sort("partition_no")
            .collect()
        ]

    wal_args = [
        "--log",
        f"{sample_dir}/wal_messages.parquet",
        "--relations",
        f"{sample_dir}/wal_relations.parquet",
    ]
    main(
        [
            "ingest",
            *wal_args,
            "--topic",
            topic,
            "--position",
            str(tmp_path / "ingestor"),
        ]
    )
    main(["live", live, "--topic", topic])
    assert get_partition_lags("before") == FolderTopic(spark, topic).end_offsets()
    main(["consume", warehouse, "--topic", topic, "--period-days", "7"])
    assert get_partition_lags("after") == [0, 0, 0]
    warehouse_df = Warehouse(spark, warehouse).sql("TABLE analytics_sales_obt")
    assert not warehouse_df.isEmpty()
    assert_rows(
        LiveSalesJob(spark, live).sales.read().select(*warehouse_df.columns),
        warehouse_df,
    )


def test_follow_command_persists_job_output(spark, sample_dir, tmp_path):
    main(
        [
            "follow",
            "low_stock",
            str(tmp_path),
            "--events",
            f"{sample_dir}/cdc_events.parquet",
        ]
    )
    stored_df = spark.read.parquet(str(tmp_path / "levels" / "batch-*"))
    assert_rows(
        stored_df,
        connect_duckdb(sample_dir).sql(streams_sql.STREAM_LOW_STOCK).fetchall(),
    )


def test_plans_are_listed_and_accept_parameters(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "sales_by_category: Revenue, orders and units" in capsys.readouterr().out
    main(
        [
            "run",
            "sample_users",
            sample_dir,
            "--set",
            "size=3",
            "--output",
            str(tmp_path / "sample"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 3


@pytest.mark.parametrize(
    "words, hint",
    [
        (["no_such_plan"], "no plan named"),
        (["sample_users", "--set", "k=3"], "takes size, seed"),
    ],
)
def test_unknown_plan_or_parameter_exits_with_hint(capsys, words, hint):
    with pytest.raises(SystemExit):
        main(["run", *words, "somewhere"])
    assert hint in capsys.readouterr().err
