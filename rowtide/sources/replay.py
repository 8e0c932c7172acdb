"""Replay an archived table in batches, for backfills and recovery testing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.sources.inputs import read_stream


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` similarly sized, consecutive ranges of the non-null ``column``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(column, quantiles, 100)).first()[0]
        if quantiles
        else None
    ) or [0] * len(quantiles)
    lower_filters = [
        F.lit(True),
        *(F.col(column) > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def deliveries(
    batch_dfs: Sequence[DataFrame], landing_dir: Folder
) -> Iterator[DataFrame]:
    """Write each batch to the landing directory if absent, yielding the directory as a stream after each."""
    for batch_id, batch_df in enumerate(batch_dfs):
        batch_dir = landing_dir / f"delivery-{batch_id}"
        if not batch_dir.exists():
            with batch_dir.staged() as staging_dir:
                batch_df.write.parquet(staging_dir.path)
        yield read_stream(landing_dir, batch_df.schema)
