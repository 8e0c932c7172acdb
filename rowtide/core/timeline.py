"""Skew-tolerant running aggregates over each key's ordered rows.

A plain window sends all rows of a key to one task, and a single product can account for a third of a
feed. Hot keys are therefore range-partitioned into slices and the window runs per slice. State needed
from other slices, such as their count or last row, is aggregated into one row per slice and joined
back. A bounded sample only determines the slice boundaries; results are exact for any boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowtide.core.frames import get_shuffle_partitions, union_by_name

SLICE = "_slice"
SLICES_PER_TASK = 16
MAX_SLICES = 65_536
MIN_SLICE_ROWS = 256
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed within a slice and merged across slices."""

    value: Column
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_aggregate(value: Column, agg_fn, combine) -> RunningAggregate:
    return RunningAggregate(
        value,
        within=lambda name, window: agg_fn(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda name, position: agg_fn(name),
        across=lambda name, window: agg_fn(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def _nearest_non_null(value: Column, offset_fn_name: str, agg_fn) -> RunningAggregate:
    def find_nearest(name: str, window: WindowSpec) -> Column:
        return F.expr(f"{offset_fn_name}(`{name}`) IGNORE NULLS").over(window)

    def summarize_slice(name: str, position: Column) -> Column:
        return agg_fn(name, F.when(F.col(name).isNotNull(), position))

    return RunningAggregate(
        value,
        within=find_nearest,
        summary=summarize_slice,
        across=find_nearest,
        combine=F.coalesce,
    )


def running_sum(value: Column) -> RunningAggregate:
    """Compute the cumulative sum up to and including the current row."""
    return _cumulative_aggregate(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Compute the 1-based row number, or the count of rows matching ``condition`` through the current row."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column) -> RunningAggregate:
    """Compute the maximum non-null value up to and including the current row."""
    return _cumulative_aggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Compute the minimum non-null value up to and including the current row."""
    return _cumulative_aggregate(value, F.min, F.least)


def previous_non_null(value: Column) -> RunningAggregate:
    """Find the nearest non-null value before the current row."""
    return _nearest_non_null(value, "lag", F.max_by)


def next_non_null(value: Column) -> RunningAggregate:
    """Find the nearest non-null value after the current row."""
    return _nearest_non_null(value, "lead", F.min_by)


class Timeline:
    """Rows sorted by ``order`` within each key and range-partitioned into slices of roughly equal size.

    Order columns must be numeric and non-null. Without keys, all rows form one timeline. Slicing scans
    the key and order columns twice, to count and to sample, so materialize expensive inputs first or pass
    a cheaper DataFrame with the same distribution as ``like``. ``one_pass`` instead scans these columns once
    and shuffles them for at most 1 row in 32, which is cheap relative to the main shuffle if rows are wide.

    Rows tied on key and order cannot be split across slices. If the sample shows more than a slice of
    ties on one sort key, ``if_crowded`` is used instead: the same input with ties pre-aggregated.
    This costs an extra shuffle, so it is only used when needed.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        if_crowded: DataFrame | None = None,
        one_pass: bool = False,
    ):
        self.keys, self.order = list(keys), list(order)
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        sort_cols = [key_hash.alias("_key"), *order]
        sort_keys_df = (rows if like is None else like).select(*sort_cols)
        sample = _sample_sort_keys(sort_keys_df, one_pass)
        if (
            if_crowded is not None
            and max(sample.values(), default=0) > SAMPLES_PER_SLICE
        ):
            rows = if_crowded
        boundaries = _compute_slice_boundaries(sample)
        self._is_cut = (
            key_hash.isin(sorted({boundary[0] for boundary in boundaries}))
            if boundaries
            else None
        )
        self._rows = _with_slice_id(
            rows.withColumn("_place", F.struct(*sort_cols)),
            boundaries,
            sort_keys_df.schema,
        ).drop("_place")
        self._window = Window.partitionBy(*keys, SLICE).orderBy(*order)

    @classmethod
    def without_repeats(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        one_pass: bool = False,
    ) -> Timeline:
        """Build a timeline deduplicated on the key and order columns.

        Duplicates are adjacent after the timeline's own shuffle, so they are dropped at that stage.
        """
        timeline = cls(
            rows,
            keys,
            order,
            if_crowded=rows.dropDuplicates([*keys, *order]),
            one_pass=one_pass,
        )
        position = F.struct(*order)
        flagged_df = timeline._rows.withColumn(
            "_repeat", position.eqNullSafe(F.lag(position).over(timeline._window))
        )
        return timeline._with_rows(flagged_df.where("NOT _repeat").drop("_repeat"))

    def _with_rows(self, sliced_df: DataFrame) -> Timeline:
        timeline = copy(self)
        timeline._rows = sliced_df
        return timeline

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(SLICE)

    def add(self, **columns: RunningAggregate) -> Timeline:
        """Return a timeline with running aggregate columns added. Chained calls can use them in the same shuffle."""
        values_df = self._rows.withColumns(
            {name: agg.value for name, agg in columns.items()}
        )
        partial_df = values_df.withColumns(
            {name: agg.within(name, self._window) for name, agg in columns.items()}
        )
        if self._is_cut is None:
            return self._with_rows(partial_df)
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_carry.{name}"))
            for name in (*self.keys, SLICE)
        ]
        # Safe to broadcast: one row per slice of a split key, so under 2 * MAX_SLICES rows for any input size.
        joined_df = partial_df.join(
            F.broadcast(self._carried(values_df, columns)), join_condition, "left"
        )
        merged_cols = {
            name: agg.combine(F.col(name), F.col(f"_carry.{name}"))
            for name, agg in columns.items()
        }
        return self._with_rows(joined_df.withColumns(merged_cols).drop("_carry"))

    def _carried(
        self, values_df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a split key, compute the carry-over values from the key's other slices."""
        position = F.struct(*self.order)
        summary_cols = [
            agg.summary(name, position).alias(name) for name, agg in columns.items()
        ]
        summary_df = (
            values_df.where(self._is_cut).groupBy(*self.keys, SLICE).agg(*summary_cols)
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_cols = [
            agg.across(name, window).alias(name) for name, agg in columns.items()
        ]
        return summary_df.select(
            F.struct(*self.keys, SLICE, *carry_cols).alias("_carry")
        )


def _sample_sort_keys(
    sort_keys_df: DataFrame, one_pass: bool = False
) -> Counter[tuple]:
    """Uniformly sample a few sort keys (key hash, order...) per slice. Shuffle parallelism bounds the sample size."""
    num_slices = min(SLICES_PER_TASK * get_shuffle_partitions(sort_keys_df), MAX_SLICES)
    if one_pass:
        return Counter(
            map(
                tuple,
                _sample_one_pass(
                    sort_keys_df, SAMPLES_PER_SLICE * num_slices
                ).collect(),
            )
        )
    row_count = sort_keys_df.count()
    if row_count <= MIN_SLICE_ROWS:
        return Counter()
    fraction = SAMPLES_PER_SLICE / max(row_count / num_slices, MIN_SLICE_ROWS)
    return Counter(map(tuple, sort_keys_df.sample(fraction=fraction, seed=1).collect()))


def _sample_one_pass(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` sort keys without a count, by picking one from each of that many random buckets."""
    sampled_df = df.sample(fraction=SAMPLES_PER_SLICE / MIN_SLICE_ROWS, seed=1).dropna()
    buckets = sampled_df.withColumn("_lot", F.rand(seed=2) * sample_size).groupBy(
        F.floor("_lot")
    )
    return buckets.agg(
        *[F.min_by(name, "_lot").alias(name) for name in df.columns]
    ).select(*df.columns)


def _compute_slice_boundaries(sample: Counter[tuple]) -> list[tuple]:
    """Return the sorted slice boundaries for keys that span more than one slice."""
    samples_by_key = (
        list(group)
        for _, group in groupby(sorted(sample), key=lambda sort_key: sort_key[0])
    )
    return [
        boundary
        for group in samples_by_key
        for boundary in group[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def _with_slice_id(
    rows: DataFrame, boundaries: list[tuple], sort_key_schema: StructType
) -> DataFrame:
    """Add the slice id: the number of boundaries at or before each row's sort key (``_place``).

    Uses a binary search with one projection per level, which keeps it within whole-stage codegen.
    """
    rows = rows.withColumn(SLICE, F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = [
            dict(zip(sort_key_schema.names, boundary))
            for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
        ]
        pivot = F.get(
            F.from_json(
                F.lit(json.dumps(pivots, default=str)), ArrayType(sort_key_schema)
            ),
            SLICE,
        )
        rows = rows.withColumn(
            SLICE, F.col(SLICE) * 2 + F.when(pivot <= F.col("_place"), 1).otherwise(0)
        )
    return rows


def as_of_join(
    probes_df: DataFrame, versions_df: DataFrame, key: str, as_of_col: str, name: str
) -> DataFrame:
    """Join each probe row to the latest version of its key as of the probe's position.

    ``versions_df`` has the columns ``key``, ``as_of_col`` and a struct ``name`` that sorts oldest to newest.
    A version is visible from its own ``as_of_col`` onward, and probes with no visible version get null.
    Both inputs are unioned into one timeline, so the cost is linear in a key's probes and versions.
    """
    # Probes sort after versions at the same position. The hash tiebreaker lets tied probes span slices.
    tagged_probes_df = probes_df.withColumn(
        "_turn", F.shiftrightunsigned(F.xxhash64(*probes_df.columns), 1)
    )
    deduped_df = versions_df.groupBy(key, as_of_col).agg(F.max(name).alias(name))
    union_df, fallback_df = (
        union_by_name([tagged_probes_df, df.withColumn("_turn", F.lit(-1))])
        for df in (versions_df, deduped_df)
    )
    timeline = Timeline(
        union_df, [key], [as_of_col, "_turn"], if_crowded=fallback_df
    ).add(**{name: running_max(F.col(name))})
    return timeline.rows.where("_turn >= 0").drop("_turn")
