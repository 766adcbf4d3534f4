"""Tests comparing distributed operators with brute-force Python implementations."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.audits.trips import reversals
from meterlake.feeds import REPORTING_WINDOW, YELLOW
from meterlake.operators.paging import (
    add_row_offset,
    ordered_page,
    paginate,
    pickup_sort_columns,
)
from meterlake.operators.quantiles import exact_percentiles
from meterlake.operators.running import running_sum
from meterlake.operators.sampling import stratified_sample
from meterlake.operators.slicing import split_by_range
from meterlake.queries import audits
from meterlake.session import create_local_df, session_settings
from meterlake.sources.dataset import Dataset
from tests.compare import row_multiset
from tests.made_up import create_audit_df, trip

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
keys = st.sampled_from(["a", "b", None])


@few_examples
@given(
    values=st.dictionaries(st.tuples(keys, st.integers(-20, 20)), st.integers(-9, 9))
)
def test_running_sum(spark, values):
    df = create_local_df(
        spark, [(*key, v) for key, v in values.items()], "k STRING, o INT, v BIGINT"
    )
    expected = Counter()
    for group in {key for key, _ in values}:
        group_rows = sorted(
            (order, v) for (key, order), v in values.items() if key == group
        )
        sums = list(accumulate(v for _, v in group_rows))
        expected.update(
            (group, *row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        )
    assert (
        row_multiset(running_sum(df, ["k"], "o", "v", F.floor(F.col("o") / 7)))
        == expected
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(keys, st.floats(-1e9, 1e9) | st.sampled_from([0.0, 5.0, 5.01]))
    )
)
def test_exact_percentiles(spark, rows):
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    expected = Counter()
    for group in {key for key, _ in rows}:
        values = sorted(value for key, value in rows if key == group)
        ranks = [
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        ]
        expected[(group, len(values), *(values[rank - 1] for rank in ranks))] += 1
    df = create_local_df(spark, rows, "k STRING, v DOUBLE")
    assert row_multiset(exact_percentiles(df, ["k"], "v", percentiles)) == expected


def test_duplicate_rows_get_consecutive_offsets_across_partitions(spark):
    df = spark.range(0, 3000, 1, 5).select(F.least("id", F.lit(1000)).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_offset(df, ["value"])
    assert sorted(numbered_df.collect()) == [(n, min(n, 1000)) for n in range(3000)]
    assert len(numbered_df.inputFiles()) == 8


@pytest.mark.parametrize("spare_rows", [5, 1_000_000])
def test_pagination_returns_each_trip_once(spark, datasets, spare_rows):
    core_df = Dataset(spark, datasets["odd"]).core(YELLOW)
    in_window_df = core_df.filter(REPORTING_WINDOW.holds(YELLOW.pickup, YELLOW.dropoff))
    expected = in_window_df.orderBy(
        *pickup_sort_columns(YELLOW.pickup, YELLOW.dropoff)
    ).collect()
    paginated_rows = sorted(
        paginate(core_df, YELLOW, REPORTING_WINDOW, page_size=200).collect()
    )
    for offset in range(0, len(expected) + 200, 200):
        page = ordered_page(
            core_df, YELLOW, REPORTING_WINDOW, offset, 200, spare_rows
        ).collect()
        assert page == expected[offset : offset + 200]
        assert page == [
            row[2:] for row in paginated_rows if row.page_number == offset // 200 + 1
        ]


def test_range_splits_are_ordered_and_cover_all_rows(spark, datasets):
    arrivals_df = Dataset(spark, datasets["odd"]).arrivals()
    splits = split_by_range(arrivals_df, "arrived_at", 4)
    split_times = [
        sorted(row.arrived_at for row in split_df.collect()) for split_df in splits
    ]
    assert len(split_times) >= 3 and all(split_times)
    assert sum(split_times, []) == sorted(
        row.arrived_at for row in arrivals_df.collect()
    )
    assert all(
        earlier[-1] < later[0] for earlier, later in zip(split_times, split_times[1:])
    )


def test_reversals_match_with_and_without_broadcast(spark, datasets):
    audit_df = Dataset(spark, datasets["odd"]).audit_trips()
    assert row_multiset(reversals(audit_df, max_broadcast_rows=0)) == row_multiset(
        reversals(audit_df)
    )


def test_sample_draws_up_to_fifty_source_rows_per_stratum(spark, data_dir):
    population = row_multiset(Dataset(spark, data_dir).audit_trips())
    stratum_sizes = Counter(row[:2] for row in population.elements())
    sample = audits.audit_sample(spark, data_dir).collect()
    assert Counter(row[:6] for row in sample) <= population
    assert Counter(row[:2] for row in sample) == {
        key: min(n, 50) for key, n in stratum_sizes.items()
    }
    for row in sample:
        assert row[6:] == (
            stratum_sizes[row[:2]],
            stratum_sizes[row[:2]] / min(stratum_sizes[row[:2]], 50),
        )


def test_sample_depends_on_seed_not_row_order(spark, datasets):
    audit_df = Dataset(spark, datasets["odd"]).audit_trips()
    sample = row_multiset(stratified_sample(audit_df, ["vendor_id"], 20, seed=1))
    shuffled_df = audit_df.orderBy(F.rand(3)).repartition(5)
    assert (
        row_multiset(stratified_sample(shuffled_df, ["vendor_id"], 20, seed=1))
        == sample
    )
    assert (
        row_multiset(stratified_sample(audit_df, ["vendor_id"], 20, seed=2)) != sample
    )


@pytest.mark.parametrize("copies", [2, 25, 100])
def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark, copies):
    amounts = [*range(1, 101), *(-(n // copies) for n in range(100))]
    rows = [
        trip(amount=amount, vendor=str(vendor))
        for vendor in range(200)
        for amount in amounts
    ]
    sample_df = stratified_sample(
        create_audit_df(spark, rows), ["vendor_id"], 20, seed=0
    )
    assert abs(sample_df.filter("total_amount <= 0").count() - 2000) < 4 * math.sqrt(
        4000 / 4
    )
