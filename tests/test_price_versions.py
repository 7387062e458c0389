"""Tests for price bar versioning and point-in-time price lookups."""

import datetime
import random

import pytest

from quantloom.jobs.price_versions import (
    build_versions,
    get_prices_as_of,
    read_versions,
)
from quantloom.operators import deliveries
from quantloom.operators.joins import range_join
from quantloom.operators.price_versions import price_versions
from quantloom.plans import standard
from quantloom.sources import schemas
from quantloom.sources.tables import table_path
from tests.helpers import (
    NAN,
    assert_same_table,
    day,
    collect_sorted_rows,
    create_dataframe,
)


def timestamp_at_hour(hour: int) -> datetime.datetime:
    return datetime.datetime(2020, 1, 1, hour)


def test_version_expires_when_bar_is_updated_or_deleted(spark):
    def make_delivery(
        batch_id, hour, closes, columns=deliveries.REQUIRED_VENDOR_COLUMNS
    ):
        for offset, close in closes.items():
            bar = (
                datetime.datetime.combine(day(offset), datetime.time()),
                None,
                1.0,
                1.0,
                close,
                1.0,
                5.0,
            )
            yield 10 * batch_id + offset, batch_id, timestamp_at_hour(
                hour
            ), "A", ",".join(columns), *bar

    stored_bars = create_dataframe(
        spark,
        schemas.BARS,
        [("A", day(offset), NAN, 1.0, 1.0, 7.0, 1.0, 5) for offset in (0, 1)],
    )
    vendor_rows = [
        *make_delivery(1, 1, {0: 7.0}),
        *make_delivery(2, 2, {0: 9.0}, columns=["Date"]),
        *make_delivery(3, 3, {0: 7.0, 1: 7.0, 2: 8.0}),
        *make_delivery(4, 3, {0: 7.0, 1: 7.0, 2: 8.5}),
    ]
    versions = price_versions(
        stored_bars,
        create_dataframe(spark, schemas.VENDOR_BARS, vendor_rows + vendor_rows),
    )
    assert collect_sorted_rows(
        versions.select(
            "date", "version", "close", "batch_id", "valid_from", "valid_to"
        )
    ) == [
        (day(0), 1, 7.0, None, None, None),
        (day(1), 1, 7.0, None, None, timestamp_at_hour(1)),
        (day(1), 2, 7.0, 3, timestamp_at_hour(3), None),
        (day(2), 1, 8.0, 3, timestamp_at_hour(3), timestamp_at_hour(3)),
        (day(2), 2, 8.5, 4, timestamp_at_hour(3), None),
    ]


def test_as_of_prices_match_replayed_deliveries(spark, awkward_dir, tmp_path):
    versions_dir = str(tmp_path / "versions")
    vendor_bars = standard.read_vendor_bars(spark, awkward_dir)
    build_versions(
        spark,
        table_path(awkward_dir, "daily_bars"),
        table_path(awkward_dir, "vendor_bars"),
        versions_dir,
    )
    second_batch_time = datetime.datetime(2015, 3, 2)
    times = [
        datetime.datetime(1999, 1, 1),
        second_batch_time - datetime.timedelta(microseconds=1),
        second_batch_time,
        timestamp_at_hour(0),
    ]
    as_of_prices = get_prices_as_of(spark, versions_dir, times + times)
    stored_bars = standard.bars(spark, awkward_dir).replace(
        NAN, None, list(schemas.PRICE_COLUMNS)
    )
    for time in times:
        fetched_bars = vendor_bars.where(f"fetched_at <= TIMESTAMP_NTZ '{time}'")
        expected = deliveries.apply_forced_reload(
            stored_bars, fetched_bars.select("ticker").distinct(), fetched_bars
        )
        actual = as_of_prices.where(f"known_at = TIMESTAMP_NTZ '{time}'").drop(
            "known_at"
        )
        assert_same_table(actual.toArrow(), expected.toArrow())
    assert get_prices_as_of(spark, versions_dir, []).isEmpty()


def test_rejects_incomplete_table_and_timezone_aware_timestamp(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_versions(spark, str(tmp_path))
    with pytest.raises(ValueError, match="time zone"):
        get_prices_as_of(
            spark, str(tmp_path), [timestamp_at_hour(0).replace(tzinfo=datetime.UTC)]
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.usefixtures("tiny_tasks")
def test_range_join_matches_nested_loop_join(spark, keys):
    rng, times = random.Random(3), [None, *range(30)]
    intervals = [
        (rng.choice("AAAB"), rng.choice(times), rng.choice(times)) for _ in range(150)
    ]
    points = [(rng.choice("AAAC"), rng.choice(times)) for _ in range(200)]
    candidate_rows = [
        (key, -1 if start is None else start, 99 if end is None else end, time)
        for key, start, end in intervals
        for point_key, time in points
        if time is not None and (key == point_key or not keys)
    ]
    left = create_dataframe(spark, "key string, a int, b int", intervals)
    right = create_dataframe(spark, "key string, t int", points)
    joined_df = range_join(
        left, right.select(*keys, "t"), keys, "a", "b", "t", buckets=8
    ).fillna({"a": -1, "b": 99})
    assert collect_sorted_rows(joined_df) == sorted(
        row for row in candidate_rows if row[1] <= row[3] < row[2]
    )
