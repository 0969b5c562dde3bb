"""Tests for the dashboard panels. Windows are start-exclusive and end-inclusive."""

from __future__ import annotations

from ledgerloom.monitoring import queries
from tests.support.rows import timestamp_at, sample

BUCKETS = "consumer_metrics_duration_milliseconds_bucket"
ERROR_METRIC = "publisher_metrics_error_rates"


def make_series(metric, values_by_second, labels="", instance="a"):
    return [
        sample(metric, second, value, labels, instance)
        for second, value in values_by_second.items()
    ]


def test_average_divides_five_minute_rate_by_one_minute_rate(run):
    panel = "consumer_metrics_packets"
    sums = make_series(f"{panel}_sum", {0: 0, 60: 120, 120: 120})
    counts = make_series(f"{panel}_count", {0: 0, 30: 50, 60: 65, 90: 65, 120: 65})

    assert run(
        queries.metric_average_panels, metric_samples=sums + counts + counts
    ) == [
        (panel, "a", "", timestamp_at(60), 2.0, 0.5, 4.0),
        (panel, "a", "", timestamp_at(120), 1.0, 0.0, None),
    ]


def test_max_duration_uses_lowest_bucket_with_all_observations_or_last_finite_bucket(
    run,
):
    increases = {
        "a": {"10": 1, "50": 3, "90": 3, "+Inf": 3},
        "b": {"20": 1, "+Inf": 2},
        "c": {"99": 0, "+Inf": 0},
    }
    samples = [
        row
        for instance, buckets in increases.items()
        for upper_bound, increase in buckets.items()
        for row in make_series(
            BUCKETS,
            {10: 5, 60: 5 + increase},
            f'action_type="save",le="{upper_bound}"',
            instance,
        )
    ]

    assert run(queries.metric_max_duration, metric_samples=samples) == [
        ("save", timestamp_at(60), 50.0, 2)
    ]


def test_min_bucket_excludes_buckets_whose_latest_value_is_zero(run):
    samples = make_series(BUCKETS, {60: 4, 61: 0}, 'le="5"') + make_series(
        BUCKETS, {60: 1}, 'le="0"'
    )
    samples += make_series(BUCKETS, {60: 9, 180: 0}, 'le="10"')

    assert run(queries.metric_min_bucket, metric_samples=samples) == [
        ("", timestamp_at(60), 4.0, 2),
        ("", timestamp_at(120), 9.0, 1),
    ]


def test_totals_forward_fill_for_five_minutes_and_can_decrease(run):
    samples = make_series(
        ERROR_METRIC, {60: 7, 70: 2, 80: float("nan"), 90: None}
    ) + make_series(ERROR_METRIC, {60: 10}, instance="b")

    assert run(queries.metric_totals, metric_samples=samples) == [
        (ERROR_METRIC, timestamp_at(60), 17.0, 2),
        *(
            (ERROR_METRIC, timestamp_at(second), 12.0, 2)
            for second in (120, 180, 240, 300)
        ),
        (ERROR_METRIC, timestamp_at(360), 2.0, 1),
    ]


def test_error_rate_handles_counter_reset(run):
    samples = make_series(
        ERROR_METRIC, {0: 10, 20: 16, 40: 4}, 'error="x",subject="a, b"'
    ) + make_series(ERROR_METRIC, {5: 1})

    assert run(queries.metric_error_rates, metric_samples=samples) == [
        *(("a, b", timestamp_at(second), 0.25, 1) for second in (60, 120, 180, 240)),
        ("a, b", timestamp_at(300), 0.2, 1),
    ]


def test_user_average_counts_each_series_once(run):
    metric = "ws_user_active_subscriptions"
    user_label = 'user_name="É, e"'
    samples = make_series(metric, {1: 9, 2: 9, 3: 1}, user_label) + make_series(
        metric, {60: 4}, user_label, "b"
    )

    rows = run(queries.metric_user_subscriptions, metric_samples=samples)

    assert rows == [
        ("É, e", timestamp_at(second), 2.5, 2) for second in range(60, 360, 60)
    ]
