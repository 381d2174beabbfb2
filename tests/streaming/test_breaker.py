from datetime import datetime, timedelta

from tallyhouse.streaming.breaker import CircuitBreaker
from tests.support.compare import assert_rows


def at(offset_seconds: int) -> datetime:
    return datetime(2024, 3, 10, 1, 59) + timedelta(seconds=offset_seconds)


def test_late_failures_create_extend_and_merge_open_periods(spark, tmp_path):
    breaker = CircuitBreaker(spark, str(tmp_path), min_failures=2, window_seconds=60)

    def apply_and_assert_periods(
        failures: list[int], successes: list[int], expected: list[tuple]
    ) -> None:
        rows = [(at(offset), None) for offset in failures] + [
            (at(offset), 200) for offset in successes
        ]
        breaker.apply(
            spark.createDataFrame(rows, "fetched_at timestamp_ntz, status_code int")
        )
        assert_rows(
            breaker.read(),
            [
                (at(opened), at(closed), *metrics)
                for opened, closed, *metrics in expected
            ],
        )

    # The failure at t=0 leaves the window exactly when the failure at t=60 occurs.
    apply_and_assert_periods([0, 60, 150, 150], [209, 210], [(150, 210, 2, 3)])
    apply_and_assert_periods([30], [], [(30, 90, 2, 2), (150, 210, 2, 3)])
    apply_and_assert_periods([200, 205], [], [(30, 90, 2, 2), (150, 260, 4, 6)])
    apply_and_assert_periods([90, 100], [], [(30, 260, 4, 10)])
