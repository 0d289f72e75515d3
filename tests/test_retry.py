import threading

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wakeline.retry import RetryInterruptedError, RetryPolicy
from wakeline.schemas import SchemaMismatchError


class FlakyOperation:
    """Callable that raises a distinct error on each of its first `failures` calls, then succeeds."""

    def __init__(self, failures: int):
        self.failures, self.calls = failures, 0

    def __call__(self) -> str:
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError(f"failure {self.calls}")
        return "done"


def test_defaults_to_five_attempts_with_exponential_backoff():
    delays = []
    operation = FlakyOperation(failures=99)
    with pytest.raises(OSError, match="failure 5"):
        RetryPolicy(sleep=delays.append).run(operation)
    assert delays == [1, 2, 4, 8]


@given(attempts=st.integers(1, 10), growth=st.floats(1.1, 3), longest=st.floats(1, 5))
def test_backoff_is_monotonic_and_capped(attempts, growth, longest):
    delays = RetryPolicy(
        attempts, first_wait_seconds=0.05, growth=growth, longest_wait_seconds=longest
    ).waits()
    assert len(delays) == attempts - 1
    assert delays == sorted(delays)
    assert all(0.05 <= delay <= longest for delay in delays)


@pytest.mark.parametrize("failures", [0, 1, 4])
def test_stops_retrying_after_first_success(failures):
    delays, operation = [], FlakyOperation(failures)
    assert RetryPolicy(sleep=delays.append).run(operation) == "done"
    assert (operation.calls, len(delays)) == (failures + 1, failures)


def test_permanent_error_is_not_retried():
    operation = FlakyOperation(failures=99)
    with pytest.raises(OSError, match="failure 2"):
        RetryPolicy(
            is_permanent=lambda error: "2" in str(error), sleep=lambda _: None
        ).run(operation)


def test_requires_at_least_one_attempt():
    with pytest.raises(ValueError):
        RetryPolicy(attempts=0)


def test_stop_event_interrupts_backoff_without_retrying():
    operation = FlakyOperation(failures=1)
    stop_event = threading.Event()
    threading.Timer(0.05, stop_event.set).start()
    with pytest.raises(RetryInterruptedError, match="failure 1"):
        RetryPolicy(first_wait_seconds=30).run(operation, stop_event)
    assert operation.calls == 1


def test_schema_mismatch_is_permanent_by_default():
    assert RetryPolicy().is_permanent(
        SchemaMismatchError()
    ) and not RetryPolicy().is_permanent(OSError())
