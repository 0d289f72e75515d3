"""Retries with exponential backoff for idempotent writes."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from wakeline.schemas import SchemaMismatchError
from wakeline.settings import SettingsError

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class RetryInterruptedError(RuntimeError):
    """Raised when a stop is requested while waiting to retry a failed action."""


def is_misconfiguration(error: Exception) -> bool:
    return isinstance(error, (SchemaMismatchError, SettingsError))


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy. Defaults to five attempts, with delays doubling from 1s and capped at 30s.

    `is_permanent` identifies non-retryable errors. `sleep` optionally overrides the wait function.
    """

    attempts: int = 5
    first_wait_seconds: float = 1.0
    growth: float = 2.0
    longest_wait_seconds: float = 30.0
    is_permanent: Callable[[Exception], bool] = is_misconfiguration
    sleep: Callable[[float], object] | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("attempts must be at least 1")

    def waits(self) -> list[float]:
        """Return the backoff delays between attempts, in seconds."""
        uncapped_delays = (
            self.first_wait_seconds * self.growth**attempt
            for attempt in range(self.attempts - 1)
        )
        return [min(delay, self.longest_wait_seconds) for delay in uncapped_delays]

    def run(
        self, action: Callable[[], Result], stop_event: threading.Event | None = None
    ) -> Result:
        """Run `action` with retries, returning the first successful result or raising the last error.

        Setting `stop_event` interrupts the backoff and raises `RetryInterruptedError` without another attempt.
        """
        stop_event = stop_event or threading.Event()
        for delay in self.waits():
            try:
                return action()
            except Exception as error:
                if self.is_permanent(error):
                    raise
                log.warning("attempt failed, trying again in %.1f s: %s", delay, error)
                (self.sleep or stop_event.wait)(delay)
                if stop_event.is_set():
                    raise RetryInterruptedError(f"stopped after: {error}") from error
        return action()
