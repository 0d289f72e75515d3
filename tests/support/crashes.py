"""Fault injection that crashes a job at each point where it publishes output."""

from collections.abc import Callable
from typing import TypeVar

from wakeline.retry import RetryPolicy
from wakeline.sinks.files import Folder

Result = TypeVar("Result")

NO_RETRIES = RetryPolicy(attempts=1)
_CRASH_MESSAGE = "simulated crash"


def run_with_simulated_crashes(monkeypatch, start_job: Callable[[], Result]) -> Result:
    """Restart a job until it completes, injecting a crash right after its first publish to each folder."""
    original_publish = Folder.publish
    crashed_paths = set()

    def publish_and_crash(folder: Folder, staging_path: str, name: str) -> None:
        original_publish(folder, staging_path, name)
        if folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise OSError(_CRASH_MESSAGE)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish", publish_and_crash)
        while True:
            try:
                result = start_job()
            except Exception as error:
                if _CRASH_MESSAGE not in str(error):
                    raise
            else:
                assert crashed_paths
                return result
