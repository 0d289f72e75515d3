"""Job counters that persist across restarts and are idempotent under batch replay."""

import logging
from collections import Counter

from pyspark.sql import SparkSession

from wakeline.functions.histogram import BUCKETS
from wakeline.sinks.files import CommitLog

log = logging.getLogger(__name__)

# Maps each counter to its exported metric name. The dashboard job reads these metrics.
METRIC_NAMES = {
    "events_read": "capture_events_read_total",
    "events_captured": "capture_events_total",
    "events_quarantined": "capture_events_quarantined_total",
    "publish_errors": "capture_publish_errors_total",
    "token_saves": "capture_token_saves_total",
    "messages_consumed": "apply_messages_consumed_total",
    "control_events": "apply_control_events_total",
    "dead_letters": "apply_dead_letters_total",
    "batch_writes": "apply_batch_writes_total",
    "write_errors": "apply_write_errors_total",
}
LATENCY_METRIC = "apply_upsert_latency_seconds"


def get_write_latency_increments(seconds: float) -> dict[str, float]:
    """Return the counter and histogram increments for one successful batch write of the given duration."""
    buckets = {
        f"writes_within_{bound}": int(seconds <= float(bound)) for bound in BUCKETS
    }
    return {"batch_writes": 1, "write_errors": 0, "write_seconds": seconds, **buckets}


class Counters:
    def __init__(self, spark: SparkSession, path: str):
        self._journal = CommitLog(spark, path)

    def totals(self) -> Counter:
        """Return the value of each counter in `METRIC_NAMES`. Counters that were never incremented read as 0."""
        stored_totals = self._journal.current().get("totals", {})
        return Counter(
            {
                name: stored_totals[name]
                for name in METRIC_NAMES
                if name in stored_totals
            }
        )

    def add(self, tag: str | None = None, **increments: float) -> None:
        last_commit = self._journal.current()
        if tag is not None and tag == last_commit.get("tag"):
            return
        totals = Counter(last_commit.get("totals"))
        totals.update(increments)
        self._journal.add({"tag": tag or last_commit.get("tag"), "totals": totals})
        log_fields = (
            f"{name}={amount}"
            for name, amount in increments.items()
            if name in METRIC_NAMES
        )
        log.info("batch=%s %s", tag, " ".join(log_fields))

    def exposition(self) -> str:
        """Render the counters and the write latency histogram in the Prometheus text exposition format."""
        lines = []
        for name, total in self.totals().items():
            lines += [
                f"# TYPE {METRIC_NAMES[name]} counter",
                f"{METRIC_NAMES[name]} {total}",
            ]
        stored_totals = self._journal.current().get("totals", {})
        if "write_seconds" in stored_totals:
            lines += [
                f"# TYPE {LATENCY_METRIC} histogram",
                *(
                    f'{LATENCY_METRIC}_bucket{{le="{bound}"}} {stored_totals[f"writes_within_{bound}"]}'
                    for bound in BUCKETS
                ),
                f"{LATENCY_METRIC}_sum {stored_totals['write_seconds']}",
                f"{LATENCY_METRIC}_count {stored_totals['batch_writes']}",
            ]
        return "\n".join(lines)
