"""Spark session configuration shared across tests."""

from wakeline.plans.ordered import SMALL_INPUT_SETTING

# Force the large-input plans: split skewed groups regardless of size and disable automatic broadcast joins.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
