"""Data quality checks for the target table and reconciliation against a source export."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.operations import is_delete, is_live
from wakeline.plans.evaluation import materialize
from wakeline.schemas import PLAYER_COLUMNS, PLAYERS, require_columns

COMPARED_COLUMNS = ("username", "level", "score", "updated_at")

# Stop splitting a key range once both source and target have at most this many rows in it.
LEAF_ROWS = 16

_DIGITS_PER_PASS = 4
_HASH_DIGITS = 64
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def check_quality(players: DataFrame) -> DataFrame:
    """Run data quality checks on the target table and return the violation count for each rule."""
    require_columns(players, PLAYERS, "target")
    row_rules = {
        "unknown_operation": ~is_live() & ~is_delete(),
        "null_value": F.expr(
            "username IS NULL OR level IS NULL OR score IS NULL OR cdc_timestamp IS NULL"
        ),
        "no_created_at": F.col("created_at").isNull(),
        "blank_live_row": is_live()
        & F.expr("username = '' AND level = 0 AND score = 0"),
        "level_outside_range": is_live() & ~F.col("level").between(1, 100),
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
    }
    row_count = F.col("rows")
    id_violations = (
        players.groupBy("id")
        .agg(F.count("*").alias("rows"))
        .groupBy(F.trim(F.translate("id", _UPPER_CASE, _UPPER_CASE.lower())))
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(F.when(row_count > 1, row_count)).alias("duplicate_id"),
            F.when(F.count("*") > 1, F.sum(row_count)).alias("lookalike_id"),
        )
    )
    row_violations = players.select(
        F.lit(1).alias("rows"),
        *(
            is_violated.cast("int").alias(name)
            for name, is_violated in row_rules.items()
        ),
    )
    return _count_violations_per_rule(
        id_violations, ["duplicate_id", "lookalike_id"]
    ).union(_count_violations_per_rule(row_violations, list(row_rules)))


def _count_violations_per_rule(counts: DataFrame, rules: list[str]) -> DataFrame:
    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    report = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            sum_or_zero(rule).alias("violations"),
            sum_or_zero("rows").alias("total_rows"),
        )
        for rule in rules
    ]
    return counts.agg(F.array(*report).alias("report")).select(F.inline("report"))


def apply_replication_defaults(source: DataFrame) -> DataFrame:
    """Fill nulls in a source export with the same defaults that replication applies."""
    return source.fillna({"username": "", "level": 0, "score": 0})


def compare(source: DataFrame, players: DataFrame) -> DataFrame:
    """Full outer join on id, returning `source` and `target` structs and a `finding` for each mismatch."""
    joined = (
        apply_replication_defaults(source)
        .select("id", F.struct(*COMPARED_COLUMNS, "created_at").alias("source"))
        .join(
            players.select("id", F.struct(*PLAYER_COLUMNS[1:]).alias("target")),
            "id",
            "full",
        )
    )
    expected = F.col("source")
    actual = F.col("target")
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~expected[name].eqNullSafe(actual[name]), name)
            for name in COMPARED_COLUMNS
        ),
    )
    finding = (
        F.when(actual.isNull(), "missing")
        .when(
            is_delete("target.cdc_operation"),
            F.when(expected.isNotNull(), "wrongly_deleted"),
        )
        .when(expected.isNull(), "extra")
        .when(differing_columns != "", "differs")
    )
    return joined.withColumn("finding", finding).withColumn(
        "differing_columns", F.when(F.col("finding") == "differs", differing_columns)
    )


def find_mismatches(source: DataFrame, players: DataFrame) -> DataFrame:
    return compare(source, players).filter("finding IS NOT NULL")


def build_repairs(
    source: DataFrame, players: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a corrected target row for each mismatch, with its `finding` and the row it `replaces`."""
    finding = F.col("finding")
    operation = (
        F.when(finding == "missing", "insert")
        .when(finding == "extra", "delete")
        .otherwise("replace")
    )
    created_at = F.when(finding == "missing", F.col("source.created_at")).otherwise(
        F.col("target.created_at")
    )
    repairs = find_mismatches(source, players).select(
        "id",
        *(f"source.{name}" for name in COMPARED_COLUMNS),
        created_at.alias("created_at"),
        operation.alias("cdc_operation"),
        clock.literal(run_time).alias("cdc_timestamp"),
        finding,
        F.col("target").alias("replaces"),
    )
    # An extra row has no source values, so the defaults turn it into a blank tombstone.
    return apply_replication_defaults(repairs).select(
        *PLAYER_COLUMNS, "finding", "replaces"
    )


def compare_sample(source: DataFrame, players: DataFrame, fraction: float) -> DataFrame:
    """Compare a `fraction` of the players, sampled by id hash so both sides and every run select the same ids."""
    num_buckets = 1_000_000
    is_sampled = F.pmod(F.xxhash64("id"), F.lit(num_buckets)) < fraction * num_buckets
    compared = compare(
        source.filter(is_sampled), players.filter(is_sampled & ~is_delete())
    )
    return compared.select("id", "finding", "differing_columns")


def estimate_drift(
    findings: DataFrame, source: DataFrame, players: DataFrame
) -> DataFrame:
    """Return one row with the population size, sample size, and count and fraction of sampled players that drifted."""
    population = source.select("id").union(players.filter(~is_delete()).select("id"))
    return findings.agg(
        F.count("*").alias("sampled"), F.count("finding").alias("drifted")
    ).select(
        population.select(F.count_distinct("id")).scalar().alias("population"),
        "sampled",
        "drifted",
        F.try_divide("drifted", "sampled").alias("drift_share"),
    )


def compare_range_checksums(
    source: DataFrame, players: DataFrame, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Compare source and target row counts and checksums by key range, subdividing the ranges that differ.

    A range contains the ids whose SHA-256 starts with a `prefix`. Source and target rows are never joined:
    each pass aggregates checksums for four more digits, and the next covers only ranges that still need splitting.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    checksum = F.xxhash64(
        "id", *COMPARED_COLUMNS, *(F.col(name).isNull() for name in COMPARED_COLUMNS)
    )
    sides = {
        "source": apply_replication_defaults(source),
        "target": players.filter(~is_delete()),
    }
    source_rows, target_rows = (
        df.select(
            F.sha2("id", 256).alias("prefix"),
            F.lit(1).alias(f"{side}_rows"),
            checksum.alias(f"{side}_checksum"),
        )
        for side, df in sides.items()
    )
    all_rows = source_rows.unionByName(target_rows, allowMissingColumns=True).fillna(0)

    pass_results, pending_rows = [], all_rows
    for depth in range(_DIGITS_PER_PASS, _HASH_DIGITS + 1, _DIGITS_PER_PASS):
        pass_results.append(
            materialize(_visit_ranges(pending_rows, depth, leaf_rows), "key-ranges")
        )
        pending_ranges = pass_results[-1].filter(
            F.col("is_split") & (F.length("prefix") == depth)
        )
        if pending_ranges.isEmpty():
            break
        in_range = F.substring("prefix", 1, depth) == F.col("open_prefix")
        pending_rows = all_rows.join(
            pending_ranges.select(F.col("prefix").alias("open_prefix")),
            in_range,
            "left_semi",
        )
    return reduce(DataFrame.unionByName, pass_results)


def _visit_ranges(df: DataFrame, depth: int, leaf_rows: int) -> DataFrame:
    """Return the ranges visited in the pass ending at `depth`, assuming all ancestors in earlier passes were split."""
    counts = ("source_rows", "target_rows")
    checksums = ("source_checksum", "target_checksum")
    aggregates = [
        *(F.sum(name).alias(name) for name in counts),
        *(F.bit_xor(name).alias(name) for name in checksums),
    ]
    levels = range(depth - _DIGITS_PER_PASS + 1, depth + 1)

    sibling_window = Window.partitionBy(F.left("prefix", F.length("prefix") - 1))
    parent_is_large = (
        F.greatest(*(F.sum(name).over(sibling_window) for name in counts)) > leaf_rows
    )
    is_visited = (F.length("prefix") == levels[0]) | (
        parent_is_large & F.max("differs").over(sibling_window)
    )
    return (
        df.groupBy(F.substring("prefix", 1, depth).alias("prefix"))
        .agg(*aggregates)
        .withColumn(
            "prefix",
            F.explode(F.array(*(F.substring("prefix", 1, level) for level in levels))),
        )
        .groupBy("prefix")
        .agg(*aggregates)
        .withColumn(
            "differs",
            F.expr("source_rows != target_rows OR source_checksum != target_checksum"),
        )
        .withColumn("is_split", F.col("differs") & (F.greatest(*counts) > leaf_rows))
        .withColumn("is_visited", is_visited)
        .filter("is_visited")
        .drop("is_visited")
    )
