"""Document quality rules, with failures recorded as a bitmask.

Text is scanned once to build a metrics table with each document's metrics and one bit per failed rule. A policy is
a mask over those bits, so evaluating another policy or disabling a rule never rescans the text.
All logic uses built-in Spark expressions, and computing the metrics requires no shuffle.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import let

# Common English insults.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A predicate on the `compute_text_metrics` struct. Stored bitmasks depend on `bit`, so never reuse one."""

    bit: int
    name: str
    fails: Callable[[Column], Column]

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    QualityRule(0, "too_short", lambda m: m.n_words < 50),
    QualityRule(
        1, "repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words
    ),
    QualityRule(
        2,
        "repeated_lines",
        lambda m: (m.n_dup_lines >= 3) & (100 * m.n_dup_lines > 30 * m.n_lines),
    ),
    QualityRule(3, "many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    QualityRule(
        4,
        "odd_word_length",
        lambda m: ~m.word_chars.between(3 * m.n_words, 12 * m.n_words),
    ),
    QualityRule(5, "few_letters", lambda m: 100 * m.n_letters < 60 * m.word_chars),
    QualityRule(6, "shouting", lambda m: 100 * m.n_capitals > 50 * m.n_letters),
    QualityRule(
        7, "insulting", lambda m: (m.n_insults >= 2) & (1000 * m.n_insults > m.n_words)
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Published versions are immutable; add a new version instead."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        masks = {rule.name: rule.mask for rule in RULES}
        return reduce(operator.or_, (masks[name] for name in self.rules), 0)

    def violations(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask)

    def accepts(self, failure_bits: Column) -> Column:
        return self.violations(failure_bits) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)
CIVIL_PROSE_POLICY = QualityPolicy(3, (*PROSE_POLICY.rules, "insulting"))
CURRENT_POLICY = CIVIL_PROSE_POLICY


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `compute_text_metrics` fields, and `failure_bits` for each row of `docs`.

    Only `doc_id` and `text` are read. Null and duplicate ids are preserved, and null text is treated as empty.
    """
    metrics_struct = let(
        compute_text_metrics(F.col("text")),
        lambda m: m.withField("failure_bits", failure_bits(m)),
    )
    return docs.select("doc_id", F.inline(F.array(metrics_struct)))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy_version` used to compute it."""
    return metrics.withColumns(
        {
            "kept": policy.accepts(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, unchanged. For one-off runs that do not persist metrics."""
    return docs.filter(
        policy.accepts(let(compute_text_metrics(F.col("text")), failure_bits))
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Summarize the impact of each rule under `policy`. Return no rows if `metrics` is empty.

    `n_failed` counts documents that fail the rule, `n_kept` those that pass the policy, and `n_kept_if_toggled`
    those that would pass if the rule were removed from or added to the policy. `always_with` and `ever_with` are
    the bitwise AND and OR of the failing documents' failure bits.
    """
    bits, mask = F.col("failure_bits"), F.col("mask")
    rules = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.mask).alias("mask"))
            for rule in RULES
        )
    )
    bitmask_counts = metrics.groupBy(bits).count().select("*", F.inline(rules))
    failed = bits.bitwiseAND(mask) != 0

    def count_documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return bitmask_counts.groupBy(
        "rule", (policy.violations(mask) != 0).alias("in_policy")
    ).agg(
        count_documents(failed).alias("n_failed"),
        count_documents(policy.accepts(bits)).alias("n_kept"),
        count_documents(bits.bitwiseAND(mask.bitwiseXOR(policy.mask)) == 0).alias(
            "n_kept_if_toggled"
        ),
        F.bit_and(F.when(failed, bits)).alias("always_with"),
        F.bit_or(F.when(failed, bits)).alias("ever_with"),
    )


def failure_bits(measurements: Column) -> Column:
    masks = (
        F.when(rule.fails(measurements), rule.mask).otherwise(0).cast("long")
        for rule in RULES
    )
    return reduce(lambda bits, mask: bits.bitwiseOR(mask), masks)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text. Words are split on ASCII whitespace; blank lines are ignored.

    `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words covered by a repeated trigram.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    parts = F.struct(
        F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        ).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
        # Prose is mostly whitespace and lowercase letters, so stripping them makes the remaining counts cheap.
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("rest"),
    )
    return let(
        parts,
        lambda parsed: _build_counts_struct(parsed.words, parsed.lines, parsed.rest),
    )


def _build_counts_struct(
    words: Column, lines: Column, remaining_chars: Column
) -> Column:
    def count_chars_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace(remaining_chars, f"{char_class}+", ""))

    word_chars = F.length(F.concat_ws("", words))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars_excluding("[^#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_letters": word_chars - count_chars_excluding(r"[\p{L}\p{M}]"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_insults": F.size(
            F.filter(
                words, lambda word: F.lower(F.rtrim(word, F.lit(".,!?"))).isin(*INSULTS)
            )
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated trigrams. Sort packed (hash, position) longs, then verify hash matches as text."""

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def decode_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed_keys = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(
            start
        ),
    )
    candidates = _find_duplicates_by_key(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda trigram: trigram.phrase
    )
    covered = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.array(
                trigram.start, trigram.start + 1, trigram.start + 2
            ),
        )
    )
    return F.size(F.array_distinct(covered))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose `key` occurs more than once. `key` must be a prefix of the items' sort key."""
    return let(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        ),
    )
