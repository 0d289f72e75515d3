import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal
from wakeline.llm import quality, queries

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, each designed to fail one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 40)} " * 2,
    "repeated_lines": generate_text(3, 80) + "\nmenu" * 4,
    "many_symbols": generate_text(4, 80).replace(" ", "# "),
    "odd_word_length": generate_text(5, 80).replace(" ", "abcdefghijk "),
    "few_letters": generate_text(6, 80).replace(" ", "12345 "),
    "shouting": generate_text(7, 80).upper(),
    "insulting": generate_text(8, 80) + " Idiot, moron!",
}


def compute_expected_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_counts(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c a b c x"),
        (2, "a a a a"),
        (3, "x\n \n \nx\r\nx\nx\r\n<#|>"),
        (4, "a b"),
    ]
    metrics_df = quality.build_quality_metrics(create_documents_df(spark, rows))
    assert_rows_equal(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows],
    )


def test_query_applies_base_policy_to_sample_data(spark, sample_dir, sample_rows):
    result_df = queries.quality_ledger(spark, sample_dir)
    counts = [(doc_id, *compute_expected_counts(text)) for doc_id, text in sample_rows]
    expected = [(*row, row[1] < 50 or 100 * row[-1] > 50 * row[1]) for row in counts]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_current_policy_agrees_with_labels(spark, data_root):
    labels_df = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    labeled_df = (
        queries.quality_ledger(spark, str(data_root / "sf0.01"))
        .where("n_words >= 50")
        .join(labels_df, "doc_id")
    )

    def compute_pass_rate(condition: str) -> float:
        return (
            labeled_df.where(condition).agg(F.avg(F.col("kept").cast("int"))).first()[0]
        )

    assert compute_pass_rate("quality = 1 AND toxic = 0") > 0.99
    assert compute_pass_rate("quality = 0") == 0
    # About a third of the toxic samples use only invented words, which a blocklist cannot detect.
    assert compute_pass_rate("quality = 1 AND toxic = 1") < 0.5


def test_each_rule_sets_its_own_bit_and_policies_differ_by_mask(spark):
    rows = [(rule.bit, FAILING_TEXT_BY_RULE[rule.name]) for rule in quality.RULES] + [
        (99, generate_text(9, 50))
    ]
    docs_df = create_documents_df(spark, rows)
    metrics_df = quality.build_quality_metrics(docs_df)
    assert_rows_equal(
        metrics_df.select("doc_id", "failure_bits"),
        [(rule.bit, rule.mask) for rule in quality.RULES] + [(99, 0)],
    )
    for policy, expected_ids in (
        (quality.BASE_POLICY, [*range(2, 8), 99]),
        (quality.PROSE_POLICY, [7, 99]),
        (quality.CURRENT_POLICY, [99]),
    ):
        passed_df = quality.apply_policy(metrics_df, policy).where("kept")
        assert_rows_equal(
            passed_df.select("doc_id", "policy_version"),
            [(doc_id, policy.version) for doc_id in expected_ids],
        )
    assert (
        quality.filter_by_policy(docs_df).collect()
        == docs_df.where("doc_id = 99").collect()
    )


def test_ablations_require_only_failure_bits(spark):
    metrics_df = spark.createDataFrame(
        [(0,), (0,), (0b001,), (0b001,), (0b011,), (0b100,), (0b110,)],
        "failure_bits long",
    )
    report = {
        row.rule: tuple(row)[1:]
        for row in quality.compute_rule_ablations(
            metrics_df, quality.BASE_POLICY
        ).collect()
    }
    assert report["too_short"] == (True, 3, 3, 5, 0b001, 0b011)
    assert report["repeated_phrases"] == (True, 2, 3, 4, 0b010, 0b111)
    assert report["repeated_lines"] == (False, 2, 3, 2, 0b100, 0b110)
    assert report["shouting"] == (False, 0, 3, 3, None, None)


def test_empty_input_returns_empty_metrics(spark):
    metrics_df = quality.build_quality_metrics(create_documents_df(spark, []))
    assert metrics_df.isEmpty() and quality.compute_rule_ablations(metrics_df).isEmpty()


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    quality.build_quality_metrics(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
