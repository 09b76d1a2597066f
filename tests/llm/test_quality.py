"""Test quality metrics against a Python reference, and the rule cascade, on synthetic documents."""

import random
import re
from collections import Counter

from pyspark.sql.functions import raise_error, when

from policymart.llm import quality
from policymart.llm.quality import RuleEstimate, Rule
from policymart.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    check_and_collect_texts,
    with_extra_columns,
    words,
)
from tests.plans import get_physical_plan

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
CLEAN_TEXT = " ".join(random_words(1, 50))
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(random_words(1, 49)),
    "repetitive": " ".join(random_words(2, 20) * 2 + random_words(3, 39)),
    "many_symbols": f"{CLEAN_TEXT}######",
    "word_length": " ".join(word * 7 for word in random_words(4, 60)),
    "few_letters": " ".join([CLEAN_TEXT, *map(str, range(100, 130))]),
    "duplicate_lines": "\n".join(
        [CLEAN_TEXT, *random.Random(0).choices(random_words(5, 9), k=40)]
    ),
}


def expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def estimates_in_given_order(*rules):
    return [RuleEstimate(rule, 0, 0) for rule in rules]


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#< \n\r", k=rng.randrange(90))) for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a",
        "a a a",
        " ".join(random_words(9, 100_000)),
        "la " * 50_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    evaluated_df = quality.evaluate_documents(
        with_extra_columns(documents(spark, rows)), METRIC_COLUMNS
    )
    expected = ((doc_id, *expected_metrics(text)) for doc_id, text in rows)
    assert sorted_rows(evaluated_df.drop("kept").collect()) == sorted_rows(expected)


def test_each_rule_rejects_only_its_own_violation(spark):
    docs = documents(spark, enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]))
    for rule in quality.RULES:
        valid_rows = quality.apply_quality_rules(
            docs, estimates_in_given_order(rule)
        ).collect()
        assert {CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()} - {
            row.text for row in valid_rows
        } == {LOW_QUALITY_TEXTS[rule.name]}


def test_preserves_valid_rows_without_python_udfs(spark):
    valid_rows = [(100, CLEAN_TEXT), (100, CLEAN_TEXT), (None, CLEAN_TEXT)]
    docs = with_extra_columns(
        documents(
            spark,
            [*enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]), *valid_rows],
        )
    )
    valid_df = quality.apply_quality_rules(docs)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(valid_df))
    assert check_and_collect_texts(valid_df, docs) == sorted_rows(valid_rows)


def test_cascade_short_circuits_on_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metrics: when(
            metrics["n_words"] < 50, raise_error("reached")
        ).isNotNull(),
    )
    plan = estimates_in_given_order(quality.TOO_SHORT, raising_rule)
    docs = documents(spark, [(1, CLEAN_TEXT), (2, "short")])
    assert quality.apply_quality_rules(docs, plan).count() == 1
    assert (
        quality.evaluate_documents(docs, ["n_symbols"], plan).where("kept").count() == 1
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "shadowed", "idle")]
    outcome_counts = {
        (True, False, False, False): 50,
        (False, True, True, False): 20,
        (False,) * 4: 30,
    }
    plan = quality.order_rules(rules, [100, 10, 11, 5], outcome_counts)
    assert [step.rule.name for step in plan] == ["cheap", "dear", "idle", "shadowed"]
    assert [step.rejection_rate for step in plan] == [0.2, 50 / 80, 0, 0]


def test_cascade_estimates_costs_from_sample_and_matches_labels(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    plan = quality.plan_cascade(docs)
    costs = {step.rule.name: step.nanoseconds for step in plan}
    assert costs["too_short"] < costs["repetitive"] and plan[0].rejection_rate > 0
    labelled_df = docs.join(read_table(spark, large_dir, "labels"), "doc_id")
    length_filtered_df = quality.apply_quality_rules(
        labelled_df, estimates_in_given_order(quality.TOO_SHORT)
    )
    valid_counts = dict(
        quality.apply_quality_rules(labelled_df, plan)
        .groupBy("quality")
        .count()
        .collect()
    )
    assert (
        valid_counts.get(0, 0) == 0
        and valid_counts[1] > 0.995 * length_filtered_df.where("quality = 1").count()
    )


def test_evaluation_handles_empty_input(spark):
    assert (
        quality.evaluate_documents(documents(spark, []), METRIC_COLUMNS).collect() == []
    )
