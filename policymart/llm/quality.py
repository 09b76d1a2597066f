"""Rule-based quality filtering, as a short-circuit cascade of built-in functions.

Each rule's cost and rejection rate are estimated on a sample. Rules then run in descending order of
rejections per unit cost, and evaluation stops at the first rule that rejects a document. The order
affects only run time, never which documents are kept.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    reflect,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from policymart.llm.support.columns import (
    BLANKS,
    WORD,
    bind,
    text_or_empty,
    split_words,
)

SAMPLE_DOCUMENTS = 1000


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text."""

    def count_covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, i: (x.window == get(ordered, i + 1).window)
            | (x.window == get(ordered, i - 1).window),
        )
        positions = transform(
            repeated, lambda x: array(x.first, x.first + 1, x.first + 2)
        )
        return size(array_distinct(flatten(positions)))

    def count_from_trigrams(trigrams: Column) -> Column:
        indexed = transform(
            trigrams,
            lambda trigram, i: struct(trigram.alias("window"), i.alias("first")),
        )
        are_distinct = size(array_distinct(trigrams)) == size(trigrams)
        return when(are_distinct, 0).otherwise(bind(sort_array(indexed), count_covered))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return bind(
        transform(
            first_words, lambda w, i: concat_ws(" ", w, words[i + 1], words[i + 2])
        ),
        count_from_trigrams,
    )


_LETTERLESS_WORD = rf"(?<![^{BLANKS}])[^{BLANKS}\p{{L}}]++(?![^{BLANKS}])"

# Text metrics available to rules, each a function of the text and its words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_lines": lambda text, words: size(split(text, "\n")),
    "n_letterless_words": lambda text, words: regexp_count(text, lit(_LETTERLESS_WORD)),
}


@dataclass(frozen=True)
class LazyMeasures:
    """Text metrics passed to a rule. ``metrics[name]`` is computed only if the rule is reached."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        if name in self.known:
            return self.known[name]
        return MEASURES[name](self.text, self.words).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true. A null result doesn't reject."""

    name: str
    test: Callable[[LazyMeasures], Column]

    def rejects(self, metrics: LazyMeasures) -> Column:
        """Return whether the rule rejects the document, treating null as false."""
        return coalesce(self.test(metrics), lit(False))


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 12 * m["n_words"]),
    ),
    Rule("few_letters", lambda m: 100 * m["n_letterless_words"] > 30 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 70 * m["n_lines"]),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean time per sampled document and its rejection rate among those that reach it."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_DOCUMENTS
) -> list[RuleEstimate]:
    """Profile all rules on a uniform sample of about ``sample_size`` documents and order them.

    Timings are taken from the JVM clock between rules, so they exclude job start-up and I/O.
    """

    def profile_rules(words: Column) -> Column:
        steps = [reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")]
        for rule in rules:
            steps += [
                rule.rejects(LazyMeasures(text_or_empty(), words)).cast("long"),
                steps[0],
            ]
        return array(*steps)

    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    profiles = sample.select(
        bind(split_words(text_or_empty()), profile_rules).alias("steps")
    )
    steps = col("steps")
    rule_indices = range(len(rules))
    stats = (
        profiles.groupBy(array(*(steps[2 * i + 1] == 1 for i in rule_indices)))
        .agg(
            count("*"), *(F.sum(steps[2 * i + 2] - steps[2 * i]) for i in rule_indices)
        )
        .collect()
    )
    counts = {tuple(row[0]): row[1] for row in stats}
    n_sampled = max(sum(counts.values()), 1)
    costs = [sum(row[2 + i] for row in stats) / n_sampled for i in rule_indices]
    return order_rules(rules, costs, counts)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    counts: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Greedily order rules by rejection rate per unit cost.

    ``counts`` maps each tuple of per-rule rejection flags to its document count. A rule's rate
    covers only the documents that pass all earlier rules. Ties go to the cheaper rule.
    """
    remaining, plan = list(range(len(rules))), []
    while remaining:
        n_docs = max(sum(counts.values()), 1)
        rates = {
            i: sum(n for flags, n in counts.items() if flags[i]) / n_docs
            for i in remaining
        }
        best = min(remaining, key=lambda i: (-rates[i] / max(costs[i], 1), costs[i]))
        plan.append(RuleEstimate(rules[best], costs[best], rates[best]))
        remaining.remove(best)
        counts = {flags: n for flags, n in counts.items() if not flags[best]}
    return plan


def apply_quality_rules(
    docs: DataFrame, plan: Sequence[RuleEstimate] | None = None
) -> DataFrame:
    """Return the rows that pass every rule. If ``plan`` is omitted, plan the default rules.

    Each row is evaluated on its own text only, and null text is treated as empty.
    """
    plan, text = plan_cascade(docs) if plan is None else plan, text_or_empty()
    return docs.filter(
        bind(
            split_words(text),
            lambda words: _passes_rules(plan, LazyMeasures(text, words)),
        )
    )


def evaluate_documents(
    docs: DataFrame,
    metric_names: Sequence[str],
    plan: Sequence[RuleEstimate] | None = None,
) -> DataFrame:
    """Return ``doc_id``, the metrics in ``metric_names`` and a ``kept`` flag for every row.

    The cascade reuses the requested metrics and computes others only for the rules it reaches.
    """
    plan, text = plan_cascade(docs) if plan is None else plan, text_or_empty()

    def evaluate(words: Column) -> Column:
        def with_kept_flag(values: Column) -> Column:
            metrics = LazyMeasures(
                text, words, {name: values[name] for name in metric_names}
            )
            return values.withField("kept", _passes_rules(plan, metrics))

        values = struct(
            *(LazyMeasures(text, words)[name].alias(name) for name in metric_names)
        )
        return bind(values, with_kept_flag)

    return docs.select("doc_id", inline(transform(array(split_words(text)), evaluate)))


def _passes_rules(plan: Sequence[RuleEstimate], metrics: LazyMeasures) -> Column:
    """Return whether all rules pass. Relies on Spark short-circuiting OR from left to right."""
    return ~reduce(or_, (step.rule.rejects(metrics) for step in plan), lit(False))
