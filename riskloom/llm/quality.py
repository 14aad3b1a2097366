"""Quality rules evaluated as a short-circuit cascade, using only built-in Spark functions.

A document is rejected if it fails any rule, so rule order affects the cost but never which documents are kept.
Each rule is timed on a sample on the executors, and the rules are then evaluated in descending order of
rejections per nanosecond. The cascade is a single CASE expression that short-circuits at the first rejection.
"""

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    reflect,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.llm.documents import WORD_PATTERN, let, lines, words

SAMPLE_ROWS = 1000
PHRASE_WORDS = 3

log = logging.getLogger(__name__)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), keep_duplicates)


def _words_in_repeated_phrases(tokens: Column) -> Column:
    """Count the words covered by repeated phrases.

    Phrases are sorted as packed longs (hash in the high bits, position in the low bits), so only the few with
    equal hashes need to be compared as text.
    """

    def get_phrase(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(PHRASE_WORDS)]

    def unpack_phrase(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_phrase(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(tokens) - PHRASE_WORDS)
    packed_keys = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_phrase(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        _items_with_duplicate_key(packed_keys, lambda x: shiftright(x, 32)),
        unpack_phrase,
    )
    duplicates = _items_with_duplicate_key(
        candidates, lambda candidate: candidate["phrase"]
    )
    positions = transform(
        duplicates,
        lambda phrase: sequence(phrase["start"], phrase["start"] + PHRASE_WORDS - 1),
    )
    return when(
        size(tokens) > PHRASE_WORDS, size(array_distinct(flatten(positions)))
    ).otherwise(0)


MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": _matches(WORD_PATTERN),
    "text_chars": length,
    "word_chars": lambda text: length(text)
    - regexp_count(text, lit(r"[\x20\x09-\x0D]")),
    "n_symbols": _matches("[#*$%&|<>]"),
    "n_capitals": _matches(r"\p{Lu}"),
    "n_digits": _matches("[0-9]"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: let(
        _non_blank_lines(text),
        lambda text_lines: size(text_lines) - size(array_distinct(text_lines)),
    ),
    "n_repeat_words": lambda text: let(words(text), _words_in_repeated_phrases),
}
# Most rules compare a measure with these sizes, so they are computed once, before the cascade.
SIZES = ("n_words", "text_chars")


@dataclass(frozen=True)
class QualityRule:
    """A named rule. ``rejects`` builds its rejection condition from ``text`` and ``MEASURES``, looked up by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 50),
    QualityRule("repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]),
)
RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda m: 20 * m["n_symbols"] > m["text_chars"]),
    QualityRule("shouting", lambda m: 5 * m["n_capitals"] > 2 * m["text_chars"]),
    QualityRule("digits", lambda m: 3 * m["n_digits"] > m["text_chars"]),
    QualityRule("repeated_lines", lambda m: 3 * m["n_dup_lines"] > 2 * m["n_lines"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
)


@dataclass(frozen=True)
class RuleStatistics:
    """Sample statistics: total time per rule, and the number of rows rejected by each combination of rules."""

    nanoseconds: Mapping[str, int]
    rejections: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[QualityRule]) -> list[QualityRule]:
        """Order rules greedily by rejections per unit cost, counting only the rows that pass all earlier rules."""
        pending_rules, ordered_rules, remaining_counts = (
            list(rules),
            [],
            dict(self.rejections),
        )

        def get_priority(rule: QualityRule) -> tuple[float, int]:
            cost = max(self.nanoseconds.get(rule.name, 0), 1)
            return (
                sum(
                    count
                    for names, count in remaining_counts.items()
                    if rule.name in names
                )
                / cost,
                -cost,
            )

        while pending_rules:
            best = max(pending_rules, key=get_priority)
            pending_rules.remove(best)
            ordered_rules.append(best)
            remaining_counts = {
                names: count
                for names, count in remaining_counts.items()
                if best.name not in names
            }
        return ordered_rules


def estimate(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> RuleStatistics:
    """Profile every rule on roughly ``sample_rows`` documents, reading the executor's clock between rules."""

    def profile_rules(known: Column) -> Column:
        measures = _resolve_measures(known, report)
        clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        return array(
            clock,
            *(
                step
                for rule in rules
                for step in (rule.rejects(measures).cast("long"), clock)
            ),
        )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    steps = col("steps")
    rejecting_rules = array(
        *(when(steps[2 * i + 1] == 1, rule.name) for i, rule in enumerate(rules))
    )
    durations = array(
        *(F.sum(steps[2 * i + 2] - steps[2 * i]) for i in range(len(rules)))
    )
    outcomes = (
        sample.select(let(_precompute_measures(report), profile_rules).alias("steps"))
        .groupBy(array_compact(rejecting_rules).alias("names"))
        .agg(F.count("*").alias("rows"), durations.alias("times"))
        .collect()
    )
    return RuleStatistics(
        {
            rule.name: sum(outcome.times[i] for outcome in outcomes)
            for i, rule in enumerate(rules)
        },
        {frozenset(outcome.names): outcome.rows for outcome in outcomes},
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report`` to every row.

    Reported measures and ``SIZES`` are computed once per row; the others only when the cascade reaches a rule
    that needs them. ``rejected_by`` is the first rejecting rule, so it depends on the profiled rule order.
    Null text is treated as empty. Rows are evaluated independently, so ids and duplicate rows don't matter.
    Input columns with the same name as an added column are replaced. Empty input returns an empty result.
    """
    precomputed = list(dict.fromkeys([*report, *SIZES]))
    cascade = estimate(docs, rules, precomputed, sample_rows).order(rules)
    log.info(
        "Rules in order of rejections per cost: %s",
        ", ".join(rule.name for rule in cascade),
    )
    rejected_by = let(
        col("known"),
        lambda known: _first_rejecting_rule(
            cascade, _resolve_measures(known, precomputed)
        ),
    )
    return (
        docs.drop(*report, "rejected_by", "kept")
        .select(
            struct("*").alias("row"), _precompute_measures(precomputed).alias("known")
        )
        .withColumn("rejected_by", rejected_by)
        .select(
            "row.*",
            *(f"known.{name}" for name in report),
            "rejected_by",
            isnull("rejected_by").alias("kept"),
        )
    )


def keep_good(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all their columns unchanged."""
    evaluated_docs = apply_quality_rules(
        docs.select("text", struct("*").alias("document")),
        rules,
        sample_rows=sample_rows,
    )
    return evaluated_docs.filter("kept").select("document.*")


def rejected_by_any(
    rules: Sequence[QualityRule], measures: Mapping[str, Column]
) -> Column:
    """Return a condition that is true when any of ``rules`` rejects a row with these measures."""
    return reduce(operator.or_, (rule.rejects(measures) for rule in rules))


def _precompute_measures(report: Sequence[str]) -> Column:
    text = coalesce("text", lit(""))
    return struct(
        text.alias("text"),
        *(MEASURES[name](text).cast("long").alias(name) for name in report),
    )


def _resolve_measures(known: Column, report: Sequence[str]) -> dict[str, Column]:
    lazy_measures = {
        name: measure(known["text"]).cast("long")
        for name, measure in MEASURES.items()
        if name not in report
    }
    return lazy_measures | {name: known[name] for name in ("text", *report)}


def _first_rejecting_rule(
    cascade: Sequence[QualityRule], measures: Mapping[str, Column]
) -> Column:
    first_rule, *remaining_rules = cascade
    case_expr = when(first_rule.rejects(measures), first_rule.name)
    for rule in remaining_rules:
        case_expr = case_expr.when(rule.rejects(measures), rule.name)
    return case_expr
