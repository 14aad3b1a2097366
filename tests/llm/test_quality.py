import re
from collections import Counter

from pyspark.sql.functions import raise_error

from riskloom.llm import quality
from riskloom.llm.quality import RuleStatistics, QualityRule
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c A b c",
        "x a b c y a b c z",
        generate_text(1, 30_000) + " a b" * 9000,
    ]
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = sort_by_id(
        quality.apply_quality_rules(documents(spark, texts), report=metric_names)
    )
    assert [tuple(row[name] for name in metric_names) for row in rows] == [
        compute_expected_metrics(text or "") for text in texts
    ]


def test_each_rule_rejects_text_that_violates_it(spark):
    # Synthetic low-quality samples, each derived from otherwise clean text.
    words = generate_text(2, 80).split()
    cases = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "symbols": "### ".join(words),
        "shouting": " ".join(words).upper(),
        "digits": " ".join(str(7919 * i) for i in range(80)),
        "repeated_lines": " ".join(words) + "\nmenu" * 20,
        "word_length": " ".join(word * 6 for word in words),
    }
    rows = sort_by_id(quality.apply_quality_rules(documents(spark, cases.values())))
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (name, name is None) for name in cases
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("dear", "echo", "idle", "cheap")]
    stats = RuleStatistics(
        {"dear": 100, "echo": 12, "idle": 1, "cheap": 10},
        {frozenset({"cheap", "echo"}): 30, frozenset({"dear"}): 50, frozenset(): 20},
    )
    assert [rule.name for rule in stats.order(rules)] == [
        "cheap",
        "dear",
        "idle",
        "echo",
    ]


def test_estimates_cost_and_selectivity_from_sample(spark):
    rules = [
        quality.RULES[1],
        QualityRule("empty", lambda metrics: metrics["text"] == ""),
    ]
    stats = quality.estimate(
        documents(spark, [generate_text(seed, 4000) for seed in range(20)] + [""] * 5),
        rules,
    )
    assert stats.rejections == {frozenset(): 20, frozenset({"empty"}): 5}
    assert stats.nanoseconds["repeated_phrases"] > stats.nanoseconds["empty"] > 0


def test_rules_short_circuit_on_first_rejection(spark, monkeypatch):
    rules = [
        QualityRule(
            "fails", lambda metrics: raise_error(metrics["text"]).cast("boolean")
        ),
        quality.RULES[0],
    ]
    monkeypatch.setattr(
        quality,
        "estimate",
        lambda *_: RuleStatistics({}, {frozenset({"too_short"}): 1}),
    )
    assert (
        quality.apply_quality_rules(documents(spark, ["short"]), rules)
        .first()
        .rejected_by
        == "too_short"
    )
