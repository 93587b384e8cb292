"""Heuristic quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule is a ratio between 0 and 1 that is higher for low-quality text than for prose. Its cutoff is calibrated per
stratum (e.g. language) on labelled documents. If each of R cutoffs rejects at most k of a stratum's n good documents,
the probability that their combined false rejection rate exceeds alpha is at most P(Binomial(n, alpha) < R(k + 1)), for
any distribution of the metrics. This is Wald's bound, from "An extension of Wilks' method for setting tolerance
limits" (1943). Each stratum uses the largest k whose exact tail probability is within the Bonferroni-corrected risk.

This module uses only built-in Spark functions.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from loanloom.functions import exprs
from loanloom.llm.documents import (
    KEY,
    select_keyed_texts,
    temp_column_name,
    store,
    text_or_empty,
    exclude_keys,
)
from loanloom.llm.expressions import let
from loanloom.llm.words import WORD_PATTERN

RULES = ("symbols", "capitals", "duplicate_lines", "repeated_words")

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_REPEAT_WINDOW = 3

# Cutoffs are multiples of 1 / _HISTOGRAM_BINS, so each stratum's holdout set reduces to a histogram of bounded size.
_HISTOGRAM_BINS = 1000


@dataclass(frozen=True)
class RiskPolicy:
    """False rejection limits and base rule thresholds for quality filtering.

    Attributes:
        stratum: Column to stratify by, or None for a single stratum. The bound holds per value, including null.
        max_false_rejection: Maximum fraction of a stratum's good documents that all cutoffs combined may reject.
        confidence: Probability that the bound holds in all strata simultaneously.
        false_rejection_cost: Bad documents that must be rejected to offset one good one. Ranks the feasible cutoffs.
        min_words, max_repeat_percent: Fixed base rule thresholds. The bound covers only documents that pass them.
    """

    stratum: str | None = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.9
    false_rejection_cost: float = 10
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie strictly between 0 and 1"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Compute quality metrics, calibrate cutoffs on the labelled documents, and apply them to all documents.

    Each row is evaluated on its own text, so duplicate rows and null ids need no special handling. Null or empty text
    fails the base rules. Adds the columns of ``compute_quality_metrics`` and ``apply_cutoffs``, overwriting existing
    columns with the same names.
    """
    metrics = store(compute_quality_metrics(docs, policy), "signals")
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, policy), policy)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the schema of ``docs``. The text is never materialized.

    Duplicate rows in different strata are all dropped if any of them is rejected.
    """
    keyed_texts = select_keyed_texts(docs, "doc_id", _stratum(policy).alias("stratum"))
    policy = replace(policy, stratum="stratum")
    metrics = store(
        compute_quality_metrics(keyed_texts, policy).drop("text"), "signals"
    )
    evaluated = apply_cutoffs(
        metrics, calibrate_cutoffs(metrics, labels, policy), policy
    )
    return exclude_keys(
        docs, store(evaluated.filter("NOT kept").select(*KEY).distinct(), "rejected")
    )


def compute_quality_metrics(
    docs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add the counts used by the quality rules, computed over the full text, and the ``base_failed`` flag.

    ``n_words`` and ``word_chars`` count whitespace-delimited words and their characters. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once. ``n_symbols`` counts ``#*$%&|<>``, and ``n_capitals`` uppercase letters.
    """
    counts_col = temp_column_name(docs, "counts")
    with_counts = docs.withColumn(counts_col, _compute_text_counts(text_or_empty()))
    metrics = with_counts.withColumns(
        {name: col(counts_col)[name].cast("long") for name in _COUNT_COLUMNS}
    ).drop(counts_col)
    fail_condition = f"n_words < {policy.min_words} OR 100 * n_repeat_words > {policy.max_repeat_percent} * n_words"
    return metrics.withColumn("base_failed", expr(fail_condition))


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Calibrate the cutoffs on all labelled documents in ``metrics`` that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). Null labels are ignored, and an id with conflicting labels
    counts as good. Each id is counted once, using its worst metrics. A stratum with too few good documents to satisfy
    the bound produces no rows, so only the base rules apply to it.

    Returns:
        One row per ``stratum`` and ``rule`` with the ``cutoff``, the number of good holdout documents (``n_good``), the
        per-rule false rejection budget (``allowed``), and the rejection counts (``good_rejected``, ``bad_rejected``).
    """
    histogram = store(_holdout_histogram(metrics, labels, policy), "holdout")
    strata = (
        histogram.filter(col("rule") == RULES[0])
        .groupBy("stratum")
        .agg(F.sum("good").alias("n_good"))
    )
    stratum_risk = (1 - policy.confidence) / max(strata.count(), 1)
    limits = binomial_limits(
        strata.selectExpr("n_good AS trials"), policy.max_false_rejection, stratum_risk
    )
    budgets = strata.join(
        limits.withColumnRenamed("trials", "n_good"), "n_good"
    ).selectExpr(
        "stratum AS allowed_stratum",
        "n_good",
        f"(most_events + 1) DIV {len(RULES)} - 1 AS allowed",
    )

    desc_window = "PARTITION BY stratum, rule ORDER BY step DESC"
    preceding_window = f"{desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    candidates = histogram.selectExpr(
        "stratum",
        "rule",
        # Use the midpoint to the next observed value for a margin on both sides. If there is none, disable the rule.
        f"coalesce((step + lag(step) OVER ({desc_window})) DIV 2, {_HISTOGRAM_BINS}) / {_HISTOGRAM_BINS} AS cutoff",
        f"coalesce(sum(good) OVER ({preceding_window}), 0) AS good_rejected",
        f"coalesce(sum(bad) OVER ({preceding_window}), 0) AS bad_rejected",
    )
    feasible = candidates.join(
        budgets, expr("stratum <=> allowed_stratum AND good_rejected <= allowed")
    )
    gain_expr = f"bad_rejected - {policy.false_rejection_cost} * good_rejected AS gain"
    best = feasible.groupBy("stratum", "rule", "n_good", "allowed").agg(
        *exprs(f"max(struct({gain_expr}, cutoff, good_rejected, bad_rejected)) AS best")
    )
    columns = (
        "stratum",
        "rule",
        "best.cutoff",
        "n_good",
        "allowed",
        "best.good_rejected",
        "best.bad_rejected",
    )
    return store(best.select(*columns), "cutoffs")


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add ``failed_rules`` (rules whose cutoff is exceeded) and ``kept`` (passes all cutoffs and base rules)."""
    stratum_col = temp_column_name(metrics, "stratum")
    cutoffs_col = temp_column_name(metrics, "limits")
    rule_aggs = (
        F.min(when(col("rule") == rule, col("cutoff"))).alias(rule) for rule in RULES
    )
    # Materialize so Spark knows the table's size: it broadcasts it if small, and otherwise splits the skewed strata.
    pivoted = store(
        cutoffs.groupBy(col("stratum").alias(stratum_col)).agg(
            struct(*rule_aggs).alias(cutoffs_col)
        ),
        "cutoffs",
    )
    joined = metrics.join(
        pivoted, _stratum(policy).eqNullSafe(col(stratum_col)), "left"
    )
    exceeded = (
        when(bin_idx / _HISTOGRAM_BINS > col(cutoffs_col)[rule], rule)
        for rule, bin_idx in _steps().items()
    )
    evaluated = joined.withColumn("failed_rules", array_compact(array(*exceeded))).drop(
        stratum_col, cutoffs_col
    )
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def binomial_limits(samples: DataFrame, rate: float, risk: float) -> DataFrame:
    """For each ``trials`` value, find the largest k (``most_events``) with P(Binomial(trials, rate) <= k) <= risk.

    Values with no such k are omitted. The CDF is summed using the recurrence between consecutive terms. Terms more than
    twelve standard deviations from the mean are negligible in double precision, so the cost is O(sqrt(trials)).
    """
    mean = f"trials * {rate}D"
    margin = f"(12 * sqrt(trials * {rate * (1 - rate)}D) + 40)"
    event_range = f"sequence(greatest(floor({mean} - {margin}), 0), least(ceil({mean} + {margin}), trials))"
    terms = (
        samples.select("trials")
        .distinct()
        .selectExpr("trials", f"explode({event_range}) AS events")
    )
    running_window = "OVER (PARTITION BY trials ORDER BY events)"
    full_window = "OVER (PARTITION BY trials)"
    log_ratio = (
        f"IF(events = 0, 0, ln((trials - events + 1) / events * {rate / (1 - rate)}D))"
    )
    terms = terms.selectExpr("*", f"sum({log_ratio}) {running_window} AS log_weight")
    terms = terms.selectExpr(
        "*", f"exp(log_weight - max(log_weight) {full_window}) AS weight"
    )
    cdf = terms.selectExpr(
        "*", f"sum(weight) {running_window} / sum(weight) {full_window} AS tail"
    )
    return (
        cdf.filter(col("tail") <= risk)
        .groupBy("trials")
        .agg(F.max("events").alias("most_events"))
    )


def _compute_text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            length(regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
            (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            size(lines).alias("n_lines"),
            length(regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"),
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""
    offsets = range(_REPEAT_WINDOW)

    def build_ngram(_: Column, start: Column) -> Column:
        return struct(
            concat_ws(" ", *(words[start + i] for i in offsets)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        covered = transform(
            F.filter(ngrams, is_repeated),
            lambda dup: array(*(dup["start"] + i for i in offsets)),
        )
        return size(array_distinct(flatten(covered)))

    start_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    return let(sort_array(transform(start_words, build_ngram)), count_covered_words)


def _steps() -> dict[str, Column]:
    """Return each rule's ratio as a histogram bin index, rounded up."""
    ratios = (
        "n_symbols, word_chars",
        "n_capitals, word_chars",
        "n_dup_lines, n_lines",
        "n_repeat_words, n_words",
    )
    return {
        rule: expr(f"coalesce(ceil(try_divide({_HISTOGRAM_BINS} * {ratio})), 0)")
        for rule, ratio in zip(RULES, ratios)
    }


def _stratum(policy: RiskPolicy) -> Column:
    return (col(policy.stratum) if policy.stratum else lit("all")).cast("string")


def _holdout_histogram(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Count ``good`` and ``bad`` holdout documents per ``stratum``, ``rule`` and histogram bin (``step``)."""
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("quality") == 1).alias("is_good"))
    )
    passed = metrics.filter("NOT base_failed").groupBy(
        "doc_id", _stratum(policy).alias("stratum")
    )
    holdout = passed.agg(
        *(F.max(bin_idx).alias(rule) for rule, bin_idx in _steps().items())
    ).join(doc_labels, "doc_id")
    unpivoted = holdout.unpivot(["stratum", "is_good"], list(RULES), "rule", "step")
    return unpivoted.groupBy("stratum", "rule", "step").agg(
        *exprs("count_if(is_good) AS good", "count_if(NOT is_good) AS bad")
    )
