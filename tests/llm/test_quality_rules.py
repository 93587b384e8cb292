from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from loanloom.llm import queries
from loanloom.llm.quality_rules import (
    RULES,
    RiskPolicy,
    apply_cutoffs,
    binomial_limits,
    calibrate_cutoffs,
    evaluate_quality,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, count_by_columns

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_base_metrics(doc_id, text):
    words = [word.decode() for word in corpus.split_words(text)]
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_only_base_rules_apply_to_edge_case_rows_without_labels(spark):
    rows = [
        (1, "a b c d a b c e\n \n \n#x <y>\n#x <y>\n#x <y> "),
        (2, "a a a a"),
        (3, generate_text(3, 49)),
        (4, generate_text(4, 50)),
    ]
    rows += corpus.make_edge_case_rows()
    result = evaluate_quality(
        corpus.with_conflicting_columns(documents(spark, rows, lang=None)),
        make_labels_df(spark, []),
    ).collect()
    assert count_by_columns(result, *BASE_COLUMNS) == Counter(
        compute_expected_base_metrics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in result)
    corpus.assert_conflicting_columns_preserved(result, "n_words", "kept")


def test_only_strata_with_enough_positive_labels_reject_documents(spark):
    # The low-quality text is synthetic: every tenth document has symbols after each word.
    texts = [
        generate_text(n, 60).replace(" ", "### " if n % 10 == 0 else " ")
        for n in range(900)
    ]
    rows = [
        (n, text, "large" if n < 400 else None if n < 800 else "small")
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 10 > 0)) for n in range(900) if n % 7] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (5000, 1),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    result = evaluate_quality(docs_df, make_labels_df(spark, labels)).collect()
    assert {row.doc_id: row.failed_rules for row in result if not row.kept} == {
        n: ["symbols"] for n in range(0, 800, 10)
    }


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Good and bad documents overlap on every signal and false rejections have zero cost, so only the bound limits
    # the rejection rate.
    signals = ("n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")
    metrics_df = spark.range(120_000).selectExpr(
        "id AS doc_id",
        "string(id % 3) AS lang",
        "int(id % 5 > 0) AS quality",
        "false AS base_failed",
        *(f"1000 AS {total_col}" for total_col in ("n_words", "word_chars", "n_lines")),
        *(
            f"pmod(hash(id, '{name}'), 200 + id % 3 * 200) + IF(id % 5 > 0, 0, 60) AS {name}"
            for name in signals
        ),
    )
    policy = RiskPolicy(
        max_false_rejection=0.05, confidence=0.99, false_rejection_cost=0
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df, metrics_df.filter("doc_id < 15000"), policy
    )
    evaluation_df = apply_cutoffs(
        metrics_df.filter("doc_id >= 15000 AND quality = 1"), cutoffs_df, policy
    )
    rejection_rates = (
        evaluation_df.selectExpr("lang", "int(NOT kept) AS rejected")
        .groupBy("lang")
        .avg("rejected")
        .collect()
    )
    assert len(rejection_rates) == 3 and all(
        0 < rate <= 0.05 for _, rate in rejection_rates
    )
    # The false rejection budget is fully used: each cutoff is exactly the order statistic that the budget permits.
    calibration_rows = metrics_df.filter("doc_id < 15000 AND quality = 1").collect()
    cutoff_rows = cutoffs_df.collect()
    assert len(cutoff_rows) == 3 * len(RULES)
    for cutoff_row in cutoff_rows:
        values = sorted(
            row[signals[RULES.index(cutoff_row.rule)]]
            for row in calibration_rows
            if row.lang == cutoff_row.stratum
        )
        assert (cutoff_row.n_good, cutoff_row.cutoff) == (
            len(values),
            values[-1 - cutoff_row.allowed] / 1000,
        )


def test_binomial_limits_are_exact(spark):
    def compute_exact_limit(trials):
        tail_probs = accumulate(
            Fraction(comb(trials, k) * 19 ** (trials - k), 20**trials)
            for k in range(trials // 20 + 1)
        )
        return sum(prob <= Fraction(1, 100) for prob in tail_probs) - 1

    sizes = [0, 1, 89, 90, 300, 6000]
    limits_df = binomial_limits(
        spark.createDataFrame([(size,) for size in sizes], "trials long"), 0.05, 0.01
    )
    assert dict(limits_df.collect()) == {
        size: compute_exact_limit(size)
        for size in sizes
        if compute_exact_limit(size) >= 0
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            documents(spark, []),
            make_labels_df(spark, [(1, 1)]),
            RiskPolicy(stratum=None),
        ).collect()
        == []
    )


def test_base_metrics_and_rejection_precision_on_sample_corpus(spark):
    sample_dir = corpus.get_sample_dir()
    result = queries.quality_verdicts(spark, sample_dir).collect()
    doc_rows = queries.read_table(spark, sample_dir, "documents").collect()
    assert count_by_columns(result, *BASE_COLUMNS) == Counter(
        compute_expected_base_metrics(row.doc_id, row.text) for row in doc_rows
    )
    labels_by_id = {
        row.doc_id: row.quality
        for row in queries.read_table(spark, sample_dir, "labels").collect()
    }
    rejections_by_label = Counter(
        labels_by_id.get(row.doc_id)
        for row in result
        if not row.kept and not row.base_failed
    )
    assert rejections_by_label[0] > 10 * rejections_by_label[1]
    assert not any(row.kept for row in result if row.base_failed)
