-- The falling least-squares curve at a score is the least, over all starts at or below it, of the greatest mean
-- of a run of scores from that start to an end at or above it.
WITH scores AS (
    SELECT credit_score_at_request AS credit_score, count(*) AS loans, count(*) FILTER (is_fpd) AS defaults
    FROM loan_borrower_at_request
    JOIN loan_first_payment_default USING (loan_id)
    WHERE is_fpd_observable AND credit_score_at_request IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT low.credit_score AS run_start, high.*, sum(high.defaults) OVER run / sum(high.loans) OVER run AS mean
    FROM scores low
    JOIN scores high ON high.credit_score >= low.credit_score
    WINDOW run AS (PARTITION BY low.credit_score ORDER BY high.credit_score)
),
peaks AS (SELECT *, max(mean) OVER (PARTITION BY run_start ORDER BY credit_score DESC) AS peak FROM runs)
SELECT credit_score, loans, defaults, min(peak) AS default_probability FROM peaks GROUP BY ALL
