WITH applications AS (
    SELECT date_trunc('quarter', requested_at + to_hours($utc_offset_hours))::DATE AS request_quarter,
        if(credit_score_at_request IS NULL, 200, least(greatest(credit_score_at_request, 250), 850) // 50 * 50) AS band
    FROM stg_loan
    JOIN loan_borrower_at_request USING (loan_id)
),
quarters AS (
    SELECT request_quarter, count(*) AS applications, count(*) FILTER (band = 200) AS unscored_applications
    FROM applications
    GROUP BY ALL
),
shares AS (
    SELECT *, (coalesce(members, 0) + 0.5)::DOUBLE / (applications + 7) AS share
    FROM (SELECT *, unnest(range(200, 900, 50)) AS band FROM quarters)
    LEFT JOIN (SELECT *, count(*) AS members FROM applications GROUP BY ALL) USING (request_quarter, band)
)
SELECT later.request_quarter, later.applications, later.unscored_applications,
    sum((later.share - earlier.share) * ln(later.share / earlier.share)) AS stability_index
FROM shares later
LEFT JOIN shares earlier
    ON earlier.band = later.band AND earlier.request_quarter + INTERVAL 3 MONTH = later.request_quarter
GROUP BY ALL
