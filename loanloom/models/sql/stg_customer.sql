WITH cleaned AS (
    SELECT DISTINCT id AS customer_id, entity_type, trim(name, ' ') AS customer_name,
        lower(trim(email, ' ')) AS email, phone_number, country_id, province_id, city_id, district_id,
        is_borrower, is_lender, upper(identity_card_type) AS identity_card_type,
        try_cast(CASE
            WHEN entity_type <> 'company' OR contains(founded, '0000') THEN NULL
            WHEN founded SIMILAR TO '[0-9]{4}' THEN founded || '-01-01'
            WHEN founded SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN founded
            WHEN founded SIMILAR TO '[0-9]{2}/[0-9]{4}' THEN founded[4:] || '-' || founded[:2] || '-01'
        END AS DATE) AS founded_date,
        if(entity_type = 'company', trim(pic_name, ' '), NULL) AS pic_name,
        if(entity_type = 'company', nib_number, NULL) AS nib_number,
        created_at - to_hours($utc_offset_hours) AS source_created_at,
        updated_at - to_hours($utc_offset_hours) AS source_updated_at
    FROM customer_master
    WHERE entity_type IN ('individual', 'company')
),
comparable AS (
    SELECT *, [
        coalesce(field, '') FOR field IN [
            customer_name, email, phone_number, country_id, province_id, city_id, district_id,
            is_borrower::VARCHAR, is_lender::VARCHAR, identity_card_type, founded_date::VARCHAR, pic_name, nib_number
        ]
    ] AS content
    FROM cleaned
)
SELECT * EXCLUDE (content)
FROM comparable
QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id, entity_type ORDER BY source_updated_at)
