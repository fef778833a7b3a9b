WITH sightings AS (
    SELECT
        *,
        (full_name, email, mobile, birth_date, is_email_marketing_allowed, is_sms_marketing_allowed)
            AS details
    FROM {{fetched_customers}}
),
starts AS (
    SELECT * FROM sightings
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id ORDER BY fetched_at, fetch_id)
)
SELECT
    customer_id,
    (row_number() OVER history)::INTEGER AS version,
    full_name, email, mobile, birth_date, is_email_marketing_allowed, is_sms_marketing_allowed,
    fetched_at AS effective_date,
    lead(fetched_at) OVER history AS expiration_date,
    lead(fetched_at) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY fetched_at, fetch_id)
