-- Each account with its logins and its latest good session.
WITH answers AS (
    SELECT
        *,
        if(json_valid(body), body, NULL) AS doc,
        if(json_type(doc, '$.SessionToken') = 'VARCHAR', doc ->> '$.SessionToken', NULL) AS token,
        translate(regexp_extract(token, '^[^.]*\.([^.]*)\.[^.]*$', 1), '-_', '+/') AS middle,
        TRY(decode(from_base64(middle || repeat('=', (4 - length(middle) % 4) % 4)))) AS payload
    FROM (SELECT DISTINCT * FROM service_logins)
),
logins AS (
    SELECT
        login_id, account_id, requested_at,
        coalesce(
            TRY_CAST(trim(regexp_extract(
                if(json_valid(payload), payload, NULL) -> '$.CompanyID', '^(-?\d+|"\d+")$'
            ), '"') AS BIGINT),
            nullif(TRY_CAST(regexp_extract(doc -> '$.Company.ID', '^-?\d+$') AS BIGINT), 0)
        ) AS company_id,
        TRY_CAST(regexp_extract(doc -> '$.Restaurant.ID', '^-?\d+$') AS BIGINT) AS restaurant_id,
        if(json_type(doc, '$.Restaurant.Name') = 'VARCHAR', doc ->> '$.Restaurant.Name', NULL)
            AS restaurant_name,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN coalesce(token, '') = '' THEN 'no_token'
            WHEN company_id IS NULL THEN 'no_company'
            ELSE 'ok'
        END AS outcome
    FROM answers
),
tried AS (
    SELECT
        account_id, count(*) AS logins, count(*) FILTER (outcome <> 'ok') AS failed_logins,
        last(outcome ORDER BY requested_at, login_id) AS last_outcome
    FROM logins GROUP BY account_id
),
sessions AS (
    SELECT * FROM logins WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY requested_at DESC, login_id DESC) = 1
)
SELECT
    account_id, active, a.restaurant_id AS noted_restaurant_id,
    coalesce(tried.logins, 0) AS logins,
    coalesce(failed_logins, 0) AS failed_logins,
    coalesce(last_outcome, 'never_tried') AS last_outcome,
    requested_at AS last_success_at, company_id, s.restaurant_id, restaurant_name,
    coalesce(a.restaurant_id <> s.restaurant_id, false) AS is_misfiled
FROM service_accounts a LEFT JOIN tried USING (account_id) LEFT JOIN sessions s USING (account_id)
