WITH texts AS (
    SELECT fetch_id, field, data ->> ('$.' || field) AS raw
    FROM (
        SELECT *, unnest(['CreationDate', 'OrderDate', 'Customer.BirthDate']) AS field
        FROM {{fetches}}
    )
    WHERE json_type(data, '$.' || field) = 'VARCHAR'
),
parts AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(raw, '^/Date\((-?\d+)\)/$', 1) AS BIGINT) AS ms,
        regexp_extract(
            raw,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS iso,
        coalesce(TRY_CAST(iso['hours'] AS INT) * 60 + TRY_CAST(iso['minutes'] AS INT), 0) AS ahead
    FROM texts
)
SELECT
    fetch_id, field, raw,
    epoch_ms(if(ms BETWEEN -62135596800000 AND 253402300799999, ms, NULL)) AS strict_date,
    coalesce(
        strict_date,
        TRY_CAST(iso.clock AS TIMESTAMP) + to_minutes(if(iso.sign = '-', ahead, -ahead)),
        TRY_CAST(regexp_extract(raw, '^\d{4}-\d\d-\d\d$') AS TIMESTAMP)
    ) AS lenient_date,
    strftime(lenient_date, '%Y-%m-%d %H:%M:%S') AS formatted
FROM parts
