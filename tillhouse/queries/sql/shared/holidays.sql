-- England's bank holidays from 1900 to 2099, with Easter by Carter's rule for those years.
WITH years AS (
    SELECT
        y,
        (204 - 11 * (y % 19)) % 30 + 21 AS moon,
        moon - (moon > 48)::INTEGER AS d,
        make_date(y, 3, 1) + (d + 6 - (y + y // 4 + d + 1) % 7)::INTEGER AS easter
    FROM range(1900, 2100) AS span(y)
),
days AS (
    SELECT
        moment::DATE AS holiday_date,
        strftime(moment, '%m-%d') AS label,
        label IN ('01-01', '12-25', '12-26')
            OR holiday_date IN (easter - 2, easter + 1)
            OR isodow(moment) = 1 AND (
                label IN ('01-02', '01-03', '12-27', '12-28')
                OR label BETWEEN '05-01' AND '05-07'
                OR label BETWEEN '05-25' AND '05-31'
                OR label BETWEEN '08-25' AND '08-31'
            ) AS by_rule,
        by_rule AND holiday_date NOT IN ('2020-05-04', '2022-05-30')
            OR isodow(moment) = 2 AND label IN ('12-27', '12-28')
            OR holiday_date IN ('2020-05-08', '2022-06-02', '2022-06-03', '2022-09-19', '2023-05-08')
            AS is_official
    FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY) AS span(moment)
    JOIN years ON y = year(moment)
)
SELECT holiday_date, by_rule, is_official FROM days WHERE by_rule OR is_official
