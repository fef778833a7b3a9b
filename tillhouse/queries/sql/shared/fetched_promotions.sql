-- The promotion that each usable fetch holds.
SELECT
    fetch_id, fetched_at, restaurant_id,
    TRY_CAST(regexp_extract(data -> '$.Promotion.ID', '^-?\d+$') AS BIGINT) AS promotion_id,
    TRY_CAST(regexp_extract(data -> '$.Promotion.CompanyID', '^-?\d+$') AS BIGINT) AS company_id,
    coalesce(TRY_CAST(regexp_extract(data ->> '$.Promotion.ExternalID', '^\d+$') AS BIGINT), 0)
        AS external_id,
    TRY_CAST(regexp_extract(data -> '$.Promotion.PromotionType', '^-?\d+$') AS INTEGER)
        AS promotion_type,
    TRY_CAST(regexp_extract(data -> '$.Promotion.BenefitType', '^-?\d+$') AS INTEGER)
        AS benefit_type,
    if(json_type(data, '$.Promotion.Name') = 'VARCHAR', data ->> '$.Promotion.Name', NULL) AS name,
    if(json_type(data, '$.Promotion.Description') = 'VARCHAR', data ->> '$.Promotion.Description', NULL)
        AS description,
    TRY_CAST(regexp_extract(data -> '$.Promotion.OncePerCustomer', '^(true|false)$') AS BOOLEAN)
        AS once_per_customer,
    TRY_CAST(regexp_extract(data -> '$.Promotion.OnlyFirstOrder', '^(true|false)$') AS BOOLEAN)
        AS only_first_order,
    TRY_CAST((data -> '$.Promotion.MinSubTotal')::VARCHAR AS DECIMAL(18, 2)) AS min_sub_total,
    TRY_CAST(regexp_extract(data -> '$.Promotion.DiscountType', '^-?\d+$') AS INTEGER)
        AS discount_type,
    TRY_CAST((data -> '$.Promotion.DiscountAmount')::VARCHAR AS DECIMAL(18, 2)) AS discount_amount,
    if(json_type(data, '$.Promotion.CouponCode') = 'VARCHAR', data ->> '$.Promotion.CouponCode', NULL)
        AS coupon_code
FROM {{usable_fetches}}
