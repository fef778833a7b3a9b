SELECT
    fetch_id, order_id, field,
    CASE
        WHEN field = 'Phone' THEN 15
        WHEN field IN ('Customer.Mobile', 'CustomerAddress.PostalCode', 'CustomerAddress.Phone') THEN 20
        WHEN field = 'ReviewMessage' THEN 4000
        ELSE 255
    END AS max_length,
    length(data ->> ('$.' || field))::INTEGER AS actual_length
FROM (
    SELECT *, unnest([
        'Phone', 'ReviewMessage', 'Restaurant.Name',
        'Customer.FullName', 'Customer.Email', 'Customer.Mobile',
        'Promotion.Name', 'Promotion.Description', 'Promotion.CouponCode',
        'CustomerAddress.Street1', 'CustomerAddress.Street2', 'CustomerAddress.CityTownName',
        'CustomerAddress.PostalCode', 'CustomerAddress.Phone'
    ]) AS field
    FROM {{usable_fetches}}
)
WHERE json_type(data, '$.' || field) = 'VARCHAR' AND actual_length > max_length
