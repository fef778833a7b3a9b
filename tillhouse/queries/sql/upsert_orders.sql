SELECT * REPLACE (
    sub_total::DOUBLE AS sub_total,
    delivery_fee::DOUBLE AS delivery_fee,
    service_charge::DOUBLE AS service_charge,
    line_item_discount::DOUBLE AS line_item_discount,
    discount::DOUBLE AS discount,
    tip::DOUBLE AS tip,
    total::DOUBLE AS total,
    total_paid::DOUBLE AS total_paid,
    total_balance::DOUBLE AS total_balance
)
FROM {{merged_orders}}
