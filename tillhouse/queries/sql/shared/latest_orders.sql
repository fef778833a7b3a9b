-- Each fetched order as its latest usable fetch has it.
SELECT * FROM {{fetched_orders}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
