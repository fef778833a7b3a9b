SELECT * FROM {{account_health}}
