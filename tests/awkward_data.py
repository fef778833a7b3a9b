"""Build a copy of the input tables with hot keys, ties, nulls, duplicates and malformed bodies.

All of these edge cases are synthetic.
"""

from __future__ import annotations

from tests.comparison import connect_duckdb

HOT_RESTAURANT = "(SELECT min(restaurant_id) FROM restaurants)"
HOT_CUSTOMER = "(SELECT min(customer_id) FROM restaurant_customers)"
HOT_ORDER = "(SELECT max(order_id) FROM restaurant_orders)"
# A timestamp in the Europe/London DST gap. It precedes the model evaluation period, because
# orders randomly reassigned to it cannot be predicted.
HOT_TIMESTAMP = "TIMESTAMP '2024-03-31 01:30:00'"

# (pattern, replacement) pairs; each is applied to a few percent of the response bodies.
BODY_CORRUPTIONS = [
    (r'"Total":([0-9.]+)', r'"Total":"\1"'),
    (r'"Total":[0-9.]+', '"Total":1.005'),
    (r'"SubTotal":[0-9.]+', '"SubTotal":-0.001'),
    (r'"Tip":[0-9.]+', '"Tip":true'),
    (r'"Discount":[0-9.]+', '"Discount":1e30'),
    (r'"Status":[0-9]+', '"Status":4.5'),
    (r'"UsedPoints":[0-9]+', '"UsedPoints":99999999999'),
    (r'"OrderMethod":1', '"OrderMethod":"1"'),
    (r'"DeliveryType"', '"deliverytype"'),
    (r'"Phone":null', '"Phone":4412345678901234567'),
    (r'"Name":"[^"]*"', '"Name":{"en":"Nested"}'),
    (r'"Email":"[^"]*"', '"Email":["a@b.example"]'),
    (r'"IsSmsMarketingAllowed":[a-z]+', '"IsSmsMarketingAllowed":1'),
    (r'"Promotion":null', '"Promotion":[]'),
    (r'"CustomerAddress":null', '"CustomerAddress":""'),
    (r'"ExternalID":[^,]*', '"ExternalID":"99999999999999999999"'),
    (r'"ExternalID":[^,]*', '"ExternalID":"007"'),
    (r'"OrderDate":null', '"OrderDate":"2025-03-30T01:30:00.25-00:30"'),
    (r'"OrderDate":null', '"OrderDate":"2025-03-30T01:30:00"'),
    (r'"OrderDate":null', '"OrderDate":"2025-02-30"'),
    (r'"BirthDate":null', '"BirthDate":"/Date(253402300800000)/"'),
    (r":\[\{", ':[7,null,"x",[1],{'),
    (r'"ErrorCode":0', '"ErrorCode":"0"'),
    (r'"Status":([0-9]+)', r'"Status":0\1'),
    (r'"Total":[0-9.]+', '"Total":tru'),
    (r"\}$", "} trailing"),
    (r"\}$", "}}"),
    (r"^(.*)$", r"[\1]"),
]


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    connection = connect_duckdb(source_dir)
    for table, query in _build_table_queries().items():
        connection.execute(f"COPY ({query}) TO '{target_dir}/{table}.parquet'")


def _build_table_queries() -> dict[str, str]:
    hot_key_body = f"""regexp_replace(
        regexp_replace(body, '"Customer":\\{{"ID":[0-9]+', '"Customer":{{"ID":' || {HOT_CUSTOMER}),
        '"Restaurant":\\{{"ID":[0-9]+',
        '"Restaurant":{{"ID":' || {HOT_RESTAURANT}
    )"""
    mutations = {
        "restaurants": {"name": (9, "NULL")},
        "restaurant_customers": {
            "restaurant_id": (3, HOT_RESTAURANT),
            "email": (3, "' Shared@Example.org '"),
            "mobile": (4, "'07 ' || hash(customer_id) % 200"),
            "is_sms_marketing_allowed": (9, "NULL"),
        },
        "customer_addresses": {
            "postal_code": (9, "'éc1 1aa'"),
            "customer_id": (9, "NULL"),
        },
        "promotions": {
            "promotion_type": (9, "NULL"),
            "only_first_order": (9, "NULL"),
            "min_sub_total": (9, "NULL"),
        },
        "restaurant_orders": {
            "restaurant_id": (3, HOT_RESTAURANT),
            "customer_id": (3, HOT_CUSTOMER),
            "creation_date": (
                5,
                f"""[
                    NULL,
                    date_trunc('day', creation_date),
                    date_trunc('hour', creation_date),
                    {HOT_TIMESTAMP} + to_microseconds((hash(total) % 3)::INT)
                ][1 + (hash(order_id) % 4)::INT]""",
            ),
            "total": (30, "if(hash(total) % 2 = 0, NULL, -total)"),
            "delivery_type": (30, "NULL"),
            "payment_status": (30, "NULL"),
            "discount": (9, "NULL"),
            "used_points": (9, "NULL"),
        },
        "order_payments": {
            "order_id": (3, f"if(hash(amount) % 5 = 0, NULL, {HOT_ORDER})"),
            "payment_method_id": (30, "NULL"),
            "payment_method_type": (9, "NULL"),
            "amount": (30, "NULL"),
        },
        "processed_orders": {
            "order_id": (3, HOT_ORDER),
            "fact_type": (30, "upper(fact_type)"),
        },
        "sync_checkpoints": {
            "total_orders_synced": (5, "NULL"),
            "restaurant_name": (5, "NULL"),
        },
        "page_trackers": {"restaurant_name": (5, "NULL")},
        "customer_versions": {
            "customer_id": (3, HOT_CUSTOMER),
            "expiration_date": (
                2,
                "effective_date + to_days((hash(customer_key) % 90)::INT - 5)",
            ),
        },
        "order_envelopes": {
            "restaurant_id": (5, HOT_RESTAURANT),
            "body": (3, hot_key_body),
        },
        "order_pages": {"page_index": (9, "page_index + 1")},
        "service_accounts": {
            "restaurant_id": (3, HOT_RESTAURANT),
            "active": (9, "NULL"),
        },
        "service_logins": {"body": (9, "left(body, 60)"), "http_status": (9, "200")},
    }
    queries = {
        table: _build_mutation_sql(table, columns)
        for table, columns in mutations.items()
    }
    for table, key in (("order_envelopes", "fetch_id"), ("order_pages", "page_id")):
        queries[table] = _corrupt_and_duplicate(queries[table], key)
    return queries


def _build_mutation_sql(table: str, mutations: dict[str, tuple[int, str]]) -> str:
    """Build a query that overwrites each column in about 1 in N rows, given its (N, SQL value)."""
    replacements = ", ".join(
        f"if(hash({table}::VARCHAR || '{name}') % {one_in} = 0, {value}, {name}) AS {name}"
        for name, (one_in, value) in mutations.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def _corrupt_and_duplicate(query: str, key: str) -> str:
    cases = " ".join(
        f"WHEN {index} THEN regexp_replace(body, '{pattern}', '{replacement}')"
        for index, (pattern, replacement) in enumerate(BODY_CORRUPTIONS)
    )
    body_expr = f"CASE hash({key}) % {3 * len(BODY_CORRUPTIONS)} {cases} ELSE body END"
    return f"""
        WITH damaged AS (
            SELECT * REPLACE ({body_expr} AS body)
            FROM ({query})
        )
        SELECT * FROM (FROM damaged UNION ALL FROM damaged WHERE hash({key}) % 7 = 0)
        ORDER BY hash({key} + 1)
    """
