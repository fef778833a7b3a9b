"""Parse login responses from the order service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.json_fields import (
    ID,
    STRING,
    Field,
    FieldType,
    extract_columns,
    build_schema,
    with_parsed_document,
)


def _parse_variant_integer(value: Column) -> Column:
    integer_text = F.regexp_extract(F.to_json(value), r'\A(?:-?[0-9]+|"[0-9]+")\z', 0)
    return F.btrim(integer_text, F.lit('"')).try_cast("bigint")


LOGIN_FIELDS = {
    "token": Field("SessionToken", STRING),
    "named_company_id": Field("Company.ID", ID),
    "restaurant_id": Field("Restaurant.ID", ID),
    "restaurant_name": Field("Restaurant.Name", STRING),
}
PAYLOAD_FIELDS = {
    "token_company_id": Field("CompanyID", FieldType("variant", _parse_variant_integer))
}

_REQUEST_COLUMNS = ["login_id", "account_id", "requested_at"]


def parse_logins(logins: DataFrame) -> DataFrame:
    """Return one row per distinct login, with its ``outcome``, company and restaurant.

    The company ID comes from the token payload, falling back to the response body. The token
    itself is excluded from the output.
    """
    responses = with_parsed_document(logins, build_schema(LOGIN_FIELDS)).select(
        *_REQUEST_COLUMNS,
        "http_status",
        F.col("document").isNotNull().alias("is_readable"),
        *extract_columns(F.col("document"), LOGIN_FIELDS),
    )
    payloads = with_parsed_document(
        responses.withColumn("body", _decode_token_payload()),
        build_schema(PAYLOAD_FIELDS),
    )
    (token_company_id,) = extract_columns(F.col("document"), PAYLOAD_FIELDS)
    return (
        payloads.select("*", token_company_id)
        .withColumn(
            "company_id",
            F.expr("coalesce(token_company_id, nullif(named_company_id, 0))"),
        )
        .selectExpr(
            *_REQUEST_COLUMNS,
            """CASE
                WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN NOT is_readable THEN 'unreadable'
                WHEN coalesce(token, '') = '' THEN 'no_token'
                WHEN company_id IS NULL THEN 'no_company'
                ELSE 'ok'
            END AS outcome""",
            "company_id",
            "restaurant_id",
            "restaurant_name",
        )
        .distinct()
    )


def _decode_token_payload() -> Column:
    """Decode the middle segment of a three-part token (unpadded standard or URL-safe base64)."""
    encoded_payload = F.translate(
        F.regexp_extract("token", r"\A[^.]*\.([^.]*)\.[^.]*\z", 1), "-_", "+/"
    )
    padded = F.concat(
        encoded_payload, F.repeat(F.lit("="), F.pmod(-F.length(encoded_payload), 4))
    )
    return F.try_to_binary(padded, F.lit("base64")).cast("string")
