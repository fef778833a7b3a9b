"""Parse and validate order envelopes, the API responses to order detail requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.json_fields import (
    DATE,
    BOOLEAN,
    ID,
    INT,
    INT_OR_ZERO,
    MONEY,
    MONEY_OR_ZERO,
    DOUBLE,
    STRING,
    Field,
    Fields,
    FieldType,
    array_of,
    extract_columns,
    build_schema,
    with_parsed_document,
)

# Sort key that orders fetches of the same record from oldest to latest.
FETCH_ORDER = ["fetched_at", "fetch_id"]


def _parse_digits_or_zero(text: Column) -> Column:
    return F.zeroifnull(F.regexp_extract(text, r"\A[0-9]+\z", 0).try_cast("bigint"))


# Mappings from output column names to API response fields under "Data".

HEADER_FIELDS = {
    "order_id": Field("ID", ID),
    "restaurant_id": Field("Restaurant.ID", ID),
    "customer_id": Field("Customer.ID", ID),
    "creation_date": Field("CreationDate", DATE),
}
ORDER_FIELDS = {
    "address_id": Field("CustomerAddress.ID", ID),
    "promotion_id": Field("Promotion.ID", ID),
    "order_date": Field("OrderDate", DATE),
    "delivery_type": Field("DeliveryType", INT),
    "order_method": Field("OrderMethod", INT),
    "delivery_option_type": Field("DeliveryOptionType", INT),
    "status": Field("Status", INT),
    "payment_status": Field("PaymentStatus", INT),
    "sub_total": Field("SubTotal", MONEY),
    "delivery_fee": Field("DeliveryFee", MONEY),
    "service_charge": Field("ServiceCharge", MONEY),
    "line_item_discount": Field("LineItemDiscount", MONEY_OR_ZERO),
    "discount": Field("Discount", MONEY_OR_ZERO),
    "tip": Field("Tip", MONEY_OR_ZERO),
    "total": Field("Total", MONEY),
    "total_paid": Field("TotalPaid", MONEY_OR_ZERO),
    "total_balance": Field("TotalBalance", MONEY_OR_ZERO),
    "used_points": Field("UsedPoints", INT_OR_ZERO),
    "number_of_orders": Field("NumberOfOrders", INT),
    "phone": Field("Phone", STRING),
    "review_rating": Field("ReviewRating", INT),
    "review_message": Field("ReviewMessage", STRING),
}
RESTAURANT_FIELDS = {
    "name": Field("Restaurant.Name", STRING),
    "menu_id": Field("Restaurant.MenuID", ID),
}
CUSTOMER_FIELDS = {
    "full_name": Field("Customer.FullName", STRING),
    "email": Field("Customer.Email", STRING),
    "mobile": Field("Customer.Mobile", STRING),
    "birth_date": Field("Customer.BirthDate", DATE),
    "is_email_marketing_allowed": Field("Customer.IsEmailMarketingAllowed", BOOLEAN),
    "is_sms_marketing_allowed": Field("Customer.IsSmsMarketingAllowed", BOOLEAN),
    "points": Field("Customer.Points", INT),
    "status": Field("Customer.Status", INT),
    "creation_date": Field("Customer.CreationDate", DATE),
    "order_count": Field("NumberOfOrders", INT),
}
PROMOTION_FIELDS = {
    "company_id": Field("Promotion.CompanyID", ID),
    "external_id": Field(
        "Promotion.ExternalID", FieldType("string", _parse_digits_or_zero)
    ),
    "promotion_type": Field("Promotion.PromotionType", INT),
    "benefit_type": Field("Promotion.BenefitType", INT),
    "name": Field("Promotion.Name", STRING),
    "description": Field("Promotion.Description", STRING),
    "once_per_customer": Field("Promotion.OncePerCustomer", BOOLEAN),
    "only_first_order": Field("Promotion.OnlyFirstOrder", BOOLEAN),
    "min_sub_total": Field("Promotion.MinSubTotal", MONEY),
    "discount_type": Field("Promotion.DiscountType", INT),
    "discount_amount": Field("Promotion.DiscountAmount", MONEY),
    "coupon_code": Field("Promotion.CouponCode", STRING),
}
ADDRESS_FIELDS = {
    "customer_id": Field("CustomerAddress.CustomerID", ID),
    "address_type": Field("CustomerAddress.AddressType", INT),
    "street1": Field("CustomerAddress.Street1", STRING),
    "street2": Field("CustomerAddress.Street2", STRING),
    "city_town_name": Field("CustomerAddress.CityTownName", STRING),
    "postal_code": Field("CustomerAddress.PostalCode", STRING),
    "phone": Field("CustomerAddress.Phone", STRING),
    "latitude": Field("CustomerAddress.Latitude", DOUBLE),
    "longitude": Field("CustomerAddress.Longitude", DOUBLE),
}
PAYMENT_FIELDS = {
    "payment_id": Field("ID", ID),
    "order_id": Field("OrderID", ID),
    "payment_method_id": Field("PaymentMethodID", ID),
    "payment_method_type": Field("PaymentMethodType", INT),
    "payment_method_name": Field("PaymentMethodName", STRING),
    "sub_total": Field("SubTotal", MONEY),
    "extra_charge": Field("ExtraCharge", MONEY),
    "discount": Field("Discount", MONEY_OR_ZERO),
    "tax": Field("Tax", MONEY_OR_ZERO),
    "tip": Field("Tip", MONEY_OR_ZERO),
    "amount": Field("Amount", MONEY),
    "status": Field("Status", INT),
}
ENVELOPE_FIELDS = {
    **ORDER_FIELDS,
    "restaurant": RESTAURANT_FIELDS,
    "customer": CUSTOMER_FIELDS,
    "promotion": PROMOTION_FIELDS,
    "address": ADDRESS_FIELDS,
    "payments": Field("Payments", array_of(PAYMENT_FIELDS)),
}


def select_envelope_fields(*names: str) -> Fields:
    """Return a subset of `ENVELOPE_FIELDS` for faster parsing. Header fields are always parsed."""
    return {name: ENVELOPE_FIELDS[name] for name in names}


def parse_envelopes(
    envelopes: DataFrame, fields: Fields = ENVELOPE_FIELDS, keep_bodies: bool = False
) -> DataFrame:
    """Parse each raw envelope into a row with its header, ``fields`` and a rejection ``reason``.

    ``reason`` is null for valid envelopes and otherwise names the first failed check. The ids from
    the request become ``requested_by`` and ``requested_order_id``, while ``restaurant_id`` and
    ``order_id`` come from the response body. ``body`` is retained only for invalid envelopes,
    unless ``keep_bodies`` is set.
    """
    selected_fields = {**HEADER_FIELDS, **fields}
    parsed = with_parsed_document(
        envelopes, f"ErrorCode bigint, Data struct<{build_schema(selected_fields)}>"
    )
    rejection_reason = F.expr("""CASE
            WHEN document IS NULL THEN 'unreadable'
            WHEN document.ErrorCode IS DISTINCT FROM 0 THEN 'api_error'
            WHEN document.Data IS NULL THEN 'no_data'
            WHEN order_id IS NULL OR restaurant_id IS NULL OR customer_id IS NULL THEN 'missing_id'
            WHEN creation_date IS NULL THEN 'bad_date'
        END""")
    return (
        parsed.select(
            "fetch_id",
            "fetched_at",
            F.col("restaurant_id").alias("requested_by"),
            F.col("order_id").alias("requested_order_id"),
            "body",
            "document",
            *extract_columns(F.col("document.Data"), selected_fields),
        )
        .withColumn("reason", rejection_reason)
        .withColumn(
            "body", F.expr(f"if({keep_bodies} OR reason IS NOT NULL, body, NULL)")
        )
        .drop("document")
    )


def filter_valid_envelopes(parsed: DataFrame) -> DataFrame:
    """Return the parsed envelopes that passed validation."""
    return parsed.filter("reason IS NULL").drop("reason", "body")


def parse_valid_envelopes(
    envelopes: DataFrame, fields: Fields = ENVELOPE_FIELDS
) -> DataFrame:
    """Parse raw envelopes and return those that pass validation."""
    return filter_valid_envelopes(parse_envelopes(envelopes, fields))


def get_rejected_envelopes(parsed: DataFrame) -> DataFrame:
    """Return deduplicated invalid envelopes with their raw columns and rejection reason."""
    return (
        parsed.filter("reason IS NOT NULL")
        .selectExpr(
            "fetch_id",
            "requested_by AS restaurant_id",
            "requested_order_id AS order_id",
            "fetched_at",
            "body",
            "reason",
        )
        .distinct()
    )
