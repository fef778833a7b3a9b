"""Data quality checks on order service payloads: values, lengths, date formats, unknown fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.api_dates import (
    format_time,
    parse_any_date,
    parse_service_date,
)
from tillhouse.functions.codes import DELIVERY, MAX_RATING, MIN_RATING
from tillhouse.session import temporary_setting
from tillhouse.sources.envelopes import parse_envelopes, parse_valid_envelopes
from tillhouse.sources.json_fields import VARIANT, STRING, Field, Fields, FieldType
from tillhouse.sources.scratch import materialize

# Required order fields, and inclusive bounds for numeric fields.
REQUIRED_FIELDS = (
    "Status",
    "DeliveryType",
    "OrderMethod",
    "SubTotal",
    "Total",
    "Payments",
)
NUMERIC_BOUNDS = {
    "SubTotal": (0, None),
    "DeliveryFee": (0, None),
    "ServiceCharge": (0, None),
    "Discount": (0, None),
    "Tip": (0, None),
    "Total": (0, None),
    "ReviewRating": (MIN_RATING, MAX_RATING),
}

# Maximum length, in characters, of each string field's column in the reporting database.
LENGTH_LIMITS = {
    "Phone": 15,
    "ReviewMessage": 4000,
    "Restaurant.Name": 255,
    "Customer.FullName": 255,
    "Customer.Email": 255,
    "Customer.Mobile": 20,
    "Promotion.Name": 255,
    "Promotion.Description": 255,
    "Promotion.CouponCode": 255,
    "CustomerAddress.Street1": 255,
    "CustomerAddress.Street2": 255,
    "CustomerAddress.CityTownName": 255,
    "CustomerAddress.PostalCode": 20,
    "CustomerAddress.Phone": 20,
}

DATE_FIELDS = ("CreationDate", "OrderDate", "Customer.BirthDate")
NESTED_OBJECTS = ("Restaurant", "Customer", "Promotion", "CustomerAddress")

_JSON_OBJECT_SCHEMA = "map<string, variant>"


def find_field_violations(
    envelopes: DataFrame,
    required: Sequence[str] = REQUIRED_FIELDS,
    bounds: Mapping[str, tuple[float | None, float | None]] = NUMERIC_BOUNDS,
) -> DataFrame:
    """Return one row per valid fetch and field that is 'missing', 'not_numeric' or 'out_of_range'.

    Delivery orders also require an address.
    """
    paths = list(dict.fromkeys([*required, *bounds, "OrderMethod", "CustomerAddress"]))
    values = {path: F.col("values")[path] for path in paths}
    is_required = {path: F.lit(path in required) for path in paths}
    is_required["CustomerAddress"] |= F.to_json(values["OrderMethod"]) == str(DELIVERY)

    def check_field(path: str) -> Column:
        is_null = values[path].isNull() | F.is_variant_null(values[path])
        violation = F.when(is_null, F.when(is_required[path], "missing"))
        if path not in bounds:
            return violation
        min_value, max_value = bounds[path]
        number = values[path].try_cast("double")
        is_number = F.schema_of_variant(values[path]).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        return violation.when(~is_number, "not_numeric").when(
            (number < F.lit(min_value)) | (number > F.lit(max_value)), "out_of_range"
        )

    parsed = parse_valid_envelopes(envelopes, _build_field_spec(paths, VARIANT))
    findings = _explode_findings(
        parsed, {path: check_field(path) for path in paths}, "problem"
    )
    return findings.distinct()


def find_length_violations(
    envelopes: DataFrame, limits: Mapping[str, int] = LENGTH_LIMITS
) -> DataFrame:
    """Return one row per valid fetch and string field that exceeds its length limit."""
    parsed = parse_valid_envelopes(envelopes, _build_field_spec(list(limits), STRING))
    lengths = {
        path: F.struct(
            F.lit(limit).alias("max_length"),
            F.length(F.col("values")[path]).alias("actual_length"),
        )
        for path, limit in limits.items()
    }
    return (
        _explode_findings(parsed, lengths, "lengths")
        .select("fetch_id", "order_id", "field", "lengths.*")
        .filter("actual_length > max_length")
        .distinct()
    )


def parse_date_fields(
    envelopes: DataFrame, paths: Sequence[str] = DATE_FIELDS
) -> DataFrame:
    """Parse each date field both strictly and leniently, including those of invalid fetches."""
    parsed = parse_envelopes(envelopes, _build_field_spec(paths, STRING))
    return (
        _explode_findings(
            parsed, {path: F.col("values")[path] for path in paths}, "raw"
        )
        .drop("order_id")
        .distinct()
        .withColumns(
            {
                "strict_date": parse_service_date("raw"),
                "lenient_date": parse_any_date("raw"),
            }
        )
        .withColumn("formatted", format_time("lenient_date"))
    )


def profile_fields(envelopes: DataFrame) -> DataFrame:
    """Count how often each field, declared or not, is present, null or absent per object type."""
    fetches = parse_envelopes(envelopes, {}, keep_bodies=True).filter("reason IS NULL")
    data = F.try_variant_get(F.try_parse_json("body"), "$.Data", _JSON_OBJECT_SCHEMA)
    # Envelopes have few distinct shapes, so aggregate by shape before exploding into fields.
    with temporary_setting(
        envelopes.sparkSession, "spark.sql.variant.allowDuplicateKeys", True
    ):
        shapes = materialize(
            fetches.select("fetch_id", data.alias("data"))
            .select("fetch_id", _extract_field_names(F.col("data")).alias("shape"))
            .distinct()
            .groupBy("shape")
            .agg(F.count("*").alias("objects"))
            .select(F.inline("shape"), "objects")
            .filter("fields IS NOT NULL")
        )
    # Small enough to broadcast: one row for each of the six object types.
    totals = shapes.groupBy("object_name").agg(F.sum("objects").alias("total"))
    return (
        shapes.withColumn("field", F.explode("fields"))
        .groupBy("object_name", "field")
        .agg(
            F.sum("objects").alias("present"),
            F.expr("sum(if(array_contains(nulls, field), objects, 0)) AS null_values"),
        )
        .join(F.broadcast(totals), "object_name")
        .selectExpr(
            "object_name",
            "field",
            "present",
            "null_values",
            "total - present AS absent",
        )
    )


def _extract_field_names(data: Column) -> Column:
    """List the field names and null field names of each object in an envelope's data."""

    def describe_object(name: str, json_object: Column) -> Column:
        nulls = F.map_filter(json_object, lambda _, value: F.is_variant_null(value))
        return F.struct(
            F.lit(name).alias("object_name"),
            F.map_keys(json_object).alias("fields"),
            F.map_keys(nulls).alias("nulls"),
        )

    def describe_objects(name: str, values: Column) -> Column:
        objects = values.try_cast(f"array<{_JSON_OBJECT_SCHEMA}>")
        return F.coalesce(
            F.transform(objects, lambda obj: describe_object(name, obj)), F.array()
        )

    nested = [describe_objects(name, F.array(data[name])) for name in NESTED_OBJECTS]
    payments = describe_objects("Payments", data["Payments"])
    return F.concat(F.array(describe_object("Data", data)), *nested, payments)


def _build_field_spec(paths: Sequence[str], field_type: FieldType) -> Fields:
    return {"values": {path: Field(path, field_type) for path in paths}}


def _explode_findings(
    envelopes: DataFrame, findings: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Unpivot ``findings`` to one row per envelope and field, dropping null findings."""
    pairs = [
        F.struct(F.lit(path).alias("field"), finding.alias(output_column))
        for path, finding in findings.items()
    ]
    exploded = envelopes.select("fetch_id", "order_id", F.inline(F.array(*pairs)))
    return exploded.filter(F.col(output_column).isNotNull())
