"""Parse untrusted JSON strings into typed columns.

Callers declare the fields they need, and only those are parsed. A field that is missing or has
the wrong JSON type is read as null without affecting the other fields. If the input is not
exactly one JSON object, all fields are treated as missing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.functions.api_dates import parse_service_date

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


@dataclass(frozen=True)
class FieldType:
    """The Spark type used to parse a JSON value, and the conversion applied after parsing."""

    decoded_as: str
    convert: Callable[[Column], Column] = lambda value: value


@dataclass(frozen=True)
class Field:
    """A JSON field identified by a case-sensitive, dot-separated path."""

    path: str
    kind: FieldType


# Maps output column names to fields. A nested mapping becomes a struct column.
Fields = Mapping[str, "Field | Fields"]


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


# Parse strings as variant and money as double, because Spark coerces any JSON value to a string
# and accepts quoted numbers as decimals.
ID = FieldType("bigint")
INT = FieldType("int")
INT_OR_ZERO = FieldType("int", F.zeroifnull)
DOUBLE = FieldType("double")
BOOLEAN = FieldType("boolean")
STRING = FieldType("variant", _string_or_null)
MONEY = FieldType("double", lambda value: value.try_cast(tables.MONEY))
MONEY_OR_ZERO = FieldType(
    "double", lambda value: F.zeroifnull(value.try_cast(tables.MONEY))
)
DATE = FieldType("string", lambda value: parse_service_date(value.cast("string")))
VARIANT = FieldType("variant")


def array_of(fields: Fields) -> FieldType:
    """Return an array-of-objects type. Non-objects keep their position and have null fields."""

    def convert(elements: Column) -> Column:
        parsed = F.transform(
            elements,
            lambda text: F.from_json(text, build_schema(fields), _STRICT_JSON_OPTIONS),
        )
        return F.transform(
            parsed, lambda element: F.struct(*extract_columns(element, fields))
        )

    return FieldType("array<string>", convert)


def build_schema(fields: Fields) -> str:
    """Build a nested DDL schema for ``fields``. Duplicate paths use the last declared type."""
    tree: dict = {}
    for field in _flatten_fields(fields):
        *parents, name = field.path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[name] = field.kind.decoded_as
    return _format_struct_ddl(tree)


def extract_columns(document: Column, fields: Fields) -> list[Column]:
    """Extract ``fields`` from a parsed JSON object as converted, aliased columns."""
    columns = []
    for name, field in fields.items():
        if isinstance(field, Field):
            value = document
            for segment in field.path.split("."):
                value = value[segment]
            columns.append(field.kind.convert(value).alias(name))
        else:
            columns.append(F.struct(*extract_columns(document, field)).alias(name))
    return columns


def with_parsed_document(responses: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` with ``schema`` into ``document``, which is null unless it is a JSON object."""
    # Spark ignores content after the first JSON value. To detect it, wrap the body in an array
    # followed by a sentinel: trailing content prevents the sentinel from being the second element.
    wrapped_json = F.concat(F.lit('{"parts":['), "body", F.lit(',{"_marker":true}]}'))
    wrapper_schema = f"parts array<struct<{schema}, _marker boolean>>, flawed string"

    def extract_valid_document(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_single_value = (F.array_size(parts) == 2) & F.get(parts, 1)["_marker"]
        # Type mismatches and malformed JSON both populate the corrupt record column. Reparse those
        # few rows without any fields, so that validity never depends on the requested schema.
        syntax_check = F.from_json(
            wrapped_json, "_nothing boolean, flawed string", _STRICT_JSON_OPTIONS
        )
        is_well_formed = parsed["flawed"].isNull() | syntax_check["flawed"].isNull()
        return F.when(is_single_value & is_well_formed, F.get(parts, 0))

    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parse.
    parsed_array = F.array(
        F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return responses.withColumn(
        "document", F.explode(F.transform(parsed_array, extract_valid_document))
    )


def _flatten_fields(fields: Fields) -> list[Field]:
    return [
        leaf
        for field in fields.values()
        for leaf in ([field] if isinstance(field, Field) else _flatten_fields(field))
    ]


def _format_struct_ddl(tree: dict) -> str:
    return ", ".join(
        (
            f"`{name}` {node}"
            if isinstance(node, str)
            else f"`{name}` struct<{_format_struct_ddl(node)}>"
        )
        for name, node in tree.items()
    )
