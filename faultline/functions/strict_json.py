"""Strict JSON parsing that distinguishes ``0.3`` from ``"0.3"`` and rejects malformed documents.

On its own, ``from_json`` coerces any value to a string, accepts single quotes and ignores trailing text.
Fields declared as ``variant`` keep their JSON type and can be read with the typed accessors below.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct of ``fields_ddl``, returning null unless it is exactly one JSON object."""
    # Wrap the input in an array, followed by a sentinel object. The array and the sentinel use a random
    # key, so the input can't close the array early and forge the rest of the envelope.
    sentinel_key = f"_{uuid.uuid4().hex}"
    envelope = F.concat(
        F.lit(f'{{"{sentinel_key}":['), text, F.lit(f',{{"{sentinel_key}":true}}]}}')
    )
    schema = f"{sentinel_key} array<struct<{fields_ddl}, {sentinel_key} boolean>>, damaged string"

    def unwrap_document(parsed: Column) -> Column:
        elements = parsed[sentinel_key]
        return F.when(
            parsed["damaged"].isNull() & F.get(elements, 1)[sentinel_key],
            F.get(elements, 0),
        )

    # Bind the result to a lambda variable so that repeated references don't parse the JSON again.
    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap_document
    )[0]


def json_member(value: Column, name: str) -> Column:
    """Return a field of a variant, or null if the field is missing or the variant is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_array(value: Column) -> Column:
    """Return a variant's elements if it is a JSON array, otherwise null."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer literal that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, otherwise null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )
