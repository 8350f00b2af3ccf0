"""Truthiness of keys inside JSON metadata text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON texts of values that are false: false, null, "", [] and {}; numeric zero is checked by value.
_FALSY_JSON = ("false", "null", '""', "[]", "{}")


def json_truthy(text: Column | str, key: str) -> Column:
    """Whether ``key`` of a JSON object holds a truthy value.

    Follows the JSON value's type: absent, null, false, numeric zero, the empty
    string, list and object are false; everything else is true, the string
    "false" included. Null or unparsable text carries no flags. Never null.
    """
    c = F.col(text) if isinstance(text, str) else text
    value = F.try_variant_get(F.try_parse_json(c), f"$.{key}", "variant")
    kind = F.schema_of_variant(value)
    numeric = ~(kind.isin("STRING", "BOOLEAN", "VOID") | kind.startswith("ARRAY")
                | kind.startswith("OBJECT"))
    is_zero = numeric & (F.try_variant_get(value, "$", "double") == 0)
    falsy = value.isNull() | F.to_json(value).isin(*_FALSY_JSON) | is_zero.eqNullSafe(F.lit(True))
    return ~falsy
