"""Strict parsing of JSON stored in string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# No single quotes outside strings, and no control characters or unknown escapes inside them.
_STRICT_QUOTING = r'\A(?:[^"\x27]++|"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrtu])*+")*+\z'


def is_json(json_col: str) -> str:
    """Check that a string is exactly one well-formed JSON value. Duplicate keys are allowed.

    Spark's parsers stop at the end of the first value, so the input is wrapped in an array and in
    an object to detect trailing text. Trailing text can close either wrapper, but not both.
    """
    return f"""coalesce(
        json_array_length(concat('[', {json_col}, ']')) = 1
        AND size(json_object_keys(concat('{{"value":', {json_col}, '}}'))) = 1
        AND {json_col} RLIKE r'{_STRICT_QUOTING}',
        false
    )"""


def field_is_one_of(json_col: str, field: str, values: Sequence[str]) -> Column:
    """Check whether a top-level field is in `values`; false for malformed JSON."""
    matches = F.get_json_object(json_col, f"$.{field}").isin(*values)
    return F.when(matches, F.expr(is_json(json_col))).otherwise(False)
