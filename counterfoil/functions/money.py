"""Extract amounts, the financing discount and the tax breakup from billing's money JSON.

Parsing is the most expensive part of a refresh. Spark's JSON parsers accept some malformed input
and convert numbers to floats, so exact results take several passes. As a fast path, one regular
expression validates a compact document and extracts its numbers in a single pass. It matches the
expected keys in any order and skips extra keys with scalar values. All other documents fall back
to multi-pass parsing. Numbers are extracted as their original text to preserve precision.
"""

from pyspark.sql import DataFrame

from counterfoil.functions.json_text import is_json
from counterfoil.model import TAXES

MONEY_COLUMNS = (
    "taxable_amount",
    "post_tax_amount",
    "ncemi_amount",
    *(f"{tax}_rate" for tax in TAXES),
    *(f"{tax}_amount" for tax in TAXES),
)

# The no-cost financing discount is a subsidy paid by the lender, so it counts as revenue.
# It applies only if it is among the first `MAX_LEADING_DISCOUNTS` discounts of a charge.
FINANCING_CODE = "NCEMI"
MAX_LEADING_DISCOUNTS = 4

REVENUE = "(taxable_amount + coalesce(ncemi_amount, 0))"
RECEIVABLE = "(coalesce(post_tax_amount, 0) + coalesce(ncemi_amount, 0))"
TAX = f"({' + '.join(f'coalesce({tax}_amount, 0)' for tax in TAXES)})"

# Column names in the order of the capture groups in `_document_pattern`.
_CAPTURED_COLUMNS = (
    *MONEY_COLUMNS[:3],
    *(f"{tax}_{field}" for tax in TAXES for field in ("rate", "amount")),
)

_TAX_BREAKUP_FIELDS = ", ".join(
    f"{tax}: STRUCT<rate: STRING, amount: STRING>" for tax in TAXES
)
_MONEY_JSON_SCHEMA = (
    "STRUCT<taxableAmount: STRING, postTaxAmount: STRING,"
    f" tax: STRUCT<breakup: STRUCT<{_TAX_BREAKUP_FIELDS}>>>"
)

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]{1,4})?"

# A JSON string with no escape sequences that could encode a digit or a letter.
_PLAIN_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\bfnrt]|\\u00[01][0-9A-F])*+"'

_JSON_SCALAR = f"(?:{_PLAIN_STRING}|{_NUMBER}|null|true|false)"

_ANY_STRING_OR_NUMBER = (
    rf'(?s)"((?:[^"\\]++|\\.)*+)"?|(?<![-+.\w])({_NUMBER})(?=\s*[,\]}}])'
)


def with_money_columns(
    df: DataFrame, json_col: str = "monetary_components"
) -> DataFrame:
    """Add `MONEY_COLUMNS`, parsed from the JSON in `json_col`.

    Numbers may be quoted. Amounts are rounded to 2 decimal places and rates to 6. Missing,
    non-numeric or overflowing values become null; malformed JSON makes all of them null. As in
    JSON itself, it is undefined which value is used if one of these keys is duplicated.
    """
    numbers_quoted = (
        f"""regexp_replace({json_col}, r'{_ANY_STRING_OR_NUMBER}', '"$1$2"')"""
    )
    needs_fallback = "endswith(_first_try, ',')"
    fallback_json = (
        f"IF({needs_fallback} AND {is_json(json_col)}, {numbers_quoted}, NULL)"
    )
    numbers = f"""IF({needs_fallback}, {_extract_parsed_numbers()}, split(replace(_first_try, '"'), ','))"""
    return (
        df.selectExpr("*", f"{_extract_numbers_by_regex(json_col)} AS _first_try")
        .selectExpr("*", f"{fallback_json} AS _quoted")
        .selectExpr("*", f"from_json(_quoted, '{_MONEY_JSON_SCHEMA}') AS _read")
        # Spark inlines a plain projection into every filter that uses it. Generators are not
        # inlined, so this single-element explode ensures each row is parsed only once.
        .selectExpr("*", f"explode(array({numbers})) AS _numbers")
        .selectExpr(
            "*",
            *(
                _cast_decimal(f"_numbers[{index}]", name)
                for index, name in enumerate(_CAPTURED_COLUMNS)
            ),
        )
        .drop("_first_try", "_quoted", "_read", "_numbers")
    )


def _extract_parsed_numbers() -> str:
    """Extract the numbers from a parsed document, in `_CAPTURED_COLUMNS` order.

    Discounts are read by JSON path, since one entry of the wrong type would null a parsed array.
    """

    def get_discount_field(index: int, field: str) -> str:
        return f"get_json_object(_quoted, '$.discounts[{index}].{field}')"

    discount_branches = (
        f"WHEN {get_discount_field(index, 'code')} THEN {get_discount_field(index, 'amount')}"
        for index in range(MAX_LEADING_DISCOUNTS)
    )
    values = (
        "_read.taxableAmount",
        "_read.postTaxAmount",
        f"CASE '{FINANCING_CODE}' {' '.join(discount_branches)} END",
        *(
            f"_read.tax.breakup.{tax}.{field}"
            for tax in TAXES
            for field in ("rate", "amount")
        ),
    )
    numbers = (rf"regexp_extract({value}, r'\A{_NUMBER}\z', 0)" for value in values)
    return f"array({', '.join(numbers)})"


def _extract_numbers_by_regex(json_col: str) -> str:
    """Return the comma-separated capture groups. The last is empty if the JSON didn't match."""
    captures = ",".join(f"${group + 1}" for group in range(len(_CAPTURED_COLUMNS) + 1))
    pattern = rf"(?s)\A(?:{_document_pattern()}\z(?<=(.))|.*)"
    return f"regexp_replace({json_col}, r'{pattern}', '{captures}')"


def _document_pattern() -> str:
    number_capture = f'(?:({_NUMBER}|"{_NUMBER}")|null|{_PLAIN_STRING})'

    def discount_pattern(code: str, amount: str) -> str:
        return (
            rf"(?:{_object_pattern(code=code, amount=amount)}(?:, ?(?=[{{n])|(?=\])))"
        )

    non_financing = discount_pattern(
        f'(?!"{FINANCING_CODE}"){_JSON_SCALAR}', _JSON_SCALAR
    )
    leading_discounts = f"{non_financing}{{0,{MAX_LEADING_DISCOUNTS - 1}}}+(?:{non_financing}|{discount_pattern(_JSON_SCALAR, number_capture)})?+"
    return _object_pattern(
        taxableAmount=number_capture,
        postTaxAmount=number_capture,
        discounts=rf"(?:\[{leading_discounts}{discount_pattern(_JSON_SCALAR, _JSON_SCALAR)}*+\]|null)",
        tax=_object_pattern(
            breakup=_object_pattern(
                **{
                    tax: _object_pattern(rate=number_capture, amount=number_capture)
                    for tax in TAXES
                }
            )
        ),
    )


def _object_pattern(**members: str) -> str:
    """Build a regex for null or an object with any of these members, plus extra scalar ones."""
    extra_key = rf'(?!(?:{"|".join(members)})")[^"\\\x00-\x1F]*+'
    member = "|".join(
        f'{key}": ?{value}'
        for key, value in (members | {extra_key: _JSON_SCALAR}).items()
    )
    return rf'(?:\{{(?:"(?:{member})(?:, ?(?=")|(?=\}})))*+\}}|null)'


def _cast_decimal(expression: str, name: str) -> str:
    scale = 6 if name.endswith("_rate") else 2
    return f"try_cast(nullif({expression}, '') AS DECIMAL(18, {scale})) AS {name}"
