"""Tests for parsing monetary JSON. The malformed documents are synthetic test data."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from counterfoil.functions.json_text import field_is_one_of
from counterfoil.functions.money import MONEY_COLUMNS, with_money_columns
from counterfoil.model import TAXES
from tests.support import amount, settings

TAXABLE_AMOUNTS = {
    "1234567890123456.785": "1234567890123456.79",
    "0.004999999999999999999999999999999999999999999999": "0.00",
    "-2.675": "-2.68",
    '"2.675"': "2.68",
    "1.005e2": "100.50",
    '"1E3"': "1000.00",
    '"\\u0031\\u0030"': "10.00",
    "9999999999999999.995": None,
    "1e400": None,
    "1e99999999": None,
    '""': None,
    '"n/a"': None,
    '"1,000"': None,
    '"5d"': None,
    '"NaN"': None,
    "true": None,
    "null": None,
    "[5]": None,
    '{"amount": 5}': None,
}

MALFORMED_DOCUMENTS = (
    None,
    "",
    '{"postTaxAmount":1',
    '{"postTaxAmount":1}}',
    '{"postTaxAmount":1} x',
    '{"postTaxAmount":1},{"postTaxAmount":2}',
    '{"postTaxAmount":1,}',
    '{"postTaxAmount":01}',
    '{"postTaxAmount":1,"discounts":[{},]}',
    '{"postTaxAmount":1,"taxableAmount":NaN}',
    '{"postTaxAmount":1,2:3}',
    "{'postTaxAmount':1}",
    '[{"postTaxAmount":1}]',
    '{"taxableAmount":100},"postTaxAmount":118',
    '{"taxableAmount":100}}] junk',
    '{"taxableAmount":100}] junk',
)


def parse_with_spark(spark, documents):
    table = pa.table({"monetary_components": pa.array(documents, pa.string())})
    return (
        with_money_columns(spark.createDataFrame(table))
        .select(*MONEY_COLUMNS)
        .collect()
    )


def test_amounts_parse_as_exact_decimals_and_invalid_values_null_only_their_field(
    spark,
):
    documents = [
        f'{{"taxableAmount":{value},"postTaxAmount":1}}' for value in TAXABLE_AMOUNTS
    ]
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            actual = [
                (row.taxable_amount, row.post_tax_amount)
                for row in parse_with_spark(spark, documents)
            ]
        assert actual == [(amount(value), 1) for value in TAXABLE_AMOUNTS.values()]


def test_malformed_documents_parse_to_all_nulls(spark):
    assert {
        value for row in parse_with_spark(spark, MALFORMED_DOCUMENTS) for value in row
    } == {None}


def test_unknown_keys_are_ignored_even_when_duplicated(spark):
    extras = (
        '"note":"a","note":"b"',
        '"n":{"taxableAmount":5,"a":1,"a":2},"n":[]',
        '"":true',
    )
    documents = [
        f'{{"taxableAmount":100,"postTaxAmount":118,{extra}}}' for extra in extras
    ]
    assert [row[:2] for row in parse_with_spark(spark, documents)] == [(100, 118)] * 3


def test_field_matches_only_at_top_level_of_valid_json(spark):
    cases = {
        '{"displayId":"CORP"}': True,
        '{"displayId":"\\u0043ORP","n":1,"n":2}': True,
        '{"displayId":"CORP"},"x":1': False,
        "{'displayId':'CORP'}": False,
        '{"user":{"displayId":"CORP"}}': False,
        '[{"displayId":"CORP"}]': False,
        None: False,
    }
    documents_df = spark.createDataFrame(pa.table({"text": list(cases)}))
    actual = documents_df.select(
        field_is_one_of("text", "displayId", ["CORP"])
    ).collect()
    assert [is_match for (is_match,) in actual] == list(cases.values())


def test_uses_first_financing_discount_within_first_four_entries(spark):
    other_discount = {"code": "ncemi", "amount": 1}
    financing_discount = {"code": "NCEMI", "amount": 5}
    discount_cases = (
        [other_discount, other_discount, other_discount, financing_discount],
        [
            other_discount,
            other_discount,
            other_discount,
            other_discount,
            financing_discount,
        ],
        [{"code": "NCEMI"}, financing_discount],
        [None, 7, financing_discount],
        {"0": financing_discount},
    )
    rows = parse_with_spark(
        spark, [json.dumps({"discounts": discounts}) for discounts in discount_cases]
    )
    assert [row.ncemi_amount for row in rows] == [5, None, None, 5, None]


def test_fuzzed_documents_match_python_reference_parser(spark):
    rng = random.Random(7)
    documents = [maybe_corrupt(rng, generate_random_document(rng)) for _ in range(6000)]
    for document, row in zip(documents, parse_with_spark(spark, documents)):
        assert tuple(row) == parse_with_python(document), document


def generate_random_document(rng):
    def generate_value():
        valid_values = (0, 12, -3.125, 0.09, 1e-7, 1e22, "45.675", "0")
        return rng.choice(
            (
                *valid_values,
                *valid_values,
                "",
                "n/a",
                'a"1\\',
                "é\n\x01",
                None,
                True,
                [1],
                {},
            )
        )

    def generate_object(**fields):
        if rng.random() < 0.04:
            return generate_value()
        if rng.random() < 0.04:
            fields[rng.choice(("note", "Amount", "TAX"))] = generate_value()
        sampled_fields = [field for field in fields.items() if rng.random() < 0.9]
        return dict(rng.sample(sampled_fields, len(sampled_fields)))

    codes = ("NCEMI", "ncemi", "NCEMI2", "WELCOME", None, 5)
    document = generate_object(
        taxableAmount=generate_value(),
        postTaxAmount=generate_value(),
        discounts=[
            generate_object(code=rng.choice(codes), amount=generate_value())
            for _ in range(rng.randrange(7))
        ],
        tax=generate_object(
            breakup=generate_object(
                **{
                    tax: generate_object(rate=generate_value(), amount=generate_value())
                    for tax in TAXES
                }
            )
        ),
    )
    format_options = (
        {"separators": (",", ":")},
        {"ensure_ascii": False},
        {},
        {"indent": 1},
    )
    return json.dumps(document, **rng.choice(format_options))


def maybe_corrupt(rng, text):
    """With 50% probability, truncate the text or delete, insert or replace one character."""
    position = rng.randrange(len(text))
    random_char = rng.choice('",:{}[]0-. \\e')
    prefix = text[:position]
    suffix = text[position + 1 :]
    mutations = [
        prefix,
        prefix + suffix,
        prefix + random_char + suffix,
        prefix + random_char + text[position:],
    ]
    return rng.choice([text] * len(mutations) + mutations)


def parse_with_python(text):
    try:
        document = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        document = None

    def get_field(node, *path):
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        return node

    def parse_decimal(raw_value, scale):
        number_pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"
        if not (isinstance(raw_value, str) and re.fullmatch(number_pattern, raw_value)):
            return None
        if abs(Decimal(raw_value)) >= 10 ** (18 - scale):
            return None
        return Decimal(raw_value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)

    discounts = get_field(document, "discounts")
    leading_discounts = discounts[:4] if isinstance(discounts, list) else []
    financing_discount = next(
        (entry for entry in leading_discounts if get_field(entry, "code") == "NCEMI"),
        None,
    )
    return (
        parse_decimal(get_field(document, "taxableAmount"), 2),
        parse_decimal(get_field(document, "postTaxAmount"), 2),
        parse_decimal(get_field(financing_discount, "amount"), 2),
        *(
            parse_decimal(get_field(document, "tax", "breakup", tax, "rate"), 6)
            for tax in TAXES
        ),
        *(
            parse_decimal(get_field(document, "tax", "breakup", tax, "amount"), 2)
            for tax in TAXES
        ),
    )
