"""Edge-case tests for column expressions. The malformed JSON and the phone numbers are synthetic test data."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import make_dataframe, make_order, make_product, make_user
from tests.comparing import assert_rows_equal, collect_rows
from tillhouse.functions.json_rows import (
    JSON_FIELDS,
    encode_json_sql,
    parse_json_objects,
    parse_json_rows,
    explode_json_types,
)
from tillhouse.functions.numbers import mean_money, mean_rating
from tillhouse.functions.text import clean_phone, words
from tillhouse.model import (
    DEPENDENCY_LEVELS,
    ID,
    INT,
    MONEY,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    TEXT,
    TIME,
    USERS,
    YEAR_END,
    Field,
    Table,
    get_distinct_fields,
)
from tillhouse.plans.loading.cleaning import with_defaults
from tillhouse.plans.loading.validation import validate

TEXTS = Table.of("texts", text=TEXT)


def texts(spark, values):
    return make_dataframe(spark, TEXTS, [(value,) for value in values])


def test_json_parser_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": 1} \n', '{"a": [1, {"b": -2.5e3}], "c": "]"}', '{"": null}']
    invalid = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[]",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        '{"a": 1}{"a": 2}',
        '{"a": 1',
        "{1: 2}",
    ]
    invalid += [
        '{"a": "tab\t"}',
        '{"a": 1.}',
        '{"a": +1}',
        '{"a": 1 2}',
        '{"a": 1} // note',
        '﻿{"a": 1}',
    ]
    df = texts(spark, valid + invalid)
    parsed_df = parse_json_objects(df, "text")
    assert_rows_equal(
        parsed_df.filter(f"{JSON_FIELDS} IS NOT NULL").select("text"),
        [(text,) for text in valid],
    )
    expected_types = [
        (valid[1], "a", "number"),
        (valid[2], "a", "array"),
        (valid[2], "c", "string"),
    ]
    assert_rows_equal(
        explode_json_types(df, "text"), [*expected_types, (valid[3], "", "null")]
    )


JSON_PARSE_CASES = {
    INT: {
        "4": 4,
        '"4"': 4,
        '"-007"': -7,
        "2147483648": None,
        "4.0": None,
        "1e2": None,
        '" 4"': None,
        '"4\\n"': None,
        '"٤"': None,
    },
    ID: {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "true": None,
    },
    MONEY: {
        "99999999.99": Decimal("99999999.99"),
        "99999999.995": None,
        "10.005": Decimal("10.01"),
        "-10.005": Decimal("-10.01"),
        "10.00499999999999999999999999999999999999999999": Decimal("10.00"),
        "0.00001": Decimal("0.00"),
        '"19.9"': Decimal("19.90"),
        "1.5E2": None,
        '"12,50"': None,
        '".5"': None,
    },
    TIME: {
        '"2024-03-10T02:30:00.12"': datetime(2024, 3, 10, 2, 30, 0, 120_000),
        '"0001-01-01 00:00:00"': datetime(1, 1, 1),
        '"2023-02-29T00:00:00"': None,
        '"2024-01-01T24:00:00"': None,
        '"2024-01-01T23:59:60"': None,
        '"2024-01-01T00:00:00Z"': None,
        '"2024-01-01T00:00:00.1234567"': None,
        '"2024-01-01"': None,
    },
    TEXT: {
        '" a\\u00e9\\"1, "': ' aé"1, ',
        '": 5,"': ": 5,",
        "1.10": "1.10",
        "1E+2": "1E+2",
        "false": "false",
        "null": None,
    },
}


@pytest.mark.parametrize("kind", JSON_PARSE_CASES)
def test_json_values_are_parsed_from_raw_text(spark, kind):
    json_df = texts(
        spark, [f'{{"V": 0, "v": {text}}}' for text in JSON_PARSE_CASES[kind]]
    )
    parsed_df = parse_json_rows(json_df, "text", [Field("v", kind)]).select("v")
    assert [value for (value,) in collect_rows(parsed_df)] == list(
        JSON_PARSE_CASES[kind].values()
    )


def test_json_round_trip_preserves_rows(spark):
    rows = [
        make_product(
            2**63 - 1,
            description='1, "2" \\ \n\x00📦' * 100_000,
            price=Decimal("99999999.99"),
            creation_date=None,
        ),
        make_product(
            -1,
            price=Decimal("0.00"),
            creation_date=datetime(2024, 3, 10, 2, 30, 0, 100),
        ),
        make_product(0, creation_date=datetime(2024, 3, 10, 2, 30)),
    ]
    encoded_df = make_dataframe(spark, PRODUCTS, rows).selectExpr(
        f"{encode_json_sql(PRODUCTS.fields)} AS text"
    )
    timestamps = [
        json.loads(text)["creation_date"] for (text,) in collect_rows(encoded_df)
    ]
    assert timestamps == [None, "2024-03-10T02:30:00.000100", "2024-03-10T02:30:00"]
    assert_rows_equal(
        parse_json_rows(encoded_df, "text", PRODUCTS.fields).select(PRODUCTS.columns),
        rows,
    )


def test_clean_phone_keeps_unicode_digits_and_plus_signs(spark):
    cases = {
        "+1 (555) 010-9999x12": "+1555010999912",
        "1+2": "1+2",
        "none²": "",
        "+٩ ９": "+٩９",
        "𝟗" * 25: "𝟗" * 20,
        None: None,
    }
    cleaned_df = texts(spark, cases).select(
        "text", clean_phone("text"), clean_phone(clean_phone("text"))
    )
    assert_rows_equal(cleaned_df, [(raw, phone, phone) for raw, phone in cases.items()])


def test_tokenizer_ignores_case_and_splits_scripts_without_spaces(spark):
    assert_rows_equal(
        texts(spark, ["Größe, GOOD good! 箱灯📦x2"]).select(words("text")),
        [(["größe", "good", "箱", "灯", "📦", "x2"],)],
    )


def test_means_round_half_away_from_zero(spark):
    ratings = [mean_rating("41", "40"), mean_rating("-41", "40"), mean_rating("0", "0")]
    amounts = [
        mean_money("20.01", "2"),
        mean_money("50.00", "10001"),
        mean_money("NULL", "0"),
    ]
    assert list(spark.range(1).select(*ratings, *amounts).first()) == [
        1.03,
        -1.03,
        None,
        Decimal("10.01"),
        Decimal("0.01"),
        None,
    ]


def test_validation_rules_at_boundary_values(spark):
    cases = {
        USERS: [
            (make_user(1, first_name="📦" * 50), "", ""),
            (
                make_user(2, first_name="📦" * 51, loyalty_status=None),
                "",
                "first_name,loyalty_status",
            ),
            (
                make_user(3, last_name="x" * 101, email="a@b.example\n"),
                "last_name",
                "last_name,email",
            ),
            (make_user(4, email="a@b" + ".c" * 50_000), "email", "email"),
        ],
        ORDERS: [
            (
                make_order(1, 1, "0.00", order_date=YEAR_END, delivery_date=YEAR_END),
                "",
                "",
            ),
            (
                make_order(2, None, "-0.01", status="pending"),
                "total_amount,status",
                "user_id,total_amount,status",
            ),
            (
                make_order(
                    3,
                    1,
                    order_date=YEAR_END.replace(microsecond=1),
                    delivery_date=YEAR_END,
                ),
                "",
                "order_date,delivery_date",
            ),
        ],
    }
    for table, table_cases in cases.items():
        validated_df = validate(
            make_dataframe(spark, table, [row for row, *_ in table_cases]),
            table,
            YEAR_END,
        )
        assert collect_rows(validated_df.select("storage_errors", "strict_errors")) == [
            tuple(errors) for _, *errors in table_cases
        ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = make_dataframe(spark, PRODUCTS, [make_product(1, creation_date=None)]).drop(
        "stock_quantity", "description"
    )
    filled_df = with_defaults(df, PRODUCTS, YEAR_END)
    assert_rows_equal(
        filled_df.select("stock_quantity", "description", "creation_date"),
        [(0, None, None)],
    )


def test_column_types_and_defaults_are_consistent_across_tables():
    definitions = {
        field.name: (field.type, field.default) for field in get_distinct_fields()
    }
    assert all(
        definitions[field.name] == (field.type, field.default)
        for table in SHOP_TABLES
        for field in table.fields
    )


def test_parent_tables_are_in_earlier_dependency_levels():
    level_by_table = {
        table.name: index
        for index, level in enumerate(DEPENDENCY_LEVELS)
        for table in level
    }
    for table in SHOP_TABLES:
        assert all(
            key.parent == table.name
            or level_by_table[key.parent] < level_by_table[table.name]
            for key in table.foreign_keys
        )
