import re
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions import categories, measures, numerals, risk
from cohortlens.runtime import create_local_df
from cohortlens.schema import FIELD_TYPES
from tests.odd_tables import EDGE_CASE_STRINGS


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in create_local_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            categories.age_group,
            {39: "Under 40", 40: "40-50", 50: "40-50", 51: "51-60", 60: "51-60"},
        ),
        (categories.age_group, {61: "Over 60", None: "Over 60"}),
        (categories.age_decade, {-1: -10, 0: 0, 39: 30, 40: 40, None: None}),
        (
            categories.age_category,
            {39: "Young", 40: "Middle-aged", 60: "Middle-aged", 61: "Senior"},
        ),
        (
            categories.chest_pain_category,
            {0: "Typical Angina", 1: "Atypical Angina", 2: "Non-anginal Pain"},
        ),
        (
            categories.chest_pain_category,
            {3: "Asymptomatic", 4: "Asymptomatic", None: "Asymptomatic"},
        ),
        (
            categories.cholesterol_category,
            {0: "Normal", 199: "Normal", 200: "Borderline High"},
        ),
        (
            categories.cholesterol_category,
            {239: "Borderline High", 239.5: "High", 240: "High", None: "High"},
        ),
        (
            categories.cholesterol_status,
            {199.5: "Normal", 239.5: "Borderline High", 240: "High", None: "High"},
        ),
        (
            categories.bp_category,
            {119: "Normal", 120: "Prehypertension", 139: "Prehypertension"},
        ),
        (categories.bp_category, {140: "Hypertension", None: "Hypertension"}),
        (
            categories.bmi_category,
            {18.4: "Underweight", 18.5: "Normal", 24.9: "Normal", 25: "Overweight"},
        ),
        (categories.bmi_category, {29.9: "Overweight", 30: "Obese", None: "Obese"}),
    ],
)
def test_category_labels_at_boundary_values(spark, label, expected):
    assert evaluate(spark, label("x"), zip(expected), "x double") == list(
        expected.values()
    )


def test_chest_pain_category_supports_one_based_codes(spark):
    labels = evaluate(
        spark, categories.chest_pain_category("x", base=1), [(1,), (3,), (4,)], "x int"
    )
    assert labels == ["Typical Angina", "Non-anginal Pain", "Asymptomatic"]


def test_risk_level_thresholds_are_exclusive(spark):
    expected = {
        (241, 141): "High Risk",
        (240, 141): "Medium Risk",
        (241, 140): "Medium Risk",
        (201, 0): "Medium Risk",
        (None, 150): "Medium Risk",
        (200, 120): "Low Risk",
        (None, None): "Low Risk",
    }
    levels = evaluate(
        spark, risk.risk_level(), expected, "cholesterol int, resting_bp int"
    )
    assert levels == list(expected.values())


def test_bin_start_rejects_zero_width(spark):
    with pytest.raises(ValueError):
        measures.bin_start("x", 0)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**10), 10**10), st.integers(0, 10**6)), min_size=20
    ),
    st.integers(1, 4),
)
@example([(201, 200), (-201, 200), (1, 0), (-1, 1000), (9 * 10**18, 7 * 10**15)], 2)
def test_rounded_ratio_matches_exact_half_up_rounding(spark, pairs, places):
    def reference_ratio(numerator, denominator):
        scaled = int(
            abs(Fraction(numerator, denominator)) * 10**places + Fraction(1, 2)
        )
        return (scaled if numerator >= 0 else -scaled) / 10**places

    rounded = evaluate(
        spark, measures.rounded_ratio("a", "b", places), pairs, "a long, b long"
    )
    assert rounded == [reference_ratio(a, b) if b else None for a, b in pairs]


def read_by_hand(text):
    """Parse text in plain Python into the expected integer, scale-1 decimal, gender and diagnosis."""
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.strip(" ")
    ):
        return None, None, None, None
    value = Decimal(text)
    context = Context(prec=1000, rounding=ROUND_HALF_UP)
    integer_value = context.quantize(value, Decimal(1))
    decimal_value = context.quantize(value, Decimal("0.1"))
    return (
        int(integer_value) if -(2**31) <= integer_value < 2**31 else None,
        decimal_value if abs(decimal_value) < 100 else None,
        {1: "Male", 0: "Female"}.get(value),
        int(value > 0),
    )


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.text("0001459.+- e\n", max_size=7) | st.text("0123456789.", max_size=50),
        min_size=50,
    )
)
@example([*EDGE_CASE_STRINGS, "1\n", "-2147483648.49", "-2147483648.5"])
def test_numeric_strings_are_parsed_as_exact_decimals(spark, texts):
    exprs = (
        numerals.to_number("x", FIELD_TYPES["age"]),
        numerals.to_number("x", FIELD_TYPES["oldpeak"]),
        numerals.to_gender("x"),
        numerals.to_diagnosis("x"),
    )
    assert evaluate(
        spark, F.struct(*map(F.expr, exprs)), zip(texts), "x string"
    ) == list(map(read_by_hand, texts))
