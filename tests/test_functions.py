import hashlib
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from civiclake.functions.geometry import MULTIPOLYGON, is_valid_geometry
from civiclake.functions.identifiers import (
    hash_tax_id,
    split_municipality_code,
    normalize_tax_id,
)
from civiclake.functions.numbers import ratio
from tests.support import create_df, collect_tuples


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


AMOUNTS = st.integers(-(10**15) + 1, 10**15 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30, max_size=60))
@example(
    [
        (Decimal(n), Decimal(d))
        for n, d in [("1", "800"), ("-1", "800"), ("1", "-800"), ("1", "0"), ("0", "0")]
    ]
)
@example(
    [(Decimal("49999999.99"), Decimal(10**12)), (Decimal("9999.95"), Decimal(1000))]
)
def test_ratio_rounds_exactly_and_is_null_on_zero_division_or_overflow(spark, pairs):
    def expected_ratio(numerator, denominator):
        if denominator == 0:
            return None
        scaled = 10_000 * Fraction(numerator) / Fraction(denominator)
        hundredths = int(abs(scaled) + Fraction(1, 2))
        return (
            Decimal(hundredths if scaled > 0 else -hundredths).scaleb(-2)
            if hundredths < 10**5
            else None
        )

    result_df = create_df(spark, "n decimal(15,2), d decimal(15,2)", pairs).select(
        ratio("n", "d", 5, 2, factor=100)
    )
    assert [row[0] for row in result_df.collect()] == [
        expected_ratio(*pair) for pair in pairs
    ]


NAMES = [
    "São Paulo",
    "ESPÍRITO  Santo ",
    "Sa\u0303o Jose\u0301",
    "Straße Œuvre Łódź",
    "İzmir",
    "ΟΔΌΣ",
    "Йошкар-Ола",
]
NAMES += ["Việt Nam", "한국어 이름", "ガ𝐀😀x", "d'Oeste 2", "a a", "", " - "]


def test_tax_ids_are_normalized_to_eleven_digits(spark):
    # The tax IDs and salt are synthetic test data.
    raw_ids = ["012.345.678-90", "1234567890", "123456789012", "sigiloso", "", None]
    assert (
        evaluate(spark, "string", raw_ids, normalize_tax_id("x"))
        == ["01234567890"] * 2 + [None] * 4
    )
    for salt in ("", "pepper"):
        digest = hashlib.sha256(f"{salt}01234567890".encode()).hexdigest()
        assert (
            evaluate(spark, "string", raw_ids, hash_tax_id("x", salt))
            == [digest] * 2 + [None] * 4
        )


def test_split_municipality_code_requires_seven_ascii_digits(spark):
    codes = ["3100200", "3100200\n", " 310020", "310020", "３100200"]
    state_code, local_code = split_municipality_code("x")
    assert evaluate(spark, "string", codes, state_code) == [31, None, None, None, None]
    assert evaluate(spark, "string", codes, local_code) == [
        "00200",
        None,
        None,
        None,
        None,
    ]


def test_valid_geometry_requires_closed_rings_and_finite_coordinates(spark):
    ring = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    invalid_vertices = [
        None,
        [1.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    invalid_geometries = [
        None,
        [],
        [[]],
        [[[]]],
        [[None]],
        [None, [ring]],
        [[ring[:3]]],
        [[ring, ring[:3] + [[2.0, 2.0]]]],
    ]
    invalid_geometries += [
        [[[ring[0], vertex, *ring[1:]]]] for vertex in invalid_vertices
    ]
    results = evaluate(
        spark,
        MULTIPOLYGON,
        [[[ring]], [[], [ring]], *invalid_geometries],
        is_valid_geometry("x"),
    )
    assert results == [True, True] + [False] * len(invalid_geometries)
