"""Test column expressions. All identifiers are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from tendershare.functions import dates, identifiers, labels, text
from tendershare.functions.measures import safe_share
from tests.samples import make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*arguments, expected)`` test cases."""

    def assert_cases(column_fn, data_type, cases):
        input_df = make_dataframe(
            spark,
            ", ".join(f"a{n} {data_type}" for n in range(len(cases[0]) - 1)),
            [c[:-1] for c in cases],
        )
        results = input_df.select("*", column_fn(*map(col, input_df.columns))).collect()
        assert [tuple(row) for row in results] == cases

    return assert_cases


def test_normalize_root_pads_or_truncates_without_trimming(check):
    cases = [
        ("123", "00000123"),
        ("123456789", "12345678"),
        ("12 ", "0000012 "),
        ("", "00000000"),
        (None, None),
    ]
    check(identifiers.normalize_root, "string", cases)


def test_compose_cnpj_requires_all_three_parts(check):
    check(
        identifiers.compose_cnpj,
        "string",
        [("1", "1", "7", "00000001000107"), ("1", None, "7", None)],
    )


def test_supplier_cnpj_normalization(check):
    cnpj = "00000001000107"
    cases = [
        ("PJ", "00.000.001/0001-07", cnpj),
        ("pJ", f" {cnpj}\n", cnpj),
        ("PJ", "0" * 14, "0" * 14),
    ]
    cases += [(person_type, cnpj, None) for person_type in (" PJ", "PF", None)]
    cases += [("PJ", raw, None) for raw in (cnpj[1:], cnpj + "0", "１" * 14, "", None)]
    check(identifiers.supplier_cnpj, "string", cases)
    check(identifiers.digits_only, "string", [("a1-2", "12"), (None, "")])


def test_check_digits(check):
    def compute_check_digit(digits, weights):
        remainder = sum(int(d) * w for d, w in zip(digits, weights)) % 11
        return str(0 if remainder < 2 else 11 - remainder)

    bases = [f"{random.Random(seed).randrange(10**12):012d}" for seed in range(200)] + [
        "0" * 12
    ]
    with_first_digit = [
        base + compute_check_digit(base, identifiers.FIRST_CHECK_WEIGHTS)
        for base in bases
    ]
    cases = [
        (
            digits[:12] + "99",
            digits + compute_check_digit(digits, identifiers.SECOND_CHECK_WEIGHTS),
        )
        for digits in with_first_digit
    ]
    check(identifiers.with_check_digits, "string", cases)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Sao_Paulo"])
def test_publication_day_is_independent_of_session_time_zone(check, configured, zone):
    cases = [
        ("2026-05-10T23:30:00-03:00", date(2026, 5, 10)),
        ("2024-02-29", date(2024, 2, 29)),
    ]
    invalid_dates = (
        "2026-02-30",
        "2026-05",
        "2026-5-1T0",
        "10/05/2026",
        " 2026-05-10",
        "0000-01-01",
        "",
        None,
    )
    with configured({"spark.sql.session.timeZone": zone}):
        check(
            dates.publication_day,
            "string",
            cases + [(raw, None) for raw in invalid_dates],
        )


def test_strict_publication_day_raises_on_malformed_input(check):
    check(
        lambda c: dates.publication_day(c, strict=True),
        "string",
        [("2026-05-10", date(2026, 5, 10)), (None, None)],
    )
    with pytest.raises(Exception, match="Unreadable publication day: 2026-05"):
        check(
            lambda c: dates.publication_day(c, strict=True),
            "string",
            [("2026-05", None)],
        )


def test_registry_date(check):
    invalid_dates = ("00000000", "20250230", "2025011", "202501011", "20250101\n", None)
    check(
        dates.registry_date,
        "string",
        [("20250131", date(2025, 1, 31)), *((raw, None) for raw in invalid_dates)],
    )


def test_safe_share(check):
    check(
        safe_share,
        "double",
        [(1.0, 4.0, 0.25), (None, 0.0, 0.0), (None, 1.0, None), (1.0, None, None)],
    )


def test_format_percent_matches_python_float_formatting(check):
    def format_expected(share):
        percent = 100 * (share or 0)
        return f"{percent:.{2 + (percent < 0.1) + (percent < 0.01)}f}%"

    shares = [None, 0.4, -0.5, 12.3456, -1e-9] + [
        n / 10**scale for n in range(-60, 1500, 5) for scale in (5, 6, 7, 8)
    ]
    check(
        labels.format_percent,
        "double",
        [(share, format_expected(share)) for share in shares],
    )


def test_format_brl(check):
    cases = [(None, "R$ 0.00"), (2.675, "R$ 2.67"), (0.125, "R$ 0.12")]
    cases += [(1000.0, "R$ 1.0 mil"), (999999.0, "R$ 1000.0 mil")]
    cases += [
        (2.5e6, "R$ 2.50 mi"),
        (1e9, "R$ 1.00 bi"),
        (1.2345e13, "R$ 12345.00 bi"),
        (-2000.0, "R$ -2000.00"),
    ]
    cases += [(n / 1000, f"R$ {n / 1000:.2f}") for n in range(-95, 3000, 10)]
    check(labels.format_brl, "double", cases)


def test_label_helpers_format_clamp_and_truncate(check):
    check(labels.format_count, "bigint", [(0, "0"), (1234567, "1,234,567")])
    check(
        labels.clamp_share,
        "double",
        [(None, 0.0001), (-1.0, 0.0001), (0.5, 0.5), (1.5, 0.9999)],
    )
    long_text = " " + "\U0001f60a" * 70
    check(
        labels.activity_label,
        "string",
        [(long_text, "1", long_text[:50]), (" \t\u00a0", "1", "1"), (None, None, None)],
    )
    check(
        labels.agency_label,
        "string",
        [("\t\u00a0Órgão A \n", "Órgão A"), (long_text, long_text[1:61]), (None, None)],
    )


def test_name_normalization_and_tokenization(check):
    names = [
        (" João  Conceição-ME 12", "JOAOCONCEICAOME"),
        ("Jose\u0301", "JOSE"),
        (None, None),
    ]
    check(text.name_key, "string", names)
    check(
        text.words,
        "string",
        [("PÃES, pães e\ncafé 12", ["pães", "e", "café"]), (None, [])],
    )
