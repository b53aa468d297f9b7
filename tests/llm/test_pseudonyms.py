"""Pseudonyms. Every address, number and secret here is made up for the test."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, expr, lit

from fleetlens.llm import queries
from fleetlens.llm.feistel import FeistelNetwork
from fleetlens.llm.pseudonyms import pseudonymise, depseudonymise
from fleetlens.sources.results import store
from tests.llm.corpus import (
    column,
    make_documents,
    generate_text,
    collect_sorted_records,
)
from tests.support import final_plan, rows_of

SECRET = "made up for the test"

PII_KIND_BY_VALUE = {
    "Ann.lée-7@mail.example.org": "email",
    "ANN.LÉE-7@MAIL.EXAMPLE.ORG": "email",
    "Ольга@example.org": "email",
    "Σοφια@example.org": "email",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
    "29 February 1984": "date",
    "123-45-6789": "ssn",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "+1 (202) 555-0147": "phone",
    "202.555.0147": "phone",
    "+44 20 7946 0958": "phone",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "4111111111111112": "card",
}
NON_PII_VALUES = [
    "2021-02-30",
    "1850-01-01",
    "300.1.1.1",
    "1.2.3.4.5",
    "666-12-3456",
    "GB83WEST12345698765432",
    "3.1415926535897932",
    "1700000000001",
]


def luhn_sum(text):
    digits = [int(digit) for digit in re.findall(r"\d", text)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each test value to the pseudonymised row for a sentence containing it."""
    values = [*PII_KIND_BY_VALUE, *NON_PII_VALUES]
    docs_df = make_documents(spark, [f"See {value}, too." for value in values])
    return dict(zip(values, collect_sorted_records(pseudonymise(docs_df, SECRET))))


@pytest.fixture(scope="module")
def pseudonym(replaced):
    return {
        value: re.fullmatch(r"See (.*), too\.", row["text"])[1]
        for value, row in replaced.items()
    }


def test_replaces_pii_and_preserves_non_pii(replaced, pseudonym):
    for value, kind in PII_KIND_BY_VALUE.items():
        assert replaced[value]["replaced_kinds"] == [kind] and pseudonym[value] != value
    for value in NON_PII_VALUES:
        assert replaced[value]["n_replaced"] == 0 and pseudonym[value] == value


def test_pseudonyms_preserve_format_and_validity(pseudonym):
    for value in (
        value
        for value, kind in PII_KIND_BY_VALUE.items()
        if kind in ("ssn", "iban", "phone", "card")
    ):
        assert re.sub(r"\d", "0", pseudonym[value]) == re.sub(r"\d", "0", value)
        assert PII_KIND_BY_VALUE[value] != "card" or luhn_sum(
            pseudonym[value]
        ) == luhn_sum(value)
    assert pseudonym["+44 20 7946 0958"].startswith("+44 ")
    email = pseudonym["Ann.lée-7@mail.example.org"]
    assert re.fullmatch(r"[A-Z][a-z]{2}\.[a-z][à-þ][a-z]-\d@mail\.example\.org", email)
    assert ipaddress.ip_address(pseudonym["192.0.2.17"]).version == 4


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert (
        pseudonym["4111-1111-1111-1111"].replace("-", "")
        == pseudonym["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonym["+1 (202) 555-0147"]) == "1" + pseudonym[
        "202.555.0147"
    ].replace(".", "")
    assert (
        pseudonym["Ann.lée-7@mail.example.org"].upper()
        == pseudonym["ANN.LÉE-7@MAIL.EXAMPLE.ORG"]
    )
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    assert (
        len(
            {
                datetime.strptime(pseudonym[date(1984, 2, 29).strftime(fmt)], fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_pseudonyms_are_unaffected_by_adjacent_numbers_and_codes(spark, pseudonym):
    cases = [
        ("Pay {} 100 EUR", "BE68 5390 0754 7034"),
        ("{} 2024", "GB82WEST12345698765432"),
        ("Seat XY12 {}", "4111111111111111"),
    ]
    docs_df = make_documents(
        spark, [template.format(value) for template, value in cases]
    )
    expected = [template.format(pseudonym[value]) for template, value in cases]
    assert column(pseudonymise(docs_df, SECRET), "text") == expected


def test_round_trip_restores_text_only_with_correct_secret(
    spark, sample_texts, tmp_path
):
    texts = ["; ".join([*PII_KIND_BY_VALUE, *NON_PII_VALUES]), *sample_texts]
    pseudonymised_df = store(
        pseudonymise(make_documents(spark, texts), SECRET), str(tmp_path)
    )
    assert column(depseudonymise(pseudonymised_df, SECRET), "text") == texts
    assert column(depseudonymise(pseudonymised_df, "another"), "text")[0] != texts[0]


def test_feistel_network_is_a_permutation_that_depends_on_secret_and_tweak(spark):
    digits = array(expr("id div 70"), expr("id div 10 % 7"), col("id") % 10)
    radices = lit([3, 7, 10])
    variants = [(SECRET, "a"), (SECRET, "b"), ("another", "a")]
    permuted_cols = (
        FeistelNetwork(key).permute(digits, radices, lit(tweak)).alias(key + tweak)
        for key, tweak in variants
    )
    plaintext, *permuted = zip(
        *rows_of(spark.range(210).select(digits, *permuted_cols))
    )
    assert all(sorted(values) == sorted(plaintext) for values in permuted)
    assert len({repr(values) for values in (plaintext, *permuted)}) == 4


def test_distinct_values_in_long_text_get_distinct_valid_pseudonyms(spark):
    dates = [
        str(date(year, 1, 1) + timedelta(offset))
        for year in (1900, 2097)
        for offset in range(3 * 365)
    ]
    ssns = [f"{area:03}-01-9999" for area in range(1, 900) if area != 666]
    filler = generate_text(1, 100_000)
    (text,) = column(
        pseudonymise(
            make_documents(spark, ["\n".join([filler, *dates, *ssns])]), SECRET
        ),
        "text",
    )
    first_line, *values = text.split("\n")
    assert first_line == filler
    assert len(set(values)) == len(dates) + len(ssns)
    assert all(
        date(1900, 1, 1) <= date.fromisoformat(iso_date) <= date(2100, 1, 1)
        for iso_date in values[: len(dates)]
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in values[len(dates) :]
    )


def test_replaces_sample_pii_without_shuffles_or_python_udfs(
    spark, sample_dir, sample_texts
):
    result_df = queries.pseudonymised_texts(spark, sample_dir)
    for text, row in zip(sample_texts, collect_sorted_records(result_df), strict=True):
        pii_values = re.findall(
            r"\w[\w.]*@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b",
            text,
        )
        assert row["n_replaced"] == len(pii_values)
        assert not any(value in row["text"] for value in pii_values)
        assert pii_values or row["text"] == text
    assert not re.search("Exchange|Python|Arrow", final_plan(result_df))
