"""Format-preserving pseudonymisation of PII, implemented in Spark SQL without a shuffle.

Each value is validated, encoded as digits, and permuted within the valid values of its type by a keyed Feistel
network. A value therefore maps to the same pseudonym across documents and runs, regardless of punctuation, and
no mapping table of original values is stored.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    greatest,
    left,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from fleetlens.llm.documents import unwrap_row
from fleetlens.llm.expressions import let
from fleetlens.llm.feistel import FeistelNetwork
from fleetlens.operators.reuse import with_columns_once

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Supported Spark date formats. The first match takes precedence, so 03/04/2020 is parsed as March 4.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)

# The range 1900-01-01 to 2100-01-01 contains 150 x 487 days.
_BASE_DATE = date(1900, 1, 1)
_DAY_RADICES = (150, 487)

# Social security numbers have areas 001-899 except 666, groups 01-99 and serials 0001-9999.
_SSN_RADICES = (898, 99, 9999)
_UNISSUED_AREA = 666

# Substitution alphabets for an email's local part. Each character is replaced by one from the same alphabet.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)

# Country codes by IBAN length (ISO 13616). The length is the only way to separate an IBAN from a trailing number.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_LAYOUTS = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add `n_replaced` and `replaced_kinds` (in order of appearance).

    - `email`: replaces digits and Western European, unaccented Greek and Russian letters in the local part. Other
      characters and the domain are preserved.
    - `ipv4`: maps to another address.
    - `date`: maps to another date from 1900 to 2099 in the same format.
    - `ssn`: maps to another structurally valid US social security number.
    - `iban`: replaces the account digits and recomputes the check digits, preserving the country and format.
    - `phone`: replaces the digits, preserving the country prefix and format.
    - `card`: maps to another Luhn-valid number of the same length and format. A 16-digit number that fails the Luhn
      check, such as a mistyped card, maps to another number with the same checksum remainder.

    Invalid values, such as 2021-02-30 or 300.1.1.1, are left unchanged. Anyone with `secret` can reverse the
    pseudonyms. A key derived from it appears in the query plan: set `spark.sql.redaction.string.regex` to
    `feistel-key-\\w+` to redact it from logs.

    Null and empty texts are returned unchanged. Long texts are scanned in full. Rows are processed independently,
    so duplicates are preserved. Output columns overwrite existing columns of the same name, and empty input
    produces empty output.
    """
    return _replace_pii(docs, FeistelNetwork(secret))


def depseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse `pseudonymise`, returning the same output columns.

    Leading zeros in IP addresses and dates may not round-trip. Day-first dates with slashes are the only values
    that may be unrecoverable, because their pseudonyms can be parsed as month-first dates.
    """
    return _replace_pii(docs, FeistelNetwork(secret, backwards=True))


def _replace_pii(docs: DataFrame, feistel: FeistelNetwork) -> DataFrame:
    text = col("row.text")
    kinds = col("replaced_kinds")
    candidates = regexp_extract_all(
        coalesce(text, lit("")), lit(_PII_CANDIDATE_PATTERN), 0
    )
    replacements = transform(
        candidates, lambda value: _build_replacement(value, feistel)
    )
    df = with_columns_once(
        docs.select(struct("*").alias("row")), {"replacements": replacements}
    )
    df = df.withColumn("replaced_kinds", array_compact("replacements.kind"))
    replaced_text = when(
        size(kinds) > 0,
        _replace_matches(text, _PII_CANDIDATE_PATTERN, col("replacements.value")),
    ).otherwise(text)
    df = df.withColumn("row", col("row").withField("text", replaced_text))
    return unwrap_row(df, n_replaced=size(kinds), replaced_kinds=kinds)


def _build_replacement(value: Column, feistel: FeistelNetwork) -> Column:
    """Return a candidate's `kind` and replacement `value`, or a null kind and the original value if invalid."""

    def to_struct(kind: str | None, text: Column) -> Column:
        return when(
            text.isNotNull(),
            struct(lit(kind).cast("string").alias("kind"), text.alias("value")),
        )

    def try_replace(pii_type: _PiiType) -> Column:
        pseudonym = when(
            value.rlike(rf"\A(?:{pii_type.pattern})\z"),
            pii_type.pseudonym(value, feistel),
        )
        return let(pseudonym, lambda text: to_struct(pii_type.name, text))

    return coalesce(
        *map(try_replace, (_EMAIL_PII_TYPE, *_NUMERIC_PII_TYPES)),
        to_struct(None, value),
    )


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding element of `replacements`."""
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda segment, value: concat_ws("", segment, value),
        ),
        "",
    )


def _extract_integers(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0).cast("array<bigint>")


def _pseudonymise_email(value: Column, feistel: FeistelNetwork) -> Column:
    def encode_char(char: Column) -> Column:
        lower = F.lower(char)
        alphabet = coalesce(
            *(when(lit(letters).contains(lower), letters) for letters in _ALPHABETS),
            char,
        )
        digit = greatest(position(lower, alphabet) - 1, lit(0))
        return struct(
            when(char == lower, alphabet).otherwise(upper(alphabet)).alias("of"),
            digit.alias("digit"),
        )

    def permute_and_decode(chars: Column) -> Column:
        radices = transform(chars["of"], lambda alphabet: F.length(alphabet))
        digits = feistel.permute(chars["digit"], radices, F.lower(domain))
        return array_join(
            zip_with(
                chars["of"],
                digits,
                lambda alphabet, digit: substr(alphabet, digit + 1, lit(1)),
            ),
            "",
        )

    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(
        let(transform(split(local_part, ""), encode_char), permute_and_decode),
        lit("@"),
        domain,
    )


def _pseudonymise_ipv4(value: Column, feistel: FeistelNetwork) -> Column:
    return _replace_matches(
        value,
        r"\d+",
        feistel.permute(_extract_integers(value, r"\d+"), lit([256] * 4), lit("ipv4")),
    )


def _pseudonymise_date(value: Column, feistel: FeistelNetwork) -> Column:
    high_radix, low_radix = _DAY_RADICES

    def permute_date(day_offset: Column) -> Column:
        digits = feistel.permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
            lit("date"),
        )
        new_offset = let(
            digits, lambda permuted: permuted[0] * low_radix + permuted[1]
        ).cast("int")
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            date_add(lit(_BASE_DATE), new_offset),
        )

    def format_date(new_date: Column) -> Column:
        return coalesce(
            *(
                when(parsed.isNotNull(), date_format(new_date, fmt))
                for fmt, parsed in parsed_by_format.items()
            )
        )

    parsed_by_format = {fmt: try_to_date(value, fmt) for fmt in _DATE_FORMATS}
    return let(
        let(
            datediff(coalesce(*parsed_by_format.values()), lit(_BASE_DATE)),
            permute_date,
        ),
        format_date,
    )


def _pseudonymise_ssn(value: Column, feistel: FeistelNetwork) -> Column:
    def to_zero_based(parts: Column) -> Column:
        return array(
            parts[0] - 1 - (parts[0] > _UNISSUED_AREA).cast("int"),
            parts[1] - 1,
            parts[2] - 1,
        )

    def format_ssn(digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] + 1 >= _UNISSUED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    digits = let(_extract_integers(value, r"\d+"), to_zero_based)
    return let(feistel.permute(digits, lit(list(_SSN_RADICES)), lit("ssn")), format_ssn)


def _pseudonymise_iban(value: Column, feistel: FeistelNetwork) -> Column:
    def build_iban(bban: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(bban, country, lit("00")))
        return concat(country, format_string("%02d", check_digits), bban)

    country = left(value, lit(2))
    original_bban = substr(value, lit(5))
    permuted_bban = _replace_matches(
        original_bban,
        r"\d",
        _permute_decimals(_extract_integers(original_bban, r"\d"), feistel, country),
    )
    return when(
        _iban_remainder(concat(original_bban, left(value, lit(4)))) == 1,
        let(permuted_bban, build_iban),
    )


def _iban_remainder(text: Column) -> Column:
    """Return the numeric value of `text` modulo 97, with letters mapped to 10-35."""
    numbers = transform(
        regexp_extract_all(text, lit(r"\w"), 0),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _pseudonymise_phone(value: Column, feistel: FeistelNetwork) -> Column:
    prefix = regexp_extract(value, r"\A(?:\+[17]|\+\d\d|1(?=[ .-]))", 0)
    number = substr(value, F.length(prefix) + 1)
    return concat(
        prefix,
        _replace_matches(
            number,
            r"\d",
            _permute_decimals(_extract_integers(number, r"\d"), feistel, lit("phone")),
        ),
    )


def _pseudonymise_card(value: Column, feistel: FeistelNetwork) -> Column:
    def replace_digits(digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return array_append(
                payload, pmod(checksum - _luhn_checksum(array_append(payload, 0)), 10)
            )

        checksum = _luhn_checksum(digits)
        payload = _permute_decimals(
            F.slice(digits, 1, size(digits) - 1), feistel, concat(lit("card"), checksum)
        )
        return when(
            (checksum == 0) | (size(digits) == 16),
            _replace_matches(value, r"\d", let(payload, append_check_digit)),
        )

    return let(_extract_integers(value, r"\d"), replace_digits)


def _permute_decimals(digits: Column, feistel: FeistelNetwork, tweak: Column) -> Column:
    return feistel.permute(digits, array_repeat(lit(10), size(digits)), tweak)


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 when the check digit is valid."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        return (
            when(index_from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(digits), luhn_term)
    return aggregate(terms, lit(0).cast("bigint"), lambda acc, value: acc + value) % 10


@dataclass(frozen=True)
class _PiiType:
    """A PII type with its regex pattern and a pseudonym function that returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelNetwork], Column]


_EMAIL_PII_TYPE = _PiiType(
    "email",
    r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    _pseudonymise_email,
)
_NUMERIC_PII_TYPES = (
    _PiiType("ipv4", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ipv4),
    _PiiType(
        "date",
        rf"\d{{4}}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]\d{{4}}|{_MONTH} \d\d?, \d{{4}}|\d\d? {_MONTH} \d{{4}}",
        _pseudonymise_date,
    ),
    _PiiType("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymise_ssn),
    _PiiType("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_LAYOUTS})", _pseudonymise_iban),
    _PiiType(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        _pseudonymise_phone,
    ),
    _PiiType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
)

# A match must not be part of a longer word or a decimal number, but a date may be followed by a time.
_PII_CANDIDATE_PATTERN = (
    rf"(?<![0-9A-Za-z])(?:(?<!\p{{L}}){_EMAIL_PII_TYPE.pattern}"
    rf"|(?=[\d(+A-Z])(?<!\d\.)(?:{'|'.join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)})(?:(?![0-9A-Za-z]|\.\d)|(?=T\d)))"
)
