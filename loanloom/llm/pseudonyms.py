"""Format-preserving pseudonymization of PII: personal numbers, dates and addresses.

Each value is validated and ranked among all valid values of its format, and the rank is permuted with a secret key. A
pseudonym is therefore valid and the same length as the original. Equal values get the same pseudonym in every document,
distinct values never collide, and anyone with the key can restore them. No lookup table or shuffle is needed.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date
from math import prod
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from loanloom.llm.documents import temp_column_name
from loanloom.llm.feistel import Feistel

# The length of an IBAN by country.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

# The valid area, group and serial numbers of a US social security number.
_SSN_FIELD_RANGES = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10_000),
)

# The valid IPv4 octet values by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# The date field order by separator.
_DATE_FIELDS = {
    "-": ("year", "month", "day"),
    "/": ("month", "day", "year"),
    ".": ("day", "month", "year"),
}

_MATCH_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REPLACEMENT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_MATCH_TYPE)})


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace each valid card number, IBAN, social security number, phone number, IPv4 address, date and email address.

    Matches that fail validation, such as 16 digits with a wrong check digit, are left unchanged. Rows are processed
    independently, so ids and duplicate rows have no effect. A null text stays null and has no spans.

    Args:
        docs: Documents with a ``text`` column.
        key: A secret of 16 to 64 bytes. It is serialized with the tasks and never appears in a query plan.

    Returns:
        ``docs`` with pseudonymized ``text`` and a ``pii_spans`` column holding each pseudonym's ``kind`` and its
        ``start`` and ``end`` character offsets. An existing ``pii_spans`` column is overwritten.
    """
    return _replace_all(docs, Feistel(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo ``pseudonymize`` with the same key."""
    return _replace_all(docs, Feistel(key, inverse=True))


def replace_values(
    text: str, permute: Feistel
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its valid PII values permuted, and the (kind, start, end) span of each."""
    spans = []

    def replace_match(match: re.Match) -> str:
        pseudonym = _PII_FORMATS[match.lastgroup][1](match[0], permute)
        if pseudonym is None:
            return match[0]
        spans.append((match.lastgroup, *match.span()))
        return pseudonym

    return _CANDIDATE_RE.sub(replace_match, text), spans


def _replace_all(docs: DataFrame, permute: Feistel) -> DataFrame:
    def replace_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                (
                    replace_values(scalar.as_py(), permute)
                    if scalar.is_valid
                    else (None, [])
                )
                for scalar in texts
            ),
            _REPLACEMENT_TYPE,
        )

    # Every format contains a digit or "@", so texts with neither are not sent to the Python worker.
    text = col("text")
    result_col = temp_column_name(docs, "replaced")
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    replaced = docs.withColumn(
        result_col, arrow_udf(replace_batch, schema)(when(text.rlike("[0-9@]"), text))
    )
    columns = {
        "text": coalesce(col(result_col)["text"], text),
        "pii_spans": col(result_col)["spans"],
    }
    return replaced.withColumns(columns).drop(result_col)


def _permute_fields(
    values: Sequence, domains: Sequence[Sequence], permute: Feistel, tweak: str
) -> list | None:
    """Permute a tuple within the Cartesian product of ``domains``. Return None if a value is outside its domain."""
    if any(value not in domain for value, domain in zip(values, domains)):
        return None
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = permute(rank, prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _permute_digits(value: str, permute: Feistel, tweak: str) -> str:
    """Permute the digits of ``value`` as one number, leaving non-digit characters in place."""
    number = _extract_digits(value)
    permuted = iter(_permute_fields(number, [digits] * len(number), permute, tweak))
    return re.sub("[0-9]", lambda _: next(permuted), value)


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2)
        for index, digit in enumerate(reversed(_extract_digits(payload)))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _permute_card(value: str, permute: Feistel) -> str | None:
    """Permute a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    if _luhn_digit(value[:-1]) != value[-1]:
        return None
    payload = value[0] + _permute_digits(value[1:-1], permute, f"card {value[0]}")
    return payload + _luhn_digit(payload)


def _permute_iban(value: str, permute: Feistel) -> str | None:
    def with_check_digits(account: str) -> str:
        number = "".join(
            str(int(character, 36))
            for character in f"{account}{value[:2]}00"
            if character != " "
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{account}"

    if with_check_digits(value[4:]) != value:
        return None
    return with_check_digits(_permute_digits(value[4:], permute, f"iban {value[:2]}"))


def _permute_ssn(value: str, permute: Feistel) -> str | None:
    fields = _permute_fields(
        [int(field) for field in value.split("-")], _SSN_FIELD_RANGES, permute, "ssn"
    )
    return fields and "{:03}-{:02}-{:04}".format(*fields)


def _permute_phone(value: str, permute: Feistel) -> str | None:
    """Permute the digits after the country code, so a number gets the same pseudonym with or without the code."""
    country_code = re.match(r"\+[2-9][0-9]{0,2}(?![0-9])|\+[0-9]|", value)[0]
    if not 7 <= len(_extract_digits(value)) <= 15:
        return None
    return country_code + _permute_digits(value[len(country_code) :], permute, "phone")


def _permute_ipv4(value: str, permute: Feistel) -> str | None:
    parts = value.split(".")
    widths = [len(part) for part in parts]
    octets = _permute_fields(
        list(map(int, parts)),
        [_OCTET_RANGES[width] for width in widths],
        permute,
        f"ipv4 {widths}",
    )
    return octets and ".".join(map(str, octets))


def _permute_date(value: str, permute: Feistel) -> str | None:
    """Permute a date, mapping it to the same replacement date in every format."""
    separator = re.search("[^0-9]", value)[0]
    field_names = _DATE_FIELDS[separator]
    try:
        parsed_date = date(**dict(zip(field_names, map(int, value.split(separator)))))
    except ValueError:
        return None
    permuted = _permute_fields(
        [parsed_date.toordinal()], [_DATE_ORDINALS], permute, "date"
    )
    return permuted and separator.join(
        f"{getattr(date.fromordinal(*permuted), name):02}" for name in field_names
    )


def _permute_email(value: str, permute: Feistel) -> str:
    """Permute the letters and digits of the local part, preserving case, punctuation and the domain."""
    local_part, domain = value.split("@")
    characters = re.findall("[a-z0-9]", local_part.lower())
    alphabets = [
        digits if character in digits else ascii_lowercase for character in characters
    ]
    permuted = iter(
        _permute_fields(characters, alphabets, permute, f"email {domain.lower()}")
    )
    local_part = re.sub(
        "[A-Za-z0-9]",
        lambda m: next(permuted).upper() if m[0].isupper() else next(permuted),
        local_part,
    )
    return f"{local_part}@{domain}"


# Each format's regex and the function that validates and permutes a match. A regex depends only on properties that
# pseudonyms preserve, so the same spans match when a text is restored.
_PII_FORMATS: dict[str, tuple[str, Callable[[str, Feistel], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        "|".join(
            rf"{code}\d\d(?: ?[A-Z\d]){{{size - 4}}}"
            for code, size in _IBAN_LENGTHS.items()
        ),
        _permute_iban,
    ),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+1[ .-]?\d{3} ?\d{3} ?\d{4}"
        r"|\+[2-9]\d{6,14}|\+[2-9]\d{0,2}[ .-](?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){5,10}",
        _permute_phone,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "date": (r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}", _permute_date),
}

# A match must not be part of a longer word or number, though a time may follow it.
_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_FORMATS.items()
)
_CANDIDATE_RE = re.compile(
    rf"(?<!\w)(?<!\d[.-])(?:{_PII_PATTERN})(?:(?=T\d\d:)|(?!\w|[.-]\d))", re.ASCII
)
