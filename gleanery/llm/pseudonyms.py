"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each PII kind has a regex and a validity check. A valid value is ranked among all valid values of its format, the rank
is permuted with a key, and the result is written back in the original layout. As a result, a pseudonym passes the
same validation as the original, equal values stay linkable across documents and layouts without a lookup table,
distinct values never collide, and the mapping is reversible with the key.

Only dates can change length, because a date maps to the same day in every layout and is formatted accordingly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from ipaddress import IPv6Address
from math import prod
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gleanery.llm.feistel import KeyedPermutation
from gleanery.llm.frames import with_kernel_columns
from gleanery.llm.personal_formats import (
    UPPERCASE_RANGES,
    IBAN_LENGTHS,
    MONTHS,
    OTHER_PHONE_LENGTH,
    PHONE_LENGTHS,
)

# Dates outside this range are assumed not to relate to a living person.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_SHORT_MONTHS = tuple(name[:3] for name in MONTHS)
_MONTH = f"(?:{'|'.join(MONTHS + _SHORT_MONTHS)})"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US Social Security number.
_SSN_RANGES = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_COUNTRY_CODE_PATTERN = "|".join(
    codes.replace(" ", "|") for codes in PHONE_LENGTHS.values()
)


def _lowercase_letters(first: str, last: str) -> str:
    """Return the lowercase forms of the uppercase letters in a range that round-trip through case conversion."""
    chars = map(chr, range(ord(first), ord(last) + 1))
    return "".join(
        char.lower()
        for char in chars
        if char.isupper() and char.lower().upper() == char
    )


# Maps each letter and digit of an email address to the alphabet its replacement is drawn from.
_ALPHABETS = {
    char: alphabet
    for alphabet in (
        digits,
        *(_lowercase_letters(*bounds) for bounds in UPPERCASE_RANGES),
    )
    for char in alphabet
}
_LETTER_RANGES = "A-Za-zÀ-ÖØ-öø-ſ\u0300-\u036fΆ-ώЀ-џ"
_EMAIL_LOCAL_PART = rf"[{_LETTER_RANGES}\d][{_LETTER_RANGES}\w.%+-]{{0,63}}+@"


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise the PII in the full ``text`` and add an ``n_<kind>`` count column for each of ``PII_KINDS``.

    Rows are processed independently with no shuffle, so equal texts give equal results. Non-PII text is unchanged.
    Null text stays null with counts of 0. Added columns overwrite existing columns of the same name, and empty input
    returns an empty DataFrame.
    """
    return _rewrite_documents(docs, key, 1)


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``with_pseudonyms`` using the same key. Restored dates may differ in padding or field order."""
    return _rewrite_documents(docs, key, -1)


def _rewrite_documents(docs: DataFrame, key: str, step: int) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    cycle = KeyedPermutation(key.encode(), step)

    def rewrite_batch(texts: pa.Array) -> list:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        counts = np.zeros((len(texts), len(PII_KINDS)), np.int64)
        rewritten = []
        for row, text in zip(
            np.flatnonzero(candidate_mask), texts.filter(candidate_mask).to_pylist()
        ):
            text, counts[row] = rewrite_pii(text, cycle)
            rewritten.append(text)
        return [
            pc.replace_with_mask(
                texts, candidate_mask, pa.array(rewritten, texts.type)
            ),
            *counts.T,
        ]

    output_schema = ", ".join(
        ["text string", *(f"n_{kind} bigint" for kind in PII_KINDS)]
    )
    return with_kernel_columns(docs, "text", rewrite_batch, output_schema)


def rewrite_pii(text: str, cycle: KeyedPermutation) -> tuple[str, list[int]]:
    """Permute the valid PII values in a text and return the rewritten text with the count for each kind."""
    segments = []
    counts = dict.fromkeys(PII_KINDS, 0)
    last_end = 0
    for start in (
        candidate.start() for candidate in _PII_CANDIDATE_PATTERN.finditer(text)
    ):
        for kind, pattern, permute in _COMPILED_FORMATS if start >= last_end else ():
            if (match := pattern.match(text, start)) and (
                pseudonym := permute(match[0], cycle)
            ):
                segments += [text[last_end:start], pseudonym]
                counts[kind] += 1
                last_end = match.end()
                break
    return "".join([*segments, text[last_end:]]), list(counts.values())


def _permute_email(value: str, cycle: KeyedPermutation) -> str | None:
    """Permute letters and digits case-insensitively, preserving their case and the top-level domain."""
    normalised = [
        char.lower() if char.lower().upper() == char else char
        for char in value.rpartition(".")[0]
    ]
    permuted = _permute_parts(
        normalised, [_ALPHABETS.get(char, char) for char in normalised], cycle, "email"
    )
    recased = (
        new if old == lowered else new.upper()
        for old, lowered, new in zip(value, normalised, permuted)
    )
    return "".join(recased) + value[len(normalised) :]


def _permute_iban(value: str, cycle: KeyedPermutation) -> str | None:
    """Permute the account digits and recompute the check digits."""
    if value[2:4] != _iban_check_digits(value):
        return None
    account = _extract_digits(value[4:])
    permuted = value[:4] + _replace_digits(
        value[4:], _permute_parts(account, [digits] * len(account), cycle, "iban")
    )
    return value[:2] + _iban_check_digits(permuted) + permuted[4:] if account else None


def _iban_check_digits(value: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:2]
    )
    return f"{98 - int(number) * 100 % 97:02}"


def _permute_card_number(value: str, cycle: KeyedPermutation) -> str | None:
    """Permute a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    number = _extract_digits(value)
    if number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + "".join(
        _permute_parts(
            number[1:-1], [digits] * (len(number) - 2), cycle, f"card{number[0]}"
        )
    )
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _permute_nanp_phone(value: str, cycle: KeyedPermutation) -> str | None:
    """Permute a North American phone number, giving the same pseudonym with or without the country code.

    With a ``+1`` prefix, any ten digits are accepted as a phone number.
    """
    number = _extract_digits(value)[-10:]
    is_valid = _is_valid_nanp_number(number)
    if not is_valid and not value.startswith("+"):
        return None
    while True:
        number = f"{cycle(int(number), 10**10, 'phone'):010}"
        if _is_valid_nanp_number(number) == is_valid:
            return _replace_digits(value, _extract_digits(value)[:-10] + number)


def _is_valid_nanp_number(number: str) -> bool:
    """Check that neither the area code nor the exchange of a North American number starts with 0 or 1."""
    return number[0] > "1" and number[3] > "1"


def _permute_international_phone(value: str, cycle: KeyedPermutation) -> str | None:
    """Preserve the country code or trunk prefix and permute the rest, giving the same pseudonym after either."""
    prefix = re.match(
        rf"0|\+(?:{_COUNTRY_CODE_PATTERN}|\d{{3}})(?:[ .-]?\(0\))?", value
    )[0]
    number = _extract_digits(national_part := value[len(prefix) :])
    domains = ["0" if number[0] == "0" else digits[1:], *[digits] * (len(number) - 1)]
    return prefix + _replace_digits(
        national_part, _permute_parts(number, domains, cycle, "phone")
    )


def _permute_ssn(value: str, cycle: KeyedPermutation) -> str | None:
    parts = _permute_parts(
        [int(part) for part in value.split("-")], _SSN_RANGES, cycle, "ssn"
    )
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def _permute_ipv4(value: str, cycle: KeyedPermutation) -> str | None:
    octets = value.split(".")
    parts = _permute_parts(
        [int(octet) for octet in octets],
        [_OCTET_RANGES[len(octet)] for octet in octets],
        cycle,
        "ip",
    )
    return parts and ".".join(map(str, parts))


def _permute_ipv6(value: str, cycle: KeyedPermutation) -> str | None:
    """Permute all but the first group and any zero groups, preserving each group's number of significant digits."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    significant_digits = re.compile("[1-9a-f][0-9a-f]*", re.IGNORECASE)
    groups = significant_digits.findall(value[4:])
    domains = [range(16 ** (len(group) - 1), 16 ** len(group)) for group in groups]
    parts = iter(
        _permute_parts([int(group, 16) for group in groups], domains, cycle, "ipv6")
    )
    suffix = significant_digits.sub(
        lambda _: format(next(parts), "X" if value.isupper() else "x"), value[4:]
    )
    return value[:4] + suffix if groups else None


def _make_date_permuter(
    *field_orders: str,
) -> Callable[[str, KeyedPermutation], str | None]:
    """Build a permuter for numeric dates, parsed with the first of ``field_orders`` that yields a valid date.

    The pseudonym keeps that field order unless it would then parse as a different date. It is zero-padded unless the
    original was unpadded.
    """

    def permute(value: str, cycle: KeyedPermutation) -> str | None:
        order, rank = _parse_date(value, field_orders)
        if not order:
            return None
        rank, separator = (
            cycle(rank, len(_DATE_ORDINALS), "date"),
            re.search(r"\D", value)[0],
        )
        parts = dict(zip("ymd", date.fromordinal(_DATE_ORDINALS[rank]).timetuple()))
        width = min(map(len, value.split(separator)))
        candidates = (
            separator.join(f"{parts[part]:0{width}}" for part in output_order)
            for output_order in (order, field_orders[0])
        )
        return next(
            candidate
            for candidate in candidates
            if _parse_date(candidate, field_orders)[1] == rank
        )

    return permute


def _permute_textual_date(value: str, cycle: KeyedPermutation) -> str | None:
    """Permute a date with a month name, matching the original's abbreviation, padding and use of an ordinal suffix."""
    month_name, (day, year) = re.search(_MONTH, value)[0], re.findall("[0-9]+", value)
    is_short_format = "-" in value or "." in value
    month_names = (
        MONTHS
        if month_name in MONTHS
        and not (is_short_format and month_name in _SHORT_MONTHS)
        else _SHORT_MONTHS
    )
    order, rank = _parse_date(
        f"{year}-{month_names.index(month_name) + 1}-{day}", ["ymd"]
    )
    if not order:
        return None
    new_date = date.fromordinal(
        _DATE_ORDINALS[cycle(rank, len(_DATE_ORDINALS), "date")]
    )
    replacements = {
        "year": str(new_date.year),
        "day": str(new_date.day).zfill(
            len(day) if day[0] == "0" or "-" in value else 1
        ),
        "month": month_names[new_date.month - 1],
        "ordinal": {
            1: "st",
            2: "nd",
            3: "rd",
            21: "st",
            22: "nd",
            23: "rd",
            31: "st",
        }.get(new_date.day, "th"),
    }
    field_pattern = rf"(?P<year>\d{{4}})|(?P<day>\d+)|(?P<month>{_MONTH})|(?P<ordinal>(?<=\d)[a-z]{{2}})"
    return re.sub(field_pattern, lambda match: replacements[match.lastgroup], value)


def _parse_date(
    value: str, field_orders: Sequence[str]
) -> tuple[str, int] | tuple[None, None]:
    for order in field_orders:
        parts = dict(zip(order, map(int, re.findall("[0-9]+", value))))
        with suppress(ValueError):
            return order, _DATE_ORDINALS.index(
                date(parts["y"], parts["m"], parts["d"]).toordinal()
            )
    return None, None


def _permute_parts(
    parts: Sequence, domains: Sequence[Sequence], cycle: KeyedPermutation, tweak: str
) -> list | None:
    """Permute the mixed-radix rank of ``parts`` over ``domains``. Return None if any part is outside its domain."""
    rank = 0
    for part, domain in zip(parts, domains):
        if part not in domain:
            return None
        rank = rank * len(domain) + domain.index(part)
    rank = cycle(rank, prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(template: str, new_digits: Sequence[str]) -> str:
    digit_iter = iter(new_digits)
    return "".join(next(digit_iter) if char in digits else char for char in template)


def _iban_pattern(countries: str, length: int) -> str:
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"


def _phone_pattern(codes: str, length: int) -> str:
    """Build a phone regex that stops after the digit group reaching the usual length, to exclude adjacent numbers."""
    return rf"\+(?:{codes.replace(' ', '|')})(?:[ .-]?\(0\))?(?:[ .-]?\(?\d\)?){{5,{length - 1}}}[ .-]?\d{{1,4}}"


# PII formats as (kind, regex, permuter). If several match at the same position, the first valid one is used.
_PII_FORMATS = (
    (
        "email",
        rf"{_EMAIL_LOCAL_PART}(?:[{_LETTER_RANGES}\d-]{{1,63}}\.){{1,8}}[{_LETTER_RANGES}]{{2,24}}",
        _permute_email,
    ),
    (
        "iban",
        "|".join(
            _iban_pattern(countries, length)
            for length, countries in IBAN_LENGTHS.items()
        ),
        _permute_iban,
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _permute_iban,
    ),
    ("card", r"[2-6]\d{12,18}", _permute_card_number),
    (
        "card",
        r"[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _permute_card_number,
    ),
    (
        "phone",
        r"\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _permute_nanp_phone,
    ),
    (
        "phone",
        "|".join(
            _phone_pattern(codes, length) for length, codes in PHONE_LENGTHS.items()
        ),
        _permute_international_phone,
    ),
    (
        "phone",
        _phone_pattern(rf"(?!{_COUNTRY_CODE_PATTERN})[2-9]\d\d", OTHER_PHONE_LENGTH),
        _permute_international_phone,
    ),
    (
        "phone",
        r"0[1-9](?:\d \d{4} \d{4}|\d\d \d{3} \d{4}|\d{3} \d{6}|(?:[ .]\d\d){4})",
        _permute_international_phone,
    ),
    ("ssn", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    ("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    (
        "ip_address",
        r"[23Ff][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?",
        _permute_ipv6,
    ),
    ("date", r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", _make_date_permuter("ymd")),
    ("date", r"\d\d?\.\d\d?\.\d{4}|\d\d-\d\d-\d{4}", _make_date_permuter("dmy", "mdy")),
    ("date", r"\d\d?/\d\d?/\d{4}", _make_date_permuter("mdy", "dmy")),
    (
        "date",
        rf"{_DAY}(?: of)?[ -]{_MONTH}[.,]?[ -]\d{{4}}|{_MONTH}\.? {_DAY},? \d{{4}}",
        _permute_textual_date,
    ),
)
# A match must not be part of a longer word or dotted number. A date may be followed by a time component.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"

PII_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _PII_FORMATS))
_COMPILED_FORMATS = [
    (kind, re.compile(f"(?:{pattern}){_AFTER}", re.ASCII), permute)
    for kind, pattern, permute in _PII_FORMATS
]
_PII_CANDIDATE_PATTERN = re.compile(
    rf"{_BEFORE}(?=[\d+(]|[A-Z]{{2}}\d|[A-Z][a-z]{{2,8}}+\.? \d|[Ff]...:|{_EMAIL_LOCAL_PART})",
    re.ASCII,
)
