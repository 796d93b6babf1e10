"""Format-preserving pseudonymisation of personal data (PII), using only native Spark expressions.

Candidates are matched by regex, then validated with checksum, range or calendar checks. Each valid value
is encoded as mixed-radix digits, permuted under a secret key and decoded to another valid value.
The mapping is deterministic and one-to-one, so pseudonyms are consistent across documents without a lookup
table or a shuffle. Anyone with the key can reverse it.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.columns import nest_row, let, named_struct, unnest_row
from sheetmill.llm.feistel import FeistelCipher, digit

# The years 1900 to 2100 have 142 * 517 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (142, 517)

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MMMM": f"(?:{_MONTHS})",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "d": r"\d\d?",
}

# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the check digits.
_IBAN_COUNTRIES_BY_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex pattern, validator and permutation function."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    permute: Callable[[Column, FeistelCipher], Column]


def _permute_characters(text: Column, cipher: FeistelCipher, domain: str) -> Column:
    """Permute ASCII digits and letters, preserving character class and case. Other characters are unchanged."""

    def get_alphabet(code: Column) -> Column:
        """Return the first code point and the size of the character's alphabet."""
        ranges = ("09", "AZ", "az")
        cases = [
            F.when(
                code.between(ord(lo), ord(hi)),
                digit(F.lit(ord(lo)), ord(hi) - ord(lo) + 1),
            )
            for lo, hi in ranges
        ]
        return F.coalesce(*cases, digit(code, 1))

    def permute_codes(codes: Column, alphabets: Column) -> Column:
        digits = F.zip_with(
            codes,
            alphabets,
            lambda code, alphabet: digit(code - alphabet.value, alphabet.radix),
        )
        return F.zip_with(
            cipher.permute(domain, digits),
            alphabets,
            lambda offset, alphabet: F.char(alphabet.value + offset),
        )

    def to_permuted_text(codes: Column) -> Column:
        return let(
            F.transform(codes, get_alphabet),
            lambda alphabets: F.array_join(permute_codes(codes, alphabets), ""),
        )

    return let(
        F.transform(F.split(text, ""), lambda character: F.ascii(character)),
        to_permuted_text,
    )


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Z]", "")


def _map_preserving_separators(
    value: Column, transform: Callable[[Column], Column]
) -> Column:
    """Strip separators, apply ``transform`` and reinsert them, so a number maps consistently however it is formatted."""
    characters = F.split(let(_strip_separators(value), transform), "")
    return F.array_join(
        F.zip_with(
            F.split(value, "[0-9A-Z]"),
            characters,
            lambda sep, char: F.concat_ws("", sep, char),
        ),
        "",
    )


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(character: Column, position: Column) -> Column:
        doubled = F.translate(character, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(character).cast("int")

    return F.aggregate(
        F.transform(F.split(F.reverse(number), ""), weight_digit),
        F.lit(0),
        lambda acc, x: (acc + x) % 10,
    )


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def permute_number(number: Column) -> Column:
        account = _permute_characters(
            F.substring(number, 2, F.length(number) - 2), cipher, "card"
        )
        return let(F.concat(F.substring(number, 1, 1), account), with_check_digit)

    def with_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    return _map_preserving_separators(value, permute_number)


def _iban_pattern() -> str:
    """Build the IBAN regex. If a spaced IBAN ends in a full group, only its country's length excludes a trailing number."""
    group = "(?: [A-Z0-9]{4})"
    full_groups = "|".join(
        rf"(?<=(?:{codes})\d\d){group}{{{n}}}"
        for n, codes in _IBAN_COUNTRIES_BY_GROUPS.items()
    )
    return rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|{full_groups}|{group}{{2,7}}(?: [A-Z0-9]{{1,3}})?)"


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(
        F.split(F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4)), ""),
        F.lit(0),
        update_remainder,
    )


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    country = F.substring(value, 1, 2)

    def with_check_digits(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.format_string("%s%02d%s", country, check_digits, account)

    def permute_account(iban: Column) -> Column:
        return let(
            _permute_characters(F.substr(iban, F.lit(5)), cipher, "iban"),
            with_check_digits,
        )

    return _map_preserving_separators(value, permute_account)


def _permute_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the last ten digits, always preserving the first digit after a plus sign."""

    def permute_number(number: Column) -> Column:
        prefix_length = F.greatest(
            F.length(number) - 10, value.startswith("+").cast("int")
        )
        return F.concat(
            F.left(number, prefix_length),
            _permute_characters(F.substr(number, prefix_length + 1), cipher, "phone"),
        )

    return _map_preserving_separators(value, permute_number)


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    digits = F.array(
        digit(area - 1 - (area > 666).cast("int"), 898),
        digit(group - 1, 99),
        digit(serial - 1, 9999),
    )

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    return let(cipher.permute("ssn", digits), format_ssn)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.cast("int") <= 255) & ~octet.rlike(r"^0\d"),
    )


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(octet: Column, *choices: int) -> Column:
        return F.element_at(F.lit(list(choices)), F.length(octet))

    octets = F.split(value, r"\.")
    digits = F.transform(
        octets,
        lambda o: digit(
            o.cast("int") - select_by_width(o, 0, 10, 100),
            select_by_width(o, 10, 90, 156),
        ),
    )
    permuted = F.zip_with(
        cipher.permute("ipv4", digits),
        octets,
        lambda offset, o: offset + select_by_width(o, 0, 10, 100),
    )
    return F.array_join(permuted.cast("array<string>"), ".")


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an email address, preserving punctuation and the top-level domain."""
    tld = F.substring_index(value, ".", -1)
    return F.concat(
        _permute_characters(
            F.left(value, F.length(value) - F.length(tld)), cipher, "email"
        ),
        tld,
    )


def dates(layout: str) -> PiiFormat:
    """Build the PII format for dates from 1900 to 2100 in a ``layout`` of yyyy, MMMM, MM, dd and d fields.

    A date maps to the same replacement date in every layout.
    """
    min_date, (high_radix, low_radix) = F.lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def is_valid(value: Column) -> Column:
        parsed = F.try_to_date(value, layout)
        return F.datediff(parsed, min_date).between(0, high_radix * low_radix - 1) & (
            F.date_format(parsed, layout) == value
        )

    def permute(value: Column, cipher: FeistelCipher) -> Column:
        day_offset = F.datediff(F.try_to_date(value, layout), min_date)
        permuted = cipher.permute(
            "date",
            F.array(
                digit(F.floor(day_offset / low_radix), high_radix),
                digit(day_offset % low_radix, low_radix),
            ),
        )
        return let(
            permuted,
            lambda digits: F.date_format(
                F.date_add(min_date, digits[0] * low_radix + digits[1]), layout
            ),
        )

    pattern = "".join(
        _DATE_FIELDS[token] if token.isalpha() else re.escape(token)
        for token in re.split(r"(\w+)", layout)
    )
    return PiiFormat("date", pattern, is_valid, permute)


def standard_formats(*, day_first: bool = False) -> list[PiiFormat]:
    """Return the formats for emails, IBANs, payment cards, US SSNs, IPv4 addresses, phone numbers and dates.

    If ``day_first`` is set, slash-separated dates are parsed as dd/MM/yyyy instead of MM/dd/yyyy.
    """
    email = r"(?<![._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
    card = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    phone = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+[1-9](?:[ -]?\d){7,14}"
    layouts = (
        "yyyy-MM-dd",
        "dd.MM.yyyy",
        "dd/MM/yyyy" if day_first else "MM/dd/yyyy",
        "MMMM d, yyyy",
        "d MMMM yyyy",
    )
    return [
        PiiFormat("email", email, lambda value: F.lit(True), _permute_email),
        PiiFormat(
            "iban",
            _iban_pattern(),
            lambda value: _iban_remainder(_strip_separators(value)) == 1,
            _permute_iban,
        ),
        PiiFormat(
            "card",
            card,
            lambda value: _luhn_remainder(_strip_separators(value)) == 0,
            _permute_card,
        ),
        PiiFormat(
            "ssn",
            r"\d{3}-\d\d-\d{4}",
            lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
            _permute_ssn,
        ),
        PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _is_ipv4, _permute_ipv4),
        PiiFormat("phone", phone, lambda value: F.lit(True), _permute_phone),
        *map(dates, layouts),
    ]


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] | None = None
) -> DataFrame:
    """Replace valid PII values in ``text`` with pseudonyms, and list their types in order in ``replaced``.

    Values that fail validation, or are part of a longer word or decimal number, are left unchanged. Only the
    date part of an ISO timestamp is replaced. Keys derived from ``key`` appear in the query plan, so treat
    plans and event logs as being as sensitive as the key.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Null or
    empty text is returned unchanged, with an empty list. Other columns are kept; ``replaced`` is overwritten.
    """
    return _rewrite(docs, FeistelCipher(key), formats or standard_formats())


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] | None = None
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and formats."""
    return _rewrite(
        docs, FeistelCipher(key, inverse=True), formats or standard_formats()
    )


def _rewrite(
    docs: DataFrame, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    alternatives = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    pii_pattern = rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{alternatives})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:\d\d))"

    def try_replace(fmt: PiiFormat, value: Column) -> Column:
        replaced = named_struct(kind=F.lit(fmt.kind), value=fmt.permute(value, cipher))
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), replaced)
        )

    def replace_match(value: Column) -> Column:
        unchanged = named_struct(kind=F.lit(None).cast("string"), value=value)
        return F.coalesce(*(try_replace(fmt, value) for fmt in formats), unchanged)

    with_replacements = nest_row(
        docs,
        outcomes=F.transform(
            F.regexp_extract_all("text", F.lit(pii_pattern), 0), replace_match
        ),
    )
    text = F.col("row.text")
    replacements = F.col("outcomes")
    interleaved = F.zip_with(
        F.split(text, pii_pattern),
        replacements.value,
        lambda prefix, value: F.concat_ws("", prefix, value),
    )
    return unnest_row(
        with_replacements,
        text=F.when(F.size(replacements) > 0, F.array_join(interleaved, "")).otherwise(
            text
        ),
        replaced=F.coalesce(F.array_compact(replacements.kind), F.array()),
    )
