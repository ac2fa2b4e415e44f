"""Detection patterns, validation and format-preserving pseudonymization for each type of PII.

Each format's function takes a string matching its pattern and a ``ShiftFn``. It returns another valid value in the
same format, or None if the input fails validation.
"""

import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from ipaddress import IPv6Address

from shipshelf.llm import dates

# ``shift(tweak, size, number)`` applies a permutation of ``range(size)`` to ``number``.
ShiftFn = Callable[[str, int, int], int]

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Matches the next digit of a phone number, unless it starts a date, an IPv4 address or a decimal amount.
_PHONE_DIGIT = rf"(?:(?:-| (?!{dates.DATE_PATTERN}|[0-9]{{1,3}}\.[0-9]))?[0-9])"
# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the first. The count
# is the only way to distinguish the last group from a trailing word such as a currency code.
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_FULL_IBAN = "|".join(
    rf"(?:{codes})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{n}}}"
    for n, codes in _FULL_IBAN_GROUPS.items()
)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def email(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize the local part of an email address, preserving punctuation and the domain."""
    local_part, _, domain = value.partition("@")
    characters = _strip_non_alphanumeric(local_part)
    if not characters:
        return None
    return f"{_restore_format(_shift_characters(characters, f'email {domain.lower()}', shift), local_part)}@{domain}"


def bank_account(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    characters = _strip_non_alphanumeric(value)
    country = characters[:2]
    check_digits = characters[2:4]
    account = characters[4:]
    if len(characters) < 15 or check_digits != _iban_check_digits(country, account):
        return None
    account = _shift_characters(account, f"account {country}", shift)
    return _restore_format(
        country + _iban_check_digits(country, account) + account, value
    )


def card(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize a card number and recompute its Luhn digit. Keep the first digit, or two if it could start a year."""
    digits = _strip_non_alphanumeric(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    network_prefix = digits[: 2 if digits[0] in "12" else 1]
    digits = network_prefix + _shift_characters(
        digits[len(network_prefix) : -1], f"card {network_prefix}", shift
    )
    return _restore_format(digits + _luhn_check_digit(digits), value)


def address(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    parts = value.split(".")
    octets = list(map(int, parts))
    choices = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if not all(octet in allowed for octet, allowed in zip(octets, choices)):
        return None
    return ".".join(
        map(
            str,
            _shift_parts(octets, choices, f"address {list(map(len, parts))}", shift),
        )
    )


def long_address(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize an IPv6 address, preserving its first group, letter positions and zero compression."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    prefix = value[:4]
    digits = _strip_non_alphanumeric(value[4:])
    choices = [
        string.digits if digit.isdigit() else "abcdef" if digit.islower() else "ABCDEF"
        for digit in digits
    ]
    return _restore_format(
        prefix
        + "".join(_shift_parts(digits, choices, f"address {prefix.lower()}", shift)),
        value,
    )


def social_security(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize a US Social Security number, excluding area, group and serial values that are never issued."""
    parts = list(map(int, value.split("-")))
    if not all(part in allowed for part, allowed in zip(parts, _SOCIAL_SECURITY_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *_shift_parts(parts, _SOCIAL_SECURITY_PARTS, "social security", shift)
    )


def day(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize a date consistently across all languages and nearly all formats.

    The exceptions are day/month/year and day-month-year, which skip dates that would be parsed as month-first.
    """
    parsed = dates.parse_date(value)
    if parsed is None or not FIRST_DAY <= parsed.day <= LAST_DAY:
        return None
    while True:
        day_offset = shift(
            "day", (LAST_DAY - FIRST_DAY).days + 1, (parsed.day - FIRST_DAY).days
        )
        parsed = parsed._replace(day=FIRST_DAY + timedelta(day_offset))
        if dates.parse_date(str(parsed)).layout.template == parsed.layout.template:
            return str(parsed)


def phone(value: str, shift: ShiftFn) -> str | None:
    """Pseudonymize a phone number of 8 to 15 digits, preserving any one- or two-digit region prefix and "(0)"."""
    value = value.replace("(0)", "()")
    digits = _strip_non_alphanumeric(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = 0 if not value.startswith("+") else 1 if digits[0] in "17" else 2
    return _restore_format(
        digits[:prefix_len] + _shift_characters(digits[prefix_len:], "phone", shift),
        value,
    ).replace("()", "(0)")


# PII type -> (regex, pseudonymization function), in match priority order. Each regex works in both Java and Python.
FORMATS = {
    "email": (r"[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", email),
    "bank_account": (
        rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{_FULL_IBAN}"
        r"|[A-Z0-9]{15,34}|[A-Z0-9]{4}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        bank_account,
    ),
    "card": (
        r"[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        r"|(?!(?:19|20)[0-9]{2}(?:[ -][0-9]{4}){4})[0-9]{4}(?:[ -][0-9]{4}){3}",
        card,
    ),
    "address": (r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])", address),
    "long_address": (
        r"(?:[23][0-9A-Fa-f]{3}|fe80|FE80)(?:::?[0-9A-Fa-f]{1,4}){1,7}(?!\.[0-9])",
        long_address,
    ),
    "social_security": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", social_security),
    "date": (dates.DATE_PATTERN, day),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        rf"|\+[1-9][0-9]{{0,2}} ?(?:\(0\){_PHONE_DIGIT}{{5,12}}|\([0-9]{{2,4}}\){_PHONE_DIGIT}{{5,8}})"
        rf"|\+[1-9]{_PHONE_DIGIT}{{7,14}}",
        phone,
    ),
}


def _shift_parts(
    parts: Sequence, choices: Sequence[Sequence], tweak: str, shift: ShiftFn
) -> list:
    """Encode ``parts`` as a mixed-radix integer over their ``choices``, apply ``shift``, and decode the result."""
    encoded = 0
    for part, allowed in zip(parts, choices):
        encoded = encoded * len(allowed) + allowed.index(part)
    encoded = shift(tweak, math.prod(map(len, choices)), encoded)
    shifted = []
    for allowed in reversed(choices):
        encoded, index = divmod(encoded, len(allowed))
        shifted.append(allowed[index])
    return shifted[::-1]


def _shift_characters(characters: str, tweak: str, shift: ShiftFn) -> str:
    return "".join(
        _shift_parts(characters, list(map(_alphabet_for, characters)), tweak, shift)
    )


def _alphabet_for(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block as ``character``."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(character)
    )


def _strip_non_alphanumeric(value: str) -> str:
    return re.sub(r"[\W_]", "", value)


def _restore_format(characters: str, template: str) -> str:
    """Replace the letters and digits in ``template`` with ``characters``, in order."""
    replacements = iter(characters)
    return re.sub(r"[^\W_]", lambda _: next(replacements), template)


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02d}"
