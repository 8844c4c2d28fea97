"""Patterns, validation and format-preserving permutations for each kind of PII.

Values are normalized before they are permuted, and the original formatting is then restored. A card
number therefore gets the same pseudonym whether it is written with spaces or dashes.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta
from string import ascii_lowercase, digits
from typing import NamedTuple

from farehouse.llm.feistel import Permutation, permute_characters

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# One- and two-digit country calling codes. All others have three digits.
_SHORT_COUNTRY_CODE = re.compile(
    "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


@dataclass(frozen=True)
class Cipher:
    """A keyed, format-preserving cipher. Negate ``places`` to decrypt."""

    key: bytes = field(repr=False)
    places: int = 1

    def number(self, tweak: str, value: int, domain_size: int) -> int:
        return Permutation(self.key, tweak, domain_size).shift(value, self.places)

    def characters(self, tweak: str, text: str) -> str:
        """Permute text, mapping digits to digits and lowercase letters to lowercase letters."""
        return permute_characters(
            self.key, tweak, text, (digits, ascii_lowercase), self.places
        )


def _pseudonymize_email(cipher: Cipher, match: re.Match) -> str:
    """Pseudonymize an email, preserving the top-level domain and mapping hosts consistently."""
    user, host, tld = (part.lower() for part in match.groups())
    new_host = cipher.characters("host", host)
    # Use a per-host tweak. Sorting the two hosts makes it the same for encryption and decryption.
    new_user = cipher.characters(
        " ".join(["user", *sorted([host, new_host]), tld]), user
    )
    return _restore_formatting(match[0], _strip_formatting(new_user + new_host + tld))


def _pseudonymize_iban(cipher: Cipher, match: re.Match) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits.

    A short word after a space-separated IBAN can match as its last group, so trailing groups are
    dropped until the remainder validates.
    """
    candidate = match[0]
    while len(value := _strip_formatting(candidate)) >= 15:
        country = value[:2]
        check_digits = value[2:4]
        account = value[4:]
        if check_digits == _iban_check_digits(country, account):
            account = cipher.characters(f"iban {country}", account)
            pseudonym = _restore_formatting(
                candidate, country + _iban_check_digits(country, account) + account
            )
            return pseudonym + match[0][len(candidate) :]
        candidate = candidate.rpartition(" ")[0]
    return None


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _pseudonymize_card(cipher: Cipher, match: re.Match) -> str | None:
    value = _strip_formatting(match[0])
    if value[-1] != _luhn_digit(value[:-1]):
        return None
    payload = cipher.characters("card", value[:-1])
    return _restore_formatting(match[0], payload + _luhn_digit(payload))


def _luhn_digit(payload: str) -> str:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(sum(doubled) + sum(map(int, payload[-2::-2]))) % 10)


def _pseudonymize_ssn(cipher: Cipher, match: re.Match) -> str | None:
    def is_valid_ssn(value: str) -> bool:
        area = int(value[:3])
        group = int(value[3:5])
        serial = int(value[5:])
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid_ssn(value := _strip_formatting(match[0])):
        return None
    value = cipher.characters("ssn", value)
    while not is_valid_ssn(value):
        value = cipher.characters("ssn", value)
    return _restore_formatting(match[0], value)


def _pseudonymize_north_american_phone(cipher: Cipher, match: re.Match) -> str:
    """Permute the ten-digit national number, preserving the country code if present."""
    value = _strip_formatting(match[0])
    return _restore_formatting(
        match[0], value[:-10] + cipher.characters("phone 1", value[-10:])
    )


def _pseudonymize_international_phone(cipher: Cipher, match: re.Match) -> str:
    value = _strip_formatting(match[0])
    country_code = (
        code_match[0] if (code_match := _SHORT_COUNTRY_CODE.match(value)) else value[:3]
    )
    national_number = cipher.characters(
        f"phone {country_code}", value.removeprefix(country_code)
    )
    return _restore_formatting(match[0], country_code + national_number)


def _pseudonymize_ipv4(cipher: Cipher, match: re.Match) -> str | None:
    """Permute the address as a single value, preserving the digit count of each octet."""
    rank, domain_size = 0, 1
    for octet in match.groups():
        values = _OCTET_RANGES[len(octet)]
        if int(octet) not in values:
            return None
        rank = rank * len(values) + values.index(int(octet))
        domain_size = domain_size * len(values)
    rank = cipher.number("ipv4", rank, domain_size)
    octets = []
    for octet in reversed(match.groups()):
        rank, index = divmod(rank, len(_OCTET_RANGES[len(octet)]))
        octets.append(str(_OCTET_RANGES[len(octet)][index]))
    return ".".join(reversed(octets))


def _pseudonymize_date(cipher: Cipher, match: re.Match) -> str | None:
    """Permute a date within the range ``FIRST_DATE`` to ``LAST_DATE``, preserving its format."""
    month = match["month"]
    try:
        month_num = (
            int(month)
            if month.isdigit()
            else [m[:3] for m in _MONTHS].index(month[:3]) + 1
        )
        value = date(int(match["year"]), month_num, int(match["day"]))
    except ValueError:
        return None
    if not FIRST_DATE <= value <= LAST_DATE:
        return None
    day_offset = cipher.number(
        "date", (value - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1
    )
    value = FIRST_DATE + timedelta(day_offset)

    is_zero_padded = len(match["day"]) == len(month) == 2 or match["day"].startswith(
        "0"
    )
    width = 2 if is_zero_padded else 1
    month_name = _MONTHS[value.month - 1][: None if month in _MONTHS else 3]
    parts = {
        "year": str(value.year),
        "month": f"{value.month:0{width}d}" if month.isdigit() else month_name,
        "day": f"{value.day:0{width}d}",
    }
    ordered_parts = (parts[part] for part in sorted(parts, key=match.start))
    return re.sub(r"\w+", lambda _: next(ordered_parts), match[0])


def _strip_formatting(formatted: str) -> str:
    return "".join(filter(str.isalnum, formatted)).lower()


def _restore_formatting(original: str, value: str) -> str:
    """Apply the separators and capitalization of ``original`` to a normalized value."""
    chars = iter(value)
    formatted = (next(chars) if old.isalnum() else old for old in original)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(original, formatted)
    )


class Format(NamedTuple):
    """One text format for a kind of PII. ``replace`` returns None if a match fails validation."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[Cipher, re.Match], str | None]


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern so it cannot match inside a longer word, decimal or dotted number."""
    return re.compile(
        rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})(?![A-Za-z0-9]|\.\d)", re.ASCII
    )


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS + [name[:3] for name in _MONTHS])})"
_EMAIL_PATTERN = (
    r"([A-Za-z0-9._%+\-À-ÖØ-öø-ÿ]{1,64}+)@([A-Za-z0-9.-]{1,200})\.([A-Za-z]{2,24})"
)
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
)
_CARD_PATTERN = r"(?<!\+)\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"

FORMATS = (
    Format("email", re.compile(_EMAIL_PATTERN), _pseudonymize_email),
    Format(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    Format(
        "ipv4",
        _compile_with_boundaries(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})"),
        _pseudonymize_ipv4,
    ),
    Format(
        "phone",
        _compile_with_boundaries(_NORTH_AMERICAN_PHONE_PATTERN),
        _pseudonymize_north_american_phone,
    ),
    Format("card", _compile_with_boundaries(_CARD_PATTERN), _pseudonymize_card),
    Format("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    Format(
        "date",
        _compile_with_boundaries(rf"{_YEAR}(?P<by>[-/]){_MONTH}(?P=by){_DAY}"),
        _pseudonymize_date,
    ),
    Format(
        "date",
        re.compile(rf"(?<!\d){_YEAR}-{_MONTH}-{_DAY}(?=T\d\d)", re.ASCII),
        _pseudonymize_date,
    ),
    Format(
        "date",
        _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"),
        _pseudonymize_date,
    ),
    Format(
        "date",
        _compile_with_boundaries(rf"{_DAY}(?P<by>[-./]){_MONTH}(?P=by){_YEAR}"),
        _pseudonymize_date,
    ),
    Format(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    Format(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _pseudonymize_date,
    ),
    Format(
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}"),
        _pseudonymize_international_phone,
    ),
)
