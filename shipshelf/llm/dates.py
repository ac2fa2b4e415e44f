"""Parse and format dates that are numeric or use English, German, French or Spanish month names."""

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

# Month names by language.
ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
ABBREVIATED_MONTHS = [name[:3] for name in ENGLISH_MONTHS]


class DateFormat(NamedTuple):
    """A date's field order and separators. ``months`` holds the month names and is empty for numeric formats."""

    template: str
    months: Sequence[str] = ()

    def pattern(self, group_template: str = "(?:{part})") -> str:
        """Build a regex with each field wrapped in ``group_template``. The default works in both Java and Python."""
        field_patterns = {
            "day": "[0-9]{1,2}",
            "month": "|".join(self.months) or "[0-9]{1,2}",
            "year": "[0-9]{4}",
        }
        groups = {
            name: group_template.format(name=name, part=regex)
            for name, regex in field_patterns.items()
        }
        return self.template.replace(".", r"\.").format(**groups)


# Formats are tried in order; the first one that yields a valid calendar date is used.
DATE_FORMATS = (
    DateFormat("{year}-{month}-{day}"),
    DateFormat("{year}/{month}/{day}"),
    DateFormat("{day}.{month}.{year}"),
    DateFormat("{month}/{day}/{year}"),
    DateFormat("{day}/{month}/{year}"),
    DateFormat("{month}-{day}-{year}"),
    DateFormat("{day}-{month}-{year}"),
    DateFormat("{day} {month} {year}", ENGLISH_MONTHS),
    DateFormat("{day} {month} {year}", ABBREVIATED_MONTHS),
    DateFormat("{day}. {month} {year}", GERMAN_MONTHS),
    DateFormat("{day} {month} {year}", FRENCH_MONTHS),
    DateFormat("{day} de {month} de {year}", SPANISH_MONTHS),
    DateFormat("{month} {day}, {year}", ENGLISH_MONTHS),
    DateFormat("{month} {day}, {year}", ABBREVIATED_MONTHS),
)
# The lookahead skips the alternation for most words. The lookbehind avoids matching the end of a version number.
DATE_PATTERN = rf"(?=[0-9A-Z])(?<![0-9]\.)(?:{'|'.join(date_format.pattern() for date_format in DATE_FORMATS)})"


class ParsedDate(NamedTuple):
    """A parsed date with its original format and the zero-padding widths of its day and month."""

    day: date
    layout: DateFormat
    day_digits: int
    month_digits: int

    def __str__(self) -> str:
        month_names = self.layout.months
        day = str(self.day.day).zfill(self.day_digits)
        month = (
            month_names[self.day.month - 1]
            if month_names
            else str(self.day.month).zfill(self.month_digits)
        )
        return self.layout.template.format(day=day, month=month, year=self.day.year)


def parse_date(text: str) -> ParsedDate | None:
    """Parse all of ``text`` as a date, or return None. Numeric dates default to zero padding when it is ambiguous."""
    for date_format in DATE_FORMATS:
        if not (match := re.fullmatch(date_format.pattern("(?P<{name}>{part})"), text)):
            continue
        day, month, year = match.group("day", "month", "year")
        try:
            parsed = date(
                int(year),
                (
                    date_format.months.index(month) + 1
                    if date_format.months
                    else int(month)
                ),
                int(day),
            )
        except ValueError:
            continue
        is_padded = not date_format.months and len(day) == len(month) == 2
        return ParsedDate(
            parsed,
            date_format,
            *(2 if is_padded or field.startswith("0") else 1 for field in (day, month)),
        )
    return None
