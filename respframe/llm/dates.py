"""Detection and format-preserving pseudonymization of calendar dates in text."""

import re
from datetime import date

from respframe.llm.feistel import Permuter

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(_MONTHS, 1)
    for spelling in (name, name[:3])
}
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()

_MONTH = f"(?:{'|'.join(_MONTH_NUMBERS)})"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_FIELD_PATTERN = re.compile(rf"\d{{4}}|{_DAY}|{_MONTH}")
DATE_PATTERN = "|".join(
    [
        r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?(?:(?=T\d\d:)|\b)",
        r"\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-)\d{4}\b",
        rf"{_DAY}(?: of |[ /-]){_MONTH}(?:[.,]? |[/-])\d{{4}}\b",
        rf"{_MONTH}\.? {_DAY},? \d{{4}}\b",
    ]
)


def _number(field: str) -> int:
    return _MONTH_NUMBERS.get(field) or int(field if field.isdigit() else field[:-2])


def _format_like(field: str, number: int, is_padded: bool) -> str:
    if field in _MONTH_NUMBERS:
        return _MONTHS[number - 1][: None if field in _MONTHS else 3]
    if not field.isdigit():
        return f"{number}{_ORDINAL_SUFFIXES.get(number, 'th')}"
    return f"{number:02}" if is_padded else str(number)


def _infer_field_units(
    value: str, fields: list[str], day_first: bool
) -> tuple[str, str, str]:
    """Infer the order of year, month and day. `day_first` applies only to ambiguous slash-separated dates."""
    first, second, _ = fields
    if first in _MONTH_NUMBERS:
        day_first = False
    elif first.isdigit() and len(first) == 4:
        return "year", "month", "day"
    elif second in _MONTH_NUMBERS or int(first) > 12:
        day_first = True
    else:
        day_first = int(second) <= 12 and (day_first or "/" not in value)
    return ("day", "month", "year") if day_first else ("month", "day", "year")


def _permute_date(permuter: Permuter, original: date) -> date:
    """Permute a date. Days after the 12th map to days after the 12th, so an unambiguous field order stays that way."""
    permuted = original
    while True:
        offset = permuter.number(
            permuted.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date"
        )
        permuted = date.fromordinal(_FIRST_DAY + offset)
        if (permuted.day > 12) == (original.day > 12):
            return permuted


def date_pseudonym(permuter: Permuter, value: str, day_first: bool) -> str | None:
    """Pseudonymize a `DATE_PATTERN` match, keeping its format. Return None unless it is a valid date in 1900-2099."""
    fields = _FIELD_PATTERN.findall(value)
    units = _infer_field_units(value, fields, day_first)
    try:
        parsed = date(**dict(zip(units, map(_number, fields))))
    except ValueError:
        return None
    if not _FIRST_DAY <= parsed.toordinal() <= _LAST_DAY:
        return None
    permuted = _permute_date(permuter, parsed)
    is_padded = any(field[0] == "0" for field in fields) or (
        " " not in value and min(map(len, fields)) > 1
    )
    formatted_fields = (
        _format_like(field, getattr(permuted, unit), is_padded)
        for field, unit in zip(fields, units)
    )
    return _FIELD_PATTERN.sub(lambda _: next(formatted_fields), value)
