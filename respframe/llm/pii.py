"""Format-preserving pseudonymisation of personally identifiable information (PII).

Candidates are matched by regex and validated by check digit, range or calendar. Each is then mapped through a keyed
permutation of all valid values in that format, so card numbers still pass the Luhn check and dates remain valid.
The mapping is deterministic across documents regardless of punctuation, and distinct values never collide. It needs
no lookup table or shuffle, and anyone with the key can reverse it.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase
from string import digits as DIGITS

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.functions import ColumnLike
from respframe.llm.dates import DATE_PATTERN, date_pseudonym
from respframe.llm.feistel import Permuter
from respframe.llm.texts import map_texts, to_utf8

_Rules = dict[str, Callable[[str], str | None]]
_MIN_PHONE_DIGITS = 8
_ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# Country codes by IBAN length (ISO 13616). The length determines where a space-separated IBAN ends.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def _strip_non_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _replace_alphanumeric(value: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits of `value` in order, preserving punctuation and upper case."""
    chars = iter(characters)
    return "".join(
        next(chars).upper() if old.isupper() else next(chars) if old.isalnum() else old
        for old in value
    )


def _permute_characters(permuter: Permuter, characters: str, domain: str) -> str:
    """Permute digits, ASCII letters of each case and accented letters within their class; leave others unchanged."""
    char_classes = (DIGITS, ascii_lowercase, ascii_uppercase, _ACCENTED_LETTERS)
    alphabets = [
        next((alphabet for alphabet in char_classes if char in alphabet), char)
        for char in characters
    ]
    return "".join(permuter.symbols(characters, alphabets, domain))


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(payload[::-1])
        )
        % 10
    )


def _pseudonymise_card(permuter: Permuter, value: str) -> str | None:
    """Pseudonymise a card number, preserving its scheme prefix: a leading 4, otherwise the first two digits."""
    number = _strip_non_alphanumeric(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    scheme = number[: 1 if number[0] == "4" else 2]
    payload = scheme + _permute_characters(
        permuter, number[len(scheme) : -1], f"card/{scheme}"
    )
    return _replace_alphanumeric(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    as_number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - as_number % 97:02}"


def _pseudonymise_iban(permuter: Permuter, value: str) -> str | None:
    iban = _strip_non_alphanumeric(value)
    country, account = iban[:2], iban[4:]
    if not 15 <= len(iban) <= 34 or _iban_check_digits(country, account) != iban[2:4]:
        return None
    account = _permute_characters(permuter, account, f"iban/{country}")
    return _replace_alphanumeric(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(permuter: Permuter, value: str) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permuter.symbols(parts, _SSN_PARTS, "ssn"))


def _permute_international_number(permuter: Permuter, number: str) -> str:
    """Permute an international phone number, whose end is not delimited in free text.

    Each digit beyond the minimum length is permuted using only the preceding digits, so a number keeps its pseudonym
    even if the match includes unrelated trailing digits.
    """
    permuted = number[:2] + _permute_characters(
        permuter, number[2:_MIN_PHONE_DIGITS], f"phone/{number[:2]}"
    )
    for digit in number[_MIN_PHONE_DIGITS:]:
        # Sort the two prefixes so the forward and inverse permutations use the same domain.
        permuted += _permute_characters(
            permuter,
            digit,
            "/".join(["phone", *sorted([number[: len(permuted)], permuted])]),
        )
    return permuted


def _pseudonymise_phone(permuter: Permuter, value: str) -> str | None:
    """Pseudonymise a phone number.

    North American numbers stay dialable, with or without the leading 1; others keep two digits for the country code.
    An undialable number is accepted only if a plus sign or parentheses mark it as a phone number.
    """
    if "(0)" in value:
        # The trunk prefix is not part of the number.
        pseudonym = _pseudonymise_phone(permuter, value.replace("(0)", "()"))
        return pseudonym and pseudonym.replace("()", "(0)")
    number = _strip_non_alphanumeric(value)
    if value.startswith("+") and number[0] != "1":
        return (
            _replace_alphanumeric(
                value, _permute_international_number(permuter, number)
            )
            if _MIN_PHONE_DIGITS <= len(number) <= 15
            else None
        )
    national, alphabets = number[-10:], [DIGITS] * 10
    for index in (0, 3):
        alphabets[index] = DIGITS[:2] if national[index] in DIGITS[:2] else DIGITS[2:]
    if DIGITS[:2] in alphabets and not (value.startswith("+") or "(" in value):
        return None
    return _replace_alphanumeric(
        value, [*number[:-10], *permuter.symbols(national, alphabets, "phone/1")]
    )


def _pseudonymise_ipv4(permuter: Permuter, value: str) -> str | None:
    raw_octets = value.split(".")
    octets = [int(octet) for octet in raw_octets]
    alphabets = [_OCTETS_BY_LENGTH[len(octet)] for octet in raw_octets]
    if not all(octet in allowed for octet, allowed in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permuter.symbols(octets, alphabets, "ip")))


def _pseudonymise_ipv6(permuter: Permuter, value: str) -> str | None:
    """Pseudonymise an IPv6 address, preserving its first group.

    Other groups keep their number of significant digits, so compressed and expanded forms map to the same address.
    """
    try:
        IPv6Address(value)
    except ValueError:
        return None
    prefix, *raw_groups = value.split(":")
    groups = [int(group or "0", 16) for group in raw_groups]
    bounds = [16 ** len(group.lstrip("0")) for group in raw_groups]
    permuted_groups = permuter.symbols(
        groups, [range(bound // 16, bound) for bound in bounds], "ipv6"
    )
    suffix = ":".join(
        group and f"{permuted:0{len(group)}x}"
        for group, permuted in zip(raw_groups, permuted_groups)
    )
    return f"{prefix}:{suffix.upper() if value.isupper() else suffix}"


def _pseudonymise_email(permuter: Permuter, value: str) -> str:
    """Pseudonymise an email address, preserving its top-level domain. Addresses that share a host still share one."""
    mailbox, domain = value.lower().split("@")
    host, tld = domain.rsplit(".", 1)
    parts = _permute_characters(permuter, mailbox, "mailbox"), _permute_characters(
        permuter, host, "host"
    )
    return _replace_alphanumeric(value, _strip_non_alphanumeric("".join(parts) + tld))


_LETTERS = f"A-Za-z{_ACCENTED_LETTERS}{_ACCENTED_LETTERS.upper()}ßÿ"
_IBAN_PATTERNS = [
    *[
        rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ],
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)",
]
_CARD_PATTERN = r"(?<!\+)(?:\d{13,19}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5}))"
# Number prefixes of the major card schemes.
_CARD_PREFIX_PATTERN = r"(?=4|2[2-7]|3[04-8]|5[1-5]|6[0245])"
# Patterns by PII kind, in priority tiers. Each tier searches only the gaps between valid matches of earlier tiers, so a
# permissive pattern never consumes part of a value already validated by check digit, range or calendar.
_PII_PATTERNS = (
    {
        "email": rf"[{_LETTERS}\d_%+-][{_LETTERS}\d_.%+-]{{0,63}}+"
        rf"@(?:[{_LETTERS}\d-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        "iban": rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_IBAN_PATTERNS)})",
        "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
        "ipv6": r"(?i:(?:[23][\da-f]{3}|fe80)(?:::?[\da-f]{1,4}){2,7})",
        "date": DATE_PATTERN,
        "ssn": r"\d{3}-\d\d-\d{4}",
        "card": _CARD_PREFIX_PATTERN + _CARD_PATTERN,
    },
    {
        "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
        r"|\+[2-9](?:(?:[ .-]?\d){7,14}|\d{0,2} ?\((?:0|\d{2,4})\)(?:[ .-]?\d){4,11})"
        r"(?!-\d{3}-\d{4}|(?<=-\d{3})-\d{4})"
    },
    {"card": _CARD_PATTERN},
)


def _compile_candidate_pattern(patterns: dict[str, str]) -> re.Pattern:
    """Combine `patterns` into one regex that skips matches inside words or decimals. Dates may have a time suffix."""
    boundaries = {kind: "" if kind == "date" else r"(?!\w)" for kind in patterns}
    alternation = "|".join(
        f"(?P<{kind}>{pattern}){boundaries[kind]}" for kind, pattern in patterns.items()
    )
    return re.compile(rf"(?<!\w)(?<!\d\.)(?:{alternation})(?!\.\d)", re.ASCII)


_TIER_PATTERNS = [_compile_candidate_pattern(patterns) for patterns in _PII_PATTERNS]
# Every pattern requires a digit or an at sign and none spans lines, so most lines can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@].*")


def _find_pii_matches(
    text: str, start: int, stop: int, rules: _Rules, tier: int = 0
) -> Iterator[tuple[re.Match, str]]:
    """Yield (match, pseudonym) for each valid value in `text[start:stop]`, in order.

    A valid match may start inside a rejected candidate.
    """
    if tier == len(_TIER_PATTERNS):
        return
    pos = start
    while match := _TIER_PATTERNS[tier].search(text, pos, stop):
        pos = match.start() + 1
        if pseudonym := rules[match.lastgroup](match[0]):
            yield from _find_pii_matches(text, start, match.start(), rules, tier + 1)
            yield match, pseudonym
            start = pos = match.end()
    yield from _find_pii_matches(text, start, stop, rules, tier + 1)


def _pseudonymise_text(text: str, rules: _Rules) -> tuple[bytes | None, list[tuple]]:
    parts, spans, input_pos, end = [], [], 0, 0
    for line in _PREFILTER_PATTERN.finditer(text):
        for match, pseudonym in _find_pii_matches(
            text, text.rfind("\n", 0, line.start()) + 1, line.end(), rules
        ):
            parts += text[input_pos : match.start()], pseudonym
            start = end + match.start() - input_pos
            input_pos = match.end()
            end = start + len(pseudonym)
            spans.append((match.lastgroup, start, end))
    return (
        "".join([*parts, text[input_pos:]]).encode(errors="surrogateescape")
        if spans
        else None
    ), spans


def _pseudonymise_batch(
    texts: pa.Array, permuter: Permuter, day_first: bool
) -> list[tuple]:
    rules = {
        "email": _pseudonymise_email,
        "iban": _pseudonymise_iban,
        "ip": _pseudonymise_ipv4,
        "ipv6": _pseudonymise_ipv6,
        "date": partial(date_pseudonym, day_first=day_first),
        "ssn": _pseudonymise_ssn,
        "card": _pseudonymise_card,
        "phone": _pseudonymise_phone,
    }
    bound_rules = {kind: partial(rule, permuter) for kind, rule in rules.items()}
    return [
        _pseudonymise_text(text.decode(errors="surrogateescape"), bound_rules)
        for text in texts.to_pylist()
    ]


def pseudonymise_column(
    text: ColumnLike, permuter: Permuter, day_first: bool = False
) -> Column:
    """Return a struct of the pseudonymised text (bytes, null if no PII is found) and its (kind, start, end) spans."""
    batch_fn = partial(_pseudonymise_batch, permuter=permuter, day_first=day_first)
    return map_texts(
        batch_fn,
        text,
        "text binary, spans array<struct<kind: string, start: long, end: long>>",
    )


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a key from all texts in `docs`. Reproducing it requires every text, and it changes if any text does."""
    digest = F.sha2(to_utf8("text"), 256)
    digest_parts = [
        F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(28)")
        for start in range(1, 64, 16)
    ]
    totals = [int(total or 0) for total in docs.agg(*map(F.sum, digest_parts)).first()]
    return hashlib.sha256(repr(totals).encode()).digest()


def pseudonymise(
    docs: DataFrame, key: bytes, day_first: bool = False, restore: bool = False
) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add a `pii` column of their (kind, start, end) spans in code points.

    Supports Latin-1 email addresses, IBANs, IPv4 and IPv6 addresses, dates from 1900 to 2099 (numeric or with English
    month names), US social security numbers, payment cards and phone numbers. Candidates that fail validation are left
    unchanged. Only dates with a month name or without leading zeros may change length. `day_first` parses 03/04/2021
    as 3 April. `restore` maps pseudonyms back to the original values; formatting differs only where the pseudonym is
    ambiguous, e.g. 14.11.1987 does not show whether zeros were omitted, nor May whether the month was abbreviated.

    If overlapping runs of digit groups both validate as cards of a major scheme, the earlier match is used.

    Texts are never truncated, and duplicate rows produce identical output. Null text stays null with no spans, an
    existing `pii` column is overwritten, and other columns are unchanged. Empty input returns an empty DataFrame.
    """
    pii_df = docs.withColumn(
        "pii", pseudonymise_column("text", Permuter(key, backwards=restore), day_first)
    )
    text = F.coalesce(F.col("pii.text").cast("string"), "text")
    return pii_df.withColumns({"text": text, "pii": F.col("pii.spans")})
