"""Format-preserving pseudonyms for personal data.

Card, account and social security numbers, phone numbers, network addresses, dates,
e-mail names and secret keys are found by pattern and, where the format has rules, by its
checks.  Each value is a number within the range of its format; a keyed Feistel network
permutes that range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
The pseudonym has the same format and length and passes the same checks, and equal values
get equal pseudonyms in all documents, so links stay.  With the key, ``restore=True``
turns pseudonyms back.

Defined results: NULL stays NULL and counts no finds; texts without personal data stay as
they are; numbers that fail their format's check stay; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX, UPPER_HEX = DIGITS + "abcdef", DIGITS + "ABCDEF"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Countries by the length of their account numbers (IBAN registry).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of the length of their country; those of other countries as long as they go."""
    known = [
        rf"(?:{'|'.join(countries.split())})\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        + (rf"[ ]?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in _IBAN_LENGTHS.items()
    ]
    return rf"\b(?=[A-Z]{{2}}\d{{2}})(?:{'|'.join(known)}|[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)\b"


_PATTERN = re.compile(
    r"""
    (?P<email>(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<key>\bAKIA[A-Z0-9]{16}\b)
  | (?P<secret>\b(?i:password|passwd|secret|token|api_key)\b\s{0,3}[=:]\s{0,3}"?)(?P<value>[A-Za-z0-9]{12,})
  | (?P<iban>""" + _iban_pattern() + r""")
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
  | (?P<iso_date>(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-]))
  | (?P<day_first>(?<![\w.])\d{2}\.\d{2}\.\d{4}(?!\w))
  | (?P<slashed>(?<![\w/])\d{2}/\d{2}/\d{4}(?![\w/]))
  | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<phone>(?<!\w)(?<!\d\.)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)
      |\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}(?!\w))
  | (?P<card>(?<![\w-])(?<!\d\.)(?:\d{13,19}|(?:\d{4}[ ]){3}\d{4}|(?:\d{4}-){3}\d{4}|\d{4}[ ]\d{6}[ ]\d{5})(?![\w-]))
    """,
    re.VERBOSE,
)


class Permutation:
    """A keyed permutation of the numbers 0 .. size-1 for each format and size."""

    def __init__(self, key: bytes, restore: bool = False):
        self.key, self.restore = blake2b(key, digest_size=32).digest(), restore

    def _round(self, kind: str, number: int, half: int) -> int:
        text = f"{kind} {number} {half}".encode()
        return int.from_bytes(blake2b(text, key=self.key, digest_size=32).digest(), "big")

    def __call__(self, kind: str, value: int, size: int) -> int:
        rows = isqrt(size - 1) + 1 if size > 1 else 1
        columns = -(-size // rows)
        kind = f"{kind} {size}"
        order, sign = (range(ROUNDS - 1, -1, -1), -1) if self.restore else (range(ROUNDS), 1)
        while True:  # the network covers a slightly larger range; walk on until back inside
            left, right = divmod(value, columns)
            for number in order:
                if number % 2:
                    right = (right + sign * self._round(kind, number, left)) % columns
                else:
                    left = (left + sign * self._round(kind, number, right)) % rows
            value = left * columns + right
            if value < size:
                return value

    def characters(self, kind: str, text: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
        """Permute the characters that belong to an alphabet, each within its own."""
        own = [next((a for a in alphabets if c in a), c) for c in text]
        value, size = 0, 1
        for c, alphabet in zip(text, own):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value, changed = self(kind, value, size), []
        for alphabet in reversed(own):
            value, at = divmod(value, len(alphabet))
            changed.append(alphabet[at])
        return "".join(reversed(changed))


def _refill(template: str, characters: str) -> str:
    """The template with its letters and digits replaced one by one."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in template)


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number pass the Luhn check."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _email(text: str, permute: Permutation) -> str:
    name, _, domain = text.partition("@")
    return f"{permute.characters('email', name)}@{domain}"


def _alphabets(secret: str) -> tuple[str, ...]:
    return next(((a,) for a in (HEX, UPPER_HEX) if set(secret) <= set(a)), (DIGITS, LOWER, UPPER))


def _secret(text: str, permute: Permutation) -> str:
    alphabets = _alphabets(text)
    while True:  # walk on until the alphabets can be told from the pseudonym
        text = permute.characters("secret", text, alphabets)
        if _alphabets(text) == alphabets:
            return text


def _iban(text: str, permute: Permutation) -> str:
    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if _iban_check(country, account) != check:
        return text
    account = permute.characters(f"iban {country}", account)
    return _refill(text, country + _iban_check(country, account) + account)


def _card(text: str, permute: Permutation) -> str:
    digits = "".join(c for c in text if c.isdigit())
    if _check_digit(digits[:-1]) != digits[-1]:
        return text
    body = permute.characters("card", digits[:-1])
    return _refill(text, body + _check_digit(body))


def _ip(text: str, permute: Permutation) -> str:
    """Each part keeps its number of digits."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or text != ".".join(map(str, parts)):
        return text
    first = [(0, 10, 100)[len(str(p)) - 1] for p in parts]
    sizes = [{0: 10, 10: 90, 100: 156}[low] for low in first]
    value, size = 0, 1
    for part, low, count in zip(parts, first, sizes):
        value, size = value * count + part - low, size * count
    value, changed = permute("ip", value, size), []
    for low, count in zip(reversed(first), reversed(sizes)):
        value, part = divmod(value, count)
        changed.append(str(part + low))
    return ".".join(reversed(changed))


def _ssn(text: str, permute: Permutation) -> str:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return text
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute("ssn", value, 898 * 99 * 9999), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _phone(text: str, permute: Permutation) -> str:
    """The country code stays."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])", text)
    start = code.end() if code else 0
    digits = "".join(c for c in text[start:] if c.isdigit())
    return text[:start] + _refill(text[start:], permute.characters("phone", digits))


def _date(order: tuple[int, int, int], shape: str, least_day: int = 1) -> Callable[[str, Permutation], str]:
    """Dates from ``least_day`` of a month on stay so."""

    def change(text: str, permute: Permutation) -> str:
        parts = [int(p) for p in re.findall(r"\d+", text)]
        try:
            day = date(*(parts[i] for i in order)).toordinal()
        except ValueError:
            return text
        if not FIRST_DAY <= day <= LAST_DAY:
            return text
        while True:
            day = FIRST_DAY + permute("date", day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
            if date.fromordinal(day).day >= least_day:
                return date.fromordinal(day).strftime(shape)

    return change


_month_first = _date((2, 0, 1), "%m/%d/%Y")
_slashed_day_first = _date((2, 1, 0), "%d/%m/%Y", least_day=13)


def _slashed(text: str, permute: Permutation) -> str:
    """Month first, or day first where the first number cannot be a month; the pseudonym reads the same way."""
    return (_slashed_day_first if int(text[:2]) > 12 else _month_first)(text, permute)


_FORMATS: dict[str, Callable[[str, Permutation], str]] = {
    "email": _email,
    "key": lambda text, permute: text[:4] + permute.characters("key", text[4:], (DIGITS + UPPER,)),
    "iban": _iban,
    "ip": _ip,
    "iso_date": _date((0, 1, 2), "%Y-%m-%d"),
    "day_first": _date((2, 1, 0), "%d.%m.%Y"),
    "slashed": _slashed,
    "ssn": _ssn,
    "phone": _phone,
    "card": _card,
}


def pseudonymize_text(text: str, permute: Permutation) -> tuple[str, int]:
    """(the text with pseudonyms, the number of values replaced)."""
    found, parts, end, start = 0, [], 0, 0
    while match := _PATTERN.search(text, start):
        kind, old = match.lastgroup, match[0]
        if kind == "value":
            new = match["secret"] + _secret(match["value"], permute)
        else:
            new = _FORMATS[kind](old, permute)
        start = match.end()
        if new != old:
            found += 1
            parts += text[end : match.start()], new
            end = start
        elif kind == "iban" and " " in old:  # no account number, but its words may hold other values
            start = match.start() + old.index(" ")
    return "".join(parts) + text[end:], found


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and the number of replaced values in ``pseudonyms``.

    All columns of ``docs`` stay; one that is already called ``pseudonyms`` is replaced.
    """
    telling = re.compile(r"[0-9@]|(?i:password|passwd|secret|token|api_key)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key, restore)
        for batch in batches:
            texts, counts = batch["text"].to_pylist(), [0] * batch.num_rows
            for i, text in enumerate(texts):
                if text and telling.search(text):
                    texts[i], counts[i] = pseudonymize_text(text, permute)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in batch.schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], batch.schema.names)

    rows = docs.drop("pseudonyms").withColumn("text", F.col("text").cast("string"))
    rows = rows.withColumn("pseudonyms", F.lit(0).cast("bigint"))
    return rows.mapInArrow(run, rows.schema)
