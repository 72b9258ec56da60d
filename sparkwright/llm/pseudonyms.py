"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is replaced by another valid value of its format, chosen by a keyed Feistel
permutation.  Equal values therefore get equal pseudonyms in all documents, different
ones stay different, and only who has the key can undo it.  Found are:

* payment card numbers (with a right check digit, which the pseudonym gets too), also
  beside other numbers, like an expiry date or security code;
* North American telephone numbers, in any usual notation;
* social security numbers, as ``123-45-6789``;
* international bank account numbers with right check digits;
* IPv4 addresses;
* calendar dates, as ``2020-12-31``, ``31.12.2020``, ``31/12/2020`` or ``12/31/2020``;
* the part of an e-mail address before the ``@``.

Null texts stay null.  Rows with null or repeated ids are treated like any others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tables import documents
from sparkwright.session import ship_package

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31


class Permuter:
    """Keyed permutations of the numbers below any bound."""

    def __init__(self, key: bytes):
        self.key = key
        self.replace = lru_cache(100_000)(self._replace)

    def _mix(self, kind: str, turn: int, half: int, bits: int) -> int:
        digest = blake2b(f"{kind}:{turn}:{half}".encode(), key=self.key, digest_size=16).digest()
        return int.from_bytes(digest) & ((1 << bits) - 1)

    def permute(self, kind: str, value: int, bound: int) -> int:
        """The number below ``bound`` that takes the place of ``value``: a Feistel network, repeated until it is in range."""
        half = max(1, ((bound - 1).bit_length() + 1) // 2)
        while True:
            left, right = value >> half, value & ((1 << half) - 1)
            for turn in range(ROUNDS):
                left, right = right, left ^ self._mix(kind, turn, right, half)
            value = left << half | right
            if value < bound:
                return value

    def _replace(self, kind: str, found: str) -> str:
        """The pseudonym of a found value; the value itself if it isn't valid after all."""
        return getattr(self, f"_{kind}")(found)

    def _card(self, found: str) -> str:
        digits = re.sub(r"\D", "", found)
        # The first digit tells the network, the last is the check digit.
        body = str(self.permute("card", int(digits[1:-1]), 10 ** (len(digits) - 2))).zfill(len(digits) - 2)
        return _poured(found, digits[0] + body + check_digit(digits[0] + body))

    def _phone(self, found: str) -> str:
        digits = re.sub(r"\D", "", found)
        code, own = digits[:-10], digits[-10:]
        if own[0] < "2" or own[3] < "2":
            # No such number is given out, but it may be a mistyped one.  Its pseudonym is of the same sort.
            while True:
                own = f"{self.permute('unassigned phone', int(own), 10 ** 10):010d}"
                if own[0] < "2" or own[3] < "2":
                    return _poured(found, code + own)
        # Area and exchange codes begin with 2 to 9.
        number = (int(own[0]) - 2) * 10 ** 9 + int(own[1:3]) * 10 ** 7 + (int(own[3]) - 2) * 10 ** 6 + int(own[4:])
        compact = (number // 10 ** 7) * 8 * 10 ** 6 + number % 10 ** 7
        area, rest = divmod(self.permute("phone", compact, 64 * 10 ** 8), 8 * 10 ** 6)
        return _poured(found, code + str(area + 200) + str(rest + 2 * 10 ** 6))

    def _social(self, found: str) -> str:
        area, group, serial = map(int, found.split("-"))
        if not (0 < area < 900 and area != 666 and group and serial):
            return found
        bound = 898 * 99 * 9999
        value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        value, serial = divmod(self.permute("social", value, bound), 9999)
        area, group = divmod(value, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def _account(self, found: str) -> str:
        text = found.replace(" ", "")
        if _remainder(text) != 1:
            return found
        body = "".join(str(self.permute(f"account{i}", int(p), 10 ** len(p))).zfill(len(p)) if p.isdigit() else p
                       for i, p in enumerate(re.findall(r"\d+|\D+", text[4:])))
        return _poured(found, text[:2] + f"{98 - _remainder(text[:2] + '00' + body):02d}" + body)

    def _ip(self, found: str) -> str:
        parts = [int(p) for p in found.split(".")]
        if max(parts) > 255:
            return found
        value = self.permute("ip", int.from_bytes(bytes(parts)), 1 << 32)
        return ".".join(map(str, value.to_bytes(4)))

    def _date(self, found: str) -> str:
        a, b, c = re.split(r"[-./]", found)
        mark = found[len(a)]
        year_first = len(a) == 4
        orders = [(a, b, c)] if year_first else [(c, b, a), (c, a, b)]
        for american, (y, m, d) in enumerate(orders):
            try:
                day = (date(int(y), int(m), int(d)) - FIRST_DAY).days
            except ValueError:
                continue
            if not 0 <= day < DAYS:
                return found
            # Days after the 12th stay so: either order of day and month can then be told from the other.
            late = int(d) > 12
            days, places = _days(late)
            new = FIRST_DAY + timedelta(days[self.permute(f"date {late}", places[day], len(days))])
            parts = [f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"]
            if not year_first:
                parts = [parts[1], parts[2], parts[0]] if american else parts[::-1]
            return mark.join(parts)
        return found

    def _email(self, found: str) -> str:
        name, domain = found.split("@")
        # Letters become letters and digits digits; all other characters stay.
        sizes = [26 if c.isalpha() else 10 if c.isdigit() else 1 for c in name]
        value = bound = 0
        for c, n in zip(name.lower(), sizes):
            value = value * n + (ord(c) - 97 if n == 26 else int(c) if n == 10 else 0)
            bound = (bound or 1) * n
        shape = re.sub(r"\d", "0", re.sub(r"[a-z]", "a", name.lower()))
        value, out = self.permute(f"email{shape}", value, bound), []
        for c, n in zip(reversed(name), reversed(sizes)):
            value, one = divmod(value, n)
            letter = chr(97 + one) if n == 26 else str(one) if n == 10 else c
            out.append(letter.upper() if c.isupper() else letter)
        return "".join(reversed(out)) + "@" + domain


@lru_cache(maxsize=2)
def _days(late: bool) -> tuple[list[int], dict[int, int]]:
    """All days of months after the 12th, or up to it, as numbers, and their places in this list."""
    days = [n for n in range(DAYS) if ((FIRST_DAY + timedelta(n)).day > 12) == late]
    return days, {day: place for place, day in enumerate(days)}


def check_digit(digits: str) -> str:
    """Luhn's check digit for the digits before it."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _poured(found: str, characters: str) -> str:
    """The characters in the places of the letters and digits of what was found."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in found)


PATTERNS = {
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})(?![./-]?[0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    "phone": r"(?<![0-9+])(?:\+?1[-. ]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+",
}
_NUMBERS = [(kind, re.compile(p)) for kind, p in PATTERNS.items()]
_AS_PRINTED = re.compile(r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}")
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9][0-9 ().+A-Z/-]{5}")


def _spans(kind: str, pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Where values of a kind may stand, the likelier ones first where they overlap."""
    for m in pattern.finditer(text):
        if kind == "card":
            yield from ((m.start() + a, m.start() + b) for a, b in _cards(m[0]))
        else:
            yield m.span()


def _cards(run: str) -> list[tuple[int, int]]:
    """All readings of numbers in a row as a valid card number: those grouped as on cards first, then from the left, the longest first.

    A reading begins and ends with a number.  Shorter ones than the longest have no
    number below three digits, or rows of small numbers would be full of cards.
    """
    groups = [m.span() for m in re.finditer("[0-9]+", run)]
    found = []
    after = 0  # the first number behind the last of the longest readings, which follow each other
    for i, (start, _) in enumerate(groups):
        digits, small, readings = "", False, []
        for j, (a, end) in enumerate(groups[i:i + 19], i + 1):
            digits += run[a:end]
            small |= end - a < 3
            if len(digits) > 19:
                break
            if len(digits) >= 13:
                readings.append((j, end, digits, small))
        longest = i == after
        if longest:
            after = readings[-1][0] if readings else i + 1
        for _, end, digits, small in reversed(readings):
            if (longest or not small) and check_digit(digits[:-1]) == digits[-1]:
                found.append((start, end))
            longest = False
    return sorted(found, key=lambda span: not _AS_PRINTED.fullmatch(run, *span))


def pseudonymised(text: str, permuter: Permuter) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced.  Where formats overlap, the first kind counts."""
    taken: list[tuple[int, int, str]] = []
    found = [("email", _EMAIL)] if "@" in text else []
    if _DIGITS.search(text):
        found += _NUMBERS
    for kind, pattern in found:
        for start, end in _spans(kind, pattern, text):
            if all(end <= a or start >= b for a, b, _ in taken):
                new = permuter.replace(kind, text[start:end])
                if new != text[start:end]:
                    taken.append((start, end, new))
    out, at = [], 0
    for a, b, new in sorted(taken):
        out += [text[at:a], new]
        at = b
    return "".join([*out, text[at:]]), len(taken)


def pseudonyms(text: Column, key: str, spark: SparkSession) -> Column:
    """A struct column (text, values): the text with pseudonyms and the number of values replaced."""
    ship_package(spark)

    @F.pandas_udf("text string, values long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        permuter = Permuter(key.encode())
        rows = [(None, 0) if t is None else pseudonymised(t, permuter) for t in texts]
        return pd.DataFrame(rows, columns=["text", "values"])

    return replaced(text)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal values.  The key comes from ``PSEUDONYM_KEY``; without it, a public one."""
    import os

    key = os.environ.get("PSEUDONYM_KEY", "public example key")
    return documents(spark, data_dir).withColumn("p", pseudonyms(F.col("text"), key, spark)).select(
        "doc_id", F.col("p.text").alias("text"), F.col("p.values").alias("n_values"))
