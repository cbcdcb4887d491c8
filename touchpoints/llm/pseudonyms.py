"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, IP addresses, dates, social security numbers,
account numbers, e-mail addresses and access keys are found by pattern and
validated. Each is replaced by another value of the same format through a keyed
permutation (a balanced Feistel network over the format's values). Equal values
get equal pseudonyms in every document; no value keeps its own form, and two
values never share one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


class Permutation:
    """A keyed permutation of 0..size-1, for one kind of value."""

    def __init__(self, key: bytes, kind: str, size: int):
        self.size, self.half = size, (max(size - 1, 1).bit_length() + 1) // 2
        self.mask = (1 << self.half) - 1
        self.bytes = (self.half + 7) // 8
        self.keys = [hashlib.blake2b(f"{kind}/{size}/{i}".encode(), key=key).digest() for i in range(ROUNDS)]

    def _round(self, i: int, half: int) -> int:
        return int.from_bytes(hashlib.shake_256(self.keys[i] + half.to_bytes(self.bytes, "big")).digest(self.bytes), "big") & self.mask

    def _there(self, x: int) -> int:
        while True:  # values outside the format are permuted again until one is inside
            left, right = x >> self.half, x & self.mask
            for i in range(ROUNDS):
                left, right = right, left ^ self._round(i, right)
            x = left << self.half | right
            if x < self.size:
                return x

    def _back(self, x: int) -> int:
        while True:
            left, right = x >> self.half, x & self.mask
            for i in reversed(range(ROUNDS)):
                left, right = right ^ self._round(i, left), left
            x = left << self.half | right
            if x < self.size:
                return x

    def move(self, x: int) -> int:
        """The pseudonym of x: the next value in a keyed order, so never x itself."""
        return self._back((self._there(x) + 1) % self.size)

    def restore(self, x: int) -> int:
        """The value whose pseudonym is x."""
        return self._back((self._there(x) - 1) % self.size)


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return -total % 10


def _fill(shape: str, digits: str) -> str:
    """The shape with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


class Pseudonyms:
    """Replaces personal data in texts under one key; `restore=True` turns pseudonyms back."""

    def __init__(self, key: str, restore: bool = False):
        self.key, self.backwards = hashlib.blake2b(key.encode()).digest(), restore
        self.value = lru_cache(maxsize=50_000)(self._value)
        self.permutation = lru_cache(maxsize=None)(lambda kind, size: Permutation(self.key, kind, size))

    def _moved(self, kind: str, size: int, x: int) -> int:
        permutation = self.permutation(kind, size)
        return permutation.restore(x) if self.backwards else permutation.move(x)

    def _digits(self, kind: str, digits: str) -> str:
        return str(self._moved(f"{kind}{len(digits)}", 10 ** len(digits), int(digits))).zfill(len(digits))

    def _value(self, kind: str, found: str) -> str:
        return getattr(self, f"_{kind}")(found)

    def _card(self, found: str) -> str:
        digits = re.sub(r"\D", "", found)
        if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != int(digits[-1]):
            return found
        body = digits[0] + self._digits("card" + digits[0], digits[1:-1])  # the card network stays
        return _fill(found, body + str(luhn_digit(body)))

    def _phone(self, found: str) -> str:
        digits = re.sub(r"\D", "", found)
        if not 8 <= len(digits) <= 15:
            return found
        lead = len(COUNTRY.match(digits)[0]) if found[0] == "+" else 0
        return _fill(found, digits[:lead] + self._digits("phone", digits[lead:]))  # the country stays

    def _ssn(self, found: str) -> str:
        area, group, serial = (int(x) for x in found.split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return found
        # 898 areas, 99 groups and 9,999 serial numbers are valid
        x = self._moved("ssn", 898 * 99 * 9999, ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1)
        area = x // (99 * 9999) + 1
        return f"{area + (area > 665):03}-{x // 9999 % 99 + 1:02}-{x % 9999 + 1:04}"

    def _ip(self, found: str) -> str:
        parts = [int(x) for x in found.split(".")]
        if max(parts) > 255:
            return found
        x = self._moved("ip", 1 << 32, int.from_bytes(parts, "big"))
        return ".".join(map(str, x.to_bytes(4, "big")))

    def _date(self, found: str) -> str:
        a, mark, b, _, c = re.fullmatch(r"(\d+)([-/.])(\d+)([-/.])(\d+)", found).groups()
        for order in ("ymd",) if len(a) == 4 else ("dmy", "mdy"):
            parts = dict(zip(order, (a, b, c), strict=True))
            try:
                day = dt.date(int(parts["y"]), int(parts["m"]), int(parts["d"])).toordinal()
            except ValueError:
                continue
            if not _FIRST_DAY <= day <= _LAST_DAY:
                return found
            # one order's dates with a day over 12 read back in that order only: each order permutes its own
            low = self._ambiguous(order, parts)
            moved = self._day(order, low, day)
            out = {"y": f"{moved.year:04}", "m": f"{moved.month:02}", "d": f"{moved.day:02}"}
            return mark.join(out[x] for x in order)
        return found

    @staticmethod
    def _ambiguous(order: str, parts: dict[str, str]) -> bool:
        return order != "ymd" and int(parts["d"]) <= 12

    def _day(self, order: str, low: bool, day: int) -> dt.date:
        """Another day of the calendar that is written in the same order."""
        while True:
            day = _FIRST_DAY + self._moved("date" + order, _LAST_DAY - _FIRST_DAY + 1, day - _FIRST_DAY)
            date = dt.date.fromordinal(day)
            if order == "ymd" or low == (date.day <= 12):
                return date

    def _letters(self, kind: str, found: str) -> str:
        """Letters and digits change within their own class, all at once."""
        size, x, classes = 1, 0, []
        for c in found:
            low = next((low for low, high in (("a", "z"), ("A", "Z"), ("0", "9")) if low <= c <= high), None)
            n = 10 if low == "0" else 26
            classes.append((c, low, n))
            if low:
                size, x = size * n, x * n + ord(c) - ord(low)
        if size == 1:
            return found
        shape = "".join(low or c for c, low, _ in classes)
        x, out = self._moved(f"{kind}/{shape}", size, x), []
        for c, low, n in reversed(classes):
            if low:
                x, c = x // n, chr(ord(low) + x % n)
            out.append(c)
        return "".join(reversed(out))

    def _email(self, found: str) -> str:
        local, _, domain = found.rpartition("@")
        name, dot, top = domain.rpartition(".")
        return f"{self._letters('local', local)}@{self._letters('domain', name)}{dot}{top}"

    def _key(self, found: str) -> str:
        lead = re.match(r"AKIA|ASIA|gh[pousr]_|sk[-_]|xox[a-z]-|AIza", found)
        lead = lead[0] if lead else ""
        return lead + self._letters("key", found[len(lead) :])

    def _secret(self, found: str) -> str:
        name, value = re.fullmatch(SECRET, found, re.S).groups()
        return name + self._letters("secret", value)

    def _iban(self, found: str) -> str:
        compact = found.replace(" ", "")
        number = lambda s: int("".join(str(int(c, 36)) for c in s))
        if number(compact[4:] + compact[:4]) % 97 != 1:
            return found
        body = self._letters("iban" + compact[:2], compact[4:])
        whole = f"{compact[:2]}{98 - number(body + compact[:2] + '00') % 97:02}{body}"
        rest = iter(whole)
        return "".join(c if c == " " else next(rest) for c in found)

    def text(self, text: str | None) -> str | None:
        """The text with every validated value replaced; null stays null."""
        if not text or not HINT.search(text):
            return text
        out, done, at = [], 0, 0
        while found := PATTERN.search(text, at):
            at = found.start()
            for kind, form in FORMS:
                if (whole := form.match(text, at)) and (new := self.value(kind, whole[0])) != whole[0]:
                    out += [text[done:at], new]
                    done = at = whole.end()
                    break
            else:  # nothing valid starts here, but a value may start inside
                at += 1
        return "".join([*out, text[done:]])


SECRET = r"""((?i:password|passwd|secret|token|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)([^\s"']{8,})"""
#: Country codes of phone numbers: one digit, these with two, all others three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_DATE = r"(?:\d{4}(?:-\d\d-|/\d\d/|\.\d\d\.)\d\d|\d\d(?:-\d\d-|/\d\d/|\.\d\d\.)\d{4})(?![/-]?\d)"
_SSN = r"\d{3}-\d\d-\d{4}(?!-?\d)"
#: Card numbers in one piece or in their usual groups.
_CARD = r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
_LOCAL_PHONE = r"(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
#: A number in loose groups ends where a value of another format starts; of more than four groups of four digits, the last are the card.
_NO_OTHER = rf"(?!{_IP}|{_DATE}|{_SSN}|{_CARD}(?![ -]\d{{4}}(?!\d))|{_LOCAL_PHONE})"
#: Characters after the check digits of an account number, by country.
_IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FO GL NL", 15: "MK SI", 16: "AT BA EE KZ LT LU XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "PT ST", 22: "IS TR", 23: "FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HU LB PL SV", 25: "BR PS QA UA",
    26: "JO KW MU", 27: "MT SC", 28: "LC",
}
_IBAN = "|".join(rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n}}}" for n, names in _IBAN_LENGTHS.items())
#: Kinds of personal data and how they are written; the first valid one at a place wins.
FORMATS = [
    ("email", r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}"),
    ("secret", re.sub(r"\((?!\?)", "(?:", SECRET)),
    ("key", r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{20,}|sk[-_][A-Za-z0-9_-]{16,}|xox[a-z]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])"),
    ("ip", rf"(?<![\d.]){_IP}"),
    ("date", rf"(?<![\d/.-]){_DATE}"),
    ("ssn", rf"(?<![\d-]){_SSN}"),
    ("iban", rf"\b(?:{_IBAN})\b"),
    ("iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("card", rf"(?<![\d+-]){_CARD}"),
    ("card", rf"(?<![\d+-])\d(?:(?:[ -]{_NO_OTHER})?\d){{12,18}}(?![ -]?\d)"),
    ("phone", r"(?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"),
    # with over 15 digits, the last groups are not part of the number
    *(("phone", rf"(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?:[ .-]{_NO_OTHER})?\d{{2,4}}){{1,{n}}}(?!\d)") for n in (4, 3, 2, 1)),
    ("phone", rf"(?<![\w+]){_LOCAL_PHONE}"),
]
FORMS = [(kind, re.compile(form)) for kind, form in FORMATS]
PATTERN = re.compile("|".join(f"(?:{form})" for _, form in FORMATS))
#: Every format holds an at sign, a digit or a secret's name; most texts hold none and are not searched further.
HINT = re.compile(r"[@\d]|(?i:password|passwd|secret|token|key)|AKIA|gh[pousr]_")


@lru_cache(maxsize=4)
def pseudonyms(key: str, restore: bool = False) -> Pseudonyms:
    """The replacer of this Python process."""
    return Pseudonyms(key, restore)


def pseudonymise(documents: DataFrame, key: str, text: str = "text", restore: bool = False) -> DataFrame:
    """Replace personal data in the text column of every document; all other columns stay.

    Null and empty texts stay as they are. The key decides the pseudonyms: keep
    it secret, and use one key for all tables whose values shall stay linked.
    """

    @F.arrow_udf("string")
    def replaced(column: pa.Array) -> pa.Array:
        change = pseudonyms(key, restore).text
        return pa.array((change(x.as_py()) for x in column), pa.string(), size=len(column))

    return documents.withColumn(text, replaced(F.col(text)))
