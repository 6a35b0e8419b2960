"""Replacement of personal data and secrets by invented values of the same kind.

Each kind of entity is mapped onto itself by a keyed permutation of all values of its
format: digits stay digits, vowels stay vowels of the same script, and capitals stay
capitals. The permutation is a single cycle, so no entity stands for itself, equal
entities get equal surrogates in every document, and different ones never meet, all
without a table of entities. A surrogate that breaks a rule of its kind (a card's check
digit, a name on the given-name lists) moves on along the cycle until it fits, which
keeps the mapping one to one.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

# Given names by script and gender; each is replaced by another one of its list.
GIVEN_NAMES = {
    ("latin", "female"): "anna maria sarah laura emma julia clara elena lucia sophie marie carmen alice nora ida eva".split(),
    ("latin", "male"): "john david peter thomas michael paul carlos juan hans pierre louis felix oscar hugo max leo".split(),
    ("cyrillic", "female"): "анна мария елена ольга ирина наталья светлана татьяна".split(),
    ("cyrillic", "male"): "иван сергей дмитрий андрей алексей павел николай михаил".split(),
    ("arabic", "female"): "فاطمة عائشة مريم زينب ليلى سارة هدى خديجة".split(),
    ("arabic", "male"): "محمد أحمد علي حسن حسين عمر خالد يوسف".split(),
}
# Characters that may stand for each other; letters beyond these do so within their part of the alphabet.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "äöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_LISTED_CLASS = {c: members for members in CLASSES for c in members}
_HEX = "0123456789abcdef"
# Parts of family names that name nobody.
PARTICLES = "van von der den de del della di da la le bin ibn al el ter zu".split()
# Country calling codes of one and two digits; all others have three.
SHORT_CALLING_CODES = ("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                       "81 82 84 86 90 91 92 93 94 95 98").split()

_TITLE = r"(?:Mrs?|M[sx]|Dr|Prof|Miss|Sra?|Mme|Mlle|Herr|Frau)\b\.?\x20"
_LETTERS = r"[\p{L}\p{M}]+"
_CAPITALISED = rf"(?:\p{{Lu}}\.|\p{{Lu}}[\p{{L}}\p{{M}}]*(?:['’-]{_LETTERS})*)"
_UNCASED = r"(?:(?!\p{Han})[\p{Lo}\p{M}])+"
KINDS = {
    "email": r"[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "ip": r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "card": r"\d(?:[ -]?\d){12,18}(?!\d)",
    "id": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": r"(?:(?:\+|00)\d{1,3}[ .-]?|1[ .-])?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)|\+\d{7,15}(?!\d)",
    "name": rf"(?:\p{{Han}}{{2,3}}|{_UNCASED}(?:\x20{_UNCASED})?"
            rf"|(?:{_CAPITALISED}|{_LETTERS})(?:\x20(?:(?:{'|'.join(PARTICLES)})\x20)*{_CAPITALISED}){{0,3}})",
}
# One pattern for each kind: the engine then jumps to the characters that the kind can't do without.
PATTERNS = {kind: regex.compile(rf"(?<!\w){_TITLE if kind == 'name' else ''}({pattern})") for kind, pattern in KINDS.items()}
# An initial before an apostrophe (O'Neill) belongs to the form of the name.
NAME_WORD = regex.compile(r"\p{Han}+|[\p{L}\p{M}]{2,}|\p{L}(?!['’])")
_HAN = regex.compile(r"\p{Han}")


def _lower(c: str) -> str:
    return low if len(low := c.lower()) == 1 else c


def _upper(c: str) -> str:
    return "ẞ" if c == "ß" else up if len(up := c.upper()) == 1 else c


@lru_cache(maxsize=10_000)
def _range_letters(first: int, last: int, category: str) -> str:
    letters = (chr(i) for i in range(first, last + 1))
    return "".join(c for c in letters if unicodedata.category(c) == category and c not in _LISTED_CLASS and _lower(_upper(c)) == c)


def _class_of(c: str) -> str:
    """All characters that may stand for the lower-case character ``c``, itself included."""
    if c in _LISTED_CLASS or c < "\x80":
        return _LISTED_CLASS.get(c, c)
    category = unicodedata.category(c)
    if category not in ("Ll", "Lo", "Nd"):
        return c
    # The common ideographs and the Korean syllables are one range each, other scripts have blocks of 128.
    for first, last in ((0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (ord(c) & ~127, ord(c) | 127)):
        if first <= ord(c) <= last:
            members = _range_letters(first, last, category)
            return members if c in members else c


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all entities in order; where two kinds fit, the first of ``KINDS`` holds."""
    found: list[tuple[int, int, str]] = []
    for kind, pattern in PATTERNS.items():
        starts, ends = [s for s, _, _ in found] + [len(text)], [0] + [e for _, e, _ in found]
        found = sorted(found + [(*m.span(1), kind) for low, high in zip(ends, starts) for m in pattern.finditer(text, low, high)])
    return found


class Surrogates:
    """Replaces entities by a secret ``key``."""

    def __init__(self, key: bytes):
        self.key = key
        self.known = lru_cache(maxsize=100_000)(self._replacement)

    def _shuffled(self, value: int, size: int, context: str, back: bool = False) -> int:
        """A keyed permutation of the numbers below ``size``, or its inverse: a Feistel network, repeated while it leaves the range."""
        half = max(1, -(-(size - 1).bit_length() // 2))
        mask = (1 << half) - 1

        def mix(step: int, part: int) -> int:
            digest = blake2b(f"{step}|{context}|{part}".encode(), key=self.key, digest_size=64).digest()
            return int.from_bytes(digest * (1 + half // 512)) & mask

        while True:
            left, right = value >> half, value & mask
            for step in reversed(range(8)) if back else range(8):
                left, right = (right ^ mix(step, left), left) if back else (right, left ^ mix(step, right))
            value = left << half | right
            if value < size:
                return value

    def _number(self, value: int, size: int, context: str) -> int:
        """The number after ``value`` in a keyed cycle through all numbers below ``size``."""
        return self._shuffled((self._shuffled(value, size, context) + 1) % size, size, context, back=True)

    def permuted(self, text: str, kind: str, alphabet: str = "") -> str:
        """Another text of the same format; punctuation stays."""
        lower = [_lower(c) for c in text]
        members = [alphabet if c in alphabet else _class_of(c) for c in lower]
        value, size = 0, 1
        for c, m in zip(lower, members):
            value, size = value * len(m) + m.index(c), size * len(m)
        if size == 1:
            return text
        shape = "".join(m[0] for m in members)
        value, out = self._number(value, size, f"{kind}|{shape}"), []
        for m, c, low in zip(reversed(members), reversed(text), reversed(lower)):
            value, i = divmod(value, len(m))
            out.append(_upper(m[i]) if c != low else m[i])
        return "".join(reversed(out))

    def _until(self, fits, text: str, kind: str, alphabet: str = "") -> str:
        new = self.permuted(text, kind, alphabet)
        while not fits(new):
            new = self.permuted(new, kind, alphabet)
        return new

    def word_of_name(self, word: str) -> str:
        """The surrogate of one word of a name, the same wherever the word stands."""
        lower = "".join(map(_lower, word))
        if lower in PARTICLES:
            return word
        for (script, gender), names in GIVEN_NAMES.items():
            if lower in names:
                new = names[self._number(names.index(lower), len(names), f"{script} {gender}")]
                return new.upper() if word.isupper() and len(word) > 1 else new.capitalize() if word[0].isupper() else new
        # The last letter often tells the gender, so it stays; short names and ideographs change as a whole.
        end = "" if len(word) < 3 or _HAN.match(word) else word[-1]
        taken = {name for names in (PARTICLES, *GIVEN_NAMES.values()) for name in names}
        return self._until(lambda x: (x + end).lower() not in taken, word[:len(word) - len(end)], f"name {end.lower()}") + end

    def _digits(self, text: str, kind: str, start: int = 0, fits=lambda x: True) -> str:
        """``text`` with its digits from number ``start`` on replaced, whatever stands between them."""
        digits = "".join(c for c in text if c.isdecimal())
        new = iter(digits[:start] + self._until(fits, digits[start:], kind))
        return "".join(next(new) if c.isdecimal() else c for c in text)

    def _phone(self, text: str) -> str:
        """The country and trunk codes stay, so a number has one surrogate in all its notations."""
        digits = "".join(c for c in text if c.isdecimal())
        start = 0
        if text.startswith(("+", "00")):
            start = 0 if text[0] == "+" else 2
            start += next((n for n in (1, 2) if digits[start:start + n] in SHORT_CALLING_CODES), 3)
        elif len(digits) == 11 and digits[0] == "1":
            start = 1
        while start < len(digits) - 1 and digits[start] == "0":
            start += 1
        return self._digits(text, "phone", start, lambda x: x[0] != "0" or digits[start] == "0")

    def _replacement(self, kind: str, text: str) -> str:
        if kind == "email":
            user, _, host = text.rpartition("@")
            name, _, top = host.rpartition(".")
            return f"{self.permuted(user, 'user')}@{self.permuted(name, 'host')}.{top}"
        if kind == "secret":
            return self.permuted(text, kind, _HEX)
        if kind == "ip":
            number = sum(int(part) << 8 * (3 - i) for i, part in enumerate(text.split(".")))
            number = self._number(number, 1 << 32, kind)
            return ".".join(str(number >> 8 * (3 - i) & 255) for i in range(4))
        if kind == "card":
            valid = luhn(text)
            return self._digits(text, kind, fits=lambda x: luhn(x) == valid)
        if kind == "name":
            return NAME_WORD.sub(lambda m: self.word_of_name(m[0]), text)
        return self._phone(text) if kind == "phone" else self._digits(text, kind)

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with all entities replaced, and their number.

        Words of a titled name are replaced wherever else the text has them, with the same surrogates.
        """
        if not text:
            return text, 0
        found = find_entities(text)
        words = {w for start, end, kind in found if kind == "name" for w in NAME_WORD.findall(text[start:end])}
        words = {w for w in words if len(w) > 1 and _lower(w[0]) + w[1:] not in PARTICLES and (w[0].isupper() or not w[0].islower())}
        mention = None
        if words:
            han = {w for w in words if _HAN.match(w)}
            spaced = {form for w in words - han for form in (w, w.upper())}
            mention = regex.compile(r"(?<![\p{L}\p{M}])\L<spaced>(?![\p{L}\p{M}])|\L<han>", spaced=spaced or {"\0"}, han=han or {"\0"})
        out, at, n = [], 0, len(found)
        for start, end, kind in [*found, (len(text), len(text), None)]:
            between = text[at:start]
            if mention:
                between, more = mention.subn(lambda m: self.known("name", m[0]), between)
                n += more
            out += between, self.known(kind, text[start:end]) if kind else ""
            at = end
        return "".join(out), n


def luhn(text: str) -> bool:
    """Whether a number's check digit is right."""
    digits = [int(c) for c in reversed(text) if c.isdecimal()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def replace_private_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and identity numbers, secrets and names in ``text``.

    A name is found by the title before it; its words are then replaced in the whole text,
    with or without a title. In scripts without capitals a name has up to two words, in
    Chinese characters up to three characters. A number has one surrogate in all notations.

    Returns ``docs`` with ``text`` replaced and n_replaced, which replaces any column of that
    name. The same ``key`` gives the same surrogates. Null and empty texts stay as they are.
    """

    @pandas_udf("text string, n_replaced long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        surrogates = Surrogates(key)
        return pd.DataFrame([surrogates.replace(t) for t in texts], columns=["text", "n_replaced"])

    others = [c for c in docs.columns if c != "n_replaced"]
    return (docs.select(F.struct(*others).alias("row"), replaced("text").alias("new"))
            .select(*(F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in others), "new.n_replaced"))
