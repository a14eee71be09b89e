"""Personal data and secrets replaced by invented ones of the same kind.

Each detected entity gets a surrogate that depends on a secret key and on the
entity alone, so the same person or number has the same surrogate everywhere.
Letters stay letters and digits stay digits, card numbers keep a valid check digit,
names keep their gender and script, hosts of mail addresses get the domain reserved for
examples. Numbers, addresses, tokens and family names are permuted by a keyed Feistel
cipher over all strings of their format, so different entities can't meet in one
surrogate. Given names come from short lists, where a script has one; within a text a
taken name is passed over. A name found after a title is replaced wherever the text has
it. Dates, times and book numbers stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import slices

#: Titles by the gender they tell.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа"],
          "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н"], "": ["Dr", "Prof"]}
#: Given names by script and gender.
GIVEN = {("latin", "f"): ["Anna", "Clara", "Elena", "Irene", "Julia", "Laura", "Maria", "Nora", "Paula", "Sara"],
         ("latin", "m"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Simon"],
         ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
         ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"]}
#: Letters that stand for each other in numbers and tokens, and in names: vowels, consonants.
LETTERS = ["0123456789", "abcdefghijklmnopqrstuvwxyz"]
SOUNDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöüãõ", "çñšžčř", "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщ",
          "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ"]
#: Endings of family names that tell a gender.
ENDINGS = re.compile("(?:ов|ев|ёв|ин|ын|ск)(?:а|ий|ая)?$")

_TITLE = "|".join(re.escape(t) for ts in TITLES.values() for t in ts)
_DAY, _MONTH, _YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:1[5-9]|20)\d\d"
FINDER = re.compile(
    rf"(?P<plain>(?<![\w.-])(?:{_YEAR}([-/.]){_MONTH}\2{_DAY}|(?:{_DAY}([-/.]){_MONTH}|{_MONTH}([-/.]){_DAY})[-/.]{_YEAR})(?![\d-])"
    r"|(?<![\d:])\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?![\d:])|\bISBN(?:-1[03])?:?\s*[\d -]{9,16}[\dXx]\b)|"
    r"(?P<mail>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w.]*\d)"
    r"|(?<![\w.-])(?P<number>\+?\(?\d(?:[ ().-]{0,2}\d){8,18})(?!\w)"
    r"|(?<![\w-])(?P<token>(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{16,})(?![\w-])"
    rf"|\b(?P<title>{_TITLE})\b(?P<gap>\.?\s)(?P<name>[^\W\d_a-zа-я][^\W\d_]+(?:[ -][^\W\d_a-zа-я][^\W\d_]+)*)")


def _hash(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=32).digest(), "big")


def permuted(text: str, key: bytes, kind: str, letters: list[str] = LETTERS) -> str:
    """Another string of the same format: characters of the same of ``letters``, small or
    capital, in the same places. One-to-one for each format."""
    hexadecimal = re.fullmatch(r"(?=.*[a-f])[0-9a-f]{16,}", text) is not None
    alphabets = [*letters, *(x.upper() for x in letters if x.upper() != x)]
    sets = ["0123456789abcdef" if hexadecimal else next((a for a in alphabets if c in a), "") for c in text]
    places = [i for i, a in enumerate(sets) if a]
    form = (kind, hexadecimal, *(c if not a else a if letters is SOUNDS else len(a) for c, a in zip(text, sets)))
    half = len(places) // 2

    def number(at: list[int]) -> tuple[int, int]:
        return (reduce(lambda n, i: n * len(sets[i]) + sets[i].index(text[i]), at, 0),
                reduce(lambda n, i: n * len(sets[i]), at, 1))
    (a, most_a), (b, most_b) = number(places[:half]), number(places[half:])
    for turn in range(4):
        a = (a + _hash(key, form, turn, b)) % most_a
        b = (b + _hash(key, form, turn, a, "b")) % most_b
    out = list(text)
    for n, at in ((a, places[:half]), (b, places[half:])):
        for i in reversed(at):
            n, c = divmod(n, len(sets[i]))
            out[i] = sets[i][c]
    return "".join(out)


def _check_digit(digits: str) -> str:
    """The last digit of a card number, from those before it."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def _is_book(text: str) -> bool:
    """Whether a number is that of a book: 13 digits with its prefix and check digit."""
    digits = re.sub(r"\D", "", text)
    return (len(digits) == 13 and digits[:3] in ("978", "979")
            and sum(int(c) * (1 + 2 * (i % 2)) for i, c in enumerate(digits)) % 10 == 0)


def _octets(text: str, key: bytes) -> str:
    a, b, c, d = (min(int(x), 255) for x in text.split("."))
    high, low = a * 256 + b, c * 256 + d
    for turn in range(4):
        high = (high + _hash(key, "address", turn, low)) % 65536
        low = (low + _hash(key, "address", turn, high, "b")) % 65536
    return f"{high >> 8}.{high & 255}.{low >> 8}.{low & 255}"


def _number(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if len(digits) >= 13 and _check_digit(digits[:-1]) == digits[-1]:
        new = permuted(digits[:-1], key, "card")
        new = iter(new + _check_digit(new))
        return re.sub(r"\d", lambda _: next(new), text)
    land = re.match(r"\+\d{1,3}(?=[ (.-])", text)
    start = land.end() if land else 0
    return text[:start] + permuted(text[start:], key, "phone")


class Replacer:
    """Replaces what it finds in one text after another."""

    def __init__(self, key: bytes):
        self.key = key

    def _given(self, part: str, choices: list[str], used: dict[str, str]) -> str:
        at, taken = _hash(self.key, "name", part), set(used.values()) | set(used)
        free = (choices[(at + i) % len(choices)] for i in range(len(choices)))
        # With every name of the list taken, or without one, a permuted one is still distinct.
        return next((n for n in free if n not in taken), permuted(part, self.key, "name", SOUNDS))

    def _person(self, m: re.Match, used: dict[str, str]) -> str:
        """The surrogate of a name after a title; ``used`` keeps those of its parts."""
        script = "latin" if re.match("[A-zÀ-ž]", m["name"]) else "cyrillic" if re.match("[А-яЁё]", m["name"]) else ""
        gender = next(g for g, ts in TITLES.items() if m["title"] in ts)
        *given, family = re.split("([ -])", m["name"])
        own = [n for g in ("f", "m") if gender in ("", g) for n in GIVEN.get((script, g), [])]
        for part in given:
            if part not in " -" and part not in used:
                used[part] = self._given(part, own, used)
        if family not in used:
            ending = ENDINGS.search(family)
            stem = family[:ending.start()] if ending and ending.start() > 1 else family
            used[family] = permuted(stem, self.key, "family", SOUNDS) + family[len(stem):]
        return "".join(used.get(p, p) for p in (*given, family))

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many entities were replaced."""
        used: dict[str, str] = {}
        for m in FINDER.finditer(text):
            if m.lastgroup == "name":
                self._person(m, used)
        again = "|".join(map(re.escape, sorted(used, key=len, reverse=True)))
        finder = re.compile(rf"{FINDER.pattern}|\b(?P<again>{again})\b") if used else FINDER
        kept = 0

        def one(m: re.Match) -> str:
            nonlocal kept
            kind = m.lastgroup
            if kind == "plain" or (kind == "number" and _is_book(m[0])):
                kept += 1
                return m[0]
            if kind == "again":
                return used[m[0]]
            if kind == "name":
                return m["title"] + m["gap"] + self._person(m, used)
            if kind == "address":
                return _octets(m[0], self.key)
            if kind == "number":
                return _number(m[0], self.key)
            if kind == "mail":
                who, _, host = m[0].rpartition("@")
                name, dot, top = host.rpartition(".")
                # Ends in the reserved domain, so that no real mailbox is named.
                return f"{permuted(who, self.key, 'mail')}@{permuted(name, self.key, f'host {top}')}{dot}example"
            return permuted(m[0], self.key, "token")
        new, found = finder.subn(one, text)
        return new, found - kept


def _run(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(key)
        for rows, texts in slices(batches, "text"):
            out = [replacer.replace(t.decode()) for t in texts]
            null = rows.column("text").is_null().to_pylist()
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "n_replaced": pa.array([n for _, n in out], pa.int64()),
                 "text": pa.array([None if gone else t for (t, _), gone in zip(out, null)], pa.string())})
    return run


def without_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``n_replaced`` and ``text`` of every row of ``docs``, with
    surrogates for mail and network addresses, phone and card numbers, secret tokens
    and names after a title. A null text stays null. ``key``: up to 64 bytes; without
    it surrogates can't be traced back."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_run(key), "doc_id long, n_replaced long, text string"))
