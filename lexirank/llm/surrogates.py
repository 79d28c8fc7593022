"""Replaces personal data by keyed surrogates of the same type and format.

Every type is rewritten by a keyed permutation of the strings that share its
format: digits stay digits, letters stay letters of their script and class,
separators stay.  Equal entities therefore get equal surrogates in every
document, and different ones different surrogates.  A corpus-wide aggregate checks
that before the result is returned.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.spans import slices, text_bytes
from lexirank.llm.tables import stored

# Letters that replace each other, by script: vowels, then consonants.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρσφχψτ",
]

# Common given names by script and gender.
GIVEN = [
    "James John Robert Michael David Thomas Peter Paul Hans Karl Luis Carlos Pierre Jean Marco Stefan".split(),
    "Mary Anna Laura Susan Emma Julia Sarah Clara Greta Ingrid Maria Carmen Sophie Claire Elena Petra".split(),
    "Иван Пётр Сергей Дмитрий Андрей Николай Павел Олег".split(),
    "Анна Мария Ольга Елена Наталья Ирина Татьяна Юлия".split(),
    "Γιώργος Νίκος Δημήτρης Κώστας Πέτρος Ανδρέας Παύλος Στέλιος".split(),
    "Μαρία Ελένη Κατερίνα Σοφία Άννα Ειρήνη Δήμητρα Ζωή".split(),
]

TITLES = r"(?i:Mrs?\.|Ms\.|Dr\.|Prof\.)|Miss|Doctor|Professor|Herr|Frau|Señor|Señora|Monsieur|Madame|Mme|г-н|г-жа|Κύριος|Κυρία"
NAME = re.compile(rf"(?<!\w)(?:(?:{TITLES}) )+([^\W\d_]+)(?: ([^\W\d_]+))?(?!\w)")
# Without a title, people are known by a common given name before a capitalised word.
KNOWN = "|".join(sorted({name for pool in GIVEN for name in pool}))
UNTITLED = re.compile(rf"(?<!\w)({KNOWN}) ([^\W\d_]+)(?!\w)")
# Two colons alone also stand between names in code, so the first group must then be full.
IPV6 = re.compile(r"(?<![\w:.])(?=[0-9a-fA-F:]{0,38}\d)(?=[0-9a-fA-F]{4}:|(?:[0-9a-fA-F]{0,4}:){3})(?:[0-9a-fA-F]{0,4}:){2,7}(?:[0-9a-fA-F]{1,4})?(?![\w:]|\.\d)")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
LOCAL = re.compile(r"[\w.+%-]{1,64}\Z")
CODES = re.compile(r"""(?<![\w.])(?:
    (?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)
  | (?P<ssn>\d{3}-\d{2}-\d{4})(?!\w)
  | (?P<phone>\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)
      | \+\d{8,15}(?!\w)
      | \+\d(?:(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?\d){7,14}(?!\w)
      | (?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-]))
  | (?P<card>\d(?:[ -]?\d){12,18})(?!\w)
  | (?P<secret>(?=[a-fA-F]{0,40}\d)[0-9a-fA-F]{32,64})(?!\w)
  | (?-i:AKIA|ASIA|gh[pousr]_|xox[abpr]-|sk-)(?P<issued>[A-Za-z0-9-]{16,200})(?!\w)
)|(?<![^\W_])(?:token|key|secret|password)\s{0,3}[=:]\s{0,3}
    (?:["'](?P<value>[^"'\s]{8,200})["']|(?P<bare>(?=[a-z/+_-]{0,200}\d)[a-z0-9/+_-]{20,200})(?![\w]))""", re.VERBOSE | re.IGNORECASE)

# Bytes that some entity holds: digits and the at sign; names and secrets without them have known words.
_MARKS = np.zeros(256, bool)
_MARKS[[*range(48, 58), 64]] = True
# All of them start with one of the bytes looked for first, which skips most of a text quickly.
_WORDS = re.compile(b"(?=[A-Zdgkmpstx\xc2-\xf4])(?:%s)" % f"{TITLES}|AKIA|ASIA|gh[pousr]_|xox[abpr]-|sk-|(?i:token|key|secret|password)|(?:{KNOWN}) ".encode())


def is_address(text: str) -> bool:
    return max(map(int, text.split("."))) < 256


def ipv6_groups(text: str) -> list[int] | None:
    """The eight numbers of an address, None if ``text`` isn't one."""
    try:
        packed = ipaddress.IPv6Address(text).packed
    except ValueError:
        return None
    return [int.from_bytes(packed[i:i + 2], "big") for i in range(0, 16, 2)]


def iban_check(plain: str) -> int:
    """The check digits that an account number without spaces should have."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{plain[4:]}{plain[:2]}00")) % 97


def normal_form(kind: str, text: str) -> str:
    """Addresses in their shortest spelling, account numbers without spaces; other entities as they are."""
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(text))
    if kind == "iban":
        return text.replace(" ", "")
    return ".".join(str(int(x)) for x in text.split(".")) if kind == "ip" and is_address(text) else text


class Rewriter:
    """Keyed permutations of strings; ``key`` decides which."""

    def __init__(self, key: bytes):
        self.key = key
        self.classes = {c: "".join(x) for x in ("0123456789", *LETTERS, *(x.upper() for x in LETTERS)) for c in x}
        self.names = {}
        for pool in GIVEN:
            order = sorted(pool, key=lambda x: self._noise(x.encode(), 8))
            self.names |= dict(zip(order, order[1:] + order[:1]))

    def _noise(self, text: bytes, size: int) -> bytes:
        return hashlib.shake_256(len(self.key).to_bytes(2, "big") + self.key + text).digest(size)

    def permute(self, kind: str, values: list[int], bases: list[int]) -> list[int]:
        """A bijection of the numbers below ``bases``: halves shift each other in turn."""
        values = list(values)
        for turn in range(8):
            moved = range(turn % 2, len(values), 2)
            other = values[1 - turn % 2::2]
            noise = self._noise(f"{kind} {turn} {bases} {other}".encode(), 4 * len(moved))
            for k, i in enumerate(moved):
                values[i] = (values[i] + int.from_bytes(noise[4 * k:4 * k + 4], "big")) % bases[i]
        return values

    def text(self, kind: str, text: str, last: int = 0) -> str:
        """Rewrite every letter and digit within its class, but for the ``last`` characters."""
        at = [i for i in range(len(text) - last) if text[i] in self.classes]
        classes = [self.classes[text[i]] for i in at]
        found = self.permute(kind + re.sub(r"\w", "", text), [c.index(text[i]) for i, c in zip(at, classes)], list(map(len, classes)))
        out = list(text)
        for i, c, value in zip(at, classes, found):
            out[i] = c[value]
        return "".join(out)

    def digits(self, kind: str, text: str, most: int = 99) -> str:
        """Rewrite the last ``most`` digits and keep separators."""
        at = [i for i, c in enumerate(text) if c.isdecimal()][-most:]
        found = iter(self.permute(kind, [int(text[i]) for i in at], [10] * len(at)))
        places = set(at)
        return "".join(str(next(found)) if i in places else c for i, c in enumerate(text))

    def email(self, text: str) -> str:
        local, domain = text.lower().split("@")
        host, dot, top = domain.rpartition(".")
        return self.text("email", f"{local}@{host}") + dot + top

    def ip(self, text: str) -> str:
        """Addresses become addresses; other dotted numbers become others, so the two never meet."""
        if is_address(text):
            return ".".join(map(str, self.permute("ip", list(map(int, text.split("."))), [256] * 4)))
        found = self.digits("numbers", text)
        while is_address(found):
            found = self.digits("numbers", found)
        return found

    def ipv6(self, text: str) -> str:
        """Zeros stay zeros, so the short spelling keeps its shape."""
        groups = ipv6_groups(text)
        some = [i for i, value in enumerate(groups) if value]
        found = self.permute(f"ipv6 {some}", [groups[i] - 1 for i in some], [65535] * len(some))
        for i, value in zip(some, found):
            groups[i] = value + 1
        return str(ipaddress.IPv6Address(b"".join(value.to_bytes(2, "big") for value in groups)))

    def iban(self, text: str) -> str:
        """Keeps the country and gives right check digits."""
        plain = text.replace(" ", "")
        new = plain[:4] + self.text(f"iban {plain[:2]}", plain[4:])
        found = iter(f"{new[:2]}{iban_check(new):02d}{new[4:]}")
        return "".join(c if c == " " else next(found) for c in text)

    def card(self, text: str) -> str:
        """Keeps whether the check digit is right."""
        def check(digits: list[int]) -> int:
            return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10

        cut = max(i for i, c in enumerate(text) if c.isdecimal())
        new = self.digits("card", text[:cut])
        old, own = ([int(c) for c in x if c.isdecimal()] for x in (text[:cut], new))
        return new + str((int(text[cut]) - check(old) + check(own)) % 10)

    def secret(self, text: str) -> str:
        if not re.fullmatch("[0-9a-f]+|[0-9A-F]+", text):
            return self.text("secret", text)
        found = self.permute("hex", [int(c, 16) for c in text], [16] * len(text))
        digits = "".join(f"{v:x}" for v in found)
        return digits.upper() if text != text.lower() else digits

    def given_name(self, text: str) -> str:
        """Known names change within script and gender; others keep their last letter, which often shows gender."""
        if text in self.names:
            return self.names[text]
        found = self.text("name", text, last=1)
        while found in self.names:
            found = self.text("name", found, last=1)
        return found

    def surname(self, text: str) -> str:
        return self.text("surname", text)


def entities(text: str, write: Rewriter) -> list[tuple[int, int, str, str, str]]:
    """Start, end, type, normal form and surrogate of every entity, without overlaps."""
    found = []
    for m in DOMAIN.finditer(text):
        if local := LOCAL.search(text, max(0, m.start() - 64), m.start()):
            found.append((local.start(), m.end(), "email", text[local.start():m.end()].lower(), write.email(text[local.start():m.end()])))
    kinds: dict[str, Callable[[str], str]] = {
        "ip": write.ip, "card": write.card, "secret": write.secret, "value": write.secret, "bare": write.secret,
        "issued": write.secret,
        "ssn": lambda x: write.digits("ssn", x), "phone": lambda x: write.digits("phone", x, 10)}
    for m in CODES.finditer(text):
        kind = m.lastgroup
        found.append((*m.span(kind), "secret" if kind in ("value", "bare", "issued") else kind, normal_form(kind, m[kind]), kinds[kind](m[kind])))
    found += [(*m.span(), "ipv6", normal_form("ipv6", m[0]), write.ipv6(m[0])) for m in IPV6.finditer(text) if ipv6_groups(m[0])]
    for m in IBAN.finditer(text):
        plain = normal_form("iban", m[0])
        if plain[2:4] == f"{iban_check(plain):02d}":
            found.append((*m.span(), "iban", plain, write.iban(m[0])))
    people: dict[str, tuple[str, str]] = {}
    for m in chain(NAME.finditer(text), (m for m in UNTITLED.finditer(text) if m[2][0].isupper())):
        given, surname = (m[1], m[2]) if m[2] and m[2][0].isupper() else (None, m[1])
        if surname[0].isupper():
            people[surname] = ("surname", write.surname(surname))
            if given:
                people.setdefault(given, ("given name", write.given_name(given)))
    if people:
        for m in re.finditer(r"[^\W\d_]+", text):
            if m[0] in people:
                found.append((*m.span(), people[m[0]][0], m[0], people[m[0]][1]))
    out, end = [], 0
    for entity in sorted(found):
        if entity[0] >= end:
            out.append(entity)
            end = entity[1]
    return out


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and a column ``replaced``, the number of entities.

    Finds e-mail, IPv4 and IPv6 addresses, phone, card, bank account (IBAN) and social security
    numbers, secrets, and people named with a title or a common given name (then everywhere
    in that text).  Null texts stay null.  Raises
    an error if two different entities of a type got the same surrogate.  An existing column
    ``replaced`` is replaced.
    """
    columns = [c for c in docs.columns if c not in ("replaced", "__entities")]
    docs = docs.select(columns)
    secret = key.encode()
    schema = (docs.withColumn("replaced", F.lit(0).cast("bigint"))
              .withColumn("__entities", F.array().cast("array<struct<kind:string,entity:string,surrogate:string>>")).schema)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = Rewriter(secret)
        pairs = pa.list_(pa.struct({"kind": pa.string(), "entity": pa.string(), "surrogate": pa.string()}))
        for batch in batches:
            for part in slices(batch, text_col):
                data, offsets = text_bytes(part.column(text_col))
                marks = np.concatenate([[0], np.cumsum(_MARKS[data])])[offsets]
                some = set(np.flatnonzero(np.diff(marks)).tolist())
                some |= {int(np.searchsorted(offsets, m.start(), side="right")) - 1 for m in _WORDS.finditer(data)}
                texts, counts, lists = part.column(text_col).to_pylist(), [0] * part.num_rows, [[]] * part.num_rows
                for i in some:
                    pieces, end = [], 0
                    if found := entities(texts[i], write):
                        for start, stop, _, _, surrogate in found:
                            pieces += [texts[i][end:start], surrogate]
                            end = stop
                        counts[i] = len(found)
                        lists[i] = [{"kind": k, "entity": a, "surrogate": b} for k, a, b in dict.fromkeys(f[2:] for f in found)]
                        texts[i] = "".join(pieces) + texts[i][end:]
                arrays = [pa.array(texts, pa.string()) if c == text_col else part.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts, pa.int64()), pa.array(lists, pairs)],
                                                 [*columns, "replaced", "__entities"])

    done = stored(docs.mapInArrow(rewrite, schema), "surrogates")
    # One phone or card number may be written with different separators.
    plain = lambda c: F.when(F.col("e.kind").isin("phone", "card"), F.regexp_replace(c, "[^0-9]", "")).otherwise(
        F.lower(c)).alias(c.split(".")[1])
    shared = (done.select(F.explode("__entities").alias("e")).select("e.kind", plain("e.entity"), plain("e.surrogate"))
              .groupBy("kind", "surrogate").agg(F.min("entity").alias("a"), F.max("entity").alias("b")).where("a <> b"))
    if not shared.isEmpty():
        raise RuntimeError("two entities share a surrogate; use another key")
    return done.drop("__entities")
