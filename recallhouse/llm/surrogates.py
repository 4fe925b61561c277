"""Replace personal data in texts by keyed surrogates of the same type and format.

A surrogate comes from a keyed permutation of all values of the same format: a
digit stays a digit, a vowel a vowel, a capital a capital, in the same script. So
equal values get equal surrogates in every document, and different values
different ones, without a table of them. No value is its own surrogate if the format has another one. Results that would collide
(a known given name for an unknown one) are passed over, which keeps the mapping
one-to-one. Check digits of cards and account numbers stay right. Known given names change places with others of the
same gender and script. In other Latin names, groups of letters are replaced by groups that names have, and the
ending stays, as it often tells the gender.

People are found by their titles, or by a known given name before another name. Every other mention of their names in the same text
gets the same surrogates.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters that may stand for each other.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáãèéêëìíîïòóôöõùúûü", "çñßšžčłńśź",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
#: Given names by gender and script.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    "Alice Amelia Amy Andrea Anna Barbara Beatrice Camille Carla Carmen Catherine Clara Claire Diana Elena Elisabeth Ella Emily "
    "Emma Eva Hannah Helen Ingrid Irene Isabel Jane Jessica Julia Karen Katharina Laura Lea Linda Lisa Lucia Lucie Margaret Maria "
    "Marie Marta Monica Nina Olivia Patricia Paula Petra Rachel Rebecca Rita Sandra Sarah Silvia Sophie Susan Teresa Ursula",
    "Adam Adrian Albert Alexander Andrew Anthony Antonio Arthur Benjamin Bernard Bruno Carlos Charles Christian Daniel David Diego "
    "Edward Emil Eric Felix Fernando Francis George Harold Henry Hugo Jacob James Jan Javier John Jonas Joseph Juan Julian Karl Kevin "
    "Leon Louis Lucas Manuel Martin Matthew Max Michael Miguel Nicolas Oliver Oscar Pablo Patrick Paul Peter Philip Pierre Rafael "
    "Richard Robert Samuel Simon Stefan Steven Thomas Tobias Victor Walter William",
    "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "Алексей Андрей Дмитрий Иван Михаил Николай Пётр Сергей"))
#: Groups of letters that names begin with, have inside and end with. Groups of one length stand for each other.
NAME_PARTS = tuple(parts.split() for parts in (
    "b d f g h j k l m n p r s t v w y z br bl ch cl cr dr fl fr gl gr kl kr ph pl pr sh sk sl sm sn sp st th tr "
    "sch str thr schm schn schr schw schl",
    "b c d f g h j k l m n p r s t v w x z bb bl br ch ck dd ff gg kh ld lf lk ll lm ls lt lv mb mm mp nd ng nk nn ns nt pp rb rd rf rg "
    "rk rl rm rn rr rs rt rv sh sk sl sp ss st th tr tt vr wl dst ldr lls mps nds ndr ngt nst ntr rst rth sch ssl tch tts",
    "c d f g h k l m n p r s t v w x y z ch ck dt ff gh hl hn hr ks ld ll lm ls lt mm mp nd ng nk nn ns nt ph rd rg rk rn rr rs rt rz sh "
    "sk ss st th tt tz wn cht ght hns lds lls nds nst rds rst rts sch tsch",
    "a e i o u ai au ea ee ei ia ie io oo ou"))
_PLACES = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
_POOLS = {name: pool for pool in GIVEN_NAMES for name in pool}


class Permutation:
    """Keyed permutations of range(n) for any n, each a single cycle.

    A Feistel network, walked until it ends below n, puts the numbers in a secret order; each
    one's image is the next in that order.
    """

    def __init__(self, key: bytes):
        self._key = key

    def _mixed(self, x: int, n: int, tweak: str, turns: range) -> int:
        """One pass of the network, or with falling ``turns`` the pass that undoes it."""
        half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
        low = (1 << half) - 1
        left, right = (x >> half, x & low) if turns.step > 0 else (x & low, x >> half)
        for turn in turns:
            said = f"{tweak}/{n}/{turn}/{right}".encode()
            left, right = right, left ^ int.from_bytes(hashlib.blake2b(said, key=self._key, digest_size=32).digest(), "big") & low
        return left << half | right if turns.step > 0 else right << half | left

    def _place(self, x: int, n: int, tweak: str, turns: range) -> int:
        x = self._mixed(x, n, tweak, turns)
        while x >= n:
            x = self._mixed(x, n, tweak, turns)
        return x

    def __call__(self, x: int, n: int, tweak: str, allowed: Callable[[int], bool] = lambda y: True) -> int:
        """The next allowed number below ``n`` after ``x`` in the secret order; ``x`` itself only if there is no other."""
        at = self._place(x, n, tweak, range(7, -1, -1))
        while True:
            at = (at + 1) % n
            y = self._place(at, n, tweak, range(8))
            if y == x or allowed(y):
                return y

    def ring(self, names: tuple[str, ...]) -> list[str]:
        """``names`` in keyed order; taking each one's neighbour never gives the name itself."""
        return sorted(names, key=lambda name: hashlib.blake2b(name.encode(), key=self._key).digest())


class _Unit(NamedTuple):
    """Letters of a value from ``start`` on that one of ``choices`` stands for, and which one they are."""

    start: int
    choices: tuple[str, ...] | str
    chosen: int


def _letters(value: str, start: int = 0) -> list[_Unit]:
    return [_Unit(i, *_PLACES[c]) for i, c in enumerate(value, start) if c in _PLACES]


@lru_cache(maxsize=None)
def _parts_like(kind: int, length: int) -> tuple[str, ...]:
    return tuple(part for part in NAME_PARTS[kind] if len(part) == length)


def _name_parts(name: str) -> list[_Unit]:
    """Groups of letters that names have; letters of other groups by themselves. The vowels at the end stay if there is more."""
    groups, units = list(re.finditer(r"[aeiou]+|[b-df-hj-np-tv-z]+|[^a-z]+|y+", name)), []
    for i, m in enumerate(groups):
        vowels, last = m[0][0] in "aeiou", i == len(groups) - 1
        choices = _parts_like(3 if vowels else 0 if i == 0 else 2 if last else 1, len(m[0]))
        if vowels and last and i:
            continue
        units += [_Unit(m.start(), choices, choices.index(m[0]))] if m[0] in choices else _letters(m[0], m.start())
    return units


def _replace(value: str, tweak: str, permute: Permutation, allowed: Callable[[str], bool] = lambda s: True,
             split: Callable[[str], list[_Unit]] = _letters) -> str:
    """Permute the units of ``value``, all together; characters in no unit and capitals stay."""
    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)

    def form(text: str) -> tuple[list, str]:
        """What the units of ``text`` are, and the text without them."""
        units, rest = split(text), list(text)
        for u in units:
            rest[u.start:u.start + len(u.choices[0])] = "\0" * len(u.choices[0])
        return [(u.start, u.choices) for u in units], "".join(rest)

    def spelled(number: int) -> str:
        out = list(lower)
        for u in units:
            number, chosen = divmod(number, len(u.choices))
            out[u.start:u.start + len(u.choices[0])] = u.choices[chosen]
        return "".join(out)

    def cased(text: str) -> str:
        return "".join(new.upper() if old != low else new for new, old, low in zip(text, value, lower))

    units, own = split(lower), form(lower)
    number, n = 0, 1
    for u in units:
        number, n = number + u.chosen * n, n * len(u.choices)
    tweak = f"{tweak}/{hashlib.blake2b(repr(own).encode(), digest_size=8).hexdigest()}"
    fits = lambda text: form(text) == own and allowed(cased(text))
    return cased(spelled(permute(number, n, tweak, lambda y: fits(spelled(y)))))


def _name(word: str, permute: Permutation) -> str:
    """The same surrogate wherever in a full name the word stands, and in capitals, too."""
    if word.isupper() and len(word) > 1:
        return _name(word.capitalize(), permute).upper()
    if pool := _POOLS.get(word):
        ring = permute.ring(pool)
        return ring[ring.index(word) - 1]
    return _replace(word, "name", permute, lambda s: s not in _POOLS, _name_parts)


def _person(m: re.Match, permute: Permutation) -> str:
    """Titles stay, and particles before other words."""
    stays = lambda w: w[0].lower() in _PARTICLES and w.end() < len(w.string)
    return (m["title"] or "") + _NAME_WORD.sub(lambda w: w[0] if stays(w) else _name(w[0], permute), m["name"])


def _further_mentions(people: list[str], permute: Permutation) -> Callable[[str], str | None]:
    """A function that gives the surrogate of a word if it names one of ``people``, also in capitals or with a genitive s."""
    words = {w for name in people for w in _NAME_WORD.findall(name) if len(w) > 1}
    known = {form for w in words if w.lower() not in _PARTICLES | _COMMON | _CALENDAR for form in (w, w.upper(), w.capitalize())}

    def surrogate(word: str) -> str | None:
        if word in known:
            return _name(word, permute)
        return _name(word[:-1], permute) + "s" if word[-1] == "s" and word[:-1] in known else None

    return surrogate


def _email(m: re.Match, permute: Permutation) -> str:
    """Case doesn't matter in addresses; the top-level domain stays."""
    local, domain = m[0].lower().split("@")
    host, _, top = domain.rpartition(".")
    return f"{_replace(local, 'mailbox', permute)}@{_replace(host, 'domain', permute)}.{top}"


def _address(m: re.Match, permute: Permutation) -> str:
    parts = [int(x) for x in m[0].split(".")]
    y = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ipv4")
    return ".".join(map(str, y.to_bytes(4, "big")))


def _regrouped(number: str, kind: str, permute: Permutation) -> str:
    """The same number gets the same digits however it is grouped."""
    new = iter(_replace(re.sub(r"\D", "", number), kind, permute))
    return re.sub(r"\d", lambda _: next(new), number)


def _luhn(digits: str) -> int:
    """The check digit that belongs behind ``digits``."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(m: re.Match, permute: Permutation) -> str | None:
    """Only numbers with the right check digit are cards, and their surrogates have it, too."""
    digits = re.sub(r"\D", "", m[0])
    if int(digits[-1]) != _luhn(digits[:-1]):
        return None
    new = _replace(digits[:-1], "card", permute)
    new = iter(f"{new}{_luhn(new)}")
    return re.sub(r"\d", lambda _: next(new), m[0])


def _account_check(country: str, number: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{number}{country}00")) % 97


def _account(m: re.Match, permute: Permutation) -> str | None:
    """The country stays. Words in capitals behind an account number don't belong to it."""
    value, rest = m[0], ""
    while True:
        plain = value.replace(" ", "")
        if len(plain) >= 15 and int(plain[2:4]) == _account_check(plain[:2], plain[4:]):
            break
        if " " not in value:
            return None
        value, _, last = value.rpartition(" ")
        rest = f" {last}{rest}"
    number = _replace(plain[4:], f"account/{plain[:2]}", permute)
    new = iter(f"{plain[:2]}{_account_check(plain[:2], number):02}{number}")
    return "".join(c if c == " " else next(new) for c in value) + rest


def _social(m: re.Match, permute: Permutation) -> str:
    """No number begins with 000, 666 or 9, and no part is all zeros."""
    return _replace(m[0], "social", permute, lambda s: bool(_SOCIAL.fullmatch(s)))


def _long_address(m: re.Match, permute: Permutation) -> str | None:
    """Addresses of a host itself, of nobody and times of day are left alone."""
    try:
        own = ipaddress.IPv6Address(m[0])
    except ValueError:
        return None
    if own.is_loopback or own.is_unspecified or len(re.findall("[0-9a-fA-F]+", m[0])) < 3:
        return None
    return str(ipaddress.IPv6Address(permute(int(own), 1 << 128, "ipv6")))


def _phone(m: re.Match, permute: Permutation) -> str:
    """The country code stays."""
    number = m["number"] or m["local"]
    return m[0].removesuffix(number) + _regrouped(number, "phone", permute)


def _secret(m: re.Match, permute: Permutation) -> str:
    """Hexadecimal digits stay such, so that the format remains valid."""
    value = m["secret"]
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        new = f"{permute(int(value, 16), 16 ** len(value), 'hex'):0{len(value)}x}"
        new = new.upper() if value != value.lower() else new
    else:
        new = _replace(value, "secret", permute)
    return m[0][:m.start("secret") - m.start()] + new


class Kind(NamedTuple):
    name: str
    hint: re.Pattern
    pattern: re.Pattern
    #: None if the match is nothing of this kind.
    surrogate: Callable[[re.Match, Permutation], str | None]


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Latin, Greek and Cyrillic capitals, and all letters of these scripts.
_CAPITAL = "".join(c for c in map(chr, range(0x530)) if c.isupper())
_LETTER = "".join(c for c in map(chr, range(0x530)) if c.isalpha())
#: Small words within names, which stay.
_PARTICLES = frozenset("van von der den de del della di da do dos das du des la le les el al bin ibn ter ten zu zum zur y e".split())
#: Words that begin sentences: they end a name, and elsewhere in a text they aren't one.
_COMMON = frozenset((
    "the this that these those he she it we you they his her its our your their there an and but or as at by for from if in "
    "is no not of on so then to was when who with er sie es wir ich ihr ein eine das die dem und aber als am im in mit wenn dann "
    "il elle ils elles nous vous je un une et mais dans ce cette él ella los las una pero en su con "
    "он она они мы вы это но на не по как").split())
#: Names that are also months or days: elsewhere in a text they aren't taken for the person.
_CALENDAR = frozenset((
    "january february march april may june july august september october november december monday tuesday wednesday thursday "
    "friday saturday sunday januar februar märz mai juni juli oktober dezember montag dienstag mittwoch donnerstag freitag samstag "
    "sonntag").split())
_SOCIAL = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}")
#: A word of a name, or an initial.
_NAME_WORD = re.compile(rf"(?<![^\W_])[{_CAPITAL}][{_LETTER}]*")
_PARTICLE = rf"(?:(?i:{'|'.join(sorted(_PARTICLES))})[ '’])*"
_PIECE = rf"(?:(?:[{_CAPITAL}]['’])?[{_CAPITAL}][{_LETTER}]+|[{_CAPITAL}]\.)"
_NAME = rf"{_PARTICLE}{_PIECE}(?:(?:[ -]|(?<=\.))(?!(?i:{'|'.join(sorted(_COMMON))})\b){_PARTICLE}{_PIECE})*"
#: What is looked for, in this order. The hint is a cheap test of whether a text can hold any.
KINDS = (
    Kind("secret", re.compile("[=:]"), re.compile(
        r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key))\s*[=:]\s*[\"']?(?P<secret>[\w+/=-]{12,})"), _secret),
    Kind("email", re.compile("@"), re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"), _email),
    Kind("ip", re.compile(r"\d\.\d"), re.compile(rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w]|\.\d)"), _address),
    Kind("ipv6", re.compile(r"[0-9a-fA-F]:[0-9a-fA-F:]"), re.compile(r"(?<![\w:.])[0-9a-fA-F:]*:[0-9a-fA-F]*:[0-9a-fA-F:]+(?![\w:])"), _long_address),
    Kind("account", re.compile(r"[A-Z]{2}\d\d"), re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?!\w)"), _account),
    Kind("social", re.compile(r"\d-\d\d-\d"), re.compile(rf"(?<![\w-]){_SOCIAL.pattern}(?![\w-])"), _social),
    Kind("card", re.compile(r"\d{4}"), re.compile(r"(?<![\w.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)"), _card),
    Kind("phone", re.compile(r"\d{3}"), re.compile(
        r"(?<![\w.])(?:\+\d{1,3}[ .-]?)(?P<number>(?:\(\d{1,4}\)|\d{1,4})[ .-]?\d{2,4}[ .-]?\d{3,4})(?!\w)|"
        r"(?<![\w.])(?P<local>\(\d{3}\) ?\d{3}[.-]\d{4}|\d{3}([.-])\d{3}\3\d{4})(?!\w)"), _phone),
    Kind("person", re.compile(r"\b(?:M|Dr|Prof|Herr|Frau|Se[ñn]|Sr|Г)"), re.compile(
        r"(?P<title>\b(?:(?:Mrs?\.?|Ms\.?|Miss|Dr\.|Prof\.|Professor|Herrn?|Frau|M\.|Mme|Monsieur|Madame|Señora?|Sra?\.|Господин|Госпожа) )+)"
        rf"(?P<name>{_NAME})"), _person),
    Kind("person", re.compile(f"[{_LETTER}] [{_CAPITAL}]"), re.compile(
        rf"(?P<title>)(?<![^\W_])(?P<name>(?:{'|'.join(_POOLS)}) (?!(?i:{'|'.join(sorted(_COMMON))})\b){_NAME})"), _person),
)


@lru_cache(maxsize=4)
def _permutation(key: bytes) -> Permutation:
    return Permutation(key)


def replace_text(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and how many; a text without findings comes back as it is."""
    if not text:
        return text, 0
    permute, found = _permutation(key), 0
    taken: list[tuple[int, int, str]] = []
    covered = bytearray(len(text))
    people: list[str] = []
    for kind in KINDS:
        if not kind.hint.search(text):
            continue
        for m in kind.pattern.finditer(text):
            if covered.find(1, m.start(), m.end()) < 0 and (new := kind.surrogate(m, permute)) is not None:
                taken.append((m.start(), m.end(), new))
                covered[m.start():m.end()] = b"\1" * (m.end() - m.start())
                found += 1
                if kind.name == "person":
                    people.append(m["name"])
    mention = _further_mentions(people, permute) if people else None
    out, at = [], 0
    for a, b, new in [*sorted(taken), (len(text), len(text), "")]:
        for m in _NAME_WORD.finditer(text, at, a) if mention else ():
            if other := mention(m[0]):
                out += text[at:m.start()], other
                at, found = m.end(), found + 1
        out += text[at:a], new
        at = b
    return "".join(out), found


def with_surrogates(docs: DataFrame, key: bytes, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates for the personal data in the whole ``text``, and their number as ``count``.

    A null or empty text stays as it is. A column named like ``count`` is replaced.
    """
    docs = docs.drop(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                at = batch.schema.get_field_index(text)
                new = [replace_text(t.as_py(), key) for t in batch.column(at)]
                columns = batch.columns
                columns[at] = pa.array([t for t, _ in new], pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in new], pa.int32())],
                                                 [*batch.schema.names, count])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(count, T.IntegerType())]))
