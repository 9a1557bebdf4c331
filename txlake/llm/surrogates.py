"""Personal data in texts replaced by keyed surrogates of the same kind and format.

Addresses, phone, account, identity and card numbers, IP addresses and secrets are
found by pattern. So are names after a form of address or an introduction, and listed
given names before a surname; the words of a name found once are replaced in the whole
text, in capitals too. Not found are names that never stand so, and other spellings or
inflected forms of names, except an added s. Each finding is enciphered character by
character class: digits become digits, vowels vowels, capitals capitals, letters of
other scripts letters of that script, and punctuation stays, so a surrogate has the
script and format of its original. Given names from the lists below become other names
of the same gender and script.

The cipher is a permutation of all values of a format that moves every value.
Where a kind knows more than a format, such as a card number's check digit, a
surrogate that differs in it is enciphered again until it agrees, which keeps
the permutation. So no two originals of a kind share a surrogate, equal originals
have equal ones in all documents, and no task needs to know what others found.

Null texts stay null; texts without findings stay as they are byte for byte.
Repeated rows get equal surrogates. Other columns pass through.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import prod

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.quality import STOP_WORDS
from txlake.llm.words import slices

KEY_SETTING = "spark.txlake.surrogateKey"

#: Characters that stand for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
           "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "ابتثجحخدذرزسشصضطظعغفقکلمنوهی")
HEX_CLASSES = ("0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ")

#: Given names by gender and script.
GIVEN_NAMES = (
    ("Anna Maria Laura Julia Emma Sofia Clara Elena Alice Marie Sarah Lucia Carmen Camille Louise Hannah Emily Mary Linda Susan Karen Nancy "
     "Jennifer Jessica Elizabeth Barbara Margaret Olivia Charlotte Amelia Isabella Sophie Claire Isabelle Catherine Nathalie Chloé Katharina "
     "Sabine Monika Petra Ursula Heike Greta Lena Lea Marta Pilar Rosa Teresa Beatriz Paula Ana Inés").split(),
    ("Peter Thomas Daniel Martin David Lucas Paul Simon Adam Felix Hugo Jonas Carlos Pablo Louis Oscar John James Robert Michael William "
     "Richard Joseph Charles Christopher Matthew Anthony Andrew Steven George Edward Henry Jack Oliver Pierre Jean Jacques François Philippe "
     "Nicolas Antoine Hans Klaus Jürgen Wolfgang Stefan Andreas Sebastian Tobias José Juan Luis Miguel Javier Manuel Diego").split(),
    "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана".split(),
    "Иван Пётр Сергей Андрей Алексей Дмитрий Николай Михаил".split(),
    "مریم زهرا فاطمه سارا نرگس لیلا مینا شیرین".split(),
    "علی رضا محمد حسین مهدی امیر سعید حمید".split(),
)

#: Forms of address before a name.
TITLES = (r"Mr\.?|Mrs\.?|Ms\.?|Dr\.?|Prof\.|Herrn?|Frau|Señora?|Sra?\.|Madame|Mme|Monsieur|"
          r"[Гг]осподин|[Гг]оспожа|آقای|خانم|دکتر")

#: Phrases after which two words with capitals are a name.
INTRODUCTIONS = r"[Mm]y name is|[Nn]ame:|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Mm]eet|[Ss]igned(?: by)?"

_LOWER = "".join(c for c in map(chr, range(0x61, 0x530)) if c.islower())
_WORD = rf"[^\W\d_{_LOWER}][^\W\d_]{{1,30}}"
_NAME = rf"(?:[OD]['’])?{_WORD}(?:-{_WORD})*"
_PARTICLES = r"(?:(?:von|van|zu|de|der|den|del|du|di|da|la|le|bin) ){0,3}"
_CASED = "|".join(n for names in GIVEN_NAMES[:4] for n in names)
_PERSIAN = "|".join(n for names in GIVEN_NAMES[4:] for n in names)
_FULL_NAME = (rf"(?=[A-ZА-Я])(?:(?:{_CASED})[ -])+{_PARTICLES}{_NAME}"
              rf"|(?:(?:{_PERSIAN}) )+[^\W\d_]{{2,20}}(?:ی|زاده|پور|نژاد|نیا|فر|یان)(?!\w)")
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "key": r"(?<![0-9A-Za-z])(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,251}|github_pat_\w{22,251}|glpat-[\w-]{20,64}|AIza[\w-]{35}"
           r"|xox[abeprs]-[0-9A-Za-z-]{10,251}|[sr]k[_-](?:(?:live|test|proj)[_-])?[0-9A-Za-z]{20,251})(?![0-9A-Za-z])",
    "secret": r"(?<=[\"'=: ])(?=[A-Za-z]{0,39}\d)(?=\d{0,39}[A-Za-z])[0-9A-Za-z]{32,128}(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?=(?:[ A-Z]{0,6}\d){6})(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)",
    # Eight groups, or fewer around a double colon, as no time of day has.
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f:]{0,38}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?=[0-9A-Fa-f:]{6,39}(?![\w:]))[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6}::[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})(?![\w:])",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
             r"|(?<![\d.,+-])(?<!\d )[6-9]\d\d \d\d \d\d \d\d(?! ?\d)",
    # Numbers with a leading 0 and at least 9 digits, other than dates.
    "national": r"(?<![\w.,+/-])\(?0(?!\d[./-]\d\d[./-]\d{4}(?!\d))(?=(?:[ ./()-]{0,3}\d){8})"
                r"(?:\d(?:[ ./-]?\d\d){4}(?!\d)|\d{1,4}\)?(?: ?[/-] ?| )?\d{2,9}(?!\d)(?:[ -]\d{2,4}(?!\d)){0,3})",
    "identity": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?!\d)",
    "name": rf"(?<!\w)(?:(?:{TITLES}) )+(?P<titled>{_FULL_NAME}|{_PARTICLES}{_NAME}(?: (?!(?:{TITLES}) ){_PARTICLES}{_NAME})?)"
            rf"|(?<!\w)(?:{INTRODUCTIONS}) (?P<introduced>{_NAME} {_PARTICLES}{_NAME})|(?<!\w)(?:{_FULL_NAME})",
}

#: Words that may follow a name with a capital and are no part of it.
NO_NAMES = frozenset(w.capitalize() for w in STOP_WORDS)

#: Addresses of local networks, which stay local.
PRIVATE_NETWORKS = tuple(map(ipaddress.ip_network, ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")))

#: What every finding has in it, to pass over other texts quickly.
HINT = rf"[0-9@]|gh[pousr]_|xox|(?:{TITLES}) |(?:{INTRODUCTIONS}) |(?:{_CASED})[ -]|(?:{_PERSIAN}) "


@lru_cache(4096)
def script_class(character: str) -> str:
    """Letters, or digits, of the same script and case near ``character``; itself alone if it is neither."""
    kind = unicodedata.category(character)
    if kind[0] != "L" and kind != "Nd":
        return character
    script = unicodedata.name(character, "").split(" ")[0]
    for size in (64, 1024, 0x3000):
        start = ord(character) // size * size
        near = "".join(c for c in map(chr, range(start, start + size)) if unicodedata.category(c) == kind and unicodedata.name(c, "").split(" ")[0] == script)
        if len(near) > 1:
            return near
    return character


class Permutation:
    """A keyed permutation of the tuples with ``radices``, which leaves none in its place."""

    ROUNDS = 6

    def __init__(self, key: bytes, radices: tuple[int, ...]):
        half = len(radices) // 2
        self.radices, self.sizes = radices, (prod(radices[:half]), prod(radices[half:]))
        self.key = hashlib.blake2b(key + repr(radices).encode(), digest_size=32).digest()

    def _mask(self, turn: int, other: int, size: int) -> int:
        seed = turn.to_bytes(1, "big") + other.to_bytes((other.bit_length() + 7) // 8 or 1, "big")
        return int.from_bytes(hashlib.shake_256(self.key + seed).digest(size.bit_length() // 8 + 9), "big") % size

    def _run(self, value: int, turns: range, sign: int) -> int:
        parts = [*divmod(value, self.sizes[1])]
        for turn in turns:
            side = turn % 2
            parts[side] = (parts[side] + sign * self._mask(turn, parts[1 - side], self.sizes[side])) % self.sizes[side]
        return parts[0] * self.sizes[1] + parts[1]

    def move(self, digits: list[int]) -> list[int]:
        value = 0
        for d, r in zip(digits, self.radices, strict=True):
            value = value * r + d
        hidden = self._run(value, range(self.ROUNDS), 1)
        value = self._run((hidden + 1) % (self.sizes[0] * self.sizes[1]), range(self.ROUNDS)[::-1], -1)
        out = []
        for r in reversed(self.radices):
            value, d = divmod(value, r)
            out.append(d)
        return out[::-1]


def passes_check_digit(number: str) -> bool:
    """Whether the digits end in the check digit that payment cards carry."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def account_check(country: str, number: str) -> int:
    """The two check digits of an international bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in number + country + "00" if c != " ")) % 97


class Surrogates:
    """Surrogates under one key."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.pattern = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
        self.permutation = lru_cache(4096)(lambda kind, radices: Permutation(self.key + kind.encode(), radices))
        self.replace = lru_cache(65_536)(self._replace)

    def _encipher(self, kind: str, text: str, classes: tuple[str, ...] = CLASSES) -> str:
        own = [(i, x, next((c for c in classes if x in c), None) or script_class(x)) for i, x in enumerate(text)]
        found = [(i, c, c.index(x)) for i, x, c in own if len(c) > 1]
        if not found:
            return text
        out = list(text)
        moved = self.permutation(kind, tuple(len(c) for _, c, _ in found)).move([d for _, _, d in found])
        for (i, c, _), d in zip(found, moved, strict=True):
            out[i] = c[d]
        return "".join(out)

    def _until_alike(self, value: str, step: Callable[[str], str], trait: Callable[[str], object]) -> str:
        """Encipher until a trait of the original comes back, at the latest with the original itself."""
        wanted, out = trait(value), step(value)
        while trait(out) != wanted:
            out = step(out)
        return out

    def _address(self, value: str) -> str:
        octets = self.permutation("ip", (256,) * 4).move([int(x) for x in value.split(".")])
        return ".".join(map(str, octets))

    def _name(self, word: str) -> str:
        usual = word.capitalize()
        if word.isupper() and word != usual and usual.upper() == word:  # in capitals, it is still the same name
            return self._name(usual).upper()
        for names in GIVEN_NAMES:
            if word in names:
                return names[self.permutation("given", (len(names),)).move([names.index(word)])[0]]
        listed = {n for names in GIVEN_NAMES for n in names}
        return self._until_alike(word, lambda w: self._encipher("name", w), lambda w: w in listed)

    def _replace(self, kind: str, value: str) -> str:
        if kind == "email":
            name, ending = value.rsplit(".", 1)
            return f"{self._encipher(kind, name)}.{ending}"
        if kind == "phone":
            country = re.match(r"\+\d{1,3}(?=[ .(-])", value)
            at = country.end() if country else 0
            return value[:at] + self._encipher(kind, value[at:])
        if kind == "card":
            return self._until_alike(value, lambda v: self._encipher(kind, v), passes_check_digit)
        if kind == "ip":
            return self._until_alike(value, self._address, lambda v: any(ipaddress.ip_address(v) in n for n in PRIVATE_NETWORKS))
        if kind in ("secret", "ipv6"):
            return self._encipher(kind, value, HEX_CLASSES)
        if kind == "key":
            prefix = re.match(r"A[KS]IA|AIza|github_pat_|[a-z]+[_-](?:(?:live|test|proj)[_-])?", value).end()
            return value[:prefix] + self._encipher(kind, value[prefix:], HEX_CLASSES)
        if kind == "account":
            number = self._encipher(kind + value[:2], value[4:])
            check = (int(value[2:4]) - account_check(value[:2], value[4:]) + account_check(value[:2], number)) % 100
            return f"{value[:2]}{check:02d}{number}"
        if kind == "national":
            at = value.index("0") + 1
            return value[:at] + self._encipher(kind, value[at:])
        if kind == "identity":
            return self._encipher(kind, value)
        return re.sub(r"[^\W\d_]{2,}", lambda m: m[0] if m[0][0].islower() else self._name(m[0]), value)

    def _findings(self, text: str) -> list[tuple[int, int, str]]:
        """Where personal data begins and ends, and its kind, in order."""
        found = []
        for m in self.pattern.finditer(text):
            kind = next(k for k in PATTERNS if m[k] is not None)
            found.append((*m.span("titled" if m["titled"] else "introduced" if m["introduced"] else kind), kind))
        names = {w for a, b, kind in found if kind == "name" for w in re.findall(r"[^\W\d_]{2,}", text[a:b]) if not w[0].islower()} - NO_NAMES
        if names:
            word = "|".join(sorted(names | {w.upper() for w in names if len(w) > 2}, key=lambda w: (-len(w), w)))
            mention = re.compile(rf"(?<!\w)(?:{word})(?:[ -](?:{word}))*(?=s?(?!\w))")
            gaps = zip([0, *(b for _, b, _ in found)], [*(a for a, _, _ in found), len(text)], strict=True)
            found += [(*m.span(), "name") for a, b in gaps for m in mention.finditer(text, a, b)]
        return sorted(found)

    def mask(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many."""
        out, at, changed = [], 0, 0
        for a, b, kind in self._findings(text):
            surrogate = self.replace(kind, text[a:b])
            out += text[at:a], surrogate
            at = b
            changed += surrogate != text[a:b]
        return "".join([*out, text[at:]]), changed


def replace_personal_data(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number of replacements as column ``count`` if named."""
    schema = docs.drop(count).schema if count else docs.schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            found = [0] * batch.num_rows
            changed = {}
            for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, HINT), False)).to_pylist():
                changed[i], found[i] = surrogates.mask(texts[i].as_py())
            if any(found):
                texts = pa.array([changed.get(i, x) for i, x in enumerate(texts.to_pylist())], texts.type)
            columns = [texts if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(found, pa.int64())] * bool(count), names + [count] * bool(count))

    out = schema if not count else f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema.fields)}, `{count}` bigint"
    return docs.select(*[F.col(f"`{n}`") for n in names]).mapInArrow(run, out)


def session_key(spark: SparkSession) -> str:
    """The key from the session's settings; without one, a fixed key for trials, whose surrogates anyone can undo."""
    return spark.conf.get(KEY_SETTING, "trial")


def masked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and their number."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, session_key(spark), count="n_replaced")
