"""Secrets in texts: fixed patterns, and values that are hard to guess.

The patterns find assigned credentials, cloud access keys and long hexadecimal
strings; their spans always stay.  Looser wording (``DB_PASS``, ``passphrase is``,
``aws_secret_access_key``, ``Authorization: Bearer``), also in German, French and
Spanish, gives further candidate values, and the whole of values that a pattern
leaves at their first sign.  Their guess cost decides: the cheapest way to put a
value together from common words, dates, repeats, keyboard walks and single
characters, found by dynamic programming.  A value that no such plan makes cheap
is a secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mlweave.llm.spans import Span, apart, listed
from mlweave.tables import load

KINDS = ("assign", "access", "hex", "guess")
HARD_BITS = 28.0
"""Common passwords with digits and signs stay below; 99 of 100 random values of
eight characters lie above."""
WORD_BITS = 50.0
"""Longer than nearly all words that no list holds."""

#: Words people build passwords from, the most common first.
COMMON_WORDS = (
    "password pass admin welcome login master dragon monkey letmein qwerty sunshine princess "
    "football baseball shadow superman batman trustno hello freedom whatever secret summer winter "
    "spring autumn love money test guest user root default changeme temp demo example sample "
    "token key value none null true false your here insert placeholder server system service "
    "database production staging internal public private the and for you with this that "
    "not are was has have "
    "been will can must should only same new old one two three all any from into out over about more "
    "very too also now then there what when where which who how why required needed missing wrong "
    "correct valid expired encrypted hidden stored saved sent lost stolen changed reset set read "
    "write file path name email mail phone number code data base table field string text type class "
    "object function return self config env environ environment process settings option param "
    "request response header session account client app application web site home local host port "
    "http https www com org net important different difficult possible available necessary "
    "compromised protected generated provided forgotten understood something anything nothing "
    "everything never always still easy hard strong weak long short safe good bad best first last "
    "access api process lambda love customer order product item index primary foreign ssl etc "
    "change enter type choose remember forget update create delete protect "
    "ing ion tion sion ment able ible ness less ful ous ive ity ary ory ent ant ence ance ated ised "
    "ized ters est pre pro con com dis mis per sub inter under ver").split()
#: The same in German, French and Spanish, without accents.
FOREIGN_WORDS = (
    "passwort kennwort hallo schatz geheim sommer winter fruhling herbst liebe fussball berlin "
    "sonne ist nicht das der die ein eine und falsch richtig hier "
    "motdepasse bonjour soleil amour azerty ete hiver printemps automne chouchou marseille "
    "doudou est pas les des une incorrect ici "
    "contrasena hola amor tequiero secreto verano invierno primavera otono estrella futbol "
    "barcelona madrid gato son los las una aqui").split()
#: Neighbouring keys, row by row.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                     r"""["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:(?ai:pass(?:word|wort|wd|phrase|code)|kennwort|mot de passe|contrase(?:ñ|Ñ|n)a|"""
    r"""pwd|secret|token|api[_ -]?key|credentials?|bearer)|"""
    r"""(?P<loose>(?ai:key|pass|schlüssel|clé|clave)(?![a-z])))[A-Za-z0-9_-]{0,40}["'\]]{0,2}\s{0,3}"""
    r"""(?:[:=]{1,2}>?|->|(?P<prose>\b(?:is|was|ist|war|lautet|est|était|es|era)\b:?)|"""
    r"""(?<=[Bb]earer)\s)\s{0,3}["'`]?"""
    r"""(?P<value>[^\s"'`<>,;]{6,})""")
#: Ordinary words and names made of them.
_WORDS = re.compile(r"[A-Za-z][a-z]*(?:[._-][a-z]+)*[^A-Za-z0-9]?")
_TRIGGERS = (b"pass", b"pwd", b"secret", b"token", b"key", b"credential", b"bearer", b"kennwort",
             b"contrase", *(w.encode() for w in ("schlüssel", "clé", "clave")))
_DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?[01]?\d[-/.]?[0-3]?\d|[0-3]?\d[-/.][01]?\d[-/.]"
                   r"(?:19|20)?\d\d|(?:19|20)\d\d)")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
_WORD_BITS = {w: math.log2(k + 2) for words in (FOREIGN_WORDS, COMMON_WORDS)
              for k, w in enumerate(words)}
_LONGEST = max(map(len, _WORD_BITS))
_PLAIN = str.maketrans("430157$@äöüàâçéèêëîïôûùáíóúñ", "aeoistsaaouaaceeeeiiouuaioun")
_SIDE = {frozenset(pair) for row in KEY_ROWS for pair in zip(row, row[1:], strict=False)}


def _char_bits(char: str) -> float:
    """Bits of one more character of a kind, by brute force; the signs that join
    words are the likeliest."""
    if char in "._-/":
        return 2.0
    return math.log2(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _steps(value: str) -> list[list[tuple[int, float]]]:
    """For every position the segments that end there: start and bits."""
    small = "".join([c.lower() if len(c.lower()) == 1 else c for c in value])
    plain = small.translate(_PLAIN)
    ends: list[list[tuple[int, float]]] = [[] for _ in range(len(value) + 1)]
    for end in range(3, len(value) + 1):
        for start in range(max(0, end - _LONGEST), end - 2):
            bits = _WORD_BITS.get(plain[start:end])
            if bits is not None:
                changed = value[start:end] != plain[start:end]
                ends[end].append((start, bits + 2.0 * changed))
    for m in _DATE.finditer(value):
        ends[m.end()].append((m.start(), 15.0 if len(m[0]) > 4 else 7.0))
    for m in _REPEAT.finditer(value):
        if len(m[0]) > 2:
            ends[m.end()].append((m.start(), sum(map(_char_bits, m[1]))
                                  + math.log2(len(m[0]) // len(m[1]))))
    start = 0
    for k in range(1, len(value) + 1):
        if k == len(value) or frozenset(small[k - 1:k + 1]) not in _SIDE:
            if k - start >= 3:
                ends[k].append((start, 6.0 + math.log2(k - start)))
            start = k
    return ends


def guess_bits(value: str) -> float:
    """Binary logarithm of the guesses that the cheapest plan needs."""
    best = [0.0]
    for end, segments in enumerate(_steps(value)[1:], 1):
        # One bit for every segment that starts: plans with more parts are rarer.
        cost = best[end - 1] + _char_bits(value[end - 1])
        best.append(min([cost, *(best[start] + bits + 1 for start, bits in segments)]))
    return best[-1]


def _hard(found: re.Match[str]) -> float:
    """Guess cost of a candidate value, or 0 if it is too easy to guess.  What
    reads like a word needs more in running text and after a mere ``key``."""
    bits = guess_bits(found["value"])
    doubtful = (found["loose"] or found["prose"]) and _WORDS.fullmatch(found["value"])
    return bits if bits >= (WORD_BITS if doubtful else HARD_BITS) else 0.0


def _reaches_further(span: Span, base: list[Span], text: str) -> bool:
    """Whether a span goes on behind the patterns' spans that it touches, by more
    than closing brackets."""
    touched = [b.end for b in base if b.start < span.end and span.start < b.end]
    return not touched or bool(text[max(touched):span.end].strip(")]}"))


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The patterns' spans of a text, and those that guess cost adds."""
    base = [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        base += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    small = text.encode().lower()
    if not any(t in small for t in _TRIGGERS):
        return base, []
    base += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    more = [(bits, Span(m.start("value"), 3, m.end("value"))) for m in _CONTEXT.finditer(text)
            if (bits := _hard(m))]
    return base, apart([x for x in more if _reaches_further(x[1], base, text)], [])


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: ``doc_id``, the patterns' counts ``n_assign,
    n_access, n_hex``, ``base_sha256`` of their listed spans, and ``spans``,
    theirs and those that guess cost adds.  Null texts count as empty; other
    columns of ``docs`` are ignored."""
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    types = [pa.int64()] * 4 + [pa.string()] * 2

    def row(text: str) -> tuple:
        base, more = find_secrets(text)
        return (*(sum(s.order == k for s in base) for k in range(3)),
                hashlib.sha256(listed(base, KINDS).encode()).hexdigest(),
                listed(base + more, KINDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(t.as_py() or "") for t in batch["text"]]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch([batch["id"], *(pa.array(c, t) for c, t in
                                                  zip(columns, types[1:], strict=True))],
                                  names=names)
    return (docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
            .mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, "
                             "base_sha256 string, spans string"))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in the whole ``documents`` table, to revoke and remove them."""
    return secrets(load(spark, source_dir, "documents"))
