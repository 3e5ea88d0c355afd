"""Personal data in texts: fixed patterns first, then a character tagger.

The patterns find e-mail addresses, IP addresses, payment card numbers and
international phone numbers.  Their spans always stay.  A bidirectional LSTM
with CRF transitions, trained on the patterns' own spans in a bounded sample of
the documents and on rewritten forms of them (spaced or bracketed signs, signs in
words as in ``name at host dot com``, phone numbers without a country code), adds
what is written differently.

A span holds at least one digit, ``@`` or ``dot`` as a word.  Windows are therefore
read wherever one of these lies outside the patterns' spans; all other text cannot
hold a further span.  Windows overlap by half.  Where they do, the label probabilities
of a character are averaged, the more central window counting more, and spans are
read off the joined text.  A span that runs into the rim of what was read has the
next windows read as well, so its length and place do not matter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mlweave.llm.char_tagger import STRIDE, WINDOW, CharTagger, char_codes
from mlweave.llm.spans import Span, apart, listed
from mlweave.tables import load

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 4000
"""Documents whose spans train the tagger, chosen by a hash of their id."""
SAMPLE_WINDOWS = 6000
WINDOWS_A_DOC = 8
"""Training windows of one document, so that no document fills the sample."""
CHARS_AT_ONCE = 4_000_000
"""Texts are read together up to this many characters; a longer one by itself."""
STEPS = 200
SURE = 0.95
FAIR = 0.8
"""Enough for what is also built like an address."""
RIM = (WINDOW - STRIDE) // 2
"""Characters at the ends of a window that are more central in the next one."""

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_HOST_REST = re.compile(r"(?:[.-]?[A-Za-z0-9]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOT = re.compile(r"(?<=[ (\[{])(?ai:dot)(?=[ )\]}])")
_SIGNAL = re.compile(f"[0-9@]+|{_DOT.pattern}")
#: An address with its signs in words.
_IN_WORDS = re.compile(r"[A-Za-z0-9._%+-]{1,64}+(?: ?[(\[{] ?(?ai:at|@) ?[)\]}] ?| (?ai:at|@) |@)"
                       r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*"
                       r"(?:(?: ?[(\[{] ?(?ai:dot) ?[)\]}] ?| (?ai:dot) |\.)[A-Za-z0-9-]+)+")
ADDRESS = 320
"""Most characters of an e-mail address on either side of its tagged part."""
#: Weight of each place of a window.
_CENTRAL = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None] ** 2.0


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, sign + 1) if start < sign else None
        if host:
            done = host.end()
            yield start, done
        sign = text.find("@", max(done, sign + 1))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find in a text, each kind by itself."""
    spans = [Span(a, 0, b) for a, b in _emails(text)]
    if _SIGNAL.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups()):
                spans.append(Span(m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
                spans.append(Span(m.start(), 3, m.end()))
    return spans


def _windows(text: str, base: list[Span]) -> list[int]:
    """Starts of the windows that could hold a further span."""
    edges = sorted((s.start, s.end) for s in base)
    starts, k = set(), 0
    for m in _SIGNAL.finditer(text):
        while k < len(edges) and edges[k][1] <= m.start():
            k += 1
        if k < len(edges) and edges[k][0] <= m.start() and m.end() <= edges[k][1]:
            continue
        first = max(0, m.start() // STRIDE - 1)
        starts.update(range(first, (m.end() - 1) // STRIDE + 1))
    return [STRIDE * k for k in sorted(starts)]


class Finder:
    """Patterns and tagger together."""

    def __init__(self, tagger: CharTagger | None):
        self.tagger = tagger

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text the patterns' spans and those that the tagger adds."""
        out, first, held = [], 0, 0
        for k, text in enumerate(texts):
            if held and held + len(text) > CHARS_AT_ONCE:
                out += self._find_together(texts[first:k])
                first, held = k, 0
            held += len(text)
        return out + self._find_together(texts[first:])

    def _find_together(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        base = [pattern_spans(t) for t in texts]
        read: list[dict[int, np.ndarray]] = [{} for _ in texts]
        where = [(k, at) for k, text in enumerate(texts) for at in _windows(text, base[k])
                 ] if self.tagger else []
        added: list[list[tuple[float, Span]]] = [[] for _ in texts]
        while where:
            for some in range(0, len(where), 512):
                part = where[some:some + 512]
                chance = self.tagger.probabilities(
                    char_codes([texts[k][at:at + WINDOW] for k, at in part]))
                for (k, at), own in zip(part, chance, strict=True):
                    read[k][at] = own
            changed = sorted({k for k, _ in where})
            where = []
            for k in changed:
                added[k], more = _tagged(texts[k], read[k])
                where += [(k, at) for at in more]
        return [(b, apart(a, b)) for a, b in zip(added, base, strict=True)]


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """An address does not begin at its sign, nor begin or end within a word.  One
    with its signs in words has a name, ``at`` and a host; otherwise it is empty."""
    if not set("@.").intersection(text[start:end]) or _DOT.search(text, start, end):
        for m in _IN_WORDS.finditer(text, max(0, start - ADDRESS), end + ADDRESS):
            if m.start() < end and start < m.end():
                return m.span()
        return start, start
    if text[start] in " ([{@":
        while start and text[start - 1] in " ([{":
            start -= 1
    while start and text[start - 1] in _LOCAL:
        start -= 1
    rest = _HOST_REST.match(text, end) if text[end - 1] in _LOCAL else None
    return start, rest.end() if rest else end


def _tagged(text: str, read: dict[int, np.ndarray]) -> tuple[list[tuple[float, Span]], list[int]]:
    """Sure spans of a text, and the starts of windows that must still be read
    to see where spans end."""
    out, more = [], set()
    starts = sorted(read)
    first = 0
    for k, at in enumerate(starts, 1):
        if k < len(starts) and starts[k] == at + STRIDE:
            continue
        low, high = starts[first], min(at + WINDOW, len(text))
        total = np.zeros((at + WINDOW - low, read[at].shape[1]))
        for start in starts[first:k]:
            total[start - low:start - low + WINDOW] += _CENTRAL * read[start]
        first = k
        chance = total[:high - low] / total[:high - low].sum(axis=1, keepdims=True)
        labels = chance.argmax(axis=1)
        if not labels.any():
            continue
        edges = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        for a, b in pairwise(edges.tolist()):
            if not labels[a]:
                continue
            # As many windows again as the span is long, so that few turns are needed.
            count = 1 + (b - a) // STRIDE
            if low > 0 and a < RIM:
                more.update(range(max(0, low - count * STRIDE), low, STRIDE))
            if high < len(text) and b > high - low - RIM:
                more.update(range(at + STRIDE, min(at + (count + 1) * STRIDE, len(text)), STRIDE))
            # The ends are less sure than the rest, so they do not count.
            sure = float(np.median(chance[a:b, labels[a]]))
            start, end = low + a, low + b
            if sure < FAIR:
                continue
            if labels[a] == 1:
                start, end = _whole_address(text, start, end)
            elif number := _DIGITS.match(text, end - 1):
                end = number.end()
            own = text[start:end]
            if len(own) >= 7 and _SIGNAL.search(own) and (
                    sure >= SURE or labels[a] == 1 and _IN_WORDS.fullmatch(own)):
                out.append((sure, Span(start, int(labels[a]) - 1, end)))
    return out, sorted(more - read.keys())


def rewritten(value: str, kind: int, turn: int) -> str:
    """Another way to write a value that the patterns miss."""
    if kind == 0:
        name, host = value.split("@", 1)
        sign, dot = ((" @ ", "."), ("(@)", "."), ("[@]", "."), (" at ", " dot "),
                     (" [at] ", " [dot] "), ("(at)", "(dot)"))[turn % 6]
        return name + sign + host.replace(".", dot)
    if kind == 1:
        return value.replace(".", ("[.]", "(.)", " . ")[turn % 3])
    if kind == 3:
        digits = re.sub("[^0-9]", "", value)[-10:]
        return (f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", f"{digits[:3]}-{digits[3:6]}-{digits[6:]}",
                f"{digits[:3]}.{digits[3:6]}.{digits[6:]}")[turn % 3]
    return value


def lengthened(address: str, words: list[str], rng: np.random.Generator) -> str:
    """An e-mail address with more parts around its sign, made of ``words``, or
    with words only."""
    def parts(most: int) -> str:
        return "".join(words[int(rng.integers(len(words)))] + ".-"[int(rng.integers(2))]
                       for _ in range(int(rng.integers(most))))
    name, host = address.split("@", 1)
    if words and not rng.integers(3):
        one, two = (words[int(k)] for k in rng.integers(len(words), size=2))
        return f"{one}@{two}.{host.rsplit('.', 1)[1]}"
    return f"{parts(4)}{name}@{parts(7)}{host}" if words else address


def training_windows(text: str, seed: int) -> list[tuple[str, bytes]]:
    """Windows around the digits and ``@`` of a text with a label for each
    character; every other span is rewritten, and half of the addresses are
    lengthened."""
    rng = np.random.default_rng(seed)
    words = re.findall(r"\b[a-z]{2,12}\b", text[:2000])
    parts, labels, at = [], [], 0
    for n, span in enumerate(sorted(pattern_spans(text))):
        if span.start < at:
            continue
        value = text[span.start:span.end]
        if span.order == 0 and rng.integers(2):
            value = lengthened(value, words, rng)
        if n % 2 or value != text[span.start:span.end]:
            value = rewritten(value, span.order, int(rng.integers(6)))
        parts += [text[at:span.start], value]
        labels += [bytes(span.start - at), bytes([span.order + 1]) * len(value)]
        at = span.end
    whole, marks = "".join([*parts, text[at:]]), b"".join([*labels, bytes(len(text) - at)])
    out = []
    for m in _SIGNAL.finditer(whole):
        if not out or m.start() >= out[-1][0] + WINDOW:
            out.append((max(0, m.start() - int(rng.integers(WINDOW - 8))),))
    return [(whole[a:a + WINDOW], marks[a:a + WINDOW].ljust(WINDOW, b"\0")) for (a,) in out[:WINDOWS_A_DOC]]


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample: int = SAMPLE_DOCS, steps: int = STEPS) -> CharTagger | None:
    """Fit the tagger on the windows of at most ``sample`` documents with a
    digit or ``@`` in their text; None if there is nothing to learn from."""
    usable = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    chosen = (usable.where("text rlike '[0-9@]'").select("id").where("id is not null")
              .orderBy(F.xxhash64("id"), "id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [w for i, t in zip(batch["id"].to_pylist(), batch["text"].to_pylist(),
                                      strict=True) for w in training_windows(t, abs(int(i)))]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()),
                                   pa.array([r[1] for r in rows], pa.binary())],
                                  names=["window", "labels"])
    # At most SAMPLE_WINDOWS windows of WINDOW characters reach the driver.
    windows = (usable.join(F.broadcast(chosen), "id")
               .mapInArrow(run, "window string, labels binary")
               .orderBy(F.xxhash64("window"), "window").limit(SAMPLE_WINDOWS).collect())
    if not windows:
        return None
    tagger = CharTagger.fresh(len(KINDS) + 1)
    labels = np.frombuffer(b"".join(bytes(w.labels) for w in windows), np.uint8)
    tagger.fit(char_codes([w.window for w in windows]),
               labels.reshape(-1, WINDOW).astype(np.int64), steps)
    return tagger


def personal_data(docs: DataFrame, tagger: CharTagger | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Personal data of every text: ``doc_id``, the patterns' counts ``n_email,
    n_ip, n_card, n_phone``, ``base_sha256`` of their listed spans, and
    ``spans``, theirs and the tagger's.  Null texts count as empty; other
    columns of ``docs`` are ignored."""
    finder = Finder(tagger)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    types = [pa.int64()] * 5 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                found = finder.find([t or "" for t in some["text"].to_pylist()])
                rows = [(*(sum(s.order == k for s in base) for k in range(len(KINDS))),
                         hashlib.sha256(listed(base, KINDS).encode()).hexdigest(),
                         listed(base + more, KINDS)) for base, more in found]
                yield pa.record_batch(
                    [some["id"], *(pa.array(c, t) for c, t in
                                   zip(zip(*rows, strict=True), types[1:], strict=True))],
                    names=names)
    return (docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
            .mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                             "base_sha256 string, spans string"))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as ``<EMAIL>``.
    Overlapping spans become one, named by the first."""
    parts, at = [], 0
    for span in sorted(spans):
        if span.start >= at:
            parts += [text[at:span.start], f"<{KINDS[span.order].upper()}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, tagger: CharTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text_col`` replaced; all columns
    and rows stay, null texts stay null."""
    finder = Finder(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                texts = some[text_col].to_pylist()
                found = finder.find([t or "" for t in texts])
                clean = [None if t is None else redacted(t, [*base, *more])
                         for t, (base, more) in zip(texts, found, strict=True)]
                k = some.schema.get_field_index(text_col)
                yield some.set_column(k, some.schema.field(k), pa.array(clean, some.schema.types[k]))
    return docs.mapInArrow(run, docs.schema)


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, to redact it before the
    texts are used for training."""
    docs = load(spark, source_dir, "documents")
    return personal_data(docs, train_tagger(docs))
