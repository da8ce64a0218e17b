"""Personal data in texts: exact patterns, extended by a trained tagger.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. A
character-level tagger, trained on the corpus's own matches and on respelled copies of
them, adds what the patterns miss, such as ``ann (at) mail.example.com``, ``ann AT mail
DOT example DOT com`` or a phone number without its plus sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrow_text import byte_values
from quayside.llm.sequence_tagger import PAD, WINDOW, Tagger, symbols

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9+][0-9 .()+-]*")  # every ip, card and phone number lies inside one such run
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

CONTEXT = 24  # characters that the tagger sees on either side of digits, an at sign or a dot in words; all kinds hold one
AT_SIGNS = ("@", "(at)", "[at]")
_SPELT = re.compile(r"[(\[]at[)\]]|(?<![A-Za-z])dot(?![A-Za-z])", re.IGNORECASE)
# An address with any at sign and dots, in words or not. A bare "at" needs a dot in words
# after it ("look at example.com" is no address), and names hold at most three of those.
_SPELT_DOT = r"(?: ?[(\[]dot[)\]] ?| dot )"
_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:{_SPELT_DOT}[A-Za-z0-9._%+-]++){{0,3}}"
    rf"(?: ?(?:@|[(\[]at[)\]]) ?| at (?=[A-Za-z0-9.-]++{_SPELT_DOT}))"
    rf"[A-Za-z0-9-]++(?:(?:\.|{_SPELT_DOT})[A-Za-z0-9-]++)+",
    re.IGNORECASE,
)
# What a span of each kind may extend to where the tagger marks only a part of it.
_WHOLE = (
    _ADDRESS,
    re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:(?: ?[.,] ?|\[\.\]|\(\.\)|{_SPELT_DOT})[0-9]{{1,3}}){{3}}(?![0-9])", re.IGNORECASE),
    re.compile(r"(?<![0-9])[0-9](?:[ ./_-]?[0-9])++"),
    re.compile(r"(?<![0-9])(?:tel:)?\+?[0-9](?:[ ()./-]{0,2}[0-9])++"),
)
UNSURE_DIGITS = 8  # a passage with this many may hold a phone or card number
LEAST_DIGITS = 4  # the fewest digits of an ip, card or phone number
APART = 3  # characters that may stand between its digits, as in 10[.]0[.]0[.]1

LONGEST_LEARNT = 4 * WINDOW  # longer passages are learnt in pieces

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield 0, start, end
        at = text.find("@", max(at + 1, end))


def _numbers(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Base spans made of digits, and all neighbouring runs with enough digits for one."""
    spans, runs = [], []
    first, last, near = 0, -APART - 1, 0  # bounds and digits of the runs close to each other
    for run in _NUMERIC.finditer(text):
        start, end = run.span()
        digits = len(_NOT_DIGIT.sub("", run[0]))
        if start - last > APART:
            if near >= LEAST_DIGITS:
                runs.append((first, last))
            first, near = start, 0
        last, near = end, near + digits
        if digits < LEAST_DIGITS:
            continue
        for m in _IP.finditer(text, start, end):
            if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
                spans.append((1, *m.span()))
        for m in _CARD.finditer(text, start, end):
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
        for m in _PHONE.finditer(text, start, end):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((3, *m.span()))
    if near >= LEAST_DIGITS:
        runs.append((first, last))
    return spans, runs


def base_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Pattern matches by kind and start, and the passages that may hold more."""
    spans, runs = _numbers(text)
    spans += _emails(text)
    at = text.find("@")
    while at >= 0:
        runs.append((at, at + 1))
        at = text.find("@", at + 1)
    low = text.lower()
    if "dot" in low or "(at)" in low or "[at]" in low:
        runs += [m.span() for pattern in (_SPELT, _ADDRESS) for m in pattern.finditer(text)]
    passages: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        read = passages[-1][1] if passages else 0
        start, end = max(start - CONTEXT, 0), max(min(end + CONTEXT, len(text)), read)
        while start > read and not text[start - 1].isspace():  # no word is cut
            start -= 1
        while read < end < len(text) and not text[end].isspace():
            end += 1
        if passages and start <= read:
            passages[-1] = passages[-1][0], end
        else:
            passages.append((start, end))
    return sorted(spans), passages


RESPELLINGS = (7, 5, 3, 3)  # ways to respell each kind


def respell(kind: int, text: str, rng: np.random.Generator) -> str:
    """A span as people write it to evade patterns, or carelessly."""
    pick = int(rng.integers(RESPELLINGS[kind]))
    if kind == 0:
        at, dot = ((" @ ", "."), (" (at) ", "."), ("[at]", "."), (" AT ", " DOT "), (" at ", " dot "), ("(AT)", "."), (" (at) ", " (dot) "))[pick]
        return at.join(part.replace(".", dot) for part in text.split("@"))
    if kind == 1:
        return text.replace(".", ("[.]", " . ", ",", " dot ", " DOT ")[pick])
    digits = _NOT_DIGIT.sub("", text)
    if kind == 2:
        return (".", "/", "_")[pick].join(digits[k : k + 4] for k in range(0, len(digits), 4))
    return (text.lstrip("+"), "00" + text.lstrip("+"), "tel:" + digits)[pick]


def _cut(start: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """A passage in pieces short enough to learn from, cut before a span rather than inside."""
    while end - start > LONGEST_LEARNT:
        cut = start + LONGEST_LEARNT
        cut = next((a for _, a, b in spans if start < a < cut < b), cut)
        yield start, cut
        start = cut
    yield start, end


def train_tagger(docs: DataFrame, max_passages: int = 1500, seed: int = 11) -> Tagger | None:
    """Fit a tagger on at most ``max_passages`` passages around pattern matches.

    Passages are drawn by a hash of their text. Each labelled one is learnt twice, as
    found and respelled. Without any match in the corpus there is nothing to learn and
    no tagger.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (t.decode() for t in byte_values(batch.column("text"))):
                spans, passages = base_spans(text)
                for start, end in (piece for passage in passages for piece in _cut(*passage, spans)):
                    own = [v for k, a, b in spans if a < end and start < b for v in (k, max(a, start) - start, min(b, end) - start)]
                    # Long numbers and addresses that no pattern matches may still be personal data: not learnt.
                    unsure = "@" in text[start:end] or _ADDRESS.search(text, start, end)
                    if own or not (unsure or len(_NOT_DIGIT.sub("", text[start:end])) >= UNSURE_DIGITS):
                        rows.append((text[start:end], own))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["passage", "spans"]
            )

    found = docs.select("text").mapInArrow(extract, "passage string, spans array<int>").distinct()
    rows = found.orderBy(F.xxhash64("passage"), "passage").limit(max_passages).collect()
    rng = np.random.default_rng(seed)
    windows, tags = [], []
    for row in rows:
        spans = np.array(row["spans"], int).reshape(-1, 3)
        for changed in (False, True) if len(spans) else (False,):
            text, own, end = "", [], 0
            for kind, a, b in sorted(spans.tolist(), key=lambda s: s[1]):
                if a >= end:
                    said = respell(kind, row["passage"][a:b], rng) if changed else row["passage"][a:b]
                    text += row["passage"][end:a]
                    own.append((kind, len(text), len(text) + len(said)))
                    text, end = text + said, b
            text += row["passage"][end:]
            path = np.zeros(max(len(text), WINDOW), np.int64)
            for kind, a, b in own:
                path[a:b] = kind + 1
            x = np.full(len(path), PAD)
            x[: len(text)] = symbols(text)
            start = int(rng.integers(len(path) - WINDOW + 1))
            windows.append(x[start : start + WINDOW])
            tags.append(path[start : start + WINDOW])
    if not any(t.any() for t in tags):
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(np.array(windows), np.array(tags))
    return tagger


def _runs(path: np.ndarray) -> Iterator[Span]:
    edges = np.flatnonzero(np.diff(path, prepend=0, append=0))
    for a, b in zip(edges, edges[1:], strict=False):
        if path[a]:
            yield int(path[a]) - 1, int(a), int(b)


def find_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, base) of each text, by kind, then start.

    The tagger's spans are added where they touch no base span and pass the same checks
    of digits as pattern matches of their kind.
    """
    found, asked = [], []
    for k, text in enumerate(texts):
        spans, passages = base_spans(text)
        found.append([(*s, True) for s in spans])
        asked += [(k, a, text[a:b]) for a, b in passages]
    if tagger and asked:
        for (k, start, passage), path in zip(asked, tagger.tag([a[2] for a in asked]), strict=True):
            taken = [s for s in found[k] if s[3]]
            tagged = list(_runs(path))
            whole = {kind: [m.span() for m in _WHOLE[kind].finditer(passage)] for kind in {t[0] for t in tagged}}
            for kind, a, b in tagged:
                a, b = next(((c, d) for c, d in whole[kind] if c < b and a < d), (a, b))
                said = passage[a:b].strip()
                a = start + passage.index(said, a)
                b = a + len(said)
                if _plausible(kind, said) and not any(s[1] < b and a < s[2] for s in taken):
                    found[k].append((kind, a, b, False))
                    taken.append(found[k][-1])
    return [sorted(f) for f in found]


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span passes the checks that its kind's pattern matches pass."""
    numbers = _NOT_DIGIT.sub(" ", text).split()
    digits = "".join(numbers)
    if kind == 0:
        return bool(_ADDRESS.fullmatch(text)) or "." in text and any(sign in text.lower() for sign in AT_SIGNS)
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    if kind == 2:
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


SPAN_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def with_personal_data(docs: DataFrame, tagger: Tagger | None, name: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of each whole text: kind, start, end (code points), base."""

    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        rows = find_spans([t.decode() for t in byte_values(texts)], tagger)
        return pa.array([[dict(zip(("kind", "start", "end", "base"), (KINDS[s[0]], *s[1:]), strict=True)) for s in r] for r in rows], _SPANS)

    return docs.withColumn(name, find("text"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every row of ``docs``.

    ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` of the
    pattern matches; ``spans`` with the tagger's additions. Spans are written
    kind:start:end, joined by commas. Null and empty texts have none. Repeated rows are
    reported each, other columns are ignored, and an empty table gives an empty result.
    """
    found = with_personal_data(docs.select("doc_id", "text"), train_tagger(docs), "found")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["base"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind, as in ``[EMAIL]``."""
    tagger = train_tagger(docs)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        whole = [t.decode() for t in byte_values(texts)]
        masked = []
        for text, valid, spans in zip(whole, texts.is_valid().to_pylist(), find_spans(whole, tagger), strict=True):
            parts, end = [], 0
            for a, kind, b in sorted((s[1], s[0], s[2]) for s in spans):
                if a >= end:
                    parts += [text[end:a], f"[{KINDS[kind].upper()}]"]
                end = max(end, b)
            masked.append("".join([*parts, text[end:]]) if valid else None)
        return pa.array(masked, pa.string())

    return docs.withColumn("text", mask("text"))
