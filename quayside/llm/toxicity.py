"""Toxicity of disguised text by noisy-channel decoding.

Writers hide insults from word lists by swapping letters for look-alikes (``1d10t``),
drawing letters out (``looooser``) or apart (``s c u m``). Each such spelling is read as
a lattice of possible letters per character. Viterbi decoding under a character
trigram model, counted over the whole corpus, picks the likeliest reading. Where letters
are only doubled, or signs stand at a word's ends, common words decide. Phrases
whose letters all stand apart are split where common words, or else likely characters,
end. A linear model over words and their beginnings then scores the restored text.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrow_text import byte_chunks, byte_values
from quayside.llm.labelled import in_held_out_fold, likely_among, training_labels
from quayside.session import materialize, run_dir

# Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "(": "c", "€": "e", "£": "l",
}
SWAPPED, IGNORED, DROPPED, SPLIT = 1.0, 12.0, 1.0, 4.0  # costs of a look-alike, of ignoring one, any other, a word end
UNKNOWN = 3.0  # cost of a word outside the vocabulary, besides that of its characters

# Symbols of the language model: 0 ends a word, 1-26 are a-z, 27 is any other letter.
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[0x80:] = 27

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))  # all else becomes a space
# Where a spelling may be disguised: a letter three times in a row, a digit after a
# letter, or a digit or sign before one.
_SUSPECT = re.compile(r"([^\W\d_])\1\1|[^\W\d_][0-9]|[0-9@$!+|*._(€£-][^\W\d_]")
_BESIDE = re.compile(r"[0-9@$!+|*._(€£-](?:(?=[^\W\d_])|(?<=[^\W\d_][0-9]))")  # all but the first case
_SPACED = re.compile(r"(?<!\S)[^\W_](?:[ .*_-]{1,2}[^\W_])+(?![^\W_])")
_APART = re.compile(r"[ .*_-]")
_DRAWN_OUT = re.compile(r"([^\W\d_])\1{3,}")  # more than three of a letter say no more than three
_JOINT = re.compile(r"[._*-]+")
_BLANK = re.compile(r"\s")
_DOUBLED = re.compile(rb"([a-z])\1")
_RUN = re.compile(r"(?:[^\W_]|[@$!+|(€£])+")  # letters and what may stand for them
_SIGN = re.compile(r"[0-9@$!+|(€£](?:(?=[^\W\d_])|(?<=[^\W\d_].))")  # a look-alike beside a letter
SIGNS = "!|+(.*_-"  # emphasis at the end of a word, not part of it
STEMS = (4, 5, 6)  # bytes of a word's beginning
REMEMBERED = 1 << 15  # latest spellings whose readings a task keeps
COUNTED = 1 << 18  # features that a task counts before it passes them on
LONGEST_WORD = 30  # characters that one word among letters written apart may have


@dataclass
class CharacterModel:
    """Costs (negative log probabilities) of a symbol after two others."""

    cost: np.ndarray
    vocabulary: dict[str, float] = field(default_factory=dict)  # costs of common words

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        two = three.sum(0) + 0.5
        back_off = two / two.sum(1, keepdims=True)
        return cls(-np.log((three + 20 * back_off) / (three.sum(2, keepdims=True) + 20)))

    def restore(self, spelling: str) -> str:
        """The likeliest reading of a disguised spelling, in words of plain letters.

        A blank stands between letters written apart, where a word may end or go on.
        """
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # each text as (text before, last letter)
        before = ""
        for c in _DRAWN_OUT.sub(r"\1\1\1", spelling):
            if "a" <= c <= "z":
                options = [(c, 0.0)] + ([("", DROPPED)] if c == before else [])
            elif c.isalpha():
                options = [(c, 0.0)]
            elif c == " ":
                options = [("", 0.0), (" ", 0.0)]
            else:
                options = [(x, SWAPPED) for x in LOOK_ALIKES.get(c, "")] + [("", IGNORED if c in LOOK_ALIKES else DROPPED)]
                if before != " ":
                    options.append((" ", SPLIT))
            before, found = c, {}
            for (a, b), (cost, text) in paths.items():
                for letter, price in options:
                    if letter:
                        s = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
                        state, total = (b, s), cost + price + self.cost[a, b, s]
                    else:
                        state, total = (a, b), cost + price
                    if state not in found or total < found[state][0]:
                        found[state] = total, (text, letter) if letter else text
            paths = found
        text, letters = paths[min(paths, key=lambda state: paths[state][0] + self.cost[(*state, 0)])][1], []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def __getstate__(self) -> dict:
        return {"cost": self.cost, "vocabulary": self.vocabulary}  # what follows from these is made where it is needed

    @cached_property
    def _restored(self) -> Callable[[str], str]:
        return lru_cache(REMEMBERED)(self.restore)

    @cached_property
    def _read(self) -> Callable[[str], str | None]:
        return lru_cache(REMEMBERED)(self.common_word)

    @cached_property
    def _known(self) -> set[bytes]:
        return {word.encode() for word in self.vocabulary}

    @cached_property
    def _beginnings(self) -> set[str]:
        return {word[:n] for word in self.vocabulary for n in range(len(word) + 1)}

    def common_word(self, spelling: str) -> str | None:
        """The likeliest common word that a spelling may stand for, or None.

        The same lattice as that of ``restore``, followed only along the beginnings of
        common words. It settles what characters alone leave open: whether a letter was
        doubled on purpose, and what a sign at either end of a word means.
        """
        plain, before = 0, ""
        for c in spelling:  # up to the first doubled letter or sign there is one reading
            if c == before or not c.isalpha():
                break
            plain, before = plain + 1, c
        if spelling[:plain] not in self._beginnings:
            return None
        paths = {spelling[:plain]: 0.0}
        for c in spelling[plain:]:
            letters = LOOK_ALIKES.get(c, "") if not c.isalpha() else c
            found = {text: cost + DROPPED for text, cost in paths.items()} if c == before else {}
            for text, cost in paths.items():
                for letter in letters:
                    total = cost + (0.0 if letter == c else SWAPPED)
                    if text + letter in self._beginnings and total < found.get(text + letter, math.inf):
                        found[text + letter] = total
            if not found:
                return None
            paths, before = found, c
        known = [(cost + self.vocabulary[text], text) for text, cost in paths.items() if text in self.vocabulary]
        return min(known)[1] if known else None

    def split(self, letters: str) -> list[str]:
        """The likeliest words of a phrase whose letters were all written apart."""
        letters = self.restore(" " + " ".join(letters)).replace(" ", "")  # look-alikes are read first
        best = [(0.0, 0)] + [(math.inf, 0)] * len(letters)
        for start in range(len(letters)):
            a = b = 0
            cost = best[start][0] + UNKNOWN
            for end in range(start + 1, min(start + LONGEST_WORD, len(letters)) + 1):
                c = letters[end - 1]
                s = ord(c) - 96 if "a" <= c <= "z" else 27
                cost += self.cost[a, b, s]
                a, b = b, s
                known = best[start][0] + self.vocabulary.get(letters[start:end], math.inf)
                best[end] = min(best[end], (min(cost + self.cost[a, b, 0], known), start))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return words[::-1]

    def words(self, text: bytes) -> set[bytes]:
        """The distinct lower-case words of a whole text, with disguised ones restored."""
        low = text.decode().lower()
        words = set(low.encode().translate(_LETTERS).split())
        found, read = set(), 0
        for at in _suspects(low):
            if at >= read:
                start = max(low.rfind(" ", read, at) + 1, read)
                blank = _BLANK.search(low, at)
                read = end = blank.start() if blank else len(low)
                for spelling in low[start:end].split():  # as one word, and as words joined by signs
                    found.update((spelling, *filter(_SUSPECT.search, _JOINT.split(spelling))))
        for match in _SPACED.finditer(low):
            letters = _APART.sub("", match[0])
            words.update(w.encode() for w in self.split(letters))
            found.update((letters, letters[1:], letters[:-1]))  # one drawn-out word, perhaps with a one-letter word on either side
        for spelling in found:
            words.update(self._restored(spelling.rstrip(SIGNS)).encode().split())
        if self.vocabulary:
            unsure = set()
            for match in _SIGN.finditer(low):  # with the letters before it, and with those after it
                start, end = match.start(), match.end()
                while start and low[start - 1].isalpha():
                    start -= 1
                while end < len(low) and low[end].isalpha():
                    end += 1
                unsure.update((low[start : match.end()], low[match.start() : end]))
            unsure.update(w.decode() for w in words - self._known if _DOUBLED.search(w))
            unsure.update(run.rstrip(SIGNS) for spelling in found for run in _RUN.findall(spelling))
            read = {self._read(spelling) for spelling in unsure if spelling not in self.vocabulary}
            words.update(w.encode() for w in read if w)
        return words


def _suspects(text: str) -> list[int]:
    """Places in a text, in order, with at least one in every word that ``_SUSPECT`` matches."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    same = code[1:] == code[:-1]
    tripled = np.flatnonzero(same[1:] & same[:-1] & (code[2:] > 64)).tolist()  # no letter comes before 65
    return sorted([at for at in tripled if _SUSPECT.match(text, at)] + [match.start() for match in _BESIDE.finditer(text)])


def features(words: set[bytes]) -> set[bytes]:
    """Words and their beginnings (marked by a star), as insults are inflected."""
    return words | {w[:n] + b"*" for n in STEMS for w in words if len(w) > n}


def starts(found: Iterable[bytes]) -> set[bytes]:
    """The first bytes of features: only words that start alike can have them."""
    return {w[: STEMS[0]] for w in found}


def count_characters(docs: DataFrame) -> CharacterModel:
    """The character model of all texts: trigram counts are summed over every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for _, data, _ in byte_chunks(batch.column("text")):
                s = _SYMBOL[data]
                total += np.bincount(s[:-2] * SYMBOLS**2 + s[1:-1] * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        codes = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total[codes])], ["code", "n"])

    rows = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS**3)  # bounded by the alphabet
    for code, n in rows:
        counts[code] = n
    return CharacterModel.from_counts(counts)


@dataclass
class ToxicityModel:
    characters: CharacterModel
    weights: dict[bytes, float]
    bias: float

    @cached_property
    def _starts(self) -> set[bytes]:
        return starts(self.weights)

    def score(self, text: bytes) -> float:
        alike = {w for w in self.characters.words(text) if w[: STEMS[0]] in self._starts}
        found = self.weights.keys() & features(alike)
        return 1 / (1 + math.exp(-min(max(self.bias + sum(self.weights[w] for w in sorted(found)), -30), 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_words: int = 2000) -> ToxicityModel:
    """Count the character model over all texts, then fit word weights on all labelled ones.

    Weights are those of the ``max_words`` restored words and beginnings that differ most
    between the two classes of ``labels.toxic``. Restored words are saved once, as several
    steps read them. Labels are joined to these words, which are shorter than the texts.
    """
    spark, characters = docs.sparkSession, count_characters(docs)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [b" ".join(sorted(characters.words(t))) for t in byte_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.binary())], ["doc_id", "words"])

    path = os.path.join(run_dir(spark, "toxicity"), "words")
    labelled = materialize(training_labels(labels, "toxic"))
    texts = likely_among(docs.select("doc_id", "text"), labelled)
    restored = texts.mapInArrow(restore, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, words binary")
    restored.join(labelled, "doc_id").select("words", "label").write.parquet(path)
    rows = spark.read.parquet(path)
    ones, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    counts = materialize(count_features(rows))
    expected = F.col("n") * F.lit(ones / max(total, 1))
    surprise = (F.col("ones") - expected) ** 2 / expected
    telling = counts.where(expected > 0).orderBy(surprise.desc(), "word").limit(max_words)
    known = sorted(bytes(r["word"]) for r in telling.select("word").collect())
    return ToxicityModel(replace(characters, vocabulary=_common_words(counts)), *_fit_words(rows, known, ones, total))


def count_features(rows: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``ones``: in how many ``rows`` a feature occurs, and in how many with label 1, from four on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            found = [*(seen[0].keys() | seen[1].keys())]
            ones = [seen[1][w] for w in found]
            every = [seen[0][w] + n for w, n in zip(found, ones, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(every, pa.int64()), pa.array(ones, pa.int64())], ["word", "n", "ones"])

        for batch in batches:
            for words, label in zip(byte_values(batch.column("words")), batch.column("label").to_pylist(), strict=True):
                seen[label].update(features(set(words.split())))
                if len(seen[0]) + len(seen[1]) > COUNTED:
                    yield counted()
                    seen = Counter(), Counter()
        yield counted()

    found = rows.select("words", "label").mapInArrow(count, "word binary, n long, ones long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).where("n >= 4")


def _common_words(counts: DataFrame, max_words: int = 20_000) -> dict[str, float]:
    """Costs of the words in most of the counted rows, to tell words without blanks apart."""
    words = counts.where(~F.endswith("word", F.lit(b"*")))
    common = words.orderBy(F.desc("n"), "word").limit(max_words).collect()
    total = sum(r["n"] for r in common)
    return {bytes(r["word"]).decode(): math.log(total / r["n"]) for r in common}


def _fit_words(rows: DataFrame, known: list[bytes], ones: int, total: int, penalty: float = 0.5) -> tuple[dict[bytes, float], float]:
    """Logistic regression over all ``rows`` that keeps only words worth their weight (an L1 penalty)."""
    if not known or ones in (0, total):  # nothing to tell apart
        return {}, math.log((ones + 0.5) / (total - ones + 0.5))
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    at, begun = {w: str(i) for i, w in enumerate(known)}, starts(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = ({w for w in words.split() if w[: STEMS[0]] in begun} for words in byte_values(batch.column("words")))
            found = [[at[w] for w in at.keys() & features(words)] for words in alike]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column("label").cast(pa.float64())], ["found", "label"])

    found = materialize(rows.select("words", "label").mapInArrow(find, "found array<string>, label double"))
    vectors = CountVectorizerModel.from_vocabulary([*at.values()], "found", "features").transform(found)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty / total, standardization=False).fit(vectors)
    weights = fitted.coefficients.toArray()
    return {w: float(weights[i]) for i, w in enumerate(known) if weights[i]}, float(fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row.

    Scores depend on the text alone. Null and empty texts get the score of a text
    without words. Repeated rows are scored alike, other columns are ignored, and an
    empty table gives an empty result.
    """
    scored = _with_score(docs.select("doc_id", "text"), model).drop("text")
    return scored.select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return _with_score(docs, model, name).where(F.col(name) < threshold).drop(name)


def _with_score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t.encode() if t else b"") for t in texts], dtype="float64")

    return docs.withColumn(name, score("text"))
