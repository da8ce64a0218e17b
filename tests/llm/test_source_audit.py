import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from quayside.llm import source_audit, word_codes
from quayside.llm.source_audit import audit_sources
from quayside.llm.transducer import Transducer


def test_transducer_numbers_terms_in_order_and_shares_endings():
    pick = random.Random(5)
    terms = sorted({bytes(pick.choices(b"ab\xc3\xa9", k=pick.randint(0, 7))) for _ in range(400)})
    built = Transducer.build(terms)
    asked = [*terms, b"zz", b"abababababab", *(t + b"x" for t in terms[:50])]
    places = built.places(pa.array(asked, pa.large_binary())).tolist()
    assert places == [terms.index(t) if t in terms else -1 for t in asked]
    endings = Transducer.build(sorted(a + b"ending" for a in (b"a", b"b", b"c", b"d")))
    assert len(endings.final) == 8  # one chain of states for all four
    assert Transducer.build([]).places(pa.array([b"", b"a"], pa.large_binary())).tolist() == [-1, -1]


def _plain_audit(rows, least, top):
    docs, counts, sources, everything = defaultdict(Counter), defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        everything[lang].update(terms)
        sources[lang].add(source)
    for lang, own in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(everything[lang])
        p = {s: shares(counts[lang, s]) for s in own}
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            telling = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", telling, top)):
                for rank, (value, _, item) in enumerate(sorted(found)[:limit], 1):
                    yield lang, s, part, item, -value, rank


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_brute_force(spark, monkeypatch, small):
    if small:  # several transducers, blocks, slices of sources and partial counts
        for name, value in {"PART_TERMS": 9, "BLOCK_BYTES": 1500, "HELD_COUNTS": 20, "PAIR_SUMS": 12}.items():
            monkeypatch.setattr(source_audit, name, value)
        monkeypatch.setattr(word_codes, "HELD_BYTES", 300)
    pick = random.Random(2)
    words = ["the", "The", "of", "Été", "été", "x1y", "naïve", "日本", "cat's", "cats", "cat", "dog", "do", "ÿ", "<b>"]
    rows = []
    for i in range(150):
        own = pick.choices(words, weights=[pick.randint(1, 9) for _ in words], k=pick.randint(0, 12))
        rows.append((pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "é", None, "long name"]), " ".join(own)))
    rows += [("fr", "a", ""), ("fr", "b", None), ("es", "a", "alone"), ("en", "only here", None), ("en", "a", "the " * 2000)]
    docs = spark.createDataFrame([(*r, 1.5, "x") for r in rows], "lang string, source string, text string, value double, item string")
    got = [tuple(r) for r in audit_sources(docs.repartition(4), 5, 4).collect()]
    assert sorted(got) == sorted(_plain_audit(rows, 5, 4))


def test_audit_of_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
