import random
import re
from collections import Counter

import pytest

from quayside.llm import collocations
from quayside.llm.collocations import rank_phrases


def _plain_ranking(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = []
    for (lang, p), a in counts.items():
        if len(p) == 1 or a < least:
            continue
        if any(l == lang and len(q) > len(p) and c >= least and 2 * c >= a and p in (q[:2], q[1:]) for (l, q), c in counts.items()):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    rank = Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            yield lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("held", [1 << 21, 8])
def test_ranked_phrases_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD_ENTRIES", held)  # at 8 every stripe is passed on in pieces
    monkeypatch.setattr(collocations, "HELD_BYTES", 500, raising=False)
    pick = random.Random(11)
    words = ["the", "The", "of", "new", "York", "café", "ÉTÉ", "x\x00y", "1,5", "end.", "a\tb", "\n", "日本", "New York", "City"]
    texts = [" ".join(pick.choices(words, weights=range(15, 0, -1), k=pick.randint(0, 60))) for _ in range(120)]
    rows = [(pick.choice(["en", "en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), ("en", "the " * 3000), (None, "one")]
    docs = spark.createDataFrame([(i, *r, 1.0, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, score double, phrase string")
    got = [tuple(r) for r in rank_phrases(docs.repartition(5), 4, 30).collect()]
    assert sorted(got) == sorted(_plain_ranking(rows, 4, 30))


def test_no_phrases_without_rows(spark):
    assert rank_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
