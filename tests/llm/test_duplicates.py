import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quayside.llm.components import connected_components
from quayside.llm.contamination import contamination_report, drop_contaminated, read_benchmark, with_matches
from quayside.llm.repeats import remove_repeats
from quayside.llm.simhash import close_pairs, drop_near_duplicates, fingerprint_groups, near_duplicate_groups


def _key(row):
    return tuple((x is None, x) for x in row)


def _plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_bit_sliced_pairs_equal_brute_force():
    rng = np.random.default_rng(3)
    for radius in (0, 1, 2, 5):
        centres = rng.integers(0, 2**63, 3, dtype=np.uint64)
        near = {int(c) ^ sum(1 << int(b) for b in set(rng.integers(0, 14, rng.integers(0, 7)).tolist())) for c in centres for _ in range(70)}
        prints = np.array(sorted(near), np.uint64)
        sizes = np.array([1, 5, len(prints) - 6])
        group = np.repeat(np.arange(3), sizes)
        close = (np.bitwise_count(prints[:, None] ^ prints) <= radius) & (group[:, None] == group)
        expected = {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(close)), strict=True) if i < j}
        got = {tuple(sorted(p)) for a, b in close_pairs(prints, sizes, radius) for p in zip(a.tolist(), b.tolist(), strict=True)}
        assert got == expected


def test_groups_of_planted_fingerprints(spark):
    pick = random.Random(8)
    prints = [pick.getrandbits(63)]
    for _ in range(300):  # chains and clusters of prints that differ in one to three bits
        prints.append(pick.choice(prints[-20:]) ^ sum(1 << b for b in pick.sample(range(63), pick.randint(1, 3))))
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    got = {r["fingerprint"]: r["component_id"] for r in fingerprint_groups(rows, 2).collect()}
    assert got == dict(zip(prints, label, strict=True))


def test_fingerprints_and_kept_rows_of_odd_texts(spark, odd_docs):
    rows = odd_docs.collect()
    got = sorted((tuple(r)[:2] for r in near_duplicate_groups(odd_docs).collect()), key=_key)
    assert got == sorted(((r["doc_id"], f"{_plain_fingerprint(r['text']):016x}") for r in rows), key=_key)
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert len({_plain_fingerprint(r["text"]) for r in rows}) == kept.count()
    assert drop_near_duplicates(odd_docs.limit(0)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = {(r["node"], r["root"]) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(50)}


def _plain_repeats(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i : i + length] for b in texts for i in range(len(b) - length + 1))
    for (doc_id, _), b in zip(rows, texts, strict=True):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc_id, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [80, 200])
def test_removed_passages_equal_brute_force(spark, length):
    pick = random.Random(length)
    base = ["".join(pick.choices("abcdé \n", k=pick.randint(0, 700))) for _ in range(10)]
    texts = ["".join(t[a : a + pick.randint(0, 500)] for t in pick.sample(base, 3) for a in [pick.randint(0, 200)]) for _ in range(40)]
    rows = list(enumerate([*texts, None, "", "ab" * 400, "x" * length, "x" * (length + 1), base[0] * 2, texts[0]])) + [(None, texts[1])]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length).collect()
    assert sorted(map(tuple, got), key=_key) == sorted(_plain_repeats(rows, length), key=_key)


def test_benchmark_passages_equal_brute_force(spark):
    pick = random.Random(6)
    words = ["the", "Cat", "sat", "é", "12", "mat"]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(0, 16)))) for i in range(12)] + [(50, None), (51, "--")]
    docs = [(i, ", ".join(pick.choices([*words, "dog"], k=pick.randint(0, 400)))) for i in range(30)] + [(90, None), (91, items[3][1])]

    def low(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("C", "c"))

    windows = {}
    for item, text in items:
        own = low(text)
        for a in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[a : a + 10]), set()).add(item)
    expected = []
    for doc, text in docs:
        own, hit, found = low(text), set(), set()
        for window, names in windows.items():
            for a in range(len(own) - len(window) + 1):
                if tuple(own[a : a + len(window)]) == window:
                    hit.update(range(a, a + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc, len(own), len(hit), len(found), digest, bool(hit)))
    docs_df, items_df = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination_report(docs_df, items_df).collect())) == sorted(expected)
    assert {r["doc_id"] for r in drop_contaminated(docs_df, items_df).collect()} == {e[0] for e in expected if not e[5]}
    assert contamination_report(docs_df, items_df.limit(0)).where("contaminated").count() == 0
    # A benchmark too large for one task is searched in parts, here of about 60 bytes.
    assert sorted(map(tuple, contamination_report(docs_df, items_df, 120).collect())) == sorted(expected)
    assert {r["doc_id"] for r in drop_contaminated(docs_df, items_df, 120).collect()} == {e[0] for e in expected if not e[5]}


def test_longest_matches_say_where_they_stand(spark):
    docs = spark.createDataFrame([(1, "x a b c d e f g h i j k l")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "z z a b c d e f g h i j k l")], "item_id long, text string")
    assert [tuple(m) for m in with_matches(docs, read_benchmark(items), "m").first()["m"]["matches"]] == [(5, 2, 1, 12)]


def test_an_instruction_shared_by_thousands_of_items(spark):
    shared = " ".join(f"step{i}" for i in range(14))
    items = spark.createDataFrame([(i, f"{shared} item{i}") for i in range(3000)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"doc{i} {shared} end") for i in range(3000)] + [(-1, f"{shared} item7")], "doc_id long, text string")
    found = contamination_report(docs, items).groupBy("n_hit", "n_items", "items_sha256").count().collect()
    digest = hashlib.sha256(",".join(sorted(map(str, range(3000)))).encode()).hexdigest()
    assert sorted(map(tuple, found)) == [(14, 3000, digest, 3000), (15, 3000, digest, 1)]
