import random
import re

import pytest

from quayside.llm import set_join
from quayside.llm.set_join import similar_sets


def _plain_groups(rows, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)} - {()})
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label, strict=True):
        if doc_id is not None:
            least[x] = min(least.get(x, doc_id), doc_id)
    for (doc_id, _), found, x in zip(rows, sets, label, strict=True):
        component = least.get(x) if found else doc_id
        yield doc_id, len(found), component, doc_id == component


def _edited(pick, words, changes):
    words = list(words)
    for _ in range(changes):
        at = pick.randrange(len(words))
        words[at : at + 1] = pick.choice([[], ["new"], [words[at], f"w{pick.randint(0, 99)}"]])
    return " ".join(words)


@pytest.mark.parametrize("node_sets", [4096, 12])
def test_groups_equal_brute_force(spark, monkeypatch, node_sets):
    monkeypatch.setattr(set_join, "NODE_SETS", node_sets)  # at 12, large nodes branch again
    pick = random.Random(4)
    licence = "this text may be copied and changed by anyone who keeps this line".split()
    texts = []
    for size in (9, 40, 150, 400):
        for _ in range(6):
            base = licence + [f"W{pick.randint(0, 500)}" for _ in range(size)]
            texts += [_edited(pick, base, pick.randint(0, size // 25 + 1)) for _ in range(pick.choice([1, 3, 12]))]
    rows = list(enumerate([*texts, None, "", " \n ", "one two", "One  two", "\x00 nul", texts[0], "é漢字🙂 " * 30_000])) + [(None, texts[0]), (None, "alone"), (3, texts[40])]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n_shingles int, set string")

    def key(row):
        return tuple((x is None, x) for x in row)

    assert sorted((tuple(r) for r in similar_sets(docs.repartition(3)).collect()), key=key) == sorted(_plain_groups(rows, 85), key=key)


def test_no_groups_without_rows(spark):
    assert similar_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_all_sets_of_a_large_node_meet(spark, monkeypatch):
    monkeypatch.setattr(set_join, "NODE_SETS", 8)
    # Sets that choose the same token in every order stay together however often their node branches.
    rows = [(bytes([i]), 100, list(range(set_join.SKETCH))) for i in range(40)]
    sets = spark.createDataFrame(rows, "set binary, n_shingles long, least array<long>")
    nodes = {}
    for node, found in set_join.tree_nodes(sets, 1).collect():
        nodes.setdefault(node, set()).add(bytes(found))
    met = {(a, b) for found in nodes.values() for a in found for b in found}
    assert len(met) == 40 * 40
    assert max(map(len, nodes.values())) < 20
