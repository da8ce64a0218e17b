import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import jobs, neighbours, personal_data, toxicity
from quayside.llm.labelled import likely_among
from quayside.llm.quality import score_quality, train_quality
from quayside.llm.sequence_tagger import Tagger
from quayside.session import materialize


def _held_out(spark, folder, scores, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return [tuple(r) for r in scores.where("held_out").join(labels, "doc_id").select(label, "predicted").collect()]


def test_held_out_quality(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.1")
    rows = _held_out(spark, folder, jobs.document_quality(spark, folder), "quality")
    assert np.mean([a == b for a, b in rows]) > 0.95
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, None)], "doc_id long, quality int")
    scored = score_quality(odd_docs, train_quality(odd_docs, labels)).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scored)


def test_held_out_toxicity(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.1")
    rows = _held_out(spark, folder, jobs.document_toxicity(spark, folder), "toxic")
    assert np.mean([a == b for a, b in rows]) > 0.95
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(odd_docs, labels)
    assert toxicity.drop_toxic(odd_docs, model, 2.0).count() == odd_docs.count()
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns
    assert toxicity.train_toxicity(odd_docs.limit(0), labels).score(b"") == 0.5


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up insult in 1 of 4,000 texts: a part of them would hardly hold it.
    toxic = F.col("doc_id") % 4000 == 1
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id").select("doc_id", F.when(toxic, "you zorp").otherwise("good day").alias("text"))
    model = toxicity.train_toxicity(docs, docs.select("doc_id", toxic.cast("int").alias("toxic")))
    assert model.score(b"you zorp") > 0.5 > model.score(b"good day")


def test_rows_without_a_label_are_left_out_before_the_join(spark):
    docs = spark.range(0, 60_000).selectExpr("id as doc_id", "if(id % 7 = 0, null, 'good day') as text")
    for kind in ("long", "int", "string"):  # ids may be stored otherwise in the labels
        labelled = docs.where("doc_id % 100 = 3").select(F.col("doc_id").cast(kind))
        likely = likely_among(docs, labelled)
        assert likely.join(labelled, "doc_id").count() == 600 and likely.count() < 600 + 0.1 * 60_000
    assert likely_among(docs, labelled.limit(0)).count() == 0


def test_rows_without_a_label_are_left_out_without_python(spark, capsys):
    # A Python function here would keep one more worker in memory for every task.
    docs = spark.range(100).selectExpr("id as doc_id", "'good day' as text")
    likely_among(docs, docs.select("doc_id")).explain()
    plan = capsys.readouterr()[0]
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan


def test_disguised_words_are_restored(spark):
    # Made-up text with disguised spellings.
    plain = spark.createDataFrame([("the clown was a loser and the moron was a clown " * 50,)], "text string")
    model = toxicity.count_characters(plain)
    for disguised, word in (("m0r0n", "moron"), ("looooser", "loser"), ("c1own", "clown"), ("c-l-o-w-n", "clown")):
        assert model.restore(disguised) == word
    assert b"clown" in model.words("such a c l o w n here".encode())
    assert {b"moron", b"loser"} <= model.words(b"t h e m o r o n w a s a l o s e r")
    assert {b"moron", b"loser"} <= model.words(b"m0r0n_and_l0ser_" + b"was_the_clown_" * 9)
    assert b"loser" in model.words(b"l" + b"o" * 50 + b"ser")
    assert b"moron" in model.words(b"t h e c l o w n w a s " * 9 + b"a m o r o n")


def test_every_suspect_word_is_looked_at():
    pick = random.Random(7)  # made-up fragments of disguised words
    for _ in range(20_000):
        text = "".join(pick.choices(["a", "b", "aa", "é", "ß", "1", "٣", "_", "@", "$", ".", "-", "²", " ", " ", "\n"], k=pick.randint(0, 14)))
        ends = [m.end() for m in re.finditer(r"\S+", text)]
        wanted, found = ([sum(end <= at for end in ends) for at in places] for places in ((m.start() for m in toxicity._SUSPECT.finditer(text)), toxicity._suspects(text)))
        assert set(wanted) == set(found) and found == sorted(found), repr(text)


@pytest.fixture(scope="module")
def toxicity_model(spark, data_root):
    docs, labels = (jobs.table(spark, os.path.join(data_root, "sf0.1"), name) for name in ("documents", "labels"))
    return toxicity.train_toxicity(docs, labels)


def test_every_disguise_of_telling_words_is_restored(toxicity_model):
    weights = toxicity_model.weights
    telling = [w.decode() for w in sorted(weights, key=weights.get, reverse=True) if weights[w] > 0 and w.isalpha() and len(w) > 3][:40]
    telling = [w for w in telling if w in toxicity_model.characters.vocabulary]
    assert len(telling) > 5
    signs = {}
    for sign, letters in toxicity.LOOK_ALIKES.items():
        for letter in letters:
            signs.setdefault(letter, []).append(sign)
    swapped = [(at, w, w[:at] + sign + w[at + 1 :]) for w in telling for at, c in enumerate(w) for sign in signs.get(c, ())]
    kinds = {
        "doubled": [(w, w[:at] + w[at:][:1] + w[at:]) for w in telling for at in range(len(w))],
        "first": [(w, d) for at, w, d in swapped if at == 0],
        "last": [(w, d) for at, w, d in swapped if at == len(w) - 1],
        "inner": [(w, d) for at, w, d in swapped if 0 < at < len(w) - 1],
    }
    for kind, cases in kinds.items():
        missed = [d for w, d in cases if w.encode() not in toxicity_model.characters.words(f"you are {d}, they said".encode())]
        assert len(missed) <= 0.02 * len(cases), (kind, len(cases), missed)


def test_common_words_are_read_as_by_trying_all_readings():
    model = toxicity.CharacterModel(np.zeros((28, 28, 28)), {"loser": 3.0, "losers": 5.0, "ill": 2.0, "lil": 2.5, "all": 1.0, "al": 4.0, "sill": 9.0})

    def readings(spelling, before=""):
        if not spelling:
            yield "", 0.0
            return
        c = spelling[0]
        for rest, cost in readings(spelling[1:], c):
            for letter in c if c.isalpha() else toxicity.LOOK_ALIKES.get(c, ""):
                yield letter + rest, cost + (0.0 if letter == c else toxicity.SWAPPED)
            if c == before:
                yield rest, cost + toxicity.DROPPED

    for spelling in ["looser", "1oserr5", "l0ser$", "|||", "11l", "@ll", "alll", "aal", "5ill", "xyz", "", "!1", "lloosseerr"]:
        costs = [(cost + model.vocabulary[text], text) for text, cost in readings(spelling) if text in model.vocabulary]
        assert model.common_word(spelling) == (min(costs)[1] if costs else None), spelling


def test_phrases_written_letter_by_letter_are_split_at_words(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train_toxicity(docs, labels)
    for phrase in ("y o u i d i o t", "w h a t a n 1 d 1 0 t"):  # made-up disguised insults
        assert b"idiot" in model.characters.words(phrase.encode())


def test_tagger_gradient():
    tagger, rng = Tagger(3), np.random.default_rng(0)
    x, y = rng.integers(0, 98, (7, 4)), rng.integers(0, 3, (7, 4))
    grads = tagger.gradient(x, y)[1]
    for name, values in tagger.p.items():
        at = tuple(np.unravel_index(np.abs(grads[name]).argmax(), values.shape))
        kept, losses = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = kept + step
            losses.append(tagger.gradient(x, y)[0])
        values[at] = kept
        assert np.isclose((losses[0] - losses[1]) / 2e-5, grads[name][at], rtol=1e-4)


def test_pattern_spans_equal_plain_expressions():
    kinds = [
        re.compile(p)
        for p in (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")
    ]

    def plain(text):
        for kind, pattern in enumerate(kinds):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                fine = (
                    True,
                    kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                    16 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                    8 <= len(digits) <= 15,
                )
                if fine[kind]:
                    yield kind, *m.span()

    pick = random.Random(5)  # made-up fragments of addresses and numbers
    parts = ["1", "23", "4", "0", "98", "+", ".", "-", " ", "(", ")", "@", "a", "b.c", "é", "4539148803436467", "1.2.3.4", "x@y.z"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 16)))
        assert personal_data.base_spans(text)[0] == list(plain(text)), repr(text)


def test_tagger_adds_respelled_data_and_masks_it(spark, odd_docs):
    pick = random.Random(2)  # made-up phone numbers
    texts = [f"{'call or write soon ' * pick.randint(1, 3)}+1 ({pick.randint(200, 999)}) 555-{pick.randint(1000, 9999)} and then some more" for _ in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "call 1 (743) 555-3824 and then"])], "doc_id long, text string")
    report = {r["doc_id"]: r for r in personal_data.personal_data_report(docs).collect()}
    assert all(report[i]["n_phone"] == 1 for i in range(400))
    assert report[400]["n_phone"] == 0 and report[400]["spans"].startswith("phone:5:")
    assert "555" not in personal_data.mask_personal_data(docs).agg(F.array_join(F.collect_list("text"), "")).first()[0]
    assert personal_data.personal_data_report(odd_docs).where("spans <> ''").count() == 0
    assert personal_data.mask_personal_data(odd_docs).where("text is null").count() == 1


def test_every_respelling_is_found(spark, data_root):
    tagger = personal_data.train_tagger(spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")))
    # Made-up addresses and numbers, respelled as the tagger learns them.
    said = ("tdk.96@mail1.example.com", "10.0.0.1", "4539148803436467", "+1 (726) 555-1586")
    for kind, plain in enumerate(said):
        for pick in range(personal_data.RESPELLINGS[kind]):
            respelled = personal_data.respell(kind, plain, type("Pick", (), {"integers": lambda self, n, pick=pick: pick})())
            found = personal_data.find_spans([f"that the {respelled} in the"], tagger)[0]
            assert (kind, 9, 9 + len(respelled)) in [s[:3] for s in found], respelled
    made_up = "ann.lee (at) mail3.example.com", "ann (at) mail.department.university.example.org", "ann AT mail DOT example DOT com", "ann(AT)mail.example.com"
    for address in made_up:
        assert [s[:3] for s in personal_data.find_spans([f"that the {address} in the"], tagger)[0]] == [(0, 9, 9 + len(address))]
    assert [s[:3] for s in personal_data.find_spans(["that the 10 dot 0 dot 0 dot 1 in the"], tagger)[0]] == [(1, 9, 29)]
    assert personal_data.find_spans(["look at example.com", "connect dot to dot at home"], tagger) == [[], []]


def test_long_passages_are_learnt_in_pieces():
    spans = [(0, 250, 270), (1, 300, 310)]
    assert list(personal_data._cut(0, 600, spans)) == [(0, 250), (250, 506), (506, 600)]
    assert list(personal_data._cut(10, 700, [(2, 10, 600)])) == [(10, 266), (266, 522), (522, 700)]


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 12))
    x[:1500] = x[0]  # one vector repeated
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(6000, None), (6100, [0.0] * 12), (6200, [float("nan")] * 12), (6300, [None] * 12), (None, [1.0] * 12)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert found.groupby("query_id").size().eq(10).all() and found["query_id"].nunique() == 60
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(6000), distance)) if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], np.sort(distance[own["vec_id"]]))
    assert hits / 600 >= 0.9
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_the_window_does_not_grow_with_copies(spark):
    widths = []
    for n in (4000, 8000):
        x = np.random.default_rng(3).normal(size=(n, 6))
        x[::3] = x[0]  # one vector fills a third of the table
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        distinct = materialize(neighbours.distinct_vectors(rows, 100, 10))
        assert distinct.count() == n - len(x[::3]) + 1
        assert max(len(r["ids"]) for r in distinct.select("ids").collect()) == 11
        widths.append(neighbours.window_width(neighbours.index_vectors(distinct, 128), 10, 0.97))
    assert widths[1] <= widths[0] + 1


def test_vectors_of_another_length_have_neighbours_of_their_own(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(0, 30)] + [(100 + i, [float(i + 1), 1.0, 2.0]) for i in range(5)] + [(200, [5.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(r["query_id"], r["vec_id"]) for r in sorted(found)] == [(0, i) for i in range(1, 11)] + [(100, i) for i in range(101, 105)]
