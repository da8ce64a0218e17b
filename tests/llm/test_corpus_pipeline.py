import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, found string"
PASSAGE = "what is the boiling point of water at sea level in degrees celsius"
WORDS = "river stone market garden window letter season bridge harbour coffee village teacher summer music".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: clean, toxic, copied, contaminated and odd documents."""
    pick = random.Random(3)

    def said(n=60):
        return " ".join(pick.choices(WORDS, k=n))

    texts = {i: said() for i in range(200)}
    texts |= {200 + i: f"{said(20)} you {pick.choice(['moron', 'm0ron', 'idiot'])} {said(20)}" for i in range(100)}
    texts |= {300: texts[0], 301: texts[0].replace(" ", "  "), 302: f"{said(9)} {PASSAGE.upper()} {said(9)}"}
    texts |= {303: f"{said(30)} write to ann@mail.example.com today", 304: None, 305: "", 306: said(60_000)}
    rows = [(i, t, "en", "web", len(t or ""), 0.5, "x") for i, t in texts.items()]
    rows += [rows[5], (None, said(), None, None, None, None, None), (None, said(), None, None, None, None, None)]
    labels = [(i, 1, int(i >= 200)) for i in range(300)] + [(1, 1, 0), (None, None, None), (304, None, None)]
    base = str(tmp_path_factory.mktemp("corpus"))
    for name, some in (("full", slice(None)), ("empty", slice(0))):
        spark.createDataFrame(rows[some], DOCUMENTS).write.parquet(f"{base}/{name}/documents.parquet")
        spark.createDataFrame(labels[some], "doc_id long, quality int, toxic int").write.parquet(f"{base}/{name}/labels.parquet")
        spark.createDataFrame([(1, PASSAGE), (2, None), (None, "x")][some], "item_id long, text string").write.parquet(f"{base}/{name}/benchmark.parquet")
    return base


def test_every_stage_takes_effect_and_keeps_clean_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/full/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, f"{folder}/full").checkpoint()
        assert docs.columns == columns
        after[name] = [r["doc_id"] for r in docs.collect()]
    clean = set(range(200))
    assert set(after["toxicity"]) == clean | set(range(300, 307)) | {None}
    assert len(after["toxicity"]) == 200 + 7 + 3
    kept = after["near_duplicates"]
    assert sorted(i for i in kept if i is not None) == sorted(clean | {302, 303, 304, 306}) and kept.count(None) == 2
    assert set(kept) - set(after["contamination"]) == {302}
    assert sorted(map(str, after["personal_data"])) == sorted(map(str, after["contamination"]))
    masked = docs.where("doc_id = 303").first()
    assert masked["text"].endswith("write to [EMAIL] today") and masked["n_chars"] == len(masked["text"])
    packed = STAGES[-1][1](spark, docs, f"{folder}/full")
    assert packed.where("piece = 0").count() == docs.count()


def test_empty_tables_pass_through(spark, folder):
    assert run(spark, f"{folder}/empty").collect() == []


def test_toxic_texts_are_dropped_by_words_of_few_labelled_ones(spark, tmp_path):
    # Made-up insult in 1 of 4,000 texts.
    toxic = F.col("doc_id") % 4000 == 1
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id").select("doc_id", F.when(toxic, "you zorp").otherwise("good day").alias("text"))
    docs.select("doc_id", toxic.cast("int").alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    stage = dict(STAGES)["toxicity"]
    assert stage(spark, docs, str(tmp_path)).count() == 39_990
