import pytest

from quayside.llm.jobs import tokenizer_path

ODD = "doc_id long, text string, source string, score double, found string"


@pytest.fixture(scope="session")
def vocabulary():
    return tokenizer_path()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null and repeated ids, null, empty and long texts, columns named like results."""
    rows = [(1, "The cat sat on the mat"), (1, "The cat sat on the mat"), (2, None), (3, ""), (None, "No id here"), (4, " \n\t "), (5, "é漢字🙂 " * 30_000)]
    return spark.createDataFrame([(i, t, "s", 0.5, "x") for i, t in rows], ODD)
