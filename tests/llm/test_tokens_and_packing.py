import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.packing import pack_documents, plan_slots
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_ids import TokenIds, prove_whole_tokens, read_tokenizer


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_ids_equal_the_library_on_random_text(vocabulary, library):
    content = read_tokenizer(vocabulary)
    coder = TokenIds(content, prove_whole_tokens(content))
    pick = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "the", "Straße", "'s", "1", "23", "é", "漢", "🙂", "<|endoftext|>", "!?", " ", "x"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(3000)]
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(coder.packed(text), np.uint32).tolist() == known.ids, repr(text)


def test_words_of_indented_text_are_looked_up_one_by_one(vocabulary, library):
    content = read_tokenizer(vocabulary)
    coder, text = TokenIds(content, prove_whole_tokens(content)), "def blorp(x):\n        return  zworble quuxly \n    the end  "
    assert np.frombuffer(coder.packed(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert {"return ", "zworble", "quuxly \n   ", "the", "end  "} <= coder.keys()


def test_counts_of_odd_rows(odd_docs, vocabulary, library):
    got = sorted(map(tuple, count_tokens(odd_docs, vocabulary).collect()), key=str)
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    n = {t: len(library.encode(t, add_special_tokens=False).ids) for _, t in texts}
    assert got == sorted(((i, len(t.encode()), n[t], n[t] > 512) for i, t in texts), key=str)
    assert count_tokens(odd_docs.limit(0), vocabulary).collect() == []


def test_plan_takes_every_piece_once_and_fills_without_gaps():
    pick = random.Random(4)
    for _ in range(200):
        capacity = pick.randint(1, 40)
        lengths = {pick.randint(1, capacity): pick.randint(1, 60) for _ in range(pick.randint(0, 12))}
        ranks, filled = {}, {}
        for length, first, n, sequence, offset in plan_slots(lengths, capacity):
            for i in range(n):
                ranks.setdefault(length, []).append(first + i)
                filled.setdefault(sequence + i, []).append((offset, length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in lengths.items()}
        for places in filled.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_pieces_hold_every_id(odd_docs, vocabulary, library):
    pieces = pack_documents(odd_docs, vocabulary, 64).toPandas()
    expected = []
    for row in odd_docs.collect():
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            expected.append((a, b - a, zlib.crc32(np.array(ids[a:b], np.uint32).tobytes())))
    assert sorted(zip(pieces["start"], pieces["length"], pieces["ids_crc32"], strict=True)) == sorted(expected)
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert (one["offset"] == one["length"].cumsum() - one["length"]).all() and one["length"].sum() <= 64
    assert pack_documents(odd_docs.limit(0), vocabulary).collect() == []
