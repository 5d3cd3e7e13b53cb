"""Token ids, ranked search and hard negatives against brute-force versions on small made-up rows, odd ones included."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callpulse.llm import bpe_tokens, hard_negatives, lexical_search

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def ranks():
    return bpe_tokens.read_ranks()


def test_pieces_give_the_ids_of_the_whole_text(ranks, monkeypatch):
    monkeypatch.setattr(bpe_tokens, "BLOCK", 7)
    monkeypatch.setattr(bpe_tokens, "REMEMBERED", 50)
    encoder, rng = bpe_tokens.Encoder(ranks), random.Random(1)
    signs = " \n\t'sadt\xe91 9!.,-\x1c\x85\xa0\u3000\U0001f600"
    for _ in range(2000):
        text = "".join(rng.choice(signs) * rng.choice((1, 1, 1, 2, 5)) for _ in range(rng.randint(0, 60)))
        assert encoder.encode(text).tolist() == encoder.library.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 7000 + "a b", "x" + " \n" * 6000, " " * 6000 + "a" + "\n" * 5000 + " b"])
def test_long_white_space_is_one_match(ranks, text):
    encoder = bpe_tokens.encoder(ranks)
    assert encoder.encode(text).tolist() == encoder.library.encode_ordinary(text)


def test_texts_survive_the_round_trip(spark, ranks):
    # The fourth text is far beyond what the library's pattern matcher takes in one call.
    texts = ["It's Zw\xf6lf  Boxk\xe4mpfer.\n", "", None, "a" + " " * 3_000_000 + "end", "<|endoftext|>", "\U0001f600\U0001f3fd " * 3]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts + texts[:1])], "doc_id long, text string, Token_IDs string")
    encoded = bpe_tokens.encode_texts(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    got = {r["doc_id"]: r for r in bpe_tokens.decode_ids(encoded, ranks).collect()}
    for k, text in enumerate(texts + texts[:1]):
        assert bytes(got[k]["decoded"]) == (text or "").encode()
        assert (got[k]["token_ids"] == []) == (not text)
    assert bpe_tokens.encode_texts(docs.limit(0), ranks).count() == 0
    odd = spark.createDataFrame([(None,), ([None, -1, 10 ** 9, 64],), ([],)], "token_ids array<int>")
    assert sorted(bytes(r["decoded"]) for r in bpe_tokens.decode_ids(odd, ranks).collect()) == [b"", b"", bpe_tokens.encoder(ranks).library.decode_bytes([64])]


def ranked(docs, items, k):
    """Plain scoring of every document for every item."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, total = len(counted), sum(x for *_, x in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        scores = []
        for i, c, length in counted:
            m = 8 * (10 + 90 * length * n // total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + m)) for t in set(terms(text)) if t in c)
            if score and i is not None:
                scores.append((-score, i))
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("block_characters, tile", [(10, 2), (10 ** 6, 4096)])
def test_best_documents_match_brute_force(spark, monkeypatch, block_characters, tile):
    for name in ("TILE_TERMS", "TILE_QUERIES", "TILE_DOCUMENTS"):
        monkeypatch.setattr(lexical_search, name, tile)
    rng = random.Random(4)
    words = [f"W{k}" if k % 3 else f"z\xf6{k}" for k in range(40)]
    texts = [" ".join(rng.choices(words, weights=range(1, 41), k=rng.randint(0, 30))) for _ in range(120)]
    texts += ["w1 w2"] * 30 + [None, "", "?!", "w1-W1_w2 " * 500]  # many equal scores
    docs = [(len(texts) - k, t) for k, t in enumerate(texts)] + [(None, "w1 w2 only counts")]
    items = [(1, "w1 w2 W1"), (2, "unknown"), (3, None), (4, "..."), (None, "w39 w38"), (6, " ".join(words))]
    found = lexical_search.best_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5),
                                          spark.createDataFrame([(*i, 0) for i in items + items[:1]], "item_id int, text string, rank int"), 7, block_characters)
    key = str
    assert sorted(map(tuple, found.collect()), key=key) == sorted(ranked(docs, items, 7), key=key)


def test_terms_of_a_text_cut_into_pieces():
    text = "aa bb " * 4000 + "c" * 3000 + " aa"
    whole = lexical_search.Texts.of([text])
    cut = [bytes(p.data).decode() for p, _ in lexical_search.pieces(whole, lexical_search.ALPHANUMERIC, 1000)]
    assert "".join(cut) == text and len(cut) > 10
    assert [w for piece in cut for w in piece.split()] == text.split()


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items).count() == 0
    assert lexical_search.best_documents(items.toDF("doc_id", "text"), items.limit(0)).count() == 0


def mined(rows, is_anchor, scale=256):
    """Every anchor against every row."""
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    vectors = np.floor(np.array([r[2] for r in rows]) * scale).astype(np.int64)
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            yield from ((ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fit))


@pytest.mark.parametrize("leaf_rows, cell_values", [(128, 1 << 24), (3, 500)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, leaf_rows, cell_values):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "CELL_VALUES", cell_values)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(7)
    vectors = np.concatenate((rng.normal(size=(250, 6)), np.tile(rng.normal(size=6), (60, 1)), np.zeros((5, 6)), -np.ones((5, 6))))
    rows = [(k, int(rng.integers(0, 3)), v.tolist()) for k, v in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (910, 1, None), (920, 1, [1.0, None] * 3), (930, 1, [NAN] * 6), (940, 1, [INF] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, anchor int").repartition(4)
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(tuple(map(int, r)) for r in mined(rows, lambda i: i % 10 == 0))
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def test_repeated_short_and_few_vectors(spark):
    rows = [(1, 0, [2.0, 1.0]), (1, 0, [2.0, 1.0]), (2, 0, [1.0]), (3, 1, [0.75, 5.0]), (4, 1, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives.mine_negatives(table, F.col("vec_id") == 2, scale=4).collect()
    # Both rows with id 1 are positives of score 4 * 8; the row that is 0.75 long in the shared component scores 12.
    assert got == []
    got = hard_negatives.mine_negatives(table, F.col("vec_id") == 2, window=(30, 95), scale=4).collect()
    assert [tuple(r) for r in got] == [(2, 1, 1, 3, 32, 12)] * 2


def test_boxes_bound_every_score():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (300, 5)).astype(np.int32)
    order, height = hard_negatives.tile_order(vectors)
    tree = hard_negatives.Tree(order, order, vectors[order], height)
    assert height == 1 and sorted(order) == list(range(300))
    for node in range(8):
        part = tree.vectors[tree.leaves[node]:tree.leaves[node + 1]]
        assert (part >= tree.low[1 + node]).all() and (part <= tree.high[1 + node]).all()


def test_no_vectors_are_broadcast(spark):
    rows = spark.range(600).selectExpr("id AS vec_id", "id % 3 AS label", "array(sin(id), cos(id), 0.5D) AS embedding")
    got = hard_negatives.mine_negatives(rows, F.col("vec_id") % 50 == 0)
    assert got.count() > 0
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
