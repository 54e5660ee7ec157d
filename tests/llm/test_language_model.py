"""The hidden Markov language model against plain Python."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from armslot.llm import hidden_markov as hm

# Texts made up for the test: two "languages" with words of their own.
WORDS = (["sun", "moon", "star", "sky"], ["rot", "blau", "grau", "gelb"])


def corpus(n=160):
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(WORDS[i % 2], size=1 + i % 23)) for i in range(n)]
    return [*texts, None, "", " \t\n", "SUN Once\x0bonly", "sun sun", "sun sun"]


def forward(model, symbols):
    """Log10 probability by summing over states, one symbol at a time."""
    now, total = model.start, 0.0
    for s in symbols:
        now = now * model.emit[:, s]
        total += math.log10(now.sum())
        now = (now / now.sum()) @ model.move
    return total


def test_scores_equal_a_plain_recursion(spark, monkeypatch):
    monkeypatch.setattr(hm, "LOCKSTEP", 50)
    texts = corpus()
    # Other columns, with names that the operator uses itself.
    docs = spark.createDataFrame([(i % 150, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, row long, symbols string")
    models = []
    train = hm.train
    monkeypatch.setattr(hm, "train", lambda *a: models.append((a[1], train(*a))) or models[-1][1])
    trained = F.when(F.col("doc_id") % 7 != 2, True)
    found = hm.score_texts(docs, trained, states=3, iterations=3, common_words=6).collect()
    assert len(found) == len(texts)
    words = [[w.lower() for w in (t or "").split()] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 150 % 7 != 2 for w in [*ws, None])
    n, kinds = sum(counts.values()), len(counts)
    vocabulary, model = models[0]
    symbol = {w.decode(): hm.FIRST_WORD + i for i, w in enumerate(vocabulary.common)}
    assert 0 < len(symbol) <= 6
    rare = [c for w, c in counts.items() if w is not None and w not in symbol]
    want = []
    for i, ws in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in [*ws, None])
        score = forward(model, [symbol.get(w, hm.RARE) for w in ws] + [hm.END])
        score += sum(math.log10((counts[w] + 1) / (sum(rare) + len(rare) + 1)) for w in ws if w not in symbol)
        want.append((i % 150, i % 150 % 7 == 2, len(ws) + 1, sum(counts[w] > 0 for w in [*ws, None]), n, base, score))
    got = sorted(tuple(r) for r in found)
    for g, w in zip(got, sorted(want)):
        assert g[:5] == w[:5] and g[5:] == pytest.approx(w[5:], rel=1e-4)


def test_states_help_on_texts_held_out(spark):
    docs = spark.createDataFrame(list(enumerate(corpus(400))), "doc_id long, text string")
    found = hm.score_texts(docs, F.col("doc_id") % 4 != 0, states=4, iterations=6)
    sums = found.where("held_out").agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    # Knowing the language halves the words to choose from.
    assert (sums[2] - sums[1]) / sums[0] > 0.2


def test_nothing_to_train_on(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert hm.score_texts(docs.limit(0), F.lit(True), iterations=1).count() == 0
    rows = hm.score_texts(docs, F.lit(False), iterations=1).orderBy("doc_id").collect()
    assert [(r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows] == [(True, 3, 0, 0), (True, 1, 0, 0)]
    assert all(r["score"] <= 0 and math.isfinite(r["score"]) and r["base_score"] == 0 for r in rows)
