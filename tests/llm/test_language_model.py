import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import language_model

SCHEMA = "doc_id long, text string, learn string, score string"


def documents():
    """Sentences of a made-up language in which every word likes a few successors."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    likes = {w: rng.sample(words, 3) for w in words}
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Unseen UNSEEN É"), (4, "long " * 3000)]
    for i in range(5, 600):
        text = [rng.choice(words)]
        for _ in range(rng.randrange(80)):
            text.append(rng.choice(likes[text[-1]]) if rng.random() < 0.8 else rng.choice(words))
        rows.append((i, " ".join(text)))
    return rows


def test_base_scores_are_exact_and_model_beats_them(spark):
    rows = documents()
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(4)
    found = {row.doc_id: row for row in language_model.score_documents(docs, "doc_id % 5 != 3").collect()}
    tokens = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None] for i, text in rows}
    tokens[3] = ["unseen", "unseen", "É", None]
    counts = Counter(t for i, ts in tokens.items() if i % 5 != 3 for t in ts)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, own in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    held = [row for row in found.values() if row.doc_id % 5 == 3]
    assert sum(row.score for row in held) > 0.9 * sum(row.base_score for row in held)


def test_filter_returns_counts():
    keys = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    counts = np.random.default_rng(2).integers(1, 500, 3000)
    part = language_model.fill_slice(keys, counts)
    model = language_model.CountFilter(part, np.array([0, len(part)]), 1, 0.1)
    found = model.counts(keys, np.zeros(3000, int))
    assert np.abs(np.log2(found / counts)).max() < 2 and np.abs(np.log2(found / counts)).mean() < 0.3
    absent = model.counts(keys + np.uint64(1), np.zeros(3000, int))
    assert (absent > 0).mean() < 0.1
    assert (found > 0).all()


def test_scores_do_not_depend_on_the_memory_for_the_filter(spark):
    docs = spark.createDataFrame([(*row, "x", "y") for row in documents()], SCHEMA).repartition(4)
    whole, parts = ({row.doc_id: row.score for row in language_model.score_documents(docs, "doc_id % 5 != 3", **settings).collect()}
                    for settings in ({}, {"filter_bytes": 2000}))
    assert parts == pytest.approx(whole, rel=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    row = language_model.score_documents(docs, "false").first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score <= 0
    assert language_model.score_documents(docs.limit(0), "true").count() == 0


def test_filter_grows_with_its_keys():
    keys = np.arange(1, 40_001).astype(np.uint64)
    sizes = [len(language_model.fill_slice(keys[:n], np.full(n, 3))) for n in (0, 10_000, 40_000)]
    assert sizes[0] == 1 and sizes[2] == pytest.approx(4 * sizes[1], rel=0.01)
