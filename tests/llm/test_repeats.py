import random
from collections import Counter

import pytest

from shelfwise.llm import repeats

SCHEMA = "doc_id long, text string, spans string, kept string"


def brute_force(rows, length):
    """Bytes that remain when each string that starts at two places is removed."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    found = []
    for (key, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        found.append((key, bytes(b for b, g in zip(text, gone) if not g), len(text), spans))
    return sorted(found)


def documents():
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcd é\n") for _ in range(n))
    passages = [letters(n) for n in (39, 60, 90, 150, 400)]
    rows = [None, "", "short", "a" * 500, "ab" * 300, passages[4], passages[4], passages[3] * 2]
    for _ in range(150):
        rows.append("".join(letters(rng.randrange(80)) + rng.choice(passages)[rng.randrange(20):] for _ in range(rng.randrange(5))))
    for _ in range(20):
        copy = list(passages[4])
        copy[rng.randrange(len(copy))] = "#"
        rows.append("".join(copy))
    return [(i * 2 - 9, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("block", [65536, 8])
def test_removal_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_SUFFIXES", block)
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 16)
    rows = documents()
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    found = sorted((row.doc_id, bytes(row.kept), row.n_bytes, row.n_spans) for row in repeats.without_repeats(docs, 50).collect())
    assert found == brute_force(rows, 50)


def test_intervals_of_a_known_tree():
    assert sorted(repeats.intervals([1, 3, 0, 0, 2])) == [(1, 0, 2), (2, 4, 5), (3, 1, 2)]


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
