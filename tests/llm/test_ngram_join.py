import random
import re

from shelfwise.llm import groups, ngram_join

SCHEMA = "doc_id long, text string, size string, grams string"


def brute_force(rows, words, percent):
    sets = {}
    for key, text in rows:
        found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {key: (len(sets[key]), find(key), links[key]) for key in sets}


def documents():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz")
    line = [word() for _ in range(12)]
    rows = [None, "", " \t\n", "One two", "one TWO", "one", "x " * 2000]
    for group in range(12):
        base = [word() for _ in range(rng.choice((6, 40, 150)))]
        for _ in range(rng.choice((2, 5, 30))):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy + line * rng.randrange(2)))
    rng.shuffle(rows)
    return [(3 * i - 40, text) for i, text in enumerate(rows)]


def test_components_equal_brute_force(spark, monkeypatch):
    rows = documents()
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    for words, percent, block in ((4, 85, 1024), (5, 80, 8), (2, 60, 8)):
        monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
        found = {row.doc_id: (row.n_shingles, row.component_id, row.n_links)
                 for row in ngram_join.jaccard_components(docs, words, percent).collect()}
        assert found == brute_force(rows, words, percent)


def test_empty_and_repeated(spark):
    assert ngram_join.jaccard_components(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f", "", "")] * 2 + [(2, None, "", "")], SCHEMA)
    assert sorted(row.doc_id for row in ngram_join.jaccard_components(twice).collect()) == [1, 2]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(300, 200), (200, 300), (7, 7)]
    found = {row.id: row.component_id for row in groups.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 300: 200}
