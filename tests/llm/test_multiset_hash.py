import hashlib

from shelfwise.llm import multiset_hash

SCHEMA = "doc_id long, text string, range string, lent string"


def test_edits_follow_descending_ids(spark):
    texts = {5: "abcdefghi", 3: "\u65e5\u672cxyz", 9: None, 1: "", 7: "q. r. s!", -4: "last one here", 2**40: "top " * 50}
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    found = {row.doc_id: row for row in multiset_hash.compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = sorted(texts, reverse=True)
    for here, following in zip(order, order[1:] + order[:1]):
        text, other = texts[here] or "", texts[following] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        assert found[here].n_chars == len(text)
        assert found[here].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[here].near_next <= 1 and (found[here].near_edited == 1) == (edited == text)


def test_fingerprint_is_a_sum(spark):
    text = "One here. Two there.\nThree!"
    rows = [(1, text), (2, "Three! One here.\nTwo there."), (3, "One here. Two there."), (4, "Three!"), (5, text + " More.")]
    found = multiset_hash.with_fingerprint(spark.createDataFrame(rows, "id long, text string"), "text", "sums").collect()
    sums = {row.id: row.sums for row in found}
    assert sums[1] == sums[2] != sums[5]
    assert sums[1] == [(a + b) % 2**16 for a, b in zip(sums[3], sums[4])]


def test_likeness_falls_with_shared_sentences(spark):
    sentence = lambda k: f"Sentence number {k}."
    rows = [(k, " ".join(sentence(j) for j in range(k, k + 300))) for k in (0, 100, 5000)]
    found = {row.doc_id: row for row in multiset_hash.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100].near_next > 0.4 > found[0].near_next
    assert all(0.4 < row.near_edited < 0.9 for row in found.values())


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert multiset_hash.compare_with_edits(empty).count() == 0
    only = multiset_hash.compare_with_edits(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).first()
    assert only.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and only.near_next == 1
