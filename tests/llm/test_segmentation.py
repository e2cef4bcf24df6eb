import os
from itertools import islice

import numpy as np
import pytest

from shelfwise.llm import queries, segmentation
from shelfwise.llm.token_counts import MARK

SCHEMA = "doc_id long, text string, scores string, n_pieces string"


@pytest.fixture(scope="module")
def segmenter():
    return segmentation.Segmenter(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def every_score(segmenter, word):
    """Scores of all segmentations, by trying every first piece."""
    def from_(start):
        if start == len(word):
            return [0.0]
        return [score + rest for end in range(start + 1, len(word) + 1)
                for first, score, _ in segmenter.edges(word)[end] if first == start for rest in from_(end)]
    return sorted(from_(0), reverse=True)


def test_words_equal_brute_force(segmenter):
    for word in ("there", "onwhingin", "a", "", "été\U0001f600", "x  y"):
        marked = MARK + word.replace(" ", MARK)
        expected = every_score(segmenter, marked)
        found = list(islice(segmenter.search(marked), 6))
        assert [score for score, _ in found] == pytest.approx(expected[:6])
        assert all(segmenter.decode(ids) == word for _, ids in found)
        assert len({tuple(ids) for _, ids in found}) == len(found)


def every_segmentation(segmenter, word):
    """All segmentations of a word as lists of ids, by trying every first piece."""
    def from_(start):
        if start == len(word):
            return [[]]
        return [[*ids, *rest] for end in range(start + 1, len(word) + 1)
                for first, _, ids in segmenter.edges(word)[end] if first == start for rest in from_(end)]
    return from_(0)


def test_texts_equal_brute_force(segmenter):
    for text in ("on the hill", " at", "go ", "a b", "in", "été \U0001f600 x"):
        texts = [[]]
        for word in segmentation.split_words(text):
            own = segmenter.model.encode(word) or [segmenter.ids[MARK]]
            options = every_segmentation(segmenter, MARK + word.replace(" ", MARK))
            texts = [[*before, (ids != own, score_of(segmenter, own) - score_of(segmenter, ids), ids)] for before in texts for ids in options]
        expected = sorted((sum(change for change, _, _ in option), sum(loss for _, loss, _ in option)) for option in texts)[:5]
        (found, scores, same), = segmenter.segment([text], 5)
        assert same and np.frombuffer(found[0], np.int32).tolist() == segmenter.model.encode(text)
        assert [scores[0] - score for score in scores] == pytest.approx([loss for _, loss in expected])
        assert len(set(found)) == len(found)


def score_of(segmenter, ids):
    """Score of a list of ids; the texts here have a piece for every character."""
    return sum(segmenter.scores[k] for k in ids)


def test_job_returns_the_pieces_of_every_segmentation(spark, segmenter, tmp_path):
    texts = ["on the hill", "there", "a", "", None, "the there then the there"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.document_segmentations(spark, str(tmp_path)).collect():
        found, text = [row.ids, *row.other_ids], texts[row.doc_id] or ""
        assert len(found) == len(row.scores) == len({tuple(ids) for ids in found})
        assert [score_of(segmenter, ids) for ids in found] == pytest.approx(row.scores) and row.ids == segmenter.model.encode(text)
        assert all(segmenter.decode(ids) == text for ids in found)
        assert len(found) == (4 if len(text) > 1 else len(every_score(segmenter, MARK + text)) if text else 1)


def test_rows(spark, segmenter):
    texts = [None, "", " ", "same text", "same text", "tab\there\n\nand 日本 \x00", "long " * 5000, "y" * 3000]
    docs = spark.createDataFrame([(i // 2, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = segmentation.segment_texts(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").collect()
    assert len(found) == len(texts) and all(row.round_trip and row.n_pieces == len(row.ids) for row in found)
    assert sorted(row.ids for row in found) == sorted(segmenter.model.encode(t or "") for t in texts)
    assert segmentation.segment_texts(docs.limit(0), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").count() == 0


def test_ids_equal_the_librarys_on_whole_documents(spark, segmenter):
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text")
    found = segmentation.segment_texts(rows, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").select("doc_id", "ids", "round_trip").collect()
    texts = {row.doc_id: row.text or "" for row in rows.collect()}
    assert len(found) == len(texts) and all(row.ids == segmenter.model.encode(texts[row.doc_id]) and row.round_trip for row in found)


def test_text_with_the_mark_itself(segmenter):
    text = f"a{MARK} b {MARK}"
    (found, _, same), = segmenter.segment([text], 2)
    assert np.frombuffer(found[0], np.int32).tolist() == segmenter.model.encode(text) and not same


def test_words_do_not_depend_on_their_company(segmenter):
    words = ["there", "x  y", "", "été\U0001f600", "a.\nB", "tab\t\x00", "日本", "on" * 40, "ing" * 30_000]
    together = segmenter.losses(words, np.array([k for word in words for k in segmenter.model.encode(word) or [segmenter.ids[MARK]]]))
    for word, loss in zip(words, together):
        assert segmenter.losses([word], np.array(segmenter.model.encode(word) or [segmenter.ids[MARK]])) == loss


def test_known_words_stay_few(segmenter):
    segmenter.clear()
    for start in range(0, 400_000, 100_000):
        list(segmenter.segment([" ".join(map(str, range(start, start + 100_000)))], 1))
        # the limit, and the words of the texts that passed it
        assert len(segmenter.places) <= 300_000
    assert len(segmenter.places) <= 100_000
    segmenter.clear()
