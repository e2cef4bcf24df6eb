import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfwise.llm import token_alignment

SCHEMA = "doc_id long, text string, n_a string, pairs string"
# made up for the tests
TEXTS = ["", None, "one  two", " lead and trail ", "tab\tline\n\nend.\x1c!", "It's 3² café, 日本 \U0001f600", "same text", "same text",
         "<s> a</s><|endoftext|> b <unk> <0x41>", "a ▁x", " ", "\r\nx\r y", "x\xa0 \xa0y\x85", "word " * 3000, "日" * 500, "x\n  y\n z \n"]


def direct(texts, byte_path, piece_path):
    """Align whole texts by their cuts, without words, caches or recursion."""
    tokenizer, model = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    tokenizer.encode_special_tokens = True
    entries = token_alignment.byte_entries(tokenizer), token_alignment.piece_entries(model)
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = [tokenizer.encode(whole.decode(), add_special_tokens=False).ids, model.encode(text or "")]
        if not text or any(b"".join(e[k] for k in ids) != whole for e, ids in zip(entries, sides)):
            rows.append(([], [], [], []))
            continue
        ends = [list(accumulate(len(e[k]) for k in ids)) for e, ids in zip(entries, sides)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(k) for k, end in zip(ids, e) if low < end <= high) for ids, e in zip(sides, ends))
                  for low, high in zip([0, *cuts], cuts)] if len(cuts) < 100 else None
        pairs = [(sides[0][ends[0].index(cut)], sides[1][ends[1].index(cut)]) for cut in cuts]
        counts.update(pairs)
        rows.append((*sides, pairs, groups))
    best = {}
    for (a, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(len(a), len(b), len(pairs), len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
             None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for a, b, pairs, groups in rows]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_leaf_groups_equal_the_common_cuts():
    draw = random.Random(1)
    for _ in range(500):
        size = draw.randint(1, 30)
        first, second = (sorted({size, *draw.sample(range(1, size + 1), draw.randint(0, size))}) for _ in range(2))
        found = token_alignment.leaf_groups(first, second)
        assert [first[a1 - 1] for _, a1, _, _ in found] == [second[b1 - 1] for *_, b1 in found] == sorted({*first} & {*second})
        assert [g[0] for g in found] == [0, *(g[1] for g in found[:-1])] and [g[2] for g in found] == [0, *(g[3] for g in found[:-1])]


def test_alignment_equals_a_direct_one(spark, paths, sf0001):
    texts = TEXTS + [row.text for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    rows = [(k, text, "x", None) for k, text in enumerate(texts)]
    found = sorted(token_alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(7), *paths).collect())
    expected = direct(texts, *paths)
    assert len(found) == len(texts) and found[2].n_a > 0 and found[9].n_a == 0
    for row, want in zip(found, expected):
        assert tuple(row)[1:7] == want[:6], texts[row.doc_id]
        assert want[6] in (None, row.groups_sha256), texts[row.doc_id]


def test_empty_table(spark, paths):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *paths).count() == 0
