import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfwise.llm import token_counts, token_files

SCHEMA = "doc_id long, text string, first string, n_tokens string"
# made up for the tests
TEXTS = ["", None, "one  two", " lead and trail ", "tab\tline\n\nend.\x1c!", "It's 3\u00b2 caf\u00e9, \u65e5\u672c", "same", "same",
         "<s> a</s><|endoftext|> b", "\u2581x \u2581", " ", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def rows():
    return [(10 * (i % 11) - 5, text, "x", None) for i, text in enumerate(TEXTS)]


def test_token_files_round_trip(spark, tokenizers, tmp_path):
    path = f"{tokenizers}/byte_bpe_50k.json"
    folder = f"file:{tmp_path}/tokens"
    token_files.write_token_files(spark.createDataFrame(rows(), SCHEMA).repartition(5), folder, path, length=16)
    library = Tokenizer.from_file(path)
    found = token_files.read_index(spark, folder).orderBy("start").collect()
    assert [row.id for row in found] == sorted(row[0] for row in rows())
    start, read = 0, []
    for row in found:
        assert row.start == start
        start += row.n_tokens
        read.append((row.id, token_files.TokenFile(folder, row.file).ids(row.first, row.n_tokens).tolist()))
    expected = [(i, library.encode(text or "", add_special_tokens=False).ids + [0]) for i, text, *_ in rows()]
    assert sorted(read) == sorted(expected)
    sums = token_files.token_checksums(spark, folder).collect()
    assert len(sums) == len(TEXTS) and all(0 <= row.ids_crc32 < 2**32 for row in sums)


def test_padding_is_masked(tmp_path):
    import pyarrow as pa

    writer = token_files.SequenceWriter(str(tmp_path), "<u2", 4)
    assert [writer.add(np.arange(n, dtype="<u2").tobytes()) for n in (3, 0, 6)] == [0, 3, 3]
    writer.close()
    table = pa.ipc.open_stream(pa.memory_map(f"{tmp_path}/{writer.name}")).read_all()
    assert table["ids"].to_pylist() == [[0, 1, 2, 0], [1, 2, 3, 4], [5, 0, 0, 0]]
    assert table["mask"].to_pylist() == [[True] * 4, [True] * 4, [True, False, False, False]]


def test_empty_table_gives_empty_index(spark, tokenizers, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(empty, f"file:{tmp_path}/none", f"{tokenizers}/byte_bpe_50k.json")
    assert token_files.token_checksums(spark, f"file:{tmp_path}/none").count() == 0
    assert token_counts.count_tokens(empty, f"{tokenizers}/piece_bpe_32k.model").count() == 0


def test_token_counts_equal_the_library(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(spark.createDataFrame(rows(), SCHEMA), path, max_tokens=2000, frequent=3).collect()
    expected = [(i, len((text or "").encode()), n := len(library.encode(text or "")), n > 2000) for i, text, *_ in rows()]
    assert sorted(map(tuple, found)) == sorted(expected)
