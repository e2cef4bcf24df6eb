"""Token counts of whole texts without moving any word between tasks.

A SentencePiece model whose pieces hold the word mark only at their front
encodes each space-delimited word on its own, so a text's count is the sum of
its words' counts.  Two tiers hold them: a broadcast table of the corpus's most
frequent words, and in each worker a cache of the words it had to encode.

Defined cases: null and empty texts count 0 tokens; repeated rows count alike;
an empty table gives an empty result; columns with the names of the results are
replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import share

FREQUENT_WORDS = 50_000
CACHE_ENTRIES = 1_000_000
MARK = "▁"

# After one leading space: a word with the further spaces before it, or the
# spaces at the end of the text.
WORD = re.compile(r" ( *[^ ]+| *$)")


def split_words(text: str) -> list[str]:
    """Cut a text at the first space of each run of spaces."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return WORD.findall(" " + text)
    return text.split(" ") if text else []


class WordLengths(dict):
    """Tokens per word: the frequent words, then those met in this worker."""

    def __init__(self, model_path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in pieces)

    def __missing__(self, word: str) -> int:
        # a lone space at the end of a text leaves an empty word: the bare mark
        self[word] = count = len(self.model.encode(word)) or 1
        return count

    def count(self, text: str) -> int:
        if not self.by_word or MARK in text:
            return len(self.model.encode(text))
        if len(self) > CACHE_ENTRIES:
            self.clear()
            self.update(self.frequent)
        return sum(map(self.__getitem__, split_words(text)))


def frequent_words(docs: DataFrame, text_column: str = "text", limit: int = FREQUENT_WORDS) -> list[str]:
    """The words most frequent over all texts, from a bounded summary per task.

    Each task hands on at most ``limit`` words.  A word that a summary misses
    is only encoded later, so counts never depend on this list.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py() or ""))
                if len(counts) > CACHE_ENTRIES:
                    counts = Counter(dict(counts.most_common(limit)))
        top = [(word, n) for word, n in counts.most_common(limit // 10) if n > 1]
        yield pa.record_batch([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                              ["word", "n"])

    rows = (docs.select(text_column).mapInArrow(summarize, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit).collect())
    return [row.word for row in rows]


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text", frequent: int = FREQUENT_WORDS) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every text, as the model's library counts them."""
    encoder = WordLengths(model_path, {})
    table = {word: encoder[word] for word in frequent_words(docs, text_column, frequent)}
    shared = share(docs.sparkSession, WordLengths(model_path, table))  # tasks share the second tier too

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared()
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array([lengths.count(text.as_py() or "") for text in texts], pa.int64())
            size = pc.fill_null(pc.cast(pc.binary_length(texts), pa.int64()), 0)
            yield pa.record_batch([batch.column(0), size, tokens, pc.greater(tokens, max_tokens)],
                                  [id_column, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
