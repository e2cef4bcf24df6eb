"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut a text into runs of bytes; positions where both cut at once
divide it into groups, the smallest parts that whole tokens of either side make
up.  :func:`leaf_groups` finds them by divide and conquer: it looks for a common
cut near the middle by bisection and goes on with both halves, until a part has no
cut inside.

Neither tokenizer joins a character to common white space that follows it, so most
texts are aligned word by word, and each worker keeps the words it has met.  Two tokens that
end together have one's bytes at the end of the other's.  That bounds the pairs of
ids that can ever be linked by the two vocabularies, whatever the size of the
corpus, so the corpus-wide counts of all pairs fit every worker.

Defined cases: a text that is null or empty, or whose tokens don't spell it exactly,
has no tokens; repeated rows are counted each; an empty table gives an empty
result; a text of any length is aligned whole; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.session import new_work_dir

MARK = "▁"
KEPT_CHARACTERS = 5_000_000  # of words that a worker keeps

WORD = re.compile(r"\s*\S+|\s+")
# Characters that Python counts as white space and the byte-level tokenizer doesn't.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
# How a byte-level tokenizer cuts texts before it joins bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_letters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if it shows, else the next from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


def byte_entries(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every id of a byte-level tokenizer."""
    letters = byte_letters()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(map(letters.__getitem__, token)) if letters.keys() >= set(token) else token.encode() for token in tokens]


def piece_entries(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of every id of a SentencePiece model."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes.fromhex(found[1]) if (found := BYTE_PIECE.fullmatch(piece)) else piece.replace(MARK, " ").encode()
            for piece in pieces]


def ordinary_encoder(path: str) -> Callable[[str], list[int]]:
    """Encode without special tokens: by ranks, which is faster, where ids follow the order of the merges."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merged = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in merges]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if merged == list(range(256, 256 + len(merges))) and not spec["normalizer"] and spec["pre_tokenizer"] == plain:
        ranks = {entry: k for k, entry in enumerate(byte_entries(tokenizer)[:256 + len(merges)])}
        return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def possible_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Sorted codes (first id * size of second + second id) of all ids that can end together."""
    by_bytes = [defaultdict(list), defaultdict(list)]
    for ids, entries in zip(by_bytes, (first, second)):
        for k, entry in enumerate(entries):
            ids[entry].append(k)
    codes = {a * len(second) + b for a, entry in enumerate(first) for cut in range(len(entry)) for b in by_bytes[1].get(entry[cut:], ())}
    codes |= {a * len(second) + b for b, entry in enumerate(second) for cut in range(len(entry)) for a in by_bytes[0].get(entry[cut:], ())}
    return np.array(sorted(codes), np.int64)


def leaf_groups(first: list[int], second: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups (low, high, low, high) of the tokens of both sides, given where each token ends.

    Both sides end together.
    """
    groups, open_parts = [], [(0, len(first), 0, len(second))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        if a1 - a0 == 1 or b1 - b0 == 1:
            groups.append((a0, a1, b0, b1))
            continue
        middle = (a0 + a1 - 1) // 2
        # the cuts inside this part, those nearest to its middle first
        for step in range(a1 - a0):
            a = middle - step // 2 if step % 2 == 0 else middle + step // 2 + 1
            if a0 <= a < a1 - 1:
                b = bisect_left(second, first[a], b0, b1)
                if second[b] == first[a]:
                    open_parts += [(a + 1, a1, b + 1, b1), (a0, a + 1, b0, b + 1)]
                    break
        else:
            groups.append((a0, a1, b0, b1))
    return groups


class WordAlignments(dict):
    """Rows of aligned words, by word; what a row holds stands in lists and arrays.

    Row -1 is a word that its tokens don't spell, row -2 one that only its whole text can tell.
    """

    def __init__(self, byte_path: str, piece_path: str, codes: np.ndarray):
        super().__init__()
        self.encode, self.codes = ordinary_encoder(byte_path), codes
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.entries = byte_entries(Tokenizer.from_file(byte_path)), piece_entries(self.model)
        self.sizes = [list(map(len, entries)) for entries in self.entries]
        pieces = [self.model.id_to_piece(k).replace(MARK, " ") for k in range(self.model.get_piece_size())]
        # white space that a piece joins to what stands before it: only whole texts can be encoded then
        joined = {space for piece in pieces for space in re.findall(r"(?<=\S)\s", piece)}
        self.whole_only = re.compile("[" + re.escape("".join(sorted({*SEPARATOR_CONTROLS, *joined}))) + "]")
        self.mark = self.model.piece_to_id(MARK)
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.characters = 0
        self.groups: list[str] = []
        self.numbers = array("q")  # per row: tokens of both sides, links, first link
        self.links = array("i")

    def align(self, text: str, first: list[int], second: list[int]) -> tuple[str, list[int]] | None:
        """Groups as text and codes of linked ids; None if the tokens don't spell the text."""
        spelt, (left, right) = text.encode(), self.entries
        if b"".join([left[k] for k in first]) != spelt or b"".join([right[k] for k in second]) != spelt:
            return None
        said, codes, size = [], [], len(right)
        names = [str(k) for k in first], [str(k) for k in second]
        ends = [list(accumulate([sizes[k] for k in ids])) for sizes, ids in zip(self.sizes, (first, second))]
        for a0, a1, b0, b1 in leaf_groups(*ends):
            said.append(",".join(names[0][a0:a1]) + "|" + ",".join(names[1][b0:b1]))
            codes.append(first[a1 - 1] * size + second[b1 - 1])
        return ";".join(said), codes

    def learn(self, words: list[str]) -> None:
        """Align new words."""
        codes: list[int] = []
        before = len(self.links)
        # a word after a space stands as at the start of a text
        spelt = self.model.encode([word[1:] if word[0] == " " else word for word in words], num_threads=1)
        for word, pieces in zip(words, spelt):
            if word == " ":
                pieces = [self.mark]
            elif word[0] != " ":
                if pieces[0] != self.mark:
                    self[word] = -2
                    continue
                pieces = pieces[1:]
            ids = self.encode(word)
            found = self.align(word, ids, pieces)
            self[word] = len(self.groups) if found else -1
            if found:
                self.groups.append(found[0])
                self.numbers.extend((len(ids), len(pieces), len(found[1]), before + len(codes)))
                codes += found[1]
        self.links.frombytes(np.searchsorted(self.codes, codes).astype(np.int32).tobytes())
        self.characters += sum(map(len, words))

    def document(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        """Tokens of both sides, groups as text and linked pairs of a whole text; None without tokens."""
        if not text:
            return None
        whole, rows = " " + text, [-2]
        if not self.whole_only.search(text):
            if self.characters > KEPT_CHARACTERS:
                self.reset()
            words = WORD.findall(whole)
            if new := [word for word in dict.fromkeys(words) if word not in self]:
                self.learn(new)
            rows = list(map(self.__getitem__, words))
        lowest = min(rows)
        if lowest == -2:
            ids, pieces = self.encode(whole), self.model.encode(text)
            found = self.align(whole, ids, pieces)
            return found and (len(ids), len(pieces), found[0], np.searchsorted(self.codes, found[1]))
        if lowest < 0:
            return None
        first, second, counts, starts = np.frombuffer(self.numbers, np.int64).reshape(-1, 4)[rows].T
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return int(first.sum()), int(second.sum()), ";".join(map(self.groups.__getitem__, rows)), np.frombuffer(self.links, np.int32)[at]


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: tokens of both tokenizers, groups, and how usual its linked tokens are in all texts.

    The first tokenizer is byte-level and reads the text after a space; the second is
    a SentencePiece model, which adds that space itself.  ``n_best`` counts links to
    the first tokenizer's id that the second's id is linked with most often,
    ``count_sum`` adds up how often the linked ids are linked in all texts.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "token-alignment")
    second = piece_entries(sentencepiece.SentencePieceProcessor(model_file=piece_path))
    codes = possible_pairs(byte_entries(Tokenizer.from_file(byte_path)), second)
    # a broadcast value lives as long as its worker, so tasks share the words met so far
    shared = spark.sparkContext.broadcast({"codes": codes})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        words = kept.get("words") or kept.setdefault("words", WordAlignments(byte_path, piece_path, kept["codes"]))
        for batch in batches:
            columns = [[] for _ in range(6)]
            for text in batch.column(1):
                first, second, groups, links = words.document(text.as_py()) or (0, 0, "", np.zeros(0, np.int32))
                pairs, times = np.unique(links, return_counts=True)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                for column, value in zip(columns, (first, second, len(links), digest, pairs, times)):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.record_batch([batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                                  [id_column, "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    kind = docs.schema[id_column].dataType.simpleString()
    numbers = f"`{id_column}` {kind}, n_a long, n_b long, n_groups long"
    (docs.select(id_column, text_column)
     .mapInArrow(align, f"{numbers}, groups_sha256 string, pairs array<int>, times array<int>").write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    possible, size = len(codes), len(second)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(possible, np.int64)
        for batch in batches:
            pairs, times = (column.flatten().to_numpy() for column in batch.columns)
            total += np.bincount(pairs, times, possible).astype(np.int64)
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs, pa.int32()), pa.array(total[pairs])], ["pair", "n"])

    # at most one row per possible pair
    found = texts.select("pairs", "times").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts, best = np.zeros(possible, np.int64), np.zeros(size, np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    np.maximum.at(best, codes % size, counts)
    usual = spark.sparkContext.broadcast((counts, counts == best[codes % size]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = usual.value
        for batch in batches:
            pairs, times = (column.flatten().to_numpy() for column in batch.columns[5:])
            ends = np.cumsum(batch.column(5).value_lengths().to_numpy())
            sums = [np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])
                    for values in (times * best[pairs], times * counts[pairs])]
            yield pa.record_batch([*batch.columns[:4], batch.column(3), *(pa.array(s, pa.int64()) for s in sums), batch.column(4)],
                                  [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return texts.mapInArrow(score, f"{numbers}, n_links long, n_best long, count_sum long, groups_sha256 string")
