"""Texts as ids of a SentencePiece model, with the next best segmentations.

A text's own pieces are those that the model's library gives it.  The other ways
to cut it, for training on varied segmentations, come from the lattice of all
pieces that match: a forward Viterbi pass gives the best score of every position;
searching backwards from the end, these scores say exactly how well a partial
segmentation can end, so an A* search meets complete segmentations in order of
their scores.

No piece reaches over a space, so a text's lattice is a chain of its words'.  Its
segmentations are ordered by the number of words that depart from their own
pieces, then by what these words lose.  The first n thus change only the n - 1
words that lose least.  To find these, a forward and a backward pass over many
words at once give the loss of each word's best alternative; the A* search then
lists the alternatives of the chosen words.

Scores are log probabilities.  A unigram model has them; a byte-pair model
ranks its pieces, and a rank r stands for a probability in proportion to
1 / (r + 2), as Zipf's law has it.  As such a model merges pairs by rank, an
alternative may score higher than a word's own pieces.  Characters without a
piece become their UTF-8 bytes.

Defined cases: null and empty texts have one segmentation, of no pieces, with
score 0; a text with fewer than n segmentations has a shorter list; equal
losses are ordered by place in the text; very long texts and words are taken
whole; a text that holds the word mark itself reads it back as a space, so its
round trip fails; repeated rows give equal rows; an empty table gives an empty
result; other columns are left out.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from shelfwise.llm.shared import share
from shelfwise.llm.token_counts import MARK, split_words

BEST = 4
CACHE_ENTRIES = 200_000  # about 0.4 KB each, in every worker
CHARACTERS_AT_ONCE = 200_000
ROWS_AT_ONCE = 500  # the lists of ids take several times the memory of their texts
BYTE_PENALTY = 10.0
UNIGRAM, BYTE, NORMAL, USER_DEFINED = 1, 6, 1, 4


class Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class Segmenter:
    """Segments texts, and keeps the words it met with their own pieces and what their best alternative loses."""

    def __init__(self, model_path: str):
        model = model_format.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError(f"{model_path} changes texts before it cuts them")
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        scored = model.trainer_spec.model_type == UNIGRAM
        self.names = [piece.piece for piece in model.pieces]
        kinds = [piece.type for piece in model.pieces]
        self.scores = [piece.score if scored else -math.log(max(0.0, min(-piece.score, len(kinds))) + 2) for piece in model.pieces]
        self.ids = {name: k for k, (name, kind) in enumerate(zip(self.names, kinds)) if kind in (NORMAL, USER_DEFINED)}
        self.bytes = {int(name[3:5], 16): k for k, (name, kind) in enumerate(zip(self.names, kinds)) if kind == BYTE}
        self.values = [name.replace(MARK, " ").encode() for name in self.names]
        self.by_byte = min(self.scores[k] for k in self.ids.values()) - BYTE_PENALTY
        self.lengths = np.array([len(name) for name in self.names])
        for value, k in self.bytes.items():
            self.values[k], self.scores[k] = bytes([value]), self.by_byte
            self.lengths[k] = not 0x80 <= value < 0xC0  # a character counts at its first byte
        # every beginning of a piece, with score and id where it is a piece itself
        self.pieces = {name[:k]: () for name in self.ids for k in range(1, len(name))}
        self.pieces |= {name: (self.scores[k], (k,)) for name, k in self.ids.items()}
        # the same beginnings as arrays: sorted (beginning, next character), the longer beginning, and its id or -1
        number = {"": 0} | {name: k for k, name in enumerate(self.pieces, 1)}
        steps = np.array([number[name[:-1]] << 21 | ord(name[-1]) for name in self.pieces])
        order = np.argsort(steps)
        self.steps, self.nodes = steps[order], order + 1
        self.node_ids = np.array([-1, *(self.ids.get(name, -1) for name in self.pieces)])
        self.score_array = np.array(self.scores)
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.places, self.others = Places(), {}
        self.loss, self.own, self.stops = np.zeros(0), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def edges(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """Per position, the pieces that end there: where they start, their score and ids."""
        found, pieces, size = [[] for _ in range(len(word) + 1)], self.pieces, len(word)
        for start in range(size):
            for end in range(start + 1, size + 1):
                piece = pieces.get(word[start:end])
                if piece is None:  # no piece begins like this
                    break
                if piece:
                    found[end].append((start, *piece))
            if word[start] not in self.ids:
                data = word[start].encode()
                found[start + 1].append((start, self.by_byte * len(data), tuple([self.bytes[b] for b in data])))
        return found

    def search(self, word: str) -> Iterator[tuple[float, list[int]]]:
        """All segmentations of a marked word with their scores, best first."""
        edges = self.edges(word)
        ahead = [0.0]
        for here in edges[1:]:
            ahead.append(max([ahead[start] + score for start, score, _ in here]))
        # (cost, order of entry, position, score so far, pieces so far as a linked list)
        heap, entry = [(-ahead[-1], 0, len(word), 0.0, None)], 0
        while heap:
            _, _, at, done, pieces = heapq.heappop(heap)
            if not at:
                ids = []
                while pieces:
                    ids.extend(pieces[0])
                    pieces = pieces[1]
                yield done, ids
                continue
            for start, score, own in edges[at]:
                entry += 1
                total = done + score
                heapq.heappush(heap, (-(total + ahead[start]), entry, start, total, (own, pieces)))

    def alternatives(self, word: str, own: bytes, count: int) -> list[tuple[float, bytes]]:
        """The ``count`` best segmentations of a word besides its own."""
        known = self.others.get((word, count))
        if known is None:
            found = ((score, array("i", ids).tobytes()) for score, ids in self.search(MARK + word.replace(" ", MARK)))
            self.others[word, count] = known = list(islice((option for option in found if option[1] != own), count))
        return known

    def place(self, words: list[str]) -> np.ndarray:
        """Where the words stand among those that are known; learns the new ones."""
        places, known = self.places, len(self.loss)
        found = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        if len(places) > known:
            new, low, losses, pieces, sizes = list(islice(places, known, None)), 0, [self.loss], [self.own], []
            groups = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)) + 1) // CHARACTERS_AT_ONCE
            for high in [*(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(new)]:
                part, low = new[low:high], high
                own = [ids or [self.ids[MARK]] for ids in self.model.encode(part, num_threads=1)]
                sizes.extend(map(len, own))
                pieces.append(np.fromiter(chain.from_iterable(own), np.int32))
                losses.append(self.losses(part, pieces[-1]))
            self.loss, self.own = np.concatenate(losses), np.concatenate(pieces)
            self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(sizes)])
        return found

    def losses(self, words: list[str], ids: np.ndarray) -> np.ndarray:
        """What the best alternative of each word loses against the word's own pieces, whose ids are given in one array.

        Forward and backward Viterbi passes run over the lattices of all words at once.
        """
        chars = np.frombuffer("".join([MARK + word for word in words]).replace(" ", MARK).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner, stops = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        firsts, lasts = stops - sizes + np.arange(len(words)), stops + np.arange(len(words))  # a word has one position more than characters

        # all pieces, longer and longer: where they begin, their length and score
        at, node, found, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), [], 0
        while len(at):
            key = node << 21 | chars[at + length]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            hit = self.steps[place] == key
            at, node, length = at[hit], self.nodes[place[hit]], length + 1
            piece = self.node_ids[node]
            whole = piece >= 0
            found.append((at[whole], np.full(whole.sum(), length), self.score_array[piece[whole]]))
            if length == 1:  # characters without a piece become bytes
                alone = np.ones(len(chars), bool)
                alone[found[0][0]] = False
                other = np.flatnonzero(alone)
                code = chars[other]
                found.append((other, np.ones(len(other), np.int64), self.by_byte * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))))
            inside = at + length < stops[owner[at]]
            at, node = at[inside], node[inside]
        at, lengths, score = map(np.concatenate, zip(*found))

        own_lengths = self.lengths[ids]
        own_starts = np.cumsum(own_lengths) - own_lengths
        own_length = np.zeros(len(chars), np.int64)
        own_length[own_starts[own_lengths > 0]] = own_lengths[own_lengths > 0]
        own = own_length[at] == lengths

        word = owner[at]
        start = at + word
        end = start + lengths
        offset = end - firsts[word]
        order = np.argsort(offset.astype(np.uint16) if sizes.max() < 65536 else offset, kind="stable")
        start, end, score, word, own = start[order], end[order], score[order], word[order], own[order]
        bounds = np.cumsum(np.bincount(offset, minlength=sizes.max() + 1)).tolist()
        steps = [slice(low, high) for low, high in zip(bounds, bounds[1:])]
        ahead, behind = np.full((2, len(chars) + len(words)), -np.inf)
        ahead[firsts] = behind[lasts] = 0.0
        for step in steps:
            np.maximum.at(ahead, end[step], ahead[start[step]] + score[step])
        for step in reversed(steps):
            np.maximum.at(behind, start[step], behind[end[step]] + score[step])
        # an alternative takes a piece that the word's own don't, and is the best with that piece
        second, other = np.full(len(words), -np.inf), ~own
        np.maximum.at(second, word[other], (ahead[start] + score + behind[end])[other])
        return np.bincount(word[own], score[own], len(words)) - second

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids, without the mark before its first word."""
        return b"".join([self.values[k] for k in ids]).decode(errors="replace")[1:]

    def segment(self, texts: list[str], count: int) -> Iterator[tuple[list[bytes], list[float], bool]]:
        """Per text, ids and scores of its first ``count`` segmentations, and whether decoding its own gives the text."""
        if len(self.places) > CACHE_ENTRIES:
            self.clear()
        words = [split_words(text.replace(MARK, " ")) for text in texts]
        places = self.place(list(chain.from_iterable(words)))
        losses, starts = self.loss[places], self.stops[places]
        sizes = self.stops[places + 1] - starts
        stops = np.concatenate([[0], np.cumsum(sizes)])  # of each word's ids among all
        ids = self.own[np.repeat(starts - stops[:-1], sizes) + np.arange(stops[-1])]
        data, scores, low = ids.tobytes(), self.score_array[ids], 0
        for text, own_words in zip(texts, words):
            first, low = low, low + len(own_words)
            begin, end = stops[first], stops[low]
            own, total = data[4 * begin:4 * end], float(scores[begin:end].sum())
            found = self.options(own_words, losses[first:low], 4 * (stops[first:low + 1] - begin), own, count)
            yield [ids for _, ids in found], [total - loss for loss, _ in found], self.decode(ids[begin:end].tolist()) == text

    def options(self, words: list[str], losses: np.ndarray, stops: np.ndarray, own: bytes, count: int) -> list[tuple[float, bytes]]:
        """What the first ``count`` segmentations of a text lose against its own, and their ids."""
        most = np.partition(losses, count - 2)[count - 2] if len(words) >= count > 1 else math.inf
        changing = np.flatnonzero((losses <= most) & (losses < math.inf))
        changing = changing[np.argsort(losses[changing], kind="stable")][:count - 1].tolist()
        least = [(0, 0.0, ())]  # how many words change, what is lost, and the new ids of words with their places
        for place, k in enumerate(changing, 1):
            low, high = stops[k:k + 2].tolist()
            others = self.alternatives(words[k], own[low:high], count - place)  # others come after the first ones of all words before
            options = [(0, 0.0, ()), *((1, losses[k] + others[0][0] - score, ((low, high, ids),)) for score, ids in others)]
            least = heapq.nsmallest(count, [(changes + change, lost + loss, chosen + new) for changes, lost, chosen in least
                                            for change, loss, new in options], key=lambda option: option[:2])
        found = []
        for _, lost, chosen in least:
            changed = own
            for low, high, ids in sorted(chosen, reverse=True):
                changed = changed[:low] + ids + changed[high:]
            found.append((lost, changed))
        return found


def id_lists(lists: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(ids) // 4 for ids in lists)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(lists), np.int32)))


def segment_texts(docs: DataFrame, model_path: str, count: int = BEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_pieces, scores, round_trip, ids, other_ids): every text's own pieces and ``count - 1`` alternatives.

    ``n_pieces``, ``round_trip`` and ``ids`` are those of the text's own pieces, as the
    model's library gives them; ``other_ids`` holds the ids of the alternatives, in the
    order of ``scores``.
    """
    shared = share(docs.sparkSession, Segmenter(model_path))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = shared()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found, scores, same = zip(*segmenter.segment([text.as_py() or "" for text in part.column(1)], count))
                ids = id_lists([own[0] for own in found])
                others = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(own) - 1 for own in found)]), pa.int32()),
                                                  id_lists([other for own in found for other in own[1:]]))
                yield pa.record_batch([part.column(0), ids.value_lengths().cast(pa.int64()), pa.array(scores, pa.list_(pa.float64())),
                                       pa.array(same, pa.bool_()), ids, others], [id_column, "n_pieces", "scores", "round_trip", "ids", "other_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        segment, f"`{id_column}` {kind}, n_pieces long, scores array<double>, round_trip boolean, ids array<int>, other_ids array<array<int>>")
