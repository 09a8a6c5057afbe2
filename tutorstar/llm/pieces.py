"""Encoding text into SentencePiece pieces by sampling, and decoding it again without loss.

All ways to cut a text into pieces form a lattice. A forward pass adds up the weight of every way to
reach each character; a backward pass then draws one piece after another in proportion to these sums
(forward filtering, backward sampling). Each draw depends on the row's key, the word and the piece
only, so a row always gets the same segmentation, on any machine and in any batch.

No piece of a SentencePiece vocabulary continues past a word into the next space, so the lattice
falls apart into words, and every different word of a block is summed up once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE, _MARK = 0x20, 0x2581
#: Stands for a mark that the text itself holds, which pieces would turn into a space.
_OWN_MARK = 0x110000
_WORDS = re.compile(r" *[^ ]+| +")
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Characters whose words are looked up and sampled together.
_BLOCK = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each input value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def read_vocabulary(model_file: str) -> dict:
    """Pieces, their log-weights and the ids of the byte pieces of a SentencePiece model.

    A unigram model gives log-probabilities. A BPE model gives the rank at which a piece was merged;
    its pieces are taken to be as frequent as their rank in a Zipf distribution.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    scores = np.array([model.get_score(i) for i in ids])
    normal = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    ranked = bool((scores[normal] == np.round(scores[normal])).all())
    if ranked:
        # Single characters come last by rank, as the merges never made them; they may stand anywhere.
        scores = -np.log(np.minimum(-scores, len(scores)) + 10)
    pieces = [model.id_to_piece(i) for i in ids]
    byte_ids = np.full(256, -1, np.int32)
    for i in ids:
        if model.is_byte(i):
            byte_ids[int(pieces[i][3:-1], 16)] = i
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces, so it can't keep every text")
    return {"pieces": pieces, "scores": scores, "normal": normal, "byte_ids": byte_ids}


class Lattice:
    """Samples segmentations of texts with one vocabulary."""

    def __init__(self, vocabulary: dict, sharpness: float):
        self.size, self.byte_ids = len(vocabulary["pieces"]), vocabulary["byte_ids"]
        weights = sharpness * vocabulary["scores"]
        # Every ending of every piece: a search back from a character stops where no piece goes on.
        endings: dict[int, int] = {}
        longest = max(map(len, vocabulary["pieces"]))
        self.powers = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(longest, _PRIME))))
        for i in np.flatnonzero(vocabulary["normal"]).tolist():
            points = np.frombuffer(vocabulary["pieces"][i].encode("utf-32-le"), np.uint32)[::-1].astype(np.uint64)
            hashes = np.cumsum((points + np.uint64(1)) * self.powers[:len(points)]).tolist()
            for ending in hashes[:-1]:
                endings.setdefault(ending, -1)
            endings[hashes[-1]] = i
        self.hashes = np.array(sorted(endings), np.uint64)
        self.ids = np.array([endings[h] for h in self.hashes.tolist()], np.int64)
        self.weights = np.where(self.ids >= 0, weights[self.ids], -np.inf)
        self.byte_weight = self.weights[self.ids >= 0].min() - 2 * sharpness

    def _edges(self, points: np.ndarray, place: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces (end, before, id, weight) by the character they end at; `before` is where the last piece ends.

        Characters are laid out by their place in the word; `wide` tells how many words have each place.
        """
        at = before = np.arange(len(points))
        running, found = np.zeros(len(points), np.uint64), []
        length = 0
        while len(at):
            running = running + (points[before] + np.uint64(1)) * self.powers[length]
            row = np.minimum(np.searchsorted(self.hashes, running), len(self.hashes) - 1)
            known = self.hashes[row] == running
            if not length:
                lone = ~known | (self.ids[row] < 0)
                # Ids past the vocabulary name a character that is spelled out in bytes.
                ids = np.where(lone, self.size + points.astype(np.int64), self.ids[row])
                weights, piece = np.where(lone, self.byte_weight, self.weights[row]), slice(None)
            else:
                piece = np.flatnonzero(known & (self.ids[row] >= 0))
                ids, weights = self.ids[row[piece]], self.weights[row[piece]]
            length += 1
            inside = place[at] >= length
            previous = np.where(inside, before - wide[np.maximum(place[at] - length, 0)], -1)
            found.append((at[piece], previous[piece], ids, weights))
            on = np.flatnonzero(known & inside)
            at, before, running = at[on], previous[on], running[on]
        end, before, ids, weights = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        return end[order], before[order], ids[order], weights[order]

    @staticmethod
    def _chances(first: np.ndarray, before: np.ndarray, weights: np.ndarray, wide: np.ndarray) -> np.ndarray:
        """Cumulative chance of each piece among those that end at the same character."""
        # The last entry stays 0: it is what -1 finds, for pieces that begin a word.
        total, chances = np.zeros(len(first)), np.empty(len(weights))
        start = 0
        for words in wide.tolist():
            edges = slice(first[start], first[start + words])
            own = first[start:start + words] - first[start]
            count = np.diff(first[start:start + words + 1])
            ways = weights[edges] + total[before[edges]]
            top = np.maximum.reduceat(ways, own)
            ways = np.exp(ways - np.repeat(top, count))
            sums = np.add.reduceat(ways, own)
            total[start:start + words] = top + np.log(sums)
            running = np.cumsum(ways)
            base = running[own] - ways[own]
            chances[edges] = (running - np.repeat(base, count)) / np.repeat(sums, count)
            start += words
        chances[first[1:] - 1] = 1.0
        return chances

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after the other, and how many each text has."""
        number: dict[str, int] = {}
        used, per_text = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = _WORDS.findall(" " + text) if text else []
            per_text[i] = len(words)
            used.extend([number.setdefault(w, len(number)) for w in words])
        if not used:
            return np.zeros(0, np.int32), per_text
        words = sorted(number, key=len, reverse=True)
        rank = np.empty(len(words), np.int64)
        rank[np.fromiter((number[w] for w in words), np.int64, len(words))] = np.arange(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        wide = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        place = np.repeat(np.arange(len(wide)), wide)
        layer = np.concatenate(([0], np.cumsum(wide)))
        own_word = np.arange(len(place)) - layer[place]
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        points = points[(np.cumsum(lengths) - lengths)[own_word] + place]
        points = np.where(points == _SPACE, np.uint64(_MARK), np.where(points == _MARK, np.uint64(_OWN_MARK), points))
        end, before, ids, weights = self._edges(points, place, wide)
        first = np.searchsorted(end, np.arange(len(points) + 1))
        chances = self._chances(first, before, weights, wide)

        used = rank[np.array(used)]
        text_of = np.repeat(np.arange(len(texts)), per_text)
        word_of_text = np.arange(len(used)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        stream = _mixed(keys[text_of] + _mixed(word_of_text.astype(np.uint64) + np.uint64(1)))
        active, at, steps = np.arange(len(used)), layer[lengths[used] - 1] + used, []
        count = np.zeros(len(used), np.int64)
        while len(active):
            stream = _mixed(stream + _PRIME)
            draw = (stream >> np.uint64(11)) / float(1 << 53)
            edge = first[at]
            higher = np.flatnonzero(chances[edge] <= draw)
            while len(higher):
                edge[higher] += 1
                higher = higher[chances[edge[higher]] <= draw[higher]]
            count[active] += 1
            steps.append((active, ids[edge]))
            at = before[edge]
            on = np.flatnonzero(at >= 0)
            active, at, stream = active[on], at[on], stream[on]
        after = np.cumsum(count)
        out = np.empty(after[-1], np.int64)
        for step, (word, found) in enumerate(steps):
            out[after[word] - 1 - step] = found
        sizes = np.diff(np.concatenate(([0], after))[np.concatenate(([0], np.cumsum(per_text)))])
        return self._spelled(out, sizes)

    def _spelled(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """`ids` with every character outside the vocabulary replaced by the pieces of its bytes."""
        unknown = np.flatnonzero(ids >= self.size)
        if not len(unknown):
            return ids, sizes
        code = ids[unknown] - self.size
        spelled = {c: chr(_MARK if c == _OWN_MARK else c).encode("utf-8", "surrogatepass") for c in np.unique(code).tolist()}
        encoded = [spelled[c] for c in code.tolist()]
        width = np.ones(len(ids), np.int64)
        width[unknown] = list(map(len, encoded))
        ends = np.cumsum(np.concatenate(([0], width)))
        out = np.repeat(ids, width)
        first = np.repeat(ends[unknown], width[unknown])
        inner = np.arange(len(first)) - np.repeat(np.cumsum(width[unknown]) - width[unknown], width[unknown])
        out[first + inner] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        return out, np.diff(ends[bounds])


class Spellings:
    """The bytes that each piece id stands for, end to end."""

    def __init__(self, vocabulary: dict):
        spelled = [p.replace(chr(_MARK), " ").encode() if normal else b"" for p, normal in zip(vocabulary["pieces"], vocabulary["normal"])]
        for byte, i in enumerate(vocabulary["byte_ids"]):
            spelled[i] = bytes([byte])
        self.sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def restore(self, ids: np.ndarray) -> str:
        """The text of one row's pieces, without the space that encoding put before it."""
        sizes = self.sizes[ids]
        from_start = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(from_start, sizes) + np.arange(sizes.sum())].tobytes()[1:].decode("utf-8", "surrogatepass")


def _append(batch: pa.RecordBatch, column: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column(0), column], names=["doc_id", name])


def encode(docs: DataFrame, model_file: str, seed: int = 42, sharpness: float = 1.0, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(doc_id, piece_ids) of every row: one segmentation of its whole text, drawn by `seed` and the id.

    `sharpness` favours likely segmentations when above 1 and evens them out when below. A null text
    has null pieces, an empty one has none. Repeated rows get the same pieces; null ids share a seed.
    The model file is read by the Spark driver alone.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
        start = chars = 0
        for i, text in enumerate(texts):
            chars += len(text or "")
            if chars >= _BLOCK:
                yield start, i + 1
                start, chars = i + 1, 0
        yield start, len(texts)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary.value, sharpness)
        for batch in batches:
            texts, keys = batch.column(2).to_pylist(), batch.column(1).to_numpy().view(np.uint64)
            for start, end in blocks(texts):
                ids, sizes = lattice.sample([t or "" for t in texts[start:end]], keys[start:end])
                absent = np.array([t is None for t in texts[start:end]] + [False])
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), mask=absent)
                yield _append(batch.slice(start, end - start), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), "piece_ids")

    key = F.xxhash64(F.lit(seed), F.col(id_col))
    kind = docs.select(F.col(id_col)).dtypes[0][1]
    return docs.select(F.col(id_col).alias("doc_id"), key, F.col(text_col)).mapInArrow(
        sample, f"doc_id {kind}, piece_ids array<int>")


def decode(encoded: DataFrame, model_file: str, pieces_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """`encoded` with the text of its piece ids in a further column; null pieces give a null text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    @F.pandas_udf("string")
    def restore(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spelled = Spellings(vocabulary.value)
        for pieces in batches:
            yield pieces.map(lambda ids: None if ids is None else spelled.restore(ids))

    return encoded.withColumn(text_col, restore(F.col(pieces_col)))
