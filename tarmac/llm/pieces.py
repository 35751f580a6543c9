"""SentencePiece encoding by a streaming Viterbi search, and decoding.

A text's best split into pieces is found from left to right.  A piece has a
largest length, so only the last few boundaries can be extended; as soon as the
best paths to all of them run through one common boundary, everything before it
is settled, its ids are given out, and its states are dropped.  Memory thus
depends on the vocabulary and not on the text.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Encoded words that a worker remembers.
REMEMBERED = 500_000
#: Characters of the longest word that is remembered.
LONG = 64
_KNOWN: dict[int, dict[str, bytes]] = {}


class Vocabulary:
    """Pieces with their ids and log-probabilities, and a byte piece for anything else.

    Blanks stand for themselves here.  A model of merges has no probabilities but
    an order of its pieces; the n-th is then taken to be proportional to 1 / n.
    """

    def __init__(self, model: str):
        m = sentencepiece.SentencePieceProcessor(model_file=model)
        normal = [i for i in range(m.vocab_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        score = {i: m.get_score(i) for i in normal}
        if all(s == int(s) for s in score.values()):
            total = math.log(sum(1 / (n + 3) for n in range(len(normal))))
            score = {i: -math.log(n + 3) - total for n, i in enumerate(sorted(normal, key=lambda i: (-score[i], i)))}
        # Whole millionths add up alike wherever a text is cut, so ties stay ties.
        self.pieces = {m.id_to_piece(i).replace("▁", " "): (i, round(1e6 * score[i])) for i in normal}
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if len(set(self.bytes)) < 256:
            raise ValueError(f"{model} lacks byte pieces, so some texts could not be restored")
        self.byte_score = min(known for _, known in self.pieces.values()) - 10_000_000
        self.longest = max(map(len, self.pieces))
        self.tree: tuple = (-1, 0, {})  # id or -1, log-probability, next characters
        for piece, (i, known) in sorted(self.pieces.items()):
            node = self.tree
            for char in piece[:-1]:
                node = node[2].setdefault(char, (-1, 0, {}))
            node[2][piece[-1]] = (i, known, {})
        self.name = zlib.crc32(repr(sorted(self.pieces.items())).encode("utf-8", "replace"))
        self.text = np.full(m.vocab_size(), b"", object)  # marks such as the end of a sentence have no text
        for piece, (i, _) in self.pieces.items():
            self.text[i] = piece.encode()
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])

    @cached_property
    def words(self) -> re.Pattern:
        """Stretches that no piece reaches across, which are thus encoded alike everywhere.

        They end before a blank, around a line end, and, unless some piece joins
        the two, between a letter and punctuation.
        """
        if any(re.search(r"[^ ] |\n", p) for p in self.pieces):
            return re.compile(r"(?s).+")
        joined = {c for p in self.pieces for c in re.findall(r"([^\W\d_])(?=[^\w ])", p)}
        letter = rf"[^\W\d_{re.escape(''.join(sorted(joined)))}]"
        return re.compile(rf" *{letter}++(?!\w)|\n| *[^ \n]+?(?:(?<={letter})(?=\W)|(?=[ \n]|\Z))| +")

    def stream(self, text: str) -> Iterator[int]:
        """The ids of the best split; on a tie the longer last piece wins."""
        best: dict[int, tuple[int, int, int]] = {0: (0, 0, -1)}  # boundary: score, boundary before, id (-1: bytes)
        done, reach, last = 0, 0, len(text)
        for start in range(last):
            common = start if reach == start else done
            if start - done >= 2 * self.longest and start % self.longest == 0:
                common = self._meet(best, start, reach)
            if common > done:
                yield from self._path(text, best, done, common)
                for b in range(done, common):
                    best.pop(b, None)
                done = common
            score = best[start][0]
            node, end = self.tree, start
            while end < last and (node := node[2].get(text[end])):
                end += 1
                if node[0] >= 0 and (end not in best or score + node[1] > best[end][0]):
                    best[end] = (score + node[1], start, node[0])
                    reach = max(reach, end)
            spelt = score + self.byte_score * (1 if text[start] < "\x80" else len(text[start].encode("utf-8", "replace")))
            if start + 1 not in best or spelt > best[start + 1][0]:
                best[start + 1] = (spelt, start, -1)
                reach = max(reach, start + 1)
        yield from self._path(text, best, done, last)

    @staticmethod
    def _meet(best: dict[int, tuple[int, int, int]], first: int, last: int) -> int:
        """The last boundary that the best paths to all boundaries from ``first`` to ``last`` share."""
        paths = {b for b in range(first, last + 1) if b in best}
        while len(paths) > 1:
            top = max(paths)
            paths.remove(top)
            paths.add(best[top][1])
        return paths.pop()

    def _path(self, text: str, best: dict[int, tuple[int, int, int]], start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            _, back, piece = best[end]
            ids.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[back:end].encode("utf-8", "replace"))])
            end = back
        return ids[::-1]

    def encoder(self) -> Callable[[str], bytes]:
        """Encode whole texts to packed 32-bit ids, looking up words seen before.

        A worker keeps the words of one task for the next.
        """
        vocabulary = self

        class Known(dict):
            def __missing__(self, word: str) -> bytes:
                ids = array("i", vocabulary.stream(word)).tobytes()
                if len(word) <= LONG:
                    if len(self) >= REMEMBERED:
                        self.clear()
                    self[word] = ids
                return ids

        if self.name not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[self.name] = Known()
        known, words = _KNOWN[self.name], self.words
        return lambda text: b"".join(map(known.__getitem__, words.findall(" " + text))) if text else b""

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of ``ids``, without the blank that starts every encoded text."""
        return b"".join(self.text[ids].tolist()).decode("utf-8", "replace")[1:]


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """The text's piece ids; an empty list for an empty text, null for null."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        one = vocabulary.encoder()
        packed = [one(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)), mask=texts.is_null())

    return encode(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that ``encoded`` made ``ids`` from; null for null."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([vocabulary.decode(one.values.to_numpy()) if one.is_valid else None for one in lists], pa.string())

    return decode(ids)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of the whole text, to every row of ``docs``."""
    keep = [c for c in docs.columns if c != "ids"]
    return docs.withColumn("_ids", encoded(F.col(text), vocabulary)).select(*keep, F.col("_ids").alias("ids"))
