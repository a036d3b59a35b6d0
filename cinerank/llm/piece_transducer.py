"""SentencePiece encoding and decoding as a weighted transducer.

The transducer is composed of three parts.  The normaliser puts a blank before
the text and writes blanks as the piece alphabet's own mark.  The lexicon reads
characters and emits pieces; bytes stand in for characters that no piece has.
An arc between two pieces weighs nothing if merging the two strings in the
vocabulary's order leaves that boundary in place, and infinity otherwise.  The
shortest path in the tropical semiring is then the segmentation that the
merges themselves would give.  No piece crosses from a word into the next
blank, so each word is composed on its own and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
UNITS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 32  # longer runs without a blank are composed each time, so memory stays bounded
BYTES = -1  # stands for the last piece of a path that ends in byte fallback: nothing merges with it
PROBES = ("The unbelievable internationalisation of tokenisers", " two  blanks ", "ﬁne ＡＢＣ ① é e\u0301\tx\n", "日本語 😀")
PREFIX = -1  # stands for the id of a string that only begins pieces


class Transducer:
    """Lexicon, merge order and byte fallback of one vocabulary file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = {}
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.output: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.output.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.output.append(piece.replace(BLANK, " ").encode())
        self.lexicon = {piece[:i]: PREFIX for piece in self.ids for i in range(1, len(piece))} | self.ids
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.arcs: dict[int, bool] = {}  # whether the weight is finite, as far as known, by both ids in one number
        self.words: dict[str, bytes] = {}
        if any(array("H", model.encode(text)).tobytes() != self.encode(text) for text in PROBES):
            raise ValueError(f"{path} does not merge pairs by rank over unchanged characters, so its pieces can't be found this way")
        self.words.clear()

    def merged(self, text: str) -> list[str]:
        """Join neighbours in the vocabulary's order, first ranked and leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def weight(self, left: int, right: int) -> float:
        """Weight of the arc to piece ``right`` after piece ``left``."""
        piece = self.pieces[right]
        before = [] if left == BYTES else [self.pieces[left]]
        return 0.0 if self.merged("".join(before) + piece) == [*before, piece] else float("inf")

    def shortest_path(self, word: str) -> bytes:
        """Ids of the only path of finite weight, as little-endian 16-bit numbers.

        The composition with the word is built only where the search goes: on
        from the longest piece that fits, and back where no arc leads on.  Just
        one path leads to each place, so a place left once is closed for good.
        """
        n, lexicon, arcs, closed = len(word), self.lexicon, self.arcs, set()
        path, open_arcs = [(0, BYTES)], []
        while (place := path[-1])[0] < n:
            start, left = place
            if len(open_arcs) < len(path):
                found, end = [], start + 1
                if word[start] not in self.ids:
                    found.append((end, BYTES))
                while end <= n and (piece := lexicon.get(word[start:end])) is not None:
                    if piece != PREFIX:
                        found.append((end, piece))
                    end += 1
                open_arcs.append(found)
            found = open_arcs[-1]
            while found:
                end, piece = arc = found.pop()
                if end in closed:
                    continue
                finite = piece == BYTES or arcs.get(left << 16 | piece)
                if finite is None:
                    finite = arcs[left << 16 | piece] = self.weight(left, piece) == 0.0
                if finite:
                    path.append(arc)
                    break
            else:
                closed.add(start)
                path.pop()
                open_arcs.pop()
        out = array("H")
        for end, piece in path[1:]:
            if piece == BYTES:
                out.extend(map(self.bytes.__getitem__, word[end - 1].encode()))
            else:
                out.append(piece)
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        known, out = self.words, []
        if len(known) > REMEMBERED:
            known.clear()
        if len(self.arcs) > REMEMBERED:
            self.arcs.clear()
        plain = "  " not in text and BLANK not in text and text[0] != " " and text[-1] != " "
        units = text.split(" ") if plain else UNITS.findall(BLANK + text.replace(" ", BLANK))
        for word in units:
            ids = known.get(word)
            if ids is None:
                ids = self.shortest_path(BLANK + word if plain else word)
                if plain and len(word) <= REMEMBERED_LENGTH:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids) -> str:
        """Text of a sequence of ids, without the blank put before it; broken bytes become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


def vocabulary_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); a null or empty text has no ids.

    Repeated rows are encoded each time they occur.

    ``vocabulary`` is the model file, by default that in the folder TOKENIZER_DIR names.
    """
    path = vocabulary_file(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [machine.encode(text.as_py() or "") for text in rows.column("text")]
                ends = [0]
                for x in ids:
                    ends.append(ends[-1] + len(x) // 2)
                flat = pa.Array.from_buffers(pa.uint16(), ends[-1], [None, pa.py_buffer(b"".join(ids))]).cast(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``text`` to rows with ``ids``, in place of any column of that name; null ids give a null text."""
    path = vocabulary_file(vocabulary)
    encoded = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [None if not x.is_valid else machine.decode(x.values.to_pylist()) for x in rows.column("ids")]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "text"])

    return encoded.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes) + ", text string")
