"""Packing documents into training sequences, in their order.

A task joins the token ids of its documents to one stream and chooses where to cut it into windows of at most
``length`` ids.  Cuts may fall at the end of a document or, at a price, of a sentence.  The cuts minimise padding
plus these prices.  A window that ends at ``p`` and begins at ``b`` pads ``length - (p - b)``, so the best
begin for ``p`` is the one with the least ``cost(b) + b`` among the last ``length`` ids; a queue whose values rise from front to
back gives it in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.words import WordEncoder

#: Prices, in ids of padding, of a cut behind a sentence and of one inside it.
SENTENCE_CUT, INNER_CUT = 4, 64
#: Where no sentence ends for ``LONG_SENTENCE`` ids, cuts inside it are allowed every ``INNER_STEP`` ids.
LONG_SENTENCE, INNER_STEP = 256, 16
#: Ids that are cut in one go, as a multiple of the window's length.
WINDOWS_AT_ONCE = 256
ENDS_SENTENCE, CLOSES = frozenset(".!?…。！？"), frozenset("\"'”’»)]")


def sentence_marks(encoder: WordEncoder) -> np.ndarray:
    """For each id, whether a sentence ends with it: marks like ``.`` or ``?``, with closing quotes behind them."""
    vocabulary, letters = encoder.tokenizer.get_vocab(), {letter: byte for byte, letter in encoder.letters.items()}
    marks = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    for token, i in vocabulary.items():
        shown = token.removesuffix("</w>")
        if set(shown) <= letters.keys():
            shown = bytes(map(letters.get, shown)).decode(errors="replace").strip()
        marks[i] = not ENDS_SENTENCE.isdisjoint(shown) and ENDS_SENTENCE | CLOSES >= set(shown)
    return marks


def allowed_cuts(ids: np.ndarray, document_ends: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions in a stream of ids where it may be cut, and the price of each."""
    sentence_ends = np.nonzero(marks[ids])[0] + 1
    ends = np.union1d(document_ends, sentence_ends)
    gaps = np.diff(ends, prepend=0)
    inner = [np.arange(e - g + INNER_STEP, e, INNER_STEP) for e, g in zip(ends[gaps > LONG_SENTENCE], gaps[gaps > LONG_SENTENCE], strict=True)]
    cuts = np.union1d(ends, np.concatenate([np.zeros(0, np.int64), *inner]))
    prices = np.where(np.isin(cuts, document_ends), 0, np.where(np.isin(cuts, sentence_ends), SENTENCE_CUT, INNER_CUT))
    return cuts, prices


def choose_cuts(cuts: np.ndarray, prices: np.ndarray, length: int, ends_open: bool = False) -> list[int]:
    """The ends of the windows with the least padding and prices in all; the last cut is one of them.

    With ``ends_open`` the stream goes on: a last window that isn't full yet costs nothing and is left out.
    No two neighbouring cuts may be more than ``length`` apart.
    """
    queue, came_from = deque([(0, 0, -1)]), []
    for i, (cut, price) in enumerate(zip(cuts.tolist(), prices.tolist(), strict=True)):
        while queue[0][1] < cut - length:
            queue.popleft()
        value, _, begin = queue[0]
        came_from.append(begin)
        value += length + price  # the cost up to this cut, plus the cut's position
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, cut, i))
    chosen, i = [], min(queue, key=lambda q: q[0] - q[1])[2] if ends_open else len(cuts) - 1
    while i >= 0:
        chosen.append(int(cuts[i]))
        i = came_from[i]
    return chosen[::-1]


def powers(count: int) -> list[int]:
    """The falling powers of two that add up to ``count``."""
    return [1 << k for k in range(count.bit_length() - 1, -1, -1) if count >> k & 1]


class Packer:
    """Turns a stream of encoded documents into pieces of sequences, holding a bounded number of ids besides the last document."""

    def __init__(self, length: int, marks: np.ndarray, first_sequence: int):
        self.length, self.marks, self.sequence = length, marks, first_sequence
        self.waiting: list[tuple] = []  # (id, ids not yet packed, number of ids before them, number of ids in all)
        self.size = 0

    def add(self, name, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((name, ids, 0, len(ids)))
        self.size += len(ids)
        if self.size >= WINDOWS_AT_ONCE * self.length:
            yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[tuple]:
        """The pieces of all windows but the last one, which may go on; at the end, of all ids."""
        if not self.waiting:
            return
        stream, ends = np.concatenate([w[1] for w in self.waiting]), np.cumsum([len(w[1]) for w in self.waiting])
        windows = choose_cuts(*allowed_cuts(stream, ends, self.marks), self.length, ends_open=True)
        done = windows[-1] if windows else 0
        if last:
            windows += (done + np.cumsum(powers(len(stream) - done))).tolist()
            done = len(stream)
        begin = window = offset = 0
        rest = []
        for (name, ids, before, total), end in zip(self.waiting, ends.tolist(), strict=True):
            at = begin
            while at < min(end, done):
                until = min(end, windows[window])
                yield name, before + at - begin, ids[at - begin : until - begin], total, self.sequence, offset
                offset += until - at
                at = until
                if at == windows[window]:
                    window, offset, self.sequence = window + 1, 0, self.sequence + 1
            if at < end:
                rest.append((name, ids[at - begin :], before + at - begin, total))
            begin = end
        self.waiting, self.size = rest, len(stream) - done


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode all documents, add ``end_id`` to each and pack them into sequences of at most ``length`` ids.

    Returns one row for each piece of a document in a sequence: ``<id_column>``, ``start bigint`` (the document's ids before
    the piece), ``ids binary`` (unsigned little-endian 32-bit), ``doc_tokens bigint``, ``sequence_id bigint`` and ``offset bigint``
    (place in the sequence).  Every id lies in exactly one piece.  Sequences are to be padded to ``length``, a power of two, unless
    their own size is one.  Null texts count as empty.  Null and repeated ids are documents of their own.

    Documents stay in the order of the table and aren't shuffled: each task packs its own part of the table.  Its
    last ids, where no full window is left to fill, make sequences of falling powers of two.
    """
    if length & length - 1:
        raise ValueError("length must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as saved:
        encoder = WordEncoder(saved.read())
    shared = docs.sparkSession.sparkContext.broadcast((encoder, sentence_marks(encoder)))
    id_type = docs.schema[id_column].dataType.simpleString()
    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, marks = shared.value
        packer = Packer(length, marks, TaskContext.get().partitionId() << 40)
        end, kind = np.array([end_id], np.uint32), None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            ids, starts, parts, totals, sequences, offsets = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(starts, pa.int64()), pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
                 pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())], names,
            )

        for batch in batches:
            kind = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if pieces := [*packer.add(name, np.concatenate([encoder.encode(text.as_py() or ""), end]))]:
                    yield rows(pieces)
        if pieces := [*packer.pack(last=True)]:
            yield rows(pieces)

    schema = f"id {id_type}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    packed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", id_column)
