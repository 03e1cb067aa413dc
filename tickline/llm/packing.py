"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut where a full window ends; what remains of them is packed
by Karmarkar-Karp differencing, which keeps merging the two partial
partitions with the largest imbalance so that full windows of one meet empty
windows of the other.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
# Characters tokenized at a time, words whose ids a worker remembers, and remainders packed together.
TEXT_AT_ONCE, REMEMBERED, POOLED = 1 << 22, 1 << 20, 512
# Words encoded at a time; the library's result for a word takes about a kilobyte until its ids are copied.
ENCODED_AT_ONCE = 4096


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Right for tokenizers that always break before a single space between two
    words, as byte-level BPE does. A text in which a space touches other white
    space is encoded in one go. The ids are the tokenizer's own for the whole text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        encoder = self

        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                encoder.new.append(word)
                self[word] = len(self)
                return len(self) - 1

        self.numbers, self.new = Numbers(), []
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.lengths, self.plain = (np.empty(0, t) for t in (np.int64, np.int64, bool))

    def learn(self) -> None:
        """Encodes the words met since the last call. A word that ends in a space stands for the same without one before it."""
        new, self.new = self.new, []
        found = []
        for i in range(0, len(new), ENCODED_AT_ONCE):
            words = [w[:-1] if w[-1:] == " " else f" {w}" for w in new[i : i + ENCODED_AT_ONCE]]
            found += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.array([len(i) for i in found], np.int64)
        starts, self.used = self.used + np.cumsum(lengths) - lengths, self.used + int(lengths.sum())
        if self.used > len(self.ids):
            self.ids = np.concatenate((self.ids, np.empty(self.used, np.uint32)))
        if found:
            self.ids[starts[0] : self.used] = np.concatenate(found)
        self.starts, self.lengths = np.concatenate((self.starts, starts)), np.concatenate((self.lengths, lengths))
        self.plain = np.concatenate((self.plain, [w == " " or (w.rstrip(" ") != "" and not w[0].isspace() and not w.rstrip(" ")[-1].isspace()) for w in new]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > REMEMBERED:
            self.forget()
        number, counts, words = self.numbers.__getitem__, [], []
        for text in texts:
            first, *rest = text.split(" ")
            words.append(np.fromiter(map(number, [f"{first} ", *rest]), np.int64, len(rest) + 1))
            counts.append(len(rest) + 1)
        if self.new:
            self.learn()
        out = []
        for text, w in zip(texts, words, strict=True):
            if len(w) > 1 and not self.plain[w].all():
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
                continue
            lengths = self.lengths[w]
            ends = np.cumsum(lengths)
            out.append(self.ids[np.repeat(self.starts[w] - ends + lengths, lengths) + np.arange(ends[-1])])
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder, which keeps the words it knows from task to task."""
    # One thread for each task: the cores are Spark's to share out.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def differencing(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deals ``sizes`` into ``windows`` with near-equal sums; each window is its sum and the indices dealt to it.

    Windows that get nothing are left out.
    """
    # A partial partition: its imbalance, a number that breaks ties, and its windows from the fullest.
    heap = [(-s if windows > 1 else 0, i, [(s, [i])]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    for tie in range(len(sizes), 2 * len(sizes) - 1):
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = max(0, len(a) + len(b) - windows)
        met = [(x + y, p + q) for (x, p), (y, q) in zip(a[len(a) - both :], reversed(b[len(b) - both :]), strict=True)]
        merged = sorted(a[: len(a) - both] + met + b[: len(b) - both], key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    return heap[0][2] if heap else []


def near_equal_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` in windows that hold ``capacity`` at most: the least count that fits all, and one more as long as a window overflows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = differencing(sizes, windows)
        if not dealt or dealt[0][0] <= capacity:
            return [members for _, members in dealt]
        windows += 1


def _pack(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, sequence = _encoder(definition), TaskContext.get().partitionId() << 40
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    pool: list[tuple] = []

    def packed(some: list[tuple]) -> list[tuple]:
        nonlocal sequence
        rows = []
        for members in near_equal_windows([len(x[2]) for x in some], capacity):
            offset = 0
            for doc, start, ids, total in (some[i] for i in sorted(members)):
                rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1
        return rows

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def sliced() -> Iterator[tuple[list, list[str]]]:
        for b in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(b.column(0), b.column(1), strict=True):
                ids.append(doc.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= TEXT_AT_ONCE:
                    yield ids, texts
                    ids, texts, size = [], [], 0
            if ids:
                yield ids, texts

    for docs, texts in sliced():
        rows = []
        for doc, ids in zip(docs, encoder.encode(texts), strict=True):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            whole = len(ids) // capacity * capacity
            for start in range(0, whole, capacity):
                rows.append((doc, start, capacity, ids[start : start + capacity].tobytes(), len(ids), sequence, 0))
                sequence += 1
            half = whole + capacity // 2 if len(ids) - whole > capacity // 2 else len(ids)
            pool += [(doc, s, ids[s:e], len(ids)) for s, e in ((whole, half), (half, len(ids))) if e > s]
            if len(pool) >= POOLED:
                rows += packed(pool)
                pool = []
        if rows:
            yield batch(rows)
    if pool:
        yield batch(packed(pool))


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of the tokenized ``docs``, each with its place in a sequence of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. ``ids`` holds a piece's ids as little-endian unsigned
    32-bit integers, ``start`` counts the document's ids before it,
    ``doc_tokens`` all of them, and ``offset`` the ids before it in the sequence
    ``sequence_id``. A document is cut after every full window, and once more if
    over half a window remains: smaller parts balance better, and under 1 %
    is padding. Rows with the same id, or none, are packed each for itself. An
    empty table gives no pieces. Other columns are not read.

    ``tokenizer`` is the path of a byte-level BPE definition for the tokenizers
    library, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    Every task packs the documents it reads, so no text is shuffled; a long
    document streams through it in windows.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    wanted = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return wanted.mapInArrow(lambda batches: _pack(batches, definition.value, capacity, end_id), PIECES)
