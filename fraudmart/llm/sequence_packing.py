"""Pack tokenised documents into training sequences of near-equal length.

Documents are tokenised and cut where a sequence ends. Groups of pieces, each worth a few hundred sequences,
are then packed side by side by multiway differencing: every piece starts as a partition of its own, and the
two most uneven partitions merge, fullest window with emptiest, until one is left.
"""

from __future__ import annotations

import heapq
import os
import sys
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fraudmart.llm.tables import stored
from fraudmart.llm.text import word_slices
from fraudmart.session import ship_by_value

SEQUENCE_TOKENS = 4096
GROUP_SEQUENCES = 256
PIECE_TOKENS = 1024
END_TOKEN = 2
REMEMBERED_WORDS = 400_000
PIECES_PER_BATCH = 10_000
SIGNS = b"!\"#$%&()*+,-./:;=?@[]^_`{|}~"


def token_ids(texts: Iterator[bytes | None], tokenizer_file: str, end_token: int = END_TOKEN) -> Iterator[np.ndarray]:
    """The ids of each text, and the end token, for a tokenizer that drops white space.

    Such a tokenizer treats every word on its own and in lower case, so words met before need no second look.
    It also parts letters from the signs after them, so those are remembered apart.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    known: dict[bytes, bytes] = {}  # ids as little-endian unsigned 32-bit numbers

    def learn(words: set[bytes]) -> None:
        signed = [(w, core) for w in words if (core := w.rstrip(SIGNS)) != w and core.decode().isalpha()]
        plain = words.difference(w for w, _ in signed).union(*((core, w[len(core):]) for w, core in signed)).difference(known)
        for some in batched(plain, 1024):
            for word, found in zip(some, tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                known[word] = array("I", found.ids).tobytes()
        for word, core in signed:
            known[word] = known[core] + known[word[len(core):]]

    for text in texts:
        parts = []
        text = text or b""
        # The names of special tokens count as written only.
        for words in word_slices(text if b"<|" in text else text.lower()):
            if new := set(words).difference(known):
                if len(known) > REMEMBERED_WORDS:
                    # Frequent words tend to be met early, so the latest half goes.
                    for word in list(islice(known, REMEMBERED_WORDS // 2, None)):
                        del known[word]
                    new = set(words).difference(known)
                learn(new)
            parts += map(known.__getitem__, words)
        parts.append(array("I", [end_token]).tobytes())
        yield np.frombuffer(b"".join(parts), "<u4")


def pack(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, group_sequences: int = GROUP_SEQUENCES,
         piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids and where it lies in which sequence.

    Null text counts as empty, which leaves the end token. Repeated rows are packed each. Other columns of the
    input play no part. Sequences of exactly `sequence_tokens` are cut off long documents first; what remains
    is packed in pieces of at most `piece_tokens`, since small pieces leave less padding. `ids_crc32` covers the piece's ids as little-endian unsigned 32-bit numbers.
    """
    cut = min(piece_tokens, sequence_tokens)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in range(5)]
        ids_of: deque[int | None] = deque()
        if (first := next(batches, None)) is None:
            return

        def texts() -> Iterator[bytes | None]:
            for batch in chain([first], batches):
                for doc, text in zip(batch.column(0), batch.column(1)):
                    ids_of.append(doc.as_py())
                    yield text.as_py()

        def laid_out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], NAMES)

        for ids in token_ids(texts(), tokenizer_file):  # all texts of a task share what is remembered of words
            doc, at = ids_of.popleft(), 0
            while at < len(ids):
                left = len(ids) - at
                size = sequence_tokens if left >= sequence_tokens else min(cut, left)
                for column, value in zip(columns, (doc, at, size, zlib.crc32(ids[at:at + size].tobytes()), len(ids))):
                    column.append(value)
                at += size
            if len(columns[0]) >= PIECES_PER_BATCH:
                yield laid_out()
                columns = [[] for _ in range(5)]
        yield laid_out()

    texts = docs.select(docs[f"`{id_column}`"].cast("long").alias("doc_id"), docs[f"`{text_column}`"].cast("string").cast("binary"))
    pieces = texts.mapInArrow(tokenise, ", ".join(f"{n} long" for n in NAMES))
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    total = pieces.where(F.col("length") < sequence_tokens).agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (group_sequences * sequence_tokens)))
    short = pieces.where(F.col("length") < sequence_tokens).withColumn("pack", F.pmod(F.xxhash64("piece", "doc_id"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        window = pack_windows(sizes, sequence_tokens)
        order = np.lexsort((np.arange(len(sizes)), window))
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(window[order], window[order], "left")
        offset = np.empty(len(sizes), np.int64)
        offset[order] = ends - sizes[order] - (ends - sizes[order])[first]
        # Numbers of packed sequences are even, those of whole sequences odd.
        number = (window + (table.column("pack").to_numpy().astype(np.int64) << 24)) * 2
        return table.select(NAMES).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"{n} long" for n in (*NAMES, "sequence_id", "offset"))
    whole = pieces.where(F.col("length") == sequence_tokens).select(*NAMES, (F.col("piece") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.drop("piece").groupBy("pack").applyInArrow(place, schema).unionByName(whole)


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def pack_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, with no window above `capacity`; as few windows as differencing manages."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found, most = difference(sizes, windows)
        if most <= capacity:
            return found
        windows += max(1, windows // 400)


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Karmarkar-Karp differencing into a number of windows: the window of each item, and the largest sum."""
    if not len(sizes):
        return np.zeros(0, np.int64), 0
    # A partition: its window sums in falling order, and for each window the root of a tree of items.
    left, right = [-1] * len(sizes), [-1] * len(sizes)
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, roots = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], roots[0] = size, item
        heap.append((-size if windows > 1 else 0, item, sums, roots))
    heapq.heapify(heap)
    stamp = len(sizes)
    while len(heap) > 1:
        _, _, sums, roots = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        other, others = other[::-1], others[::-1]
        sums = sums + other
        both = np.nonzero((roots >= 0) & (others >= 0))[0]
        joined = np.where(roots >= 0, roots, others)
        for k in both.tolist():
            left.append(int(roots[k]))
            right.append(int(others[k]))
            joined[k] = len(left) - 1
        order = np.argsort(-sums, kind="stable")
        sums, joined = sums[order], joined[order]
        stamp += 1
        heapq.heappush(heap, (int(sums[-1] - sums[0]), stamp, sums, joined))
    _, _, sums, roots = heap[0]
    found = np.zeros(len(sizes), np.int64)
    for window, root in enumerate(roots.tolist()):
        todo = [root] if root >= 0 else []
        while todo:
            node = todo.pop()
            if node < len(sizes):
                found[node] = window
            else:
                todo += (left[node], right[node])
    return found, int(sums.max())


ship_by_value(sys.modules[__name__])
