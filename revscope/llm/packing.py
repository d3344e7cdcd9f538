"""Packing documents into training sequences of a fixed length.

A document that is longer than a sequence is first cut into full sequences; what
remains of it, and every shorter document, is one piece. Each task packs its
pieces by best-fit decreasing: longest first, each into the open sequence that it
leaves the least room in. A segment tree over the remaining capacities finds
that sequence. Nothing is shuffled, and a task holds a bounded number of tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.encoding import VOCABULARY, encoder_for

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
HELD_TOKENS = 8_000_000
_TASK_BITS = 38


class OpenSequences:
    """Sequences with room left, found by the least capacity that fits.

    Node ``k`` of the tree says whether any capacity below it has an open sequence;
    capacity ``c`` is leaf ``size + c``.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.some = [False] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        if room == 0:
            return
        self.open[room].append(sequence)
        node = self.size + room
        while node and not self.some[node]:
            self.some[node] = True
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the tightest sequence with room for ``length``: its room and number."""
        node = self.size + length
        if not self.some[node]:
            # Up to the first subtree of larger capacities with an open sequence, then down its left edge.
            while node > 1 and (node % 2 or not self.some[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.size
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.some[node] = False
            while node > 1 and not self.some[node ^ 1]:
                node //= 2
                self.some[node] = False
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; numbers start at 0. No piece is longer than ``capacity``."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room_left, count = OpenSequences(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = room_left.take(length)
        if found is None:
            found = capacity, count
            count += 1
        room, sequences[piece] = found
        offsets[piece] = capacity - room
        room_left.add(room - length, int(sequences[piece]))
    return sequences, offsets


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   digest_only: bool = False) -> DataFrame:
    """Pack the token ids of every document into sequences of at most ``capacity`` tokens.

    A document's ids are those of its ``text`` followed by ``END_OF_TEXT``; a null
    text counts as empty. ``vocabulary`` is the tokenizer file, by default
    ``VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names on each executor.

    Returns a row for every piece: ``doc_id`` (null where the input has none),
    ``start`` (ids of the document before it), ``length``, ``token_ids`` (with
    ``digest_only`` their ``ids_crc32`` instead), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Rows that repeat an id are packed each on their own.
    """
    content = "ids_crc32 long" if digest_only else "token_ids array<int>"
    columns = ["doc_id", "start", "length", content.split()[0], "doc_tokens"]

    def packed(pieces: list[tuple], first: int) -> pd.DataFrame:
        out = pd.DataFrame(pieces, columns=columns).astype({"doc_id": "Int64"})
        sequences, offsets = best_fit_decreasing(out["length"].to_numpy(), capacity)
        return out.assign(sequence_id=sequences + first, offset=offsets)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        first, held, pieces = TaskContext.get().partitionId() << _TASK_BITS, 0, []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.ids(batch["text"].tolist()), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    pieces.append((doc_id, start, len(part) // 4, zlib.crc32(part) if digest_only else np.frombuffer(part, "<i4"), total))
                    held += len(part) // 4
                    if held >= HELD_TOKENS:
                        out = packed(pieces, first)
                        first, held, pieces = int(out["sequence_id"].max()) + 1, 0, []
                        yield out
        if pieces:
            yield packed(pieces, first)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, f"doc_id long, start long, length long, {content}, doc_tokens long, sequence_id long, offset long")
