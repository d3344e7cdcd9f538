"""Remove passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words of one document. Every word covered by
a window that also starts in a document with a smaller id is removed.

How it scales: documents are dealt into blocks of about ``BLOCK_DOCUMENTS``. A
block cuts its texts into segments, runs of windows that share an anchor (the
smallest hash of ``ANCHOR`` words in the window), so that equal windows always
carry equal anchors. Each distinct segment of a block goes once, with its
smallest document id, to the shard its anchor names. A shard keeps the anchors
that occur more than once, builds a compressed index over their distinct
segments, and streams the segments through it by backward search. Segments are
counted by anchor first: where very many distinct ones share an anchor, as
around a common short line, they are cut into single windows, each with the hash
of all its words as anchor, so that they spread over the shards and equal
windows still meet. Only findings travel back to the blocks, which then rewrite
their own documents. A passage found in a third of all documents thus reaches
its shard once per block, not once per document.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.suffix_index import WordIndex
from revscope.llm.words import encoded, mixed, range_hashes, word_hashes

WINDOW = 13
ANCHOR = 4
BLOCK_DOCUMENTS = 2048
HOT_SEGMENTS = 10_000
_NO_ID = np.iinfo(np.int64).max
_SENT = "block long, shard long, anchors binary, owners binary, words binary"
_FOUND = "block long, shard long, positions binary, firsts binary"


class _Block:
    """The distinct segments of a block's documents, in an order that reruns repeat."""

    def __init__(self, ids: pd.Series, texts: pd.Series, shards: int, window: int, hot: np.ndarray):
        raw = [encoded(t).split() for t in texts]
        self.counts = np.array([len(w) for w in raw], np.int64)
        self.ids = np.array([_NO_ID if pd.isna(i) else int(i) for i in ids], np.int64)
        order = np.argsort(self.ids, kind="stable")
        self.order = order
        self.texts = [b" ".join(raw[i]) for i in order]
        del raw
        hashes = word_hashes(self.texts)
        self.row = np.repeat(np.arange(len(order)), self.counts[order])
        self.starts = self.ends = self.group = np.zeros(0, np.int64)
        self.shard = np.zeros(0, np.int64)
        if len(hashes) < window:
            return
        gram_count = len(hashes) - ANCHOR + 1
        grams = np.zeros(gram_count, np.uint64)
        for k in range(ANCHOR):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k:gram_count + k]
        lowest, width, span = mixed(grams), 1, window - ANCHOR + 1
        while width < span:
            step = min(width, span - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        whole = self.row[:len(lowest)] == self.row[window - 1:]
        opens = whole.copy()
        opens[1:] &= ~whole[:-1] | (lowest[1:] != lowest[:-1]) | (self.row[1:len(lowest)] != self.row[:len(lowest) - 1])
        self.starts = np.flatnonzero(opens)
        if not len(self.starts):
            return
        windows = np.add.reduceat(whole.astype(np.int64), self.starts)
        anchor = lowest[self.starts]
        if (cut := np.isin(anchor, hot)).any():
            spans = np.where(cut, windows, 1)
            within = np.arange(int(spans.sum())) - np.repeat(np.cumsum(spans) - spans, spans)
            self.starts = np.repeat(self.starts, spans) + within
            windows, anchor, cut = np.repeat(np.where(cut, 1, windows), spans), np.repeat(anchor, spans), np.repeat(cut, spans)
            anchor[cut] = range_hashes(hashes, self.starts[cut], self.starts[cut] + window)
        self.ends = self.starts + windows + window - 1
        _, first, self.group = np.unique(range_hashes(hashes, self.starts, self.ends) + anchor,
                                         return_index=True, return_inverse=True)
        self.first = first
        self.anchor = anchor[first]
        self.owner = self.ids[order][self.row[self.starts[first]]]
        self.shard = (self.anchor % np.uint64(shards)).astype(np.int64)

    def by_shard(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the numbers of its distinct segments."""
        order = np.argsort(self.shard, kind="stable")
        shards, at = np.unique(self.shard[order], return_index=True)
        yield from zip(shards.tolist(), np.split(order, at[1:]), strict=True) if len(shards) else ()


def _hot_anchors(documents: DataFrame, window: int) -> np.ndarray:
    """Anchors of more than ``HOT_SEGMENTS`` distinct segments.

    Segments are distinct within ``BLOCK_DOCUMENTS`` neighbouring documents. An
    anchor's only segment among these is left out, which keeps the counts far
    smaller than the text. Which anchors are found changes where equal windows
    meet, never whether they do.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), BLOCK_DOCUMENTS):
                part = pdf.iloc[at:at + BLOCK_DOCUMENTS]
                b = _Block(pd.Series(0, part.index), part["text"], 1, window, np.zeros(0, np.uint64))
                if len(b.shard):
                    anchor, n = np.unique(b.anchor, return_counts=True)
                    yield pd.DataFrame({"anchor": anchor[n > 1].view(np.int64), "n": n[n > 1]})

    hot = documents.select("text").mapInPandas(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array([r.anchor for r in hot.where(F.col("n") > HOT_SEGMENTS).collect()], np.int64).view(np.uint64)


def _sent_segments(block: int, b: _Block) -> pd.DataFrame:
    rows = []
    if len(b.shard):
        joined = b"\n".join(b.texts) + b"\n"
        separators = np.frombuffer(joined, np.uint8)
        breaks = np.flatnonzero((separators == 32) | (separators == 10))
        filled = np.diff(np.r_[-1, breaks]) > 1
        word_end = breaks[filled]
        word_start = np.r_[0, breaks[:-1] + 1][filled]
        begin = word_start[b.starts[b.first]].tolist()
        end = word_end[b.ends[b.first] - 1].tolist()
        packer = zstandard.ZstdCompressor(level=1)
        for shard, members in b.by_shard():
            text = b"\n".join([joined[begin[i]:end[i]] for i in members.tolist()])
            rows.append((block, shard, (b.anchor[members] >> np.uint64(32)).astype(np.uint32).tobytes(),
                         b.owner[members].tobytes(), packer.compress(text)))
    return pd.DataFrame(rows, columns=["block", "shard", "anchors", "owners", "words"])


def _earlier_places(sent: pd.DataFrame, window: int) -> pd.DataFrame:
    """For each block, the windows of its segments that stand in a document before its own."""
    sizes = [len(a) // 4 for a in sent["anchors"]]
    anchors = np.frombuffer(b"".join(sent["anchors"]), np.uint32)
    owners = np.frombuffer(b"".join(sent["owners"]), np.int64)
    _, key, count = np.unique(anchors, return_inverse=True, return_counts=True)
    shared = count[key] > 1
    empty = pd.DataFrame({"block": [], "shard": [], "positions": [], "firsts": []})
    if not shared.any():
        return empty
    numbers: dict[bytes, int] = {}
    entry_text, at = [], 0
    unpacker = zstandard.ZstdDecompressor()
    for words, size in zip(sent["words"], sizes, strict=True):
        if (keep := shared[at:at + size]).any():
            entry_text += [numbers.setdefault(t, len(numbers)) for t in compress(unpacker.decompress(words).split(b"\n"), keep.tolist())]
        at += size
    entry_text = np.array(entry_text, np.int64)
    text_owner = np.full(len(numbers), _NO_ID)
    np.minimum.at(text_owner, entry_text, owners[shared])
    vocabulary: defaultdict[bytes, int] = defaultdict()
    vocabulary.default_factory = lambda: len(vocabulary) + 1
    words, lengths = [], np.zeros(len(numbers), np.int64)
    for i, text in enumerate(numbers):
        found = [vocabulary[w] for w in text.split(b" ")]
        lengths[i] = len(found)
        words += found
        words.append(0)
    del numbers, vocabulary
    begins = np.r_[0, np.cumsum(lengths + 1)]
    index = WordIndex(np.array(words, np.int64), np.repeat(text_owner, lengths + 1), window)
    windows = lengths - window + 1
    offsets = np.r_[0, np.cumsum(windows)]
    ends = np.repeat(begins[:-1] + window - offsets[:-1], windows) + np.arange(offsets[-1])
    _, first = index.matching_statistics(ends, window)
    first = np.minimum(first, np.repeat(text_owner, windows))
    earliest = np.minimum.reduceat(first, offsets[:-1])
    position = np.concatenate([np.arange(s) for s in sizes])[shared]
    source = np.repeat(np.arange(len(sizes)), sizes)[shared]
    hit = np.flatnonzero(earliest[entry_text] < owners[shared])
    rows = []
    for row, members in zip(*_split_by(source[hit], hit), strict=True):
        texts = entry_text[members]
        firsts = np.concatenate([first[offsets[t]:offsets[t + 1]] for t in texts.tolist()])
        rows.append((sent["block"].iat[row], sent["shard"].iat[row], position[members].astype(np.int32).tobytes(), firsts.tobytes()))
    return pd.DataFrame(rows, columns=empty.columns) if rows else empty


def _split_by(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    distinct, at = np.unique(keys, return_index=True)
    return distinct.tolist(), np.split(values, at[1:]) if len(distinct) else []


def _rewritten(b: _Block, found: pd.DataFrame, window: int) -> pd.DataFrame:
    covered = np.zeros(len(b.row) + 1, np.int64)
    if len(b.shard):
        lengths = (b.ends - b.starts - window + 1)[b.first]
        offsets = np.r_[0, np.cumsum(lengths)]
        first = np.repeat(b.owner, lengths)
        members = dict(b.by_shard())
        for shard, positions, firsts in zip(found["shard"], found["positions"], found["firsts"], strict=True):
            groups = members[int(shard)][np.frombuffer(positions, np.int32)]
            spans = lengths[groups]
            before = np.cumsum(spans) - spans
            at = np.repeat(offsets[groups] - before, spans) + np.arange(int(spans.sum()))
            first[at] = np.minimum(first[at], np.frombuffer(firsts, np.int64))
        spans = lengths[b.group]
        within = np.arange(int(spans.sum())) - np.repeat(np.cumsum(spans) - spans, spans)
        start = np.repeat(b.starts, spans) + within
        earlier = first[np.repeat(offsets[b.group], spans) + within] < b.ids[b.order][b.row[start]]
        covered[:-1] += np.bincount(start[earlier], minlength=len(b.row))
        covered -= np.bincount(start[earlier] + window, minlength=len(covered))[:len(covered)]
        covered = np.cumsum(covered)
    removed = covered[:-1] > 0
    at, rows = 0, []
    for i, text in zip(b.order.tolist(), b.texts, strict=True):
        gone = removed[at:at + b.counts[i]]
        at += b.counts[i]
        dropped = int(gone.sum())
        if dropped:
            text = b" ".join(compress(text.split(b" "), (~gone).tolist()))
        rows.append((None if b.ids[i] == _NO_ID else b.ids[i], int(b.counts[i]), dropped, text.decode()))
    return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW, digest_only: bool = False) -> DataFrame:
    """Each document without the words that an earlier document already holds.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one space), or with ``digest_only``
    ``kept_sha256``, the text's SHA-256, instead. A null text has no words. Rows
    with the same id never remove each other's words; a null id counts as the
    largest. Other input columns are not read. An empty table gives no rows.
    """
    blocks = max(1, -(-documents.count() // BLOCK_DOCUMENTS))
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    hot = _hot_anchors(rows, window)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1))), F.lit(blocks)))

    def send(pdf: pd.DataFrame) -> pd.DataFrame:
        return _sent_segments(int(pdf["block"].iat[0]), _Block(pdf["doc_id"], pdf["text"], blocks, window, hot))

    def rewrite(pdf: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = _rewritten(_Block(pdf["doc_id"], pdf["text"], blocks, window, hot), found, window)
        if digest_only:
            out["kept_text"] = [hashlib.sha256(t.encode()).hexdigest() for t in out["kept_text"]]
        return out.rename(columns={"kept_text": kept})

    kept = "kept_sha256" if digest_only else "kept_text"
    found = (dealt.groupBy("block").applyInPandas(send, _SENT)
             .groupBy("shard").applyInPandas(lambda pdf: _earlier_places(pdf, window), _FOUND))
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(
        rewrite, f"doc_id long, n_words long, n_removed long, {kept} string")
