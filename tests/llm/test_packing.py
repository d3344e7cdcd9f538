"""Packing: every id in exactly one piece, sequences gapless and nearly full."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revscope.llm.encoding import VOCABULARY, encoder_for
from revscope.llm.packing import END_OF_TEXT, best_fit_decreasing, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")


def brute_best_fit(lengths, capacity):
    """How many sequences the rule opens, by looking at all of them each time."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_best_fit_equals_full_search():
    rng = random.Random(2)
    for capacity in (1, 7, 16, 100, 2048):
        for _ in range(40):
            lengths = np.array([rng.randint(1, rng.choice([capacity, max(1, capacity // 3)])) for _ in range(rng.randint(1, 150))])
            sequences, offsets = best_fit_decreasing(lengths, capacity)
            rooms = []
            for k in range(sequences.max() + 1):
                at = 0
                for piece in sorted(np.flatnonzero(sequences == k), key=lambda i: offsets[i]):
                    assert offsets[piece] == at
                    at += lengths[piece]
                rooms.append(capacity - at)
            assert sorted(rooms) == brute_best_fit(lengths, capacity)


@needs_vocabulary
def test_new_words_are_encoded_in_two_calls(monkeypatch):
    library, encoder = Tokenizer.from_file(PATH), encoder_for.__wrapped__(PATH)
    words = ["Don't", "x_1", "42.5%", "<|endoftext|>", "a<|b", "Čeština", "ÀÉß'll", "ﬁn", "İstanbul", "ΑΣ", "🙂", "\x85", "!" * 3000, "é" * 1500,
             *(f"w{i}-é{i % 7}" for i in range(2000))]
    splits = []
    plainly = type(encoder)._remember_plain
    monkeypatch.setattr(type(encoder), "_remember_plain", lambda self, new: splits.append(len(new)) or plainly(self, new))
    found = list(encoder.ids([" ".join(words), *words]))
    assert len(splits) == 1 and splits[0] > 2000
    for text, ids in zip([" ".join(words), *words], found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@needs_vocabulary
def test_documents(spark):
    library = Tokenizer.from_file(PATH)
    texts = [None, "", "  \n", "Don't STOP, it's 42.5%!", "ΑΣ 日本語 🙂", "word " * 5000, "x" * 3000, *(f"text {i} " * (i % 90) for i in range(300))]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, "same id", 0)], "doc_id long, text string, length long")
    rows = pack_documents(df, capacity=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.token_ids) == r.length <= 256
        sequences[r.sequence_id].append(r)
        documents[r.doc_id, r.doc_tokens].append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    def ids(text):
        return [*library.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT]
    for i, text in [*enumerate(texts), (None, "no id"), (3, "same id")]:
        expected = ids(text)
        pieces = sorted(documents.pop((i, len(expected))), key=lambda r: r.start)
        assert [t for r in pieces for t in r.token_ids] == expected
        assert [r.start for r in pieces] == list(range(0, len(expected), 256))
    assert not documents
    assert pack_documents(df.limit(0), digest_only=True).count() == 0
