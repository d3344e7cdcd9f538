"""Encoding against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from revscope.llm.encoding import VOCABULARY, Encoder, encode_documents, encoder_for

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")

ODD = [None, "", "  \n", "Don't STOP, it's 42.5%!", "a<|endoftext|>b <|startoftext|>", "ΑΣ Σ İstanbul ﬁ Å é ́x",
       "x\x85y\xa0z w", "日本語のテキスト 🙂🙂", "\x00\x1c\x1f a", "naïve café", "'s 't 'll we'LL"]


LIBRARY = Tokenizer.from_file(PATH) if os.path.exists(PATH) else None


def expected(text):
    library = LIBRARY
    ids = library.encode(text or "", add_special_tokens=False).ids
    return len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(text):
    assert encoder_for(PATH).encode(text) == expected(text)


def test_long_unsplit_text_equals_whole_encoding():
    rng = random.Random(1)
    encoder = Encoder(PATH, long_piece=8)
    for _ in range(300):
        letters = rng.choice(["ab", "a", "etaoinshrdlu", "the", "-=!", "éaß", "9a", "日本"])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(9, 400)))
        assert encoder.encode(text) == expected(text), text


def test_documents(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(99, "word " * 50_000, None)], "doc_id long, text string, decoded string")
    rows = {r.doc_id: r for r in encode_documents(df).collect()}
    assert all((rows[i].n_tokens, " ".join(map(str, rows[i].token_ids)), rows[i].decoded) == expected(t) for i, t in enumerate(ODD))
    assert rows[99].n_tokens == 50_000
    assert encode_documents(df.limit(0), digest_only=True).count() == 0


def test_new_words_of_many_texts_are_encoded_at_once(monkeypatch):
    encoder, calls = Encoder(PATH), []
    remember = Encoder._remember
    monkeypatch.setattr(Encoder, "_remember", lambda self, words: calls.append(len(words)) or remember(self, words))
    texts = [*ODD, *(f"lamp{i} Don't-{i}" for i in range(300))]
    assert list(encoder.encode_all(texts)) == [expected(t) for t in texts]
    assert len(calls) == 1
