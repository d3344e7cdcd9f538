"""BPE encoding and decoding of whole texts with a public tokenizer file.

Words between white space are encoded independently, so each task remembers the
encodings of words it has seen. A long stretch without white space is split
into halves again and again; the parts are encoded in parallel and joined as a
tree. At each join, growing windows around the seam are encoded anew until the
first and last token of the window are the ones both sides already had. Every
pair of neighbouring tokens then comes from a true encoding, which makes the
joined sequence the encoding of the whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from revscope.llm.words import encoded

VOCABULARY = "word_bpe_49k.json"
LONG_PIECE = 2048
REMEMBERED_WORDS = 400_000
_WORDS_AT_ONCE = 200_000
_OUTPUT_TOKENS = 1_000_000
# How the vocabulary's tokenizer splits a lower-case text into pieces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for plain words: ASCII and Latin letters, whose lower case and classes no Unicode version changes.
_PLAIN_LINES = re.compile("^[!-~\u00c0-\u012f\u0131-\u017f]+$", re.MULTILINE)
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+|\n")
# The letters that stand for bytes in the vocabulary: printable ones for themselves, the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_LATIN = re.compile("[\u00c0-\u017f]")
_LATIN_LETTERS = {chr(c): "".join(chr(_BYTE_LETTERS.get(b, b)) for b in chr(c).encode()) for c in range(0xC0, 0x180)}


class Encoder:
    """Encodes texts as the file's tokenizer does without added special tokens, truncation or padding."""

    def __init__(self, path: str, long_piece: int = LONG_PIECE):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        with open(path, encoding="utf-8") as f:
            content = f.read()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.long_piece = long_piece
        self.content = content
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        # Each word's ids, four bytes each; ``before`` holds those not met lately.
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    @cached_property
    def pieces(self) -> tuple[Tokenizer, Tokenizer, int]:
        """Bare models for parts inside a word and for its last part, and the length of the word-end mark."""
        model = json.loads(self.content)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        end = model["end_of_word_suffix"]
        return (Tokenizer(models.BPE(vocab=model["vocab"], merges=merges)),
                Tokenizer(models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=end)), len(end))

    def _part(self, text: str, ends: bool) -> list[int]:
        return self.pieces[ends].encode(text, add_special_tokens=False).ids

    def _text(self, ids: list[int], ends: bool) -> str:
        text = "".join(map(self.tokenizer.id_to_token, ids))
        return text[:-self.pieces[2]] if ends else text

    def encode_piece(self, text: str) -> list[int]:
        """Encode one unsplit piece (in the vocabulary's own byte letters) by tree concatenation."""
        parts = [text]
        while len(parts[0]) > self.long_piece:
            parts = [half for p in parts for half in (p[:(len(p) + 1) // 2], p[(len(p) + 1) // 2:]) if half]
        final = [False] * (len(parts) - 1) + [True]
        with ThreadPoolExecutor() as pool:
            tokens = list(pool.map(self._part, parts, final))
            while len(tokens) > 1:
                final = [False] * ((len(tokens) + 1) // 2 - 1) + [True]
                pairs = [tokens[i:i + 2] for i in range(0, len(tokens), 2)]
                tokens = list(pool.map(self._joined, pairs, final))
        return tokens[0]

    def _joined(self, pair: list[list[int]], ends: bool) -> list[int]:
        if len(pair) == 1:
            return pair[0]
        left, right = pair
        width = 4
        while True:
            a, b = min(width, len(left)), min(width, len(right))
            closing = ends and b == len(right)
            window = self._part(self._text(left[-a:], False) + self._text(right[:b], closing), closing)
            if (a == len(left) or window[0] == left[-a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:-a] + window + right[b:]
            width *= 2

    def _long_word(self, word: str) -> list[int]:
        ids = []
        for i, part in enumerate(self.special.split(word)):
            if i % 2:
                ids.append(self.tokenizer.token_to_id(part))
            elif part:
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part)):
                    ids += self.encode_piece(piece) if len(piece) > self.long_piece else self._part(piece, True)
        return ids

    def _remember(self, words: set[bytes]) -> None:
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            # Words met again move on from the older half, the others are forgotten at the next turn.
            self.before, self.known = self.known, {}
        new = words.difference(self.known)
        again = self.before.keys() & new
        self.known.update(zip(again, map(self.before.__getitem__, again), strict=True))
        new -= again
        long = [w for w in new if len(w) > self.long_piece]
        self.known.update((w, array("I", self._long_word(w.decode())).tobytes()) for w in long)
        new.difference_update(long)
        if self.splits_plainly:
            plain = _PLAIN_LINES.findall(b"\n".join(new).decode())
            new.difference_update(self._remember_plain([w for w in plain if "<|" not in w]))
        rest = list(new)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(rest, found, strict=True))

    @cached_property
    def splits_plainly(self) -> bool:
        """Whether the file splits words by ``SPLIT``, which ``_PIECES`` does too for plain words."""
        split = json.loads(self.content)["pre_tokenizer"].get("pretokenizers", [{}])[0]
        return split.get("pattern") == {"Regex": SPLIT}

    @cached_property
    def closing(self) -> np.ndarray:
        """For every id, whether its token ends a piece."""
        mark = json.loads(self.content)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        closing = np.zeros(max(vocabulary.values()) + 1, bool)
        closing[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        return closing

    def _remember_plain(self, words: list[str]) -> list[bytes]:
        """Split words here, all in one text of a word a line, and have the bare model encode all pieces in one call.

        Several times as fast as a call for each word. Returns the words as they are remembered.
        """
        if not words:
            return []
        text = "\n".join(words)
        # Pieces are parted by spaces; a line break stands among them where a word ends.
        split = " ".join(_PIECES.findall(text.lower()))
        letters = np.frombuffer(split.encode("latin-1", "replace"), np.uint8)
        breaks = np.flatnonzero(letters == 10)
        upto = np.searchsorted(np.flatnonzero(letters == 32), breaks) - np.arange(len(breaks))
        pieces = _LATIN.sub(lambda c: _LATIN_LETTERS[c[0]], split.replace("\n ", "")).split(" ")
        (found,) = self.pieces[True].encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)
        numbers = np.array(found.ids, "<u4")
        ends = (4 * np.r_[0, np.flatnonzero(self.closing[numbers]) + 1][np.r_[0, upto, len(pieces)]]).tolist()
        ids, names = numbers.tobytes(), text.encode().split()
        self.known.update(zip(names, map(ids.__getitem__, map(slice, ends, ends[1:])), strict=True))
        return names

    def ids(self, texts: list[object]) -> Iterator[bytes]:
        """The ids of each text, four bytes each, lowest byte first.

        New words of many texts are encoded at once, as every call has its cost.
        """
        words, held = [], 0
        for text in texts:
            words.append(encoded(text).split())
            held += len(words[-1])
            if held >= _WORDS_AT_ONCE:
                yield from self._joined_ids(words)
                words, held = [], 0
        yield from self._joined_ids(words)

    def _joined_ids(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        self._remember(set().union(*texts))
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))

    @cached_property
    def spelled(self) -> tuple[list[str], list[str]]:
        """Every id as a decimal number, and its token."""
        size = len(self.closing)
        return list(map(str, range(size))), [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def encode_all(self, texts: list[object]) -> Iterator[tuple[int, str, str]]:
        """Of each text the number of tokens, the ids and the decoded text, both joined by spaces."""
        numbers, tokens = self.spelled
        for found in self.ids(texts):
            ids = array("I", found).tolist()
            yield len(ids), " ".join(map(numbers.__getitem__, ids)), " ".join(map(tokens.__getitem__, ids))

    def encode(self, text: object) -> tuple[int, str, str]:
        """The same for one text."""
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def encoder_for(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


def encode_documents(documents: DataFrame, vocabulary: str | None = None, digest_only: bool = False,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode the ``text`` of every document and decode it again.

    ``vocabulary`` is the tokenizer file, by default ``VOCABULARY`` in the folder
    that ``TOKENIZER_DIR`` names on each executor. Returns ``doc_id``,
    ``n_tokens``, ``token_ids`` and ``decoded``; with ``digest_only`` instead of
    the last two ``ids_sha256`` (decimal ids joined by a space) and
    ``decoded_sha256``. ``keep`` names input columns to carry along. Null and
    blank texts have no tokens.
    """
    content = "ids_sha256 string, decoded_sha256 string" if digest_only else "token_ids array<int>, decoded string"
    carried = "".join(f", {f.name} {f.dataType.simpleString()}" for f in documents.schema if f.name in keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for pdf in batches:
            encodings, at = encoder.encode_all(pdf["text"].tolist()), 0
            while at < len(pdf):
                begin, rows, size = at, [], 0
                while at < len(pdf) and size < _OUTPUT_TOKENS:
                    n, ids, decoded = next(encodings)
                    rows.append((n, *(hashlib.sha256(x.encode()).hexdigest() for x in (ids, decoded))) if digest_only
                                else (n, np.fromstring(ids, np.int32, sep=" "), decoded))
                    at += 1
                    size += n
                out = pd.DataFrame({"doc_id": pdf["doc_id"].iloc[begin:at].astype("Int64").reset_index(drop=True)})
                for k, name in enumerate(["n_tokens", *(c.split()[0] for c in content.split(", "))]):
                    out[name] = [r[k] for r in rows]
                for name in keep:
                    out[name] = pdf[name].iloc[begin:at].to_numpy()
                yield out

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text", *keep]
    return documents.select(*columns).mapInPandas(run, f"doc_id long, n_tokens long, {content}{carried}")
