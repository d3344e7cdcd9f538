"""Find credentials in texts: known patterns, and formats learned from them.

Three patterns give labelled credentials. Their character classes form a prefix
tree per kind; states whose continuations are statistically compatible (a
Hoeffding test on stop and next-symbol frequencies) are merged, which leaves a
small probabilistic automaton of each format. Every other long token is then
scored by how much likelier it is under an automaton than among the long tokens
of the whole corpus, which are mostly ordinary words. It is reported as
``format`` when it scores as high as the labelled credentials do.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import checkpointed

KINDS = ("assign", "access", "hex", "format")
KEY_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
CREDENTIALS_PER_KIND = 500
LEARNED_LENGTH = 200
SIGNIFICANCE = 0.05
ACCEPTED_SHARE = 0.99
UNSEEN = 1e-4
REMEMBERED_TOKENS = 50_000
_CLASSES = str.maketrans({chr(c): k for k, r in {"d": "09", "h": "af", "l": "gz", "H": "AF", "L": "GZ"}.items() for c in range(ord(r[0]), ord(r[1]) + 1)})


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches as (kind, start, end), leftmost and non-overlapping per kind."""
    out = []
    lowered = text.lower()
    if any(k in lowered for k in KEY_WORDS):
        out += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return out + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Long tokens, but for those that lie within one of ``spans`` and are thus reported already."""
    taken = sorted((s, e) for _, s, e in spans)
    out, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][0] <= m.start():
            reach = max(reach, taken[at][1])
            at += 1
        if reach < m.end():
            out.append(("format", *m.span()))
    return out


class OrdinaryTokens:
    """How likely a token is among all long tokens, from pairs of neighbouring character classes."""

    def __init__(self, pairs: dict[str, int]):
        totals = Counter()
        for pair, n in pairs.items():
            totals[pair[0]] += n
        self.pairs, self.totals, self.symbols = pairs, totals, len(set(_CLASSES.values())) + len("+/_=- ")

    @staticmethod
    def count(tokens: list[str]) -> Counter:
        """Pairs of neighbouring classes; a space stands for the start and the end of a token."""
        classes = f" {' '.join(tokens)} ".translate(_CLASSES) if tokens else ""
        return Counter(map("".join, zip(classes, classes[1:], strict=False)))

    def likelihood(self, token: str) -> float:
        """Mean log-likelihood per symbol, the end included."""
        return sum(n * math.log((self.pairs.get(p, 0) + 1) / (self.totals[p[0]] + self.symbols))
                   for p, n in self.count([token]).items()) / (len(token) + 1)


class FormatAutomaton:
    """A probabilistic automaton over character classes, merged from a prefix tree."""

    def __init__(self, examples: list[str], significance: float = SIGNIFICANCE):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        self.stops = [0]
        for example in examples:
            state = 0
            for symbol in example.translate(_CLASSES):
                self.seen[state][symbol] = self.seen[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append({})
                    self.stops.append(0)
                state = self.next[state][symbol]
            self.stops[state] += 1
        self.width = math.sqrt(0.5 * math.log(2 / significance))
        kept, waiting = [0], [(0, s) for s in sorted(self.next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            same = next((k for k in kept if self._compatible(k, state)), None)
            if same is None:
                kept.append(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = same
                self._fold(same, state)
                waiting += [(k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in kept and (k, s) not in waiting]

    def _total(self, state: int) -> int:
        return self.stops[state] + sum(self.seen[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            bound = self.width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.stops[a] / n - self.stops[b] / m) > bound:
                return False
            for s in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(s, 0) / n - self.seen[b].get(s, 0) / m) > bound:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys() if self.next[a][s] != self.next[b][s]]
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.stops[a] += self.stops[b]
            for s, n in self.seen[b].items():
                self.seen[a][s] = self.seen[a].get(s, 0) + n
                if s in self.next[a]:
                    pairs.append((self.next[a][s], self.next[b][s]))
                else:
                    self.next[a][s] = self.next[b][s]

    def likelihood(self, token: str) -> float:
        """Mean log-likelihood per symbol, the end included."""
        state, total = 0, 0.0
        for symbol in token.translate(_CLASSES):
            n = self.seen[state].get(symbol, 0)
            if not n:
                return math.log(UNSEEN)
            total += math.log(n / self._total(state))
            state = self.next[state][symbol]
        return (total + math.log(max(self.stops[state] / max(self._total(state), 1), UNSEEN))) / (len(token) + 1)


class Formats:
    """An automaton per kind of credential, with the score that most of its own examples reach."""

    def __init__(self, examples: dict[str, list[str]], ordinary: OrdinaryTokens):
        self.ordinary, self.learned = ordinary, []
        for kind in sorted(examples):
            automaton = FormatAutomaton(examples[kind])
            scores = [automaton.likelihood(e) - ordinary.likelihood(e) for e in examples[kind]]
            self.learned.append((automaton, max(0.0, float(np.quantile(scores, 1 - ACCEPTED_SHARE)))))

    def accept(self, token: str) -> bool:
        """Whether a token is likelier as a credential than as any long token, by as much as known ones are."""
        usual = self.ordinary.likelihood(token)
        return any(automaton.likelihood(token) - usual >= least for automaton, least in self.learned)


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]))))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of credentials in every document.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (digest of the pattern spans), ``spans`` (all spans
    as ``kind:start:end`` in code points, by start) and ``n_format``. A null text
    counts as empty. Every token of 12 or more characters is scored, unless it
    lies within a pattern match. Formats are learned from at most
    ``CREDENTIALS_PER_KIND`` distinct credentials per kind, those with the lowest
    hash among the ones of up to ``LEARNED_LENGTH`` characters; without any, only
    the patterns report. Repeated rows and rows without an id are scanned like
    any other. Other input columns are not read.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"].astype("Int64"), pdf["text"], strict=True):
                text = text if isinstance(text, str) else ""
                base = base_spans(text)
                found = base + candidates(text, base)
                values = [ASSIGN.match(text, s)[1] if k == "assign" else text[s:e] for k, s, e in found]
                rows.append((doc_id, [f[0] for f in found], [f[1] for f in found], [f[2] for f in found], values))
            yield pd.DataFrame(rows, columns=["doc_id", "kinds", "starts", "ends", "tokens"])

    found = checkpointed(documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        scan, "doc_id long, kinds array<string>, starts array<long>, ends array<long>, tokens array<string>"))
    labelled = found.select(F.explode(F.arrays_zip("kinds", "tokens")).alias("f")).select("f.kinds", "f.tokens").where(
        (F.col("kinds") != "format") & (F.length("tokens") <= LEARNED_LENGTH)).distinct()
    examples = {}
    for kind in KINDS[:3]:
        rows = labelled.where(F.col("kinds") == kind).orderBy(F.xxhash64("tokens"), "tokens").limit(CREDENTIALS_PER_KIND).collect()
        if rows:
            examples[kind] = [r.tokens for r in rows]

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = Counter()
        for pdf in batches:
            for kinds, tokens in zip(pdf["kinds"], pdf["tokens"], strict=True):
                pairs.update(OrdinaryTokens.count([t for k, t in zip(kinds, tokens, strict=True) if k == "format"]))
        yield pd.DataFrame(pairs.items(), columns=["pair", "n"]).astype({"pair": str, "n": "int64"})

    # One row for each pair of character classes, however many tokens there are.
    pairs = found.select("kinds", "tokens").mapInPandas(count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n")).collect()
    formats = Formats(examples, OrdinaryTokens(dict(map(tuple, pairs))))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remembered = lru_cache(REMEMBERED_TOKENS)(formats.accept)
        for pdf in batches:
            rows = []
            for doc_id, *columns in zip(pdf["doc_id"].astype("Int64"), pdf["kinds"], pdf["starts"], pdf["ends"], pdf["tokens"], strict=True):
                base, more = [], []
                for kind, start, end, token in zip(*columns, strict=True):
                    if kind != "format":
                        base.append((kind, start, end))
                    elif (remembered if len(token) <= LEARNED_LENGTH else formats.accept)(token):
                        more.append((kind, start, end))
                kinds = [k for k, _, _ in base]
                rows.append((doc_id, *(kinds.count(k) for k in KINDS[:3]), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + more), len(more)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"])

    return found.mapInPandas(judge, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_format long")
