"""Words of a text as arrays, and the shared checkpoint step.

A word is a longest run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return),
which is exactly how ``bytes.split()`` divides UTF-8.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from revscope.session import checkpoint_root

_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2_000_000
_powers: dict[int, np.ndarray] = {}


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def columns_ddl(df: DataFrame, names: tuple[str, ...]) -> str:
    """The named columns of ``df`` as the end of a schema in DDL."""
    return "".join(f", `{f.name}` {f.dataType.simpleString()}" for n in names for f in [df.schema[n]])


def encoded(text: object) -> bytes:
    """UTF-8 of a text; a null counts as empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first ``count`` powers of an odd base (or its inverse) modulo 2**64."""
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.ones(1 << max(10, int(count).bit_length()), np.uint64)
        done = 1
        while done < len(have):
            have[done:2 * done] = have[:done] * np.uint64(pow(base, done, 1 << 64))
            done *= 2
        _powers[base] = have
    return have[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finaliser)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``values[start:end]``, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(len(values) + 1, True)[starts])


def word_hashes(texts: list[bytes]) -> np.ndarray:
    """Hashes of all words of texts whose words are joined by single spaces, in order."""
    out, chunk, size = [], [], 0
    for i, text in enumerate(texts):
        if text:
            chunk.append(text)
            size += len(text)
        if chunk and (size >= _CHUNK_BYTES or i == len(texts) - 1):
            buffer = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
            ends = np.flatnonzero(buffer == 32)
            out.append(range_hashes(buffer, np.r_[0, ends[:-1] + 1], ends))
            chunk, size = [], 0
    return np.concatenate(out) if out else np.zeros(0, np.uint64)
