"""Word-list sentiment rule.

A review's distinct tokens (see ``text.lexicon_tokens``) are matched against
two word lists. With ``m`` = positive words present minus negative words
present, ``m > 0`` is POSITIVE and ``m < 0`` NEGATIVE with confidence
``min(0.95, 0.6 + 0.1 * |m|)``; ``m = 0`` leaves the decision to the caller.
There is no negation handling or stemming: "not recommend" counts
"recommend".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revscope.functions.text import lexicon_tokens

# Words that count toward a positive label, alphabetical.
POSITIVE_WORDS = (
    "amazing best comfortable easy excellent fast good great impressive love "
    "loved perfect premium quick recommend reliable smooth solid value worth"
).split()

# Words that count toward a negative label, alphabetical.
NEGATIVE_WORDS = (
    "bad broken bug bugs cheap damaged defect defective disappointing drains "
    "issue issues lag lags poor problem problems slow waste worse"
).split()

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"


def _word_array(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def lexicon_margin(text: Column) -> Column:
    """Distinct positive words minus distinct negative words in ``text``."""
    tokens = lexicon_tokens(text)
    pos = F.size(F.array_intersect(tokens, _word_array(POSITIVE_WORDS)))
    neg = F.size(F.array_intersect(tokens, _word_array(NEGATIVE_WORDS)))
    return pos - neg


def margin_label(m: Column) -> Column:
    """POSITIVE / NEGATIVE by the sign of ``m``; null when ``m`` is 0."""
    return F.when(m > 0, F.lit(POSITIVE)).when(m < 0, F.lit(NEGATIVE))


def margin_score(m: Column) -> Column:
    """Confidence for a non-zero margin; null when ``m`` is 0."""
    return F.when(m != 0, F.least(F.lit(0.95), F.lit(0.6) + F.lit(0.1) * F.abs(m).cast("double")))
