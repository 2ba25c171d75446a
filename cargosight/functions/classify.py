"""Keyword classifications of free-text statuses and segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargosight import vocab
from cargosight.functions.text import ColumnOrName, contains_any


def status_tone(c: ColumnOrName, good=vocab.TONE_GOOD, bad=vocab.TONE_BAD,
                warning=vocab.TONE_WARNING) -> Column:
    """'good', 'bad', 'warning' or 'neutral': the first keyword list with a match.

    Good is tested first, so 'chưa hoàn tất' is good; never use this to decide debt.
    """
    return (
        F.when(contains_any([c], list(good)), F.lit("good"))
        .when(contains_any([c], list(bad)), F.lit("bad"))
        .when(contains_any([c], list(warning)), F.lit("warning"))
        .otherwise(F.lit("neutral"))
    )


def segment_tier(c: ColumnOrName, rules=vocab.TIER_RULES, other: str = vocab.TIER_OTHER) -> Column:
    """Customer tier from the free-text segment: the first rule with a keyword match."""
    out = None
    for tier, words in rules:
        test = contains_any([c], list(words))
        out = F.when(test, F.lit(tier)) if out is None else out.when(test, F.lit(tier))
    return out.otherwise(F.lit(other)) if out is not None else F.lit(other)
