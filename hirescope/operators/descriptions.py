"""Description text: cut-off at the skills label, line filtering and block validity.

Both operators are native Column expressions over arrays of lines, so descriptions of any length
stay in the JVM and are processed whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import config
from hirescope.functions.text import collapse_ws, contains_any, has_letter_or_digit, strip, word_count


def before_skills_label(text: Column) -> Column:
    """The text before the first 'key skills' or 'preferred keyskills', in any case."""
    return F.get(F.split(text, config.DESCRIPTION_CUTOFF, 2), 0)


def keep_line(line: Column) -> Column:
    low = F.lower(line)
    return (~contains_any(low, config.DESCRIPTION_METADATA_PHRASES)
            & (F.length(line) >= 20)
            & has_letter_or_digit(line)
            & ~low.isin(*config.DESCRIPTION_NAVIGATION_LINES))


def clean_description(text: Column, min_length: int = 150) -> Column:
    """Body sentences of a description: metadata, navigation, short and symbol-only lines dropped,
    the rest joined by single spaces; NULL unless longer than `min_length` characters."""
    lines = F.transform(F.split(before_skills_label(text), "\n"), strip)
    kept = F.filter(lines, lambda ln: (ln != "") & keep_line(ln))
    joined = strip(collapse_ws(F.array_join(kept, " ")))
    # Wrapping in a one-element array keeps a single reference to `joined`, so Catalyst does not
    # inline (and evaluate) the whole cleaning twice.
    return F.get(F.filter(F.array(joined), lambda t: F.length(t) > min_length), 0)


def is_valid_description(text: Column) -> Column:
    """True for a usable text block: no notice or navigation phrase, a letter or digit, at least
    five words and fifty characters. NULL text is not valid."""
    low = F.lower(text)
    valid = (~contains_any(low, config.DESCRIPTION_BLOCK_NOISE) & has_letter_or_digit(text)
             & (word_count(text) >= 5) & (F.length(text) >= 50))
    return F.coalesce(valid, F.lit(False))
