"""Map free-form text to canonical labels, ignoring case and surrounding whitespace."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, lower, try_element_at

from starclean.functions.flags import first_matching_label
from starclean.functions.text import UNKNOWN, matches, strip_lower

# Maps each canonical label to its lowercase aliases.
Vocabulary = Mapping[str, Sequence[str]]


def label_by_value(
    text: Column, vocabulary: Vocabulary, default: str = UNKNOWN
) -> Column:
    """Return the label with an alias matching the entire value, or ``default``."""
    entries = [
        (alias, label) for label, aliases in vocabulary.items() for alias in aliases
    ]
    label_map = create_map(*(lit(item) for entry in entries for item in entry))
    return coalesce(try_element_at(label_map, strip_lower(text)), lit(default))


def label_by_keyword(
    text: Column, vocabulary: Vocabulary, default: str = UNKNOWN
) -> Column:
    """Return the first label with a keyword that is a substring of the value, or ``default``."""
    lowered = lower(text)
    conditions = {
        label: matches(lowered, "|".join(map(re.escape, keywords)))
        for label, keywords in vocabulary.items()
    }
    return first_matching_label(conditions, default)
