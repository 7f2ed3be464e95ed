"""Detect error pages from marker strings in their HTML source."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from shelfwright.settings import DEFAULTS, Settings

OK = "ok"
SOFT_ERROR = "soft_error"
HARD_ERROR = "hard_error"


def page_status(html: Column, settings: Settings = DEFAULTS) -> Column:
    """Return `hard_error`, `soft_error` or `ok`. Markers match anywhere in the raw HTML, ignoring ASCII case."""
    hard = _contains_any_marker(html, settings.hard_markers)
    soft = _contains_any_marker(html, settings.soft_markers)
    return when(hard, HARD_ERROR).when(soft, SOFT_ERROR).otherwise(OK)


def contains_ignore_case(text: Column, literal: str) -> Column:
    """Check whether the text contains the literal, ignoring ASCII case only."""
    is_match = text.rlike(f"(?i){re.escape(literal)}")
    # Prefilter with a byte search, which is much faster than the regex. Searching for the literal's first
    # punctuation and the letter after it rules out most rows and needs only two case variants.
    prefilter = re.search(r"([^A-Za-z ][^A-Za-z]*)([A-Za-z]?)", literal)
    if not prefilter:
        return is_match
    case_variants = sorted(
        {prefilter[1] + prefilter[2].lower(), prefilter[1] + prefilter[2].upper()}
    )
    return reduce(or_, [text.contains(variant) for variant in case_variants]) & is_match


def _contains_any_marker(html: Column, markers: Sequence[str]) -> Column:
    return reduce(
        or_, [contains_ignore_case(html, marker) for marker in markers], lit(False)
    )
