"""Checks and parsing helpers for JSON held in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarspark.functions.text import trim_all


def is_json(col: Column) -> Column:
    """True when the text is exactly one JSON value (white space around it allowed).

    Spark's JSON parser stops after the first value and ignores what follows,
    so the text is parsed twice, once as the only element of an array and
    once as the value of an object member. Trailing content can close at
    most one of the two wrappers early and breaks the other, and a list of
    values or an empty text breaks the object form, so only a single
    complete value passes both. NULL stays NULL.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return F.when(col.isNotNull(), as_element.isNotNull() & as_member.isNotNull())


def strip_code_fence(col: Column) -> Column:
    """Remove a leading ```/```json fence line and a trailing ``` line, then white space of any kind around it."""
    no_head = F.regexp_replace(col, r"^\s*```(?:json)?[ \t]*\r?\n?", "")
    no_tail = F.regexp_replace(no_head, r"\r?\n?[ \t]*```\s*$", "")
    return trim_all(no_tail)
