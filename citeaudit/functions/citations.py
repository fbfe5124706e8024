"""Citation extraction and tokenisation as native Spark expressions.

A citation is the body of a `<ref ...>` tag.  An opener is `<ref` followed by
characters none of which is `/`, up to the first `>`; the body runs to the
next `</ref` (whose `>` is optional).  Matching is case-sensitive, goes left
to right and never nests, so `<references>` opens, `<REF>` does not, and a
self-closing `<ref name=x/>` opens nothing.

The direct lazy pattern is quadratic on texts with many unclosed openers.
Instead the text is split on every closer: the body of a closer, if any, is
what follows the first opener inside the piece before it.  An opener holds
no `/`, so it never straddles a split point, and the split is linear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSER = "</ref"
# An opener that does not run across a later "<ref", so the split picks the
# opener nearest to the body; possessive to keep the scan linear.
OPENER = "<ref(?:(?!<ref)[^/>])*+>"
# Characters after which a cited source may start.
BOUNDARY_CLASS = "[./=]"


def citation_bodies(text: Column) -> Column:
    """Array of citation bodies of `text` in text order; null for a null text."""
    pieces = F.split(text, CLOSER, -1)
    closed = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    bodies = F.transform(closed, lambda p: F.get(F.split(p, OPENER, 2), 1))
    return F.filter(bodies, lambda b: b.isNotNull())


def body_tokens(lower_body: Column) -> Column:
    """Distinct pieces of a lower-cased body between boundary characters."""
    return F.array_distinct(F.split(lower_body, BOUNDARY_CLASS, -1))


def first_token(lower_source: Column) -> Column:
    """Part of a lower-cased source before its first boundary character.

    When the source holds a boundary character, any body that names the
    source after a boundary holds this part as a whole token.
    """
    return F.get(F.split(lower_source, BOUNDARY_CLASS, 2), 0)


def has_boundary(lower_source: Column) -> Column:
    return lower_source.rlike(BOUNDARY_CLASS)


def names_source(lower_body: Column, lower_source: Column) -> Column:
    """True when the body holds '.', '/' or '=' directly followed by the source."""
    return (lower_body.contains(F.concat(F.lit("."), lower_source))
            | lower_body.contains(F.concat(F.lit("/"), lower_source))
            | lower_body.contains(F.concat(F.lit("="), lower_source)))


def candidate_tokens(lower_bodies: Column) -> Column:
    """Pieces between boundary characters of all of an article's lower-cased citation bodies."""
    return F.split(F.array_join(lower_bodies, "="), BOUNDARY_CLASS, -1)
