"""Where the citations of an article stand: their tags, names and sections, as native expressions.

All arrays run parallel to `citation_bodies` of the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeaudit.functions.citations import CLOSER, OPENER

SPACE = " \t\n\r\f\x0b"
# A line '== title ==' of any level.
HEADING = r"(?md)^==[=\s&&[^\n]]*+[^=\s][^\n]*==[^\S\n]*$"
# A citation used again: '<ref name=x />'.
REUSE = r"<ref\s[^<>]*/>"
# Skips the other attributes of a tag, values included, so that no part of them passes for its name.
NAME = (r"""^<ref\s(?:\s|(?!name\s*=)[^\s=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"']\S*+))?+|=)*+"""
        r"""name\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")
# Unicode keeps this code point out of texts, for programs to use within.
MARK = "\uffff"


def _openings(pieces: Column) -> Column:
    """For each piece that a closer ends, what follows the start of its citation's opener; null without an opener.

    The opener that OPENER finds may be the end of a longer one, which starts at an earlier '<ref'
    with neither '/' nor '>' in between.
    """
    split = F.transform(pieces, lambda p: F.struct(p.alias("piece"), F.get(F.split(p, OPENER, 2), 0).alias("before")))

    def opening(part: Column) -> Column:
        piece, before = part["piece"], part["before"]
        free = F.substring_index(F.substring_index(before, "/", -1), ">", -1)
        rest = F.substr(piece, F.length(before) - F.length(free) + 1)
        return F.when(F.length(before) < F.length(piece), F.substring(rest, F.instr(rest, "<ref"), F.length(rest)))
    return F.transform(split, opening)


def _pieces(text: Column) -> Column:
    """The stretches of a text that a closer ends."""
    pieces = F.split(text, CLOSER, -1)
    return F.slice(pieces, 1, F.size(pieces) - 1)


def _name(tag: Column) -> Column:
    """Value of the name attribute of a tag without its end; null if there is none or it is empty."""
    value = F.btrim(F.concat(*(F.regexp_extract(tag, NAME, i) for i in (1, 2, 3))), F.lit(SPACE))
    return F.when(value != "", value)


def citation_names(text: Column) -> Column:
    """The name of each citation, null where it has none."""
    tags = F.filter(_openings(_pieces(text)), lambda t: t.isNotNull())
    return F.transform(tags, lambda t: _name(F.substring_index(t, ">", 1)))


def reused_names(text: Column) -> Column:
    """The name in each tag that uses a citation again, null where it has none."""
    return F.transform(F.regexp_extract_all(text, F.lit(REUSE), F.lit(0)), lambda t: _name(F.substr(t, F.lit(1), F.length(t) - 2)))


def headings(text: Column) -> Column:
    """The titles of a text's heading lines."""
    return F.transform(F.regexp_extract_all(text, F.lit(HEADING), F.lit(0)), lambda line: F.btrim(line, F.lit("=" + SPACE)))


def citation_sections(text: Column) -> Column:
    """The number of headings above the start of each citation.

    Headings are marked in the text.  A citation's section is that of its closer, less the marks
    between its start and its closer, so the text is split a fixed number of times, however many
    citations and headings it has.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit("")), HEADING, MARK + "$0")
    marks = lambda part: F.length(part) - F.length(F.replace(part, F.lit(MARK), F.lit("")))
    of_closers = F.flatten(F.transform(F.split(marked, MARK, -1), lambda part, i: F.array_repeat(i, F.size(F.split(part, CLOSER, -1)) - 1)))
    sections = F.zip_with(_openings(_pieces(marked)), of_closers, lambda opening, section: section - marks(opening))
    return F.filter(sections, lambda s: s.isNotNull())
