"""Cells of the first rating table of an HTML page (a small per-page helper).

Spark has no HTML reader, so `operators.catalog.extract_table_cells` runs
this parser inside `mapInPandas`, one page per call.  It uses the standard
library's tolerant `html.parser`; character references in text and
attribute values are decoded by the parser.  Only flat, well-formed tables
are promised; a nested table's rows are not read as rows of the outer one.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle


class _FirstTableParser(HTMLParser):
    def __init__(self, table_class: str):
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.state = "before"      # before -> inside -> done
        self.depth = 0             # table nesting depth inside the chosen table
        self.rows: list[dict] = []  # {"has_th": bool, "cells": [[text_parts, anchors]]}
        self.row: dict | None = None
        self.cell: list | None = None

    def handle_starttag(self, tag, attrs):
        if self.state == "done":
            return
        if self.state == "before":
            if tag == "table":
                classes = (dict(attrs).get("class") or "").split()
                if self.table_class in classes:
                    self.state, self.depth = "inside", 1
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth != 1:
            if self.cell is not None:
                self._inner_tag(tag, attrs)
            return
        if tag == "tr":
            self._close_row()
            self.row = {"has_th": False, "cells": []}
        elif tag in ("td", "th"):
            if self.row is None:
                self.row = {"has_th": False, "cells": []}
            self.cell = None
            if tag == "th":
                self.row["has_th"] = True
            else:
                self.cell = [[], []]
                self.row["cells"].append(self.cell)
        elif self.cell is not None:
            self._inner_tag(tag, attrs)

    def _inner_tag(self, tag, attrs):
        if tag == "a":
            a = dict(attrs)
            self.cell[1].append({"title": a.get("title"), "href": a.get("href")})

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.state = "done"
        elif self.depth == 1 and tag in ("td", "th"):
            self.cell = None
        elif self.depth == 1 and tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.state == "inside" and self.cell is not None:
            self.cell[0].append(data)

    def _close_row(self):
        if self.row is not None:
            self.rows.append(self.row)
        self.row, self.cell = None, None


def table_rows(html: str | None, table_class: str) -> list[tuple[int, bool, list[tuple[str, list[dict]]]]]:
    """(tr_pos, has_th, cells) for each tr of the first table whose class has `table_class`.

    Each cell is (text, anchors) with anchors as dicts of title and href
    (None when absent).
    """
    if html is None:
        return []
    p = _FirstTableParser(table_class)
    p.feed(html)
    p.close()
    if p.state == "inside":
        p._close_row()
    return [(i, r["has_th"], [("".join(c[0]), c[1]) for c in r["cells"]]) for i, r in enumerate(p.rows)]


# Executors need not have this package installed: functions of this module
# travel with the task instead of being imported by name on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
