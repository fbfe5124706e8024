"""Group the spelling variants of a corpus's words: words one letter apart, each led to its common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Cut in the middle, near words share the half without the difference,
so words meet in cells of a length and a half.  A cell's words are kept as
bitsets, one for each position and letter, and a word is compared with all of
them at once: reading it letter by letter, one set holds the words that agree so
far, others those that differ by one replaced or one additional letter, the
latter read one position further on.

Cells with very many words are cut into parts that meet pairwise, so that no
task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeaudit.runtime import materialize

MIN_LETTERS, MIN_COUNT, RATIO = 7, 2, 10
PART_WORDS = 4096
BLOCK_LETTERS = 1 << 22  # letters of words compared in one go
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, at_least: int = MIN_LETTERS) -> Column:
    """Maximal runs of `at_least` or more Latin letters in `text`, with A-Z in lower case; null for null."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[a-z\\u00C0-\\u00FF]{{{at_least},}}"), 0)


def _letter_sets(words: list[str], width: int) -> list[dict[str, int]]:
    """For each position the words, as bits of an integer, that have a certain letter there."""
    codes = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    sets = []
    for column in codes.T:
        letters = np.unique(column)
        bits = np.packbits(column == letters[:, None], axis=1, bitorder="little")
        sets.append({chr(c): int.from_bytes(b.tobytes(), "little") for c, b in zip(letters, bits, strict=True)})
    return [*sets, {}]


def near_words(words: list[str], length: int) -> Iterator[tuple[int, int]]:
    """Positions (i, j) of near words in the sorted list `words`.

    Word i has `length` letters, word j as many or one more.  Replacements come in
    both directions, insertions once.
    """
    sets = _letter_sets(words, length + 1)
    sizes = np.array([len(w) for w in words])
    same, longer = (int.from_bytes(np.packbits(sizes == n, bitorder="little").tobytes(), "little") for n in (length, length + 1))
    every = (1 << len(words)) - 1
    equal, replaced, inserted = [every] * (length + 1), [0] * (length + 1), [every] * (length + 1)
    before = ""
    for i, word in enumerate(words):
        if len(word) != length:
            continue
        at = 0  # sets of a beginning shared with the word before are still right
        while at < len(before) and word[at] == before[at]:
            at += 1
        for at in range(at, length):
            letter = word[at]
            here = sets[at][letter]
            agree = equal[at] & here
            equal[at + 1] = agree
            replaced[at + 1] = (replaced[at] & here) | (equal[at] ^ agree)
            inserted[at + 1] = (inserted[at] & sets[at + 1].get(letter, 0)) | agree
        before = word
        found = (replaced[length] & same) | (inserted[length] & longer)
        while found:
            lowest = found & -found
            found ^= lowest
            yield i, lowest.bit_length() - 1


def _compared(words: list[str], counts: list[int], parts: list[int], length: int, tail: bool, mixed: bool) -> Iterator[tuple]:
    """(word, n, near words, n of the commonest, it) for the words of a block, over the pairs that belong to it.

    A pair with an equal first half belongs to blocks of first halves, any other to those of
    second halves; words of one part belong to the block where that part is alone.
    """
    half = length // 2
    order = sorted(range(len(words)), key=words.__getitem__)
    words, counts, parts = ([x[i] for i in order] for x in (words, counts, parts))
    near, best = [0] * len(words), [(0, "")] * len(words)
    for i, j in near_words(words, length):
        a, b = words[i], words[j]
        if (a[:half] == b[:half]) == tail or (tail and a[half:] != b[half - length:]) or (parts[i] != parts[j]) != mixed:
            continue
        for x, y in ((i, j), (j, i))[:1 if len(a) == len(b) else 2]:
            near[x] += 1
            best[x] = min(best[x], (-counts[y], words[y]))
    alone = not tail and not mixed
    for word, n, found, (most, form) in zip(words, counts, near, best, strict=True):
        if found or (alone and len(word) == length):
            yield word, n, found, -most if found else None, form if found else None


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task over rows sorted by block: compares the words of whole cells, many small ones together."""
    kind, cell, rows = None, None, ([], [], [])

    def flush() -> pa.RecordBatch:
        columns = list(zip(*_compared(*rows, *kind[:2], kind[2] != kind[3]), strict=True)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["word", "n", "n_near", "form_n", "form"])

    for batch in batches:
        columns = batch.to_pydict()
        for length, tail, a, b, half, word, n, part in zip(*(columns[c] for c in (
                "length", "tail", "a", "b", "half", "word", "n", "part")), strict=True):
            now = (length, tail, a, b)
            full = len(rows[0]) >= PART_WORDS or len(rows[0]) * length >= BLOCK_LETTERS
            if rows[0] and (now != kind or (half != cell and (full or a != b or a))):
                yield flush()
                rows = ([], [], [])
            kind, cell = now, half
            for column, value in zip(rows, (word, n, part), strict=True):
                column.append(value)
    if rows[0]:
        yield flush()


def _cells(words: DataFrame, shortest: int) -> DataFrame:
    """Each word with the first and second half by which words of its length, and of one letter less, meet it."""
    size = F.length("word")
    cells = [F.struct(length.alias("length"), F.lit(tail).alias("tail"),
                      (F.right("word", length - F.floor(length / 2)) if tail else F.left("word", F.floor(length / 2))).alias("half"))
             for length in (size, size - 1) for tail in (False, True)]
    return words.select("word", "n", F.inline(F.filter(F.array(*cells), lambda c: c["length"] >= shortest)))


def near_counts(words: DataFrame, shortest: int = 1) -> DataFrame:
    """For each of the distinct `words` (word, n) its number of near words and the commonest of them.

    Of several the first in code-point order is taken.  Words have `shortest` or more letters.
    """
    cells = _cells(words, shortest)
    keys = ["length", "tail", "half"]
    large = cells.groupBy(keys).agg(F.count("*").alias("size")).where(F.col("size") > PART_WORDS)
    parts = F.coalesce(F.ceil(F.col("size") / PART_WORDS), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    met = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.struct(F.least(p, part).alias("a"), F.greatest(p, part).alias("b")))
    blocks = cells.join(large, keys, "left").select(*keys, "word", "n", part.alias("part"), F.inline(met))
    found = blocks.repartition(*keys, "a", "b").sortWithinPartitions("length", "tail", "a", "b", "half").mapInArrow(
        _compare, "word string, n long, n_near long, form_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that the steps word -> form lead to.  Each pass doubles the steps taken."""
    led = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not led.where("moved").isEmpty():
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("further"))
        led = materialize(led.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
    return led.select("word", "root")


def variants(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Spelling variants among the words of `runs`, a table with one row for each occurrence in its column `word`.

    Words of `min_letters` or more letters that occur `min_count` times or more are
    compared.  Returned are word, its count n, n_near (near words), form (its
    commonest near word, if at least `ratio` times as frequent, else null), form_n
    (that word's count) and root (the end of the chain of forms, else the word itself).
    Null words are left out, other columns ignored; without words there are no rows.
    """
    words = runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    near = near_counts(materialize(words.where(F.col("n") >= min_count), "words"), min_letters)
    leads = F.col("form_n") >= ratio * F.col("n")
    found = materialize(near.select("word", "n", "n_near", F.when(leads, F.col("form")).alias("form"),
                                    F.when(leads, F.col("form_n")).alias("form_n")), "near")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """`variants` of the words in the column `text` of `docs`; null and empty texts have none."""
    return variants(docs.select(F.explode(letter_runs(F.col("text"), min_letters)).alias("word")), min_letters, min_count, ratio)
