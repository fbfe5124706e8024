"""Find and remove passages that already occur earlier in a corpus, byte for byte.

Prefix doubling ranks the strings of 2, 4, 8 ... bytes at each position by the
pair of ranks of their halves, and goes on with the positions whose rank is not
unique.  Sorting every position of a corpus so moves many times its size, so
the early rounds run inside tasks on 64-bit names in place of ranks:

1. Every window of `length` bytes has an anchor, the place of its smallest
   `ANCHOR`-byte name.  Consecutive windows with one anchor form a run.  Spark
   sorts (anchor name, digest of the run's bytes, position): runs whose anchor name is
   unique drop out, and all but the first of equal runs are settled.
2. First runs that share an anchor name with others stay open.  Their text is
   fetched and sorted by anchor name, and their positions are reranked at growing
   offsets until they are unique or reach `length`.

Names only choose what meets.  Equal names of different strings cost time and
change no result: runs are equal by a 120-bit cryptographic digest of their
bytes, windows by exact ranks.

An anchor name with many runs would land in one task.  Such names are found in
a sample and dealt out by run, then by window; tasks send equal ones only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit.runtime import materialize

LENGTH, ANCHOR = 100, 24
SAMPLE_DOCS, FREQUENT = 10_000, 50  # a name with so many different runs in so many texts is dealt out
RANKED_AT_ONCE = 1 << 14  # bytes; a larger group is ranked whole
PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a position while names are compared
_RNG = np.random.default_rng(3)
_BYTES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_ODD = _RNG.integers(0, 2**63, (64, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _pair(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """Names of pairs of names."""
    name = left * _ODD[level, 0]
    name ^= right
    name *= _ODD[level, 1]
    name ^= name >> np.uint64(31)
    return name


def names(data: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings of `length` bytes at every position."""
    name, size, level = _BYTES[data], 1, 0
    while 2 * size <= length:
        name, size, level = _pair(name[:-size], name[size:], level), 2 * size, level + 1
    n = len(data) - length + 1
    return name if size == length else _pair(name[:n], name[length - size:length - size + n], 32 + level)


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks that are equal exactly where the strings of `length` bytes (8 or more) are, by prefix doubling.

    The last `length` - 1 positions have no such string; their ranks mean nothing.
    """
    padded, n, size = np.concatenate([data, np.zeros(7, dtype=np.uint8)]), len(data), 8
    key = np.zeros(n, dtype=np.uint64)
    for at in range(8):
        key = key << np.uint64(8) | padded[at:at + n]
    rank, left = np.zeros(n, dtype=np.int64), np.arange(n)
    while True:
        order = np.argsort(key)
        key, left = key[order], left[order]
        old = rank[left]
        new_key = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        new_old = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]])[:len(key)])
        members = np.diff(np.append(new_key, len(key)))
        # A rank is the place of its first member in the order of all positions, so unique ones stay right.
        rank[left] = old + np.repeat(new_key, members) - np.repeat(new_old, np.diff(np.append(new_old, len(key))))
        left = left[np.repeat(members > 1, members)]
        if size == length or not len(left):
            return rank
        step = min(size, length - size)
        key = (rank[left] << 32 | rank[np.minimum(left + step, n - 1)]).astype(np.uint64)
        size += step


def runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor name, two halves of a digest, and first window of each run; the first half's low 8 bits hold its number of windows."""
    short, n = names(np.frombuffer(text, dtype=np.uint8), ANCHOR), len(text) - length + 1
    least, size, width = (short & ~PLACE) | np.arange(len(short), dtype=np.uint64), 1, length - ANCHOR + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n], least[width - size:width - size + n])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], n) - 1
    digests = np.frombuffer(b"".join(hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip(
        first.tolist(), (last + length).tolist(), strict=True)), dtype=np.uint64).reshape(-1, 2)
    run = (digests[:, 0] & ~np.uint64(255)) | (last - first + 1).astype(np.uint64)
    return short[(least[first] & PLACE).astype(np.int64)], run, digests[:, 1], first


def _followers(*keys: np.ndarray) -> np.ndarray:
    """Marks rows that have the same keys as an earlier row."""
    order = np.lexsort(keys[::-1])
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    marks = np.zeros(len(order), dtype=bool)
    marks[order[1:][same]] = True
    return marks


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    yield from zip(batch["doc_id"].to_pylist(), (t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()), strict=True)


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """All runs of `docs`; `again` marks those that the same task has sent before, at an earlier place."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *runs(t, length)) for i, t in sorted(_texts(batch), key=lambda x: x[0]) if len(t) >= length]
            if found:
                name, run, rest, start = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3, 4))
                doc = np.repeat(np.array([f[0] for f in found], dtype=np.int64), [len(f[1]) for f in found])
                again = _followers(name, run, rest) & ~_followers(name, run, rest, doc, start)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    name.view(np.int64), run.view(np.int64), rest.view(np.int64), doc, start.astype(np.int32), again)],
                    ["name", "run", "rest", "doc_id", "start", "again"])
    return docs.select("doc_id", "text").mapInArrow(find, "name long, run long, rest long, doc_id long, start int, again boolean")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by `key`, regrouped so that no key is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        values = table[key].to_numpy()
        cut = int(np.searchsorted(values, values[-1])) if len(values) else 0
        rest = table.slice(cut)
        if cut:
            yield table.slice(0, cut)
    if rest is not None and len(rest):
        yield rest


def _settle(frequent: list[int]):
    """Task over runs sorted by anchor name: repeated runs, and open first ones; all others are dropped."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "name"):
            name, run, rest, doc, start, again = (table[c].to_numpy() for c in ("name", "run", "rest", "doc_id", "start", "again"))
            order = np.lexsort((start, doc, rest, run, name, again))
            name, run, rest, doc, start, again = (x[order] for x in (name, run, rest, doc, start, again))
            new_name = np.concatenate([[True], name[1:] != name[:-1]]) | (again != np.roll(again, 1))
            new_run = new_name | np.concatenate([[True], (run[1:] != run[:-1]) | (rest[1:] != rest[:-1])])
            first = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            repeated = again | (doc != doc[first]) | (start != start[first])
            group = np.cumsum(new_name) - 1
            several = np.bincount(group, weights=new_run)[group] > 1
            is_open = ~repeated & (several | np.isin(name, frequent))
            keep = repeated | is_open
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (
                doc, start, (run & 255).astype(np.int32), name, is_open)], ["doc_id", "start", "windows", "name", "open"])
    return settle


def _opened(frequent: list[int], length: int, column: str):
    """Task that fetches the text of the open runs in `column`; those with a frequent anchor go out window by window."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        busy = set(frequent)
        for batch in batches:
            out, sent = [], {}
            for (doc, text), found in sorted(zip(_texts(batch), batch[column].to_pylist(), strict=True), key=lambda x: (x[0][0] is None, x[0][0])):
                for r in found or ():
                    if r["name"] not in busy:
                        out.append((r["name"], doc, r["start"], text[r["start"]:r["start"] + r["windows"] + length - 1], False))
                        continue
                    for at in range(r["start"], r["start"] + r["windows"]):
                        window = text[at:at + length]
                        first = sent.setdefault(window, (doc, at))
                        again = first < (doc, at)
                        key = int.from_bytes(hashlib.blake2b(window if not again else b"%d %d" % (doc, at), digest_size=8).digest(), "little", signed=True)
                        out.append((key, doc, at, b"" if again else window, again))
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_()), strict=True)], ["key", "doc_id", "start", "passage", "again"])
    return fetch


def _later(same: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those windows (doc, start) for which an earlier one has an equal `same`."""
    order = np.lexsort((start, doc, same))
    same, doc, start = same[order], doc[order], start[order]
    new = np.concatenate([[True], same[1:] != same[:-1]])[:len(same)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[first]) | (start != start[first])
    return doc[later], start[later]


def _compare(length: int):
    """Task over passages sorted by key: spans of windows that start earlier in another or the same text."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "key"):
            key, doc, start, again = (table[c].to_numpy() for c in ("key", "doc_id", "start", "again"))
            passages = table["passage"].to_pylist()
            sizes = np.array([len(p) for p in passages])
            groups = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            members = np.diff(np.append(groups, len(key)))
            alone = np.repeat(np.maximum.reduceat(sizes, groups) <= length, members)
            spans = [(doc[again], start[again])]
            # Groups of single windows need no ranks.
            rows, codes = np.flatnonzero(alone & ~again), {}
            spans.append(_later(np.array([codes.setdefault(passages[i], len(codes)) for i in rows], dtype=np.int64), doc[rows], start[rows]))
            # The others are ranked a few whole groups at a time, which stay in the processor's cache.
            part = np.repeat(np.add.reduceat(np.where(alone, 0, sizes), groups).cumsum() // RANKED_AT_ONCE, members)
            rows = np.flatnonzero(~alone & ~again)
            for rows in np.split(rows, np.flatnonzero(np.diff(part[rows])) + 1) if len(rows) else ():
                counts, ends = sizes[rows] - length + 1, np.cumsum(sizes[rows])
                row = np.repeat(np.arange(len(rows)), counts)
                shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                rank = ranks(np.frombuffer(b"".join([passages[i] for i in rows]), dtype=np.uint8), length)
                spans.append(_later(rank[(ends - sizes[rows])[row] + shift], doc[rows][row], start[rows][row] + shift))
            of, at = (np.concatenate([s[k] for s in spans]) for k in (0, 1))
            order = np.lexsort((at, of))
            of, at = of[order], at[order].astype(np.int64)
            begin = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (at[1:] > at[:-1] + 1)])[:len(at)])
            stop = np.append(begin[1:], len(at))[:len(begin)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(of[begin]), pa.array(at[begin].astype(np.int32)), pa.array(
                (at[stop] - at[begin] + 1).astype(np.int32))], ["doc_id", "start", "windows"])
    return compare


def with_repeats(docs: DataFrame, length: int = LENGTH, column: str = "found") -> DataFrame:
    """`docs` (doc_id, text and more) with `column`: runs of windows (start, windows) that start earlier in the corpus.

    Texts count as UTF-8 bytes, null as empty, and are ordered by doc_id.
    Repeated rows are one text.  Rows whose doc_id is null or belongs to
    different texts have no place in the order: they are kept whole, and nothing
    repeats them.  `length` is from 2 * ANCHOR to 255.
    """
    texts = docs.drop(column).withColumn("doc_id", F.col("doc_id").cast("long"))
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    shared = materialize(texts.groupBy("doc_id").agg(F.min(mark).alias("a"), F.max(mark).alias("b")).where("a != b").select("doc_id"), "shared")
    ordered = texts.where("doc_id is not null")
    if not shared.isEmpty():
        ordered = ordered.join(shared, "doc_id", "left_anti")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_DOCS / max(1, docs.count())) * (1 << 30))
    # At most one name for each FREQUENT runs of the sample comes back.
    frequent = [r.name for r in _anchored(ordered.where(drawn), length).select("name", "run").distinct().groupBy("name").agg(
        F.count("*").alias("n")).where(F.col("n") >= FREQUENT).select(F.col("name")).collect()]
    target = F.when(F.col("again"), F.xxhash64("doc_id", "start")).when(
        F.col("name").isin(frequent), F.xxhash64("name", "run")).otherwise(F.col("name"))
    settled = materialize(_anchored(ordered, length).repartition(target).sortWithinPartitions("name", "run").mapInArrow(
        _settle(frequent), "doc_id long, start int, windows int, name long, open boolean"), "runs")

    def joined(found: DataFrame, *fields: str) -> DataFrame:
        # Both joins keep all texts, so that they share one shuffle of the texts.
        listed = found.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias(column))
        return texts.join(listed, "doc_id", "left")

    passages = joined(settled.where("open"), "start", "windows", "name").mapInArrow(
        _opened(frequent, length, column), "key long, doc_id long, start int, passage binary, again boolean")
    compared = passages.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(length), "doc_id long, start int, windows int")
    return joined(settled.where("not open").select("doc_id", "start", "windows").unionByName(compared), "start", "windows")


def covered(found: Iterable[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal spans of bytes that the windows of `found` cover."""
    spans = []
    for start, end in sorted((r["start"], r["start"] + r["windows"] - 1 + length) for r in (() if found is None else found)):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    return [tuple(s) for s in spans]


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """`text` without the bytes of `spans`."""
    return b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)], strict=True))


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """`spans` drawn in to the borders of UTF-8 characters."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    out = []
    for start, end in spans:
        while inside(start):
            start += 1
        while inside(end):
            end -= 1
        out += [(start, end)] if start < end else []
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` with each repeated passage cut out of the text, but for parts of characters at its ends.

    Null texts stay null, and all columns stay as they are, whatever their names.
    """
    @F.pandas_udf("string")
    def kept(texts: pd.Series, found: pd.Series) -> pd.Series:
        def cut(text, runs):
            if text is None or runs is None:
                return text
            data = text.encode()
            return without(data, whole_characters(data, covered(runs, length))).decode()
        return pd.Series([cut(t, r) for t, r in zip(texts, found, strict=True)], dtype=object)
    column = "found"
    while column in map(str.lower, docs.columns):
        column += "_"
    return with_repeats(docs, length, column).withColumn("text", kept("text", column)).drop(column)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many bytes repeat earlier ones, in how many spans, and a digest of the bytes that are left."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, found, strict=True):
            data, spans = (text or "").encode(), covered(runs, LENGTH)
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(without(data, spans)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
    found = with_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", digest("text", "found").alias("d")).select("doc_id", "d.*")
