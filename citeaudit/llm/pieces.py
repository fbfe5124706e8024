"""Encode texts as SentencePiece pieces by the unigram rule, and decode them.

Of all ways to cut a text into pieces the one with the highest sum of log
scores is taken (Viterbi).  Pieces that begin at a place are found in one walk
through a double-array trie.  Spaces become the marker U+2581, one more stands
before the text, and characters without a piece fall back to byte pieces.

No piece goes on over the end of a word, so each distinct word is solved once,
many at a time, and tasks keep the answers of about `KNOWN_WORDS` words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "▁"
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
KNOWN_WORDS = 300_000
TEXTS_AT_ONCE = 300
SHORT = 48  # bytes of a word that is solved together with others


class DoubleArray:
    """Trie over bytes: the child of node s by byte c is t = base[s] + c, if check[t] == s."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.check, self.value = [0], [-2], [-1]
        ordered, free, roomy = sorted(keys), 1, 1  # single children fill the gaps, others go where there is room
        todo = [(0, 0, len(ordered), 0)]
        while todo:
            node, first, last, depth = todo.pop()
            if len(ordered[first]) == depth if first < last else False:
                self.value[node] = keys[ordered[first]]
                first += 1
            children = []
            for i in range(first, last):
                if not children or children[-1][0] != ordered[i][depth]:
                    children.append([ordered[i][depth], i, i])
                children[-1][2] = i + 1
            if not children:
                continue
            single, lowest = len(children) == 1, children[0][0]
            base = max(1, (free if single else roomy) - lowest)
            self._grow(base + 256)
            while any(self.check[base + c] != -1 for c, _, _ in children):
                base += 1
                self._grow(base + 256)
            if not single:
                roomy = base + lowest
            elif base > 1:
                free = base + lowest
            self.base[node] = base
            for c, a, b in children:
                self.check[base + c] = node
                todo.append((base + c, a, b, depth + 1))

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class Pieces:
    """A vocabulary: texts and log scores of the pieces, and the ids of the byte pieces."""

    def __init__(self, texts: list[str], scores: list[float], plain: list[int], bytes_: list[int], unknown: int):
        """`plain` are the ids that may match text, `bytes_` those of the bytes 0 to 255 or empty."""
        self.texts, self.scores, self.unknown, self.bytes = texts, scores, unknown, bytes_
        self.trie = DoubleArray({texts[i].encode(): i for i in plain if texts[i]})
        self.lowest = min((scores[i] for i in plain), default=0.0) - UNKNOWN_PENALTY
        over_words = any(re.search(f"[^{MARKER}]{MARKER}", texts[i]) for i in plain)
        self.words = re.compile("(?s).+" if over_words else f"{MARKER}*[^{MARKER}]+|{MARKER}+")
        self.meaning = [t.replace(MARKER, " ").encode() for t in texts]
        for b, i in enumerate(bytes_):
            self.meaning[i] = bytes([b])
        self.trie._grow(len(self.trie.base) + 256)  # so that no step from a node leaves the arrays
        self.arrays = [np.array(x) for x in (self.trie.base, self.trie.check, self.trie.value, scores)]

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model file; its scores are taken as log scores."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        in_bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))],
                   [in_bytes[b] for b in range(256)] if len(in_bytes) == 256 else [], model.unk_id())

    def best(self, word: str) -> bytes:
        """Ids (32-bit) of the best way to cut `word`; of equal ones that whose last pieces begin earliest."""
        data, base, check, value, scores = word.encode(), self.trie.base, self.trie.check, self.trie.value, self.scores
        n = len(data)
        total, back = [0.0] + [-np.inf] * n, [(0, -1)] * (n + 1)
        for at in range(n):
            if data[at] & 0xC0 == 0x80:  # inside a character
                continue
            here, node, end = total[at], 0, at
            after = at + 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            whole = False
            while end < n:
                child = base[node] + data[end]
                if child >= len(check) or check[child] != node:
                    break
                node, end = child, end + 1
                piece = value[node]
                if piece >= 0:
                    whole |= end == after
                    if here + scores[piece] > total[end]:
                        total[end], back[end] = here + scores[piece], (at, piece)
            if not whole and here + self.lowest > total[after]:
                total[after], back[after] = here + self.lowest, (at, -1)
        ids, end = [], n
        while end:
            at, piece = back[end]
            ids += [piece] if piece >= 0 else self._spelled(data[at:end])
            end = at
        return np.array(ids[::-1], dtype="<i4").tobytes()

    def solve(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """`best` for many words of up to SHORT bytes at once: all walk the trie and fill their tables in step."""
        data = np.array([w.encode() for w in words])
        sizes, width = np.char.str_len(data), data.itemsize
        text = data.view(np.uint8).reshape(len(words), width)
        base, check, value, scores = self.arrays
        total = np.full((len(words), width + 1), -np.inf)
        total[:, 0] = 0
        begins, chosen = (np.full((len(words), width + 1), -1, dtype=np.int32) for _ in range(2))
        after = 1 + (text >= 0xC0) + (text >= 0xE0) + (text >= 0xF0)

        def offer(rows, ends, scored, at, piece):
            better = scored > total[rows, ends]
            rows, ends = rows[better], ends[better] if np.ndim(ends) else ends
            total[rows, ends], begins[rows, ends] = scored[better], at
            chosen[rows, ends] = piece[better] if np.ndim(piece) else piece

        for at in range(width):
            starts = np.flatnonzero((sizes > at) & (text[:, at] & 0xC0 != 0x80))
            whole, rows, node = np.zeros(len(words), dtype=bool), starts, np.zeros(len(starts), dtype=np.int64)
            for end in range(at, width):
                child = base[node] + text[rows, end]
                ok = (check[child] == node) & (sizes[rows] > end)
                rows, node = rows[ok], child[ok]
                if not len(rows):
                    break
                hit = value[node] >= 0
                found, piece = rows[hit], value[node[hit]]
                offer(found, end + 1, total[found, at] + scores[piece], at, piece)
                whole[found[after[found, at] == end + 1 - at]] = True
            lost = starts[~whole[starts]]
            offer(lost, at + after[lost, at], total[lost, at] + self.lowest, at, -1)
        # Walk back from all ends at once; words that were spelled out are put together one by one.
        rows, ends, steps = np.arange(len(words)), sizes.astype(np.int64), []
        while len(rows):
            steps.append((rows, chosen[rows, ends]))
            ends = begins[rows, ends]
            rows, ends = rows[ends > 0], ends[ends > 0]
        row, piece = (np.concatenate(x[::-1]) for x in zip(*steps, strict=True))
        order = np.argsort(row, kind="stable")
        ids, stops = piece[order].astype("<i4").tobytes(), 4 * np.cumsum(np.bincount(row, minlength=len(words)))
        spelled = np.zeros(len(words), dtype=bool)
        spelled[row[piece < 0]] = True
        for word, start, stop, odd in zip(words, [0, *stops[:-1].tolist()], stops.tolist(), spelled.tolist(), strict=True):
            yield word, self.best(word) if odd else ids[start:stop]

    def _spelled(self, character: bytes) -> list[int]:
        """Ids for a character without a piece, last first."""
        return [self.bytes[b] for b in reversed(character)] if self.bytes else [self.unknown]

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of each text; `known` keeps the answers for words."""
        cut = [self.words.findall((" " + t).replace(" ", MARKER)) if t else [] for t in texts]
        new = sorted({w for words in cut for w in words if w not in known}, key=len)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = sorted({w for words in cut for w in words}, key=len)
        short = [w for w in new if len(w.encode()) <= SHORT and "\0" not in w]
        for at in range(0, len(short), 20_000):
            known.update(self.solve(short[at:at + 20_000]))
        known.update((w, self.best(w)) for w in new if w not in known)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of `ids`: markers become spaces, the first goes, and invalid bytes U+FFFD."""
        return b"".join(map(self.meaning.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of `docs` (doc_id, text): piece ids and what they decode to.

    Null and empty texts have no pieces.  A marker in the text itself decodes to a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, known = shared.value, {}
        for frame in (f.iloc[at:at + TEXTS_AT_ONCE] for f in frames for at in range(0, len(f), TEXTS_AT_ONCE)):
            ids = pieces.encode([t or "" for t in frame["text"]], known)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "ids": ids,
                                "decoded": [pieces.decode(i) for i in ids]})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(encode, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, their number, and the digest of the text that they decode to.

    The vocabulary is `piece_bpe_32k.model` in the folder TOKENIZER_DIR.
    """
    found = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
