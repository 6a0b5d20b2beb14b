"""Pack token streams into training sequences, documents in their order.

Dynamic programming chooses where the windows of a stream are cut. A window
costs its padding, plus a penalty unless it is cut at the end of a document.
Starts within reach of a cut form a sliding window of candidates, so a
monotone queue gives each cut its best start in constant time.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlake.llm.texts import Memo, slices
from herdlake.llm.transducer import WHITE, byte_letters

# How byte-level vocabularies cut a text before merging: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST = "\n\n"  # stands for the first word of a text, which has nothing before it
ODD = b"?"  # in place of ids: white space other than single spaces and line ends
SENTENCE_CUT = 8  # padding worth accepting to end a window at a document instead of inside one
FORCED_CUT = 128  # the same for a cut inside a sentence
BLOCK = 200_000  # tokens whose windows are chosen together


class Tokens:
    """Ids of a byte-level BPE vocabulary in a JSON file, and which of them end a sentence."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{path} isn't a plain byte-level vocabulary with its ids in merge order")
        values = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(map(values.get, token)): i for token, i in vocab.items() if token not in special}
        self.library = tiktoken.Encoding("tokens", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.ends = np.zeros(max([*vocab.values(), *special.values()]) + 1, bool)
        for token, i in ranks.items():
            self.ends[i] = token.rstrip(b"\"')").endswith((b".", b"!", b"?")) or b"\n" in token
        self.newline = np.uint32(ranks[b"\n"])
        self.known, self.stretch = Memo(), re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

    def ids(self, text: str) -> bytes:
        return self.library.encode_to_numpy(text, allowed_special="all").tobytes()

    def _lines(self, lines: list[str]) -> list[bytes]:
        """Ids of each line; one call of the library for all of them."""
        ids = self.library.encode_to_numpy("\n".join(lines), allowed_special="all")
        cuts = np.flatnonzero(ids == self.newline) * 4
        if len(cuts) != len(lines) - 1:  # a line end became part of another token
            return list(map(self.ids, lines))
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(data)])]

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of whole texts, as little-endian 32-bit integers.

        No token reaches from a word over the white space after it. So a text
        with single spaces and line ends is cut there, and its words are looked
        up: each stands for itself after a space, or after the line end it begins with.
        """
        out, lists, places = [b""] * len(batch), [], []
        for at, text in enumerate(batch):
            if "  " in text or "\n\n" in text or " \n" in text or "\n " in text:
                out[at] = b"".join(map(self.ids, self.stretch.findall(text)))
            else:
                lists.append(text.replace("\n", " \n").split(" "))
                places.append(at)
        first = [self.ids(words[0]) for words in lists]
        for words in lists:
            words[0] = FIRST
        for at, start, values in zip(places, first, self.known.of(lists, self._words)):
            # Other white space may belong to the tokens around it.
            odd = ODD in values
            out[at] = b"".join(map(self.ids, self.stretch.findall(batch[at]))) if odd else start + b"".join(values)
        return out

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each after a space or the line end that it begins with; ``ODD`` for words with other white space."""
        spaced = [w for w in words if w.split() == [w]]
        lined = [w for w in words if w[:1] == "\n" and w[1:].split() == [w[1:]]]
        line = self.newline.tobytes()
        ids = dict(zip(spaced, self._lines([" " + w for w in spaced])))
        ids |= zip(lined, [line + x for x in self._lines([w[1:] for w in lined])])
        return [ids.get(w, b"" if w == FIRST else ODD) for w in words]


@lru_cache(maxsize=2)
def tokens(path: str) -> Tokens:
    return Tokens(path)


def choose_cuts(places: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """The places, last one included, that cut a stream into windows of at most ``size`` at the least cost.

    The cost of a window from i to j is size - (j - i) + penalty of j. Its part in i is
    the cost up to i plus i, so the queue keeps starts with growing values of that sum.
    """
    cost, start, queue = [], [], deque([(0, 0, -1)])  # value, place, index
    for at, (place, extra) in enumerate(zip(places.tolist(), penalty.tolist())):
        while place - queue[0][1] > size:
            queue.popleft()
        value = queue[0][0] + size + extra  # the cost plus the place: the start of a later window
        start.append(queue[0][2])
        cost.append(value)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, at))
    cuts, at = [], len(places) - 1
    while at >= 0:
        cuts.append(int(places[at]))
        at = start[at]
    return cuts[::-1]


def stream_cuts(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, size: int) -> list[int]:
    """Cuts of a stream whose documents end at ``ends``."""
    penalty = np.full(len(ids) + 1, -1)
    stride = max(1, size // 16)
    penalty[stride::stride] = FORCED_CUT
    penalty[1:][sentence_end[ids]] = SENTENCE_CUT
    penalty[ends] = 0
    places = np.flatnonzero(penalty >= 0)
    # Forced cuts are only needed where sentences are long.
    soft = np.flatnonzero(penalty[places] < FORCED_CUT)
    gap = np.diff(np.r_[0, places[soft]])
    near = np.repeat(gap <= 2 * stride, np.diff(np.r_[-1, soft]))
    keep = ~near | (penalty[places] < FORCED_CUT)
    return choose_cuts(places[keep], penalty[places[keep]], size)


def pack_stream(docs: Iterable[tuple[object, np.ndarray]], sentence_end: np.ndarray, size: int) -> Iterator[tuple]:
    """Pieces (key, start, ids, tokens of the document, sequence, offset) of documents in their order."""
    open_docs: list[tuple[object, int, int, np.ndarray]] = []  # key, tokens, start, ids from there on
    held = sequence = 0

    def close(last: bool) -> Iterator[tuple]:
        nonlocal open_docs, held, sequence
        ends = np.cumsum([len(d[3]) for d in open_docs])
        cuts = stream_cuts(np.concatenate([d[3] for d in open_docs]), ends, sentence_end, size)
        if not last:
            cuts.pop()  # the last window can still take in what follows
        rest, window, before = [], 0, 0  # before: where the document begins in the stream
        for key, total, start, ids in open_docs:
            at = 0
            while at < len(ids) and window < len(cuts):
                begin = cuts[window - 1] if window else 0
                until = min(len(ids), cuts[window] - before)
                yield key, start + at, ids[at:until], total, sequence, before + at - begin
                at = until
                if before + at == cuts[window]:
                    window, sequence = window + 1, sequence + 1
            if at < len(ids):
                rest.append((key, total, start + at, ids[at:]))
            before += len(ids)
        open_docs, held = rest, sum(len(d[3]) for d in rest)

    for key, ids in docs:
        open_docs.append((key, len(ids), 0, ids))
        held += len(ids)
        if held >= BLOCK:
            yield from close(last=False)
    if held:
        yield from close(last=True)


def pack(docs: DataFrame, vocabulary: str, size: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents into sequences of at most ``size`` tokens; one row per piece.

    A document is its ids followed by id 0; null and empty texts are that id
    alone. Rows: the key, ``start`` (tokens of the document before the piece),
    ``ids`` (binary, little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each partition packs its rows
    in their order, so nothing is shuffled and only its last sequence is short
    for want of more. Repeated rows and keys are packed as often as they occur; other columns are left out.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind)]).add("start", "long").add("ids", "binary")
    schema = schema.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, names = tokens(vocabulary), TaskContext.get().partitionId() << 33, schema.names

        def encoded():
            for batch in batches:
                for keys, values in zip(slices(batch.column(0)), slices(batch.column(1))):
                    ids = own.encode([value or "" for value in values.to_pylist()])
                    yield from zip(keys, (np.frombuffer(x + bytes(4), "<u4") for x in ids))

        def rows(found: list[tuple]) -> pa.RecordBatch:
            keys, start, ids, total, sequence, offset = zip(*found)
            keys = pa.array([k.as_py() for k in keys], keys[0].type)
            columns = [keys, start, [x.tobytes() for x in ids], total, [task + s for s in sequence], offset]
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        found = []
        for piece in pack_stream(encoded(), own.ends, size):
            found.append(piece)
            if len(found) == 4096:
                yield rows(found)
                found = []
        if found:
            yield rows(found)

    return docs.select(key, F.col(text).cast("string")).mapInArrow(pieces, schema)
