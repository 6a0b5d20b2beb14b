"""Count a corpus' tokens under a SentencePiece BPE model by rank-synchronous array merging.

Texts are cut where no vocabulary piece can reach across. Segments not seen
before are held together as ragged numpy arrays: one array of symbols, one of
the sequence each symbol belongs to. In every round each sequence applies the
pair of its own lowest rank, all sequences at once, until none has a pair left.
The count of surviving symbols is the count of tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.texts import Memo, texts
from herdlake.operators.partitioning import spread

SPACE = "\u2581"  # how the model's pieces write a space
NEVER = np.int64(1 << 40)  # the rank of two symbols that don't merge
SHIFT = 24


class PieceModel:
    """The merge rules of a SentencePiece BPE model as arrays."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        if not any(model.is_byte(i) for i in range(size)):
            raise ValueError(f"{path} has no byte pieces; characters outside its vocabulary can't be counted")
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*scores, *"".join(scores)]), 1)}
        # A character without a piece of its own counts as its UTF-8 bytes.
        self.weight = np.array([0, *(1 if s in scores else len(s.encode()) for s in symbols)])
        self.symbol = np.zeros(0x110000, np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol[ord(s)] = i
        pairs = sorted(
            (symbols[p[:cut]] << SHIFT | symbols[p[cut:]], order[score], symbols[p])
            for p, score in scores.items()
            for cut in range(1, len(p))
            if p[:cut] in symbols and p[cut:] in symbols
        )
        self.pairs, self.ranks, self.merged = np.array([(-1, NEVER, 0), *pairs]).T
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("a piece has a space after its first character")
        self.lines = not any("\n" in p and len(p) > 1 for p in scores)
        self.runs = re.compile(r"(?: +|\n)[^ \n]*" if self.lines else " +[^ ]*")
        # The longest piece of spaces only. When long runs fill up with it from the left, they may be cut after it.
        longest = max((len(p) for p in scores if not p.strip(SPACE)), default=1)
        runs = self.count([" " * (n - 1) for n in range(1, 7 * longest + 3)])
        if (runs[5 * longest + 1 :] == runs[longest + 1 : -4 * longest] + 4).all():
            self.runs = re.compile(rf" {{{4 * longest}}}(?= {{{longest + 2}}})|{self.runs.pattern}")

    def segments(self, text: str) -> list[str]:
        """Cut a text where no piece can join: before runs of spaces and, if no piece spans them, line ends.

        The model puts a space before the text. The first space of a segment is left out.
        """
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if text[0] != " " and "  " not in text:
            return (text.replace("\n", " \n") if self.lines else text).split(" ")
        return [s[s[0] == " " :] for s in self.runs.findall(" " + text)]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair of neighbours."""
        key = left << SHIFT | right
        at = np.searchsorted(self.pairs, key)
        at[at == len(self.pairs)] = 0
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], NEVER), np.where(found, self.merged[at], 0)

    def count(self, segments: list[str]) -> np.ndarray:
        """Tokens of each segment."""
        segments = [s if self.lines and s[:1] == "\n" else SPACE + s for s in segments]
        total = np.zeros(len(segments), np.int64)
        codes = np.frombuffer("".join(segments).replace(" ", SPACE).encode("utf-32-le"), "<u4")
        owner = np.repeat(np.arange(len(segments)), np.fromiter(map(len, segments), np.int64, len(segments)))
        symbol = self.symbol[codes]
        alien = symbol == 0
        n_bytes = 1 + (codes[alien] > 0x7F) + (codes[alien] > 0x7FF) + (codes[alien] > 0xFFFF)
        total += np.bincount(owner[alien], n_bytes, len(total)).astype(np.int64)

        rank, merged = self._ranks(symbol, owner)
        while len(symbol):
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[start, len(owner)])
            best = np.minimum.reduceat(rank, start)
            done = np.repeat(best == NEVER, size)
            if done.any():
                total += np.bincount(owner[done], self.weight[symbol[done]], len(total)).astype(np.int64)
                symbol, owner, rank, merged = (x[~done] for x in (symbol, owner, rank, merged))
                best, size = best[best != NEVER], size[best != NEVER]
                if not len(symbol):
                    break
            at = self._chosen(symbol, owner, rank, merged, np.repeat(best, size))
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbol, owner, rank, merged = (x[keep] for x in (symbol, owner, rank, merged))
            new = place[at]
            touched = np.r_[new, new[new > 0] - 1]
            rank[touched], merged[touched] = self._ranks(symbol, owner, touched)
        return total

    def _ranks(self, symbol: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each symbol with the next one of the same sequence."""
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, merged = self.find(symbol[at], symbol[after])
        last = (after == at) | (owner[after] != owner[at])
        return np.where(last, NEVER, rank), merged

    def _chosen(self, symbol, owner, rank, merged, best) -> np.ndarray:
        """Where to merge in this round: the places of each sequence's lowest rank, from the left without overlap.

        One merge at a time would let a new pair of the same or a lower rank go
        before the remaining places. A sequence where that can happen merges
        only its first place in this round.
        """
        hits = np.flatnonzero(rank == best)
        fresh = np.r_[True, (np.diff(hits) > 1) | (owner[hits][1:] != owner[hits][:-1])]
        run = np.maximum.accumulate(np.where(fresh, hits, 0))
        hits = hits[(hits - run) % 2 == 0]
        first = np.r_[True, owner[hits][1:] != owner[hits][:-1]]
        if first.all():
            return hits
        after = symbol.copy()
        after[hits] = merged[hits]
        gone = np.zeros(len(symbol), bool)
        gone[hits + 1] = True
        left = np.maximum(hits - 1, 0)
        left = np.where(gone[left], np.maximum(left - 1, 0), left)
        right = np.minimum(hits + 2, len(symbol) - 1)
        own = owner[hits]
        before = np.where((left < hits) & (owner[left] == own), self.find(after[left], merged[hits])[0], NEVER)
        behind = np.where((right > hits + 1) & (owner[right] == own), self.find(merged[hits], symbol[right])[0], NEVER)
        unsafe = np.unique(own[np.minimum(before, behind) <= best[hits]])
        return hits[first | ~np.isin(own, unsafe)]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


@lru_cache(maxsize=2)
def _known(path: str) -> Memo:
    """Counts of the segments this worker has met."""
    return Memo()


def count_texts(model: PieceModel, batch: list[str], known: Memo) -> list[int]:
    """Tokens of each text. ``known`` keeps counts of segments between calls."""
    found = known.of(list(map(model.segments, batch)), lambda new: model.count(new).tolist())
    return list(map(sum, found))


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, as the model's library would encode it without begin or end.

    Null and empty texts have 0 tokens. Every input row gives one row; a column
    already named ``into`` is replaced. Rows stay where they are: no shuffle.
    """

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = piece_model(model_path), _known(model_path)
        for column in batches:
            counts, batch, chars = [], [], 0
            for value in texts(column):
                batch.append(value)
                chars += len(value)
                if chars > 1_000_000:
                    counts += count_texts(model, batch, known)
                    batch, chars = [], 0
            yield pa.array(counts + count_texts(model, batch, known), pa.int64())

    return spread(docs).withColumn(into, tokens(F.col(text)))
