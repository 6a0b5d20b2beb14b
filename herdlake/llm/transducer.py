"""Encode and decode texts with a byte-pair vocabulary as a stream.

The encoder reads symbols and emits tokens as soon as no later symbol can change
them. How many symbols it must look ahead follows from the merge list alone, so
its memory doesn't depend on the length of a text. The decoder is a state
machine from the tokens' bytes to text that also works piece by piece.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.texts import Memo, texts
from herdlake.operators.partitioning import spread

SHIFT = 24
NONE = 1 << 60  # two symbols that don't merge
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Above: Unicode's White_Space. str.split() also splits at these four.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the code points from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


def lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """Symbols after which an earlier token can't change any more.

    Text that follows can undo a merge only if a merge of higher priority takes
    symbols from its right end, and that one only by another still higher, and
    so on. The longest such chain that the merge list allows bounds how far an
    end of text can reach back. A token can also grow by its own length.
    """
    reach: dict[str, int] = {}  # the furthest reach of the merges so far, by each start of their text
    whole: dict[str, int] = {}  # the same, by the whole text
    furthest, longest = 1, 1
    for left, right in merges:
        word = (left + right).removesuffix(suffix) if suffix else left + right
        far = len(word)
        if not (suffix and right.endswith(suffix)):  # nothing follows the end of a word
            for cut in range(1, len(word)):
                rest = word[cut:]
                far = max(far, cut + reach.get(rest, 0), *(cut + whole.get(rest[:n], 0) for n in range(1, len(rest))))
        for n in range(1, len(word) + 1):
            reach[word[:n]] = max(far, reach.get(word[:n], 0))
        whole[word] = max(far, whole.get(word, 0))
        furthest, longest = max(furthest, far), max(longest, len(word))
    return furthest + longest


class Transducer:
    """Turns the symbols of one word into tokens; holds at most a window of them."""

    def __init__(self, merges: dict[int, int], width: list[int], ahead: int):
        self.merges, self.width, self.ahead = merges, width, ahead

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply the merges in the order of their ranks, from the left."""
        if len(symbols) < 2:
            return symbols
        rule = self.merges.get  # of two symbols: the rank above the merged symbol's id
        found = [rule(a << SHIFT | b, NONE) for a, b in zip(symbols, symbols[1:])]
        while found and (best := min(found)) != NONE:
            at = found.index(best)
            new = symbols[at] = best & (1 << SHIFT) - 1
            del found[at], symbols[at + 1]
            if at:
                found[at - 1] = rule(symbols[at - 1] << SHIFT | new, NONE)
            if at < len(found):
                found[at] = rule(new << SHIFT | symbols[at + 1], NONE)
        return symbols

    def run(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens in order, each as soon as it is stable."""
        window: list[int] = []
        for symbol in symbols:
            window.append(symbol)
            if len(window) >= 2 * self.ahead:
                stable = at = 0
                tokens = self.merged(window[:])
                for token in tokens:
                    if at + self.width[token] > len(window) - self.ahead:
                        break
                    at += self.width[token]
                    stable += 1
                yield from tokens[:stable]
                window = window[at:]
        yield from self.merged(window)


class Codec:
    """A byte-level BPE vocabulary with word ends, as its JSON file describes it.

    Texts are brought to composed form, lower-cased and cut into words; special
    strings inside a text become their own ids, as the file's library does it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [s for s in spec["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        if steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not splits[0]["invert"]:
            raise ValueError(f"{path} prepares its texts in another way than this codec")
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.words = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", WHITE))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        width = [0] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            width[i] = len(token.removesuffix(suffix) if suffix else token)
        merges = {vocab[a] << SHIFT | vocab[b]: rank << SHIFT | vocab[a + b] for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.transducer = Transducer(merges, width, lookahead(pairs, suffix))
        self.parts, self.known = Memo(self._encode_part), Memo(self._encode_word)

        # What a token adds to the text. Without a decoder in the file, tokens are written out and spaces part them.
        names = vocab | self.special
        self.joint = b"" if spec["decoder"] else b" "
        self.bytes = [b""] * len(width)
        values = {c: b for b, c in enumerate(letters)}
        for token, i in names.items():
            plain = spec["decoder"] and all(c in values for c in token)
            self.bytes[i] = bytes(map(values.get, token)) if plain else token.encode()

    def _encode_word(self, word: str) -> bytes:
        """The ids of a stretch of text without white space, as little-endian 32-bit integers."""
        # Letter by letter, capital sigma has the same small letter wherever it stands.
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        parts = [word] if word.isalpha() else self.words.findall(word)
        return b"".join(map(self.parts.__getitem__, parts))

    def _encode_part(self, part: str) -> bytes:
        data = part.encode()
        if len(data) <= self.transducer.ahead:
            return array("I", self.transducer.merged([*map(self.inner.__getitem__, data[:-1]), self.final[data[-1]]])).tobytes()
        symbols = ((self.inner if at < len(data) else self.final)[b] for at, b in enumerate(data, 1))
        return array("I", self.transducer.run(symbols)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        parts = self.marks.split(text) if self.marks and any(s in text for s in self.special) else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            else:
                words = re.split(f"[{WHITE}]+", part) if SEPARATORS.search(part) else part.split()
                out.extend(map(self.known.__getitem__, words))
        return b"".join(out)

    def decode(self, ids: bytes, block: int = 1 << 16) -> str:
        """The text of ids, read in blocks; bytes that aren't UTF-8 become replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        tokens, out = memoryview(ids).cast("I"), []
        for start in range(0, len(tokens), block):
            data = self.joint.join(map(self.bytes.__getitem__, tokens[start : start + block]))
            out.append(machine.decode(self.joint + data if start else data))
        return "".join(out) + machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_decode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "encoded") -> DataFrame:
    """Add a struct with the ids of every whole text and the text that they decode to.

    ``ids`` is binary, little-endian unsigned 32-bit integers as token files
    hold them, and ``decoded`` is a string. Null and empty texts have no ids and decode to
    the empty text. Every input row gives one row; a column already named
    ``into`` is replaced. Rows stay where they are: no shuffle.
    """

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary)
        for column in batches:
            ids = [own.encode(text) for text in texts(column)]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], ["ids", "decoded"]
            )

    return spread(docs).withColumn(into, both(F.col(text)))
