"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is a sequence of symbols, at first its characters.  An agenda holds the
adjacent pairs that form a piece of the vocabulary; the pair with the best
score (the leftmost among equals) is merged until none is left.  Characters
without a piece become byte pieces.

Spaces only start pieces and line feeds are never part of one, so a text falls
into stretches that merge independently; each task remembers the ids of those
it has met.  In every Arrow batch the new stretches are also encoded by the
``sentencepiece`` library, and a difference is an error, which a vocabulary of
another type would cause.

Null texts count as empty and get the begin and end ids only.  Repeated rows get
equal ids.  Columns named like the new ones are replaced; all others stay.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable
from heapq import heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import map_texts, read_table

SPACE = "▁"
GONE = -1
LONG = 64  # characters of a stretch, from which on a heap is faster
REMEMBERED = 250_000  # stretches, some 250 bytes each
TEXTS = 250  # split at a time


class PieceCodec:
    """Encodes and decodes with the vocabulary of a serialized model."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i)}
        self.bytes = {int(names[i][1:-1], 16): i for i in range(size) if lib.is_byte(i)}
        self.ids = {x: i for i, x in enumerate(names) if i not in special and not lib.is_byte(i)}
        if any("\n" in x or SPACE in x.lstrip(SPACE) for x in self.ids):
            raise ValueError("pieces of this vocabulary reach across spaces or lines")
        # A symbol is a piece's id, or the number of a character without a piece, from ``size`` on.
        self.spellings = [[i] for i in range(size)]
        self.symbols = {x: i for x, i in self.ids.items() if len(x) == 1}
        for c in sorted({"\n"}.union(*self.ids) - self.symbols.keys()):
            self.symbols[c] = len(self.spellings)
            self.spellings.append([self.bytes.get(b, lib.unk_id()) for b in c.encode()])
        self.sizes = self.starts = np.empty(0, np.int64)  # of the spellings in ``flat``, see _spell
        self.flat = np.empty(0, "<u4")
        self.cost = np.array([-lib.get_score(i) for i in range(size)])
        known = self.symbols | self.ids
        self.merged = {(known[x[:k]], known[x[k:]]): i for x, i in self.ids.items() for k in range(1, len(x)) if x[:k] in known and x[k:] in known}
        pairs = sorted((a << 32 | b, i) for (a, b), i in self.merged.items())
        self.keys, self.results = np.array(pairs, np.int64).T.copy()
        self.spelled = [b"" if i in special else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.spelled[lib.unk_id()] = " ⁇ ".encode()
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}

    def merge_long(self, text: str) -> bytes:
        """Packed ids of one stretch; the agenda is a heap."""
        symbols, after, before = [self.symbols[c] for c in text], list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        agenda: list[tuple[float, int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if pair in self.merged:
                heappush(agenda, (self.cost[self.merged[pair]], left, right, *pair))

        for i in range(len(text) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, *pair = heappop(agenda)
            if [symbols[left], symbols[right]] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = self.merged[pair[0], pair[1]], GONE
            after[left] = after[right]
            if after[left] < len(text):
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        left = np.array([x for x in symbols if x != GONE])
        return self._spell(left, np.zeros(len(left), np.int64), 1)[0]

    def merge_short(self, texts: list[str]) -> list[bytes]:
        """Packed ids of many stretches; each round merges the top of every one's agenda."""
        symbols = np.array([self.symbols[c] for text in texts for c in text], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        result, cost = self._pairs(symbols, owner, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(cost, starts), np.diff(starts, append=len(owner)))
            open_ = best < np.inf
            done.append((owner[~open_], symbols[~open_]))
            top = np.flatnonzero(open_ & (cost == best))
            top = top[np.diff(owner[top], prepend=-1) > 0]  # the leftmost of equals
            symbols[top] = result[top]
            open_[top + 1] = False  # merged into its left neighbour
            place = np.cumsum(open_) - 1
            symbols, owner, result, cost, top = symbols[open_], owner[open_], result[open_], cost[open_], place[top]
            changed = np.concatenate([top, top[top > 0] - 1])
            result[changed], cost[changed] = self._pairs(symbols, owner, changed)
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        return self._spell(symbols[order], owner[order], len(texts))

    def _spell(self, symbols: np.ndarray, owner: np.ndarray, texts: int) -> list[bytes]:
        """Packed ids of each text, from the symbols left of it."""
        if len(self.sizes) < len(self.spellings):  # new characters
            self.sizes = np.array([len(x) for x in self.spellings])
            self.flat = np.array([i for x in self.spellings for i in x], "<u4")
            self.starts = np.cumsum(self.sizes) - self.sizes
        counts = self.sizes[symbols]
        ends = np.cumsum(counts)
        flat = self.flat[np.repeat(self.starts[symbols] - ends + counts, counts) + np.arange(counts.sum())].tobytes()
        bounds = (4 * np.cumsum(np.bincount(owner, counts, texts).astype(np.int64))).tolist()
        return [flat[a:b] for a, b in zip([0, *bounds], bounds, strict=False)]

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the pairs that start at positions ``at`` merge into, and its cost (infinite: no piece)."""
        right = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[right]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        fits = (self.keys[found] == key) & (owner[at] == owner[right]) & (right > at)
        return self.results[found], np.where(fits, self.cost[self.results[found]], np.inf)

    def learn(self, new: list[str]) -> None:
        """Encode new stretches and compare the result with the library's."""
        for c in set().union(*new) - self.symbols.keys():  # characters that no piece has
            self.symbols[c] = len(self.spellings)
            self.spellings.append([self.bytes.get(b, self.library.unk_id()) for b in c.encode()])
        new.sort(key=len)
        short = bisect_right(new, LONG, key=len)
        found = [*self.merge_short(new[:short]), *map(self.merge_long, new[short:])]
        theirs = self.library.encode("\n" + "\n".join(new))[1:]
        feed = pack("<I", self.spellings[self.symbols["\n"]][0])
        if new and np.array(theirs, "<u4").tobytes() != b"".join(feed + x for x in found):
            raise ValueError("the sentencepiece library encodes a text of this batch otherwise")
        self.known.update(zip(new, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, with the begin and end ids."""
        begin, end = pack("<I", self.library.bos_id()), pack("<I", self.library.eos_id())
        out = []
        for start in range(0, len(texts), TEXTS):
            split = [self.stretches.findall((" " + x).replace(" ", SPACE)) if x else [] for x in texts[start : start + TEXTS]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.learn([x for x in set().union(*split) if x not in self.known])
            out += [b"".join([begin, *map(self.known.__getitem__, x), end]) for x in split]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; the space that encoding puts in front goes."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace").removeprefix(" ")


def default_model() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed, see ``PieceCodec.encode``) and ``decoded`` in place of ``text``.

    ``model`` is the path of a SentencePiece model file on the driver.
    """
    proto = Path(model).read_bytes()  # about half a megabyte

    def prepare() -> Callable[[list[bytes]], list[tuple]]:
        codec = PieceCodec(proto)
        return lambda texts: [(ids, codec.decode(ids)) for ids in codec.encode([x.decode() for x in texts])]

    return map_texts(docs, prepare, "token_ids binary, decoded string", keep_text=False)


def document_pieces(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    model = model or default_model()
    coded = encode_and_decode(read_table(spark, base, "documents").select("doc_id", "text"), model)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
