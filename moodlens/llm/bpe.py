"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut into pieces as the usual byte-level split pattern does (an optional
space with letters, digits or symbols; English contractions; runs of white
space), but without running a regular expression: every character becomes a
symbol, every symbol a function from one state of a small automaton to the next,
and an associative scan composes these functions over the whole batch at once.
Each piece is then merged by the vocabulary's ranks once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import ship_package

# Characters handled at once, and pieces remembered by a worker at most.
CHUNK_CHARS = 1_000_000
MEMORY_PIECES = 600_000

# Character classes.
SPACE, WHITE, LETTER, NUMBER, OTHER, END = range(6)
# Symbols: a letter, a number, another character, an apostrophe before a
# contraction of one or two letters, white space that more white space or the
# end follows, a space and other white space before a word, and a text's end.
L, N, O, Q1, Q2, RUN, JOIN, LONE, STOP = range(9)
# States: nothing open; open letters, numbers, others or white space; a space
# that joins what follows; one or two letters of a contraction to come.
CLOSED, LETTERS, NUMBERS, OTHERS, WHITES, PREFIX, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a piece starts at this symbol."""
    if symbol == L and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (L, N, O, Q1, Q2):
        kind = {L: LETTERS, N: NUMBERS}.get(symbol, OTHERS)
        if state in (kind, PREFIX):
            return kind, False
        return {Q1: ONE_LEFT, Q2: TWO_LEFT}.get(symbol, kind), True
    if symbol == RUN:
        return WHITES, state != WHITES
    return {JOIN: PREFIX, LONE: CLOSED, STOP: CLOSED}[symbol], True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbol sequences make: first ones, compositions, end states; starts."""
    functions = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
    first = list(functions)
    functions = list(dict.fromkeys([tuple(range(8)), *functions]))
    for f in functions:  # grows until closed under composition
        functions += [h for g in first if (h := tuple(g[s] for s in f)) not in functions]
    at = {f: i for i, f in enumerate(functions)}
    compose = np.array([[at[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)])
    return np.array([at[f] for f in first], np.uint8), compose, np.array(functions, np.uint8), starts


@cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", WHITE)):
        for m in regex.finditer(pattern, every):
            table[points[m.start()] : points[m.end() - 1] + 1] = kind
    table[0xD800:0xE000] = OTHER
    table[0x1C:0x20] = OTHER  # separators that only Python counts as white space
    table[0x20] = SPACE
    return table


def states_before(symbols: np.ndarray) -> np.ndarray:
    """State of the automaton before each symbol, by a blocked associative scan."""
    first, compose, ends, _ = _automaton()
    width = max(1, int(len(symbols) ** 0.5) // 4)
    rows = -(-len(symbols) // width)
    steps = np.zeros(rows * width, np.uint8)
    steps[: len(symbols)] = first[symbols]
    steps = np.ascontiguousarray(steps.reshape(rows, width).T)
    flat = compose.ravel()
    size = len(compose)
    for k in range(1, width):  # prefixes within all blocks at once
        steps[k] = flat[steps[k - 1].astype(np.intp) * size + steps[k]]
    enter = np.zeros(rows, np.uint8)
    state = CLOSED
    for r, whole in enumerate(steps[-1].tolist()):
        enter[r] = state
        state = ends[whole, state]
    after = ends.ravel()[steps.astype(np.uint16) * 8 + enter]
    return np.concatenate(([CLOSED], after.T.ravel()[: len(symbols) - 1])).astype(np.uint8)


def piece_starts(text: str, stops: np.ndarray) -> np.ndarray:
    """Starts of all pieces of a joined text; each text in it is closed by one character at ``stops``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _classes()[points]
    kinds[stops] = END
    after = np.append(kinds[1:], END)
    symbols = np.array([RUN, RUN, L, N, O, STOP], np.uint8)[kinds]
    words_next = (kinds <= WHITE) & (after >= LETTER) & (after <= OTHER)
    symbols[words_next] = np.where(kinds[words_next] == SPACE, JOIN, LONE)
    for i in np.flatnonzero(points[:-1] == ord("'")).tolist():
        follows = text[i + 1 : i + 3]
        if follows[:1] in ("s", "t", "m", "d"):
            symbols[i] = Q1
        elif follows in ("re", "ve", "ll"):
            symbols[i] = Q2
    return np.flatnonzero(_automaton()[3][states_before(symbols), symbols])


class Codec:
    """Encoder and decoder for one vocabulary of byte strings with ranks.

    Ids and ranks are the same numbers, as in the usual rank files.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.known: dict[str, bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every two tokens that make a third one, in an open hash table.
        self.base = max(self.tokens) + 1
        pairs = {
            ranks[t[:i]] * self.base + ranks[t[i:]]: r
            for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        keys, made = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        self.shift = np.uint64(63 - (4 * len(pairs) + 4).bit_length())
        self.keys = np.full(1 << 64 - int(self.shift), -1, np.int64)
        self.made = np.full(len(self.keys), self.base, np.int64)
        self.probes, at = 0, self._slot(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            put = self.keys[at] == keys  # of several for one place, the last is in it
            self.made[at[put]] = made[put]
            keys, made, at = keys[~put], made[~put], (at[~put] + 1) % len(self.keys)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of what each two tokens make, ``base`` if they make none."""
        keys = left * self.base + right
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.made[at], self.base)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) % len(self.keys)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.made[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out

    @classmethod
    def load(cls, lines: str) -> Codec:
        """From the text of a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def learn(self, pieces: Sequence[str]) -> None:
        """Merge new pieces by rank, all at once, and remember their packed ids.

        In every round each piece joins its adjacent pair of lowest rank, the
        first such pair if it occurs more than once.
        """
        data = [p.encode("utf-8", "replace") for p in pieces]
        short = [i for i, d in enumerate(data) if len(d) <= 100]
        for i in set(range(len(data))).difference(short):
            self.known[pieces[i]] = np.array(self._merge_long(data[i]), "<u4").tobytes()
        sizes = np.array([len(data[i]) for i in short], np.int64)
        ids = self.single[np.frombuffer(b"".join(data[i] for i in short), np.uint8)]
        owner = np.repeat(np.arange(len(short)), sizes)
        while len(ids):
            ranks = np.full(len(ids), self.base, np.int64)
            ranks[:-1] = self._pair_ranks(ids[:-1], ids[1:])
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            ranks[firsts[1:] - 1] = self.base  # the last token of a piece has no partner
            lowest = np.minimum.reduceat(ranks, firsts)
            counts = np.diff(firsts, append=len(ids))
            done = np.repeat(lowest == self.base, counts)
            if done.any():
                packed = ids[done].astype("<u4").tobytes()
                ended = lowest == self.base
                ends = np.cumsum(counts[ended]) * 4
                for i, a, b in zip(owner[firsts[ended]].tolist(), (ends - counts[ended] * 4).tolist(), ends.tolist()):
                    self.known[pieces[short[i]]] = packed[a:b]
                ids, owner, ranks, lowest, counts = (
                    ids[~done], owner[~done], ranks[~done], lowest[~ended], counts[~ended]
                )
                if not len(ids):
                    break
            same = np.flatnonzero(ranks == np.repeat(lowest, counts))
            at = same[np.diff(owner[same], prepend=-1) != 0]
            ids[at] = ranks[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, owner = ids[keep], owner[keep]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same for one long piece, with a heap and linked neighbours."""
        parts, rank = [data[i : i + 1] for i in range(len(data))], self.ranks.get
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, 2) for i in range(n - 1) if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != size:
                continue  # one side has grown or gone since
            parts[i] += parts[j]
            parts[j] = b""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n:
                    both = parts[a] + parts[after[a]]
                    if (r := rank(both)) is not None:
                        heapq.heappush(heap, (r, a, len(both)))
        return [self.ranks[p] for p in parts if p]

    def encode_batch(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and where each of its pieces starts in it; null counts as empty."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1]) + 1
            if size >= CHUNK_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, group: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        joined = "\n".join(group) + "\n"
        stops = np.cumsum([len(t) + 1 for t in group]) - 1
        starts = piece_starts(joined, stops)
        cuts = starts.tolist()
        pieces = list(map(joined.__getitem__, map(slice, cuts, cuts[1:])))
        if len(self.known) > MEMORY_PIECES:
            self.known.clear()
        packed = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(packed) if ids is None]
        if new:
            self.learn(list({pieces[i] for i in new}))
            for i in new:
                packed[i] = self.known[pieces[i]]
        begin, offset = 0, 0
        for cut, stop in zip(np.searchsorted(starts, stops).tolist(), stops.tolist(), strict=True):
            yield np.frombuffer(b"".join(packed[begin:cut]), "<u4"), starts[begin:cut] - offset
            begin, offset = cut + 1, stop + 1

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_CODECS: dict[str, Codec] = {}


def rank_file(documents: DataFrame, path: str) -> str:
    """Send the rank file to all executors and return its name there."""
    documents.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def codec(name: str) -> Codec:
    """The codec of a rank file sent by ``rank_file``, once per worker."""
    from pyspark import SparkFiles

    if name not in _CODECS:
        with open(SparkFiles.get(name)) as f:
            _CODECS[name] = Codec.load(f.read())
    return _CODECS[name]


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; return counts and digests of both.

    Reads ``doc_id`` and ``text`` only.  One row per row: ``n_tokens``,
    ``ids_sha256`` of the decimal ids joined by spaces, ``decoded_sha256`` of the
    decoded bytes, and ``n_pieces``.  A null text counts as empty; an empty
    table gives no rows.
    """
    ship_package(documents.sparkSession)
    name = rank_file(documents, ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(name)
        decimal = {i: b"%d" % i for i in coder.tokens}
        for batch in batches:
            rows = [
                (
                    len(ids),
                    hashlib.sha256(b" ".join(map(decimal.__getitem__, ids))).hexdigest(),
                    hashlib.sha256(coder.decode(ids)).hexdigest(),
                    len(pieces),
                )
                for ids, pieces in ((i.tolist(), p) for i, p in coder.encode_batch(batch["text"].tolist()))
            ]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_pieces"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_pieces long"
    )
