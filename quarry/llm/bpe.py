"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The BPE tokens of a string have a local property: a sequence of tokens is the encoding of its
text exactly if every two neighbours are the encoding of their own joined text. The encoding of
each prefix therefore ends in one token that is found from the tokens ending at earlier places.
The transducer reads bytes, keeps the few places from which a longer token may still start, and
emits the tokens that all of those places share. Its states are made when text leads to them again
and then kept, so that common text runs through a table and the ends of rare words fill no memory.
"""

from __future__ import annotations

import codecs
import gc
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.llm.vocabulary import SPLIT_PATTERN, share_ranks

KEPT_PIECES = 500_000
KEPT_STATES = 200_000
SHORT_TAIL = 16
CHUNK = 100_000
SYMBOLS = [bytes([byte]) for byte in range(256)]


def merge(text: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The definition of BPE: join the neighbours of lowest rank until none can be joined."""
    parts = [text[i : i + 1] for i in range(len(text))]
    while len(parts) > 1:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
        if rank == 1 << 60:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _parts_of(text: bytes) -> set[bytes]:
    return {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)}


class State:
    """What is read but not yet emitted.

    ``before`` is the last emitted token. ``places`` are the places where a longer token may
    still start, the earliest first: the bytes read since, and the tokens between ``before`` and
    the place. ``moves`` leads from a byte to the next state and the packed ids emitted on the
    way, or to None if the byte was met only once.
    """

    __slots__ = ("before", "places", "moves", "rest")

    def __init__(self, before: bytes, places: tuple[tuple[bytes, tuple[bytes, ...]], ...]) -> None:
        self.before, self.places = before, places
        self.moves: dict[int, tuple[State, bytes] | None] = {}
        self.rest: bytes | None = None


def shared_start(paths: list[tuple[bytes, ...]]) -> int:
    """How many tokens all of ``paths`` have in common at their start."""
    n = 0
    for low, high in zip(min(paths), max(paths), strict=False):  # all others lie between
        if low != high:
            break
        n += 1
    return n


class Transducer:
    """Encodes one piece of text after another; the results equal :func:`merge`."""

    def __init__(self, ranks: dict[bytes, int], kept_states: int = KEPT_STATES) -> None:
        self.ranks = ranks
        self.kept_states = kept_states
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.states: dict[tuple[bytes, bytes], State] = {}
        self.forget()

    def forget(self) -> None:
        """Start with an empty table of states.

        States lead to one another in circles; without their moves they are freed at once.
        """
        for state in self.states.values():
            state.moves.clear()
        self.start = State(b"", ((b"", ()),))
        self.states = {(b"", b""): self.start}
        self.neighbours.clear()

    def split(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge made ``token``."""
        if token not in self.halves:
            earlier = {t: r for t in _parts_of(token) if (r := self.ranks.get(t)) is not None}
            earlier.pop(token, None)
            left, right = merge(token, earlier)
            self.halves[token] = (left, right)
        return self.halves[token]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the edge between two tokens stays when their joined text is encoded.

        Merges are undone from the latest to the earliest on both sides of the edge. The edge
        would be gone if, at some time, the tokens touching it could be merged before the merge
        just undone; of equal ranks the merge further left comes first.
        """
        ranks, limit = self.ranks, 1 << 60
        while True:
            joined = ranks.get(left + right)
            if joined is not None and joined < limit:
                return False
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                limit = ranks[left]
                left = self.split(left)[1]
            elif len(right) > 1:
                limit = ranks[right] + 1
                right = self.split(right)[0]
            else:
                return True

    def advance(
        self, before: bytes, places: Iterable[tuple[bytes, tuple[bytes, ...]]], byte: int
    ) -> list[tuple[bytes, tuple[bytes, ...]]]:
        """The places after reading ``byte``; the last one is where the read text ends."""
        after, tokens, symbol = [], None, SYMBOLS[byte]
        ranks, openings, neighbours = self.ranks, self.openings, self.neighbours
        for opened, path in places:
            text = opened + symbol
            if tokens is None and text in ranks:
                left = path[-1] if path else before
                follows = neighbours.get((left, text)) if left else True
                if follows is None:
                    follows = neighbours[left, text] = self.may_follow(left, text)
                if follows:
                    tokens = (*path, text)
            if text in openings:
                after.append((text, path))
        after.append((b"", tokens))
        return after

    def finish(self, state: State, tail: bytes) -> bytes:
        """The ids from ``state`` to the end of a piece, without making states."""
        places = state.places
        for byte in tail:
            places = self.advance(state.before, places, byte)
        return b"".join([self.packed[token] for token in places[-1][1]])

    def step(self, state: State, byte: int) -> tuple[State, bytes]:
        """Make the move from ``state`` over ``byte``."""
        places = self.advance(state.before, state.places, byte)
        tokens = places[-1][1]
        if len(places) == 1:
            n = len(tokens)
        elif not places[0][1]:
            n = 0
        else:
            n = shared_start([path for _, path in places])
        before, out = state.before, b""
        if n:
            before = tokens[n - 1]
            out = b"".join([self.packed[token] for token in tokens[:n]])
            places = [(text, path[n:]) for text, path in places]
        opened, path = places[0]
        key = (before, b"".join(path) + opened if path else opened)
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = State(before, tuple(places))
        move = state.moves[byte] = (target, out)
        return move

    def encode(self, piece: bytes) -> bytes:
        """The ids of ``piece`` as little-endian unsigned 32-bit integers."""
        whole = self.packed.get(piece)
        if whole is not None:
            return whole
        if len(self.states) > self.kept_states:
            self.forget()
        state, out = self.start, []
        for at, byte in enumerate(piece):
            move = state.moves.get(byte)
            if move is None:
                if byte not in state.moves and len(piece) - at <= SHORT_TAIL:
                    state.moves[byte] = None
                    out.append(self.finish(state, piece[at:]))
                    return b"".join(out)
                move = self.step(state, byte)
            state, ids = move
            if ids:
                out.append(ids)
        if state.rest is None:
            state.rest = b"".join([self.packed[token] for token in state.places[-1][1]])
        out.append(state.rest)
        return b"".join(out)


class Pieces(dict):
    """Packed ids by piece of text; forgets all when full."""

    def __init__(self, transducer: Transducer, kept: int = KEPT_PIECES) -> None:
        self.transducer, self.kept = transducer, kept

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        if len(piece) <= 40:
            if len(self) >= self.kept:
                self.clear()
            self[piece] = ids
        return ids


def encode_text(text: str, pieces: Pieces, pattern: regex.Pattern) -> bytes:
    """The packed ids of a whole text, each match of ``pattern`` encoded separately."""
    if len(text) <= 10 * CHUNK:
        return b"".join(map(pieces.__getitem__, pattern.findall(text)))
    found, out = (m.group() for m in pattern.finditer(text)), []
    while part := b"".join(map(pieces.__getitem__, islice(found, CHUNK))):
        out.append(part)
    return b"".join(out)


def decode_stream(chunks: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text for ids that arrive in chunks; a character cut by a chunk's end waits for the next.

    The state machine is an incremental UTF-8 decoder. Bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield decoder.decode(b"", True)


def bpe_encode(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """The token ids of ``text`` as packed little-endian unsigned 32-bit integers.

    Null and empty text give no ids. Special tokens' strings are ordinary text.
    """
    shared = share_ranks(spark, vocabulary)

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer, pattern = Transducer(shared.value), regex.compile(SPLIT_PATTERN)
        pieces = Pieces(transducer)
        gc.disable()  # it would walk through the many small objects of the tables again and again
        try:
            for batch in texts:
                ids = [encode_text(value.as_py() or "", pieces, pattern) for value in batch]
                yield pa.array(ids, pa.binary())
        finally:
            transducer.forget()
            gc.enable()

    return F.arrow_udf(encode, "binary")(text)


def bpe_decode(spark: SparkSession, ids: Column, vocabulary: str | None = None) -> Column:
    """The text of packed token ids; null for null."""
    shared = share_ranks(spark, vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        for batch in batches:
            texts = []
            for value in batch:
                if not value.is_valid:
                    texts.append(None)
                    continue
                packed = np.frombuffer(value.as_py(), "<u4")
                chunks = (packed[i : i + CHUNK] for i in range(0, len(packed), CHUNK))
                texts.append("".join(decode_stream(chunks, tokens)))
            yield pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")(ids)
