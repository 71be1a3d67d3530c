"""Removal of passages that repeat across documents, by a distributed merge sort of suffixes.

A byte is removed when it lies in a string of ``length`` bytes that also starts earlier in the
corpus. Sorting all suffixes would move many times the text, so a suffix is taken only where a
seed, a short string, has the lowest hash among those of a window of ``length`` bytes. Equal
windows have their seed at the same place, and each window belongs to one seed.

1. A fixed-size table of bits records the seeds that occur at least twice.
2. Each task sorts the suffixes at such seeds and sends runs to ranges of the alphabet. A run is
   front-coded: a suffix is stored without the part it shares with the one before.
3. Each range merges its runs with a loser tree that knows how much every suffix shares with the
   last one taken, and compares only what follows. Suffixes with the same seed come out together;
   among their windows, all but the earliest of equals are marked.

A seed at the edge of a passage that very many documents share has a different string around it in
each of them. Where a seed occurs more than ``CROWD`` times, its windows are therefore dealt by
their own hashes, after each task has left out those of which it holds an earlier one.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bloom import split_rows
from quarry.llm.groups import release_memory, sorted_groups, whole_groups
from quarry.llm.tables import keyed, staged

SEED = 32
SEGMENT = 1 << 18
CELL_BITS = (20, 29)
RANGES = 64
RUN_BYTES = 24 << 20
SEEDS_AT_ONCE = 500_000
WINDOWS_AT_ONCE = 1 << 19
CROWD = 1 << 13
CROWD_PER_PART = 1 << 14

_random = np.random.default_rng(8)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Hasher:
    """64-bit hashes of all strings of one length within a text."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        while len(self.up) <= len(data):
            step = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(BASE, step, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(INVERSE, step, 1 << 64))])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=sums[1:])
        found = (sums[length:] - sums[:-length]) * self.down[: len(data) - length + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found


def lowest_in_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the place of the lowest, the first of equals."""
    n = len(hashes)
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = keys
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def seeds(
    data: np.ndarray, length: int, hasher: Hasher
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each seed's place and hash, and the first and last start of the windows it stands for."""
    for start in range(0, len(data) - length + 1, SEGMENT):
        part = data[start : start + SEGMENT + length - 1]
        hashes = hasher.hashes(part, SEED)
        places = lowest_in_window(hashes, length - SEED + 1)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(places)) - 1
        chosen = places[first]
        yield chosen + start, hashes[chosen], first + start, last + start


def cells_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The seeds' cells in a table of ``2 ** bits``.

    Seeds have the lowest hashes of their windows. They are spread before the leading bits are
    taken, or most would share the first few cells.
    """
    return (hashes * np.uint64(BASE)) >> np.uint64(64 - bits)


def shared_length(one: bytes, other: bytes, known: int) -> int:
    """The length of the common prefix, of which ``known`` bytes are known to be equal."""
    low, high = known, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_runs(
    runs: list[tuple[list[bytes], list[int]]],
) -> Iterator[tuple[int, int, int]]:
    """Merge sorted strings; yields run, index, and the length shared with the one before.

    Each run has its strings and the length that each shares with its predecessor. Every node of
    the loser tree keeps the string that lost there and how much it shares with its winner. Of
    two strings measured against the same third, the one that shares more comes first, and only
    when both share equally much are their next bytes compared.
    """
    size = 1
    while size < len(runs):
        size *= 2
    index = [0] * size
    losers: list[tuple[int, int]] = [(-1, 0)] * size

    def play(one: tuple[int, int], other: tuple[int, int]) -> tuple[tuple, tuple]:
        a, b = one[0], other[0]
        if a < 0 or b < 0:
            return (one, other) if b < 0 else (other, one)
        if one[1] != other[1]:
            return (one, other) if one[1] > other[1] else (other, one)
        x, y = runs[a][0][index[a]], runs[b][0][index[b]]
        common = shared_length(x, y, one[1])
        if (x[common:], a) <= (y[common:], b):
            return one, (b, common)
        return other, (a, common)

    level = [(i if i < len(runs) and runs[i][0] else -1, 0) for i in range(size)]
    at = size
    while len(level) > 1:
        at //= 2
        winners = []
        for i in range(at):
            winner, losers[at + i] = play(level[2 * i], level[2 * i + 1])
            winners.append(winner)
        level = winners
    run, common = level[0]
    while run >= 0:
        yield run, index[run], common
        index[run] += 1
        strings, shares = runs[run]
        best = (run, shares[index[run]]) if index[run] < len(strings) else (-1, 0)
        node = (size + run) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
        run, common = best


def front_code(strings: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Shared lengths, what follows them, joined, and the lengths of these rests."""
    shares, rests, before = [], [], b""
    for string in strings:
        common = shared_length(before, string, 0)
        shares.append(common)
        rests.append(string[common:])
        before = string
    return shares, b"".join(rests), [len(rest) for rest in rests]


def front_decode(shares: list[int], joined: bytes, lengths: list[int]) -> list[bytes]:
    strings, before, at = [], b"", 0
    for common, length in zip(shares, lengths, strict=True):
        before = before[:common] + joined[at : at + length]
        strings.append(before)
        at += length
    return strings


class Run:
    """Suffixes at repeated seeds with the windows around them, gathered by one task."""

    def __init__(self, splitters: list[bytes]) -> None:
        self.splitters = splitters
        self.items: list[tuple] = []
        self.size = 0

    def add(self, suffix: bytes, before: bytes, doc: int, row: int, start: int) -> None:
        self.items.append((suffix, before, doc, row, start))
        self.size += len(suffix) + len(before) + 200

    def rows(self) -> Iterator[tuple[int, bytes]]:
        """One front-coded run per range. Of items with equal bytes only the earliest is sent;
        the windows of the others are known to be repeated and go along as finished spans."""
        self.items.sort()
        parts: dict[int, tuple[list, list]] = {}
        previous = None
        for item in self.items:
            range_ = bisect_right(self.splitters, item[0][:SEED])
            kept, done = parts.setdefault(range_, ([], []))
            if previous is not None and item[:2] == previous[:2]:
                doc, row, start = item[2:]
                done.append((doc, row, start, start + len(item[0]) + len(item[1])))
            else:
                kept.append(item)
                previous = item
        self.items, self.size = [], 0
        for range_, (kept, done) in parts.items():
            suffixes, befores, docs, rows, starts = zip(*kept, strict=True) if kept else [()] * 5
            shares, joined, lengths = front_code(list(suffixes))
            run = (
                np.array(shares, np.uint8).tobytes(),
                joined,
                np.array(lengths, np.uint8).tobytes(),
                b"".join(befores),
                np.array([len(b) for b in befores], np.uint8).tobytes(),
                np.array([docs, rows, starts], np.int64).tobytes(),
                np.array(done, np.int64).tobytes(),
            )
            yield range_, zstandard.compress(pickle.dumps(run), 3)


def hash_order(hashes: np.ndarray) -> np.ndarray:
    """The stable order of ``hashes``.

    Sorting the leading bits with the place in the low ones is faster. It is wrong only if two
    different hashes share those leading bits, which is looked up.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(int)
    found = hashes[order]
    if np.any((found[1:] != found[:-1]) & ((found[1:] ^ found[:-1]) <= low)):
        return np.argsort(hashes, kind="stable")
    return order


def repeated_windows(
    strings: list[bytes],
    places: np.ndarray,
    length: int,
    hasher: Hasher,
    others: list[np.ndarray] | None = None,
) -> np.ndarray:
    """Spans ``doc, row, start, end`` of windows that also start earlier.

    ``places`` has each string's ``doc, row, start``. The ``hash, doc, row, start`` of all other
    windows are added to ``others``.
    """
    order = np.lexsort((places[:, 2], places[:, 1], places[:, 0]))
    sizes = np.array([len(strings[i]) for i in order])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join([strings[i] for i in order]), np.uint8)
    owner = np.repeat(np.arange(len(order)), sizes)[: len(data) - length + 1]
    inside = np.arange(len(owner)) + length <= ends[owner]
    window = np.flatnonzero(inside)
    hashes = hasher.hashes(data, length)[window]
    by_hash = hash_order(hashes)
    again = np.zeros(len(window), bool)
    again[by_hash[1:]] = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
    hit = window[again]
    if others is not None:
        alone = window[~again]
        item = owner[alone]
        doc, row, start = places[order[item]].T
        start = start + alone - (ends - sizes)[item]
        others.append(np.array([hashes[~again].view(np.int64), doc, row, start]))
    if not len(hit):
        return np.zeros((0, 4), np.int64)
    new = (np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit)) - 1
    item = owner[hit[first]]
    begin = ends[item] - sizes[item]
    offset = places[order[item], 2] - begin
    return np.column_stack([
        places[order[item], :2], hit[first] + offset, hit[last] + offset + length
    ])


class Crowd:
    """Strings around seeds that occur very often, gathered by one task."""

    def __init__(self, parts: int, length: int, hasher: Hasher) -> None:
        self.parts, self.length, self.hasher = parts, length, hasher
        self.first: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
        self.done: list[tuple] = []
        self.size = 0

    def add(self, suffix: bytes, before: bytes, doc: int, row: int, start: int) -> None:
        """Of equal strings only the earliest is kept; the others are finished spans."""
        place = (doc, row, start)
        known = self.first.setdefault((suffix, before), place)
        self.size += 200
        if known is place:
            self.size += len(suffix) + len(before) + 200
            return
        if place < known:
            self.first[suffix, before], place = place, known
        self.done.append((*place, place[2] + len(suffix) + len(before)))

    def rows(self) -> Iterator[tuple[int, bytes]]:
        """Windows without an earlier one in this task, dealt to negative ranges by their hash.

        Finished spans go along in equal shares.
        """
        items = sorted(self.first.items())
        done = np.array(self.done, np.int64).reshape(-1, 4)
        self.first, self.done, self.size = {}, [], 0
        strings = [before + suffix for (suffix, before), _ in items]
        places = np.array([place for _, place in items], np.int64)
        portion = np.cumsum([len(string) for string in strings]) // WINDOWS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(items)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if low == high:
                continue
            others: list[np.ndarray] = []
            spans = repeated_windows(
                strings[low:high], places[low:high], self.length, self.hasher, others
            )
            spans, done = np.concatenate([done, spans]), done[:0]
            part = others[0][0].view(np.uint64) % np.uint64(self.parts)
            order = np.argsort(part, kind="stable")
            numbers, starts = np.unique(part[order], return_index=True)
            windows = np.split(others[0][:, order], starts[1:], axis=1)
            shares = np.array_split(spans, len(numbers))
            for number, some, share in zip(numbers.tolist(), windows, shares, strict=True):
                packed = pickle.dumps((some.tobytes(), share.tobytes()))
                yield -1 - number, zstandard.compress(packed, 3)


def crowded_spans(runs: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Finished spans, and those of windows of which another task holds an earlier one."""
    windows = []
    for packed in runs:
        some, done = pickle.loads(zstandard.decompress(packed))
        windows.append(np.frombuffer(some, np.int64).reshape(4, -1))
        if done:
            yield np.frombuffer(done, np.int64).reshape(-1, 4)
    hashes, docs, rows, starts = np.concatenate(windows, axis=1)
    order = np.lexsort((starts, rows, docs, hashes))
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    yield np.column_stack([docs[again], rows[again], starts[again], starts[again] + length])


def merged_spans(runs: list[bytes], length: int, hasher: Hasher) -> Iterator[np.ndarray]:
    """Merge one range's runs and resolve all suffixes with the same seed together."""
    suffixes, befores, places = [], [], []
    for packed in runs:
        shares, joined, lengths, before, before_lengths, where, done = pickle.loads(
            zstandard.decompress(packed)
        )
        shares = list(shares)
        suffixes.append((front_decode(shares, joined, list(lengths)), shares))
        cuts = np.cumsum([0, *before_lengths]).tolist()
        befores.append([before[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        places.append(np.frombuffer(where, np.int64).reshape(3, -1).T)
        if done:
            yield np.frombuffer(done, np.int64).reshape(-1, 4)
    strings: list[bytes] = []
    where: list[np.ndarray] = []
    group, size = 0, 0

    def resolve(n: int) -> np.ndarray:
        return repeated_windows(strings[:n], np.array(where[:n]), length, hasher)

    for run, i, common in merge_runs(suffixes):
        if common < SEED:
            if size > WINDOWS_AT_ONCE:
                yield resolve(len(strings))
                strings, where, size = [], [], 0
            elif len(strings) - group == 1:
                size -= len(strings.pop())
                where.pop()
            group = len(strings)
        strings.append(befores[run][i] + suffixes[run][0][i])
        where.append(places[run][i])
        size += len(strings[-1])
    if strings:
        yield resolve(len(strings))


def repeated_seeds(texts: DataFrame, length: int) -> tuple[Broadcast, list[bytes], int]:
    """A table of bits for seeds that occur at least twice, and seeds that split the alphabet.

    The table grows with the text up to 64 MB. Beyond that more seeds share a bit, which costs
    time and changes no result. With it come the bits of seeds that occur more than ``CROWD``
    times; the last value is the number of parts to which their windows are dealt.
    """
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(CELL_BITS[0], (size // 3).bit_length()), CELL_BITS[1])
    width = (1 << bits) // RANGES

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting, samples, n = Hasher(), [], [], 0

        def flush() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            cuts = np.searchsorted(found, np.arange(1, RANGES) * width)
            rows = [
                (
                    i,
                    once[c == 1].tobytes(),
                    once[c > 1].tobytes(),
                    c[c > 1].astype(np.uint32).tobytes(),
                    b"".join(samples[i::RANGES][:8]),
                )
                for i, (once, c) in enumerate(
                    zip(np.split(found, cuts), np.split(counts, cuts), strict=True)
                )
            ]
            columns = zip(*rows, strict=True)
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["range", "once", "more", "times", "samples"],
            )

        for batch in batches:
            for value in batch.column(0):
                text = (value.as_py() or "").encode()
                for place, hashes, _, _ in seeds(np.frombuffer(text, np.uint8), length, hasher):
                    waiting.append(cells_of(hashes, bits).astype(np.uint32))
                    n += len(hashes)
                    if len(samples) < 8 * RANGES:
                        at = int(place[len(place) // 2])
                        samples.append(text[at : at + SEED])
                if n > SEEDS_AT_ONCE:
                    yield flush()
                    waiting, samples, n = [], [], 0
        if n:
            yield flush()
        release_memory()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "range"):
            range_ = group.column("range")[0].as_py()
            counts = np.zeros(width, np.uint32)
            for once, more, times in zip(
                *(group.column(name) for name in ("once", "more", "times")), strict=True
            ):
                counts[np.frombuffer(once.as_py(), np.uint32) - np.uint32(range_ * width)] += 1
                many = np.frombuffer(more.as_py(), np.uint32) - np.uint32(range_ * width)
                counts[many] += np.frombuffer(times.as_py(), np.uint32)
            sample = b"".join(group.column("samples").to_pylist()[:64])[: 64 * SEED]
            crowded = np.flatnonzero(counts > CROWD)
            row = (
                range_,
                np.packbits(counts > 1).tobytes(),
                sample,
                (crowded + range_ * width).tobytes(),
                int(counts[crowded].sum(dtype=np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([value]) for value in row],
                ["range", "bits", "samples", "crowded", "crowd"],
            )

    found = texts.select("text").mapInArrow(
        cells, "range int, once binary, more binary, times binary, samples binary"
    )
    rows = (
        sorted_groups(found, "range")
        .mapInArrow(
            repeated,
            "range bigint, bits binary, samples binary, crowded binary, crowd bigint",
        )
        .collect()
    )
    table = np.zeros((RANGES, width // 8), np.uint8)
    sample = []
    for row in rows:
        table[row["range"]] = np.frombuffer(row["bits"], np.uint8)
        data = row["samples"]
        sample += [bytes(data[i : i + SEED]) for i in range(0, len(data), SEED)]
    sample.sort()
    parts = max(4, min(4096, size // (8 << 20)))
    splitters = sorted({sample[i * len(sample) // parts] for i in range(1, parts)} if sample else [])
    crowded = np.sort(np.frombuffer(b"".join(row["crowded"] for row in rows), np.int64))
    crowded = np.append(crowded, np.iinfo(np.int64).max)
    crowd_parts = 1 + sum(row["crowd"] for row in rows) // CROWD_PER_PART
    shared = texts.sparkSession.sparkContext.broadcast((table.ravel(), bits, crowded))
    return shared, splitters, crowd_parts


def suffix_runs(texts: DataFrame, length: int) -> DataFrame:
    """``range, run``: packed suffixes at repeated seeds; windows of crowded seeds below 0."""
    shared, splitters, crowd_parts = repeated_seeds(texts, length)

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits, crowded = shared.value
        hasher, run = Hasher(), Run(splitters)
        crowd = Crowd(crowd_parts, length, hasher)

        def flush() -> Iterator[pa.RecordBatch]:
            for range_, packed in chain(run.rows(), crowd.rows()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([range_], pa.int32()), pa.array([packed], pa.binary())],
                    ["range", "run"],
                )

        for batch in batches:
            for doc, row, value in zip(*batch.columns, strict=True):
                doc, row = doc.as_py(), row.as_py()
                text = (value.as_py() or "").encode()
                for place, hashes, first, last in seeds(
                    np.frombuffer(text, np.uint8), length, hasher
                ):
                    cell = cells_of(hashes, bits).astype(np.int64)
                    hit = np.flatnonzero((table[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1)
                    often = crowded[np.searchsorted(crowded, cell[hit])] == cell[hit]
                    for at, low, high, is_crowded in zip(
                        *(column.tolist() for column in (place[hit], first[hit], last[hit], often)),
                        strict=True,
                    ):
                        gathered = crowd if is_crowded else run
                        gathered.add(text[at : high + length], text[low:at], doc, row, low)
                    if run.size + crowd.size > RUN_BYTES:
                        yield from flush()
        yield from flush()
        release_memory()

    return texts.select("doc", "row", "text").mapInArrow(sorted_runs, "range int, run binary")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``doc, row, start, end``: spans of bytes to remove; they may overlap.

    ``texts`` holds ``doc, row, text``.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for group in whole_groups(batches, "range"):
            runs = group.column("run").to_pylist()
            is_crowded = group.column("range")[0].as_py() < 0
            for spans in (
                crowded_spans(runs, length) if is_crowded else merged_spans(runs, length, hasher)
            ):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(column)) for column in spans.T],
                    ["doc", "row", "start", "end"],
                )
        release_memory()

    return sorted_groups(suffix_runs(texts, length), "range").mapInArrow(
        merged, "doc bigint, row bigint, start bigint, end bigint"
    )


def cut(text: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int]:
    """What is left of ``text`` without the spans, and the number of separate removed runs."""
    kept, at, runs = [], 0, 0
    reached = -1
    for start, end in sorted(zip(starts, ends, strict=True)):
        if start > reached:
            runs += 1
            kept.append(text[at:start])
        reached = max(reached, end)
        at = reached
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100
) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``repeats``.

    ``kept`` holds the UTF-8 bytes of the text without those that lie in a string of ``length``
    bytes which also starts earlier: in a row with a smaller id, or earlier in the same text.
    Strings are judged on the input, and never cross rows. ``n_removed`` counts the removed
    bytes and ``n_spans`` the separate runs of them. Null text counts as empty. Rows that repeat
    an id are ordered by their place in the files. A column named ``repeats`` is replaced.
    """
    if not SEED < length <= 200:
        raise ValueError(f"length must be above {SEED} and at most 200")
    columns = [c for c in docs.columns if c != "repeats"]
    docs, doc, row = keyed(docs, id_column)
    rows = docs.select(doc.alias("doc"), row.alias("row"), F.struct(*columns).alias("data"))
    text = F.col("data").getField(text_column).cast("string")
    spans = staged(
        repeated_spans(rows.select("doc", "row", text.alias("text")), length), "repeated-spans"
    )
    by_row = spans.groupBy("doc", "row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    kind = "struct<kept:binary,n_removed:bigint,n_spans:bigint>"

    def remove(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, starts, ends in batches:
            kept, removed, runs = [], [], []
            for value, start, end in zip(texts, starts, ends, strict=True):
                whole = (value.as_py() or "").encode()
                left, n = cut(whole, start.as_py() or [], end.as_py() or [])
                kept.append(left)
                removed.append(len(whole) - len(left))
                runs.append(n)
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["kept", "n_removed", "n_spans"],
            )

    touched, whole = split_rows(rows, spans.select("doc", "row").distinct(), "doc", "row")
    joined = touched.join(by_row, ["doc", "row"], "left").unionByName(
        whole, allowMissingColumns=True
    )
    found = F.arrow_udf(remove, kind)(text, F.col("starts"), F.col("ends"))
    return joined.select("data", found.alias("repeats")).select("data.*", "repeats")


def readable(kept: Column) -> Column:
    """Text from ``kept`` bytes; characters of which a part was removed are left out."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [(value.as_py() or b"").decode("utf-8", "ignore") for value in batch]
            yield pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")(kept)
