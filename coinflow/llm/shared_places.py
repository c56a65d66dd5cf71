"""Places of hashes that more than one document has.

Most hashes of a corpus stand in one document only, so a shuffled row for each
would be mostly in vain.  Instead every task packs the hashes of some documents
into a few rows: 42 bits of each, and a number for its place.  What
two documents have is picked out by range of hashes, and goes back to the
documents it came from.  Only that becomes rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: A hash is known by its upper 42 bits; the first ten of these are its range.
CODE_SHIFT, RANGES = np.uint64(22), 1 << 10
#: About as many hashes are packed together.
GROUP_HASHES = 1 << 20

Found = Iterator[tuple[np.ndarray, ...]]


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def _values(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows, and how many each row has."""
    parts = [np.frombuffer(v.as_buffer(), kind) for v in column]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def _runs(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ascending codes begin a run of equal ones, and which have several owners; these ascend in a run."""
    new = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
    start = np.flatnonzero(new)
    end = np.append(start, len(codes))[1:] - 1
    return new, np.repeat(owner[start] != owner[end], end - start + 1)


def _gathered(found: Found) -> Found:
    """The same in larger arrays."""
    parts, size = [], 0
    for part in found:
        parts.append(part)
        size += len(part[0])
        if size >= GROUP_HASHES:
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*parts)))


def shared_places(docs: DataFrame, find: Callable[[pa.RecordBatch], Found], more: str | None = None) -> DataFrame:
    """``id``, ``x`` and ``seed`` for each place of a hash that documents of different ids, or rows, have.

    ``find`` takes a batch of ``docs``, whose first column is the id, and gives
    rows, word numbers and hashes in this order, and a second
    hash if ``more`` names a column for it.  ``seed`` is the upper part of the hash.
    """
    id_kind = docs.schema[0].dataType.simpleString()
    kind = np.dtype([("place", "<u4")] + ([("more", "<u8")] if more else []))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, x, hashes, *rest in _gathered(find(batch)):
                last = np.append(row[1:] != row[:-1], True)
                first = np.append(0, np.cumsum(x[last] + 1))
                owner = np.cumsum(np.append(0, last[:-1]))
                places = np.empty(len(x), kind)
                places["place"] = first[owner] + x
                if more:
                    places["more"] = rest[0]
                codes = hashes >> CODE_SHIFT
                order = np.argsort(codes, kind="stable")
                codes, places = codes[order], places[order]
                new, several = _runs(codes, owner[order])
                # What two of these documents have is settled; one place of it tells the others.
                ask = new | ~several
                bounds = np.searchsorted(codes[ask], np.arange(RANGES + 1, dtype=np.uint64) << np.uint64(32))
                settled = np.append(np.zeros(RANGES + 1, int), several.sum())
                ids = batch.column(0).take(pa.array(row[last]))
                rows = pa.RecordBatch.from_arrays([
                    pa.array(np.full(RANGES + 1, group)), pa.array(np.append(np.arange(RANGES), -1 - group % 997), pa.int32()),
                    _binary(codes[ask].astype(np.uint32), np.append(bounds, bounds[-1])),
                    pa.concat_arrays([_binary(places[ask], bounds), _binary(places[several], settled[-2:])]),
                    _binary(codes[several], settled),
                    pa.ListArray.from_arrays(pa.array(np.append(np.zeros(RANGES + 1), len(ids)), pa.int32()), ids),
                    _binary(first[:-1], np.append(np.zeros(RANGES + 1, int), len(ids)))],
                    ["group", "range", "codes", "places", "seeds", "ids", "first"])
                yield rows.filter(pa.array(np.append(np.diff(bounds) > 0, True)))
                group += 1

    def pick(table: pa.Table) -> pa.Table:
        number = table.column("range")[0].as_py()
        columns = ["group", "places", "seeds", "ids", "first"]
        if number < 0:
            return table.select(columns)
        codes, sizes = _values(table.column("codes"), np.dtype("<u4"))
        places, _ = _values(table.column("places"), kind)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(codes, kind="stable")
        _, several = _runs(codes[order], owner[order])
        chosen = np.sort(order[several])
        bounds = np.searchsorted(owner[chosen], np.arange(len(sizes) + 1))
        seeds = codes[chosen].astype(np.uint64) | np.uint64(number << 32)
        out = pa.table([table.column("group"), _binary(places[chosen], bounds), _binary(seeds, bounds), table.column("ids"), table.column("first")], columns)
        return out.filter(pa.array(np.diff(bounds) > 0))

    def place(table: pa.Table) -> pa.Table:
        places, _ = _values(table.column("places"), kind)
        seeds, _ = _values(table.column("seeds"), np.dtype("<u8"))
        first, _ = _values(table.column("first"), np.dtype("<i8"))
        ids = pa.concat_arrays([c.flatten() for c in table.column("ids").chunks])
        at, once = np.unique(places["place"].astype(np.int64), return_index=True)
        doc = np.searchsorted(first, at, "right") - 1
        out = [ids.take(pa.array(doc)), pa.array((at - first[doc]).astype(np.int32)), pa.array(seeds[once].view(np.int64))]
        return pa.table(out + ([pa.array(places["more"][once].view(np.int64))] if more else []), ["id", "x", "seed", *([more] if more else [])])

    packed = f"places binary, seeds binary, ids array<{id_kind}>, first binary"
    return (docs.mapInArrow(pack, f"group long, range int, codes binary, {packed}")
            .groupBy("range").applyInArrow(pick, f"group long, {packed}")
            .groupBy("group").applyInArrow(place, f"id {id_kind}, x int, seed long" + (f", {more} long" if more else "")))
