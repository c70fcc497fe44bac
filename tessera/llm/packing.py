"""Packing tokenised documents into fixed-length training sequences.

Pieces are dealt at random into groups of some ten thousand, and each group is packed by itself: a
best-fit start, then a local search over the sequences that still have room. It moves a piece to a
fuller sequence, or exchanges one or two pieces for a longer one, whenever that raises the sum of
squared fills; sequences that become empty are dropped. A group loses at most part of one sequence, so
grouping costs next to nothing while groups run in parallel and fit in memory.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_ID = 0
#: This text is never split. Its id follows those of the vocabulary.
WHOLE = "<|endoftext|>"
#: How the vocabulary's texts are split before merging (from the vocabulary's own description).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={WHOLE: len(ranks)})


@cache
def _thorough(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str, path: str) -> list[int]:
    """The ids of ``text`` by the vocabulary file ``path``.

    The fast encoder gives up on white space of about a million characters. Such texts take the same
    vocabulary's ``.json`` file beside it, which gives equal ids at a seventh of the speed.
    """
    try:
        return _encoding(path).encode(text, allowed_special="all")
    except ValueError:
        return _thorough(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
                 vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenise every text, close it with ``END_ID`` and cut it to pieces of at most ``capacity``.

    Returns ``id_column``, ``piece`` (int, from 0), ``start``, ``length`` and ``ids_crc32`` (long; the
    checksum of the ids as little-endian 32-bit integers) and, unless ``with_ids`` is false, ``ids``.
    Only texts above ``capacity`` are cut, and only their first piece is shorter. NULL and empty texts
    give the closing id alone. ``vocabulary`` is a file of byte-pair ranks; the default is
    ``byte_bpe_50k.tiktoken`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                for i in range(first, min(first + 256, batch.num_rows)):
                    ids = np.array([*encode(batch.column(1)[i].as_py() or "", path), END_ID], "<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[a:b]
                        rows.append((i, k, a, b - a, zlib.crc32(part.tobytes()), part if with_ids else None))
                where, *columns, parts = zip(*rows)
                arrays = [batch.column(0).take(pa.array(where)),
                          *[pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]]
                if with_ids:
                    ends = np.cumsum([0, *map(len, parts)])
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                           pa.array(np.concatenate(parts).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = [id_column, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = dict(docs.dtypes)[id_column]
    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(id_column, text).mapInArrow(run, schema)


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room. Bins hold indexes of ``lengths``."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(room, (lengths[i], -1))
        free, b = room.pop(at) if at < len(room) else (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        if free > lengths[i]:
            insort(room, (free - lengths[i], b))
    return bins


def _improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search between bins with room: each step fills the fuller of two bins further.

    From the fullest bin down, a bin gives nothing, one piece or two and takes one longer piece
    from an emptier bin: the longest that still fits. Every step raises the sum of squared fills.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    where = {i: b for b, items in enumerate(bins) if fill[b] < capacity for i in items}
    pool = sorted((lengths[i], i) for i in where)
    for target in sorted({b for b in where.values()}, key=lambda b: -fill[b]):
        for i in bins[target]:
            pool.pop(bisect_left(pool, (lengths[i], i)))
        while 0 < fill[target] < capacity and pool:
            gap, items = capacity - fill[target], bins[target]
            offers = [(0, ())] + [(lengths[i], (i,)) for i in items]
            offers += [(lengths[i] + lengths[j], (i, j)) for k, i in enumerate(items[:32]) for j in items[k + 1:32]]
            best, step = 0, None
            for given, out in offers:
                at = bisect_right(pool, (given + gap, len(lengths))) - 1
                while at >= 0 and pool[at][0] - given > best:
                    length, i = pool[at]
                    if fill[where[i]] <= fill[target]:
                        best, step = length - given, (i, out)
                        break
                    at -= 1
            if step is None:
                break
            taken, out = step
            source = where[taken]
            pool.pop(bisect_left(pool, (lengths[taken], taken)))
            bins[source].remove(taken)
            bins[target].append(taken)
            for i in out:
                bins[target].remove(i)
                bins[source].append(i)
                where[i] = source
                insort(pool, (lengths[i], i))
            fill[target] += best
            fill[source] -= best
    return [b for b in bins if b]


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Bins of indexes of ``lengths`` (each from 1 to ``capacity``) that hold at most ``capacity``."""
    bins, count = _best_fit(lengths, capacity), None
    while count != len(bins):
        count, bins = len(bins), _improve(bins, lengths, capacity)
    return bins


def pack_pieces(pieces: DataFrame, *, keys: tuple[str, ...] = ("doc_id", "piece"), capacity: int = SEQUENCE_TOKENS,
                rows_per_group: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to a stored table of pieces with a ``length``.

    Offsets run without gaps from 0 in every sequence. Rows that repeat a key stay separate pieces.
    Columns besides ``keys`` and ``length`` travel along, so keep them few.
    """
    groups = max(1, -(-pieces.count() // rows_per_group))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([(k, "ascending") for k in keys])
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack(lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        sequence += group["_group"][0].as_py() << 32
        return group.drop_columns("_group").append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    part = F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("_group")
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.select("*", part).groupBy("_group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, **tokens) -> DataFrame:
    """Tokenise and pack ``docs``: the pieces (without ids) with their place in a sequence."""
    pieces = token_pieces(docs, with_ids=False, **tokens)
    stored = write_and_reopen(pieces, fresh_dir(docs.sparkSession, "token_pieces"))
    return pack_pieces(stored, keys=(stored.columns[0], "piece"), capacity=tokens.get("capacity", SEQUENCE_TOKENS))
