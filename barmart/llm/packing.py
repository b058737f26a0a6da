"""Packing tokenised documents into sequences of bounded length.

Best fit in a tree: every partition packs its own pieces, longest first, each
into the fullest sequence that still has room.  Nearly full sequences are done.
The others go on as items of their own to an eighth of the partitions and are
packed again, until one partition has seen all that is left.
"""

from __future__ import annotations

import os
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.stash import stash
from barmart.llm.textbytes import Texts, list_array, map_texts
from barmart.llm.tokenize import encoder

LENGTH = 2048
SEPARATOR = 0
FAN_IN = 8
#: Most items that one task packs.
TASK_ITEMS = 100_000

_PIECE = "doc_id:long,piece:int,start:long,length:long,ids_crc32:long"


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, ids: bool = False) -> DataFrame:
    """Each document's token ids and a closing separator, cut into pieces of ``length`` where longer.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers) and, if wanted, ``ids``.  A null text
    is empty: its only piece is the separator.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def step(texts: Texts) -> pa.RecordBatch:
        found, counts = encoder(shared.value).encode(texts)
        ends = np.cumsum(counts)
        found = np.insert(found, ends, SEPARATOR).astype("<u4")
        counts = counts + 1
        pieces = -(-counts // length)
        doc = np.repeat(np.arange(len(texts)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(length, counts[doc] - piece * length)
        cuts = np.concatenate([[0], np.cumsum(size)]).tolist()
        columns = {
            "doc_id": texts.column.take(pa.array(doc)),
            "piece": pa.array(piece.astype(np.int32)),
            "start": pa.array(piece * length),
            "length": pa.array(size),
            "ids_crc32": pa.array([crc32(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64()),
        }
        return pa.record_batch(columns | ({"ids": list_array(found.astype(np.int32), size)} if ids else {}))

    return map_texts(docs, step, _PIECE.replace(":", " ") + (", ids array<int>" if ids else ""))


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Put items (by index) into as few bins as it can: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0  # bit r is set while a bin with r places left exists
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = length, len(bins)
            bins.append([item])
        by_room[room - size].append(at)
        open_rooms |= 1 << (room - size)
    return bins


def pack(pieces: DataFrame, length: int = LENGTH, nearly_full: float = 0.998, task_items: int = TASK_ITEMS) -> DataFrame:
    """Place every piece: its columns with ``sequence_id`` and ``offset`` in the sequence.

    No piece may be longer than ``length``.  Sequences hold pieces without
    gaps and none of them holds more than ``length`` tokens.  A task packs at
    most about ``task_items`` items: of its sequences with room, only the
    emptiest go on, as many as the next task can take from each.
    """
    members = F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32"))
    schema = f"size long, done boolean, members array<struct<{_PIECE}>>"

    def fill(last: bool):
        def run(batches):
            held = [b for b in batches if b.num_rows]
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            sizes, lists = table.column("size").to_pylist(), table.column("members").combine_chunks()
            bins = best_fit(sizes, length)
            order = np.fromiter((i for b in bins for i in b), np.int64, len(sizes))
            moved = lists.take(pa.array(order))
            counts = np.add.reduceat(moved.value_lengths().to_numpy(), np.cumsum([0, *map(len, bins[:-1])]))
            total = np.array([sum(sizes[i] for i in b) for b in bins])
            cuts = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            done = last | (total >= nearly_full * length)
            done[np.argsort(total, kind="stable")[max(1, task_items // FAN_IN) :]] = True
            out = pa.record_batch(
                {"size": pa.array(total), "done": pa.array(done), "members": pa.ListArray.from_arrays(cuts, moved.flatten())}
            )
            for at in range(0, out.num_rows, 10_000):
                yield out.slice(at, 10_000)

        return run

    todo = pieces.select(F.col("length").alias("size"), F.lit(False).alias("done"), members.alias("members"))
    parts, levels = max(FAN_IN, -(-todo.count() // task_items)), []
    while True:
        packed = stash(todo.repartition(parts).mapInArrow(fill(parts == 1), schema), "sequences")
        levels.append(packed.where("done"))
        if parts == 1:
            break
        todo, parts = packed.where("NOT done"), -(-parts // FAN_IN)
    done = reduce(DataFrame.unionByName, levels)
    placed = done.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    offsets = F.expr(
        "transform(members, (m, i) -> struct(m AS m, aggregate(slice(members, 1, i), 0L, (total, x) -> total + x.length) AS offset))"
    )
    return placed.select("sequence_id", F.explode(offsets).alias("x")).select("x.m.*", "sequence_id", "x.offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Tokenise, cut and place all documents."""
    return pack(stash(token_pieces(docs, tokenizer, length), "pieces"), length)


def sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids``.  Needs unique document ids."""
    placed = pack_documents(docs, tokenizer, length).select("doc_id", "piece", "sequence_id", "offset")
    parts = token_pieces(docs, tokenizer, length, ids=True).join(placed, ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda x: x.ids)).alias("ids"))
