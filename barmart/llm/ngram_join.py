"""Near duplicates: documents whose word n-grams overlap (Jaccard similarity).

1. Every document gets min-hash keys.  Two sets with similarity s share one of
   k keys with probability 1 - (1 - s)^k: at the threshold of 0.75, one pair in
   four billion shares none of 16.
2. Documents with a common key form a tile.  Within a tile they are sorted by
   set size, and only those in the same size band are compared.
3. A hashed bitmap of each set bounds the overlap from above: every bit that one
   set has and the other lacks is a member they don't share.
4. The pairs left are decided by intersecting the sorted sets themselves.

Equal sets are merged first.  Then each tile's leader is compared with the
others, which joins most groups of copies.  A second pass compares all that
are still in different groups, so no link between groups is lost and no tile
lists all pairs of a large group.  There, large tiles are cut into blocks, so
that no task holds more than two blocks' bitmaps at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.components import connected_components
from barmart.llm.stash import stash
from barmart.llm.textbytes import WHITESPACE, Texts, Words, gram_hashes, list_array, map_texts, mix

KEYS = 16
_CELLS = 1 << 25
#: The most set members in a block, where each document counts as so many more: 2,048 documents or 32 MB of bitmaps.
_BLOCK, _DOCUMENT = 1 << 25, 1 << 14
_SEEDS = mix(np.arange(1, KEYS + 3, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``n``-gram hashes of each document, end to end, and their number.

    A document of fewer words has all of them as its only member.
    """
    words = Words(texts, WHITESPACE, lower=True)
    hashes, starts = words.hashes(), words.gram_starts(n)
    found, doc = [gram_hashes(hashes, starts, n)], [words.doc[starts]]
    for size in range(1, n):
        at = np.flatnonzero(words.counts == size)
        found.append(gram_hashes(hashes, words.first[at], size))
        doc.append(at)
    found, doc = np.concatenate(found), np.concatenate(doc)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    if len(found):
        new = np.concatenate([[True], (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])])
        found, doc = found[new], doc[new]
    return found, np.bincount(doc, minlength=len(texts))


def _bitmap(members: np.ndarray) -> bytes:
    """Four to eight bits for each member, in a power of two."""
    bits = np.zeros(1 << max(6, int(len(members)).bit_length() + 2), dtype=np.uint8)
    bits[(members & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _profiles(docs: DataFrame, n: int) -> DataFrame:
    """Set size, a digest of the set, min-hash keys and the bitmap of every document."""

    def step(texts: Texts) -> pa.RecordBatch:
        members, counts = shingle_sets(texts, n)
        full = np.flatnonzero(counts)
        firsts = (np.cumsum(counts) - counts)[full]
        reduced = np.zeros((len(_SEEDS), len(texts)), dtype=np.uint64)
        if len(full):
            for k, seed in enumerate(_SEEDS):
                reduced[k, full] = (np.minimum if k < KEYS else np.add).reduceat(mix(members ^ seed), firsts)
        keys = mix(reduced[:KEYS] + _SEEDS[:KEYS, None]).T
        maps = [_bitmap(x) for x in np.split(members, np.cumsum(counts)[:-1])] if len(texts) else []
        return pa.record_batch(
            {
                "doc_id": texts.column,
                "n": pa.array(counts.astype(np.int64)),
                "d1": pa.array(reduced[KEYS].view(np.int64)),
                "d2": pa.array(reduced[KEYS + 1].view(np.int64)),
                "keys": list_array(keys[full].ravel().view(np.int64), np.where(counts > 0, KEYS, 0)),
                "bitmap": pa.array(maps, pa.binary()),
            }
        )

    return map_texts(docs, step, "doc_id long, n long, d1 long, d2 long, keys array<long>, bitmap binary")


def _most_common(a: bytes, b: bytes, n: int, m: int) -> int:
    """Upper bound of the number of common members of two sets of ``n`` and ``m`` members."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):
        x = x[: len(x) // 2] | x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] | y[len(y) // 2 :]
    return min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))


def _similar(common: int, n: int, m: int, percent: int) -> bool:
    return 100 * common >= percent * (n + m - common)


def _verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose sets really are similar."""
    ids = pairs.selectExpr("a AS doc_id").union(pairs.selectExpr("b AS doc_id"))
    # Spark numbers the places of a bitmap from 1.
    cell = F.pmod("doc_id", F.lit(_CELLS)) + 1
    # A bitmap of fixed size says which documents' sets are needed; a few others may pass, which the join drops.
    blocks = ids.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    needed = np.zeros((_CELLS // 32768, 4096), dtype=np.uint8)
    for block, bits in blocks.collect():
        needed[block - 1] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(needed.ravel())

    def sets(texts: Texts):
        at = texts.ids & (_CELLS - 1)
        keep = np.flatnonzero((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1)
        if not len(keep):
            return None
        parts = [texts.text(i) for i in keep]
        some = Texts(texts.column.take(pa.array(keep)), np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
        members, counts = shingle_sets(some, n)
        return pa.record_batch({"doc_id": some.column, "members": pa.array([x.tobytes() for x in np.split(members, np.cumsum(counts)[:-1])], pa.binary())})

    found = map_texts(docs, sets, "doc_id long, members binary")
    both = pairs.join(found.toDF("b", "y"), "b").join(found.toDF("a", "x"), "a").select("a", "b", "x", "y")

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                near = np.minimum(np.searchsorted(y, x), len(y) - 1)
                keep.append(_similar(int((y[near] == x).sum()), len(x), len(y), percent))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stash(both.mapInArrow(check, "a long, b long"), "similar")


def _near_leader(tiles: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document with the leader of its tiles, if their bitmaps allow a link.

    The leader shares its keys with the most others.  Among edited copies that
    is the text they were made from, or one close to it.
    """
    size = tiles.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stash(tiles.join(size, "key"), "tiles")
    met = shared.groupBy("doc_id").agg(F.sum("size").alias("met"))
    tiles = shared.join(met, "doc_id")
    first = tiles.groupBy("key").agg(F.max(F.struct("met", -F.col("doc_id"))).alias("top")).select("key", (-F.col("top.col2")).alias("a"))
    pairs = tiles.join(first, "key").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    small = profiles.select("doc_id", "n", "bitmap")
    both = pairs.join(small.toDF("b", "m", "y"), "b").join(small.toDF("a", "n", "x"), "a").where(f"100 * least(n, m) >= {percent} * greatest(n, m)")

    def check(batches):
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True)
            keep = [_similar(_most_common(x, y, n, m), n, m, percent) for n, m, x, y in rows]
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "n", "m", "x", "y").mapInArrow(check, "a long, b long")


class _Shelves:
    """Documents so far, which come by set size; bitmaps of one width lie together."""

    def __init__(self, percent: int):
        self.percent, self.shelves = percent, {}

    def near(self, group: int, n: int, bitmap: np.ndarray) -> list[int]:
        """Those in a document's size band that may be similar to it but are in another group."""
        found = []
        half = len(bitmap) // 2
        for own in (bitmap, bitmap[:half] | bitmap[half:]) if half else (bitmap,):
            if len(own) not in self.shelves:
                continue
            count, maps, rows = self.shelves[len(own)]
            low = np.searchsorted(rows[2, :count], -(-self.percent * n // 100))
            maps, (docs, groups, sizes) = maps[low:count], rows[:, low:count]
            common = np.minimum(n - np.bitwise_count(own & ~maps).sum(axis=1, dtype=np.int64), sizes - np.bitwise_count(maps & ~own).sum(axis=1, dtype=np.int64))
            found += docs[(groups != group) & _similar(common, n, sizes, self.percent)].tolist()
        return found

    def add(self, doc: int, group: int, n: int, bitmap: np.ndarray) -> None:
        count, maps, rows = self.shelves.get(len(bitmap), (0, np.empty((2, len(bitmap)), np.uint64), np.empty((3, 2), np.int64)))
        if count == len(maps):
            maps, rows = np.concatenate([maps, np.empty_like(maps)]), np.concatenate([rows, np.empty_like(rows)], axis=1)
        maps[count], rows[:, count] = bitmap, (doc, group, n)
        self.shelves[len(bitmap)] = count + 1, maps, rows


def _meetings(tiles: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Which documents of different groups are compared where: ``meeting``, ``side``, ``doc_id``, ``component_id``, ``n``.

    A small tile is one meeting.  A large one is cut into blocks by size band
    and group, where small groups share blocks.  Two blocks meet if their bands
    are the same or next to each other, unless both hold the same single group.
    Sides 0 and 1 are compared with each other, and side 2 with itself.
    """
    load = F.sum(F.col("n") + _DOCUMENT).alias("load")
    rows = tiles.join(sizes.select("doc_id", "n"), "doc_id")
    mixed = rows.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), load).where("low < high").select("key", "load")
    rows = stash(rows.join(mixed, "key"), "mixed")
    small = rows.where(F.col("load") <= _BLOCK).select(F.col("key").cast("string").alias("meeting"), F.lit(2).alias("side"), "doc_id", "component_id", "n")

    # A band is a little wider than the largest ratio of two similar sets' sizes, so these are never two bands apart.
    band = F.floor(F.log("n") / math.log(100.01 / percent)).alias("band")
    large = rows.where(F.col("load") > _BLOCK).select("key", "doc_id", "component_id", "n", band)
    own = F.when(F.col("load") > _BLOCK, F.col("component_id").cast("string")).otherwise("")
    groups = stash(large.groupBy("key", "band", "component_id").agg(load).withColumn("own", own), "tile-groups")
    parts = groups.groupBy("key", "band", "own").agg(F.ceil(F.sum("load") / _BLOCK).alias("parts"))
    placed = large.join(groups.drop("load"), ["key", "band", "component_id"]).join(parts, ["key", "band", "own"])
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))

    blocks = parts.select("key", "band", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = blocks.toDF("key", "band", "own", "part").join(blocks.toDF("key", "band2", "own2", "part2"), "key").where(
        "(own = '' OR own <> own2) AND (band2 = band + 1 OR band2 = band AND (own < own2 OR own = own2 AND part <= part2))"
    )
    ends = pairs.withColumn("meeting", F.concat_ws(":", *pairs.columns)).selectExpr(
        "key",
        "meeting",
        """inline(IF(band = band2 AND own = own2 AND part = part2, array(named_struct('side', 2, 'band', band, 'own', own, 'part', part)),
        array(named_struct('side', 0, 'band', band, 'own', own, 'part', part), named_struct('side', 1, 'band', band2, 'own', own2, 'part', part2))))""",
    )
    return small.union(placed.join(ends, ["key", "band", "own", "part"]).select(small.columns))


def _across_groups(tiles: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents that share a tile and a size band but no group, if their bitmaps allow a link."""
    rows = _meetings(tiles, profiles, percent).join(profiles.select("doc_id", "bitmap"), "doc_id")

    def compare(batches):
        meeting, out = None, []
        pairs = lambda: pa.record_batch([pa.array([p[i] for p in out], pa.int64()) for i in range(2)], names=["a", "b"])
        for batch in batches:
            for now, side, doc, group, n, bitmap in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
                if now != meeting:
                    meeting, shelves = now, [_Shelves(percent) for _ in range(3)]
                bitmap = np.frombuffer(bitmap, np.uint64)
                out += [(min(doc, x), max(doc, x)) for x in shelves[(1, 0, 2)[side]].near(group, n, bitmap)]
                shelves[side].add(doc, group, n, bitmap)
                if len(out) > 100_000:
                    yield pairs()
                    out = []
        yield pairs()

    ordered = rows.select("meeting", "side", "doc_id", "component_id", "n", "bitmap").repartition("meeting").sortWithinPartitions("meeting", "n", "doc_id")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` in a hundred.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.  Words are cut at white space and lower-cased (A-Z).  A
    null or blank text has no shingles and no links.  Rows without an id are
    left out; rows that share an id come back as separate rows.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    profiles = stash(_profiles(docs, n), "profiles")
    full = profiles.where("n > 0")
    same = full.groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("a"))
    first = stash(full.join(same, ["d1", "d2", "n"]).where("doc_id = a").dropDuplicates(["doc_id"]).select("doc_id", "n", "keys", "bitmap"), "sets")
    copies = full.join(same, ["d1", "d2", "n"]).where("doc_id > a").select("a", F.col("doc_id").alias("b"))

    tiles = first.select(F.explode("keys").alias("key"), "doc_id")
    links = _verified(docs, stash(_near_leader(tiles, first, percent), "candidates"), n, percent)
    groups = connected_components(links)
    grouped = first.join(groups, "doc_id", "left").select("doc_id", "keys", F.coalesce("component_id", "doc_id").alias("component_id"))
    tiles = stash(grouped, "groups").select(F.explode("keys").alias("key"), "doc_id", "component_id")
    more = _verified(docs, stash(_across_groups(tiles, first, percent), "candidates"), n, percent)

    groups = connected_components(links.union(more).union(copies))
    return profiles.join(groups, "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    others = near_duplicates(docs, n, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")
