"""Similarity join of texts by their word shingles: size-banded tiles, bitmaps, exact intersection.

1. Texts with equal shingle sets form one class; only its least id goes on.
2. Two sets as similar as asked differ in few shingles.  So the space of shingle
   codes is cut into one part more than there can be differences in a band of set
   sizes: at least one part holds the same shingles in both.  Classes of one band
   that agree on a part share a tile.  A set near the edge of its band is put
   into tiles of the next band as well.
3. A class has a bitmap of its hashed shingles, in proportion to its size.  Bits set
   on one side only are shingles that the other set lacks, which bounds the
   overlap from above.  Pairs that pass are confirmed on their full sorted sets.
4. In each tile the members are first compared with its pivot, the member with the
   fullest tiles.  Members still apart are compared pair by pair in small tiles.
   Crowded ones are dealt anew: by the rarest shingles of their members, of which
   two similar sets must share one.

No tile is gathered in one task and none is capped; all pairs not yet connected are
found.  Texts without words are linked with nothing.  Rows with a null id have no
component.  Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.llm.components import connected_components
from papergraph.llm.shingles import jaccard_at_least, shingle_sets
from papergraph.llm.wordcodes import mix
from papergraph.operators.common import materialize
from papergraph.session import ship_package

#: Tiles up to this size compare all pairs of members that are still apart.
SMALL_TILE = 16
#: Ids up to this many bytes are sent to every executor to pick out their texts.
MAX_ID_BYTES = 64 << 20
#: Texts whose shingles are built at a time.
ROWS = 256
#: Counters of how often shingles occur; those that share one count as equally frequent.
USE_SLOTS = 1 << 18


def size_bands(largest: int) -> np.ndarray:
    """The least set size of each band; the next band starts at one and a half times it."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(bands[-1] * 3 // 2 + 1)
    return np.array(bands)


def tile_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """The tiles of each set: one per part of the code space in its band, and in the next one if that is near."""
    sizes = np.array([len(s) for s in sets], np.int64)
    bands = size_bands(int(sizes.max(initial=1)) * 4)
    codes, before = np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum(sizes) - sizes
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes), dtype=np.uint64)])
    own = np.searchsorted(bands, sizes, side="right") - 1
    keys: list[list[np.ndarray]] = [[] for _ in sets]
    for step in (0, 1):
        band = own + step
        parts = 2 * (bands[band + 1] - 1) * (100 - percent) // (100 + percent) + 1
        # One part holds the whole set: only equal sets agree on it, and those are one class already.
        at = np.flatnonzero((sizes > 0) & (parts > 1) & ((step == 0) | (100 * sizes >= percent * bands[band])))
        if not len(at):
            continue
        which = np.repeat(np.arange(len(at)), sizes[at])
        places = np.arange(len(which)) - np.repeat(np.cumsum(sizes[at]) - sizes[at], sizes[at]) + before[at][which]
        first = np.cumsum(parts[at]) - parts[at]
        part = ((codes[places] >> np.uint64(32)) * parts[at][which].astype(np.uint64)) >> np.uint64(32)
        total = int(parts[at].sum())
        held = np.bincount(first[which] + part.astype(np.int64), minlength=total)
        owner = np.repeat(np.arange(len(at)), parts[at])
        starts = np.cumsum(held) - held - (np.cumsum(sizes[at]) - sizes[at])[owner] + before[at][owner]
        number = (np.arange(total) - first[owner] + (band[at][owner] << 32)).astype(np.uint64)
        found = mix((sums[starts + held] - sums[starts]) ^ mix(number))
        for i, a, n in zip(at.tolist(), first.tolist(), parts[at].tolist()):
            keys[i].append(found[a:a + n])
    return [np.concatenate([np.zeros(0, np.uint64), *k]) for k in keys]


def bitmap(codes: np.ndarray) -> bytes:
    """A bit for each hashed shingle, in four to eight times as many bits as there are shingles."""
    width = 1 << max(6, (4 * len(codes)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(codes & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def may_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of the given sizes can be as similar as asked, by their bitmaps (a row each).

    The wider bitmaps are folded to the width of the others.
    """
    width = min(a.shape[1], b.shape[1])
    a, b = (np.bitwise_or.reduce(x.reshape(len(x), -1, width), axis=1) for x in (a, b))
    only_a, only_b = (np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64) for x, y in ((a, b), (b, a)))
    return np.minimum(n_a - only_a, n_b - only_b) * (100 + percent) >= percent * (n_a + n_b)


def _sketch(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                sets = shingle_sets(batch["text"], width)
                tiles = tile_keys(sets, percent)
                prints = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
                cuts = np.cumsum([0, *map(len, tiles)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(prints[:, i].view(np.int64)) for i in (0, 1)), pa.array(map(bitmap, sets), pa.binary()),
                     pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(tiles).view(np.int64)))],
                    ["doc_id", "n_shingles", "print1", "print2", "bits", "tiles"])
    return run


def _possible(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, n = ([batch[f"{c}_{s}"].to_numpy(zero_copy_only=False) for s in "ab"] for c in ("bits", "n"))
            widths = np.array([[len(x) for x in side] for side in bits], np.int64).reshape(2, -1)
            kept = np.zeros(batch.num_rows, bool)
            for pair in np.unique(widths, axis=1).T:  # a few powers of two
                at = np.flatnonzero((widths == pair[:, None]).all(axis=0))
                a, b = (np.frombuffer(b"".join(side[at]), np.uint8).reshape(len(at), -1) for side in bits)
                kept[at] = may_reach(a, b, n[0][at], n[1][at], percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept))
    return run


def _linked(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                sides = (shingle_sets(batch[c], width) for c in ("text_a", "text_b"))
                yield batch.select(["a", "b"]).filter(pa.array([jaccard_at_least(x, y, percent) for x, y in zip(*sides)],
                                                               pa.bool_()))
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                sets = shingle_sets(batch["text"], width)
                cuts = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                codes = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(cuts, pa.array(codes))],
                                                 ["id", "codes"])
    return run


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes.view(np.uint64) % np.uint64(USE_SLOTS)).astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """A few sets at a time: their ids, all their codes and their sizes."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            yield batch["id"], batch["codes"].flatten().to_numpy(), batch["codes"].value_lengths().to_numpy().astype(np.int64)


def _count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(USE_SLOTS, np.int64)
    for _, codes, _ in _sets(batches):
        uses += np.bincount(_slots(codes), minlength=USE_SLOTS)
    if uses.any():
        parts = uses.reshape(-1, USE_SLOTS // 64)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         ["part", "uses"])


def _add_uses(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(p.as_py(), np.int64) for p in parts["uses"])
    return pa.table({"part": parts["part"][:1], "uses": pa.array([total.tobytes()], pa.binary())})


def _rarest(uses: np.ndarray, percent: int):
    """The rarest codes of each set, as many as a similar set must share one of, with the number of codes after each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, sizes in _sets(batches):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((codes, uses[_slots(codes)], owner))
            rank = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = rank < (sizes + (-sizes * percent // 100) + 1)[owner]
            owner, codes, after = owner[kept], codes[order][kept], (sizes[owner] - 1 - rank)[kept]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(codes), pa.array(sizes[owner]),
                                              pa.array(after)], ["id", "code", "n", "after"])
    return run


class _Join:
    """The steps of one join over ``texts`` (doc_id, text)."""

    def __init__(self, texts: DataFrame, width: int, percent: int):
        self.texts, self.width, self.percent = texts, width, percent
        self.kind = texts.schema["doc_id"].dataType.simpleString()
        self.pair = f"a {self.kind}, b {self.kind}"
        self.sketches = materialize(texts.mapInArrow(
            _sketch(width, percent),
            f"doc_id {self.kind}, n_shingles long, print1 long, print2 long, bits binary, tiles array<long>"))
        same = self.sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print1", "print2", "n_shingles")
        self.classes = materialize(same.agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                            F.first("bits").alias("bits"), F.first("tiles").alias("tiles")))

    def texts_of(self, ids: DataFrame) -> DataFrame:
        """The texts with the given ids; a small id table is sent to the texts."""
        ids = materialize(ids.select(F.col("id").alias("wanted")).distinct())
        size = ids.agg(F.sum(F.octet_length(F.col("wanted").cast("string")) + 16)).first()[0] or 0
        wanted = F.broadcast(ids) if size <= MAX_ID_BYTES else ids
        return self.texts.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are similar enough: by size, by bitmap, then exactly."""
        sides = [self.classes.select(F.col("id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
                 for s in "ab"]
        sized = pairs.join(sides[0], "a").join(sides[1], "b").where(
            100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b"))
        possible = materialize(sized.mapInArrow(_possible(self.percent), self.pair))
        texts = self.texts_of(possible.select(F.explode(F.array("a", "b")).alias("id")))
        left, right = (texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
        return materialize(possible.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
                           .mapInArrow(_linked(self.width, self.percent), self.pair))

    def rare_pairs(self, members: DataFrame) -> DataFrame:
        """Pairs of ``members`` (id, component) of different components that share a necessary rare shingle.

        Two similar sets of n shingles or more share one of their rarest
        n - ceil(percent * n) + 1, so only these become rows.  Any order common to all
        sets would do; rarity is counted by hashed codes, in a table of fixed size.
        Members of the component that is most frequent at a shingle are compared only
        with those of others.
        """
        members = materialize(members.distinct())
        sets = materialize(self.texts_of(members).mapInArrow(_shingles(self.width), f"id {self.kind}, codes array<long>"))
        uses = np.zeros(USE_SLOTS, np.int64)
        counted = sets.mapInArrow(_count_uses, "part int, uses binary").groupBy("part").applyInArrow(_add_uses, "part int, uses binary")
        for row in counted.collect():
            uses.reshape(64, -1)[row["part"]] = np.frombuffer(row["uses"], np.int64)
        rare = materialize(sets.mapInArrow(_rarest(uses, self.percent), f"id {self.kind}, code long, n long, after long"))
        shared = rare.groupBy("code").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("code")
        kept = materialize(rare.join(shared, "code").join(members, "id").select("code", "id", "component", "n", "after"))
        most = (kept.groupBy("code", "component").agg(F.count(F.lit(1)).alias("size"))
                .groupBy("code").agg(F.max(F.struct("size", "component"))["component"].alias("most")))
        left, right = (side.select("code", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "component", "n", "after")])
                       for side, s in ((kept.join(most, "code").where("component != most"), "a"), (kept, "b")))
        reach = (F.least("after_a", "after_b") + 1) * (100 + self.percent) >= self.percent * (F.col("n_a") + F.col("n_b"))
        return left.join(right, "code").where((F.col("component_a") != F.col("component_b")) & reach).select(
            F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))


def join_similar(docs: DataFrame, width: int = 3, percent: int = 90,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Connect texts whose sets of ``width``-word shingles share at least ``percent`` % of their union.

    ``percent`` is 67 at least, so that similar sets lie in one band of sizes or in
    neighbouring ones.  Returns the id, ``n_shingles`` and ``component_id``, the least id
    that links lead to.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    ship_package(docs.sparkSession)
    run = _Join(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), width, percent)
    placed = run.classes.select("id", F.explode("tiles").alias("tile"))
    shared = materialize(placed.join(placed.groupBy("tile").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "tile"))
    fullness = shared.groupBy("id").agg((-F.sum("members")).alias("fullness"))
    pivot = shared.join(fullness, "id").groupBy("tile").agg(F.min(F.struct("fullness", "id"))["id"].alias("pivot"))
    compared = materialize(shared.join(pivot, "tile").where("id != pivot").select(
        F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b")).distinct())
    links = run.links(compared)

    found = materialize(connected_components(links))
    placed = shared.join(found, F.col("id") == F.col("node"), "left").select(
        "tile", "id", "members", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("tile").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    placed = materialize(placed.join(apart.select("tile"), "tile", "left_semi"))
    small = placed.where(F.col("members") <= SMALL_TILE)
    left, right = (small.select("tile", F.col("id").alias(s), F.col("component").alias(f"component_{s}")) for s in "ab")
    close = left.join(right, "tile").where("a < b AND component_a != component_b").select("a", "b")
    crowded = run.rare_pairs(placed.where(F.col("members") > SMALL_TILE).select("id", "component"))
    rest = close.unionByName(crowded).distinct().join(compared, ["a", "b"], "left_anti")
    found = materialize(connected_components(links.unionByName(run.links(rest))))

    prints = ["print1", "print2", "n_shingles"]
    moved = (run.classes.join(found, F.col("id") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "id")).where("copies > 1 OR component != id")
             .select(*[F.col(c).alias(f"c_{c}") for c in prints], "component"))
    result = run.sketches.select("doc_id", *prints).join(moved, [F.col(c) == F.col(f"c_{c}") for c in prints], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select(F.col("doc_id").alias(id_column), "n_shingles", component.alias("component_id"))
