"""Near-duplicate groups: banded MinHash with sequential Bayesian verification.

1. Texts with equal shingle sets form one class; only its least id goes on.
2. Classes that agree on all values of a signature band share a bucket.
   Each member is compared with the bucket's pivot, the member whose buckets
   are the fullest: in a crowd of altered copies, that is a copy with hardly any
   change.  Then small buckets compare the pairs still in different components.
3. A candidate pair's signatures are compared in batches.  After each batch the
   posterior probability that the similarity reaches the threshold decides
   whether the pair goes on; it is dropped below ``miss``.
4. Survivors are confirmed on their full shingle sets.
5. Large buckets that still hold several components are settled by a join
   on rare shingles: two sets as similar as asked must share one of their
   rarest ``n - ceil(t * n) + 1`` shingles, so no pair within them is lost and
   a crowd of texts around one common passage yields few candidates.

No bucket is gathered in one task or capped.  Texts without words have no
shingles and are linked with nothing.  Rows with a null id keep a null
component and are kept.  Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from papergraph.llm.components import connected_components
from papergraph.llm.shingles import jaccard_at_least, minhashes, shingle_sets
from papergraph.llm.wordcodes import mix
from papergraph.operators.common import broadcast_within, intermediate_tables, materialize
from papergraph.session import ship_package

BANDS, ROWS = 32, 5
SEED = 11
#: Buckets up to this size compare all their pairs; larger ones use pivots and rare shingles.
SMALL_BUCKET = 16
#: Ids up to this many bytes are sent to every executor to pick out their texts.
MAX_ID_BYTES = 64 << 20


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest equal values out of ``compared`` for which the pair may still reach the threshold.

    With a uniform prior, P(similarity >= t | m of k equal) is the probability
    of at most m successes in k + 1 trials of chance t.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if tail >= miss:
            return m
    return compared


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, BANDS + 1, dtype=np.uint64)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = shingle_sets(batch["text"], width)
                mins = minhashes(sets, BANDS * ROWS, SEED)
                bands = np.tile(salt, (len(sets), 1))
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(31) + mins[:, row::ROWS])
                prints = [(int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))) for s in sets]
                signature = np.ascontiguousarray(mins.astype(np.uint16))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([p[0] for p in prints], np.uint64).view(np.int64)),
                    pa.array(np.array([p[1] for p in prints], np.uint64).view(np.int64)),
                    pa.array([r.tobytes() for r in signature], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                                             pa.array(bands.reshape(-1).view(np.int64)))],
                    ["doc_id", "n_shingles", "print1", "print2", "signature", "bands"])
    return run


def _still_likely(threshold: float, miss: float, step: int = 32):
    values = BANDS * ROWS
    stops = [(k, least_matches(k, threshold, miss)) for k in range(step, values + 1, step)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, values)
                           for c in ("signature_a", "signature_b"))
            alive, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, least in stops:
                equal[alive] += (left[alive, k - step:k] == right[alive, k - step:k]).sum(axis=1)
                alive = alive[equal[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                pairs = zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width))
                yield batch.select(["a", "b"]).filter(pa.array([jaccard_at_least(x, y, percent) for x, y in pairs],
                                                               pa.bool_()))
    return run


def _codes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = shingle_sets(batch["text"], width)
                cuts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                flat = pa.array(np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(cuts, flat)],
                                                 ["id", "codes"])
    return run


class _Groups:
    """The steps of one run over ``texts`` (doc_id, text)."""

    def __init__(self, texts: DataFrame, width: int, percent: int, miss: float):
        self.texts, self.width, self.percent, self.miss = texts, width, percent, miss
        kind = texts.schema["doc_id"].dataType.simpleString()
        self.pair = f"a {kind}, b {kind}"
        self.sketches = materialize(texts.mapInArrow(
            _sketch(width), f"doc_id {kind}, n_shingles long, print1 long, print2 long, signature binary, bands array<long>"))
        self.kind = kind

    def classes(self) -> DataFrame:
        """One row per distinct shingle set, named by its least id."""
        return (self.sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print1", "print2", "n_shingles")
                .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                     F.first("signature").alias("signature"), F.first("bands").alias("bands")))

    def texts_of(self, ids: DataFrame) -> DataFrame:
        """The texts with the given ids; a small id table is sent to the texts."""
        ids = materialize(ids.select(F.col("id").alias("wanted")).distinct())
        size = ids.agg(F.sum(F.octet_length(F.col("wanted").cast("string")) + 16)).first()[0] or 0
        wanted = F.broadcast(ids) if size <= MAX_ID_BYTES else ids
        return self.texts.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")

    def likely(self, pairs: DataFrame, classes: DataFrame) -> DataFrame:
        """Pairs that the batches of signature values leave possible."""
        sides = [classes.select(F.col("id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                                F.col("signature").alias(f"signature_{s}")) for s in "ab"]
        sized = (pairs.join(sides[0], "a").join(sides[1], "b")
                 .where(100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b"))
                 .select("a", "b", "signature_a", "signature_b"))
        return materialize(sized.mapInArrow(_still_likely(self.percent / 100, self.miss), self.pair))

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose full shingle sets are similar enough."""
        texts = self.texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        left, right = (texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
        return materialize(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
                           .mapInArrow(_confirmed(self.width, self.percent), self.pair))

    def rare_shingle_pairs(self, members: DataFrame) -> DataFrame:
        """All pairs of ``members`` (id, component) in different components that share a necessary rare shingle.

        The first shared shingle leaves enough shingles after it in both texts,
        or the pair is out.  Per shingle, members of the largest component meet
        only those outside it.
        """
        members = materialize(members.distinct())
        codes = materialize(self.texts_of(members).mapInArrow(_codes(self.width), f"id {self.kind}, codes array<long>"))
        rows = codes.select("id", F.size("codes").alias("n"), F.explode("codes").alias("code"))
        uses = rows.groupBy("code").agg(F.count(F.lit(1)).alias("uses"))
        prefix = F.col("n") - F.ceil(F.col("n") * F.lit(self.percent) / 100) + 1
        rank = F.row_number().over(Window.partitionBy("id").orderBy("uses", "code"))
        # Shingles of one text only take up places of the prefix but link nothing.
        kept = materialize(rows.join(uses, "code").withColumn("rank", rank)
                           .where((F.col("rank") <= prefix) & (F.col("uses") > 1)).join(members, "id")
                           .select("code", "id", "component", "n", (F.col("n") - F.col("rank") + 1).alias("ahead")))
        largest = (kept.groupBy("code", "component").agg(F.count(F.lit(1)).alias("size"))
                   .groupBy("code").agg(F.max(F.struct("size", "component"))["component"].alias("largest")))
        outside = kept.join(largest, "code").where("component != largest").drop("largest")
        left, right = (side.select("code", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "component", "n", "ahead")])
                       for side, s in ((outside, "a"), (kept, "b")))
        enough = F.least("ahead_a", "ahead_b") * (100 + self.percent) >= self.percent * (F.col("n_a") + F.col("n_b"))
        return (left.join(right, (left["code"] == right["code"]) & (F.col("component_a") != F.col("component_b")) & enough)
                .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-7,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` % of their union.  Returns the id, ``n_shingles``,
    ``component_id`` (the least id that links lead to) and ``kept`` (it is that one).
    """
    ship_package(docs.sparkSession)
    run = _Groups(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), width, percent, miss)
    classes = materialize(run.classes())

    placed = classes.select("id", F.explode("bands").alias("band"))
    buckets = placed.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(placed.join(buckets, "band"))
    fullness = shared.groupBy("id").agg((-F.sum("members")).alias("fullness"))
    chosen = shared.join(fullness, "id").groupBy("band").agg(F.min(F.struct("fullness", "id"))["id"].alias("pivot"))

    pivots = shared.join(chosen, "band").where("id != pivot").select(
        F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b")).distinct()
    links = run.confirm(run.likely(pivots, classes))
    found = materialize(connected_components(links))

    placed = shared.join(found, F.col("id") == F.col("node"), "left").select(
        "band", "id", "members", F.coalesce("component", "id").alias("component"))
    open_buckets = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    placed = materialize(placed.join(open_buckets.where("lo != hi").select("band"), "band", "left_semi"))
    small = placed.where(F.col("members") <= SMALL_BUCKET)
    left, right = (small.select("band", F.col("id").alias(s), F.col("component").alias(f"component_{s}")) for s in "ab")
    close = left.join(right, "band").where("a < b AND component_a != component_b").select("a", "b")
    crowded = placed.where(F.col("members") > SMALL_BUCKET).select("id", "component")
    rest = close.unionByName(run.rare_shingle_pairs(crowded)).distinct()
    rest = rest.join(pivots, ["a", "b"], "left_anti")
    links = links.unionByName(run.confirm(run.likely(rest, classes)))
    found = materialize(connected_components(links))

    moved = (classes.join(found, F.col("id") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "id")).where("copies > 1 OR component != id")
             .select(*[F.col(c).alias(f"c_{c}") for c in ("print1", "print2", "n_shingles")], "component"))
    same = [F.col(c) == F.col(f"c_{c}") for c in ("print1", "print2", "n_shingles")]
    result = run.sketches.select("doc_id", "n_shingles", "print1", "print2").join(moved, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select(F.col("doc_id").alias(id_column), "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without the near-copies of a kept one, with their columns unchanged.

    Of each group the row with the smallest id stays; rows without an id come last.
    Ids may be repeated or null, as documents are told apart by id and text.
    """
    key = F.xxhash64(docs[id_column], docs[text_column])
    with intermediate_tables(docs.sparkSession):
        rows = docs.select(key.alias("key"), docs[id_column].alias("own_id"), docs[text_column].alias("text"))
        groups = near_duplicates(rows, id_column="key", **options)
        texts = groups.where("n_shingles > 0").groupBy("key").agg(
            F.first("component_id").alias("group"), F.count(F.lit(1)).alias("rows"))
        shared = texts.groupBy("group").agg(F.sum("rows").alias("members")).where("members > 1")
        placed = materialize(texts.join(shared, "group").select("key", "group", "rows"))
        named = rows.select("key", "own_id").join(broadcast_within(placed), "key")
        first = F.min(F.struct(F.col("own_id").isNull().alias("last"), "own_id", "key"))["key"]
        kept = named.groupBy("group").agg(first.alias("key"))
        gone = materialize(placed.join(kept, "key", "left_anti").select(F.col("key").alias("__key")), keep=True)
        again = materialize(placed.where("rows > 1").join(kept, "key", "left_semi").select(F.col("key").alias("__key")), keep=True)
    keyed = docs.withColumn("__key", key)
    once = keyed.join(broadcast_within(gone.unionByName(again)), "__key", "left_anti")
    repeated = keyed.join(broadcast_within(again), "__key", "left_semi").dropDuplicates(["__key"])
    return once.unionByName(repeated).drop("__key")
