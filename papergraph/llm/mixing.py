"""Mix sources to target weights by Sainte-Laguë apportionment of equal-word blocks.

The mix has as many words as the sources together (or the given share).  Each
source's target is its weight's part of that, but at most ``max_repeats`` times
its own size; what is cut off goes to the other sources by weight.  Targets are
turned into whole blocks by highest quotients, first over the sources, then
over each source's shards, so that the blocks add up exactly.  A shard lays its
documents in a seeded order and takes its quota from a seeded block on, round
and round, which repeats whole passes before it repeats single documents.

No step needs a source in one task: documents are dealt into shards of bounded
size.  Null texts have size 0; a null source is a source of its own, after all
others; repeated rows count each time; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papergraph.llm.exprs import split_words
from papergraph.operators.common import broadcast_within, intermediate_tables, materialize


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources the weights of ``cycle`` in turn, by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in cycle]), rank % len(cycle)))


def targets(sources: DataFrame, max_repeats: int = 3, share: float = 1.0) -> DataFrame:
    """Add ``target`` words to sources of ``source_size`` and ``weight``.

    Sources are capped in order of size per weight.  Once the words left over,
    dealt by weight, exceed no remaining cap, that level holds for all the rest.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share))
             - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    found = sources.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= cap)
    found = found.withColumn("level", F.min_by(
        F.when(F.col("fits"), F.col("level")),
        F.when(F.col("fits"), F.struct(cap / F.col("weight"), F.coalesce("source", F.lit(""))))).over(everything))
    target = F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap))
    return found.withColumn("target", target).drop("level", "fits")


def apportion(cells: DataFrame, key: list[str], share: Column, house: Column, group: list[str]) -> DataFrame:
    """Sainte-Laguë: deal ``house`` blocks among the cells of each group by highest quotients.

    The k-th block of a cell has the quotient share / (2k - 1).  With n cells, the
    number of blocks of a cell can differ from its exact part by no more than
    half a block and its share of n / 2, so only the quotients in that range are
    ranked: about three per cell, however many blocks there are.
    """
    whole = Window.partitionBy(*group)
    cells = cells.withColumn("__share", F.coalesce(share / F.nullif(F.sum(share).over(whole), F.lit(0.0)), F.lit(0.0)))
    cells = cells.withColumn("__n", F.count(F.lit(1)).over(whole)).withColumn("__house", house.cast("long"))

    def part(blocks: Column) -> Column:
        return F.col("__share") * blocks

    cells = cells.withColumn("__low", F.greatest(
        F.ceil(part(F.col("__house") - F.col("__n") / 2) - 0.5), F.lit(0)).cast("long"))
    cells = cells.withColumn("__high", F.greatest(
        F.floor(part(F.col("__house") + F.col("__n") / 2) + 0.5) + 1, F.col("__low")).cast("long"))
    cells = cells.withColumn("__open", F.col("__house") - F.sum("__low").over(whole))
    seats = cells.where(F.col("__high") > F.col("__low")).select(
        *group, *key, "__share", "__open", F.explode(F.sequence(F.col("__low") + 1, F.col("__high"))).alias("__k"))
    quotient = F.col("__share") / (2 * F.col("__k") - 1)
    rank = F.row_number().over(whole.orderBy(quotient.desc(), *[F.col(c).asc_nulls_last() for c in key]))
    won = seats.where(F.col("__share") > 0).withColumn("__rank", rank).where(F.col("__rank") <= F.col("__open"))
    won = won.groupBy(*group, *key).agg(F.count(F.lit(1)).alias("__won"))
    names = [*group, *key]
    won = won.select(*[F.col(c).alias(f"__w_{c}") for c in names], "__won")
    same = F.lit(True)
    for c in names:
        same = same & F.col(c).eqNullSafe(F.col(f"__w_{c}"))
    return (cells.join(won, same, "left").withColumn("blocks", F.col("__low") + F.coalesce("__won", F.lit(0)))
            .drop(*[f"__w_{c}" for c in names], "__won", "__share", "__n", "__house", "__low", "__high", "__open"))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, share: float = 1.0,
                block_words: int = 128, shard_words: int = 1 << 18, seed: int = 17,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns the id, ``size``, ``source``, ``source_size``, ``target`` (the
    source's), ``taken`` and ``text_key``, which tells texts of one id apart.  A document is taken at most ``max_repeats`` times.
    """
    sizes = materialize(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.size(split_words(F.col(text_column))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = targets(cycled_weights(sources, cycle), max_repeats, share)
    house = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = materialize(
        apportion(sources, ["source"], F.col("target"), house, [])
        .withColumn("n_shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).cast("long"))
        .withColumnRenamed("source", "from_source"))

    sharded = (sizes.join(sources, F.col("source").eqNullSafe(F.col("from_source")))
               .withColumn("shard", F.pmod(F.xxhash64("draw"), F.col("n_shards"))))
    shards = (sharded.groupBy("source", "shard", "blocks")
              .agg(F.sum("size").alias("shard_size")).withColumnRenamed("blocks", "source_blocks"))
    shards = materialize(
        apportion(shards, ["shard"], F.col("shard_size").cast("double"), F.col("source_blocks"), ["source"])
        .select(F.col("source").alias("s_source"), F.col("shard").alias("s_shard"), "shard_size", "blocks"))

    laid = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    placed = sharded.drop("blocks").withColumn(
        "start", F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.join(shards, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("shard") == F.col("s_shard")))
    words = F.least(F.col("blocks") * block_words, F.col("shard_size") * max_repeats)
    size = F.greatest(F.col("shard_size"), F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(size / block_words)) * block_words
    placed = (placed.withColumn("passes", F.floor(words / size)).withColumn("rest", words - F.col("passes") * size)
              .withColumn("from", first).withColumn("to", F.col("from") + F.col("rest")))
    end = F.col("start") + F.col("size")
    none = F.lit(0).cast("long")
    once = F.greatest(F.least(end, F.col("to")) - F.greatest("start", "from"), none)
    wrapped = F.greatest(F.least(end, F.col("to") - size) - F.col("start"), none)
    return placed.select(
        F.col("doc_id").alias(id_column), "size", "source", "source_size", "target",
        (F.col("passes") * F.col("size") + once + wrapped).cast("long").alias("taken"), F.col("draw").alias("text_key"))


def apply_mix(docs: DataFrame, seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
              **options) -> DataFrame:
    """The documents as the mix takes them: each row repeated as often as it is taken, to the nearest whole.

    Only the documents at the ends of a shard's quota are taken in part; the
    columns stay as they are.  Texts without words add nothing to the mix and are left out.
    """
    with intermediate_tables(docs.sparkSession):
        mix = mix_sources(docs, seed=seed, id_column=id_column, text_column=text_column, **options)
        copies = (mix.where("size > 0").groupBy(F.col("text_key").alias("__key"))
                  .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("__copies")).where("__copies > 0"))
        copies = materialize(copies, keep=True)
    key = F.xxhash64(F.lit(seed), docs[id_column], docs[text_column])
    taken = docs.join(broadcast_within(copies), key == F.col("__key")).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return taken.select(*[docs[c] for c in docs.columns])
