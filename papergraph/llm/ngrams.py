"""Language-model scores from a backoff automaton over all training texts.

The model has an n-gram's count c(h w) smoothed towards the shorter context:

    P(w | h) = (c(h w) + k P(w | h')) / (c(h) + k),   h' = h without its first word

which is a backoff automaton: every seen context is a state, every seen n-gram
an arc with its log-probability, and a state without the arc that is needed
fails over to the shorter context at the weight k / (c(h) + k).  Unknown words
share one class, whose weight is the number of words seen once plus one, spread
evenly over as many words: each is as probable as a word seen once.

The whole automaton fits no machine, so each block of texts gets just the part
it can walk through.  The texts are packed into blocks of bounded size.  Most
sequences occur in one block only, which then knows their counts by itself.  To
find the others, blocks first compare short prints of all their sequences.  A block
then sends its words and the sequences with a common print, with their counts in its
training texts, to the owners of the n-grams' hash ranges; they add them up and
answer with the sums.  With the sums the block builds its
automaton and reads all its texts from left to right, each carrying its state.

Null and empty texts hold the end token only.  Without training texts, every
token is unknown.  Repeated rows and null ids are scored row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papergraph.llm.files import spread
from papergraph.llm.textblocks import BLOCK_BYTES, join_blocks, read_block, store_blocks
from papergraph.llm.wordcodes import distinct, mix, word_codes
from papergraph.operators.common import materialize
from papergraph.session import ship_package

_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers as all their first bytes, then all second bytes and so on, which compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted numbers as their gaps."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(data), dtype=np.uint64)


class Grams:
    """The codes of a block's tokens, and of the n-grams that end at each of them."""

    def __init__(self, texts: pa.Table):
        words, starts = word_codes(texts["text"])
        self.lengths = np.diff(starts) + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = np.insert(words, starts[1:], _END)
        self.place = (np.arange(len(self.tokens)) - np.repeat(self.starts, self.lengths)).astype(np.int32)

    def orders(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order: where its n-grams end, and their codes."""
        grams = self.tokens
        for k in range(order):
            if k:
                grams = np.concatenate([grams[:1], mix(grams[:-1] * _STEP + self.tokens[1:])])
            at = np.flatnonzero(self.place >= k).astype(np.int32)
            yield at, grams[at]


def cuts(keys: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's keys start among sorted keys."""
    mine = ((keys >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
    return np.searchsorted(mine, np.arange(owners + 1, dtype=np.uint64))


class BlockGrams:
    """The n-grams of a block of texts: for each order, the distinct ones and which stands where."""

    def __init__(self, texts: pa.Table, order: int):
        found = Grams(texts)
        self.lengths, self.starts, tokens = found.lengths, found.starts, found.tokens
        learn = np.repeat(texts["learn"].to_numpy(), self.lengths)
        self.keys, self.which, self.first, self.counts = [], [], [], []
        for at, grams in found.orders(order):
            keys, first, which = distinct(grams)
            self.keys.append(keys)
            self.first.append(at[first])
            spots = np.full(len(tokens), -1, np.int32)
            spots[at] = which
            self.which.append(spots)
            self.counts.append(np.bincount(which[learn[at]], minlength=len(keys)))


def _show(order: int, owners: int, bits: int):
    """Each block's sequences as prints: the first ``bits`` bits of their codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, path in zip(batch["block"].to_pylist(), batch["path"].to_pylist()):
                for k, (_, grams) in enumerate(Grams(read_block(path)).orders(order)):
                    if not k:
                        continue  # words are few: they are sent in full
                    prints = np.sort(grams >> np.uint64(64 - bits))
                    prints = prints[np.diff(prints, prepend=~prints[:1]) != 0]
                    ends = cuts(prints << np.uint64(64 - bits), owners).tolist()
                    spans = [(o, a, b) for o, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([k * owners + o for o, _, _ in spans], pa.int64()), pa.array([block] * len(spans), pa.int64()),
                        pa.array([pack_sorted(prints[a:b]) for _, a, b in spans], pa.binary())], ["owner", "block", "prints"])
    return run


def _common(table: pa.Table) -> pa.Table:
    """Tell each block which of its prints (in order, a bit each) other blocks have as well."""
    prints = [unpack_sorted(p) for p in table["prints"].to_pylist()]
    _, which, blocks = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    common = np.split(blocks[which] > 1, np.cumsum([len(p) for p in prints])[:-1])
    return pa.table({"block": table["block"], "owner": table["owner"],
                     "common": pa.array([np.packbits(c).tobytes() for c in common], pa.binary())})


class Asked:
    """Which n-grams of a block are added up with other blocks: all words, and sequences with a common print."""

    def __init__(self, grams: BlockGrams, common: pa.Table, owners: int, bits: int):
        self.spots = [np.arange(len(grams.keys[0]))]
        told = dict(zip(common["owner"].to_pylist(), common["common"].to_pylist()))
        for k, keys in enumerate(grams.keys[1:], 1):
            prints = keys >> np.uint64(64 - bits)
            new = np.diff(prints, prepend=~prints[:1]) != 0
            firsts = np.flatnonzero(new)
            ends = cuts(prints[firsts] << np.uint64(64 - bits), owners).tolist()
            flags = [np.unpackbits(np.frombuffer(told[k * owners + o], np.uint8), count=b - a)
                     for o, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            shared = np.concatenate([np.zeros(0, np.uint8), *flags]).astype(bool)
            self.spots.append(np.flatnonzero(shared[np.cumsum(new) - 1]))
        self.cuts = [cuts(keys[spots], owners) for keys, spots in zip(grams.keys, self.spots)]


def _ask(order: int, owners: int, bits: int):
    def run(blocks: pa.Table, common: pa.Table) -> pa.Table:
        grams, block = BlockGrams(read_block(blocks["path"][0].as_py()), order), blocks["block"][0].as_py()
        asked, rows = Asked(grams, common, owners, bits), []
        for k, (spots, ends) in enumerate(zip(asked.spots, asked.cuts)):
            keys, counts = grams.keys[k][spots], grams.counts[k][spots]
            rows += [(k * owners + o, block, pack_sorted(keys[a:b]), pack_numbers(counts[a:b]))
                     for o, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())) if b > a]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        ["owner", "block", "keys", "counts"])
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up one owner's counts over all blocks, and tell each block the sums of its n-grams, in order."""
    keys = [unpack_sorted(k) for k in table["keys"].to_pylist()]
    own = np.concatenate([unpack_numbers(c) for c in table["counts"].to_pylist()])
    _, _, which = distinct(np.concatenate(keys))
    sums = np.bincount(which, weights=own).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys]).tolist()
    totals = [pack_numbers(sums[which[a:b]]) for a, b in zip([0, *ends], ends)]
    stats = np.array([sums.sum(), (sums > 0).sum(), (sums == 1).sum()])
    return pa.table({"block": pa.array([-1, *table["block"].to_pylist()], pa.int64()),
                     "owner": pa.array([table["owner"][0].as_py()] * (len(keys) + 1), pa.int64()),
                     "totals": pa.array([pack_numbers(stats), *totals], pa.binary())})


class Automaton:
    """The states and weighted arcs that the texts of a block can reach."""

    def __init__(self, grams: BlockGrams, tokens: int, once: int, pull: float):
        self.grams, self.order = grams, len(grams.keys)
        whole = tokens + once + 1
        self.unknown = -np.log10(whole)  # one of once + 1 words that share the weight once + 1
        probability = grams.counts[0] / whole
        self.arcs, self.failures = [], []
        for k in range(self.order):
            if k:
                at = grams.first[k]
                context = grams.counts[k - 1][grams.which[k - 1][at - 1]]
                shorter = probability[grams.which[k - 1][at]]
                probability = np.where(grams.counts[k] > 0, (grams.counts[k] + pull * shorter) / (context + pull), 0)
            with np.errstate(divide="ignore"):
                self.arcs.append(np.log10(probability))
            self.failures.append(np.log10(pull / (grams.counts[k] + pull)))

    def scores(self) -> np.ndarray:
        """Read all texts side by side, token by token; each carries the order of its state."""
        grams = self.grams
        longest = np.argsort(-grams.lengths, kind="stable")
        lengths, starts = grams.lengths[longest], grams.starts[longest]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        score, state = np.zeros(len(lengths)), np.zeros(len(lengths), dtype=np.int64)
        for t, n in enumerate(active.tolist()):
            at = starts[:n] + t
            open_texts = np.arange(n)
            for k in range(min(t, self.order - 1), -1, -1):  # from the longest context down the failure arcs
                here = open_texts[state[open_texts] == k]
                if not len(here):
                    continue
                arc = grams.which[k][at[here]]
                seen = grams.counts[k][arc] > 0
                taken, failed = here[seen], here[~seen]
                score[taken] += self.arcs[k][arc[seen]]
                state[taken] = min(k + 1, self.order - 1)
                if k:
                    score[failed] += self.failures[k - 1][grams.which[k - 1][at[failed] - 1]]
                    state[failed] = k - 1
                    moved = np.zeros(n, dtype=bool)
                    moved[taken] = True
                    open_texts = open_texts[~moved[open_texts]]
                else:
                    score[failed] += self.unknown
        out = np.empty(len(lengths))
        out[longest] = score
        return out


def _score(order: int, owners: int, bits: int, stats: tuple[int, int, int], pull: float):
    tokens, distinct, once = stats

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        texts = read_block(blocks["path"][0].as_py())
        grams = BlockGrams(texts, order)
        told = pc.is_valid(answers["common"])
        asked, answers = Asked(grams, answers.filter(told), owners, bits), answers.filter(pc.invert(told))
        for owner, totals in zip(answers["owner"].to_pylist(), answers["totals"].to_pylist()):
            k, part = divmod(owner, owners)
            grams.counts[k][asked.spots[k][asked.cuts[k][part]:asked.cuts[k][part + 1]]] = unpack_numbers(totals)
        counts = grams.counts[0][grams.which[0]]
        base = np.log10((counts + 1) / (tokens + distinct + 1))
        return pa.table([
            texts["doc_id"], pa.array(~texts["learn"].to_numpy()), pa.array(grams.lengths.astype(np.int64)),
            pa.array(np.add.reduceat((counts > 0).astype(np.int64), grams.starts)),
            pa.array(np.full(len(grams.lengths), tokens, np.int64)), pa.array(np.add.reduceat(base, grams.starts)),
            pa.array(Automaton(grams, tokens, once, pull).scores())], names)
    return run


def score_texts(docs: DataFrame, learn_from: Column, order: int = 3, pull: float = 100.0, id_column: str = "doc_id",
                text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text under the n-gram model of the rows where ``learn_from`` holds.

    Tokens are the lower-cased words of a text and an end.  Returns the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with one added count) and ``score``.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                        F.coalesce(learn_from, F.lit(False)).alias("learn"))
    blocks = store_blocks(texts, block_bytes)
    count = blocks.count()
    owners = max(1, (count + 1) // 2)
    bits = min(64, 28 + count.bit_length())  # about a hundred times as many prints as there are sequences
    common = materialize(spread(blocks).mapInArrow(_show(order, owners, bits), "owner long, block long, prints binary")
                         .groupBy("owner").applyInArrow(_common, "block long, owner long, common binary"))
    asked = join_blocks(blocks, common, _ask(order, owners, bits), "owner long, block long, keys binary, counts binary")
    answers = materialize(asked.groupBy("owner").applyInArrow(
        _answer, "block long, owner long, totals binary"))
    stats = np.zeros(3, dtype=np.int64)
    words = answers.where((F.col("block") == -1) & (F.col("owner") < owners)).select("totals")
    for row in words.toLocalIterator():  # three numbers per hash range
        stats += unpack_numbers(row["totals"]).astype(np.int64)
    score = _score(order, owners, bits, tuple(stats.tolist()), pull)
    told = answers.where("block != -1").unionByName(common, allowMissingColumns=True)
    scored = join_blocks(blocks, told, score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                              "train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("doc_id", id_column)
