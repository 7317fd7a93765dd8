"""How the tokens of two tokenizers line up in the same texts.

Tokenizer A is a byte-level tokenizer, B a piece tokenizer; both read a space and
the text.  Where a token of A and one of B end at the same byte, the texts are
cut into groups, the smallest parts that both encode as whole tokens.  The two
tokens that end a group are linked.  Links are counted over all texts, which
shows for every token of B the token of A it mostly corresponds to.

The token ends of a block of texts are two sorted lists.  Their merge is divided
into pieces of equal work: a binary search along each diagonal of the merge grid
finds where a piece starts in both lists, however unevenly the tokens lie.  A
piece places its own tokens of A in tokens of B; its groups are then stitched to
those of the piece before.

Texts are read twice: first for the links, which are added up over all blocks,
then for the result of each text.  Null and empty texts, and texts whose bytes a
tokenizer does not give back, have no tokens.  Repeated rows count each time.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.files import spread
from papergraph.llm.remembered import Remembered
from papergraph.llm.textblocks import join_blocks, read_block, store_blocks
from papergraph.llm.wordcodes import SPACE, span_codes, text_bytes
from papergraph.operators.common import materialize
from papergraph.session import ship_package

#: Merge steps in a piece.
PIECE = 1 << 16
#: Texts with other white space than space and the controls tab to return are encoded whole.
_ODD_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_LOWER_BLOCK = "▁"  # stands for a space in pieces


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible, else 256 and up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer: ``encode`` a list of texts that start with white space, and the bytes of each token."""

    def __init__(self, encode, token_bytes: list[bytes]):
        self.encode, self.token_bytes = encode, token_bytes
        self.lengths = np.array([len(t) for t in token_bytes], np.int64)
        self.opens = np.array([t[:1].isspace() for t in token_bytes])

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces of one white-space character and a word in one go; a call for each would cost more."""
        found: list[list[int]] = []
        for at in range(0, len(pieces), 1 << 14):
            part = pieces[at:at + (1 << 14)]
            ids = np.array(self.encode(["".join(part)])[0], np.int64)
            cuts = np.append(np.flatnonzero(self.opens[ids]), len(ids)).tolist()
            ids = ids.tolist()
            found += [ids[a:b] for a, b in zip(cuts, cuts[1:])] if len(cuts) == len(part) + 1 else self.encode(part)
        return found


def byte_side(definition: str) -> Side:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_str(definition), byte_letters()
    tokenizer.encode_special_tokens = True
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(letters.get(c, 0) for c in token)
    return Side(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], tokens)


def piece_side(model: bytes) -> Side:
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    size = tokenizer.vocab_size()
    tokens = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace(_LOWER_BLOCK, " ").encode()
              for i, p in enumerate(tokenizer.id_to_piece(list(range(size))))]

    def encode(texts: list[str]) -> list[list[int]]:
        # The tokenizer adds a space in front.  A line break keeps it apart; both are tokens of their own.
        return [ids[2:] for ids in tokenizer.encode(["\n" + t for t in texts], num_threads=1)]
    return Side(encode, tokens)


def piece_starts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of ``work`` steps of the merge of two sorted arrays starts in them; of equals, a's come first."""
    steps = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low, steps - low
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[steps[open_] - 1 - middle]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ends that two sorted arrays of distinct ends share, in each of them."""
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at_a, at_b = piece_starts(a, b, work)
    for i, j, i_end, j_end in zip(at_a.tolist(), at_b.tolist(), at_a[1:].tolist(), at_b[1:].tolist()):
        # The last end of a piece may equal the first one of b's after it, so that piece's groups close there.
        own = b[j:j_end + 1]
        holder = np.searchsorted(own, a[i:i_end])
        same = np.flatnonzero(own[np.minimum(holder, len(own) - 1)] == a[i:i_end]) if len(own) else holder[:0]
        in_a.append(same + i)
        in_b.append(holder[same] + j)
    return np.concatenate(in_a), np.concatenate(in_b)


class Aligner:
    """Encodes texts with both tokenizers and finds their common ends."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.known = Remembered(self.encode, columns=2, most=1_000_000)
        #: Each id of A with "," and with "|" after it, then each of B with "," and with ";".
        self.written = np.array([f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;")) for mark in marks
                                 for i in range(len(side.lengths))], dtype=object)

    def encode(self, pieces: list[bytes]) -> list[list[list[int]]]:
        """Both tokenizers' ids of each piece; none if one of them does not give its bytes back."""
        simple = np.array([len(p) > 1 and p.split() == [p[1:]] and _LOWER_BLOCK.encode() not in p for p in pieces])
        order, found = np.argsort(~simple, kind="stable").tolist(), []
        texts = [pieces[i].decode() for i in order]
        count = int(simple.sum())
        for side in (self.a, self.b):
            ids = side.encode_pieces(texts[:count]) + side.encode(texts[count:])
            column: list = [None] * len(pieces)
            for i, own in zip(order, ids):
                column[i] = own
            found.append(column)
        for i, piece in enumerate(pieces):
            if any(b"".join([side.token_bytes[t] for t in column[i]]) != piece for side, column in zip((self.a, self.b), found)):
                found[0][i] = found[1][i] = []
        return found

    def __call__(self, texts: pa.Array) -> Aligned:
        filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False)
        some = texts.filter(pa.array(filled))
        data, offsets = text_bytes(some)
        data = np.concatenate([np.array([32], np.uint8), data[:-1]]) if len(data) else data  # a space before each text
        gaps = SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = gaps[1:] & ~gaps[:-1]
        whole = pc.match_substring_regex(some, _ODD_SPACE).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(whole).tolist():
            cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        rows = self.known(data, starts, ends, span_codes(data, starts, ends, exact=True))
        pieces = np.diff(np.searchsorted(starts, offsets))
        lost = self.known.tables[0].starts[rows + 1] == self.known.tables[0].starts[rows]
        of = np.repeat(np.arange(len(some)), pieces)
        good = np.bincount(of[lost], minlength=len(some)) == 0
        filled[np.flatnonzero(filled)[~good]] = False
        rows, pieces = rows[good[of]], pieces[good]
        return Aligned(self, filled, pieces, *(table.take(rows) for table in self.known.tables))


class Aligned:
    """The tokens of a batch of texts: ids, common ends, and where each text's start."""

    def __init__(self, aligner: Aligner, filled: np.ndarray, pieces: np.ndarray, a, b):
        (self.a, n_a), (self.b, n_b) = a, b
        self.aligner, self.filled = aligner, filled
        last = np.cumsum(pieces)
        self.last_a, self.last_b = (np.concatenate([[0], np.cumsum(n)])[last] for n in (n_a, n_b))
        self.in_a, self.in_b = common_ends(np.cumsum(aligner.a.lengths[self.a]), np.cumsum(aligner.b.lengths[self.b]))
        self.last_group = np.searchsorted(self.in_a, self.last_a)

    def pairs(self) -> np.ndarray:
        """The linked ids of both tokenizers, B's in the upper half."""
        return (self.b[self.in_b].astype(np.int64) << 32) | self.a[self.in_a]

    def per_text(self, lasts: np.ndarray) -> np.ndarray:
        """Differences of running totals, for all texts of the batch."""
        out = np.zeros(len(self.filled), np.int64)
        out[self.filled] = np.diff(lasts, prepend=0)
        return out

    def groups(self) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of A, then those of B."""
        ends_a, ends_b = self.in_a + 1, self.in_b + 1
        sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        n_a, n_b = len(self.aligner.a.lengths), len(self.aligner.b.lengths)
        shown_a, shown_b = self.a.astype(np.int64), self.b.astype(np.int64) + 2 * n_a
        shown_a[self.in_a] += n_a
        shown_b[self.in_b] += n_b
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.repeat(ends_b - sizes_b, sizes_a)] = shown_a
        order[np.arange(len(self.b)) + np.repeat(ends_a, sizes_b)] = shown_b
        written, out, at = self.aligner.written, [""] * len(self.filled), 0
        for i, end in zip(np.flatnonzero(self.filled).tolist(), (self.last_a + self.last_b).tolist()):
            out[i] = "".join(written[order[at:end]].tolist())[:-1]
            at = end
        return pa.array(out, pa.string())


_ALIGNERS: dict[str, Aligner] = {}


class Definitions:
    """Both tokenizers' files, sent to every executor once; a worker keeps what it builds from them."""

    def __init__(self, spark: SparkSession, a: bytes, b: bytes):
        self.key = hashlib.sha256(a + b).hexdigest()
        self.a, self.b = spark.sparkContext.broadcast(a), spark.sparkContext.broadcast(b)

    def aligner(self) -> Aligner:
        if self.key not in _ALIGNERS:
            _ALIGNERS.clear()
            _ALIGNERS[self.key] = Aligner(byte_side(self.a.value.decode()), piece_side(self.b.value))
        return _ALIGNERS[self.key]


#: Rows of a block that are encoded at a time.
ROWS = 256


def _slices(path: str) -> Iterator[pa.RecordBatch]:
    table = read_block(path)
    for at in range(0, len(table), ROWS):
        yield table.slice(at, ROWS).combine_chunks().to_batches()[0]


def _links(definitions: Definitions):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = definitions.aligner()
        for batch in batches:
            for block, path in zip(batch["block"].to_pylist(), batch["path"].to_pylist()):
                pairs, times = np.unique(np.concatenate([align(part["text"]).pairs() for part in _slices(path)]),
                                         return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(times)],
                                                 ["block", "pair", "times"])
    return run


def _results(definitions: Definitions):
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def run(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        align, out = definitions.aligner(), []
        counts = counts.sort_by("pair")
        known, count, best = (counts[c].to_numpy() for c in ("pair", "links", "best"))
        for part in _slices(blocks["path"][0].as_py()):
            found = align(part["text"])
            rows = np.searchsorted(known, found.pairs())
            totals = [np.concatenate([[0], np.cumsum(x[rows], dtype=np.int64)])[found.last_group] for x in (best, count)]
            columns = [found.last_a, found.last_b, found.last_group, found.last_group, *totals]
            out.append(pa.table([part["doc_id"], *(pa.array(found.per_text(c)) for c in columns), found.groups()], names))
        return pa.concat_tables(out)
    return run


def align_tokens(docs: DataFrame, byte_tokenizer: bytes, piece_tokenizer: bytes,
                 id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Line up the tokens of two tokenizers, given as the contents of their files.

    Returns the texts and the links.  Texts: the id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links that are the most frequent one of their token of B),
    ``count_sum`` (how often the links occur in all texts) and ``groups`` as
    ``a1,a2|b1;a3|b2,b3``.  Links: ``a``, ``b``, ``links`` (how often they are linked) and
    ``best``, stored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    definitions = Definitions(spark, byte_tokenizer, piece_tokenizer)
    blocks = store_blocks(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")))
    found = materialize(spread(blocks).mapInArrow(_links(definitions), "block long, pair long, times long"))
    links = materialize(found.groupBy("pair").agg(F.sum("times").alias("links"))
                        .withColumn("b", F.shiftright("pair", 32).cast("int")))
    most = links.groupBy("b").agg(F.max("links").alias("most"))
    links = materialize(links.join(most, "b").select(
        "pair", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("a"), "b", "links",
        (F.col("links") == F.col("most")).alias("best")))
    counts = found.select("block", "pair").join(links.select("pair", "links", "best"), "pair")
    texts = join_blocks(
        blocks, counts, _results(definitions), f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                        "groups string")
    return texts.withColumnRenamed("doc_id", id_column), links.drop("pair")
