"""Token-id files: documents encoded with a given tokenizer, packed and read back.

The documents are dealt into ranges of ascending id, encoded where they land and
written as files of packed ids (``simple8b``).  A file holds::

    packed words | documents' own ids | start of each block | token ids per document | counts | magic

as little-endian 64-bit numbers (the documents' own ids as an Arrow stream), so a
reader finds any token id from the end of the file and one block.  Token ids follow each other in document order; every
document ends with ``end_id``.

Null and empty texts are just the end id.  Null ids come first; rows that share an
id follow each other in any order.  An empty table writes no file.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from papergraph.llm.files import open_file, spread, write_file
from papergraph.llm.remembered import Remembered
from papergraph.llm.simple8b import BLOCK, decode, encode
from papergraph.llm.wordcodes import span_codes, text_bytes, word_spans
from papergraph.operators.common import materialize
from papergraph.session import run_dir, ship_package

MAGIC = np.frombuffer(b"S8BTOK02", dtype="<u8")[0]
#: Ids gathered before a file is written (as 64-bit numbers in memory: 16 MB).
FILE_IDS = 2_000_000
#: Normalizers that change no word by what stands beyond the white space around it.
_WORDWISE = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}


def drops_space(definition: str) -> bool:
    """Whether a tokenizer's definition makes it encode each word by itself and drop all white space.

    That holds if it cuts texts into the matches of a pattern of letters, digits
    and classes that exclude white space, and no added token holds white space.
    """
    parts = json.loads(definition)

    def steps(name: str, inner: str) -> list[dict]:
        step = parts.get(name) or {"type": None}
        return step[inner] if step["type"] == "Sequence" else [step]

    for step in steps("normalizer", "normalizers"):
        spaces = step["type"] == "Replace" and step["pattern"] == {"Regex": r"\s+"} and step["content"] == " "
        if step["type"] and step["type"] not in _WORDWISE and not spaces:
            return False
    cut = steps("pre_tokenizer", "pretokenizers")[0]
    if cut["type"] != "Split" or (cut["behavior"], cut["invert"]) != ("Removed", True):
        return False
    pattern = re.sub(r"\[\^\\s[^\]]*\]", "", cut["pattern"].get("Regex", " "))
    plain = re.fullmatch(r"(?:\\p\{[LN]\}|[\w'|+\[\]])*", pattern)
    return bool(plain) and not any(c.isspace() for t in parts.get("added_tokens", []) for c in t["content"])


#: Stands between words that are encoded in one go; words that hold it are encoded alone.
_MARK = "|"


class WordEncoder:
    """Encodes texts; if the tokenizer drops white space, word by word, remembering the words' ids."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.by_word = drops_space(tokenizer.to_str())
        self.mark = self.encode([_MARK])[0]
        self.known = Remembered(lambda words: [self.encode_words([w.decode() for w in words])])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  A call per word would cost more than the encoding itself."""
        plain = [w for w in words if _MARK not in w] if len(self.mark) == 1 else []
        found = np.array(self.encode([f" {_MARK} ".join(plain)])[0], np.uint32)
        cuts = np.flatnonzero(found == self.mark[0]) if plain else []
        if len(cuts) != len(plain) - 1:
            return self.encode(words)
        found = found.tolist()
        ids = iter([found[a:b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(found)])])
        alone = iter(self.encode([w for w in words if _MARK in w]))
        return [next(alone if _MARK in w else ids) for w in words]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and the number of ids of each text."""
        if not self.by_word:
            found = self.encode([t or "" for t in texts.to_pylist()])
            return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(i) for i in found], np.int64)
        data, offsets = text_bytes(texts)
        starts, ends = word_spans(data)
        rows = self.known(data, starts, ends, span_codes(data, starts, ends, exact=True))
        ids, lengths = self.known.tables[0].take(rows)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(starts, offsets)])


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(name: str, definition: str) -> WordEncoder:
    if name not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _ENCODERS[name] = WordEncoder(Tokenizer.from_str(definition))
    return _ENCODERS[name]


def token_file(ids: np.ndarray, lengths: np.ndarray, docs: pa.Array) -> list[bytes]:
    """The parts of a token file."""
    words, blocks = encode(ids)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("doc_id", docs.type)])) as out:
        out.write_batch(pa.record_batch([docs], ["doc_id"]))
    names = sink.getvalue().to_pybytes()
    names += bytes(-len(names) % 8)
    last = [len(ids), len(blocks) - 1, len(lengths), len(names) // 8, MAGIC]
    words, blocks, lengths, last = (np.asarray(part, dtype="<u8").tobytes() for part in (words, blocks, lengths, last))
    return [words, names, blocks, lengths, last]


def read_token_file(path: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All ids of a token file, the number of ids of each document, and the documents' own ids."""
    with open_file(path) as f:
        data = np.frombuffer(f.read(), dtype="<u8")
    n_ids, n_blocks, n_docs, n_names, magic = data[-5:].tolist()
    if magic != int(MAGIC):
        raise ValueError(f"{path} is no token file")
    lengths = data[len(data) - 5 - n_docs:len(data) - 5]
    packed = len(data) - 5 - n_docs - n_blocks - 1 - n_names
    ids = decode(data[:packed])
    if len(ids) != n_ids:
        raise ValueError(f"{path} holds {len(ids)} ids instead of {n_ids}")
    names = pa.ipc.open_stream(data[packed:packed + n_names].tobytes()).read_all()["doc_id"].combine_chunks()
    return ids.astype(np.uint32), lengths.astype(np.int64), names


def read_ids(path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from ``start`` on, reading only the blocks that hold them."""
    with open_file(path) as f:
        size = f.size()
        _, n_blocks, n_docs, _, _ = np.frombuffer(f.read_at(40, size - 40), dtype="<u8").tolist()
        table = size - 40 - 8 * (n_docs + n_blocks + 1)
        first, last = start // BLOCK, min((start + count - 1) // BLOCK, n_blocks - 1) + 1
        a, b = (int(np.frombuffer(f.read_at(8, table + 8 * k), dtype="<u8")[0]) for k in (first, last))
        words = np.frombuffer(f.read_at(8 * (b - a), 8 * a), dtype="<u8")
    return decode(words)[start - first * BLOCK:start - first * BLOCK + count]


def _write(folder: str, name: str, definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        encoder, ids, lengths, docs, count = _encoder(name, definition.value), [], [], [], 0

        def flush(turn: int) -> pa.RecordBatch:
            path = write_file(folder, f"part-{task:06d}-{turn:05d}", ".s8b", token_file(
                np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(docs)))
            return pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int64()), pa.array([turn], pa.int64()), pa.array([path]),
                 pa.array([count], pa.int64()), docs[0][:1]], ["task", "turn", "path", "n_ids", "first_id"])

        turn = 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                found, sizes = encoder(batch["text"])
                found = np.insert(found, np.cumsum(sizes), np.uint32(end_id))
                ids.append(found)
                lengths.append(sizes + 1)
                docs.append(batch["doc_id"])
                count += len(found)
                if count >= FILE_IDS:
                    yield flush(turn)
                    ids, lengths, docs, count, turn = [], [], [], 0, turn + 1
        if docs:
            yield flush(turn)
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, lengths, docs = read_token_file(batch["path"][row].as_py())
            ends = np.cumsum(lengths)
            raw = ids.astype("<u4").tobytes()
            sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array(ends - lengths + batch["before"][row].as_py()), pa.array(lengths),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts and write token files; returns the stored list of files.

    ``tokenizer`` is the path of a tokenizer definition that the driver can read.
    The list has a row per file in order (``task``, ``turn``): ``path``, ``n_ids`` and
    the ``first_id`` of its documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    folder = folder or run_dir(spark, "tokens")
    write = _write(folder, os.path.basename(tokenizer), definition, end_id)
    return materialize(ordered.mapInArrow(
        write, f"task long, turn long, path string, n_ids long, first_id {kind}"))


def read_tokens(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document of the listed token files: id, ``start`` in the whole id stream, ``n_tokens``, ``ids_crc32``."""
    before = F.sum("n_ids").over(Window.orderBy("task", "turn").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("task", "turn", "n_ids").withColumn("before", F.coalesce(before, F.lit(0)))
    placed = spread(files.join(starts.select("task", "turn", "before"), ["task", "turn"]).select("path", "before"))
    kind = files.schema["first_id"].dataType.simpleString()
    return placed.mapInArrow(_read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed(
        "doc_id", id_column)
