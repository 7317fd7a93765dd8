"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A three-letter sequence is
bound into one vector: the product of its letters' vectors, each rotated by its
place.  A text's profile is the sum of its sequences' vectors, a language's
prototype the sum of the profiles of its training texts, and a text gets the
language whose prototype has the largest cosine with its profile.

Sequences run over letters of any script, lower-cased; everything between two
words counts as one gap.  Texts without letters, null or empty, are ``und`` with
score 0, as are all texts if there is nothing to learn from.  Equal cosines go to
the language that comes first by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papergraph.session import ship_package

DIMENSIONS = 1024
#: Letters share this many vectors; slot 0 is the gap between words.
SLOTS = 128
_SEED = 5

_LETTERS = np.random.default_rng(_SEED).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))


def _slots(codes: range | list[int]) -> np.ndarray:
    """The slot of each code point: 0 unless it is a letter, equal for both cases."""
    table = np.zeros(len(codes), dtype=np.uint8)
    for at, code in enumerate(codes):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[at] = 1 + (ord(low[0]) * 40503 >> 4) % (SLOTS - 1) if ord(low[0]) > 127 else ord(low[0]) - 96
    return table


_SLOTS: list[np.ndarray] = []


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all three-letter sequences of all texts, and the text each belongs to."""
    if not _SLOTS:
        _SLOTS.append(_slots(range(1 << 16)))
    joined = "\n\n".join(t or "" for t in texts) + "\n\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    slots = _SLOTS[0][np.minimum(points, 0xFFFF)]
    high = np.flatnonzero(points > 0xFFFF)  # emoji, but also letters of rarer scripts
    distinct, which = np.unique(points[high], return_inverse=True)
    slots[high] = _slots(distinct.tolist())[which]
    owner = np.repeat(np.arange(len(texts)), [len(t or "") + 2 for t in texts])
    keep = slots > 0
    keep[1:] |= slots[:-1] > 0  # one gap after each word
    slots, owner = slots[keep].astype(np.int32), owner[keep]
    codes = (slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:]
    inside = owner[:-2] == owner[2:]
    # A text of one or two letters still has the sequence that ends in its gap.
    short = np.bincount(owner[:-2][inside], minlength=len(texts)) == 0
    lone = np.flatnonzero(short[owner] & (slots > 0))
    extra = slots[lone] * SLOTS * SLOTS
    return np.concatenate([codes[inside], extra]), np.concatenate([owner[:-2][inside], owner[lone]])


def profiles(texts: list[str | None]) -> np.ndarray:
    """The summed sequence vectors of each text (rows of zeros for texts without letters)."""
    codes, owner = sequences(texts)
    distinct, which = np.unique(codes, return_inverse=True)
    first, second, third = distinct // SLOTS // SLOTS, distinct // SLOTS % SLOTS, distinct % SLOTS
    vectors = np.roll(_LETTERS, 2, axis=1)[first] * np.roll(_LETTERS, 1, axis=1)[second] * _LETTERS[third]
    counts = np.bincount(owner * max(1, len(distinct)) + which, minlength=len(texts) * len(distinct))
    return counts.reshape(len(texts), len(distinct)).astype(np.float32) @ vectors.astype(np.float32)


def _chunks(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in _chunks(batches):
        found, langs = profiles(batch["text"].to_pylist()), np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + found[langs == lang].sum(axis=0, dtype=np.float64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array([v.tolist() for v in sums.values()])], ["lang", "part"])


def learn_prototypes(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> dict[str, np.ndarray]:
    """The prototype of every language in ``docs``: one vector each, summed where the texts lie."""
    ship_package(docs.sparkSession)
    labelled = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    parts = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).mapInArrow(
        _learn, "lang string, part array<double>")
    sums = parts.select("lang", F.posexplode("part").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("v")).collect()
    found = {r["lang"]: np.array([x["x"] for x in r["v"]]) for r in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def _predict(prototypes: dict[str, np.ndarray]):
    names = np.array([*prototypes, "und"], dtype=object)
    matrix = np.array([*prototypes.values()] or np.zeros((0, DIMENSIONS))).astype(np.float32).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            found = profiles(batch["text"].to_pylist())
            lengths = np.linalg.norm(found, axis=1)
            cosines = np.hstack([found @ matrix / np.maximum(lengths, 1e-9)[:, None], np.full((len(found), 1), -2.0)])
            best = np.where(lengths > 0, cosines.argmax(axis=1), len(names) - 1)
            score = np.where(best < len(names) - 1, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0)
            kept = [batch[c] for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))],
                [*[c for c in batch.schema.names if c != "text"], "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> DataFrame:
    """Predict the language of every text, learning from the labelled rows where ``learn_from`` holds.

    Returns the id, ``held_out`` (the row was not learnt from), ``lang_pred`` and
    ``score``, the cosine with the prototype, at least 0.
    """
    learn = F.coalesce(learn_from, F.lit(False))
    prototypes = learn_prototypes(docs.where(learn), lang_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), (~learn).alias("held_out"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_predict(prototypes), f"doc_id {kind}, held_out boolean, lang_pred string, score double"
                           ).withColumnRenamed("doc_id", id_column)
