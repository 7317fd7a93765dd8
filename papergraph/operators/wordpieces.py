"""Batch inference with a sentence encoder given as an ONNX file and its word pieces."""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.functions import text
from papergraph.session import ship_package

WORD = regex.compile(r"[\p{L}\p{Nd}]+|[^\s\p{L}\p{Nd}]")
#: Tokens that go through the encoder at once (a longer text goes alone).
BATCH_TOKENS = 16_384
REMEMBERED_WORDS = 1_000_000


class WordPieces:
    """Cuts words into the longest listed pieces; ``##`` marks pieces that continue a word."""

    def __init__(self, pieces: list[str]):
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        found, start = [], 0
        while start < len(word):
            mark = "##" if start else ""
            for end in range(min(len(word), start + self.longest), start, -1):
                piece = self.ids.get(mark + word[start:end])
                if piece is not None:
                    break
            else:
                return [self.ids["[UNK]"]]
            found.append(piece)
            start = end
        return found

    def encode(self, plain: str) -> list[int]:
        out = [self.ids["[CLS]"]]
        for word in WORD.findall(plain):
            ids = self.known.get(word)
            if ids is None:
                ids = self.word(word)
                if len(self.known) < REMEMBERED_WORDS:
                    self.known[word] = ids
            out += ids
        return out + [self.ids["[SEP]"]]


def batches_of_equal_length(lengths: np.ndarray, most_tokens: int = BATCH_TOKENS):
    """Positions of texts, shortest first, in batches of at most ``most_tokens``.

    Texts in a batch are equally long: beside longer ones, padding would shift a vector by its rounding.
    """
    batch: list[int] = []
    for i in np.argsort(lengths, kind="stable"):
        if batch and (lengths[i] != lengths[batch[0]] or (len(batch) + 1) * lengths[i] > most_tokens):
            yield batch
            batch = []
        batch.append(i)
    if batch:
        yield batch


def encode_texts(docs: DataFrame, model: bytes, pieces: list[str], most_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(id, n_tokens, embedding) for every row (id, text); null counts as empty text.

    Case and accents do not matter, whole texts are read, and texts of equal
    length share a batch.  Each task loads the encoder once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((bytes(model), list(pieces)))

    def run(parts):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        file, listed = shared.value
        encoder = onnxruntime.InferenceSession(file, options, providers=["CPUExecutionProvider"])
        cutter = WordPieces(listed)
        for part in parts:
            ids = [cutter.encode(plain) for plain in part["plain"]]
            lengths = np.array([len(x) for x in ids], dtype=np.int64)
            vectors: list = [None] * len(ids)
            for batch in batches_of_equal_length(lengths, most_tokens):
                tokens = np.array([ids[i] for i in batch], dtype=np.int64)
                inputs = {"input_ids": tokens, "attention_mask": np.ones_like(tokens)}
                found = encoder.run(["sentence_embedding"], inputs)[0]
                for i, vector in zip(batch, found):
                    vectors[i] = vector
            yield pd.DataFrame({"id": part["id"], "n_tokens": lengths.astype(np.int32), "embedding": vectors})

    plain = text.remove_accents(F.lower(F.coalesce("text", F.lit("")))).alias("plain")
    return docs.select("id", plain).mapInPandas(run, "id string, n_tokens int, embedding array<float>")
