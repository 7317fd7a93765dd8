"""Batch inference of one dense vector per document with a supplied encoder.

An encoder is any object with ``encode(list[str]) -> numpy array (n, dim)``,
built by a picklable factory.  Each Python worker builds it once and reuses
it for every Arrow batch of its tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from papergraph.session import ship_package

_ENCODERS: dict = {}


class HashingEncoder:
    """Seeded random vector per token, mean-pooled and scaled to unit length.

    Deterministic and dependency-free: equal texts embed equally.  It carries
    no meaning; it stands in where no trained encoder is available.
    """

    def __init__(self, dim: int = 64, seed: int = 0):
        self.dim = dim
        self.seed = seed
        self._cache: dict[str, np.ndarray] = {}

    def _token(self, token: str) -> np.ndarray:
        vec = self._cache.get(token)
        if vec is None:
            rng = np.random.default_rng(xxhash.xxh64_intdigest(token, seed=self.seed))
            vec = rng.standard_normal(self.dim)
            if len(self._cache) < 1_000_000:
                self._cache[token] = vec
        return vec

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, t in enumerate(texts):
            toks = (t or "").split()
            if toks:
                v = np.mean([self._token(x) for x in toks], axis=0)
                n = np.linalg.norm(v)
                out[i] = v / n if n > 0 else v
        return out


def hashing_encoder_factory(dim: int = 64, seed: int = 0):
    def make():
        return HashingEncoder(dim, seed)
    make.key = ("hashing", dim, seed)
    return make


def embed_documents(docs: DataFrame, id_col: str, text_col: str, factory, dim: int,
                    batch_size: int = 512) -> DataFrame:
    """(id, embedding array<float>) for every row, encoded in batches per task."""
    ship_package(docs.sparkSession)
    key = getattr(factory, "key", id(factory))

    def run(batches):
        enc = _ENCODERS.get(key)
        if enc is None:
            enc = _ENCODERS[key] = factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                vecs = enc.encode(part[text_col].fillna("").tolist())
                yield pd.DataFrame({"id": part[id_col].to_numpy(),
                                    "embedding": [v.astype(np.float32).tolist() for v in vecs]})

    return docs.select(id_col, text_col).mapInPandas(run, "id string, embedding array<float>")
