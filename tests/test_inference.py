"""Batch inference jobs: encoder embeddings and topics of new feed papers."""

from __future__ import annotations

import math

import numpy as np

from papergraph.operators import embedding


def test_equal_texts_embed_equally(spark):
    rows = [("a", "deep graph model"), ("b", "deep graph model"), ("c", "protein folding"), ("d", "")]
    docs = spark.createDataFrame(rows, "id string, text string").repartition(3)
    out = {r["id"]: np.array(r["embedding"]) for r in
           embedding.embed_documents(docs, "id", "text", embedding.hashing_encoder_factory(16), 16).collect()}
    assert np.allclose(out["a"], out["b"]) and not np.allclose(out["a"], out["c"])
    assert math.isclose(float(np.linalg.norm(out["a"])), 1.0, rel_tol=1e-6)
    assert np.allclose(out["d"], 0.0)
