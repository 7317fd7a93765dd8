"""The ONNX sentence encoder: word pieces by hand, and vectors that do not depend on the batch."""

from __future__ import annotations

import numpy as np

from papergraph.operators.wordpieces import WordPieces, encode_texts


def test_words_are_cut_into_the_longest_pieces():
    cutter = WordPieces(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "deep", "de", "##ep", "##er", "##e", "."])
    assert cutter.encode("deep deeper. dex") == [2, 4, 4, 7, 9, 1, 3]
    assert cutter.encode("") == [2, 3]


def test_batches_case_and_accents_do_not_change_a_vector(spark, sf0001):
    encoder = spark.read.parquet(f"{sf0001}/sentence_encoder.parquet").first()
    texts = {"a": "Deep graph models, 2021.", "b": "DEEP GRÁPH models, 2021.", "c": None, "d": "model " * 3000,
             "e": "data", "f": "日本 graphs"}
    docs = spark.createDataFrame(list(texts.items()), "id string, text string")

    def run(df, most):
        return {r["id"]: r for r in encode_texts(df, encoder["model"], encoder["pieces"], most).collect()}

    together, alone = run(docs.coalesce(1), 1_000_000), run(docs.repartition(3), 1)
    for name in texts:
        assert together[name]["n_tokens"] == alone[name]["n_tokens"]
        assert np.allclose(together[name]["embedding"], alone[name]["embedding"], atol=1e-5)
    assert np.allclose(together["a"]["embedding"], together["b"]["embedding"], atol=1e-5)
    assert together["c"]["n_tokens"] == 2 and together["d"]["n_tokens"] >= 3002
