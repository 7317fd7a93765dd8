"""The corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_what_each_stage_rejects(spark, scratch):
    rng = random.Random(4)
    words = ["the", "of", "and", "to", "in", "is", "that", *[f"{a}{b}" for a in ("ba", "ko", "lu", "mi") for b in ("ren", "tas", "vol", "dir")]]

    def prose(n):
        return ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(n // 12)) + "."
    good = [prose(240) for _ in range(20)]
    item = " ".join(rng.choices(words, k=40))
    rows = [(i, t, "en", "a" if i % 2 else "b", len(t)) for i, t in enumerate(good)]
    rows += [(100, good[3], "en", "a", 1), (101, item + " " + good[5][:200], "en", "a", 1), (102, "# # #", "en", "a", 1), (103, None, None, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in found}
    assert ids and ids <= set(range(20))
    assert sorted(r.start for r in found)[0] == 0 and all(r.n_tokens > 200 for r in found)
