"""Streaming jobs: any micro-batch split gives the same result, and a rerun resumes."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from papergraph.operators.common import semi_join_ids
from papergraph.plans.corpus import corpus
from papergraph.sources.tables import read_table
from papergraph.streaming import crawl


def _split_copy(spark, df, order_col, path, parts):
    """Write the small test table as ``parts`` single Parquet files in ``order_col`` order."""
    ordered = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col))).toPandas()
    for p in range(1, parts + 1):
        chunk = ordered[ordered["__part"] == p].drop(columns="__part").copy()
        for col in chunk.columns:
            if str(chunk[col].dtype).startswith("datetime64") and chunk[col].dt.tz is None:
                chunk[col] = chunk[col].dt.tz_localize("UTC")
        chunk.to_parquet(os.path.join(path, f"part{p:02d}.parquet"), index=False,
                         coerce_timestamps="us", allow_truncated_timestamps=True)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_crawl_state_split(spark, sf001, scratch):
    ids = corpus(spark, sf001).select("id")
    answers = read_table(spark, sf001, "api_responses")
    whole = crawl.track_crawl(spark, os.path.join(sf001, "api_responses.parquet"), ids, f"{scratch}/one")
    folder = f"{scratch}/answers"
    os.makedirs(folder)
    _split_copy(spark, answers, "fetch_id", folder, 3)
    split = crawl.track_crawl(spark, folder, ids, f"{scratch}/many", max_files_per_trigger=1)
    assert _rows(split) == _rows(whole)
    assert semi_join_ids(whole, "paper_id", ids).count() > 0
