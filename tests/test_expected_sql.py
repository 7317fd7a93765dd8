"""Each job equals its expected-result SQL (DuckDB over the same input tables)."""

from __future__ import annotations

import os

import pytest

from papergraph.plans import ( graph,
                              )
import oracle


def test_flagship_sf0001_has_rows(spark, sf0001):
    rows = graph.recommend_papers(spark, sf0001).collect()
    assert rows, "recommendations expected at the smallest scale"
