"""Import of the metadata dump: JSON lines in, the typed paper table out."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.functions import metadata
from papergraph.operators.common import materialize
from papergraph.sources import storage


def import_dump(spark: SparkSession, dump: str, out_dir: str) -> DataFrame:
    """Import every line of the text files in ``dump``; returns the stored paper table.

    Writes ``papers`` (one row for each usable line, repeats kept), ``rejected``
    (line, reason) and ``report.json`` with the lines read, imported and rejected,
    each in place of an earlier import's.  A line is usable if it is a JSON object
    with an id and no field of a wrong type.  A line ends at a line feed only.
    """
    lines = spark.read.option("lineSep", "\n").text(dump)
    record = F.col("record")
    parsed = lines.select("value", F.try_parse_json("value").alias("record")).select(
        "value", metadata.record_fault(record).alias("reason"), *metadata.record_fields(record))
    parsed = materialize(parsed)  # each line is parsed once; a filter on the reason would parse it again
    usable = F.col("reason").isNull()
    parsed.where(usable).drop("value", "reason").write.mode("overwrite").parquet(f"{out_dir}/papers")
    (parsed.where(~usable).select(F.col("value").alias("line"), "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/rejected"))
    papers = spark.read.parquet(f"{out_dir}/papers")
    counts = {"read": parsed.count(), "imported": papers.count(),
              "rejected": spark.read.parquet(f"{out_dir}/rejected").count()}
    storage.write_marker(spark, f"{out_dir}/report.json", json.dumps(counts))
    return papers
