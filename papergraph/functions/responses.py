"""Classification and parsing of stored citation-service answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answer classes, in the order they are tested.
ERROR, THROTTLED, MALFORMED, OK = "error", "throttled", "malformed", "ok"

_TOP_LEVEL = "map<string,string>"
_LISTS = ("struct<references: array<struct<archiveId: string>>, "
          "citations: array<struct<archiveId: string>>>")


def top_level(body: Column) -> Column:
    """Top-level keys and values of a JSON object; null for anything else."""
    return F.from_json(body, _TOP_LEVEL)


def response_class(body: Column) -> Column:
    """'error' if the object has key error; else 'throttled' if a top-level
    value is the string Forbidden; else 'malformed' if the body is null, not
    JSON, not an object or has no references key; else 'ok'."""
    m = top_level(body)
    return (
        F.when(m.isNull(), F.lit(MALFORMED))
        .when(F.map_contains_key(m, "error"), F.lit(ERROR))
        .when(F.exists(F.map_values(m), lambda v: v == "Forbidden"), F.lit(THROTTLED))
        .when(~F.map_contains_key(m, "references"), F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )


def reference_lists(body: Column) -> Column:
    """The references and citations lists of an answer."""
    return F.from_json(body, _LISTS)


def neighbour_ids(body: Column) -> Column:
    """Distinct, non-empty archive ids of references and citations (missing
    lists count as empty)."""
    lists = reference_lists(body)
    refs = F.coalesce(lists.getField("references").getField("archiveId"), F.array().cast("array<string>"))
    cits = F.coalesce(lists.getField("citations").getField("archiveId"), F.array().cast("array<string>"))
    both = F.array_distinct(F.concat(refs, cits))
    return F.filter(both, lambda x: x.isNotNull() & (x != ""))


def reference_ids(body: Column) -> Column:
    lists = reference_lists(body)
    ids = F.coalesce(lists.getField("references").getField("archiveId"), F.array().cast("array<string>"))
    return F.filter(ids, lambda x: x.isNotNull() & (x != ""))


def citation_ids(body: Column) -> Column:
    lists = reference_lists(body)
    ids = F.coalesce(lists.getField("citations").getField("archiveId"), F.array().cast("array<string>"))
    return F.filter(ids, lambda x: x.isNotNull() & (x != ""))
