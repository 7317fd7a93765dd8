"""Typed reading of metadata lines: one JSON object for each paper record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papergraph.functions.feed import BAD_DATE, BAD_ID, BAD_JSON, NOT_OBJECT

TEXT_FIELDS = ("submitter", "authors", "title", "comments", "journal_ref", "doi", "categories", "license", "abstract")
VERSIONS = "array<struct<version: string, created: string>>"
AUTHORS = "array<array<string>>"


def _kind(value: Column) -> Column:
    """The JSON type of a value; a missing value counts as null (VOID)."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def _is_text(value: Column) -> Column:
    return _kind(value).isin("STRING", "VOID")


def _get(value: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(value, path, kind)


def _is_list(value: Column, of) -> Column:
    """Whether a value is missing, null or a list whose elements all pass ``of``."""
    return (_kind(value) == "VOID") | (_kind(value).startswith("ARRAY") & F.coalesce(
        F.forall(_get(value, "$", "array<variant>"), of), F.lit(False)))


def _is_version(value: Column) -> Column:
    return (_kind(value) == "VOID") | (_kind(value).startswith("OBJECT") & _is_text(_get(value, "$.version"))
                                       & _is_text(_get(value, "$.created")))


def record_fault(record: Column) -> Column:
    """Null for a usable parsed line, else why it is not: the first field of a wrong type, for example."""
    date = _get(record, "$.update_date", "string")
    real_date = date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    fault = (F.when(record.isNull(), BAD_JSON)
             .when(~_kind(record).startswith("OBJECT"), NOT_OBJECT)
             .when((_kind(_get(record, "$.id")) != "STRING") | (_get(record, "$.id", "string") == ""), BAD_ID))
    for name in TEXT_FIELDS:
        fault = fault.when(~_is_text(_get(record, f"$.{name}")), f"bad_{name}")
    return (fault.when(~_is_list(_get(record, "$.versions"), _is_version), "bad_versions")
            .when(~_is_list(_get(record, "$.authors_parsed"), lambda author: _is_list(author, _is_text)), "bad_authors_parsed")
            .when((_kind(_get(record, "$.update_date")) != "VOID")
                  & ~(_is_text(_get(record, "$.update_date")) & F.coalesce(real_date, F.lit(False))), BAD_DATE))


def record_fields(record: Column) -> list[Column]:
    """The columns of the paper table, from a usable parsed line."""
    return [_get(record, f"$.{name}", "string").alias(name) for name in ("id", *TEXT_FIELDS)] + [
        _get(record, "$.versions", VERSIONS).alias("versions"),
        F.try_to_date(_get(record, "$.update_date", "string"), "yyyy-MM-dd").alias("update_date"),
        _get(record, "$.authors_parsed", AUTHORS).alias("authors_parsed")]
