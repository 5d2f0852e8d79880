"""Filing frames: landed JSON documents to one long table of company facts.

A frame document is ``{"taxonomy", "tag", "ccp", "uom", ..., "data": [{"accn",
"cik", "entityName", "loc", "start", "end", "val"}]}``. Bodies are parsed once
into Spark's VARIANT type (``try_parse_json``), which gives NULL for text that
is not JSON, so malformed copies are classified rather than failing the job.
One VARIANT holds 128 MiB at most, so of long documents each entry becomes one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = [
    "path", "fetched_at", "tag", "uom", "ccp", "page", "pos", "cik", "accn",
    "entity_name", "loc", "start_date", "end_date", "val",
]
# Shorter documents fit into one VARIANT, which takes a few bytes for every byte of text at most.
WHOLE_DOCUMENT_BYTES = 16 << 20
DOCUMENT_DDL = "tag string, uom string, ccp string, data array<variant>"


def classify_copies(frame_files: DataFrame, whole_bytes: int = WHOLE_DOCUMENT_BYTES) -> DataFrame:
    """One row per landed copy with its parsed data array and a readability reason.

    ``data`` is the document's data array as ``array<variant>``; it is non-NULL
    exactly when the body is a JSON object holding a data array (``readable``).
    ``reason`` is NULL for readable copies, else 'empty', 'not_json' or 'no_data'.
    Documents of more than ``whole_bytes`` are parsed entry by entry, at any length.
    """
    long = F.octet_length("body") > whole_bytes
    parsed = frame_files.select(
        "path", "fetched_at", "body",
        F.when(~long, F.expr("try_parse_json(body)")).alias("doc"),
        F.when(long, F.from_json("body", DOCUMENT_DDL)).alias("entries"))

    def field(name: str, typ: str) -> Column:
        return F.coalesce(F.expr(f"try_variant_get(doc, '$.{name}', '{typ}')"), F.col(f"entries.{name}"))

    fields = parsed.select(
        "path", "fetched_at", "body", "doc", field("tag", "string").alias("tag"), field("uom", "string").alias("uom"),
        field("ccp", "string").alias("ccp"), field("data", "array<variant>").alias("data"))
    is_json = F.col("doc").isNotNull() | (long & F.get_json_object("body", "$").isNotNull())
    return fields.select(
        "path", "fetched_at", "tag", "uom", "ccp", "data",
        F.when(F.col("data").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("body").rlike(r"^\s*$"), F.lit("empty"))
        .when(is_json, F.lit("no_data"))
        .otherwise(F.lit("not_json"))
        .alias("reason"),
        F.col("data").isNotNull().alias("readable"))


def page_number(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"page-(\d+)\.json$", 1).cast("long")


def latest_readable(copies: DataFrame) -> DataFrame:
    """Per path, the readable copy with the latest ``fetched_at``.

    ``max_by`` aggregates partially before the shuffle, so repeated copies of a
    path collapse map-side and only one document per path and task moves.
    """
    readable = copies.filter("readable")
    return (
        readable.groupBy("path")
        .agg(F.max_by(F.struct("fetched_at", "tag", "uom", "ccp", "data"), F.col("fetched_at")).alias("c"))
        .select("path", "c.*")
    )


def explode_facts(chosen: DataFrame) -> DataFrame:
    """One row per element of each chosen copy's data array, fields typed as written."""
    e = chosen.select(
        "path", "fetched_at", "tag", "uom", "ccp",
        page_number().alias("page"),
        F.posexplode("data").alias("pos", "e"),
    )

    def field(name: str, typ: str):
        return F.expr(f"try_variant_get(e, '$.{name}', '{typ}')")

    return e.select(
        "path", "fetched_at", "tag", "uom", "ccp", "page",
        F.col("pos").cast("long").alias("pos"),
        field("cik", "bigint").alias("cik"),
        field("accn", "string").alias("accn"),
        field("entityName", "string").alias("entity_name"),
        field("loc", "string").alias("loc"),
        F.expr("try_to_date(try_variant_get(e, '$.start', 'string'), 'yyyy-MM-dd')").alias("start_date"),
        F.expr("try_to_date(try_variant_get(e, '$.end', 'string'), 'yyyy-MM-dd')").alias("end_date"),
        field("val", "double").alias("val"),
    )


def ingest_facts(frame_files: DataFrame) -> DataFrame:
    """Facts of the latest readable copy of every landed path.

    Identical landed rows, input order and unreadable later copies do not
    change the result; a path with no readable copy yields nothing.
    """
    return explode_facts(latest_readable(classify_copies(frame_files)))


def unreadable_copies(copies: DataFrame) -> DataFrame:
    """Every distinct unreadable (path, fetched_at) with its reason.

    ``recovered``: the path has a readable copy at any time; ``latest``: no copy
    of the path has a later ``fetched_at``. Per-path facts are aggregated first
    and joined back, so no window holds a path's copies in one task.
    """
    copies = copies.select("path", "fetched_at", "reason", "readable")
    per_path = copies.groupBy("path").agg(
        F.max(F.col("readable").cast("int")).alias("any_readable"),
        F.max("fetched_at").alias("last_fetch"),
    )
    bad = copies.filter(~F.col("readable")).select("path", "fetched_at", "reason").distinct()
    return bad.join(per_path, "path").select(
        "path",
        "fetched_at",
        "reason",
        (F.col("any_readable") == 1).alias("recovered"),
        (F.col("fetched_at") >= F.col("last_fetch")).alias("latest"),
    )


def first_value_per_company(frame_files: DataFrame, readable_only: bool = True) -> DataFrame:
    """Per (path, copy, cik): the val of the company's first entry by position."""
    copies = classify_copies(frame_files)
    if readable_only:
        copies = copies.filter("readable")
    # identical copies give identical entries, which the aggregate merges
    facts = explode_facts(copies)
    return facts.groupBy("path", "fetched_at", "cik").agg(
        F.min_by("val", "pos").alias("val")
    )
