"""Courier pages to raw objects, the courier dimension and its name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.keys import number_rows
from ledgerline.operators.records import last_per_key

OBJECT_ORDER = ["fetched_at", "page_offset", "pos"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Each page with its body decoded as a JSON array (``items`` null when the body is not one)."""
    return pages.withColumn("items", F.try_variant_get(J.parse(F.col("body")), "$", "array<variant>"))


def bad_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON array: (fetch_id, fetched_at, page_offset, reason)."""
    return (
        parse_pages(pages)
        .filter(F.col("items").isNull())
        .select("fetch_id", "fetched_at", "page_offset", F.lit("unparseable_body").alias("reason"))
    )


def land_objects(pages: DataFrame) -> DataFrame:
    """One row per JSON object of every parseable body, the object kept whole beside its key.

    Columns: fetch_id, fetched_at, page_offset, pos (index in the array), seq
    (page_offset + pos), _id (null if absent), data (the object as JSON text),
    name (only when a JSON string) and has_name.
    """
    items = parse_pages(pages).filter(F.col("items").isNotNull())
    exploded = items.select("fetch_id", "fetched_at", "page_offset", F.posexplode("items").alias("pos", "obj"))
    objects = exploded.filter(J.is_object(F.col("obj")))
    return objects.select(
        "fetch_id",
        "fetched_at",
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset").cast("long") + F.col("pos")).alias("seq"),
        J.text(F.col("obj"), "_id").alias("_id"),
        J.to_text(F.col("obj")).alias("data"),
        J.string(F.col("obj"), "name").alias("name"),
        J.is_string(F.col("obj"), "name").alias("has_name"),
    )


def courier_first_seen(objects: DataFrame) -> DataFrame:
    """(_id, first_seen): earliest fetch listing the courier; a record is known from then on."""
    return objects.filter(F.col("_id").isNotNull()).groupBy("_id").agg(F.min("fetched_at").alias("first_seen"))


def courier_first_named(objects: DataFrame) -> DataFrame:
    """(_id, first_named): earliest fetch giving the courier a string name (dimension entry time)."""
    return (
        objects.filter(F.col("_id").isNotNull() & F.col("has_name"))
        .groupBy("_id")
        .agg(F.min("fetched_at").alias("first_named"))
    )


def latest_names(objects: DataFrame) -> DataFrame:
    """(_id, name): the name of each courier's last object (by fetch, page, position) whose name is a string."""
    named = objects.filter(F.col("_id").isNotNull() & F.col("has_name"))
    return last_per_key(named, ["_id"], OBJECT_ORDER).select("_id", "name")


def unnamed_couriers(objects: DataFrame) -> DataFrame:
    """Couriers never given a string name: they get no dimension row."""
    ids = objects.filter(F.col("_id").isNotNull()).select("_id").distinct()
    named = objects.filter(F.col("_id").isNotNull() & F.col("has_name")).select("_id").distinct()
    return ids.join(named, "_id", "left_anti")


def dim_couriers(objects: DataFrame) -> DataFrame:
    """Type-1 courier dimension: (id, _id, name), ids 1..n in ascending _id (byte order)."""
    return number_rows(latest_names(objects), ["_id"]).select("id", "_id", "name")


def stage_couriers(objects: DataFrame) -> DataFrame:
    """Staged couriers after applying every fetch in order: (id, _id, data).

    Per _id the data is that of its last object (latest fetch, then page and position);
    ids are 1..n in ascending _id. Couriers missing from later fetches stay.
    """
    keyed = objects.filter(F.col("_id").isNotNull())
    last = last_per_key(keyed, ["_id"], OBJECT_ORDER).select("_id", "data")
    return number_rows(last, ["_id"]).select("id", "_id", "data")


def name_history(objects: DataFrame) -> DataFrame:
    """Type-2 name history: one row per (courier, name period).

    Observations are per fetch: the courier's last object of the fetch whose name is a
    string. Consecutive equal names merge; a fetch missing the courier ends nothing.
    """
    named = objects.filter(F.col("_id").isNotNull() & F.col("has_name"))
    per_fetch = last_per_key(named, ["_id", "fetched_at"], ["page_offset", "pos"]).select("_id", "fetched_at", "name")
    w = Window.partitionBy("_id").orderBy("fetched_at")
    starts = (
        per_fetch.withColumn("_prev", F.lag("name").over(w))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("name")))
        .select("_id", "name", F.col("fetched_at").alias("valid_from"))
    )
    w2 = Window.partitionBy("_id").orderBy("valid_from")
    return starts.select(
        "_id",
        "name",
        F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
        F.lead("valid_from").over(w2).cast("timestamp_ntz").alias("valid_to"),
        F.lead("valid_from").over(w2).isNull().alias("is_current"),
    )
