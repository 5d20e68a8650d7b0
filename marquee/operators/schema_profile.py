"""The fields that feed records really carry, with their JSON kinds.

Each record stays one row while it is walked: a list holds the values met at one
depth, and every step replaces it by their children. The distinct paths of a record are
known before anything is shuffled, so partial counts per path are all that
tasks exchange. Records deeper than the steps taken are noticed, and the
profile is then taken again with twice as many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import input_bytes, materialize
from marquee.sources import pages as page_src

#: Levels of nesting walked at first.
STEPS = 8
#: Stored bytes of pages per task; their text is about ten times as long.
TASK_BYTES = 2 << 20
_OBJECT, _ARRAY = "map<string,variant>", "array<variant>"
_NODES = "array<struct<path:string,value:variant>>"


def _opened(path: Column, value: Column) -> Column:
    """A value with its fields if it is an object and its items if it is an array, each taken out once."""
    return F.struct(path.alias("path"), value.alias("value"), F.try_variant_get(value, "$", _OBJECT).alias("fields"),
                    F.try_variant_get(value, "$", _ARRAY).alias("items"))


def _kind(node: Column) -> Column:
    """array, boolean, null, number, object or string."""
    scalar = F.schema_of_variant(node["value"])
    return (F.when(node["fields"].isNotNull(), "object").when(node["items"].isNotNull(), "array")
            .when(F.is_variant_null(node["value"]), "null")
            .when(scalar == "STRING", "string").when(scalar == "BOOLEAN", "boolean").otherwise("number"))


def _children(node: Column) -> Column:
    """The values directly inside one, each with its path; none for scalars."""
    path = node["path"]
    fields = F.transform(F.map_entries(node["fields"]),
                         lambda e: F.struct(F.concat_ws(".", path, e["key"]).alias("path"), e["value"].alias("value")))
    items = F.transform(node["items"], lambda v: F.struct(F.concat(path, F.lit("[]")).alias("path"), v.alias("value")))
    return F.coalesce(fields, items, F.array().cast(_NODES))


def feed_records(pages: DataFrame) -> DataFrame:
    """One row per object among the records of usable pages of every feed: feed, fetched_at and the record as a variant."""
    usable = page_src.classify_responses(pages).where("is_valid")
    page = usable.select("feed", "fetched_at", F.parse_json("body").alias("page"))
    lists = [F.when(F.col("feed") == feed, F.try_variant_get("page", f"$._embedded.{feed}", _ARRAY)) for feed in page_src.FEEDS]
    records = page.select("feed", "fetched_at", F.explode(F.coalesce(*lists)).alias("record"))
    return records.where(F.try_variant_get("record", "$", _OBJECT).isNotNull())


def _path_counts(records: DataFrame, steps: int) -> DataFrame:
    """Per feed and path: kinds, records, first_seen and last_seen; a NULL path tells of records deeper than ``steps``."""
    pairs = "array<struct<path:string,kind:string>>"
    root = _opened(F.lit(None).cast("string"), F.col("record"))
    walked = records.select("feed", "fetched_at", F.array(root).alias("opened"), F.array().cast("array<string>").alias("found"))
    walked = walked.select("feed", "fetched_at", "found", F.flatten(F.transform("opened", _children)).alias("nodes"))
    for _ in range(steps):
        # As one text, "kind:path", pairs are told apart by hashing; structs would be compared with each other.
        walked = walked.select("feed", "fetched_at", "found", F.transform("nodes", lambda n: _opened(n["path"], n["value"])).alias("opened"))
        kinds = F.transform("opened", lambda n: F.concat(_kind(n), F.lit(":"), n["path"]))
        walked = walked.select("feed", "fetched_at", F.array_union("found", kinds).alias("found"),
                               F.flatten(F.transform("opened", _children)).alias("nodes"))
    split = lambda f: F.struct(F.substring(f, F.instr(f, ":") + 1, F.length(f)).alias("path"), F.substring_index(f, ":", 1).alias("kind"))
    walked = walked.select("feed", "fetched_at", "nodes", F.transform("found", split).alias("found"))
    deeper = F.when(F.size("nodes") > 0, F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("deeper").alias("kind"))))
    paths = walked.select("feed", "fetched_at", F.array_sort(F.concat("found", F.coalesce(deeper, F.array().cast(pairs)))).alias("found"))
    # A path found with several kinds stands in several places, one after the other; its first one counts the record.
    marked = F.transform("found", lambda f, i: F.struct(
        f["path"].alias("path"), f["kind"].alias("kind"),
        (~f["path"].eqNullSafe(F.get("found", i - 1)["path"]) | (i == 0)).cast("bigint").alias("counts")))
    return paths.select("feed", "fetched_at", F.inline(marked)).groupBy("feed", "path").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.sum("counts").alias("records"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def schema_profile(pages: DataFrame) -> DataFrame:
    """One row per feed and path found in its records.

    A path joins object keys by '.', with '[]' for the items of an array, as in
    ``classifications[].genre.name``. kinds lists the distinct kinds of its values,
    mixed tells whether there are several besides null, and records counts the
    records that hold the path.
    """
    # A few files of many large pages would leave most tasks without work, and many files would make each task longer.
    spark = pages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-input_bytes(spark, pages.inputFiles()) // TASK_BYTES))
    if pages.rdd.getNumPartitions() < tasks:
        pages = pages.repartition(tasks)
    records, steps = feed_records(pages), STEPS
    while True:
        found = materialize(spark, _path_counts(records, steps))
        if found.where("path is null").isEmpty():
            break
        steps *= 2
    mixed = F.size(F.array_remove("kinds", "null")) >= 2
    return found.select("feed", "path", "kinds", mixed.alias("mixed"), "records", "first_seen", "last_seen")
