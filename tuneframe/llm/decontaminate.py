"""Benchmark passages in training documents, found over a positional index.

The index stores where each term of the benchmark occurs in the documents: a
term is a word together with the word after it, and a posting is (term,
document, position). A passage of ten words is ten neighbouring positions, so
its postings, moved back by their place in the passage, agree on one start. The
search begins with each passage's rarest term, which leaves few starts, and
looks up the other terms at the places that those starts demand.

All work is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from .extra_columns import carries_extra_columns

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOC = ["doc_id", "version"]


def words(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and non-ASCII, A-Z as lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_A_WORD), "")


def _terms(listed: Column) -> Column:
    """Array of (word, next word); the last word has none after it."""
    return F.arrays_zip(listed.alias("word"), F.slice(listed, 2, F.greatest(F.size(listed), F.lit(1))).alias("next"))


def passages(benchmark: DataFrame, length: int) -> DataFrame:
    """(passage, size, item_id, words): every run of `length` words of an item,
    or the whole of a shorter one. Equal runs share the name `passage`."""
    listed = benchmark.select("item_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))
    runs = listed.select("item_id", "all", F.explode(starts).alias("at")).select(
        "item_id", F.slice("all", F.col("at"), length).alias("words"))
    return runs.select(F.xxhash64("words").alias("passage"), F.size("words").alias("size"), "item_id", "words")


def passage_terms(found: DataFrame) -> DataFrame:
    """(passage, size, place, term): the terms of each distinct passage.

    A passage of one word has that word alone as its term, named with `single`."""
    distinct = found.dropDuplicates(["passage"])
    several = distinct.where("size > 1").select(
        "passage", "size", F.posexplode(F.slice(_terms(F.col("words")), 1, F.col("size") - 1)).alias("place", "pair"),
    ).select("passage", "size", "place", F.xxhash64("pair.word", "pair.next").alias("term"), F.lit(False).alias("single"))
    one = distinct.where("size = 1").select(
        "passage", "size", F.lit(0).alias("place"), F.xxhash64(F.col("words")[0]).alias("term"), F.lit(True).alias("single"))
    return several.union(one)


def build_index(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Write the postings (doc_id, version, position, term) of `terms`.

    `version` is a hash of the text, which tells documents with one id apart."""
    spark = docs.sparkSession
    terms.select("term", "single").distinct().coalesce(1).write.parquet(f"{path}/terms")
    wanted = spark.read.parquet(f"{path}/terms")
    listed = docs.select("doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"))
    pairs = listed.select(*DOC, F.posexplode(_terms(F.col("words"))).alias("position", "pair")).select(
        *DOC, "position", F.xxhash64("pair.word", "pair.next").alias("term"))
    alone = listed.select(*DOC, F.posexplode("words").alias("position", "word")).select(
        *DOC, "position", F.xxhash64("word").alias("term"))
    for postings, single in ((pairs, False), (alone, True)):
        postings.join(wanted.where(F.col("single") == single).select("term"), "term").write.mode("append").parquet(
            f"{path}/postings")
    return spark.read.parquet(f"{path}/postings")


def _ranked(index: DataFrame, terms: DataFrame) -> DataFrame:
    """The terms of each passage with their rank, the rarest first."""
    counted = index.groupBy("term").count()
    rarest = Window.partitionBy("passage").orderBy("count", "place")
    return terms.join(counted, "term", "left").fillna(0, ["count"]).withColumn("rank", F.row_number().over(rarest))


def phrase_matches(index: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """(doc_id, version, start, size, passage): every exact occurrence."""
    spark = index.sparkSession
    _ranked(index, terms).coalesce(1).write.parquet(f"{path}/ranked")
    ranked = spark.read.parquet(f"{path}/ranked")
    first = ranked.where("rank = 1 and count > 0").select("term", "passage", "size", "place")
    index.join(first, "term").select(*DOC, (F.col("position") - F.col("place")).alias("start"), "size", "passage").where(
        "start >= 0").distinct().write.parquet(f"{path}/starts")
    starts = spark.read.parquet(f"{path}/starts")
    # Where the other terms must stand if the passage begins at `start`.
    others = ranked.where("rank > 1").groupBy("passage").agg(F.collect_list(F.struct("place", "term")).alias("others"))
    demanded = starts.join(others, "passage").select(*DOC, "start", "size", "passage", F.inline("others")).withColumn(
        "position", F.col("start") + F.col("place"))
    met = demanded.join(
        index.withColumnRenamed("doc_id", "there_id"),
        F.col("doc_id").eqNullSafe(F.col("there_id")) & (demanded["version"] == index["version"])
        & (demanded["position"] == index["position"]) & (demanded["term"] == index["term"]),
    ).select("doc_id", demanded["version"], "start", "size", "passage", "place")
    whole = met.groupBy(*DOC, "start", "size", "passage").agg(F.count_distinct("place").alias("places")).where(
        "places = size - 2").drop("places")
    return whole.union(starts.where("size <= 2").select(*whole.columns))


def proximity_matches(index: DataFrame, benchmark: DataFrame, slack: int = 10, rarest_terms: int = 4) -> DataFrame:
    """(doc_id, version, item_id): documents in which two of an item's
    `rarest_terms` stand as far apart as in the item, give or take `slack` words."""
    listed = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), words(F.col("text")).alias("all"))
    terms = listed.where("size(all) > 2").select(
        "item_id", "item", F.posexplode(F.slice(_terms(F.col("all")), 1, F.size("all") - 1)).alias("place", "pair")).select(
        "item_id", "item", "place", F.xxhash64("pair.word", "pair.next").alias("term"))
    rarest = Window.partitionBy("item").orderBy("count", "place")
    few = terms.dropDuplicates(["item", "term"]).join(index.groupBy("term").count(), "term").withColumn(
        "rank", F.row_number().over(rarest)).where(F.col("rank") <= rarest_terms).drop("count")
    seen = index.join(few, "term").select(
        *DOC, "item_id", "item", "rank", (F.col("position") - F.col("place")).alias("start"))
    along = Window.partitionBy(*DOC, "item").orderBy("start", "rank")
    return seen.select(*DOC, "item_id", "rank", "start", F.lag("rank").over(along).alias("before_rank"),
                       F.lag("start").over(along).alias("before")).where(
        F.expr(f"rank <> before_rank and start - before <= {slack}")).select(*DOC, "item_id").distinct()


def _covered(matches: DataFrame) -> DataFrame:
    """(doc_id, version, n_hit): words inside any match, each counted once."""
    along = Window.partitionBy(*DOC).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = matches.groupBy(*DOC, "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    done = ends.withColumn("done", F.coalesce(F.max("end").over(along), F.lit(0)))
    return done.groupBy(*DOC).agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", "done"), F.lit(0))).cast("long").alias("n_hit"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per row of `docs`: doc_id, version, n_words, n_hit, items, near_items.

    `docs` has doc_id and text, `benchmark` item_id and text. `items` are the ids
    whose passages of `length` words occur in the document, sorted as strings;
    `near_items` those with a proximity match. A null or wordless text has no
    words and no hits, and a null or wordless item matches nothing. An item
    without an id counts towards n_hit and is not listed. Repeated rows each get
    the same result. Without a benchmark no document is hit."""
    spark = docs.sparkSession
    path = fresh_path(spark, "benchmark-index")
    passages(benchmark, length).coalesce(1).write.parquet(f"{path}/passages")
    runs = spark.read.parquet(f"{path}/passages")
    terms = passage_terms(runs)
    index = build_index(docs, terms, path)
    phrase_matches(index, terms, path).write.parquet(f"{path}/matches")
    matches = spark.read.parquet(f"{path}/matches")
    named = matches.select(*DOC, "passage").distinct().join(runs.select("passage", "item_id").distinct(), "passage")
    near = proximity_matches(index, benchmark)
    name, none = F.col("item_id").cast("string"), F.lit(None)
    facts = named.select(*DOC, none.cast("long").alias("hit"), name.alias("item"), none.cast("string").alias("near")).union(
        near.select(*DOC, none, none, name)).union(_covered(matches).select(*DOC, "n_hit", none, none))
    found = facts.groupBy(*DOC).agg(F.max("hit").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"),
                                    F.sort_array(F.collect_set("near")).alias("near_items"))
    found = found.withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
    none_found = F.array().cast("array<string>")
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.size(words(F.col("text"))).cast("long").alias("n_words")).join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), "left",
    ).select("doc_id", "version", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
             F.coalesce("items", none_found).alias("items"), F.coalesce("near_items", none_found).alias("near_items"))


def contamination_digest(found: DataFrame) -> DataFrame:
    """Counts, the digest of the item list, and whether anything was hit."""
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


@carries_extra_columns
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of `docs` in which no passage of the benchmark occurs."""
    hit = find_contamination(docs, benchmark, length).where("n_hit > 0").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left_anti")
