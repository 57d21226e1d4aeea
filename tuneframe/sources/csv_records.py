"""Records of CSV files whose quoted fields may hold line feeds, read in parallel.

Whether a line feed ends a record depends on all text before it. So each line is
first judged for both cases, that it begins outside and that it begins inside a
quoted field. What the blocks of a file do to either case is a small table, which
tells how each block begins, and so where its records begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Text inside quotes, up to a quote that is not doubled.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
# Lines that end inside a quoted field, if they begin outside or inside one.
_OPENS = rf'\A{_FIELDS}"{_QUOTED}\z'
_STAYS = rf'\A{_QUOTED}(?:\z|"[^,]*+,{_FIELDS}"{_QUOTED}\z)'


def _follow(steps: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add whether each step begins and ends inside quotes: `begins_0` and `ends_0`
    if the first step of its group begins outside, `begins_1` and `ends_1` if inside.
    `opens` and `stays` tell how a step ends in either case."""
    run = Window.partitionBy(*keys).orderBy(order)
    opens, stays, flipped = F.col("opens"), F.col("stays"), F.col("_flipped")
    steps = steps.withColumn("_flipped", F.sum((opens & ~stays).cast("int")).over(run) % 2 == 1)
    # A step that ends the same way in both cases settles all that follow.
    steps = steps.withColumn("_settled", F.last(F.when(opens == stays, opens != flipped), ignorenulls=True).over(run))
    steps = steps.withColumns({f"ends_{i}": F.coalesce("_settled", F.lit(bool(i))) != flipped for i in range(2)})
    return steps.withColumns({f"begins_{i}": F.lag(f"ends_{i}", 1, bool(i)).over(run) for i in range(2)}).drop("_flipped", "_settled")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record (`record`) but each file's first, the header. Fields
    are parted by commas and quotes doubled; lines end in a line feed, which a carriage
    return may precede. Empty lines between records are left out."""
    text = spark.read.text(path, lineSep="\n")
    lines = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value", (~F.col("value").isin("", "\r")).alias("filled"),
        F.col("value").rlike(_OPENS).alias("opens"), F.col("value").rlike(_STAYS).alias("stays"))
    lines = _follow(lines, ["file", "block"], "at")

    def starts(inside: Column) -> Column:
        return ~inside & F.col("filled")

    blocks = lines.groupBy("file", "block").agg(
        F.max_by("ends_0", "at").alias("opens"), F.max_by("ends_1", "at").alias("stays"),
        F.count_if(starts(F.col("begins_0"))).alias("records_0"), F.count_if(starts(F.col("begins_1"))).alias("records_1"))
    blocks = _follow(blocks, ["file"], "block").select(
        "file", "block", F.col("begins_0").alias("inside"), F.when(F.col("begins_0"), F.col("records_1")).otherwise(F.col("records_0")).alias("records"))
    so_far = F.sum("records").over(Window.partitionBy("file").orderBy("block"))
    blocks = blocks.select("file", "block", "inside", (so_far - F.col("records")).alias("earlier"))

    inside = F.when(F.col("inside"), F.col("begins_1")).otherwise(F.col("begins_0"))
    begun = F.sum(starts(F.col("within")).cast("int")).over(Window.partitionBy("file", "block").orderBy("at"))
    numbered = lines.join(blocks, ["file", "block"]).withColumn("within", inside).withColumn("number", F.col("earlier") + begun)
    parts = F.sort_array(F.collect_list(F.struct("block", "at", "value")))
    records = numbered.where((F.col("within") | F.col("filled")) & (F.col("number") > 1)).groupBy("file", "number").agg(parts.alias("parts"))
    record = F.array_join(F.col("parts.value"), "\n")
    header = text.first()
    if header and header["value"].endswith("\r"):
        record = F.regexp_replace(record, r"\r\z", "")
    return records.select(record.alias("record"))
