"""Secret scans over a ledger of text contents.

Every text is addressed by the SHA-256 of its bytes, so a text that occurs in
many documents, or in many versions of one, is one blob. The ledger is a
Parquet table of (blob, rules, spans) that only grows: a scan reads which pairs
of blob and rule version it already holds, searches the others, appends what it
found, and joins the spans back to every document with that content.

All work is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .extra_columns import carries_extra_columns

# Version of the rules below. Change it with any of them: texts are then
# searched again, and findings of older rules stay in the ledger.
RULES = "2"

# Kinds in the order in which they are listed, with pattern, the group that must
# be long enough, and its least length in characters.
KINDS = {
    "assign": (
        r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Texts without a match of this hold no secret of any kind.
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

LEDGER_SCHEMA = ("blob binary, rules string, "
                 "spans array<struct<start: int, kind_order: int, kind: string, end: int>>")


def _spans(text: Column, kind: str, order: int) -> Column:
    """Spans of one kind: matches, left to right, that are long enough.

    The pieces between matches and the matches themselves add up to the text,
    which gives each match its place in characters."""
    pattern, group, least = KINDS[kind]
    regex = F.lit(pattern)
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    matches = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.char_length)
    judged = matches if group == 0 else F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.char_length)
    found = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("long"), judged.alias("judged"))
    empty = F.array().cast("array<struct<start: int, kind_order: int, kind: string, end: int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, one: Column) -> Column:
        begin = state["at"] + one["gap"]
        end = begin + one["long"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(one["judged"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, start, step, lambda state: state["spans"])


def find_spans(text: Column) -> Column:
    """All secret spans of a text by start, then kind; empty for null."""
    parts = [_spans(text, kind, order) for order, kind in enumerate(KINDS)]
    return F.when(text.rlike(ANY), F.array_sort(F.concat(*parts))).otherwise(
        F.array().cast("array<struct<start: int, kind_order: int, kind: string, end: int>>"))


def span_text(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def address(text: Column) -> Column:
    """The name of a content; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """Search the contents of `docs` (doc_id, text) that the ledger does not know
    under the present rules, and add them. Returns (blob, spans) of all contents
    in the ledger with findings.

    `ledger` is the folder of the ledger, made on first use; it may hold any
    number of earlier scans. An empty table adds nothing to it."""
    spark = docs.sparkSession
    # Make sure that there is a table to read; an append of no rows adds no spans.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == RULES)
    addressed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), address(F.col("text")).alias("blob"))
    # One document stands for each unseen content; the choice is made on ids
    # and addresses alone, before any text moves.
    unseen = addressed.groupBy("blob").agg(F.min("doc_id").alias("chosen_id")).join(known.select("blob"), "blob", "left_anti")
    chosen = addressed.withColumnRenamed("blob", "own_blob").join(
        unseen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("own_blob") == F.col("blob")), "left_semi")
    chosen.select(F.col("own_blob").alias("blob"), F.lit(RULES).alias("rules"), find_spans(F.col("text")).alias("spans")
                  ).write.mode("append").parquet(ledger)
    present = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where((F.col("rules") == RULES) & (F.size("spans") > 0))
    return present.select("blob", "spans").dropDuplicates(["blob"])


def scan(docs: DataFrame, ledger: str) -> DataFrame:
    """(doc_id, blob, spans), one row per row of `docs` (doc_id, text).

    A null text counts as empty and has no spans; repeated rows each get their
    own result."""
    findings = update_ledger(docs, ledger)
    return docs.select("doc_id", address(F.col("text")).alias("blob")).join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(findings.schema["spans"].dataType)).alias("spans"))


def findings_digest(scanned: DataFrame) -> DataFrame:
    """Counts by kind, the digest and the list of each document's spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = span_text(F.col("spans"))
    return scanned.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by `mark`; overlapping spans by one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = s["start"] - state["at"]
        more = F.when(gap >= 0, F.concat(F.substr(text, state["at"] + 1, gap), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], more).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1, F.char_length(text)))
    )).otherwise(text)


@carries_extra_columns
def redact_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """`docs` with every secret masked in `text`, and n_chars to match."""
    findings = update_ledger(docs, ledger).withColumnRenamed("blob", "_blob").withColumnRenamed("spans", "_spans")
    joined = docs.join(findings, address(F.col("text")) == F.col("_blob"), "left")
    masked = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans"))))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return masked.select(*docs.columns)
