"""The play-event topic: decoding messages and publishing events.

A topic is read as rows of (`topic_partition`, `msg_offset`, `published_at`,
`value`), the shape a Kafka source gives after casting `value` to text. Each
value is parsed once into a VARIANT, and every field is taken only when its
JSON type is the expected one: a number written as a string, or a string
written as a number, gives null, as does a missing field or a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Text fields of a play event, in output order.
TEXT_FIELDS = (
    "ts", "username", "platform", "conn_country", "master_metadata_track_name",
    "master_metadata_album_artist_name", "master_metadata_album_album_name",
    "track_uri", "episode_name",
)

# Output order of a decoded play.
PLAY_ORDER = (
    "ts", "username", "platform", "ms_played", "conn_country",
    "master_metadata_track_name", "master_metadata_album_artist_name",
    "master_metadata_album_album_name", "track_uri", "episode_name", "skipped",
)

MESSAGE_KEYS = ("topic_partition", "msg_offset", "published_at")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_type(v: Column, field: str) -> Column:
    """The JSON type name of `field` in object `v` (null when missing)."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def json_text(v: Column, field: str) -> Column:
    return F.when(json_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def json_whole(v: Column, field: str) -> Column:
    t = json_type(v, field)
    whole = t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(whole, F.try_variant_get(v, f"$.{field}", "bigint"))


def json_flag(v: Column, field: str) -> Column:
    return F.when(json_type(v, field) == "BOOLEAN", F.try_variant_get(v, f"$.{field}", "boolean"))


# Follows the value inside an array, so that text after the value is noticed:
# the parser itself stops at the end of the first value.
_END = "end of the message"


def parse_message(value: str | Column = "value") -> Column:
    """The text as an array of its JSON value and an end mark; null if broken."""
    text = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))


def is_json_object(value: str | Column = "value", parsed: Column | None = None) -> Column:
    """True when the text is one JSON object with nothing but white space around
    it. `parsed` is its `parse_message`, if that is at hand."""
    text = F.col(value) if isinstance(value, str) else value
    v = parsed if parsed is not None else parse_message(text)
    ended = F.coalesce(F.try_variant_get(v, "$[1]", "string") == _END, F.lit(False))
    return ended & text.rlike(r"(?s)^[ \t\r\n]*[{].*[}][ \t\r\n]*$")


def play_fields(v: Column) -> list[Column]:
    cols = {name: json_text(v, name) for name in TEXT_FIELDS}
    cols["ms_played"] = json_whole(v, "ms_played")
    cols["skipped"] = json_flag(v, "skipped")
    return [cols[name].alias(name) for name in PLAY_ORDER]


def replay_events(messages: DataFrame, extra_fields: dict | None = None) -> DataFrame:
    """Decode every message; undecodable ones keep their keys with `decoded`
    false and null fields. `extra_fields` maps output names to
    (field, kind) pairs, kind one of text, whole or flag.

    The value is parsed once per message. The object comes out of a one-element
    `inline` generator: nothing above a generator is pushed below it, so no field
    and no later predicate runs the parse again, and only wanted fields are taken.
    """
    # JSON parsers keep the last of repeated keys.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = messages.select(*MESSAGE_KEYS, "value", parse_message().alias("_message"))
    decoded = is_json_object("value", F.col("_message"))
    body = F.when(decoded, F.try_variant_get("_message", "$[0]", "variant"))
    objects = parsed.select(*MESSAGE_KEYS, F.inline(F.array(F.struct(decoded.alias("decoded"), body.alias("_object")))))
    v = F.col("_object")
    getters = {"text": json_text, "whole": json_whole, "flag": json_flag}
    extra = [getters[kind](v, field).alias(name) for name, (field, kind) in (extra_fields or {}).items()]
    return objects.select(*MESSAGE_KEYS, "decoded", *play_fields(v), *extra)


def newest_messages(messages: DataFrame, count: int) -> DataFrame:
    """The end of a topic: a range of offsets that holds the `count` newest
    decodable messages of every partition, or all of a partition with fewer.

    The ends of the partitions come from the offsets alone. From there the range
    grows backwards, eightfold each time, until it holds enough, so only the last
    offsets are ever decoded however long the topic is."""
    ends = messages.groupBy("topic_partition").agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).collect()
    span, started = 2 * count, {end["topic_partition"]: end["first"] for end in ends}
    if not ends:
        return messages
    last = F.create_map(*[F.lit(x) for end in ends for x in (end["topic_partition"], end["last"])])
    earliest = min(end["last"] for end in ends)
    while True:
        # The first condition is the same for all partitions and reaches the scan.
        tail = messages.where((F.col("msg_offset") > earliest - span) & (F.col("msg_offset") > last[F.col("topic_partition")] - span))
        found = tail.groupBy("topic_partition").agg(F.count_if(is_json_object("value")).alias("n"), F.min("msg_offset").alias("first")).collect()
        if all(part["n"] >= count or part["first"] == started[part["topic_partition"]] for part in found):
            return tail
        span *= 8


def publish(events: DataFrame, path: str, value: str | Column = "value", key: Column | None = None,
            fmt: str = "parquet", options: dict | None = None, checkpoint: str | None = None,
            trigger: dict | None = None) -> StreamingQuery | None:
    """Append events to a topic as keyless (or keyed) UTF-8 messages.

    Streaming events are published by a query that keeps its progress in
    `checkpoint` and is returned; by default it ends when all input is read.

    With `fmt='kafka'`, `options` carries `kafka.bootstrap.servers` and
    `topic`; other formats write the same (key, value) rows to `path`, which
    is how the jobs are exercised without a broker.
    """
    v = F.col(value) if isinstance(value, str) else value
    k = key if key is not None else F.lit(None).cast("binary")
    rows = events.select(k.cast("binary").alias("key"), F.encode(v, "UTF-8").alias("value"))
    if events.isStreaming:
        stream = rows.writeStream.format(fmt).options(**(options or {})).option("checkpointLocation", checkpoint)
        return stream.trigger(**(trigger or {"availableNow": True})).start(None if fmt == "kafka" else path)
    writer = rows.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def messages_of(records: DataFrame) -> DataFrame:
    """Messages (`topic_partition`, `msg_offset`, `published_at`, `value`) from the
    records of a Kafka source. A value that is no UTF-8 text becomes null, which
    decodes to no play."""
    return records.select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("published_at"), F.try_validate_utf8(F.col("value").cast("string")).alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, stream: bool = False) -> DataFrame:
    """A Kafka topic from its earliest offset, as a batch or as a stream."""
    reader = spark.readStream if stream else spark.read
    return messages_of(reader.format("kafka").options(**{
        "kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}).load())


def read_published(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Messages of a file-backed topic, value decoded from UTF-8."""
    return spark.read.format(fmt).load(path).select(
        F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value")
    )
