"""Gaps in topics, and archives that differ from what was received."""

import datetime
from tuneframe.operators.coverage import archive_audit, topic_coverage
from tuneframe.sources.topic import messages_of

T0 = datetime.datetime(2025, 1, 1)


def at(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


def test_offsets_without_records(spark):
    # Made-up records: partition 0 starts late and has gaps, one across two
    # stretches; partition 1 is complete; 2 has one record.
    offsets = [(0, o) for o in (5, 6, 9, 32_766, 32_770, 100_000)] + [(1, o) for o in range(40)] + [(2, 7)]
    broken = {(0, 6): b"{", (0, 9): b"\xff\xfe{}", (1, 3): b"[1]", (1, 4): None}
    rows = [(None, broken.get(key, b'{"ts": "x"}'), "plays", *key, at(key[1])) for key in offsets]
    rows.append(rows[0])  # read twice
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r.topic_partition: tuple(r)[1:] for r in topic_coverage(messages_of(records)).collect()}
    assert got == {0: (5, 100_000, 7, 100_000 - 5 + 1 - 6, 2, at(5), at(100_000)), 1: (0, 39, 40, 0, 2, at(0), at(39)), 2: (7, 7, 1, 0, 0, at(7), at(7))}
    assert topic_coverage(messages_of(records.limit(0))).count() == 0
