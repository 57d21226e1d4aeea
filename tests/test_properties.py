"""Laws that hold on the real tables, whatever their content."""

import os

from pyspark.sql import functions as F
from tuneframe.operators import listening as L
from tuneframe.operators.quality import check_catalog
from tuneframe.plans import listening_jobs
from tuneframe.plans.catalog_store import store_catalog
from tuneframe.session import fresh_path
from tuneframe.sources.tables import read_table


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ids_do_not_depend_on_row_order_or_repeats(spark, data_root):
    raw = read_table(spark, small(data_root), "track_catalog")
    a = store_catalog(spark, raw, fresh_path(spark, "prop-a"))
    shuffled = raw.unionByName(raw.limit(50)).repartition(5, F.rand(seed=3))
    # Repeated rows would break the id key of tracks, so compare dimensions only.
    b = store_catalog(spark, shuffled, fresh_path(spark, "prop-b"))
    for name in ("genres", "artists"):
        assert sorted(a.table(name).collect()) == sorted(b.table(name).collect())
    assert a.counts["tracks"] == raw.count()


def test_hour_counts_and_report_sections(spark, data_root):
    clean = listening_jobs.clean_plays(spark, small(data_root))
    hours = L.plays_by_hour(clean).collect()
    timed = clean.where(F.col("is_music") & F.col("played_at").isNotNull()).count()
    assert len(hours) == 24 and sum(r.plays for r in hours) == timed
    report = L.listening_report(clean)
    top = [(r.label, r.value) for r in report.where("section = 'top_artists'").orderBy("rank").collect()]
    assert top == [tuple(r) for r in L.top_played_artists(clean).collect()]
    skipped = [(r.label, r.value) for r in report.where("section = 'skipped'").orderBy("rank").collect()]
    assert skipped == [(a, float(n)) for a, n in L.most_skipped(clean).collect()]
