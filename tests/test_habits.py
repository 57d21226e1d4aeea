"""Streaks, shares, skips, catalog links and changes on small invented rows."""

import datetime
import json

import pytest

from fixtures import catalog_frame, catalog_row, messages_frame
from tuneframe.operators import etl, listening, reload
from tuneframe.plans.catalog_store import store_catalog
from tuneframe.session import fresh_path
from tuneframe.sources.topic import replay_events


def clean(spark, *values):
    fields = {"reason_start": ("reason_start", "text")}
    decoded = replay_events(messages_frame(spark, [json.dumps(v) for v in values]), fields)
    return listening.clean_plays(decoded, keep=("username", "track_uri", "reason_start"))


def play(ts="2024-01-01T10:00:00Z", user="u", artist="Ada", track="Dawn", ms=1000, **more):
    return {"ts": ts, "username": user, "master_metadata_album_artist_name": artist,
            "master_metadata_track_name": track, "ms_played": ms, **more}


@pytest.fixture(scope="module")
def catalog(spark):
    return store_catalog(spark, catalog_frame(spark), fresh_path(spark, "linked"))


def test_changes_compare_cleaned_values(spark):
    stored = [catalog_row(1, energy="0.50", track_name="Dawn"), catalog_row(2, album_name="NA"), catalog_row(3)]
    delivered = [(7, catalog_row(1, energy="0.9")), (5, catalog_row(1, energy="0.5", track_name=None, key="2")),
                 (6, catalog_row(2, album_name=None)), (8, catalog_row(4))]
    schema = catalog_frame(spark).schema
    update = spark.createDataFrame([(line, *row) for line, row in delivered], "line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema))
    got = reload.catalog_changes(catalog_frame(spark, stored), update).collect()
    assert {tuple(r) for r in got} == {(1, "track_name", "Dawn", None), (1, "key", "1", "2")}
    assert set(etl.TYPED_ORDER[1:]) <= set(update.columns)
