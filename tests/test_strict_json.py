"""Which payloads count as frames, and what their elements are. All payloads are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickline.operators import feeds as FD
from tickline.plans import live as LP

BAR = '{"ev":"XA","pair":"TET-USD","v":1.50,"vw":1,"z":1,"o":1e3,"c":1,"h":1,"l":1,"s":1709560800000,"e":1709560860000}'
AT = dt.datetime(2024, 3, 4)

# Payload: its elements as sent, or None where it isn't one JSON array.
PAYLOADS = {
    f"[{BAR}]": [BAR],
    f" [ {BAR} ,\n{BAR}]\t": [BAR, BAR],
    '["abc"]': ['"abc"'],
    '["abc", null, 5, "é \\" x", [1, 2], true, {}]': ['"abc"', "null", "5", '"é \\" x"', "[1, 2]", "true", "{}"],
    f"[{json.dumps(BAR)}]": [json.dumps(BAR)],
    '[{"ev":"A","a":1,"a":2}, "x"]': ['{"ev":"A","a":1,"a":2}', '"x"'],
    "[]": [],
    f"[{BAR}] junk": None,
    f"[{BAR}]]": None,
    "['a']": None,
    "[NaN]": None,
    "[1,]": None,
    "[1],[2]": None,
    "[01]": None,
    '"[1]"': None,
    "{}": None,
    f"[{BAR}": None,
    "": None,
}


def frames(spark):
    return spark.createDataFrame([(i, AT, p) for i, p in enumerate(PAYLOADS)], "frame_id long, received_at timestamp, payload string")


def test_only_whole_arrays_are_frames(spark):
    bad = {r.frame_id for r in FD.bad_frames(frames(spark), "crypto").collect()}
    assert bad == {i for i, parts in enumerate(PAYLOADS.values()) if parts is None}
    sent = sorted((r.frame_id, r.pos, r.raw_text) for r in FD.raw_events(frames(spark), "crypto").collect())
    assert sent == [(i, n, part) for i, parts in enumerate(PAYLOADS.values()) for n, part in enumerate(parts or [])]


def test_elements_keep_their_value_and_kind(spark):
    rows = {(r.frame_id, r.pos): r for r in FD.feed_events(frames(spark), "crypto").collect()}
    pairs = lambda text: json.loads(text, object_pairs_hook=list)
    for i, parts in enumerate(PAYLOADS.values()):
        for n, part in enumerate(parts or []):
            found = rows.pop((i, n))
            assert pairs(found.event) == pairs(part)
            assert (found.event_keys is None) == (part[0] != "{")
    assert not rows


def test_an_event_inside_a_text_is_rejected_and_not_stored(spark):
    stored = FD.normalize_feed(frames(spark), "crypto", AT)
    assert stored.count() == 3
    rejects = {(r.frame_id, r.pos): r.reason for r in FD.feed_rejects(frames(spark), "crypto").collect()}
    assert rejects[4, 0] == "bad_event" and rejects[7, None] == "bad_frame"


VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=8,
)


@settings(deadline=None)
@given(st.lists(VALUES, max_size=4), st.booleans())
def test_cut_elements_join_to_the_payload(values, ascii_only):
    payload = json.dumps(values, ensure_ascii=ascii_only, separators=(",", ":"))
    assert f"[{','.join(FD.cut_array(payload))}]" == payload
    assert FD.cut_array(payload[:-1]) is None and FD.cut_array(payload + ",") is None


@pytest.mark.parametrize("feed_table", ["stock_frames", "option_frames"])
def test_raw_texts_rebuild_the_landed_payloads(spark, small_dir, feed_table):
    landed = {r.frame_id: r.payload for r in spark.read.parquet(f"{small_dir}/{feed_table}.parquet").collect()}
    feed = {"stock_frames": "stocks", "option_frames": "options"}[feed_table]
    parts: dict = {}
    for r in LP.feed_events_raw_text(spark, small_dir).where(f"feed = '{feed}'").collect():
        parts.setdefault(r.frame_id, {})[r.pos] = r.raw_text
    for frame_id, found in parts.items():
        assert json.loads(f"[{','.join(found[i] for i in sorted(found))}]") == json.loads(landed[frame_id])
        assert all(text in landed[frame_id] for text in found.values())
    assert len(parts) > 0.9 * len(landed)
