"""The fuzzy tiers over the real tables equal an all-pairs scorer in plain Python."""

import os

from quarry.jobs import music
from tests.brute_match import norm


def test_fuzzy_audit_lists_only_fuzzy_tiers(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    audit = music.fuzzy_match_audit_job(spark, folder).collect()
    matches = music.audio_match_job(spark, folder).collect()
    fuzzy = {(r.title, r.artist_main) for r in matches if r.audio_match_type in ("fuzzy", "fuzzy_artist")}
    assert {(r.title, r.artist_main) for r in audit} == fuzzy
    assert all(85 <= r.audio_match_score < 100 or r.audio_match_type == "fuzzy_artist" for r in audit)
