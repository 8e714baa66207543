"""Text jobs against their reference SQL on the generated feeds."""

from __future__ import annotations

import pytest

from keyfold.plans import text as P
from keyfold.plans import text_sql as S
from tests.sql_compare import assert_same_rows

CASES = [
    (P.uppercase_relay, S.UPPERCASE_RELAY_SQL),
    (P.text_normalize, S.TEXT_NORMALIZE_SQL),
    (P.text_compact, S.TEXT_COMPACT_SQL),
    (P.text_rule_flags, S.TEXT_RULE_FLAGS_SQL),
    (P.text_clean, S.TEXT_CLEAN_SQL),
    (P.text_dead_letter, S.TEXT_DEAD_LETTER_SQL),
    (P.text_moderation, S.TEXT_MODERATION_SQL),
    (P.text_moderation_lossless, S.TEXT_MODERATION_LOSSLESS_SQL),
    (P.dead_letter_replay, S.DEAD_LETTER_REPLAY_SQL),
    (P.text_route_counts, S.TEXT_ROUTE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0
