"""A word list that changes while messages are moderated.  All messages are made up."""

from __future__ import annotations

import tempfile

from keyfold.sources.feeds import read_feed_stream
from keyfold.streaming.moderation import moderated, start_moderation
from keyfold.streaming.runner import AVAILABLE_NOW, await_done
from tests.helpers import feed

MESSAGES = {
    1: "spam  offer", 2: "plain words", 3: "hack and spam", 4: " ", 5: "spam " + "x" * 200, 6: "bad ones",
    7: "spam again", 8: "bad luck", 9: "last one", 10: "spam at last",
}
ROUNDS = [  # the list, the messages that arrive under it, and the dead letters after them
    (["SPAM", "HACK"], [1, 2, 3, 4, 5, 6], {1, 3, 4, 5}),
    (["HACK", "BAD", "OFFER"], [7, 8], {1, 3, 4, 5, 8}),  # 1 loses a listed word and gains another
    (["HACK", "SPAM"], [9], {1, 3, 4, 5}),  # 8 is released
    ([], [10], {4, 5}),
]


def test_letters_are_released_when_no_listed_word_is_left(spark):
    folder, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert moderated(spark, out).count() == 0
    arrived = []
    for listed, numbers, dead in ROUNDS:
        arrived += numbers
        again = [*numbers, arrived[0]]  # the first message is delivered again each time
        feed(spark, [MESSAGES[n] for n in again], seqs=again).coalesce(1).write.mode("append").parquet(f"{folder}/text_feed.parquet")
        words = lambda session: session.createDataFrame([(word,) for word in [*listed, *listed, None]], "word string")
        await_done(start_moderation(read_feed_stream(spark, folder, "text_feed"), out, words, trigger=AVAILABLE_NOW))
        rows = moderated(spark, out).collect()
        assert sorted(row["seq"] for row in rows) == arrived
        assert {row["seq"] for row in rows if row["route"] == "dead_letter"} == dead
        for row in rows:
            normal = " ".join(MESSAGES[row["seq"]].split()).upper()
            assert row["text"] == (MESSAGES[row["seq"]] if row["route"] == "dead_letter" else normal)
