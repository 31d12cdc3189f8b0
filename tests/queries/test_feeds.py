"""Check the feed queries against brute-force implementations."""

import pytest

from gleanery.plans import feeds
from tests.brute_force import feeds as brute_force
from tests.support import assert_same_rows, rows_of

BRUTE_FORCE_QUERIES = [
    "feed_titles",
    "feed_novelty",
    "feed_collect",
    "feed_stop",
    "title_preview",
    "channel_new_titles",
]


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_matches_brute_force(run, tables, name):
    assert_same_rows(run(getattr(feeds, name)), getattr(brute_force, name)(tables))


def test_channel_reach_is_within_five_percent(run, tables):
    exact_counts = brute_force.channel_reach(tables)
    estimates = rows_of(run(feeds.channel_reach_approx))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        snapshots, titles, cumulative_titles = exact_counts[
            row["channel"], row["month_start"]
        ]
        assert row["snapshots"] == snapshots
        assert row["titles_estimate"] == pytest.approx(titles, rel=0.05)
        assert row["running_estimate"] == pytest.approx(cumulative_titles, rel=0.05)
