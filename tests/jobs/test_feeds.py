"""Tests for the feed export jobs."""

import pytest

from gleanery.jobs.feeds import export_feeds, export_all_titles
from gleanery.operators.feeds.collection import StopRules
from tests.examples import NOW, snapshot
from tests.support import make_df, text_lines

# Feed 1 has no new titles in passes 3 to 7, and feed 2 is always empty.
SNAPSHOTS = [
    snapshot(1, "bA"),
    *(snapshot(n, "AbC") for n in range(2, 8)),
    snapshot(8, "D"),
    snapshot(1, "", 2),
]


@pytest.mark.parametrize(
    ("rules", "titles"),
    [
        (StopRules(), "ACb"),
        (StopRules(cap=1), "A"),
        (StopRules(cap=None, patience=6), "ACDb"),
    ],
)
def test_writes_sorted_export_per_non_empty_feed(spark, tmp_path, rules, titles):
    export_feeds(make_df(spark, "feed_snapshots", SNAPSHOTS), str(tmp_path), NOW, rules)
    (export_dir,) = (tmp_path / "exports/20250701_083000").glob("shard=*/*")
    assert export_dir.name == f"export=feed_1_top_{len(titles)}_20250701_083000"
    assert text_lines(export_dir) == list(titles)


def test_export_all_titles_sorts_by_code_point(spark, tmp_path):
    snapshots = [snapshot(1, "🎬aＺ"), snapshot(1, "a1Z", 2)]
    export_all_titles(make_df(spark, "feed_snapshots", snapshots), str(tmp_path))
    assert text_lines(tmp_path / "all_titles") == list("1ZaＺ🎬")
