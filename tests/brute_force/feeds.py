"""Reference implementations for extracting titles from scroll snapshots and collecting them per feed."""

from collections import Counter
from itertools import takewhile

from tests.brute_force import group_rows, sort_and_deduplicate, pick
from tests.brute_force.markup import parse


def _parse_passes(tables):
    for snapshot in sort_and_deduplicate(
        tables["feed_snapshots"], "feed_id", "pass_no"
    ):
        divs = [div.attributes for div in parse(snapshot["html"]).find("div")]
        tiles = [
            (div.get("data-title") or "").strip()
            for div in divs
            if div.get("data-testid") == "titleItem"
        ]
        yield snapshot | {"tiles": len(tiles), "titles": Counter(filter(None, tiles))}


def _idle_streak(new_title_counts):
    return len(list(takewhile(lambda count: count == 0, reversed(new_title_counts))))


def feed_titles(tables):
    return [
        pick(row, "feed_id pass_no", title=title, tiles=tile_count)
        for row in _parse_passes(tables)
        for title, tile_count in row["titles"].items()
    ]


def feed_novelty(tables):
    rows = []
    for passes in group_rows(_parse_passes(tables), "feed_id").values():
        seen, new_title_counts = set(), []
        for row in passes:
            new_title_counts.append(len(row["titles"].keys() - seen))
            seen.update(row["titles"])
            counts = {
                "new_titles": new_title_counts[-1],
                "total_titles": len(seen),
                "idle_passes": _idle_streak(new_title_counts),
            }
            rows.append(pick(row, "feed_id pass_no", shown=len(row["titles"])) | counts)
    return rows


def collect(passes, cap=1400, patience=5, max_passes=160):
    """Return a feed's collected titles, each mapped to its first pass, and a summary with the stop reason."""
    collected, new_title_counts = {}, []
    for row in passes:
        new_titles = sorted(row["titles"].keys() - collected.keys())[
            : None if cap is None else cap - len(collected)
        ]
        collected |= dict.fromkeys(new_titles, row["pass_no"])
        new_title_counts.append(len(new_titles))
        stop_conditions = {
            "empty": len(new_title_counts) > 1 and not row["tiles"] and not collected,
            "cap": len(collected) == cap,
            "idle": _idle_streak(new_title_counts) == patience,
            "max_passes": len(new_title_counts) == max_passes,
            "open": row is passes[-1],
        }
        for reason in filter(stop_conditions.get, stop_conditions):
            return collected, {
                "last_pass": row["pass_no"],
                "passes": len(new_title_counts),
                "titles": sum(new_title_counts),
                "reason": reason,
            }
    raise ValueError("a feed has at least one pass")


def feed_stop(tables):
    return [
        {"feed_id": feed_id, "capped": not limits} | collect(passes, **limits)[1]
        for feed_id, passes in group_rows(_parse_passes(tables), "feed_id").items()
        for limits in ({}, {"cap": None, "max_passes": 40})
    ]


def _rank_titles(tables, rank_col, order_fn):
    return [
        {"feed_id": feed_id, "title": title, "first_pass": first_pass, rank_col: n}
        for feed_id, passes in group_rows(_parse_passes(tables), "feed_id").items()
        for n, (title, first_pass) in enumerate(order_fn(collect(passes)[0].items()), 1)
    ]


def feed_collect(tables):
    return _rank_titles(tables, "line_no", sorted)


def stream_feed_collect(tables):
    return _rank_titles(tables, "admitted_no", list)


def title_preview(tables):
    titles = sorted({row["title"] for row in feed_collect(tables)})
    return [
        {"line_no": n, "title": title, "remaining": len(titles[20:])}
        for n, title in enumerate(titles[:20], 1)
    ]


def channel_new_titles(tables):
    occurrences = [
        {
            "channel": passes[0]["channel"],
            "title": title,
            "feed_id": feed_id,
            "started_at": passes[0]["captured_at"],
        }
        for feed_id, passes in group_rows(_parse_passes(tables), "feed_id").items()
        for title in {title for row in passes for title in row["titles"]}
    ]
    by_title = group_rows(
        sort_and_deduplicate(occurrences, "started_at", "feed_id", "title"),
        "channel",
        "title",
    )
    return [first | {"later_feeds": len(later)} for first, *later in by_title.values()]


def channel_reach(tables):
    """Return exact counts of snapshots, distinct titles and cumulative distinct titles per channel and month."""
    passes = [
        row | {"month": row["captured_at"].date().replace(day=1)}
        for row in _parse_passes(tables)
    ]
    reach = {}
    for channel, rows in group_rows(passes, "channel").items():
        cumulative_titles = set()
        for month, snapshots in sorted(group_rows(rows, "month").items()):
            titles = {title for row in snapshots for title in row["titles"]}
            cumulative_titles |= titles
            reach[channel, month] = len(snapshots), len(titles), len(cumulative_titles)
    return reach
