"""Brute-force reference implementations for parsing raw menu responses and building the category map."""

import json
from decimal import Decimal
from itertools import pairwise

from tests.brute_force import group_rows, sort_and_deduplicate


def menu_entries(tables):
    return [
        {
            "response_seq": response["seq"],
            "position": position,
            "menu_id": response["menu_id"],
        }
        | node
        for response in sort_and_deduplicate(tables["menu_responses"], "seq")
        for position, node in enumerate(_parse_nodes(response), start=1)
    ]


def menus_to_map(tables):
    rows = []
    for menu_id, entries in group_rows(menu_entries(tables), "menu_id").items():
        latest_seq = entries[-1]["response_seq"]
        nodes = {
            entry["id"]: entry
            for entry in entries
            if entry["response_seq"] == latest_seq
        }
        id_paths = {node_id: [node_id] for node_id in nodes}
        for id_path in id_paths.values():
            while (
                parent_id := nodes[id_path[0]]["parent_id"]
            ) in nodes and parent_id not in id_path:
                id_path.insert(0, parent_id)
        label_paths = {
            node_id: [nodes[ancestor_id]["label"] or "" for ancestor_id in id_path]
            for node_id, id_path in id_paths.items()
        }
        has_single_root = len({path[0] for path in label_paths.values()}) == 1
        rows += [
            {
                "menu_id": menu_id,
                "category_id": node_id,
                "response_seq": latest_seq,
                "path": " -> ".join(path[has_single_root:]),
            }
            | dict(zip(("level_1", "level_2", "level_3"), [*path, None, None]))
            | {
                "depth": len(path),
                "hits_cycle": nodes[id_paths[node_id][0]]["parent_id"] in nodes,
            }
            for node_id, path in label_paths.items()
        ]
    return rows


def menu_changes(tables):
    rows = []
    valid_responses = [
        response
        for response in sort_and_deduplicate(tables["menu_responses"], "seq")
        if _parse_nodes(response)
    ]
    for menu_id, responses in group_rows(valid_responses, "menu_id").items():
        for previous, current in pairwise(responses):
            old_states = _get_node_states(previous)
            new_states = _get_node_states(current)
            for node_id in old_states.keys() | new_states.keys():
                before, after = old_states.get(node_id, [None] * 3), new_states.get(
                    node_id, [None] * 3
                )
                change_flags = [
                    node_id not in old_states,
                    node_id not in new_states,
                    *(old != new for old, new in zip(before, after)),
                ]
                if any(change_flags):
                    change = ("added", "withdrawn", "moved", "renamed", "path_only")[
                        change_flags.index(True)
                    ]
                    rows.append(
                        {
                            "response_seq": current["seq"],
                            "category_id": node_id,
                            "menu_id": menu_id,
                        }
                        | {"previous_seq": previous["seq"], "change": change}
                        | {"old_path": before[2], "new_path": after[2]}
                    )
    return rows


def _get_node_states(response):
    paths = {
        row["category_id"]: row["path"]
        for row in menus_to_map({"menu_responses": [response]})
    }
    return {
        node["id"]: (node["parent_id"], node["label"] or "", paths[node["id"]])
        for node in _parse_nodes(response)
    }


def _parse_nodes(response):
    try:
        items = json.loads(response["body"], parse_int=Decimal)["leftMenuItems"]
        return (
            [_parse_node(item) for item in items]
            if response["status"] == 200 and isinstance(items, list)
            else []
        )
    except (ValueError, TypeError, KeyError):
        return []


def _parse_node(item):
    if not isinstance(item["label"], str | None):
        raise TypeError(item)
    parent_id = item["parentMenuItemId"]
    return {
        "id": _parse_id(item["id"]),
        "label": item["label"],
        "parent_id": None if parent_id is None else _parse_id(parent_id),
    }


def _parse_id(value):
    if not (str(value).isascii() and str(value).isdigit() and int(value) < 2**63):
        raise ValueError(value)
    return int(value)
