"""Parse raw shop menu responses into categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once, with_columns_no_pushdown
from gleanery.functions.json_objects import parse_json_struct
from gleanery.operators.catalog.categories import build_category_paths
from gleanery.operators.hierarchy import build_ancestor_chains
from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.operators.keyed import last_per_key
from gleanery.operators.running import BLOCK_BITS, lag_distinct_positions
from gleanery.sources.scratch import materialize

# Schema of the menu payload. Variant fields distinguish between numbers, strings, nulls and missing keys.
_MENU_SCHEMA = "leftMenuItems: array<struct<id: variant, label: variant, parentMenuItemId: variant>>"
# Matches an id written as -0, which would lose its sign when parsed.
_NEGATIVE_ZERO_PATTERN = r'("(?:id|parentMenuItemId)"\s*:\s*)-0'


def parse_menus(responses: DataFrame) -> DataFrame:
    """Parse each response into ``items``, setting ``fault`` to the reason if it is invalid. Requires no shuffle.

    One invalid item invalidates the whole menu, since skipping it would silently drop a branch of the tree.
    """

    def parse_id_sql(field: str) -> str:
        is_digits = f"schema_of_variant({field}) in ('BIGINT', 'STRING') and string({field}) rlike r'\\A[0-9]+\\z'"
        return f"if({is_digits}, try_cast(string({field}) as bigint), null)"

    items_sql = f"""transform(_menu.leftMenuItems, item -> struct(
        {parse_id_sql("item.id")} as id, string(item.label) as label,
        {parse_id_sql("item.parentMenuItemId")} as parent_id, is_variant_null(item.parentMenuItemId) as is_root,
        schema_of_variant(item.label) in ('STRING', 'VOID') as has_label))"""
    is_valid_item = "item.id is not null and (item.parent_id is not null or item.is_root) and item.has_label"
    error_sql = f"""case when not status <=> 200 then 'no_answer' when nvl(array_size(items), 0) = 0 then 'no_menu'
                     when not forall(items, item -> {is_valid_item}) <=> true then 'unsound_item' end"""
    body = F.when(
        F.col("body").contains("-0"),
        F.regexp_replace("body", _NEGATIVE_ZERO_PATTERN, "$1-1"),
    ).otherwise(F.col("body"))
    menu = F.when(
        F.col("status") == 200,
        bind_once(body, lambda text: parse_json_struct(text, _MENU_SCHEMA)),
    )
    parsed = with_columns_no_pushdown(responses, _menu=menu)
    return with_columns_no_pushdown(parsed, items=F.expr(items_sql)).selectExpr(
        "seq as response_seq", "menu_id", "status", "items", f"{error_sql} as fault"
    )


def explode_menu_items(menus: DataFrame) -> DataFrame:
    """Explode each valid menu into one row per item, with a 1-based ``position``."""
    items = menus.filter("fault is null").selectExpr(
        "response_seq", "menu_id", "posexplode(items) as (n, item)"
    )
    return items.selectExpr(
        "response_seq",
        "n + 1 as position",
        "menu_id",
        "item.id",
        "item.label",
        "item.parent_id",
    )


def get_latest_category_paths(menus: DataFrame) -> DataFrame:
    """Return the category paths from each shop's latest valid menu. Category ids are scoped to their menu."""
    latest = last_per_key(menus.filter("fault is null"), ["menu_id"], "response_seq")
    return build_response_paths(latest).drop("label", "parent_id")


def build_response_paths(menus: DataFrame) -> DataFrame:
    """Build a separate category tree per valid response, with each category's ``label``, ``parent_id`` and path."""
    nodes = (
        last_per_key(explode_menu_items(menus), ["response_seq", "id"], "position")
        .fillna({"label": ""})
        .selectExpr(
            "struct(menu_id, id as category_id, response_seq, label, parent_id) as own",
            "response_seq as menu_id",
            "concat(response_seq, ':', id) as id",
            "label",
            "concat(response_seq, ':', parent_id) as parent_id",
        )
    )
    paths = build_category_paths(
        build_ancestor_chains(nodes).withColumn("id", F.col("own"))
    )
    return paths.selectExpr("category_id.*", "* except (menu_id, category_id)")


def detect_category_changes(
    menus: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Diff each valid response in the materialized ``menus`` against the previous valid one for the same shop.

    ``change`` is the first that applies of ``added``, ``withdrawn``, ``moved``, ``renamed`` and ``path_only`` (an
    ancestor was moved or renamed). Invalid responses are skipped, so they never mark a category as withdrawn.
    """
    valid_menus = menus.filter("fault is null")
    seq_pairs = lag_distinct_positions(
        valid_menus, ["menu_id"], "response_seq", block_bits
    ).withColumnRenamed("previous", "previous_seq")
    seq_pairs, state = materialize_with_stats(seq_pairs), F.struct(
        "parent_id", "label", "path"
    )
    snapshots = materialize(
        build_response_paths(valid_menus).select(
            "response_seq", "category_id", state.alias("state")
        )
    )
    old, new = (
        lookup_join(
            snapshots.toDF(seq_col, "category_id", state_col),
            seq_pairs,
            [seq_col],
            "category_id",
        )
        for seq_col, state_col in (("previous_seq", "old"), ("response_seq", "new"))
    )
    change_sql = """case when old is null then 'added' when new is null then 'withdrawn'
                     when not old.parent_id <=> new.parent_id then 'moved' when old.label != new.label then 'renamed'
                     when old.path != new.path then 'path_only' end as change"""
    join_keys = ["response_seq", "category_id", "menu_id", "previous_seq"]
    diff = old.join(new, join_keys, "full").selectExpr(
        *join_keys, change_sql, "old.path as old_path", "new.path as new_path"
    )
    return diff.filter("change is not null")
