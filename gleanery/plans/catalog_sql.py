"""DuckDB reference SQL for the catalog queries that do not parse markup."""

_CHAINS_CTE = """
with recursive nodes as (
    select id, menu_id, coalesce(label, '') as label, parent_id
    from category_nodes qualify row_number() over (partition by id order by seq desc) = 1),
walks(id, menu_id, chain, labels, above) as (
    select id, menu_id, [id], [label], parent_id from nodes
    union all
    select w.id, w.menu_id, list_prepend(n.id, chain), list_prepend(n.label, labels), n.parent_id
    from walks w join nodes n on n.id = above and not list_contains(chain, above)),
chains as (from walks qualify row_number() over (partition by id order by len(chain) desc) = 1),
menus as (select menu_id, count(distinct labels[1]) = 1 as common_root from chains group by menu_id)"""

CATEGORY_MAP = f"""{_CHAINS_CTE}
select id as category_id, menu_id, coalesce(array_to_string(if(common_root, labels[2:], labels), ' -> '), '') as path,
       labels[1] as level_1, labels[2] as level_2, labels[3] as level_3, len(chain)::int as depth,
       coalesce(list_contains(chain, above), false) as hits_cycle
from chains join menus using (menu_id)"""

MENU_FAULTS = f"""{_CHAINS_CTE}
select menu_id, count(*) as entries, count(*) filter (not list_contains(chain, above)) as orphaned,
       count(*) filter (list_contains(chain, above)) as in_cycles, max(len(chain))::int as max_depth,
       any_value(common_root) as has_common_root
from chains join menus using (menu_id) group by menu_id"""

STORE_PRICE_INDEX = """
with offers as (
    select store_id, min(price_kg) as own, median(min(price_kg)) over (partition by id) as typical
    from products where id is not null and price_kg > 0 group by id, store_id
    qualify count(*) over (partition by id) > 1)
select store_id, count(*) as compared, count(*) filter (own < typical) as cheaper,
       100 * geomean(own / typical) as price_index
from offers group by store_id"""

CATALOG_CSV_EXCHANGE = """
select nullif(nullif(id, ''), 'N/A') as id, nullif(nullif(name, ''), 'N/A') as name, price_kg,
       nullif(nullif(category, ''), 'N/A') as category, nullif(nullif(url, ''), 'N/A') as url,
       saturated_fat, sugars, fat, carbs, energy, protein, fibre, salt
from products"""

NUTRITION_PLAUSIBILITY = """
with checks as (
    select seq, store_id, id,
           unnest(['saturated_over_fat', 'sugars_over_carbs', 'mass_over_100', 'energy_mismatch']) as problem,
           unnest([
               saturated_fat - fat,
               sugars - carbs,
               ifnull(fat, 0) + ifnull(carbs, 0) + ifnull(protein, 0) + ifnull(fibre, 0) + ifnull(salt, 0) - 100,
               abs(energy - (9 * fat + 4 * carbs + 4 * protein + 2 * ifnull(fibre, 0))) - 50]) as unrounded
    from products)
select seq, problem, store_id, id, floor(10000 * unrounded + 0.5) / 10000 as excess from checks where excess > 0"""

HOURLY_FETCH_HEALTH = """
with requests as (
    select distinct seq, fetched_at, attempt, status, status is null and ifnull(error, '') = 'timeout' as timed_out
    from fetch_log)
select make_timestamp(epoch_us(fetched_at) // 3600000000 * 3600000000) as hour_start, count(*) as requests,
       count(*) filter (status = 200) as ok, count(*) filter (status = 404) as not_found,
       count(*) filter (status = 429) as throttled, count(*) filter (timed_out) as timeouts,
       count(*) - ok - not_found - throttled - timeouts as other,
       timeouts + count(*) filter (status = 429 and attempt >= 5) > 0 as needs_attention
from requests group by hour_start"""
