"""DuckDB reference SQL for the basket queries that do not require a solver."""

BASKET_CANDIDATE_POOL = """
select seq, store_id, name, regexp_replace(category, '(?s)^.* -> ', '') as leaf, price_kg,
       if(regexp_matches(leaf, 'Olio|Condimenti'), 0.05, 0.5)::double as max_kg, energy * 10 as energy,
       protein * 10 as protein, fat * 10 as fat, carbs * 10 as carbs, fibre * 10 as fibre, sugars * 10 as sugars,
       salt * 10 as salt
from products
where name is not null and price_kg > 0 and category not in ('', 'N/A', 'Nessuna')
  and energy + protein + fat + carbs + fibre + sugars + salt is not null"""

BASKET_CONSTRAINTS = f"""
with pairs as (from scenarios join ({BASKET_CANDIDATE_POOL}) using (store_id)),
targeted as (select *, unnest(targets) as t, generate_subscripts(targets, 1) as place from pairs),
ruled as (select *, unnest(category_rules) as r, generate_subscripts(category_rules, 1) as place from pairs)
select scenario_id, seq as product_seq, 'cost' as kind, 0 as position, price_kg as coefficient, 0.001::double as lo,
       max_kg as hi
from pairs
union all
select scenario_id, seq, 'variety', 0, 1, min_items, max_items from pairs
union all
select scenario_id, seq, 'nutrient', place::int,
       case t.nutrient when 'energy' then energy when 'protein' then protein when 'fat' then fat
            when 'carbs' then carbs when 'fibre' then fibre when 'sugars' then sugars when 'salt' then salt
       end as content, t.lo, t.hi
from targeted where content is not null and coalesce(t.lo, t.hi) is not null
union all
select scenario_id, seq, 'category', place::int, 1, r.min_kg, null
from ruled where r.min_kg is not null and list_contains(r.categories, leaf)"""

PROTEIN_VALUE_RANKING = f"""
with sources as (
    select *, floor(100 * price_kg / protein * 1000000 + 0.5) / 1000000 as cost_per_100g
    from ({BASKET_CANDIDATE_POOL}) where protein > 0
    qualify row_number() over (partition by store_id, name order by cost_per_100g, seq) = 1)
select store_id, (row_number() over (partition by store_id order by cost_per_100g, seq))::int as rank,
       seq as product_seq, name, leaf, cost_per_100g
from sources qualify rank <= 5"""

SUBSTITUTE_DISTANCES = f"""
with pool as (select *, [protein, fat, carbs, fibre, sugars, salt] as point from ({BASKET_CANDIDATE_POOL}))
select a.seq as product_seq, store_id, min(list_distance(a.point, b.point)) as distance
from pool a join pool b using (store_id) where b.price_kg < a.price_kg and b.name != a.name group by all"""
