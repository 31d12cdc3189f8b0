"""DuckDB reference SQL for the real estate listing queries, run against the ``listings`` table."""

_ZONE_STATUS_CODES = "('PENDING', 'TIMEOUT', 'N/A', 'TIMEOUT_OR_PARSE_FAIL', 'CHALLENGE_BLOCKED', 'CRITICAL_WORKER_ERROR')"
_IS_VALID = (
    f"price_sqm > 0 and zone not like 'ERROR%' and zone not in {_ZONE_STATUS_CODES}"
)
_IS_RELIABLE = "zone_density >= 2 and area >= 40 and premium_median <= 12000"
_IS_DEAL = f"{_IS_RELIABLE} and deviation_pct <= 0 and profit >= 40000"
_IS_ALERTABLE = "not regexp_matches(lower(coalesce(title, '')), 'nuda propriet\u00e0|usufrutto|box|garage|asta')"
_PROVINCE = "coalesce(string_split(zone, '-')[4], 'Unknown')"
_DISTRICT = "coalesce(string_split(zone, '-')[5], 'Unknown')"
_MASTER_COLUMNS = (
    "market, id, seq, first_seen, title, price, price_sqm, rooms, area, url, zone"
)
_DEAL_METRIC_COLUMNS = (
    "zone, premium_median, peer_median, zone_density, profit, deviation_pct"
)

_MASTERS_CTE = "masters as (from listings qualify row_number() over (partition by market, id order by seq) = 1)"

# Computes valuations for the ``valid`` CTE, separately for each ``run``.
_VALUATION_CTES = f"""
figures as (
    select run, zone,
           median(price_sqm) filter (market = 'premium') as premium_median,
           count(*) filter (market = 'premium') as premium_count,
           median(price_sqm) filter (market = 'flipping') as peer_median,
           count(*) filter (market = 'flipping') as zone_density
    from valid group by run, zone),
valued as (
    select *, 1000 * area::double as renovation, premium_median * area as resale_value,
           price + renovation as total_investment, resale_value - total_investment as profit,
           if(total_investment = 0, 0, profit / total_investment * 100) as roi_pct,
           floor((price_sqm - peer_median) / peer_median * 100 * 100 + 0.5) / 100 as deviation_pct
    from valid join figures using (run, zone) where market = 'flipping' and premium_count > 0),
deals as (from valued where {_IS_DEAL})"""

_SINGLE_RUN_CTES = f"""
with {_MASTERS_CTE},
valid as (select *, 1 as run from masters where {_IS_VALID}),
{_VALUATION_CTES},
near_misses as (
    from valued where {_IS_RELIABLE} and profit is not null qualify row_number() over (order by profit desc, id) <= 3),
selected as (
    select *, 'Arbitrage' as label from deals
    union all
    select *, 'Near-Miss / Best Available' from near_misses where not exists (from deals))"""

_MAP_POINTS_CTES = f"""{_SINGLE_RUN_CTES},
loose as (
    select zone, median(price_sqm) as premium_median
    from masters where market = 'premium' and zone not like 'ERROR%' group by zone),
points as (
    select id, title, zone, {_PROVINCE} as province, premium_median,
           premium_median * area - (price + 1000 * area::double) as profit
    from masters join loose using (zone) where market = 'flipping' and premium_median <= 12000 and profit > 0),
centres(province, lat, lon) as (values
    ('AR', 43.4631, 11.8778), ('FI', 43.7696, 11.2558), ('GR', 42.7605, 11.1101), ('LI', 43.5485, 10.3106),
    ('LU', 43.8429, 10.5027), ('MS', 44.0367, 10.1417), ('PI', 43.7085, 10.4036), ('PO', 43.8777, 11.1022),
    ('PT', 43.9330, 10.9121), ('SI', 43.3188, 11.3308))"""

FIRST_SIGHTINGS = f"with {_MASTERS_CTE} select {_MASTER_COLUMNS} from masters"

LISTING_MASTER = f"""
with {_MASTERS_CTE}, seen as (select market, id, count(distinct seq) as sightings from listings group by all)
select {_MASTER_COLUMNS}, sightings from masters join seen using (market, id)"""

MASTER_CSV_EXCHANGE = f"""
with {_MASTERS_CTE}
select market, nullif(nullif(id, ''), 'N/A') as id, first_seen, nullif(nullif(title, ''), 'N/A') as title,
       price, price_sqm, rooms, area, nullif(nullif(url, ''), 'N/A') as url, nullif(nullif(zone, ''), 'N/A') as zone
from masters"""

LISTING_VALIDATION = f"""
with {_MASTERS_CTE}
select market, id, zone, price_sqm,
       case when zone is null then 'no_zone' when zone like 'ERROR%' then 'zone_error'
            when zone in {_ZONE_STATUS_CODES} then 'zone_status' when price_sqm > 0 then 'valid'
            else 'no_unit_price' end as verdict
from masters"""

ZONE_BENCHMARKS = f"{_SINGLE_RUN_CTES} select * exclude (run) from figures"

LISTING_VALUATION = f"""{_SINGLE_RUN_CTES}
select id, zone, price, area, premium_median, peer_median, zone_density, renovation, resale_value, total_investment,
       profit, roi_pct, deviation_pct
from valued"""

ARBITRAGE_DEALS = f"""{_SINGLE_RUN_CTES}
select id, title, zone, price, area, price_sqm, premium_median, peer_median, zone_density, resale_value,
       total_investment, profit, deviation_pct
from deals"""

ARBITRAGE_RERUN = f"""
with {_MASTERS_CTE},
valid as (select *, unnest(if(first_seen < date '2025-04-01', [1, 2], [2])) as run from masters where {_IS_VALID}),
{_VALUATION_CTES}
select id, run as run_no, {_DEAL_METRIC_COLUMNS} from deals qualify run = min(run) over (partition by id)"""

DEALS_BY_MONTH_FOUND = f"""
with dated as (select *, date_trunc('month', first_seen)::date as seen_in from listings),
masters as (from dated qualify row_number() over (partition by market, id order by seen_in, seq) = 1),
valid as (from masters join (select distinct seen_in as run from dated) on seen_in <= run where {_IS_VALID}),
{_VALUATION_CTES}
select id, run as batch_month, {_DEAL_METRIC_COLUMNS}, {_IS_ALERTABLE} as alerted
from deals qualify run = min(run) over (partition by id)"""

DEAL_BACKTEST = f"""
with {_MASTERS_CTE},
sound as (from masters where {_IS_VALID}),
days as (select distinct zone, first_seen as run from sound where market = 'flipping'),
valid as (from sound join days using (zone) where first_seen <= run),
{_VALUATION_CTES},
later as (
    select zone, run, count(*) as n, median(price_sqm) as later_median
    from sound join days using (zone) where market = 'premium' and first_seen > run group by all)
select id, zone, first_seen, premium_median, peer_median, zone_density, profit, coalesce(n, 0) as later_count,
       later_median, later_median * area - total_investment as later_profit, later_profit >= 40000 as held
from deals left join later using (zone, run) where first_seen = run"""

TOP_DEALS = f"""{_SINGLE_RUN_CTES},
ranked as (
    select id, title, profit, label = 'Arbitrage' as is_deal from selected
    union all
    select id, title, profit, false from valued where profit is not null and not exists (from selected))
select (row_number() over (order by profit desc, id))::int as rank, id,
       left(title, 35) || if(length(title) > 35, '\u2026', '') as short_label, profit, is_deal
from ranked qualify rank <= 10"""

NEAR_MISS_FALLBACK = f"""{_SINGLE_RUN_CTES},
thresholds(min_profit) as (values (40000::bigint), (1000000000)),
passing as (from thresholds join deals on profit >= min_profit)
select min_profit, id, 'Arbitrage' as label, profit, deviation_pct from passing
union all
select min_profit, id, 'Near-Miss / Best Available', profit, deviation_pct
from thresholds join near_misses on min_profit not in (select min_profit from passing)"""

ALERT_FIGURES = f"""{_SINGLE_RUN_CTES}
select id, title, price, renovation::bigint as renovation, trunc(resale_value)::bigint as resale_value,
       trunc(profit)::bigint as profit, format('\u20ac{{:,}}', trunc(profit)::bigint) as profit_text, deviation_pct, zone,
       zone_density, url
from deals where {_IS_ALERTABLE}"""

CASE_STUDY_FIGURES = f"""{_SINGLE_RUN_CTES}
select (row_number() over (order by profit desc, id))::int as rank, id, label, profit, roi_pct,
       'case_studies_' || translate(lower(label), ' /', '__') as report_name, '2025-07-01 08:30' as stamp
from selected qualify rank <= 3"""

DEVIATION_HISTOGRAM = f"""{_SINGLE_RUN_CTES},
hundredths as (select round(deviation_pct * 100)::hugeint as h from valued),
span as (
    select min(h) - if(min(h) = max(h), 50, 0) as lo, max(h) + if(min(h) = max(h), 50, 0) as hi
    from hundredths having count(*) > 0),
bins as (select lo, hi, unnest(range(1, 21))::int as bin from span)
select bin, (lo * 20 + (bin - 1) * (hi - lo)) / 2000 as lower_edge, (lo * 20 + bin * (hi - lo)) / 2000 as upper_edge,
       count(h) as listings
from bins left join hundredths
  on (h - lo) * 20 >= (bin - 1) * (hi - lo) and ((h - lo) * 20 < bin * (hi - lo) or bin = 20)
group by bin, lo, hi"""

PRICE_AREA_SERIES = f"""{_SINGLE_RUN_CTES}
select 'All candidates' as series, id, area, price from valued
union all
select 'Selected (' || label || ')', id, area, price from selected"""

DEAL_OFFER_LIMITS = f"""{_SINGLE_RUN_CTES},
rivals as (
    select deals.id, list(peer.price_sqm order by peer.price_sqm)[count(*) // 2 + 1] as upper_median
    from deals join valued peer on peer.zone = deals.zone and peer.id != deals.id group by deals.id),
limits as (
    select *, resale_value - renovation - 40000 as by_profit,
           greatest(price, greatest(upper_median, peer_median) * area) as by_peers
    from deals join rivals using (id))
select id, price, profit, least(by_profit, by_peers) as max_price,
       if(by_peers < by_profit, 'peers', 'profit') as limited_by,
       (resale_value - price - 40000) / area as max_renovation_sqm, (total_investment + 40000) / area as min_resale_sqm,
       100 - 100 * min_resale_sqm / premium_median as safety_pct
from limits"""

DEAL_COMPARABLES = f"""{_SINGLE_RUN_CTES}
select deals.id,
       row_number() over (
           partition by deals.id order by abs(other.area - deals.area), other.first_seen desc, other.seq)::int as rank,
       deals.zone, other.id as comparable_id, other.area as comparable_area, other.price_sqm as comparable_sqm,
       abs(other.area - deals.area) as area_gap, other.price_sqm * deals.area - total_investment as implied_profit
from deals join valid other on other.zone = deals.zone and other.id != deals.id
where other.market = 'premium' and other.area > 0
qualify rank <= 5"""

DEAL_SENSITIVITY = f"""{_SINGLE_RUN_CTES},
costs as (select unnest([600, 800, 1000, 1200, 1500]) as renovation_sqm),
settings as (select renovation_sqm, unnest([20000, 40000, 80000]) as min_profit from costs),
passing as (
    select renovation_sqm, min_profit, zone, resale_value - (price + renovation_sqm * area::double) as gain
    from settings join valued on resale_value - (price + renovation_sqm * area::double) >= min_profit
    where {_IS_RELIABLE} and deviation_pct <= 0)
select renovation_sqm, min_profit, count(gain) as deals, count(distinct zone) as zones,
       coalesce(sum(gain), 0) as total_profit, median(gain) as median_profit
from settings left join passing using (renovation_sqm, min_profit) group by all"""

PROVINCE_PROFIT_MAP = f"""{_MAP_POINTS_CTES}
select province, lat::double as lat, lon::double as lon, count(*) as points, sum(profit) as total_profit
from points join centres using (province) group by all"""

PROFIT_MAP_POINTS = f"""{_MAP_POINTS_CTES}
select *, province in (select province from centres) as on_map, id in (select id from deals) as is_deal from points"""

ZONE_PRICE_TREND = f"""{_SINGLE_RUN_CTES},
months as (
    select zone, market, date_trunc('month', first_seen)::date as month_start, count(*) as listings,
           median(price_sqm) as median_sqm
    from valid group by all)
select m.*,
       (select median(price_sqm) from valid v
        where v.zone = m.zone and v.market = m.market and first_seen <= last_day(m.month_start)) as running_median_sqm,
       m.median_sqm / b.median_sqm as month_ratio
from months m
left join months b on b.zone = m.zone and b.market = m.market and last_day(b.month_start) + 1 = m.month_start"""

MARKET_ROLLUP = f"""{_SINGLE_RUN_CTES},
placed as (
    select {_PROVINCE} as p, {_DISTRICT} as d, market, price_sqm, profit
    from valid left join (select market, id, profit from deals) using (market, id))
select case grouping(p, d) when 0 then 'district' when 1 then 'province' else 'all' end as scope,
       coalesce(p, 'ALL') as province, coalesce(d, 'ALL') as district,
       count(*) filter (market = 'premium') as premium_count, count(*) filter (market = 'flipping') as flipping_count,
       median(price_sqm) filter (market = 'premium') as premium_median,
       median(price_sqm) filter (market = 'flipping') as flipping_median,
       count(profit) as deals, coalesce(sum(profit), 0) as deal_profit
from placed group by rollup (p, d) having count(*) > 0"""

LISTING_PRICE_CHANGES = """
with steps as (
    select *, lag(price) over (partition by market, id order by first_seen, seq) as before
    from (select distinct market, id, first_seen, seq, price from listings where price > 0))
select market, id, count(*) as sightings, count(*) filter (price != before) as changes,
       count(*) filter (price < before) as cuts, first(price order by first_seen, seq) as first_price,
       last(price order by first_seen, seq) as last_price, max(first_seen) filter (price != before) as last_change_on,
       (last_price - first_price) / first_price * 100 as change_pct
from steps group by market, id having changes > 0"""

LISTING_PRICE_OUTLIERS = f"""{_SINGLE_RUN_CTES},
centres as (select market, zone, median(price_sqm) as median_sqm from valid group by all having count(*) >= 5),
spreads as (
    select market, zone, median_sqm, median(abs(price_sqm - median_sqm)) as mad
    from valid join centres using (market, zone) group by all)
select market, id, zone, price_sqm, median_sqm, mad, (price_sqm - median_sqm) / mad as score,
       market = 'flipping' and id in (select id from deals) as is_deal
from valid join spreads using (market, zone) where mad > 0 and abs(price_sqm - median_sqm) > 5 * mad"""

RELISTED_HOMES = f"""
with recursive {_MASTERS_CTE},
homes as (from masters where {_IS_VALID} and area > 0),
links as (
    select a.seq as a, b.seq as b from homes a join homes b using (market, zone, area)
    where lower(a.title) = lower(b.title) and a.title not in ('', 'N/A') and b.title != 'N/A' and a.seq != b.seq
    union
    select a.seq, b.seq from homes a join homes b using (market, zone, area, price, rooms)
    where price > 0 and rooms > 0 and a.seq != b.seq),
reach(seq, other) as (from links union select seq, b from reach join links on other = a),
roots as (select seq, min(other) as root from reach group by seq)
select market, id, arg_min(id, seq) over home as home_id, count(*) over home as home_size,
       min(first_seen) over home as first_advertised
from homes join roots using (seq) window home as (partition by root)"""

RECENT_SUPPLY = f"""{_SINGLE_RUN_CTES}
select window_start, market, {_PROVINCE} as province, count(*) as listings, avg(price_sqm) as mean_sqm,
       min(price_sqm) as min_sqm
from (select *, unnest([first_seen - 1, first_seen]) as window_start from valid) group by all"""
