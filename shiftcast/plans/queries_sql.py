"""Reference SQL (DuckDB dialect) stating what queries return, over the raw tables as views.

Each text is a complete query over views named after the tables (``locations``,
``shifts``, ``panel_export`` ...). They restate the rules independently of the
Spark plans — brute force where the plans are clever (spatial pairs are all
pairs here, carries are plain ordered windows) — and serve as tests.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND NOT isinf(coalesce(TRY_CAST({t} AS DOUBLE), 'inf'::DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _date(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def _key(x: str) -> str:
    return f"nullif(lower({_trim(x)}), '')"


def _truthy(meta: str, key: str) -> str:
    j = f"json_extract({meta}, '$.{key}')"
    return (f"(CASE WHEN {meta} IS NULL OR NOT json_valid({meta}) OR {j} IS NULL THEN false "
            f"ELSE (CASE json_type({j}) WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN CAST({j} AS BOOLEAN) "
            f"WHEN 'VARCHAR' THEN length({meta}->>'$.{key}') > 0 "
            f"WHEN 'ARRAY' THEN json_array_length({j}) > 0 WHEN 'OBJECT' THEN CAST({j} AS VARCHAR) <> '{{}}' "
            f"ELSE CAST(CAST({j} AS VARCHAR) AS DOUBLE) <> 0 END) END)")


def _utc_day(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


PANEL_CTE = f"""panel AS (
  SELECT date, location_id, location_name, location_nickname, location_city, city_id, province_state,
         daily_sales, daily_tips FROM (
    SELECT {_date('date')} AS date, location_id, location_name, location_nickname, location_city, city_id,
           province_state, {_num('daily_sales')} AS daily_sales, {_num('daily_tips')} AS daily_tips,
           row_number() OVER (PARTITION BY location_id, {_date('date')} ORDER BY line_no) AS rn
    FROM panel_export WHERE {_date('date')} IS NOT NULL) WHERE rn = 1)"""

WEATHER_CTE = f"""weather AS (
  SELECT city_id, date, city, temp_max, temp_min, temp_mean, precip_mm FROM (
    SELECT city_id, {_date('date')} AS date, lower({_trim('city')}) AS city,
           {_num('temp_max')} AS temp_max, {_num('temp_min')} AS temp_min, {_num('temp_mean')} AS temp_mean,
           {_num('precip_mm')} AS precip_mm,
           row_number() OVER (PARTITION BY city_id, {_date('date')} ORDER BY file_name, line_no) AS rn
    FROM weather_files
    WHERE file_name IN (SELECT file_name FROM weather_files GROUP BY file_name HAVING count(city) > 0)
      AND {_date('date')} IS NOT NULL AND city_id IS NOT NULL) WHERE rn = 1)"""

RATED_CTE = """rated AS (
  SELECT *, CASE WHEN daily_sales IS NOT NULL AND daily_tips IS NOT NULL AND daily_sales <> 0
                 AND NOT isinf(daily_tips / daily_sales) THEN daily_tips / daily_sales END AS tip_rate
  FROM panel)"""

IMPUTED_CTE = """loc_rates AS (SELECT location_id, median(tip_rate) AS rl FROM rated GROUP BY location_id),
glob_rate AS (SELECT coalesce(median(tip_rate), 0.15) AS rg FROM rated),
imputed AS (
  SELECT r.location_id, r.date, r.city_id,
    CASE WHEN daily_sales IS NOT NULL THEN daily_sales
         WHEN daily_tips IS NOT NULL THEN
           CASE WHEN rl IS NOT NULL AND rl <> 0 THEN daily_tips / rl WHEN rg <> 0 THEN daily_tips / rg ELSE 0.0 END
         ELSE 0.0 END AS daily_sales,
    CASE WHEN daily_tips IS NOT NULL THEN daily_tips
         WHEN daily_sales IS NOT NULL THEN daily_sales * coalesce(rl, rg) ELSE 0.0 END AS daily_tips,
    tip_rate,
    (daily_tips IS NOT NULL AND daily_sales IS NULL) AS imputed_sales,
    (daily_sales IS NOT NULL AND daily_tips IS NULL) AS imputed_tips
  FROM rated r LEFT JOIN loc_rates USING (location_id) CROSS JOIN glob_rate)"""

LOCS_CTE = f"""locs AS (
  SELECT id, name, nickname, {_key('city')} AS city_key, province, event_location_id FROM locations
  WHERE is_active AND NOT is_simple_onboarding
    AND (name IS NULL OR lower(name) <> lower('Updated design Test location'))
    AND NOT {_truthy('metadata', 'allow_event_shifts')} AND NOT {_truthy('metadata', 'is_comparison_location')})"""

SHIFTS_CTE = f"""ok_shifts AS (
  SELECT shift_id, location_id, {_utc_day('business_date')} AS day FROM shifts
  WHERE business_date BETWEEN TIMESTAMPTZ '2024-05-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-01 00:00:00+00'
    AND payments_paused = false AND shift_period = '' AND is_simple_onboarding = false)"""

RECORDS_CTE = """records AS (
  SELECT DISTINCT 'sales' AS ledger, sale_id AS record_id, shift_id, net_sales AS amount, created_at FROM shift_sales
  UNION ALL
  SELECT DISTINCT 'tips', tip_id, shift_id, total_tips, created_at FROM shift_tips)"""

TOTALS_CTE = """totals AS (
  SELECT s.location_id, s.day,
         sum(CASE WHEN ledger = 'sales' THEN amount END) AS total_sales,
         sum(CASE WHEN ledger = 'tips' THEN amount END) AS total_tips,
         count(*) FILTER (WHERE ledger = 'sales') AS n_sales_records,
         count(*) FILTER (WHERE ledger = 'tips') AS n_tip_records
  FROM records r JOIN ok_shifts s USING (shift_id) GROUP BY ALL)"""

NETTED_CTE = """base AS (SELECT l.id AS location_id, t.day, t.total_sales, t.total_tips FROM locs l JOIN totals t ON t.location_id = l.id),
ev AS (SELECT l.id AS location_id, t.day, t.total_sales, t.total_tips FROM locs l JOIN totals t ON t.location_id = l.event_location_id),
netted AS (
  SELECT coalesce(b.location_id, e.location_id) AS location_id, coalesce(b.day, e.day) AS day,
         b.total_sales AS base_sales, b.total_tips AS base_tips, e.total_sales AS event_sales, e.total_tips AS event_tips,
         CASE WHEN b.total_sales IS NULL THEN NULL WHEN e.total_sales IS NULL THEN b.total_sales
              ELSE b.total_sales - e.total_sales END AS net_sales,
         CASE WHEN b.total_tips IS NULL THEN NULL WHEN e.total_tips IS NULL THEN b.total_tips
              ELSE b.total_tips - e.total_tips END AS net_tips
  FROM base b FULL OUTER JOIN ev e ON b.location_id = e.location_id AND b.day = e.day)"""

DICT_CTE = """dict AS (
  SELECT city_key AS city_name, row_number() OVER (ORDER BY city_key) - 1 AS city_id
  FROM (SELECT DISTINCT city_key FROM locs WHERE city_key IS NOT NULL))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_CODES = """SELECT '{kind}' AS kind, id, row_number() OVER (ORDER BY NOT seen, id) - 1 AS code, seen FROM (
  SELECT {col} AS id, coalesce(bool_or(date < DATE '2025-03-01'), false) AS seen
  FROM panel WHERE {col} IS NOT NULL GROUP BY 1)"""

ENCODE_ID_CODES = _with(PANEL_CTE) + _CODES.format(kind="location", col="location_id") + \
    "\nUNION ALL\n" + _CODES.format(kind="city", col="city_id")

READ_PANEL_EXPORT = _with(PANEL_CTE) + "SELECT * FROM panel"

COERCE_AMOUNT_TEXT = f"""SELECT raw, {_num('raw')} AS value FROM (
  SELECT daily_sales AS raw FROM panel_export UNION SELECT daily_tips FROM panel_export) WHERE raw IS NOT NULL"""

READ_WEATHER_FILES = _with(WEATHER_CTE) + "SELECT * FROM weather"

ATTACH_WEATHER = _with(PANEL_CTE, WEATHER_CTE) + """SELECT p.date, p.location_id, p.city_id, p.location_city,
  p.daily_sales, p.daily_tips, w.temp_max, w.temp_min, w.temp_mean, w.precip_mm
FROM panel p LEFT JOIN weather w ON p.city_id = w.city_id AND p.date = w.date"""

ATTACHED_CTE = """attached AS (SELECT p.date, p.location_id, p.city_id, p.location_city, p.daily_sales, p.daily_tips,
  w.temp_max, w.temp_min, w.temp_mean, w.precip_mm
  FROM panel p LEFT JOIN weather w ON p.city_id = w.city_id AND p.date = w.date)"""


def _panel_fill(m: str) -> str:
    ff = (f"CASE WHEN city_id IS NOT NULL THEN last_value({m} IGNORE NULLS) OVER (PARTITION BY city_id "
          f"ORDER BY location_id, date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE {m} END")
    return ff


FILLED_CTE = ("ff AS (SELECT date, location_id, city_id, location_city, daily_sales, daily_tips, "
              + ", ".join(f"{_panel_fill(m)} AS {m}" for m in ("temp_max", "temp_min", "temp_mean", "precip_mm"))
              + " FROM attached),\nfilled AS (SELECT date, location_id, city_id, location_city, daily_sales, daily_tips, "
              + ", ".join(f"first_value({m} IGNORE NULLS) OVER (ORDER BY location_id, date ROWS BETWEEN CURRENT ROW "
                          f"AND UNBOUNDED FOLLOWING) AS {m}" for m in ("temp_max", "temp_min", "temp_mean", "precip_mm"))
              + " FROM ff)")

FILL_WEATHER_PANEL_SCOPE = _with(PANEL_CTE, WEATHER_CTE, ATTACHED_CTE, FILLED_CTE) + \
    "SELECT date, location_id, city_id, temp_max, temp_min, temp_mean, precip_mm FROM filled"

_CITY_FILL = ", ".join(
    f"coalesce(a.{m}, (SELECT w.{m} FROM attached w WHERE w.city_id = a.city_id AND w.{m} IS NOT NULL AND w.date < a.date "
    f"ORDER BY w.date DESC LIMIT 1), (SELECT w.{m} FROM attached w WHERE w.city_id = a.city_id AND w.{m} IS NOT NULL "
    f"AND w.date > a.date ORDER BY w.date LIMIT 1)) AS {m}"
    for m in ("temp_max", "temp_min", "temp_mean", "precip_mm"))

FILL_WEATHER_CITY_SCOPE = _with(PANEL_CTE, WEATHER_CTE, ATTACHED_CTE) + \
    f"SELECT a.date, a.location_id, a.city_id, {_CITY_FILL} FROM attached a"

ENRICHED_CTE = """enriched AS (SELECT *, coalesce(temp_mean, temp_max) AS temperature,
  CASE WHEN precip_mm > 1 THEN 1 ELSE 0 END AS rain_flag, CASE WHEN precip_mm > 10 THEN 1 ELSE 0 END AS storm_flag
  FROM filled)"""

WEATHER_FLAGS = _with(PANEL_CTE, WEATHER_CTE, ATTACHED_CTE, FILLED_CTE, ENRICHED_CTE) + \
    "SELECT location_id, date, temperature, rain_flag, storm_flag FROM enriched"

ENRICH_PANEL_WITH_WEATHER = _with(PANEL_CTE, WEATHER_CTE, ATTACHED_CTE, FILLED_CTE, ENRICHED_CTE) + \
    """SELECT date, location_id, city_id, location_city, daily_sales, daily_tips, temp_max, temp_min, temp_mean,
  precip_mm, temperature, rain_flag, storm_flag FROM enriched"""

WEATHER_COVERAGE_AUDIT = f"""WITH p AS (SELECT {_date('date')} AS date, city_id FROM panel_export WHERE {_date('date')} IS NOT NULL),
w AS (SELECT {_date('date')} AS date, city_id, {_num('temp_mean')} AS temp_mean FROM weather_files WHERE {_date('date')} IS NOT NULL),
j AS (SELECT p.city_id, p.date, w.temp_mean FROM p LEFT JOIN w ON p.city_id = w.city_id AND p.date = w.date)
SELECT city_id, count(*) AS n_total, count(temp_mean) AS n_with_weather, min(date) AS first_date, max(date) AS last_date,
  100.0 * count(temp_mean) / count(*) AS coverage_pct, 100.0 * count(temp_mean) / count(*) < 90 AS low
FROM j WHERE city_id IS NOT NULL GROUP BY city_id"""

DATASET_COUNTS = f"""SELECT 'panel' AS source, count(*) AS n_rows, count(DISTINCT location_id) AS n_entities,
  count(DISTINCT city_id) AS n_cities FROM panel_export
UNION ALL SELECT 'weather', count(*), count(DISTINCT lower({_trim('city')})), count(DISTINCT city_id) FROM weather_files"""

ELIGIBLE_LOCATIONS = _with(LOCS_CTE) + "SELECT * FROM locs"

ELIGIBLE_SHIFTS = _with(SHIFTS_CTE) + "SELECT * FROM ok_shifts"

DAILY_LEDGER_TOTALS = _with(SHIFTS_CTE, RECORDS_CTE, TOTALS_CTE) + "SELECT * FROM totals"

UPSERT_DAILY_TOTALS = _with(SHIFTS_CTE, RECORDS_CTE) + f"""SELECT s.location_id, s.day,
  sum(CASE WHEN ledger = 'sales' THEN amount END) AS total_sales,
  sum(CASE WHEN ledger = 'tips' THEN amount END) AS total_tips,
  count(*) FILTER (WHERE ledger = 'sales') AS n_sales_records,
  count(*) FILTER (WHERE ledger = 'tips') AS n_tip_records,
  max(created_at) AS last_record_at,
  count(DISTINCT {_utc_day('created_at')}) AS n_revisions
FROM records r JOIN ok_shifts s USING (shift_id) GROUP BY ALL"""

SALES_DAY_SPINE = _with(SHIFTS_CTE) + "SELECT DISTINCT day FROM ok_shifts WHERE shift_id IN (SELECT shift_id FROM shift_sales)"

_NET_CTES = (LOCS_CTE, SHIFTS_CTE, RECORDS_CTE, TOTALS_CTE, NETTED_CTE)

NET_EVENT_AMOUNTS = _with(*_NET_CTES) + """SELECT n.location_id, n.day, l.event_location_id, n.net_sales, n.net_tips
FROM netted n JOIN locs l ON l.id = n.location_id"""

EVENT_NETTING_IMPACT = _with(*_NET_CTES) + """SELECT n.location_id, any_value(l.event_location_id) AS event_location_id,
  count(*) AS n_days,
  count(*) FILTER (WHERE base_sales IS NULL AND base_tips IS NULL AND (event_sales IS NOT NULL OR event_tips IS NOT NULL)) AS n_event_only_days,
  count(*) FILTER (WHERE net_sales < 0 OR net_tips < 0) AS n_negative_days,
  coalesce(sum(CASE WHEN base_sales IS NOT NULL AND event_sales IS NOT NULL THEN event_sales END), 0) AS sales_removed,
  coalesce(sum(CASE WHEN base_tips IS NOT NULL AND event_tips IS NOT NULL THEN event_tips END), 0) AS tips_removed
FROM netted n JOIN locs l ON l.id = n.location_id WHERE l.event_location_id IS NOT NULL GROUP BY n.location_id"""

CITY_DICTIONARY = _with(LOCS_CTE, DICT_CTE) + "SELECT * FROM dict"

LOCATION_DIMENSION = _with(LOCS_CTE, DICT_CTE) + """SELECT id AS location_id, name AS location_name,
  nickname AS location_nickname, city_key AS location_city, d.city_id, province
FROM locs LEFT JOIN dict d ON d.city_name = locs.city_key"""

EXTRACT_DAILY_PANEL = _with(*_NET_CTES, DICT_CTE) + """, spine AS (
  SELECT DISTINCT day FROM ok_shifts WHERE shift_id IN (SELECT shift_id FROM shift_sales))
SELECT s.day AS date, l.id AS location_id, l.name AS location_name, l.nickname AS location_nickname,
  l.city_key AS location_city, d.city_id, l.province, n.net_sales AS daily_sales, n.net_tips AS daily_tips
FROM locs l CROSS JOIN spine s LEFT JOIN dict d ON d.city_name = l.city_key
LEFT JOIN netted n ON n.location_id = l.id AND n.day = s.day"""

DETAIL_CTE = """recs AS (
  SELECT 'sales' AS ledger, sale_id AS record_id, any_value(shift_id) AS shift_id, any_value(net_sales) AS amount,
         any_value(created_at) AS created_at, count(*) AS n_copies FROM shift_sales GROUP BY sale_id
  UNION ALL
  SELECT 'tips', tip_id, any_value(shift_id), any_value(total_tips), any_value(created_at), count(*) FROM shift_tips GROUP BY tip_id),
d AS (SELECT r.*, s.location_id, s.business_date, s.shift_id IS NOT NULL AS has_shift,
        r.shift_id IN (SELECT shift_id FROM ok_shifts) AS eligible
      FROM recs r LEFT JOIN shifts s USING (shift_id))"""

_DETAIL = _with(SHIFTS_CTE, DETAIL_CTE)

LEDGER_QUALITY_REPORT = _DETAIL + """, agg AS (
  SELECT ledger, count(*) AS n_records, sum(n_copies) - count(*) AS repeated_rows,
    count(*) FILTER (WHERE NOT has_shift) AS orphan_records, count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
    count(*) FILTER (WHERE amount < 0) AS negative_amounts,
    count(*) FILTER (WHERE has_shift AND created_at > business_date + INTERVAL 24 HOUR) AS late_records,
    count(*) FILTER (WHERE has_shift AND NOT eligible) AS ineligible_shift_records
  FROM d GROUP BY ledger)
SELECT ledger, "check", n, n / n_records AS share FROM (
  UNPIVOT agg ON repeated_rows, orphan_records, null_amounts, negative_amounts, late_records, ineligible_shift_records
  INTO NAME "check" VALUE n)"""

DEDUPE_LEDGER_RECORDS = _DETAIL + \
    "SELECT ledger, record_id, shift_id, amount, created_at FROM d WHERE has_shift"

QUARANTINED_RECORDS = _DETAIL + """SELECT ledger, record_id, shift_id, amount, created_at,
  'shift_id not in shifts' AS reason FROM d WHERE NOT has_shift"""

LATE_ARRIVAL_PROFILE = _DETAIL + \
    """, x AS (SELECT location_id, epoch_us(created_at) - epoch_us(business_date) AS late_us FROM d WHERE has_shift)
SELECT location_id, count(*) AS n_records, count(*) FILTER (WHERE late_us > 86400000000) AS n_late,
  count(*) FILTER (WHERE late_us > 86400000000) / count(*) AS late_share,
  floor(max(CASE WHEN late_us > 86400000000 THEN late_us END) / 86400000000)::BIGINT AS max_late_days
FROM x GROUP BY location_id"""

TIP_RATE_STATS = _with(PANEL_CTE, RATED_CTE) + """SELECT location_id, median(tip_rate) AS tip_rate_median,
  avg(tip_rate) AS tip_rate_mean, stddev_samp(tip_rate) AS tip_rate_std, count(tip_rate) AS count
FROM rated GROUP BY location_id"""

GLOBAL_TIP_RATE = _with(PANEL_CTE, RATED_CTE) + \
    "SELECT count(tip_rate) AS n_rates, coalesce(median(tip_rate), 0.15) AS global_rate FROM rated"

IMPUTE_SALES_TIPS = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE) + "SELECT * FROM imputed"

TIP_RATE_SUMMARY = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE) + """SELECT location_id, median(tip_rate) AS tip_rate_median,
  avg(tip_rate) AS tip_rate_mean, stddev_samp(tip_rate) AS tip_rate_std, count(tip_rate) AS count,
  count(*) FILTER (WHERE imputed_sales) AS imputed_sales, count(*) FILTER (WHERE imputed_tips) AS imputed_tips
FROM imputed GROUP BY location_id"""

CALENDAR_FEATURES = _with(PANEL_CTE) + """SELECT date, isodow(date) - 1 AS day_of_week, week(date) AS week_of_year,
  month(date) AS month, CAST(date_trunc('week', date) AS DATE) AS week_start,
  sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
  sin(2 * pi() * week(date) / 52) AS woy_sin, cos(2 * pi() * week(date) / 52) AS woy_cos,
  sin(2 * pi() * month(date) / 12) AS mon_sin, cos(2 * pi() * month(date) / 12) AS mon_cos
FROM (SELECT DISTINCT date FROM panel)"""

_W = "PARTITION BY location_id ORDER BY date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"

TRAILING_STATS = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE) + f"""SELECT location_id, date,
  avg(daily_tips) OVER ({_W.format(n=7)}) AS ma_7, count(daily_tips) OVER ({_W.format(n=7)}) AS n_obs_7,
  avg(daily_tips) OVER ({_W.format(n=28)}) AS ma_28, count(daily_tips) OVER ({_W.format(n=28)}) AS n_obs_28
FROM imputed"""

WEEKDAY_MEAN = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE) + """SELECT location_id, date,
  avg(daily_tips) OVER (PARTITION BY location_id, isodow(date) ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS ma_dow_4
FROM imputed"""

_CITY_PREV = """cm AS (SELECT city_id, date, avg(daily_tips) AS m FROM imputed WHERE city_id IS NOT NULL GROUP BY ALL),
ordered AS (SELECT i.location_id, i.date, i.city_id,
  lag(cm.m) OVER (PARTITION BY i.city_id ORDER BY i.date, i.location_id) AS city_ma_7
  FROM imputed i JOIN cm ON cm.city_id = i.city_id AND cm.date = i.date)"""

CITY_PREV_MEAN = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE, _CITY_PREV) + """SELECT i.location_id, i.date, i.city_id, o.city_ma_7
FROM imputed i LEFT JOIN ordered o ON o.location_id = i.location_id AND o.date = i.date"""

CITY_PREV_DAY_MEAN = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE) + """, cm AS (
  SELECT city_id, date, avg(daily_tips) AS m FROM imputed WHERE city_id IS NOT NULL GROUP BY ALL),
cl AS (SELECT city_id, date, lag(m) OVER (PARTITION BY city_id ORDER BY date) AS pm FROM cm)
SELECT i.location_id, i.date, i.city_id, cl.pm AS city_ma_7_day
FROM imputed i LEFT JOIN cl ON cl.city_id = i.city_id AND cl.date = i.date"""

_GLOBAL_PREV = """gm AS (SELECT date, avg(daily_tips) AS g FROM imputed GROUP BY date),
gordered AS (SELECT i.location_id, i.date, lag(gm.g) OVER (ORDER BY i.date, i.location_id) AS global_mean
  FROM imputed i JOIN gm USING (date))"""

GLOBAL_PREV_MEAN = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE, _GLOBAL_PREV) + "SELECT location_id, date, global_mean FROM gordered"

_FALLBACK_CTES = f""", feats AS (
  SELECT i.location_id, i.date, avg(daily_tips) OVER ({_W.format(n=7)}) AS ma_7,
    count(daily_tips) OVER ({_W.format(n=7)}) AS n_obs_7,
    avg(daily_tips) OVER (PARTITION BY location_id, isodow(date) ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS ma_dow_4
  FROM imputed i),
fb AS (SELECT f.location_id, f.date, f.ma_dow_4,
  coalesce(CASE WHEN n_obs_7 < 7 THEN o.city_ma_7 ELSE ma_7 END, g.global_mean) AS ma_7_fallback
  FROM feats f LEFT JOIN ordered o USING (location_id, date) LEFT JOIN gordered g USING (location_id, date))"""

FALLBACK_BASELINE = _with(PANEL_CTE, RATED_CTE, IMPUTED_CTE, _CITY_PREV, _GLOBAL_PREV) + _FALLBACK_CTES + \
    "\nSELECT location_id, date, ma_7_fallback, coalesce(ma_dow_4, ma_7_fallback) AS baseline FROM fb"

# The base forecast: feature-frame rows (imputed landed panel), prediction = ma_7_fallback or 0, split by time.
BASE_CTE = f"""imp AS ({_with(PANEL_CTE, RATED_CTE, IMPUTED_CTE)}SELECT location_id, city_id, date, daily_tips FROM imputed),
fbq AS ({FALLBACK_BASELINE}),
ranked AS (SELECT i.*, coalesce(f.ma_7_fallback, 0.0) AS pred,
    row_number() OVER (PARTITION BY i.location_id ORDER BY i.date DESC) - 1 AS r,
    count(*) OVER (PARTITION BY i.location_id) AS n
  FROM imp i JOIN fbq f USING (location_id, date)),
base AS (SELECT location_id, city_id, date, daily_tips, pred,
    CASE WHEN r < floor(n * 15 / 100.0) THEN 'test' WHEN r < 2 * floor(n * 15 / 100.0) THEN 'val' ELSE 'train' END
      AS split
  FROM ranked),
weekly AS (SELECT split, location_id, CAST(date_trunc('week', date) AS DATE) AS week,
    sum(daily_tips) AS true_weekly, sum(pred) AS pred_weekly, count(daily_tips) AS n_days,
    avg(daily_tips) AS true_avg_per_day, avg(pred) AS pred_avg_per_day, count(daily_tips) < 5 AS is_partial_week
  FROM base GROUP BY ALL),
val_weeks AS (SELECT * FROM weekly WHERE split = 'val'),
perf AS (SELECT location_id, count(*) AS n_weeks, avg(n_days) AS avg_days_per_week,
    avg(CAST(is_partial_week AS DOUBLE)) AS partial_ratio,
    avg(abs(true_weekly - pred_weekly)) AS mae_weekly, avg(true_weekly) AS mean_true_weekly,
    avg(abs(true_weekly - pred_weekly)) / (avg(true_weekly) + 1e-8) AS rel_mae_weekly,
    avg(abs(true_avg_per_day - pred_avg_per_day)) AS mae_avg_per_day, avg(true_avg_per_day) AS mean_true_avg_day,
    avg(abs(true_avg_per_day - pred_avg_per_day)) / (avg(true_avg_per_day) + 1e-8) AS rel_mae_avg_day
  FROM val_weeks GROUP BY location_id),
lists AS (
  SELECT 'best' AS list, rank, location_id, mae_avg_per_day FROM (
    SELECT *, row_number() OVER (ORDER BY mae_avg_per_day ASC NULLS LAST, location_id)::INTEGER AS rank FROM perf)
  WHERE rank <= 10
  UNION ALL
  SELECT 'worst', rank, location_id, mae_avg_per_day FROM (
    SELECT *, row_number() OVER (ORDER BY mae_avg_per_day DESC NULLS LAST, location_id)::INTEGER AS rank FROM perf)
  WHERE rank <= 10),
pairs AS (SELECT location_id, week, true_weekly, pred_weekly, true_weekly - pred_weekly AS weekly_resid,
    true_avg_per_day, pred_avg_per_day, true_avg_per_day - pred_avg_per_day AS avg_per_day_resid FROM val_weeks)"""

_D = "(pred - daily_tips)"

DAILY_METRICS = _with(BASE_CTE) + f"""SELECT split, count(*) AS n, avg(abs({_D})) AS MAE_daily,
  sqrt(avg({_D} * {_D})) AS RMSE_daily, avg(abs({_D}) * CASE WHEN {_D} < 0 THEN 1.5 ELSE 1.0 END) AS aMAE_daily,
  avg({_D}) AS bias, 100.0 * count(*) FILTER (WHERE pred < daily_tips) / count(*) AS underpred_pct
FROM base GROUP BY split"""

ASYMMETRIC_LOSS = _with(BASE_CTE) + f"""SELECT split, count(*) AS n,
  avg((CASE WHEN abs({_D}) < 5.0 THEN 0.5 * {_D} * {_D} / 5.0 ELSE abs({_D}) - 2.5 END)
      * CASE WHEN {_D} < 0 THEN 1.5 ELSE 1.0 END) AS loss
FROM base GROUP BY split"""

WEEKLY_ROLLUP = _with(BASE_CTE) + "SELECT * FROM weekly"

WEEKLY_METRICS = _with(BASE_CTE) + """SELECT split, count(*) AS n_total_weeks,
  count(*) FILTER (WHERE is_partial_week) AS n_partial_weeks,
  avg(CASE WHEN NOT is_partial_week THEN abs(true_weekly - pred_weekly) END) AS MAE_weekly_sum,
  avg(CASE WHEN NOT is_partial_week THEN abs(true_avg_per_day - pred_avg_per_day) END) AS MAE_weekly_avg
FROM weekly GROUP BY split"""

LOCATION_PERFORMANCE = _with(BASE_CTE) + "SELECT * FROM perf"

BEST_WORST_LOCATIONS = _with(BASE_CTE) + "SELECT * FROM lists"

RELATIVE_ERROR_OUTLIERS = _with(BASE_CTE) + """SELECT rank, location_id, 100.0 * rel_mae_avg_day AS rel_mae_pct FROM (
  SELECT *, row_number() OVER (ORDER BY rel_mae_avg_day DESC NULLS LAST, location_id)::INTEGER AS rank FROM perf)
WHERE rank <= 5"""

RESIDUAL_PAIRS = _with(BASE_CTE) + "SELECT * FROM pairs"

RESIDUAL_SUMMARY = _with(BASE_CTE) + """, pooled AS (
  SELECT location_id, weekly_resid AS r FROM pairs UNION ALL SELECT location_id, avg_per_day_resid FROM pairs)
SELECT location_id, count(r) AS n, avg(r) AS mean_resid, median(r) AS median_resid, stddev_samp(r) AS std_resid,
  avg(abs(r)) AS mae_resid
FROM pooled WHERE r IS NOT NULL GROUP BY location_id"""

FORECAST_SERIES = _with(BASE_CTE) + """, axis AS (SELECT greatest(max(true_weekly), max(pred_weekly)) AS m FROM val_weeks)
SELECT l.list, v.location_id, v.week, v.true_weekly, v.pred_weekly, l.mae_avg_per_day, axis.m AS axis_max
FROM val_weeks v JOIN lists l USING (location_id) CROSS JOIN axis"""

RAIN_TIP_EFFECT = _with(PANEL_CTE, WEATHER_CTE, ATTACHED_CTE, FILLED_CTE, ENRICHED_CTE, RATED_CTE, IMPUTED_CTE) + \
    """, agg AS (
  SELECT e.city_id, count(*) FILTER (WHERE rain_flag = 0) AS n_dry,
    count(*) FILTER (WHERE rain_flag = 1 AND storm_flag = 0) AS n_rain,
    count(*) FILTER (WHERE storm_flag = 1) AS n_storm,
    avg(CASE WHEN rain_flag = 0 THEN i.daily_tips END) AS mean_tips_dry,
    avg(CASE WHEN rain_flag = 1 AND storm_flag = 0 THEN i.daily_tips END) AS mean_tips_rain,
    avg(CASE WHEN storm_flag = 1 THEN i.daily_tips END) AS mean_tips_storm
  FROM enriched e JOIN imputed i USING (location_id, date) WHERE e.city_id IS NOT NULL GROUP BY e.city_id)
SELECT *, CASE WHEN mean_tips_dry <> 0 THEN mean_tips_rain / mean_tips_dry END AS rain_ratio FROM agg"""

SPLIT_PANEL_BY_TIME = _with(BASE_CTE) + "SELECT location_id, date, split FROM base"

BUILD_TARGETS = _with(BASE_CTE) + """SELECT location_id, date, pred AS base, daily_tips AS target_tips,
  daily_tips - pred AS target_residual FROM base"""

# The extracted ledger panel with double amounts, named like the landed panel so the same rules apply to it.
LEDGER_PANEL_CTE = """spine AS (SELECT DISTINCT day FROM ok_shifts WHERE shift_id IN (SELECT shift_id FROM shift_sales)),
panel AS (SELECT s.day AS date, l.id AS location_id, d.city_id, CAST(n.net_sales AS DOUBLE) AS daily_sales,
    CAST(n.net_tips AS DOUBLE) AS daily_tips
  FROM locs l CROSS JOIN spine s LEFT JOIN dict d ON d.city_name = l.city_key
  LEFT JOIN netted n ON n.location_id = l.id AND n.day = s.day)"""

TRAILING_MEAN_BACKTEST = _with(*_NET_CTES, DICT_CTE, LEDGER_PANEL_CTE, RATED_CTE, IMPUTED_CTE, _CITY_PREV,
                               _GLOBAL_PREV) + _FALLBACK_CTES + """,
wk AS (SELECT i.location_id, CAST(date_trunc('week', i.date) AS DATE) AS week, sum(i.daily_tips) AS true_weekly,
    sum(coalesce(fb.ma_7_fallback, 0.0)) AS pred_weekly, avg(i.daily_tips) AS true_avg_per_day,
    avg(coalesce(fb.ma_7_fallback, 0.0)) AS pred_avg_per_day
  FROM imputed i JOIN fb USING (location_id, date) GROUP BY ALL),
perf AS (SELECT location_id, count(*) AS n_weeks, avg(abs(true_avg_per_day - pred_avg_per_day)) AS mae_avg_per_day,
    avg(abs(true_avg_per_day - pred_avg_per_day)) / (avg(true_avg_per_day) + 1e-8) AS rel_mae_avg_day
  FROM wk GROUP BY location_id)
SELECT rank, location_id, n_weeks, mae_avg_per_day, rel_mae_avg_day FROM (
  SELECT *, row_number() OVER (ORDER BY mae_avg_per_day DESC NULLS LAST, location_id)::INTEGER AS rank FROM perf)
WHERE rank <= 10"""

CITY_NAME_KEYS = f"""SELECT raw_city, {_key('raw_city')} AS city_key,
  {_trim("regexp_replace(raw_city, '[^A-Za-z0-9\\s\\-]', '', 'g')")} AS cleaned,
  regexp_replace(replace(lower({_trim('raw_city')}), ' ', '_'), '[^a-z0-9_]+', '_', 'g') AS city_slug
FROM (SELECT DISTINCT city AS raw_city FROM locations WHERE city IS NOT NULL)"""

_CELL_COLS = ("max_temp", "max_temp_flag", "min_temp", "min_temp_flag", "mean_temp", "mean_temp_flag",
              "total_rain_mm", "total_snow_cm", "total_precip_mm", "total_precip_flag")

STATION_VALID_COUNTS = f"""SELECT station_id, n_cells, n_cells > 200 AS valid FROM (
  SELECT station_id, sum(CASE WHEN {_date('date_time')} IS NOT NULL AND year({_date('date_time')}) IN (2024, 2025)
    THEN {' + '.join(f'(CASE WHEN {_num(c)} IS NOT NULL THEN 1 ELSE 0 END)' for c in _CELL_COLS)} ELSE 0 END)::BIGINT AS n_cells
  FROM station_daily GROUP BY station_id)"""

CANONICAL_STATION_DAILY = f"""SELECT station_id, date, {_num('max_temp')} AS temp_max, {_num('min_temp')} AS temp_min,
  {_num('mean_temp')} AS temp_mean, {_num('total_precip_mm')} AS precip_mm FROM (
  SELECT *, {_date('date_time')} AS date,
    row_number() OVER (PARTITION BY station_id, {_date('date_time')} ORDER BY line_no) AS rn FROM station_daily
  WHERE {_date('date_time')} BETWEEN DATE '2024-01-01' AND DATE '2025-12-31') WHERE rn = 1"""


def _lenient_int(x: str) -> str:
    t = _trim(x)
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END, "
            f"TRY_CAST(trunc({_num(x)}) AS BIGINT))")


def _year(x: str) -> str:
    return f"coalesce(TRY_CAST(substr({x}, 1, 4) AS INTEGER), 0)"


CATALOG_CTE = f"""catalog AS (
  SELECT tier, seq, station_id, station_name, lat, lon, first_text, last_text,
    (first_text IS NOT NULL AND last_text IS NOT NULL AND {_year('first_text')} <= 2024 AND {_year('last_text')} >= 2025) AS covers
  FROM (
    SELECT 'box' AS tier, feature_seq AS seq, {_lenient_int('properties.STN_ID')} AS station_id,
      properties.STATION_NAME AS station_name, geometry.coordinates[2] AS lat, geometry.coordinates[1] AS lon,
      coalesce(nullif(properties.DLY_FIRST_DATE, ''), legacy_properties.dly_first_date) AS first_text,
      coalesce(nullif(properties.DLY_LAST_DATE, ''), legacy_properties.dly_last_date) AS last_text
    FROM station_features
    WHERE {_lenient_int('properties.STN_ID')} IS NOT NULL AND geometry IS NOT NULL AND len(geometry.coordinates) >= 2
    UNION ALL
    SELECT 'radius', entry_seq, {_lenient_int('id')}, name, lat, lon,
      nullif(CASE WHEN strpos(dly_range, '|') > 0 THEN split_part(dly_range, '|', 1) ELSE dly_range END, ''),
      nullif(CASE WHEN strpos(dly_range, '|') > 0 THEN substr(dly_range, strpos(dly_range, '|') + 1) END, '')
    FROM station_index WHERE {_lenient_int('id')} IS NOT NULL))"""

FLATTEN_STATION_CATALOG = _with(CATALOG_CTE) + "SELECT * FROM catalog"

_CLEAN = "lower(" + _trim("regexp_replace({x}, '[^A-Za-z0-9\\s\\-]', '', 'g')") + ")"

GEOCODED_CTE = f"""geo AS (
  SELECT city_name, city_id, lat, lon, place_id FROM (
    SELECT d.city_name, d.city_id, g.lat, g.lon, g.place_id,
      row_number() OVER (PARTITION BY d.city_id ORDER BY g.population DESC NULLS LAST, g.place_id ASC NULLS LAST) AS rn
    FROM dict d LEFT JOIN gazetteer g ON g.country = 'Canada'
      AND {_CLEAN.format(x='g.name')} = {_CLEAN.format(x='d.city_name')}) WHERE rn = 1)"""

GEOCODE_CITIES = _with(LOCS_CTE, DICT_CTE, GEOCODED_CTE) + "SELECT * FROM geo"

APPLY_STATION_OVERRIDES = _with(LOCS_CTE, DICT_CTE) + f""", counts AS ({STATION_VALID_COUNTS})
SELECT d.city_id, d.city_name, o.station_id, coalesce(c.n_cells, 0)::BIGINT AS n_cells,
  coalesce(c.n_cells, 0) > 200 AS accepted, 'OVERRIDE_' || CAST(o.station_id AS VARCHAR) AS station_name
FROM dict d JOIN station_overrides o ON o.city = d.city_name LEFT JOIN counts c ON c.station_id = o.station_id"""

_HAV = ("2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + "
        "cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(c.lon)) / 2), 2))))")

STATIONS_IN_BOX = _with(LOCS_CTE, DICT_CTE, GEOCODED_CTE, CATALOG_CTE) + f"""SELECT c.city_id, p.pad_deg, s.seq, s.station_id,
  s.station_name, {_HAV} AS dist_km, s.covers
FROM geo c, catalog s, (VALUES (0.6), (1.0), (1.8), (2.5)) p(pad_deg)
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND s.tier = 'box'
  AND abs(s.lat - c.lat) <= p.pad_deg AND abs(s.lon - c.lon) <= p.pad_deg"""

STATIONS_WITHIN_RADIUS = _with(LOCS_CTE, DICT_CTE, GEOCODED_CTE, CATALOG_CTE) + f""", pairs AS (
  SELECT c.city_id, r.radius_km, s.seq, s.station_id, s.station_name, {_HAV} AS dist_km, s.covers
  FROM geo c, catalog s, (VALUES (50), (100), (200)) r(radius_km)
  WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND s.tier = 'radius')
SELECT city_id, radius_km::INTEGER AS radius_km, rank::INTEGER AS rank, seq, station_id, station_name, dist_km, covers FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, radius_km ORDER BY dist_km, station_id, seq) AS rank
  FROM pairs WHERE dist_km <= radius_km) WHERE rank <= 20"""


def _has(col: str, marks: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"coalesce(contains({col}, '{m.replace(chr(39), chr(39) * 2)}'), false)" for m in marks) + ")"


_SCORED_CTE = f"""scored AS (
  SELECT city_id, 'radius' AS tier, CAST(radius_km AS DOUBLE) AS step, seq, station_id, station_name, dist_km,
    (CASE WHEN covers THEN 3 ELSE 0 END) + (CASE WHEN {_has('lower(station_name)', ("airport", "a'"))} THEN 2 ELSE 0 END)
      AS score, 8 AS keep
  FROM ({STATIONS_WITHIN_RADIUS})
  UNION ALL
  SELECT b.city_id, 'box', CAST(b.pad_deg AS DOUBLE), b.seq, b.station_id, b.station_name, b.dist_km,
    (CASE WHEN b.covers THEN 3 ELSE 0 END)
      + (CASE WHEN coalesce(contains(lower(b.station_name), g.city_name), false) THEN 3 ELSE 0 END)
      + (CASE WHEN {_has('lower(b.station_name)', ("intl", "airport", " a ", " ap ", "cda", "climate"))} THEN 2 ELSE 0 END)
      + (CASE WHEN {_has('lower(b.station_name)', ("auto",))} THEN 1 ELSE 0 END), 12
  FROM ({STATIONS_IN_BOX}) b LEFT JOIN ({GEOCODE_CITIES}) g USING (city_id)),
shortlist AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id, tier, step
                   ORDER BY score DESC, dist_km, station_id, seq)::INTEGER AS rank FROM scored)
  WHERE rank <= keep)"""

STATION_CANDIDATE_SCORES = _with(_SCORED_CTE) + \
    "SELECT city_id, tier, step, rank, station_id, score::INTEGER AS score, dist_km FROM shortlist"

_SELECTED_CTE = f"""cities AS (SELECT city_id, city_name FROM ({GEOCODE_CITIES}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
cands AS (
  SELECT city_id, 'override' AS tier, NULL::DOUBLE AS step, 0 AS t, 0.0 AS s, 0 AS rank, station_id, station_name,
    NULL::DOUBLE AS dist_km
  FROM ({APPLY_STATION_OVERRIDES}) WHERE accepted AND city_id IN (SELECT city_id FROM cities)
  UNION ALL
  SELECT city_id, tier, step, CASE WHEN tier = 'radius' THEN 1 ELSE 2 END, step, rank, station_id, station_name, dist_km
  FROM shortlist WHERE station_id IN (SELECT station_id FROM ({STATION_VALID_COUNTS}) WHERE valid)),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY t, s, rank) AS rn FROM cands)
           WHERE rn = 1),
selection AS (SELECT c.city_id, c.city_name, x.tier, x.step, x.station_id, x.station_name, x.dist_km
              FROM cities c LEFT JOIN chosen x USING (city_id)),
city_weather AS (SELECT s.city_id, s.city_name AS city, d.date, d.temp_max, d.temp_min, d.temp_mean, d.precip_mm
                 FROM selection s JOIN ({CANONICAL_STATION_DAILY}) d USING (station_id))"""

SELECT_CITY_STATIONS = _with(_SCORED_CTE, _SELECTED_CTE) + "SELECT * FROM selection"

BUILD_CITY_WEATHER = _with(_SCORED_CTE, _SELECTED_CTE) + "SELECT * FROM city_weather"

_SLUG = "regexp_replace(regexp_replace(lower(" + _trim("{x}") + "), ' ', '_', 'g'), '[^a-z0-9_]+', '_', 'g')"

STATION_REPORT = _with(_SCORED_CTE, _SELECTED_CTE) + f""", days AS (SELECT city_id, count(*) AS n FROM city_weather GROUP BY 1)
SELECT s.city_name AS city, s.city_id, s.station_id, s.station_name, s.dist_km, coalesce(d.n, 0)::BIGINT AS n_days,
  coalesce(d.n, 0) > 0 AS ok,
  CASE WHEN coalesce(d.n, 0) > 0 THEN 'weather_' || {_SLUG.format(x='s.city_name')} || '.csv' END AS path,
  CASE WHEN s.station_id IS NULL THEN 'no candidates' WHEN coalesce(d.n, 0) = 0 THEN 'no valid frames' END AS error
FROM selection s LEFT JOIN days d USING (city_id)"""

STATION_SWITCH_IMPACT = _with(_SCORED_CTE, _SELECTED_CTE) + f""", next AS (
  SELECT city_id, arg_min(c.station_id, row(c.t, c.s, c.rank)) AS runner_up_id
  FROM cands c JOIN (SELECT city_id, station_id AS own FROM selection) USING (city_id) WHERE c.station_id <> own GROUP BY city_id),
days AS (UNPIVOT (FROM ({CANONICAL_STATION_DAILY})) ON temp_max, temp_min, temp_mean, precip_mm INTO NAME measure VALUE v),
apart AS (SELECT a.station_id, b.station_id AS runner_up_id, a.measure, a.v - b.v AS diff FROM days a JOIN days b USING (date, measure))
SELECT s.city_id, s.city_name, m.measure, s.station_id, n.runner_up_id, count(diff) AS n_days, avg(diff) AS mean_diff,
  avg(abs(diff)) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff
FROM selection s CROSS JOIN (VALUES ('temp_max'), ('temp_min'), ('temp_mean'), ('precip_mm')) m(measure) LEFT JOIN next n USING (city_id)
LEFT JOIN apart a ON a.station_id = s.station_id AND a.runner_up_id = n.runner_up_id AND a.measure = m.measure
WHERE s.station_id IS NOT NULL GROUP BY ALL"""

RECONCILE_LANDED_PANEL = f"""WITH pairs AS (
  SELECT location_id, l.date AS old, f.date AS new, l.daily_sales AS s0, CAST(f.daily_sales AS DOUBLE) AS s1, l.daily_tips AS t0,
         CAST(f.daily_tips AS DOUBLE) AS t1
  FROM ({READ_PANEL_EXPORT}) l FULL JOIN ({EXTRACT_DAILY_PANEL}) f USING (location_id, date))
SELECT location_id, count(*) FILTER (new IS NULL) AS n_landed_only, count(*) FILTER (old IS NULL) AS n_fresh_only,
  count(*) FILTER (old = new) AS n_both,
  count(*) FILTER (old = new AND ((s0 IS NULL) <> (s1 IS NULL) OR abs(s1 - s0) > 0.005)) AS n_sales_changed,
  count(*) FILTER (old = new AND ((t0 IS NULL) <> (t1 IS NULL) OR abs(t1 - t0) > 0.005)) AS n_tips_changed,
  coalesce(sum(s1 - s0) FILTER (old = new), 0) AS sales_change, coalesce(sum(t1 - t0) FILTER (old = new), 0) AS tips_change
FROM pairs GROUP BY location_id"""

_QUERIES = {
    "read_panel_export": READ_PANEL_EXPORT,
    "coerce_amount_text": COERCE_AMOUNT_TEXT,
    "read_weather_files": READ_WEATHER_FILES,
    "attach_weather": ATTACH_WEATHER,
    "fill_weather_panel_scope": FILL_WEATHER_PANEL_SCOPE,
    "fill_weather_city_scope": FILL_WEATHER_CITY_SCOPE,
    "weather_flags": WEATHER_FLAGS,
    "enrich_panel_with_weather": ENRICH_PANEL_WITH_WEATHER,
    "weather_coverage_audit": WEATHER_COVERAGE_AUDIT,
    "dataset_counts": DATASET_COUNTS,
    "eligible_locations": ELIGIBLE_LOCATIONS,
    "eligible_shifts": ELIGIBLE_SHIFTS,
    "daily_ledger_totals": DAILY_LEDGER_TOTALS,
    "encode_id_codes": ENCODE_ID_CODES,
    "upsert_daily_totals": UPSERT_DAILY_TOTALS,
    "sales_day_spine": SALES_DAY_SPINE,
    "net_event_amounts": NET_EVENT_AMOUNTS,
    "event_netting_impact": EVENT_NETTING_IMPACT,
    "city_dictionary": CITY_DICTIONARY,
    "location_dimension": LOCATION_DIMENSION,
    "extract_daily_panel": EXTRACT_DAILY_PANEL,
    "ledger_quality_report": LEDGER_QUALITY_REPORT,
    "dedupe_ledger_records": DEDUPE_LEDGER_RECORDS,
    "quarantined_records": QUARANTINED_RECORDS,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "tip_rate_stats": TIP_RATE_STATS,
    "global_tip_rate": GLOBAL_TIP_RATE,
    "impute_sales_tips": IMPUTE_SALES_TIPS,
    "tip_rate_summary": TIP_RATE_SUMMARY,
    "calendar_features": CALENDAR_FEATURES,
    "trailing_stats": TRAILING_STATS,
    "weekday_mean": WEEKDAY_MEAN,
    "city_prev_mean": CITY_PREV_MEAN,
    "city_prev_day_mean": CITY_PREV_DAY_MEAN,
    "global_prev_mean": GLOBAL_PREV_MEAN,
    "fallback_baseline": FALLBACK_BASELINE,
    "daily_metrics": DAILY_METRICS,
    "asymmetric_loss": ASYMMETRIC_LOSS,
    "weekly_rollup": WEEKLY_ROLLUP,
    "weekly_metrics": WEEKLY_METRICS,
    "location_performance": LOCATION_PERFORMANCE,
    "best_worst_locations": BEST_WORST_LOCATIONS,
    "relative_error_outliers": RELATIVE_ERROR_OUTLIERS,
    "residual_pairs": RESIDUAL_PAIRS,
    "residual_summary": RESIDUAL_SUMMARY,
    "forecast_series": FORECAST_SERIES,
    "rain_tip_effect": RAIN_TIP_EFFECT,
    "split_panel_by_time": SPLIT_PANEL_BY_TIME,
    "build_targets": BUILD_TARGETS,
    "trailing_mean_backtest": TRAILING_MEAN_BACKTEST,
    "city_name_keys": CITY_NAME_KEYS,
    "station_valid_counts": STATION_VALID_COUNTS,
    "canonical_station_daily": CANONICAL_STATION_DAILY,
    "flatten_station_catalog": FLATTEN_STATION_CATALOG,
    "geocode_cities": GEOCODE_CITIES,
    "apply_station_overrides": APPLY_STATION_OVERRIDES,
    "stations_in_box": STATIONS_IN_BOX,
    "stations_within_radius": STATIONS_WITHIN_RADIUS,
    "station_candidate_scores": STATION_CANDIDATE_SCORES,
    "select_city_stations": SELECT_CITY_STATIONS,
    "build_city_weather": BUILD_CITY_WEATHER,
    "station_report": STATION_REPORT,
    "station_switch_impact": STATION_SWITCH_IMPACT,
    "reconcile_landed_panel": RECONCILE_LANDED_PANEL,
}


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return dict(_QUERIES)
