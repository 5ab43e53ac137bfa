"""Reference SQL (DuckDB dialect) for the exact flight-feed jobs.

Each constant states, over the raw ``flight_counts`` table, what the job of
the same name returns; tests compare them with the Spark jobs. The
approximate rollups have tolerance tests instead.
"""

_DAY = """
CASE
  WHEN regexp_matches(flt_date, '^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$')
    THEN CAST(try_strptime(replace(flt_date, '/', '-'), '%Y-%m-%d') AS DATE)
  WHEN regexp_matches(flt_date, '^[0-9]{8}$')
    THEN CAST(try_strptime(flt_date, '%Y%m%d') AS DATE)
END
"""

_BASE = f"""
WITH parsed AS (SELECT *, {_DAY} AS day FROM flight_counts),
valid AS (
  SELECT apt_icao, apt_name, state_name, day AS flt_date, flt_dep_1, flt_arr_1, flt_tot_1,
         flt_dep_ifr_2, flt_arr_ifr_2, flt_tot_ifr_2, reported_at
  FROM parsed WHERE day IS NOT NULL),
clean AS (
  SELECT apt_icao, apt_name, state_name, day AS flt_date, flt_dep_1, flt_arr_1, flt_tot_1,
         flt_dep_ifr_2, flt_arr_ifr_2, flt_tot_ifr_2, reported_at
  FROM (SELECT DISTINCT * FROM parsed WHERE day IS NOT NULL)),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY apt_icao, flt_date
      ORDER BY reported_at DESC, flt_tot_1 DESC NULLS LAST, flt_dep_1 DESC NULLS LAST, flt_arr_1 DESC NULLS LAST,
               apt_name DESC NULLS LAST, state_name DESC NULLS LAST, flt_dep_ifr_2 DESC NULLS LAST,
               flt_arr_ifr_2 DESC NULLS LAST, flt_tot_ifr_2 DESC NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1),
monthly_name AS (
  SELECT apt_name, CAST(date_trunc('month', flt_date) AS DATE) AS flt_date, CAST(sum(flt_tot_1) AS BIGINT) AS tot
  FROM current GROUP BY ALL),
monthly_code AS (
  SELECT apt_icao, CAST(date_trunc('month', flt_date) AS DATE) AS month, CAST(sum(flt_tot_1) AS BIGINT) AS flights
  FROM current GROUP BY ALL)
"""

FLIGHT_INGEST_SQL = _BASE + "SELECT * FROM clean"

FLIGHT_REJECTS_SQL = _BASE + """
SELECT apt_icao, flt_date AS flt_date_text, year, month_num, reported_at,
       CASE WHEN flt_date IS NULL OR trim(flt_date) = '' THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM parsed WHERE day IS NULL
"""

FLIGHT_LATEST_UPSERT_SQL = _BASE + "SELECT * FROM current"

AIRPORT_MONTHLY_TOTALS_SQL = _BASE + "SELECT * FROM monthly_name"

AIRPORT_COMMON_START_PANEL_SQL = _BASE + """
SELECT apt_icao, month, flights, (SELECT max(f) FROM (SELECT min(month) AS f FROM monthly_code GROUP BY apt_icao)) AS common_start
FROM monthly_code
WHERE month >= (SELECT max(f) FROM (SELECT min(month) AS f FROM monthly_code GROUP BY apt_icao))
"""

AIRPORT_NAME_HISTORY_SQL = _BASE + """
SELECT apt_icao, apt_name,
       CAST(row_number() OVER (PARTITION BY apt_icao ORDER BY valid_from, apt_name) AS INTEGER) AS name_seq,
       valid_from, valid_to, days
FROM (SELECT apt_icao, apt_name, min(flt_date) AS valid_from, max(flt_date) AS valid_to,
             count(DISTINCT flt_date) AS days FROM clean GROUP BY apt_icao, apt_name)
"""

FEED_QUALITY_BY_MONTH_SQL = _BASE + """,
groups AS (SELECT *, count(*) AS n FROM parsed GROUP BY ALL),
flags AS (
  SELECT *, day IS NOT NULL AND date_diff('day', day, CAST(reported_at AS DATE)) > 30 AS late,
         day IS NOT NULL AND reported_at > min(CASE WHEN day IS NOT NULL THEN reported_at END)
           OVER (PARTITION BY apt_icao, day) AS correction
  FROM groups)
SELECT CAST(date_trunc('month', reported_at) AS DATE) AS report_month,
       CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeats,
       CAST(sum(CASE WHEN day IS NULL THEN n ELSE 0 END) AS BIGINT) AS bad_date,
       count(CASE WHEN late THEN 1 END) AS late, count(CASE WHEN correction THEN 1 END) AS corrections
FROM flags GROUP BY 1
"""

AIRPORT_RECOVERY_VS_2019_SQL = _BASE + """
SELECT r.apt_icao, r.month, r.flights AS tot, b.flights AS base, r.flights * 100.0 / nullif(b.flights, 0) AS recovery
FROM monthly_code r LEFT JOIN monthly_code b
  ON b.apt_icao = r.apt_icao AND year(b.month) = 2019 AND month(b.month) = month(r.month)
WHERE year(r.month) >= 2020
"""

STATE_MONTHLY_RECOVERY_SQL = _BASE + """,
monthly_state AS (
  SELECT state_name, CAST(date_trunc('month', flt_date) AS DATE) AS month, CAST(sum(flt_tot_1) AS BIGINT) AS flights
  FROM current GROUP BY ALL)
SELECT r.state_name, r.month, r.flights AS tot, b.flights AS base, r.flights * 100.0 / nullif(b.flights, 0) AS recovery
FROM monthly_state r LEFT JOIN monthly_state b
  ON b.state_name = r.state_name AND year(b.month) = 2019 AND month(b.month) = month(r.month)
WHERE year(r.month) >= 2020
"""

AIRPORT_IFR_SHARE_SQL = _BASE + """
SELECT apt_icao, CAST(date_trunc('month', flt_date) AS DATE) AS month, count(*) AS days,
       CAST(sum(flt_tot_ifr_2) AS BIGINT) AS ifr, CAST(sum(flt_tot_1) AS BIGINT) AS tot,
       sum(flt_tot_ifr_2) * 100.0 / nullif(sum(flt_tot_1), 0) AS ifr_share
FROM current WHERE flt_tot_ifr_2 IS NOT NULL AND flt_tot_1 IS NOT NULL GROUP BY 1, 2
"""

STATE_TOP_AIRPORTS_SQL = _BASE + """
SELECT state_name, year, rank, apt_icao, tot FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state_name, year ORDER BY tot DESC, apt_icao) AS INTEGER) AS rank
  FROM (SELECT state_name, CAST(year(flt_date) AS INTEGER) AS year, apt_icao, CAST(sum(flt_tot_1) AS BIGINT) AS tot
        FROM current GROUP BY ALL) WHERE tot IS NOT NULL)
WHERE rank <= 5
"""

STATE_MONTHLY_TOTALS_SQL = _BASE + """
SELECT state_name, month, flights, airports,
       CASE WHEN flights IS NOT NULL THEN format('{:,}', flights) END AS flights_label
FROM (SELECT state_name, CAST(date_trunc('month', flt_date) AS DATE) AS month,
             CAST(sum(flt_tot_1) AS BIGINT) AS flights, count(DISTINCT apt_icao) AS airports
      FROM current GROUP BY 1, 2)
"""

AIRPORT_SHARE_OF_STATE_SQL = _BASE + """
SELECT apt_icao, state_name, month, flights,
       flights * 100.0 / nullif(sum(flights) OVER (PARTITION BY state_name, month), 0) AS share
FROM (SELECT apt_icao, state_name, CAST(date_trunc('month', flt_date) AS DATE) AS month,
             CAST(sum(flt_tot_1) AS BIGINT) AS flights FROM current GROUP BY 1, 2, 3)
"""

AIRPORT_GROWTH_BETWEEN_YEARS_SQL = _BASE + """
SELECT apt_icao, flights_base, flights_end, (flights_end - flights_base) * 100.0 / flights_base AS growth_pct FROM (
  SELECT apt_icao,
         CAST(sum(CASE WHEN year(flt_date) = 2019 THEN flt_tot_1 END) AS BIGINT) AS flights_base,
         CAST(sum(CASE WHEN year(flt_date) = 2021 THEN flt_tot_1 END) AS BIGINT) AS flights_end
  FROM current WHERE year(flt_date) IN (2019, 2021) GROUP BY apt_icao)
WHERE flights_base IS NOT NULL AND flights_base <> 0 AND flights_end IS NOT NULL
"""

AIRPORT_RUNNING_TOTAL_SQL = _BASE + """
SELECT apt_icao, flt_date, flt_tot_1,
       CASE WHEN flt_tot_1 IS NOT NULL THEN CAST(sum(flt_tot_1) OVER (
         PARTITION BY apt_icao, year(flt_date) ORDER BY flt_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS running_total
FROM current
"""

AIRPORT_DAILY_CHANGE_SQL = _BASE + """
SELECT apt_icao, flt_date, flt_tot_1,
       flt_tot_1 - lag(flt_tot_1) OVER (PARTITION BY apt_icao ORDER BY flt_date) AS change,
       CAST(date_diff('day', lag(flt_date) OVER (PARTITION BY apt_icao ORDER BY flt_date), flt_date) AS INTEGER) AS days_since
FROM current
"""

AIRPORT_RESTATEMENTS_SQL = _BASE + """,
ranked AS (
  SELECT apt_icao, flt_date, flt_tot_1,
         row_number() OVER (PARTITION BY apt_icao, flt_date ORDER BY reported_at, flt_tot_1 DESC NULLS LAST,
                            flt_dep_1 DESC NULLS LAST, flt_arr_1 DESC NULLS LAST) AS first_rn,
         row_number() OVER (PARTITION BY apt_icao, flt_date ORDER BY reported_at DESC, flt_tot_1 DESC NULLS LAST,
                            flt_dep_1 DESC NULLS LAST, flt_arr_1 DESC NULLS LAST) AS cur_rn
  FROM clean),
days AS (
  SELECT apt_icao, flt_date,
         max(CASE WHEN first_rn = 1 THEN flt_tot_1 END) AS first_tot,
         max(CASE WHEN cur_rn = 1 THEN flt_tot_1 END) AS current_tot
  FROM ranked GROUP BY 1, 2),
months AS (
  SELECT apt_icao, CAST(date_trunc('month', flt_date) AS DATE) AS month,
         CAST(sum(first_tot) AS BIGINT) AS first_tot, CAST(sum(current_tot) AS BIGINT) AS current_tot,
         count(CASE WHEN first_tot IS DISTINCT FROM current_tot THEN 1 END) AS changed_days
  FROM days GROUP BY 1, 2)
SELECT apt_icao, month, first_tot, current_tot, current_tot - first_tot AS diff, changed_days
FROM months WHERE first_tot IS DISTINCT FROM current_tot
"""

_TRAINING = """,
before AS (SELECT * FROM monthly_name WHERE flt_date < DATE '2020-02-01'),
spans AS (SELECT apt_name, min(flt_date) AS first_m, max(flt_date) AS last_m FROM before GROUP BY apt_name),
grid AS (
  SELECT s.apt_name, CAST(g.m AS DATE) AS flt_date, s.first_m
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.first_m, s.last_m, INTERVAL 1 MONTH)) AS m) g),
training AS (
  SELECT g.apt_name, g.flt_date,
         CAST(date_diff('month', g.first_m, g.flt_date) + 1 AS INTEGER) AS t,
         CASE WHEN b.apt_name IS NULL THEN 0 ELSE b.tot END AS tot,
         b.apt_name IS NULL AS filled, 12 AS period
  FROM grid g LEFT JOIN before b ON b.apt_name = g.apt_name AND b.flt_date = g.flt_date)
"""

AIRPORT_TRAINING_SERIES_SQL = _BASE + _TRAINING + "SELECT * FROM training"

AIRPORT_SERIES_GAPS_SQL = _BASE + """,
spans AS (SELECT apt_name, min(flt_date) AS first_m, max(flt_date) AS last_m FROM monthly_name GROUP BY apt_name),
grid AS (
  SELECT s.apt_name, CAST(g.m AS DATE) AS flt_date
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.first_m, s.last_m, INTERVAL 1 MONTH)) AS m) g)
SELECT g.apt_name, g.flt_date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM monthly_name m WHERE m.apt_name = g.apt_name AND m.flt_date = g.flt_date)
"""

_HORIZON = """,
last_points AS (SELECT apt_name, max(flt_date) AS last_m, count(*) AS n FROM training GROUP BY apt_name),
steps AS (
  SELECT l.apt_name, CAST(h.h AS INTEGER) AS h, CAST(l.last_m + to_months(CAST(h.h AS INTEGER)) AS DATE) AS flt_date, l.last_m, l.n
  FROM last_points l, range(1, 29) h(h))
"""

AIRPORT_MEAN_FORECAST_SQL = _BASE + _TRAINING + _HORIZON + """
SELECT s.apt_name, s.flt_date, s.h, m.mu AS prediction
FROM steps s JOIN (SELECT apt_name, avg(tot) AS mu FROM training GROUP BY apt_name HAVING count(tot) > 0) m
  ON m.apt_name = s.apt_name
"""

AIRPORT_DRIFT_FORECAST_SQL = _BASE + _TRAINING + _HORIZON + """,
ends AS (
  SELECT apt_name,
         max(CASE WHEN t = 1 THEN tot END) AS y1, max(CASE WHEN flt_date = last_m THEN tot END) AS yn,
         count(*) AS n, count(tot) AS nn
  FROM (SELECT *, max(flt_date) OVER (PARTITION BY apt_name) AS last_m FROM training) GROUP BY apt_name)
SELECT s.apt_name, s.flt_date, s.h, e.yn + s.h * (e.yn - e.y1) / (e.n - 1.0) AS prediction
FROM steps s JOIN ends e ON e.apt_name = s.apt_name
WHERE e.n >= 2 AND e.nn = e.n
"""

AIRPORT_SEASONAL_NAIVE_FORECAST_SQL = _BASE + _TRAINING + _HORIZON + """
SELECT s.apt_name, s.flt_date, s.h, CAST(t.tot AS DOUBLE) AS prediction
FROM steps s
LEFT JOIN training t ON t.apt_name = s.apt_name AND t.flt_date > s.last_m - INTERVAL 12 MONTH
  AND month(t.flt_date) = month(s.flt_date)
WHERE s.n >= 12
"""

_COUNTED_CURRENT = """,
counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY apt_icao, flt_date
      ORDER BY reported_at DESC, flt_tot_1 DESC NULLS LAST, flt_dep_1 DESC NULLS LAST, flt_arr_1 DESC NULLS LAST) AS rn
    FROM valid WHERE reported_at < {close})
  WHERE rn = 1)
"""

FLIGHT_STREAM_MONTHLY_SQL = _BASE + _COUNTED_CURRENT.format(
    close="CAST(date_trunc('month', flt_date) + INTERVAL 1 MONTH + INTERVAL 45 DAY AS TIMESTAMP)"
) + """
SELECT apt_icao, CAST(date_trunc('month', flt_date) AS DATE) AS month,
       CAST(sum(flt_tot_1) AS BIGINT) AS flights, count(*) AS days
FROM counted GROUP BY 1, 2
"""

STATE_DAILY_STREAM_TOTALS_SQL = _BASE + _COUNTED_CURRENT.format(
    close="CAST(flt_date + INTERVAL 8 DAY AS TIMESTAMP)"
) + """
SELECT state_name, flt_date, CAST(sum(flt_tot_1) AS BIGINT) AS flights, count(*) AS airports
FROM counted GROUP BY 1, 2
"""

FLIGHT_UNUSUAL_DAYS_SQL = _BASE + """,
compared AS (
  SELECT c.apt_icao, c.flt_date, c.state_name, c.flt_tot_1, min(o.flt_tot_1) AS usual_low, max(o.flt_tot_1) AS usual_high
  FROM current c JOIN current o ON o.apt_icao = c.apt_icao AND o.flt_tot_1 IS NOT NULL
    AND c.flt_date - o.flt_date BETWEEN 7 AND 56 AND (c.flt_date - o.flt_date) % 7 = 0
  WHERE c.flt_tot_1 IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
judged AS (
  SELECT *, CASE WHEN flt_tot_1 > 2 * usual_high - usual_low THEN 'high' WHEN flt_tot_1 < 2 * usual_low - usual_high THEN 'low' END AS kind
  FROM compared)
SELECT *, count(*) OVER (PARTITION BY state_name, flt_date, kind) AS state_airports FROM judged WHERE kind IS NOT NULL
"""

FLIGHT_LEVEL_ENCODING_SQL = _BASE + """
SELECT CAST(dense_rank() OVER (ORDER BY apt_icao) AS INTEGER) AS apt_icao_ord, CAST(dense_rank() OVER (ORDER BY apt_name) AS INTEGER) AS apt_name_ord,
       CAST(dense_rank() OVER (ORDER BY state_name) AS INTEGER) AS state_name_ord, flt_date, flt_tot_1, reported_at
FROM clean
"""

FLIGHT_VERSION_HISTORY_SQL = _BASE + """,
published AS (
  SELECT *, lag(apt_icao) OVER w IS NULL AS first, lag(flt_dep_1) OVER w AS dep, lag(flt_arr_1) OVER w AS arr, lag(flt_tot_1) OVER w AS tot
  FROM (SELECT * FROM valid QUALIFY row_number() OVER (
          PARTITION BY apt_icao, flt_date, reported_at
          ORDER BY flt_tot_1 DESC NULLS LAST, flt_dep_1 DESC NULLS LAST, flt_arr_1 DESC NULLS LAST) = 1)
  WINDOW w AS (PARTITION BY apt_icao, flt_date ORDER BY reported_at))
SELECT apt_icao, flt_date, CAST(row_number() OVER w AS INTEGER) AS version, flt_dep_1, flt_arr_1, flt_tot_1,
       reported_at AS valid_from, lead(reported_at) OVER w AS valid_to
FROM published
WHERE first OR flt_dep_1 IS DISTINCT FROM dep OR flt_arr_1 IS DISTINCT FROM arr OR flt_tot_1 IS DISTINCT FROM tot
WINDOW w AS (PARTITION BY apt_icao, flt_date ORDER BY reported_at)
"""
