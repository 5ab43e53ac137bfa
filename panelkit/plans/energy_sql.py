"""Reference SQL (DuckDB dialect) for the electricity-mix jobs.

Each constant states, over the raw ``technology`` and ``countries`` tables,
what the job of the same name returns. Tests run them in DuckDB and compare
the results with the Spark jobs.
"""

# Level table: code, display name, level, valid label.
_LEVELS = """
levels(code, name, ord, valid_label) AS (VALUES
  ('elec_wind', '... wind', 1, 'Electricity from wind (TWH)'),
  ('elec_solar', '... solar', 2, 'Electricity from solar (TWH)'),
  ('elec_hydro', '... hydro', 3, 'Electricity from hydro (TWH)'),
  ('elec_renew_other', '... other renewables', 4, 'Electricity from other renewables (TWH)'),
  ('elec_nuc', '... nuclear', 5, 'Electricity from nuclear (TWH)'),
  ('elec_oil', '... oil', 6, 'Electricity from oil (TWH)'),
  ('elec_gas', '... gas', 7, 'Electricity from gas (TWH)'),
  ('elec_coal', '... coal', 8, 'Electricity from coal (TWH)'),
  ('elecprod', '... total', 9, 'Gross output of electric energy (TWH)'))
"""

_CANDIDATES = """
candidates AS (
  SELECT * FROM technology
  WHERE category = 'Energy'
    AND (variable IS NULL OR variable NOT IN ('electric_gen_capacity', 'elec_cons')))
"""

_INGEST = """
ingest AS (
  SELECT c.iso3c, c.year, l.name AS variable, CAST(l.ord AS INTEGER) AS variable_ord, c.label, c.value
  FROM candidates c JOIN levels l ON c.variable = l.code
  WHERE c.label IN (SELECT valid_label FROM levels))
"""

_COMPLETE = """
complete AS (
  SELECT k.name AS country, k.region, k.sub_region, i.iso3c, i.year, i.variable, i.variable_ord, i.label, i.value
  FROM ingest i JOIN countries k ON i.iso3c = k.alpha_3
  WHERE k.name IS NOT NULL AND k.region IS NOT NULL AND k.sub_region IS NOT NULL
    AND i.year IS NOT NULL AND i.value IS NOT NULL)
"""

_ENRICHED = """
enriched AS (
  SELECT * FROM complete
  WHERE year >= (SELECT max(f) FROM (SELECT min(year) AS f FROM complete GROUP BY country)))
"""

_PRODUCTION = """
summed AS (
  SELECT region, year, variable, variable_ord, sum(value) AS total_prod
  FROM enriched WHERE variable_ord <> 9
  GROUP BY region, year, variable, variable_ord),
production AS (
  SELECT *, total_prod / nullif(sum(total_prod) OVER (PARTITION BY region, year), 0) * 100 AS share
  FROM summed WHERE region <> '')
"""

_COMPOSITION = """
composition AS (
  SELECT p.region, p.year, p.variable, p.variable_ord, v.label, p.total_prod, p.share
  FROM production p JOIN (SELECT DISTINCT variable, label FROM ingest) v ON p.variable = v.variable
  WHERE p.share IS NOT NULL)
"""

_BASE = "WITH " + ",".join([_LEVELS, _CANDIDATES, _INGEST, _COMPLETE, _ENRICHED, _PRODUCTION, _COMPOSITION])

TECHNOLOGY_ENERGY_INGEST_SQL = _BASE + "SELECT * FROM ingest"

ENERGY_LEVEL_REJECTS_SQL = "WITH " + ",".join([_LEVELS, _CANDIDATES]) + """
SELECT c.variable, c.label, c.iso3c, c.year, c.value,
       CASE WHEN l.code IS NULL THEN 'unknown_variable' ELSE 'unknown_label' END AS reason
FROM candidates c LEFT JOIN levels l ON c.variable = l.code
WHERE l.code IS NULL OR c.label IS NULL OR c.label NOT IN (SELECT valid_label FROM levels)
"""

ENERGY_ENRICHED_PANEL_SQL = _BASE + "SELECT * FROM enriched"

ENERGY_COMMON_START_YEAR_SQL = _BASE + """
SELECT CAST(max(f) AS INTEGER) AS common_start FROM (SELECT min(year) AS f FROM complete GROUP BY country)
"""

ENERGY_COMPOSITION_BY_REGION_SQL = _BASE + "SELECT * FROM composition"

ENERGY_COMPOSITION_BY_SUB_REGION_SQL = _BASE + """
SELECT s.region, s.sub_region, s.year, s.variable, s.variable_ord, v.label, s.total_prod, s.share FROM (
  SELECT *, total_prod / nullif(sum(total_prod) OVER (PARTITION BY region, sub_region, year), 0) * 100 AS share
  FROM (SELECT region, sub_region, year, variable, variable_ord, sum(value) AS total_prod
        FROM enriched WHERE variable_ord <> 9
        GROUP BY region, sub_region, year, variable, variable_ord)) s
JOIN (SELECT DISTINCT variable, label FROM ingest) v ON s.variable = v.variable
WHERE s.sub_region <> '' AND s.share IS NOT NULL
"""

ENERGY_COMPOSITION_BY_COUNTRY_SQL = _BASE + """
SELECT iso3c, country, year, variable, variable_ord, total_prod, share FROM (
  SELECT *, total_prod / nullif(sum(total_prod) OVER (PARTITION BY iso3c, year), 0) * 100 AS share
  FROM (SELECT iso3c, country, year, variable, variable_ord, sum(value) AS total_prod
        FROM enriched WHERE variable_ord <> 9
        GROUP BY iso3c, country, year, variable, variable_ord))
WHERE share IS NOT NULL
"""

_CUMULATIVE = """,
cumulative AS (
  SELECT region, variable, variable_ord, total_prod AS total,
         sum(total_prod) OVER (PARTITION BY region ORDER BY variable_ord DESC, variable
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_tot,
         CAST(row_number() OVER (PARTITION BY region ORDER BY variable_ord DESC, variable) AS INTEGER) AS position
  FROM production WHERE year = 2020)
"""

CUMULATIVE_COMPOSITION_SQL = _BASE + _CUMULATIVE + "SELECT * FROM cumulative"

CHANGE_BY_CLASS_SQL = _BASE + """
SELECT region, type, sum(change) AS total_change FROM (
  SELECT e.region, e.variable,
         CASE WHEN regexp_matches(e.variable, 'coal|gas|oil') THEN 'Fossil Energy'
              WHEN regexp_matches(e.variable, 'hydro|renewables|solar|wind|nuclear') THEN 'Renewables' END AS type,
         e.total_prod - b.total_prod AS change
  FROM production e LEFT JOIN production b
    ON b.region = e.region AND b.variable = e.variable AND b.year = 2000
  WHERE e.year = 2020)
GROUP BY region, type
"""

ENERGY_CLASS_SHARE_BY_YEAR_SQL = _BASE + """
SELECT region, year, type, total_prod,
       total_prod / nullif(sum(total_prod) OVER (PARTITION BY region, year), 0) * 100 AS share
FROM (
  SELECT region, year,
         CASE WHEN regexp_matches(variable, 'coal|gas|oil') THEN 'Fossil Energy'
              WHEN regexp_matches(variable, 'hydro|renewables|solar|wind|nuclear') THEN 'Renewables' END AS type,
         sum(total_prod) AS total_prod
  FROM production GROUP BY ALL)
"""

TOTAL_GROWTH_SQL = _BASE + """
SELECT region, total_base, total_end, (total_end - total_base) / total_base * 100 AS growth_pct FROM (
  SELECT region,
         sum(CASE WHEN year = 2000 THEN total_prod END) AS total_base,
         sum(CASE WHEN year = 2020 THEN total_prod END) AS total_end,
         bool_or(year = 2000) AS has_base, bool_or(year = 2020) AS has_end
  FROM production WHERE year IN (2000, 2020) GROUP BY region)
WHERE has_base AND has_end AND total_base <> 0
"""

SHARE_SHIFT_SQL = _BASE + _CUMULATIVE + """,
shares AS (
  SELECT region, year, variable, variable_ord,
         total_prod / nullif(sum(total_prod) OVER (PARTITION BY region, year), 0) * 100 AS share
  FROM production WHERE year IN (2000, 2020)),
changes AS (
  SELECT e.region, e.variable, e.variable_ord, e.share, e.share - b.share AS pp_chng
  FROM shares e JOIN shares b ON b.region = e.region AND b.variable = e.variable AND b.year = 2000
  WHERE e.year = 2020 AND e.share - b.share IS NOT NULL)
SELECT c.region, c.variable, c.variable_ord, c.share, c.pp_chng,
       CASE WHEN c.pp_chng >= 0 THEN '+' ELSE '' END
         || CASE WHEN round_even(c.pp_chng, 1) = 0 THEN '0'
                 ELSE regexp_replace(regexp_replace(CAST(CAST(round_even(c.pp_chng, 1) AS DECIMAL(38, 1)) AS VARCHAR), '0+$', ''), '\\.$', '') END
         || ' pp' AS pp_label,
       m.total, m.cum_tot,
       CAST(row_number() OVER (PARTITION BY c.region ORDER BY c.variable_ord DESC, c.variable) AS INTEGER) AS position
FROM changes c JOIN cumulative m ON m.region = c.region AND m.variable = c.variable
"""

ENERGY_SHARE_SHIFT_DRIVERS_SQL = _BASE + """,
years(year) AS (VALUES (2000), (2020)),
parts AS (SELECT * FROM enriched WHERE variable_ord <> 9 AND region <> '' AND year IN (2000, 2020)),
cells AS (
  SELECT m.region, m.country, m.variable, y.year, coalesce(sum(p.value), 0) AS made
  FROM (SELECT DISTINCT region, country, variable FROM parts) m CROSS JOIN years y
  LEFT JOIN parts p ON p.region = m.region AND p.country = m.country AND p.variable = m.variable AND p.year = y.year
  GROUP BY ALL),
sizes AS (
  SELECT *, sum(made) OVER (PARTITION BY region, country, year) AS country_made, sum(made) OVER (PARTITION BY region, year) AS region_made
  FROM cells),
wide AS (
  SELECT b.region, b.country, b.variable, b.made / nullif(b.country_made, 0) * 100 AS mix_b, e.made / nullif(e.country_made, 0) * 100 AS mix_e,
         b.country_made / nullif(b.region_made, 0) AS weight_b, e.country_made / nullif(e.region_made, 0) AS weight_e
  FROM sizes b JOIN sizes e ON e.region = b.region AND e.country = b.country AND e.variable = b.variable AND b.year = 2000 AND e.year = 2020)
SELECT region, country, variable,
       (coalesce(mix_e, mix_b) - coalesce(mix_b, mix_e)) * (weight_b + weight_e) / 2 AS own_effect,
       (weight_e - weight_b) * (coalesce(mix_b, mix_e) + coalesce(mix_e, mix_b)) / 2 AS size_effect
FROM wide WHERE weight_b IS NOT NULL AND weight_e IS NOT NULL AND coalesce(mix_b, mix_e) IS NOT NULL
"""

STACKED_SNAPSHOTS_SQL = _BASE + """
SELECT region, year, variable, variable_ord, label, total_prod,
       upper - total_prod AS lower, upper, stack_total FROM (
  SELECT *,
         sum(total_prod) OVER (PARTITION BY region, year ORDER BY variable_ord DESC, label
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper,
         sum(total_prod) OVER (PARTITION BY region, year) AS stack_total
  FROM composition WHERE year BETWEEN 2000 AND 2020 AND (year - 2000) % 5 = 0)
"""

SNAPSHOT_TOTAL_LABELS_SQL = _BASE + """
SELECT region, year, total,
       CASE WHEN round_even(total, 2) = 0 THEN '0'
            ELSE regexp_replace(regexp_replace(CAST(CAST(round_even(total, 2) AS DECIMAL(38, 2)) AS VARCHAR), '0+$', ''), '\\.$', '') END
         || ' TWH' AS total_label
FROM (SELECT region, year, sum(total_prod) AS total FROM composition
      WHERE year BETWEEN 2000 AND 2020 AND (year - 2000) % 5 = 0 GROUP BY region, year)
"""

ENERGY_DISPLAY_POSITIONS_SQL = _BASE + """
SELECT variable, variable_ord, level, CAST(count(*) OVER () + 1 - level AS INTEGER) AS display_pos FROM (
  SELECT variable, variable_ord, CAST(dense_rank() OVER (ORDER BY variable_ord, variable) AS INTEGER) AS level
  FROM (SELECT DISTINCT variable, variable_ord FROM composition))
"""

REGION_LEADING_SOURCE_SQL = _BASE + """
SELECT region, year,
       max(CASE WHEN rn = 1 THEN variable END) AS variable,
       max(CASE WHEN rn = 1 THEN label END) AS label,
       max(CASE WHEN rn = 1 THEN share END) AS share,
       max(CASE WHEN rn = 1 THEN share END) - max(CASE WHEN rn = 2 THEN share END) AS lead
FROM (SELECT *, row_number() OVER (PARTITION BY region, year ORDER BY share DESC, variable_ord, label) AS rn
      FROM composition)
GROUP BY region, year
"""

ENERGY_ORPHAN_ENTITIES_SQL = _BASE + """
SELECT iso3c, count(*) AS rows, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM ingest WHERE iso3c NOT IN (SELECT alpha_3 FROM countries WHERE alpha_3 IS NOT NULL)
GROUP BY iso3c
"""

COUNTRIES_MISSING_REGION_SQL = _BASE + """
SELECT k.alpha_3, k.name, coalesce(n.rows, 0) > 0 AS has_energy, CAST(coalesce(n.rows, 0) AS BIGINT) AS energy_rows
FROM countries k LEFT JOIN (SELECT iso3c, count(*) AS rows FROM ingest GROUP BY iso3c) n ON n.iso3c = k.alpha_3
WHERE k.region IS NULL OR trim(k.region) = ''
"""

TECHNOLOGY_FIRST_YEAR_SQL = """
SELECT iso3c, variable, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       count(DISTINCT year) AS n_years, CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS gaps
FROM technology WHERE value IS NOT NULL GROUP BY iso3c, variable
"""

TECHNOLOGY_GROWTH_BETWEEN_YEARS_SQL = """
SELECT iso3c, variable, category, value_base, value_end,
       (value_end - value_base) / nullif(value_base, 0) * 100 AS growth_pct FROM (
  SELECT iso3c, variable, min(category) AS category,
         sum(CASE WHEN year = 2000 THEN value END) AS value_base,
         sum(CASE WHEN year = 2020 THEN value END) AS value_end,
         bool_or(year = 2000) AS has_base, bool_or(year = 2020) AS has_end
  FROM technology WHERE year IN (2000, 2020) GROUP BY iso3c, variable)
WHERE has_base AND has_end
"""

INDICATOR_LABEL_DRIFT_SQL = """
SELECT variable, label, rows, label_rank FROM (
  SELECT variable, label, rows, count(*) OVER (PARTITION BY variable) AS labels,
         CAST(row_number() OVER (PARTITION BY variable ORDER BY rows DESC, label) AS INTEGER) AS label_rank
  FROM (SELECT variable, label, count(*) AS rows FROM technology GROUP BY variable, label))
WHERE labels >= 2
"""

ENERGY_MIX_PEERS_SQL = f"""
WITH mixes AS (SELECT iso3c, variable, sum(share) AS share FROM ({ENERGY_COMPOSITION_BY_COUNTRY_SQL}) WHERE year = 2020 GROUP BY ALL),
entities AS (SELECT DISTINCT iso3c FROM mixes),
sources AS (SELECT DISTINCT variable FROM mixes),
pairs AS (
  SELECT a.iso3c, b.iso3c AS peer, round(sum(abs(coalesce(x.share, 0) - coalesce(y.share, 0))) / 2, 6) AS distance
  FROM entities a JOIN entities b ON a.iso3c <> b.iso3c CROSS JOIN sources s
  LEFT JOIN mixes x ON x.iso3c = a.iso3c AND x.variable = s.variable
  LEFT JOIN mixes y ON y.iso3c = b.iso3c AND y.variable = s.variable
  GROUP BY ALL)
SELECT iso3c, CAST(row_number() OVER (PARTITION BY iso3c ORDER BY distance, peer) AS INTEGER) AS rank, peer, distance
FROM pairs QUALIFY rank <= 5
"""
