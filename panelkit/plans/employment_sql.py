"""Reference SQL (DuckDB dialect) for the report-sheet and employment jobs.

Each constant states, over the raw ``report_cells`` and ``employment``
tables, what the job of the same name returns; tests compare them with the
Spark jobs.
"""

_UNWRAP = "regexp_replace(regexp_replace({x}, '-\\r?\\n', '', 'g'), '\\r?\\n', ' ', 'g')"

_HEADER = f"""
hdr_cols AS (
  SELECT file, sheet, col_idx,
         max(CASE WHEN row_idx = 5 THEN value END) AS parent,
         max(CASE WHEN row_idx = 6 THEN value END) AS child
  FROM report_cells WHERE row_idx IN (5, 6) AND col_idx >= 3
  GROUP BY file, sheet, col_idx),
header AS (
  SELECT file, sheet, col_idx,
         {_UNWRAP.format(x="parent_filled")} AS major_occupation,
         {_UNWRAP.format(x="child")} AS minor_occupation
  FROM (SELECT *, last_value(parent IGNORE NULLS) OVER (
          PARTITION BY file, sheet ORDER BY col_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS parent_filled
        FROM hdr_cols)
  WHERE child IS NOT NULL)
"""

_SECTIONS = """
labels AS (
  SELECT file, sheet, row_idx, value,
         CASE WHEN value IN ('TOTAL', 'Men', 'Women', 'White', 'Black or African American', 'Asian')
              THEN value END AS marker
  FROM report_cells WHERE col_idx = 1),
sections AS (
  SELECT file, sheet, row_idx, section AS race_gender, value AS industry FROM (
    SELECT *, last_value(marker IGNORE NULLS) OVER (
      PARTITION BY file, sheet ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
    FROM labels)
  WHERE section IS NOT NULL AND marker IS NULL)
"""

_VALUES = """
value_cells AS (
  SELECT c.file, c.sheet, c.row_idx, c.col_idx, c.value, s.race_gender, s.industry,
         h.major_occupation, h.minor_occupation
  FROM report_cells c
  JOIN sections s ON s.file = c.file AND s.sheet = c.sheet AND s.row_idx = c.row_idx
  JOIN header h ON h.file = c.file AND h.sheet = c.sheet AND h.col_idx = c.col_idx
  WHERE c.col_idx >= 3)
"""

_LONG = """
numeric AS (
  SELECT file, row_idx, col_idx, industry, major_occupation, minor_occupation, race_gender,
         CAST(regexp_extract(value, '^([0-9]+)', 1) AS BIGINT) * 1000 AS employ_n,
         CAST(regexp_extract(file, 'annual/([0-9]{4})', 1) AS INTEGER) AS year
  FROM value_cells WHERE regexp_matches(value, '^[0-9]+(\\.[0-9]+)?$')),
report_long AS (
  SELECT n.file, n.row_idx, n.col_idx, n.industry, n.major_occupation, n.minor_occupation, n.race_gender,
         t.industry_total, n.employ_n, n.year
  FROM numeric n LEFT JOIN (
    SELECT year, industry, CAST(sum(employ_n) AS BIGINT) AS industry_total
    FROM numeric WHERE race_gender = 'TOTAL' GROUP BY year, industry) t
  ON t.year = n.year AND t.industry = n.industry)
"""

_HISTORY = """
history_clean AS (
  SELECT * FROM (
    SELECT regexp_replace(industry, '\\r?\\n', ' ', 'g') AS industry, major_occupation,
           replace(minor_occupation, '-', '') AS minor_occupation, race_gender, industry_total, employ_n, year
    FROM employment)
  WHERE industry IS NOT NULL AND major_occupation IS NOT NULL AND minor_occupation IS NOT NULL
    AND race_gender IS NOT NULL AND industry_total IS NOT NULL AND employ_n IS NOT NULL AND year IS NOT NULL)
"""

_APPEND = """
appended AS (
  SELECT * FROM (
    SELECT industry, major_occupation, minor_occupation, race_gender, industry_total, employ_n, year FROM report_long
    UNION ALL
    SELECT industry, major_occupation, minor_occupation, race_gender, industry_total, employ_n, year FROM history_clean)
  WHERE race_gender <> 'TOTAL')
"""

_ALL = "WITH " + ",".join([_HEADER, _SECTIONS, _VALUES, _LONG, _HISTORY, _APPEND])

REPORT_HEADER_DIMENSION_SQL = _ALL + "SELECT * FROM header"

REPORT_SECTIONS_SQL = _ALL + "SELECT * FROM sections"

REPORT_TO_LONG_SQL = _ALL + "SELECT * FROM report_long"

REPORT_VALUE_REJECTS_SQL = _ALL + """
SELECT file, row_idx, col_idx, value, CASE WHEN value = '-' THEN 'suppressed' ELSE 'not_numeric' END AS reason
FROM value_cells WHERE NOT regexp_matches(value, '^[0-9]+(\\.[0-9]+)?$')
"""

REPORT_ROW_TOTAL_CHECK_SQL = _ALL + """,
row_numbers AS (
  SELECT s.file, s.sheet, s.row_idx, s.race_gender, s.industry, c.col_idx,
         CASE WHEN regexp_matches(c.value, '^[0-9]+(\\.[0-9]+)?$') THEN CAST(c.value AS DOUBLE) END AS num
  FROM sections s JOIN report_cells c ON c.file = s.file AND c.sheet = s.sheet AND c.row_idx = s.row_idx
  WHERE c.col_idx >= 2),
per_row AS (
  SELECT file, sheet, row_idx, race_gender, industry,
         max(CASE WHEN col_idx = 2 THEN num END) AS row_total,
         count(CASE WHEN col_idx >= 3 THEN num END) AS cells,
         coalesce(sum(CASE WHEN col_idx >= 3 THEN num END), 0.0) AS cell_sum
  FROM row_numbers GROUP BY file, sheet, row_idx, race_gender, industry)
SELECT *, row_total - cell_sum AS diff, abs(row_total - cell_sum) > 0.05 * (cells + 1) AS flagged
FROM per_row WHERE row_total IS NOT NULL
"""

EMPLOYMENT_HISTORY_CLEAN_SQL = _ALL + "SELECT * FROM history_clean"

EMPLOYMENT_APPEND_SQL = _ALL + "SELECT * FROM appended"

OCCUPATION_DISPLAY_LABELS_SQL = _ALL + """
SELECT minor_occupation, CASE minor_occupation
  WHEN 'Construction and extraction occupations' THEN 'Construction and extraction occupations'
  WHEN 'Farming, fishing, and forestry occupations' THEN 'Farming, fishing, and' || chr(10) || 'forestry occupations'
  WHEN 'Installation, maintenance, and repair occupations' THEN 'Installation, maintenance, and' || chr(10) || 'repair occupations'
  WHEN 'Management, business, and financial operations occupations' THEN 'Management, business, and financial' || chr(10) || 'operations occupations'
  WHEN 'Office and administrative support occupations' THEN 'Office and administrative support' || chr(10) || 'occupations'
  WHEN 'Production occupations' THEN 'Production occupations'
  WHEN 'Professional and related occupations' THEN 'Professional and related occupations'
  WHEN 'Protective service occupations' THEN 'Protective service occupations'
  WHEN 'Sales and related occupations' THEN 'Sales and related occupations'
  WHEN 'Service occupations, except protective' THEN 'Service occupations, except' || chr(10) || 'protective'
  WHEN 'Transportation and material moving occupations' THEN 'Transportation and material moving' || chr(10) || 'occupations'
  END AS occupation_label
FROM (SELECT DISTINCT minor_occupation FROM appended)
"""

OCCUPATION_GENDER_SHARE_SQL = _ALL + """
SELECT minor_occupation, year, men, women, women / nullif(men + women, 0) * 100.0 AS women_share FROM (
  SELECT minor_occupation, year,
         CAST(sum(CASE WHEN race_gender = 'Men' THEN employ_n END) AS BIGINT) AS men,
         CAST(sum(CASE WHEN race_gender = 'Women' THEN employ_n END) AS BIGINT) AS women
  FROM appended WHERE race_gender IN ('Men', 'Women') GROUP BY minor_occupation, year)
"""

INDUSTRY_WOMEN_SHARE_SQL = _ALL + """
SELECT industry, year, men, women, women / nullif(men + women, 0) * 100.0 AS women_share FROM (
  SELECT industry, year,
         CAST(sum(CASE WHEN race_gender = 'Men' THEN employ_n END) AS BIGINT) AS men,
         CAST(sum(CASE WHEN race_gender = 'Women' THEN employ_n END) AS BIGINT) AS women
  FROM appended WHERE race_gender IN ('Men', 'Women') GROUP BY industry, year)
"""

OCCUPATION_WOMEN_SHARE_SHIFT_SQL = _ALL + """,
shares AS (
  SELECT minor_occupation, year, women / nullif(men + women, 0) * 100.0 AS women_share FROM (
    SELECT minor_occupation, year,
           sum(CASE WHEN race_gender = 'Men' THEN employ_n END) AS men,
           sum(CASE WHEN race_gender = 'Women' THEN employ_n END) AS women
    FROM appended WHERE race_gender IN ('Men', 'Women') AND year IN (2015, 2021)
    GROUP BY minor_occupation, year)),
both_years AS (
  SELECT minor_occupation,
         max(CASE WHEN year = 2015 THEN women_share END) AS share_base,
         max(CASE WHEN year = 2021 THEN women_share END) AS share_end
  FROM shares GROUP BY minor_occupation)
SELECT minor_occupation, share_base, share_end, share_end - share_base AS pp_change,
       CASE WHEN share_end - share_base >= 0 THEN '+' ELSE '' END
         || CASE WHEN round_even(share_end - share_base, 1) = 0 THEN '0'
                 ELSE regexp_replace(regexp_replace(
                        CAST(CAST(round_even(share_end - share_base, 1) AS DECIMAL(38, 1)) AS VARCHAR), '0+$', ''), '\\.$', '') END
         || ' pp' AS pp_label
FROM both_years WHERE share_base IS NOT NULL AND share_end IS NOT NULL
"""

_GROWTH_CLASS = """,
growth_class AS (
  SELECT minor_occupation, total_base, total_end,
         CASE WHEN total_end > total_base THEN 'Growing Occupation' ELSE 'Shrinking Occupation' END AS growing_occupation
  FROM (SELECT minor_occupation,
               sum(CASE WHEN year = 2015 THEN employ_n END) / 1000.0 AS total_base,
               sum(CASE WHEN year = 2021 THEN employ_n END) / 1000.0 AS total_end,
               bool_or(year = 2015) AS has_base, bool_or(year = 2021) AS has_end
        FROM appended WHERE race_gender IN ('Men', 'Women') AND year IN (2015, 2021)
        GROUP BY minor_occupation)
  WHERE has_base AND has_end AND NOT (total_base = 0 AND total_end = 0))
"""

OCCUPATION_GROWTH_CLASS_SQL = _ALL + _GROWTH_CLASS + "SELECT * FROM growth_class"

OCCUPATION_TREND_PYRAMID_SQL = _ALL + _GROWTH_CLASS + """,
sums AS (
  SELECT minor_occupation, year, race_gender,
         CASE WHEN race_gender = 'Men' THEN sum(employ_n) / 1000.0 ELSE -sum(employ_n) / 1000.0 END AS employ_n
  FROM appended WHERE race_gender IN ('Men', 'Women') AND year IN (2015, 2021)
  GROUP BY minor_occupation, year, race_gender)
SELECT s.minor_occupation, s.year, s.race_gender, s.employ_n,
       sum(abs(s.employ_n)) OVER (PARTITION BY s.minor_occupation, s.year) AS total_employees,
       g.growing_occupation, l.occupation_label
FROM sums s JOIN growth_class g ON g.minor_occupation = s.minor_occupation
LEFT JOIN (
  SELECT minor_occupation, occupation_label FROM (VALUES
  ('Construction and extraction occupations', 'Construction and extraction occupations'),
  ('Farming, fishing, and forestry occupations', 'Farming, fishing, and' || chr(10) || 'forestry occupations'),
  ('Installation, maintenance, and repair occupations', 'Installation, maintenance, and' || chr(10) || 'repair occupations'),
  ('Management, business, and financial operations occupations', 'Management, business, and financial' || chr(10) || 'operations occupations'),
  ('Office and administrative support occupations', 'Office and administrative support' || chr(10) || 'occupations'),
  ('Production occupations', 'Production occupations'),
  ('Professional and related occupations', 'Professional and related occupations'),
  ('Protective service occupations', 'Protective service occupations'),
  ('Sales and related occupations', 'Sales and related occupations'),
  ('Service occupations, except protective', 'Service occupations, except' || chr(10) || 'protective'),
  ('Transportation and material moving occupations', 'Transportation and material moving' || chr(10) || 'occupations'))
  AS t(minor_occupation, occupation_label)) l ON l.minor_occupation = s.minor_occupation
"""

INDUSTRY_GROWTH_BETWEEN_YEARS_SQL = _ALL + """
SELECT industry, employed_base, employed_end,
       (employed_end - employed_base) * 100.0 / employed_base AS growth_pct FROM (
  SELECT industry,
         CAST(sum(CASE WHEN year = 2015 THEN employ_n END) AS BIGINT) AS employed_base,
         CAST(sum(CASE WHEN year = 2021 THEN employ_n END) AS BIGINT) AS employed_end,
         bool_or(year = 2015) AS has_base, bool_or(year = 2021) AS has_end
  FROM appended WHERE race_gender IN ('Men', 'Women') AND year IN (2015, 2021) GROUP BY industry)
WHERE has_base AND has_end AND employed_base <> 0
"""

INDUSTRY_COUNT_BY_YEAR_SQL = _ALL + """
SELECT year, count(DISTINCT industry) AS industries, count(*) AS rows FROM appended GROUP BY year
"""

EMPLOYMENT_GROUP_SHARE_SQL = _ALL + """,
n AS (
  SELECT industry, minor_occupation, year, race_gender, CAST(sum(employ_n) AS BIGINT) AS n
  FROM history_clean GROUP BY industry, minor_occupation, year, race_gender)
SELECT a.industry, a.minor_occupation, a.year, a.race_gender, a.n, t.n AS total,
       a.n * 100.0 / nullif(t.n, 0) AS share
FROM n a LEFT JOIN n t ON t.industry = a.industry AND t.minor_occupation = a.minor_occupation
  AND t.year = a.year AND t.race_gender = 'TOTAL'
WHERE a.race_gender <> 'TOTAL'
"""

INDUSTRY_NAME_RECONCILE_SQL = _ALL + """,
raw AS (
  SELECT 'history' AS source, industry, count(*) AS rows FROM employment WHERE industry IS NOT NULL GROUP BY industry
  UNION ALL
  SELECT 'report' AS source, industry, count(*) AS rows FROM sections GROUP BY industry),
named AS (SELECT *, regexp_replace(industry, '\\r?\\n', ' ', 'g') AS clean FROM raw)
SELECT n.source, n.industry, n.clean, n.rows, s.spellings
FROM named n JOIN (SELECT clean, count(DISTINCT industry) AS spellings FROM named GROUP BY clean) s
  ON s.clean = n.clean
"""

OCCUPATION_SHIFT_SHARE_SQL = _ALL + """,
cells AS (
  SELECT industry, minor_occupation, coalesce(sum(employ_n) FILTER (year = 2015), 0) AS b, coalesce(sum(employ_n) FILTER (year = 2021), 0) AS e
  FROM appended WHERE race_gender IN ('Men', 'Women') AND year IN (2015, 2021) GROUP BY ALL),
sized AS (SELECT *, sum(b) OVER (PARTITION BY industry) AS size_b, sum(e) OVER (PARTITION BY industry) AS size_e FROM cells),
sums AS (
  SELECT minor_occupation, sum(b) AS employed_base, sum(e) AS employed_end, sum(coalesce(b * size_e / nullif(size_b, 0), 0)) AS expected
  FROM sized GROUP BY ALL)
SELECT *, expected - employed_base AS industry_effect, employed_end - expected AS mix_effect FROM sums
"""

REPORT_INTAKE_CHECK_SQL = _ALL + """,
prints AS (SELECT file, list_sort(list(DISTINCT (sheet, row_idx, col_idx, value))) AS cells FROM report_cells GROUP BY file),
firsts AS (SELECT file, min(file) OVER (PARTITION BY cells) AS first FROM prints),
counted AS (
  SELECT f.file, (SELECT count(*) FROM report_long l WHERE l.file = f.file) AS long_rows,
         (SELECT count(*) FROM value_cells v WHERE v.file = f.file AND NOT regexp_matches(v.value, '^[0-9]+(\\.[0-9]+)?$')) AS rejected_cells,
         (SELECT count(DISTINCT industry) FROM report_long l WHERE l.file = f.file
            AND industry NOT IN (SELECT industry FROM history_clean)) AS new_industries,
         (SELECT count(DISTINCT minor_occupation) FROM report_long l WHERE l.file = f.file
            AND minor_occupation NOT IN (SELECT minor_occupation FROM history_clean)) AS new_occupations,
         CASE WHEN first < f.file THEN first END AS copy_of
  FROM firsts f)
SELECT *, long_rows > 0 AND new_industries = 0 AND new_occupations = 0 AND copy_of IS NULL AS accepted FROM counted
"""
