-- Per site, the day that parts its records into two spans whose match rates differ most.
WITH latest AS (SELECT * FROM drug_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1),
norm_v AS (SELECT *, regexp_replace(drug_source_value, '^\s+|\s+$', '', 'g') AS v_ FROM latest),
norm_l AS (SELECT *, CASE
    WHEN regexp_full_match(v_, '[0-9]{4}-[0-9]{4}-[0-9]{2}') THEN '4-4-2'
    WHEN regexp_full_match(v_, '[0-9]{5}-[0-9]{3}-[0-9]{2}') THEN '5-3-2'
    WHEN regexp_full_match(v_, '[0-9]{5}-[0-9]{4}-[0-9]{1}') THEN '5-4-1'
    WHEN regexp_full_match(v_, '[0-9]{5}-[0-9]{4}-[0-9]{2}') THEN '5-4-2'
    WHEN regexp_full_match(v_, '[0-9]{11}') THEN '11-digit'
    ELSE 'invalid' END AS ndc_layout FROM norm_v),
norm_f AS (SELECT *, CASE ndc_layout
    WHEN '4-4-2' THEN '0' || v_
    WHEN '5-3-2' THEN substr(v_, 1, 6) || '0' || substr(v_, 7)
    WHEN '5-4-1' THEN substr(v_, 1, 11) || '0' || substr(v_, 12)
    WHEN '5-4-2' THEN v_
    WHEN '11-digit' THEN substr(v_, 1, 5) || '-' || substr(v_, 6, 4) || '-' || substr(v_, 10, 2)
    END AS ndc_542 FROM norm_l),
normalized AS (SELECT * EXCLUDE (v_), replace(ndc_542, '-', '') AS ndc_key FROM norm_f),
ndc AS (SELECT concept_code AS ndc_key, concept_id AS drug_concept_id FROM concept WHERE vocabulary_id = 'NDC'),
matched_keys AS (SELECT DISTINCT ndc_key FROM ndc),
daily AS (SELECT site_id, recorded_at::DATE AS day, count(*) AS n, count(*) FILTER (WHERE ndc_key IN (FROM matched_keys)) AS m FROM normalized GROUP BY ALL),
splits AS (
  SELECT a.site_id, a.day, sum(b.n) FILTER (WHERE b.day < a.day)::DOUBLE AS n1, sum(b.n) FILTER (WHERE b.day >= a.day)::DOUBLE AS n2,
         sum(b.m) FILTER (WHERE b.day < a.day)::DOUBLE AS m1, sum(b.m) FILTER (WHERE b.day >= a.day)::DOUBLE AS m2
  FROM daily a JOIN daily b USING (site_id) GROUP BY ALL
  HAVING count(*) FILTER (WHERE b.day < a.day) >= 30 AND count(*) FILTER (WHERE b.day >= a.day) >= 30)
SELECT site_id, day AS shift_day, m1 / n1 AS rate_before, m2 / n2 AS rate_after,
       (n1 + n2) * (m1 * n2 - m2 * n1) ** 2 / (n1 * n2 * (m1 + m2) * (n1 + n2 - m1 - m2)) AS chi_square
FROM splits WHERE m1 * n2 <> m2 * n1
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY chi_square DESC, day) = 1
