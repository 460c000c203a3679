-- uses: geo
, days AS (
  SELECT ip_num, regexp_extract(purchase_dt, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']) AS p FROM addr
),
weeks AS (
  SELECT DISTINCT ip_num, date_trunc('week', TRY_CAST(lpad(p.y, 4, '0') || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE))::DATE AS week
  FROM days WHERE ip_num IS NOT NULL AND p.y <> ''
),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY ip_num) AS cohort_week FROM weeks WHERE week IS NOT NULL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS buyers FROM cohorts GROUP BY ALL
