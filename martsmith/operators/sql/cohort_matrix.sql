-- Cohort retention pivoted to one row per cohort, months 0 to 6.
SELECT cohort_month,
       max(retention_pct) FILTER (WHERE month_number = 0) AS m0,
       max(retention_pct) FILTER (WHERE month_number = 1) AS m1,
       max(retention_pct) FILTER (WHERE month_number = 2) AS m2,
       max(retention_pct) FILTER (WHERE month_number = 3) AS m3,
       max(retention_pct) FILTER (WHERE month_number = 4) AS m4,
       max(retention_pct) FILTER (WHERE month_number = 5) AS m5,
       max(retention_pct) FILTER (WHERE month_number = 6) AS m6
FROM cohort_retention GROUP BY cohort_month
