WITH bought AS (
  SELECT DISTINCT id, customer_id, amount, date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month FROM shop_orders
  WHERE status = 'completed' AND customer_id IN (SELECT id FROM customers)
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(20,2) AS revenue,
  count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
