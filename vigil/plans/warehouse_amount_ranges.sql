SELECT warehouse, min(amount) AS lo, max(amount) AS hi,
  (max(amount) - min(amount))::DOUBLE * 0.25 AS threshold_zero,
  min(amount)::DOUBLE + (max(amount) - min(amount))::DOUBLE * 0.25 AS threshold_min
FROM stock_facts GROUP BY warehouse
