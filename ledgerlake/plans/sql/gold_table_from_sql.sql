SELECT user_id, currency, sum(d) AS deposited, sum(w) AS withdrawn, sum(d) - sum(w) AS net_amount
FROM (SELECT user_id, currency, amount AS d, 0.0::DOUBLE AS w FROM silver_deposit
      UNION ALL SELECT user_id, currency, 0.0::DOUBLE, amount FROM silver_withdrawals)
GROUP BY user_id, currency
