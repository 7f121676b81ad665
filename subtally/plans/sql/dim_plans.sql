-- The kept plans, and the standard ones that they lack.
WITH standard(plan_type, monthly_price) AS (
    VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000)
)
SELECT * FROM plan_prices
UNION ALL
SELECT * FROM standard ANTI JOIN plan_prices USING (plan_type)
