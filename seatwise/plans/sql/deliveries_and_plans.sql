-- Every row of the three monthly tables and of the plan history, with its measures.
SELECT 'usage' AS feed, * FROM usage_monthly
UNION ALL BY NAME SELECT 'support' AS feed, * FROM support_monthly
UNION ALL BY NAME SELECT 'billing' AS feed, * FROM billing_monthly
UNION ALL BY NAME SELECT 'plans' AS feed, * FROM plan_history
