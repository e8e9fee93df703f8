-- Part of other statements: a client record's churn flag.
(attrition_flag IS DISTINCT FROM 'Existing Customer')::INTEGER
