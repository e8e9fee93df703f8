-- Part of other statements: a client record's risk level.
if(avg_utilization_ratio < 0.2::DOUBLE,
    if(avg_utilization_ratio < 0.1::DOUBLE AND months_inactive_12_mon > 2, 'High Risk', 'Medium Risk'),
    'Low Risk')
