-- Part of other statements: the roast that roast_code stands for.
CASE roast_code WHEN 'S' THEN 'Light' WHEN 'M' THEN 'Medium' WHEN 'D' THEN 'Dark' ELSE 'Unknown' END
