-- Part of other statements: each client's latest change.
FROM bank_churners_feed
WHERE clientnum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY clientnum ORDER BY changed_at DESC, change_id DESC) = 1
