-- Worklist dates whose daily run would fail, with the reason.
-- with backfill steps
SELECT data,
       CASE WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.data = failed.data) THEN 'no_keys'
            WHEN NOT EXISTS (SELECT 1 FROM success s WHERE s.data = failed.data) THEN 'all_lookups_failed'
            ELSE 'unreadable_brasil_api_answer' END AS reason
FROM failed
