SELECT summary.*,
       coalesce(
           (SELECT export_date FROM ledger WHERE status = 'SUCCESS' ORDER BY run_id DESC LIMIT 1),
           'unknown_date') AS export_date,
       clock AS built_at_utc
FROM summary, constants
