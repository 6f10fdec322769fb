-- Each account's record after its latest edit.
SELECT * EXCLUDE (update_id, changed_at) FROM company_updates
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY changed_at DESC, update_id DESC) = 1
