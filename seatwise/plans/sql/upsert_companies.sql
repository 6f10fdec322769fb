-- The accounts after all edits.
-- uses: deciding_edits
WITH changed AS (FROM deciding_edits EXCEPT FROM companies)
SELECT *, if(company_id IN (SELECT company_id FROM companies), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL SELECT *, 'unchanged' FROM companies ANTI JOIN changed USING (company_id)
