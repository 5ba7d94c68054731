SELECT 'loan_applications' AS child_table, count(*) AS row_count, count(*) - count(id) AS null_count,
       count(id) FILTER (found IS NOT true) AS orphan_count,
       count(DISTINCT id) FILTER (found IS NOT true) AS missing_parent_count
FROM (SELECT customer_id AS id, id IN (SELECT customer_id FROM customers) AS found FROM loan_applications)
UNION ALL
SELECT 'disbursements', count(*), count(*) - count(id),
       count(id) FILTER (found IS NOT true), count(DISTINCT id) FILTER (found IS NOT true)
FROM (SELECT application_id AS id, id IN (SELECT application_id FROM loan_applications) AS found FROM disbursements)
UNION ALL
SELECT 'installments', count(*), count(*) - count(id),
       count(id) FILTER (found IS NOT true), count(DISTINCT id) FILTER (found IS NOT true)
FROM (SELECT disbursement_id AS id, id IN (SELECT disbursement_id FROM disbursements) AS found FROM installments)
