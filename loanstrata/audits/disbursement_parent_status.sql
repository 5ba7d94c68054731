-- uses: checked_disbursements, application_facts
SELECT a.application_id IS NOT NULL AS parent_found, status, count(*) AS disbursement_count,
       count(*) / (SELECT count(*) FROM checked_disbursements) AS share
FROM checked_disbursements d LEFT JOIN application_facts a ON a.application_id = d.application_id
GROUP BY parent_found, status
