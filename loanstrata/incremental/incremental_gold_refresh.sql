-- A full reload for every batch: an id's newest change up to that batch replaces all its rows in the extract.
WITH batches AS (
    SELECT batch_no AS as_of FROM application_updates
    UNION SELECT batch_no FROM disbursement_updates
    UNION SELECT batch_no FROM installment_updates
),
requests AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(applied_at, '\d{4}-\d\d-\d\d') THEN try_cast(applied_at AS DATE) END AS applied
    FROM (FROM loan_applications UNION ALL BY NAME FROM application_updates)
    JOIN batches ON batch_no IS NULL OR batch_no <= as_of
    QUALIFY rank() OVER (PARTITION BY as_of, application_id ORDER BY updated_at DESC, update_id DESC) = 1
),
segments AS (
    SELECT as_of, application_id, applied, status,
           unnest(['total', 'product', 'channel', 'applied_month']) AS segment_type,
           unnest(['ALL', product, channel, strftime(applied, '%Y-%m-01')]) AS segment_value
    FROM requests
),
payouts AS (
    SELECT as_of, disbursement_id, application_id, coalesce(
           CASE WHEN regexp_full_match(disbursed_at, '\d{4}-\d\d-\d\d') THEN try_cast(disbursed_at AS DATE) END,
           CASE WHEN regexp_full_match(disbursed_at, '\d\d/\d\d/\d{4}')
            THEN try_strptime(disbursed_at, '%d/%m/%Y')::DATE END) AS disbursed
    FROM (FROM disbursements UNION ALL BY NAME FROM disbursement_updates)
    JOIN batches ON batch_no IS NULL OR batch_no <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, disbursement_id
        ORDER BY updated_at DESC, update_id DESC, application_id DESC, disbursed_at DESC) = 1
),
schedule AS (
    SELECT as_of, disbursement_id,
           CASE WHEN regexp_full_match(due_date, '\d{4}-\d\d-\d\d') THEN try_cast(due_date AS DATE) END AS due,
           CASE WHEN regexp_full_match(paid_at, '\d{4}-\d\d-\d\d') THEN try_cast(paid_at AS DATE) END AS paid
    FROM (FROM installments UNION ALL BY NAME FROM installment_updates)
    JOIN batches ON batch_no IS NULL OR batch_no <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, installment_id
        ORDER BY updated_at DESC, update_id DESC, disbursement_id DESC, installment_number DESC, due_date DESC,
                 due_amount DESC, paid_at DESC) = 1
),
figures AS (
    SELECT as_of, 'approval_rate' AS metric, segment_type, segment_value,
           count(*) FILTER (status = 'APPROVED') AS hit_count, count(*) AS base_count,
           round(10000 * hit_count / base_count) / 10000 AS metric_value
    FROM segments
    GROUP BY as_of, segment_type, segment_value
    UNION ALL
    SELECT as_of, 'time_to_disbursement', segment_type, segment_value, NULL, count(*),
           round(100 * sum(disbursed - applied) / count(disbursed - applied)) / 100
    FROM segments JOIN payouts USING (as_of, application_id)
    WHERE status = 'APPROVED'
    GROUP BY as_of, segment_type, segment_value
    UNION ALL
    SELECT as_of, 'delinquency_rate', segment_type, segment_value,
           count(*) FILTER (paid IS NULL OR paid > DATE '2026-01-15') AS hits, count(*),
           round(10000 * hits / count(*)) / 10000
    FROM segments JOIN payouts USING (as_of, application_id) JOIN schedule USING (as_of, disbursement_id)
    WHERE due <= DATE '2026-01-15'
    GROUP BY as_of, segment_type, segment_value
)
SELECT as_of AS batch_no, * EXCLUDE (as_of) FROM figures
UNION ALL
SELECT as_of, metric, 'total', 'ALL', NULL, 0, NULL
FROM (SELECT as_of, unnest(['approval_rate', 'time_to_disbursement', 'delinquency_rate']) AS metric FROM batches)
ANTI JOIN figures USING (as_of, metric)
