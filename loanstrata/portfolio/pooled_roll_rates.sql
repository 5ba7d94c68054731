-- uses: roll_rates
-- The monthly chance of going from each state to each state.
WITH states AS (SELECT unnest(['current', '1-30', '31-60', '61-90', '91+', 'closed']) AS state)
SELECT a.state AS source, b.state AS target,
       coalesce(sum(CASE WHEN to_state = b.state THEN loan_count ELSE 0 END) / sum(loan_count),
                (a.state = b.state)::INT) AS chance
FROM states a CROSS JOIN states b LEFT JOIN roll_rates ON from_state = a.state
GROUP BY a.state, b.state
