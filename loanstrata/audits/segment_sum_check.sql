-- uses: all_metrics
SELECT t.metric, kind AS segment_type, count(s.metric) AS segment_count,
       coalesce(sum(s.base_count), 0)::BIGINT AS segment_base, max(t.base_count) AS total_base,
       coalesce(sum(s.hit_count), 0)::BIGINT AS segment_hits, coalesce(max(t.hit_count), 0) AS total_hits,
       segment_base = total_base AND segment_hits = total_hits AS passed
FROM (SELECT *, unnest(['product', 'channel', 'applied_month']) AS kind FROM all_metrics WHERE segment_type = 'total') t
LEFT JOIN all_metrics s ON s.metric = t.metric AND s.segment_type = kind
GROUP BY t.metric, kind
