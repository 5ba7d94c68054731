-- uses: silver_applications
-- Every silver application once for each segment it belongs to.
SELECT *,
       unnest(['total', 'product', 'channel', 'applied_month']) AS segment_type,
       unnest(['ALL', product, channel, strftime(applied_at, '%Y-%m-01')]) AS segment_value
FROM silver_applications
