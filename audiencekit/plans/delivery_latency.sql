WITH timed AS (
    SELECT campaign_id,
           (epoch_us(delivered_at) - epoch_us(sent_at)) / 1e6 AS delivery,
           (epoch_us(opened_at) - epoch_us(delivered_at)) / 1e6 AS opening
    FROM communications
)
SELECT campaign_id,
       count(delivery) AS delivery_messages,
       quantile_cont(delivery, 0.5) AS delivery_median,
       quantile_cont(delivery, 0.9) AS delivery_p90,
       count(opening) AS opening_messages,
       quantile_cont(opening, 0.5) AS opening_median,
       quantile_cont(opening, 0.9) AS opening_p90
FROM timed
GROUP BY campaign_id
