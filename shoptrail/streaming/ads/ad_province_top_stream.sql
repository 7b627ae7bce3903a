-- uses: ad_city_counts_stream
SELECT click_date, province, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, adid) AS place,
       adid, clicks AS click_count
FROM (SELECT click_date, province, adid, sum(click_count)::BIGINT AS clicks FROM ad_city_counts_stream GROUP BY ALL)
QUALIFY place <= 3
