-- The ad clicks with a user, an ad and a plausible time.
SELECT *, epoch_ms(click_ms) AS click_time, epoch_ms(click_ms)::DATE AS click_date
FROM ad_click_log
WHERE user_id IS NOT NULL AND adid IS NOT NULL
  AND click_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND click_ms < epoch_ms(TIMESTAMP '2100-01-01')
