-- The task reports' ranges, both ends included.
SELECT * FROM (VALUES
    ('visit', '0s', 0, 0), ('visit', '1s_3s', 1, 3), ('visit', '4s_6s', 4, 6), ('visit', '7s_9s', 7, 9),
    ('visit', '10s_30s', 10, 30), ('visit', '30s_60s', 31, 60), ('visit', '1m_3m', 61, 180),
    ('visit', '3m_10m', 181, 600), ('visit', '10m_30m', 601, 1800), ('visit', '30m', 1801, 1e18),
    ('step', '1_3', 1, 3), ('step', '4_6', 4, 6), ('step', '7_9', 7, 9), ('step', '10_30', 10, 30),
    ('step', '30_60', 31, 60), ('step', '60', 61, 1e18)
) AS ranges(measure, bucket, lowest, highest)
