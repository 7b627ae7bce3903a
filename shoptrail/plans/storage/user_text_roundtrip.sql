SELECT unnest(['json', 'csv']) AS target, * FROM user_info
