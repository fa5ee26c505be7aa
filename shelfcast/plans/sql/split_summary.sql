SELECT max(invoice_date) AS last_date, max(invoice_date) - 28 AS cutoff,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    count(DISTINCT stock_code) AS n_series,
    count(DISTINCT stock_code) FILTER (split = 'test') AS n_test_series,
    (SELECT count(DISTINCT stock_code) FROM series) - n_series AS n_short_series,
    n_train >= 100 AND n_test >= 10 AS enough_data
FROM frame
