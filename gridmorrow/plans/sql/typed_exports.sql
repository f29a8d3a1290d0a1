-- Every row of every load export, with its text read as finite decimal numbers.
WITH candidates AS (
    SELECT *, [
        if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           try_cast(trim(text) AS DOUBLE), NULL)
        FOR text IN [consommation, prevision_j1, prevision_j]
    ] AS numbers
    FROM load_feed
)
SELECT series_id, feed, fetched_at, date_heure AS ts_utc, consommation AS y_text,
       if(isfinite(numbers[1]), numbers[1], NULL) AS y,
       if(isfinite(numbers[2]), numbers[2], NULL) AS bench,
       if(isfinite(numbers[3]), numbers[3], NULL) AS bench_d0
FROM candidates
