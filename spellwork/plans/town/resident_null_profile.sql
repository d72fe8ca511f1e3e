SELECT column_name, n_rows, n_nulls, n_nulls / nullif(n_rows, 0) AS null_share
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM municipe)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_nulls
)
