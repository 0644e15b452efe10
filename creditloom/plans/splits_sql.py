"""DuckDB SQL equivalents of the `splits` jobs that involve no random sampling."""

from creditloom.plans import shared_sql

IMBALANCE_CHECK = f"""
    SELECT count(*) FILTER (label = 0) AS n_neg, count(*) FILTER (label = 1) AS n_pos,
           5 * least(n_neg, n_pos) < 2 * count(*) AS resample,
           if(resample, abs(n_pos - n_neg), 0) AS n_to_add
    FROM (SELECT {shared_sql.LABEL} AS label FROM loan_applications)"""

ORDERED_FOLDS = f"SELECT row_id, label, fold FROM ({shared_sql.ORDERED_FOLDS})"
