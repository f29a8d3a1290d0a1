SELECT series_id, run_id, model_version, decided_at AS promoted_at, holdout_end AS trained_until,
       r.challenger_mape AS holdout_mape, params.num_rounds, params.learning_rate, params.num_leaves,
       count(*) OVER series AS n_runs, count(*) FILTER (promoted) OVER series AS n_promotions
FROM training_runs r JOIN promotion_decisions USING (run_id, series_id, decided_at)
WINDOW series AS (PARTITION BY series_id)
QUALIFY row_number() OVER (series ORDER BY promoted DESC, decided_at DESC, run_id DESC) = 1
