-- Batch-size weighted mean loss per run, epoch and phase.
WITH l AS (SELECT DISTINCT * FROM training_log)
SELECT run_id, epoch, phase, sum(loss * batch_size) / sum(batch_size) AS loss, count(*) AS n_batches
FROM l WHERE NOT isnan(loss) GROUP BY run_id, epoch, phase
