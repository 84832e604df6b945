-- Smallest sample id and sample count per class.
SELECT class_label, min(sample_id) AS sample_id, count(DISTINCT sample_id) AS n
FROM training_samples WHERE class_label IS NOT NULL GROUP BY class_label
