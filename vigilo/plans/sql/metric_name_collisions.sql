-- Folded names (outer spaces trimmed, lower-cased) shared by more than one (batch, exact name) pair.
WITH pairs AS (SELECT DISTINCT metric_batch_name, metric_name FROM metrics WHERE metric_name IS NOT NULL
), folded AS (SELECT *, lower(trim(metric_name, ' ')) AS folded_name FROM pairs)
SELECT folded_name, list_sort(list(DISTINCT metric_name)) AS names, list_sort(list(DISTINCT metric_batch_name)) AS batches
FROM folded GROUP BY folded_name HAVING count(*) > 1
