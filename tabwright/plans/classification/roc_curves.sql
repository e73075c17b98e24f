-- The ROC curve and area of each cancellation rate on the Test flights.
WITH steps AS (
    SELECT scorer, threshold, count(*) FILTER (cancelled = 1) AS positives, count(*) FILTER (cancelled = 0) AS negatives
    FROM flight_features
    UNPIVOT (threshold FOR scorer IN (airline_enc, origin_enc, dest_enc, route_enc, hub_airline_enc))
    WHERE set_tag = 'Test' GROUP BY ALL
), points AS (
    SELECT scorer, row_number() OVER so_far AS point_no, threshold,
           (sum(positives) OVER so_far)::BIGINT AS tp, (sum(negatives) OVER so_far)::BIGINT AS fp,
           tp / nullif(sum(positives) OVER whole, 0) AS tpr, fp / nullif(sum(negatives) OVER whole, 0) AS fpr
    FROM steps WINDOW whole AS (PARTITION BY scorer), so_far AS (PARTITION BY scorer ORDER BY threshold DESC)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER curve) * (tpr + lag(tpr, 1, 0) OVER curve) / 2 AS strip
    FROM points WINDOW curve AS (PARTITION BY scorer ORDER BY point_no)
)
SELECT * EXCLUDE (strip), sum(strip) OVER (PARTITION BY scorer) AS auc FROM strips
