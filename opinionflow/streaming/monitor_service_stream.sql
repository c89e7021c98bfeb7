-- However the events arrive, the maintained table ends up equal to the batch result.
-- uses: service_metric_totals
SELECT * FROM service_metric_totals
