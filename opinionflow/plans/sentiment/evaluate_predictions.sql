-- uses: naive_bayes_predictions
WITH predictions AS (
    SELECT 'multinomial_nb' AS model, label, predicted FROM naive_bayes_predictions
    UNION ALL
    SELECT 'most_frequent', label, (SELECT (avg(label) > 0.5)::INT FROM split_reviews WHERE split = 'train')
    FROM naive_bayes_predictions
), classes AS (
    SELECT
        model,
        class,
        count(*) FILTER (label = class) AS true_rows,
        count(*) FILTER (label = predicted) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS class_precision,
        coalesce(correct / nullif(true_rows, 0), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1
    FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM predictions)
    GROUP BY model, class
)
SELECT
    model,
    sum(correct * (1 - class))::BIGINT AS true_negatives,
    sum((true_rows - correct) * (1 - class))::BIGINT AS false_positives,
    sum((true_rows - correct) * class)::BIGINT AS false_negatives,
    sum(correct * class)::BIGINT AS true_positives,
    avg(f1) AS f1_macro,
    sum(f1 * true_rows) / sum(true_rows) AS f1_weighted,
    sum(correct) / sum(true_rows) AS accuracy,
    avg(class_precision) AS precision_macro,
    avg(class_recall) AS recall_macro
FROM classes
GROUP BY model
