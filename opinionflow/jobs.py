"""Registry of all jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame."""

from opinionflow.plans.monitoring.alerts import error_alerts
from opinionflow.plans.monitoring.rates import (
    event_rates,
    latency_quantiles,
    service_metric_totals,
)
from opinionflow.plans.reviews.clean import clean_review_text, clean_review_text_light
from opinionflow.plans.reviews.ingest import ingest_review_files
from opinionflow.plans.reviews.preprocess import (
    preprocess_reviews,
    preprocess_row_audit,
)
from opinionflow.plans.reviews.processed_report import (
    class_density_histograms,
    class_summary,
    feature_correlations,
    label_correlations,
    positive_rate_by_segment,
    processed_column_profile,
    top_category_values,
    top_words_by_class,
)
from opinionflow.plans.reviews.raw_report import (
    approx_review_profile,
    raw_column_profile,
    raw_rating_distribution,
    raw_row_null_distribution,
)
from opinionflow.plans.reviews.split import (
    sample_reviews,
    split_reviews,
    split_reviews_unstratified,
    stratified_folds,
)
from opinionflow.plans.runs.reports import (
    best_method_per_model,
    cv_score_medians,
    latest_best_runs,
    rank_tuning_candidates,
    run_comparison_report,
    search_efficiency,
    tuning_pivot_report,
)
from opinionflow.plans.sentiment.chosen_label import train_chosen_label_model
from opinionflow.plans.sentiment.comparisons import (
    compare_feature_selection,
    compare_models,
    compare_scalers,
    compare_vectorizers,
)
from opinionflow.plans.sentiment.custom_features import apply_custom_feature_step
from opinionflow.plans.sentiment.explanations import (
    explain_best_models,
    misclassified_examples,
    shap_contributions,
    shap_top_features,
    shap_value_spread,
)
from opinionflow.plans.sentiment.features import (
    assemble_feature_matrix,
    bag_of_words_vectors,
    mean_word_vectors,
    one_hot_categories,
    reduce_features_svd,
    scale_numeric_features,
    select_best_features,
    select_then_reduce_svd,
    term_vocabulary,
    tfidf_vectors,
)
from opinionflow.plans.sentiment.models import (
    baseline_predictions,
    evaluate_predictions,
    fit_linear_svm,
    fit_logistic_regression,
    fit_random_forest,
    naive_bayes_predictions,
    naive_bayes_weights,
)
from opinionflow.plans.sentiment.training import train_sentiment_model
from opinionflow.plans.sentiment.workflow import sentiment_end_to_end
from opinionflow.plans.studies.housing import (
    housing_describe,
    housing_histograms,
    housing_tax_contrast,
    read_housing_files,
)
from opinionflow.plans.studies.matrices import matrix_threshold_score, random_matrices
from opinionflow.plans.studies.teams import team_report, team_rosters
from opinionflow.plans.topics.caches import (
    cached_page_texts,
    scrape_cache_lookup,
    scrape_cache_replay,
    search_cache_replay,
)
from opinionflow.plans.topics.chat import (
    answer_followup_questions,
    assemble_chat_prompts,
    pack_chat_context,
)
from opinionflow.plans.topics.history import (
    history_cache_hits,
    history_query_series,
    parse_history,
    recent_queries,
)
from opinionflow.plans.topics.service import topic_service_end_to_end
from opinionflow.plans.topics.sources import (
    clean_search_results,
    extract_page_text,
    gather_topic_sources,
)
from opinionflow.plans.topics.summaries import (
    summarize_documents,
    summarize_topics,
    summarize_with_language_model,
)
from opinionflow.plans.topics.turns import session_turn_times
from opinionflow.streaming.monitoring import (
    error_alerts_stream,
    event_rates_stream,
    monitor_service_stream,
)
from opinionflow.streaming.reviews import (
    preprocess_reviews_stream,
    score_review_files_stream,
)
from opinionflow.streaming.topics import (
    history_append_stream,
    scrape_cache_upsert_stream,
    session_turns_stream,
)

__all__ = [
    "answer_followup_questions",
    "apply_custom_feature_step",
    "approx_review_profile",
    "assemble_chat_prompts",
    "assemble_feature_matrix",
    "bag_of_words_vectors",
    "baseline_predictions",
    "best_method_per_model",
    "cached_page_texts",
    "class_density_histograms",
    "class_summary",
    "clean_review_text",
    "clean_review_text_light",
    "clean_search_results",
    "compare_feature_selection",
    "compare_models",
    "compare_scalers",
    "compare_vectorizers",
    "cv_score_medians",
    "error_alerts",
    "error_alerts_stream",
    "evaluate_predictions",
    "event_rates",
    "event_rates_stream",
    "explain_best_models",
    "extract_page_text",
    "feature_correlations",
    "fit_linear_svm",
    "fit_logistic_regression",
    "fit_random_forest",
    "gather_topic_sources",
    "history_append_stream",
    "history_cache_hits",
    "history_query_series",
    "housing_describe",
    "housing_histograms",
    "housing_tax_contrast",
    "ingest_review_files",
    "label_correlations",
    "latency_quantiles",
    "latest_best_runs",
    "matrix_threshold_score",
    "mean_word_vectors",
    "misclassified_examples",
    "monitor_service_stream",
    "naive_bayes_predictions",
    "naive_bayes_weights",
    "one_hot_categories",
    "pack_chat_context",
    "parse_history",
    "positive_rate_by_segment",
    "preprocess_reviews",
    "preprocess_reviews_stream",
    "preprocess_row_audit",
    "processed_column_profile",
    "random_matrices",
    "rank_tuning_candidates",
    "raw_column_profile",
    "raw_rating_distribution",
    "raw_row_null_distribution",
    "read_housing_files",
    "recent_queries",
    "reduce_features_svd",
    "run_comparison_report",
    "sample_reviews",
    "scale_numeric_features",
    "score_review_files_stream",
    "scrape_cache_lookup",
    "scrape_cache_replay",
    "scrape_cache_upsert_stream",
    "search_cache_replay",
    "search_efficiency",
    "select_best_features",
    "select_then_reduce_svd",
    "sentiment_end_to_end",
    "service_metric_totals",
    "session_turn_times",
    "session_turns_stream",
    "shap_contributions",
    "shap_top_features",
    "shap_value_spread",
    "split_reviews",
    "split_reviews_unstratified",
    "stratified_folds",
    "summarize_documents",
    "summarize_topics",
    "summarize_with_language_model",
    "team_report",
    "team_rosters",
    "term_vocabulary",
    "tfidf_vectors",
    "top_category_values",
    "top_words_by_class",
    "topic_service_end_to_end",
    "train_chosen_label_model",
    "train_sentiment_model",
    "tuning_pivot_report",
]
