"""Feature engineering, classifiers, model selection and explainability, all fitted on distributed data."""
