"""Brute-force reference implementations of jobs that are hard to express in SQL. They share no code with the library."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import re
from collections import Counter
from datetime import datetime

import numpy as np

WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NUMERIC = (
    "loves_count rating review_count price_usd limited_edition is_new online_only out_of_stock store_exclusive "
    "child_count review_text_length has_exclamation caps_ratio"
).split()
CATEGORICAL = "skin_tone eye_color skin_type hair_color variation_type secondary_category tertiary_category".split()


def clean(text: str, lexicon: dict[str, dict], min_length: int = 2) -> str:
    def lookup(word: str, field: str):
        return lexicon.get(word, {}).get(field)

    text = re.sub(
        "[a-z]+(?:['’][a-z]+)*",
        lambda match: lookup(match[0], "expansion") or match[0],
        text.lower(),
    )
    text = re.sub(
        rf"https?://[^{WHITESPACE}]+|www\.[^{WHITESPACE}]+",
        " ",
        re.sub("<[^>]+>", " ", text),
    )
    text = re.sub(rf"\b(?:not|never|no)[{WHITESPACE}]+(\w+)", r"NOT_\1", text)
    words = [
        word
        for word in re.findall("[a-z]+", re.sub(r"NOT_\w+", " ", text))
        if len(word) >= min_length
    ]
    lemmas = [
        lookup(word, "lemma") or word for word in words if not lookup(word, "is_stop")
    ]
    return " ".join(lemmas + re.findall(r"NOT_\w+", text))


def distinct_sentences(text: str) -> list[str]:
    return list(dict.fromkeys(filter(None, re.split("(?<=[.!?]) ", text))))


def cache_key(prefix: str, argument: str, **kwargs: int) -> str:
    return f"{prefix}:{hashlib.sha256(json.dumps([[argument], kwargs]).encode()).hexdigest()[:32]}"


def _parse_field(field: str | None, data_type: str):
    if field in (None, "", "NA", "N/A", "NaN", "None", "null"):
        return None
    if data_type == "string":
        return field
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", field, re.ASCII):
        return None
    number = float(field)
    limit = 2 ** (31 if data_type == "int" else 63)
    if data_type == "double":
        return number
    return int(number) if number.is_integer() and -limit <= number < limit else None


def review_records(files: list[dict], column_types: dict[str, str]) -> list[dict]:
    """Parse the review CSV files and return the valid records, ordered by file name and row position."""
    records = []
    column_renames = {"": "row_index", "LABEL-rating": "stars"}
    for file in sorted(files, key=lambda file: file["file_name"]):
        if re.fullmatch(r"reviews_.*\.csv", file["file_name"]):
            lines = filter(
                None,
                csv.reader(
                    io.StringIO(
                        file["content"].decode("utf-8-sig", "replace"), newline=""
                    )
                ),
            )
            header = [column_renames.get(name, name) for name in next(lines, [])]
            for fields in (
                dict(zip(header, line)) for line in lines if len(line) <= len(header)
            ):
                parsed = {
                    name: _parse_field(fields.get(name), data_type)
                    for name, data_type in column_types.items()
                }
                records.append({"file_name": file["file_name"], **parsed})
    return records


def _get_typed_field(obj, name: str, allowed_types: tuple[type, ...], default=None):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if type(value) in allowed_types else default


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else None


def history_entries(log: list[dict]) -> list[dict]:
    entries = []
    for row in sorted(log, key=lambda row: row["entry_id"]):
        try:
            fields = json.loads(row["payload"], parse_constant=int)
        except ValueError:
            continue
        if not isinstance(fields, dict):
            continue
        tokens, sources = _get_typed_field(
            fields, "tokens", (dict,), {}
        ), _get_typed_field(fields, "sources", (list,), [])
        entry = {"entry_id": row["entry_id"], "app_id": row["app_id"]}
        entry |= {
            name: _get_typed_field(fields, name, (str,), "")
            for name in ("topic", "summary")
        }
        entry |= {
            n: _get_typed_field(fields, n, (int,), 0)
            for n in ("original_chars", "summary_chars", "errors_count")
        }
        entry |= {
            name: float(_get_typed_field(fields, name, (int, float), 0))
            for name in ("llm_seconds", "total_seconds")
        }
        entry["logged_at"] = _parse_timestamp(
            _get_typed_field(fields, "timestamp", (str,), "")
        )
        entry["cache_hit"] = _get_typed_field(fields, "cache_hit", (bool,), False)
        entry["sources_count"] = _get_typed_field(
            fields, "sources_count", (int,), len(sources)
        )
        entry["tokens"] = [
            {"name": name, "amount": _get_typed_field(tokens, name, (int,), 0)}
            for name in sorted(tokens)
        ]
        entry["sources"] = [
            {
                name: _get_typed_field(item, name, (str,))
                for name in ("url", "title", "error")
            }
            | {"chars": _get_typed_field(item, "chars", (int,), 0)}
            for item in sources
        ]
        entry["context_docs"] = [
            {
                name: _get_typed_field(item, name, (str,))
                for name in ("title", "url", "text")
            }
            for item in _get_typed_field(fields, "context_docs", (list,), [])
        ]
        entries.append(entry)
    return entries


def make_reply_lookup(calls: list[dict]):
    """Return a function that maps a task and text to the first successful recorded call, or None."""
    latest_first = sorted(calls, key=lambda call: -call["reply_id"])
    first_call_by_key = {
        (call["task"], call["input_digest"]): call
        for call in latest_first
        if call["reply_text"] is not None
    }
    return lambda task, text: first_call_by_key.get(
        (task, hashlib.sha256(text.encode()).hexdigest())
    )


def shuffle_by_seed(rows: list[dict], seed: str = "42") -> list[dict]:
    return sorted(
        rows,
        key=lambda row: hashlib.sha256(
            f"{seed}:{row['review_id']}".encode()
        ).hexdigest(),
    )


def folds(rows: list[dict]) -> list[tuple[list[dict], list[dict]]]:
    """Return the (train, validation) splits for stratified 5-fold cross-validation."""
    fold_by_id = {}
    for label in (0, 1):
        class_rows = shuffle_by_seed([row for row in rows if row["label"] == label])
        fold_by_id |= {
            row["review_id"]: 5 * index // len(class_rows)
            for index, row in enumerate(class_rows)
        }
    return [
        tuple(
            [row for row in rows if (fold_by_id[row["review_id"]] == fold) == held_out]
            for held_out in (False, True)
        )
        for fold in range(5)
    ]


def labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["label"] for row in rows])


def _text_features(
    train: list[dict], rows: list[dict], max_terms: int, tfidf: bool
) -> tuple[list[str], np.ndarray]:
    term_counts = [
        Counter(
            re.findall(r"\w\w+", f"{row['clean_text']} {row['clean_title']}".lower())
        )
        for row in rows
    ]
    corpus_freq, doc_freq = Counter(), Counter()
    for counts in term_counts[: len(train)]:
        corpus_freq.update(counts)
        doc_freq.update(counts.keys())
    terms = sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[:max_terms]
    vocabulary = {term: column for column, term in enumerate(terms)}
    matrix = np.zeros((len(rows), len(terms)))
    for row, counts in enumerate(term_counts):
        for term in counts.keys() & vocabulary.keys():
            matrix[row, vocabulary[term]] = counts[term]
    if tfidf:
        matrix *= [
            np.log((1 + len(train)) / (1 + doc_freq[term])) + 1 for term in terms
        ]
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return [f"vec__{term}" for term in terms], matrix


def _scale(values: np.ndarray, n_train: int, scaler: str) -> np.ndarray:
    values = np.where(np.isnan(values), np.nanmedian(values[:n_train]), values)
    train_values = values[:n_train]
    center, scale = {
        "minmax": (train_values.min(), np.ptp(train_values)),
        "standard": (train_values.mean(), train_values.std()),
        "robust": (
            np.median(train_values),
            np.quantile(train_values, 0.75) - np.quantile(train_values, 0.25),
        ),
    }[scaler]
    return (values - center) / (scale or 1)


def build_feature_matrices(
    train: list[dict],
    test: list[dict],
    max_terms: int = 50_000,
    keep: int | None = 5_000,
    tfidf: bool = True,
    scaler: str = "minmax",
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return dense train and test feature matrices and the feature names, fitting on `train` only."""
    rows, n_train = train + test, len(train)
    names, text_matrix = _text_features(train, rows, max_terms, tfidf)
    numeric = [name for name in NUMERIC if any(row[name] is not None for row in train)]
    columns = {
        f"num__{n}": _scale(np.array([row[n] for row in rows], float), n_train, scaler)
        for n in numeric
    }
    for name in CATEGORICAL:
        values = ["unknown" if row[name] is None else row[name] for row in rows]
        columns |= {
            f"cat__{name}_{category}": [value == category for value in values]
            for category in set(values[:n_train])
        }
    matrix, names = np.column_stack([text_matrix, *columns.values()]), names + list(
        columns
    )
    if keep:
        y = labels(train)
        totals = matrix[:n_train].sum(axis=0)
        expected = {
            label: np.maximum(totals * (y == label).mean(), 1e-300) for label in set(y)
        }
        chi2 = sum(
            (matrix[:n_train][y == label].sum(axis=0) - f_exp) ** 2 / f_exp
            for label, f_exp in expected.items()
        )
        selected = sorted(
            np.flatnonzero(totals),
            key=lambda column: (-float(f"{chi2[column]:.8e}"), names[column]),
        )[:keep]
        matrix, names = matrix[:, selected], [names[column] for column in selected]
    return matrix[:n_train], matrix[n_train:], names


def macro_f1(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    return np.mean(
        [
            2
            * ((y_true == label) & (y_pred == label)).sum()
            / ((y_true == label).sum() + (y_pred == label).sum())
            for label in {*y_true, *y_pred.astype(int)}
        ]
    )


def area_under_curve(y_true: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[y_true == 1, None] - scores[y_true == 0]).mean() + 1) / 2


def naive_bayes(
    x: np.ndarray, y: np.ndarray, alpha: float, fit_prior: bool
) -> tuple[np.ndarray, float]:
    if len(set(y)) == 1:
        return np.zeros(x.shape[1]), y[0] - 0.5
    negative, positive = (x[y == label].sum(axis=0) + alpha for label in (0, 1))
    prior = np.log(y.sum() / (1 - y).sum()) if fit_prior else 0.0
    return np.log(positive / positive.sum()) - np.log(negative / negative.sum()), prior


def _balanced_sample_weights(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.bincount(y)[y])


def objective(
    x, y, weights, intercept, loss: str, c: float, l1_ratio: float = 0.0
) -> float:
    margins = (2 * y - 1) * (x @ weights + intercept)
    slack = np.maximum(1 - margins, 0)
    losses = {
        "hinge": slack,
        "squared_hinge": slack**2,
        "logistic": np.logaddexp(0, -margins),
    }[loss]
    return (
        l1_ratio * np.abs(weights).sum()
        + (1 - l1_ratio) * (weights @ weights) / 2
        + c * _balanced_sample_weights(y) @ losses
    )


def _accelerated_proximal_gradient(
    step_fn, initial_point: np.ndarray, iterations: int
) -> np.ndarray:
    """Run proximal gradient descent with Nesterov momentum and gradient-based adaptive restart."""
    point = initial_point
    lookahead = initial_point
    momentum_steps = 0
    for _ in range(iterations):
        next_point = step_fn(lookahead)
        momentum_steps = (
            0
            if (lookahead - next_point) @ (next_point - point) > 0
            else momentum_steps + 1
        )
        point, lookahead = next_point, next_point + momentum_steps / (
            momentum_steps + 3
        ) * (next_point - point)
    return point


def squared_hinge_svm(
    x: np.ndarray, y: np.ndarray, c: float = 1.0, sample_weights=None
) -> tuple[np.ndarray, float]:
    """Fit a squared-hinge SVM exactly, re-solving on the active set (rows inside the margin) until it converges."""
    signs = 2.0 * y - 1
    kernel = x @ x.T
    active = np.ones(len(y), bool)
    sample_weights = (
        _balanced_sample_weights(y) if sample_weights is None else sample_weights
    )
    for _ in range(200):
        system = np.ones((active.sum() + 1,) * 2)
        system[:-1, :-1], system[-1, -1] = (
            kernel[np.ix_(active, active)] + np.diag(0.5 / c / sample_weights[active]),
            0,
        )
        *dual_coefs, intercept = np.linalg.solve(system, np.append(signs[active], 0))
        weights = x[active].T @ dual_coefs
        active, prev_active = signs * (x @ weights + intercept) < 1, active
        if (active == prev_active).all():
            return weights, intercept
    raise AssertionError("the set of rows inside the margin did not settle")


def logistic_regression(
    x: np.ndarray, y: np.ndarray, c: float, l1_ratio: float = 0.0
) -> tuple[np.ndarray, float]:
    """Fit logistic regression by proximal gradient descent on centred features."""
    means = x.mean(axis=0)
    signs = 2.0 * y - 1
    sample_weights = c * _balanced_sample_weights(y)
    design = np.column_stack([x - means, np.ones(len(y))])
    step_size = 1 / (
        np.linalg.norm(design * np.sqrt(sample_weights)[:, None], 2) ** 2 / 4
    )

    def proximal_step(point: np.ndarray) -> np.ndarray:
        updated = point + step_size * (
            (
                sample_weights
                * signs
                * np.exp(-np.logaddexp(0, signs * (design @ point)))
            )
            @ design
        )
        thresholded = (
            np.sign(updated)
            * np.maximum(np.abs(updated) - step_size * l1_ratio, 0)
            / (1 + step_size * (1 - l1_ratio))
        )
        return np.append(thresholded[:-1], updated[-1])

    solution = _accelerated_proximal_gradient(
        proximal_step, np.zeros(design.shape[1]), 1_500
    )
    # If all weights are zero, the balanced intercept is exactly 0. Round so that float error cannot flip predictions.
    return solution[:-1], round(solution[-1] - means @ solution[:-1], 9)


def _hinge_dual(x: np.ndarray, y: np.ndarray, c: float) -> tuple[float, np.ndarray]:
    """Return the dual objective at a near-optimal feasible point, and the corresponding primal weights."""
    signs = 2.0 * y - 1
    upper_bounds = c * _balanced_sample_weights(y)
    signed_x = (x - x.mean(axis=0)) * signs[:, None]
    kernel = signed_x @ signed_x.T
    step_size = 1 / np.linalg.norm(kernel, 2)

    def projected_gradient_step(point: np.ndarray) -> np.ndarray:
        updated = point + step_size * (1 - kernel @ point)
        # The signed sum of the clipped dual variables must be 0. It decreases linearly in the shift between breakpoints.
        starts = signs * updated - upper_bounds * y
        breakpoints = np.append(starts, starts + upper_bounds)
        order = np.argsort(breakpoints)
        cum_decrease = np.append(
            0,
            np.cumsum(
                np.cumsum(np.where(order < len(y), 1, -1))[:-1]
                * np.diff(breakpoints[order])
            ),
        )
        return np.clip(
            updated
            - np.interp(upper_bounds @ y, cum_decrease, breakpoints[order]) * signs,
            0,
            upper_bounds,
        )

    dual_vars = _accelerated_proximal_gradient(
        projected_gradient_step, np.zeros(len(y)), 600
    )
    return dual_vars.sum() - dual_vars @ kernel @ dual_vars / 2, dual_vars @ signed_x


def svm(
    x: np.ndarray, y: np.ndarray, c: float, loss: str = "squared_hinge"
) -> tuple[np.ndarray, float]:
    """Fit a hinge or squared-hinge SVM. For hinge loss, the intercept is the midpoint of its optimal interval."""
    if loss == "squared_hinge":
        return squared_hinge_svm(x, y, c)
    weights = _hinge_dual(x, y, c)[1]
    breakpoints = 2.0 * y - 1 - x @ weights
    losses = np.maximum(
        (2.0 * y - 1) * (breakpoints - breakpoints[:, None]), 0
    ) @ _balanced_sample_weights(y)
    best_intercepts = breakpoints[losses <= losses.min() * (1 + 1e-9)]
    return weights, (best_intercepts.min() + best_intercepts.max()) / 2


def min_objective(
    x: np.ndarray, y: np.ndarray, loss: str, c: float, l1_ratio: float = 0.0
) -> float:
    if loss == "hinge":
        return _hinge_dual(x, y, c)[0]
    solution = (
        logistic_regression(x, y, c, l1_ratio)
        if loss == "logistic"
        else squared_hinge_svm(x, y, c)
    )
    return objective(x, y, *solution, loss, c, l1_ratio)


def svm_f1(
    train: list[dict],
    test: list[dict],
    x_train: np.ndarray,
    x_test: np.ndarray,
    c: float = 1.0,
) -> float:
    """Fit an exact squared-hinge SVM on `train` and return its macro F1 on `test`."""
    weights, intercept = squared_hinge_svm(x_train, labels(train), c)
    return macro_f1(labels(test), x_test @ weights + intercept > 0)
