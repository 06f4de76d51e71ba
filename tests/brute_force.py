"""Single-machine reference implementations of the library's computations, written for clarity rather than speed."""

import csv
import hashlib
import io
import math
import unicodedata
from functools import cache
from itertools import groupby

import numpy as np


def md5_to_int(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def is_test_row(row_id):
    return md5_to_int(f"42:{row_id}") % 100 < 20


def has_value(value):
    return value is not None and (not isinstance(value, float) or math.isfinite(value))


def filter_complete_records(records, columns):
    return [
        record for record in records if all(has_value(record[name]) for name in columns)
    ]


def split(records, columns):
    """Split the complete records into training and test sets."""
    rows = filter_complete_records(records, columns)
    return [row for row in rows if not is_test_row(row["row_id"])], [
        row for row in rows if is_test_row(row["row_id"])
    ]


def to_matrix(records, columns):
    return np.array(
        [[record[name] for name in columns] for record in records], dtype=float
    ).reshape(-1, len(columns))


def add_intercept_column(features):
    return np.column_stack([features, np.ones(len(features))])


def deduplicate_records(records):
    unique_records = {}
    for record in sorted(records, key=lambda record: record["row_id"]):
        dedup_key = tuple(
            None if value != value else value
            for name, value in record.items()
            if name != "row_id"
        )
        unique_records.setdefault(dedup_key, record)
    return list(unique_records.values())


def fit_least_squares(records, target, features):
    """Return the coefficients followed by the intercept, or all NaN if there are no records."""
    if not records:
        return np.full(len(features) + 1, np.nan)
    return np.linalg.lstsq(
        add_intercept_column(to_matrix(records, features)),
        to_matrix(records, [target])[:, 0],
    )[0]


class ReferenceLogisticRegression:
    """L2-regularized logistic regression fitted by Newton's method. A binary model fixes the first class's coefficients at 0."""

    def __init__(self, records, target, features, multinomial=False):
        self.features = features
        self.classes = sorted({record[target] for record in records})
        design_matrix = add_intercept_column(to_matrix(records, features))
        scale = np.maximum(np.abs(design_matrix).max(axis=0), 1)
        x = design_matrix / scale
        y = np.array(
            [[record[target] == label for label in self.classes] for record in records]
        )
        trainable = slice(0 if multinomial or len(self.classes) > 2 else 1, None)
        penalty = np.append(np.ones(len(features)), 0) / scale**2
        coefficients = np.zeros((len(self.classes), x.shape[1]))
        for _ in range(40):
            p = softmax(x @ coefficients.T)[:, trainable]
            gradient = (p - y[:, trainable]).T @ x + penalty * coefficients[trainable]
            curvature = p[:, :, None] * (np.eye(p.shape[1]) - p[:, None, :])
            hessian = np.einsum(
                "nab,ni,nj->aibj", curvature, x, x, optimize=True
            ).reshape(gradient.size, -1)
            hessian += np.diag(np.tile(penalty, p.shape[1]))
            coefficients[trainable] -= np.linalg.lstsq(hessian, gradient.ravel())[
                0
            ].reshape(gradient.shape)
        self.terms = coefficients / scale

    def probabilities(self, records):
        return softmax(
            add_intercept_column(to_matrix(records, self.features)) @ self.terms.T
        )


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def assign_nearest_centers(points, centers):
    return ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)


def assert_converged(points, centers, k):
    """Assert that centers are sorted, no cluster is empty, and each center is within 1% of the total std of its cluster mean."""
    assert len(centers) == min(k, len(np.unique(points, axis=0)))
    assert centers.tolist() == sorted(centers.tolist())
    labels = assign_nearest_centers(points, centers)
    total_std = math.sqrt(points.var(axis=0).sum())
    for cluster, center in enumerate(centers):
        assert (
            np.linalg.norm(points[labels == cluster].mean(axis=0) - center)
            <= 0.01 * total_std + 1e-12
        )
    return labels


def compute_silhouettes(points, labelings, squared=False):
    """Compute each point's silhouette score for each labeling from all pairwise distances."""
    memberships = [np.eye(labels.max() + 1)[labels] for labels in labelings]
    partial_sums = [[] for _ in labelings]
    for start in range(0, len(points), 500):
        distances = sum(
            (axis[start : start + 500, None] - axis) ** 2 for axis in points.T
        )
        distances = distances if squared else np.sqrt(distances)
        for blocks, membership in zip(partial_sums, memberships):
            blocks.append(distances @ membership)
    scores = []
    for blocks, membership, labels in zip(partial_sums, memberships, labelings):
        distance_sums = np.concatenate(blocks)
        cluster_sizes = membership.sum(axis=0)
        a = distance_sums[membership > 0] / np.maximum(cluster_sizes[labels] - 1, 1)
        b = np.where(membership > 0, np.inf, distance_sums / cluster_sizes).min(axis=1)
        scores.append(
            np.where(
                cluster_sizes[labels] > 1,
                (b - a) / np.maximum(np.maximum(a, b), 1e-300),
                0,
            )
        )
    return scores


def chunks(text, size=1000):
    return [text[start : start + size] for start in range(0, len(text or ""), size)]


@cache
def word_vector(text):
    runs = groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LN"
    )
    counts = np.zeros(384)
    for word in ["".join(run) for is_word, run in runs if is_word] or [""]:
        counts[md5_to_int(word) % 384] += 1
    return (counts / math.sqrt(counts @ counts)).astype(np.float32).astype(float)


def find_nearest_chunks(question, text, k=5, size=1000):
    """Return the ``k`` nearest chunks as ``(distance, chunk_no, chunk)`` tuples, nearest first."""
    scored_chunks = (
        (
            round(float(((word_vector(question) - word_vector(chunk)) ** 2).sum()), 6),
            chunk_no,
            chunk,
        )
        for chunk_no, chunk in enumerate(chunks(text, size))
    )
    return sorted(scored_chunks)[:k]


def build_narration_prompt(question, source_text, answer, size=1000):
    context = ",".join(
        chunk for _, _, chunk in find_nearest_chunks(question, source_text, size=size)
    )
    return f" Context: '{context}'\n Answer: '{answer}'? \n chat with the user about the answer:"


def parse_csv_records(content):
    """Parse a file's header and data records with Python's built-in CSV reader."""
    lines = io.StringIO(
        (content or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline=""
    )
    return [record for record in csv.reader(lines) if record]
