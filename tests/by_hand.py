"""Row-by-row Python reference implementation of training, and small datasets with known results."""

DECISION_THRESHOLD = -(2.0**-24)

# Three features and a label. Training converges in round 4 with the default schedule.
SEPARABLE_ROWS = [
    (1, 2, 1, 1),
    (1, 3, -1, 1),
    (1, 1, -2, 1),
    (1, -1, 3, 0),
    (1, -2, 2, 0),
    (1, 0, 4, 0),
]
SEPARABLE_ROUNDS = [
    (1, 2.0, [0.85, 1.15, 0.55]),
    (2, 2.0, [0.75, 1.2, 0.2]),
    (3, 1.0, [0.65, 1.25, -0.15]),
    (4, 0.0, [0.6, 1.25, -0.35]),
]

XOR_ROWS = [(1, 0, 0, 0), (1, 0, 1, 1), (1, 1, 0, 1), (1, 1, 1, 0)]

# Seven features; the third is age.
AGE_ROWS = [
    (1, -6, -1, 17, 0, 0, 12),
    (1, -19, 8, 11, 0, 1, 11),
    (1, -8, 17, 10, 1, 0, -5),
    (1, 19, 26, -16, 0, 1, -5),
    (1, -1, 40, 15, 0, 0, 2),
]


def margin(weights, features):
    total = 0.0
    for weight, feature in zip(weights, features, strict=True):
        total += weight * feature
    return total


def prediction(weights, features):
    return float(margin(weights, features) >= DECISION_THRESHOLD)


def error(rows, weights):
    return sum((prediction(weights, row[:-1]) - row[-1]) ** 2 for row in rows) / len(
        rows
    )


def train(rows, schedule, weights=None):
    """Train and return ``(round_no, mse, weights)`` per round. Each row ends with its label."""
    weights, history = weights or [1.0] * (len(rows[0]) - 1), []
    for round_no in range(1, schedule.max_rounds + 1):
        residuals = [prediction(weights, row[:-1]) - row[-1] for row in rows]
        weights = [
            weight
            - schedule.step_size
            * sum(residual * row[j] for residual, row in zip(residuals, rows))
            for j, weight in enumerate(weights)
        ]
        history.append((round_no, error(rows, weights), weights))
        if history[-1][1] <= schedule.tol:
            break
    return history


def with_cutoff_labels(rows, feature_index, cutoff):
    return [(*row, float(row[feature_index] >= cutoff)) for row in rows]


def lowest_error(rows, feature_index, cutoff, schedule):
    return min(
        mse
        for _, mse, _ in train(
            with_cutoff_labels(rows, feature_index, cutoff), schedule
        )
    )


def make_noisy_rows(rng, n_rows, dim=3):
    """Generate labelled rows that are almost linearly separable.

    Features are multiples of 1/16, so floating-point sums are exact in any order.
    """
    rows = []
    for _ in range(n_rows):
        features = [1.0, *(rng.randrange(-80, 80) / 16 for _ in range(dim - 1))]
        rows.append(
            (*features, float(features[1] - 2 * features[-1] + rng.gauss(0, 1) > 1))
        )
    return rows
