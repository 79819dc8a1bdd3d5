"""Small synthetic versions of the standard tables, covering edge cases and malformed rows."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cutline.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

# Folder names that a file system or Spark's partition discovery may normalise or reinterpret.
FOLDERS = ["plain", "Plain", "", " ", "007", "a/b=c%2F*", "站点", "_hidden"]
FOLDERS += ["__HIVE_DEFAULT_PARTITION__"]

# Folder names that exceed file system length limits, at least after escaping.
LONG_FOLDERS = [
    "Городская_поликлиника_номер_два",
    "市立第二综合门诊部" * 4,
    "x" * 300,
    "x" * 301,
]

# Deliberately malformed or unusually formatted numeric fields.
INVALID_NUMBERS = [
    "",
    " ",
    "NA",
    '"1"',
    "1 2",
    "1_0",
    " 1",
    "−1",
    "١",
    "1e",
    ".",
    "+",
    "1 ",
]
EDGE_CASE_NUMBERS = [" 2 ", "\t-.5", "2.", "+1.5E1", "25e-2", "-0", "\x001\x1f", "0003"]

# Day, week and month boundaries, plus a time that falls in the DST gap in some time zones.
EDGE_CASE_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 23, 59, 59, 999999),
    datetime(2025, 3, 10),
    datetime(2025, 5, 31, 23, 59, 59, 999999),
    datetime(2025, 6, 1),
    datetime(1969, 12, 31, 12),
]


def write_table(folder, table_name, rows, file_name=None):
    """Write tuples to a standard Parquet table, as a part file if ``file_name`` is given."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    path = folder / f"{table_name}.parquet"
    if file_name is not None:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{file_name}.parquet"
    pq.write_table(table, path)


def write_edge_case_tables(folder, **overrides):
    """Write each table as two part files. ``overrides`` maps table names to replacement rows."""
    for table_name, rows in (make_edge_case_rows() | overrides).items():
        for part in (0, 1):
            write_table(folder, table_name, rows[part::2], f"half-{part}")
    return str(folder)


def make_edge_case_rows():
    """Return shuffled rows for every table, keyed by table name."""
    rng = random.Random(7)
    samples = _make_samples(rng)
    tables = {
        "sweep_lines": _make_sweep_lines(rng),
        "labelled_lines": _make_labelled_lines(rng),
        "saved_states": _make_saved_states(),
        "samples": samples,
        "label_reports": _make_label_reports(rng, samples),
        "subject_profiles": _make_subject_profiles(rng),
        "wide_samples": _make_wide_samples(rng),
        "stored_models": _make_stored_models(rng),
        "round_history": _make_round_history(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_reading(rng, scale=20):
    return round(rng.gauss(0, scale) * 16) / 16


def _random_features(rng):
    age = rng.randrange(-2, 120) / 2
    return [
        1.0,
        _random_reading(rng, 10) + age - 25,
        age,
        *(_random_reading(rng) for _ in range(4)),
    ]


def _time(rng):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TIMES)
    return START_TIME + timedelta(
        days=rng.choice([3, 4, 40, 41, 160]), hours=rng.randrange(3)
    )


def _make_line(rng, values):
    fields = [str(value) for value in values]
    draw = rng.random()
    if draw < 0.15:
        fields[rng.randrange(len(fields))] = rng.choice(INVALID_NUMBERS)
    elif draw < 0.3:
        fields[rng.randrange(1, 3)] = rng.choice(EDGE_CASE_NUMBERS)
    elif draw < 0.35:
        del fields[rng.randrange(len(fields)) :]
    elif draw < 0.45:
        fields.append(rng.choice(["", "note", "NaN,,", "9" * 70_000]))
    return ",".join(fields)


def _make_sweep_lines(rng):
    folders = ["plain"] * 4 + FOLDERS
    lines = [
        (rng.choice(folders), _make_line(rng, _random_features(rng)))
        for _ in range(400)
    ]
    lines += [
        ("junk", line) for line in ("x0,x1,x2,x3,x4,x5,x6", " \t", ",,,,,,", "a,2")
    ]
    lines += [("hopeless", "0,0,-0.00000001,0,0,0,0"), *lines[:20]]
    return [
        (2**40 + i, folder, f"file-{i % 3}", i + 1, _time(rng), line)
        for i, (folder, line) in enumerate(lines)
    ]


def _make_labelled_lines(rng):
    lines = []
    for _ in range(300):
        x1 = _random_reading(rng, 3)
        x2 = _random_reading(rng, 3)
        lines.append(_make_line(rng, [1, x1, x2, int(2 * x1 - x2 > 1)]))
    lines += ["1,1,1,0.5", "1,2,-1,2", "1,-3,0,-1", "", "1;2;3;1", *lines[:20]]
    return [(i, "file", i + 1, _time(rng), line) for i, line in enumerate(lines)]


def _make_saved_states():
    sweep_weights = "1,-2,0.5,0,3,-1,2"
    single_weights = ["", "\n", None, "1,2", "1,2,3,junk", " 1 ,2e0,-3\r9"]
    single_weights += ["NaN,1,1", "Infinity,0,0", "\n1,2,3"]
    states = [("single", text, None, None) for text in single_weights] + [
        ("single", "0,1,0", "x", "y")
    ]
    cutoffs = ["7", "+7\n", "-1", "007", " 7", "7.0", "", None, "1234567890", "٧", "7 "]
    states += [("sweep", sweep_weights, cutoff, "1") for cutoff in cutoffs]
    mse_values = ["0", " 0.25 ", "NaN", "2", "-Infinity", "", None, "MSE = 0.1", "0.5,"]
    states += [("sweep", sweep_weights, "20", mse) for mse in mse_values]
    states += [
        ("sweep", "", "30", "1"),
        ("sweep", "1,2,3", "30", "1"),
        ("sweep", None, None, None),
    ]
    states += [("Single", "1,2,3", None, None), ("", sweep_weights, "1", "1")]
    return [(i - 3, *state) for i, state in enumerate(states)]


def _corrupt_vector(rng, vector):
    index = rng.randrange(len(vector))
    corrupted = [
        [*vector[:index], invalid, *vector[index + 1 :]]
        for invalid in (None, NAN, INF, -INF)
    ]
    return rng.choice([None, [], vector[:-1], [*vector, 1.0], *corrupted])


def _make_samples(rng):
    rows = []
    for sample_id in range(-50, 300):
        features = _random_features(rng)
        label = float(features[1] + features[3] - features[4] > 0)
        if rng.random() < 0.08:
            label = rng.choice([None, None, NAN, INF, 0.5, 1 - label])
        if rng.random() < 0.15:
            features = _corrupt_vector(rng, features)
        subject_id = rng.choice(
            [0, 0, None, rng.randrange(1, 40), rng.randrange(1, 40)]
        )
        site = rng.choice(["north", "north", "North", "north ", "", None, "站点"])
        observed_at = None if rng.random() < 0.1 else _time(rng)
        rows.append(
            (sample_id, subject_id, site, observed_at, _time(rng), features, label)
        )
    boundary_features = [1.0, 0.0, 15.0, -16.0, 0.0, -0.0, 0.0]
    rows += [
        (2**62 + label, 99, "torn", START_TIME, START_TIME, boundary_features, label)
        for label in (0, 1)
    ]
    rows += [
        (
            400,
            98,
            "north",
            START_TIME,
            START_TIME,
            [1.0, 2.0, NAN, 0.0, 0.0, 0.0, 0.0],
            3.0,
        )
    ]
    return (
        rows
        + rows[:25]
        + [(401, 0, "north", START_TIME, START_TIME, [1.0, 30.0, *[3.0] * 5], 1.0)]
        * 150
    )


def _make_label_reports(rng, samples):
    max_delay = timedelta(days=14)
    epsilon = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        -epsilon,
        max_delay,
        max_delay + epsilon,
        *[timedelta(days=2)] * 2,
    ]
    rows = []
    for report_id in range(250):
        sample_id, _, _, observed_at, *_ = rng.choice(samples)
        label = rng.choice([0.0, 1.0, 0.0, 1.0, None, NAN, 2.0])
        rows.append(
            (
                report_id,
                sample_id,
                (observed_at or START_TIME) + rng.choice(delays),
                label,
            )
        )
    return [*rows, *rows[:20], (999, 123456, START_TIME, 1.0)]


def _make_subject_profiles(rng):
    scores = [None, "NaN", "-Infinity", "1e999", *INVALID_NUMBERS, *EDGE_CASE_NUMBERS]
    return [
        (
            subject_id,
            rng.choice([None, rng.randrange(90)]),
            (
                rng.choice([None, NAN, INF])
                if subject_id % 7 == 3
                else _random_reading(rng)
            ),
            rng.choice([None, True, False]),
            scores[subject_id % len(scores)],
            rng.choice([None, 0, 1]),
        )
        for subject_id in range(30)
    ]


def _make_wide_samples(rng):
    rows = []
    for vector_id in range(-20, 80):
        category = rng.choice([-1, 0, 0, 7])
        features = [
            1.0,
            0.0,
            *(_random_reading(rng, 1) + (j % 9 == category + 1) for j in range(126)),
        ]
        label = (
            rng.choice([None, NAN, 0.5]) if rng.random() < 0.1 else float(category == 0)
        )
        if rng.random() < 0.15:
            features = _corrupt_vector(rng, features)
        rows.append(
            (vector_id, features, label, None if rng.random() < 0.1 else category)
        )
    return [*rows, *rows[:10], (500, [0.0] * 128, None, None)]


def _make_stored_models(rng):
    true_weights = [0.0, 1.0, 0.0, 1.0, -1.0, 0.0, 0.0]
    tiny_weights = [-(2.0**-24), 0.0, 0.0, 0.0, 0.0, 0.0, 2.0**-70]
    models = [
        (None, [0.0] * 7, START_TIME + timedelta(days=4)),
        (None, tiny_weights, EDGE_CASE_TIMES[0]),
        (None, [4000 * weight for weight in true_weights], EDGE_CASE_TIMES[1]),
        (None, [1.0] * 7, EDGE_CASE_TIMES[4]),
        (None, true_weights, EDGE_CASE_TIMES[4]),
        (None, true_weights, EDGE_CASE_TIMES[4]),
    ]
    latest_time = datetime(2025, 7, 1)
    invalid_weights = [
        None,
        [],
        true_weights[:6],
        [*true_weights, 1.0],
        *([x, *true_weights[1:]] for x in (None, NAN, INF)),
    ]
    models += [(None, weights, latest_time) for weights in invalid_weights]
    for cutoff in (0.0, 10.0, 10.0, 20.5, 45.0, NAN, INF):
        weights = [
            -min(45.0, cutoff),
            _random_reading(rng, 0.2),
            1.0,
            0.0,
            _random_reading(rng, 0.3),
            0.0,
            0.0,
        ]
        models.append((cutoff, weights, START_TIME))
    models += [(20.5, [NAN] * 7, latest_time), (30.0, None, latest_time)]
    wide_weights = [_random_reading(rng, 1) / 3 for _ in range(128)]
    models += [
        (None, wide_weights, START_TIME),
        (5.0, [NAN, *wide_weights[1:]], START_TIME),
    ]
    models += [(None, [None, *wide_weights[1:]], START_TIME)]
    return [(2**33 + i, *model) for i, model in enumerate(models)]


def _make_round_history(rng):
    rows = []
    for entry_id in range(200):
        run_id = rng.randrange(6)
        mse_values = (
            [1.0, None, NAN, 1.5, INF]
            if run_id == 0
            else [0.25, 0.25, 0.5, 1.0, None, NAN]
        )
        weights = rng.choice(
            [None, [None, NAN], [_random_reading(rng) for _ in range(7)]]
        )
        entry = (
            run_id,
            rng.randrange(8),
            rng.randint(1, 3),
            10,
            rng.choice(mse_values),
            weights,
        )
        rows.append((entry_id, *entry, _time(rng)))
    return rows + rows[:15]
