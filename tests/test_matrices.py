from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cutline.functions import batches, matrices
from tests import by_hand

# Values whose sums depend on the order of addition, or fall exactly on the decision threshold.
EDGE_CASE_FLOATS = st.sampled_from(
    [0.0, 1.0, -1.0, 0.1, 1e16, -1e16, 2.0**-24, -(2.0**-24), 1e308, -1e308]
)
MATRIX_ELEMENTS = st.one_of(EDGE_CASE_FLOATS, EDGE_CASE_FLOATS, st.floats())


@settings(max_examples=500, deadline=None, database=None)
@given(st.data(), st.integers(1, 5), st.integers(1, 9), st.integers(0, 6))
def test_predictions_match_left_to_right_summation(data, num_models, dim, num_samples):
    weights = data.draw(arrays(np.float64, (num_models, dim), elements=MATRIX_ELEMENTS))
    features = data.draw(
        arrays(np.float64, (dim, num_samples), elements=MATRIX_ELEMENTS)
    )
    expected = [
        [by_hand.prediction(w, x) for x in features.T.tolist()]
        for w in weights.tolist()
    ]
    assert matrices.predictions(weights, features).tolist() == expected


def test_to_matrix_handles_sliced_array():
    vectors = pa.array([[0, 0], [1, 2], [3, 4]], pa.list_(pa.float32()))[1:]
    assert matrices.to_matrix(vectors, 2).tolist() == [[1, 3], [2, 4]]


@pytest.mark.parametrize(
    "vectors", [[[1.0], [2.0, 3.0, 4.0]], [[1.0, None]], [[1.0, 2.0], None]]
)
def test_to_matrix_rejects_nulls_and_wrong_length_vectors(vectors):
    with pytest.raises(ValueError, match="2 non-null features"):
        matrices.to_matrix(pa.array(vectors), 2)


@pytest.mark.parametrize(
    "hold_back, read_before_each", [(False, [1, 2, 3]), (True, [3, 3, 3])]
)
def test_emit_results_buffers_only_when_requested(hold_back, read_before_each):
    consumed = []

    def generate_results():
        for value in range(3):
            consumed.append(value)
            yield value

    emitted = [
        (result, len(consumed))
        for result in batches.emit_results(generate_results(), hold_back)
    ]
    assert emitted == list(enumerate(read_before_each))


@pytest.mark.parametrize(
    "master, setting, expected",
    [
        ("yarn", None, False),
        ("yarn", "true", True),
        ("local[4]", None, True),
        ("local[4]", "false", False),
    ],
)
def test_output_is_buffered_only_in_local_mode_unless_overridden(
    master, setting, expected
):
    conf = {} if setting is None else {batches.BUFFER_OUTPUT: setting}
    session = SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=conf)
    assert batches.is_output_buffered(session) == expected
