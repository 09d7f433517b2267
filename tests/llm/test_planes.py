import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from paymart.llm.planes import pack_planes, unpack_planes

TYPES = ["bool", "int8", "uint16", "int32", "int64", "uint64", "float32", "float64"]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(0, 20).flatmap(
        lambda length: st.fixed_dictionaries(
            {name: arrays(name, length) for name in TYPES}
        )
    )
)
def test_numeric_columns_round_trip_bit_for_bit(columns):
    unpacked = unpack_planes(pack_planes(pa.table(columns)))
    assert unpacked.schema == pa.table(columns).schema
    assert all(
        unpacked[name].to_numpy().tobytes() == values.tobytes()
        for name, values in columns.items()
    )


def test_byte_plane_boundary_values_round_trip():
    for bits in (0, 8, 16, 24, 32):
        for max_value in (2**bits - 1, 2**bits):
            table = pa.table({"n": [0, max_value, max(max_value - 1, 0)]})
            assert unpack_planes(pack_planes(table)) == table


def test_sparse_outliers_do_not_inflate_packed_size():
    values = np.random.default_rng(0).integers(256, size=10_000, dtype=np.uint64)
    values[::100] = 2**64 - 1
    assert len(pack_planes(pa.table({"n": values}))) < 1.2 * len(values)
