import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanhouse.llm.varints import (
    delta_decode,
    pack,
    delta_encode,
    unpack,
    zigzag_decode,
    zigzag_encode,
)

BOUNDARY_VALUES = [
    sign * (1 << bits) + offset
    for sign in (1, -1)
    for bits in range(6, 63, 7)
    for offset in (-1, 0)
]
LONGS = st.integers(-(1 << 63), (1 << 63) - 1) | st.sampled_from(
    [0, -(1 << 63), (1 << 63) - 1, *BOUNDARY_VALUES]
)
CELLS = st.lists(
    st.lists(st.tuples(LONGS, LONGS), min_size=1, max_size=5), min_size=1, max_size=4
)


def table_of(cells: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([row for cell in cells for row in cell], np.int64).T, np.array(
        list(map(len, cells))
    )


def test_pack_uses_column_major_order_and_one_byte_for_small_values():
    columns = np.array([[0, 127, 128], [5, 300, 6]], np.uint64)
    assert pack(columns, np.array([2, 1])).to_pylist() == [
        b"\x00\x7f\x05\x82\x2c",
        b"\x81\x00\x06",
    ]


def test_pack_returns_no_cells_for_empty_input():
    assert len(pack(np.empty((2, 0), np.uint64), np.empty(0, np.int64))) == 0


@settings(deadline=None)
@given(CELLS, CELLS)
def test_unpack_decodes_cells_concatenated_from_multiple_tables(first, second):
    packed = [
        pack(zigzag_encode(columns), sizes)
        for columns, sizes in map(table_of, (first, second))
    ]
    columns, sizes = table_of(first[1:] + second)
    assert (
        zigzag_decode(unpack(pa.concat_arrays(packed)[1:], sizes)).tolist()
        == columns.tolist()
    )


@settings(deadline=None)
@given(CELLS)
def test_delta_encoding_round_trips_unsorted_values(cells):
    columns, sizes = table_of(cells)
    column = zigzag_encode(columns[0])
    assert delta_decode(delta_encode(column, sizes), sizes).tolist() == column.tolist()
