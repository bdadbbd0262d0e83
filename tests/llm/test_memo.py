import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from salescope.llm.memo import BatchMemoizer

VALUES = st.sampled_from([b"", b"a", b"b", b"\x00", b"ab", b"ba", b"long" * 20])


@given(st.lists(st.lists(VALUES)), st.integers(0, 8))
def test_results_are_independent_of_cache_state(batches, capacity):
    memoizer = BatchMemoizer(lambda value: value[::-1] * 2, capacity)
    for batch in batches:
        assert memoizer(pa.array(batch, pa.binary())).to_pylist() == [
            v[::-1] * 2 for v in batch
        ]


def test_recomputes_only_oversized_and_lru_evicted_values():
    computed, long_value = [], b"long" * 20
    memoizer = BatchMemoizer(lambda value: computed.append(value) or value, capacity=2)
    for batch in (
        [b"a", b"b", b"a", long_value],
        [b"a", b"c"],
        [b"c", b"a", b"b", long_value],
    ):
        memoizer(pa.array(batch))
    assert computed == [b"a", b"b", long_value, b"c", b"b", long_value]
