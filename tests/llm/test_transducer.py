import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcheck.llm.transducer import Transducer

KEYS = st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff"]), max_size=5).map(
    b"".join
)


@settings(deadline=None)
@given(st.sets(KEYS.filter(len), max_size=40), st.lists(KEYS, max_size=20))
def test_ordinals_are_ranks_in_sorted_order(keys, extra_queries):
    keys = sorted(keys)
    queries = [b"skipped", *extra_queries, *keys]
    ordinals = Transducer.build(keys).ordinals(pa.array(queries, pa.binary())[1:])
    assert ordinals.tolist() == [
        keys.index(key) if key in keys else -1 for key in queries[1:]
    ]


@given(st.sets(KEYS.filter(len), min_size=1, max_size=40))
def test_builds_one_state_per_distinct_suffix_set(keys):
    prefixes = {key[:n] for key in keys for n in range(len(key) + 1)}
    suffix_sets = {
        frozenset(k[len(p) :] for k in keys if k.startswith(p)) for p in prefixes
    }
    assert len(Transducer.build(sorted(keys)).finals) == len(suffix_sets)


def test_handles_very_long_keys():
    keys = [b"a" * 20_000, b"a" * 20_000 + b"b"]
    assert Transducer.build(keys).ordinals(
        pa.array([keys[1], b"a" * 19_999])
    ).tolist() == [1, -1]


@pytest.mark.parametrize("keys", [[b"b", b"a"], [b"a", b"a"], [b""]])
def test_rejects_unsorted_duplicate_and_empty_keys(keys):
    with pytest.raises(ValueError, match="ascending"):
        Transducer.build(keys)
