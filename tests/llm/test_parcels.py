"""Tests for record packing and multi-stage shuffle routing with bounded fan-out."""

from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    HashRouter,
    pack,
    to_packed_array,
    iter_batch_rows,
    unpack,
)

NUMBERS = st.integers(-300, 300) | st.integers(-(2**61), 2**61)


@settings(deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS), max_size=50))
def test_pack_unpack_round_trip(records):
    rows = np.array(records, dtype=np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(to_packed_array([pack(*rows)])[0]), rows)


def test_pack_uses_minimum_byte_width_for_value_range():
    packed = pack(
        np.full(3, 2**40), 2**40 + np.array([0, 7, 255]), np.array([-1, 0, 255])
    )
    assert list(map(len, packed["planes"])) == [0, 1, 2]


@pytest.mark.parametrize(
    ("destinations", "relays"), [(1, 0), (4, 0), (5, 1), (16, 1), (17, 2)]
)
def test_shuffle_stages_grow_logarithmically_with_destinations(destinations, relays):
    assert HashRouter(destinations, 4, itemgetter(0), ascending=0).relays == relays


def test_routes_each_record_exactly_once_within_fan_out_limit(spark):
    router = HashRouter(50, 4, itemgetter(0), ascending=1)
    record_ids = np.arange(6_000)
    records = np.array([np.where(record_ids % 3, record_ids, 7), record_ids])
    batches = [
        router.send(partition) for partition in np.array_split(records, 10, axis=1)
    ]
    assert max(map(len, batches)) <= router.fan_out

    shuffled = router.relayed(
        spark.createDataFrame(pa.Table.from_batches(batches), SHUFFLE_BLOCK_SCHEMA)
    ).toArrow()
    unpacked = []
    for block in iter_batch_rows(shuffled.to_batches()):
        unpacked.append(router.opened(block))
        assert set(router.destination_of(unpacked[-1][0])) == {block["address"].as_py()}
    actual = np.hstack(unpacked)
    assert np.array_equal(actual[:, np.argsort(actual[1])], records)
