from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stintworks.llm import census
from stintworks.sources.shipping import ship_package

BATCHES, BUCKETS = 40, 90


@pytest.fixture(scope="module")
def keys():
    """Return low- and medium-frequency keys, the uint64 bounds, and a hot key covering a third of the rows."""
    rng = np.random.default_rng(3)
    random_keys = rng.integers(-(2**63), 2**63, 6000)
    return np.concatenate(
        [random_keys, rng.choice(random_keys[:300], 2000), [0, 0, -1], np.full(4000, 7)]
    )


@pytest.fixture
def tally():
    def count_keys(batch):
        keys, counts = np.unique(
            batch["key"].drop_null().to_numpy().view("u8"), return_counts=True
        )
        return SimpleNamespace(keys=keys, counts=counts)

    return count_keys


@pytest.fixture
def batched(spark, keys):
    """Assign keys to batches round-robin and add a final batch containing only a null key."""
    batch_ids = [*(np.arange(len(keys)) % BATCHES), BATCHES]
    return spark.createDataFrame(pa.table({"key": [*keys, None], "batch": batch_ids}))


@pytest.mark.parametrize("direct_buckets", [BUCKETS, 1], ids=["direct", "relayed"])
def test_every_batch_receives_corpus_counts(
    batched, keys, tally, direct_buckets, monkeypatch
):
    def build_totals_table(batch, batch_counts, totals):
        return pa.table(
            {"key": batch_counts.keys.view("i8"), "total": totals.astype("i8")}
        )

    def compute_totals(df):
        expected_keys = BUCKETS * census.KEYS_PER_BUCKET
        return census.with_corpus_counts(
            df, tally, build_totals_table, "key long, total long", expected_keys
        )

    monkeypatch.setattr(census, "DIRECT_BUCKETS", direct_buckets)
    actual = compute_totals(batched).collect()
    assert set(map(tuple, actual)) == set(Counter(keys.tolist()).items())
    assert len(actual) == len({(key, i % BATCHES) for i, key in enumerate(keys)})
    assert compute_totals(batched.limit(0)).collect() == []


def test_relays_reduce_rows_per_batch_to_sqrt_of_bucket_count(spark, batched, tally):
    ship_package(spark)
    assert (
        census._aggregate_counts_directly(batched, tally, BUCKETS).count()
        > 70 * BATCHES
    )
    assert (
        census._aggregate_counts_via_relays(batched, tally, BUCKETS).count()
        == 10 * BATCHES
    )
