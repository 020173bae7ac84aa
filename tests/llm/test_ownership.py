import random
from collections import Counter

import numpy as np
import pyarrow as pa

from feedbackmart.llm import ownership
from feedbackmart.llm.ownership import count_exclusive_hashes
from tests.support import values


def test_counts_distinct_hashes_exclusive_to_each_owner(spark, monkeypatch):
    monkeypatch.setattr(ownership, "_BUCKET_HASHES", 100)
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(1000)]
    pairs = [(rng.choice(hashes), rng.randrange(1, 30)) for _ in range(1500)]
    pairs += pairs[:500] * 2 + [(hashes[0], owner) for owner in range(1, 40)]
    df = spark.createDataFrame(
        pa.table(list(zip(*pairs)), ["hash", "owner"])
    ).repartition(5)

    def extract_hashes_and_owners(batch):
        return batch["hash"].to_numpy().view(np.uint64), batch["owner"].to_numpy()

    owner_counts = Counter(value for value, _ in set(pairs))
    expected = Counter(owner for value, owner in set(pairs) if owner_counts[value] == 1)
    counts = count_exclusive_hashes(df, extract_hashes_and_owners, len(hashes))
    assert dict(values(counts.filter("private != 0"))) == expected
