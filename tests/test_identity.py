"""Test identity groups against a reference graph search. Contact details are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from feedbackmart.queries.reports import customer_identity_groups
from feedbackmart.schema import CUSTOMER_DIM
from feedbackmart.sources.scratch import ScratchSpace
from tests.support import customer, read_rows, values, write_tables


def brute_force_identity_groups(customers):
    neighbours = defaultdict(list)
    for row in customers:
        email = row["email"] or ""
        phone = row["phone_number"] or ""
        contacts = [phone] if re.fullmatch("[0-9]{10,}", phone) else []
        if "@" in email:
            contacts.append(email.strip(" ").lower())
        for contact in contacts:
            neighbours[contact].append(row["customer_id"])
            neighbours[row["customer_id"]].append(contact)
    result, visited = [], set()
    for root_id in sorted(row["customer_id"] for row in customers):
        members, stack = [], [root_id]
        while stack:
            node = stack.pop()
            if node not in visited:
                visited.add(node)
                stack += neighbours[node]
                members += [node] * isinstance(node, int)
        result += [(member, root_id, len(members)) for member in members]
    return sorted(result)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_identity_groups_match_reference_graph_search(
    spark, request, no_broadcast, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force_identity_groups(read_rows(data_dir, CUSTOMER_DIM))
    assert values(customer_identity_groups(spark, data_dir)) == expected


def test_long_chain_converges_in_few_iterations(spark, tmp_path, monkeypatch):
    ids = random.Random(0).sample(range(2000), 2000)
    chain = [
        customer(
            key,
            email=f"{index // 2}@x.example",
            phone_number=f"{(index + 1) // 2:010d}",
        )
        for index, key in enumerate(ids)
    ]
    keep, calls = ScratchSpace.keep, []
    monkeypatch.setattr(
        ScratchSpace, "keep", lambda self, df: calls.append(1) or keep(self, df)
    )
    groups_df = customer_identity_groups(
        spark, write_tables(tmp_path, {CUSTOMER_DIM: chain})
    )
    assert values(groups_df) == [(key, 0, 2000) for key in range(2000)]
    assert len(calls) < 50
