import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from xxhash import xxh64_intdigest

from homeledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from homeledger.llm.trie import find_hamming_edges
from tests.compare import table, collect_tuples
from tests.graphs import components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ORIGINAL = generate_text(0, 1_500)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, generate_text(n)) for n in range(1, 30)),
]
ROWS += [(200 + n, f"{ORIGINAL} {generate_text(n, n)}") for n in range(25)]
ROWS += [(300 + n, generate_text(5).upper().replace("Ä", "ä")) for n in range(60)]
ROWS += [
    (None, generate_text(6)),
    *[(None, generate_text(77))] * 2,
    *[(400, generate_text(78))] * 2,
    (400, generate_text(79)),
]
ROWS += [(500, generate_text(80, 70_000))]


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def expected():
    """Return (doc_id, fingerprint, component, minimum doc_id) per row by comparing all pairs."""
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    component_map = components(
        (a, b)
        for a, b in product({*fingerprints}, repeat=2)
        if (a ^ b).bit_count() <= 2
    )
    assignments = [
        (row[0], value, component_map[value])
        for row, value in zip(ROWS, fingerprints, strict=True)
    ]
    min_ids = {
        component: doc_id
        for doc_id, _, component in sorted(
            (row for row in assignments if row[0] is not None)
        )[::-1]
    }
    assert len(set(component_map.values())) < len(
        component_map
    ), "some different fingerprints must link"
    return [(*row, min_ids.get(row[2])) for row in assignments]


def test_near_duplicate_groups_match_brute_force(spark, expected):
    actual = collect_tuples(
        near_duplicate_groups(with_conflicting_columns(documents(spark, ROWS)))
    )
    assert Counter(actual) == Counter(
        (doc_id, f"{value:016x}", min_id) for doc_id, value, _, min_id in expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark, expected):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    min_ids = {component: min_id for *_, component, min_id in expected}
    rows = collect_tuples(deduplicated_df)
    assert Counter(row[0] for row in rows) == Counter(min_ids.values())
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(
        collect_tuples(docs)
    )


@pytest.mark.parametrize(
    ("budget", "subtree_leaves"), [(0, 9_999), (2, 9_999), (2, 150), (4, 400)]
)
def test_trie_components_match_brute_force_at_any_subtree_size(
    spark, budget, subtree_leaves
):
    rng = random.Random(budget)
    values = {rng.getrandbits(64) for _ in range(300)} | {
        0,
        2**63,
        2**64 - 1,
        2**63 - 1,
    }
    values |= {0xA << 60 | rng.getrandbits(14) << 46 for _ in range(600)}
    for value in rng.choices(sorted(values), k=700):
        values.add(
            value ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_values = [(value + 2**63) % 2**64 - 2**63 for value in values]
    expected_edges = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= budget
    ]
    leaves_df = table(spark, [(value,) for value in signed_values], "value long")
    assert components(
        collect_tuples(find_hamming_edges(leaves_df, budget, subtree_leaves))
    ) == components(expected_edges)
