"""Test connected components and the two jobs that use them against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from starmart.operators.components import connected_components, link_by_shared_value
from starmart.plans.operations.queries import operator_pools
from starmart.plans.quality.queries import supplier_duplicate_groups
from tests.support import (
    collect_multiset,
    create_dataframe,
    parametrize_queries,
    read_table,
    collect_tuples,
    write_folder,
)


def find_connected_components(nodes, edges) -> dict[str, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(component) for node, component in components.items()}


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[prefix_len + 1 :] in (shorter[prefix_len:], shorter[prefix_len + 1 :])


def expected_duplicates(folder: str) -> list[tuple]:
    suppliers = read_table(folder, "dim_suppliers")
    edges = (
        (a["supplier_id"], b["supplier_id"])
        for a, b in combinations(suppliers, 2)
        if a["zone"] == b["zone"]
        and within_one_edit(a["supplier_name"].lower(), b["supplier_name"].lower())
    )
    groups = find_connected_components((row["supplier_id"] for row in suppliers), edges)
    return [(node, min(group), len(group)) for node, group in groups.items()]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [
        tuple(f"n{node_id}" for node_id in rng.sample(range(400), 2))
        for _ in range(220)
    ]
    edges += [(right, left) for left, right in edges[::7]]

    actual = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(
            create_dataframe(spark, edges, "source string, target string")
        )
    ):
        actual[component].add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert Counter(map(frozenset, actual.values())) == Counter(set(expected.values()))


def test_link_by_shared_value_builds_star_instead_of_all_pairs(spark):
    node_values_df = create_dataframe(
        spark, [(n, "common") for n in range(500)] + [(7, "own")], "n int, has string"
    )
    assert collect_multiset(
        link_by_shared_value(node_values_df, "n", "has")
    ) == collect_multiset((n, 0) for n in range(1, 500))


def test_duplicate_groups_match_brute_force_edit_distance(spark, tmp_path):
    # Synthetic names: random strings, plus successive copies that each add up to two typos.
    rng, alphabet = random.Random(0), "abAB:1é😀İ"
    names = ["", "a", "ab", "ba", "x" * 2_500, "x" * 2_501, "x" * 2_503]
    for _ in range(90):
        name = "".join(
            rng.choices(alphabet, k=rng.choice([2, 3, 4, 8, 9, 10, 16, 17, 40, 700]))
        )
        for _ in range(3):
            names.append(name)
            for _ in range(rng.choice([1, 1, 2])):
                pos = rng.choice([0, len(name), rng.randint(0, len(name))])
                name = (
                    name[:pos]
                    + rng.choice(["", *alphabet[:3]])
                    + name[pos + rng.randint(0, 1) :]
                )
    suppliers = [
        (f"FR{n}", name, "Pots", rng.choice(["z"] * 9 + ["Z"]))
        for n, name in enumerate(names)
    ]
    folder = write_folder(tmp_path, dim_suppliers=suppliers)
    assert collect_multiset(
        supplier_duplicate_groups(spark, folder)
    ) == collect_multiset(expected_duplicates(folder))


@parametrize_queries(supplier_duplicate_groups, on=["medium"])
def test_duplicate_groups_on_sample_suppliers(folder, result):
    assert collect_multiset(result) == collect_multiset(expected_duplicates(folder))


@parametrize_queries(operator_pools)
def test_operator_pools(folder, result):
    operators = {row["operator_id"] for row in read_table(folder, "dim_operators")}
    visit_counts = Counter(
        (row["customer_id"], row["operator_id"])
        for row in read_table(folder, "fact_requests")
        if row["status"] != "annullata" and row["operator_id"] in operators
    )
    operators_by_customer = defaultdict(set)
    for (customer, operator), count in visit_counts.items():
        if count >= 3:
            operators_by_customer[customer].add(operator)

    edges = (
        pair
        for operator_ids in operators_by_customer.values()
        for pair in combinations(operator_ids, 2)
    )
    expected = [
        (
            operator,
            min(pool),
            len(pool),
            sum(
                bool(pool & operator_ids)
                for operator_ids in operators_by_customer.values()
            ),
        )
        for operator, pool in find_connected_components(operators, edges).items()
    ]
    assert collect_multiset(result) == collect_multiset(expected)
