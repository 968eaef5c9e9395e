import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from camtally.operators.components import connected_components
from camtally.operators.edits import find_single_edit_pairs
from tests.brute_force import is_one_edit_apart, find_connected_components
from tests.build import LARGEST, SMALLEST, table


def tangle():
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    return [*edges, *edges[:9], (SMALLEST, LARGEST), (LARGEST, 0), (-7, -7)]


GRAPHS = {
    "tangle": tangle(),
    "chain": list(pairwise(random.Random(4).sample(range(10**6), 600))),
    "hub": [(300, spoke) for spoke in range(600)],
}


def compute_components(spark, edges, **options):
    labels = connected_components(
        table(spark, "a long, b long", edges), "a", "b", **options
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels.collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return sorted(map(sorted, nodes_by_component.values()))


@pytest.mark.parametrize("edges_per_task", [100_000, 90])
@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_brute_force(spark, shape, edges_per_task):
    expected = sorted(map(sorted, find_connected_components(GRAPHS[shape])))
    assert (
        compute_components(spark, GRAPHS[shape], edges_per_task=edges_per_task)
        == expected
    )


def test_ignores_self_loops_and_null_endpoints(spark):
    assert compute_components(spark, [(1, 1), (2, None), (None, None)]) == []


def test_single_edit_pairs_yield_same_components_as_all_pairs_comparison(spark):
    rng = random.Random(5)
    texts = {
        "".join(rng.choices("ab \U0001f695", k=rng.randrange(8))) for _ in range(90)
    }
    for length in (63, 64, 65, 128, 5001):
        text = "".join(rng.choices("cdé", k=length))
        for position in (0, 62, 63, 64, length - 1, length):
            prefix, suffix = text[:position], text[position:]
            texts |= {
                text,
                f"{prefix}X{suffix}",
                f"{prefix}Y{suffix[1:]}",
                f"{prefix}ZZZ{suffix}",
            }
        texts |= {text[1:], text[:-1], f"Q{text[1:-1]}Q"}
    texts = sorted(texts)

    edges = find_single_edit_pairs(
        table(spark, "id long, text string", enumerate(texts)), "id", "text"
    )
    actual_pairs = [
        (texts[source], texts[target]) for source, target in edges.distinct().collect()
    ]
    assert all(is_one_edit_apart(*pair) for pair in actual_pairs)
    all_pairs = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    assert find_connected_components(actual_pairs) == find_connected_components(
        all_pairs
    )
