"""Connected components against a plain walk over made-up links."""

import random

from sparkbars.llm.components import connected_components


def walked(links: list[tuple[int, int]]) -> set[tuple[int, int]]:
    smallest = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(smallest[a], smallest[b])
            changed |= smallest[a] != least or smallest[b] != least
            smallest[a] = smallest[b] = least
    return set(smallest.items())


def test_components_of_chains_stars_and_chance_links(spark):
    chance = random.Random(5)
    links = [(node, node + 1) for node in range(100, 140)] + [(200, node) for node in range(201, 230)] + [(300, 301), (301, 300)]
    links += [(chance.randrange(1000, 1100), chance.randrange(1000, 1100)) for _ in range(60)]
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row["doc_id"] for row in found})
    assert {tuple(row) for row in found} == walked(links)


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
