from pitwall.operators import components
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


def test_converges_in_few_iterations_on_chain_star_and_isolated_nodes(
    spark, monkeypatch
):
    chain = range(-300, 700)
    spokes = range(1001, 1500)
    isolated_nodes = [5000, 2**62]
    edges = (
        [(node + 1, node) for node in chain[:-1]]
        + [(2000, node) for node in spokes] * 2
        + [(5000, 5000)]
    )
    seeds = []
    original_representatives = components._representatives

    def representatives_spy(edges, seed):
        seeds.append(seed)
        return original_representatives(edges, seed)

    monkeypatch.setattr(components, "_representatives", representatives_spy)
    components_df = components.connected_components(
        create_df(spark, "id BIGINT", zip([*chain, *spokes, 2000, *isolated_nodes])),
        create_df(spark, "a BIGINT, b BIGINT", edges),
    )

    expected = [(node, -300, 1000) for node in chain] + [
        (node, 1001, 500) for node in (*spokes, 2000)
    ]
    assert_same_rows(
        components_df, expected + [(node, node, 1) for node in isolated_nodes]
    )
    assert len(seeds) <= 20


def test_nodes_without_edges_form_singleton_components(spark):
    components_df = components.connected_components(
        create_df(spark, "id BIGINT", [(4,)]),
        create_df(spark, "a BIGINT, b BIGINT", []),
    )
    assert_same_rows(components_df, [(4, 4, 1)])
