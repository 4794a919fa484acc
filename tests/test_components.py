from namelink.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1001, 1000), (1000, 1000)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
