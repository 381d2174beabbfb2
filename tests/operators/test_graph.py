from tallyhouse.operators.graph import page_rank
from tests.support import plain_web
from tests.support.compare import assert_rows


def test_page_rank_with_sinks_self_loops_duplicates_and_unknown_nodes(
    spark, many_partitions
):
    nodes = ["a", "b", "c", "dead end", "alone", "a"]
    edges = [
        ("a", "b"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("c", "c"),
        ("b", "dead end"),
        ("a", "x"),
        ("x", "a"),
    ]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node string")
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    ranks = page_rank(nodes_df, edges_df, iterations=7)
    assert_rows(
        ranks, plain_web.reference_page_rank(set(nodes), set(edges), iterations=7)
    )


def test_page_rank_with_high_degree_node(spark, many_partitions):
    edges = {(0, node) for node in range(1, 2000)} | {
        (node, 0) for node in range(1, 2000, 2)
    }
    edges_df = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    ranks = page_rank(spark.range(2000).toDF("node"), edges_df, iterations=3)
    assert_rows(
        ranks, plain_web.reference_page_rank(set(range(2000)), edges, iterations=3)
    )
