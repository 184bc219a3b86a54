"""Generate node pairs (columns `a` and `b`) from per-record arrays and find their shared items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, explode, expr, sort_array

from shelfmark.sources.scratch import materialize

TILE_SIZE = 128


def explode_pairs(
    df: DataFrame, array_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Explode `array_col`, an array of distinct values, into one row per pair with `a` < `b`.

    Use this only when the output consists of those pairs. Short arrays are exploded without a
    shuffle. Long arrays are split into square tiles and repartitioned first, so no single row or
    task has to generate all pairs of a very large array.
    """
    other_cols = [name for name in df.columns if name != array_col]
    size = array_size(array_col)
    short_arrays = df.filter(size.between(2, tile_size)).selectExpr(
        *other_cols, f"{array_col} AS lefts", f"{array_col} AS rights"
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    offsets = (
        df.filter(size > tile_size)
        .withColumn(array_col, sort_array(array_col))
        .selectExpr(
            *other_cols,
            array_col,
            f"explode(sequence(1, size({array_col}), {tile_size})) AS start",
        )
    )
    tiles = (
        offsets.selectExpr(
            "*", f"explode(sequence(start, size({array_col}), {tile_size})) AS other"
        )
        .selectExpr(
            *other_cols,
            f"slice({array_col}, start, {tile_size}) AS lefts",
            f"slice({array_col}, other, {tile_size}) AS rights",
        )
        .repartition(num_partitions, expr("lefts[0]"), expr("rights[0]"), *other_cols)
    )
    return (
        short_arrays.unionByName(tiles)
        .withColumn("a", explode("lefts"))
        .withColumn("b", explode("rights"))
        .filter("a < b")
        .select("a", "b", *other_cols)
    )


def join_node_attributes(
    pairs: DataFrame, nodes: DataFrame, b_first: bool = False
) -> DataFrame:
    """Join the columns of each `node` to both `a` and `b`, as `<column>_a` and `<column>_b`.

    The columns of the endpoint joined first are shuffled with every pair in the second join.
    """
    for endpoint in ("b", "a") if b_first else ("a", "b"):
        col_names = [
            endpoint if name == "node" else f"{name}_{endpoint}"
            for name in nodes.columns
        ]
        pairs = pairs.join(nodes.toDF(*col_names), endpoint)
    return pairs


def find_shared_items(
    pairs: DataFrame, lists: DataFrame, carry_up_to: int = 0
) -> DataFrame:
    """Return an (a, b, item) row for each item in the distinct `items` of both nodes of a pair.

    Items of the shorter list are looked up in the longer one, so a very large list is never
    replicated across all of its node's pairs.

    This shuffles one row per pair and item. When both lists have at most `carry_up_to` items, the
    list of `b` is instead shuffled as an array in the pair's row. This is cheaper for small item
    types, such as numbers.
    """
    short_list_sql = f"IF(size(items) <= {carry_up_to}, items, NULL) AS items"
    nodes = lists.selectExpr("node", "size(items) AS length", short_list_sql).filter(
        "length > 0"
    )
    pair_items = join_node_attributes(pairs, nodes, b_first=carry_up_to > 0).selectExpr(
        "a",
        "b",
        "IF(length_a < length_b, a, b) AS node",
        "IF(length_a < length_b, b, a) AS other",
        "items_a IS NOT NULL AND items_b IS NOT NULL AS settled",
        "coalesce(array_intersect(items_a, items_b), items_a, items_b) AS items",
    )
    if not carry_up_to:
        return _match_other_node_items(
            pair_items.drop("items").join(lists, "node"), lists
        )

    # `items` is the intersection of two short lists, the only short list, or null if both are long.
    pair_items = materialize(
        pair_items.filter("array_size(items) IS DISTINCT FROM 0"), "sides"
    )
    long_lists = lists.select("node", "items").filter(F.size("items") > carry_up_to)
    one_long = pair_items.filter("NOT settled AND items IS NOT NULL")
    both_long = (
        pair_items.filter("items IS NULL").drop("items").join(long_lists, "node")
    )
    short_matches = pair_items.filter("settled").selectExpr(
        "a", "b", "explode(array_compact(items)) AS item"
    )
    return short_matches.union(
        _match_other_node_items(one_long.unionByName(both_long), long_lists)
    )


def _match_other_node_items(pair_items: DataFrame, lists: DataFrame) -> DataFrame:
    """Return (a, b, item) for each of a pair's `items` that is also in the `other` node's list."""
    probes = pair_items.selectExpr("a", "b", "other", "explode(items) AS item")
    node_items = lists.selectExpr("node AS other", "explode(items) AS item")
    return probes.join(node_items, ["other", "item"], "left_semi").select(
        "a", "b", "item"
    )
