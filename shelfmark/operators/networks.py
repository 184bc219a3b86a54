"""Citation, co-authorship and country networks built from the works base table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    asc_nulls_first,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    first,
    flatten,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from shelfmark.functions.nested import decode
from shelfmark.operators import graph
from shelfmark.operators.pairs import (
    TILE_SIZE,
    explode_pairs,
    find_shared_items,
    join_node_attributes,
)
from shelfmark.operators.skew import DistributedRanker
from shelfmark.operators.works import (
    CitationGraph,
    author_ids,
    current_works,
    distinct_items,
    referenced_work_ids,
    flatten_items,
)
from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.scratch import materialize

# External identifier types used to match duplicate records of the same paper.
_IDENTIFIER_KINDS = ("doi", "mag", "pmid", "pmcid")

# Citation count and reference list length above which repeated pairs could cause skew by
# overloading a single task.
_POPULAR_WORK_THRESHOLD = 100
_LARGE_LIST_THRESHOLD = 1000

# Approximate number of works excluded from a reference list that share one copy of it for lookups.
_WORKS_PER_BATCH = 32


def coauthor_edges(works: DataFrame) -> DataFrame:
    """Build co-authorship edges. A work with n authors adds 1/(n-1) to each pair's weight."""
    teams = materialize(
        current_works(works, "publication_year", authors=author_ids()), "teams"
    )
    weighted_teams = teams.selectExpr(
        "*", "1 / greatest(size(authors) - 1, 1) AS share"
    )
    return (
        explode_pairs(weighted_teams, "authors")
        .groupBy(col("a").alias("author_a"), col("b").alias("author_b"))
        .agg(
            count("*").alias("joint_works"),
            F.sum("share").alias("weight"),
            F.min("publication_year").alias("first_year"),
            F.max("publication_year").alias("last_year"),
        )
    )


def country_collaboration(works: DataFrame) -> DataFrame:
    """Return pairs of countries that share works, with their cosine similarity as `strength`."""
    authorships = decode("authorships", [{"countries": [str]}])
    countries = distinct_items(flatten_items(authorships["countries"]))
    # A few country sets cover most works, so generate pairs once per distinct set.
    set_counts = (
        current_works(works, countries=sort_array(countries))
        .groupBy("countries")
        .count()
    )
    set_counts = materialize(set_counts, "country_sets")
    pairs = (
        explode_pairs(set_counts, "countries")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("joint"))
    )
    exploded = set_counts.select(explode("countries").alias("node"), "count")
    totals = exploded.groupBy("node").agg(F.sum("count").alias("total"))
    return join_node_attributes(pairs, totals).selectExpr(
        "a AS country_a",
        "b AS country_b",
        "joint AS joint_works",
        "joint / sqrt(double(total_a) * total_b) AS strength",
    )


def cocitation_pairs(works: DataFrame) -> DataFrame:
    """Return pairs of works co-cited at least twice, with their cosine similarity.

    Most pairs in a long reference list occur nowhere else. Prefix filtering prunes them by
    excluding each work from the longest list that cites it (`withheld`). Works with two common
    citers still co-occur in the shorter list. The only co-citation this can miss is in the shorter
    of their two `withheld` lists, and one lookup checks for it, so the result is exact.

    List items are numeric and include all lookup keys, so the count and the lookup share one
    shuffle of the candidate pairs. Work ids are joined back only for qualifying pairs.
    """
    edges = CitationGraph(works).citations("number AS list", "size(listed) AS length")
    citations = materialize(edges.drop("citing"), "citations")
    totals = citations.groupBy("cited").agg(
        count("*").alias("total"), F.max(struct("length", "list")).alias("withheld")
    )
    indexed = totals.filter("total >= 2").withColumn(
        "node", monotonically_increasing_id()
    )
    flagged = indexed.withColumn("popular", col("total") > _POPULAR_WORK_THRESHOLD)
    cited_works = materialize(flagged, "cited_works")
    references = citations.join(cited_works, "cited").select(
        "list", "node", "withheld", "popular"
    )
    ref_lists = materialize(_reference_lists(references), "lists")
    # An unbatched work can have any number of co-cited works, so shuffle one row per pair.
    candidates = (
        explode_pairs(ref_lists.select("together"), "together")
        .filter("a.batch IS NULL")
        .selectExpr("a.list", "a.node AS a", "b.node AS b", "b.popular AS hot")
    )
    members = ref_lists.filter("unbatched").selectExpr("list", "explode(held) AS b")
    cocited = (
        _cocitations(candidates, members)
        .filter("cocitations >= 2")
        .union(_batched_cocitations(ref_lists))
    )
    return join_node_attributes(
        cocited, cited_works.select("node", "cited", "total")
    ).selectExpr(
        "least(cited_a, cited_b) AS work_a",
        "greatest(cited_a, cited_b) AS work_b",
        "cocitations",
        "cocitations / sqrt(double(total_a) * total_b) AS similarity",
    )


def _reference_lists(references: DataFrame) -> DataFrame:
    """Collect each list's works (`held`), retained works (`together`) and excluded `batches`.

    `together` is sorted so that the first work of any pair, `a`, has the shorter `withheld` list.
    `unbatched` is true if an excluded work has no batch because it is popular or the list is large.
    """
    is_retained = col("list") != col("withheld.list")
    is_batched = ~col("popular") & (col("withheld.length") <= _LARGE_LIST_THRESHOLD)
    batch_id = when(
        is_batched, col("node") % ceil(col("withheld.length") / _WORKS_PER_BATCH)
    )
    item = struct(
        "withheld.length", "withheld.list", "node", "popular", batch_id.alias("batch")
    )
    # Each group is a subset of one record's reference list. Its rows come from many tasks, so
    # map-side aggregation would only increase the shuffle size.
    return (
        references.repartition("list")
        .groupBy("list")
        .agg(
            collect_list("node").alias("held"),
            sort_array(collect_list(when(is_retained, item))).alias("together"),
            collect_set(when(~is_retained, batch_id)).alias("batches"),
            bool_or(~is_retained & ~is_batched).alias("unbatched"),
        )
    )


def _batched_cocitations(ref_lists: DataFrame) -> DataFrame:
    """Return pairs (a, b) with at least two `cocitations`, where `a` is a batched work.

    A batched work is in few lists, none of them large, so its co-cited works fit in one row. Each
    list emits the works after `a` as an array, which costs one number per pair instead of a row.
    """
    suffixes = (
        ref_lists.withColumn("nodes", col("together.node"))
        .selectExpr("nodes", "posexplode(together) AS (place, a)")
        .filter("a.batch IS NOT NULL AND place + 1 < size(nodes)")
        .selectExpr(
            "a.list",
            "a.batch",
            "a.node",
            "slice(nodes, place + 2, size(nodes)) AS tail",
        )
    )
    # Similar suffixes compress very well, so partitions must not be coalesced by shuffle size.
    candidates = (
        suffixes.repartition(
            get_shuffle_partitions(ref_lists.sparkSession), "list", "batch"
        )
        .groupBy("list", "batch", "node")
        .agg(flatten(collect_list("tail")).alias("met"))
        .join(
            ref_lists.selectExpr("list", "explode(batches) AS batch", "held"),
            ["list", "batch"],
        )
    )
    # One element per co-citation. Spark sorts faster when it knows the array has no nulls.
    cocited_nodes = sort_array(
        array_compact(concat("met", array_intersect("met", "held")))
    )
    # Keep the last element and length of each run of two or more. Arrays are never empty, and
    # posexplode_outer skips the emptiness check, which would evaluate `cocited_nodes` again.
    return (
        candidates.withColumn("partners", cocited_nodes)
        .selectExpr("node AS a", "partners", "posexplode_outer(partners) AS (place, b)")
        .filter(
            "b = get(partners, place - 1) AND b IS DISTINCT FROM get(partners, place + 1)"
        )
        .selectExpr("a", "b", "place + 2 - array_position(partners, b) AS cocitations")
    )


def _cocitations(met: DataFrame, held: DataFrame) -> DataFrame:
    """Count rows per pair (a, b) in `met`, adding one if `held` has `b` in the pair's `list`.

    An aggregation and a join would each shuffle every pair. Instead, sort the union of both inputs
    so each `held` row (null `a`) directly precedes the pairs it increments. Only `hot` pairs are
    pre-aggregated, so that window partitions do not grow with a popular work's citation count.
    """
    pair_cols = ("list", "a", "b")
    hot_counts = met.filter("hot").groupBy(*pair_cols).count()
    cold_pairs = met.filter("NOT hot").select(*pair_cols, lit(1).alias("count"))
    combined = hot_counts.union(cold_pairs).unionByName(held, allowMissingColumns=True)
    lookup_window = Window.partitionBy("b", "list").orderBy(asc_nulls_first("a"))
    pair_window = lookup_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_in_list = first("a").over(lookup_window).isNull()
    pair_counts = combined.select(
        "a",
        "b",
        (F.sum("count").over(pair_window) + is_in_list.cast("long")).alias(
            "cocitations"
        ),
        lag("a").over(lookup_window).alias("previous"),
    )
    return pair_counts.filter("a IS DISTINCT FROM previous").drop("previous")


def work_disruption(works: DataFrame) -> DataFrame:
    """Compute the disruption index of each work that has both references and citations.

    The index ranges from -1 (every citing work shares a reference with it) to 1 (none does).
    Reference lists are compared by numeric id. Work ids are restored only with the totals.
    """
    edges = CitationGraph(works).citations(
        "number AS a", cited_columns=["number AS b", "size(listed) > 0 AS lists_any"]
    )
    citations = materialize(edges.drop("citing"), "citations")
    # Each group is a subset of one record's reference list.
    ref_lists = citations.groupBy(col("a").alias("node")).agg(
        collect_list("b").alias("items")
    )
    ref_lists = materialize(ref_lists, "lists")
    eligible = citations.filter("lists_any")
    shared_refs = find_shared_items(
        eligible.select("a", "b"), ref_lists, carry_up_to=TILE_SIZE
    )
    overlap_counts = shared_refs.groupBy("b").agg(count_distinct("a").alias("sharing"))
    return (
        eligible.groupBy("b", "cited")
        .agg(count("*").alias("citers"))
        .join(ref_lists.selectExpr("node AS b"), "b", "left_semi")
        .join(overlap_counts, "b", "left")
        .fillna(0, "sharing")
        .selectExpr(
            "cited AS work_id",
            "citers - sharing AS citers_alone",
            "sharing AS citers_with_references",
            "(citers - 2 * sharing) / citers AS disruption",
        )
    )


def cited_by_records(works: DataFrame) -> DataFrame:
    """Return each work's sorted citing work ids and its yearly citation counts, newest first.

    Each row holds all citing ids, so row size grows with the citation count. Ids are collected per
    year across tasks, and only the resulting arrays are merged in a single task. Use
    `cited_by_pages` if a work may have millions of citations.
    """
    citation_graph = CitationGraph(works, "publication_year")
    yearly_citations = (
        citation_graph.mentions("publication_year AS year")
        .groupBy(col("cited").alias("work_id"), "year")
        .agg(count("*").alias("cited_by_count"), collect_list("citing").alias("citing"))
    )
    records = yearly_citations.groupBy("work_id").agg(
        expr("sum(cited_by_count) AS total"),
        expr("flatten(collect_list(citing)) AS citing"),
        expr("collect_list(nvl2(year, struct(year, cited_by_count), NULL)) AS years"),
    )
    return citation_graph.works.join(records, "work_id", "left").selectExpr(
        "work_id",
        "coalesce(total, 0) AS citation_count",
        "sort_array(coalesce(citing, array())) AS citing_works",
        "sort_array(coalesce(years, array()), false) AS counts_by_year",
    )


def cited_by_pages(works: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Paginate each cited work's citing ids into rows of at most `page_size`, starting at page 0.

    Ids are sorted within a page. No task has to hold all citing ids of a work.
    """
    citations = materialize(CitationGraph(works).citations(), "citations")
    ranked = DistributedRanker(
        citations.withColumn("draw", xxhash64("citing")), "cited", "draw"
    ).rows
    return ranked.groupBy(
        expr("cited AS work_id"), expr(f"rank DIV {page_size} AS page")
    ).agg(sort_array(collect_list("citing")).alias("citing_works"))


def citation_pagerank(works: DataFrame) -> DataFrame:
    """Compute each work's PageRank in the citation graph. Scores sum to 1."""
    adjacency = current_works(works, targets=referenced_work_ids()).withColumnRenamed(
        "work_id", "node"
    )
    return graph.pagerank(adjacency).withColumnRenamed("node", "work_id")


def retraction_reach(works: DataFrame) -> DataFrame:
    """Find the nearest retracted work, and its distance, for works with a citation path to one."""
    citation_graph = CitationGraph(works, "is_retracted")
    retracted = citation_graph.works.filter("is_retracted").selectExpr(
        "work_id AS node"
    )
    reverse_edges = citation_graph.mentions().selectExpr(
        "cited AS src", "citing AS dst"
    )
    return graph.nearest_sources(retracted, reverse_edges).selectExpr(
        "node AS work_id", "distance", "source AS nearest_retracted_id"
    )


def coauthor_components(works: DataFrame) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph."""
    teams = materialize(
        current_works(works, authors=author_ids()).select("authors"), "teams"
    )
    # Linking each author to one team member yields the same components as linking all pairs.
    edges = teams.selectExpr("explode(authors) AS src", "get(authors, 0) AS dst")
    authors = edges.selectExpr("src AS node").distinct()
    return graph.connected_components(authors, edges).selectExpr(
        "node AS author_id", "component AS component_id", "size AS component_size"
    )


def identifier_clusters(works: DataFrame) -> DataFrame:
    """Cluster works that are transitively linked by shared external identifiers.

    Identifiers of the same type are matched ignoring case and surrounding spaces.
    """
    ids = decode("ids", dict.fromkeys(_IDENTIFIER_KINDS, str))
    records = materialize(current_works(works, "doi", ids=ids), "identifiers")
    stack_args_sql = ", ".join(f"'{kind}', ids.{kind}" for kind in _IDENTIFIER_KINDS)
    identifiers = (
        records.selectExpr(
            "work_id AS src",
            f"stack({len(_IDENTIFIER_KINDS) + 1}, 'doi', doi, {stack_args_sql}) AS (kind, value)",
        )
        .withColumn("value", lower(trim("value")))
        .filter("value <> ''")
    )
    work_id_bounds = identifiers.groupBy("kind", "value").agg(
        F.min("src").alias("dst"), F.max("src").alias("greatest")
    )
    shared_identifiers = materialize(
        work_id_bounds.filter("dst <> greatest"), "shared_identifiers"
    )
    edges = identifiers.join(shared_identifiers, ["kind", "value"])
    return graph.connected_components(
        records.selectExpr("work_id AS node"), edges
    ).selectExpr("node AS work_id", "component AS cluster_id", "size AS cluster_size")
