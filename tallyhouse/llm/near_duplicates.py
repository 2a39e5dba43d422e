"""Near-duplicate detection using SuperMinHash LSH, Jaccard verification and union-find.

Each distinct text is a node, and nodes whose signatures match in a band share a bucket. Buckets
can be very large, so their pairs are never enumerated. Instead, members are verified against one
leader, which resolves a bucket of near duplicates in linear time. Buckets that still span several
components, such as those whose members only share boilerplate, are resolved exactly by prefix
filtering (Xiao et al., 2008). The result is equivalent to verifying all pairs in every bucket.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import superminhash
from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.frames import (
    with_lookup_fields,
    broadcast_if_small,
    doc_rank,
    has_words,
    pack_documents,
    stage_to_parquet,
    text_bytes,
    text_digest,
    unpack_documents,
)
from tallyhouse.llm.tasks import apply_block_udf
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.union_find import find_component_roots
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import release

# Initial and maximum pivots per shingle in a pass. The initial count is also the growth factor.
_FIRST_PIVOTS = 8
_MAX_PIVOTS = 512


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    Two documents are connected if the Jaccard similarity of their full shingle sets is at least
    ``similarity_percent``. ``component_id`` is the lowest ``doc_id`` in the connected component,
    and ``kept`` is true for rows with that id. The LSH false negative rate is one in a million for
    pairs exactly at the threshold, and far lower for more similar pairs.

    Null or blank texts have no shingles and never match. Rows that share an id are grouped
    independently by text. A component whose ids are all null has a null ``component_id``.
    """

    def build_component_fields(group: Column) -> Column:
        min_rank = F.when(group["n_shingles"] > 0, group["first"]["rank"]).otherwise(
            doc_rank()
        )
        is_canonical = min_rank == doc_rank()
        return F.struct(
            group["n_shingles"].alias("n_shingles"),
            F.when(is_canonical, F.col("doc_id"))
            .otherwise(min_rank)
            .alias("component_id"),
            is_canonical.alias("kept"),
        )

    groups = _group_texts(docs, shingle_words, similarity_percent)
    return with_lookup_fields(
        docs,
        text_digest(),
        groups.withColumnRenamed("digest", "key"),
        build_component_fields,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80
) -> DataFrame:
    """Return exactly one row per ``group_near_duplicates`` component, with the columns of ``docs``.

    Keeps the row with the lowest id, breaking ties (such as duplicate rows) by row content.
    Documents without words are only deduplicated on exact id and text.
    """
    groups = _group_texts(docs, shingle_words, similarity_percent)
    canonical = groups.filter("digest = first.digest").selectExpr(
        "first.*", "true AS is_first"
    )
    rows = pack_documents(docs).withColumns(
        {"digest": text_digest(), "rank": doc_rank()}
    )
    # Including rank avoids skew: only rows with the same text and id share a window partition.
    dedup_window = Window.partitionBy("digest", "rank").orderBy(
        F.col("row").cast("string")
    )
    return unpack_documents(
        rows.withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(canonical, ["digest", "rank"], "left")
        .filter(F.col("is_first") | ~has_words(F.col("text")))
    )


def _group_texts(
    docs: DataFrame, shingle_words: int, similarity_percent: int
) -> DataFrame:
    """Return each text's ``digest``, ``n_shingles`` and canonical rank and digest (``first``)."""
    if shingle_words < 1 or not 0 < similarity_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent"
        )
    nodes = stage_to_parquet(
        _build_sketches(docs, shingle_words, similarity_percent), "sketches"
    )
    followers = stage_to_parquet(_get_bucket_followers(nodes), "followers")
    candidate_ids = followers.selectExpr(
        "explode(array(leader, node)) AS node"
    ).distinct()
    candidates = stage_to_parquet(
        nodes.join(candidate_ids, "node").select("digest", "rank", "node"), "wanted"
    )
    shingle_sets = stage_to_parquet(
        _build_shingle_sets(docs, candidates, shingle_words), "shingles"
    )
    edges = stage_to_parquet(
        _verify_pairs(
            followers.select("leader", "node"), shingle_sets, similarity_percent
        ),
        "links",
    )
    roots = _merge_components(
        followers, shingle_sets, find_component_roots(edges), similarity_percent
    )

    members = _with_roots(nodes.select("node", "digest", "rank", "n_shingles"), roots)
    canonical = members.groupBy("root").agg(
        F.min(F.struct("rank", "digest")).alias("first")
    )
    groups = stage_to_parquet(
        join_lookup(members, canonical, "root").drop("node", "root", "rank"), "groups"
    )
    release(nodes, followers, candidates, shingle_sets, edges, roots)
    return groups


def _build_sketches(
    docs: DataFrame, shingle_words: int, similarity_percent: int
) -> DataFrame:
    """Return one ``node`` per distinct text, with its lowest ``rank``, set size and band keys."""
    band_size = superminhash.choose_band_size(similarity_percent / 100)

    def sketch_block(block: pa.Array):
        shingles, counts = superminhash.compute_shingle_sets(
            Texts.of(block), shingle_words
        )
        band_keys = superminhash.compute_band_keys(
            superminhash.compute_signatures(shingles, counts), band_size
        )
        return counts, list(band_keys.view("int64"))

    schema = "n_shingles long, bands array<long>"
    sketch = apply_block_udf(docs.sparkSession, sketch_block, schema, text_bytes())
    return (
        docs.select(
            text_digest().alias("digest"), doc_rank().alias("rank"), sketch.alias("of")
        )
        .groupBy("digest")
        .agg(F.min("rank").alias("rank"), F.first("of").alias("of"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "rank", "of.*")
    )


def _get_bucket_followers(nodes: DataFrame) -> DataFrame:
    """Pair the ``leader`` (lowest node id) of each ``bucket`` with every other ``node`` in it."""
    members = nodes.filter("n_shingles > 0").select(
        "node", F.explode("bands").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    leaders = buckets.filter("n > 1").drop("n")
    return join_lookup(members, leaders, "bucket", "inner").filter("node <> leader")


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full set of ``shingles`` for each candidate ``node``."""

    def shingle_block(block: pa.Array):
        shingles, counts = superminhash.compute_shingle_sets(
            Texts.of(block), shingle_words
        )
        return [
            pa.LargeListArray.from_arrays(
                counts_to_offsets(counts), shingles.view("int64")
            )
        ]

    texts = docs.select(
        text_digest().alias("digest"),
        doc_rank().alias("rank"),
        text_bytes().alias("text"),
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates), ["digest", "rank"]
    ).select("node", "text")
    shingle_sets = apply_block_udf(
        docs.sparkSession, shingle_block, "shingles array<long>", F.col("text")
    )
    return candidate_texts.distinct().select(
        "node", shingle_sets["shingles"].alias("shingles")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity_percent: int
) -> DataFrame:
    """Return the distinct node pairs whose exact Jaccard similarity meets the threshold."""
    node_cols = pairs.columns
    pairs = pairs.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).distinct()
    overlap = F.size(F.array_intersect("high_set", "low_set")).cast("long")
    total_size = F.size("high_set").cast("long") + F.size("low_set")
    return (
        pairs.join(shingle_sets.toDF("high", "high_set"), "high")
        .join(shingle_sets.toDF("low", "low_set"), "low")
        .filter((100 + similarity_percent) * overlap >= similarity_percent * total_size)
        .select("high", "low")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _merge_components(
    followers: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    similarity_percent: int,
) -> DataFrame:
    """Merge the components in ``roots`` until no pair of followers in a bucket can connect two.

    Each pass selects pivots from the postings of every prefix shingle, verifies them against its
    other postings, and removes them. Components are merged between passes, and pairs within the
    same component are skipped.
    """
    members = _with_roots(followers, roots)
    buckets = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    unresolved = join_lookup(
        followers, buckets.filter("mixed"), "bucket", "left_semi"
    ).select("node")
    postings = stage_to_parquet(
        _get_prefix_shingles(
            shingle_sets.join(unresolved.distinct(), "node"), similarity_percent
        ),
        "holders",
    )
    n_pivots = _FIRST_PIVOTS
    candidates = stage_to_parquet(
        _filter_cross_component_postings(postings, roots), "contested"
    )
    while not candidates.isEmpty():
        pivots = stage_to_parquet(_select_pivots(candidates, n_pivots), "pivots")
        edges = stage_to_parquet(
            _verify_pairs(
                _build_pivot_pairs(pivots, candidates), shingle_sets, similarity_percent
            ),
            "links",
        )
        to_release = [candidates, pivots, edges]
        if not edges.isEmpty():
            to_release.append(roots)
            roots = find_component_roots(edges.union(roots))
        remaining = candidates.join(pivots, ["shingle", "node"], "left_anti").drop(
            "root"
        )
        candidates = stage_to_parquet(
            _filter_cross_component_postings(remaining, roots), "contested"
        )
        release(*to_release)
        n_pivots = min(n_pivots * _FIRST_PIVOTS, _MAX_PIVOTS)
    release(postings, candidates)
    return roots


def _get_prefix_shingles(shingle_sets: DataFrame, similarity_percent: int) -> DataFrame:
    """Return postings for each node's prefix, with shingles ordered from rarest to most frequent.

    The prefix includes the rarest shingle that the node shares with any similar node. The overlap
    of two sets is limited to the shingles from their first common one onward. This gives an upper
    bound on the size of a matching set, stored as the posting's ``reach``.
    """
    postings = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    max_overlap = F.row_number().over(frequency_window).cast("long")
    max_match_size = (
        f"({100 + similarity_percent} * onward) div {similarity_percent} - size"
    )
    return (
        join_lookup(postings, shared_shingles, "shingle", "inner")
        .withColumn("onward", max_overlap)
        .filter(f"100 * onward >= {similarity_percent} * size")
        .selectExpr("shingle", "node", "size", f"{max_match_size} AS reach")
    )


def _filter_cross_component_postings(
    postings: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the postings that could still connect two components, with their ``root``."""
    postings = _with_roots(postings, roots)
    # The smaller set in a matching pair always has reach >= size.
    is_unresolved = F.expr("min(root) < max(root) AND bool_or(reach >= size)")
    shingle_stats = postings.groupBy("shingle").agg(
        is_unresolved.alias("open"), F.min("size").alias("least")
    )
    candidates = join_lookup(postings, shingle_stats.filter("open"), "shingle", "inner")
    return candidates.filter("reach >= least").drop("open", "least")


def _select_pivots(postings: DataFrame, count: int) -> DataFrame:
    """Select up to ``count`` pivots from each shingle's largest component and as many from the rest.

    A side with more postings is salted into ``count`` groups. Each group contributes the posting
    with the highest ``reach - size``, since it can match the most nodes. A shingle is resolved once
    the postings outside its largest component are removed, regardless of that component's size.
    """
    component_counts = postings.groupBy("shingle", "root").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "root")).alias("largest"), F.sum("count").alias("total")
    )
    side_count = "if(root = largest.root, largest.count, total - largest.count)"
    salt = F.expr(f"if({side_count} > {count}, pmod(xxhash64(node), {count}), node)")
    best_posting = F.min(
        F.struct(F.expr("size - reach"), "node", "root", "size", "reach")
    ).alias("best")
    return (
        join_lookup(postings, shingle_stats, "shingle")
        .groupBy("shingle", F.expr("root = largest.root"), salt)
        .agg(best_posting)
        .select("shingle", "best.node", "best.root", "best.size", "best.reach")
    )


def _build_pivot_pairs(pivots: DataFrame, postings: DataFrame) -> DataFrame:
    pivots = pivots.select(
        "shingle", F.struct("node", "root", "size", "reach").alias("pivot")
    )
    return (
        postings.join(pivots, "shingle")
        .filter("root <> pivot.root AND size <= pivot.reach AND pivot.size <= reach")
        .selectExpr("pivot.node AS other", "node")
    )
