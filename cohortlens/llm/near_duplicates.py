"""Group near-duplicate documents using MinHash LSH buckets, star-graph candidate edges and exact verification.

Documents with identical shingle sets are collapsed into one *node* before bucketing, so they add no candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import sum_columns
from cohortlens.llm.components import connected_components, with_roots
from cohortlens.llm.frames import (
    join_on_id_and_hash,
    small_arrow_batches,
    unique_column_name,
    prepare_for_skew_join,
)
from cohortlens.llm.minhash import MinHasher
from cohortlens.storage import materialize, scratch_folder

_PARITY_WORDS = 8


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    """Check the Jaccard threshold from two sets' overlap and summed sizes, using exact integer arithmetic."""
    return (100 + percent) * overlap.cast("long") >= percent * size_sum.cast("long")


def _build_star_edges(nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``(bucket, node, centre)`` edges from each bucket's members to its centre: n - 1 rows for n members.

    The centre is the member whose shared buckets have the largest total size, which tends to be the text
    the others were copied from. Most bands therefore pick the same centre and produce the same edge.
    """
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = memberships.join(prepare_for_skew_join(shared_buckets), "bucket").groupBy(
        "node"
    )
    members = materialize(
        members.agg(
            F.sum("size").alias("company"), F.collect_list("bucket").alias("own")
        ),
        scratch_dir,
    )
    memberships = members.select("node", "company", F.explode("own").alias("bucket"))
    centres = memberships.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("centre")
    )
    return materialize(
        memberships.join(prepare_for_skew_join(centres), "bucket")
        .filter("node <> centre")
        .drop("company"),
        scratch_dir,
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` whose full shingle sets meet the Jaccard threshold."""
    pairs_with_sets = (
        pairs.distinct()
        .join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
    )
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return pairs_with_sets.filter(
        _meets_jaccard_threshold(overlap, F.size("set_a") + F.size("set_b"), percent)
    ).select("a", "b")


def _find_unresolved_buckets(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(bucket, node, root)`` for buckets whose non-centre members still span multiple components."""
    members = with_roots(star_edges.select("bucket", "node"), components)
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return members.join(
        prepare_for_skew_join(unresolved_buckets), "bucket", "left_semi"
    )


def _build_random_star_edges(unresolved: DataFrame) -> DataFrame:
    """Build cross-component edges to a random member of each bucket, to connect groups with no central text."""
    random_centre = F.min(F.struct(F.xxhash64("bucket", "node"), "node", "root")).alias(
        "centre"
    )
    star_edges = unresolved.join(
        prepare_for_skew_join(unresolved.groupBy("bucket").agg(random_centre)), "bucket"
    )
    return star_edges.filter("root <> centre.root").selectExpr(
        "node AS a", "centre.node AS b"
    )


def _select_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Select each set's prefix: the shingles that could be the rarest it shares with a match in another component.

    ``shareable`` counts the set's shingles that also occur in another component. ``rest`` counts those from
    the current shingle onward in rarest-first order, which is an upper bound on the overlap. ``parity`` is
    a bitmap in which each shareable shingle flips one bit.
    """
    postings = sets.select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), (F.min("root") < F.max("root")).alias("mixed")
    )
    parity_template = "bit_xor(if(pmod(shiftright(shingle, 6), {}) = {}, shiftleft(1L, int(shingle & 63)), 0L))"
    parity = F.array(
        *(
            F.expr(parity_template.format(_PARITY_WORDS, word))
            for word in range(_PARITY_WORDS)
        )
    ).alias("parity")
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("sets", "shingle")), asc=False
    )["shingle"]
    return (
        postings.join(prepare_for_skew_join(shingle_stats.filter("mixed")), "shingle")
        .groupBy("node", "root", "size")
        .agg(
            most_frequent_first.alias("ordered"),
            F.count("*").alias("shareable"),
            parity,
        )
        .select("*", F.posexplode("ordered").alias("place", "shingle"))
        .withColumn("rest", F.col("place").cast("long") + 1)
        .drop("ordered", "place")
        .filter(100 * F.col("rest") >= percent * F.col("size").cast("long"))
    )


def _find_cross_component_pairs(
    prefixes: DataFrame, percent: int, scratch_dir: str
) -> DataFrame:
    """Return all cross-component pairs that pass the prefix and positional filters (Xiao et al., 2008).

    The join key excludes pairs within a shingle's largest component, so a large group of near-duplicates
    is compared only with the few nodes outside it. The Hamming distance between parity bitmaps is a lower
    bound on the size of the symmetric difference, which prunes most false positives before any set is fetched.
    """
    in_index_prefix = _meets_jaccard_threshold(
        F.col("rest"), 2 * F.col("size"), percent
    )
    component_counts = prefixes.groupBy("shingle", "root").agg(
        F.count("*").alias("count"), F.max(in_index_prefix).alias("useful")
    )
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        (F.max("useful") & (F.count("*") > 1)).alias("useful"),
    )
    prefixes = prefixes.join(
        prepare_for_skew_join(shingle_stats.filter("useful")), "shingle"
    )
    prefixes = materialize(
        prefixes.withColumn("inside", F.expr("root = largest")).drop(
            "largest", "useful"
        ),
        scratch_dir,
    )
    smaller_sets = prefixes.filter(in_index_prefix)
    join_flags = F.when(F.col("inside"), F.lit([False])).otherwise(F.lit([False, True]))
    larger_sets = prefixes.withColumn("inside", F.explode(join_flags))
    hamming_distance = sum_columns(
        F.expr(f"bit_count(a.parity[{word}] ^ b.parity[{word}])")
        for word in range(_PARITY_WORDS)
    )
    max_overlap = F.least(
        "a.rest",
        "b.rest",
        F.shiftright(F.col("a.shareable") + F.col("b.shareable") - hamming_distance, 1),
    )
    return (
        smaller_sets.alias("a")
        .join(larger_sets.alias("b"), ["shingle", "inside"])
        .filter("a.root <> b.root AND (a.size, a.node) < (b.size, b.node)")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("a.size") + F.col("b.size"), percent
            )
        )
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )


def _find_duplicate_components(
    texts: DataFrame,
    nodes: DataFrame,
    hasher: MinHasher,
    percent: int,
    scratch_dir: str,
) -> DataFrame:
    star_edges = _build_star_edges(nodes, scratch_dir)
    candidate_nodes = star_edges.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        nodes.join(candidate_nodes, "node").select("doc_id", "text_hash", "node"),
        scratch_dir,
    )
    candidate_texts = join_on_id_and_hash(
        texts, "doc_id", F.xxhash64("text"), candidate_keys, "inner"
    ).dropDuplicates(["node"])
    sets = materialize(
        candidate_texts.select(
            "node", hasher.shingles(F.col("text")).alias("shingles")
        ),
        scratch_dir,
    )

    confirmed_star_edges = _confirmed(
        star_edges.select(F.col("node").alias("a"), F.col("centre").alias("b")),
        sets,
        percent,
    )
    components = connected_components(confirmed_star_edges, scratch_dir)

    unresolved = materialize(
        _find_unresolved_buckets(star_edges, components), scratch_dir
    )
    components = connected_components(
        _confirmed(_build_random_star_edges(unresolved), sets, percent).union(
            components
        ),
        scratch_dir,
    )

    remaining_nodes = materialize(
        _find_unresolved_buckets(unresolved, components)
        .select("node", "root")
        .distinct(),
        scratch_dir,
    )
    prefixes = materialize(
        _select_prefix_shingles(sets.join(remaining_nodes, "node"), percent),
        scratch_dir,
    )
    cross_component_edges = _confirmed(
        _find_cross_component_pairs(prefixes, percent, scratch_dir), sets, percent
    )
    return connected_components(cross_component_edges.union(components), scratch_dir)


def _assign_duplicate_groups(
    docs: DataFrame,
    hasher: MinHasher,
    percent: int,
    id_col: str,
    text_col: str,
    scratch_dir: str,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, first)`` per row; ``first`` identifies its group's canonical row."""
    if not 0 < percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        hasher.sketch(F.col("text")).alias("sketch"),
    )
    rows = materialize(rows.select("doc_id", "text_hash", "sketch.*"), scratch_dir)
    representative = F.first(F.struct("doc_id", "text_hash", "buckets")).alias("sample")
    nodes = rows.filter("n_shingles > 0").groupBy("fingerprint").agg(representative)
    nodes = materialize(
        nodes.select(
            "fingerprint", "sample.*", F.monotonically_increasing_id().alias("node")
        ),
        scratch_dir,
    )

    roots = with_roots(
        nodes.select("fingerprint", "node"),
        _find_duplicate_components(texts, nodes, hasher, percent, scratch_dir),
    )
    rows = rows.join(roots, "fingerprint", "left").select(
        "doc_id", "text_hash", "n_shingles", "root"
    )
    rows = materialize(rows, scratch_dir)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    canonical_docs = rows.groupBy("root").agg(F.min(sort_key).alias("first"))
    return (
        rows.join(prepare_for_skew_join(canonical_docs), "root", "left")
        .withColumn("first", F.coalesce("first", sort_key))
        .drop("root")
    )


def near_duplicate_groups(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id in the row's connected component; ``kept`` marks rows with that id.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``. Each
    bucket generates a star of candidate edges around one centre, and every edge is verified on the full sets.
    A star can miss an edge between two leaves, so a bucket whose leaves span multiple components gets a
    second star and then an exact search. Bucket sizes are not capped, so only LSH banding causes false negatives.

    A null or empty text has no shingles and is kept as its own component. Texts are never truncated.
    Duplicate rows get the same result, and rows that share an id are compared using their own texts.
    Null ids sort last. Other columns are ignored.
    """
    with scratch_folder(
        docs.sparkSession, "near-duplicates"
    ) as scratch_dir, small_arrow_batches(docs.sparkSession):
        assignments = _assign_duplicate_groups(
            docs, hasher, min_percent, id_col, text_col, scratch_dir
        )
        assignments = assignments.select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
        )
        return materialize(
            assignments.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, the one with the smallest id, with all its columns.

    Rows with the same id and text are deduplicated. Ties on id are broken by the smaller text hash.
    """
    is_canonical_col = unique_column_name(docs, "leads")
    text_hash_col = unique_column_name(docs, "text_hash")
    with scratch_folder(
        docs.sparkSession, "near-duplicates"
    ) as scratch_dir, small_arrow_batches(docs.sparkSession):
        assignments = _assign_duplicate_groups(
            docs, hasher, min_percent, id_col, text_col, scratch_dir
        )
        is_canonical = F.expr(
            "doc_id <=> first.doc_id AND text_hash = first.text_hash"
        ).alias(is_canonical_col)
        key_counts = assignments.groupBy("doc_id", "text_hash", is_canonical).count()
        duplicate_keys = materialize(
            key_counts.filter(~F.col(is_canonical_col) | (F.col("count") > 1)).drop(
                "count"
            )
        )
    unique_docs = join_on_id_and_hash(
        docs, id_col, F.xxhash64(text_col), duplicate_keys, "left_anti"
    )
    if duplicate_keys.filter(is_canonical_col).isEmpty():
        return unique_docs
    canonical_duplicates = join_on_id_and_hash(
        docs,
        id_col,
        F.xxhash64(text_col),
        duplicate_keys.filter(is_canonical_col),
        "left_semi",
    )
    deduplicated = canonical_duplicates.withColumn(
        text_hash_col, F.xxhash64(text_col)
    ).dropDuplicates([id_col, text_hash_col])
    return unique_docs.union(deduplicated.drop(text_hash_col))
