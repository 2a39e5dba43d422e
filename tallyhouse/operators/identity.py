"""Entity resolution: find likely duplicate customers without comparing all pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.customers import is_known_name
from tallyhouse.functions.text import lower, strip
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize

_PARTS_PER_HALF = 4


def cluster_by_shared_name(customers: DataFrame) -> DataFrame:
    """Map each cleaned ``customer_id`` to the smallest id transitively linked by shared names.

    Ids that share a name link only to the smallest of them, so the edge count is linear in rows.
    """
    pairs = materialize(
        customers.select("customer_id", "customer_name").distinct(), "id-names"
    )
    named = pairs.filter(is_known_name(F.col("customer_name")))
    min_ids = named.groupBy("customer_name").agg(F.min("customer_id").alias("hub"))
    edges = join_lookup(named, min_ids, "customer_name").select("customer_id", "hub")
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = (
        pairs.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    return join_lookup(members, cluster_sizes, "cluster_id").fillna(1, "cluster_size")


def _filter_spans_by_shared_context(spans: DataFrame, column: str) -> DataFrame:
    """Keep spans whose prefix and suffix match those of another string. The input is read twice.

    A span is a candidate edit range: after the first ``_head`` characters of a string and before
    its last ``_tail``, in a pair whose shorter string has ``_shorter`` characters.
    """
    context = F.left(column, "_head"), F.right(column, "_tail")
    hashed = spans.withColumn("_around", F.xxhash64("_shorter", "_head", *context))
    shared_hashes = (
        hashed.groupBy("_around").count().filter("count > 1").select("_around")
    )
    # Materialize for accurate size statistics, so Spark can broadcast a small set of hashes
    # without shuffling the strings first.
    return join_lookup(
        hashed, materialize(shared_hashes, "shared"), "_around", "left_semi"
    ).drop("_around")


def _split_spans(spans: DataFrame, n_parts: int) -> DataFrame:
    """Split each span into ``n_parts`` spans of roughly equal width."""
    width = F.col("_shorter") - F.col("_head") - F.col("_tail")
    part = F.col("_part")
    start, end = (
        F.col("_head") + F.floor(width * n / n_parts) for n in (part, part + 1)
    )
    return (
        spans.withColumn(
            "_part", F.explode(F.lit(list(range(n_parts))).cast("array<long>"))
        )
        .withColumns(
            {"_head": start.cast("int"), "_tail": F.col("_shorter") - end.cast("int")}
        )
        .drop("_part")
    )


def _find_candidate_halves(df: DataFrame, column: str) -> DataFrame:
    """Find halves that may contain an edit; one edit leaves half of the shorter string intact."""
    length = F.length(column)
    with_lengths = df.withColumn("_shorter", F.explode(F.array(length, length - 1)))
    full_spans = with_lengths.withColumns({"_head": F.lit(0), "_tail": F.lit(0)})
    return _filter_spans_by_shared_context(_split_spans(full_spans, 2), column)


def _with_edit_span(df: DataFrame, column: str) -> DataFrame:
    """Return strings that may be one edit from another, each with a span covering all such edits.

    As the input grows, a larger fraction of strings share a half by chance, such as an industry
    or legal suffix. Candidate halves are therefore split again, and all but one part must match.
    """
    halves = materialize(_find_candidate_halves(df, column), "halves")
    parts = _filter_spans_by_shared_context(
        _split_spans(halves, _PARTS_PER_HALF), column
    )
    return parts.groupBy(*df.columns).agg(
        *(F.min(bound).alias(bound) for bound in ("_head", "_tail"))
    )


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return row pairs, as structs ``a`` and ``b``, whose unique strings have edit distance 1.

    Each candidate edit position yields a deletion signature: the position and a hash of the string
    without that character. Two strings with the same signature differ by a substitution. A string
    that equals another's deletion variant differs from it by an insertion. The only false positives
    are therefore hash collisions, which a final Levenshtein check removes. Only hashes are
    shuffled once per character, never the strings. The input is read twice.
    """
    text = F.col(column)
    records = materialize(_with_edit_span(df, column), "texts").select(
        F.unhex(F.md5(text)).alias("id"),
        text,
        F.struct(*df.columns).alias("row"),
        (F.col("_head") + 1).alias("_first"),
        (F.length(text) - F.col("_tail")).alias("_last"),
    )
    # UTF-32 uses four bytes per character, so one can be deleted by offset without a scan.
    fixed_width = F.encode(text, "UTF-32")
    deletion_variant = F.overlay("encoded", F.lit(b""), F.col("place") * 4 - 3, 4)
    signatures = (
        records.filter((text != "") & (F.col("_first") <= F.col("_last")))
        .select("id", fixed_width.alias("encoded"), "_first", "_last")
        .select(
            "id", "encoded", F.explode(F.sequence("_first", "_last")).alias("place")
        )
        .select("id", "place", F.xxhash64(deletion_variant).alias("rest"))
    )
    substitutions = signatures.alias("one").join(
        signatures.alias("another"), ["rest", "place"]
    )
    full_hashes = records.select(
        F.col("id").alias("other"), F.xxhash64(fixed_width).alias("rest")
    )
    candidates = (
        substitutions.filter("one.id < another.id")
        .selectExpr("one.id", "another.id AS other")
        .union(signatures.join(full_hashes, "rest").select("id", "other"))
        .distinct()
    )
    left, right = F.col("one"), F.col("another")
    is_ordered = left[column] < right[column]
    return (
        candidates.join(records.selectExpr("id", "row AS one"), "id")
        .join(records.selectExpr("id AS other", "row AS another"), "other")
        .filter(F.levenshtein(left[column], right[column], 1) == 1)
        .select(
            F.when(is_ordered, left).otherwise(right).alias("a"),
            F.when(is_ordered, right).otherwise(left).alias("b"),
        )
    )


def find_similar_names(dim_customer: DataFrame) -> DataFrame:
    """Return pairs of stored names at edit distance 1, with the customer count for each name."""
    name = lower(strip(F.col("customer_name"))).alias("name")
    name_counts = (
        dim_customer.groupBy(name).count().filter(is_known_name(F.col("name")))
    )
    return find_one_edit_pairs(materialize(name_counts, "names"), "name").selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "a.count AS customers_a",
        "b.count AS customers_b",
    )


def build_name_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer names from cleaned rows with ``id_derived``.

    A customer's name in a batch is the last known name in that batch. A version is valid from
    ``from_batch`` (inclusive) to ``to_batch`` (exclusive). Rows are aggregated to one per customer
    and batch before windowing.
    """
    is_eligible = ~F.col("id_derived") & is_known_name(F.col("customer_name"))
    names = (
        df.groupBy("customer_id", "batch_no")
        .agg(
            F.max_by("customer_name", F.when(is_eligible, F.col("row_id"))).alias(
                "customer_name"
            )
        )
        .filter("customer_name IS NOT NULL")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("batch_no")
    next_change = F.lead("batch_no").over(customer_window)
    return (
        names.withColumn("name_before", F.lag("customer_name").over(customer_window))
        .filter("customer_name IS DISTINCT FROM name_before")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version_no"),
            "customer_name",
            F.col("batch_no").alias("from_batch"),
            next_change.alias("to_batch"),
            next_change.isNull().alias("is_current"),
        )
    )
