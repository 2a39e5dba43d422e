"""Entity resolution: match every stored and exported customer record to one master record.

A record is a (customer id, name) pair. Its id may be the correct account id (possibly with a
changed or misspelled name), another account's id entered by mistake, or derived from the name.
Candidates are its own account, the id that owns its name, and the owners of names one edit away.
A logistic regression scores the candidates. It is trained on exported invoices that are already
in the warehouse, where the stored fact provides the ground-truth customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.customers import is_derived_id, is_known_name
from tallyhouse.functions.text import fold_case_and_accents, lower, strip
from tallyhouse.models.logistic import PriorExample, fit_logistic, predict_probability
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.graphs import follow_links
from tallyhouse.operators.identity import find_one_edit_pairs
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize

# An alternate name belongs to an account if it exceeds this share of the account's sales.
OWN_ACCOUNT_SHARE = 0.25

# Typical `_build_features` vectors, which determine the model until training invoices exist.
PRIOR_EXAMPLES: list[PriorExample] = [
    ((1, 1, 0, 1.0, 1.0), True),  # an account with its main name
    ((1, 0, 1, 0.9, 0.1), True),  # an account with a typo in its name
    ((1, 1, 0, 1.0, 0.4), True),  # a renamed account
    (
        (1, 0, 0, 1.0, 1.0),
        True,
    ),  # an account that shares its name with a higher-volume one
    ((0, 1, 0, 1.0, 0.0), True),  # the owner of the name, for a missing or wrong id
    ((0, 0, 1, 0.9, 0.0), True),  # the same, with a typo in the name
    ((1, 0, 0, 0.2, 0.1), False),  # the account whose id was entered by mistake
    (
        (0, 1, 0, 1.0, -1.0),
        False,
    ),  # a different, higher-volume account with the same name
    ((0, 0, 1, 0.9, -1.0), False),  # a different account with a similar name
    ((0, 0, 1, 0.5, 0.0), False),  # a short name that is similar by coincidence
]


def _build_features() -> list[Column]:
    """Build candidate features. ``at_home`` is negated unless the candidate is the record's own id."""
    is_own_id = F.col("by_id")
    name_affinity = F.col("at_home")
    match_flags = [is_own_id, F.col("by_name"), F.col("by_near_name")]
    return [
        *match_flags,
        _name_similarity(),
        F.when(is_own_id, name_affinity).otherwise(-name_affinity),
    ]


def _name_similarity() -> Column:
    """Return a name's similarity (0 to 1) to the candidate's matched name, or else its main name."""
    edit_distance = (
        F.when(F.col("by_name"), 0)
        .when(F.col("by_near_name"), 1)
        .otherwise(F.levenshtein("name_key", "master_key"))
    )
    return F.greatest(1 - edit_distance / F.length("name_key"), F.lit(0))


def _name_key(name: Column) -> Column:
    """Normalize a name to case- and accent-folded alphanumerics; placeholders become empty."""
    normalized = F.regexp_replace(fold_case_and_accents(name), r"[^\p{L}\p{N}]+", "")
    return F.when(is_known_name(name), normalized).otherwise("")


def match_customers(
    exported: DataFrame,
    dim_customer: DataFrame,
    facts: DataFrame,
    threshold: float = 0.5,
) -> DataFrame:
    """Match each distinct id and name in the cleaned export or the dimension to its master record.

    ``matched_on`` is ``id``, ``name`` or ``similar_name``, with the model's ``confidence``. It is
    ``none`` for a record that has no real name or no candidate reaching ``threshold``; such a record
    keeps its own id. The master's name is its stored name, falling back to its most frequent one.
    """
    records = materialize(
        _build_customer_records(exported, dim_customer, facts), "customer-records"
    )
    masters = materialize(_build_master_records(records), "customer-masters")
    candidates = materialize(
        _generate_candidates(records, masters), "customer-candidates"
    )
    examples = _build_training_examples(candidates, records, masters, exported, facts)
    model = fit_logistic(examples, _build_features(), F.col("is_match"), PRIOR_EXAMPLES)

    match_key = ["customer_id", "name_key"]
    scored = candidates.withColumn(
        "confidence", predict_probability(model, _build_features())
    )
    accepted = scored.filter(F.col("confidence") >= threshold)
    best_candidates = first_per_key(
        accepted, match_key, [F.desc("confidence"), "master_id"]
    )
    matches = materialize(best_candidates, "customer-matches")
    # Resolve transitively: if an id's main name matched another id, remap records matched to it too.
    remapped = matches.filter("is_main_name AND NOT by_id")
    resolved_links = follow_links(
        remapped.selectExpr("customer_id AS node", "master_id AS target")
    )
    matched_on = F.expr(
        "CASE WHEN by_id THEN 'id' WHEN by_name THEN 'name'"
        " WHEN by_near_name THEN 'similar_name' ELSE 'none' END"
    )
    return (
        records.join(matches, match_key, "left")
        .withColumn("node", F.coalesce("master_id", "customer_id"))
        .join(resolved_links, "node", "left")
        .withColumn("master_id", F.coalesce("target", "node"))
        .join(masters.select("master_id", "master_name"), "master_id")
        .select(
            *(
                "customer_id",
                "customer_name",
                "is_stored",
                "sales",
                "master_id",
                "master_name",
            ),
            matched_on.alias("matched_on"),
            "confidence",
        )
    )


def _build_customer_records(
    exported: DataFrame, dim_customer: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per id and name, with ``sales`` counting its exported rows and stored facts."""
    stored = dim_customer.join(
        facts.groupBy("customer_id").count(), "customer_id", "left"
    ).select(
        "customer_id",
        lower(strip(F.col("customer_name"))).alias("customer_name"),
        F.coalesce("count", F.lit(0)).alias("sales"),
        F.lit(True).alias("is_stored"),
    )
    return (
        stored.union(
            exported.select("customer_id", "customer_name", F.lit(1), F.lit(False))
        )
        .groupBy("customer_id", "customer_name")
        .agg(F.sum("sales").alias("sales"), F.max("is_stored").alias("is_stored"))
        .withColumn("name_key", _name_key(F.col("customer_name")))
    )


def _build_master_records(records: DataFrame) -> DataFrame:
    """Return one row per id, with its main name and its sales count under non-placeholder names."""
    is_named = F.col("name_key") != ""
    main_record = F.max(
        F.struct(is_named, "is_stored", "sales", "customer_name", "name_key")
    )
    return records.groupBy(F.col("customer_id").alias("master_id")).agg(
        main_record["customer_name"].alias("master_name"),
        main_record["name_key"].alias("master_key"),
        F.sum(F.when(is_named, F.col("sales"))).alias("named_sales"),
    )


def _generate_candidates(records: DataFrame, masters: DataFrame) -> DataFrame:
    """Return one row per id, name key and candidate ``master_id``, with its match evidence.

    ``at_home`` (0 to 1) is the affinity between a name and the account on its record. A name is
    owned by the top-ranked id using it: affinity above ``OWN_ACCOUNT_SHARE`` first, then most sales.
    """
    is_main_name = F.col("name_key") == F.col("master_key")
    is_account = ~is_derived_id(F.col("customer_id"))
    sales_share = F.col("sales") / F.greatest("named_sales", F.lit(1))
    name_usage = materialize(
        records.filter("name_key <> ''")
        .groupBy("customer_id", "name_key")
        .agg(F.sum("sales").alias("sales"))
        .join(masters.withColumnRenamed("master_id", "customer_id"), "customer_id")
        .select(
            *("customer_id", "name_key", "sales"),
            is_main_name.alias("is_main_name"),
            F.when(~is_account, 0.0)
            .when(is_main_name, 1.0)
            .otherwise(sales_share)
            .alias("at_home"),
        ),
        "name-uses",
    )
    priority = F.struct(
        (F.col("at_home") > OWN_ACCOUNT_SHARE).alias("home"), "sales", "customer_id"
    )
    owners = materialize(
        name_usage.groupBy("name_key").agg(F.max(priority).alias("owner")), "owners"
    )
    similar_name_owners = find_one_edit_pairs(owners, "name_key").selectExpr(
        "if(a.owner < b.owner, a.name_key, b.name_key) AS name_key",
        "greatest(a.owner, b.owner).customer_id AS master_id",
        "'near_name' AS via",
    )
    by_name = similar_name_owners.union(
        owners.selectExpr("name_key", "owner.customer_id", "'name'")
    )
    by_id = name_usage.filter(is_account).selectExpr(
        "*", "customer_id AS master_id", "'id' AS via"
    )
    match_flags = (
        F.bool_or(F.col("via") == v).alias(f"by_{v}")
        for v in ("id", "name", "near_name")
    )
    return (
        by_id.unionByName(name_usage.join(by_name, "name_key"))
        .filter(is_account | (F.col("master_id") != F.col("customer_id")))
        .groupBy("customer_id", "name_key", "is_main_name", "at_home", "master_id")
        .agg(*match_flags)
        .join(masters.select("master_id", "master_key"), "master_id")
    )


def _build_training_examples(
    candidates: DataFrame,
    records: DataFrame,
    masters: DataFrame,
    exported: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Label the candidates of exported invoices whose stored facts agree on a customer."""
    invoice_customers = (
        facts.groupBy("invoice_id")
        .agg(
            F.min("customer_id").alias("true_id"), F.max("customer_id").alias("last_id")
        )
        .filter("true_id = last_id")
    )
    ground_truth = (
        join_lookup(exported, invoice_customers, "invoice_id", "inner")
        .select("customer_id", "customer_name", "true_id")
        .distinct()
        .join(records, ["customer_id", "customer_name"])
        .join(
            masters.selectExpr("master_id AS true_id", "master_key AS true_key"),
            "true_id",
        )
    )
    # A fact stored under a derived id confirms only the name, not the account.
    same_name = is_derived_id(F.col("true_id")) & (
        F.col("master_key") == F.col("true_key")
    )
    return ground_truth.join(candidates, ["customer_id", "name_key"]).withColumn(
        "is_match", (F.col("master_id") == F.col("true_id")) | same_name
    )
