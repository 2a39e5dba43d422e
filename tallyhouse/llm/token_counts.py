"""Token counting with a persistent cache keyed by content digest and tokenizer version.

The cache is a Parquet dataset partitioned by tokenizer version. Each run joins its text digests to
the cached counts, tokenizes each uncached text once, and appends the new counts. The cache may be
much larger than a single run's input, so it is scanned only once.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    with_lookup_fields,
    broadcast_if_small,
    doc_rank,
    stage_to_parquet,
    text_bytes,
    text_digest,
)
from tallyhouse.llm.tasks import apply_block_udf
from tallyhouse.llm.token_counters import TokenCounter, load_counter
from tallyhouse.sources.filesystem import Folder


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, cache_folder: str
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, and append any new counts to the cache.

    Content is only normalized in ways that cannot change a count: null text is treated as empty and
    has no tokens. Only one run may write to a cache at a time. Duplicate entries are harmless.
    """
    counter = load_counter(tokenizer_file)
    cache = TokenCountCache(docs.sparkSession, cache_folder, counter.version)
    digests = docs.groupBy(text_digest().alias("digest")).agg(
        F.min(doc_rank()).alias("rank")
    )
    lookups = stage_to_parquet(
        digests.join(cache.read(), "digest", "left").dropDuplicates(["digest"]), "found"
    )
    counts = lookups.filter("n_tokens IS NOT NULL").drop("rank")
    cache_misses = lookups.filter("n_tokens IS NULL").select("digest", "rank")
    if not cache_misses.isEmpty():
        new_counts = stage_to_parquet(
            _count_uncached_tokens(docs, cache_misses, counter), "encoded"
        )
        cache.append(new_counts)
        counts = counts.unionByName(new_counts)
    counts_by_digest = counts.withColumnRenamed("digest", "key")
    return with_lookup_fields(
        docs, text_digest(), counts_by_digest, lambda count: count
    )


class TokenCountCache:
    """Cache of ``n_bytes`` and ``n_tokens`` by content ``digest``, for one tokenizer version."""

    SCHEMA = "digest binary, n_bytes long, n_tokens long"

    def __init__(self, spark: SparkSession, folder: str, version: str) -> None:
        self._spark = spark
        self._location = f"{folder}/tokenizer={version}"

    def read(self) -> DataFrame:
        if not Folder(self._spark, self._location).exists():
            return self._spark.createDataFrame([], self.SCHEMA).limit(0)
        return self._spark.read.schema(self.SCHEMA).parquet(self._location)

    def append(self, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self._location)


def _count_uncached_tokens(
    docs: DataFrame, cache_misses: DataFrame, counter: TokenCounter
) -> DataFrame:
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)
    count_struct = apply_block_udf(
        docs.sparkSession,
        lambda texts: [counter_bc.value.count(texts)],
        "n_tokens long",
        F.col("text"),
    )
    texts = docs.select(
        text_digest().alias("digest"),
        doc_rank().alias("rank"),
        text_bytes().alias("text"),
    )
    # Include rank in the join key to avoid skew: duplicates spread across tasks and one matches.
    return (
        texts.join(broadcast_if_small(cache_misses), ["digest", "rank"], "left_semi")
        .dropDuplicates(["digest", "rank"])
        .select(
            "digest",
            F.length("text").cast("long").alias("n_bytes"),
            count_struct["n_tokens"].alias("n_tokens"),
        )
    )
