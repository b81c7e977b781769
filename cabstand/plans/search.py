"""Search-as-you-type over trip text fields, ignoring case and Turkish diacritics.

Each trip document has four searchable fields: id, flag, and pickup weekday and month names.
A document matches a query if every query token is a prefix of one of the document's tokens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
)

from cabstand.functions.aggregates import all_of, row_count, total
from cabstand.functions.calendar import month_name, weekday_name
from cabstand.functions.text import LONGEST_GRAM, SHORTEST_GRAM, tokens
from cabstand.operators.decode import cast_trip_types
from cabstand.operators.joins import join_lookup
from cabstand.operators.rows import create_literal_df, spread
from cabstand.session import default_settings
from cabstand.sources.tables import read_table
from cabstand.sources.versions import VersionedFolder
from cabstand.sources.workspace import job_folder

TEXT_FIELDS = ("id", "flag", "weekday", "month")
DEFAULT_SEARCHES = (
    "cum",
    "CARS ara",
    "salı",
    "paz id1",
    "şubat per",
    "kopru",
    "hayir",
    "zzz",
)

# Approximate limit on the postings sorted per task. Each takes about 80 bytes in memory.
POSTINGS_PER_TASK = 2**20

# A task builds postings for about one document file, and may buffer them all for the shuffle.
DOCUMENTS_PER_FILE = 2**16


def build_text_documents(trips: DataFrame) -> DataFrame:
    """Return the searchable fields and pickup time of each trip."""
    return cast_trip_types(trips).select(
        "id",
        col("store_and_fwd_flag").alias("flag"),
        weekday_name("pickup_datetime").alias("weekday"),
        month_name("pickup_datetime").alias("month"),
        "pickup_datetime",
    )


def build_prefix_postings(documents: DataFrame) -> DataFrame:
    """Return one posting per ``doc_no``, ``field_name`` and distinct edge n-gram (``gram``).

    Each field's tokens are sorted, so a prefix is a duplicate only if the previous token shares
    it. This deduplicates prefixes without a shuffle.
    """
    sorted_tokens = col("tokens")
    token = col("token")
    gram = col("gram")
    lengths = sequence(lit(SHORTEST_GRAM), least(length(token), lit(LONGEST_GRAM)))
    return (
        documents.unpivot("doc_no", list(TEXT_FIELDS), "field_name", "text")
        .withColumn("tokens", sort_array(tokens(col("text"))))
        .select("*", posexplode_outer(sorted_tokens).alias("place", "token"))
        .filter(length(token) >= SHORTEST_GRAM)
        .withColumn("previous", coalesce(get(sorted_tokens, col("place") - 1), lit("")))
        .select(
            "doc_no", "field_name", token, "previous", explode(lengths).alias("length")
        )
        .withColumn("gram", left(token, col("length")))
        .filter(~col("previous").startswith(gram))
        .select("gram", "field_name", "doc_no")
    )


def run_searches(documents: DataFrame, searches: Sequence[str]) -> DataFrame:
    """Return ``hits`` and ``last_pickup`` per query, evaluating all queries in a single scan."""
    normalised_text = array_join(tokens(concat_ws(" ", *TEXT_FIELDS)), " ")
    searchable = documents.select(
        "pickup_datetime", concat(lit(" "), normalised_text).alias("words")
    )
    query_aggs = []
    for query, query_tokens in _tokenise_searches(
        documents.sparkSession, searches
    ).items():
        is_match = all_of(col("words").contains(f" {token}") for token in query_tokens)
        query_aggs.append(
            struct(
                lit(query).alias("search_text"),
                count_if(is_match).alias("hits"),
                F.max(when(is_match, col("pickup_datetime"))).alias("last_pickup"),
            )
        )
    return searchable.agg(array(*query_aggs).alias("answers")).select(inline("answers"))


class PrefixIndex:
    """An inverted index from token prefixes to numbered documents.

    Postings are rows rather than one list per gram, because a gram such as ``id`` is in nearly
    every document. They are sorted by gram across files, so a lookup skips most files and pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def build(self, trips: DataFrame) -> None:
        """Build the index from ``trips``, replacing any previous version."""
        documents = build_text_documents(spread(trips))
        numbered_docs = documents.withColumn("doc_no", monotonically_increasing_id())
        # Each character ends at most one prefix, so the character count bounds the posting count.
        observation = Observation()
        char_count = total(length(concat_ws("", *TEXT_FIELDS)))
        observed_docs = numbered_docs.observe(
            observation, char_count.alias("characters")
        )
        with self._folder.new_version() as version:
            writer = observed_docs.write.option("maxRecordsPerFile", DOCUMENTS_PER_FILE)
            writer.parquet(f"{version.path}/documents")
            stored_docs = self._spark.read.schema(numbered_docs.schema).parquet(
                f"{version.path}/documents"
            )
            self._write_postings(
                stored_docs, observation.get["characters"], f"{version.path}/postings"
            )

    def _write_postings(
        self, documents: DataFrame, max_postings: int, path: str
    ) -> None:
        """Write sorted postings, deriving the partition count from ``max_postings``.

        Postings are many times larger than their documents and compress well, so partitions
        sized by input or shuffle bytes would not fit in task memory.
        """
        parallelism = self._spark.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(max_postings / POSTINGS_PER_TASK))
        postings = build_prefix_postings(documents).repartitionByRange(
            num_partitions, "gram", "doc_no"
        )
        with default_settings(
            self._spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
        ):
            postings.sortWithinPartitions("gram", "doc_no").write.parquet(path)

    def documents(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder.current().path}/documents")

    def postings(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder.current().path}/postings")

    def gram_counts(self) -> DataFrame:
        """Return the document frequency per field and gram."""
        return (
            self.postings().groupBy("field_name", "gram").agg(row_count().alias("docs"))
        )

    def search(self, searches: Sequence[str]) -> DataFrame:
        """Like ``run_searches``, but prefilter by looking up each query's longest token."""
        tokenised = _tokenise_searches(self._spark, searches).values()
        grams = [
            max(query_tokens, key=len, default="")[:LONGEST_GRAM]
            for query_tokens in tokenised
        ]
        documents = self.documents()
        if all(len(gram) >= SHORTEST_GRAM for gram in grams):
            candidate_ids = (
                self.postings()
                .filter(col("gram").isin(grams))
                .select("doc_no")
                .distinct()
            )
            documents = join_lookup(documents, candidate_ids, ["doc_no"], "left_semi")
        return run_searches(documents, searches)


def build_prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search-as-you-type index over the archive, and count the documents per gram."""
    index = PrefixIndex(spark, job_folder(spark, "prefix_index"))
    index.build(read_table(spark, data_dir, "labeled_trips"))
    return index.gram_counts()


def search_trip_documents(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Run a batch of prefix queries against the archive."""
    return run_searches(
        build_text_documents(read_table(spark, data_dir, "labeled_trips")), searches
    )


def _tokenise_searches(
    spark: SparkSession, searches: Sequence[str]
) -> dict[str, list[str]]:
    """Tokenise the queries in Spark so that they are normalised exactly like the documents."""
    if not searches:
        raise ValueError("there is nothing to search for")
    queries = create_literal_df(
        spark, [(query,) for query in searches], "search string"
    )
    return dict(queries.select("search", tokens(col("search"))).collect())
