"""Predefined queries that apply each operator to a corpus directory with standard settings.

As in :mod:`tallybrook.plans`, queries that can be expressed in SQL have a DuckDB reference query
in a ``*_SQL`` constant, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.llm import (
    licenses,
    mixing,
    packing,
    repeats,
    search,
    sharding,
    toxicity,
)
from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tallybrook.llm.tokens import read_tokenizer
from tallybrook.session import new_scratch_path, stored

LINK_SIMILARITY = 0.85
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
VECTOR_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5
SHARDS = 24
FOLDS = 5

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT doc_id, unnest(list_distinct(
            [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])) AS s
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
    reached AS (
        SELECT doc_id, doc_id AS found FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = found)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(found) AS component_id,
           doc_id = min(found) AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(LINK_SIMILARITY)
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan copies per document with round-robin source weights 3, 1, 2 and a 150% word budget."""
    sizes = mixing.compute_doc_sizes(docs)
    weights = mixing.round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_copies(
        sizes, mixing.source_targets(sizes, weights, MIX_SHARE, MAX_EPOCHS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_standard_mix(read_corpus(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    docs = read_corpus(spark, data_dir)
    return licenses.document_licenses(docs, licenses.train_license_model(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all duplicate substrings of 200 bytes or more."""
    n_bytes = F.zeroifnull(F.octet_length("doc.text")).cast("long")
    return repeats.with_kept_bytes(
        repeats.find_repeats(read_corpus(spark, data_dir))
    ).select(
        "doc.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence assignment, with a checksum instead of token ids."""
    pieces = packing.tokenize_into_pieces(
        read_corpus(spark, data_dir), read_tokenizer()
    )
    return packing.bucket_pieces(
        pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT q.vec_id AS query_id,
           (row_number() OVER (PARTITION BY q.vec_id ORDER BY
                list_inner_product(q.v, c.v) DESC, c.vec_id))::INT AS rank,
           c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
    QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th embedding."""
    vectors = search.quantize_embeddings(
        read_corpus(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search.search(search.build_index(vectors), queries, NEIGHBOURS)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes; ``slot`` is the position in the shard."""
    records = stored(sharding.describe_records(read_corpus(spark, data_dir)), "records")
    store = sharding.SlotMapStore(spark, new_scratch_path(spark, "slot-map"))
    return sharding.assign_shards(
        records, sharding.balance_shards(records, store, SHARDS)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the corpus labels, holding out one fifth of them."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(read_corpus(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    score = toxicity.toxicity_score(spark, toxicity_model(spark, data_dir))
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
