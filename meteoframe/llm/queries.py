"""The corpus operators over the tables of a folder.

Each function takes (spark, tables_dir) and returns a DataFrame over every row of
the tables it reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import byte_pairs, credentials, hard_negatives, licenses, near_duplicates, nearest_vectors
from meteoframe.llm import packing, phrases, repeated_passages, toxicity, url_rules
from meteoframe.llm.columns import words


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes."""
    ranks = byte_pairs.read_ranks()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = byte_pairs.encode_batches(batches, ranks, "text", "ids")
        # One Python process does both steps, so that the ids need not travel through the JVM.
        for batch in byte_pairs.decode_batches(encoded, ranks, "ids", "decoded"):
            ids = [x.values.to_numpy().astype("<u4").tobytes() for x in batch.column("ids")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in batch.column("decoded").to_pylist()],
            })

    return _table(spark, tables_dir, "documents").select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages a crawl may keep, by site rules and by words in host names."""
    sites = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    rules = url_rules.site_rules(spark, sites).unionByName(url_rules.host_word_rules(spark, url_rules.SPAM_HOST_WORDS))
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices that documents hold."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"), licenses.notices(spark, licenses.NOTICES))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    examples = toxicity.fit_examples(docs.join(labels.where(~held_out), "doc_id"))
    return toxicity.score_toxicity(docs, examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group to keep."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of the corpus lies when its documents are packed into training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), byte_pairs.read_ranks(), checksums=True)


def neighbours_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def credentials_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials: counts by pattern, a digest of what the patterns find, and all spans."""
    found = credentials.find_credentials(_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != credentials.LEARNED)
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in credentials.KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def hard_negatives_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of other labels that come close to every hundredth embedding, beside its nearest of the same label.

    Every seventh embedding gets a wrong label first, as labels of real collections have errors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, tables_dir, "embeddings").withColumn("label", label)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def collocations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most above chance."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
