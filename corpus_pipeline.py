"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but the
last return documents with the columns they were given.  `run` applies the stages
to the `documents` table and stores the rows between them in the shared
checkpoint folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.byte_pairs import read_ranks
from meteoframe.llm.near_duplicates import near_duplicate_groups
from meteoframe.llm.packing import pack_documents
from meteoframe.llm.repeated_passages import remove_repeated_passages
from meteoframe.llm.storage import stored
from meteoframe.llm.toxicity import fit_examples, score_toxicity

#: Documents with this score or more are left out.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by the nearest labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    examples = fit_examples(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, examples).where(F.col("score") < TOXIC).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest doc_id of each near-duplicate group; those without an id stay."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that stand earlier in the corpus."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that make up the training sequences, with their token ids."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
