"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and works on all documents that the
stage before it kept. run() applies them in order and writes every result to
the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoints.llm import mixing, queries
from touchpoints.llm.grading import with_grades
from touchpoints.llm.near_duplicates import classes
from touchpoints.llm.pseudonyms import pseudonymise
from touchpoints.session import new_workspace


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop junk and toxic documents: those unlikely to have the highest grade."""
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    graded = with_grades(whole, queries.grade_model(spark, source_dir))
    return graded.filter(F.col("top_probability") >= queries.LEAST_TOP_PROBABILITY).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each class of near duplicates."""
    repeated = classes(docs).filter("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonymise(docs, queries.pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages reach their shares; none is lost."""
    whole = docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("document"))
    rated = queries.mixed(spark, whole, queries.table(spark, source_dir, "labels"))
    times = mixing.copies(F.col("rate"), F.col("doc_id"), least=1)
    return rated.select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode all documents and give each piece its place in a training sequence."""
    return queries.packed_pieces(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = queries.table(spark, source_dir, "documents")
    for _, stage in STAGES:
        path = new_workspace(spark, "corpus")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
