"""Ready-made jobs on the corpus tables: each takes (spark, source_dir) and returns its full result."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoints.llm import grading, importance, line_rules, mixing, near_duplicates, nearest, repeated_lines, repeated_passages, whitening
from touchpoints.llm.encoding import default_tokenizer
from touchpoints.llm.packing import pack, token_pieces
from touchpoints.llm.pseudonyms import pseudonymise
from touchpoints.llm.token_store import read_tokens, write_tokens
from touchpoints.session import new_workspace


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


#: A document is kept if it is this likely to have the highest grade.
LEAST_TOP_PROBABILITY = 0.9


def grade_model(spark: SparkSession, source_dir: str) -> grading.GradeModel:
    """The grade model fitted on the labelled documents."""
    labels = table(spark, source_dir, "labels")
    rated = labels.select("doc_id", grading.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    return grading.fit_on_sample(table(spark, source_dir, "documents"), rated)


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    graded = grading.with_grades(documents, grade_model(spark, source_dir))
    return graded.select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= LEAST_TOP_PROBABILITY).alias("kept"))


def token_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into a bit-packed store, read it back and describe each document's ids."""
    path = new_workspace(spark, "tokens")
    write_tokens(table(spark, source_dir, "documents"), path, default_tokenizer(), end_id=1)
    stored = read_tokens(spark, path)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most 2048 tokens."""
    pieces = token_pieces(documents, default_tokenizer(), capacity=2048, end_id=0)
    path = new_workspace(spark, "pieces")
    pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return pack(spark.read.parquet(path), capacity=2048)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as possible."""
    return packed_pieces(spark, table(spark, source_dir, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that decides the pseudonyms, from the session; unset, the session gets a random one."""
    if not spark.conf.get("spark.touchpoints.pseudonymKey", None):
        spark.conf.set("spark.touchpoints.pseudonymKey", secrets.token_hex(32))
    return spark.conf.get("spark.touchpoints.pseudonymKey")


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data replaced by linked pseudonyms of the same format."""
    return pseudonymise(table(spark, source_dir, "documents"), pseudonym_key(spark))


#: Shares of the training tokens by language.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def mixed(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their domain probabilities and the rate that meets the language targets.

    The classifier learns from the labelled documents; a labelled document's
    language is its domain.
    """
    model = mixing.fit_domains(documents, "lang", among=labels)
    described = mixing.with_domains(documents, model)
    path = new_workspace(spark, "domains")
    described.select("n_tokens", "domain_probabilities").write.parquet(path)
    steps = mixing.solve(spark.read.parquet(path), model, LANGUAGE_TARGETS)
    return described.withColumn("rate", mixing.rate(steps))


def document_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to use every document so that languages reach their target shares of the tokens."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return mixed(spark, documents, table(spark, source_dir, "labels")).select(
        "doc_id", "n_tokens", "domain_probabilities", "rate", mixing.copies(F.col("rate"), F.col("doc_id"), least=1).alias("copies")
    )


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.classes(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; its source is its host."""
    found = line_rules.judged(table(spark, source_dir, "documents"), host="source")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "line_chars", "line_chars_left")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all others."""
    return nearest.search(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, neighbours=10)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words that remain once passages of earlier documents are removed, as a digest."""
    cleaned = repeated_passages.without_repeats(table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", repeated_passages.digest().alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's lines that remain once lines of earlier documents are dropped, as a digest."""
    cleaned = repeated_lines.without_repeated_lines(table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", repeated_passages.digest().alias("kept_sha256"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their weight towards the benchmark's texts, and the rank of those drawn."""
    drawn = importance.resampled(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading whitened components of every embedding; a deviation too large for a long is null."""
    found, model = whitening.whitened(table(spark, source_dir, "embeddings"))
    error = whitening.identity_error(found, len(model.eigenvalues))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    each = found.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
