"""From raw documents to packed training sequences, in five stages.

``run(spark, base)`` applies the stages in order to the documents below ``base``.
Each stage reads what the one before it has written, so a lost executor costs the
tasks of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.groups import stored
from changeloom.llm.language import identify, learn_model, sample_texts
from changeloom.llm.mixing import mixed_documents
from changeloom.llm.naming import exact_groups, normalised
from changeloom.llm.packing import packed, word_tokenizer
from changeloom.llm.similar import similar_groups
from changeloom.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language, with the language found; those without a letter go.

    Where no document names its language there is none to find, and ``lang`` stays as it is.
    """
    model = learn_model(sample_texts(docs))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model)
    return found.filter("lang_pred <> 'und'").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key in place of their id: the id, or the text's hash where it is null; these sort last."""
    return docs.withColumn("doc_id", F.struct(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text"), F.col("doc_id").alias("id")))


def distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts: that with the smallest id, or one without an id if none has one."""
    keyed = _keyed(docs)
    kept = exact_groups(keyed).filter("kept").select("doc_id", "text_sha256").distinct()
    named = keyed.withColumn("text_sha256", F.sha2(normalised(F.col("text")).cast("binary"), 256))
    found = named.join(kept, ["doc_id", "text_sha256"]).dropDuplicates(["doc_id", "text_sha256"])
    return found.withColumn("doc_id", F.col("doc_id.id")).select(docs.columns)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-equal texts: that with the smallest id, or one without an id if none has one."""
    keyed = _keyed(docs)
    kept = similar_groups(keyed).filter("doc_id = component_id").select("doc_id").distinct()
    return keyed.join(kept, "doc_id").withColumn("doc_id", F.col("doc_id.id")).select(docs.columns)


def mixed_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """As many copies of each document, with or without an id, as its source's share of the mix asks for."""
    keyed = _keyed(docs)
    copies = mixed_documents(keyed).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    found = keyed.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return found.withColumn("doc_id", F.col("doc_id.id")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token pieces in sequences of neighbours."""
    return packed(docs, word_tokenizer())


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("mixing", mixed_texts),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed sequences of all documents."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
