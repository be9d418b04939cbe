"""Exact deduplication by naming: equal texts, and only those, get one integer identity.

A text is cut into blocks of a fixed size.  Sorting the distinct blocks gives
each an integer name; neighbouring names are then paired and the pairs named in
the same way, until one name is left for each document.

A name is made of 64-bit digits computed from the content, so no row has to
look its name up, and a block that a third of all documents share is folded to
one row in every task before the shuffle.  The sorted pass over the distinct
contents proves that no two of them share a name; if two did, all names would
get another digit.  So the identity is free of collisions whatever the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.groups import shuffles_freed, stored
from changeloom.llm.text import SPACES
from changeloom.session import read_table

BLOCK_BYTES = 4096


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACES}++", " ")


def _name(content: Column, digits: int, bits: int) -> Column:
    """``digits`` integers of ``bits`` bits each for a content."""
    return F.array(*[F.shiftright(F.xxhash64(content, F.lit(k)), 64 - bits) for k in range(digits)])


def _blocks(text: Column, size: int) -> Column:
    """The text's UTF-8 bytes in pieces of ``size``; one empty piece for an empty text."""
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text.cast("binary"), i * size + 1, F.lit(size)))


def _named(contents: Column, digits: int, bits: int) -> Column:
    """The name of each element of an array of contents."""
    return F.transform(contents, lambda content: _name(content, digits, bits))


def _clash(contents: DataFrame) -> bool:
    """Whether two different values of ``content`` share a ``name``."""
    ends = contents.groupBy("name").agg(F.min("content").alias("lo"), F.max("content").alias("hi"))
    with shuffles_freed(contents.sparkSession):
        return not ends.filter("lo <> hi").isEmpty()


def _pairs(names: Column) -> Column:
    """Neighbouring names two by two; the last stands alone where their number is odd."""
    last = F.floor((F.size(names) - 1) / 2).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(names, i * 2 + 1, 2))


def identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK_BYTES, bits: int = 64) -> DataFrame:
    """``id_col``, ``text_sha256`` and ``identity``: equal for two rows only if their normalised texts are equal.

    Null texts count as empty.  ``bits`` is the width of a digit; small values
    make names clash, which tests use to see them grow.
    """
    digits = 1
    texts = docs.select(F.col(id_col), normalised(F.col(text_col)).alias("text"))
    blocks = texts.select(F.explode(_blocks(F.col("text"), block)).alias("content"))
    while _clash(blocks.select("content", _name(F.col("content"), digits, bits).alias("name"))):
        digits += 1
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    names = _named(_blocks(F.col("text"), block), digits, bits).alias("names")
    named = stored(texts.select(id_col, digest, names).withColumn("blocks", F.size("names")))
    most = named.agg(F.max("blocks")).first()[0] or 1
    while most > 1:
        paired = stored(named.withColumn("names", _pairs(F.col("names"))))
        contents, digits = paired.filter("blocks > 1").select(F.explode("names").alias("content")), 1
        while _clash(contents.select("content", _name(F.col("content"), digits, bits).alias("name"))):
            digits += 1
        # Texts of one block keep the name that the first check covers.
        named = paired.withColumn("names", F.when(F.col("blocks") > 1, _named(F.col("names"), digits, bits)).otherwise(F.col("names")[0]))
        most = (most + 1) // 2
    return named.select(id_col, "text_sha256", F.struct("blocks", F.col("names")[0].alias("name")).alias("identity"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """Each row's group of equal texts: the smallest id, which stays, and the group's size.

    Rows that repeat an id are counted each and stay or go together.
    """
    named = identities(docs, id_col, text_col, **options)
    groups = named.groupBy("identity").agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, "identity").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def run_exact_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal documents over the whole table."""
    return exact_groups(read_table(spark, base, "documents"))
