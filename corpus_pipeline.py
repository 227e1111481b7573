"""Prepare a corpus of documents for training, stage by stage.

Toxic documents go, one of each group of near duplicates stays, secrets are
masked, sources are mixed to their target weights, and the result is packed
into sequences. Every stage is written to the shared checkpoint folder and
read again by the next, so a failed run can be looked into and a lost
executor costs little.

``docs`` needs the columns ``doc_id``, ``text``, ``source`` and ``n_chars``;
further ones are carried along. The last stage returns one row per piece of
a document with its token ids and its place in a sequence;
``packing.joined_sequences`` puts them together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import mixing, near_duplicates, packing, secrets, toxicity
from eddy.llm.common import stored, whole_text
from eddy.llm.tokens import tokenizer_path
from eddy.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled ones mark as toxic."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near duplicates, and one row of those that repeat it."""
    classes = near_duplicates.near_duplicates(docs)
    kept = docs.join(classes.where("class_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Only rows whose doc_id is missing or repeated are compared by text, so the others need no shuffle.
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(docs.columns)
    others = kept.where("doc_id is null").union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns))
    return once.union(others.dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    return docs.withColumn("text", secrets.mask_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in sequences of 1024: one row per piece, with its token ids and its place."""
    tokenizer, end_id, size = tokenizer_path("byte_bpe_50k.json"), 2, 1024
    marked = docs.select("doc_id", whole_text(), F.xxhash64("doc_id", "text").alias("mark"))
    pieces = stored(packing.cut_pieces(marked.select(F.col("mark").alias("doc_id"), "text"), tokenizer, end_id, size), "token-pieces")
    packed = packing.pack(pieces, size).withColumnRenamed("doc_id", "mark")
    names = marked.groupBy("mark").agg(F.first("doc_id").alias("doc_id"))
    placed = packed.join(names, "mark").select("mark", "doc_id", *[c for c in packed.columns if c != "mark"])
    return packing.with_ids(placed, marked, tokenizer, end_id)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
