"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import alignment, bpe, exact, jaccard, neighbours, packing, quality, secrets, sharding, suffixes, urls, windows
from featurelab.sources.tables import read_table


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat word for word."""
    return suffixes.exact_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 per cent."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"), 3, 90)


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share nearly word for word."""
    return windows.repeated_passages(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 2,048 tokens that hold all documents."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents equal but for white space, and the one of each group to keep."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents")).drop("keep_file")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, a third of them by a checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def quality_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> quality.Machine:
    """A quality model of the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train(documents, labels, ("n_chars",))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score(documents, quality_model(spark, documents, data_dir), ("n_chars",))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.shard(read_table(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), file), file)
    tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, data_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 100 = 0"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document fall into groups, and how
    usual the pairs of ids are that end a group together."""
    aligned = alignment.align(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scored = alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by kind, a digest of the known
    forms' places and the places of all."""
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    counts = [count(kind) for kind in secrets.KINDS]
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *counts[:3], F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"), counts[3])
