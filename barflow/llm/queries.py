"""Named queries over the text tables: each takes (spark, folder of tables) and returns its whole result.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (chat, contamination, katz, language_id, merkle, near_duplicates, neighbours, packing, pii, runs,
                         token_counts, token_files, toxicity)
from barflow.llm.encode import read_config
from barflow.session import new_work_dir
from barflow.sources.tables import read_table

END_ID = 2
TOKEN_LIMIT = 2048


def fold(key: str, folds: int) -> Column:
    """A stable fold number from the CRC-32 of an id's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model learned from all but a held-out seventh."""
    docs = read_table(spark, tables_dir, "documents")
    return katz.text_likelihoods(docs.withColumn("learned", fold("doc_id", 7) != 2))


def document_token_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files and read back where each one lies."""
    folder = new_work_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, read_config(), f"{folder}/ids", END_ID).write.parquet(f"{folder}/files")
    return token_files.token_spans(spark.read.parquet(f"{folder}/files"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words; one document of each is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), n_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside a held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    return language_id.with_language(docs, docs.where("not held_out"), ["doc_id", "held_out"])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and positions, and a digest of those with a fixed format."""
    found = pii.personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in pii.BASE_KINDS),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a test item, with the item and the edit distance."""
    return contamination.benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside a held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    labelled = docs.where("not held_out").select("doc_id", "text").join(labels, "doc_id")
    return toxicity.with_toxicity(docs, labelled, ["doc_id", "held_out"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training windows: where each piece lies, and a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), read_config(), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def conversation_texts(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Write conversations (conv_id, turn, role, text) as training text; read it back and digest turns and trained parts."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    found = chat.canonical_turns(turns.select("conv_id", "turn", record.alias("record")), ["conv_id", "turn"])
    path = new_work_dir(spark, "chat-text")
    chat.format_turns(found, "conv_id", ["turn", "turn_no"]).write.parquet(path)
    return chat.conversation_digests(spark.read.parquet(path), "conv_id")


def document_proofs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Digests that tie every document to the table's root, and whether the text in column ``copy`` still leads there."""
    received = merkle.row_digest([c if c != "text" else "copy" for c in merkle.LEAF])
    found = merkle.manifest(docs.withColumn("received", received), ["doc_id", "received"])
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                        merkle.folded("received", "proof").alias("folded_root")
                        ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Stretches of words that every document repeats three times or more, and digests of them and of the text without."""
    found = runs.with_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
                        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's input."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    n_tokens = F.element_at("prefix_tokens", -1).cast("long")
    return token_counts.with_prefix_counts(docs, read_config(), ["doc_id", "n_bytes"]).select(
        "doc_id", F.col("n_bytes").cast("long"), n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))
