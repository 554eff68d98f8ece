"""From raw documents to packed training sequences.

Each stage takes (session, documents, folder of tables) and works on all that its
predecessor kept. All but the last return the columns of the documents they got.

1. toxicity: documents that the pattern grammar rejects go.
2. line dedup: repeated and similar lines go; so do documents of which no words are left.
3. near-duplicates: one document of each group stays.
4. secrets: each secret in a text is replaced by a mark.
5. packing: tokenised documents are placed in training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.line_dedup import dedup_lines
from roomledger.llm.minhash_dedup import near_duplicates
from roomledger.llm.secret_scan import redact, scan_versions
from roomledger.llm.sequence_packing import pack_documents
from roomledger.llm.tokenizer_ids import tokenizer_text
from roomledger.llm.toxicity import THRESHOLD, toxicity, trained_grammar
from roomledger.sources.intermediate import materialize, read_table
from roomledger.workspace import new_run_dir

END_OF_TEXT = 2


def _with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The documents of ``rows`` with a new text, and its length where they carry n_chars."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("document").getField(c)).alias(c) for c in columns))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score lies below the threshold. Null texts stay."""
    return docs.where(toxicity(trained_grammar(spark, sf_dir)) < THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each line. Documents that had nothing else go; others stay, null texts included."""
    rows = dedup_lines(docs).where("n_removed = 0 or kept_text rlike '[\\\\p{L}\\\\p{N}]'")
    return _with_text(rows, docs.columns, F.col("kept_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates. Texts without words stay.

    Ids may repeat or be null: rows with the same id and text count as one document, others as different ones.
    """
    version = F.xxhash64("doc_id", "text").alias("version")
    groups = near_duplicates(docs.select(version, "text"), id_col="version").select("version", "component_id")
    kept = docs.select("doc_id", version).join(groups, "version").groupBy("component_id").agg(F.min(F.struct("doc_id", "version")).alias("first"))
    rows = docs.select(F.struct("*").alias("document"), version).join(kept.select("first.version"), "version", "left_semi")
    return rows.dropDuplicates(["version"]).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    content = F.xxhash64("text").alias("content")  # ids may repeat
    found = scan_versions(docs.select(content, "text"), new_run_dir(spark, "secret-ledger"), id_col="content").where("size(spans) > 0").dropDuplicates(["content"])
    rows = docs.select(F.struct("*").alias("document"), content).join(found, "content", "left")
    text = F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(redact("document.text", "spans"))
    return _with_text(rows, docs.columns, text)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences; one row per piece. Null texts count as empty."""
    return pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), END_OF_TEXT)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
