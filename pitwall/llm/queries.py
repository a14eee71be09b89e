"""Each operator applied to its table, as one ``(spark, tables_dir)`` function.

``tables_dir`` holds ``documents.parquet``, ``embeddings.parquet``,
``labels.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the words of 50-word passages that an earlier
    document has too, as a digest of what is left."""
    from pitwall.llm.repeated_passages import without_repeats
    return (without_repeats(table(spark, tables_dir, "documents"), width=50)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by at least 85 %."""
    from pitwall.llm.near_duplicates import near_duplicates
    return near_duplicates(table(spark, tables_dir, "documents"), width=4, percent=85)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    from pitwall.llm.quality_rules import judge
    return judge(table(spark, tables_dir, "documents"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat, exactly or nearly, an earlier one."""
    from pitwall.llm.line_dedup import without_repeated_lines
    return without_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    from pitwall.llm.mixing import mix
    out = mix(table(spark, tables_dir, "documents"))
    return out.select("doc_id", f"{out.columns[-1]}.*")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that is no snapshot of a longer one, as one text."""
    from pitwall.llm.chat import rendered, whole_conversations
    chats = whole_conversations(table(spark, tables_dir, "conversations"))
    return rendered(chats).select("conv_id", "n_turns", "n_snapshots", "text")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    from pitwall.llm.near_vectors import near_vectors
    return near_vectors(table(spark, tables_dir, "embeddings"), least=0.98)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as sampled vocabulary pieces."""
    from pitwall.llm.pieces import encoded
    return encoded(table(spark, tables_dir, "documents"))


def resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each document for a corpus like its good documents, and
    whether the sample has it."""
    from pitwall.llm.resampling import resample
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with invented personal data in place of its own. The key
    is that of a trial; for texts to be given away, use a secret one."""
    from pitwall.llm.surrogates import without_personal_data
    return without_personal_data(table(spark, tables_dir, "documents"), key=b"trial")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as byte-pair token ids, and what they decode to, as digests."""
    from pitwall.llm.merges import decoded, encoded
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    both = decoded(encoded(docs).select("doc_id", "ids"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components of all, each with variance 1: one
    row for each vector and component."""
    from pitwall.llm.whitening import whitened
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    rows = whitened(vectors, components=16, per_unit=64, shift=1_000_000).select("vec_id", "whitening.*")
    pairs = F.arrays_zip("whitened", "explained")
    return (rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(pairs).alias("at", "pair"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "pair.whitened",
                    "pair.explained", "identity_error"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item by shared terms."""
    from pitwall.llm.ranked_search import best_documents
    return best_documents(table(spark, tables_dir, "benchmark"), table(spark, tables_dir, "documents"), k=50)
