"""Queries that apply each operator to a full table in an input directory.

Some return hashes instead of text, so that two runs or two implementations can be compared
without transferring the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, length, regexp_replace, sha2, trim

from pageloom.llm.alignment.links import align_tokens
from pageloom.llm.alignment.support import count_pairs, compute_pair_support
from pageloom.llm.chat.formatting import format_conversations
from pageloom.llm.corpus import materialize_lookup
from pageloom.llm.decontamination import find_contamination
from pageloom.llm.embedding_dedup import NNDescentConfig, cluster_embeddings
from pageloom.llm.html.extraction import extract_main_text, train_labeller
from pageloom.llm.jaccard_join import cluster_similar_documents
from pageloom.llm.language_id import identify_languages, train_language_model
from pageloom.llm.packing import split_into_pieces, pack_pieces
from pageloom.llm.quality.classifier import classify_quality
from pageloom.llm.resampling import sample_documents
from pageloom.llm.substring_dedup import remove_repeats
from pageloom.llm.suffix_dedup import remove_repeated_bytes
from pageloom.llm.toxicity import score_toxicity, train_toxicity_model
from pageloom.llm.workspace import settle, workspace
from pageloom.sources.tables import read_table


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove words in 20-word passages that occur earlier, and hash the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), window=20)
    # Single spaces are already normalized; skipping them avoids one replacement per word.
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences and its token ID checksum."""
    pieces = (
        split_into_pieces(docs, capacity=1024)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, capacity=1024).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into cost-balanced sequences of 1,024 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with 13-word passages from the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=13, words_per_hit=20).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose 3-word shingles have Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_similar_documents(docs, shingle_words=3, threshold=0.9)


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and keep one per cluster."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), NNDescentConfig(threshold=0.9)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    is_held_out = expr("crc32(string(doc_id)) % 4 = 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model, carry=["doc_id", "held_out"])


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with the spans of the assistant's turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its perplexity under a model trained on the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, trusted_documents(spark, data_dir))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark and sample 5% of them."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sampled = sample_documents(docs, benchmark, percent=5, least_words=20, seed=42)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the labels of an 80% split."""
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~is_held_out)
    )
    model = train_toxicity_model(docs.join(materialize_lookup(train_labels), "doc_id"))
    docs_with_split = docs.withColumn("held_out", is_held_out)
    return score_toxicity(docs_with_split, model, carry=["doc_id", "held_out"])


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every document's tokens across two tokenizers and report how frequent its links are."""
    with workspace(spark) as persist:
        aligned = settle(
            align_tokens(read_table(spark, data_dir, "documents")).selectExpr(
                "* EXCEPT (groups)",
                "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
            )
        )
        support = compute_pair_support(aligned, settle(count_pairs(aligned)))
        return persist(
            aligned.join(support, "doc_id", "left").selectExpr(
                *("doc_id", "n_a", "n_b", "n_groups", "n_links"),
                "zeroifnull(n_best) AS n_best",
                "zeroifnull(count_sum) AS count_sum",
                "groups_sha256",
            )
        )
