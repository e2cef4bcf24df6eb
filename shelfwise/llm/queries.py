"""Jobs of ``(spark, data_dir)`` that apply each operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import cap_filters, conversation_tree, language_model, main_text, mixing, multiset_hash, ngram_join, repeats, segmentation, token_alignment, token_counts, token_files
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe them as read back."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_checksums(spark, folder).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and with neighbours."""
    return multiset_hash.compare_with_edits(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources to their target weights takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents linked by 85 % similarity of their 4-word sequences."""
    return ngram_join.jaccard_components(read_table(spark, data_dir, "documents"), words=4, percent=85)


def fold(folds: int) -> F.Column:
    """A document's fold: the crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of at least 0.93."""
    return cap_filters.near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt without those of fold 2."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(7) == 2
    scores = language_model.score_documents(docs, "crc32(cast(doc_id AS string)) % 7 != 2")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, three alternative segmentations, and its round trip."""
    return segmentation.segment_texts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur again."""
    kept = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts, comments and markup."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of shared beginnings of all conversations, after giving them common heads."""
    turns = conversation_tree.hashed_turns(read_table(spark, data_dir, "conversations"))
    return conversation_tree.prefix_tree(conversation_tree.with_shared_heads(turns))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))
